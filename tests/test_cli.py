"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests import awkward_shop
from tests.support import assert_same_rows, expected, write_tables
from tillbook import cli
from tillbook.registry import JOBS
from tillbook.sources.schema import ORDER_INTAKE


def run(spark, *arguments: str) -> None:
    cli.run(spark, cli.build_parser().parse_args(arguments))


def test_writes_report_for_given_date(spark, awkward, target):
    run(
        spark,
        "customer_report",
        "--source",
        awkward,
        "--today",
        "2025-06-15",
        "--output",
        target,
    )
    assert_same_rows(spark.read.parquet(target), expected("customer_report", awkward))


def test_output_tables_persist_after_temp_directory_cleanup(
    spark, awkward, target, capsys
):
    run(
        spark,
        "stream_lifetime_value",
        "--source",
        awkward,
        "--target",
        target,
        "--files-per-batch",
        "1",
    )
    assert "lifetime_value" in capsys.readouterr().out
    stored_df = JOBS["stored_table"](spark, target, "lifetime_values")
    assert_same_rows(stored_df, expected("stream_lifetime_value", awkward))


def test_load_ingest_and_report_end_to_end(spark, awkward, tmp_path, target):
    feed_tables = {ORDER_INTAKE: awkward_shop.tables()[ORDER_INTAKE]}
    feed_path = write_tables(tmp_path / "feeds", feed_tables)
    report_path = str(tmp_path / "top")
    run(spark, "load_shop_database", "--source", awkward, "--target", target)
    in_place_args = ("--source", target, "--target", target)
    run(spark, "publish_reporting_layer", *in_place_args, "--database", "daily")
    loaded_count = spark.table("daily.orders").count()

    run(spark, "import_orders_json", "--source", feed_path, "--target", target)
    rejected_count = JOBS["stored_table"](
        spark, target, "order_intake_quarantine"
    ).count()
    assert (
        spark.table("daily.orders").count()
        == loaded_count + 40 - rejected_count
        > loaded_count
    )

    csv_args = ("--output", report_path, "--format", "csv")
    run(
        spark,
        "top_products",
        "--source",
        target,
        "--today",
        "2025-06-15",
        "--limit",
        "3",
        *csv_args
    )
    assert spark.read.csv(report_path, header=True).count() == 3


def test_date_defaults_to_today_and_write_jobs_require_target():
    parser = cli.build_parser()
    assert (
        abs(
            (
                parser.parse_args(["top_products", "--source", "x"]).today
                - date.today()
            ).days
        )
        <= 1
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["clone_orders", "--source", "x"])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out
