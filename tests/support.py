"""Helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

import tillbook
from tillbook.sources.schema import TableSpec
from tillbook.sources.warehouse import Warehouse

SQL_FILES = {
    path.stem: path for path in sorted(Path(tillbook.__file__).parent.glob("*/*.sql"))
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class SimulatedClusterFailure(Exception):
    """Raised to simulate a cluster failure during a job."""


def create_arrow_table(spec: TableSpec, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the spec's schema. Columns missing from a row are null."""

    def to_arrow_type(spark_type: str) -> pa.DataType:
        if spark_type.startswith("decimal"):
            return pa.decimal128(*map(int, re.findall(r"\d+", spark_type)))
        return _ARROW_TYPES[spark_type]

    schema = pa.schema(
        [(field.name, to_arrow_type(field.type)) for field in spec.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def write_tables(source_dir: Path, tables: Mapping[TableSpec, Sequence[dict]]) -> str:
    """Append one Parquet file to each table under ``source_dir`` and return the source path."""
    for spec, rows in tables.items():
        table_dir = Path(source_dir) / spec.file_name
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        pq.write_table(
            create_arrow_table(spec, rows), table_dir / f"part-{part_number}.parquet"
        )
    return str(source_dir)


def run_duckdb_query(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in the source directory."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def expected(job_name: str, source: str) -> pa.Table:
    """Return the result of the reference SQL query stored alongside the job's code."""
    return run_duckdb_query(source, SQL_FILES[job_name].read_text(encoding="utf-8"))


def collect_records(rows: DataFrame | pa.Table) -> list[dict]:
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(rows)]


def assert_same_rows(
    actual_rows: DataFrame | pa.Table, expected_rows: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs contain the same rows, ignoring order but counting duplicates.

    Doubles are compared with a tolerance because summation order can vary. All other values
    must match exactly.
    """

    def sort_key(row: tuple) -> list:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return [
            repr(value.normalize() if isinstance(value, Decimal) else value)
            for value in non_float_values
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
        return left == right

    sorted_actual = sorted(tuples(actual_rows), key=sort_key)
    sorted_expected = sorted(
        expected_rows if isinstance(expected_rows, list) else tuples(expected_rows),
        key=sort_key,
    )
    assert len(sorted_actual) == len(sorted_expected)
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            values_match(*pair) for pair in pairs
        ), f"{actual_row} != {expected_row}"


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows Spark reads from files while running ``action``."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(number: int, committed: bool = False) -> Iterator[None]:
    """Inject a failure at the n-th commit and assert that the enclosed job raises it.

    The failure occurs just after the commit if ``committed`` is true, otherwise just before it.
    """
    original_commit, calls = Warehouse._commit, []

    def failing_commit(warehouse: Warehouse) -> None:
        calls.append(warehouse)
        if len(calls) != number or committed:
            original_commit(warehouse)
        if len(calls) == number:
            raise SimulatedClusterFailure("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "_commit", failing_commit)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
