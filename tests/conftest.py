import os
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.support import settings, write_tables
from tillbook.operators import joins
from tillbook.session import build_session


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillbook tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Tests count the rows read by recent stages, and Spark evicts skipped stages first.
            "spark.ui.retainedStages": "1000000",
            # This zone has had DST gaps at midnight; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Asuncion",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_shop.tables())


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths: disable broadcast joins and salt repeated join keys."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3 / 32)
    monkeypatch.setattr(joins, "_is_within", lambda df, config_key: False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
