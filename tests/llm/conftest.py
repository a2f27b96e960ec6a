import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import uses_python_udf


@pytest.fixture
def built_ins_only(monkeypatch):
    """Fail if any intermediate result written to Parquet uses a Python UDF."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert not uses_python_udf(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)


@pytest.fixture(scope="session")
def sample_corpus(medium_shop) -> str:
    return medium_shop
