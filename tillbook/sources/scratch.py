"""Staging of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.session import preferring
from tillbook.sources.storage import ManagedFolder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    folder = ManagedFolder(spark, shared_root(spark))
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created inside the block on exit.

    DataFrames built in the block may read from those directories, so consume them before exiting.
    Yields a variant of ``stage`` whose output belongs to the enclosing scope instead.
    """
    stage_in_outer_scope = partial(copy_context().run, stage)
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield stage_in_outer_scope
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch directory and read it back.

    This truncates the lineage like a checkpoint. Parquet also provides accurate size statistics
    for join planning and allows column pruning on later reads. Upstream shuffle files are cleaned
    up immediately, so they do not accumulate on the executors across steps.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame, such as a step log, using Arrow to skip Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
