"""Intermediate results that outlive a lost executor, kept under ``spark.checkpoint.dir``."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.runtime.files import SharedPath, join_path

MAX_BROADCAST_ROWS = 500_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scorekit-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), "scorekit", f"{purpose}-{uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best when later reads need every column."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow join input. Hint a broadcast join if it has few rows, otherwise a sort-merge join."""
    checkpoint_df = checkpoint(df)
    return (
        F.broadcast(checkpoint_df)
        if checkpoint_df.count() <= MAX_BROADCAST_ROWS
        else checkpoint_df.hint("merge")
    )


class Checkpoint:
    """A :func:`checkpoint` whose files can be deleted as soon as its rows are no longer needed."""

    def __init__(self, df: DataFrame):
        self.rows = checkpoint(df)
        path = self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        self._folder = SharedPath(df.sparkSession, path)

    def drop(self) -> None:
        self._folder.file_system.delete(self._folder.path, True)


class ScratchTable:
    """A DataFrame written to a temporary Parquet directory. Best for wide tables that benefit from column pruning.

    This object owns the directory, which is deleted on :meth:`drop` or when the application exits.
    """

    def __init__(self, df: DataFrame, max_rows_per_file: int = 0):
        spark = df.sparkSession
        path = new_scratch_path(spark, "scratch")
        df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(path)
        self._folder = SharedPath(spark, path)
        self._folder.file_system.deleteOnExit(self._folder.path)
        self.rows = spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        self._folder.file_system.delete(self._folder.path, True)
