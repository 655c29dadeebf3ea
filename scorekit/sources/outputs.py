"""Manage the output directory for a job's tables, reports and models."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorekit.runtime.files import STAGING_PREFIX, SharedPath, join_path
from scorekit.runtime.parallel import map_concurrently
from scorekit.runtime.workspace import new_scratch_path
from scorekit.sources.csv_tables import write_csv
from scorekit.sources.tables import escape_glob, fingerprint_tables

logger = logging.getLogger(__name__)


class Outputs:
    """A job's output folder: the one given, or else a new one under ``spark.checkpoint.dir``.

    Nothing is ever overwritten. A folder that holds anything is refused at once, before hours of
    work are lost, unless the caller means to ``reopen`` it. The tables can be read back with
    :func:`scorekit.sources.tables.load_tables`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        job: str,
        reopen: bool = False,
    ):
        self.spark = spark
        self.folder = str(output_dir) if output_dir else new_scratch_path(spark, job)
        if not reopen and SharedPath(spark, self.folder).children():
            raise FileExistsError(
                f"{job} needs a new or empty output folder, not {self.folder}"
            )

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    def has(self, name: str) -> bool:
        return SharedPath(self.spark, self.path(name)).exists()

    def create(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Create the file or directory ``name`` by calling ``write_fn`` with the path to write to."""
        logger.info("writing %s", self.path(name))
        write_fn(self.path(name))

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``name.parquet`` and read it back, so downstream steps do not recompute it."""
        self.create(
            f"{name}.parquet",
            lambda path: df.write.parquet(path, partitionBy=partition_by),
        )
        return self.spark.read.schema(df.schema).parquet(
            escape_glob(self.path(f"{name}.parquet"))
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.path(f"{name}.parquet")))

    def tables(self, dfs: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently and read them back, in input order."""
        return map_concurrently(
            self.spark, lambda name: self.table(name, dfs[name]), dfs
        )

    def csv(self, name: str, df: DataFrame) -> None:
        self.create(f"{name}.csv", lambda path: write_csv(df, path))

    def has_json(self, name: str) -> bool:
        return self.has(f"{name}.json")

    def write_json(self, name: str, content: Any) -> None:
        self.create(
            f"{name}.json",
            lambda path: SharedPath(self.spark, path).write_text(json.dumps(content)),
        )

    def read_json(self, name: str) -> Any:
        return json.loads(SharedPath(self.spark, self.path(f"{name}.json")).read_text())


class ResumableOutputs(Outputs):
    """An output directory that lets a long-running job resume after a restart.

    The ``run.json`` manifest records the job name, its ``settings`` and a fingerprint of its ``input_tables``.
    A previously used directory is accepted only if all three match, so outputs of different runs never mix.
    Each output is written atomically, and existing outputs are reused instead of recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        job: str,
        data_dir: str,
        input_tables: Sequence[str],
        settings: object = None,
    ):
        super().__init__(spark, output_dir, job, reopen=True)
        manifest = {
            "job": job,
            "settings": repr(settings),
            "inputs": fingerprint_tables(spark, data_dir, *input_tables),
        }
        if all(
            name.startswith(STAGING_PREFIX)
            for name in SharedPath(spark, self.folder).children()
        ):
            self.write_json("run", manifest)
        stored_manifest = self.read_json("run") if self.has_json("run") else {}
        if mismatched_keys := [
            key for key in manifest if stored_manifest.get(key) != manifest[key]
        ]:
            reason = f"its run differs in: {', '.join(mismatched_keys)}"
            raise FileExistsError(
                f"{job} needs a new or empty output folder, not {self.folder}; {reason}"
            )

    def create(self, name: str, write_fn: Callable[[str], object]) -> None:
        created = SharedPath(self.spark, self.path(name)).create_once(write_fn)
        logger.info(
            "wrote %s" if created else "kept %s from an earlier start", self.path(name)
        )
