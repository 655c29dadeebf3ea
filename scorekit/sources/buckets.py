"""Parquet directories bucketed by a key, so that aggregations and joins on that key avoid a shuffle."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.sql import quote_identifier
from scorekit.runtime.files import SharedPath


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec: rows are hash-partitioned by ``key`` into ``count`` files per directory.

    Spark keeps bucketing metadata only in its catalog. The tables registered there are external: they point to
    the directories, and any session can recreate them.
    """

    key: str
    count: int

    @classmethod
    def of(cls, spark: SparkSession, key: str, count: int | None = None) -> "Buckets":
        """Create a bucketing spec. ``count`` defaults to the session's number of shuffle partitions."""
        return cls(key, count or int(spark.conf.get("spark.sql.shuffle.partitions")))

    def write(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        table = f"scorekit_{uuid4().hex}"
        writer = (
            df.repartition(self.count, quote_identifier(self.key))
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(table, "parquet", path=SharedPath(spark, path).qualified())
        spark.sql(f"DROP TABLE {table}")

    def read(
        self, spark: SparkSession, root: str, paths: Sequence[str], schema_ddl: str
    ) -> DataFrame:
        """Read the bucketed directories ``paths`` under ``root``, using the schema ``schema_ddl``.

        Each task reads one bucket across all directories, so rows with the same key are co-located. The added
        ``folder_no`` column is the 1-based index of each row's directory in ``paths``.
        """
        table = f"scorekit_{_digest(root, schema_ddl, self)}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}, bucket_folder STRING) USING parquet
                PARTITIONED BY (bucket_folder) CLUSTERED BY ({quote_identifier(self.key)}) SORTED BY ({quote_identifier(self.key)})
                INTO {self.count} BUCKETS {_location_clause(spark, root)}"""
        )
        if paths:
            partition_specs = (
                f"PARTITION (bucket_folder = '{_digest(path)}') {_location_clause(spark, path)}"
                for path in paths
            )
            spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        spark.catalog.refreshTable(table)
        digests = list(map(_digest, paths))
        df = spark.table(table).where(F.col("bucket_folder").isin(digests))
        folder_no = F.array_position(
            F.lit(digests).cast("array<string>"), F.col("bucket_folder")
        )
        return df.withColumn("folder_no", folder_no).drop("bucket_folder")


def _digest(*values: object) -> str:
    return sha256(repr(values).encode()).hexdigest()[:32]


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = re.sub(r"['\\{]", r"\\\g<0>", SharedPath(spark, path).qualified())
    return f"LOCATION '{escaped}'"
