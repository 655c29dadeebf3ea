"""An append-only table with one partition per named delivery, which makes writes idempotent."""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorekit.runtime.files import SharedPath, join_path
from scorekit.sources.tables import escape_glob

DELIVERY = "delivery"


class DeliveryTable:
    """A standard partitioned Parquet table, stored as ``delivery=<name>`` directories under ``table_dir``.

    Each partition is written atomically and is immutable afterwards.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark, self.folder = spark, str(table_dir)

    def names(self) -> list[str]:
        entries = (
            entry.partition("=")
            for entry in SharedPath(self.spark, self.folder).children()
        )
        return sorted(
            unquote(name) for column, _, name in entries if column == DELIVERY
        )

    def path(self, name: str) -> str:
        if not name:
            raise ValueError("a delivery needs a name")
        escaped = re.sub(
            r"[^\w.\x80-\U0010ffff-]", lambda match: f"%{ord(match[0]):02X}", name
        )
        return join_path(self.folder, f"{DELIVERY}={escaped}")

    def add(self, name: str, df: DataFrame) -> bool:
        """Write a delivery's partition. Return False without evaluating ``df`` if it already exists."""
        return self.create(name, df.write.parquet)

    def create(self, name: str, write_fn: Callable[[str], object]) -> bool:
        """Like :meth:`add`, but call ``write_fn`` with the directory to write the delivery to."""
        return SharedPath(self.spark, self.path(name)).create_once(write_fn)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows with their ``delivery`` column. Pass the data columns' ``schema`` to skip schema inference."""
        pattern = escape_glob(self.folder)
        data_schema = schema or self.spark.read.parquet(pattern).drop(DELIVERY).schema
        return self.spark.read.schema(
            StructType([*data_schema]).add(DELIVERY, "string")
        ).parquet(pattern)
