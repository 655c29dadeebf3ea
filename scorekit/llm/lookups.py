"""Sharded lookups for models too large to broadcast, with key salting to handle skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.runtime.workspace import broadcast_if_small


def query_shards(
    shards: DataFrame,
    queries: DataFrame,
    shard_key: str,
    lookup_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_task: int,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Cogroup ``shards`` and ``queries`` on ``shard_key`` and apply ``lookup_fn``, producing rows of ``schema``.

    Queries are salted by a hash of ``salt_cols`` into groups of about ``rows_per_task`` rows, and the shard is
    replicated to each group. A missing shard is passed as an empty table. ``queries`` is read twice, so it
    should be materialized.
    """
    salt_counts = broadcast_if_small(
        queries.groupBy(shard_key).agg(
            F.ceil(F.count("*") / rows_per_task).alias("part")
        )
    )
    salted = queries.join(salt_counts, shard_key).withColumn(
        "part", F.pmod(F.xxhash64(*salt_cols), F.col("part"))
    )
    replicated = shards.join(salt_counts, shard_key).withColumn(
        "part", F.expr("explode(sequence(0L, part - 1))")
    )
    replicated, salted = (
        df.toDF(*df.columns).groupBy(shard_key, "part") for df in (replicated, salted)
    )
    return replicated.cogroup(salted).applyInArrow(lookup_fn, schema)
