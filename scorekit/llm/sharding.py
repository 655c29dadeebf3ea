"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only Spark SQL functions.

A key's shard is computed from the key and the shard count, without a lookup table. When
shards are added, a row either keeps its shard or moves to one of the new shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.sql import quote_identifier, quote_identifiers
from scorekit.llm.rows import pack_row, unpack_row
from scorekit.runtime.workspace import broadcast_if_small

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

# A key jumps ln(shards) times on average. The probability of 128 jumps is below 1e-50 at any shard count.
_MAX_JUMPS = 128
_LOW_HALF = 2**32 - 1


def _advance_lcg(state: Column) -> Column:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2**64 in 32-bit halves, because Spark raises on overflow."""
    factor_low = (_MULTIPLIER + 2**31) % 2**32 - 2**31
    factor_high = (_MULTIPLIER - factor_low) >> 32
    low = state.bitwiseAND(_LOW_HALF)
    high = F.shiftright(state, 32)
    product = low * factor_low + 1
    cross_terms = (high * factor_low).bitwiseAND(_LOW_HALF) + (
        low * factor_high
    ).bitwiseAND(_LOW_HALF)
    return F.shiftleft(F.shiftright(product, 32) + cross_terms, 32).bitwiseOR(
        product.bitwiseAND(_LOW_HALF)
    )


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the 0-based shard for a 64-bit ``key``, matching the published algorithm."""
    if not 0 < n_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {n_shards}"
        )

    def make_acc(state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        scale = F.lit(2.0**31) / (F.shiftrightunsigned(acc["state"], 33) + 1)
        next_acc = make_acc(
            _advance_lcg(acc["state"]),
            acc["target"],
            ((acc["target"] + 1) * scale).cast("long"),
        )
        return F.when(acc["target"] < n_shards, next_acc).otherwise(acc)

    zero = F.lit(0).cast("long")
    steps = F.array_repeat(zero, min(n_shards, _MAX_JUMPS))
    return F.aggregate(
        steps, make_acc(_advance_lcg(key.cast("long")), zero, zero), jump
    )["shard"].cast("int")


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for a key of any type, including null. Keys are hashed as strings, so 7 and 7L match."""
    return jump_hash(F.xxhash64(key.cast("string")), n_shards)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    salt: Sequence[str] = (),
    section_bits: int = 10,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index within the shard.

    Slots are ordered by a second hash of the key, which randomises row order. They are numbered in
    ``2 ** section_bits`` sections per shard, so no task sorts a whole shard; the result does not depend
    on the section count. Rows with equal keys, including null, get adjacent slots in one shard.
    For skewed keys, pass columns that distinguish their rows as ``salt`` to spread out their slots.
    """
    key_column = F.col(quote_identifier(key))
    position = F.xxhash64(
        key_column.cast("string"), F.lit("slot"), *quote_identifiers(salt)
    )
    section = F.shiftright(position, 64 - section_bits)
    packed = pack_row(
        df,
        shard=shard_for_key(key_column, n_shards),
        section=section,
        position=position,
    )
    shard_window = Window.partitionBy("shard").orderBy("section")
    section_offsets = (
        packed.groupBy("shard", "section")
        .count()
        .select(
            "shard",
            "section",
            (F.sum("count").over(shard_window) - F.col("count")).alias("first_slot"),
        )
    )
    section_window = Window.partitionBy("shard", "section").orderBy("position")
    slot = F.col("first_slot") + F.row_number().over(section_window) - 1
    joined = packed.join(broadcast_if_small(section_offsets), ["shard", "section"])
    return unpack_row(joined, shard=F.col("shard"), slot=slot)


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    key: str = "doc_id",
    salt: Sequence[str] = (),
) -> None:
    """Write the rows and their slots to a new Parquet directory, partitioned by shard."""
    assigned = assign_shards(df, n_shards, key, salt).repartitionByRange(
        "shard", "slot"
    )
    assigned.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
