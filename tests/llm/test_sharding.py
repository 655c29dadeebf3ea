import random

import pytest
from pyspark.sql import functions as F

from scorekit.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, with_clashing_columns
from tests.support import assert_same_rows, make_df, physical_plan


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    result_df = make_df(spark, key=keys).select(
        "key", *(jump_hash(F.col("key"), n) for n in shard_counts)
    )
    for key, *shards in result_df.collect():
        assert shards == [reference_jump_hash(key, n) for n in shard_counts]


def test_adding_shards_keeps_balance_and_moves_keys_only_to_new_shards(spark):
    shard_cols = [
        shard_for_key(F.col("id"), n).alias(name)
        for name, n in (("before", 8), ("after", 10))
    ]
    assignments = spark.range(20_000).select(*shard_cols).toPandas()
    moved = assignments[assignments["before"] != assignments["after"]]
    assert set(moved["after"]) == {8, 9}
    assert assignments["after"].value_counts().between(1850, 2150).all()


def test_slots_are_contiguous_and_depend_only_on_keys(spark):
    assigned_df = assign_shards(spark.range(3000), 7, key="id")
    for _, slots in assigned_df.toPandas().groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert_same_rows(
        assign_shards(spark.range(3000).repartition(5), 7, key="id", section_bits=2),
        assigned_df,
    )
    assert not any(
        keyword in physical_plan(assigned_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_salting_spreads_hot_key_within_a_single_shard(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS source")
    hot_key_rows = (
        assign_shards(df, 2, key="source", salt=["id"]).where("source = -1").toPandas()
    )
    assert hot_key_rows["shard"].nunique() == 1 and hot_key_rows["slot"].is_unique
    assert hot_key_rows["slot"].max() - hot_key_rows["slot"].min() > 1.5 * len(
        hot_key_rows
    )


def test_writes_null_and_duplicate_keys_and_preserves_other_columns(spark, tmp_path):
    ids = [None, None, 4, 4, 4, *range(10, 5 + len(EDGE_CASE_TEXTS))]
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_TEXTS, ids))
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        written_df.drop("shard", "slot").exceptAll(docs.drop("shard", "slot")).isEmpty()
    )
    assert written_df.select("shard", "slot").distinct().count() == len(ids)
    assert written_df.select("doc_id", "shard").distinct().count() == len(set(ids))


def test_jump_hash_rejects_zero_shards():
    with pytest.raises(ValueError):
        jump_hash(None, 0)
