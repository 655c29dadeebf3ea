"""Tests for the corpus jobs on a sample corpus and on empty tables."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from scorekit.llm import jobs, jobs_sql
from tests.llm.corpora import collect_sorted_by_id
from tests.support import read_pandas, run_sql

EXPECTED_SCHEMAS = {
    jobs.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,accepted:boolean",
    jobs.jaccard_join: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    jobs.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    jobs.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.retrieval_packing: (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
        "sequence_id:bigint,offset:bigint"
    ),
    jobs.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double,bits_per_byte:double"
    ),
    jobs.substring_dedup: (
        "doc_id:bigint,has_repeats:boolean,removed_chars:bigint,"
        "removed:array<struct<start:bigint,end:bigint>>,text:string"
    ),
    jobs.benchmark_contamination: "doc_id:bigint,contaminated:boolean,containment:double,item_ids:array<bigint>",
    jobs.jump_sharding: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.centroid_clusters: (
        "vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,centroid_sha256:string"
    ),
    jobs.ranked_search: "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
    jobs.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}


def run_and_join_documents(job, spark, data_dir):
    documents = read_pandas(data_dir, "documents")
    result = job(spark, data_dir).toArrow().to_pandas()
    assert set(result["doc_id"]) == set(documents["doc_id"])
    return result.merge(documents, on="doc_id")


def hash_buckets(df, n_buckets: int):
    return df["doc_id"].map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_buckets)


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, tiny_dir, tmp_path, job
):
    for name in ("documents", "embeddings", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result = job(spark, str(tmp_path))
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.jaccard_join, jobs_sql.JACCARD_COMPONENTS_SQL),
        (jobs.benchmark_contamination, jobs_sql.CONTAINED_ITEMS_SQL),
        (jobs.centroid_clusters, jobs_sql.CLUSTER_ASSIGNMENTS_SQL),
        (jobs.ranked_search, jobs_sql.TOP_DOCUMENTS_SQL),
    ],
    ids=[
        "jaccard_join",
        "benchmark_contamination",
        "centroid_clusters",
        "ranked_search",
    ],
)
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    actual = job(spark, small_dir).toArrow()
    expected = run_sql(sql, small_dir)
    assert sorted(actual.to_pylist(), key=str) == sorted(expected.to_pylist(), key=str)


def test_language_id_accuracy_on_held_out_set(spark, small_dir):
    df = run_and_join_documents(jobs.language_id, spark, small_dir)
    assert df["held_out"].equals(hash_buckets(df, 5) == 0)
    assert (df["lang_pred"] == df["lang"])[df["held_out"]].mean() > 0.98
    assert df["accepted"].mean() > 0.99


def test_quality_per_class_recall_on_held_out_set(spark, small_dir):
    df = run_and_join_documents(jobs.quality_scores, spark, small_dir)
    assert df["held_out"].equals(hash_buckets(df, 5) == 0)
    assert (df["predicted"] == (df["score"] >= 0.3)).all()
    held_out = df[df["held_out"]].merge(read_pandas(small_dir, "labels"))
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() > 0.8


def test_toxicity_per_class_recall_on_held_out_set(spark, medium_dir):
    df = run_and_join_documents(jobs.toxicity_scores, spark, medium_dir)
    assert df["held_out"].equals(hash_buckets(df, 3) == 1)
    assert (df["predicted"] == (df["score"] >= 0.7)).all()
    held_out = df[df["held_out"]].merge(read_pandas(medium_dir, "labels"))
    clean_recall, toxic_recall = (
        (held_out["predicted"] == held_out["toxic"]).groupby(held_out["toxic"]).mean()
    )
    assert clean_recall > 0.99 and toxic_recall > 0.9


@pytest.mark.parametrize(
    ("job", "table", "label", "fold"),
    [
        (jobs.language_id, "documents", "lang", (5, 0)),
        (jobs.quality_scores, "labels", "quality", (5, 0)),
        (jobs.toxicity_scores, "labels", "toxic", (3, 1)),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tiny_dir, tmp_path, job, table, label, fold
):
    tables = {name: read_pandas(tiny_dir, name) for name in ("documents", "labels")}
    is_held_out = hash_buckets(tables[table], fold[0]) == fold[1]
    tables[table].loc[is_held_out, label] = (
        "xx" if label == "lang" else 1 - tables[table][label]
    )
    for name, df in tables.items():
        df.to_parquet(tmp_path / f"{name}.parquet")
    assert collect_sorted_by_id(job(spark, str(tmp_path))) == collect_sorted_by_id(
        job(spark, tiny_dir)
    )


def test_token_counts_match_reference_tokenizer(spark, tiny_dir):
    df = run_and_join_documents(jobs.token_counts, spark, tiny_dir)
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    assert df["n_tokens"].tolist() == [
        len(tokenizer.encode(text)) for text in df["text"]
    ]
    assert df["over_limit"].equals(df["n_tokens"] > 1024)


def test_packing_has_correct_checksums_and_minimal_padding(spark, tiny_dir):
    pieces = run_and_join_documents(jobs.retrieval_packing, spark, tiny_dir)
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("word_bpe_49k.json"))
    for piece in pieces.itertuples():
        token_ids = np.array(
            [*tokenizer.encode(piece.text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() == 2048 and (sequence_lengths < 2048).sum() <= 1


def test_context_mixing_is_competitive_with_unigram_baseline_on_held_out_set(
    spark, small_dir
):
    df = run_and_join_documents(jobs.language_model_scores, spark, small_dir)
    assert df["held_out"].equals(hash_buckets(df, 7) == 2)
    training = df[~df["held_out"]]
    held_out = df[df["held_out"]]
    assert (df["train_tokens"] == training["n_tokens"].sum()).all()
    assert training["n_known"].equals(training["n_tokens"])
    assert held_out["n_known"].sum() < held_out["n_tokens"].sum()
    assert 1.2 * held_out["base_score"].sum() < held_out["score"].sum() < 0


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = read_pandas(data_dir, "embeddings")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.stack(embeddings["embedding"]).astype(float)
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)[ids % 20 == 0]
    expected = {
        (query, ids[i])
        for query, row in zip(ids[ids % 20 == 0], scores)
        for i in np.argsort(-row)[:20]
    }
    actual = (
        jobs.nearest_neighbours(spark, data_dir).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(map(tuple, actual))
    ) >= 0.9 * len(expected)
