"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.sql import lookup
from scorekit.llm.clustering import Clusters, ClusterSettings
from scorekit.llm.decontamination import contamination_report
from scorekit.llm.jaccard import jaccard_components
from scorekit.llm.language import LanguageIdentifier
from scorekit.llm.language_model import ContextMixingModel
from scorekit.llm.neighbours import VectorIndex
from scorekit.llm.packing import PackingSettings, pack_sequences, explode_pieces
from scorekit.llm.quality import QualityClassifier
from scorekit.llm.ranked_search import IndexSettings, LexicalIndex
from scorekit.llm.repeats import remove_duplicate_substrings
from scorekit.llm.sharding import assign_shards, shard_for_key
from scorekit.llm.tokens import count_tokens
from scorekit.llm.toxicity import ToxicityModel, ToxicitySettings
from scorekit.llm.unigram import UnigramModel
from scorekit.runtime.files import join_path
from scorekit.runtime.workspace import ScratchTable, broadcast_if_small
from scorekit.sources.tables import load_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
N_NEIGHBOURS = 20
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING = PackingSettings(end_id=1, window=2048)
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUALITY_CUTOFF = 0.3
N_SEARCH_RESULTS = 50
TOXICITY_CUTOFF = 0.7


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return join_path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of a row's id assigns it to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the labels of four of five folds."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(5, 0)
    )
    model = LanguageIdentifier.fit(docs.where("NOT held_out"))
    return model.transform(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_components(
        load_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those with over 1024 tokens."""
    docs = load_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the top 20 neighbours by inner product for every twentieth id."""
    vectors = load_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.where("vec_id % 20 = 0"), N_NEIGHBOURS
    )


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and return each chunk's sequence and offset."""
    docs = load_table(spark, data_dir, "documents")
    chunks = explode_pieces(
        pack_sequences(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models, both trained on six of seven folds."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(7, 2).alias("held_out")
    )
    train_docs = docs.where("NOT held_out")
    baseline = UnigramModel.fit(train_docs)
    model = ContextMixingModel.fit(train_docs)
    scored = model.score(baseline.score(model.read(docs)))
    train_tokens = F.lit(baseline.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from every document, and report the removed spans."""
    cleaned = remove_duplicate_substrings(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.start) AS removed_chars"
    return cleaned.selectExpr(
        "doc_id", "size(removed) > 0 AS has_repeats", removed_chars, "removed", "text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which items of the ``benchmark`` table each document contains."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def jump_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards by id, and report its shard after resharding to 41."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    manifest = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = shard_for_key(F.col("doc_id"), N_SHARDS + 1)
    return assign_shards(manifest, N_SHARDS, salt=["text_crc32"]).withColumn(
        "grown_shard", grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, training on four of five folds of the ``labels`` table."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(5, 0).alias("held_out")
    )
    labels = (
        load_table(spark, data_dir, "labels")
        .where(~_in_fold(5, 0))
        .select("doc_id", "quality")
    )
    model = QualityClassifier.fit(docs.join(broadcast_if_small(labels), "doc_id"))
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int")
    return model.transform(docs).select(
        "doc_id", "held_out", "score", predicted.alias("predicted")
    )


def centroid_clusters(
    spark: SparkSession, data_dir: str, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Cluster all embeddings, and return the cluster, distance, inertia and centroid digest for each."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    clusters = Clusters.fit(vectors, settings)
    assignments = ScratchTable(clusters.transform(vectors).drop("embedding")).rows
    digest = lookup(clusters.digests, "string", "cluster")
    return clusters.with_inertia(assignments).selectExpr(
        "*", f"{digest} AS centroid_sha256"
    )


def ranked_search(
    spark: SparkSession, data_dir: str, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Index all documents, and return the top 50 matches for each item of the ``benchmark`` table."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return LexicalIndex.build(docs, settings).search(benchmark, N_SEARCH_RESULTS)


def toxicity_scores(
    spark: SparkSession, data_dir: str, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Score the toxicity of every document, training on two of three folds of the ``labels`` table."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(3, 1).alias("held_out")
    )
    model = ToxicityModel.fit(
        docs, load_table(spark, data_dir, "labels").where(~_in_fold(3, 1)), settings
    )
    predicted = (F.col("score") >= TOXICITY_CUTOFF).cast("int")
    return model.transform(docs).select(
        "doc_id", "held_out", "score", predicted.alias("predicted")
    )
