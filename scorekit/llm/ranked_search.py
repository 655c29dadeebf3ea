"""Exact top-k search over a corpus, using a K2-treap over each shard's term-document matrix.

Each matrix cell stores a term's *impact* in a document: the BM25 saturated term frequency as an integer. A
query's score is the sum of its term impacts, each weighted by corpus-wide inverse document frequency (IDF).
Shards are built within the input partitions, so texts and postings are never shuffled. Queries are
broadcast in blocks, and tasks return only hits that can still reach the final top k.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.k2_treap import TopKHits, K2Treap, compress
from scorekit.llm.pieces import pieces
from scorekit.llm.tasks import (
    Columns,
    BroadcastModel,
    map_texts,
    scan_texts,
    to_valid_utf8,
)
from scorekit.llm.texts import SPLIT_ON_NON_ALPHANUMERICS, Texts
from scorekit.runtime.workspace import Checkpoint, ScratchTable, checkpoint

# Term separators: all non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATOR = re.compile(f"[{SEPARATORS}]".encode())

_SHARD_FIELDS = (
    "n_documents long, doc_ids binary, terms string, frequencies binary, treap binary"
)
_HIT_FIELDS = "query long, doc_id long, score long"

# Limit rows per file: Spark buffers and reads many rows at once, and each shard is one large row.
_SHARDS_PER_FILE = 8
# Approximate growth factor in shard count from one searched tier to the next.
_TIER_GROWTH = 16
_N_TIERS = 6
# Number of query terms batched into one treap traversal.
_TERMS_PER_TRAVERSAL = 1024
# Per-query overhead when sizing a block, in equivalent bytes of text.
_QUERY_OVERHEAD = 64


@dataclass(frozen=True)
class IndexSettings:
    """BM25 parameters (``k1_tenths``, ``b_percent``) and the size thresholds for flushing a shard."""

    k1_tenths: int = 20
    b_percent: int = 50
    shard_postings: int = 1 << 19
    shard_documents: int = 1 << 12

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b must lie between 0 and 100 percent"
            )

    def length_norms(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return BM25 length normalisation factors in percent. Intermediate products can exceed 64 bits."""
        relative_lengths = [
            self.b_percent * length * n_documents // n_terms
            for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(relative_lengths, np.int64)

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the BM25 saturation of ``term_freqs``, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_norms)


def term_weight(frequency: int, n_documents: int) -> int:
    """Return the IDF of a term that occurs in ``frequency`` documents, in thousandths."""
    return floor(1000 * log((2 * n_documents + 2) / (2 * frequency + 1)))


@dataclass(frozen=True)
class _Postings:
    """Postings in COO format: ``terms[rows[i]]`` occurs ``repeats[i]`` times in document ``ids[columns[i]]``."""

    ids: np.ndarray
    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: Texts) -> "_Postings":
        return reduce(
            cls._extended,
            (cls._of_piece(ids, chunk) for chunk in pieces(texts, _SEPARATOR)),
        )

    @classmethod
    def _of_piece(cls, ids: np.ndarray, texts: Texts) -> "_Postings":
        words = texts.words(SPLIT_ON_NON_ALPHANUMERICS)
        terms, rows = words.distinct()
        cells, term_freqs = np.unique(
            ragged.segment_ids(words.offsets) << 32 | rows, return_counts=True
        )
        return cls(ids, terms, cells & 0xFFFFFFFF, cells >> 32, term_freqs)

    def _extended(self, next_chunk: "_Postings") -> "_Postings":
        """Merge a single text's postings with those of its next chunk."""
        merged = self.side_by_side([self, next_chunk])
        rows = np.arange(len(merged.terms))
        return _Postings(
            self.ids,
            merged.terms,
            rows,
            0 * rows,
            np.bincount(merged.rows, merged.repeats).astype(np.int64),
        )

    @classmethod
    def side_by_side(cls, parts: Sequence["_Postings"]) -> "_Postings":
        terms = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
        term_offsets = ragged.lengths_to_offsets([len(part.terms) for part in parts])
        column_offsets = ragged.lengths_to_offsets([len(part.ids) for part in parts])
        return cls(
            np.concatenate([part.ids for part in parts]),
            terms.dictionary,
            terms.indices.to_numpy()[
                np.concatenate(
                    [p.rows + offset for p, offset in zip(parts, term_offsets)]
                )
            ],
            np.concatenate(
                [part.columns + offset for part, offset in zip(parts, column_offsets)]
            ),
            np.concatenate([part.repeats for part in parts]),
        )

    def shard(self, settings: IndexSettings, n_documents: int, n_terms: int) -> Columns:
        """Build one index row. Sorting terms by document frequency leaves most of the matrix empty."""
        lengths = np.bincount(self.columns, self.repeats, len(self.ids)).astype(
            np.int64
        )
        impacts = settings.impacts(
            self.repeats,
            settings.length_norms(lengths, n_documents, n_terms)[self.columns],
        )
        doc_freqs = np.bincount(self.rows)
        by_frequency = np.argsort(-doc_freqs, kind="stable")
        by_id = np.argsort(self.ids, kind="stable")
        terms = ragged.to_lists(
            self.terms.take(by_frequency).cast(pa.string()),
            np.array([0, len(self.terms)]),
        )
        return {
            "n_documents": [np.count_nonzero(lengths)],
            "doc_ids": [self.ids[by_id].astype("<i8").tobytes()],
            "terms": pc.binary_join(terms, " "),
            "frequencies": [doc_freqs[by_frequency].astype("<u4").tobytes()],
            "treap": [
                compress(
                    np.argsort(by_frequency)[self.rows],
                    np.argsort(by_id)[self.columns],
                    impacts,
                )
            ],
        }


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries. For query ``i``, ``places[offsets[i]:offsets[i + 1]]`` indexes ``terms`` and ``weights``."""

    terms: pa.Array
    weights: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    def search(
        self, shards: Iterator[pa.RecordBatch], k: int, thresholds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top hits in a task's shards. Hits in one shard raise the pruning threshold for the next."""
        groups = [
            (group, TopKHits(k, *thresholds[:, group]))
            for group in ragged.batch_slices(self.offsets, _TERMS_PER_TRAVERSAL)
        ]
        for ids, terms, treap_bytes in _iter_rows(shards):
            treap = K2Treap(treap_bytes.as_buffer())
            rows = _lookup_term_rows(terms, self.terms)
            for group, hits in groups:
                offsets = self.offsets[group.start : group.stop + 1]
                term_ids = self.places[offsets[0] : offsets[-1]]
                can_score = (rows[term_ids] >= 0) & (self.weights[term_ids] > 0)
                queries = ragged.segment_ids(offsets)[can_score]
                term_ids = term_ids[can_score]
                treap.search(
                    queries,
                    rows[term_ids],
                    self.weights[term_ids],
                    np.frombuffer(ids.as_buffer(), "<i8"),
                    hits,
                )
        for group, hits in groups:
            yield pa.record_batch(
                {
                    "query": group.start + hits.queries,
                    "doc_id": hits.ids,
                    "score": hits.scores,
                }
            )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns))


def _lookup_term_rows(shard_terms: pa.Scalar, query_terms: pa.Array) -> np.ndarray:
    """Return the row of each query term in a shard's matrix, or -1 if the term is absent."""
    term_ids = (
        pc.index_in(pc.split_pattern(shard_terms, " ").values, query_terms)
        .fill_null(-1)
        .to_numpy()
    )
    rows = np.full(len(query_terms), -1)
    rows[term_ids[term_ids >= 0]] = np.flatnonzero(term_ids >= 0)
    return rows


class LexicalIndex:
    """A sharded BM25 index of a corpus, stored in ``shards`` with one row per shard."""

    def __init__(self, shards: DataFrame):
        self.shards = shards
        documents_by_tier = dict(shards.groupBy("tier").sum("n_documents").collect())
        self.n_documents = sum(documents_by_tier.values())
        self._tiers = sorted(documents_by_tier, reverse=True)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        settings: IndexSettings = IndexSettings(),
        path: str | None = None,
    ) -> "LexicalIndex":
        """Index every term of every text in two scans. Pass ``path`` to persist the index for reopening.

        A term is a sequence of ASCII alphanumeric or non-ASCII characters, with A to Z lowercased.
        Rows with a null id, a null text or no terms are skipped. Duplicate rows are indexed as
        separate documents. Very long texts are processed in chunks, without truncation.
        """
        corpus_stats = (
            map_texts(docs, _sizes, "n_documents long, n_terms long").groupBy().sum()
        )
        n_documents, n_terms = corpus_stats.first()

        def build_shards(
            batches: Iterator[tuple[np.ndarray, Texts]],
        ) -> Iterator[Columns]:
            for parts in _fill_shards(
                (_Postings.of(*batch) for batch in batches), settings
            ):
                yield _Postings.side_by_side(parts).shard(
                    settings, n_documents, n_terms
                )

        # All shards in a file share a tier, so scans for other tiers can skip the file.
        tier_exprs = (
            f"int((spark_partition_id() + 1) % {_TIER_GROWTH**tier} = 0)"
            for tier in range(1, _N_TIERS)
        )
        shards = scan_texts(docs, build_shards, _SHARD_FIELDS).withColumn(
            "tier", F.expr(" + ".join(tier_exprs))
        )
        if path is None:
            return cls(ScratchTable(shards, _SHARDS_PER_FILE).rows)
        shards.write.option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        return cls(spark.read.schema(f"{_SHARD_FIELDS}, tier int").parquet(path))

    def search(self, items: DataFrame, k: int, block_bytes: int = 4 << 20) -> DataFrame:
        """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents.

        Only positive scores are returned, and ties go to the smaller ``doc_id``. ``items`` must have ``item_id``
        and ``text``. Rows with the same id, including null, form a single query whose terms are
        deduplicated. Items without terms return no hits. Items are broadcast in blocks of about
        ``block_bytes`` of text, and each block reads the index once.
        """
        if k < 1:
            raise ValueError("a search must return at least one document")
        lowercased = F.translate(
            to_valid_utf8(), string.ascii_uppercase, string.ascii_lowercase
        )
        term = F.explode(
            F.regexp_extract_all(lowercased, F.lit(f"[^{SEPARATORS}]+"), 0)
        )
        query_terms = Checkpoint(items.select("item_id", term.alias("term")).distinct())
        total_bytes = F.sum(
            F.octet_length("term") + 1
        ) + _QUERY_OVERHEAD * F.count_distinct("item_id")
        n_blocks = ceil(
            (query_terms.rows.agg(total_bytes).first()[0] or 1) / block_bytes
        )
        block_id = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
        ranked = [
            self._search_block(query_terms.rows.where(block_id == block), k)
            for block in range(n_blocks)
        ]
        query_terms.drop()
        return reduce(DataFrame.union, ranked)

    def _search_block(self, query_terms: DataFrame, k: int) -> DataFrame:
        """Search progressively larger shard tiers, pruning hits that cannot beat the current top ``k``."""
        spark = query_terms.sparkSession
        items = (
            query_terms.groupBy("item_id")
            .agg(F.collect_list("term").alias("terms"))
            .toArrow()
        )
        terms = items["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        offsets = ragged.lengths_to_offsets(terms.value_lengths().to_numpy())
        weights = self._weights(encoded.dictionary)
        block = BroadcastModel(
            spark,
            _QueryBlock(
                encoded.dictionary, weights, encoded.indices.to_numpy(), offsets
            ),
        )

        top_k = Checkpoint(
            _select_top_k(spark.createDataFrame([], _HIT_FIELDS).limit(0), k)
        )
        for tier in self._tiers:
            thresholds = np.zeros((2, len(items)), np.int64)
            for query, *kth_hit in (
                top_k.rows.where(f"rank = {k}")
                .select("query", "score", "doc_id")
                .collect()
            ):
                thresholds[:, query] = kth_hit
            shards = self.shards.where(f"tier = {tier}").select(
                "doc_ids", "terms", "treap"
            )
            hits = shards.mapInArrow(
                lambda batches, thresholds=thresholds: block.value.search(
                    batches, k, thresholds
                ),
                _HIT_FIELDS,
            )
            top_k, previous_top_k = (
                Checkpoint(_select_top_k(top_k.rows.drop("rank").union(hits), k)),
                top_k,
            )
            previous_top_k.drop()

        item_ids = spark.createDataFrame(
            pa.table({"query": np.arange(len(items)), "item_id": items["item_id"]})
        )
        results = checkpoint(
            top_k.rows.join(F.broadcast(item_ids), "query").select(
                "item_id", "rank", "doc_id", "score"
            )
        )
        top_k.drop()
        block.release()
        return results

    def _weights(self, terms: pa.Array) -> np.ndarray:
        """Compute each term's IDF weight from its document frequency across all shards."""
        broadcast_terms = BroadcastModel(self.shards.sparkSession, terms)

        def sum_doc_freqs(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(broadcast_terms.value), np.int64)
            for shard_terms, shard_freqs in _iter_rows(shards):
                rows = _lookup_term_rows(shard_terms, broadcast_terms.value)
                totals[rows >= 0] += np.frombuffer(shard_freqs.as_buffer(), "<u4")[
                    rows[rows >= 0]
                ]
            yield pa.record_batch(
                {"place": np.flatnonzero(totals), "frequency": totals[totals > 0]}
            )

        partial_counts = self.shards.select("terms", "frequencies").mapInArrow(
            sum_doc_freqs, "place long, frequency long"
        )
        term_ids, doc_freqs = (
            partial_counts.groupBy("place").sum("frequency").toArrow().columns
        )
        broadcast_terms.release()
        weights = np.zeros(len(terms), np.int64)
        weights[term_ids.to_numpy()] = [
            term_weight(n, self.n_documents) for n in doc_freqs.to_pylist()
        ]
        return weights


def _sizes(_: np.ndarray, texts: Texts) -> Columns:
    lengths = sum(
        chunk.words(SPLIT_ON_NON_ALPHANUMERICS).counts
        for chunk in pieces(texts, _SEPARATOR)
    )
    return {"n_documents": [np.count_nonzero(lengths)], "n_terms": [lengths.sum()]}


def _fill_shards(
    batches: Iterator[_Postings], settings: IndexSettings
) -> Iterator[list[_Postings]]:
    parts = []
    for postings in (postings for postings in batches if len(postings.rows)):
        parts.append(postings)
        n_postings = sum(len(part.rows) for part in parts)
        n_documents = sum(len(part.ids) for part in parts)
        if (
            n_postings >= settings.shard_postings
            or n_documents >= settings.shard_documents
        ):
            yield parts
            parts = []
    if parts:
        yield parts


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)
