"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero for texts of very different lengths. Items are therefore
partitioned by size (Zhu et al., 2016), and each partition is compared with overlapping document windows
twice as long as its largest item. Containment then implies a lower bound on similarity, which determines
how many hashes must match. Every candidate is verified against all shingles of its document.
Items shorter than a shingle are looked up among the document's n-grams of the same length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.id_lists import IdList
from scorekit.llm.punctuation import segment_unspaced_scripts, normalize_punctuation
from scorekit.llm.tasks import (
    Columns,
    BroadcastModel,
    select_docs_with_id,
    scan_texts,
    to_valid_utf8,
)
from scorekit.llm.texts import (
    SPLIT_ON_PUNCTUATION,
    Shingles,
    Texts,
    Words,
    hash_uint64,
    sorted_unique_per_sequence,
)
from scorekit.runtime.workspace import checkpoint

_MATCH_FIELDS = "doc_id long, item_id long, shared_shingles long, containment double"
_FILTER_MASK = (1 << 22) - 1
_MAX_INITIAL_BLOCK_SIZE = 16

# Per-item index overhead, excluding shingles, in equivalent bytes of text.
_ITEM_OVERHEAD = 512


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for the containment search.

    A document contains an item if it has at least a ``threshold`` fraction of the item's ``width``-word shingles.
    With enough ``n_hashes``, the false negative rate for an item that appears contiguously is below
    ``miss_rate``. Items are broadcast in slices of about ``slice_bytes``, with one scan per slice.
    """

    width: int = 5
    threshold: float = 0.8
    n_hashes: int = 96
    miss_rate: float = 1e-6
    slice_bytes: int = 32 << 20

    def shingles(self, texts: Texts) -> Shingles:
        return _tokenize_words(texts).hashed().shingles(self.width)

    def agreements_needed(self, item_size: int, window_size: int) -> int:
        """Return the highest number of matching hashes that can be required without exceeding ``miss_rate``."""
        min_shared = self.threshold * item_size
        n = self.n_hashes
        similarity = min_shared / (item_size + window_size - min_shared)
        probabilities = [
            comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(n)
        ]
        return max(int(np.searchsorted(np.cumsum(probabilities), self.miss_rate)), 1)


def _tokenize_words(texts: Texts) -> Words:
    return (
        segment_unspaced_scripts(normalize_punctuation(texts))
        .lower()
        .words(SPLIT_ON_PUNCTUATION)
    )


class ShortItemIndex:
    """Exact-match hash index for items of exactly ``width`` words."""

    def __init__(self, items: pa.Table, width: int):
        hashes = (
            _tokenize_words(Texts.of(items["text"])).hashed().shingles(width).hashes
        )
        self._width, self._hashes = width, np.sort(hashes)
        self._ids = items["item_id"].combine_chunks().take(np.argsort(hashes))

    def search(self, ids: np.ndarray, texts: Texts) -> Columns:
        """Return the matches in a batch of documents."""
        shingles = _tokenize_words(texts).hashed().shingles(self._width)
        indices = np.searchsorted(self._hashes, shingles.hashes)
        hits = self._hashes.take(indices, mode="clip") == shingles.hashes
        rows, starts = np.divmod(
            np.unique(ragged.segment_ids(shingles.offsets)[hits] << 32 | indices[hits]),
            1 << 32,
        )
        n_items = np.searchsorted(self._hashes, self._hashes[starts], "right") - starts
        return {
            "doc_id": np.repeat(ids[rows], n_items),
            "item_id": self._ids.take(ragged.concat_ranges(starts, n_items)),
            "shared_shingles": np.ones(n_items.sum(), np.int64),
            "containment": np.ones(n_items.sum()),
        }


class ItemIndex:
    """Index of item shingle sets and MinHash signatures. Level ``p`` holds items of up to ``2 ** p`` shingles."""

    def __init__(self, items: pa.Table, settings: ContainmentSettings):
        self._settings = settings
        shingles = settings.shingles(Texts.of(items["text"]))
        self._shingles, offsets = sorted_unique_per_sequence(
            shingles.hashes, shingles.offsets
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        self._ids = items["item_id"].combine_chunks().take(non_empty)
        self._starts = offsets[non_empty]
        self._sizes = np.diff(offsets)[non_empty]

        levels = np.ceil(np.log2(self._sizes)).astype(np.int64)
        self._levels = np.unique(levels).tolist()
        self._needed = np.zeros(len(levels), np.int64)
        for level in self._levels:
            min_size = int(self._sizes[levels == level].min())
            self._needed[levels == level] = settings.agreements_needed(
                min_size, 2 << level
            )

        self._multipliers = (
            hash_uint64(np.arange(settings.n_hashes, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        self._may_match = np.zeros(_FILTER_MASK + 1, bool)
        self._tables = []
        for multiplier in self._multipliers:
            minhashes = np.minimum.reduceat(
                self._shingles.astype(np.uint32) * multiplier, self._starts
            )
            self._may_match[minhashes & _FILTER_MASK] = True
            keys = levels << 32 | minhashes
            self._tables.append((np.sort(keys), np.argsort(keys).astype(np.int32)))

    def search(self, ids: np.ndarray, texts: Texts) -> Columns:
        """Return the verified matches in a batch of documents."""
        shingles = self._settings.shingles(texts)
        pairs = np.concatenate([np.zeros(0, np.int64), *self._agreeing_pairs(shingles)])
        pairs, match_counts = np.unique(pairs, return_counts=True)
        rows, items = np.divmod(
            pairs[match_counts >= self._needed[pairs & 0xFFFFFFFF]], 1 << 32
        )
        shared_counts = np.zeros(len(rows), np.int64)
        for row in np.unique(rows):
            doc_slice = slice(*np.searchsorted(rows, [row, row + 1]))
            doc_shingles = shingles.hashes[
                shingles.offsets[row] : shingles.offsets[row + 1]
            ]
            shared_counts[doc_slice] = self._count_shared(
                items[doc_slice], doc_shingles
            )
        containment = shared_counts / self._sizes[items]
        verified = containment >= self._settings.threshold
        return {
            "doc_id": ids[rows[verified]],
            "item_id": self._ids.take(items[verified]),
            "shared_shingles": shared_counts[verified],
            "containment": containment[verified],
        }

    def _count_shared(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        sizes = self._sizes[items]
        is_shared = np.isin(
            self._shingles[ragged.concat_ranges(self._starts[items], sizes)],
            doc_shingles,
        )
        return ragged.sums(is_shared.astype(np.int64), ragged.lengths_to_offsets(sizes))

    def _agreeing_pairs(self, shingles: Shingles) -> Iterator[np.ndarray]:
        """For each hash function, yield the (document, item) pairs whose MinHash matches in any window."""
        if not self._levels:
            return
        windows = _Windows(shingles, self._levels)
        for multiplier, (keys, items) in zip(self._multipliers, self._tables):
            minhashes = windows.minima(multiplier)
            hits = np.flatnonzero(self._may_match.take(minhashes & _FILTER_MASK))
            query_keys = windows.levels[hits] << 32 | minhashes[hits]
            starts = np.searchsorted(keys, query_keys)
            n_items = np.searchsorted(keys, query_keys, "right") - starts
            yield np.unique(
                np.repeat(windows.rows[hits], n_items) << 32
                | items[ragged.concat_ranges(starts, n_items)]
            )


class _Windows:
    """Multi-level sliding windows over a batch. A level ``p`` window spans two adjacent blocks of ``2 ** p`` shingles.

    Every second window is a block of the next level, so only the lowest level reads the shingles.
    """

    def __init__(self, shingles: Shingles, levels: list[int]):
        block_size = min(1 << levels[0], _MAX_INITIAL_BLOCK_SIZE)
        counts = -(-np.diff(shingles.offsets) // block_size)
        rows = ragged.segment_ids(ragged.lengths_to_offsets(counts))
        block_indices = ragged.concat_ranges(np.zeros_like(counts), counts)
        positions = (
            shingles.offsets[rows]
            + block_size * block_indices
            + np.arange(block_size)[:, None]
        )
        self._blocks = shingles.hashes.astype(np.uint32)[
            np.minimum(positions, shingles.offsets[rows + 1] - 1)
        ]

        self._steps, rows_by_level = [], []
        for level in range(block_size.bit_length() - 1, levels[-1] + 1):
            next_indices = np.arange(len(rows))
            next_indices[:-1] += rows[1:] == rows[:-1]
            even_indices = np.flatnonzero(block_indices % 2 == 0)
            self._steps.append((level in levels, next_indices, even_indices))
            if level in levels:
                rows_by_level.append(rows)
            rows = rows[even_indices]
            block_indices = block_indices[even_indices] // 2
        self.rows = np.concatenate(rows_by_level)
        self.levels = np.repeat(levels, list(map(len, rows_by_level)))

    def minima(self, multiplier: np.uint32) -> np.ndarray:
        block_minima = (self._blocks * multiplier).min(axis=0)
        minima_by_level = []
        for include_level, next_indices, even_indices in self._steps:
            window_minima = np.minimum(block_minima, block_minima[next_indices])
            if include_level:
                minima_by_level.append(window_minima)
            block_minima = window_minima[even_indices]
        return np.concatenate(minima_by_level)


def _build_item_indexes(
    items: pa.Table, settings: ContainmentSettings
) -> list[ItemIndex | ShortItemIndex]:
    """Build a MinHash index for items with a full shingle, plus an exact-match index per shorter word count."""
    n_words = _tokenize_words(Texts.of(items["text"])).counts
    short_indexes = (
        ShortItemIndex(items.filter(n_words == n), n)
        for n in range(1, settings.width)
        if n in n_words
    )
    return [
        ItemIndex(items.filter(n_words >= settings.width), settings),
        *short_indexes,
    ]


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8().alias("text")
    ).distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``shared_shingles`` and ``containment`` for each item found in a document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching is case-insensitive, and words are split on Unicode
    punctuation, symbols and whitespace. In scripts without spaces, such as Chinese, each character is a word. An item
    shorter than a shingle matches any document that contains its words consecutively. Null texts and texts
    without words never match. Documents with a null id are skipped. Items are deduplicated, but duplicate
    documents match once per row.
    """
    items = _distinct_items(benchmark)
    estimated_bytes = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 1
    )
    n_slices = ceil(estimated_bytes / settings.slice_bytes)
    item_slice_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_slices))

    def search_slice(slice_id: int) -> DataFrame:
        slice_items = items.where(
            F.col("text").isNotNull() & (item_slice_id == slice_id)
        )
        indexes = BroadcastModel(
            docs.sparkSession, _build_item_indexes(slice_items.toArrow(), settings)
        )

        def search(batches: Iterator[tuple[np.ndarray, Texts]]) -> Iterator[Columns]:
            return (
                index.search(ids, texts)
                for ids, texts in batches
                for index in indexes.value
            )

        matches = checkpoint(scan_texts(docs, search, _MATCH_FIELDS))
        indexes.release()
        return matches

    return reduce(DataFrame.union, map(search_slice, range(n_slices)))


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return the ``contaminated`` flag, maximum ``containment`` and matched ``item_ids`` for each row with an id."""
    grouped_matches = find_contamination(docs, benchmark, settings).groupBy("doc_id")
    by_document = grouped_matches.agg(
        F.max("containment").alias("best"), F.collect_set("item_id").alias("items")
    )
    return (
        select_docs_with_id(docs)
        .join(by_document, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(best, 0D) AS containment",
            "coalesce(sort_array(items), array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows whose id is reported by :func:`find_contamination`. Rows with a null id are kept.

    Removing common lines from a document can push an item below the threshold even though its question
    remains. If the unmodified ``originals`` are provided, a row is also dropped when its original contained
    an item and the row still shares a shingle with that item.
    """
    contaminated_ids = find_contamination(docs, benchmark, settings).select("doc_id")
    if originals is not None:
        original_matches = find_contamination(originals, benchmark, settings)
        contaminated_ids = contaminated_ids.union(
            _find_residual_contamination(docs, original_matches, benchmark, settings)
        )
    return IdList(contaminated_ids.distinct()).exclude(docs)


def _find_residual_contamination(
    docs: DataFrame,
    matches: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings,
) -> DataFrame:
    """Return the ``doc_id`` of each match whose document in ``docs`` still shares a shingle with the item."""

    def has_shared_shingle(texts: pa.Array, items: pa.Array) -> pa.Array:
        pairs = (
            settings.shingles(Texts.of([text.as_py(), item.as_py()]))
            for text, item in zip(texts, items)
        )
        return pa.array(
            [
                np.isin(*np.split(pair.hashes, pair.offsets[1:2])).any()
                for pair in pairs
            ],
            pa.bool_(),
        )

    items = _distinct_items(benchmark).toDF("id", "item")
    candidates = IdList(matches.select("doc_id", "item_id").distinct())
    pairs = (
        candidates.keep(select_docs_with_id(docs))
        .join(candidates.rows, "doc_id")
        .join(items, F.expr("item_id <=> id"))
    )
    return pairs.where(
        F.arrow_udf(has_shared_shingle, "boolean")("text", "item")
    ).select("doc_id")
