"""Search term extraction and corpus-wide document frequencies."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.exchange import BUNDLE_SCHEMA, Exchange, coalesce_batches
from scorekit.llm.pieces import WHITESPACE, pieces
from scorekit.llm.tasks import BATCH_BYTES, Columns, BroadcastModel, map_texts
from scorekit.llm.texts import SPLIT_ON_WHITESPACE_CASED, Texts, Words
from scorekit.runtime.matrices import iter_batch_arrays, serialize_array
from scorekit.runtime.workspace import ScratchTable

_PACKED = ("keys", "lengths", "offsets", "terms", "places", "repeats", "holders")
_BLOCK_FIELDS = (
    "rows array<struct<key: long, n_bytes: long>>, n_words long, n_terms long, "
    + ", ".join(f"{name} binary" for name in _PACKED)
)
# Limit blocks per file: each block is one large row, and Spark buffers and reads many rows at once.
_BLOCKS_PER_FILE = 32


def distinct_words(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning the vocabulary, each word's index and the per-text word offsets.

    Texts are tokenized in batches, and very long texts in chunks.
    """
    vocabularies = []
    indices = []
    counts = np.zeros(len(texts), np.int64)
    for rows in ragged.batch_slices(texts.offsets, BATCH_BYTES):
        for chunk in pieces(texts[rows], WHITESPACE):
            words = chunk.words(SPLIT_ON_WHITESPACE_CASED)
            vocabulary, chunk_indices = words.distinct()
            indices.append(chunk_indices + sum(map(len, vocabularies)))
            vocabularies.append(vocabulary)
            counts[rows] += words.counts
    if len(vocabularies) == 1:
        return vocabularies[0], indices[0], ragged.lengths_to_offsets(counts)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    return (
        merged.dictionary,
        merged.indices.to_numpy()[np.concatenate(indices)],
        ragged.lengths_to_offsets(counts),
    )


def hash_terms(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique term hashes and each word's index into them.

    Words are lowercased and stripped of leading and trailing punctuation before hashing.
    """
    terms = Texts.of(pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation)))
    # Pad by one byte so that an empty last term has a valid start index.
    words = Words(
        np.append(terms.data, np.uint8(0)),
        terms.offsets[:-1],
        terms.offsets[1:],
        np.array([0, len(terms)]),
    )
    return np.unique(words.hashed().hashes.view(np.int64), return_inverse=True)


@dataclass(frozen=True)
class Postings:
    """Term postings for a block of documents, in compressed sparse row (CSR) layout.

    Document ``keys[i]`` has ``lengths[i]`` words and the postings in ``offsets[i]:offsets[i + 1]``.
    Posting ``j`` records that ``terms[places[j]]`` occurs ``repeats[j]`` times in the document.
    """

    keys: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    repeats: np.ndarray


def look_up(terms: np.ndarray, table: pa.Table) -> np.ndarray:
    """Return each term's ``frequency`` from a table sorted by ``term``, or 0 if the term is missing."""
    if not len(table):
        return np.zeros(len(terms), np.int64)
    sorted_terms = table["term"].to_numpy()
    indices = np.minimum(np.searchsorted(sorted_terms, terms), len(sorted_terms) - 1)
    return np.where(
        sorted_terms[indices] == terms, table["frequency"].to_numpy()[indices], 0
    )


class CorpusTerms:
    """Term statistics for a corpus of ``key`` and ``text`` rows, tokenized once and persisted until :meth:`drop`.

    Attributes:
        postings: Serialized arrays, with one :class:`Postings` block per row.
        sizes: The ``key`` and ``n_bytes`` of every document.
        common: Broadcast table of ``term`` and document ``frequency`` for at most ``common_terms`` of the
            most frequent terms.
        rare: Document frequencies of the remaining terms that occur in more than one document.
    """

    def __init__(self, docs: DataFrame, common_terms: int):
        keyed_df = docs.select(F.col("key").alias("doc_id"), "text")
        self._blocks = ScratchTable(
            map_texts(keyed_df, _build_postings_block, _BLOCK_FIELDS), _BLOCKS_PER_FILE
        )
        blocks_df = self._blocks.rows
        self.postings = blocks_df.select(*_PACKED[:-1])
        self.sizes = blocks_df.select(F.inline("rows"))
        totals = blocks_df.agg(
            F.sum(F.size("rows")), F.sum("n_words"), F.sum("n_terms")
        ).first()
        self.n_documents, self.n_words, n_terms = (total or 0 for total in totals)

        self._counts = ScratchTable(
            _count_shared_terms(blocks_df.select("terms", "holders"), n_terms)
        )
        counts_df = self._counts.rows
        histogram = sorted(
            counts_df.groupBy(F.length(F.bin("frequency"))).count().collect(),
            reverse=True,
        )
        n_bits, bucket_sizes = np.array(histogram, np.int64).reshape(-1, 2).T
        is_common = F.col("frequency") >= 1 << int(
            n_bits[np.cumsum(bucket_sizes) > common_terms].max(initial=0)
        )
        self.common = BroadcastModel(
            docs.sparkSession,
            counts_df.where(is_common).toArrow().sort_by("term").combine_chunks(),
        )
        self.rare = counts_df.where(~is_common)

    @property
    def mean_length(self) -> float:
        return self.n_words / self.n_documents

    def drop(self) -> None:
        self._blocks.drop()
        self._counts.drop()


def _build_postings_block(keys: np.ndarray, texts: Texts) -> Columns:
    vocabulary, word_ids, word_offsets = distinct_words(texts)
    terms, word_to_term = hash_terms(vocabulary)
    lengths = np.diff(word_offsets)
    row_starts = np.arange(len(texts) + 1) * len(terms)
    flat_indices = np.repeat(row_starts[:-1], lengths) + word_to_term[word_ids]
    flat_indices, term_freqs = np.unique(
        _downcast_integers(flat_indices), return_counts=True
    )
    offsets = np.searchsorted(flat_indices, row_starts)
    term_ids = flat_indices - np.repeat(row_starts[:-1], np.diff(offsets))
    arrays = (
        keys,
        lengths,
        offsets,
        terms,
        *map(_downcast_integers, (term_ids, term_freqs, np.bincount(term_ids))),
    )
    doc_sizes = pa.StructArray.from_arrays(
        [keys, np.diff(texts.offsets)], ["key", "n_bytes"]
    )
    counts = {"n_words": [len(word_ids)], "n_terms": [len(terms)]}
    serialized = {
        name: [serialize_array(values)] for name, values in zip(_PACKED, arrays)
    }
    return {
        "rows": ragged.to_lists(doc_sizes, np.array([0, len(doc_sizes)])),
        **counts,
        **serialized,
    }


def _downcast_integers(numbers: np.ndarray) -> np.ndarray:
    max_value = numbers.max(initial=0)
    return (
        numbers.astype(np.min_scalar_type(max_value))
        if max_value < 1 << 32
        else numbers
    )


def _count_shared_terms(vocabularies_df: DataFrame, n_terms: int) -> DataFrame:
    """Return the document ``frequency`` of each ``term`` that occurs in more than one document.

    Counts are pre-aggregated within each task before the shuffle.
    """
    exchange = Exchange(np.dtype([("term", "<i8"), ("frequency", "<i8")]), n_terms)

    def sum_by_term(counts: np.ndarray) -> np.ndarray:
        counts = counts.take(np.argsort(counts["term"]))
        starts = np.flatnonzero(ragged.run_starts(counts["term"]))
        return exchange.records(
            counts["term"][starts], np.add.reduceat(counts["frequency"], starts)
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in coalesce_batches(
            exchange.records(*vocabulary) for vocabulary in iter_batch_arrays(batches)
        ):
            yield exchange.bundles(sum_by_term(counts))

    def reduce_shared_terms(counts: np.ndarray) -> Columns:
        totals = sum_by_term(counts)
        return {
            name: totals[name][totals["frequency"] > 1] for name in totals.dtype.names
        }

    return exchange.reduce(
        vocabularies_df.mapInArrow(pre_aggregate, BUNDLE_SCHEMA),
        reduce_shared_terms,
        "term long, frequency long",
    )
