"""Pack lexically similar documents together into training sequences.

Related documents are routed to the same size-bounded shard, whose BM25 index is weighted by
corpus-wide statistics. Each sequence starts with a seed document and is filled with its top unused
neighbours in the shard. A document that overflows is split and its remainder seeds the next sequence,
so only the last sequence of a shard is padded.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm import ragged
from scorekit.llm.bm25 import Bm25Index, CorpusStatistics
from scorekit.llm.encoder import ID_TYPE, TextEncoder
from scorekit.llm.routing import route_to_shards
from scorekit.llm.tasks import BroadcastModel, select_docs_with_id, release_memory
from scorekit.llm.terms import CorpusTerms, distinct_words, look_up, hash_terms
from scorekit.llm.texts import Texts
from scorekit.llm.tokens import read_tokenizer
from scorekit.runtime.workspace import broadcast_if_small

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_FIELDS = f"sequence_id long, ids binary, pieces array<struct<{', '.join(f'{n}: long' for n in _PIECE_FIELDS)}>>"

# Per-document overhead in a shard, in bytes, excluding the text.
_DOCUMENT_OVERHEAD = 256


@dataclass(frozen=True)
class PackingSettings:
    """Sequences hold ``window`` token ids. ``end_id`` terminates each document and ``pad_id`` pads the rest.

    Each seed document uses ``query_terms`` of its words to search a shard of about ``shard_bytes`` of text.
    Frequencies are broadcast for ``common_terms`` terms and joined for all others.
    """

    end_id: int
    pad_id: int = 0
    window: int = 2048
    query_terms: int = 32
    shard_bytes: int = 6 << 20
    common_terms: int = 1 << 21


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings
) -> DataFrame:
    """Return one row per sequence with a unique ``sequence_id``, padded token ``ids`` and document ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers. A piece covers ``length`` of a document's
    ``doc_tokens`` tokens, beginning at ``start`` in the document and ``offset`` in the sequence. Null or
    empty text produces only the end id. Rows with a null id are dropped, and duplicate rows are packed
    once per occurrence. The result is independent of input order and partitioning.
    """
    spark = docs.sparkSession
    # Include the text in the key so that different documents sharing an id do not overfill a shard.
    texts = select_docs_with_id(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    corpus = CorpusTerms(texts, settings.common_terms)
    try:
        if not corpus.n_documents:
            return spark.createDataFrame([], _SEQUENCE_FIELDS)
        routes, rare_by_shard = route_to_shards(
            corpus, settings.query_terms, settings.shard_bytes, _DOCUMENT_OVERHEAD
        )
    finally:
        corpus.drop()
    common_terms_bc = corpus.common
    n_documents = corpus.n_documents
    mean_length = corpus.mean_length
    encoder_bc = BroadcastModel(
        spark, TextEncoder(read_tokenizer(spark, tokenizer_path))
    )

    def pack(shard: pa.Table, rare_terms: pa.Table) -> pa.Table:
        def get_statistics(terms: np.ndarray) -> CorpusStatistics:
            frequency = look_up(terms, common_terms_bc.value) + look_up(
                terms, rare_terms.sort_by("term")
            )
            return CorpusStatistics(n_documents, mean_length, np.maximum(frequency, 1))

        sequences = _pack_shard(shard, encoder_bc.value, get_statistics, settings)
        release_memory(keep_heap=True)
        return sequences

    shards = (
        _assign_texts_to_shards(texts, routes)
        .select("shard", "doc_id", "text", "copies")
        .groupBy("shard")
    )
    frequencies = rare_by_shard.withColumnRenamed("shard", "wanted_by").groupBy(
        "wanted_by"
    )
    return shards.cogroup(frequencies).applyInArrow(pack, _SEQUENCE_FIELDS)


def _assign_texts_to_shards(texts: DataFrame, routes: DataFrame) -> DataFrame:
    """Join texts to their shards. Duplicate rows are shuffled once per shard and expanded there."""
    unique_routes = broadcast_if_small(
        routes.where("NOT is_repeated").select("key", "shard")
    )
    routed = texts.join(unique_routes, "key").withColumn("copies", F.lit(1))
    duplicates = routes.where("is_repeated")
    if duplicates.isEmpty():
        return routed
    deduplicated = texts.join(
        broadcast_if_small(duplicates.select("key").distinct()), "key", "left_semi"
    ).distinct()
    return routed.unionByName(deduplicated.join(duplicates.drop("is_repeated"), "key"))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_sequences` output to one row per piece, with its ``sequence_id`` and slice of ``ids``."""
    id_bytes = ID_TYPE.itemsize
    token_ids = F.expr(
        f"substring(ids, CAST({id_bytes} * offset + 1 AS INT), CAST({id_bytes} * length AS INT))"
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", token_ids
    )


def _pack_shard(
    shard: pa.Table,
    encoder: TextEncoder,
    get_statistics: Callable[[np.ndarray], CorpusStatistics],
    settings: PackingSettings,
) -> pa.Table:
    sort_indices = pc.sort_indices(
        shard, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    rows = np.repeat(sort_indices, shard["copies"].to_numpy()[sort_indices])
    token_ids, offsets, terms, words = _tokenize_texts(
        shard["text"].take(rows), encoder
    )
    lengths = np.diff(offsets) + 1
    order = np.fromiter(
        _packing_order(
            Bm25Index(*words, get_statistics(terms)), lengths.tolist(), settings
        ),
        np.int64,
    )

    end_token = np.array([settings.end_id], ID_TYPE)
    pad_length = -lengths.sum() % settings.window
    parts = [
        part
        for row in order
        for part in (token_ids[offsets[row] : offsets[row + 1]], end_token)
    ]
    packed = np.concatenate([*parts, np.full(pad_length, settings.pad_id, ID_TYPE)])
    bounds = np.arange(
        0, packed.nbytes + 1, settings.window * ID_TYPE.itemsize, np.int32
    )
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + np.arange(len(bounds) - 1),
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(bounds) - 1,
                [None, *map(pa.py_buffer, (bounds, packed))],
            ),
            "pieces": _build_sequence_pieces(
                shard["doc_id"].to_numpy()[rows[order]], lengths[order], settings.window
            ),
        }
    )


def _tokenize_texts(
    column: pa.ChunkedArray, encoder: TextEncoder
) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Return the token ids, token offsets, term hashes, and the words as a ragged array of term indices."""
    texts = Texts.of(column)
    vocabulary, word_indices, word_offsets = distinct_words(texts)
    terms, term_indices = hash_terms(vocabulary)
    token_ids, offsets = encoder.encode(texts, vocabulary, word_indices, word_offsets)
    return (
        token_ids,
        offsets,
        terms,
        (term_indices.astype(np.int32)[word_indices], word_offsets),
    )


def _packing_order(
    index: Bm25Index, lengths: list[int], settings: PackingSettings
) -> Iterator[int]:
    """Yield document indices in packing order.

    When a seed has no unused neighbours, the first unused document becomes the next seed.
    """
    n_tokens = 0
    for first_unused in (row for row in range(len(lengths)) if index.unused[row]):
        candidates = [first_unused]
        while len(candidates):
            for document in candidates:
                index.take(document)
                yield document
                n_tokens += lengths[document]
                if n_tokens >= settings.window:
                    n_tokens %= settings.window
                    break
            candidates = index.neighbours(document, settings.query_terms)


def _build_sequence_pieces(
    doc_ids: np.ndarray, lengths: np.ndarray, window: int
) -> pa.ListArray:
    """Return the pieces in each sequence after concatenating the documents and splitting every ``window`` tokens."""
    offsets = ragged.lengths_to_offsets(lengths)
    sequence_starts = np.arange(0, offsets[-1], window)
    boundaries = np.union1d(offsets, sequence_starts)
    starts = boundaries[:-1]
    rows = np.searchsorted(offsets, starts, "right") - 1
    fields = [
        doc_ids[rows],
        starts - offsets[rows],
        np.diff(boundaries),
        lengths[rows],
        starts % window,
    ]
    piece_offsets = np.append(np.searchsorted(starts, sequence_starts), len(starts))
    return ragged.to_lists(
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_offsets
    )
