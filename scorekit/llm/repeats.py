"""Deduplicate lines and passages across a corpus by grouping on their digests.

There are two kinds of deduplication unit, both normalised for case and whitespace: lines and word
shingles. Shingles detect passages copied into the middle of a line. They are selected by winnowing
(Schleimer et al., 2003), which selects the same shingles wherever the passage occurs.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scorekit.llm import ragged
from scorekit.llm.rows import pack_row, unpack_row
from scorekit.llm.tasks import Columns, scan_texts, to_valid_utf8
from scorekit.llm.texts import NEWLINE, Shingles, Texts, Words, hash_uint64

_UNIT_FIELDS = (
    "digest long, doc_id long, checksum long, place int, span long, repeated boolean"
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)

# Number of units (about 15 MB of text) buffered for map-side deduplication before the shuffle.
_POOLED_UNITS = 1 << 19
_UNITS_PER_TRANSFER = 1 << 16


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Thresholds for detecting duplicate lines and passages.

    All non-blank lines are deduplicated unless ``line_words`` is raised to skip shorter ones. A duplicate
    passage of ``passage_words`` words is always detected, within or across documents. Matching uses
    shingles of ``run_words`` words, so up to ``passage_words - run_words`` words may remain at either end.
    """

    line_words: int = 1
    passage_words: int = 50
    run_words: int = 42

    def __post_init__(self) -> None:
        if self.line_words < 1 or not 1 <= self.run_words <= self.passage_words:
            raise ValueError(
                "units need a word or more, and a run cannot be longer than a passage"
            )


def remove_duplicate_substrings(
    docs: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    cuts_column: str = "removed",
) -> DataFrame:
    """Return all rows with duplicate spans removed from ``text`` and listed in ``cuts_column``.

    The first occurrence of each unit in the document with the smallest ``doc_id`` is kept. Each removed
    span has 0-based ``start`` and ``end`` character offsets into the original text, including any
    whitespace removed with it. A text may end up empty. Rows with a null text or id pass through
    unchanged, and exact duplicate rows all get the same result.
    """
    units = scan_texts(
        docs, lambda batches: flag_duplicate_units(batches, settings), _UNIT_FIELDS
    )
    digest_window = Window.partitionBy("digest").orderBy("doc_id", "checksum", "place")
    duplicates = units.withColumn("rank", F.rank().over(digest_window)).where(
        "repeated OR rank > 1"
    )
    spans = duplicates.groupBy("doc_id", "checksum").agg(
        F.collect_set("span").alias("spans")
    )

    join_keys = {
        "doc_id": F.col("doc_id").cast("long"),
        "checksum": F.crc32(to_valid_utf8()),
    }
    joined = pack_row(docs, **join_keys).join(spans, list(join_keys), "left")
    text = F.col("row.text").cast("string")
    text_to_dedup = F.when(F.col("spans").isNotNull(), to_valid_utf8(text))
    # Mark the UDF nondeterministic, or Spark re-evaluates it for any downstream filter on its result.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE)
    ).asNondeterministic()
    joined = joined.withColumn("cut", remove_spans_udf(text_to_dedup, "spans"))
    return unpack_row(
        joined, text=F.coalesce("cut.text", text), **{cuts_column: F.col("cut.removed")}
    )


def flag_duplicate_units(
    batches: Iterator[tuple[np.ndarray, Texts]], settings: SubstringDedupSettings
) -> Iterator[Columns]:
    """Extract units from a task's batches of ids and texts, flagging local duplicates as ``repeated``.

    Flagged units get a per-occurrence digest to avoid skew. A very common line therefore reaches its
    digest group only once per coalesced batch, and its other occurrences are distributed evenly.
    """
    for units in _coalesce_unit_batches(
        _extract_units(ids, texts, settings) for ids, texts in batches
    ):
        is_duplicate, is_row_copy = _find_batch_duplicates(units)
        for start in range(0, units.shape[1], _UNITS_PER_TRANSFER):
            indices = start + np.flatnonzero(
                ~is_row_copy[start : start + _UNITS_PER_TRANSFER]
            )
            digests, ids, checksums, positions, spans = units[:, indices]
            occurrence_digests = hash_uint64(
                hash_uint64(ids.view(np.uint64)) + (spans ^ checksums).view(np.uint64)
            )
            yield {
                "digest": np.where(
                    is_duplicate[indices], occurrence_digests.view(np.int64), digests
                ),
                "doc_id": ids,
                "checksum": checksums,
                "place": positions.astype(np.int32),
                "span": spans,
                "repeated": is_duplicate[indices],
            }


def _coalesce_unit_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    for first_batch in batches:
        parts = [first_batch]
        while (
            sum(part.shape[1] for part in parts) < _POOLED_UNITS
            and (batch := next(batches, None)) is not None
        ):
            parts.append(batch)
        yield np.hstack(parts)


def _find_batch_duplicates(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: units that duplicate an earlier-ranked unit, and redundant copies from duplicate rows."""
    by_digest = np.argsort(units[0])
    matches_previous = ~ragged.run_starts(units[0, by_digest])
    candidates = by_digest[matches_previous | np.roll(matches_previous, -1)]
    candidates = candidates[np.lexsort(units[::-1, candidates])]
    digests, *rank_keys, spans = units[:, candidates]
    new_digest = ragged.run_starts(digests)
    new_rank = new_digest | np.any(list(map(ragged.run_starts, rank_keys)), axis=0)
    is_duplicate, is_row_copy = np.zeros((2, units.shape[1]), bool)
    is_duplicate[candidates] = ~new_digest[new_rank][np.cumsum(new_rank) - 1]
    is_row_copy[candidates] = ~(new_rank | ragged.run_starts(spans))
    return is_duplicate, is_row_copy


def _extract_units(
    ids: np.ndarray, texts: Texts, settings: SubstringDedupSettings
) -> np.ndarray:
    """Return a matrix with one column per unit: digest, document id, checksum, position and packed word span."""
    lowercased = texts.lower()
    words = lowercased.words()
    hashed = words.hashed()
    line_offsets = np.union1d(_line_starts(lowercased, words), words.offsets)
    long_enough = np.diff(line_offsets) >= settings.line_words
    shingles = hashed.shingles(settings.run_words)
    selected = _winnow(shingles, settings.passage_words - settings.run_words + 1)
    selected &= shingles.stops - shingles.firsts == settings.run_words

    starts = np.concatenate([line_offsets[:-1][long_enough], shingles.firsts[selected]])
    stops = np.concatenate([line_offsets[1:][long_enough], shingles.stops[selected]])
    is_line = np.arange(len(starts)) < long_enough.sum()
    digests = hashed.runs(starts, stops) + is_line
    row = np.searchsorted(words.offsets, starts, "right") - 1
    starts = starts - words.offsets[row]
    stops = stops - words.offsets[row]

    checksums = np.array(
        [zlib.crc32(text) for text in np.split(texts.data, texts.offsets[1:-1])]
    )
    positions = _compute_unit_positions(digests, row, starts, stops)
    return np.stack(
        [
            digests.view(np.int64),
            ids[row],
            checksums[row],
            positions,
            starts << 32 | stops,
        ]
    )


def _compute_unit_positions(
    digests: np.ndarray, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return unit start positions. A unit overlapping its text's first occurrence ties with it, keeping that intact."""
    order = np.argsort(digests, kind="stable")
    is_group_start = ragged.run_starts(digests[order]) | ragged.run_starts(rows[order])
    earliest = np.empty_like(order)
    earliest[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return np.where(starts < stops[earliest], starts[earliest], starts)


def _line_starts(texts: Texts, words: Words) -> np.ndarray:
    """Return the indices of the words that follow a line break."""
    return np.searchsorted(words.starts, np.flatnonzero(texts.data == NEWLINE))


def _winnow(shingles: Shingles, window_size: int) -> np.ndarray:
    """Flag shingles with the minimum hash in any window of ``window_size`` consecutive shingles of their text."""
    window_min = shingles.hashes.copy()
    for step in range(1, window_size):
        np.minimum(window_min[:-step], shingles.hashes[step:], out=window_min[:-step])
    remaining = np.repeat(shingles.offsets[1:], np.diff(shingles.offsets)) - np.arange(
        len(window_min)
    )
    window_min[remaining < window_size] = 0
    selected = window_min == shingles.hashes
    for step in range(1, window_size):
        selected[step:] |= window_min[:-step] == shingles.hashes[step:]
    return selected


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    values, offsets = ragged.from_lists(spans)
    results = [(None, [])] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)):
        results[row] = _remove_spans(
            texts[row].as_py(), np.sort(values[offsets[row] : offsets[row + 1]])
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_spans(text: str, spans: np.ndarray) -> tuple[str, list[tuple[int, int]]]:
    """Remove word spans, given in ascending order. Return the remaining text and the removed character ranges."""
    encoded = Texts.of([text])
    words = encoded.words()
    span_starts = spans >> 32
    span_stops = np.maximum.accumulate(spans & 0xFFFFFFFF)
    has_gap = span_starts[1:] > span_stops[:-1]
    span_starts = span_starts[np.append(True, has_gap)]
    span_stops = span_stops[np.append(has_gap, True)]

    # Remove trailing whitespace with a span that starts a line, and leading whitespace otherwise.
    starts_line = (span_starts == 0) | np.isin(
        span_starts, _line_starts(encoded, words)
    ) & (span_stops < len(words.starts))
    byte_starts = np.where(
        starts_line, words.starts[span_starts], words.ends[span_starts - 1]
    )
    byte_ends = np.where(
        starts_line,
        np.append(words.starts, len(encoded.data))[span_stops],
        words.ends[span_stops - 1],
    )

    bounds = np.column_stack([byte_starts, byte_ends]).ravel()
    continuation_bytes = np.flatnonzero(encoded.data >> 6 == 0b10)
    bounds = [
        0,
        *(bounds - np.searchsorted(continuation_bytes, bounds)).tolist(),
        len(text),
    ]
    remaining_text = "".join(text[start:end] for start, end in batched(bounds, 2))
    return remaining_text, list(batched(bounds[1:-1], 2))
