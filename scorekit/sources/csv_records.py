"""Parallel reader for multiline CSV files, whose quoted fields contain line breaks.

A task that starts in the middle of such a file cannot know whether it is inside quotes, so Spark's built-in
reader uses a single task per file. This module instead reads the file as lines, in regular input splits:

1. Summarise each split for both initial quote states: whether it ends inside quotes, and how many records it starts.
2. Run a prefix scan over the summaries to resolve each split's initial state and its line and record offsets.
3. Assemble records within each split. Only the lines of records that cross a split boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Match the content of a quoted field, and complete fields followed by an unclosed quote, respectively.
# A quote in the middle of a field is treated as a literal character.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}'
)
OPEN_RECORD_PATTERN = rf"^{_UNCLOSED_QUOTE_PATTERN}\z"
_OPEN_CONTINUATION_PATTERN = (
    rf'^{_QUOTED_CONTENT_PATTERN}(?:"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})?\z'
)

# Bit flags for a line's kind: ends inside quotes if it starts outside; ends inside if it starts inside; is empty.
_OPENS, _KEEPS_OPEN, _BLANK = 1, 2, 4
_LINE_KIND = rf"""tinyint(CASE
    WHEN contains(value, '"')
    THEN if(value RLIKE r'{OPEN_RECORD_PATTERN}', {_OPENS}, 0) + if(value RLIKE r'{_OPEN_CONTINUATION_PATTERN}', {_KEEPS_OPEN}, 0)
    ELSE {_KEEPS_OPEN} + if(value IN ('', '\r'), {_BLANK}, 0) END) AS kind"""

_SPLIT_CASE_TYPE = pa.struct(
    {
        "head": pa.int64(),
        "tail": pa.int64(),
        "n_records": pa.int64(),
        "ends_open": pa.bool_(),
    }
)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(["file", "split_start", "first_place", "n_lines"], pa.int64())
    | {"file_name": pa.string(), "cases": pa.list_(_SPLIT_CASE_TYPE)}
)
_SPLIT_BOUNDS_SCHEMA = """file long, split_start long, line_shift long, first_own_line long, first_tail_line long,
             first_record long, last_record long, head_opened_on long"""
_RECORD_SCHEMA = (
    "file_name string, record_no long, first_line long, n_lines long, record string"
)


def read_records(
    spark: SparkSession, path: str, max_lines: int | None = None
) -> DataFrame:
    """Read each raw ``record`` under ``path`` with its ``file_name``, ``record_no``, ``first_line`` and ``n_lines``.

    Records end with LF or CRLF and are numbered from 0 in each file; lines are numbered from 1. Empty lines
    between records are skipped. The result does not depend on how the files are split. A file that ends inside
    quotes raises an error, unless ``max_lines`` is set: then the rest of the file becomes one final record, and
    the text of every record is truncated to ``max_lines`` lines. ``n_lines`` still reports the full line count.
    """
    if max_lines is not None and max_lines < 1:
        raise ValueError("max_lines must be 1 or more")
    lines = _with_fixed_splits(
        spark.read.text(path, lineSep="\n").selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_name",
            "monotonically_increasing_id() AS place",
            "value",
        )
    )
    summaries = lines.selectExpr("* EXCEPT (value)", _LINE_KIND).mapInArrow(
        _summarise_splits, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    )
    # Safe to collect: there is one row per split, and the driver already lists every split to plan the scan.
    bounds = spark.createDataFrame(
        list(_compute_split_bounds(summaries.toArrow(), must_close=not max_lines)),
        _SPLIT_BOUNDS_SCHEMA,
    )
    numbered_lines = lines.join(
        F.broadcast(bounds), ["file", "split_start"]
    ).selectExpr("*", "place + line_shift AS line_no")

    is_within_split = "line_no >= first_own_line AND line_no < first_tail_line"
    restart_expr = "if(line_no = first_own_line, first_record, -1) AS restart"
    within_split_lines = numbered_lines.where(is_within_split).selectExpr(
        "file_name", "line_no", restart_expr, _LINE_KIND, "value"
    )
    record_start_expr = "if(line_no < first_own_line, head_opened_on, first_tail_line)"
    is_within_limit = F.expr(
        f"line_no - {record_start_expr} < {max_lines}" if max_lines else "true"
    )
    cross_split_records = (
        numbered_lines.where(f"NOT ({is_within_split})")
        .groupBy(
            "file",
            "file_name",
            F.expr("if(line_no < first_own_line, first_record - 1, last_record)"),
        )
        .agg(
            F.min("line_no"),
            F.count("*"),
            F.array_join(
                F.sort_array(
                    F.collect_list(
                        F.when(is_within_limit, F.struct("line_no", "value"))
                    )
                )["value"],
                "\n",
            ),
        )
    )
    records = within_split_lines.mapInArrow(_assemble_records, _RECORD_SCHEMA)
    if max_lines:
        records = records.withColumn(
            "record", F.substring_index("record", "\n", max_lines)
        )
    return records.union(cross_split_records.drop("file")).selectExpr(
        "url_decode(replace(file_name, '+', '%2B')) AS file_name",
        "* EXCEPT (file_name, record)",
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record) AS record",
    )


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits for all passes. Otherwise Spark would resize them if executors were added or removed."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _compute_quote_states(line_kinds: np.ndarray, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line in a consecutive sequence ends inside quotes.

    A line either preserves the quote state, toggles it, or resets it to a fixed value. The state after a line
    is therefore the value of the latest reset, inverted once for each toggle since then.
    """
    opens, keeps_open = (
        np.r_[starts_in_quotes, line_kinds & flag > 0] for flag in (_OPENS, _KEEPS_OPEN)
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~keeps_open)
    last_reset_idx = np.maximum.accumulate(
        np.where(opens == keeps_open, np.arange(len(opens)), 0)
    )
    return (opens[last_reset_idx] ^ toggle_parity[last_reset_idx] ^ toggle_parity)[1:]


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per split in the partition, with ``cases`` for starting outside and inside quotes."""

    def iter_split_chunks() -> Iterator[tuple[tuple, int, np.ndarray]]:
        for batch in batches:
            split_changes = np.diff(batch["file"].to_numpy()) | np.diff(
                batch["split_start"].to_numpy()
            )
            starts = np.r_[0, np.flatnonzero(split_changes) + 1]
            for first_row, line_kinds in zip(
                batch.take(starts).to_pylist(),
                np.split(batch["kind"].to_numpy(), starts[1:]),
            ):
                yield itemgetter("file", "split_start", "file_name")(
                    first_row
                ), first_row["place"], line_kinds.copy()

    for (file_id, split_start, file_name), chunks in groupby(
        iter_split_chunks(), itemgetter(0)
    ):
        _, first_row_ids, line_kinds = zip(*chunks)
        line_kinds = np.concatenate(line_kinds)
        metadata = {
            "file": file_id,
            "split_start": split_start,
            "file_name": file_name,
            "first_place": first_row_ids[0],
        }
        cases = [
            _summarise_split_case(line_kinds, starts_in_quotes)
            for starts_in_quotes in (False, True)
        ]
        yield pa.RecordBatch.from_pylist(
            [metadata | {"n_lines": len(line_kinds), "cases": cases}],
            _SPLIT_SUMMARY_SCHEMA,
        )


def _summarise_split_case(
    line_kinds: np.ndarray, starts_in_quotes: bool
) -> dict[str, int | bool]:
    """Summarise a split for one initial quote state.

    The first ``head`` lines continue an earlier record, and lines from ``tail`` onward belong to an incomplete one.
    """
    in_quotes = np.r_[
        starts_in_quotes, _compute_quote_states(line_kinds, starts_in_quotes)
    ]
    boundaries = np.flatnonzero(~in_quotes)
    head, tail = (
        boundaries[[0, -1]].tolist()
        if len(boundaries)
        else (len(line_kinds), len(line_kinds))
    )
    n_records = int(np.count_nonzero(~in_quotes[:-1] & (line_kinds & _BLANK == 0)))
    return {
        "head": head,
        "tail": tail,
        "n_records": n_records,
        "ends_open": bool(in_quotes[-1]),
    }


def _compute_split_bounds(summaries: pa.Table, must_close: bool) -> Iterator[tuple]:
    """Yield each split's bounds, based on the line count, record count and quote state of the preceding splits."""
    sorted_summaries = summaries.sort_by(
        [("file", "ascending"), ("split_start", "ascending")]
    )
    rows = (
        split
        for batch in sorted_summaries.to_batches(1024)
        for split in batch.to_pylist()
    )
    for file_id, splits in groupby(rows, itemgetter("file")):
        line_no = 1
        record_no = 0
        in_quotes = False
        record_start_line = 1
        for split in splits:
            head, tail, n_records, in_quotes = split["cases"][in_quotes].values()
            line_shift = line_no - split["first_place"]
            last_record = record_no + n_records - 1
            yield file_id, split[
                "split_start"
            ], line_shift, line_no + head, line_no + tail, record_no, last_record, record_start_line
            record_start_line = line_no + tail if n_records else record_start_line
            line_no = line_no + split["n_lines"]
            record_no = record_no + n_records
        if in_quotes and must_close:
            raise ValueError(
                f"{split['file_name']} ends inside a quoted field of the record on line {record_start_line}"
            )


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble ordered lines into records. A non-negative ``restart`` resets the record number to that value."""
    pending_batches, next_record_no = [], 0
    for batch in batches:
        (lines,) = (
            pa.Table.from_batches([*pending_batches, batch])
            .combine_chunks()
            .to_batches()
        )
        line_kinds = lines["kind"].to_numpy()
        offsets = np.r_[
            0, np.flatnonzero(~_compute_quote_states(line_kinds, False)) + 1
        ]
        pending_batches = [lines.slice(offsets[-1])]
        starts = offsets[:-1]

        is_non_blank = line_kinds[starts] & _BLANK == 0
        restarts = np.r_[next_record_no, lines["restart"].to_numpy()[starts], -1]
        prefix_counts = np.r_[0, 0, np.cumsum(is_non_blank)]
        last_restart_idx = np.maximum.accumulate(
            np.where(restarts >= 0, np.arange(len(restarts)), 0)
        )
        record_numbers = (
            restarts[last_restart_idx] + prefix_counts - prefix_counts[last_restart_idx]
        )
        next_record_no = record_numbers[-1]
        records = {
            "file_name": lines["file_name"].take(starts),
            "record_no": record_numbers[1:-1],
            "first_line": lines["line_no"].take(starts),
            "n_lines": np.diff(offsets),
            "record": pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines["value"].cast(pa.string())),
                "\n",
            ),
        }
        yield pa.record_batch(records).filter(is_non_blank)
