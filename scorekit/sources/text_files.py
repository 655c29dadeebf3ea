"""Read a directory of text files with line numbers, without forcing each file into a single task."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from scorekit.runtime.workspace import Checkpoint, broadcast_if_small
from scorekit.sources.tables import escape_glob


def read_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read each line, stripped of its LF or CRLF, with its file name and the start offset of its input split.

    As usual, Spark skips files whose names start with a dot or an underscore.
    """
    return reader.text(escape_glob(str(input_dir)), lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


@contextmanager
def numbered_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield a batch from :func:`read_lines` as ``file_name``, 1-based ``line_no`` and ``line_text``.

    A task reads a split in order, so a line's number is its position in the split plus the line count of
    the preceding splits. The positions are checkpointed for the duration of the ``with`` block.
    """
    checkpoint = Checkpoint(lines.withColumn("place", F.monotonically_increasing_id()))
    try:
        split_keys = ["file_name", "split_start"]
        split_sizes = checkpoint.rows.groupBy(*split_keys).agg(
            F.max("place").alias("last"), F.count("*").alias("n_lines")
        )
        offset_expr = "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - last AS shift"
        lines_with_offsets = checkpoint.rows.join(
            broadcast_if_small(split_sizes.selectExpr(*split_keys, offset_expr)),
            split_keys,
        )
        yield lines_with_offsets.selectExpr(
            "file_name", "int(place + shift) AS line_no", "line_text"
        )
    finally:
        checkpoint.drop()
