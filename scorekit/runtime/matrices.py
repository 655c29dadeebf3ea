"""Run NumPy code in Spark tasks: vectorized row functions and whole-table aggregations."""

from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from io import BytesIO
from itertools import batched, starmap
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of partial aggregates merged by one task or by the final collect.
FAN_IN = 16

# A multi-pass algorithm. It yields a function to sum over the rows and receives that sum via send().
ScanGenerator = Generator[Callable[..., np.ndarray], np.ndarray, Any]

_PACKED_ROWS_PER_BATCH = 16
_PACKED_TYPES = (pa.binary(), pa.large_binary())


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a vector, or a column of equal-length arrays to a matrix. Nulls become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric column, or a matrix to an array column."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def serialize_array(values: np.ndarray) -> bytes:
    """Serialize an array to one binary value, which Spark can move without per-element overhead."""
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def deserialize_array(scalar: pa.BinaryScalar) -> np.ndarray:
    return np.load(BytesIO(scalar.as_buffer()), allow_pickle=False)


def iter_batch_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield each batch's columns as NumPy arrays, or each deserialized row if the batch holds serialized arrays."""
    for batch in batches:
        if any(field.type in _PACKED_TYPES for field in batch.schema):
            for row in zip(*batch.columns):
                yield [
                    (
                        deserialize_array(scalar)
                        if scalar.type in _PACKED_TYPES
                        else scalar.as_py()
                    )
                    for scalar in row
                ]
        elif batch.num_rows:
            yield [to_numpy(column) for column in batch.columns]


def apply_batch_udf(
    func: Callable[..., np.ndarray], return_type: str, *input_exprs: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to the SQL expressions ``input_exprs``. It must return one value per row."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return to_arrow(func(*map(to_numpy, columns)))

    return F.arrow_udf(process_batch, return_type)(*map(F.expr, input_exprs))


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[list]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's :func:`iter_batch_arrays`, serializing any arrays in the output rows."""
    names = [field.split()[0] for field in schema.split(",")]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(iter_batch_arrays(batches)), _PACKED_ROWS_PER_BATCH):
            columns = [
                [serialize_array(v) if isinstance(v, np.ndarray) else v for v in values]
                for values in zip(*rows)
            ]
            yield pa.record_batch(columns, names)

    return df.mapInArrow(process_partition, schema)


def aggregate_arrays(
    df: DataFrame, func: Callable[..., np.ndarray], combine: np.ufunc = np.add
) -> np.ndarray | None:
    """Map ``func`` over :func:`iter_batch_arrays` and reduce to one array, or None if there are no rows.

    The array size must not depend on the rows. Each task emits one partial aggregate, and a tree
    reduction merges about ``FAN_IN`` of them at a time. ``df`` should be materialized.
    """
    return _aggregate_by_group(df, lambda *arrays: (0, func(*arrays)), combine).get(0)


def run_with_shared_scans(
    scan: Callable[[Mapping[int, Callable]], Mapping[int, np.ndarray]],
    generators: Mapping[int, ScanGenerator],
) -> dict[int, Any]:
    """Run the generators in lockstep, sharing one ``scan`` per pass, and return each group's result."""
    results, sums = {}, dict.fromkeys(generators)
    while True:
        scan_requests = {}
        for group, total in sums.items():
            try:
                scan_requests[group] = generators[group].send(total)
            except StopIteration as stop:
                results[group] = stop.value
        if not scan_requests:
            return results
        sums = scan(scan_requests)


def _aggregate_by_group(
    df: DataFrame, func: Callable[..., tuple[int, np.ndarray]], combine: np.ufunc
) -> dict[int, np.ndarray]:
    def merge_partials(
        partials: Iterable[tuple[int, np.ndarray]],
    ) -> dict[int, np.ndarray]:
        totals = {}
        for group, partial in partials:
            totals[group] = (
                combine(totals[group], partial) if group in totals else partial
            )
        return totals

    def aggregate_partitions(
        input_df: DataFrame, to_partial: Callable[..., tuple[int, np.ndarray]]
    ) -> DataFrame:
        schema = "group_no bigint, summary binary"
        return map_partitions(
            input_df,
            lambda partition: merge_partials(starmap(to_partial, partition)).items(),
            schema,
        )

    partials_df = aggregate_partitions(df, func)
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = ceil(n_partitions / FAN_IN)
        partials_df = aggregate_partitions(
            partials_df.repartition(n_partitions), lambda *partial: partial
        )
    return merge_partials(iter_batch_arrays(partials_df.toArrow().to_batches()))
