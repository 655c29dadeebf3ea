"""Hash-partition large numbers of narrow records, shuffling one Spark row per bundle instead of per record."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorekit.llm import ragged

BUNDLE_SCHEMA = "part long, records binary"

# Approximate number of records a task holds in memory, on either side of the shuffle.
_RECORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Exchange:
    """Shuffles up to ``n_records`` of a structured ``dtype`` into bounded-size partitions, keyed by the first field."""

    dtype: np.dtype
    n_records: int

    def records(self, *fields: np.ndarray) -> np.ndarray:
        return np.asarray(np.rec.fromarrays(fields, self.dtype)).view(self.dtype)

    def bundles(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack the records into one ``BUNDLE_SCHEMA`` row per non-empty partition."""
        n_partitions = ceil(self.n_records / _RECORDS_PER_BATCH) or 1
        partition_ids = (records[self.dtype.names[0]] % n_partitions).astype(
            np.min_scalar_type(n_partitions)
        )
        order = np.argsort(partition_ids, kind="stable")
        starts = np.flatnonzero(ragged.run_starts(partition_ids[order]))
        offsets = (np.append(starts, len(records)) * self.dtype.itemsize).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(records.take(order).tobytes()),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return pa.record_batch(
            {"part": partition_ids[order[starts]].astype(np.int64), "records": packed}
        )

    def reduce(
        self, bundles: DataFrame, reducer: Callable[[np.ndarray], object], schema: str
    ) -> DataFrame:
        """Apply ``reducer`` to all records of each partition and return the resulting columns."""

        def reduce_partition(partition: pa.Table) -> pa.Table:
            return pa.table(
                reducer(
                    np.frombuffer(
                        b"".join(partition["records"].to_pylist()), self.dtype
                    )
                )
            )

        return bundles.groupBy("part").applyInArrow(reduce_partition, schema)


def coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive batches into larger ones, so that each bundle holds more records."""
    buffer, n_buffered = [], 0
    for records in batches:
        buffer.append(records)
        n_buffered += len(records)
        if n_buffered >= 2 * _RECORDS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)
