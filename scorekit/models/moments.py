"""Moment matrices (X'X) for chained imputation, computed in a small number of full or partial scans.

For rows with the same missingness pattern, a regression's imputed values are a single linear function of the
other values. This allows two optimisations. First, each pattern's rows can be compressed to the triangular
factor of their QR decomposition: a few rows with the same moments under any imputation step. Second, a moment
matrix can be updated directly after each step, so one scan that aggregates a matrix per pattern supports a
whole sequence of regressions.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.sql import array
from scorekit.runtime.matrices import (
    apply_batch_udf,
    iter_batch_arrays,
    map_partitions,
    to_arrow,
)
from scorekit.runtime.workspace import ScratchTable

# Maximum cell counts for one scan's moment matrices and for a task's buffer of compressed rows.
_MAX_MOMENT_CELLS = 4_000_000
_MAX_TASK_CELLS = 4_000_000
# Maximum number of cells a task buffers for rows it cannot compress yet.
_MAX_RARE_CELLS = 400_000
# Maximum number of upstream tasks whose compressed rows for one missingness pattern are merged in one task.
_MERGE_FAN_IN = 1024

# One imputation step: the target column's position and a regression weight for every column.
Step = tuple[int, Sequence[float]]


def replay(
    steps: Iterable[Step], cells: np.ndarray, gaps: np.ndarray | None = None
) -> np.ndarray:
    """Return a copy of ``cells`` with the values flagged in ``gaps`` imputed by applying ``steps`` in order.

    ``gaps`` defaults to the NaN mask of ``cells``. NaNs are initialised to 0.
    """
    missing_rows_by_column = [
        np.flatnonzero(column)
        for column in (np.isnan(cells) if gaps is None else gaps).T
    ]
    imputed = np.where(np.isnan(cells), 0.0, cells)
    for position, weights in steps:
        row_indices = missing_rows_by_column[position]
        # Avoid a matrix product, which could round identical rows differently depending on their position.
        imputed[row_indices, position] = (imputed[row_indices] * weights).sum(axis=1)
    return imputed


class ChainedImputationMoments:
    """Tracks the moments of ``rows`` while the columns in ``gappy`` are imputed in round-robin order.

    ``rows`` has an array column ``cells`` of length ``width``, with nulls for missing values. The rows are
    compressed and stored by missingness pattern, with a missing indicator per incomplete column. Each scan
    covers as many upcoming columns as the size limit on its matrices allows. Scans after the first read only
    rows with a missing value in those columns: the other rows do not change, so their moments are derived by
    subtraction from the total.
    """

    def __init__(self, rows: DataFrame, width: int, gappy: Sequence[int]):
        self._width, self._gappy = width, list(gappy)
        flagged_df = _compress_rows(rows).selectExpr(
            "cells", *(f"isnan(cells[{i}]) AS gap_{i}" for i in gappy)
        )
        # Sort by the least often missing columns first, clustering their rows so that scans can skip the rest.
        self._stored = self._store(
            flagged_df.sortWithinPartitions(flagged_df.columns[1:])
            if gappy
            else flagged_df
        )
        self._unstored: list[Step] = []

        max_matrices = max(_MAX_MOMENT_CELLS // width**2, 2)
        fits_single_scan = (
            2 ** len(gappy) <= max_matrices
            or self._stored.rows.drop("cells").distinct().count() <= max_matrices
        )
        self._columns_per_scan = (
            len(gappy) if fits_single_scan else max_matrices.bit_length() - 1
        )
        self._scan(self._gappy[: self._columns_per_scan], self._stored.rows)
        self._unread = np.zeros((width, width))

    def observed(self, position: int) -> np.ndarray:
        """Return X'X over the rows where column ``position`` is observed, using the current imputed values."""
        is_missing = self._lacks(position)
        return self._unread + np.tensordot(~is_missing, self._matrices, 1)

    def fill(self, position: int, weights: Sequence[float]) -> None:
        """Update the moments to reflect re-imputing a column from the other columns."""
        pattern_indices = np.flatnonzero(self._lacks(position))
        products = self._matrices[pattern_indices] @ weights
        products[:, position] = products @ weights
        self._matrices[pattern_indices, position, :] = self._matrices[
            pattern_indices, :, position
        ] = products
        if position in self._gappy:
            self._unstored.append((position, weights))

    def close(self) -> None:
        self._stored.drop()

    def _lacks(self, position: int) -> np.ndarray:
        """Return a mask of the patterns missing this column, rescanning if the last scan did not cover it."""
        if position not in self._gappy:
            return np.zeros(len(self._matrices), bool)
        if position not in self._columns:
            self._advance_to(position)
        return self._patterns[:, self._columns.index(position)]

    def _advance_to(self, position: int) -> None:
        if len(self._unstored) >= len(self._gappy):
            self._store_fills()
        start = self._gappy.index(position)
        total_moments = self._unread + self._matrices.sum(axis=0)
        columns = (2 * self._gappy)[start : start + self._columns_per_scan]
        self._scan(
            columns, self._stored.rows.where(" OR ".join(f"gap_{i}" for i in columns))
        )
        self._unread = total_moments - self._matrices.sum(axis=0)

    def _scan(self, columns: list[int], rows: DataFrame) -> None:
        """Aggregate ``rows`` into one moment matrix per missingness pattern in ``columns``."""
        steps = list(self._unstored)

        def compute_moments(blocks: Iterator[list]) -> Iterator[tuple[str, np.ndarray]]:
            for cells, missing_mask in blocks:
                imputed, missing_mask = (
                    replay(steps, cells, missing_mask),
                    missing_mask[:, columns],
                )
                for row_indices in _group_by_missing_pattern(missing_mask):
                    yield "".join(
                        "01"[is_missing]
                        for is_missing in missing_mask[row_indices[0]].tolist()
                    ), imputed[row_indices].T @ imputed[row_indices]

        schema = "pattern string, moments binary"
        partial_sums_df = map_partitions(
            rows.selectExpr("cells", self._gaps),
            lambda blocks: _sum_matrices_by_key(compute_moments(blocks)),
            schema,
        )
        totals = (
            map_partitions(
                partial_sums_df.repartition("pattern"), _sum_matrices_by_key, schema
            )
            .toArrow()
            .sort_by("pattern")
        )
        moments_by_pattern = dict(iter_batch_arrays(totals.to_batches()))
        self._columns, self._matrices = columns, np.array(
            list(moments_by_pattern.values())
        )
        self._patterns = np.array(
            [[bit == "1" for bit in pattern] for pattern in moments_by_pattern]
        )

    def _store_fills(self) -> None:
        """Materialise the current imputed values so that no scan has to replay more than one iteration."""
        steps = self._unstored
        previous_table = self._stored
        imputed = apply_batch_udf(
            lambda cells, gaps: replay(steps, cells, gaps),
            "array<double>",
            "cells",
            self._gaps,
        )
        incomplete_df = previous_table.rows.where(
            " OR ".join(f"gap_{i}" for i in self._gappy)
        )
        self._stored, self._unstored = (
            self._store(incomplete_df.withColumn("cells", imputed)),
            [],
        )
        previous_table.drop()

    def _store(self, rows: DataFrame) -> ScratchTable:
        return ScratchTable(rows, max_rows_per_file=ceil(_MAX_TASK_CELLS / self._width))

    @property
    def _gaps(self) -> str:
        return array(
            f"gap_{i}" if i in self._gappy else "false" for i in range(self._width)
        )


def _sum_matrices_by_key(
    matrices: Iterable[Sequence],
) -> Iterable[tuple[str, np.ndarray]]:
    totals = {}
    for pattern, matrix in matrices:
        totals[pattern] = totals.get(pattern, 0) + matrix
    return totals.items()


def _sort_by_missing_pattern(gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices sorted by missingness pattern, and the boundary offsets of each pattern."""
    patterns = np.packbits(gaps, axis=1)
    order = np.lexsort(patterns.T) if patterns.size else np.arange(len(gaps))
    split_points = (
        np.flatnonzero((patterns[order][1:] != patterns[order][:-1]).any(axis=1)) + 1
    )
    return order, np.r_[0, split_points, len(order)]


def _group_by_missing_pattern(gaps: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices for each missingness pattern."""
    order, bounds = _sort_by_missing_pattern(gaps)
    return (order[start:end] for start, end in pairwise(bounds))


def _compress_rows(rows: DataFrame) -> DataFrame:
    """Compress rows within each partition, then merge across partitions by missingness pattern.

    The merge is a tree aggregation to avoid skew: one pattern, often that of complete rows, is in every partition.
    """
    schema = "cells array<double>"
    pattern_hash = F.expr("hash(transform(cells, cell -> isnan(cell)))")
    compressed_df = rows.mapInArrow(_compress_batches, schema)
    n_groups = rows.rdd.getNumPartitions()
    while n_groups > 1:
        n_groups = ceil(n_groups / _MERGE_FAN_IN)
        # Salt by partition ID to keep a task's rows for a pattern together: a retry may factorise them differently.
        salted_df = compressed_df.selectExpr(
            "cells", f"spark_partition_id() % {n_groups} AS salt"
        )
        compressed_df = (
            salted_df.repartition(pattern_hash, "salt")
            .select("cells")
            .mapInArrow(_compress_batches, schema)
        )
    return compressed_df


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer rows and compress whenever the buffer doubles, flushing rare-pattern rows once too many accumulate.

    Those rows are unlikely to be compressed later, and flushing them keeps a task from buffering its whole
    partition when missing values are scattered.
    """
    buffer = []
    for (cells,) in iter_batch_arrays(batches):
        buffer.append(cells)
        if len(buffer) == 1 or sum(map(len, buffer)) >= 2 * len(buffer[0]):
            buffer = [_compress_block(np.vstack(buffer))]
            if buffer[0].size > _MAX_TASK_CELLS:
                yield pa.record_batch({"cells": to_arrow(buffer.pop())})
            elif (is_rare := _has_rare_pattern(buffer[0])).sum() * cells.shape[
                1
            ] > _MAX_RARE_CELLS:
                yield pa.record_batch({"cells": to_arrow(buffer[0][is_rare])})
                buffer = [] if is_rare.all() else [buffer[0][~is_rare]]
    if buffer:
        yield pa.record_batch({"cells": to_arrow(_compress_block(np.vstack(buffer)))})


def _has_rare_pattern(cells: np.ndarray) -> np.ndarray:
    """Flag rows whose missingness pattern has fewer rows than observed columns, which is too few to compress."""
    missing_mask = np.isnan(cells)
    pattern_counts = np.empty(len(cells), int)
    order, bounds = _sort_by_missing_pattern(missing_mask)
    pattern_counts[order] = np.repeat(np.diff(bounds), np.diff(bounds))
    return pattern_counts < cells.shape[1] - missing_mask.sum(axis=1)


def _compress_block(cells: np.ndarray) -> np.ndarray:
    """Use QR decomposition to reduce each missingness pattern to at most one row per observed column."""
    order, bounds = _sort_by_missing_pattern(np.isnan(cells))
    cells, keep_mask = cells[order], np.ones(len(cells), bool)
    observed_mask = ~np.isnan(cells)[bounds[:-1]]
    for pattern in np.flatnonzero(np.diff(bounds) > observed_mask.sum(axis=1)):
        start, end = bounds[pattern : pattern + 2]
        r_factor = np.linalg.qr(cells[start:end, observed_mask[pattern]], mode="r")
        cells[start : start + len(r_factor), observed_mask[pattern]] = r_factor
        keep_mask[start + len(r_factor) : end] = False
    return cells if keep_mask.all() else cells[keep_mask]
