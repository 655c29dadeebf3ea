import tracemalloc
from math import nan

import numpy as np
import pyarrow as pa
import pytest

from scorekit.models import moments
from scorekit.models.imputation import IterativeImputer, MeanImputer
from scorekit.runtime.matrices import to_arrow, to_numpy
from tests.support import assert_same_rows, column, make_df, physical_plan

FEATURE_COLUMNS = ["a", "b", "c", "d"]


def make_correlated_data(
    n_rows: int, scales=(1, 1, 1, 1)
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of correlated features and a copy with missing values in all but the last column."""
    rng = np.random.default_rng(0)
    complete = (
        rng.normal(size=(n_rows, 1)) + 0.4 * rng.normal(size=(n_rows, 4)) + 2
    ) * scales
    return complete, np.where(
        rng.random(complete.shape) < [0.3, 0.1, 0.5, 0], nan, complete
    )


def matrix_to_df(spark, matrix: np.ndarray):
    return make_df(spark, id=range(len(matrix)), **dict(zip(FEATURE_COLUMNS, matrix.T)))


def df_to_matrix(df) -> np.ndarray:
    return df.toPandas().sort_values("id")[FEATURE_COLUMNS].to_numpy()


def test_imputed_values_are_unchanged_at_minimum_scan_and_block_sizes(
    spark, monkeypatch
):
    df = matrix_to_df(spark, make_correlated_data(200)[1]).repartition(5)
    expected_df = IterativeImputer.fit(df, FEATURE_COLUMNS, max_sweeps=2).transform(df)
    monkeypatch.setattr(moments, "_MAX_MOMENT_CELLS", 20)
    monkeypatch.setattr(moments, "_MAX_TASK_CELLS", 20)
    monkeypatch.setattr(moments, "_MERGE_FAN_IN", 2)
    assert_same_rows(
        IterativeImputer.fit(df, FEATURE_COLUMNS, max_sweeps=2).transform(df),
        expected_df,
    )


def test_wide_table_scan_reads_only_changed_rows_and_replays_less_than_one_sweep(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    names = [f"x{i}" for i in range(12)]
    complete = rng.normal(size=(300, 1)) + 0.5 * rng.normal(size=(300, 12))
    incomplete = np.where(rng.random(complete.shape) < 0.2, nan, complete)
    df = make_df(spark, id=range(300), **dict(zip(names, incomplete.T))).repartition(2)
    scans = []
    original_scan = moments.ChainedImputationMoments._scan

    def scan_spy(self, columns, rows):
        scans.append((rows.count(), len(self._unstored), physical_plan(rows)))
        original_scan(self, columns, rows)

    monkeypatch.setattr(moments.ChainedImputationMoments, "_scan", scan_spy)
    expected_df = IterativeImputer.fit(df, names, max_sweeps=3).transform(df)
    assert len(scans) == 1
    monkeypatch.setattr(moments, "_MAX_MOMENT_CELLS", 2**3 * 13**2)
    assert_same_rows(
        IterativeImputer.fit(df, names, max_sweeps=3).transform(df), expected_df
    )
    n_read, n_replayed, plans = zip(*scans[1:])
    assert n_replayed == (0, 3, 6, 9) * 3
    assert max(n_read[1:]) < 0.65 * n_read[0]
    assert all("PushedFilters: [Or(Or(EqualTo(gap_" in plan for plan in plans[1:])


def test_imputer_fitted_on_complete_data_imputes_missing_values(spark):
    complete, incomplete = make_correlated_data(400)
    imputed = df_to_matrix(
        IterativeImputer.fit(matrix_to_df(spark, complete), FEATURE_COLUMNS).transform(
            matrix_to_df(spark, incomplete)
        )
    )
    assert np.mean((imputed - complete)[np.isnan(incomplete)] ** 2) < 0.5


def test_iterative_imputer_outperforms_mean_imputer_on_unseen_rows(spark):
    complete, incomplete = make_correlated_data(900)
    incomplete[800:, 3] = nan
    train_df = matrix_to_df(spark, incomplete[:600])
    test_df = matrix_to_df(spark, incomplete[600:])
    iterative_mse, baseline_mse = (
        np.mean(
            (
                df_to_matrix(
                    imputer_cls.fit(train_df, FEATURE_COLUMNS).transform(test_df)
                )
                - complete[600:]
            )
            ** 2,
            axis=0,
        )
        for imputer_cls in (IterativeImputer, MeanImputer)
    )
    assert (iterative_mse < baseline_mse / 2).all()


def test_iterative_imputer_handles_collinear_constant_and_all_missing_columns(spark):
    df = make_df(
        spark,
        id=range(6),
        x=[1e6, 2e6, 3e6, 4e6, 5e6, None],
        copy=[1e6, 2e6, 3e6, 4e6, 5e6, None],
        double=[2e6, None, 6e6, 8e6, 1e7, None],
        constant=[0.1, 0.1, None, 0.1, None, None],
        once=[None, 5.0, None, None, None, None],
        blank=[nan] * 6,
    )
    imputed_df = IterativeImputer.fit(df, df.columns[1:]).transform(df)
    assert column(imputed_df, "constant") == pytest.approx([0.1] * 6)
    assert column(imputed_df, "once") == pytest.approx([5.0] * 6)
    assert np.isfinite(imputed_df.drop("blank").toPandas()).all(axis=None)
    assert np.isnan(column(imputed_df, "blank")).all()


def test_mean_imputer_does_not_round_and_uses_default_for_all_missing_column(spark):
    df = make_df(spark, id=range(3), n=[1, 2, None], blank=[nan] * 3)
    imputed_df = MeanImputer.fit(df, ["n", "blank"], default=0.0).transform(df)
    assert sorted(imputed_df.collect()) == [(0, 1, 0), (1, 2, 0), (2, 1.5, 0)]


def test_peak_task_memory_stays_below_input_size_with_random_missing_values():
    rng = np.random.default_rng(0)
    matrix = np.where(rng.random((5000, 36)) < 0.2, np.nan, rng.normal(size=(5000, 36)))
    blocks = [rng.permuted(matrix, axis=1) for _ in range(30)]
    for block in blocks:
        block[:500] = rng.normal(size=(500, 36))
    batches = (pa.record_batch({"cells": to_arrow(block)}) for block in blocks)

    def compute_gram_matrix(chunks) -> np.ndarray:
        return sum(filled.T @ filled for filled in map(np.nan_to_num, chunks))

    tracemalloc.start()
    try:
        actual = compute_gram_matrix(
            to_numpy(batch["cells"]) for batch in moments._compress_batches(batches)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(actual, compute_gram_matrix(blocks), atol=1e-6)
    assert peak_bytes < sum(block.nbytes for block in blocks)
