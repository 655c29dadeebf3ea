"""Tests that compare the output of approximate jobs with exact results."""

import numpy as np
import pytest

from scorekit.plans import evaluation, evaluation_sql, profiles, profiles_sql, screening
from scorekit.plans.lending import APPLICANT_HISTORY, LABEL, TRAIN
from scorekit.plans.lending_sql import FORM_NUMERIC_COLUMNS, numeric_feature_columns
from tests.support import read_pandas, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(edge: float, values: np.ndarray, quantile: float) -> None:
    assert edge in values
    assert (values < edge).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= edge).sum() >= (quantile - 0.001) * len(values) - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(profiles_sql.HISTORY_PROFILE_SQL, data_dir).to_pandas()
    merged = (
        profiles.approx_distinct_profile(spark, data_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert (
        (merged["approx_distinct"] - merged["n_distinct"]).abs()
        <= merged["n_distinct"] / 20
    ).all()
    assert ((merged["band"] == "low") == (merged["approx_distinct"] <= 30)).all()
    assert ((merged["band"] == "high") == (merged["approx_distinct"] > 1000)).all()


def test_history_quantile_edges_are_within_tolerance(spark, data_dir):
    approx = (
        profiles.approx_quantile_edges(spark, data_dir)
        .toPandas()
        .sort_values("edge_no")
    )
    for table in APPLICANT_HISTORY:
        for name, series in read_pandas(data_dir, table)[
            numeric_feature_columns(table)
        ].items():
            rows = approx[
                (approx["table_name"] == table) & (approx["column_name"] == name)
            ]
            values = series.dropna().to_numpy()
            assert rows["n_values"].tolist() == [len(values)] * (
                21 if len(values) else 0
            )
            assert rows["edge"].is_monotonic_increasing
            for row in rows.itertuples():
                assert_near_quantile(row.edge, values, row.edge_no / 20)


def test_decile_bins_account_for_every_applicant(spark, data_dir):
    train = read_pandas(data_dir, TRAIN)
    approx = screening.approx_decile_woe(spark, data_dir).toPandas().sort_values("bin")
    for name in FORM_NUMERIC_COLUMNS:
        bins = approx[approx["var_name"] == name]
        values = train[name].dropna().to_numpy()
        null_bin = [0] if len(values) < len(train) else []
        assert bins["bin"].tolist() == null_bin + list(
            range(1, 11) if len(values) else []
        )
        assert (bins["event"].sum(), bins["nonevent"].sum()) == (
            sum(train[LABEL]),
            sum(1 - train[LABEL]),
        )
        for row in bins[bins["bin"] > 0].itertuples():
            assert_near_quantile(row.upper_edge, values, row.bin / 10)


def test_auc_is_within_tolerance_and_counts_are_exact(spark, data_dir):
    exact = (
        run_sql(evaluation_sql.ROC_AUC_SQL, data_dir)
        .to_pandas()
        .query("segment == 'all'")
    )
    approx = evaluation.approx_roc_auc(spark, data_dir).toArrow().to_pandas()
    merged = approx.merge(exact, on=["score_name", "event", "nonevent"])
    assert len(merged) == 3
    np.testing.assert_allclose(merged["auc_x"], merged["auc_y"], atol=0.003)
