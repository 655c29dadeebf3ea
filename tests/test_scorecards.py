"""Tests for the WoE encoding, scorecard, calibration and history enrichment pipeline stages."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from scorekit.ml.history import HistoryEnricher
from scorekit.ml.scorecards import Calibrator, Scorecard, WoeEncoder
from scorekit.models.points import PointsCard
from scorekit.models.training import SingleClassError
from scorekit.operators.encoding import MAX_LEVELS_SETTING
from scorekit.operators.rollup import Rollup
from scorekit.operators.rollup_store import RollupStore
from scorekit.plans import stored_stages
from scorekit.plans.lending import APPLICANT_KEY, LABEL, LATER, ORIGIN, Applications
from scorekit.plans.scorecard_sql import WOE_INPUTS_SQL
from scorekit.sources.tables import load_table
from tests.support import (
    by_applicant,
    column,
    make_df,
    physical_plan,
    read_pandas,
    read_predictions,
    run_sql,
    session_settings,
)

COLUMN_PARAMS = {"keyCol": "id", "labelCol": "y"}


def save_and_reload(model, base_dir):
    model.save(f"{base_dir}/model")
    return type(model).load(f"{base_dir}/model")


def lookup_bin(bins: list[dict], value) -> dict:
    """Return the scorecard bin for a feature value, or zero points and WoE if no bin matches."""
    numeric_bins = [row for row in bins if pd.notna(row["max_value"])]
    if pd.isna(value):
        matches = [
            row for row in bins if pd.isna(row["max_value"]) and pd.isna(row["level"])
        ]
    elif numeric_bins and (
        len(bins) > 2
        or any(row["min_value"] < row["max_value"] for row in numeric_bins)
    ):
        matches = [
            *(row for row in numeric_bins if value <= row["max_value"]),
            numeric_bins[-1],
        ]
    else:
        matches = [row for row in bins if value in (row["level"], row["max_value"])]
    return matches[0] if matches else {"points": 0, "woe": 0.0}


def lookup_scorecard_values(
    scorecard: pd.DataFrame, df: pd.DataFrame, field: str
) -> pd.DataFrame:
    feature_bins = {
        name: bins.to_dict("records")
        for name, bins in scorecard.sort_values("bin").groupby("var_name")
    }
    values = {
        name: [lookup_bin(bins, value)[field] for value in df[name]]
        for name, bins in feature_bins.items()
    }
    return pd.DataFrame(values, index=df.index)


def assert_scores_match_scorecard(scorecard: pd.DataFrame, df: pd.DataFrame) -> None:
    points = lookup_scorecard_values(scorecard, df, "points")
    gaps = (points - scorecard.groupby("var_name")["points"].max()).to_dict("records")
    assert list(df["points"]) == list(points.sum(axis=1) + scorecard["start"][0])
    assert list(map(list, df["reasons"])) == [
        [c for c in sorted(row, key=row.get) if row[c] < 0][:4] for row in gaps
    ]
    np.testing.assert_allclose(
        1 / df["probability"] - 1, 20 * 2 ** ((df["points"] - 600) / 50), rtol=1e-6
    )


def test_reloaded_woe_encoder_matches_sql_without_shuffle(spark, awkward_dir, tmp_path):
    applications = Applications.load(spark, awkward_dir)
    encoder = save_and_reload(
        WoeEncoder(keyCol=APPLICANT_KEY, labelCol=LABEL).fit(applications.train),
        tmp_path,
    )
    encoded_df = encoder.transform(applications.stacked()).drop(LABEL)
    keys = [ORIGIN, APPLICANT_KEY]
    expected = (
        run_sql(WOE_INPUTS_SQL, awkward_dir)
        .to_pandas()
        .pivot(index=keys, columns="var_name", values="woe")
    )
    pd.testing.assert_frame_equal(
        encoded_df.toPandas().set_index(keys),
        expected,
        check_like=True,
        check_names=False,
    )
    assert "Exchange" not in physical_plan(encoded_df)


def test_scorecard_without_features_predicts_base_rate(spark):
    df = make_df(spark, id=range(8), x=["same"] * 8, y=[1, 0, 0, 0] * 2)
    scored_df = (
        Scorecard(**COLUMN_PARAMS)
        .fit(df)
        .transform(df)
        .select("probability", "reasons")
        .distinct()
    )
    assert scored_df.collect() == [(pytest.approx(0.25, abs=0.002), [])]
    with pytest.raises(SingleClassError):
        PointsCard.fit(df.where("y = 0"), "id", "y", {})


def test_woe_encoder_rejects_bin_count_above_limit(spark):
    df = make_df(spark, id=range(8), name=[*"abcdefgh"], y=[1, 0] * 4)
    with session_settings(spark, {MAX_LEVELS_SETTING: "7"}), pytest.raises(
        ValueError, match="too many bins"
    ):
        WoeEncoder(threshold=-1, **COLUMN_PARAMS).fit(df)


def test_reloaded_calibrator_returns_pooled_rates(spark, tmp_path):
    scores_df = make_df(spark, probability=[0.1, 0.4, 0.6, 0.9], y=[0, 1, 0, 1])
    calibrator = save_and_reload(Calibrator(labelCol="y").fit(scores_df), tmp_path)
    test_df = make_df(spark, id=range(4), probability=[0.0, 0.5, 1.0, None])
    assert column(calibrator.transform(test_df), "calibrated") == [0, 0.5, 1, None]


def test_enricher_schema_is_stable_across_new_deliveries(spark, tmp_path):
    june_df = make_df(spark, id=[1, 1, 2], price=[1.0, 3.0, 5.0], kind=["a", "b", "a"])
    rollup = Rollup(
        "o_", means=["price"], shares={"kind": []}, distinct={"kinds": "kind"}
    )
    store = RollupStore.create(
        f"{tmp_path}/store", {"orders": (rollup, june_df)}, "id", n_buckets=2
    )
    store.add("2025-06", {"orders": june_df})
    customers_df = make_df(spark, id=[1, 3])
    model = save_and_reload(
        HistoryEnricher(storeDir=f"{tmp_path}/store").fit(customers_df), tmp_path
    )
    store.add(
        "2025-07",
        {
            "orders": make_df(
                spark, id=[1, 1, 3], price=[8.0, None, 2.0], kind=["new", "a", "new"]
            )
        },
    )

    current_df = model.transform(customers_df, {model.fewKeys: True})
    as_of_june_df = model.transform(customers_df, {model.lastDelivery: "2025-06"})
    assert (
        current_df.columns
        == as_of_june_df.columns
        == ["id", "o_price", "o_kind_a", "o_kind_b", "kinds"]
    )
    assert sorted(current_df.collect()) == [(1, 4, 0.5, 0.25, 3), (3, 2, 0, 0, 1)]
    assert sorted(as_of_june_df.collect()) == [(1, 2, 0.5, 0.5, 2), (3, 0, 0, 0, 0)]


def test_job_resumes_without_refitting_and_scores_match_exported_scorecard(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_stages, "store_both_histories", interrupt)
        stored_stages.points_scorecard(spark, tiny_dir, tmp_path)
    monkeypatch.setattr(PointsCard, "fit", lambda *_: pytest.fail("fitted again"))
    scores = by_applicant(stored_stages.points_scorecard(spark, tiny_dir, tmp_path))

    preprocessor = PipelineModel(PipelineModel.load(f"{tmp_path}/stages").stages[:-1])
    features = by_applicant(preprocessor.transform(load_table(spark, tiny_dir, LATER)))
    scorecard = read_pandas(tmp_path, "scorecard")
    applications = by_applicant(read_pandas(tiny_dir, LATER))
    assert scores.index.equals(applications.index) and set(scorecard["var_name"]) - set(
        applications
    )
    assert_scores_match_scorecard(scorecard, features.join(scores))
    np.testing.assert_allclose(read_predictions(tmp_path)[LABEL], scores["probability"])
