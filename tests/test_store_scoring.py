"""Test that scoring from the feature store matches scoring from the raw history tables."""

import json

import pandas as pd

from scorekit.plans import comparison
from scorekit.plans.lending import LATER, LATER_HISTORY
from tests.support import assert_same_rows, read_pandas


def test_store_scoring_matches_raw_history_and_supports_past_snapshots(
    spark, awkward_dir, tmp_path
):
    model_dir = tmp_path / "fitted"
    config = comparison.PreparationConfig(remove_outliers=False)
    current_df = comparison.score_from_feature_store(
        spark, awkward_dir, model_dir, config
    )
    assert json.loads((model_dir / "deliveries.json").read_text()) == [
        "earlier",
        "later",
    ]

    read_pandas(awkward_dir, LATER).to_parquet(
        tmp_path / f"{LATER}.parquet", index=False
    )
    past_df = comparison.score_with_store(
        spark, tmp_path, model_dir, model_dir / "features", delivery="earlier"
    )
    (past_rows, past_risk), (current_rows, current_risk) = (
        df.groupBy().sum("history_rows", "probability").first()
        for df in (past_df, current_df)
    )
    assert (
        past_df.count() == current_df.count()
        and past_rows < current_rows
        and abs(past_risk - current_risk) > 0.01
    )

    for name, later_name in LATER_HISTORY.items():
        history = pd.concat(
            [read_pandas(awkward_dir, name), read_pandas(awkward_dir, later_name)]
        )
        history.to_parquet(tmp_path / f"{name}.parquet", index=False)
    expected_df = comparison.score_with_pipeline(
        spark, tmp_path, model_dir, table=LATER
    )
    assert_same_rows(current_df.select(expected_df.columns), expected_df)
