"""Tests for the results, output files and fitted parameters of model training jobs on a sample extract."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from scorekit.operators.sampling import stratified_folds
from scorekit.plans import classifiers, cleaning, comparison, scoring
from scorekit.plans.lending import APPLICANT_KEY, APPLICANT_HISTORY, LABEL, TEST, TRAIN
from scorekit.plans.lending_sql import FORM_NUMERIC_COLUMNS, numeric_feature_columns
from scorekit.sources.tables import load_tables
from tests.support import by_applicant, read_pandas


@pytest.fixture(scope="module")
def train(small_dir) -> pd.DataFrame:
    return by_applicant(read_pandas(small_dir, TRAIN))


@pytest.fixture(scope="module")
def unlabelled(small_dir) -> pd.DataFrame:
    return by_applicant(read_pandas(small_dir, TEST))


def impute_means(pdf: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    means = train[FORM_NUMERIC_COLUMNS].astype(float).mean().fillna(0)
    return pdf[FORM_NUMERIC_COLUMNS].astype(float).fillna(means).to_numpy()


def test_history_feature_lift_compares_feature_sets_on_same_holdout(spark, small_dir):
    report = (
        classifiers.history_feature_lift(spark, small_dir)
        .toPandas()
        .set_index("feature_set")
    )
    added_feature_counts = {
        name: len(numeric_feature_columns(name)) for name in APPLICANT_HISTORY
    }
    added_feature_counts |= {
        "application": 0,
        "all": sum(added_feature_counts.values()),
    }
    assert (
        report["n_features"] - len(FORM_NUMERIC_COLUMNS)
    ).to_dict() == added_feature_counts
    assert report["n_holdout"].nunique() == 1
    assert (report["auc"] > 0.65).all()
    np.testing.assert_allclose(
        report["lift"], report["auc"] - report["auc"]["application"]
    )


def test_remove_outliers_drops_lowest_decile_and_preserves_values(
    spark, small_dir, train, tmp_path
):
    flagged = by_applicant(cleaning.remove_outliers(spark, small_dir, tmp_path))
    assert flagged["kept"].equals(flagged["score"] >= flagged["score"].quantile(0.1))
    assert (~flagged["kept"]).sum() == len(train) // 10
    assert flagged["kept"][train["amt_credit"].nlargest(20).index].mean() < 0.5
    pd.testing.assert_frame_equal(
        by_applicant(read_pandas(tmp_path, TRAIN)),
        train[flagged["kept"]],
        check_dtype=False,
    )


def test_remove_outliers_keeps_all_rows_without_high_cardinality_columns(
    spark, tiny_dir
):
    flagged = cleaning.remove_outliers(spark, tiny_dir).toPandas()
    assert flagged["kept"].all() and flagged["score"].isna().all()


def test_clean_applicants_writes_train_test_and_quality_reports(
    spark, small_dir, train, unlabelled, tmp_path
):
    result = by_applicant(cleaning.clean_applicants(spark, small_dir, tmp_path))
    assert result["kept"][unlabelled.index].all()
    retained = train[result["kept"][train.index]].replace(
        {"days_employed": {999999: np.nan}}
    )
    assert len(retained) == 0.9 * len(train)
    pd.testing.assert_frame_equal(
        by_applicant(read_pandas(tmp_path, TRAIN)), retained, check_dtype=False
    )
    assert read_pandas(tmp_path, TEST)["days_employed"].max() <= 0
    assert result["days_employed"].max() <= 0

    missing_counts = read_pandas(tmp_path, "missing_report").set_index("column_name")[
        "missing_total"
    ]
    assert (
        missing_counts.to_dict()
        == retained.drop(columns=LABEL).reset_index().isna().sum().to_dict()
    )
    n_duplicates = retained.drop(columns=LABEL).duplicated(keep=False).sum()
    assert (
        read_pandas(tmp_path, "duplicate_report")["n_duplicates"].item() == n_duplicates
    )
    class_counts = read_pandas(tmp_path, "label_report").set_index(LABEL)["n_rows"]
    assert class_counts.to_dict() == retained[LABEL].value_counts().to_dict()


def test_isolation_scores_decrease_with_distance_from_centroid(spark, small_dir, train):
    scores = by_applicant(cleaning.isolation_scores(spark, small_dir))["score"]
    inputs = train[list(cleaning.ISOLATION_COLUMNS)]
    squared_distance = (((inputs - inputs.mean()) / inputs.std()) ** 2).sum(axis=1)
    assert scores.between(-1, 0).all()
    assert scores.rank().corr(squared_distance.rank()) < -0.6


def assert_imputation_matches_least_squares(
    long_pdf: pd.DataFrame, target_col: str
) -> None:
    imputed, observed = (
        long_pdf.pivot(index=APPLICANT_KEY, columns="column_name", values=v)
        for v in ("value", "observed")
    )
    assert imputed.notna().all(axis=None) and imputed[observed.notna()].equals(observed)
    predictors = imputed.drop(columns=target_col)
    design_matrix = np.column_stack(
        [np.ones(len(predictors)), (predictors - predictors.mean()) / predictors.std()]
    )
    is_observed = observed[target_col].notna().to_numpy()
    fitted = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix[is_observed], observed[target_col][is_observed]
        )[0]
    )
    assert (
        np.sqrt(np.mean((imputed[target_col] - fitted)[~is_observed] ** 2))
        < 0.25 * observed[target_col].std()
    )


def test_iterative_impute_fills_missing_values_in_train_and_test(
    spark, small_dir, unlabelled
):
    long_pdf = cleaning.iterative_impute(spark, small_dir).toPandas()
    assert long_pdf[long_pdf["origin"] == "test"]["value"].count() == 8 * len(
        unlabelled
    )
    for name in ("amt_annuity", "ext_score_1"):
        assert_imputation_matches_least_squares(
            long_pdf[long_pdf["origin"] == "train"], name
        )


def test_block_impute_fills_each_block_independently(spark, small_dir, tmp_path):
    long_pdf = cleaning.block_impute(spark, small_dir, tmp_path).toPandas()
    assert_imputation_matches_least_squares(
        long_pdf[long_pdf["block"] == 1], "amt_annuity"
    )
    assert_imputation_matches_least_squares(
        long_pdf[long_pdf["block"] == 2], "ext_score_1"
    )
    imputed = by_applicant(read_pandas(tmp_path, "completed"))
    assert list(imputed.columns) == [
        *cleaning.AMOUNT_COLUMNS,
        *cleaning.EXTERNAL_SCORES,
    ]
    assert imputed.notna().all(axis=None)


def test_model_inputs_writes_three_imputed_matrices_with_same_features(
    spark, small_dir, train, unlabelled, tmp_path
):
    long_df = comparison.model_inputs(spark, small_dir, tmp_path)
    iv_by_feature = json.loads((tmp_path / "preparation.json").read_text())[
        "information_value"
    ]
    assert min(iv_by_feature.values()) > 0.02
    assert "ext_score_2" in iv_by_feature and any(
        name.startswith("bureau_") for name in iv_by_feature
    )

    matrices = (read_pandas(tmp_path, name) for name in ("train", "holdout", "scoring"))
    train_pdf, holdout_pdf, scoring_pdf = map(by_applicant, matrices)
    assert (
        list(train_pdf.columns) == list(holdout_pdf.columns) == [LABEL, *iv_by_feature]
    )
    assert list(scoring_pdf.columns) == list(iv_by_feature)
    assert scoring_pdf.index.equals(unlabelled.index)
    assert (
        len(train_pdf.index.union(holdout_pdf.index))
        == len(train_pdf) + len(holdout_pdf)
        == 0.9 * len(train)
    )
    assert all(
        np.isfinite(matrix).all(axis=None)
        for matrix in (train_pdf, holdout_pdf, scoring_pdf)
    )
    assert long_df.count() == (
        len(train_pdf) + len(holdout_pdf) + len(scoring_pdf)
    ) * len(iv_by_feature)


def test_model_comparison_evaluates_three_models_on_same_rows(spark, awkward_dir):
    report = comparison.model_comparison(spark, awkward_dir).toPandas()
    fold_sizes = report.pivot(
        index=["dataset", "fold"], columns="model", values="n_rows"
    )
    assert fold_sizes.shape == (7, 3) and (fold_sizes.nunique(axis=1) == 1).all()
    totals = fold_sizes["logistic"].groupby("dataset").sum()
    assert totals["holdout"] == totals["final"]
    assert totals["train"] + totals["holdout"] == len(read_pandas(awkward_dir, TRAIN))
    assert report["accuracy"].between(0, 1).all()
