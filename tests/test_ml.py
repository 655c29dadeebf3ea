"""Tests for Spark ML stages: standalone use, pipelines, persistence and cross-validation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import TrainValidationSplit

from scorekit.ml.classifiers import BalancedForest, BalancedLogistic
from scorekit.ml.preparation import (
    ChainedImputer,
    FlagMapper,
    IndicatorEncoder,
    InformationValueSelector,
    OutlierDetector,
    SentinelRemover,
)
from scorekit.ml.selection import cross_validate
from scorekit.models.outliers import OutlierRule
from scorekit.models.training import SingleClassError
from scorekit.plans import cleaning, stored_stages
from scorekit.plans.lending import APPLICANT_KEY, LABEL, LATER, ORIGIN, TEST, TRAIN
from scorekit.plans.stored_stages_sql import PREPARED_FEATURES_SQL
from scorekit.sources.tables import load_tables
from tests.support import assert_same_rows, by_applicant, column, make_df, read_pandas

COLUMN_PARAMS = {"keyCol": "id", "labelCol": "y"}


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"id": range(300), "x": rng.normal(size=300), "noise": rng.normal(size=300)}
    )
    return pdf.assign(y=(pdf["x"] + rng.normal(size=300) > 1).astype(int))


def test_each_stage_works_standalone(spark):
    string_columns = {"flag": ["Y", "N", "y", None], "kind": ["a", "B", "b", None]}
    train_df = make_df(
        spark, id=range(4), y=[0, 0, 1, 1], days=[1, 9, 9, 2], **string_columns
    )
    test_df = make_df(
        spark, id=[0, 1], flag=["N", "?"], kind=["b", "unseen"], days=[9, 10]
    )
    assert column(
        FlagMapper(codes={"flag": {"Y": 1, "N": 0}}).transform(test_df), "flag"
    ) == [0, None]
    assert column(
        SentinelRemover(inputCol="days").fit(train_df).transform(test_df), "days"
    ) == [None, 10]
    encoder = IndicatorEncoder(excludeCols=["flag"])
    assert encoder.fit(train_df).transform(test_df).drop("flag", "days").collect() == [
        (0, 0, 0, 1),
        (1, 0, 0, 0),
    ]
    assert list(encoder.fit(train_df).labels(test_df).items())[-1] == (
        "kind_b#2",
        "kind_b",
    )
    assert encoder.fit(train_df, {encoder.dropFirst: True})["levels"] == {
        "kind": ["a", "b"]
    }
    selector = InformationValueSelector(inputCols=["days"], **COLUMN_PARAMS)
    assert selector.fit(train_df).transform(test_df).columns == ["id", "flag", "kind"]


def test_reloaded_pipeline_matches_fitted_pipeline_on_later_batch(
    spark, awkward_dir, tmp_path
):
    tables = load_tables(spark, awkward_dir, [TRAIN, LATER])
    column_params = {"keyCol": APPLICANT_KEY, "labelCol": LABEL}
    selector = InformationValueSelector(threshold=0.5, **column_params)
    estimators = [
        selector,
        ChainedImputer(**column_params),
        BalancedForest(numTrees=2, **column_params),
    ]
    Pipeline(stages=[*stored_stages.encoding_stages(), *estimators]).save(
        f"{tmp_path}/unfitted"
    )
    fitted = Pipeline.load(f"{tmp_path}/unfitted").fit(tables[TRAIN])
    fitted.save(f"{tmp_path}/fitted")
    reloaded = PipelineModel.load(f"{tmp_path}/fitted")
    assert (
        min(reloaded.stages[3]["kept"].values()) > 0.5
        and reloaded.stages[-1].classifier.forest.getNumTrees == 2
    )
    assert_same_rows(reloaded.transform(tables[LATER]), fitted.transform(tables[LATER]))


def test_train_validation_split_tunes_stage_params(spark, table):
    logistic = BalancedLogistic(**COLUMN_PARAMS)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="y"
    )
    param_grid = [{logistic.inputCols: [name]} for name in ("noise", "x")]
    tuner = TrainValidationSplit(
        estimator=logistic, estimatorParamMaps=param_grid, evaluator=evaluator, seed=1
    )
    assert tuner.fit(
        spark.createDataFrame(table)
    ).bestModel.classifier.feature_names == ["x"]


def test_cross_validation_requires_both_classes_in_every_fold(spark):
    with pytest.raises(SingleClassError):
        cross_validate(
            {"own": BalancedLogistic(**COLUMN_PARAMS)},
            make_df(spark, id=range(6), y=[1, 0, 0] * 2),
            "id",
            "y",
        )


def test_saved_detector_flags_later_applicants_without_refitting(
    spark, small_dir, tmp_path, monkeypatch
):
    flagged = stored_stages.stored_outlier_detector(
        spark, small_dir, tmp_path
    ).toPandas()
    train, test, later = (
        by_applicant(flagged[flagged[ORIGIN] == origin])
        for origin in ("train", "test", "later")
    )
    np.testing.assert_allclose(
        train["score"],
        by_applicant(cleaning.remove_outliers(spark, small_dir))["score"],
    )
    np.testing.assert_allclose(flagged["threshold"], np.quantile(train["score"], 0.1))
    assert flagged["decision"].equals(flagged["score"] - flagged["threshold"])
    assert (flagged["anomaly"] == np.where(flagged["decision"] < 0, -1, 1)).all()

    applications = [
        by_applicant(read_pandas(small_dir, name)) for name in (TEST, LATER)
    ]
    matched = (
        applications[0]
        .assign(first=test["score"])
        .merge(applications[1].assign(second=later["score"]))
    )
    assert len(matched) and (matched["first"] == matched["second"]).all()

    monkeypatch.setattr(
        OutlierRule, "without_threshold", lambda *_: pytest.fail("fitted again")
    )
    rescored = by_applicant(
        stored_stages.apply_stored_stages(spark, small_dir, tmp_path)
    )
    pd.testing.assert_frame_equal(
        rescored, applications[1].join(later.drop(columns=ORIGIN))
    )


def test_detector_without_feature_columns_flags_no_outliers(spark, tmp_path):
    df = make_df(spark, id=range(3), x=[1, 1, 9])
    detector = OutlierDetector(keyCol="id", distinctAbove=2).fit(df)
    detector.save(f"{tmp_path}/detector")
    flagged_df = type(detector).load(f"{tmp_path}/detector").transform(df)
    assert flagged_df.drop("id", "x").distinct().collect() == [(None, None, None, 1)]
