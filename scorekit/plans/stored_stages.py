"""Jobs that fit an ML pipeline on the training data, save it, and apply the reloaded model."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.sql import lookup
from scorekit.ml.classifiers import BalancedBoosting, BalancedForest, BalancedLogistic
from scorekit.ml.history import HistoryEnricher
from scorekit.ml.preparation import (
    ChainedImputer,
    FlagMapper,
    IndicatorEncoder,
    InformationValueSelector,
    InformationValueSelectorModel,
    OutlierDetector,
    SentinelRemover,
)
from scorekit.ml.scorecards import Scorecard
from scorekit.ml.selection import cross_validate
from scorekit.models.points import PointScale
from scorekit.operators.evidence import IV_THRESHOLD
from scorekit.operators.reshape import melt_numbers, map_slots_to_names, stack_tables
from scorekit.plans.cleaning import EMPLOYMENT_COLUMN
from scorekit.plans.encoding import FLAG_CODES
from scorekit.plans.history_store import store_both_histories, store_earlier_history
from scorekit.plans.lending import (
    APPLICANT_KEY,
    APPLICANT_HISTORY,
    APPLICATION_TABLES,
    LABEL,
    LATER,
    LATER_HISTORY,
    HIGH_CARDINALITY_THRESHOLD,
    N_FOLDS,
    ORIGIN,
    TRAIN,
    union_applicants,
    load_extract,
)
from scorekit.plans.scoring import (
    load_with_stored_types,
    prediction_table,
    store_input_types,
    write_predictions,
)
from scorekit.sources.outputs import Outputs, ResumableOutputs

STAGES = "stages"
# Information value a feature must exceed to be selected, for each screening level.
IV_THRESHOLDS = {"loose": IV_THRESHOLD, "strict": 0.1}

_COLUMN_PARAMS = {"keyCol": APPLICANT_KEY, "labelCol": LABEL}


def encoding_stages() -> list[Estimator | Transformer]:
    """Return stages that map flags to 0/1, one-hot encode other text (drop-first) and null the unemployed sentinel."""
    return [
        FlagMapper(codes=FLAG_CODES),
        IndicatorEncoder(dropFirst=True),
        SentinelRemover(inputCol=EMPLOYMENT_COLUMN),
    ]


def balanced_classifiers() -> dict[str, Estimator]:
    estimator_classes = {
        "logistic": BalancedLogistic,
        "forest": BalancedForest,
        "boosted": BalancedBoosting,
    }
    return {
        name: estimator_cls(**_COLUMN_PARAMS)
        for name, estimator_cls in estimator_classes.items()
    }


def _stored(outputs: Outputs, pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit, save and reload the pipeline. Fitting is skipped if an interrupted run already saved the model."""
    store_input_types(outputs, train)
    outputs.create(STAGES, lambda path: pipeline.fit(train).save(path))
    return PipelineModel.load(outputs.path(STAGES))


def stored_preparation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an encoding, sentinel removal and feature selection pipeline, and apply the saved model to a later batch.

    Writes ``stages``. Returns every selected feature of the training and later applicants, including missing
    values, with its information value.
    """
    outputs = ResumableOutputs(spark, out_dir, "stored_preparation", data_dir, [TRAIN])
    tables = load_extract(spark, data_dir, [TRAIN, LATER])
    model = _stored(
        outputs,
        Pipeline(
            stages=[*encoding_stages(), InformationValueSelector(**_COLUMN_PARAMS)]
        ),
        tables[TRAIN],
    )
    _, encoder, _, selector = model.stages
    feature_labels = encoder.labels(tables[TRAIN])
    selected_ivs = selector["kept"]
    prepared_df = stack_tables(
        {
            "train": model.transform(tables[TRAIN]),
            "later": model.transform(tables[LATER]),
        },
        ORIGIN,
    )
    long_df = melt_numbers(prepared_df, list(selected_ivs), [ORIGIN, APPLICANT_KEY])
    with_iv_df = long_df.selectExpr(
        "*", f"{lookup(selected_ivs.values(), 'double')} AS iv"
    )
    return map_slots_to_names(
        with_iv_df, map(feature_labels.get, selected_ivs), "feature"
    )


def stored_outlier_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the outlier detector on the training data, and flag outliers in all three tables with the saved model.

    Writes ``stages``: the measurement columns, their imputation regressions, the forest and the threshold.
    """
    outputs = ResumableOutputs(
        spark, out_dir, "stored_outlier_detector", data_dir, [TRAIN]
    )
    tables = load_extract(spark, data_dir, list(APPLICATION_TABLES.values()))
    detector = OutlierDetector(
        keyCol=APPLICANT_KEY,
        excludeCols=[LABEL],
        distinctAbove=HIGH_CARDINALITY_THRESHOLD,
    )
    flagged_df = _stored(outputs, Pipeline(stages=[detector]), tables[TRAIN]).transform(
        union_applicants(tables)
    )
    return flagged_df.select(
        ORIGIN, APPLICANT_KEY, "score", "threshold", "decision", "anomaly"
    )


def model_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    screens: Mapping[str, float] = IV_THRESHOLDS,
    classifiers: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Select an IV threshold and a classifier by cross-validation, then refit and save the best pipeline.

    Each fold refits the whole pipeline: category levels, sentinel, feature selection, imputation and classifier.
    Writes ``candidates``, with one row per candidate and fold, and the best pipeline as ``stages``, which scores
    raw applicants. Returns each candidate's out-of-fold probability for every training applicant.
    """
    outputs = Outputs(spark, out_dir, "model_selection")
    train = load_extract(spark, data_dir, [TRAIN])[TRAIN]
    encoding, classifiers = encoding_stages(), classifiers or balanced_classifiers()
    preprocessing = {
        screen: [
            *encoding,
            InformationValueSelector(threshold=threshold, **_COLUMN_PARAMS),
            ChainedImputer(**_COLUMN_PARAMS),
        ]
        for screen, threshold in screens.items()
    }
    grid = {
        f"{screen} {model}": (screen, model)
        for screen in screens
        for model in classifiers
    }
    candidates = {
        name: Pipeline(stages=[*preprocessing[s], classifiers[m]])
        for name, (s, m) in grid.items()
    }
    cv_result = cross_validate(candidates, train, APPLICANT_KEY, LABEL, N_FOLDS)
    _stored(outputs, candidates[cv_result.best], train)

    def summarize_fold(name: str, fold: int) -> tuple:
        stages = cv_result.fold_models[name][fold].stages
        selected_ivs = next(
            stage["kept"]
            for stage in stages
            if isinstance(stage, InformationValueSelectorModel)
        )
        aucs = cv_result.fold_aucs[name][fold], cv_result.mean_aucs[name]
        return (
            name,
            *grid[name],
            fold,
            len(selected_ivs),
            sum(selected_ivs.values(), 0.0),
            *aucs,
            name == cv_result.best,
        )

    schema = """candidate string, screen string, model string, fold int, n_features int, iv_sum double,
                auc double, mean_auc double, chosen boolean"""
    summary_df = spark.createDataFrame(
        [summarize_fold(name, fold) for name in grid for fold in range(N_FOLDS)], schema
    )
    report_df = outputs.table("candidates", summary_df.coalesce(1))
    return cv_result.predictions.join(
        F.broadcast(report_df), ["candidate", "fold"]
    ).select(
        "screen",
        "model",
        APPLICANT_KEY,
        LABEL,
        "fold",
        "n_features",
        "iv_sum",
        "probability",
        "mean_auc",
        "chosen",
    )


def points_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scale: PointScale = PointScale(),
) -> DataFrame:
    """Build a points-based scorecard from form and history features, and score a later batch with reason codes.

    The scorecard is fitted before the later history is added to the ``feature_store``, to prevent data leakage.
    Writes the store, ``stages`` (a pipeline that scores raw applicants), the readable ``scorecard``, ``scores``
    and ``predictions.csv``. Returns each later applicant's ``points``, the corresponding ``probability`` of
    default, and ``reasons``, the columns that cost the most points.
    """
    inputs = [TRAIN, LATER, *APPLICANT_HISTORY, *LATER_HISTORY.values()]
    outputs = ResumableOutputs(
        spark, out_dir, "points_scorecard", data_dir, inputs, scale
    )
    tables = load_extract(spark, data_dir, [TRAIN, LATER])
    store_dir = outputs.path("feature_store")
    stages = [
        SentinelRemover(inputCol=EMPLOYMENT_COLUMN),
        HistoryEnricher(storeDir=store_dir),
        Scorecard(scale=asdict(scale), **_COLUMN_PARAMS),
    ]
    store_earlier_history(store_dir, spark, data_dir)
    model = _stored(outputs, Pipeline(stages=stages), tables[TRAIN])
    _, enricher, scorecard = model.stages
    outputs.table("scorecard", scorecard.table(spark).coalesce(1))

    store_both_histories(store_dir, spark, data_dir)
    transformed_df = model.transform(tables[LATER], {enricher.fewKeys: True})
    scores_df = outputs.table(
        "scores",
        transformed_df.select(APPLICANT_KEY, "points", "probability", "reasons"),
    )
    write_predictions(outputs, prediction_table(scores_df))
    return scores_df


def apply_stored_stages(
    spark: SparkSession, data_dir: str, model_dir: str, table: str = LATER
) -> DataFrame:
    """Preprocess, flag or score a table of raw applicants with the ``stages`` pipeline saved in ``model_dir``."""
    artifacts = Outputs(spark, model_dir, "stages", reopen=True)
    return PipelineModel.load(artifacts.path(STAGES)).transform(
        load_with_stored_types(artifacts, data_dir, [table])[table]
    )
