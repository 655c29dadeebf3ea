"""Jobs that each fit one type of classifier on the numeric application columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorekit.models import boosting, forest, logistic
from scorekit.models.imputation import MeanImputer
from scorekit.models.training import Trainer, TrainingSet, score_packed
from scorekit.operators.metrics import roc_auc
from scorekit.operators.reshape import stack_tables, union_all
from scorekit.operators.rollup import add_rollups
from scorekit.operators.sampling import holdout_split, stratified_folds
from scorekit.plans.features import build_mean_rollup
from scorekit.plans.lending import (
    APPLICANT_KEY,
    APPLICANT_HISTORY,
    HOLDOUT_SEED,
    HOLDOUT_FRACTION,
    LABEL,
    N_FOLDS,
    TRAIN,
    numeric_features,
)
from scorekit.sources.tables import load_table, load_tables

_TRAIN_FILTER = "subset = 'train'"


def _impute_means(
    df: DataFrame, columns: Sequence[str], fitted_on: str = "true"
) -> DataFrame:
    return MeanImputer.fit(df.where(fitted_on), columns, default=0.0).transform(df)


def _split_and_impute(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``subset`` and impute missing values with means computed from the train subset only."""
    split = holdout_split(train, APPLICANT_KEY, HOLDOUT_FRACTION, HOLDOUT_SEED)
    return _impute_means(split, columns, fitted_on=_TRAIN_FILTER)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced logistic regression on all labelled applicants, and score them."""
    train = load_table(spark, data_dir, TRAIN)
    features = numeric_features(train)
    examples = TrainingSet.of(
        _impute_means(train, features), APPLICANT_KEY, features, LABEL
    )
    scored = score_packed(logistic.train_logistic(examples), examples.rows)
    return scored.select(APPLICANT_KEY, LABEL, "probability")


def _fit_and_score(trainer: Trainer, train: DataFrame) -> DataFrame:
    features = numeric_features(train)
    examples = TrainingSet.view(
        _split_and_impute(train, features), APPLICANT_KEY, features, LABEL, ["subset"]
    )
    return score_packed(trainer(examples.where(_TRAIN_FILTER)), examples.rows)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced random forest on 80% of the applicants, and score all of them."""
    return _fit_and_score(forest.train_forest, load_table(spark, data_dir, TRAIN))


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 boosted trees on 80% of the applicants, upweighting defaulters, and score all applicants."""
    return _fit_and_score(boosting.train_boosted, load_table(spark, data_dir, TRAIN))


def out_of_fold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled applicant with a logistic model fitted on the other folds."""
    train = load_table(spark, data_dir, TRAIN)
    features = numeric_features(train)
    with_folds = stratified_folds(
        _impute_means(train, features), APPLICANT_KEY, LABEL, N_FOLDS
    )
    examples = TrainingSet.of(with_folds, APPLICANT_KEY, features, LABEL, ["fold"])
    variants = [
        logistic.Variant(features, f"fold != {fold}") for fold in range(N_FOLDS)
    ]
    return union_all(
        score_packed(model, examples.rows.where(f"fold = {fold}"))
        for fold, model in enumerate(
            logistic.train_logistic_variants(examples, variants)
        )
    )


def history_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the holdout AUC lift of each history table's mean features over the application-only baseline."""
    tables = load_tables(spark, data_dir, [TRAIN, *APPLICANT_HISTORY])
    base_features = numeric_features(tables[TRAIN])
    rollups = {
        name: build_mean_rollup(name, tables[name]) for name in APPLICANT_HISTORY
    }
    enriched, history_features = add_rollups(
        _split_and_impute(tables[TRAIN], base_features),
        [(rollup, tables[name]) for name, rollup in rollups.items()],
        APPLICANT_KEY,
    )
    feature_sets = {
        "application": base_features,
        **{
            name: [*base_features, *rollup.labels(base_features)]
            for name, rollup in rollups.items()
        },
        "all": [*base_features, *history_features],
    }
    examples = TrainingSet.of(
        enriched, APPLICANT_KEY, feature_sets["all"], LABEL, ["subset"]
    )
    variants = [logistic.Variant(features) for features in feature_sets.values()]
    models = logistic.train_logistic_variants(examples.where(_TRAIN_FILTER), variants)

    def score_holdout(model: logistic.LogisticModel) -> DataFrame:
        holdout = (
            examples.where(f"NOT {_TRAIN_FILTER}")
            .with_features(model.feature_names)
            .rows
        )
        return score_packed(model, holdout).selectExpr(
            "*", f"{len(model.feature_names)} AS n_features"
        )

    scores = map(score_holdout, models)
    stacked = stack_tables(dict(zip(feature_sets, scores)), "feature_set")
    return roc_auc(
        stacked, "probability", LABEL, by=["feature_set", "n_features"]
    ).selectExpr(
        "feature_set",
        "n_features",
        "event + nonevent AS n_holdout",
        "auc",
        "auc - max(if(feature_set = 'application', auc, NULL)) OVER () AS lift",
    )
