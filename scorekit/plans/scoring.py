"""Jobs that save a fitted model and predict the probability of default for unlabelled applicants."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.schema import columns_between, text_columns
from scorekit.functions.sql import literal, lookup
from scorekit.models.boosting import (
    BoostingRun,
    BoostingSettings,
    boost_together,
    score_together,
    train_boosted_early_stop,
)
from scorekit.models.calibration import Calibration
from scorekit.models.explanations import count_leaf_rows
from scorekit.models.imputation import MeanImputer
from scorekit.models.logistic import train_logistic
from scorekit.models.scorer import Scorer
from scorekit.models.training import TrainingSet, score_packed
from scorekit.operators.cleaning import fill_constant
from scorekit.operators.key_filter import KeyFilter
from scorekit.operators.profiling import column_profile
from scorekit.operators.reshape import stack_tables
from scorekit.operators.sampling import holdout_split
from scorekit.plans.encoding import (
    fill_form_nulls,
    fit_tree_encoder,
    profile_encoded_forms,
)
from scorekit.plans.features import (
    add_all_features,
    fit_history_rollups,
    restore_rollups,
)
from scorekit.plans.lending import (
    APPLICANT_KEY,
    APPLICANT_HISTORY,
    FORM_RANGE,
    MISSING_SENTINEL,
    HOLDOUT_FRACTION,
    KNOWN_TYPES,
    LABEL,
    LATER,
    ORIGIN,
    TEST,
    TRAIN,
    VALIDATION_SEED,
    Applications,
    assign_subsets,
    load_extract,
    numeric_features,
)
from scorekit.runtime.parallel import map_concurrently
from scorekit.runtime.workspace import checkpoint
from scorekit.sources.outputs import Outputs, ResumableOutputs

MODEL = "model"
ROLLUPS = "rollups"
INPUT_TYPES = "input_types"
LEAF_ROWS = "leaf_rows"
CALIBRATION = "calibration"

_VALIDATION_FILTER = "subset = 'valid'"


def fit_logistic_scorer(train: DataFrame) -> Scorer:
    """Fit a class-balanced logistic regression on the numeric features, with mean imputation."""
    features = numeric_features(train)
    imputer = MeanImputer.fit(train, features, default=0.0)
    dataset = TrainingSet.of(imputer.transform(train), APPLICANT_KEY, features, LABEL)
    return Scorer(imputer.fills, train_logistic(dataset))


def load_scorer(outputs: Outputs) -> Scorer:
    return Scorer.from_dict(outputs.read_json(MODEL))


def store_input_types(outputs: Outputs, *tables: DataFrame) -> None:
    """Save the input column types, so that a later CSV delivery is read with the same schema."""
    outputs.write_json(
        INPUT_TYPES, dict(column for df in tables for column in df.dtypes)
    )


def load_with_stored_types(
    artifacts: Outputs, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    column_types = (
        artifacts.read_json(INPUT_TYPES)
        if artifacts.has_json(INPUT_TYPES)
        else KNOWN_TYPES
    )
    return load_extract(artifacts.spark, data_dir, names, column_types)


def store_scorer(outputs: Outputs, scorer: Scorer, *inputs: DataFrame) -> None:
    """Save the input types and ``model.json``. The model is written last, so a job that finds it can skip training."""
    store_input_types(outputs, *inputs)
    outputs.write_json(MODEL, scorer.to_dict())


def prediction_table(scored_df: DataFrame) -> DataFrame:
    """Select the applicant key and the probability of default, aliased to the label column name."""
    return scored_df.selectExpr(APPLICANT_KEY, f"probability AS {LABEL}")


def write_predictions(
    outputs: Outputs, predictions_df: DataFrame, name: str = "predictions"
) -> None:
    outputs.csv(name, predictions_df.toDF("SK_ID_CURR", "TARGET"))


def _export_predictions(outputs: Outputs, scored_df: DataFrame) -> DataFrame:
    """Checkpoint the predictions so that scoring runs once, write ``predictions.csv``, and return them."""
    predictions_df = checkpoint(prediction_table(scored_df))
    write_predictions(outputs, predictions_df)
    return predictions_df


def score_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic model, then reload it to score the unlabelled applicants.

    Writes ``model.json`` and ``predictions.csv``.
    """
    outputs = ResumableOutputs(spark, out_dir, "score_batch", data_dir, [TRAIN, TEST])
    applications = Applications.load(spark, data_dir)
    if not outputs.has_json(MODEL):
        store_scorer(
            outputs, fit_logistic_scorer(applications.train), applications.train
        )
    return _export_predictions(outputs, load_scorer(outputs).score(applications.test))


def score_with_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    table: str = TEST,
) -> DataFrame:
    """Score a table of applicants with the model saved in ``model_dir``.

    Writes ``predictions.csv``. If the model uses history features, they are built as in training, from these
    applicants' rows only. If it was saved with a calibration, the predictions are calibrated probabilities.
    """
    outputs = Outputs(spark, out_dir, "score_with_model")
    artifacts = Outputs(spark, model_dir, "model", reopen=True)
    rollups = (
        restore_rollups(artifacts.read_json(ROLLUPS))
        if artifacts.has_json(ROLLUPS)
        else {}
    )
    tables = load_with_stored_types(artifacts, data_dir, [table, *rollups])
    df = tables[table]
    if rollups:
        applicant_filter = KeyFilter(df, APPLICANT_KEY)
        df, _ = add_all_features(
            df,
            {name: applicant_filter.apply(tables[name]) for name in rollups},
            rollups,
        )
    scored_df = load_scorer(artifacts).score(df)
    if artifacts.has_json(CALIBRATION):
        calibrated_df = Calibration(**artifacts.read_json(CALIBRATION)).transform(
            scored_df, "probability"
        )
        scored_df = calibrated_df.selectExpr(APPLICANT_KEY, "calibrated AS probability")
    return _export_predictions(outputs, scored_df)


def _validation_split(labelled_df: DataFrame) -> TrainingSet:
    """Build a training set from all numeric features, with a ``subset`` column of 'train' or 'valid'."""
    split_df = holdout_split(
        labelled_df, APPLICANT_KEY, HOLDOUT_FRACTION, VALIDATION_SEED, held_out="valid"
    )
    return TrainingSet.view(
        split_df, APPLICANT_KEY, numeric_features(labelled_df), LABEL, ["subset"]
    )


def _missing_sentinels(df: DataFrame, columns: Sequence[str]) -> dict[str, str | float]:
    string_columns = set(text_columns(df))
    return {
        name: str(MISSING_SENTINEL) if name in string_columns else MISSING_SENTINEL
        for name in columns
    }


def boosted_early_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train boosted trees on the numeric features with early stopping, and return the AUC per round.

    Writes ``model.json``: the trees up to the round with the best validation AUC.
    """
    outputs = Outputs(spark, out_dir, "boosted_early_stop")
    train = load_extract(spark, data_dir, [TRAIN])[TRAIN]
    features = numeric_features(train)
    dataset = _validation_split(fill_constant(train, features, MISSING_SENTINEL))
    model, curve = train_boosted_early_stop(dataset, _VALIDATION_FILTER, settings)
    store_scorer(outputs, Scorer(_missing_sentinels(train, features), model), train)
    return curve.to_frame(spark)


def _fit_form_booster(
    outputs: Outputs, applications: Applications, settings: BoostingSettings
) -> Scorer:
    form_columns = columns_between(applications.train, *FORM_RANGE)
    imputed = fill_form_nulls(applications)
    encoder = fit_tree_encoder(imputed)

    def write_profiles() -> None:
        raw_profile_df = column_profile(applications.stacked(), form_columns, digits=0)
        outputs.tables(
            {
                "profile_before": raw_profile_df,
                "profile_after": profile_encoded_forms(imputed, encoder),
            }
        )

    def fit_scorer() -> Scorer:
        dataset = _validation_split(encoder.transform(imputed.train))
        model, curve = train_boosted_early_stop(dataset, _VALIDATION_FILTER, settings)
        outputs.table("learning_curve", curve.to_frame(outputs.spark))
        outputs.write_json(
            LEAF_ROWS,
            count_leaf_rows(model, dataset.rows.where(f"NOT {_VALIDATION_FILTER}")),
        )
        return Scorer(
            _missing_sentinels(applications.train, form_columns), model, encoder
        )

    _, scorer = map_concurrently(
        outputs.spark, lambda task: task(), [write_profiles, fit_scorer]
    )
    return scorer


def boosted_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Encode all form columns, train boosted trees with early stopping, and score the unlabelled applicants.

    Writes ``profile_before`` and ``profile_after`` (column profiles before and after encoding), ``learning_curve``,
    ``leaf_rows.json`` for explanations, ``model.json`` and ``predictions.csv``. A run interrupted after training
    resumes from the saved model when rerun with the same ``out_dir``.
    """
    outputs = ResumableOutputs(
        spark, out_dir, "boosted_scoring", data_dir, [TRAIN, TEST], settings
    )
    applications = Applications.load(spark, data_dir)
    if not outputs.has_json(MODEL):
        store_scorer(
            outputs,
            _fit_form_booster(outputs, applications, settings),
            applications.train,
        )
    return _export_predictions(outputs, load_scorer(outputs).score(applications.test))


def later_delivery_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save the boosted model, then reload it to score ``application_later``.

    Writes the outputs of :func:`boosted_scoring` to ``model``, and the later delivery's predictions to ``later``.
    Returns the union of both sets of predictions, with an ``origin`` column.
    """
    outputs = Outputs(spark, out_dir, "later_delivery_scoring")
    test_scores_df = boosted_scoring(spark, data_dir, outputs.path("model"), settings)
    later_scores_df = score_with_model(
        spark, data_dir, outputs.path("model"), outputs.path("later"), LATER
    )
    return stack_tables({"test": test_scores_df, "later": later_scores_df}, ORIGIN)


def tuning_candidates(base: BoostingSettings) -> Mapping[str, BoostingSettings]:
    """Return the base settings and three variants that each change one hyperparameter."""
    return {
        "base": base,
        "step": replace(base, step=0.3),
        "weighted": replace(base, balance_classes=True),
        "l1": replace(base, tree=replace(base.tree, leaf_l1_penalty=10.0)),
    }


def booster_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    candidates: Mapping[str, BoostingSettings] | None = None,
) -> DataFrame:
    """Train candidate models on the same split of the encoded form columns, and select the best by validation AUC.

    Candidates default to the :func:`tuning_candidates` of ``settings``, and all share the same data scans. Writes
    ``candidates.json``, ``learning_curves`` and the best model's ``model.json``. Returns each candidate's
    predicted probability for every labelled applicant.
    """
    outputs = Outputs(spark, out_dir, "booster_tuning")
    candidates = dict(sorted((candidates or tuning_candidates(settings)).items()))
    applications = Applications.load(spark, data_dir)
    imputed = fill_form_nulls(applications)
    encoder = fit_tree_encoder(imputed)
    dataset = _validation_split(encoder.transform(imputed.train))
    runs = [
        BoostingRun(params, f"NOT {_VALIDATION_FILTER}", _VALIDATION_FILTER)
        for params in candidates.values()
    ]
    models, curves = (
        dict(zip(candidates, results))
        for results in zip(*boost_together(dataset, runs))
    )
    best_candidate = max(curves, key=lambda name: curves[name].best_auc or 0)

    outputs.write_json(
        "candidates", {name: asdict(params) for name, params in candidates.items()}
    )
    curve_dfs = {name: curve.to_frame(spark) for name, curve in curves.items()}
    outputs.table("learning_curves", stack_tables(curve_dfs, "candidate"))
    fill_values = _missing_sentinels(
        applications.train, columns_between(applications.train, *FORM_RANGE)
    )
    store_scorer(
        outputs,
        Scorer(fill_values, models[best_candidate], encoder),
        applications.train,
    )

    candidate_expr = lookup(candidates, "string")
    return score_together(list(models.values()), dataset.rows).selectExpr(
        f"{candidate_expr} AS candidate",
        "* EXCEPT (slot)",
        f"{lookup((curve.best for curve in curves.values()), 'int')} AS best_round",
        f"{lookup((curve.best_auc for curve in curves.values()), 'double')} AS valid_auc",
        f"{candidate_expr} = {literal(best_candidate)} AS chosen",
    )


def history_boosted_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train boosted trees on the full feature table with early stopping, and score every applicant.

    Writes ``model.json``, ``rollups.json``, and ``predictions.csv`` for the unlabelled applicants.
    """
    names = [TRAIN, TEST, *APPLICANT_HISTORY]
    outputs = ResumableOutputs(
        spark, out_dir, "history_boosted_scoring", data_dir, names, settings
    )
    tables = load_extract(spark, data_dir, names)
    rollups = fit_history_rollups(tables)
    enriched_df, _ = add_all_features(
        Applications.among(tables).stacked(), tables, rollups
    )
    features = numeric_features(enriched_df)
    imputed_df = fill_constant(enriched_df, features, MISSING_SENTINEL)
    split_df = assign_subsets(
        imputed_df, HOLDOUT_FRACTION, VALIDATION_SEED, held_out="valid"
    )
    dataset = TrainingSet.of(
        split_df, APPLICANT_KEY, features, LABEL, [ORIGIN, "subset"]
    )
    if not outputs.has_json(MODEL):
        labelled_dataset = dataset.where("subset != 'scoring'")
        model, _ = train_boosted_early_stop(
            labelled_dataset, _VALIDATION_FILTER, settings, watch_train=False
        )
        outputs.write_json(
            ROLLUPS, {name: asdict(rollup) for name, rollup in rollups.items()}
        )
        store_scorer(
            outputs,
            Scorer(_missing_sentinels(enriched_df, features), model),
            *tables.values(),
        )

    scored_df = checkpoint(score_packed(load_scorer(outputs).model, dataset.rows))
    write_predictions(outputs, prediction_table(scored_df.where("subset = 'scoring'")))
    return scored_df.select(ORIGIN, APPLICANT_KEY, LABEL, "subset", "probability")
