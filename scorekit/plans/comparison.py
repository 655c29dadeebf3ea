"""The main job: prepare features from the raw tables and compare three class-weighted classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.sql import literal
from scorekit.models.boosting import train_boosted_subsets
from scorekit.models.forest import train_forest_subsets
from scorekit.models.imputation import IterativeImputer
from scorekit.models.logistic import train_logistic_subsets
from scorekit.models.training import (
    Classifier,
    SubsetTrainer,
    TrainingSet,
    score_with_models,
)
from scorekit.models.validation import fit_subsets
from scorekit.operators.cleaning import Sentinel
from scorekit.operators.evidence import IV_THRESHOLD, select_by_iv
from scorekit.operators.key_filter import KeyFilter
from scorekit.operators.metrics import accuracy
from scorekit.operators.reshape import stack_tables, to_long, union_all
from scorekit.operators.rollup_store import RollupStore
from scorekit.operators.sampling import stratified_folds
from scorekit.plans.cleaning import (
    EMPLOYMENT_COLUMN,
    drop_outliers,
    mark_unusual_applicants,
)
from scorekit.plans.encoding import fit_baseline_encoder
from scorekit.plans.features import fit_history_rollups
from scorekit.plans.fitted import (
    MODELS,
    FeatureSpec,
    FittedPipeline,
    FittedPreparation,
    store_models,
)
from scorekit.plans.history_store import store_both_histories
from scorekit.plans.lending import (
    APPLICANT_KEY,
    APPLICANT_HISTORY,
    HOLDOUT_SEED,
    HOLDOUT_FRACTION,
    LABEL,
    LATER,
    LATER_HISTORY,
    N_FOLDS,
    ORIGIN,
    TEST,
    TRAIN,
    Applications,
    assign_subsets,
    load_extract,
    numeric_features,
)
from scorekit.plans.scoring import (
    load_with_stored_types,
    prediction_table,
    store_input_types,
    write_predictions,
)
from scorekit.plans.screening import round_features
from scorekit.runtime.parallel import map_concurrently
from scorekit.runtime.workspace import ScratchTable, checkpoint
from scorekit.sources.outputs import Outputs, ResumableOutputs

TRAINERS: Mapping[str, SubsetTrainer] = {
    "boosted": train_boosted_subsets,
    "forest": train_forest_subsets,
    "logistic": train_logistic_subsets,
}

_TABLES = (TRAIN, TEST, *APPLICANT_HISTORY)
_FEATURE_NAMES = "feature_names"
_DELIVERIES = "deliveries"


@dataclass(frozen=True)
class PreparationConfig:
    """Options for preparing the model inputs."""

    remove_outliers: bool = True
    null_employment_sentinel: bool = True
    iv_threshold: float = IV_THRESHOLD
    holdout_share: float = HOLDOUT_FRACTION
    seed: int = HOLDOUT_SEED


@dataclass(frozen=True)
class ModelInputs:
    """The 'train', 'holdout' and 'scoring' feature matrices, and the exact names of their features."""

    matrices: Mapping[str, DataFrame]
    labels: Mapping[str, str]


def prepare_inputs(
    tables: Mapping[str, DataFrame],
    outputs: Outputs,
    choices: PreparationConfig = PreparationConfig(),
) -> ModelInputs:
    """Clean, encode, enrich, split, select features and impute, then write the three feature matrices.

    Feature selection and imputation are fitted on the train subset only and applied to all three. The fitted
    state of every step is written to ``preparation.json``, alongside ``input_types.json``. If a previous run
    already wrote ``feature_names.json``, which is written last, its matrices are returned.
    """
    if outputs.has_json(_FEATURE_NAMES):
        written = {
            name: outputs.read_table(name) for name in ("train", "holdout", "scoring")
        }
        return ModelInputs(written, outputs.read_json(_FEATURE_NAMES))
    applications = Applications.among(tables).aligned()
    # Drop outliers from the labelled table only: every unlabelled applicant still has to be scored.
    labelled = applications.train
    if choices.remove_outliers:
        labelled = drop_outliers(mark_unusual_applicants(labelled))
    feature_spec = FeatureSpec(
        (
            Sentinel.largest(labelled, EMPLOYMENT_COLUMN)
            if choices.null_employment_sentinel
            else None
        ),
        fit_history_rollups(tables),
        fit_baseline_encoder(applications.train),
    )
    enriched, added_labels = feature_spec.enrich(
        Applications(labelled, applications.test).stacked(), tables
    )
    # Store raw strings and encode on read: they are far narrower than their one-hot columns.
    scratch_table = ScratchTable(
        assign_subsets(
            enriched, choices.holdout_share, choices.seed, held_out="holdout"
        )
    )
    encoded = feature_spec.encoder.transform(scratch_table.rows)
    labels = feature_spec.encoder.labels(scratch_table.rows) | added_labels

    train = encoded.where("subset = 'train'")
    rounded = round_features(train, added_labels)
    selected = select_by_iv(
        rounded, numeric_features(train), LABEL, choices.iv_threshold
    )
    preparation = FittedPreparation(
        feature_spec, selected, IterativeImputer.fit(train, list(selected))
    )
    preparation.store(outputs)
    store_input_types(outputs, *tables.values())

    def build_matrix(subset: str, id_columns: Sequence[str]) -> DataFrame:
        return preparation.complete(
            encoded.where(f"subset = {literal(subset)}"), id_columns
        )

    matrices = {
        "train": build_matrix("train", [APPLICANT_KEY, LABEL]),
        "holdout": build_matrix("holdout", [APPLICANT_KEY, LABEL]),
        "scoring": build_matrix("scoring", [APPLICANT_KEY]),
    }
    written = dict(zip(matrices, outputs.tables(matrices)))
    scratch_table.drop()
    inputs = ModelInputs(written, {name: labels[name] for name in selected})
    outputs.write_json(_FEATURE_NAMES, inputs.labels)
    return inputs


def _fit_all(
    trainers: Mapping[str, SubsetTrainer], examples: TrainingSet, subsets: Sequence[str]
) -> dict[str, list[Classifier]]:
    """Fit one model per trainer and subset. The trainers are independent, so they run concurrently."""
    fit = partial(fit_subsets, examples=examples, subsets=subsets)
    return dict(
        zip(
            trainers,
            map_concurrently(examples.rows.sparkSession, fit, trainers.values()),
        )
    )


def _load_or_fit_pipeline(outputs: Outputs, inputs: ModelInputs) -> FittedPipeline:
    """Load the saved preparation and final models, first fitting and saving the models if they are missing."""
    if not outputs.has_json(MODELS):
        examples = TrainingSet.of(
            inputs.matrices["train"], APPLICANT_KEY, list(inputs.labels), LABEL
        )
        store_models(
            outputs,
            {
                name: model
                for name, (model,) in _fit_all(TRAINERS, examples, ["true"]).items()
            },
        )
    return FittedPipeline.load(outputs)


def _prefilter_history(
    applicants: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Filter the history tables to the keys of ``applicants`` at scan time. A few false positives may remain."""
    key_filter = KeyFilter(applicants, APPLICANT_KEY)
    return {name: key_filter.apply(tables[name]) for name in APPLICANT_HISTORY}


def compare_models(
    inputs: ModelInputs, trainers: Mapping[str, SubsetTrainer] = TRAINERS
) -> tuple[DataFrame, dict[str, Classifier]]:
    """Return each model's accuracy by ``dataset`` and ``fold``, and the final models.

    'train' and 'holdout' are cross-validated separately. 'final' is fitted on all of train and evaluated
    on holdout. All seven fits of a model type read the same table and share work where possible.
    """
    with_folds = {
        dataset: stratified_folds(
            inputs.matrices[dataset], APPLICANT_KEY, LABEL, N_FOLDS
        )
        for dataset in ("train", "holdout")
    }
    stacked = stack_tables(with_folds, "dataset")
    examples = TrainingSet.of(
        stacked, APPLICANT_KEY, list(inputs.labels), LABEL, ["dataset", "fold"]
    )
    # Map each (dataset, fold) to its training filter and evaluation filter.
    splits = {("final", 0): ("dataset = 'train'", "dataset = 'holdout'")} | {
        (dataset, fold): tuple(
            f"dataset = '{dataset}' AND fold {op} {fold}" for op in ("!=", "=")
        )
        for dataset in with_folds
        for fold in range(N_FOLDS)
    }
    models = _fit_all(
        trainers, examples, [train_filter for train_filter, _ in splits.values()]
    )

    def score_split(index: int, dataset: str, fold: int) -> DataFrame:
        split_models, (_, eval_filter) = {
            name: fitted[index] for name, fitted in models.items()
        }, splits[dataset, fold]
        scored = score_with_models(
            split_models, examples.rows.where(eval_filter), [LABEL]
        )
        return scored.selectExpr(
            "*", f"{literal(dataset)} AS dataset", f"{fold} AS fold"
        )

    predictions = union_all(
        score_split(index, *split) for index, split in enumerate(splits)
    )
    report = accuracy(
        predictions, "predicted", LABEL, by=["model", "dataset", "fold"]
    ).drop("n_correct")
    return report, {name: final_model for name, (final_model, *_) in models.items()}


def model_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    choices: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Prepare the train, holdout and scoring matrices, with the same features and no missing values.

    Writes them in wide format, and returns one row per applicant and feature.
    """
    outputs = ResumableOutputs(
        spark, out_dir, "model_inputs", data_dir, _TABLES, choices
    )
    inputs = prepare_inputs(load_extract(spark, data_dir, _TABLES), outputs, choices)
    stacked = stack_tables(inputs.matrices, "dataset")
    return to_long(stacked, ["dataset", APPLICANT_KEY, LABEL], inputs.labels)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    choices: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Prepare the inputs, and compare logistic, forest and boosted models by their accuracy.

    Writes the three matrices and ``accuracy``, and returns the latter. The fitted preparation and the final
    models are also saved, for :func:`score_with_pipeline`.
    """
    outputs = ResumableOutputs(
        spark, out_dir, "model_comparison", data_dir, _TABLES, choices
    )
    if outputs.has("accuracy.parquet"):
        return outputs.read_table("accuracy")
    report, models = compare_models(
        prepare_inputs(load_extract(spark, data_dir, _TABLES), outputs, choices)
    )
    store_models(outputs, models)
    return outputs.table("accuracy", report)


def main_job_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    choices: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Fit and save the preparation and three models, then score all raw applicants with the saved pipeline.

    Writes the three matrices, and ``predictions_<model>.csv`` for the unlabelled applicants. In the
    result, ``subset`` is 'train', 'holdout', 'outlier' or 'scoring'.
    """
    outputs = ResumableOutputs(
        spark, out_dir, "main_job_scoring", data_dir, _TABLES, choices
    )
    tables = load_extract(spark, data_dir, _TABLES)
    inputs = prepare_inputs(tables, outputs, choices)
    pipeline = _load_or_fit_pipeline(outputs, inputs)
    all_applicants = pipeline.enrich(
        Applications.among(tables).aligned().stacked(), tables
    )
    scores = checkpoint(pipeline.score(all_applicants, [ORIGIN, APPLICANT_KEY, LABEL]))
    _write_predictions_by_model(outputs, scores.where(f"{ORIGIN} = 'test'"))
    subset_lookup = stack_tables(
        {
            name: inputs.matrices[name].select(APPLICANT_KEY)
            for name in ("train", "holdout")
        },
        "subset",
    )
    subset_expr = (
        f"if({ORIGIN} = 'test', 'scoring', coalesce(subset, 'outlier')) AS subset"
    )
    return scores.join(subset_lookup, APPLICANT_KEY, "left").selectExpr(
        "model", ORIGIN, APPLICANT_KEY, subset_expr, LABEL, "probability", "predicted"
    )


def score_with_pipeline(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    table: str = TEST,
) -> DataFrame:
    """Score raw applicants using their history and the pipeline that the main job saved in ``model_dir``.

    Only these applicants' history is aggregated. Writes ``predictions_<model>.csv``, and returns one row per
    model and applicant.
    """
    outputs = Outputs(spark, out_dir, "score_with_pipeline")
    artifacts = Outputs(spark, model_dir, "pipeline", reopen=True)
    tables = load_with_stored_types(artifacts, data_dir, [table, *APPLICANT_HISTORY])
    pipeline = FittedPipeline.load(artifacts)
    scores = checkpoint(
        pipeline.score(
            pipeline.enrich(tables[table], _prefilter_history(tables[table], tables)),
            [APPLICANT_KEY],
        )
    )
    _write_predictions_by_model(outputs, scores)
    return scores


def score_later_with_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    choices: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Fit and save the main pipeline, then use the saved copy to score the later applicants with their full history.

    The later tables are not used for fitting. A level found only in the later history gets no feature, but its rows
    count towards all other features. Writes ``predictions_<model>.csv`` and ``scores``, and returns the latter.
    An interrupted run resumes without refitting when given the same ``out_dir``.
    """
    later_names = (LATER, *LATER_HISTORY.values())
    outputs = ResumableOutputs(
        spark,
        out_dir,
        "score_later_with_history",
        data_dir,
        _TABLES + later_names,
        choices,
    )
    tables = load_extract(spark, data_dir, _TABLES)
    pipeline = _load_or_fit_pipeline(outputs, prepare_inputs(tables, outputs, choices))

    tables |= load_with_stored_types(outputs, data_dir, later_names)
    history = {
        name: union_all([tables[name], tables[later_name]])
        for name, later_name in LATER_HISTORY.items()
    }
    return _write_scores(
        outputs,
        pipeline,
        pipeline.enrich(tables[LATER], _prefilter_history(tables[LATER], history)),
    )


def score_with_store(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    store_dir: str,
    out_dir: str | None = None,
    table: str = LATER,
    delivery: str | None = None,
) -> DataFrame:
    """Score raw applicants with the saved pipeline and the feature store, without reading the history tables.

    Pass ``delivery`` to reproduce the scores as of that delivery. Writes ``predictions_<model>.csv``,
    ``deliveries.json`` listing the deliveries used, and ``scores``, which it returns.
    """
    outputs = Outputs(spark, out_dir, "score_with_store")
    artifacts = Outputs(spark, model_dir, "pipeline", reopen=True)
    applicants = load_with_stored_types(artifacts, data_dir, [table])[table]
    return _score_from_store(
        outputs,
        FittedPipeline.load(artifacts),
        applicants,
        RollupStore(spark, store_dir),
        delivery,
    )


def score_from_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    choices: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Fit the main pipeline, load both histories into a feature store, and use them to score the later applicants.

    The scores match :func:`score_later_with_history`, but scoring reads no history rows. Writes the store
    as ``features``, alongside the outputs of :func:`score_with_store`. An interrupted run can be resumed.
    """
    later_names = (LATER, *LATER_HISTORY.values())
    outputs = ResumableOutputs(
        spark,
        out_dir,
        "score_from_feature_store",
        data_dir,
        _TABLES + later_names,
        choices,
    )
    pipeline = _load_or_fit_pipeline(
        outputs,
        prepare_inputs(load_extract(spark, data_dir, _TABLES), outputs, choices),
    )
    store = store_both_histories(outputs.path("features"), spark, data_dir)
    return _score_from_store(
        outputs,
        pipeline,
        load_with_stored_types(outputs, data_dir, [LATER])[LATER],
        store,
    )


def _score_from_store(
    outputs: Outputs,
    pipeline: FittedPipeline,
    applicants: DataFrame,
    store: RollupStore,
    as_of: str | None = None,
) -> DataFrame:
    # Snapshot the delivery list first, so a delivery that arrives mid-run is excluded from all five tables.
    outputs.write_json(_DELIVERIES, store.deliveries_until(as_of))
    get_totals = partial(
        store.totals,
        deliveries=outputs.read_json(_DELIVERIES),
        only=KeyFilter(applicants, APPLICANT_KEY),
    )
    return _write_scores(outputs, pipeline, pipeline.enrich(applicants, get_totals))


def _write_scores(
    outputs: Outputs, pipeline: FittedPipeline, enriched: DataFrame
) -> DataFrame:
    """Write and return each model's score per applicant, with a summary of the underlying history."""
    summary = F.struct("history_rows", "bureau_loan_types", "debt_credit_ratio")
    scored = pipeline.score(
        enriched.withColumn("history", summary), [APPLICANT_KEY, "history"]
    )
    scores = outputs.table(
        "scores",
        scored.select("model", APPLICANT_KEY, "history.*", "probability", "predicted"),
    )
    _write_predictions_by_model(outputs, scores)
    return scores


def _write_predictions_by_model(outputs: Outputs, scores: DataFrame) -> None:
    for name in TRAINERS:
        model_scores = scores.where(f"model = {literal(name)}")
        write_predictions(
            outputs, prediction_table(model_scores), f"predictions_{name}"
        )
