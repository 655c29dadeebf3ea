"""Cross-validation of entire pipelines, so that validation data never leaks into any stage.

Spark's ``CrossValidator`` refits every stage for each candidate and keeps only a mean score. Here, candidates
can be different pipelines, shared leading stages are fitted once per fold, and every row's
out-of-fold probability is retained.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.sql import quote_identifier, quote_identifiers
from scorekit.ml.preparation import InformationValueSelector, fit_selectors
from scorekit.models.training import SingleClassError
from scorekit.operators.metrics import roc_auc
from scorekit.operators.reshape import union_all
from scorekit.operators.sampling import stratified_folds
from scorekit.runtime.parallel import map_concurrently
from scorekit.runtime.workspace import ScratchTable

PipelineStages = Sequence[Estimator | Transformer]


@dataclass(frozen=True)
class CrossValidationResult:
    """Cross-validation results, keyed by candidate name.

    Attributes:
        fold_models: For each fold, the pipeline fitted on the remaining folds.
        fold_aucs: For each fold, the exact AUC of that model on the held-out rows.
        predictions: Out-of-fold predictions: ``candidate``, the key, the label, ``fold`` and ``probability``.
    """

    fold_models: Mapping[str, Sequence[PipelineModel]]
    fold_aucs: Mapping[str, Sequence[float]]
    predictions: DataFrame

    @property
    def mean_aucs(self) -> dict[str, float]:
        return {name: fmean(aucs) for name, aucs in self.fold_aucs.items()}

    @property
    def best(self) -> str:
        """The candidate with the highest mean AUC. Ties go to the name that sorts first."""
        return max(sorted(self.fold_aucs), key=self.mean_aucs.get)


def cross_validate(
    candidates: Mapping[str, Estimator],
    df: DataFrame,
    key_col: str,
    label_col: str,
    n_folds: int = 3,
    seed: int = 0,
) -> CrossValidationResult:
    """Evaluate each candidate on the same stratified folds. Every fold must contain both classes of the 0/1 label.

    A candidate is any estimator or ``Pipeline`` whose model adds ``probability``, either as the probability of
    label 1 or as an MLlib vector. To share a stage, pipelines must reference the same instance.
    """
    pipelines = {
        name: est.getStages() if isinstance(est, Pipeline) else [est]
        for name, est in candidates.items()
    }
    scratch_tables = [
        ScratchTable(stratified_folds(df, key_col, label_col, n_folds, seed))
    ]
    folds_df = scratch_tables[0].rows

    def fit_fold(fold: int) -> dict[str, tuple[list[Transformer], DataFrame]]:
        train_df, val_df = (
            folds_df.where(f"fold {op} {fold}").drop("fold") for op in ("!=", "=")
        )
        return _fit_pipelines(pipelines, train_df, val_df, scratch_tables)

    def select_predictions(name: str, fold: int, scored_df: DataFrame) -> DataFrame:
        is_vector = isinstance(scored_df.schema["probability"].dataType, VectorUDT)
        probability = (
            vector_to_array("probability")[1] if is_vector else F.col("probability")
        )
        id_cols = (
            F.lit(name).alias("candidate"),
            *quote_identifiers([key_col, label_col]),
            F.lit(fold).alias("fold"),
        )
        return scored_df.select(*id_cols, probability.alias("probability"))

    try:
        if (
            folds_df.select("fold", quote_identifier(label_col)).distinct().count()
            < 2 * n_folds
        ):
            raise SingleClassError(f"each of the {n_folds} folds needs both classes")
        fold_fits = map_concurrently(df.sparkSession, fit_fold, range(n_folds))
        dfs = (
            select_predictions(name, i, fits[name][1])
            for i, fits in enumerate(fold_fits)
            for name in pipelines
        )
        predictions_df = ScratchTable(union_all(dfs)).rows
    finally:
        for table in scratch_tables:
            table.drop()
    auc_rows = sorted(
        roc_auc(
            predictions_df, "probability", label_col, by=["fold", "candidate"]
        ).collect()
    )
    return CrossValidationResult(
        {
            name: [PipelineModel(fits[name][0]) for fits in fold_fits]
            for name in pipelines
        },
        {
            name: [row.auc for row in auc_rows if row.candidate == name]
            for name in pipelines
        },
        predictions_df,
    )


def _fit_pipelines(
    pipelines: Mapping[str, PipelineStages],
    train_df: DataFrame,
    val_df: DataFrame,
    scratch_tables: list[ScratchTable],
) -> dict[str, tuple[list[Transformer], DataFrame]]:
    """Fit each pipeline on ``train_df`` and return its fitted stages and the transformed ``val_df``.

    Where pipelines diverge, their shared training data is materialized in a table appended to ``scratch_tables``.
    """
    branches = defaultdict(dict)
    for name, (first_stage, *rest) in pipelines.items():
        branches[first_stage][name] = rest
    iv_models = fit_selectors(
        [stage for stage in branches if type(stage) is InformationValueSelector],
        train_df,
    )

    def fit_branch(
        stage: Estimator | Transformer,
    ) -> dict[str, tuple[list[Transformer], DataFrame]]:
        model = iv_models.get(stage) or (
            stage.fit(train_df) if isinstance(stage, Estimator) else stage
        )
        transformed_val_df = model.transform(val_df)
        results = {name: ([], transformed_val_df) for name in branches[stage]}
        if remaining_stages := {
            name: rest for name, rest in branches[stage].items() if rest
        }:
            transformed_train_df = model.transform(train_df)
            if len({rest[0] for rest in remaining_stages.values()}) > 1:
                scratch_tables.append(table := ScratchTable(transformed_train_df))
                transformed_train_df = table.rows
            results |= _fit_pipelines(
                remaining_stages,
                transformed_train_df,
                transformed_val_df,
                scratch_tables,
            )
        return {
            name: ([model, *downstream], scored_df)
            for name, (downstream, scored_df) in results.items()
        }

    branch_results = map_concurrently(train_df.sparkSession, fit_branch, branches)
    return {
        name: result for branch in branch_results for name, result in branch.items()
    }
