"""Jobs for validation splits, class weights and score evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorekit.operators import metrics, sampling
from scorekit.operators.reshape import (
    melt_numbers,
    map_slots_to_names,
    union_all,
    pad_slots,
)
from scorekit.plans.cleaning import EXTERNAL_SCORES
from scorekit.plans.lending import (
    APPLICANT_KEY,
    HOLDOUT_SEED,
    HOLDOUT_FRACTION,
    LABEL,
    N_FOLDS,
    TRAIN,
    VALIDATION_SEED,
)
from scorekit.sources.tables import load_table


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TRAIN).select(APPLICANT_KEY, LABEL)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout assignments for the two 80/20 splits used by the modelling jobs."""
    labels_df = _load_labels(spark, data_dir)
    return union_all(
        sampling.holdout_split(
            labels_df, APPLICANT_KEY, HOLDOUT_FRACTION, seed
        ).selectExpr(f"{seed} AS seed", "*")
        for seed in (HOLDOUT_SEED, VALIDATION_SEED)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled applicants to three stratified folds that preserve the class distribution."""
    return sampling.stratified_folds(
        _load_labels(spark, data_dir), APPLICANT_KEY, LABEL, N_FOLDS
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant a sample weight so that both classes have equal total weight."""
    return sampling.balanced_weights(_load_labels(spark, data_dir), LABEL)


def _melt_external_risks(train: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per applicant and external score, negated as ``risk`` because lower scores are riskier."""
    scores_df = melt_numbers(train, EXTERNAL_SCORES, [LABEL, *keep])
    return pad_slots(scores_df, len(EXTERNAL_SCORES)).selectExpr("*", "-value AS risk")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external score, overall and by contract type."""
    contract_expr = (
        "coalesce('contract=' || name_contract_type, 'no contract') AS contract"
    )
    risks_df = _melt_external_risks(
        load_table(spark, data_dir, TRAIN), [contract_expr]
    ).selectExpr(
        "*", "explode(nvl2(contract, array('all', contract), array('all'))) AS segment"
    )
    auc_df = metrics.roc_auc(risks_df, "risk", LABEL, by=["slot", "segment"])
    return map_slots_to_names(auc_df, EXTERNAL_SCORES, "score_name")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each external score in a single scan, without sorting."""
    risks_df = _melt_external_risks(load_table(spark, data_dir, TRAIN))
    auc_df = metrics.approx_roc_auc(risks_df, "risk", LABEL, by=["slot"])
    return map_slots_to_names(auc_df, EXTERNAL_SCORES, "score_name")
