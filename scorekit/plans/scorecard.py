"""Jobs that apply the screening job's fitted bins to other applicants, for scoring and drift detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.schema import other_columns
from scorekit.functions.sql import array, literal, lookup, quote_identifiers
from scorekit.models.logistic import LogisticModel, train_logistic
from scorekit.models.training import TrainingSet, score
from scorekit.operators.evidence import IV_THRESHOLD
from scorekit.operators.placement import population_stability, recode_as_woe
from scorekit.plans import screening
from scorekit.plans.lending import (
    APPLICANT_KEY,
    LABEL,
    LATER,
    ORIGIN,
    TRAIN,
    Applications,
    load_extract,
)
from scorekit.plans.scoring import prediction_table, write_predictions
from scorekit.runtime.workspace import checkpoint
from scorekit.sources.outputs import Outputs


def woe_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    iv_threshold: float = IV_THRESHOLD,
) -> DataFrame:
    """Select features by information value, WoE-encode them, fit a logistic model, and score all applicants.

    Writes ``scorecard`` (the selected features' bins with their ``coefficient`` and the ``intercept``) and
    ``predictions.csv`` for the unlabelled applicants. If no feature is selected, every probability is 0.5.
    """
    outputs = Outputs(spark, out_dir, "woe_scorecard")
    applications = Applications.load(spark, data_dir)
    bins_df = checkpoint(
        screening.form_bins(applications.train).where(F.col("iv") > iv_threshold)
    )
    features = sorted(
        row.var_name for row in bins_df.select("var_name").distinct().collect()
    )
    woe_df = checkpoint(
        recode_as_woe(
            applications.stacked(), bins_df, features, [ORIGIN, APPLICANT_KEY, LABEL]
        )
    )
    model = LogisticModel([], [], 0.0)
    if features:
        model = train_logistic(
            TrainingSet.view(
                Applications.unstack(woe_df).train, APPLICANT_KEY, features, LABEL
            )
        )

    index_expr = f"array_position({array(map(literal, features))}, var_name) - 1"
    scorecard_df = bins_df.selectExpr(
        "*",
        f"{lookup(model.coefficients, 'double', index_expr)} AS coefficient",
        f"{literal(model.intercept)} AS intercept",
    )
    outputs.table("scorecard", scorecard_df)
    scored_df = score(model, woe_df)
    write_predictions(outputs, prediction_table(Applications.unstack(scored_df).test))
    woe_sum_expr = f"{' + '.join(['0D', *quote_identifiers(features)])} AS woe_sum"
    return scored_df.selectExpr(
        ORIGIN, APPLICANT_KEY, LABEL, woe_sum_expr, "n_unbinned", "probability"
    )


def delivery_drift(spark: SparkSession, data_dir: str, table: str = LATER) -> DataFrame:
    """Compute each column's population stability index (PSI) for a later delivery, using the training bins."""
    tables = load_extract(spark, data_dir, [TRAIN, table])
    bins_df = checkpoint(screening.form_bins(tables[TRAIN]))
    return population_stability(
        bins_df, tables[table], other_columns(tables[TRAIN], [APPLICANT_KEY, LABEL])
    )
