"""Evaluate scores and predictions against a 0/1 label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.sql import (
    array,
    literal,
    observed,
    quote_identifier,
    quote_identifiers,
)
from scorekit.operators.ordering import OrderedGroups
from scorekit.operators.quantiles import SKETCH_ACCURACY

# Number of quantiles used to approximate each class's score distribution.
_AUC_POINTS = 400


def accuracy(
    df: DataFrame, prediction_col: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and the unweighted ``accuracy`` for each group."""
    n_correct_sql = (
        f"count_if({quote_identifier(prediction_col)} = {quote_identifier(label)})"
    )
    return df.groupBy(*quote_identifiers(by)).agg(
        F.expr("count(1) AS n_rows"),
        F.expr(f"{n_correct_sql} AS n_correct"),
        F.expr(f"try_divide({n_correct_sql}, count(1)) AS accuracy"),
    )


def roc_auc(
    df: DataFrame, score_col: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``event``, ``nonevent`` and the exact ``auc`` per group; AUC is null if a class is missing.

    The AUC is the fraction of (event, non-event) pairs in which the event scores higher, with ties
    counting as half. It is computed from running counts over the distinct scores, without generating
    pairs. Rows with a missing score are not counted, but their group is still reported.
    """
    has_score = f"{observed(df, score_col)} IS NOT NULL"
    counts_df = df.groupBy(
        *quote_identifiers(by), F.expr(f"{observed(df, score_col)} AS point")
    ).agg(
        F.expr(f"count_if({has_score} AND {quote_identifier(label)} = 1) AS event"),
        F.expr(f"count_if({has_score} AND {quote_identifier(label)} = 0) AS nonevent"),
    )
    return _auc_from_counts(OrderedGroups.of(counts_df, by, ["point"]))


def approx_roc_auc(
    df: DataFrame, score_col: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate :func:`roc_auc` within 0.003 for any distribution, in one scan that shuffles only sketches.

    The AUC is computed over evenly spaced quantiles of the two classes. The error in each class's
    distribution is at most half the quantile spacing plus the sketch's rank error. Counts are exact.
    """
    percentiles_sql = array(
        literal((i + 0.5) / _AUC_POINTS) for i in range(_AUC_POINTS)
    )
    score_sql = observed(df, score_col)
    quantile_counts_df = (
        df.groupBy(
            *quote_identifiers(by), F.expr(f"{quote_identifier(label)} = 1 AS is_event")
        )
        .agg(
            F.expr(f"count({score_sql}) AS n_scores"),
            F.expr(
                f"percentile_approx({score_sql}, {percentiles_sql}, {SKETCH_ACCURACY}) AS points"
            ),
        )
        .selectExpr("*", "explode_outer(points) AS point")
        .groupBy(*quote_identifiers(by), "point")
        .agg(
            F.expr("sum(if(is_event, n_scores, 0)) AS event"),
            F.expr("sum(if(NOT is_event, n_scores, 0)) AS nonevent"),
        )
    )
    return _auc_from_counts(
        OrderedGroups(quantile_counts_df, by, ["point"])
    ).selectExpr(
        *quote_identifiers(by),
        f"event div {_AUC_POINTS} AS event",
        f"nonevent div {_AUC_POINTS} AS nonevent",
        "auc",
    )


def _auc_from_counts(counts: OrderedGroups) -> DataFrame:
    u_statistic_sql = "sum(event * (nonevent_through - nonevent / 2))"
    return (
        counts.running_totals(["nonevent"])
        .groupBy(*quote_identifiers(counts.by))
        .agg(
            F.expr("coalesce(sum(event), 0) AS event"),
            F.expr("coalesce(sum(nonevent), 0) AS nonevent"),
            F.expr(
                f"try_divide({u_statistic_sql}, double(sum(event)) * sum(nonevent)) AS auc"
            ),
        )
    )
