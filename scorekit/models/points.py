"""A scorecard with integer points (Siddiqi, 2006) and reason codes for low scores.

A logistic model on weights of evidence (WoE) has one additive term per column, which depends only on the bin.
Points can therefore be precomputed per bin, and scoring is a sum of lookups that can be audited by hand.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log, log2

from pyspark.sql import DataFrame

from scorekit.functions.sql import array, literal, lookup
from scorekit.models.logistic import LogisticModel, train_logistic
from scorekit.models.training import TrainingSet, require_both_classes
from scorekit.operators.placement import Bin, bin_lookup_sql, with_weights_of_evidence
from scorekit.operators.reshape import with_expressions
from scorekit.operators.sampling import class_counts


@dataclass(frozen=True)
class PointScale:
    """Maps good-to-bad odds of ``base_odds`` to ``base_points``. The odds double every ``points_to_double`` points."""

    base_points: float = 600.0
    base_odds: float = 20.0
    points_to_double: float = 50.0

    def __post_init__(self) -> None:
        if min(self.base_odds, self.points_to_double) <= 0:
            raise ValueError("base_odds and points_to_double must be positive")

    def points_at(self, odds: float) -> float:
        return self.base_points + self.points_to_double * log2(odds / self.base_odds)

    def probability(self, points_sql: str) -> str:
        """Return a SQL expression that converts points to the probability of label 1."""
        doublings_sql = f"({points_sql} - {literal(self.base_points)}) / {literal(self.points_to_double)}"
        return f"1 / (1 + {literal(self.base_odds)} * pow(2, {doublings_sql}))"


@dataclass(frozen=True)
class PointsCard:
    """Scores a row as ``start`` plus ``points[column][bin]`` for each column. Higher scores mean lower risk."""

    bins: Mapping[str, Sequence[Bin]]
    points: Mapping[str, Sequence[int]]
    start: int
    scale: PointScale

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        bins: Mapping[str, Sequence[Bin]],
        scale: PointScale = PointScale(),
        penalty: float = 1.0,
    ) -> "PointsCard":
        """Assign points to the ``bins`` fitted on ``df``, which must contain both classes.

        The model uses balanced class weights, and ``start`` corrects for the prior odds in ``df``. To ensure
        a riskier bin never outscores a safer one, columns with non-positive coefficients are dropped and the
        model is refitted.
        """
        n_good, n_bad = counts = class_counts(df, label)
        require_both_classes(counts)
        model = LogisticModel([], [], 0.0)
        if bins:
            examples = TrainingSet.of(
                with_weights_of_evidence(df, bins), key, list(bins), label
            )
            model = _train_with_positive_coefficients(examples, penalty)
        points_per_log_odds = -scale.points_to_double / log(2)
        points = {
            name: [
                round(points_per_log_odds * coefficient * bin_.woe)
                for bin_ in bins[name]
            ]
            for name, coefficient in zip(model.feature_names, model.coefficients)
        }
        intercept_points = round(
            scale.points_at(n_good / n_bad) + points_per_log_odds * model.intercept
        )
        return cls(
            {name: bins[name] for name in points}, points, intercept_points, scale
        )

    def score(self, df: DataFrame, n_reasons: int) -> DataFrame:
        """Add ``points``, the ``probability`` of label 1, and ``reasons``. Needs no shuffle and supports streaming.

        A value that matches no bin gets zero points, equivalent to average risk. ``reasons`` lists the columns
        with the largest points shortfall from their best bin, largest first, with ties broken by name.
        Columns with no shortfall are excluded.
        """
        column_points_sql = array(
            bin_lookup_sql(df, name, self.bins[name], points, "int")
            for name, points in self.points.items()
        )
        max_points_sql = lookup(map(max, self.points.values()), "int", "i")
        name_sql = lookup(self.points, "string", "i")
        shortfalls_sql = f"transform(points, (own, i) -> named_struct('gap', own - {max_points_sql}, 'name', {name_sql}))"
        reasons_sql = f"slice(sort_array(filter({shortfalls_sql}, column -> column.gap < 0)), 1, {n_reasons}).name"
        total_sql = f"aggregate(points, {self.start}, (total, own) -> total + own)"
        column_points_df = with_expressions(
            df, {"points": f"CAST({column_points_sql} AS ARRAY<INT>)"}
        )
        scored_df = with_expressions(
            column_points_df, {"points": total_sql, "reasons": reasons_sql}
        )
        return with_expressions(
            scored_df, {"probability": self.scale.probability("points")}
        )


def _train_with_positive_coefficients(
    examples: TrainingSet, penalty: float
) -> LogisticModel:
    feature_names = list(examples.feature_names)
    while feature_names:
        model = train_logistic(examples.with_features(feature_names), penalty)
        if min(model.coefficients) > 0:
            return model
        feature_names = [
            name
            for name, coefficient in zip(feature_names, model.coefficients)
            if coefficient > 0
        ]
    return LogisticModel([], [], 0.0)
