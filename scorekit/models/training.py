"""Training data and scoring utilities shared by all classifiers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from math import ceil, isqrt
from typing import Protocol

from pyspark.sql import DataFrame

from scorekit.functions.sql import array, quote_identifier, quote_identifiers, vector
from scorekit.operators.reshape import melt, map_slots_to_names, with_expressions
from scorekit.runtime.workspace import checkpoint

_TASK_OVERHEAD_CELLS = 40_000
_MAX_PARTITION_CELLS = 16_000_000


def compute_num_partitions(n_cells: int) -> int:
    """Return the partition count for a training set, based on data size rather than cluster size.

    Training makes many passes. The square root balances task startup overhead against the work
    per task, until a trainer's copy of a partition would cause memory pressure.
    """
    return max(
        isqrt(n_cells // _TASK_OVERHEAD_CELLS), ceil(n_cells / _MAX_PARTITION_CELLS), 1
    )


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


def require_both_classes(counts: tuple[int, int]) -> None:
    if not all(counts):
        raise SingleClassError(
            f"training needs both classes, but the label counts {counts}"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows prepared for repeated scans during training.

    ``rows`` contains the key, the label, any passthrough columns and the ``features`` array.
    """

    rows: DataFrame
    key: str
    feature_names: Sequence[str]
    label: str

    @classmethod
    def view(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        passthrough_cols: Sequence[str] = (),
    ) -> "TrainingSet":
        """Lazily assemble ``features``, which must have no missing values. For trainers that keep their own copy."""
        if not features:
            raise ValueError("there are no features to train on")
        assembled_df = df.selectExpr(
            *quote_identifiers([key, label, *passthrough_cols]),
            f"{vector(df, features)} AS features",
        )
        return cls(assembled_df, key, list(features), label)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        passthrough_cols: Sequence[str] = (),
    ) -> "TrainingSet":
        """Build a :meth:`view`, repartition it evenly by key and checkpoint it."""
        training_set = cls.view(df, key, features, label, passthrough_cols)
        n_partitions = compute_num_partitions(df.count() * len(features))
        return replace(
            training_set,
            rows=checkpoint(
                training_set.rows.repartition(n_partitions, quote_identifier(key))
            ),
        )

    def where(self, condition: str) -> "TrainingSet":
        return replace(self, rows=self.rows.where(condition))

    def with_features(self, names: Sequence[str]) -> "TrainingSet":
        """Return a view of the same rows with only the given features."""
        features_sql = array(
            f"features[{self.feature_names.index(name)}]" for name in names
        )
        projected_df = with_expressions(self.rows, {"features": features_sql})
        return replace(self, rows=projected_df, feature_names=list(names))

    def class_counts(self, subsets: Sequence[str]) -> list[tuple[int, int]]:
        """Count the rows labelled 0 and 1 that match each SQL predicate, in a single scan."""
        label = quote_identifier(self.label)
        n_invalid, *counts = self.rows.selectExpr(
            f"count_if({label} IS NULL OR {label} NOT IN (0, 1))",
            *(
                f"count_if(({subset}) AND {label} = {value})"
                for subset in subsets
                for value in (0, 1)
            ),
        ).first()
        if n_invalid:
            raise ValueError(
                f"{self.label} must be 0 or 1, but {n_invalid} rows differ"
            )
        return list(batched(counts, 2))

    def class_weight(self, negative_weight: float, positive_weight: float) -> str:
        return f"if({quote_identifier(self.label)} = 1, {positive_weight!r}D, {negative_weight!r}D)"


class Classifier(Protocol):
    """A fitted model that predicts the probability that the label is 1."""

    feature_names: Sequence[str]

    def with_probability(self, assembled_df: DataFrame) -> DataFrame:
        """Add ``probability`` to a DataFrame with a ``features`` array column."""


Trainer = Callable[[TrainingSet], Classifier]

# Fits one model per row subset, each given as a SQL predicate, sharing computation where possible.
SubsetTrainer = Callable[[TrainingSet, Sequence[str]], Sequence[Classifier]]


def score(model: Classifier, df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``predicted`` to a DataFrame with the model's feature columns."""
    assembled_df = df.selectExpr("*", f"{vector(df, model.feature_names)} AS features")
    return score_packed(model, assembled_df)


def score_packed(model: Classifier, assembled_df: DataFrame) -> DataFrame:
    """Like :func:`score`, but for the rows of a :class:`TrainingSet`. Predicts class 1 above 0.5."""
    scored_df = model.with_probability(assembled_df).drop("features")
    return scored_df.selectExpr("*", "int(probability > 0.5) AS predicted")


def score_with_models(
    models: Mapping[str, Classifier], assembled_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return ``model``, the ``keep`` columns, ``probability`` and ``predicted`` per model and row, in one scan."""
    probability_cols = [f"probability_{i}" for i in range(len(models))]
    for column, model in zip(probability_cols, models.values()):
        assembled_df = model.with_probability(assembled_df).withColumnRenamed(
            "probability", column
        )
    long_df = map_slots_to_names(
        melt(assembled_df, probability_cols, quote_identifiers(keep)), models, "model"
    )
    return long_df.selectExpr(
        "model",
        *quote_identifiers(keep),
        "value AS probability",
        "int(value > 0.5) AS predicted",
    )
