"""Deterministic splits, folds and class weights. Assignment depends on keys, never on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.functions.scalar import deterministic_uniform
from scorekit.functions.sql import quote_identifier, quote_identifiers

# Each class is ranked in this many slices of the hash range, so no task sorts a whole class.
_FOLD_SLICES = 16_384


def is_held_out(key: str, fraction: float, seed: int) -> Column:
    """Return a predicate selecting about ``fraction`` of the keys at random, without stratifying or shuffling."""
    return (
        deterministic_uniform(quote_identifier(key), seed=seed, purpose="holdout")
        < fraction
    )


def holdout_split(
    df: DataFrame, key: str, fraction: float, seed: int, held_out: str = "holdout"
) -> DataFrame:
    """Add a ``subset`` column set to ``held_out`` for about ``fraction`` of the rows and 'train' otherwise."""
    subset = F.when(is_held_out(key, fraction, seed), held_out).otherwise("train")
    return df.withColumn("subset", subset)


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class of the 0/1 label, fold sizes differ by at most one.

    Rows are assigned to folds round-robin, ordered by a hash of the key. A row's position is its rank
    within its hash slice plus the row count of all preceding slices. The number of slices is fixed.
    """
    slice_key = [label, "slice_no"]
    partition_clause = f"PARTITION BY {quote_identifier(label)}"
    key_hash = deterministic_uniform(quote_identifier(key), seed=seed, purpose="folds")
    hashed = df.withColumn("draw", key_hash).selectExpr(
        "*", f"int(draw * {_FOLD_SLICES}) AS slice_no"
    )
    offsets = (
        hashed.groupBy(*quote_identifiers(slice_key))
        .count()
        .selectExpr(
            *quote_identifiers(slice_key),
            f"sum(count) OVER ({partition_clause} ORDER BY slice_no) - count AS before",
        )
    )
    rank = f"row_number() OVER ({partition_clause}, slice_no ORDER BY draw, {quote_identifier(key)})"
    return hashed.join(F.broadcast(offsets), slice_key).selectExpr(
        *quote_identifiers(df.columns),
        f"int((before + {rank} - 1) % {n_folds}) AS fold",
    )


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    """Count the rows labelled 0 and 1. Raise ``ValueError`` if the label has any other value."""
    n_rows, n_negative, n_positive = df.selectExpr(
        "count(1)",
        f"count_if({quote_identifier(label)} = 0)",
        f"count_if({quote_identifier(label)} = 1)",
    ).first()
    if n_negative + n_positive != n_rows:
        raise ValueError(
            f"{label} must be 0 or 1, but {n_rows - n_negative - n_positive} rows differ"
        )
    return n_negative, n_positive


def balanced_class_weights(counts: tuple[int, int]) -> tuple[float, float]:
    """Return class weights that give each non-empty class the same total weight, summing to the row count."""
    n_classes = sum(count > 0 for count in counts)
    neg_weight, pos_weight = (
        sum(counts) / (n_classes * count) if count else 0.0 for count in counts
    )
    return neg_weight, pos_weight


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column with each row's class weight from :func:`balanced_class_weights`."""
    neg_weight, pos_weight = balanced_class_weights(class_counts(df, label))
    return df.withColumn(
        "weight",
        F.when(F.col(quote_identifier(label)) == 1, pos_weight).otherwise(neg_weight),
    )
