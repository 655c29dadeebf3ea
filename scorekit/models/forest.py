"""Class-balanced random forest.

MLlib holds several objects per tree node in a single JVM, and an unpruned tree grows with the row count.
MLlib is therefore used only for small tables; :mod:`scorekit.models.deep_forest` handles the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions.scalar import deterministic_uniform
from scorekit.functions.sql import quote_identifier
from scorekit.models.deep_forest import MAX_DEPTH, DeepForest, train_deep_forest
from scorekit.models.training import (
    TrainingSet,
    compute_num_partitions,
    require_both_classes,
)
from scorekit.operators.sampling import balanced_class_weights
from scorekit.runtime.parallel import map_concurrently

# Maximum row count, summed over all trees, for which a forest is trained with MLlib.
_MAX_MLLIB_ROWS = 200_000
_MAX_CONCURRENT_FORESTS = 4


@dataclass(frozen=True)
class ForestModel:
    feature_names: Sequence[str]
    forest: RandomForestClassificationModel

    def with_probability(self, features_df: DataFrame) -> DataFrame:
        predictions_df = self.forest.transform(
            features_df.withColumn("vector", array_to_vector("features"))
        )
        return predictions_df.withColumn(
            "probability", vector_to_array("votes")[1]
        ).drop("vector", "votes")


def train_forest(
    examples: TrainingSet, n_trees: int = 10, seed: int = 0, max_rows: int | None = None
) -> ForestModel | DeepForest:
    """Fit unpruned Gini trees on bootstrap samples, considering sqrt(n_features) features per split.

    Unpruned trees grow with the row count, and the model is copied to every executor. All rows are used by
    default; set ``max_rows`` to limit the model size by sampling about that many rows by key hash. The
    result does not depend on input order or cluster configuration.
    """
    (model,) = train_forest_subsets(examples, ["true"], n_trees, seed, max_rows)
    return model


def train_forest_subsets(
    examples: TrainingSet,
    subsets: Sequence[str],
    n_trees: int = 10,
    seed: int = 0,
    max_rows: int | None = None,
) -> list[ForestModel | DeepForest]:
    """Run :func:`train_forest` on the rows matching each SQL predicate, with bounded concurrency."""
    counts_by_subset = dict(zip(subsets, examples.class_counts(subsets)))

    def fit_subset(subset: str) -> ForestModel | DeepForest:
        subset_examples = examples.where(subset)
        counts = counts_by_subset[subset]
        require_both_classes(counts)
        if max_rows is not None and sum(counts) > max_rows:
            subset_examples = _balanced_sample(subset_examples, counts, max_rows, seed)
            (counts,) = subset_examples.class_counts(["true"])
        train_fn = (
            _fit_forest
            if n_trees * sum(counts) <= _MAX_MLLIB_ROWS
            else train_deep_forest
        )
        return train_fn(subset_examples, counts, n_trees, seed)

    return map_concurrently(
        examples.rows.sparkSession, fit_subset, subsets, _MAX_CONCURRENT_FORESTS
    )


def _fit_forest(
    examples: TrainingSet, counts: tuple[int, int], n_trees: int, seed: int
) -> ForestModel:
    key = quote_identifier(examples.key)
    n_features = len(examples.feature_names)
    partitioned_df = examples.rows.repartition(
        compute_num_partitions(sum(counts) * n_features), key
    ).sortWithinPartitions(key)
    # Without this metadata, MLlib runs extra jobs to infer the number of features and classes.
    train_df = partitioned_df.select(
        array_to_vector("features").alias(
            "vector", metadata={"ml_attr": {"num_attrs": n_features}}
        ),
        F.col(quote_identifier(examples.label)).alias(
            "label", metadata={"ml_attr": {"type": "binary"}}
        ),
        F.expr(f"{examples.class_weight(*balanced_class_weights(counts))} AS weight"),
    )
    classifier = RandomForestClassifier(
        featuresCol="vector",
        weightCol="weight",
        probabilityCol="votes",
        numTrees=n_trees,
        maxDepth=MAX_DEPTH,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )
    forest = classifier.fit(train_df).setPredictionCol("").setRawPredictionCol("")
    return ForestModel(examples.feature_names, forest)


def _balanced_sample(
    examples: TrainingSet, counts: tuple[int, int], max_rows: int, seed: int
) -> TrainingSet:
    """Downsample to about ``max_rows`` rows, stratified by class.

    The classes are weighted equally in training, so each gets half the quota plus any the other leaves unused.
    """
    fractions = [
        max(max_rows / 2, max_rows - other_count) / class_count
        for class_count, other_count in zip(counts, reversed(counts))
    ]
    random_value = deterministic_uniform(
        quote_identifier(examples.key), seed=seed, purpose="forest"
    )
    return replace(
        examples,
        rows=examples.rows.where(
            random_value < F.expr(examples.class_weight(*fractions))
        ),
    )
