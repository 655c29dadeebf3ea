"""Fit models on subsets of the training data so they can be evaluated on held-out rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scorekit.functions.sql import literal
from scorekit.models.training import Classifier, SubsetTrainer, TrainingSet


@dataclass(frozen=True)
class ConstantModel:
    feature_names: Sequence[str]
    probability: float

    def with_probability(self, assembled_df: DataFrame) -> DataFrame:
        return assembled_df.selectExpr(
            "*", f"{literal(self.probability)} AS probability"
        )


def fit_subsets(
    trainer: SubsetTrainer, examples: TrainingSet, subsets: Sequence[str]
) -> list[Classifier]:
    """Fit a model on the rows matching each SQL predicate, such as all folds but one.

    A small subset may contain only one class, in which case its model always predicts that class.
    """
    class_counts = dict(zip(subsets, examples.class_counts(subsets)))
    models = {
        subset: ConstantModel(examples.feature_names, float(counts[1] > 0))
        for subset, counts in class_counts.items()
    }
    if trainable_subsets := [
        subset for subset in class_counts if all(class_counts[subset])
    ]:
        models.update(zip(trainable_subsets, trainer(examples, trainable_subsets)))
    return [models[subset] for subset in subsets]
