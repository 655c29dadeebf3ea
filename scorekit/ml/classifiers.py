"""Interchangeable pipeline stages for the three class-balanced classifiers.

Each trains on numeric columns with no missing values, by default all except ``keyCol`` and ``labelCol``. The fitted
model adds ``probability`` (of label 1) and ``predicted``. With no input columns, the probability is 0.5.
"""

from abc import abstractmethod
from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from scorekit.functions.schema import numeric_columns
from scorekit.ml.stages import InputColumnsMixin, Stage, param
from scorekit.models.boosting import BALANCED_BOOSTING, train_boosted
from scorekit.models.forest import train_forest
from scorekit.models.logistic import train_logistic
from scorekit.models.storage import serialize_classifier, deserialize_classifier
from scorekit.models.training import Classifier, TrainingSet, score
from scorekit.models.validation import ConstantModel
from scorekit.runtime.files import join_path


class ClassifierModel(Model, MLReadable, MLWritable):
    def __init__(self, classifier: Classifier):
        super().__init__()
        self.classifier = classifier

    def _transform(self, df: DataFrame) -> DataFrame:
        return score(self.classifier, df)

    def write(self) -> "_Writer":
        return _Writer(self)

    @classmethod
    def read(cls) -> "_Reader":
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        serialized = serialize_classifier(
            self.instance.classifier, lambda save: save(join_path(path, "data"))
        )
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"classifier": serialized}
        )


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> ClassifierModel:
        metadata = self.loadMetadata(path, self.sparkSession)
        classifier = deserialize_classifier(
            metadata["classifier"], join_path(path, "data")
        )
        return ClassifierModel(classifier)._resetUid(metadata["uid"])


class _BalancedClassifier(Stage, Estimator, InputColumnsMixin, HasLabelCol):
    def _fit(self, df: DataFrame) -> ClassifierModel:
        feature_cols = self.inputs(df, numeric_columns)
        if not feature_cols:
            return ClassifierModel(ConstantModel([], 0.5))
        return ClassifierModel(
            self._train(
                TrainingSet.of(df, self["keyCol"], feature_cols, self["labelCol"])
            )
        )

    @abstractmethod
    def _train(self, examples: TrainingSet) -> Classifier:
        """Train a classifier on a materialized training set."""


class BalancedLogistic(_BalancedClassifier):
    penalty = param(
        "penalty",
        "the weight of half the squared slopes in the loss",
        TypeConverters.toFloat,
    )
    defaults = {"penalty": 1.0}

    def _train(self, examples: TrainingSet) -> Classifier:
        return train_logistic(examples, self["penalty"])


class BalancedForest(_BalancedClassifier, HasSeed):
    numTrees = param("numTrees", "the number of trees", TypeConverters.toInt)
    maxRows = param(
        "maxRows",
        "about the most rows that the trees are grown on; all by default",
        TypeConverters.toInt,
    )
    defaults = {"numTrees": 10, "maxRows": None, "seed": 0}

    def _train(self, examples: TrainingSet) -> Classifier:
        return train_forest(examples, self["numTrees"], self["seed"], self["maxRows"])


class BalancedBoosting(_BalancedClassifier, HasSeed):
    numTrees = param("numTrees", "the number of trees", TypeConverters.toInt)
    maxDepth = param(
        "maxDepth", "the most splits on the way to a leaf", TypeConverters.toInt
    )
    stepSize = param(
        "stepSize",
        "the share of its Newton step that a tree takes",
        TypeConverters.toFloat,
    )
    defaults = {
        "numTrees": BALANCED_BOOSTING.max_trees,
        "maxDepth": BALANCED_BOOSTING.tree.depth,
        "stepSize": BALANCED_BOOSTING.step,
        "seed": BALANCED_BOOSTING.seed,
    }

    def _train(self, examples: TrainingSet) -> Classifier:
        tree_config = replace(BALANCED_BOOSTING.tree, depth=self["maxDepth"])
        overrides = {
            "max_trees": self["numTrees"],
            "step": self["stepSize"],
            "seed": self["seed"],
            "tree": tree_config,
        }
        return train_boosted(examples, replace(BALANCED_BOOSTING, **overrides))
