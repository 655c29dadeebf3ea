"""Serialize fitted classifiers to plain lists and numbers that round-trip losslessly through JSON."""

from collections.abc import Callable, Mapping
from dataclasses import asdict
from typing import Any

from pyspark.ml.classification import RandomForestClassificationModel

from scorekit.models.boosting import BoostedModel
from scorekit.models.deep_forest import DeepForest
from scorekit.models.forest import ForestModel
from scorekit.models.logistic import LogisticModel
from scorekit.models.training import Classifier
from scorekit.models.validation import ConstantModel


def serialize_classifier(
    model: Classifier, create_folder: Callable[[Callable[[str], None]], object]
) -> dict[str, Any]:
    """Return a classifier's kind and fields as a dict. Forest trees are saved to a folder instead."""
    if isinstance(model, ForestModel):
        create_folder(model.forest.save)
        fields = {"feature_names": model.feature_names}
    elif isinstance(model, DeepForest):
        create_folder(model.save_nodes)
        fields = {
            "feature_names": model.feature_names,
            "cuts": model.cuts,
            "n_trees": model.n_trees,
        }
    else:
        fields = model.to_dict() if isinstance(model, BoostedModel) else asdict(model)
    return {"kind": type(model).__name__, "fields": fields}


def deserialize_classifier(serialized: Mapping[str, Any], folder: str) -> Classifier:
    kind = serialized["kind"]
    fields = serialized["fields"]
    if kind == ForestModel.__name__:
        return ForestModel(
            **fields, forest=RandomForestClassificationModel.load(folder)
        )
    if kind == DeepForest.__name__:
        return DeepForest(**fields, nodes=DeepForest.load_nodes(folder))
    if kind == BoostedModel.__name__:
        return BoostedModel.from_dict(fields)
    return {
        model_cls.__name__: model_cls for model_cls in (LogisticModel, ConstantModel)
    }[kind](**fields)
