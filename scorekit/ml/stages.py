"""Base classes for pipeline stages: keyword params, persistence and input column selection."""

from collections.abc import Callable
from typing import Any

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


def param(name: str, doc: str, converter: Callable[[Any], Any] | None = None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that accepts params as keyword arguments. Models also store fitted state in params to persist it."""

    defaults: dict[str, Any] = {}

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self.setParams(**values)

    def setParams(self, **values: Any) -> "Stage":
        return self._set(**values)

    def __getitem__(self, name: str) -> Any:
        """Return a param's value, or its default if unset."""
        return self.getOrDefault(name)


class HasKeyCol(Params):
    keyCol = param(
        "keyCol",
        "the column that identifies a row; never an input",
        TypeConverters.toString,
    )


class InputColumnsMixin(HasInputCols, HasKeyCol):
    excludeCols = param(
        "excludeCols",
        "columns to leave out when inputCols is not set",
        TypeConverters.toListString,
    )

    def inputs(
        self, df: DataFrame, select_columns: Callable[[DataFrame, list[str]], list[str]]
    ) -> list[str]:
        """Return ``inputCols`` if set, else apply ``select_columns``, excluding the key, label and ``excludeCols``."""
        if self.isDefined(self.inputCols):
            return self.getInputCols()
        params = {p.name: value for p, value in self.extractParamMap().items()}
        return select_columns(
            df,
            [
                params.get("keyCol"),
                params.get("labelCol"),
                *params.get("excludeCols", []),
            ],
        )
