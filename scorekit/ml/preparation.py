"""Preprocessing stages that clean, encode, select and impute features. The fitted models require no shuffle."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import cache

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasSeed
from pyspark.sql import DataFrame

from scorekit.functions.schema import numeric_columns, other_columns, text_columns
from scorekit.ml.stages import InputColumnsMixin, Stage, param
from scorekit.models.imputation import IterativeImputer
from scorekit.models.outliers import CONTAMINATION, OutlierRule
from scorekit.operators.cleaning import Sentinel, map_flags
from scorekit.operators.encoding import OneHot
from scorekit.operators.evidence import IV_THRESHOLD, select_by_iv
from scorekit.operators.profiling import find_high_cardinality_columns


class FlagMapper(Stage, Transformer):
    """Maps values in the configured string columns to fixed numeric codes. Unmapped values become null."""

    codes = param("codes", "by column, the number of each answer")

    def _transform(self, df: DataFrame) -> DataFrame:
        return map_flags(df, self["codes"])


class IndicatorEncoder(Stage, Estimator, InputColumnsMixin):
    """Learns the categories of the input columns (all string columns by default) for one-hot encoding."""

    dropFirst = param(
        "dropFirst",
        "whether a column's first level gets no indicator",
        TypeConverters.toBoolean,
    )
    defaults = {"dropFirst": False}

    def _fit(self, df: DataFrame) -> "IndicatorEncoderModel":
        return IndicatorEncoderModel(
            **asdict(OneHot.fit(df, self.inputs(df, text_columns), self["dropFirst"]))
        )


class IndicatorEncoderModel(Stage, Model):
    """One-hot encodes the fitted columns. Nulls and unseen categories are encoded as all zeros."""

    levels = param("levels", "by column, the levels that have an indicator")

    def labels(self, df: DataFrame) -> dict[str, str]:
        """Map the columns of ``transform(df)`` to their exact labels, which may differ only in case."""
        return OneHot(self["levels"]).labels(df)

    def _transform(self, df: DataFrame) -> DataFrame:
        return OneHot(self["levels"]).transform(df)


class SentinelRemover(Stage, Estimator, HasInputCol):
    """Learns a column's maximum as its "not applicable" sentinel value."""

    def _fit(self, df: DataFrame) -> "SentinelRemoverModel":
        return SentinelRemoverModel(
            inputCol=self["inputCol"],
            sentinel=Sentinel.largest(df, self["inputCol"]).value,
        )


class SentinelRemoverModel(Stage, Model, HasInputCol):
    """Replaces the fitted sentinel value with null. Larger values are left unchanged."""

    sentinel = param("sentinel", "the value that stands for none")

    def _transform(self, df: DataFrame) -> DataFrame:
        return Sentinel(self["inputCol"], self["sentinel"]).transform(df)


class InformationValueSelector(Stage, Estimator, InputColumnsMixin, HasLabelCol):
    """Selects columns of any type by their information value (IV) against a binary label."""

    threshold = param(
        "threshold",
        "a column stays if its information value is above this",
        TypeConverters.toFloat,
    )
    defaults = {"threshold": IV_THRESHOLD}

    def _fit(self, df: DataFrame) -> "InformationValueSelectorModel":
        return fit_selectors([self], df)[self]


class InformationValueSelectorModel(Stage, Model):
    """Drops columns that failed the IV threshold. Keeps unevaluated columns and does not require the label."""

    kept = param("kept", "the information value of each column that passed")
    dropped = param("dropped", "the columns that failed", TypeConverters.toListString)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self["dropped"])


def fit_selectors(
    selectors: Sequence[InformationValueSelector], df: DataFrame
) -> dict[InformationValueSelector, InformationValueSelectorModel]:
    """Fit selectors on the same DataFrame. Selectors that differ only in threshold share one IV computation."""

    @cache
    def compute_ivs(label_col: str, *input_cols: str) -> dict[str, float]:
        return select_by_iv(
            df,
            input_cols,
            label_col,
            min(selector["threshold"] for selector in selectors),
        )

    def fit_selector(
        selector: InformationValueSelector,
    ) -> InformationValueSelectorModel:
        input_cols = selector.inputs(df, other_columns)
        iv_by_col = compute_ivs(selector["labelCol"], *input_cols)
        selected = {
            col: iv for col, iv in iv_by_col.items() if iv > selector["threshold"]
        }
        return InformationValueSelectorModel(
            kept=selected, dropped=[col for col in input_cols if col not in selected]
        )

    return {selector: fit_selector(selector) for selector in selectors}


class ChainedImputer(Stage, Estimator, InputColumnsMixin, HasLabelCol):
    """Fits chained Bayesian ridge regressions to impute each numeric column from the others."""

    maxSweeps = param(
        "maxSweeps", "how often each column is refitted at most", TypeConverters.toInt
    )
    tolerance = param(
        "tolerance",
        "how far fills may still move, over the largest value",
        TypeConverters.toFloat,
    )
    defaults = {"maxSweeps": 10, "tolerance": 1e-3}

    def _fit(self, df: DataFrame) -> "ChainedImputerModel":
        imputer = IterativeImputer.fit(
            df, self.inputs(df, numeric_columns), self["maxSweeps"], self["tolerance"]
        )
        return ChainedImputerModel(**asdict(imputer))


class ChainedImputerModel(Stage, Model):
    """Imputes every column that had an observed value at fit time, even if it had no missing values then."""

    means = param("means", "the first fill of each column")
    steps = param("steps", "the regressions, in order")

    def _transform(self, df: DataFrame) -> DataFrame:
        return IterativeImputer(self["means"], self["steps"]).transform(df)


class OutlierDetector(Stage, Estimator, InputColumnsMixin, HasSeed):
    """Fits an imputer, an isolation forest and a score threshold to detect outliers in numeric columns."""

    distinctAbove = param(
        "distinctAbove",
        "only inputs with more distinct values count",
        TypeConverters.toInt,
    )
    contamination = param(
        "contamination", "the share of the fitted rows to flag", TypeConverters.toFloat
    )
    defaults = {"distinctAbove": 0, "contamination": CONTAMINATION, "seed": 0}

    def _fit(self, df: DataFrame) -> "OutlierDetectorModel":
        columns = find_high_cardinality_columns(
            df, self.inputs(df, numeric_columns), self["distinctAbove"]
        )
        rule = OutlierRule.fit(
            df, self["keyCol"], columns, self["contamination"], self["seed"]
        )
        return OutlierDetectorModel(rule=rule.to_dict())


class OutlierDetectorModel(Stage, Model):
    """Adds the columns from :meth:`scorekit.models.outliers.OutlierRule.flag`. Missing input values are preserved."""

    rule = param(
        "rule", "the columns, their gap regressions, the forest and the threshold"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        return OutlierRule.from_dict(self["rule"]).flag(df)
