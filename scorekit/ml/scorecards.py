"""Binning-based stages: weight of evidence (WoE) encoding, points scorecards and probability calibration.

They accept raw columns of any type, including missing values. The fitted models use only column expressions and
require no shuffle.
"""

from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol
from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.schema import other_columns
from scorekit.functions.sql import quote_identifiers
from scorekit.ml.stages import InputColumnsMixin, Stage, param
from scorekit.models.calibration import Calibration
from scorekit.models.points import PointScale, PointsCard
from scorekit.operators.evidence import IV_THRESHOLD, mark_informative, woe_table
from scorekit.operators.placement import Bin, collect_bins, with_weights_of_evidence
from scorekit.runtime.workspace import ScratchTable


class _BinningMixin(Stage, Estimator, InputColumnsMixin, HasLabelCol):
    threshold = param(
        "threshold",
        "a column is used if its information value is above this",
        TypeConverters.toFloat,
    )

    def _informative_bins(
        self, df: DataFrame, columns: list[str]
    ) -> dict[str, list[Bin]]:
        woe_df = mark_informative(
            woe_table(df, columns, self["labelCol"]), self["threshold"]
        )
        return collect_bins(woe_df.where("kept"))


class _HasBins(Stage, Model):
    bins = param(
        "bins",
        "by column, the number, level, bounds and weight of evidence of each bin",
    )

    def fitted_bins(self) -> dict[str, list[Bin]]:
        return {
            col: [Bin(*fields) for fields in col_bins]
            for col, col_bins in self["bins"].items()
        }


class WoeEncoder(_BinningMixin):
    """Fits monotonic numeric bins and one bin per string category, then selects columns by information value."""

    defaults = {"threshold": IV_THRESHOLD}

    def _fit(self, df: DataFrame) -> "WoeEncoderModel":
        input_cols = self.inputs(df, other_columns)
        bins = self._informative_bins(df, input_cols)
        return WoeEncoderModel(
            bins=bins, dropped=[col for col in input_cols if col not in bins]
        )


class WoeEncoderModel(_HasBins):
    """Replaces each value with its bin's WoE, or 0 if no bin matches. Encoded columns have no missing values."""

    dropped = param(
        "dropped", "the columns that failed the screen", TypeConverters.toListString
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_weights_of_evidence(df, self.fitted_bins()).drop(*self["dropped"])


class Scorecard(_BinningMixin):
    """Fits a :class:`scorekit.models.points.PointsCard`: bins the inputs, selects features and assigns points."""

    penalty = param(
        "penalty",
        "the weight of half the squared slopes in the loss",
        TypeConverters.toFloat,
    )
    scale = param("scale", "the fields of a PointScale, by name")
    numReasons = param(
        "numReasons", "the most reasons that a score is given", TypeConverters.toInt
    )
    defaults = {
        "threshold": IV_THRESHOLD,
        "penalty": 1.0,
        "scale": asdict(PointScale()),
        "numReasons": 4,
    }

    def _fit(self, df: DataFrame) -> "ScorecardModel":
        key_col = self["keyCol"]
        label_col = self["labelCol"]
        input_cols = self.inputs(df, other_columns)
        scale = PointScale(**self["scale"])
        # Materialize the input: fitting scans it several times, and upstream stages may include joins.
        scratch_table = ScratchTable(
            df.select(*quote_identifiers([key_col, label_col, *input_cols]))
        )
        try:
            bins = self._informative_bins(scratch_table.rows, input_cols)
            scorecard = PointsCard.fit(
                scratch_table.rows, key_col, label_col, bins, scale, self["penalty"]
            )
        finally:
            scratch_table.drop()
        return ScorecardModel(**asdict(scorecard), numReasons=self["numReasons"])


class ScorecardModel(_HasBins):
    """Adds the columns from :meth:`scorekit.models.points.PointsCard.score`. Input values are left unchanged."""

    points = param("points", "by column, what each bin earns")
    start = param(
        "start", "the points that every row starts with", TypeConverters.toInt
    )
    scale = param("scale", "the fields of a PointScale, by name")
    numReasons = param(
        "numReasons", "the most reasons that a score is given", TypeConverters.toInt
    )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a human-readable scorecard: one row per bin, with its ``points`` and the base points (``start``)."""
        rows = [
            (col, *bin_spec, points, self["start"])
            for col, bins in self.fitted_bins().items()
            for bin_spec, points in zip(bins, self["points"][col])
        ]
        bin_schema = "var_name string, bin int, level string, min_value double, max_value double, woe double"
        return spark.createDataFrame(rows, f"{bin_schema}, points int, start int")

    def _transform(self, df: DataFrame) -> DataFrame:
        scorecard = PointsCard(
            self.fitted_bins(),
            self["points"],
            self["start"],
            PointScale(**self["scale"]),
        )
        return scorecard.score(df, self["numReasons"])


class Calibrator(Stage, Estimator, HasInputCol, HasLabelCol):
    """Calibrates scores to the observed rate of label 1. Fit on out-of-fold scores, not training scores."""

    defaults = {"inputCol": "probability"}

    def _fit(self, df: DataFrame) -> "CalibratorModel":
        calibration = Calibration.fit(df, self["inputCol"], self["labelCol"])
        return CalibratorModel(inputCol=self["inputCol"], **asdict(calibration))


class CalibratorModel(Stage, Model, HasInputCol):
    """Adds ``calibrated``, a non-decreasing function of the score that is null when the score is missing."""

    starts = param(
        "starts", "the lowest score of each step", TypeConverters.toListFloat
    )
    rates = param("rates", "the rate of each step", TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        return Calibration(self["starts"], self["rates"]).transform(
            df, self["inputCol"]
        )
