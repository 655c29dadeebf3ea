"""A stage that joins stored rollups, so a pipeline with history features can be fitted and saved as one unit."""

from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame

from scorekit.ml.stages import Stage, param
from scorekit.operators.key_filter import KeyFilter
from scorekit.operators.rollup import Rollup, add_features
from scorekit.operators.rollup_store import RollupStore


class _HasStoreDir(Stage):
    storeDir = param("storeDir", "the folder of a RollupStore", TypeConverters.toString)


class HistoryEnricher(_HasStoreDir, Estimator):
    """Snapshots the store's current feature definitions so that downstream stages get a stable schema."""

    def _fit(self, df: DataFrame) -> "HistoryEnricherModel":
        store = RollupStore(df.sparkSession, self["storeDir"])
        rollups = store.rollups(store.deliveries)
        rollup_specs = {
            name: asdict(replace(rollup, lists_all_levels=False))
            for name, rollup in rollups.items()
        }
        return HistoryEnricherModel(storeDir=self["storeDir"], rollups=rollup_specs)


class HistoryEnricherModel(_HasStoreDir, Model):
    """Adds the fitted features, computed from the store's contents at transform time. Only input rows are shuffled.

    Keys with no history get zeros. A category first seen after fitting gets no proportion column, but its
    rows still contribute to all other features.
    """

    rollups = param("rollups", "by table, the definition of its features")
    lastDelivery = param(
        "lastDelivery",
        "if set, later deliveries are ignored, which repeats an earlier result",
    )
    fewKeys = param(
        "fewKeys",
        "whether to skip the other keys' totals by a filter",
        TypeConverters.toBoolean,
    )
    defaults = {"lastDelivery": None, "fewKeys": False}

    def _transform(self, df: DataFrame) -> DataFrame:
        store = RollupStore(df.sparkSession, self["storeDir"])
        deliveries = store.deliveries_until(self["lastDelivery"])
        key_filter = KeyFilter(df, store.key) if self["fewKeys"] else None
        rollups = {name: Rollup(**spec) for name, spec in self["rollups"].items()}
        totals = [
            (rollup, store.totals(name, rollup, deliveries, key_filter))
            for name, rollup in rollups.items()
        ]
        enriched_df, _ = add_features(df, totals, store.key)
        return enriched_df
