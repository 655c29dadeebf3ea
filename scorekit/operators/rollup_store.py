"""Persistent, incremental rollups that serve features without reading the source rows.

Each delivery stores its own additive totals per key. The totals are bucketed by key, so summing them and
joining them to a table shuffles only that table. Each column's level counts are stored in a map, so a new
level adds a share feature without changing the stored schema.

Deliveries are ordered by name, so name them by date, such as ``2025-06``.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.sql import array, literal, quote_identifier
from scorekit.operators.encoding import Level, OneHot, collect_levels
from scorekit.operators.key_filter import KeyFilter
from scorekit.operators.rollup import Rollup, add_features
from scorekit.runtime.files import SharedPath, join_path
from scorekit.runtime.parallel import map_concurrently
from scorekit.sources.buckets import Buckets
from scorekit.sources.deliveries import DeliveryTable

_LAYOUT = "layout.json"
_LEVELS = "levels.json"
_REQUEST = "rollup_store_request"


class RollupStore:
    """Per-key totals of named tables, stored in a ``folder`` initialized by :meth:`create`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._deliveries = DeliveryTable(spark, folder)
        layout = json.loads(SharedPath(spark, join_path(folder, _LAYOUT)).read_text())
        self._buckets = Buckets(**layout["buckets"])
        self._key_type = layout["key_type"]
        self._definitions = {
            name: Rollup(**fields) for name, fields in layout["rollups"].items()
        }
        self._columns = layout["columns"]

    @classmethod
    def create(
        cls,
        folder: str,
        tables: Mapping[str, tuple[Rollup, DataFrame]],
        key: str,
        n_buckets: int | None = None,
    ) -> "RollupStore":
        """Create an empty store for the schemas of ``tables``, or open the existing store.

        A rollup's ``shares`` only name string columns; their levels are collected from each delivery. Distinct
        counts are supported only on those columns. Each of the ``n_buckets`` is processed by one task.
        """
        _, first_df = next(iter(tables.values()))
        spark = first_df.sparkSession
        key_type = first_df.schema[key].dataType.simpleString()
        layout_file = SharedPath(spark, join_path(folder, _LAYOUT))
        if not layout_file.exists():
            layout = {
                "buckets": asdict(Buckets.of(spark, key, n_buckets)),
                "key_type": key_type,
                "rollups": {
                    name: asdict(rollup) for name, (rollup, _) in tables.items()
                },
                "columns": {
                    name: _schema_ddl(_stored_totals(*table, key, key_type))
                    for name, table in tables.items()
                },
            }
            layout_file.write_text(json.dumps(layout))
        return cls(spark, folder)

    @property
    def key(self) -> str:
        return self._buckets.key

    @property
    def deliveries(self) -> list[str]:
        return self._deliveries.names()

    def deliveries_until(self, last: str | None) -> list[str]:
        """Return the deliveries up to and including ``last``, or all of them if it is None."""
        names = self.deliveries
        if last is not None and last not in names:
            raise ValueError(f"the store has no delivery {last!r}")
        return [name for name in names if last is None or name <= last]

    def add(self, delivery: str, tables: Mapping[str, DataFrame]) -> bool:
        """Atomically append a delivery covering all tables. Return False if its name already exists.

        Existing data is neither read nor rewritten.
        """

        def write_table(folder: str, name: str) -> dict[str, list[Level]]:
            df = tables[name]
            definition = self._definitions[name]
            rollup = replace(
                definition, shares=collect_levels(df, list(definition.shares))
            )
            totals = _stored_totals(rollup, df, self._buckets.key, self._key_type)
            self._buckets.write(totals, join_path(folder, name))
            return rollup.shares

        def write_delivery(folder: str) -> None:
            levels = map_concurrently(
                self._spark, lambda name: write_table(folder, name), self._definitions
            )
            levels_by_table = dict(zip(self._definitions, levels))
            SharedPath(self._spark, join_path(folder, _LEVELS)).write_text(
                json.dumps(levels_by_table)
            )

        return self._deliveries.create(delivery, write_delivery)

    def rollups(self, deliveries: Sequence[str]) -> dict[str, Rollup]:
        """Return each table's rollup, with a share feature for every level found in ``deliveries``."""
        files = (
            SharedPath(self._spark, join_path(self._deliveries.path(name), _LEVELS))
            for name in deliveries
        )
        delivery_levels = [json.loads(file.read_text()) for file in files]

        def merge_levels(table: str, column: str) -> list[Level]:
            return sorted(
                {
                    level
                    for by_table in delivery_levels
                    for level in by_table[table][column]
                }
            )

        return {
            name: replace(
                rollup,
                shares={column: merge_levels(name, column) for column in rollup.shares},
            )
            for name, rollup in self._definitions.items()
        }

    def enrich(
        self,
        parent: DataFrame,
        deliveries: Sequence[str] | None = None,
        only: KeyFilter | None = None,
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return ``parent`` with the features from all deliveries, and the new columns' exact names.

        Pass ``deliveries`` to compute the features from just those deliveries. If ``parent`` has few of
        the stored keys, pass a key filter as ``only`` to avoid aggregating the others.
        """
        deliveries, key = (
            self.deliveries if deliveries is None else deliveries
        ), self._buckets.key
        children = [
            (
                rollup,
                rollup.add_totals(self._delivered(name, rollup, deliveries, only), key),
            )
            for name, rollup in self.rollups(deliveries).items()
        ]
        return add_features(parent, children, key)

    def enrich_as_of(
        self, parent: DataFrame, as_of_column: str
    ) -> tuple[DataFrame, dict[str, str]]:
        """Point-in-time :meth:`enrich`: each row uses deliveries whose names sort at or before its ``as_of_column``.

        This reconstructs the features known at decision time, so later history cannot leak into training. A key
        may have several as-of values, and a null matches no delivery. All rows get the columns of all
        deliveries. Lookup requests are shuffled to the buckets, and only the requested totals are shuffled out.
        """
        deliveries = self.deliveries
        key = self._buckets.key
        names_sql = f"CAST({array(map(literal, deliveries))} AS ARRAY<STRING>)"
        n_seen_sql = f"size(filter({names_sql}, {_REQUEST} -> {_REQUEST} <= string({quote_identifier(as_of_column)})))"
        request_sql = f"named_struct('key', CAST({quote_identifier(key)} AS {self._key_type}), 'n_seen', {n_seen_sql})"
        parent_with_request = parent.selectExpr("*", f"{request_sql} AS {_REQUEST}")
        requests = parent_with_request.select(_REQUEST).distinct().hint("merge")

        def aggregate_as_of(name: str, rollup: Rollup) -> DataFrame:
            stored = self._delivered(name, rollup, deliveries)
            request = requests[_REQUEST]
            join_condition = (stored[quote_identifier(key)] == request["key"]) & (
                stored["folder_no"] <= request["n_seen"]
            )
            return rollup.add_totals(stored.join(requests, join_condition), _REQUEST)

        children = [
            (rollup, aggregate_as_of(name, rollup))
            for name, rollup in self.rollups(deliveries).items()
        ]
        enriched, labels = add_features(parent_with_request, children, _REQUEST)
        return enriched.drop(_REQUEST), labels

    def totals(
        self,
        name: str,
        fitted: Rollup,
        deliveries: Sequence[str],
        only: KeyFilter | None = None,
    ) -> DataFrame:
        """Return a table's :meth:`Rollup.totals` for a rollup ``fitted`` elsewhere, such as a model's."""
        rollup = self.rollups(deliveries)[name]
        key = self._buckets.key
        return fitted.totals_from(
            rollup,
            rollup.add_totals(self._delivered(name, rollup, deliveries, only), key),
            key,
        )

    def _delivered(
        self,
        name: str,
        rollup: Rollup,
        deliveries: Sequence[str],
        only: KeyFilter | None = None,
    ) -> DataFrame:
        """Read a table's totals per key and delivery, with a count column for each level of ``rollup``."""
        paths = [
            join_path(self._deliveries.path(delivery), name) for delivery in deliveries
        ]
        stored = self._buckets.read(
            self._spark, self._deliveries.folder, paths, self._columns[name]
        )
        count_exprs = (
            f"coalesce({_levels_column(column)}[{literal(level)}], 0) AS total_level_{i}"
            for i, (column, level) in enumerate(OneHot(rollup.shares).indicators)
        )
        return (only.apply(stored) if only else stored).selectExpr("*", *count_exprs)


def _levels_column(column: str) -> str:
    return quote_identifier(f"levels_of_{column}")


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in df.dtypes
    )


def _stored_totals(rollup: Rollup, df: DataFrame, key: str, key_type: str) -> DataFrame:
    """Compute :meth:`Rollup.totals`, packing each column's nonzero level counts into a map."""
    if not set(rollup.distinct.values()) <= set(rollup.shares):
        raise ValueError("distinct counts do not add up; name the column in `shares`")
    totals = rollup.totals(df, key)
    indicators = OneHot(rollup.shares).indicators

    def level_counts_sql(column: str) -> str:
        levels = array(map(literal, rollup.shares[column]))
        counts = array(
            f"total_level_{i}"
            for i, indicator in enumerate(indicators)
            if indicator.source == column
        )
        counts_map = f"map_from_arrays(CAST({levels} AS ARRAY<STRING>), CAST({counts} AS ARRAY<BIGINT>))"
        return (
            f"map_filter({counts_map}, (level, n) -> n > 0) AS {_levels_column(column)}"
        )

    sum_columns = (
        name for name in totals.columns[1:] if not name.startswith("total_level_")
    )
    return totals.selectExpr(
        f"CAST({quote_identifier(key)} AS {key_type}) AS {quote_identifier(key)}",
        *sum_columns,
        *map(level_counts_sql, rollup.shares),
    )
