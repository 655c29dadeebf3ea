"""Jobs that maintain rollups of the five history tables in a feature store and serve features without the raw history."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.schema import text_columns
from scorekit.functions.sql import literal
from scorekit.operators.key_filter import KeyFilter
from scorekit.operators.reshape import to_long
from scorekit.operators.rollup import Rollup
from scorekit.operators.rollup_store import RollupStore
from scorekit.plans.features import HISTORY_ROLLUPS
from scorekit.plans.lending import (
    APPLICANT_KEY,
    APPLICANT_HISTORY,
    APPLICATION_TABLES,
    LATER,
    LATER_HISTORY,
    ORIGIN,
    union_applicants,
    load_extract,
    numeric_features,
)
from scorekit.runtime.workspace import new_scratch_path

_FIRST_LOAD, _LATER_LOAD = "earlier", "later"


def _build_rollup(table: str, rows: DataFrame) -> Rollup:
    return replace(
        HISTORY_ROLLUPS[table],
        means=numeric_features(rows),
        shares=dict.fromkeys(text_columns(rows), ()),
    )


def _merge_delivery(
    spark: SparkSession,
    data_dir: str,
    names: Mapping[str, str],
    delivery: str,
    store_dir: str,
) -> RollupStore:
    """Merge a delivery, creating the store on first load. ``names`` maps history tables to source table names."""
    source_tables = load_extract(spark, data_dir, list(names.values()))
    tables = {table: source_tables[source_name] for table, source_name in names.items()}
    rollup_inputs = {
        table: (_build_rollup(table, df), df) for table, df in tables.items()
    }
    store = RollupStore.create(store_dir, rollup_inputs, APPLICANT_KEY)
    store.add(delivery, tables)
    return store


def store_earlier_history(
    store_dir: str, spark: SparkSession, data_dir: str
) -> RollupStore:
    """Load an extract's history tables as the initial delivery and return the store."""
    return _merge_delivery(
        spark,
        data_dir,
        {name: name for name in APPLICANT_HISTORY},
        _FIRST_LOAD,
        store_dir,
    )


def store_both_histories(
    store_dir: str, spark: SparkSession, data_dir: str
) -> RollupStore:
    """Load an extract's initial and later history as consecutive deliveries and return the store."""
    store_earlier_history(store_dir, spark, data_dir)
    return _merge_delivery(spark, data_dir, LATER_HISTORY, _LATER_LOAD, store_dir)


def merge_history_delivery(
    spark: SparkSession, data_dir: str, delivery: str, store_dir: str
) -> DataFrame:
    """Merge one delivery of the five history tables into the feature store, exactly once.

    The merge is additive and does not reread earlier rows. Returns the names of all deliveries in the store.
    """
    store = _merge_delivery(
        spark,
        data_dir,
        {table: table for table in APPLICANT_HISTORY},
        delivery,
        store_dir,
    )
    return spark.createDataFrame(
        [(name,) for name in store.deliveries], "delivery string"
    )


def serve_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    table: str = LATER,
    delivery: str | None = None,
) -> DataFrame:
    """Enrich an applicant table with history features, using only the feature store.

    If ``delivery`` is set, returns the features as of that delivery, inclusive.
    """
    applicants_df = load_extract(spark, data_dir, [table])[table]
    store = RollupStore(spark, store_dir)
    enriched_df, _ = store.enrich(
        applicants_df,
        store.deliveries_until(delivery),
        KeyFilter(applicants_df, APPLICANT_KEY),
    )
    return enriched_df


def feature_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the history rollups, merge the later history, and serve features for all three application tables.

    The job is idempotent: a rerun, even after an interruption, adds only what is missing. Returns one row per
    applicant and history feature; ``is_new`` flags proportions of categories found only in the later history.
    """
    store = store_both_histories(
        store_dir or new_scratch_path(spark, "feature_store"), spark, data_dir
    )
    applicants_df = union_applicants(
        load_extract(spark, data_dir, list(APPLICATION_TABLES.values()))
    )
    enriched_df, feature_names = store.enrich(
        applicants_df.select(ORIGIN, APPLICANT_KEY)
    )
    initial_features = {
        name
        for rollup in store.rollups([_FIRST_LOAD]).values()
        for name, _ in rollup.formulas
    }
    long_df = to_long(enriched_df, [ORIGIN, APPLICANT_KEY], feature_names)
    return long_df.withColumn(
        "is_new",
        long_df["feature"].isin(
            *sorted(set(feature_names.values()) - initial_features)
        ),
    )


def feature_store_as_of(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Serve point-in-time history features as of each applicant's credit decision.

    The store holds both deliveries, but the later one applies only to later applicants. Earlier applicants get
    their original scoring inputs, which prevents future data from leaking into a retrained model.
    Returns one row per applicant and history feature; ``as_of`` is the latest delivery included.
    """
    store = store_both_histories(
        store_dir or new_scratch_path(spark, "feature_store"), spark, data_dir
    )
    applicants_df = union_applicants(
        load_extract(spark, data_dir, list(APPLICATION_TABLES.values()))
    )
    as_of_expr = f"if({ORIGIN} = 'later', {literal(_LATER_LOAD)}, {literal(_FIRST_LOAD)}) AS as_of"
    enriched_df, feature_names = store.enrich_as_of(
        applicants_df.selectExpr(ORIGIN, APPLICANT_KEY, as_of_expr), "as_of"
    )
    return to_long(enriched_df, [ORIGIN, APPLICANT_KEY, "as_of"], feature_names)
