"""Structured Streaming jobs for the lending data. They share their definitions with the batch jobs.

Each job reads a table as a file stream, processes all available data, and returns its stored result.
Rerun it with the same ``out_dir`` to process new files. No job sets a watermark, so late rows are
never dropped.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.schema import text_columns
from scorekit.functions.sql import literal
from scorekit.operators.evidence import discrete_bins, weigh
from scorekit.operators.key_filter import KeyFilter
from scorekit.operators.profiling import missing_counts
from scorekit.operators.rollup import Rollup
from scorekit.operators.rollup_store import RollupStore
from scorekit.plans.features import (
    HISTORY_ROLLUPS,
    add_form_features,
    build_mean_rollup,
)
from scorekit.plans.ingestion import INTAKE_FILE_LAYOUT, INTAKE_LAYOUT, build_line_audit
from scorekit.plans.lending import (
    APPLICANT_KEY,
    BUREAU,
    CARDS,
    INTAKE,
    LABEL,
    PAYMENTS,
    POS,
    PREVIOUS,
    TEST,
    TRAIN,
)
from scorekit.plans.scoring import (
    MODEL,
    fit_logistic_scorer,
    prediction_table,
    load_scorer,
)
from scorekit.runtime.parallel import map_concurrently
from scorekit.sources.deliveries import DELIVERY, DeliveryTable
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import (
    load_table,
    stream_reader,
    stream_table,
    fingerprint_tables,
)
from scorekit.sources.text_files import numbered_lines, read_lines
from scorekit.streaming.sinks import (
    append_rows,
    for_each_batch,
    upsert_aggregate,
    write_report_snapshots,
)

# History features joined onto each incoming application.
_LOOKUP_FEATURES = (
    "bureau_loan_count",
    "bureau_loan_types",
    "prev_app_count",
    "debt_credit_ratio",
    "insta_amt_paid",
)


def _route_batch(
    batch_name: str,
    parsed_df: DataFrame,
    transforms: Mapping[DeliveryTable, Callable[[DataFrame], DataFrame]],
) -> None:
    """Append each transform's output to its table, caching the micro-batch so it is parsed only once."""
    parsed_df.persist()
    try:
        map_concurrently(
            parsed_df.sparkSession,
            lambda table: table.add(batch_name, transforms[table](parsed_df)),
            transforms,
        )
    finally:
        parsed_df.unpersist()


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse a stream of application CSV lines and return per-file counts covering every line.

    Appends to the ``applications``, ``quarantine`` and ``line_counts`` tables.
    """
    outputs = Outputs(spark, out_dir, "stream_csv_ingest", reopen=True)
    applications, quarantine, line_counts = (
        DeliveryTable(spark, outputs.path(name))
        for name in ("applications", "quarantine", "line_counts")
    )
    layout = INTAKE_LAYOUT
    transforms = {
        applications: layout.accepted,
        quarantine: layout.rejected,
        line_counts: layout.account,
    }
    stream_df = stream_table(spark, data_dir, INTAKE)
    for_each_batch(
        stream_df,
        outputs,
        lambda batch_name, lines: _route_batch(
            batch_name, layout.parse(lines), transforms
        ),
    )
    counts = line_counts.read().drop(DELIVERY)
    return counts.groupBy("file_name").agg(
        *(F.expr(f"sum({column}) AS {column}") for column in counts.columns[1:])
    )


def stream_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest application CSV files from a landing directory and quarantine malformed lines.

    Appends to the ``applications`` and ``quarantine`` tables, and returns an audit of all lines
    processed so far. Files must appear atomically, e.g. by being renamed into the directory.
    """
    outputs = Outputs(spark, out_dir, "stream_csv_files", reopen=True)
    applications, quarantine = (
        DeliveryTable(spark, outputs.path(name))
        for name in ("applications", "quarantine")
    )
    transforms = {
        applications: INTAKE_FILE_LAYOUT.accepted,
        quarantine: INTAKE_FILE_LAYOUT.rejected,
    }

    def ingest_batch(batch_name: str, batch_df: DataFrame) -> None:
        with numbered_lines(batch_df) as lines:
            _route_batch(batch_name, INTAKE_FILE_LAYOUT.parse(lines), transforms)

    stream_df = read_lines(stream_reader(spark), data_dir)
    for_each_batch(stream_df, outputs, ingest_batch)
    if not applications.names() or not quarantine.names():
        ingest_batch("no files yet", spark.createDataFrame([], stream_df.schema))
    return build_line_audit(applications.read().drop(DELIVERY), quarantine.read())


def _payment_rollup(payments: DataFrame) -> Rollup:
    return replace(build_mean_rollup(PAYMENTS, payments), row_count="n_rows")


def stream_installment_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each borrower's payment means into the ``means`` table."""
    payments = stream_table(spark, data_dir, PAYMENTS)
    means = _payment_rollup(payments).apply(payments, APPLICANT_KEY)
    outputs = Outputs(spark, out_dir, "stream_installment_means", reopen=True)
    return upsert_aggregate(means, outputs, "means", [APPLICANT_KEY])


def stream_bureau_ratios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each borrower's credit bureau loan counts and debt ratios into the ``ratios`` table."""
    ratios = HISTORY_ROLLUPS[BUREAU].apply(
        stream_table(spark, data_dir, BUREAU), APPLICANT_KEY
    )
    outputs = Outputs(spark, out_dir, "stream_bureau_ratios", reopen=True)
    return upsert_aggregate(ratios, outputs, "ratios", [APPLICANT_KEY])


def stream_status_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert month counts into the ``shares`` table and return each borrower's share of months per contract status."""
    outputs = Outputs(spark, out_dir, "stream_status_shares", reopen=True)
    monthly_statuses = stream_table(spark, data_dir, POS).selectExpr(
        APPLICANT_KEY, "contract_status AS level"
    )
    counts = monthly_statuses.groupBy(APPLICANT_KEY, "level").agg(
        F.count("*").alias("n_rows")
    )
    latest_counts = upsert_aggregate(
        counts, outputs, "shares", [APPLICANT_KEY, "level"]
    )
    share_expr = f"n_rows / sum(n_rows) OVER (PARTITION BY {APPLICANT_KEY}) AS share"
    return latest_counts.selectExpr("*", share_expr).where("level IS NOT NULL")


def stream_missing_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the ``report`` table of missing values per column from a stream of card balances."""
    counts = missing_counts(stream_table(spark, data_dir, CARDS))
    return write_report_snapshots(
        counts, Outputs(spark, out_dir, "stream_missing_report", reopen=True), "report"
    )


def stream_woe_discrete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the weight of evidence (WoE) ``bins`` of the string columns from a stream of labelled applications."""
    train = stream_table(spark, data_dir, TRAIN)
    counts = discrete_bins(train, text_columns(train), LABEL)
    outputs = Outputs(spark, out_dir, "stream_woe_discrete", reopen=True)
    bins = write_report_snapshots(counts, outputs, "bins", finish=weigh)
    return bins.select("var_name", "bin", "level", "event", "nonevent", "woe", "iv")


def stream_applicant_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich incoming applications with history counts and ratios, and append them to ``features``.

    Each history table is aggregated into a bucketed rollup, which is recomputed only if its files change.
    Each micro-batch looks up only its own applicants, without shuffling the rollups.
    """
    outputs = Outputs(spark, out_dir, "stream_applicant_features", reopen=True)
    rollups = {
        BUREAU: replace(HISTORY_ROLLUPS[BUREAU], shares={"credit_type": []}),
        PREVIOUS: HISTORY_ROLLUPS[PREVIOUS],
        PAYMENTS: replace(HISTORY_ROLLUPS[PAYMENTS], means=["amt_paid"]),
    }

    def materialize_rollup(name: str) -> tuple[RollupStore, str]:
        history_df = load_table(spark, data_dir, name)
        version = fingerprint_tables(spark, data_dir, name)
        store = RollupStore.create(
            outputs.path(f"history/{name}"),
            {name: (rollups[name], history_df)},
            APPLICANT_KEY,
        )
        store.add(version, {name: history_df})
        return store, version

    history_stores = map_concurrently(spark, materialize_rollup, rollups)
    features = DeliveryTable(spark, outputs.path("features"))

    def enrich_batch(batch_name: str, batch_df: DataFrame) -> None:
        enriched_df = batch_df
        applicant_filter = KeyFilter(batch_df, APPLICANT_KEY)
        for store, version in history_stores:
            enriched_df, _ = store.enrich(enriched_df, [version], only=applicant_filter)
        features.add(
            batch_name, enriched_df.select(*batch_df.columns, *_LOOKUP_FEATURES)
        )
        applicant_filter.drop()

    applications = add_form_features(stream_table(spark, data_dir, TEST))
    for_each_batch(
        applications.select(APPLICANT_KEY, "credit_as_percent_income"),
        outputs,
        enrich_batch,
    )
    return features.read().drop(DELIVERY)


def stream_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each incoming application's probability of default to ``predictions``.

    The logistic model is fitted and saved on the first run, then reused by later runs.
    """
    outputs = Outputs(spark, out_dir, "stream_scoring", reopen=True)
    if not outputs.has_json(MODEL):
        outputs.write_json(
            MODEL, fit_logistic_scorer(load_table(spark, data_dir, TRAIN)).to_dict()
        )
    scored_df = load_scorer(outputs).score(stream_table(spark, data_dir, TEST))
    return append_rows(prediction_table(scored_df), outputs, "predictions")


def refresh_installment_features(
    payments: DataFrame, delivery: str, store_dir: str
) -> DataFrame:
    """Merge the named ``delivery`` of payments into the per-borrower means stored in ``store_dir``.

    Each delivery is stored as partial sums and counts per borrower, and merging it again is a no-op.
    Returns the means over all deliveries. A borrower's ``change_kind`` is 'inserted' if they appear only
    in this delivery, 'unchanged' if they do not appear in it, and 'updated' otherwise.
    """
    rollup = _payment_rollup(payments)
    store = DeliveryTable(payments.sparkSession, store_dir)
    delivery_totals = rollup.totals(payments, APPLICANT_KEY)
    store.add(delivery, delivery_totals)
    change_expr = f"""CASE count_if({DELIVERY} = {literal(delivery)}) WHEN 0 THEN 'unchanged'
                 WHEN count(1) THEN 'inserted' ELSE 'updated' END AS change_kind"""
    totals = rollup.add_totals(
        store.read(delivery_totals.schema), APPLICANT_KEY, change_expr
    )
    return rollup.features(totals, [APPLICANT_KEY, "change_kind"])


def merge_payment_delivery(
    spark: SparkSession, data_dir: str, delivery: str, out_dir: str
) -> DataFrame:
    """Incrementally merge one delivery of payments into the stored means, without rereading earlier payments."""
    return refresh_installment_features(
        load_table(spark, data_dir, PAYMENTS), delivery, out_dir
    )
