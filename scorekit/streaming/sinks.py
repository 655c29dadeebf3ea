"""Streaming sinks that write to tables with exactly-once semantics.

Each function processes all available data and then returns. The checkpoint is stored in the
job's output directory, so a rerun against that directory, on a schedule or after a failure, resumes
where the previous run left off.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorekit.functions.schema import other_columns
from scorekit.functions.sql import quote_identifiers
from scorekit.sources.deliveries import DELIVERY, DeliveryTable
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import escape_glob

# Use the RocksDB state store because per-borrower state is far too large for the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a query starts, without overriding session settings."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_to_completion(writer: DataStreamWriter, outputs: Outputs) -> None:
    writer = writer.option("checkpointLocation", outputs.path("checkpoint")).trigger(
        availableNow=True
    )
    with _state_defaults(outputs.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    outputs: Outputs,
    handler: Callable[[str, DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch's name and data. Names sort in batch order and are stable across retries."""
    writer = stream_df.writeStream.outputMode(output_mode)
    _run_to_completion(
        writer.foreachBatch(
            lambda batch_df, batch_id: handler(f"batch-{batch_id:012}", batch_df)
        ),
        outputs,
    )


def append_rows(stream_df: DataFrame, outputs: Outputs, table_name: str) -> DataFrame:
    """Append a stream to the Parquet table ``table_name``, and return that table."""
    path = outputs.path(f"{table_name}.parquet")
    _run_to_completion(
        stream_df.writeStream.format("parquet").option("path", path), outputs
    )
    return outputs.spark.read.schema(stream_df.schema).parquet(path)


def upsert_aggregate(
    agg_df: DataFrame, outputs: Outputs, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Write the aggregate rows updated by each micro-batch, and return the latest row for each key."""
    changelog = _write_batches(agg_df, outputs, table_name, "update")
    changes_df = changelog.read(agg_df.schema)
    latest_values = F.max_by(
        F.struct(*quote_identifiers(other_columns(agg_df, keys))), DELIVERY
    )
    latest_df = (
        changes_df.groupBy(*quote_identifiers(keys))
        .agg(latest_values.alias("latest"))
        .select(*quote_identifiers(keys), "latest.*")
    )
    return latest_df.select(*quote_identifiers(agg_df.columns))


def write_report_snapshots(
    agg_df: DataFrame,
    outputs: Outputs,
    table_name: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Snapshot the complete aggregate, transformed by ``finish``, after each micro-batch and return the latest snapshot."""
    snapshots = _write_batches(agg_df, outputs, table_name, "complete", finish)
    return outputs.spark.read.parquet(
        escape_glob(snapshots.path(snapshots.names()[-1]))
    )


def _write_batches(
    agg_df: DataFrame,
    outputs: Outputs,
    table_name: str,
    output_mode: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DeliveryTable:
    table = DeliveryTable(outputs.spark, outputs.path(table_name))

    def write_batch(batch_name: str, batch_df: DataFrame) -> None:
        if not table.create(
            batch_name, lambda path: finish(batch_df).write.parquet(path)
        ):
            # A retried batch must be evaluated even if already written: Spark commits state as rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    for_each_batch(agg_df, outputs, write_batch, output_mode)
    return table
