"""Helpers for applying vectorized functions to a text column in Spark tasks, in size-limited batches."""

import ctypes
import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorekit.llm import ragged
from scorekit.llm.texts import Texts

# Bytes of text per vectorized batch. Temporary arrays can take up to 30 times as much memory.
BATCH_BYTES = 2 << 20

TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 7 << 20

Columns = Mapping[str, Any]


class BroadcastModel[Value]:
    """A broadcast model, deserialized once per worker process. Workers do not need this package installed."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            # Models from earlier jobs stay in worker memory until their reference cycles are collected.
            gc.collect()
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Unpersist the executors' copies. A task that still needs the model fetches it again."""
        self._broadcast.unpersist()


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    With the 64 MB default, the JVM and Python hold several copies of each batch outside the executor heap.
    """
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, _TRANSFER_BYTES)


def release_memory(keep_heap: bool = False) -> None:
    """Return memory freed by Arrow and NumPy to the OS. Reused workers would otherwise retain it between tasks.

    With ``keep_heap``, skip trimming the heap so that upcoming work can reuse NumPy's memory.
    """
    pa.default_memory_pool().release_unused()
    if not keep_heap and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(0)


def to_valid_utf8(text: str | Column = "text") -> Column:
    return F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    selected_df = docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8().alias("text")
    )
    return selected_df.where("doc_id IS NOT NULL")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def apply_text_udf(
    func: Callable[[Texts], Columns], fields: str, text: str | Column = "text"
) -> Column:
    """Apply ``func`` to batches of texts as an Arrow UDF, returning one struct of ``fields`` per text."""
    limit_arrow_batch_bytes(SparkSession.active())
    schema = ddl_to_arrow_schema(fields)

    def process_column(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        results = (
            func(texts[rows])
            for rows in ragged.batch_slices(texts.offsets, BATCH_BYTES)
        )
        structs = [
            pa.record_batch(result, schema=schema).to_struct_array()
            for result in results
        ]
        release_memory()
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    return F.arrow_udf(process_column, StructType.fromDDL(fields))(to_valid_utf8(text))


def scan_texts(
    docs: DataFrame,
    func: Callable[[Iterator[tuple[np.ndarray, Texts]]], Iterable[Columns]],
    fields: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of ``(ids, texts)`` batches and return the rows it yields."""
    limit_arrow_batch_bytes(docs.sparkSession)
    schema = ddl_to_arrow_schema(fields)

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Texts]]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            texts = Texts.of(batch["text"])
            for rows in ragged.batch_slices(texts.offsets, BATCH_BYTES):
                yield ids[rows], texts[rows]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches)):
            yield pa.record_batch(columns, schema=schema)
        release_memory()

    return select_docs_with_id(docs).mapInArrow(process_partition, fields)


def map_texts(
    docs: DataFrame, func: Callable[[np.ndarray, Texts], Columns], fields: str
) -> DataFrame:
    """Apply ``func`` to each batch of ids and texts. It may return any number of rows per batch."""
    return scan_texts(docs, lambda batches: (func(*batch) for batch in batches), fields)
