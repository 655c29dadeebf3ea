"""Helpers for building DataFrames and comparing results."""

from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scorekit.plans.lending import APPLICANT_KEY
from scorekit.runtime.files import SharedPath


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def column(frame: DataFrame, name: str, by: str | list[str] = "id") -> list:
    """Collect one column as a list, sorted by the ``by`` columns."""
    keys = [by] if isinstance(by, str) else by
    return (
        frame.toArrow().sort_by([(key, "ascending") for key in keys])[name].to_pylist()
    )


def read_pandas(directory: str | Path, name: str) -> pd.DataFrame:
    return pq.read_table(f"{directory}/{name}.parquet").to_pandas()


def by_applicant(table: DataFrame | pd.DataFrame) -> pd.DataFrame:
    pdf = table if isinstance(table, pd.DataFrame) else table.toArrow().to_pandas()
    return pdf.set_index(APPLICANT_KEY, verify_integrity=True).sort_index()


def read_predictions(directory: Path, name: str = "predictions") -> pd.DataFrame:
    parts = (
        pd.read_csv(f, float_precision="round_trip")
        for f in directory.glob(f"{name}.csv/*.csv")
    )
    predictions = pd.concat([part for part in parts if len(part)])
    assert list(predictions.columns) == ["SK_ID_CURR", "TARGET"]
    return by_applicant(predictions.rename(columns=str.lower))


def physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def inject_commit_failure(monkeypatch, committed: bool) -> None:
    """Make the next new delivery fail after it is written, just before or just after the commit."""
    create_once = SharedPath.create_once

    def failing_create_once(path: SharedPath, write) -> bool:
        if path.exists() or not path.path.getName().startswith("delivery="):
            return create_once(path, write)

        def write_and_maybe_fail(staging_path: str) -> None:
            write(staging_path)
            if not committed:
                raise InterruptedError("stopped by the test")

        create_once(path, write_and_maybe_fail)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(SharedPath, "create_once", failing_create_once)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the result."""
    connection = duckdb.connect()
    for path in (path for path in Path(data_dir).glob("*.parquet") if path.stem in sql):
        files = path / "*.parquet" if path.is_dir() else path
        # Materialize a table: with a view, DuckDB would infer from Parquet statistics that there are no NaNs.
        connection.execute(f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not left.equals(right):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(left, right)) if a.as_py() != b.as_py()
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )
