"""Tests for jobs that persist fitted models, using Parquet input and CSV input with ambiguous column types."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from scorekit.plans import comparison, features, scorecard
from scorekit.plans.lending import APPLICANT_HISTORY, BUREAU, LATER, TEST, TRAIN
from scorekit.runtime.parallel import map_concurrently
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import load_tables
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def twins(spark, tiny_dir, tmp_path_factory) -> tuple[str, str]:
    """Return Parquet and CSV paths for one extract, with string columns that are all null or all digits in a table."""
    tables = load_tables(spark, tiny_dir, [TRAIN, TEST, LATER, *APPLICANT_HISTORY])
    null_string = F.lit(None).cast("string")
    for name in (TEST, LATER):
        tables[name] = tables[name].withColumns(
            {"wall_material": null_string, "occupation": F.lit("007")}
        )
    tables[BUREAU] = tables[BUREAU].withColumn("credit_currency", null_string)
    parquet, csv = (
        Outputs(spark, tmp_path_factory.mktemp(name), "test")
        for name in ("parquet", "csv")
    )
    parquet.tables(tables)
    map_concurrently(spark, lambda name: csv.csv(name, tables[name]), tables)
    return parquet.folder, csv.folder


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (features.feature_table, {}),
        (comparison.model_inputs, {}),
        (comparison.model_comparison, {}),
    ],
)
def test_csv_and_parquet_results_match(spark, twins, job, options):
    assert_same_rows(
        *map_concurrently(
            spark, lambda data_dir: job(spark, data_dir, **options).toArrow(), twins
        )
    )


def test_scorecard_without_features_predicts_even_odds(spark, tiny_dir):
    scored_df = scorecard.woe_scorecard(spark, tiny_dir, iv_threshold=100.0)
    assert scored_df.select(
        "woe_sum", "n_unbinned", "probability"
    ).distinct().collect() == [(0, 0, 0.5)]
