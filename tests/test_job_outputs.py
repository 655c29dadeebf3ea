"""Tests for the output tables that relational jobs write in addition to the rows they return."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from scorekit.plans import cleaning, encoding, features, ingestion, profiles, screening
from scorekit.plans.lending import (
    APPLICANT_KEY,
    HISTORY_TABLES,
    LABEL,
    ORIGIN,
    PREVIOUS,
    TEST,
    TRAIN,
)
from scorekit.plans.lending_sql import FORM_NUMERIC_COLUMNS, FORM_TYPES
from scorekit.sources.tables import load_table
from tests.support import assert_same_rows, by_applicant, read_pandas


def test_converted_csv_extract_produces_same_features(spark, tiny_dir, tmp_path):
    for name in (TRAIN, TEST, *HISTORY_TABLES):
        read_pandas(tiny_dir, name).rename(columns=str.upper).to_csv(
            tmp_path / f"{name}.csv", index=False
        )
    inventory_df = ingestion.table_inventory(spark, tmp_path, tmp_path / "out").drop(
        "data_type"
    )
    assert_same_rows(
        inventory_df, ingestion.table_inventory(spark, tiny_dir).drop("data_type")
    )
    assert_same_rows(
        *(
            features.bureau_features(spark, data_dir)
            for data_dir in (tmp_path / "out", tiny_dir)
        )
    )


def test_feature_table_preserves_application_columns(spark, tiny_dir, tmp_path):
    n_features = (
        features.feature_table(spark, tiny_dir, tmp_path)
        .select("feature")
        .distinct()
        .count()
    )
    for origin, table in (("train", TRAIN), ("test", TEST)):
        original = by_applicant(read_pandas(tiny_dir, table))
        written = by_applicant(
            pq.read_table(
                tmp_path / f"applications.parquet/origin={origin}"
            ).to_pandas()
        )
        pd.testing.assert_frame_equal(written[original.columns], original)
        assert written.shape[1] == len({LABEL, *original}) + n_features
    segment_df = load_table(spark, tmp_path, "debt_segment_labels")
    assert_same_rows(segment_df, features.debt_segment_labels(spark, tiny_dir))


def test_history_features_are_written_in_wide_format(spark, awkward_dir, tmp_path):
    long_pdf = features.pos_features(spark, awkward_dir, tmp_path).toPandas()
    wide_pdf = read_pandas(tmp_path, "features").set_index(
        [ORIGIN, APPLICANT_KEY], verify_integrity=True
    )
    assert wide_pdf.size == len(long_pdf)
    assert wide_pdf.to_numpy().sum() == pytest.approx(long_pdf["value"].sum())


@pytest.mark.parametrize("job", [encoding.encode_applicants, encoding.boosting_matrix])
def test_encoded_train_and_test_share_numeric_schema(spark, small_dir, tmp_path, job):
    long_pdf = job(spark, small_dir, tmp_path).where("origin = 'test'").toPandas()
    train_df, test_df = (load_table(spark, tmp_path, name) for name in (TRAIN, TEST))
    assert LABEL in train_df.columns and train_df.drop(LABEL).dtypes == test_df.dtypes
    assert {dtype for _, dtype in test_df.dtypes} == {"bigint", "int", "double"}
    assert (
        sum(
            name.lower().startswith("employer_sector_retail")
            for name in test_df.columns
        )
        == 4
    )

    wide_pdf = by_applicant(read_pandas(tmp_path, TEST)).rename(
        columns=lambda name: name.partition("#")[0]
    )
    written = wide_pdf.stack(future_stack=True).loc[lambda values: values != 0]
    returned = long_pdf.set_index([APPLICANT_KEY, "feature"])["value"]
    pd.testing.assert_series_equal(
        returned.sort_index(), written.sort_index(), check_names=False
    )


def test_one_hot_output_matches_pandas_get_dummies(spark, tiny_dir, tmp_path):
    encoding.one_hot(spark, tiny_dir, tmp_path)
    expected = pd.get_dummies(read_pandas(tiny_dir, PREVIOUS), dtype="int32")
    written = read_pandas(tmp_path, PREVIOUS).rename(
        columns=lambda name: name.removesuffix("#2")
    )
    pd.testing.assert_frame_equal(written, expected)


def test_stacked_table_is_imputed_and_partitioned_by_origin(spark, tiny_dir, tmp_path):
    encoding.stack_and_fill(spark, tiny_dir, tmp_path)
    test_partition = pq.read_table(
        tmp_path / "applications.parquet" / "origin=test"
    ).to_pandas()
    assert len(test_partition) == len(read_pandas(tiny_dir, TEST))
    assert (
        test_partition[list(FORM_TYPES)].notna().all(axis=None)
        and test_partition[LABEL].isna().all()
    )


def test_low_cardinality_columns_are_written_as_strings(spark, tiny_dir, tmp_path):
    levels = encoding.categorize_low_cardinality(spark, tiny_dir, tmp_path).toPandas()
    dtypes = dict(load_table(spark, tmp_path, "applications").dtypes)
    assert {name for name in FORM_NUMERIC_COLUMNS if dtypes[name] == "string"} == set(
        levels["column_name"]
    )


def test_high_cardinality_columns_are_written_in_schema_order(
    spark, small_dir, tmp_path
):
    report = profiles.high_cardinality_columns(spark, small_dir, tmp_path).toPandas()
    selected_columns = (
        report[report["selected"]].sort_values("position")["column_name"].tolist()
    )
    assert selected_columns and list(read_pandas(tmp_path, "measurements")) == [
        APPLICANT_KEY,
        *selected_columns,
    ]


def test_selected_columns_keep_their_raw_values(spark, tiny_dir, tmp_path):
    selected_columns = set(
        screening.select_by_iv(spark, tiny_dir, tmp_path).toPandas()["var_name"]
    )
    for table, label_columns in ((TRAIN, {LABEL}), (TEST, set())):
        original, written = (
            by_applicant(read_pandas(data_dir, table))
            for data_dir in (tiny_dir, tmp_path)
        )
        assert set(written) == selected_columns | label_columns
        pd.testing.assert_frame_equal(written, original[written.columns])


def test_mean_impute_applies_training_means_to_train_and_test(
    spark, tiny_dir, tmp_path
):
    cleaning.mean_impute(spark, tiny_dir, tmp_path)
    means = read_pandas(tiny_dir, TRAIN)[FORM_NUMERIC_COLUMNS].mean()
    for table in (TRAIN, TEST):
        expected = read_pandas(tiny_dir, table).fillna(means)
        pd.testing.assert_frame_equal(
            read_pandas(tmp_path, table), expected, check_dtype=False
        )


def test_exclude_listed_applicants_writes_remaining_rows_unchanged(
    spark, tiny_dir, tmp_path
):
    retained_ids = by_applicant(
        cleaning.exclude_listed_applicants(spark, tiny_dir, tmp_path)
    ).index
    original, written = (
        by_applicant(read_pandas(data_dir, TRAIN)) for data_dir in (tiny_dir, tmp_path)
    )
    pd.testing.assert_frame_equal(
        written, original.loc[retained_ids], check_dtype=False
    )
