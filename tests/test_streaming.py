"""Test that streaming jobs match batch results regardless of arrival order or interruptions."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorekit.plans import ingestion, scoring
from scorekit.plans.ingestion_sql import LINE_AUDIT_SQL
from scorekit.plans.lending import (
    APPLICANT_KEY,
    BUREAU,
    CARDS,
    INTAKE,
    PAYMENTS,
    POS,
    TEST,
    TRAIN,
)
from scorekit.sources.deliveries import DELIVERY, DeliveryTable
from scorekit.sources.tables import BATCH_BYTES_SETTING, load_table, fingerprint_tables
from scorekit.streaming import jobs, jobs_sql
from tests.extracts import TABLES
from tests.support import (
    assert_same_rows,
    make_df,
    read_pandas,
    run_sql,
    session_settings,
    inject_commit_failure,
)


class FileStreamFixture:
    """A directory of tables, one of which arrives as three part files of randomly ordered rows."""

    def __init__(self, source_dir: str, folder: Path, table: str):
        self.folder = folder
        self._stream = folder / f"{table}.parquet"
        self._stream.mkdir(parents=True)
        for name in set(TABLES) - {table}:
            (folder / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")
        arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
        permutation = np.random.default_rng(0).permutation(arrow_table.num_rows)
        self._parts = [
            arrow_table.take(indices) for indices in np.array_split(permutation, 3)
        ]

    def deliver(self, *part_ids: int) -> None:
        for part_id in part_ids:
            pq.write_table(
                self._parts[part_id], self._stream / f"part-{part_id}.parquet"
            )

    def withdraw(self, part_id: int) -> None:
        (self._stream / f"part-{part_id}.parquet").unlink()


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (jobs.stream_csv_ingest, INTAKE, jobs_sql.LINE_COUNTS_SQL),
        (jobs.stream_installment_means, PAYMENTS, jobs_sql.INSTALLMENT_MEANS_SQL),
        (jobs.stream_bureau_ratios, BUREAU, jobs_sql.BUREAU_RATIOS_SQL),
        (jobs.stream_status_shares, POS, jobs_sql.STATUS_SHARES_SQL),
        (jobs.stream_missing_report, CARDS, jobs_sql.CARD_MISSING_VALUES_SQL),
        (jobs.stream_woe_discrete, TRAIN, jobs_sql.TEXT_ATTRIBUTE_WOE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, expected
):
    source = FileStreamFixture(awkward_dir, tmp_path / "in", table)
    out_dir = tmp_path / "out"
    with session_settings(
        spark, {BATCH_BYTES_SETTING: "1", "spark.sql.shuffle.partitions": "2"}
    ):
        source.deliver(0)
        job(spark, source.folder, out_dir)
        source.deliver(1, 2)
        for committed in (False, True):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                inject_commit_failure(patch, committed)
                job(spark, source.folder, out_dir)
        job(spark, source.folder, out_dir)
        assert_same_rows(
            job(spark, source.folder, out_dir), run_sql(expected, awkward_dir)
        )


def test_streaming_ingest_matches_batch_output_and_quarantine(
    spark, awkward_dir, tmp_path
):
    source = FileStreamFixture(awkward_dir, tmp_path / "in", INTAKE)
    for part_id in range(3):
        source.deliver(part_id)
        jobs.stream_csv_ingest(spark, source.folder, tmp_path / "stream")
    ingestion.csv_ingest(spark, awkward_dir, tmp_path / "batch")
    for name in ("applications", "quarantine"):
        streamed_df = spark.read.parquet(f"{tmp_path}/stream/{name}").drop(DELIVERY)
        assert_same_rows(streamed_df, load_table(spark, tmp_path / "batch", name))


def test_csv_file_audit_matches_between_batch_and_restarted_stream(
    spark, small_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    assert jobs.stream_csv_files(spark, input_dir, out_dir).isEmpty()
    files = list(
        read_pandas(small_dir, INTAKE)
        .sort_values("line_id")
        .groupby("file_name")["line_text"]
    )
    for committed in (False, True):
        for name, lines in files[committed::2]:
            (input_dir / name).write_bytes("\n".join(lines.fillna("")).encode())
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            inject_commit_failure(patch, committed)
            jobs.stream_csv_files(spark, input_dir, out_dir)
    expected = run_sql(LINE_AUDIT_SQL, small_dir)
    assert_same_rows(jobs.stream_csv_files(spark, input_dir, out_dir), expected)
    assert_same_rows(ingestion.csv_files_ingest(spark, input_dir), expected)


def test_enrichment_uses_current_history_even_after_rollback(spark, tiny_dir, tmp_path):
    history = FileStreamFixture(tiny_dir, tmp_path / "history", BUREAU)
    applications = FileStreamFixture(history.folder, tmp_path / "in", TEST)
    seen_ids = set()
    for i, (update_history, part_id) in enumerate(
        [(history.deliver, 0), (history.deliver, 1), (history.withdraw, 1)]
    ):
        update_history(part_id)
        applications.deliver(i)
        rows = jobs.stream_applicant_features(
            spark, applications.folder, tmp_path / "out"
        ).collect()
        loan_counts = read_pandas(history.folder, BUREAU)[APPLICANT_KEY].value_counts()
        new_counts = {
            row[APPLICANT_KEY]: row.bureau_loan_count
            for row in rows
            if row[APPLICANT_KEY] not in seen_ids
        }
        assert new_counts and new_counts == {
            applicant: loan_counts.get(applicant, 0) for applicant in new_counts
        }
        seen_ids.update(new_counts)


def test_each_application_is_enriched_once(spark, awkward_dir, tmp_path):
    source = FileStreamFixture(awkward_dir, tmp_path / "in", TEST)
    for part_ids in ([0], [1, 2], []):
        source.deliver(*part_ids)
        features_df = jobs.stream_applicant_features(
            spark, source.folder, tmp_path / "out"
        )
    assert_same_rows(features_df, run_sql(jobs_sql.APPLICANT_FEATURES_SQL, awkward_dir))
    assert len(list(tmp_path.glob("out/history/bureau/delivery=*"))) == 1


def test_table_fingerprint_changes_only_when_files_change(spark, awkward_dir, tmp_path):
    source = FileStreamFixture(awkward_dir, tmp_path, BUREAU)
    fingerprints = []
    for part_ids in ([0], [], [1]):
        source.deliver(*part_ids)
        fingerprints.append(fingerprint_tables(spark, source.folder, BUREAU))
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_restarted_scorer_reuses_saved_model(spark, awkward_dir, tmp_path, monkeypatch):
    source = FileStreamFixture(awkward_dir, tmp_path / "in", TEST)
    source.deliver(0)
    jobs.stream_scoring(spark, source.folder, tmp_path / "out")
    source.deliver(1, 2)
    monkeypatch.setattr(
        jobs, "fit_logistic_scorer", lambda _: pytest.fail("fitted again")
    )
    scores_df = jobs.stream_scoring(spark, source.folder, tmp_path / "out")
    assert_same_rows(scores_df, scoring.score_batch(spark, awkward_dir))


def test_incremental_merge_is_idempotent_and_matches_full_recompute(
    spark, awkward_dir, tmp_path, monkeypatch
):
    payments_df = load_table(spark, awkward_dir, PAYMENTS)
    is_new = "coalesce(days_due > -400, false)"
    initial_df = payments_df.where(f"NOT {is_new}")
    incremental_df = payments_df.where(is_new)
    jobs.refresh_installment_features(initial_df, "initial load", tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, committed=False)
        jobs.refresh_installment_features(incremental_df, "2025/06", tmp_path)
    jobs.refresh_installment_features(incremental_df, "2025/06", tmp_path)
    merged_df = jobs.refresh_installment_features(incremental_df, "2025/06", tmp_path)

    assert_same_rows(
        merged_df.drop("change_kind"),
        run_sql(jobs_sql.INSTALLMENT_MEANS_SQL, awkward_dir),
    )
    old_ids, new_ids = (
        {row.sk_id_curr for row in df.collect()} for df in (initial_df, incremental_df)
    )
    ids_by_change = {
        "inserted": new_ids - old_ids,
        "updated": new_ids & old_ids,
        "unchanged": old_ids - new_ids,
    }
    assert all(ids_by_change.values())
    assert all(
        row.sk_id_curr in ids_by_change[row.change_kind] for row in merged_df.collect()
    )


def test_high_cardinality_distinct_count_is_exact_with_fixed_size_state_rows(
    spark, tmp_path
):
    for start, stop in ((0, 70_000), (40_000, 100_000)):
        bureau_df = spark.range(2 * start, 2 * stop).selectExpr(
            f"7L AS {APPLICANT_KEY}",
            "if(id % 2 = 0, string(id div 2), nullif('0', string(id % 3))) AS credit_type",
            *(f"1D AS amt_credit_sum{suffix}" for suffix in ("", "_debt", "_overdue")),
        )
        bureau_df.write.parquet(f"{tmp_path}/{BUREAU}.parquet", mode="append")
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            ratios_df = jobs.stream_bureau_ratios(spark, tmp_path, tmp_path / "out")
    assert ratios_df.collect() == [(7, 260_000, 100_000, 1, 1)]

    state_dfs = [
        spark.read.load(f"{tmp_path}/out/checkpoint", "statestore", operatorId=i)
        for i in (0, 1)
    ]
    assert not any(
        dtype in df.schema["value"].simpleString()
        for df in state_dfs
        for dtype in ("array", "binary")
    )
    partition_sizes = sorted(
        row["count"]
        for df in state_dfs
        for row in df.groupBy("partition_id").count().collect()
    )
    assert partition_sizes == pytest.approx([1, 50_000, 50_000], rel=0.05)


def test_delivery_table_preserves_names_and_skips_duplicate_deliveries(spark, tmp_path):
    table = DeliveryTable(spark, tmp_path / "table[1]")
    names = ["007", "2025/06 = 100%", "_工房", "a+b"]
    added = [table.add(name, make_df(spark, n=[i])) for i, name in enumerate(names * 2)]
    assert added == [True] * 4 + [False] * 4
    assert table.names() == names and sorted(table.read().collect()) == list(
        enumerate(names)
    )
