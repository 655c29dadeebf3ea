"""Test that an interrupted job resumes from its completed outputs and rejects outputs from other runs."""

import numpy as np
import pandas as pd
import pytest

from scorekit.plans import comparison, scoring
from scorekit.plans.lending import (
    APPLICANT_KEY,
    BUREAU,
    LABEL,
    LATER,
    LATER_HISTORY,
    TEST,
    TRAIN,
)
from scorekit.sources.outputs import Outputs, ResumableOutputs
from tests.support import by_applicant, read_pandas, read_predictions


def stop(*_):
    raise InterruptedError("stopped by the test")


def fitted_again(*_):
    pytest.fail("fitted again")


def test_resume_reuses_completed_outputs_and_rewrites_incomplete_ones(
    spark, tiny_dir, tmp_path
):
    initial_outputs = ResumableOutputs(spark, tmp_path, "job", tiny_dir, [TRAIN])
    initial_outputs.table("finished", spark.range(3))
    with pytest.raises(InterruptedError):
        initial_outputs.create(
            "unfinished.parquet", lambda path: stop(spark.range(9).write.parquet(path))
        )
    resumed_outputs = ResumableOutputs(spark, tmp_path, "job", tiny_dir, [TRAIN])
    assert [
        resumed_outputs.table(name, spark.range(5)).count()
        for name in ("finished", "unfinished")
    ] == [3, 5]


def test_rejects_output_directory_from_different_run(spark, tmp_path):
    (tmp_path / "things.csv").write_text("id\n1\n")
    ResumableOutputs(spark, tmp_path / "out", "job", tmp_path, ["things"], 1)
    conflicting_runs = [
        ("out", "other", 1, "job$"),
        ("out", "job", 2, "settings$"),
        (".", "job", 1, "empty"),
    ]
    for subdir, job, settings, error_pattern in conflicting_runs:
        with pytest.raises(FileExistsError, match=error_pattern):
            ResumableOutputs(
                spark, tmp_path / subdir, job, tmp_path, ["things"], settings
            )
    (tmp_path / "things.csv").write_text("id\n1\n2\n")
    with pytest.raises(FileExistsError, match="differs in: inputs"):
        ResumableOutputs(spark, tmp_path / "out", "job", tmp_path, ["things"], 1)


@pytest.mark.parametrize(
    ("job", "options", "fit"),
    [(scoring.score_batch, [], "train_logistic")],
)
def test_resumed_scoring_job_writes_predictions_without_refitting(
    spark, tiny_dir, tmp_path, monkeypatch, job, options, fit
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Outputs, "csv", stop)
        job(spark, tiny_dir, tmp_path, *options)
    monkeypatch.setattr(scoring, fit, fitted_again)
    scores = by_applicant(job(spark, tiny_dir, tmp_path, *options))
    assert len(scores) == len(read_pandas(tiny_dir, TEST)) and read_predictions(
        tmp_path
    ).equals(scores)


def test_resumed_job_scores_later_applicants_with_full_history(
    spark, awkward_dir, tmp_path, monkeypatch
):
    out_dir = tmp_path / "out"
    config = comparison.PreparationConfig(iv_threshold=0.3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(comparison, "KeyFilter", stop)
        comparison.score_later_with_history(spark, awkward_dir, out_dir, config)
    for step in ("fit_subsets", "select_by_iv", "mark_unusual_applicants"):
        monkeypatch.setattr(comparison, step, fitted_again)
    scored = comparison.score_later_with_history(
        spark, awkward_dir, out_dir, config
    ).toPandas()

    history = {
        pair[0]: pd.concat(read_pandas(awkward_dir, name) for name in pair)
        for pair in LATER_HISTORY.items()
    }
    bureau_by_applicant = history[BUREAU].groupby(APPLICANT_KEY)
    debt = bureau_by_applicant["amt_credit_sum_debt"].sum()
    credit = bureau_by_applicant["amt_credit_sum"].sum()
    aggregates = {
        "history_rows": pd.concat(
            pdf[APPLICANT_KEY] for pdf in history.values()
        ).value_counts(),
        "bureau_loan_types": bureau_by_applicant["credit_type"].nunique(),
        "debt_credit_ratio": debt / credit.where(credit != 0),
    }
    applicants = by_applicant(read_pandas(awkward_dir, LATER))
    expected = pd.DataFrame(aggregates).reindex(applicants.index).fillna(0)

    for name, pdf in (history | {LATER: applicants[::7].reset_index()}).items():
        pdf.to_parquet(tmp_path / f"{name}.parquet", index=False)
    scored_subset = comparison.score_with_pipeline(
        spark, tmp_path, out_dir, table=LATER
    ).toPandas()
    for model in comparison.TRAINERS:
        actual = by_applicant(scored[scored["model"] == model])
        np.testing.assert_allclose(actual[expected.columns], expected)
        assert (
            actual["probability"].between(0, 1).all()
            and (actual["predicted"] == (actual["probability"] > 0.5)).all()
        )
        assert (
            read_predictions(out_dir, f"predictions_{model}")[LABEL]
            == actual["probability"]
        ).all()
        np.testing.assert_allclose(
            by_applicant(scored_subset[scored_subset["model"] == model])["probability"],
            actual["probability"][::7],
        )
