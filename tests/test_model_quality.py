"""The model jobs with their default settings, on an extract large enough to hold them to numbers."""

from pathlib import Path

import pandas as pd
import pytest

from scorekit.plans import classifiers, comparison, scoring, stored_stages
from scorekit.plans.lending import LABEL, LATER, TEST, TRAIN
from scorekit.runtime.parallel import map_concurrently
from tests.support import by_applicant, read_pandas


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def results(spark, medium_dir, out_dir) -> dict:
    """What each job returns. They mostly wait for small scans, so they run side by side."""
    writing = [
        scoring.later_delivery_scoring,
        scoring.history_boosted_scoring,
        scoring.boosted_early_stop,
        comparison.model_comparison,
    ]
    stored = [
        comparison.score_later_with_history,
        stored_stages.model_selection,
        stored_stages.stored_outlier_detector,
    ]
    jobs = [*writing, *stored, classifiers.train_forest, classifiers.train_boosted]

    def run(job) -> pd.DataFrame:
        return (
            job(spark, medium_dir, *[out_dir / job.__name__] * (job in writing))
            .toArrow()
            .to_pandas()
        )

    return dict(zip(jobs, map_concurrently(spark, run, jobs)))


def test_early_stopping_ends_fifty_rounds_after_a_good_best(results, out_dir):
    encoded = read_pandas(
        out_dir / "later_delivery_scoring" / "model", "learning_curve"
    )
    for curve in (results[scoring.boosted_early_stop], encoded):
        (best,) = curve[curve["is_best"]].itertuples()
        assert best.valid_auc == curve["valid_auc"].max() >= 0.72
        assert len(curve) == best.round_no + 50


@pytest.mark.parametrize(("origin", "table"), [("test", TEST), ("later", LATER)])
def test_both_deliveries_get_plausible_probabilities(
    results, medium_dir, origin, table
):
    scored = by_applicant(
        results[scoring.later_delivery_scoring].query("origin == @origin")
    )[LABEL]
    applicants = by_applicant(read_pandas(medium_dir, table))
    assert scored.index.equals(applicants.index) and scored.between(0, 1).all()
    assert (
        0.04 <= scored.mean() <= 0.25 and scored.corr(applicants["ext_score_2"]) < -0.3
    )


def test_every_compared_model_is_accurate_once_a_tenth_is_dropped(results, medium_dir):
    report = results[comparison.model_comparison]
    assert len(report) == 21 and report["accuracy"].min() > 0.65
    n_kept = report.query("model == 'forest' and dataset != 'final'")["n_rows"].sum()
    assert n_kept == pytest.approx(0.9 * len(read_pandas(medium_dir, TRAIN)), abs=2)


def test_later_applicants_score_by_their_rating_and_their_debts(results, medium_dir):
    rows = results[comparison.score_later_with_history].merge(
        read_pandas(medium_dir, LATER)
    )
    correlations = rows.groupby("model")[
        ["probability", "ext_score_2", "debt_credit_ratio"]
    ].corr("spearman")
    by_model = correlations["probability"].unstack()
    assert len(by_model) == 3 and by_model["ext_score_2"].max() < -0.3
    assert by_model["debt_credit_ratio"]["logistic"] > 0.05


def test_every_candidate_of_the_selection_generalises_and_the_best_is_chosen(results):
    candidates = (
        results[stored_stages.model_selection].groupby(["screen", "model"]).first()
    )
    least = candidates["mean_auc"].groupby("model").min()
    assert (
        least["logistic"] >= 0.75
        and least["forest"] >= 0.65
        and least["boosted"] >= 0.7
    )
    assert candidates.index[candidates["chosen"]].tolist() == [
        candidates["mean_auc"].idxmax()
    ]


def test_the_stored_detector_flags_about_a_tenth_and_the_largest_later_loans(
    results, medium_dir
):
    flagged = results[stored_stages.stored_outlier_detector]
    assert 0.07 <= (flagged.query("origin == 'test'")["anomaly"] == -1).mean() <= 0.14
    later = flagged.query("origin == 'later'").merge(read_pandas(medium_dir, LATER))
    assert (
        later.nlargest(len(later) // 100, "amt_credit")["anomaly"] == -1
    ).mean() > 0.5
