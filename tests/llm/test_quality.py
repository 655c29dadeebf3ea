import numpy as np
import pyarrow as pa
import pytest

from scorekit.llm.quality import QualityClassifier, QualitySettings
from scorekit.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
    with_clashing_columns,
)

FAST_SETTINGS = QualitySettings(steps=150, filters=16)

# Synthetic noise that marks a text as low quality, regardless of its position.
NOISE_CHARS = "#$%&"


def insert_noise(text: str, position: int) -> str:
    return text[:position] + NOISE_CHARS + text[position:]


@pytest.fixture(scope="module")
def model(spark) -> QualityClassifier:
    clean = [random_text(5 + seed % 100, seed) for seed in range(400)]
    texts = [
        *clean[100:],
        *(insert_noise(text, 37 * i % len(text)) for i, text in enumerate(clean[:100])),
    ]
    docs = make_corpus(
        spark,
        [*texts, None, "unlabelled", "odd label"],
        quality=[1] * 300 + [0] * 100 + [1, None, 7],
    )
    return QualityClassifier.fit(with_clashing_columns(docs), settings=FAST_SETTINGS)


def test_scores_match_reference_implementation(model):
    weights = model.parameters
    size = FAST_SETTINGS.chunk_bytes
    span = FAST_SETTINGS.filter_bytes
    texts = [
        "",
        "é",
        random_text(9, 1),
        insert_noise(random_text(120, 2), 500),
        "a" * (size - 2 * span + 3),
    ]
    for text, score in zip(texts, model.predict(Texts.of(texts))):
        padded = [256] * (span - 1) + list(text.encode()) + [256] * (span - 1)
        chunk_features = []
        for start in range(0, len(padded) - span + 1, size - span + 1):
            chunk = (padded[min(start, max(len(padded) - size, 0)) :] + [256] * size)[
                :size
            ]
            windows = [
                weights["embeddings"][chunk[i : i + span]].ravel()
                for i in range(size - span + 1)
            ]
            pooled = np.max([window @ weights["filters"] for window in windows], axis=0)
            chunk_features.append(
                np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
            )
        doc_features = np.r_[
            np.mean(chunk_features, axis=0), np.max(chunk_features, axis=0)
        ]
        (logit,) = doc_features @ weights["output"] + weights["output_bias"]
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)


def test_detects_noise_at_any_position_in_unseen_text(model):
    text = random_text(80, 1000)
    assert (
        model.predict(
            Texts.of([random_text(80, seed) for seed in range(1000, 1050)])
        ).min()
        > 0.7
    )
    assert (
        model.predict(
            Texts.of(
                [insert_noise(text, position) for position in range(len(text) + 1)]
            )
        ).max()
        < 0.3
    )


def test_detects_noise_at_end_of_long_text(model):
    text = random_text(40_000, 0)
    clean_score, noisy_score = model.predict(
        Texts.of([text, f"{text} {NOISE_CHARS} end"])
    )
    assert noisy_score < clean_score - 0.3


def test_batch_scores_match_single_text_predictions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "same", "same"]
    docs = with_clashing_columns(
        make_corpus(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None])
    )
    scores = [
        row["score"] for row in collect_sorted_by_id(model.transform(docs.coalesce(1)))
    ]
    assert scores == pytest.approx(
        [model.predict(Texts.of([text]))[0] for text in texts], abs=1e-5
    )
    assert all(0 <= score <= 1 for score in scores)


def test_predicts_class_prior_when_text_is_uninformative(spark):
    docs = make_corpus(spark, ["always the same"] * 1000, quality=[0] * 100 + [1] * 900)
    model = QualityClassifier.fit(
        docs, settings=QualitySettings(max_rows=200, steps=100)
    )
    assert model.predict(Texts.of(["always the same"]))[0] == pytest.approx(
        0.9, abs=0.03
    )


def test_predicts_one_half_when_fitted_without_labels(spark):
    model = QualityClassifier.fit(
        make_corpus(spark, ["text"], quality=pa.array([None], pa.int32()))
    )
    assert model.predict(Texts.of(EDGE_CASE_TEXTS)).tolist() == [0.5] * len(
        EDGE_CASE_TEXTS
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    settings = QualitySettings(chunk_bytes=16, filters=4, hidden=3)
    initial_parameters = QualityClassifier.untrained(settings).parameters
    parameters = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_parameters.items()
    }
    batch = (
        rng.integers(257, size=(6, 16)),
        np.array([0, 1, 4, 6]),
        np.array([True, False, True]),
    )
    _, gradient = QualityClassifier(parameters, settings).loss_and_gradient(*batch)
    for name, values in parameters.items():
        step = rng.normal(0, 1e-6, values.shape)
        loss_plus, loss_minus = (
            QualityClassifier(
                parameters | {name: perturbed}, settings
            ).loss_and_gradient(*batch)[0]
            for perturbed in (values + step, values - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient[name] * step).sum(), rel=1e-4
        ), name
