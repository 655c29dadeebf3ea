"""Tests that texts much larger than a batch are processed in chunks, with the same results and bounded memory."""

import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from scorekit.llm import quality, tasks
from scorekit.llm.jaccard import ShingleOrder, jaccard_components
from scorekit.llm.jobs import COUNTING_TOKENIZER, resolve_tokenizer_path
from scorekit.llm.language import LanguageIdentifier, LanguageSettings
from scorekit.llm.texts import Texts
from scorekit.llm.tokens import TokenCounter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    replace_words,
    random_text,
    make_shingles,
    words_of,
)

READERS = ["language", "quality", "tokens", "shingles"]
SPARSE_TEXTS = [
    " " * 500,
    "one" + " " * 300 + "two" + "\n" * 300,
    "1 2 3 " * 90 + "x",
    "привет мир " * 50,
]


@pytest.fixture(scope="module")
def readers(spark) -> dict:
    """Map each operator name to its function for processing a batch of texts."""
    texts = [
        random_text(40, seed, "aeiklmn" if seed % 2 else "aeikstu")
        for seed in range(40)
    ]
    docs = make_corpus(spark, texts * 2, lang=["aa", "bb"] * 40)
    identifier = LanguageIdentifier.fit(docs, settings=LanguageSettings(steps=5))
    classifier = quality.QualityClassifier.untrained()
    classifier.parameters["output"] += np.linspace(
        -1, 1, len(classifier.parameters["output"])
    )
    counter = TokenCounter(Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text())
    shingle_order = ShingleOrder.fit(docs, width=3)
    return dict(
        zip(
            READERS,
            [identifier.predict, classifier.predict, counter.count, shingle_order.sets],
        )
    )


@pytest.mark.parametrize("name", READERS)
@pytest.mark.parametrize("piece_bytes", [3, 97])
def test_chunked_results_match_unchunked(readers, monkeypatch, name, piece_bytes):
    mixed_text = " ".join(filter(None, EDGE_CASE_TEXTS)) + random_text(200, 1)
    batches = [
        Texts.of([text]) for text in [*EDGE_CASE_TEXTS, *SPARSE_TEXTS, mixed_text]
    ]
    unchunked_results = list(map(readers[name], batches))
    monkeypatch.setattr(tasks, "BATCH_BYTES", piece_bytes)
    monkeypatch.setattr(quality, "_CHUNKS_IN_MEMORY", piece_bytes)
    for expected, actual in zip(unchunked_results, map(readers[name], batches)):
        if name == "language":
            np.testing.assert_allclose(
                actual.pop("score"), expected.pop("score"), rtol=1e-9
            )
        if name == "quality":
            np.testing.assert_allclose(actual, expected, atol=1e-5)
        else:
            np.testing.assert_equal(actual, expected)


@pytest.mark.parametrize("name", READERS)
def test_peak_memory_is_bounded_for_16_mib_text(readers, name):
    passage = random_text(20_000, 0) + "\n"
    texts = Texts.of([passage * ((16 << 20) // len(passage) + 1)])
    tracemalloc.start()
    try:
        readers[name](texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes >> 20 < 64


def test_oversized_near_duplicates_are_clustered_with_exact_shingle_counts(spark):
    original = random_text(tasks.BATCH_BYTES // 6, 0)
    texts = [
        original,
        "a new start " + replace_words(original, range(0, 9000, 9), "other"),
        original[: len(original) // 2],
    ]
    assert len(original) > tasks.BATCH_BYTES
    rows = collect_sorted_by_id(
        jaccard_components(make_corpus(spark, texts), width=3, threshold=0.9)
    )
    assert [row["component_id"] for row in rows] == [0, 0, 2]
    assert [row["n_shingles"] for row in rows] == [
        len(make_shingles(words_of(text), 3)) for text in texts
    ]
