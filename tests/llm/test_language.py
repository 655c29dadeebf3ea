import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from scorekit.llm import language
from scorekit.llm.language import LanguageIdentifier, LanguageSettings
from scorekit.llm.samples import LabelledSample
from scorekit.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
    with_clashing_columns,
)

# Synthetic languages whose alphabets overlap enough that a single word can be ambiguous.
ALPHABETS = {"aa": "aeiklmn", "bb": "aeiklmö", "cc": "aeikstu"}
FAST_SETTINGS = LanguageSettings(steps=200)


def make_labelled_texts(
    n_rows: int, first_seed: int, n_words: int
) -> tuple[list[str], list[str]]:
    languages = [list(ALPHABETS)[i % 3] for i in range(n_rows)]
    return [
        random_text(n_words, first_seed + i, ALPHABETS[lang])
        for i, lang in enumerate(languages)
    ], languages


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    texts, languages = make_labelled_texts(300, 0, 80)
    docs = make_corpus(
        spark, [*texts, None, "unlabelled"], lang=[*languages, "zz", None]
    )
    return LanguageIdentifier.fit(with_clashing_columns(docs), settings=FAST_SETTINGS)


def test_unseen_texts_are_classified_correctly_and_accepted(model):
    texts, languages = make_labelled_texts(150, 1000, 30)
    predictions = model.predict(Texts.of([*texts, *map(str.upper, texts)]))
    assert model.languages == ("aa", "bb", "cc")
    assert predictions["lang_pred"].tolist() == languages * 2
    assert predictions["accepted"].all()


def test_predictions_match_reference_and_ties_resolve_to_first_language(model):
    texts, _ = make_labelled_texts(12, 3000, 2)
    texts += ["Kim, 12 ÖL-mae!", "zzqq wwxx ae"]
    predictions = model.predict(Texts.of(texts))
    bucket_bits = FAST_SETTINGS.bucket_bits
    for text, lang, score in zip(texts, predictions["lang_pred"], predictions["score"]):
        bigrams, hashes = [], []
        for word in (
            f" {word} ".encode() for word in re.findall("[a-zö]+", text.lower())
        ):
            for start in range(len(word) - 1):
                bigram, *ngrams = (
                    int.from_bytes(word[start : start + n], "little")
                    for n in language._SUBWORD_BYTES
                )
                bigrams.append(bigram)
                hashes += [
                    ngram * int(language._HASH_MULTIPLIER) % 2**64 >> 64 - bucket_bits
                    for ngram in ngrams
                ]
        logit_scale = (
            model.sharpness
            * len(bigrams + hashes)
            / (len(bigrams + hashes) + model.half_evidence)
        )
        odds = np.exp(
            logit_scale
            * model.embeddings[bigrams + hashes].astype(float).mean(axis=0)
            @ model.weights
        )
        assert lang == model.languages[odds.argmax()]
        assert score == pytest.approx(
            odds.max() / odds.sum() * min(2 * model.known_pairs[bigrams].mean(), 1),
            abs=1e-5,
        )
    assert set(
        replace(model, weights=0 * model.weights).predict(Texts.of(texts))["lang_pred"]
    ) == {"aa"}


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(model):
    texts, languages = make_labelled_texts(3000, 2000, 1)
    predictions = model.predict(Texts.of(texts))
    correct = predictions["lang_pred"] == languages
    accepted = predictions["accepted"]
    assert predictions["score"].mean() == pytest.approx(correct.mean(), abs=0.06)
    assert correct[accepted].mean() > 0.93 and correct[~accepted].mean() < 0.7


def test_predict_uses_full_text_and_rejects_unknown_script(model):
    mixed_text = f"{random_text(2000, 0, ALPHABETS['aa'])} {random_text(20_000, 1, ALPHABETS['cc'])}"
    predictions = model.predict(Texts.of([mixed_text, random_text(200, 2, "жзлфыю")]))
    assert predictions["lang_pred"][0] == "cc"
    assert predictions["accepted"].tolist() == [True, False]


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "🙂 ²", "same", "same"]
    docs = with_clashing_columns(
        make_corpus(spark, texts, [*range(len(texts) - 2), None, None])
    )
    for text, row in zip(
        texts, collect_sorted_by_id(model.transform(docs)), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in ALPHABETS and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["accepted"]) == (
                "und",
                0,
                False,
            )


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", False)), ("aa", ("aa", True))]
)
def test_fit_handles_zero_or_one_label(spark, label, expected):
    docs = make_corpus(spark, ["some words"], lang=pa.array([label], pa.string()))
    predictions = LanguageIdentifier.fit(docs, settings=FAST_SETTINGS).predict(
        Texts.of(["other words"])
    )
    assert (predictions["lang_pred"][0], predictions["accepted"][0]) == expected


def test_sample_respects_limits_favours_rare_labels_and_ignores_partitioning(spark):
    docs = make_corpus(
        spark,
        (f"text {i:05}" for i in range(2000)),
        lang=["rare"] * 20 + ["usual"] * 1980,
    )
    row_limited = LabelledSample.draw(
        docs, "lang", max_rows=100, max_bytes=10**6, seed=0
    )
    byte_limited = LabelledSample.draw(
        docs.repartition(3), "lang", max_rows=500, max_bytes=1005, seed=0
    )
    assert len(row_limited.texts) == 100 and (row_limited.labels == "rare").sum() == 20
    assert row_limited.texts.to_arrow() == byte_limited.texts.to_arrow()
