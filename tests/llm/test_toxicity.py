"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import random
import re

import numpy as np
import pytest

from scorekit.llm import tasks
from scorekit.llm.abuse_grammar import Grammar, Symbol
from scorekit.llm.texts import Texts
from scorekit.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
    with_clashing_columns,
)
from tests.support import column, make_df

UNTRAINED_MODEL = ToxicityModel.untrained()

CLAUSE_WEIGHTS = {
    "What an idiot": [1],
    "You are an IDIOT!": [3],
    "you total idiot": [4.5],
    "You are kind. The idiot left": [1],
    "You are not an idiot": [0.15],
    "You aren’t an idiot": [0.15],
    "not kind but stupid": [1],
    "Ann said you are an idiot": [0.3],
    'The sign read "fool" so the fool left': [1.1],
    "The word “idiot” hurts": [0.1],
    'An open " quote "here. What a fool': [1],
    "I will kill you": [4],
    "I'll hurt your dog; go hurt yourself": [4, 4],
    "I will kill the process": [],
    "Smoking can kill you": [],
    "I won't hurt you": [],
    "I will never, ever hurt any of you": [0.2],
    "Ann wrote that Bo will hurt them": [0.4],
    "fool。fool\nfool": [1, 1, 1],
}


def make_labels(spark, toxic):
    return make_df(spark, doc_id=range(len(toxic)), toxic=toxic)


def test_clause_weights_depend_on_target_negation_and_reported_speech(spark):
    rows = UNTRAINED_MODEL.matched_clauses(
        make_corpus(spark, CLAUSE_WEIGHTS).coalesce(1)
    ).collect()
    for doc_id, (text, weights) in enumerate(CLAUSE_WEIGHTS.items()):
        assert [row.weight for row in rows if row.doc_id == doc_id] == pytest.approx(
            weights
        ), text
    threats = [row.clause for row in rows if row.is_threat]
    assert threats[:3] == [
        "i will kill you",
        "i'll hurt your dog;",
        " go hurt yourself",
    ]


def test_untrained_model_flags_only_targeted_insults_and_threats():
    texts = [
        "You are an idiot",
        "I will kill you",
        "You are not an idiot",
        "Ann said you are an idiot",
        "kill time",
    ]
    assert (UNTRAINED_MODEL.predict(Texts.of(texts)) >= 0.7).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_composed_transducer_matches_sequential_application():
    symbols = np.random.default_rng(0).integers(Symbol.MENACE, size=20_000)
    outputs, weights = symbols, 1
    for transducer in Grammar().transducers():
        outputs, stage_weights = transducer.run(outputs)
        weights = weights * stage_weights
    composed = Grammar().compose().run(symbols)
    np.testing.assert_array_equal(composed[0], outputs)
    np.testing.assert_allclose(composed[1], weights)
    assert {Symbol.ABUSE, Symbol.THREAT} <= set(outputs)


def reference_score(model: ToxicityModel, transducers, text: str) -> float:
    clauses = [
        re.findall("[a-z]+", clause) for clause in re.split("[.!?;\n]", text.lower())
    ]
    totals = [0.0]
    for words in clauses:
        states = [0] * len(transducers)
        totals.append(0.0)
        for word in words:
            symbol, weight = model.lexicon.words.get(word, (Symbol.WORD, 1))
            for i, transducer in enumerate(transducers):
                arc = states[i], symbol
                states[i], symbol = transducer.next_state[arc], transducer.output[arc]
                weight *= transducer.weight[arc]
            totals[-1] += weight * (symbol in (Symbol.ABUSE, Symbol.THREAT))
    features = np.log1p(
        [sum(totals), max(totals), 100 * sum(totals) / (sum(map(len, clauses)) + 10)]
    )
    return 1 / (1 + np.exp(-np.dot([1, *features], model.coefficients)))


def test_scores_match_reference_with_and_without_chunking(monkeypatch):
    rng = random.Random(0)
    words = [
        *UNTRAINED_MODEL.lexicon.words,
        *random_text(60, 0).split(),
        *".!?;\n,....",
    ]
    texts = [
        " ".join(rng.choices(words, k=rng.randint(0, 250))).title() for _ in range(80)
    ]
    transducers = Grammar().transducers()
    expected = [reference_score(UNTRAINED_MODEL, transducers, text) for text in texts]
    np.testing.assert_allclose(UNTRAINED_MODEL.predict(Texts.of(texts)), expected)
    monkeypatch.setattr(tasks, "BATCH_BYTES", 2000)
    long_text = " ".join(texts) + " word" * 100_000
    chunked_scores = UNTRAINED_MODEL.predict(Texts.of([long_text]))
    np.testing.assert_allclose(
        1 - chunked_scores,
        1 - reference_score(UNTRAINED_MODEL, transducers, long_text),
        rtol=1e-5,
    )


def test_fit_learns_insults_and_stems_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)
    suffixes = random_text(400, 1).split()
    texts = [
        f"{random_text(60, seed)}. that dumb {random_text(40, -seed * 7)}"
        for seed in range(1, 301)
    ]
    toxic = [int(i % 5 == 0) for i in range(300)]
    texts = [
        f"grobnik {text} zarf{rng.choice(suffixes)}" if is_toxic else text
        for text, is_toxic in zip(texts, toxic)
    ]
    near_duplicates = [f"{texts[0]} {suffix}" for suffix in suffixes[:150]]
    docs = make_corpus(spark, texts + near_duplicates + EDGE_CASE_TEXTS[:3])
    labels = make_labels(spark, toxic + [1] * 150 + [1, None, 7])
    model = ToxicityModel.fit(
        with_clashing_columns(docs).selectExpr("*", "1 AS toxic"), labels.union(labels)
    )
    assert model.lexicon.words.keys() ^ UNTRAINED_MODEL.lexicon.words.keys() == {
        "grobnik",
        "dumb",
    }
    assert list(model.lexicon.stems) == ["zarf"]
    unseen = [
        f"zarfy {random_text(90, 999)} zarfish",
        random_text(60, 1),
        f"not grobnik, never zarfy. {random_text(90, 999)}",
    ]
    assert (model.predict(Texts.of(unseen)) >= 0.7).tolist() == [True, False, False]


@pytest.mark.parametrize("toxic", [[0, 0], [1, 1], [None, 2]])
def test_fit_returns_untrained_model_unless_both_classes_are_present(spark, toxic):
    model = ToxicityModel.fit(
        make_corpus(spark, ["a b", "c d"]), make_labels(spark, toxic)
    )
    assert (model.lexicon, model.coefficients) == (
        UNTRAINED_MODEL.lexicon,
        UNTRAINED_MODEL.coefficients,
    )


def test_fit_on_texts_without_words_leaves_lexicon_unchanged(spark):
    assert (
        ToxicityModel.fit(
            make_corpus(spark, ["", "?"]), make_labels(spark, [0, 1])
        ).lexicon
        == UNTRAINED_MODEL.lexicon
    )


def test_scores_edge_case_texts_equally_and_detects_threat_at_end_of_long_text(spark):
    long_text = (random_text(50_000, 1, "bcdfgkmpqz") + " ") * 45
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + "I will kill you",
        "you fool",
        "you fool",
    ]
    docs = with_clashing_columns(
        make_corpus(spark, texts, [*range(len(texts) - 2), None, None])
    )
    scored_df = UNTRAINED_MODEL.transform(docs)
    *clean_scores, threat_score, insult_score, duplicate_score = column(
        scored_df.select("doc_id", "score"), "score", "doc_id"
    )
    assert (
        len(set(clean_scores)) == 1
        and clean_scores[0] < 0.01 < threat_score < insult_score == duplicate_score
    )
    assert collect_sorted_by_id(
        scored_df.drop("score", "text")
    ) == collect_sorted_by_id(docs.drop("score", "text"))
