import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest

from scorekit.llm import ranked_search
from scorekit.llm.k2_treap import TopKHits, K2Treap, compress
from scorekit.llm.ranked_search import IndexSettings, LexicalIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_top_k(docs, items, k: int) -> list[tuple]:
    """Return the top k hits per item by brute-force scoring of every document."""
    doc_term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if doc_id is not None
    ]
    doc_term_counts = [(doc_id, counts) for doc_id, counts in doc_term_counts if counts]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def score(terms, counts):
        norm = 50 + 50 * counts.total() * n_documents // n_terms
        idf = {
            term: floor(1000 * log((2 * n_documents + 2) / (2 * doc_freq[term] + 1)))
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * counts[term] // (1000 * counts[term] + 20 * norm))
            for term in terms
        )

    ranked = []
    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-score(terms, counts), doc_id) for doc_id, counts in doc_term_counts
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(ranked, key=str)


def make_text_df(spark, rows, key="doc_id"):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    df = with_clashing_columns(make_corpus(spark, texts, ids)).selectExpr(
        "*", "1 AS term", "2 AS tier", "3 AS rank"
    )
    return df.withColumnRenamed("doc_id", key)


def collect_hits(index: LexicalIndex, items, k: int, **options) -> list[tuple]:
    hits = index.search(
        make_text_df(index.shards.sparkSession, items, "item_id"), k, **options
    )
    return sorted(map(tuple, hits.collect()), key=str)


def make_skewed_texts(n_texts: int, max_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = random_text(400, 0).split()
    weights = [1 / rank for rank in range(1, 401)]
    return [
        ", ".join(rng.choices(words, weights, k=rng.randint(1, max_words))).title()
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    ("shape", "density", "largest"),
    [((1, 1), 1, 9), ((70, 3), 0.9, 2), ((5, 300), 0.5, 1), ((200, 130), 0.05, 10**6)],
)
def test_treap_top_k_matches_dense_matrix_product(shape, density, largest):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, largest + 1, shape) * (rng.random(shape) < density)
    weights = rng.integers(1, 4, (9, shape[0])) * (rng.random((9, shape[0])) < 0.4)
    ids = np.sort(rng.integers(-50, 200, shape[1]))
    hits = TopKHits(4, *np.zeros((2, 9), np.int64))
    K2Treap(compress(*matrix.nonzero(), matrix[matrix > 0])).search(
        *weights.nonzero(), weights[weights > 0], ids, hits
    )
    expected = [
        (query, -neg_score, doc_id)
        for query, scores in enumerate(weights @ matrix)
        for neg_score, doc_id in sorted(zip(-scores, ids))[:4]
        if neg_score
    ]
    assert list(zip(hits.queries, hits.scores, hits.ids)) == expected


def test_treap_is_compact_and_prunes_low_scoring_ranges():
    matrix = np.random.default_rng(0).integers(1, 10, (8, 4096))
    matrix[:2, 777] = 1000
    compressed = compress(*matrix.nonzero(), matrix.ravel())
    hits = TopKHits(1, *np.zeros((2, 1), np.int64))
    n_expanded = K2Treap(compressed).search(
        np.zeros(2, int), np.arange(2), np.ones(2, int), np.arange(4096), hits
    )
    assert (hits.ids.tolist(), hits.scores.tolist()) == ([777], [2000])
    assert n_expanded < 30 and len(compressed) < 3 * matrix.size


def test_ranks_match_reference_across_shards_tiers_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "_TIER_GROWTH", 2)
    texts = make_skewed_texts(300, 150, seed=1)
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *[texts[0]] * 150], -20),
        (5, texts[1]),
        (5, texts[1]),
        (None, texts[2]),
    ]
    items = list(
        enumerate([*make_skewed_texts(25, 30, seed=2), *EDGE_CASE_TEXTS, *texts[:3]])
    )
    items += [(0, "one"), (None, "two"), (None, "again")]
    index = LexicalIndex.build(make_text_df(spark, docs).repartition(5))
    assert index.shards.select("tier").distinct().count() == 3
    assert collect_hits(index, items, 7, block_bytes=6000) == reference_top_k(
        docs, items, 7
    )


def test_persisted_index_does_not_truncate_very_long_text(spark, tmp_path):
    docs = [
        (1, (random_text(50_000, 1) + "-") * 45 + "finale"),
        (2, "Finale, overture"),
        (3, random_text(900, 1)),
    ]
    items = [(1, "FINALE"), (2, random_text(3000, 1))]
    assert len(docs[0][1]) > 16 << 20
    LexicalIndex.build(
        make_text_df(spark, docs),
        IndexSettings(shard_documents=1),
        str(tmp_path / "index"),
    )
    assert collect_hits(
        LexicalIndex.open(spark, str(tmp_path / "index")), items, 50
    ) == reference_top_k(docs, items, 50)


def test_term_in_every_document_has_zero_weight(spark):
    docs = [(doc_id, "the rare" if doc_id == 9 else "the") for doc_id in range(600)]
    hits = collect_hits(
        LexicalIndex.build(make_text_df(spark, docs)), [(1, "the"), (2, "the rare")], 5
    )
    assert [hit[:3] for hit in hits] == [(2, 1, 9)]


@pytest.mark.parametrize(
    ("texts", "asked"),
    [([None, "", "?!"], ["one"]), (["one"], [None, "..."]), (["one"], [])],
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, texts, asked):
    assert (
        collect_hits(
            LexicalIndex.build(make_corpus(spark, texts)), list(enumerate(asked)), 3
        )
        == []
    )
