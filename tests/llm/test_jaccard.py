import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorekit.llm import ragged
from scorekit.llm.components import connected_components
from scorekit.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    min_shared_keys,
    prefix_keys,
)
from scorekit.llm.set_trie import SetTrie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    replace_words,
    random_text,
    make_shingles,
    reference_connected_components,
    with_clashing_columns,
    words_of,
)


def similar_pairs(sets: dict[int, set], threshold: Fraction) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


@st.composite
def related_sets(draw) -> list[set[int]]:
    base = set(range(draw(st.integers(1, 200))))
    changes = st.lists(
        st.sets(st.integers(0, 220), max_size=12), min_size=1, max_size=16
    )
    return [base ^ change or {0} for change in draw(changes)]


@given(
    related_sets(),
    st.sampled_from(["1/2", "4/5", "9/10", "19/20", "1"]),
    st.integers(1, 16),
)
@settings(deadline=None, max_examples=300)
def test_trie_components_match_pairwise_comparison(sets, threshold, n_labels):
    labels = np.arange(len(sets)) % n_labels
    trie = SetTrie(
        np.array([t for s in sets for t in s], np.uint64),
        ragged.lengths_to_offsets(list(map(len, sets))),
    )
    edges = [
        *enumerate(labels),
        *similar_pairs(dict(enumerate(sets)), Fraction(threshold)),
    ]
    expected = reference_connected_components(range(len(sets)), edges)
    assert trie.link(labels, Fraction(threshold)).tolist() == list(expected.values())


@given(
    related_sets(),
    st.sampled_from(["1/10", "1/2", "4/5", "9/10", "1"]),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=300)
def test_similar_sets_always_share_enough_prefix_keys(sets, threshold, width):
    sizes = np.array(list(map(len, sets)))
    threshold = Fraction(threshold)
    tokens = np.array(
        [token for members in sets for token in sorted(members)], np.uint64
    )
    keys, offsets = prefix_keys(
        tokens, ragged.lengths_to_offsets(sizes), width, threshold
    )
    prefixes = np.split(keys, offsets[1:-1])
    min_overlap = min_shared_keys(sizes, threshold)
    for a, b in similar_pairs(dict(enumerate(sets)), threshold):
        assert len(np.intersect1d(prefixes[a], prefixes[b])) >= max(
            min_overlap[a], min_overlap[b]
        )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-10, 30), 40)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    actual = dict(connected_components(spark.createDataFrame(edges)).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates on both sides of the threshold, a chain of incremental edits, and shared passages."""
    rng = random.Random(1)
    cluster_base = random_text(120, 1)
    chain_base = random_text(150, 2)
    passage = random_text(60, 3)
    return [
        *(
            replace_words(cluster_base, rng.sample(range(120), rng.randint(1, 3)), "x")
            for _ in range(90)
        ),
        *(
            replace_words(chain_base, range(5, 5 + 8 * step, 8), "y")
            for step in range(12)
        ),
        *(
            f"{random_text(n_words, 100 + n_words)} {passage}"
            for n_words in range(0, 24, 2)
        ),
        *[random_text(30, 4), random_text(30, 4).upper().replace(" ", "\n")] * 10,
        random_text(30_000, 5),
        replace_words(random_text(30_000, 5), range(0, 30_000, 100), "z"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(3, 0.9, 8192), (5, 0.8, 1 << 19)]
)
def test_components_match_brute_force_with_and_without_block_splitting(
    spark, width, threshold, block_shingles
):
    texts = make_near_duplicate_texts()
    ids = random.Random(2).sample(range(-50, 1000), len(texts))
    sets = {
        doc_id: make_shingles(words_of(text), width) for doc_id, text in zip(ids, texts)
    }
    roots = reference_connected_components(
        ids, similar_pairs(sets, Fraction(str(threshold)))
    )
    actual = jaccard_components(
        make_corpus(spark, texts, ids), width, threshold, block_shingles
    )
    assert sorted(map(tuple, actual.collect())) == [
        (i, len(sets[i]), roots[i]) for i in sorted(ids)
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        random_text(12, 0),
        random_text(11, 0),
        random_text(11, 1),
        random_text(10, 1),
    ]
    actual = collect_sorted_by_id(jaccard_components(make_corpus(spark, texts), 3, 0.9))
    assert [row["component_id"] for row in actual] == [0, 0, 2, 3]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_keeps_one_row_per_component_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("scorekit.llm.id_lists.MAX_BROADCAST_ROWS", broadcast_rows)
    a, b = random_text(40, 0), random_text(40, 1)
    texts = [a, a, a, b, b, None, None, a, replace_words(b, [39], "x")]
    docs = with_clashing_columns(
        make_corpus(spark, texts, [5, 3, 3, 8, 8, 1, 2, None, 9])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, None), (2, None), (3, a), (8, b), (None, a)]
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(deduplicated_df)
    ] == expected


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (3, 0), (3, 1.1)])
def test_invalid_settings_raise_value_error(spark, width, threshold):
    with pytest.raises(ValueError):
        jaccard_components(make_corpus(spark, []), width, threshold)
