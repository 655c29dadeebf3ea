import random
from collections import Counter, defaultdict
from dataclasses import replace
from math import log
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorekit.llm import ragged
from scorekit.llm.bm25 import Bm25Index
from scorekit.llm.encoder import ID_TYPE, TextEncoder
from scorekit.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from scorekit.llm.packing import PackingSettings, pack_sequences, explode_pieces
from scorekit.llm.texts import SPLIT_ON_WHITESPACE_CASED, Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    replace_words,
    random_text,
    with_clashing_columns,
)

SMALL_SETTINGS = PackingSettings(end_id=1, pad_id=7, window=128, shard_bytes=30_000)


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text()


def test_encoder_fast_paths_match_reference_tokenizer(tokenizer_json):
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*"aeEÉßÿ×1.=' \n\u0301\u0338\u00a0", "'s", "the", "<|endoftext|>"]
    )

    @given(
        st.lists(
            st.text() | st.lists(fragments, max_size=20).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    @example([f"{chr(code)} a{chr(code)} a{chr(code)}b" for code in range(0x250)])
    @settings(deadline=None, max_examples=300)
    def assert_token_ids_match(strings):
        texts = Texts.of(strings)
        words = texts.words(SPLIT_ON_WHITESPACE_CASED)
        actual = ragged.to_lists(
            *encoder.encode(texts, *words.distinct(), words.offsets)
        )
        assert actual.to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in strings
        ]

    assert_token_ids_match()


@pytest.mark.parametrize("tokenizer_name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_token_ids_round_trip_through_packing(spark, tokenizer_name):
    path = resolve_tokenizer_path(tokenizer_name)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(6000, 0),
        *(random_text(seed % 60, seed) for seed in range(100)),
    ]
    sequences = pack_sequences(
        with_clashing_columns(make_corpus(spark, texts)), path, SMALL_SETTINGS
    )
    tokenizer = Tokenizer.from_file(path)
    restored = defaultdict(list)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    for piece in collect_sorted_by_id(explode_pieces(sequences), "start"):
        token_ids = np.frombuffer(piece["ids"], ID_TYPE).tolist()
        doc_token_ids = restored[piece["doc_id"]]
        assert (piece["start"], piece["length"]) == (len(doc_token_ids), len(token_ids))
        assert piece["doc_tokens"] == len(expected[piece["doc_id"]])
        doc_token_ids += token_ids
    assert restored == dict(enumerate(expected))


def test_packing_pads_at_most_one_sequence_per_shard_and_ignores_partitioning(spark):
    docs = make_corpus(spark, (random_text(seed % 90, seed) for seed in range(200)))
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    sequences = collect_sorted_by_id(
        pack_sequences(docs, path, SMALL_SETTINGS), "sequence_id"
    )
    assert sequences == collect_sorted_by_id(
        pack_sequences(docs.repartition(3), path, SMALL_SETTINGS), "sequence_id"
    )
    padded_by_shard = Counter()
    for sequence in sequences:
        ends = np.cumsum([piece["length"] for piece in sequence["pieces"]]).tolist()
        assert [piece["offset"] for piece in sequence["pieces"]] == [0, *ends[:-1]]
        assert np.frombuffer(sequence["ids"], ID_TYPE)[ends[-1] :].tolist() == [7] * (
            128 - ends[-1]
        )
        padded_by_shard[sequence["sequence_id"] >> 32] += ends[-1] < 128
    assert len(padded_by_shard) > 1 and max(padded_by_shard.values()) == 1


def test_same_topic_documents_are_packed_together(spark):
    rng = random.Random(0)
    topics = [random_text(30, seed).split() for seed in range(6)]
    texts = [
        " ".join([*rng.choices(topics[i % 6], k=8), "of the and"]) for i in range(600)
    ]
    sequences = pack_sequences(
        make_corpus(spark, texts),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        replace(SMALL_SETTINGS, shard_bytes=1 << 20),
    )
    n_topics = [
        len({piece.doc_id % 6 for piece in row.pieces}) for row in sequences.collect()
    ]
    assert np.mean(np.array(n_topics) == 1) > 0.85


def test_near_duplicates_are_colocated_even_with_many_shards(spark):
    originals = [random_text(40, seed) for seed in range(150)]
    docs = make_corpus(
        spark, [*originals, *(replace_words(text, [3, 30], "x") for text in originals)]
    )
    sequences = pack_sequences(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        replace(SMALL_SETTINGS, shard_bytes=16_000),
    )
    shard_by_doc = {
        piece.doc_id: piece.sequence_id >> 32
        for piece in explode_pieces(sequences).collect()
    }
    n_shards = len(set(shard_by_doc.values()))
    assert n_shards >= 10
    assert sum(shard_by_doc[i] != shard_by_doc[i + 150] for i in range(150)) < n_shards


def test_shards_rank_with_global_bm25_statistics_for_any_broadcast_size(spark):
    rng = random.Random(2)
    vocabulary = sorted(set(random_text(400, 0).split()))
    docs = [
        rng.choices(vocabulary, k=length) for length in rng.sample(range(5, 125), 120)
    ]
    doc_freq = Counter(term for doc in docs for term in set(doc))
    mean_length = np.mean(list(map(len, docs)))

    def compute_bm25(query: list[str], doc: list[str]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / mean_length)
        idf = {
            term: log(1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            for term in query
        }
        return sum(
            idf[term] * 2.2 * doc.count(term) / (doc.count(term) + length_norm)
            for term in idf
        )

    docs_df = make_corpus(spark, map(" ".join, docs))
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    one_per_shard = replace(
        SMALL_SETTINGS, window=1 << 15, query_terms=200, shard_bytes=16_000
    )
    broadcast, joined = (
        collect_sorted_by_id(
            pack_sequences(docs_df, path, replace(one_per_shard, common_terms=n)),
            "sequence_id",
        )
        for n in (1000, 50)
    )
    assert broadcast == joined and len(joined) > 3
    for sequence in joined:
        query, *neighbours = (docs[piece["doc_id"]] for piece in sequence["pieces"])
        scores = [compute_bm25(query, doc) for doc in neighbours]
        assert scores == pytest.approx(sorted(scores, reverse=True))


def test_packs_null_and_empty_texts(spark):
    pieces = explode_pieces(
        pack_sequences(
            make_corpus(spark, [None, ""]),
            resolve_tokenizer_path(PACKING_TOKENIZER),
            SMALL_SETTINGS,
        )
    )
    assert [
        (piece["doc_id"], piece["length"]) for piece in collect_sorted_by_id(pieces)
    ] == [(0, 1), (1, 1)]


def test_packing_keeps_duplicate_rows_and_drops_null_ids(spark):
    docs = make_corpus(spark, ["a b", "a b", "c"], [4, 4, None])
    pieces = explode_pieces(
        pack_sequences(docs, resolve_tokenizer_path(PACKING_TOKENIZER), SMALL_SETTINGS)
    )
    assert sorted(
        map(tuple, pieces.select("doc_id", "offset", "length").collect())
    ) == [(4, 0, 3), (4, 3, 3)]


def test_duplicate_ids_do_not_skew_shards(spark):
    docs = make_corpus(spark, (random_text(50, seed) for seed in range(200)), [0] * 200)
    sequences = pack_sequences(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        replace(SMALL_SETTINGS, shard_bytes=16_000),
    )
    sequences_per_shard = Counter(row.sequence_id >> 32 for row in sequences.collect())
    assert max(sequences_per_shard.values()) < sequences_per_shard.total() / 4


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    texts = [random_text(50, 1)] * 300 + [
        random_text(50, seed) for seed in range(2, 40)
    ]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    docs = make_corpus(spark, texts, [0] * 300 + list(range(1, 39))).repartition(3)
    first_pieces = (
        explode_pieces(
            pack_sequences(docs, path, replace(SMALL_SETTINGS, shard_bytes=16_000))
        )
        .where("start = 0")
        .collect()
    )
    assert Counter(piece.doc_id for piece in first_pieces) == {0: 300} | dict.fromkeys(
        range(1, 39), 1
    )
    assert max(
        Counter(piece.sequence_id >> 32 for piece in first_pieces).values()
    ) <= 16_000 / len(texts[0])


def test_neighbours_returns_unused_documents_ranked_by_bm25():
    rng = random.Random(1)
    docs = [rng.choices(range(60), k=length) for length in rng.sample(range(40), 40)]
    index = Bm25Index(
        np.array([term for doc in docs for term in doc]),
        ragged.lengths_to_offsets(list(map(len, docs))),
    )
    for used_row in range(5):
        index.take(used_row)

    def compute_bm25(doc: list[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / np.mean(list(map(len, docs))))
        doc_freq = {term: sum(term in other for other in docs) for term in docs[0]}
        idf = {
            term: log(1 + (len(docs) - n + 0.5) / (n + 0.5))
            for term, n in doc_freq.items()
        }
        return sum(
            idf[term] * 2.2 * doc.count(term) / (doc.count(term) + length_norm)
            for term in idf
        )

    expected = sorted(
        (row for row in range(5, 40) if compute_bm25(docs[row])),
        key=lambda row: -compute_bm25(docs[row]),
    )
    assert index.neighbours(0, query_terms=60).tolist() == expected
