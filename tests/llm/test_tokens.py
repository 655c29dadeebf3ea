import random
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorekit.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from scorekit.llm.texts import Texts
from scorekit.llm.tokens import TokenCounter, WordCache, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aeéÿ1.=' \n\t \u0085",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|endof",
    "中",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text())


@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
@example(
    texts=[
        "".join(random.Random(0).choices("abcdefghij", k=20_000)),
        "ab" * 999,
        "!" * 1025,
    ]
)
@settings(deadline=None, max_examples=400)
def test_token_counts_match_tokenizers_library(counter, library_count, texts):
    assert counter.count(Texts.of(texts)).tolist() == list(map(library_count, texts))


def test_adds_counts_to_every_row_and_preserves_other_columns(spark, library_count):
    texts = [*EDGE_CASE_TEXTS, random_text(20_000, 0), "twice", "twice", "no id"]
    docs = with_clashing_columns(
        make_corpus(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    )
    rows = collect_sorted_by_id(
        count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    )
    assert [row["n_tokens"] for row in rows] == list(map(library_count, texts))
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert {row["score"] for row in rows} == {"score"}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text())


def test_word_cache_computes_each_word_once_until_full():
    cache_misses, cache = [], WordCache(capacity=3)

    def compute_lengths(words):
        cache_misses.extend(words)
        return list(map(len, words))

    for words in (["a", "bb"], ["bb", ""], ["", "dddd"], ["a"]):
        assert cache.look_up(words, compute_lengths) == list(map(len, words))
    assert cache_misses == ["a", "bb", "", "dddd", "a"]
