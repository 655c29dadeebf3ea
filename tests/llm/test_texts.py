import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from scorekit.llm import ragged
from scorekit.llm.tasks import (
    BATCH_BYTES,
    TRANSFER_SETTING,
    limit_arrow_batch_bytes,
    apply_text_udf,
)
from scorekit.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    words_of,
)
from tests.support import session_settings

texts_strategy = st.lists(st.none() | st.text("aAb é\n\t\x00", max_size=40), max_size=8)


@given(texts_strategy)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    words = Texts.of(texts).words()
    vocabulary, indices = words.distinct()
    assert ragged.to_lists(vocabulary.take(indices), words.offsets).to_pylist() == list(
        map(words_of, texts)
    )


@given(texts_strategy, st.integers(1, 4))
@example(
    [
        "abcdefgh12345678x abcdefgh",
        "12345678abcdefghx abcdefgh\x00",
        "abcdefgh12345678x",
    ],
    1,
)
@settings(deadline=None)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    shingles = [
        tuple(words[i : i + width])
        for words in map(words_of, texts)
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = Texts.of(texts).words().hashed().shingles(width).hashes.tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_texts_respect_arrow_slice_offset():
    column = pa.array(["skipped", "one two", None, "three"])
    assert Texts.of(column[1:]).to_arrow().to_pylist() == ["one two", "", "three"]
    assert Texts.of(column[3:]).to_arrow().to_pylist() == ["three"]


def test_batch_slices_cover_all_sequences_and_respect_limit_where_possible():
    offsets = ragged.lengths_to_offsets(np.array([2, 3, 0, 9, 1, 1]))
    assert list(ragged.batch_slices(offsets, 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_udf_receives_texts_exceeding_batch_size_intact_and_in_order(spark):
    lengths = [5, BATCH_BYTES + 7, 0, BATCH_BYTES - 1, 3]
    docs = make_corpus(spark, ("x" * length for length in lengths)).coalesce(1)
    result_col = apply_text_udf(lambda texts: {"n": np.diff(texts.offsets)}, "n long")
    assert [
        row["n"]
        for row in collect_sorted_by_id(
            docs.select("doc_id", result_col["n"].alias("n"))
        )
    ] == lengths


def test_configured_arrow_batch_size_is_not_overridden(spark):
    with session_settings(spark, {TRANSFER_SETTING: "123456"}):
        configured_size = spark.conf.get(TRANSFER_SETTING)
        limit_arrow_batch_bytes(spark)
        assert spark.conf.get(TRANSFER_SETTING) == configured_size


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    result_col = apply_text_udf(
        lambda texts: {"seen": texts.to_arrow().to_pylist()}, "seen string"
    )
    assert docs.select(result_col["seen"]).first()[0] == "a�b"
