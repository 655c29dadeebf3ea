import numpy as np
import pytest

from scorekit.llm.repeats import (
    SubstringDedupSettings,
    flag_duplicate_units,
    remove_duplicate_substrings,
)
from scorekit.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
    make_shingles,
    with_clashing_columns,
    words_of,
)

TOLERANCE_WORDS = (
    SubstringDedupSettings.passage_words - SubstringDedupSettings.run_words
)


def collect_deduplicated_texts(
    docs, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> list[str | None]:
    return [
        row["text"]
        for row in collect_sorted_by_id(remove_duplicate_substrings(docs, settings))
    ]


@pytest.mark.parametrize("n_partitions", [1, 4])
def test_line_dedup_keeps_first_occurrence_ignoring_case_and_whitespace(
    spark, n_partitions
):
    texts = [
        "x\nÉTÉ  chaud\ny",
        "été chaud\nb\nb\nc",
        "z\r\n été\tchaud",
        "b\nc",
        "été chaud !",
    ]
    docs = make_corpus(spark, texts, [2, 1, 3, 4, 5]).repartition(n_partitions)
    assert collect_deduplicated_texts(docs, SubstringDedupSettings(line_words=1)) == [
        "été chaud\nb\nc",
        "x\ny",
        "z",
        "",
        "été chaud !",
    ]


def test_removes_duplicate_lines_regardless_of_length_or_frequency(spark):
    footer = random_text(9, 0)
    bodies = [random_text(30, seed) for seed in range(1, 31)]
    texts = [f"{text}\n{footer}" for text in bodies] + ["Menu\nfirst", "second\nmenu"]
    assert collect_deduplicated_texts(make_corpus(spark, texts).repartition(3)) == [
        texts[0],
        *bodies[1:],
        "Menu\nfirst",
        "second",
    ]


def test_keeps_short_quotations_and_keeps_short_lines_only_if_configured(spark):
    heading = random_text(19, 1)
    quotation = random_text(41, 2)
    line = random_text(20, 3)
    texts = [
        f"{heading}\n{random_text(9, seed)} {quotation} {random_text(9, seed + 1)}"
        for seed in (10, 20)
    ]
    docs = make_corpus(spark, [f"{text}\n{line}" for text in texts])
    assert collect_deduplicated_texts(docs) == [
        f"{texts[0]}\n{line}",
        texts[1].removeprefix(f"{heading}\n"),
    ]
    assert collect_deduplicated_texts(docs, SubstringDedupSettings(line_words=20)) == [
        f"{texts[0]}\n{line}",
        texts[1],
    ]


def test_removes_inline_passage_from_all_but_first_document(spark):
    passages = [random_text(n_words, n_words) for n_words in (50, 51, 64, 300)]
    parts = [
        (random_text(i % 70, 1000 + i), passages[i % 4], random_text(i % 9, 2000 + i))
        for i in range(200)
    ]
    texts = collect_deduplicated_texts(make_corpus(spark, map(" ".join, parts)))
    assert texts[:4] == list(map(" ".join, parts[:4]))
    for text, (prefix, passage, suffix) in zip(texts[4:], parts[4:]):
        words = passage.split()
        allowed_remainders = (
            [*words[:a], *words[len(words) - b :]]
            for a in range(TOLERANCE_WORDS + 1)
            for b in range(TOLERANCE_WORDS + 1)
        )
        assert text.split() in (
            [*prefix.split(), *remainder, *suffix.split()]
            for remainder in allowed_remainders
        )


def test_keeps_only_first_occurrence_of_passage_within_document(spark):
    passage = random_text(80, 0)
    suffix = random_text(5, 1)
    prefix = f"{random_text(5, 2)} {passage} {random_text(5, 3)}"
    deduped_passage, deduped_word_run = collect_deduplicated_texts(
        make_corpus(spark, [f"{prefix} {passage} {suffix}", "again " * 300])
    )
    assert deduped_passage.startswith(prefix) and deduped_passage.endswith(suffix)
    assert (
        len(deduped_passage.split())
        <= len(f"{prefix} {suffix}".split()) + 2 * TOLERANCE_WORDS
    )
    assert deduped_word_run.split() == ["again"] * SubstringDedupSettings.run_words


def test_removed_spans_match_brute_force_on_sample_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    seen_runs = set()
    seen_passages = set()
    seen_lines = set()
    for original, row in zip(
        collect_sorted_by_id(docs),
        collect_sorted_by_id(remove_duplicate_substrings(docs.repartition(3))),
        strict=True,
    ):
        words = words_of(original["text"].lower())
        duplicate_positions = set()
        offset = 0
        for line in map(tuple, map(words_of, original["text"].lower().split("\n"))):
            if line in seen_lines:
                duplicate_positions.update(range(offset, offset + len(line)))
            seen_lines.add(line)
            offset += len(line)
        word_spans = (
            [len(words_of(original["text"][:end])) for end in char_span.values()]
            for char_span in row["removed"]
        )
        removed_positions = {
            position for span in word_spans for position in range(*span)
        }
        assert duplicate_positions <= removed_positions
        first_starts = {}
        for start in range(len(words)):
            run = tuple(words[start : start + 42])
            passage = tuple(words[start : start + 50])
            if (
                run in seen_runs
                or first_starts.setdefault((42, run), start) <= start - 42
            ):
                duplicate_positions.update(range(start, start + 42))
            if (
                passage in seen_passages
                or first_starts.setdefault((50, passage), start) <= start - 50
            ):
                assert removed_positions.issuperset(
                    range(start + TOLERANCE_WORDS, start + 50 - TOLERANCE_WORDS)
                )
        assert removed_positions <= duplicate_positions
        if len(words) >= 50:
            seen_runs |= make_shingles(words, 42)
            seen_passages |= make_shingles(words, 50)


def test_removed_spans_are_character_offsets_into_original_text(spark):
    shared = random_text(70, 0, "aé語🙂")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{random_text(5, i, 'ü語')} {shared}\nend {i}\n{shared}" for i in (1, 2)),
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(
            make_corpus(spark, texts), SubstringDedupSettings(line_words=1)
        )
    )
    assert len(rows[-1]["removed"]) == 2
    for text, row in zip(texts, rows, strict=True):
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


def test_duplicate_rows_get_same_result_and_null_id_rows_are_unchanged(spark):
    long_text = random_text(40_000, 0)
    short_text = random_text(30, 1)
    docs = with_clashing_columns(
        make_corpus(
            spark,
            [long_text, long_text, long_text, long_text, short_text, long_text],
            [1, 1, 2, 2, 2, None],
        )
    )
    result = remove_duplicate_substrings(docs)
    assert result.columns == docs.columns
    actual = [
        (row["doc_id"] or 9, row["text"], row["spans"])
        for row in collect_sorted_by_id(result)
    ]
    expected = [
        (1, long_text),
        (1, long_text),
        (2, ""),
        (2, ""),
        (2, short_text),
        (9, long_text),
    ]
    assert sorted(actual) == [(*row, "spans") for row in expected]


@pytest.mark.parametrize(("pooled_units", "earliest"), [(1000, [0]), (40, [40, 20, 0])])
def test_frequent_line_emits_its_group_key_once_per_buffer(
    monkeypatch, pooled_units, earliest
):
    monkeypatch.setattr("scorekit.llm.repeats._POOLED_UNITS", pooled_units)
    monkeypatch.setattr("scorekit.llm.repeats._UNITS_PER_TRANSFER", 7)
    duplicated_ids = np.arange(60)[::-1].repeat(2)
    batches = (
        (ids, Texts.of([random_text(20, 0)] * len(ids)))
        for ids in np.split(duplicated_ids, 6)
    )
    output_batches = list(flag_duplicate_units(batches, SubstringDedupSettings()))
    digests, ids, is_duplicate = (
        np.hstack([batch[name] for batch in output_batches])
        for name in ("digest", "doc_id", "repeated")
    )
    assert sorted(ids) == list(range(60))
    assert ids[~is_duplicate].tolist() == earliest
    assert (
        len(set(digests[~is_duplicate])) == 1
        and len(set(digests)) == 1 + is_duplicate.sum()
    )
