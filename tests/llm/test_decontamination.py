import random

import pytest
import regex

from scorekit.llm.decontamination import (
    ContainmentSettings,
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    replace_words,
    random_text,
    make_shingles,
    with_clashing_columns,
)


def make_benchmark(spark, texts, ids=None):
    return make_corpus(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def bare_shingles(text: str | None, width: int = 5) -> set:
    normalized_text = regex.sub(
        r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \g<0> ", (text or "").lower()
    )
    return make_shingles(
        regex.findall(r"[\pL\pM\pN\x00-\x08\x0E-\x1F\x7F]+", normalized_text), width
    )


def quotable(text: str | None) -> set:
    return set().union(*(bare_shingles(text, width) for width in range(1, 6)))


@pytest.mark.parametrize("slice_bytes", [16_000, 1 << 20])
def test_find_contamination_matches_brute_force_across_item_lengths(spark, slice_bytes):
    rng = random.Random(0)
    items = [
        random_text(n_words, n_words)
        for n_words in (3, 5, 6, 8, 13, 20, 21, 37, 68, 69, 200, 900)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        items[0],
        f"{random_text(30_000, 1)} {items[4]} {random_text(9, 2)}",
    ]
    for seed in range(1000, 1240):
        item = items[seed % len(items)]
        n_words = len(item.split())
        perturbed = replace_words(
            item, rng.sample(range(n_words), rng.randint(0, 1 + n_words // 16)), "x"
        )
        reformatted = (
            perturbed.upper().replace(" ", ",\n") if seed % 5 == 0 else perturbed
        )
        texts.append(
            f"{random_text(rng.randint(0, 300), seed)} ({reformatted}) {random_text(rng.randint(0, 99), -seed * 7)}"
        )
    items += EDGE_CASE_TEXTS
    benchmark_shingles = list(map(bare_shingles, items))
    expected = [
        (
            doc_id,
            item_id,
            len(item & doc_shingles),
            len(item & doc_shingles) / len(item),
        )
        for doc_id, doc_shingles in enumerate(map(quotable, texts))
        for item_id, item in enumerate(benchmark_shingles)
        if item and 5 * len(item & doc_shingles) >= 4 * len(item)
    ]
    settings = ContainmentSettings(slice_bytes=slice_bytes)
    matches = find_contamination(
        make_corpus(spark, texts), make_benchmark(spark, items), settings
    )
    assert sorted(map(tuple, matches.collect())) == expected
    assert sum(containment < 1 for *_, containment in expected) > 20


def test_detects_items_shorter_than_shingle_width(spark):
    items = [random_text(n_words, 100 + n_words) for n_words in (1, 2, 3, 4)]
    texts = [
        f"{random_text(20, 1)} ({item.upper()}), {random_text(20, 2)} {item}"
        for item in items
    ]
    docs = make_corpus(
        spark, [*texts, f"{random_text(20, 3)} {replace_words(items[3], [2], 'x')}"]
    )
    matches = find_contamination(docs, make_benchmark(spark, items))
    assert sorted(map(tuple, matches.collect())) == [(i, i, 1, 1.0) for i in range(4)]


def test_detects_items_with_unicode_punctuation_and_whitespace(spark):
    han_texts = [
        "".join(map(chr, random.Random(seed).choices(range(0x4E00, 0x9000), k=60)))
        for seed in range(3)
    ]
    items = [
        random_text(4, 1),
        random_text(8, 2),
        random_text(13, 3),
        han_texts[0],
        han_texts[1][:3],
    ]
    texts = [
        f"then“{items[0]}”again",
        f"so—«{items[1]}»…🙂",
        items[2].replace(" ", "\N{NO-BREAK SPACE}"),
        f"{han_texts[2]}。{han_texts[0]}。{han_texts[2]}",
        han_texts[2] + han_texts[1],
        han_texts[2],
    ]
    matches = find_contamination(
        make_corpus(spark, texts), make_benchmark(spark, items)
    ).drop("shared_shingles")
    assert sorted(map(tuple, matches.collect())) == [(i, i, 1.0) for i in range(5)]


def test_drops_contaminated_rows_and_preserves_others(spark):
    item = random_text(40, 0)
    clean_text = random_text(90, 1)
    contaminated_text = f"{clean_text} {item}"
    docs = with_clashing_columns(
        make_corpus(
            spark,
            [
                contaminated_text,
                contaminated_text,
                clean_text,
                clean_text,
                None,
                contaminated_text,
            ],
            [1, 1, 2, 2, 3, None],
        )
    )
    benchmark = with_clashing_columns(
        make_benchmark(spark, [item, item, item, None], [7, 7, None, 8])
    )
    assert (
        collect_sorted_by_id(drop_contaminated(docs, benchmark))
        == collect_sorted_by_id(docs)[2:]
    )
    report = [
        tuple(row.values())
        for row in collect_sorted_by_id(contamination_report(docs, benchmark))
    ]
    assert report == [(1, True, 1.0, [7])] * 2 + [(2, False, 0.0, [])] * 2 + [
        (3, False, 0.0, [])
    ]


@pytest.mark.parametrize("items", [[], [None, "", "?!"]])
def test_benchmark_without_words_returns_no_matches(spark, items):
    assert find_contamination(
        make_corpus(spark, EDGE_CASE_TEXTS), make_benchmark(spark, items)
    ).isEmpty()
