import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    replace_words,
    random_text,
    with_clashing_columns,
)
from tests.support import physical_plan

# The alphabet of a synthetic language, a benchmark item in that language, and a passage shared by several documents.
LETTERS = "aeiklmnst"
BENCHMARK_ITEM = random_text(30, 1, LETTERS)
PASSAGE = random_text(80, 2, LETTERS)


def make_documents(spark, texts, ids=None, lang="aa"):
    n_chars = pa.array([text and len(text) or None for text in texts], pa.int64())
    return make_corpus(
        spark,
        texts,
        ids,
        lang=pa.array([lang] * len(texts), pa.string()),
        n_chars=n_chars,
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_corpus(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_packed_output_reflects_every_stage(spark, folder):
    unique_texts = [random_text(200, seed, LETTERS) for seed in range(10, 15)]
    texts = [
        unique_texts[0],
        "12 34 !!",
        replace_words(unique_texts[0], [50], "x"),
        f"{unique_texts[1]} {PASSAGE}",
        f"{PASSAGE} {unique_texts[2]}",
        f"{unique_texts[3]} {BENCHMARK_ITEM}",
        unique_texts[4],
    ]
    docs = make_documents(spark, texts)
    docs.write.parquet(f"{folder}/documents.parquet")
    cleaned_lengths, raw_lengths = (
        dict(pieces.groupBy("doc_id").sum("length").collect())
        for pieces in (
            corpus_pipeline.run(spark, folder),
            corpus_pipeline.pack_for_training(spark, docs, folder),
        )
    )
    assert cleaned_lengths.pop(4) < 0.8 * raw_lengths[4]
    assert cleaned_lengths == {doc_id: raw_lengths[doc_id] for doc_id in (0, 3, 6)}


def test_passage_dedup_updates_n_chars_and_drops_only_emptied_documents(spark, folder):
    docs = make_documents(spark, [PASSAGE, f"{PASSAGE}\nrest", PASSAGE, "", None])
    rows = collect_sorted_by_id(
        corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    )
    expected = [
        (0, PASSAGE, len(PASSAGE)),
        (1, "rest", 4),
        (3, "", None),
        (4, None, None),
    ]
    assert [(row["doc_id"], row["text"], row["n_chars"]) for row in rows] == expected


def test_passage_dedup_evaluates_python_udf_once(spark, folder):
    deduped = corpus_pipeline.cut_repeated_passages(
        spark, make_documents(spark, [PASSAGE]), folder
    )
    assert physical_plan(deduped).count("ArrowEvalPython") == 1


def test_contaminated_document_is_dropped_after_dedup_removes_part_of_benchmark_item(
    spark, tmp_path
):
    answers = "\n".join(random_text(6, seed, LETTERS) for seed in range(20, 24))
    prefixes = [random_text(90, seed, LETTERS) for seed in range(30, 33)]
    item = f"{BENCHMARK_ITEM}\n{answers}"
    docs = make_documents(
        spark,
        [
            f"{prefixes[0]}\n{answers}",
            f"{prefixes[1]}\n{item}",
            f"{prefixes[2]}\n{item}",
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_corpus(spark, [item]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    deduped = corpus_pipeline.cut_repeated_passages(spark, docs, tmp_path)
    assert [row["text"] for row in collect_sorted_by_id(deduped)[1:]] == [
        f"{prefixes[1]}\n{BENCHMARK_ITEM}",
        prefixes[2],
    ]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            corpus_pipeline.drop_benchmark_leaks(spark, deduped, tmp_path)
        )
    ] == [0, 2]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_identified_languages, [3, 3, 4, 5, None]),
        (corpus_pipeline.keep_one_of_near_duplicates, [1, 2, 3, 5, None]),
        (corpus_pipeline.cut_repeated_passages, [1, 2, 3, 3, 5, None]),
        (corpus_pipeline.drop_benchmark_leaks, [1, 2, 5, None]),
    ],
)
def test_stage_handles_nulls_ties_and_duplicate_rows(spark, folder, stage, kept):
    docs = make_documents(
        spark,
        [
            None,
            "",
            BENCHMARK_ITEM,
            BENCHMARK_ITEM,
            BENCHMARK_ITEM,
            PASSAGE,
            BENCHMARK_ITEM,
        ],
        [1, 2, 3, 3, 4, 5, None],
    )
    assert [
        row["doc_id"] for row in collect_sorted_by_id(stage(spark, docs, folder))
    ] == kept


def test_language_filter_keeps_all_rows_when_corpus_is_unlabelled(spark, folder):
    docs = make_documents(spark, EDGE_CASE_TEXTS, lang=None)
    assert corpus_pipeline.keep_identified_languages(
        spark, docs, folder
    ).count() == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    clean_text = random_text(20_000, 3, LETTERS)
    texts = [clean_text, *EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    docs = with_clashing_columns(
        make_documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    )
    result = stage(spark, docs, folder)
    empty_result = stage(spark, docs.limit(0), folder)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
    if name == "packing":
        assert {row["doc_id"] for row in collect_sorted_by_id(result)} == {
            *range(len(texts) - 3),
            99,
        }
    else:
        assert result.dtypes == docs.dtypes
        assert collect_sorted_by_id(result)[0] == collect_sorted_by_id(docs)[0]
