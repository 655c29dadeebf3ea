import pytest

from scorekit.llm import id_lists
from scorekit.llm.id_lists import IdList
from tests.llm.corpora import collect_sorted_by_id, make_corpus
from tests.support import make_df, physical_plan


@pytest.mark.parametrize(
    ("broadcast_rows", "filter_words"),
    [(1000, 1000), (10, 1000), (10, 20), (10, 1)],
    ids=["broadcast", "roomy filter", "crowded filter", "no filter"],
)
def test_keep_and_exclude_are_consistent_across_join_strategies(
    spark, monkeypatch, broadcast_rows, filter_words
):
    monkeypatch.setattr(id_lists, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(id_lists, "MAX_FILTER_WORDS", filter_words)
    ids = [*range(-500, 1000), 3, 4, None]
    target_ids = range(-600, 900, 3)
    clashing_columns = {
        name: [name] * len(ids)
        for name in ("row", "page", "word", "words", "bits", "listed", "odd.name")
    }
    docs = make_corpus(spark, map(str, ids), ids, **clashing_columns)
    docs = docs.withColumn("doc_id", docs["doc_id"].cast("int"))
    id_list = IdList(make_df(spark, doc_id=[*target_ids, 3, 6, None]))
    matched_df = id_list.keep(docs)
    unmatched_df = id_list.exclude(docs)
    assert matched_df.dtypes == unmatched_df.dtypes == docs.dtypes
    assert collect_sorted_by_id(matched_df) == [
        row for row in collect_sorted_by_id(docs) if row["doc_id"] in target_ids
    ]
    assert collect_sorted_by_id(unmatched_df) == [
        row for row in collect_sorted_by_id(docs) if row["doc_id"] not in target_ids
    ]


def test_documents_are_filtered_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(id_lists, "MAX_BROADCAST_ROWS", 1)
    docs = make_corpus(spark, "abc")
    id_list = IdList(make_df(spark, doc_id=[0, 1]))
    for plan in map(physical_plan, (id_list.keep(docs), id_list.exclude(docs))):
        # Physical plans are printed in reverse execution order.
        positions = [
            plan.index(operator)
            for operator in (
                "SortMergeJoin",
                "Exchange hash",
                "element_at",
                "BroadcastHashJoin",
            )
        ]
        assert positions == sorted(positions)
