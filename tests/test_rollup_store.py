from dataclasses import replace

import pytest
from scorekit.operators.encoding import collect_levels
from scorekit.operators.rollup import Rollup, add_rollups
from scorekit.operators.rollup_store import RollupStore
from scorekit.plans import features, history_store
from scorekit.plans.lending import APPLICANT_HISTORY, TEST
from scorekit.sources.tables import load_tables
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    inject_commit_failure,
)

ROLLUP = Rollup(
    "r_", means=["x"], shares={"kind": []}, row_count="n", distinct={"kinds": "kind"}
)


def make_delivery(spark, keys, kinds):
    df = make_df(spark, id=keys, kind=kinds, x=[float("nan"), *range(1, len(keys))])
    return {"loans": df, "cards": df.where("id = 1")}


def recompute_rollups(parent_df, *deliveries):
    children = []
    for name in deliveries[0]:
        df = deliveries[0][name]
        for delivery in deliveries[1:]:
            df = df.union(delivery[name])
        children.append((replace(ROLLUP, shares=collect_levels(df, ["kind"])), df))
    return add_rollups(parent_df, children, "id")


@pytest.fixture(scope="module")
def deliveries(spark):
    return make_delivery(spark, [1, 1, 2, 9], ["a", None, "it's", "a"]), make_delivery(
        spark, [2, 2, 3], ["it's", "A", "a "]
    )


@pytest.fixture(scope="module")
def folder(spark, deliveries, tmp_path_factory) -> str:
    """Return the path of a store whose second delivery failed before commit and was then submitted twice."""
    store_dir, (first, second) = (
        str(tmp_path_factory.mktemp("store") / "it's 100% here"),
        deliveries,
    )
    store = RollupStore.create(
        store_dir, {name: (ROLLUP, df) for name, df in first.items()}, "id", n_buckets=3
    )
    assert store.add("2025/05", first)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, committed=False)
        store.add("2025/06 ü", second)
    assert store.deliveries == ["2025/05"]
    assert store.add("2025/06 ü", second) and not store.add("2025/06 ü", second)
    return store_dir


def test_store_in_new_session_matches_recompute_for_current_and_past_snapshots(
    spark, folder, deliveries
):
    session = spark.newSession()
    store = RollupStore(session, folder)
    assert store.deliveries == ["2025/05", "2025/06 ü"]
    for delivery_names, visible_deliveries in (
        (None, deliveries),
        (["2025/05"], deliveries[:1]),
    ):
        enriched_df, labels = store.enrich(session.range(5), delivery_names)
        expected_df, expected_labels = recompute_rollups(
            spark.range(5), *visible_deliveries
        )
        assert labels == expected_labels
        assert_same_rows(enriched_df, expected_df)


def test_enrich_as_of_is_point_in_time_correct(spark, folder, deliveries):
    empty = {name: df.limit(0) for name, df in deliveries[0].items()}
    snapshots = {
        None: [empty],
        "2025/04": [empty],
        "2025/05": deliveries[:1],
        "2025/05/31": deliveries[:1],
    }
    snapshots["2026"] = deliveries
    keys = [1, 2, 2, 3, None]
    parent_df = make_df(
        spark,
        id=keys * len(snapshots),
        decided=[as_of for as_of in snapshots for _ in keys],
    )
    enriched_df, labels = RollupStore(spark, folder).enrich_as_of(parent_df, "decided")
    plan = physical_plan(enriched_df)
    assert (
        plan.count("Bucketed: true") == 2
        and "Exchange hashpartitioning(id#" not in plan
    )

    def get_nonzero_features(rows: list, names: dict[str, str]) -> list:
        return sorted(
            (row["id"] or 0, label, row[name])
            for row in rows
            for name, label in names.items()
            if row[name]
        )

    rows = enriched_df.collect()
    assert len(rows) == parent_df.count() and enriched_df.columns == [
        *parent_df.columns,
        *labels,
    ]
    for as_of, visible_deliveries in snapshots.items():
        expected_df, expected_labels = recompute_rollups(
            make_df(spark, id=keys), *visible_deliveries
        )
        as_of_rows = [row for row in rows if row["decided"] == as_of]
        assert get_nonzero_features(as_of_rows, labels) == get_nonzero_features(
            expected_df.collect(), expected_labels
        )


def test_store_serves_rollup_fitted_on_different_levels(spark, folder, deliveries):
    store = RollupStore(spark, folder)
    rollup = replace(
        ROLLUP,
        shares={"kind": ["it's", "gone", "a"]},
        sums={"all_x": "x"},
        lists_all_levels=False,
    )
    features_df = rollup.features(
        store.totals("loans", rollup, store.deliveries), ["id"]
    )
    assert_same_rows(
        features_df,
        rollup.apply(deliveries[0]["loans"].union(deliveries[1]["loans"]), "id"),
    )
    assert "Exchange" not in physical_plan(features_df)
    with pytest.raises(ValueError, match=r"columns \['y'\]"):
        store.totals("loans", replace(rollup, means=["y", "x"]), store.deliveries)
    with pytest.raises(ValueError, match="no delivery"):
        store.deliveries_until("2025/07")


def test_create_rejects_distinct_count_without_levels(spark, deliveries, tmp_path):
    with pytest.raises(ValueError, match="do not add up"):
        RollupStore.create(
            str(tmp_path),
            {"loans": (replace(ROLLUP, shares={}), deliveries[0]["loans"])},
            "id",
        )


def test_serves_applicant_features_without_history_tables(spark, tiny_dir, tmp_path):
    assert history_store.merge_history_delivery(
        spark, tiny_dir, "all", tmp_path / "store"
    ).collect() == [("all",)]
    (tmp_path / f"{TEST}.parquet").symlink_to(f"{tiny_dir}/{TEST}.parquet")
    tables = load_tables(spark, tiny_dir, [TEST, *APPLICANT_HISTORY])
    expected_df = features.add_all_features(tables[TEST], tables)[0].drop(
        *features.FORM_FEATURES
    )
    assert_same_rows(
        history_store.serve_features(spark, tmp_path, tmp_path / "store", TEST),
        expected_df,
    )
