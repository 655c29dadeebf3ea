from types import SimpleNamespace

import numpy as np
import pytest

from scorekit.runtime import matrices, workspace
from scorekit.runtime.files import SharedPath
from scorekit.runtime.parallel import map_concurrently
from tests.support import physical_plan, session_settings


def test_scratch_table_is_stored_in_checkpoint_dir_until_dropped(spark):
    table = workspace.ScratchTable(spark.range(5))
    file_path = table.rows.inputFiles()[0]
    assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in file_path
    assert table.rows.count() == 5
    table.drop()
    assert not SharedPath(spark, file_path).exists()


def test_dropping_checkpoint_deletes_its_files(spark):
    workspace.get_checkpoint_dir(spark)
    checkpoint_dir = SharedPath(spark, spark.sparkContext.getCheckpointDir())
    entries_before = set(checkpoint_dir.children())
    checkpoint = workspace.Checkpoint(spark.range(5))
    assert (
        checkpoint.rows.count() == 5 and set(checkpoint_dir.children()) - entries_before
    )
    checkpoint.drop()
    assert set(checkpoint_dir.children()) <= entries_before


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("n_rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, monkeypatch, n_rows, join):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            workspace.broadcast_if_small(spark.range(n_rows)), "id"
        )
        assert join in physical_plan(joined_df)


@pytest.mark.parametrize("n_partitions", [1, 40])
def test_aggregate_arrays_includes_all_rows_for_any_partition_count(
    spark, n_partitions
):
    df = spark.range(0, 30, 1, n_partitions).selectExpr("array(1D, id) AS cells")
    moments = matrices.aggregate_arrays(df, lambda matrix: matrix.T @ matrix)
    assert moments.tolist() == [[30, 435], [435, 8555]]
    assert matrices.aggregate_arrays(
        df, lambda matrix: matrix.max(axis=0), np.maximum
    ).tolist() == [1, 29]
    assert matrices.aggregate_arrays(df.where("cells[1] < 0"), np.sum) is None


def test_text_files_are_never_overwritten(spark, tmp_path):
    file_path = SharedPath(spark, tmp_path / "notes" / "a.json")
    file_path.write_text("工房")
    with pytest.raises(FileExistsError):
        file_path.write_text("other")
    assert file_path.read_text() == "工房"
    assert SharedPath(spark, tmp_path / "notes").children() == ["a.json"]


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
