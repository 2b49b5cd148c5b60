from types import SimpleNamespace

import pytest

from touchline.runtime import (
    broadcast_if_small,
    collect_bounded,
    run_in_parallel,
    new_scratch_path,
    get_checkpoint_dir,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize(
    ("max_bytes", "strategy"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_join_is_used_only_below_size_threshold(
    spark, capsys, max_bytes, strategy
):
    spark.range(10**9).join(
        broadcast_if_small(spark.range(100), max_bytes), "id"
    ).explain()
    assert strategy in capsys.readouterr().out


def test_run_in_parallel_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "analysts")
    results = run_in_parallel(
        spark, lambda item: (item, sc.getLocalProperty("team")), range(12)
    )
    assert results == [(item, "analysts") for item in range(12)]
