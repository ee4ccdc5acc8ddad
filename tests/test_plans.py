"""Checkpoints, lookups, running totals and expansions give the same rows at any size and use the expected plans."""

import time
from functools import partial
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from funnelcast.plans.actions import borrowed_settings, run_concurrently
from funnelcast.plans.expansion import MAX_FAN_OUT, replicate_rows
from funnelcast.plans.joins import KEY_RANGE_WIDTH, lookup_join, filter_by_keys
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import (
    SMALL_TABLE_BYTES,
    materialize,
    unique_folder_path,
    shared_folder,
)
from funnelcast.session import build_session
from funnelcast.sources.files import write_table
from tests.comparing import assert_same_rows, physical_plan


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(6000, numPartitions=4).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    )


def largest_partition_share(df):
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_small_table_threshold_uses_bytes_not_row_count(spark):
    assert materialize(spark.range(1000)).small
    for wide_expr in ("repeat('x', {})", "array(repeat('x', {}))"):
        table = materialize(
            spark.range(4).selectExpr(
                wide_expr.format(f"int(id) + {SMALL_TABLE_BYTES // 4}") + " AS text"
            )
        )
        assert table.rows == 4 and not table.small


def test_checkpoints_and_outputs_use_shared_folder(spark):
    materialize(spark.range(3))
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(shared_dir) and any(
        checkpoint_dir.glob("rdd-*/part-*")
    )
    assert unique_folder_path(spark, "a").startswith(
        shared_folder(spark)
    ) and unique_folder_path(spark, "a") != unique_folder_path(spark, "a")


def test_materialized_table_survives_source_overwrite_and_cache_clear(spark, tmp_path):
    table = materialize(write_table(spark.range(5), str(tmp_path)))
    write_table(spark.range(0), str(tmp_path))
    spark.catalog.clearCache()
    assert_same_rows(table.frame, [(i,) for i in range(5)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_lookup_join_broadcasts_small_table_without_shuffle(spark):
    table = materialize(spark.range(5).selectExpr("id AS key", "id * 2 AS twice"))
    plan = physical_plan(lookup_join(make_skewed_df(spark), table, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_join_salts_hot_keys_for_large_table(spark, nothing_is_small):
    table = materialize(
        spark.range(-1, 3000).selectExpr("nullif(id, -1) AS key", "id * 2 AS twice")
    )
    joined_df = lookup_join(make_skewed_df(spark), table, ["key"])
    expected_by_key = {None: -2} | {key: key * 2 for key in range(3000)}
    assert_same_rows(
        joined_df,
        [
            (*row, expected_by_key.get(row.key))
            for row in make_skewed_df(spark).collect()
        ],
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.25


def test_running_totals_follow_sort_order_within_each_group(spark, either_size):
    df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS team", "id", "id % 5 AS amount"
    )
    expected = []
    for team in (None, *range(7)):
        team_rows = sorted(
            (row for row in df.collect() if row.team == team), key=lambda row: -row.id
        )
        totals = accumulate(row.amount for row in team_rows)
        expected += [
            (*row, row_number, total)
            for row_number, (row, total) in enumerate(zip(team_rows, totals), start=1)
        ]
    assert_same_rows(
        with_running_totals(
            materialize(df), ["team"], ["-id"], place="1", total="amount"
        ),
        expected,
    )


def test_running_totals_distribute_large_group_across_partitions(
    spark, nothing_is_small
):
    numbered_df = with_running_totals(
        materialize(spark.range(8000)), [], ["id"], place="1"
    ).where("place = id + 1")
    assert numbered_df.count() == 8000
    assert largest_partition_share(numbered_df) < 0.5


def test_replica_indices_are_contiguous_beyond_max_fan_out(spark):
    counts = [1, MAX_FAN_OUT, 2 * MAX_FAN_OUT + 1]
    replicated_df = replicate_rows(
        spark.createDataFrame([(n,) for n in counts], "n BIGINT"), "n", "copy"
    )
    assert_same_rows(
        replicated_df, [(n, copy_index) for n in counts for copy_index in range(n)]
    )


def test_key_range_filters_are_pushed_down_to_scan(spark, tmp_path):
    stored_df = write_table(
        spark.range(-1, 200).selectExpr(f"nullif(id, -1) * {KEY_RANGE_WIDTH} AS key"),
        str(tmp_path),
    )
    key_rows = [(None,), (0,), (0,), (7 * KEY_RANGE_WIDTH,), (5,)]
    filtered_df = filter_by_keys(
        stored_df, materialize(spark.createDataFrame(key_rows, "key BIGINT")), ["key"]
    )
    assert_same_rows(filtered_df, [(None,), (0,), (7 * KEY_RANGE_WIDTH,)])
    assert "PushedFilters: [Or(" in physical_plan(filtered_df)
    assert filter_by_keys(stored_df, materialize(stored_df), ["key"]).count() == 201


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_temporary_settings_are_thread_safe_and_unset_on_exit(spark):
    temp_key = "spark.funnelcast.borrowed"
    preset_key = "spark.sql.session.timeZone"

    def read_with_temp_settings(value):
        with borrowed_settings(spark, {temp_key: value, preset_key: "Asia/Tokyo"}):
            time.sleep(0.05)
            return spark.conf.get(temp_key), spark.conf.get(preset_key)

    results = run_concurrently(
        spark, *(partial(read_with_temp_settings, value) for value in "abc")
    )
    assert results == [(value, "Europe/Berlin") for value in "abc"]
    assert spark.conf.get(temp_key, None) is None


def test_build_session_preserves_active_session_config(spark):
    assert build_session() is spark
    assert spark.conf.get("spark.sql.session.timeZone") == "Europe/Berlin"
