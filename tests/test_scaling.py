"""Tests that plans for large and skewed data return complete results, distribute hot keys and avoid extra shuffles."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from cotaste.operators.recommendations import recommend, top_items, top_users_per_item
from cotaste.operators.scoring import Scorer
from cotaste.plans import lists
from cotaste.plans.workspace import Workspace
from cotaste.scaling.budgets import BROADCAST_BYTES_KEY
from cotaste.scaling.groups import with_group_values
from cotaste.scaling.joins import lookup_join, tiled_join
from cotaste.scaling.pairs import member_pairs
from cotaste.scaling.ranking import with_position
from cotaste.scaling.staging import (
    CHECKPOINT_DIR_KEY,
    get_run_dir,
    stage,
    staging_scope,
)
from cotaste.sources.filesystem import Location
from tests.support import rows, settings


def get_query_plan(df, capsys):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.explain()
    return capsys.readouterr().out


def get_largest_partition_share(df):
    sizes = [
        size
        for _, size in rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark, num_rows):
    """Create a DataFrame in which half the rows have key 0 and a few have a null key."""
    return spark.range(num_rows).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 31 > 0 THEN id % 97 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_large_table_matches_plain_join(cramped, capsys, how):
    facts_df = create_skewed_df(cramped, 1000)
    lookup_df = cramped.range(80).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup_join(facts_df, lookup_df, "key", how)
    assert re.search(
        "SortMergeJoin|ShuffledHashJoin", get_query_plan(joined_df, capsys)
    )
    assert "Union" in get_query_plan(joined_df, capsys)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


def test_tiled_join_matches_plain_join_and_distributes_hot_key(cramped):
    left_df = create_skewed_df(cramped, 300)
    right_df = create_skewed_df(cramped, 200).withColumnRenamed("id", "other")
    joined_df = tiled_join(left_df, right_df, "key")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert get_largest_partition_share(joined_df) < 0.4


def test_small_tiled_join_uses_default_parallelism_instead_of_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 200}):
        joined_df = tiled_join(
            create_skewed_df(spark, 300),
            create_skewed_df(spark, 200).withColumnRenamed("id", "other"),
            "key",
        )
        assert joined_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_member_pairs_of_skewed_group_are_complete_and_distributed(cramped):
    members_df = create_skewed_df(cramped, 300).dropna()
    pairs_df = member_pairs(members_df.union(members_df), "key", "id").selectExpr(
        "key", "a.id AS a", "b.id AS b"
    )
    assert rows(pairs_df) == rows(
        members_df.toDF("key", "a")
        .join(members_df.toDF("key", "b"), "key")
        .where("a < b")
    )
    assert get_largest_partition_share(pairs_df) < 0.4


def test_group_values_of_skewed_groups_match_window_aggregate(cramped):
    facts_df = create_skewed_df(cramped, 1000)
    expected_df = facts_df.selectExpr("*", "sum(id) OVER (PARTITION BY key)")
    assert rows(with_group_values(facts_df, "key", total="sum(id)")) == rows(
        expected_df
    )


def test_positions_are_contiguous_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_position(
            spark.range(1000).selectExpr("id * 37 % 1000 AS value"), "value"
        )
        assert rows(numbered_df) == [(value, value + 1) for value in range(1000)]


def test_scores_are_summed_filtered_and_ranked_after_a_single_shuffle(
    spark, sample_dir, capsys
):
    workspace = Workspace(spark, sample_dir)
    scores_df = Scorer.from_ratings(workspace.ratings).scores(
        workspace.ratings, seen=workspace.watches
    )
    plan = get_query_plan(top_items(scores_df), capsys)
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert plan.index("Generate posexplode") < plan.index(
        "Exchange hashpartitioning(user_id"
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert (
        "IsNotNull(user_id)" in plan
        and "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    )

    # Ranking per item needs a second shuffle, but a partial WindowGroupLimit restricts it to each task's top rows.
    per_item_plan = get_query_plan(top_users_per_item(scores_df), capsys)
    assert re.search(
        r"Exchange hashpartitioning\(item_id.*\n.*WindowGroupLimit .*Partial",
        per_item_plan,
    )


def test_stage_collects_metrics_and_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    text_df = session.range(0, 10, numPartitions=50).selectExpr(
        "id", "repeat('x', 1000) AS text"
    )
    staged = stage(text_df, keep="id < 4", last="max(id)")
    assert (staged.rows, staged.frame.count(), staged.measures) == (4, 4, {"last": 9})
    assert 4000 < staged.bytes < 4500
    assert all(
        Path(path.removeprefix("file:")).is_relative_to(tmp_path)
        for path in staged.frame.inputFiles()
    )
    staged.discard()
    assert not list(tmp_path.rglob("*.parquet"))


def test_stage_preserves_partition_count_and_metrics_cover_all_partitions(spark):
    staged = stage(spark.range(5000).repartition(100, "id"), total="sum(id)")
    assert (staged.rows, staged.measures["total"]) == (5000, sum(range(5000)))
    assert len(staged.frame.inputFiles()) == 100


def test_get_run_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_run_dir(cluster_session)


def test_scores_are_not_staged_when_titles_exceed_broadcast_threshold(
    spark, sample_dir
):
    workspace = Workspace(spark, sample_dir)
    with settings(spark, {BROADCAST_BYTES_KEY: 900}), staging_scope() as staged_tables:
        result_count = recommend(
            workspace.ratings, workspace.titles, workspace.watches
        ).count()
    assert max(staged.rows for staged in staged_tables) < result_count


def test_published_query_cleans_up_intermediate_tables(spark, odd_dir, tmp_path):
    run_dir = Location(spark, get_run_dir(spark))
    names_before = set(run_dir.names())
    assert lists.top_recommendations(spark, odd_dir, str(tmp_path)).count() > 0
    assert set(run_dir.names()) == names_before
