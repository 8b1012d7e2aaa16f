"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from rosterlab import plans
from rosterlab.operators import games, scoring
from rosterlab.sources.feeds import Feeds, filter_seasons
from tests.tables import line, values, write_feeds


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_season_aggregation_uses_predicate_pushdown_column_pruning_and_partial_sums(
    spark, data_dir, plan_of
):
    stats_df = filter_seasons(Feeds(spark, data_dir)["weekly_stats"], 2025)
    plan = plan_of(scoring.aggregate_lines(stats_df, scoring.SEASON_GRAIN))
    assert "EqualTo(season,2025)" in plan and "EqualTo(season_type,REG)" in plan
    assert "loaded_at" not in plan and "opponent_team" not in plan
    assert plan.count(") Exchange") == 1
    assert plan.index("partial_sum") < plan.index(") Exchange")


def test_deduplication_applies_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(games.get_latest_lines(Feeds(spark, data_dir)["weekly_stats"]))
    assert plan.index(") WindowGroupLimit") < plan.index(") Exchange")


@pytest.mark.parametrize("job", ["available_cliffs", "draft_session_replay"])
def test_plans_avoid_nested_loop_joins_and_single_partition_bottlenecks(
    spark, data_dir, plan_of, monkeypatch, job
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    physical_plans = []

    def recording_checkpoint(df):
        physical_plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", recording_checkpoint)
    physical_plans.append(plan_of(getattr(plans, job)(spark, data_dir)))
    assert len(physical_plans) > 1
    for node in ("CartesianProduct", "NestedLoopJoin", "Python"):
        assert not any(node in plan for plan in physical_plans), node
    # A single-partition exchange may only receive one partial sum from each upstream task.
    for exchange_input in re.findall(
        r"Input (.*)\nArguments: SinglePartition", "".join(physical_plans)
    ):
        assert re.fullmatch(r"\[1\]: \[sum#\d+L\]", exchange_input)
    # collect_list is only used after each pool has been filtered to its top few players.
    collect_list_calls = [
        call
        for plan in physical_plans
        for call in re.findall(r"collect_list\(\w*.\w*", plan)
    ]
    assert set(collect_list_calls) == {"collect_list(struct(place"}


def test_points_and_features_share_one_feed_scan(spark, data_dir, monkeypatch):
    dataframe_class = type(spark.range(0))
    original_checkpoint, files_read = dataframe_class.checkpoint, []
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: files_read.extend(df.inputFiles()) or original_checkpoint(df),
    )
    files_read += plans.training_table(spark, data_dir).inputFiles()
    assert sum("weekly_stats" in path for path in files_read) == 1


def test_replacement_levels_score_each_player_once(
    spark, data_dir, plan_of, monkeypatch
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    physical_plans = []
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: physical_plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.replacement_levels(spark, data_dir)
    # The only union in this plan builds the pools from fully and partially aggregated players.
    assert (
        "pool_size" in physical_plans[-1] and physical_plans[-1].count(") Union") == 1
    )


def test_landed_table_scan_prunes_season_partitions(spark, tmp_path, plan_of):
    input_dir = write_feeds(
        tmp_path, weekly_stats=[line("a", season=2024), line("b", season=2025)]
    )
    plans.weekly_stats_extract(spark, input_dir, output=f"{tmp_path}/out")
    stats_df = filter_seasons(Feeds(spark, f"{tmp_path}/out")["weekly_stats"], 2025)
    assert re.search(r"PartitionFilters: .*season#\d+ = 2025", plan_of(stats_df))
    assert values(stats_df, "player_id") == [("b",)]
