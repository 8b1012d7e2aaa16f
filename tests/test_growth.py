"""Scalability tests: jobs must limit broadcasts, shuffles and checkpoints of large tables."""

import json
import re

import pytest

from rosterlab import Settings, plans
from rosterlab.operators import mock_drafts, sessions, shared_models
from rosterlab.plans import ingest
from rosterlab.session import MAX_BROADCAST_BYTES, MAX_TASK_ROWS, configure_session
from rosterlab.sources.board_files import BOARD_SCHEMA
from rosterlab.sources.feeds import Feeds
from rosterlab.sources.schemas import to_ddl
from rosterlab.sources.stored import StoredTable
from tests import brute_force
from tests.expected import Expected, assert_same_rows, to_tuples
from tests.tables import frame, league, line, values, write_feeds

N_PLAYERS, N_TEAMS, SQUAD = 600, 12, 10
SETTINGS = Settings(history=(2023, 2024, 2025))


class JobTrace:
    """Record a job's query plans and its checkpointed intermediate DataFrames."""

    def __init__(self) -> None:
        self.plans, self.stored = [], []

    def add(self, df):
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        self.plans.append(explain(df._jdf.queryExecution(), "formatted"))
        return df

    def count(self, node_type: str, *columns: str) -> int:
        """Count the plan nodes of `node_type` whose input includes all of `columns`."""
        inputs = re.findall(rf"\) {node_type}\nInput(.*)", "".join(self.plans))
        return sum(
            set(columns) <= set(re.findall(r"(\w+)#", node_input))
            for node_input in inputs
        )


@pytest.fixture
def steps(spark, monkeypatch) -> JobTrace:
    trace = JobTrace()
    dataframe_class = type(spark.range(0))
    checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(trace.add(df))
        trace.stored.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    return trace


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a session that treats the player pools as large and cannot broadcast the crosswalk."""
    session = configure_session(spark.newSession())
    session.conf.set(MAX_TASK_ROWS, "4000")
    session.conf.set(MAX_BROADCAST_BYTES, "20000")
    return session


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write feeds for running backs and receivers whose 2025 points decrease with player ID."""
    ids = [f"p{n:03d}" for n in range(N_PLAYERS)]
    stat_lines = [
        line(
            name,
            pos,
            season=season,
            week=week,
            rushing_yards=yards,
            carries=1 + n % 7,
            targets=2,
        )
        for n, name in enumerate(ids)
        for pos in (["RB", "WR"] if n % 50 == 49 else ["WR" if n % 2 else "RB"])
        for season, yards in (
            (2023, n * 37 % 101),
            (2024, n * 53 % 103),
            (2025, N_PLAYERS - n),
        )
        for week in range(1, 7)
    ]
    rostered = ids[: N_TEAMS * SQUAD]
    teams = [{"roster_id": n, "players": rostered[n::N_TEAMS]} for n in range(N_TEAMS)]
    return write_feeds(
        tmp_path_factory.mktemp("growth"),
        weekly_stats=stat_lines,
        player_ids=[
            {"gsis_id": name, "sleeper_id": name, "pfr_id": name} for name in ids
        ],
        players=[(name, name, 2010 + n % 9, 2025) for n, name in enumerate(ids)],
        snap_counts=[
            (name, season, 1, "REG", n % 10 / 10)
            for n, name in enumerate(ids)
            for season in (2023, 2024, 2025)
        ],
        leagues=[
            league(f"L{size}", size, ["RB", "WR"], {"rush_yd": 1}) for size in (2, 3, 4)
        ],
        board_requests=[(1, "anyone", "2026", "L2")],
        api_responses=[(1, "L2", "rosters", 0, 200, json.dumps(teams))],
        session_commands=[
            (1, 1, "L2", 0, "drafted", "p000"),
            (1, 2, "L2", 0, "drafted", "p400"),
            (1, 3, "L2", 0, "board", None, "ALL", 2),
        ],
    )


def test_free_agents_avoid_roster_broadcast_and_full_ranking(spark, folder, steps):
    free_agents_df = steps.add(plans.best_free_agents(spark, folder))
    assert values(free_agents_df, "gsis_id", "position_rank") == [
        ("p120", 63),
        ("p121", 61),
    ]
    assert steps.count("BroadcastExchange", "sleeper_id") == 0
    ranked_counts = [df.count() for df in steps.stored if "position_rank" in df.columns]
    assert ranked_counts == [2 * (N_TEAMS * SQUAD + 1)]


def test_training_examples_are_not_shuffled_per_model(
    narrow, folder, steps, monkeypatch
):
    monkeypatch.setattr(shared_models, "_BLOCK_EXAMPLES", 100)
    monkeypatch.setattr(shared_models, "_BUNDLE_MODELS", 2)
    models = values(plans.boom_models_all_leagues(narrow, folder, SETTINGS))
    assert steps.count("Exchange", "league_id", "td_per_game") == 0
    assert steps.count("Exchange", "rule_set", "ppg_n") == 0
    assert not any("fantasy_ppg" in df.columns for df in steps.stored)
    assert len(models) == 6
    requested_models = values(plans.boom_models(narrow, folder, SETTINGS))
    assert_same_rows(models[:2], requested_models, tolerance=1e-7)


def test_trades_do_not_broadcast_rosters_or_checkpoint_offers_per_team(
    spark, folder, steps
):
    assert steps.add(plans.trade_candidates(spark, folder)).count() > 0
    assert steps.count("BroadcastExchange", "sleeper_id") == 0
    roster_dfs = [
        df for df in steps.stored if {"roster", "roster_id"} & set(df.columns)
    ]
    assert max(df.count() for df in roster_dfs) == N_TEAMS * SQUAD


def test_lineups_avoid_roster_broadcast_and_shuffle_values_once(spark, folder, steps):
    lineups_df = steps.add(plans.roster_values(spark, folder))
    assert values(lineups_df, "roster_id", "n_valued", "lineup_ppg")[0] == (
        0,
        SQUAD,
        N_PLAYERS,
    )
    assert steps.count("BroadcastExchange", "sleeper_id") == 0
    assert steps.count("Exchange", "roster_id", "vor") == 1


def test_mock_drafts_rank_only_draftable_players(narrow, folder, monkeypatch):
    running, ranked_counts = mock_drafts.running, []

    def running_spy(df, *args, **kwargs):
        ranked_counts.append(df.count())
        return running(df, *args, **kwargs)

    monkeypatch.setattr(mock_drafts, "running", running_spy)
    drafts = plans.draft_strategy_backtest(narrow, folder, SETTINGS).toArrow()

    expected = Expected(folder)
    expected.replace_input(
        "board_requests", expected.table("leagues").select(["league_id"])
    )
    expected_rows = brute_force.mock_drafts(
        expected.frame("season_values"), expected.frame("ranked_ppg")
    )
    assert_same_rows(to_tuples(drafts), expected_rows)
    assert 0 < sum(ranked_counts) < N_PLAYERS / 4


def test_all_rules_points_shuffles_stats_once_without_checkpointing_rule_counts(
    narrow, folder, steps
):
    points_df = steps.add(plans.all_rules_points(narrow, folder))
    assert_same_rows(
        to_tuples(points_df.toArrow()),
        to_tuples(Expected(folder).table("all_rules_points")),
    )
    assert steps.count("Exchange", "rushing_yards") == 1
    assert steps.count("Exchange", "over_100_rushing_yards") == 0
    assert not any("n_fum" in df.columns for df in steps.stored)


@pytest.mark.parametrize("n_versions, n_shuffles", [(2, 1), (25, 2)])
def test_merge_shuffles_stats_once_unless_duplicates_exceed_task_limit(
    narrow, tmp_path, monkeypatch, n_versions, n_shuffles
):
    write_trace = JobTrace()
    replace_partitions = StoredTable.replace_partitions
    monkeypatch.setattr(
        StoredTable,
        "replace_partitions",
        lambda table, df, *args: replace_partitions(table, write_trace.add(df), *args),
    )
    stat_lines = [line("a", carries=n, loaded_at=n) for n in range(n_versions)] + [
        line("b", week=2)
    ]
    merged_df = ingest.merge_delivery(
        frame(narrow, "weekly_stats", stat_lines * 200), str(tmp_path)
    )
    assert values(merged_df, "player_id", "carries") == [
        ("a", n_versions - 1),
        ("b", 0),
    ]
    assert write_trace.count("Exchange", "carries") == n_shuffles


def test_percentiles_range_partition_by_season_and_position_before_sketching(
    narrow, folder, steps
):
    estimates_df = plans.approx_points_percentiles(narrow, folder).filter(
        "season = 2025"
    )
    assert values(estimates_df, "position", "n_games") == [
        ("RB", 312 * 6),
        ("WR", 300 * 6),
    ]
    assert steps.count("Exchange", "rushing_yards") == 1
    assert steps.count("Exchange", "rushing_yards", "gsis_id") == 0
    assert re.search(
        r"rangepartitioning\(season#\d+ ASC NULLS FIRST, position#", steps.plans[-1]
    )


def test_player_games_shuffles_raw_stats_once_without_checkpointing(
    cramped, folder, steps
):
    games_df = steps.add(plans.player_games(cramped, folder))
    assert values(games_df, "count(*)", "max(over_200_rushing_yards)") == [
        (612 * 18, 1)
    ]
    assert steps.count("Exchange", "rushing_yards") == 1
    assert steps.count("Exchange", "over_200_rushing_yards") == 0
    assert steps.stored == []


def test_rolling_points_shuffles_weeks_once_before_league_fan_out(
    narrow, folder, steps
):
    rolling_df = steps.add(plans.rolling_points(narrow, folder))
    assert_same_rows(
        to_tuples(rolling_df.toArrow()),
        to_tuples(Expected(folder).table("rolling_points")),
    )
    assert steps.count("Exchange", "week") == 1
    assert steps.count("Exchange", "week", "league_id") == 0


def test_session_replay_prunes_rankings_to_max_reachable_rank(narrow, folder, steps):
    rows = [
        ("L2", f"p{n:03d}", f"p{n:03d}", "RB", 1, 2, 0, -n) for n in range(N_PLAYERS)
    ]
    commands_df = sessions.normalize_commands(Feeds(narrow, folder)["session_commands"])
    result_df = sessions.SessionReplay(
        commands_df, frame(narrow, to_ddl(BOARD_SCHEMA), rows)
    ).board_answers(15)
    assert values(result_df, "list_rank", "position_rank") == [(1, 2), (2, 3)]
    (rankings_df,) = [df for df in steps.stored if {"place", "vor"} <= set(df.columns)]
    assert values(rankings_df, "count(*)", "max(place)") == [(4 * 4, 4)]


def test_fingerprints_are_exact_sums_without_per_row_decimal_casts(
    spark, folder, tmp_path, steps
):
    stats_df = Feeds(spark, folder)["weekly_stats"].filter("season = 2025 AND week = 1")
    ingest.merge_delivery(stats_df, str(tmp_path))
    hash_args = ", ".join(
        [*stats_df.columns, *(f"isnull({name})" for name in stats_df.columns)]
    )
    total = sum(value for (value,) in values(stats_df, f"xxhash64({hash_args})"))
    weeks_df = StoredTable(spark, f"{tmp_path}/current_stats/merged_weeks").read()
    assert values(weeks_df, "fingerprint") == [(total,)]
    assert "sum(cast(xxhash64" not in "".join(steps.plans)
