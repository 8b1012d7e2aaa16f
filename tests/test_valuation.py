"""Tests for replacement levels, VOR and cliffs, using a small pool with hand-computed results."""

import logging

import pytest

from rosterlab import Settings, plans
from rosterlab.operators.boards import CLIFF_COLUMNS, BoardQuery, find_cliffs
from rosterlab.operators.ranking import numbered
from rosterlab.plans.run import Run
from tests.tables import frame, league, line, values, write_feeds

YARDS = {"A": [20, 24], "B": [18, 16, None], "C": [12, 12], "D": [10, 12], "E": [40]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("pool"),
        weekly_stats=[
            line(name, season=season, week=week, rushing_yards=yards and yards * factor)
            for season, factor in ((2025, 1), (2024, 3))
            for name, weekly_yards in YARDS.items()
            for week, yards in enumerate(weekly_yards)
        ],
        player_ids=[{"gsis_id": name} for name in YARDS],
        players=[(name, name, 2020, 2025) for name in YARDS],
        leagues=[
            league("one", 2, ["RB", "FLEX"], {"rush_yd": 1}),
            league("doubled", 2, ["RB"], {"rush_yd": 2}),
            league("no starters", 2, ["BN"], {"rush_yd": 1}),
            league("short", 2, ["RB", "RB"], {"rush_yd": 1}),
        ],
        board_requests=[(1, "anyone", "2026", "one")],
    )


@pytest.fixture(scope="module")
def valuation(spark, folder):
    run = Run(spark, folder, Settings())
    return run.valuation(run.usable_leagues)


def board(valuation, league_id, *columns):
    return values(
        valuation.boards().filter(f"league_id = '{league_id}'"), "gsis_id", *columns
    )


def test_vor_is_points_per_game_above_best_non_starter(valuation):
    assert board(valuation, "one", "n_games", "fantasy_ppg", "vor") == [
        ("A", 2, 22, 10),
        ("B", 2, 17, 5),
        ("C", 2, 12, 0),
        ("D", 2, 11, -1),
    ]


def test_doubling_scoring_weights_doubles_vor(valuation):
    assert board(valuation, "doubled", "vor") == board(valuation, "one", "2 * vor")


def test_vor_is_non_positive_without_starters(valuation):
    assert board(valuation, "no starters", "vor") == [
        ("A", 0),
        ("B", -5),
        ("C", -10),
        ("D", -11),
    ]


def test_position_with_too_few_players_is_reported_and_has_no_board(valuation):
    short_positions_df = valuation.short_positions().filter("position = 'RB'")
    assert values(short_positions_df) == [("short", 2025, "RB", 5, 4)]
    assert board(valuation, "short") == []


def test_cliff_ties_resolve_to_earliest_rank(valuation):
    leaders_df = valuation.leaders(30).filter("league_id = 'one'")
    cliffs_df = find_cliffs(leaders_df, ["position"], "position_rank", "vor")
    assert values(cliffs_df, *CLIFF_COLUMNS) == [("RB", 1, 5, 1, "A", "B")]


def test_pick_updates_cliff_but_preserves_position_rank(spark, valuation):
    drafted_df = frame(
        spark, "league_id STRING, gsis_id STRING", [("one", "B"), ("doubled", "A")]
    )
    available_df = valuation.best_left(drafted_df, 2).filter("league_id = 'one'")
    assert values(available_df, "gsis_id", "position_rank", "available_rank") == [
        ("A", 1, 1),
        ("C", 3, 2),
    ]
    cliffs_df = find_cliffs(available_df, ["position"], "available_rank", "vor")
    assert values(cliffs_df, *CLIFF_COLUMNS) == [("RB", 1, 10, 1, "A", "C")]


def test_cliffs_round_half_up_and_skip_single_player_positions(spark):
    rows = [("QB", 1, "a", 10.00015), ("QB", 2, "b", 10.0), ("TE", 1, "c", 1.0)]
    leaders_df = frame(
        spark, "position STRING, place INT, display_name STRING, vor DOUBLE", rows
    )
    cliffs_df = find_cliffs(leaders_df, ["position"], "place", "vor")
    assert values(cliffs_df, "position", "cliff_size") == [("QB", 0.0002)]


def test_board_query_sorts_null_expected_values_last(valuation):
    score_exprs = ["IF(gsis_id = 'A', NULL, -vor) AS ex_value", "NULL AS boom_prob"]
    scored_df = (
        valuation.leaders(30).filter("league_id = 'one'").selectExpr("*", *score_exprs)
    )

    def query_names(*query_args) -> str:
        result_df = BoardQuery(*query_args).answer(scored_df)
        return "".join(
            name for _, name in values(result_df, "list_rank", "display_name")
        )

    assert query_names("rb", 9, "ex_value") == "DCBA"
    assert query_names("all", 2, "vor") == "AB"
    assert query_names("all", 2, "vor", " c ") == "C"
    assert query_names("all", 2, "vor", "'%") == ""
    assert query_names("QB", 2, "vor") == query_names("RB", 0, "vor") == ""


@pytest.mark.parametrize(
    "query", [("K", 5, "vor"), ("RB", -1, "vor"), ("RB", 5, "VOR")]
)
def test_rejects_invalid_board_query(query):
    with pytest.raises(ValueError):
        BoardQuery(*query)


def test_player_vor_uses_configured_season_and_logs_short_positions(
    spark, folder, caplog
):
    with caplog.at_level(logging.WARNING, "rosterlab"):
        prior_season_df = plans.player_vor(spark, folder, Settings(season=2024))
    assert values(prior_season_df, "gsis_id", "vor") == [
        ("A", 30),
        ("B", 15),
        ("C", 0),
        ("D", -3),
    ]
    assert "short_positions (3), stored in" in caplog.text


def test_player_games_accepts_single_multiple_or_all_seasons(spark, folder):
    counts = [
        plans.player_games(spark, folder, s).count() for s in (2024, [2023, 2025], None)
    ]
    assert counts == [10, 10, 20]


def test_non_starters_fill_most_restrictive_open_flex_slot(spark, tmp_path):
    yards_by_position = {
        "QB": [30, 29, 1],
        "RB": [20, 19, 18],
        "WR": [10, 8, 2],
        "TE": [9, 3, 2],
    }
    players = {
        f"{pos}{n}": (pos, n) for pos, yards in yards_by_position.items() for n in yards
    }
    league_slots = {
        "all": ["SUPER_FLEX", "FLEX", "REC_FLEX"],
        "flex": ["FLEX"],
        "rec": ["REC_FLEX"],
    }
    data_dir = write_feeds(
        tmp_path,
        weekly_stats=[
            line(name, pos, rushing_yards=n) for name, (pos, n) in players.items()
        ]
        * 2,
        player_ids=[{"gsis_id": name} for name in players],
        players=[(name, name, 2020, 2025) for name in players],
        leagues=[
            league(name, 2, slots, {"rush_yd": 1})
            for name, slots in league_slots.items()
        ],
    )
    levels_df = plans.flex_replacement_levels(spark, data_dir).filter(
        "flex_starters > 0"
    )
    assert values(
        levels_df, "league_id", "position", "flex_starters", "flex_replacement_ppg"
    ) == [
        ("all", "QB", 2, 1),
        ("all", "RB", 2, 18),
        ("all", "TE", 1, 3),
        ("all", "WR", 1, 8),
        ("flex", "RB", 2, 18),
        ("rec", "TE", 1, 3),
        ("rec", "WR", 1, 8),
    ]


def test_only_deep_league_pool_is_fully_ranked(cramped, tmp_path, monkeypatch):
    names = [f"{pos}{n}" for pos in ("RB", "WR") for n in range(30)]
    ranked_row_counts = []
    data_dir = write_feeds(
        tmp_path,
        weekly_stats=[
            line(name, name[:2], rushing_yards=int(name[2:])) for name in names
        ]
        * 2,
        player_ids=[{"gsis_id": name} for name in names],
        players=[(name, name, 2020, 2025) for name in names],
        leagues=[
            league("deep", 25, ["RB"], {"rush_yd": 1}),
            league("usual", 2, ["RB"], {"rush_yd": 2}),
        ],
    )
    monkeypatch.setattr(
        "rosterlab.operators.valuation.numbered",
        lambda df, *args: ranked_row_counts.append(df.count()) or numbered(df, *args),
    )
    levels_df = plans.replacement_levels(cramped, data_dir).filter("position = 'RB'")
    assert values(levels_df, "league_id", "replacement_ppg") == [
        ("deep", 4),
        ("usual", 54),
    ]
    assert ranked_row_counts == [30]
