"""Tests for fantasy scoring and league settings, using hand-computed expected results."""

import pytest

from rosterlab import plans
from rosterlab.operators import leagues, scoring
from rosterlab.operators.games import get_regular_season_lines
from tests.tables import frame, league, line, values, write_feeds

RULES = {
    "pass_yd": 0.04,
    "pass_td": 4,
    "pass_int": -2,
    "bonus_pass_yd_300": 3,
    "bonus_pass_yd_400": 2,
    "rush_yd": 0.1,
    "rec": 1,
    "rec_yd": 0.1,
    "bonus_rec_te": 0.5,
    "fum_lost": -2,
    "bonus_rec_yd_100": 3,
    "fgm": 3,
}


def make_leagues_with_rule_sets(spark, *rule_sets):
    raw_df = frame(
        spark,
        "leagues",
        [league(f"L{n}", 2, [], rules) for n, rules in enumerate(rule_sets)],
    )
    return leagues.with_rule_set(
        leagues.filter_valid_leagues(leagues.validate_leagues(raw_df, "nfl"))
    )


def points(spark, stat_lines, rules, without=()):
    games_df = get_regular_season_lines(frame(spark, "weekly_stats", stat_lines)).drop(
        *without
    )
    weights = scoring.replicate_by_position(
        leagues.rule_sets(make_leagues_with_rule_sets(spark, rules))
    )
    return dict(
        values(scoring.score_games(games_df, weights), "gsis_id", "fantasy_points")
    )


def test_bonuses_stack_and_nulls_propagate_only_from_scored_stats(spark):
    qb_stats = {"passing_tds": 3, "passing_interceptions": 1, "sack_fumbles_lost": 1}
    stat_lines = [
        line("400 yards", "QB", passing_yards=400, **qb_stats),
        line("299 yards", "QB", passing_yards=299),
        line("tight end", "TE", receptions=8, receiving_yards=110),
        line("receiver", "WR", receptions=8, receiving_yards=110),
        line("unpaid null", rushing_yards=50, carries=None),
        line("paid null", rushing_yards=None),
        line("kicker", "K", rushing_yards=10),
        line("playoff", rushing_yards=10, season_type="POST"),
    ]
    assert points(spark, stat_lines, RULES) == {
        "400 yards": 29.0,
        "299 yards": 11.96,
        "tight end": 23.0,
        "receiver": 19.0,
        "unpaid null": 5.0,
        "paid null": None,
    }


def test_offsetting_terms_sum_to_exactly_zero(spark):
    rules = {"rush_yd": 0.1, "rush_att": 0.2, "rush_fd": -0.3}
    stat_lines = [line("a", rushing_yards=1, carries=1, rushing_first_downs=1)]
    assert points(spark, stat_lines, rules) == {"a": 0.0}


def test_empty_rule_set_scores_zero_even_with_null_stats(spark):
    assert points(spark, [line("a", rushing_yards=None)], {}) == {"a": 0.0}


def test_rule_with_missing_column_is_skipped(spark):
    stat_lines = [line("a", rushing_yards=50, receptions=2)]
    assert points(spark, stat_lines, RULES, without=["rushing_yards"]) == {"a": 2.0}


def test_rule_set_id_ignores_float_noise_key_order_and_unused_rules(spark):
    base_rules = {"pass_yd": 0.04, "rec": 1.0}
    noisy_rules = {
        "rec": 1.0,
        "pass_yd": 0.03999999910593033,
        "rec_fd": None,
        "fum": 1,
        "rush_yd": -1e-9,
    }
    rule_set_ids = dict(
        values(
            make_leagues_with_rule_sets(
                spark, base_rules, noisy_rules, {"pass_yd": 0.04}
            ),
            "league_id",
            "rule_set",
        )
    )
    assert rule_set_ids["L0"] == rule_set_ids["L1"] != rule_set_ids["L2"]


def test_rule_set_id_collision_raises(spark):
    colliding_df = frame(
        spark, "rule_set BIGINT, weights ARRAY<DOUBLE>", [(1, [1.0]), (1, [2.0])]
    )
    with pytest.raises(Exception, match="share the id 1"):
        leagues.rule_sets(colliding_df).collect()


def test_all_rules_points_adds_passes_turnovers_and_bonuses_to_each_stat_line(
    spark, tmp_path
):
    stat_lines = [
        *[
            line("catcher", "WR", team=team, receptions=2, receiving_yards=100)
            for team in "AB"
        ],
        line("no first downs", "WR", receptions=1, rushing_first_downs=None),
        line("fumbler", rushing_first_downs=None),
        line("finder"),
        line("thrower", "QB"),
    ]
    player_ids = {row["player_id"] for row in stat_lines}
    rules = {
        "rec": 1,
        "rec_40p": 2,
        "pass_td_40p": 1,
        "bonus_rec_yd_100": 3,
        "bonus_fd_wr": 1,
    }
    rules |= {
        "fum": -1,
        "fum_rec": 2,
        "fum_rec_td": 6,
        "fum_ret_yd": 0.1,
        "pass_int_td": -3,
    }
    passes = [
        ("thrower", "catcher", 45, 1),
        (None, "catcher", 55, 0),
        ("thrower", None, None, 1),
    ]
    turnovers = [
        ("fumble", "fumbler", "finder", 5, 1),
        ("fumble", "fumbler", "fumbler", None, None),
        ("fumble", "fumbler", None, 70, 1),
        (None, "fumbler", "finder", 9, 0),
        ("interception", "thrower", None, 30, 1),
        ("interception", "thrower", None, 30, 0),
    ]
    input_dir = write_feeds(
        tmp_path,
        weekly_stats=stat_lines,
        completed_passes=[(n, 2025, 1, "REG", *play) for n, play in enumerate(passes)]
        * 2,
        turnover_plays=[(n, 2025, 1, "REG", *play) for n, play in enumerate(turnovers)]
        * 2,
        player_ids=[{"gsis_id": player_id} for player_id in player_ids],
        players=[(player_id, player_id, 2020, 2025) for player_id in player_ids],
        leagues=[league("L", 2, [], rules)],
        board_requests=[(1, "anyone", "2026", "L")],
    )
    scored_df = plans.all_rules_points(spark, input_dir)
    assert values(scored_df, "gsis_id", "fantasy_points", "total_points") == [
        *[("catcher", 2, 2 + 2 * 2 + 3)] * 2,
        ("finder", 0, 2 + 6 + 0.5),
        ("fumbler", 0, -3 + 2),
        ("no first downs", 1, None),
        ("thrower", 0, 1 - 3),
    ]
