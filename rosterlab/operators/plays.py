"""Use play-by-play data to reconcile the weekly feed and score the rules it cannot support."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rosterlab.functions.rules import (
    MILLION,
    SCORING_RULES,
    all_amounts_known,
    sum_known_points,
    weight_vector,
)
from rosterlab.functions.statistics import statistic_for_position, threshold_indicator
from rosterlab.functions.text import to_sql_literals
from rosterlab.operators import scoring
from rosterlab.operators.games import LINE_KEY, get_latest_lines, with_derived_stats
from rosterlab.operators.joins import lookup
from rosterlab.operators.leagues import get_rule_weights
from rosterlab.session import choose_partition_count

_PASSER = "passer_player_id"
_RECEIVER = "receiver_player_id"

# Rules scored per completed pass: rule -> (credited player column, condition).
PLAY_RULES = {
    "pass_cmp_40p": (_PASSER, "yards_gained >= 40"),
    "pass_td_40p": (_PASSER, "yards_gained >= 40 AND touchdown = 1"),
    "pass_td_50p": (_PASSER, "yards_gained >= 50 AND touchdown = 1"),
    "rec_0_4": (_RECEIVER, "yards_gained BETWEEN 0 AND 4"),
    "rec_5_9": (_RECEIVER, "yards_gained BETWEEN 5 AND 9"),
    "rec_10_19": (_RECEIVER, "yards_gained BETWEEN 10 AND 19"),
    "rec_20_29": (_RECEIVER, "yards_gained BETWEEN 20 AND 29"),
    "rec_30_39": (_RECEIVER, "yards_gained BETWEEN 30 AND 39"),
    "rec_40p": (_RECEIVER, "yards_gained >= 40"),
    "rec_td_40p": (_RECEIVER, "yards_gained >= 40 AND touchdown = 1"),
    "rec_td_50p": (_RECEIVER, "yards_gained >= 50 AND touchdown = 1"),
}

_FIRST_DOWNS = "passing_first_downs + rushing_first_downs + receiving_first_downs"

# Rules outside the base set that need only a weekly stat line: rule -> amount expression.
LINE_RULES = {
    "bonus_fd_qb": statistic_for_position("QB", _FIRST_DOWNS),
    "bonus_fd_rb": statistic_for_position("RB", _FIRST_DOWNS),
    "bonus_fd_wr": statistic_for_position("WR", _FIRST_DOWNS),
    "bonus_fd_te": statistic_for_position("TE", _FIRST_DOWNS),
    "bonus_rec_yd_100": threshold_indicator("receiving_yards", 100),
    "bonus_rec_yd_200": threshold_indicator("receiving_yards", 200),
    "bonus_rush_rec_yd_100": threshold_indicator(
        "rushing_yards + receiving_yards", 100
    ),
    "bonus_rush_rec_yd_200": threshold_indicator(
        "rushing_yards + receiving_yards", 200
    ),
}

# Rules scored per fumble or interception: rule -> (credited player column, amount expression).
TURNOVER_RULES = {
    "pass_int_td": ("player_id", "kind = 'interception' AND touchdown = 1"),
    "fum": ("player_id", "kind = 'fumble'"),
    "fum_rec": ("recovered_by", "kind = 'fumble'"),
    "fum_rec_td": ("recovered_by", "kind = 'fumble' AND touchdown = 1"),
    "fum_ret_yd": ("recovered_by", "IF(kind = 'fumble', return_yards, 0)"),
}

_RECONCILED_COLUMNS = (
    "carries",
    "rushing_yards",
    "targets",
    "receptions",
    "receiving_yards",
)
_TEAM_GAME_KEY = ["season", "week", "team"]
_PLAYER_WEEK_KEY = ["season", "week", "gsis_id"]


def _deduplicate_plays(plays: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate plays, selecting only the key columns and `columns` before the shuffle."""
    projected = plays.selectExpr(
        "game_id", "play_id", "season", "week", "posteam AS team", *columns
    )
    return projected.distinct()


def aggregate_plays_to_lines(plays: DataFrame) -> DataFrame:
    """Aggregate plays into a rushing and receiving stat line per player, game and team."""
    attributed_plays = _deduplicate_plays(
        plays.filter("play_type IN ('run', 'pass') AND posteam IS NOT NULL"),
        "play_type = 'run' AS is_run",
        "play_type = 'pass' AND complete_pass <=> 1 AS is_catch",
        f"IF(play_type = 'run', rusher_player_id, {_RECEIVER}) AS player_id",
        "coalesce(yards_gained, 0) AS yards",
    )
    return (
        attributed_plays.filter("player_id IS NOT NULL")
        .groupBy(*LINE_KEY)
        .agg(
            expr("count_if(is_run) AS carries"),
            expr("sum(IF(is_run, yards, 0)) AS rushing_yards"),
            expr("count_if(NOT is_run) AS targets"),
            expr("count_if(is_catch) AS receptions"),
            expr("sum(IF(is_catch, yards, 0)) AS receiving_yards"),
        )
    )


def reconcile_lines(plays: DataFrame, weekly_stats: DataFrame) -> DataFrame:
    """Compare play totals with the corrected feed, adding a `status`: match, differs or no_line."""
    covered_lines = lookup(
        weekly_stats, _get_covered_games(plays), _TEAM_GAME_KEY, "left_semi"
    )
    stats_expr = (
        f"array({', '.join(f'bigint({name})' for name in _RECONCILED_COLUMNS)})"
    )
    feed_lines = get_latest_lines(covered_lines).selectExpr(
        *LINE_KEY, f"{stats_expr} AS delivered"
    )
    status_expr = f"""CASE WHEN delivered IS NULL THEN 'no_line'
                      WHEN delivered = {stats_expr} THEN 'match'
                      ELSE 'differs' END AS status"""
    joined = aggregate_plays_to_lines(plays).join(feed_lines, list(LINE_KEY), "left")
    return joined.selectExpr("* EXCEPT (delivered)", status_expr)


def _get_covered_games(plays: DataFrame) -> DataFrame:
    return plays.selectExpr("season", "week", "posteam AS team").distinct()


def extract_play_bonuses(plays: DataFrame) -> DataFrame:
    """Return the credited `gsis_id` for each regular-season completion and matching play rule."""
    completions = _deduplicate_plays(
        plays.filter(
            "season_type = 'REG' AND play_type = 'pass' AND complete_pass = 1"
        ),
        _PASSER,
        _RECEIVER,
        "yards_gained",
        "touchdown",
    )
    stack_args = ", ".join(
        f"'{rule}', IF({condition}, {player_col}, NULL)"
        for rule, (player_col, condition) in PLAY_RULES.items()
    )
    return completions.selectExpr(
        *_TEAM_GAME_KEY, f"stack({len(PLAY_RULES)}, {stack_args}) AS (rule, gsis_id)"
    ).filter("gsis_id IS NOT NULL")


def compute_bonus_points(plays: DataFrame, leagues: DataFrame) -> DataFrame:
    """Count and score play bonuses with a non-zero weight per usable league, season and player."""
    bonus_weights = (
        get_rule_weights(leagues)
        .filter(f"weight != 0 AND rule IN ({to_sql_literals(PLAY_RULES)})")
        .selectExpr("league_id", "rule", f"rint(weight * {MILLION}) AS microweight")
    )
    return (
        lookup(
            extract_play_bonuses(plays).groupBy("season", "gsis_id", "rule").count(),
            bonus_weights,
            ["rule"],
        )
        .groupBy("league_id", "season", "gsis_id")
        .agg(
            expr("sum(count) AS n_awards"),
            expr(f"sum(count * microweight) / {MILLION} AS points"),
        )
    )


def aggregate_weekly_credits(passes: DataFrame, turnovers: DataFrame) -> DataFrame:
    """Sum each play and turnover rule into an `n_` column per regular-season week and `gsis_id`."""
    credits = _extract_play_credits(passes, PLAY_RULES).unionByName(
        _extract_play_credits(turnovers, TURNOVER_RULES), allowMissingColumns=True
    )
    sum_exprs = (
        F.sum(rule).alias(f"n_{rule}") for rule in (*PLAY_RULES, *TURNOVER_RULES)
    )
    return credits.groupBy(*_PLAYER_WEEK_KEY).agg(*sum_exprs)


def _extract_play_credits(
    plays: DataFrame, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per distinct play and player involved, with their credit for each rule."""
    player_cols = list(dict.fromkeys(player_col for player_col, _ in rules.values()))
    credit_exprs = [
        f"IF({player_col} = gsis_id, bigint({amount}), 0) AS {rule}"
        for rule, (player_col, amount) in rules.items()
    ]
    # Partitioning by week and first player co-locates duplicates and lets most credits be
    # pre-aggregated in the same task.
    return (
        plays.filter("season_type = 'REG'")
        .repartition(
            choose_partition_count(plays.sparkSession, plays.count()),
            "season",
            "week",
            player_cols[0],
        )
        .distinct()
        .selectExpr(
            "*", f"explode(array_distinct(array({', '.join(player_cols)}))) AS gsis_id"
        )
        .filter("gsis_id IS NOT NULL")
        .selectExpr(*_PLAYER_WEEK_KEY, *credit_exprs)
    )


def score_with_all_rules(
    games: DataFrame, credits: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Score games for usable leagues: `fantasy_points` (base rules) and `total_points` (all rules).

    Each game receives all of its player's credits for that week from `aggregate_weekly_credits`.
    Points are null if the league scores a statistic that is null in the game's stat line.
    """
    extra_rules = LINE_RULES | {
        rule: f"coalesce(n_{rule}, 0)" for rule in PLAY_RULES | TURNOVER_RULES
    }
    all_rules = SCORING_RULES | extra_rules
    # There are about as many credits as games, so use a sort-merge join that reuses the
    # partitioning of the aggregated credits.
    games_with_credits = games.join(credits.hint("merge"), _PLAYER_WEEK_KEY, "left")
    amounts = scoring.select_scoring_stats(
        with_derived_stats(games_with_credits), all_rules
    )
    weights = leagues.selectExpr("league_id", f"{weight_vector(all_rules)} AS weights")
    return (
        scoring.replicate_by_position(weights, all_rules)
        .join_to(amounts.selectExpr(scoring.PROJECTION_BARRIER), ["position"])
        .selectExpr(
            "*",
            f"{sum_known_points(SCORING_RULES)} AS base",
            f"{sum_known_points(extra_rules)} AS further",
        )
        .selectExpr(
            "league_id",
            *scoring.GAME_KEY,
            f"IF({all_amounts_known(SCORING_RULES)}, base / {MILLION}, NULL) AS fantasy_points",
            f"IF({all_amounts_known(all_rules)}, (base + further) / {MILLION}, NULL) AS total_points",
        )
    )
