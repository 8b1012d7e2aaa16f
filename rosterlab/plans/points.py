"""Jobs that score games under the requested leagues' own rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlab.functions.statistics import RAW_STATISTICS, get_unavailable_statistics
from rosterlab.operators import plays, scoring
from rosterlab.operators.joins import lookup
from rosterlab.operators.leagues import rule_sets, with_rule_set
from rosterlab.plans.run import Run
from rosterlab.session import run_concurrently
from rosterlab.settings import DEFAULTS, Settings
from rosterlab.sources.feeds import DataDir
from rosterlab.sources.scratch import materialize


def _load_sums_and_weights(run: Run, grain: Sequence[str], lines: DataFrame) -> list:
    return run_concurrently(
        run.spark, lambda: run.line_sums(grain, lines), run.league_weights
    )


def game_points(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every game at a valued position for each requested league.

    Stat columns are optional in the feed. Rules that depend on a missing column are skipped.
    """
    run = Run(spark, data_dir, settings)
    lines = run.feeds.table("weekly_stats", optional=RAW_STATISTICS)
    missing_columns = [name for name in RAW_STATISTICS if name not in lines.columns]
    padded_lines = lines.selectExpr(
        "*", *(f"int(NULL) AS {name}" for name in missing_columns)
    )
    games, weights = run_concurrently(
        spark, lambda: run.valued_games(padded_lines), run.league_weights
    )
    scored = scoring.score_games(
        games.drop(*get_unavailable_statistics(missing_columns)), weights
    )
    return scored.select("league_id", *scoring.GAME_KEY, "fantasy_points")


def player_ppg(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each player's points per scored game, by requested league, season and position."""
    run = Run(spark, data_dir, settings)
    sums, league_dim = run.sums_and_leagues(
        run.requested_leagues, run.feeds["weekly_stats"]
    )
    leagues = league_dim.rows.select("league_id", "rule_set")
    return lookup(run.pools(sums, league_dim), leagues, ["rule_set"]).select(
        "league_id",
        "season",
        "gsis_id",
        "display_name",
        "position",
        "fantasy_ppg",
        "n_games",
    )


def points_by_rule(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each position's points by scoring rule for each requested league."""
    run = Run(spark, data_dir, settings)
    lines = run.feeds["weekly_stats"]
    return scoring.compute_points_by_rule(
        *_load_sums_and_weights(run, scoring.SEASON_GRAIN, lines)
    )


def rolling_points(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each player's four-week rolling average of points in each requested league."""
    run = Run(spark, data_dir, settings)
    lines = run.feeds["weekly_stats"]
    return scoring.compute_rolling_form(
        *_load_sums_and_weights(run, scoring.WEEK_GRAIN, lines)
    )


def approx_points_percentiles(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate low, middle and high score percentiles per requested league, season and position."""
    run = Run(spark, data_dir, settings)
    leagues = materialize(with_rule_set(run.requested_leagues))
    weights = scoring.replicate_by_position(rule_sets(leagues))
    n_lines = run.feeds["weekly_stats"].count()
    games = scoring.repartition_for_sketches(run.valued_games(), n_lines, weights)
    scored = scoring.score_games(games, weights, keep=("season", "position"))
    return scoring.estimate_points_percentiles(scored, leagues)


def long_play_points(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute requested leagues' reception-length and long-pass bonuses from play-by-play data."""
    run = Run(spark, data_dir, settings)
    return plays.compute_bonus_points(run.feeds["play_by_play"], run.requested_leagues)


def all_rules_points(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the rows of `game_points` under every known rule, matching the platform's scoring.

    `total_points` adds the rules that valuation omits: first-down and yardage bonuses, completion
    lengths, and returned fumbles and interceptions. Redelivered plays are deduplicated, and
    missing values in a play score no points.
    """
    run = Run(spark, data_dir, settings)
    credits = plays.aggregate_weekly_credits(
        run.feeds["completed_passes"], run.feeds["turnover_plays"]
    )
    return plays.score_with_all_rules(
        run.valued_games(), credits, run.requested_leagues
    )
