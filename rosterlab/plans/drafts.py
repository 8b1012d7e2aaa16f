"""Draft jobs: draft state, player availability and pick analysis."""

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import boards, drafts, mock_drafts, outlook
from rosterlab.operators.valuation import SLOT_KEY
from rosterlab.plans.run import Run
from rosterlab.session import run_concurrently
from rosterlab.settings import DEFAULTS, Settings, normalize_seasons
from rosterlab.sources.feeds import DataDir, Feeds


def draft_state(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate each league's pick and undo events into its drafted players and pick order."""
    return drafts.aggregate_pick_state(Feeds(spark, data_dir)["draft_events"])


def available_players(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each requested league's full board, excluding players drafted in that league."""
    run = Run(spark, data_dir, settings)
    valuation = run.valuation(run.requested_leagues)
    board = valuation.boards(valuation.ranked_pools).select(
        "league_id",
        "gsis_id",
        "display_name",
        "position",
        "vor",
        "n_games",
        "position_rank",
    )
    return drafts.filter_available_players(
        board, drafts.get_drafted_players(run.feeds["draft_events"])
    )


def available_cliffs(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the next drop in value among undrafted players for each league and position."""
    run = Run(spark, data_dir, settings)
    drafted = drafts.get_drafted_players(run.feeds["draft_events"])
    top_available = run.valuation(run.usable_leagues).best_left(
        drafted, settings.cliff_depth
    )
    cliffs = boards.find_cliffs(top_available, SLOT_KEY, "available_rank", "vor")
    return cliffs.selectExpr("league_id", *boards.CLIFF_COLUMNS)


def average_draft_position(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each player's average draft position and draft frequency across all leagues."""
    return drafts.compute_draft_positions(
        drafts.get_active_picks(Feeds(spark, data_dir)["draft_events"])
    )


def pick_values(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grade every pick of every draft against the most valuable player still available."""
    return _build_graded_picks(Run(spark, data_dir, settings)).drop("pick_seq")


def draft_grades(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grade each team's draft by comparing the value drafted with the value available."""
    run = Run(spark, data_dir, settings)
    return drafts.grade_teams(_build_graded_picks(run), run.feeds["pick_owners"])


def draft_round_outlook(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the value available per position and round, and the cost of waiting.

    Every draft on the platform is replayed against each requested league's own board. A league has
    one round per roster slot. `likely_gsis_id` is the player who is most often the best available.
    """
    run = Run(spark, data_dir, settings)
    round_counts = run.feeds["leagues"].selectExpr(
        "league_id", "size(roster_positions) AS n_rounds"
    )
    picks, valuation = _load_picks_and_valuation(run, run.requested_leagues)
    return outlook.compute_round_outlook(picks, valuation, round_counts.distinct())


def _build_graded_picks(run: Run) -> DataFrame:
    return drafts.grade_picks(*_load_picks_and_valuation(run, run.usable_leagues))


def _load_picks_and_valuation(run: Run, leagues: DataFrame) -> list:
    return run_concurrently(
        run.spark,
        lambda: drafts.get_active_picks(run.feeds["draft_events"]),
        lambda: run.valuation(leagues),
    )


def draft_strategy_backtest(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest drafting by value against drafting by raw points, using next-season results.

    For each league, draft seat and historical season except the last, simulates a snake draft of
    the starting slots in which only that seat drafts by value. `next_ppg` is its picks' points per
    game in the following season, and `baseline_next_ppg` is the equivalent when drafting by points.
    """
    run = Run(spark, data_dir, settings)
    seasons = normalize_seasons(settings.history)[:-1]
    valuation = run.valuation(
        run.usable_leagues, [*seasons, *(season + 1 for season in seasons)]
    )
    return mock_drafts.compare_draft_strategies(valuation, seasons)


def draft_targets(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find players who rank above their average draft position under a requested league's rules."""
    run = Run(spark, data_dir, settings)
    adp, valuation = run_concurrently(
        spark,
        lambda: average_draft_position(spark, data_dir),
        lambda: run.valuation(run.requested_leagues),
    )
    return drafts.compare_to_market(valuation.boards(), adp)


def approx_pick_ranges(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each player's typical pick range using approximate percentiles."""
    return drafts.estimate_pick_percentiles(
        drafts.get_active_picks(Feeds(spark, data_dir)["draft_events"])
    )


def approx_player_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate how many leagues ever picked each player, and how many users those leagues have."""
    feeds = Feeds(spark, data_dir)
    return drafts.estimate_player_reach(feeds["draft_events"], feeds["league_members"])
