"""Jobs that compute player value over replacement (VOR) for each league."""

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import boards, flex, rosters, trades
from rosterlab.operators.games import get_latest_lines
from rosterlab.operators.joins import lookup
from rosterlab.operators.players import resolve_roster_players
from rosterlab.operators.ranking import get_max_group_size
from rosterlab.operators.valuation import POOL_KEY, VALUE_COLUMNS, Valuation
from rosterlab.plans.ingest import roster_players
from rosterlab.plans.run import Run
from rosterlab.session import run_concurrently
from rosterlab.settings import DEFAULTS, Settings
from rosterlab.sources.board_files import load_boards, save_boards
from rosterlab.sources.feeds import DataDir
from rosterlab.sources.scratch import materialize, resolve_output_folder


def _value_all_leagues(
    spark: SparkSession, data_dir: DataDir, settings: Settings
) -> Valuation:
    run = Run(spark, data_dir, settings)
    return run.valuation(run.usable_leagues)


def replacement_levels(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the points per game of the best non-starter for each league and position.

    A position with too few players is reported and gets a null level without failing the job.
    """
    return _value_all_leagues(spark, data_dir, settings).levels.select(
        "league_id", "position", "replacement_rank", "pool_size", "replacement_ppg"
    )


def flex_replacement_levels(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how far each league's replacement levels drop when flex slots are also filled."""
    run = Run(spark, data_dir, settings)
    return flex.compute_flex_replacement_levels(
        run.feeds["leagues"], run.valuation(run.usable_leagues)
    )


def player_vor(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Compute every player's points per game above replacement for each requested league.

    Positions with too few players are excluded and listed under `reports` in `output`.
    """
    run = Run(spark, data_dir, settings, output)
    return (
        run.valuation(run.requested_leagues)
        .boards()
        .select("league_id", *VALUE_COLUMNS)
    )


def historical_vor(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute VOR for every historical season under each requested league's current rules."""
    run = Run(spark, data_dir, settings)
    valuation = run.valuation(run.requested_leagues, settings.history)
    return valuation.boards().select("league_id", "season", *VALUE_COLUMNS)


def saved_board_ranks(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Save the requested leagues' values as CSV, reload them and rank players by position."""
    folder = resolve_output_folder(spark, output)
    save_boards(player_vor(spark, data_dir, settings, output), folder)
    return boards.with_position_rank(
        load_boards(spark, folder).select("league_id", *VALUE_COLUMNS)
    )


def scarcity_cliffs(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the largest drop in value and its draft round for each league and position.

    Drops do not depend on the replacement level, so they are computed once per rule set.
    """
    valuation = _value_all_leagues(spark, data_dir, settings)
    top_players = valuation.pool_leaders(settings.cliff_depth)
    cliffs = boards.find_cliffs(top_players, POOL_KEY, "position_rank", "fantasy_ppg")
    league_cliffs = lookup(valuation.priced_levels, cliffs, POOL_KEY)
    return league_cliffs.selectExpr("league_id", *boards.CLIFF_COLUMNS)


def top_overall(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each league's 30 most valuable players across all positions."""
    top_players = _value_all_leagues(spark, data_dir, settings).leaders(
        boards.TOP_OVERALL
    )
    return boards.get_top_overall(top_players).select(
        "league_id", "overall_rank", *VALUE_COLUMNS
    )


def top_per_position(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each league's 12 most valuable players at each position."""
    top_players = _value_all_leagues(spark, data_dir, settings).leaders(
        boards.TOP_PER_POSITION
    )
    return top_players.select("league_id", "position_rank", *VALUE_COLUMNS)


def consensus_values(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each player's consensus value and its spread across all leagues' settings."""
    return _value_all_leagues(spark, data_dir, settings).consensus()


def corrected_board_changes(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the board rows that change when corrections replace the original stat lines."""
    run = Run(spark, data_dir, settings)
    leagues = run.requested_leagues
    corrected_lines = get_latest_lines(run.feeds["weekly_stats"])
    old_valuation, new_valuation = run_concurrently(
        spark,
        lambda: run.valuation(leagues),
        lambda: run.valuation(leagues, lines=corrected_lines),
    )
    return boards.diff_boards(old_valuation.boards(), new_valuation.boards())


def roster_values(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the value of each team's best starting lineup in every league."""
    run = Run(spark, data_dir, settings)
    roster_entries, valuation = _load_rosters_and_valuation(run, data_dir)
    return rosters.compute_lineup_values(
        roster_entries, run.feeds["player_ids"], valuation
    )


def trade_candidates(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the one-for-one trades in each league that would improve both starting lineups.

    A team's gain is its best lineup's points per game after the trade minus those before it.
    """
    run = Run(spark, data_dir, settings)
    roster_entries, valuation = _load_rosters_and_valuation(run, data_dir)
    rostered = materialize(
        resolve_roster_players(
            roster_entries, run.feeds["player_ids"], rosters.ROSTER_KEY
        )
    )
    return trades.find_mutually_beneficial_trades(
        rosters.build_depth_charts(rostered, valuation)
    )


def _load_rosters_and_valuation(run: Run, data_dir: DataDir) -> list:
    return run_concurrently(
        run.spark,
        lambda: materialize(
            roster_players(run.spark, data_dir).drop("owner_id", "slot")
        ),
        lambda: run.valuation(run.usable_leagues),
    )


def best_free_agents(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each league's best unrostered player per position, i.e. the actual waiver level."""
    run = Run(spark, data_dir, settings)
    roster_entries = materialize(
        roster_players(spark, data_dir).select("league_id", "sleeper_id")
    )
    roster_league_ids = roster_entries.select("league_id").distinct()
    valuation = run.valuation(
        run.usable_leagues.join(roster_league_ids, "league_id", "left_semi")
    )
    rostered = materialize(
        resolve_roster_players(roster_entries, run.feeds["player_ids"], ["league_id"])
    )
    # Only rostered players can outrank a league's best free agent, which bounds the ranks needed.
    pruned_valuation = valuation.down_to(
        get_max_group_size(rostered, ["league_id"]) + 1
    )
    return pruned_valuation.best_left(rostered, 1).select(
        "league_id", *VALUE_COLUMNS, "position_rank"
    )
