"""Jobs that build player and game tables and audit their source feeds."""

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import games, players, plays
from rosterlab.plans.ingest import roster_players
from rosterlab.plans.run import Run
from rosterlab.settings import DEFAULTS, Seasons, Settings
from rosterlab.sources.feeds import DataDir, Feeds, filter_seasons


def player_metadata(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the ID crosswalk to the players last active after `settings.active_after`."""
    feeds = Feeds(spark, data_dir)
    return players.get_active_players(
        feeds["player_ids"], feeds["players"], settings.active_after
    )


def positional_ids(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ID and crosswalk position of each player active in the historical seasons."""
    feeds = Feeds(spark, data_dir)
    cutoff_season = min(settings.history) - 1
    active = players.get_active_players(
        feeds["player_ids"], feeds["players"], cutoff_season
    )
    return players.filter_valued_positions(active).select("position", "gsis_id")


def player_identities(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the player dimension, with one record per (stats ID, platform ID) pair."""
    return players.deduplicate_id_pairs(player_metadata(spark, data_dir, settings))


def player_id_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster players whose overlapping crosswalk IDs make them share snaps or roster spots."""
    return players.cluster_player_ids(Feeds(spark, data_dir)["player_ids"])


def player_games(
    spark: SparkSession, data_dir: DataDir, seasons: Seasons = None
) -> DataFrame:
    """Return the regular-season games in `seasons`, with player metadata and derived statistics."""
    run = Run(spark, data_dir, DEFAULTS)
    return run.games(filter_seasons(run.feeds["weekly_stats"], seasons))


def rostered_player_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the full game history of each player rostered in at least one league."""
    run = Run(spark, data_dir, DEFAULTS)
    rostered = players.resolve_roster_players(
        roster_players(spark, data_dir), run.feeds["player_ids"], keys=[]
    )
    return run.games(run.feeds["weekly_stats"], only=rostered)


def lost_lines_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the weekly stat lines dropped or duplicated in the game table, by season."""
    feeds = Feeds(spark, data_dir)
    return games.audit_line_counts(
        feeds["weekly_stats"], feeds["player_ids"], feeds["players"]
    )


def plays_vs_weekly_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile the weekly feed with rushing and receiving stats derived from play-by-play data."""
    feeds = Feeds(spark, data_dir)
    return plays.reconcile_lines(feeds["play_by_play"], feeds["weekly_stats"])
