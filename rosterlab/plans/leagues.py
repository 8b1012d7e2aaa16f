"""Jobs for platform data: accounts, memberships, league settings and scoring rules."""

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import accounts, leagues
from rosterlab.plans.run import Run
from rosterlab.reporting import report
from rosterlab.settings import DEFAULTS, Settings
from rosterlab.sources.feeds import DataDir, Feeds
from rosterlab.sources.scratch import materialize


def board_request_status(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each board request's username to an account and league, or give a failure reason."""
    return Run(spark, data_dir, settings).requests


def user_leagues(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each account's leagues for the configured sport and league season."""
    feeds = Feeds(spark, data_dir)
    return accounts.get_user_leagues(
        feeds["user_accounts"],
        feeds["league_members"],
        feeds["leagues"],
        settings.sport,
        settings.league_season,
    )


def member_teams(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each league's members with their team names."""
    return accounts.get_team_names(Feeds(spark, data_dir)["league_members"])


def league_discovery(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find all leagues transitively reachable from the requesting accounts via shared members."""
    feeds = Feeds(spark, data_dir)
    users = accounts.find_accounts(feeds["board_requests"], feeds["user_accounts"])
    return accounts.find_reachable_leagues(
        feeds["league_members"], users.select("user_id")
    )


def league_config(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Return one row per valid league, with its starters and whether a board is requested.

    Invalid leagues and their rejection reasons are written under `reports` in `output`.
    """
    run = Run(spark, data_dir, settings)
    validated = materialize(run.checked_leagues.drop("scoring_settings"))
    report("unusable_leagues", leagues.filter_invalid_leagues(validated), output)
    return leagues.flag_requested(
        leagues.filter_valid_leagues(validated), run.feeds["board_requests"]
    )


def unusable_leagues(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the leagues that cannot be valued, with their rejection reasons."""
    return leagues.filter_invalid_leagues(
        Run(spark, data_dir, settings).checked_leagues
    )


def scoring_rules(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalise each valid league's scoring settings to one weight per known rule."""
    return leagues.get_rule_weights(Run(spark, data_dir, settings).usable_leagues)


def scoring_rule_sets(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct scoring rule sets among valid leagues, with usage statistics."""
    run = Run(spark, data_dir, settings)
    return leagues.summarize_rule_set_usage(leagues.with_rule_set(run.usable_leagues))


def unscored_rule_audit(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the scoring settings that leagues award points for but valuation silently ignores."""
    return leagues.find_unscored_rules(Run(spark, data_dir, settings).usable_leagues)
