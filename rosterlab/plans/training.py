"""Jobs that build and audit the features and training examples for boom models."""

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import boom, features, training
from rosterlab.operators.features import SEASON_FEATURES, VARIANT
from rosterlab.plans.run import Modelling, Run
from rosterlab.session import run_concurrently
from rosterlab.settings import DEFAULTS, FEATURES, Settings
from rosterlab.sources.feeds import DataDir

_PLAYER_COLUMNS = ("gsis_id", "display_name", "position")


def season_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate each player's games into season totals, for all positions and seasons."""
    return Run(spark, data_dir, DEFAULTS).season_totals()


def snap_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each player's average offensive snap share per regular season."""
    return (
        Run(spark, data_dir, DEFAULTS)
        .snap_shares()
        .withColumnRenamed("pfr_id", "pfr_player_id")
    )


def season_features(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build league-independent model features for each player and historical season.

    Fails if no player in a season has a `pfr_id`, and warns if none has a snap share.
    """
    return Run(spark, data_dir, settings).checked_features(settings.history)


def feature_coverage(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute crosswalk and snap-count coverage of each season's players."""
    run = Run(spark, data_dir, settings)
    feed_seasons = run.feeds["weekly_stats"].select("season").distinct()
    features_df = features.build_features(run.season_totals(), run.snap_shares())
    return features.compute_coverage(
        features_df, feed_seasons.union(run.season_rows(settings.history))
    )


def season_transitions(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each player's consecutive seasons, label booms and flag the holdout pair."""
    run = Run(spark, data_dir, settings)
    valuation = run.valuation(run.requested_leagues, settings.history)
    pairs = training.season_pairs(valuation.pools, settings.min_training_games)
    return training.label(
        pairs, valuation.like_levels(valuation.levels), settings
    ).selectExpr(
        "league_id",
        "season_n",
        *_PLAYER_COLUMNS,
        "previous_season_vor AS vor_n",
        "n_games_n",
        "vor_n1",
        "n_games_n1",
        "boom",
        "is_test",
    )


def training_row_counts(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count training and holdout examples per position, before any model is fitted."""
    return training.count_examples(season_transitions(spark, data_dir, settings))


def class_balance(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the class balance of the boom label in each position's training examples."""
    return training.compute_class_balance(season_transitions(spark, data_dir, settings))


def value_persistence(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the assumption behind every board: that one season's value predicts the next's."""
    return training.compute_value_persistence(
        season_transitions(spark, data_dir, settings)
    )


def training_table(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build each requested league's examples: five season features and a next-season boom label.

    Counts of rows dropped for null features are logged and written under `reports` in `output`.
    """
    modelling = Modelling.of_requested(spark, data_dir, settings, output)
    modelling.report_dropped_examples()
    return modelling.examples.select(
        "league_id",
        "season_n",
        *_PLAYER_COLUMNS,
        *VARIANT,
        *FEATURES,
        "boom",
        "is_test",
    )


def dropped_row_audit(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the examples dropped for null features, with a breakdown by feature."""
    return training.count_dropped_rows(
        Modelling.of_requested(spark, data_dir, settings).candidates
    )


def standardized_features(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize the five features per league and modelled position.

    Scaling statistics are computed from training rows only.
    """
    models = Modelling.of_requested(spark, data_dir, settings).models
    z_score_columns = [f"z_{feature}" for feature in FEATURES]
    key_columns = ["league_id", "season_n", "gsis_id", "position", *VARIANT]
    return models.standardize(models.examples).select(
        *key_columns, "is_test", *z_score_columns
    )


def live_features(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the scoring input: each player's latest features and their value in each league."""
    run = Run(spark, data_dir, settings)
    latest_features, valuation = run_concurrently(
        spark,
        lambda: run.checked_features([settings.season]),
        lambda: run.valuation(run.requested_leagues),
    )
    return boom.build_scoring_input(latest_features, valuation, settings.season).select(
        "league_id",
        *_PLAYER_COLUMNS,
        *VARIANT,
        "n_games",
        "previous_season_vor",
        *SEASON_FEATURES,
        "replacement_ppg",
    )
