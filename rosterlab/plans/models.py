"""Jobs that train, apply and evaluate the boom models."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlab.operators import boards, boom, evaluation, scoring
from rosterlab.operators.boom import COEFFICIENTS, MODEL_KEY, SCORE_COLUMNS
from rosterlab.operators.features import VARIANT
from rosterlab.operators.joins import Dimension
from rosterlab.plans.run import Modelling, Run
from rosterlab.plans.training import live_features
from rosterlab.reporting import report
from rosterlab.session import run_concurrently
from rosterlab.settings import DEFAULTS, FEATURES, POSITIONS, Settings
from rosterlab.sources.feeds import DataDir
from rosterlab.sources.scratch import materialize, resolve_output_folder
from rosterlab.sources.stored import StoredTable, replace_tables

_PLAYER_COLUMNS = ("gsis_id", "display_name", "position")


def boom_models(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Train a logistic regression to predict booms for each requested league and modelled position.

    Means, scales and coefficients are stored in `output`, for `scored_players` to apply later.
    Groups with no training rows or only one class are skipped and listed under `reports`.
    """
    models = Modelling.of_requested(
        spark, data_dir, settings, output
    ).models.fitted.rows
    replace_tables(resolve_output_folder(spark, output), models=models)
    return models.select(*MODEL_KEY, "n_train", *COEFFICIENTS)


def boom_models_all_leagues(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Train and store the position models for all valid leagues in one run.

    Leagues with the same rule set and replacement rank at a position have identical examples, so
    only one representative is trained. Leagues that differ only in that rank share stored rows,
    so storage scales with rule sets times players rather than models times players.
    """
    run = Run(spark, data_dir, settings, output)
    modelling = Modelling(run, run.usable_leagues, store_pools=False)
    group_key = ["rule_set", "position", "replacement_rank"]
    slots = modelling.modelled_slots.selectExpr("league_id AS member_id", *group_key)
    representatives = Dimension(
        slots.groupBy(*group_key).agg(expr("min(member_id) AS league_id"))
    )

    levels = representatives.join_to(
        modelling.valuation.priced_levels, MODEL_KEY, "left_semi"
    )
    shared_models = modelling.shared_models(levels)
    league_mapping = representatives.join_to(slots, group_key).select(
        "member_id", *MODEL_KEY
    )
    restore_id_exprs = ["member_id AS league_id", "* EXCEPT (member_id, league_id)"]
    models = shared_models.fitted.join_to(league_mapping, MODEL_KEY).selectExpr(
        *restore_id_exprs
    )
    untrained = shared_models.untrained(league_mapping).selectExpr(*restore_id_exprs)

    replace_tables(resolve_output_folder(spark, output), models=models)
    report("untrained_groups", untrained, output)
    return models.select(*MODEL_KEY, "n_train", *COEFFICIENTS)


def scored_players(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
) -> DataFrame:
    """Compute boom and bust probabilities and expected value for each player in the latest season.

    Loads the models from the `saved` folder, or trains them first if `saved` is None.
    """
    if saved is None:
        scored = Modelling.of_requested(spark, data_dir, settings).scored_players()
    else:
        models = Dimension(StoredTable(spark, f"{saved}/models").read())
        features = live_features(spark, data_dir, settings)
        scored = boom.score_rows(features, models, settings.upside_weight)
    input_columns = [*_PLAYER_COLUMNS, *VARIANT, *FEATURES, "replacement_ppg"]
    return scored.select("league_id", *input_columns, *SCORE_COLUMNS)


def scored_spot_check(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Train the models and sample 30 scored players per requested league for manual review.

    The models' holdout metrics are logged and stored under `reports` in `output`.
    """
    modelling = Modelling.of_requested(spark, data_dir, settings, output)
    metrics = evaluation.build_metrics_report(modelling.models)
    report("model_scores", metrics, resolve_output_folder(spark, output), logging.INFO)
    sample = boom.sample_for_spot_check(modelling.scored_players(), seed)
    return sample.select(
        "league_id", "list_rank", *_PLAYER_COLUMNS, "previous_season_vor", "boom_prob"
    )


def top_expected_value(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each requested league's top 20 players by expected value at the modelled positions."""
    board = Modelling.of_requested(spark, data_dir, settings).scored_boards()
    top_players = boards.get_top_by_expected_value(board, settings.modelled_positions)
    return top_players.select(
        "league_id", "list_rank", *_PLAYER_COLUMNS, "vor", *SCORE_COLUMNS
    )


def player_snapshots(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each player's latest rolling average and boom probability, with the as-of week."""
    run = Run(spark, data_dir, settings)

    def compute_latest_form() -> DataFrame:
        lines = scoring.filter_recent_lines(
            run.feeds["weekly_stats"], run.crosswalk_copies
        )
        sums = run.line_sums(scoring.WEEK_GRAIN, lines)
        return materialize(scoring.get_latest_form(sums, run.league_weights()))

    form, board = run_concurrently(
        spark,
        compute_latest_form,
        lambda: Modelling(run, run.requested_leagues).scored_boards(),
    )
    player_key = ["league_id", "gsis_id"]
    boom_probs = board.groupBy(*player_key).agg(expr("max(boom_prob) AS boom_prob"))
    return form.join(boom_probs, player_key, "left").selectExpr(
        *player_key,
        "season",
        "week AS recent_cache_week",
        "rolling_avg",
        "boom_prob",
        "1 - boom_prob AS bust_prob",
    )


def model_report(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each boom model on the holdout season by Brier score and log loss."""
    return evaluation.build_metrics_report(
        Modelling.of_requested(spark, data_dir, settings).models
    )


def naive_baseline(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the constant-rate baseline that every boom model should outperform."""
    examples = Modelling.of_requested(spark, data_dir, settings).examples
    return evaluation.compute_baseline_metrics(examples)


def model_vs_baseline(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare models with the baseline at all four positions to see which benefit from a model."""
    all_position_settings = replace(settings, modelled_positions=POSITIONS)
    models = Modelling.of_requested(spark, data_dir, all_position_settings).models
    return evaluation.compare_to_baseline(models)


def walk_forward_report(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run walk-forward validation, testing each past season with models trained on earlier ones."""
    modelling = Modelling.of_requested(spark, data_dir, settings)
    examples = modelling.at_modelled_positions(modelling.examples)
    return evaluation.run_walk_forward_validation(
        examples, sorted(set(settings.history))[1:-1]
    )


def boom_calibration(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted probabilities with observed boom rates on the holdout set."""
    return evaluation.compute_calibration(
        Modelling.of_requested(spark, data_dir, settings).models
    )


def feature_ablation(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the contribution of each of the five features by refitting without it."""
    modelling = Modelling.of_requested(spark, data_dir, settings)
    metrics = evaluation.run_feature_ablation(
        modelling.at_modelled_positions(modelling.examples)
    )
    return metrics.drop("n_train", "n_test")


def live_feature_drift(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift between the training data and the players being scored."""
    modelling = Modelling.of_requested(spark, data_dir, settings)
    scoring_input = boom.build_scoring_input(
        modelling.features, modelling.valuation, settings.season
    )
    return evaluation.compute_feature_drift(modelling.models, scoring_input)


def upside_weight_backtest(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest on the holdout season whether blending in boom probability improves the picks."""
    return evaluation.backtest_upside_weights(
        Modelling.of_requested(spark, data_dir, settings).models
    )
