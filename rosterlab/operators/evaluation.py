"""Evaluate boom models on holdout seasons. Lower Brier score and log loss are better."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from rosterlab.functions.numbers import descending_sort_key
from rosterlab.operators.boom import MODEL_KEY, BoomModels, expected_value_expr, predict
from rosterlab.operators.ranking import top_n_per_group
from rosterlab.operators.training import HAS_ALL_FEATURES
from rosterlab.settings import FEATURES

BACKTEST_WEIGHTS_PCT = (0, 15, 30, 60, 100)
BACKTEST_PICKS = 20
CALIBRATION_BINS = 10
OUTLIER_DEVIATIONS = 3


def _log_loss_expr(probability: str) -> str:
    """Build SQL for an outcome's log loss, clipping `probability` by machine epsilon at 0 and 1."""
    return f"-ln(least(greatest({probability}, pow(2, -52)), 1 - pow(2, -52)))"


def _scores(filter_clause: str = "") -> list[Column]:
    log_loss = _log_loss_expr("IF(boom = 1, boom_prob, 1 - boom_prob)")
    return [
        expr(f"count(*) {filter_clause}").alias("n_test"),
        expr(f"avg(pow(boom_prob - boom, 2)) {filter_clause}").alias("brier"),
        expr(f"avg({log_loss}) {filter_clause}").alias("log_loss"),
    ]


def compute_holdout_metrics(models: BoomModels) -> DataFrame:
    """Compute the Brier score and log loss of every model that has holdout rows."""
    return models.held_out().groupBy(*models.keys, "n_train").agg(*_scores())


def build_metrics_report(models: BoomModels) -> DataFrame:
    """Return each model's metrics rounded to four decimals, or null if it has no holdout rows."""
    n_test, brier, log_loss = _scores("FILTER (WHERE is_test)")
    return (
        predict(models.examples, models.fitted, models.keys, "inner")
        .groupBy(*models.keys, "n_train")
        .agg(
            n_test,
            F.round(brier, 4).alias("brier"),
            F.round(log_loss, 4).alias("log_loss"),
        )
    )


def compute_baseline_metrics(examples: DataFrame) -> DataFrame:
    """Compute holdout metrics for a baseline that always predicts the training boom rate."""
    split_stats = examples.groupBy(*MODEL_KEY).agg(
        expr("count_if(NOT is_test) AS n_train"),
        expr("count_if(is_test) AS n_test"),
        expr("avg(boom) FILTER (WHERE NOT is_test) AS boom_rate"),
        expr("avg(boom) FILTER (WHERE is_test) AS boomed"),
    )
    log_loss = f"boomed * {_log_loss_expr('boom_rate')} + (1 - boomed) * {_log_loss_expr('1 - boom_rate')}"
    return split_stats.filter("n_train > 0").selectExpr(
        "* EXCEPT (boomed)",
        "boomed * pow(1 - boom_rate, 2) + (1 - boomed) * pow(boom_rate, 2) AS brier",
        f"{log_loss} AS log_loss",
    )


def compare_to_baseline(models: BoomModels) -> DataFrame:
    """Compare each model's holdout metrics with the constant-rate baseline."""
    baseline = compute_baseline_metrics(models.examples).selectExpr(
        *MODEL_KEY, "brier AS naive_brier", "log_loss AS naive_log_loss"
    )
    return (
        compute_holdout_metrics(models)
        .join(baseline, list(MODEL_KEY))
        .selectExpr(
            *MODEL_KEY,
            "n_test",
            "brier AS model_brier",
            "naive_brier",
            "log_loss AS model_log_loss",
            "naive_log_loss",
        )
    )


def run_walk_forward_validation(
    examples: DataFrame, test_seasons: Sequence[int]
) -> DataFrame:
    """Evaluate each test season with models trained on prior seasons, fitting all folds at once."""
    folds = (
        examples.withColumn(
            "test_season", explode(lit(list(test_seasons)).cast("array<int>"))
        )
        .filter("season_n <= test_season")
        .withColumn("is_test", expr("season_n = test_season"))
    )
    return compute_holdout_metrics(BoomModels(folds, [*MODEL_KEY, "test_season"]))


def run_feature_ablation(examples: DataFrame) -> DataFrame:
    """Compute holdout metrics with each feature ablated in turn; `none` labels the full model.

    A feature is ablated by making it constant, so regularization keeps its coefficient at 0.
    """
    variants = examples.withColumn(
        "left_out", explode(lit(["none", *FEATURES]))
    ).withColumns(
        {
            feature: expr(f"IF(left_out = '{feature}', 0, {feature})")
            for feature in FEATURES
        }
    )
    return compute_holdout_metrics(BoomModels(variants, [*MODEL_KEY, "left_out"]))


def compute_calibration(models: BoomModels) -> DataFrame:
    """Bin holdout rows by predicted probability and count the observed booms in each bin."""
    bin_expr = f"int(least(floor(boom_prob * {CALIBRATION_BINS}), {CALIBRATION_BINS - 1})) AS bin"
    return (
        models.held_out()
        .groupBy(*models.keys, expr(bin_expr))
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(boom = 1) AS n_booms"),
            expr("avg(boom_prob) AS mean_prob"),
        )
    )


def compute_feature_drift(models: BoomModels, live_rows: DataFrame) -> DataFrame:
    """Measure feature drift in training standard deviations, skipping rows with missing features.

    Without drift, `mean_shift` is near 0 and `spread_ratio` is near 1.
    """
    stack_args = ", ".join(f"'{feature}', z_{feature}" for feature in FEATURES)
    return (
        models.standardize(live_rows.filter(HAS_ALL_FEATURES))
        .selectExpr(
            *models.keys, f"stack({len(FEATURES)}, {stack_args}) AS (feature, z)"
        )
        .groupBy(*models.keys, "feature")
        .agg(
            expr("count(*) AS n_live"),
            expr("avg(z) AS mean_shift"),
            expr("stddev_pop(z) AS spread_ratio"),
            expr(f"avg(int(abs(z) > {OUTLIER_DEVIATIONS})) AS outlier_share"),
        )
    )


def backtest_upside_weights(
    models: BoomModels,
    weights_pct: Sequence[int] = BACKTEST_WEIGHTS_PCT,
    n: int = BACKTEST_PICKS,
) -> DataFrame:
    """Report next-season results of the top `n` holdout players for each upside weight."""
    group_keys = ["league_id", "weight_pct"]
    candidates = models.held_out().withColumn(
        "weight_pct", explode(lit(list(weights_pct)))
    )
    sort_key = descending_sort_key(
        expected_value_expr("previous_season_vor", "weight_pct / 100")
    )
    return (
        top_n_per_group(
            candidates, group_keys, [sort_key, "gsis_id", "position"], n, "pick"
        )
        .groupBy(*group_keys)
        .agg(
            expr("int(count(*)) AS n_picked"),
            expr("int(sum(boom)) AS n_booms"),
            expr("avg(vor_n1) AS mean_next_vor"),
        )
    )
