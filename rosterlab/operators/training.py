"""Training examples: player seasons, labelled by whether the following season was a boom."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlab.functions.numbers import round_to_nine_decimals
from rosterlab.operators.features import SEASON_FEATURES, VARIANT
from rosterlab.operators.joins import Dimension
from rosterlab.operators.scoring import collect_season_parts
from rosterlab.settings import FEATURES, Settings

HAS_ALL_FEATURES = " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)


def _join_next_season(df: DataFrame, keys: str, columns: str) -> DataFrame:
    """Add the following season's `columns` per `keys` as a `next` struct, dropping rows without one."""
    lead_expr = (
        f"lead(struct(season, {columns})) OVER (PARTITION BY {keys} ORDER BY season)"
    )
    return df.selectExpr("*", f"{lead_expr} AS next").filter("next.season = season + 1")


def season_pairs(pools: DataFrame, min_games: int) -> DataFrame:
    """Pair consecutive seasons per player, position and rule set.

    Both seasons must have a display name and at least `min_games` games.
    """
    eligible = pools.filter(f"n_games >= {min_games} AND display_name IS NOT NULL")
    pairs = _join_next_season(
        eligible, "gsis_id, position, rule_set", "fantasy_ppg, n_games"
    )
    return pairs.selectExpr(
        "rule_set",
        "season AS season_n",
        "gsis_id",
        "display_name",
        "position",
        "fantasy_ppg AS ppg_n",
        "n_games AS n_games_n",
        "next.fantasy_ppg AS ppg_n1",
        "next.n_games AS n_games_n1",
    )


def build_unscored_season_pairs(season_sums: DataFrame, min_games: int) -> DataFrame:
    """Pair consecutive seasons' sums as `parts_n` and `parts_n1`, to be scored under any rule set."""
    named_players = season_sums.filter("display_name IS NOT NULL").repartition(
        "gsis_id"
    )
    eligible = collect_season_parts(named_players).filter(
        f"n_lines * copies >= {min_games}"
    )
    return _join_next_season(eligible, "gsis_id, position", "parts").selectExpr(
        "season season_n",
        "gsis_id",
        "position",
        "copies",
        "parts parts_n",
        "next.parts parts_n1",
    )


def with_features(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Join each pair to its first season's features, producing one row per crosswalk variant."""
    first_season_features = features.selectExpr(
        "season AS season_n", "gsis_id", "position", *VARIANT, *SEASON_FEATURES
    )
    return pairs.join(first_season_features, ["season_n", "gsis_id", "position"])


def build_replacement_level_pairs(levels: DataFrame) -> DataFrame:
    """Pair the replacement levels of consecutive seasons per league and position."""
    non_null_levels = levels.filter("replacement_ppg IS NOT NULL")
    return _join_next_season(
        non_null_levels, "league_id, position", "replacement_ppg"
    ).selectExpr(
        "league_id",
        "rule_set",
        "position",
        "season AS season_n",
        "replacement_ppg",
        "next.replacement_ppg AS replacement_ppg_n1",
    )


def label(pairs: DataFrame, levels: Dimension, settings: Settings) -> DataFrame:
    """Compute both seasons' VOR per league in `levels`, and add the boom label and holdout flag."""
    vor_gain = round_to_nine_decimals("vor_n1 - previous_season_vor")
    return (
        Dimension(build_replacement_level_pairs(levels.rows), levels.is_small)
        .join_to(pairs, ["rule_set", "season_n", "position"])
        .selectExpr(
            "* EXCEPT (rule_set, ppg_n, ppg_n1, replacement_ppg_n1)",
            "ppg_n - replacement_ppg AS previous_season_vor",
            "ppg_n1 - replacement_ppg_n1 AS vor_n1",
        )
        .selectExpr(
            "*",
            f"int({vor_gain} > double({settings.boom_margin})) AS boom",
            f"season_n = {settings.holdout_season} AS is_test",
        )
    )


def count_examples(transitions: DataFrame) -> DataFrame:
    """Count examples and distinct players per league, position and train/test split."""
    return transitions.groupBy("league_id", "position", "is_test").agg(
        expr("count(*) AS n_rows"), expr("count(DISTINCT gsis_id) AS n_players")
    )


def compute_class_balance(transitions: DataFrame) -> DataFrame:
    """Compute each class's count and share of the training examples per league and position."""
    return (
        transitions.filter("NOT is_test")
        .groupBy("league_id", "position", "boom")
        .agg(expr("count(*) AS n_rows"))
        .selectExpr(
            "*", "n_rows / sum(n_rows) OVER (PARTITION BY league_id, position) AS share"
        )
    )


def compute_value_persistence(transitions: DataFrame) -> DataFrame:
    """Measure how well `vor_n` predicts `vor_n1` per league and position.

    `share_kept` is the regression slope: the fraction of a VOR advantage retained a season later.
    The slope is null if `vor_n` is constant, and the correlation is null if either column is.
    """
    stddev_n, stddev_n1 = (
        f"IF(stddev_pop({column}) < 1e-9, NULL, stddev_pop({column}))"
        for column in ("vor_n", "vor_n1")
    )
    return transitions.groupBy("league_id", "position").agg(
        expr("count(*) AS n_pairs"),
        expr(f"covar_pop(vor_n, vor_n1) / {stddev_n} / {stddev_n1} AS correlation"),
        expr(f"covar_pop(vor_n, vor_n1) / pow({stddev_n}, 2) AS share_kept"),
        expr("avg(abs(vor_n1 - vor_n)) AS mean_abs_change"),
    )


def count_dropped_rows(candidates: DataFrame) -> DataFrame:
    """Count each league's candidate examples with null features, in total and per feature."""
    return candidates.groupBy("league_id").agg(
        expr("count(*) AS n_before"),
        expr(f"count_if(NOT ({HAS_ALL_FEATURES})) AS n_dropped"),
        expr("count_if(yox IS NULL) AS n_null_yox"),
        expr("count_if(offensive_snap_share IS NULL) AS n_null_snap_share"),
        expr("count_if(efficiency IS NULL) AS n_null_efficiency"),
    )
