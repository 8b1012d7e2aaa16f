"""Fit boom models and convert their predicted probabilities into expected values."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlab.functions.numbers import round_to_nine_decimals
from rosterlab.operators import logistic
from rosterlab.operators.boards import BOARD_KEY
from rosterlab.operators.features import SEASON_FEATURES, VARIANT
from rosterlab.operators.joins import Dimension
from rosterlab.operators.ranking import top_n_per_group
from rosterlab.operators.valuation import VALUE_COLUMNS, Valuation
from rosterlab.settings import FEATURES

MODEL_KEY = ("league_id", "position")
SCORE_COLUMNS = ("boom_prob", "bust_prob", "ex_value")
COEFFICIENTS = ("intercept", *(f"coef_{feature}" for feature in FEATURES))

SPOT_CHECK_SIZE = 30


class BoomModels:
    """One logistic model per `keys` group, fitted on the training split of `examples`.

    `examples` is read more than once, so it should be materialized.
    """

    def __init__(self, examples: DataFrame, keys: Sequence[str] = MODEL_KEY) -> None:
        self.examples = examples
        self.keys = list(keys)
        self._training = examples.filter("NOT is_test")
        self._scaling = Dimension(
            logistic.fit_scaling(self._training, keys, FEATURES, "boom")
        )

    @cached_property
    def fitted(self) -> Dimension:
        """The model table: means, scales and coefficients of every group with both classes."""
        models = logistic.fit_models(
            self._training, self._scaling, self.keys, FEATURES, "boom"
        )
        return Dimension(models)

    def untrained(self, groups: DataFrame) -> DataFrame:
        """Return the `groups` for which no model can be trained, with the `reason`."""
        return untrained_groups(groups, self._scaling, self.keys)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add a `z_` score column per feature, keeping only groups that have training data."""
        z_score_exprs = [
            f"{round_to_nine_decimals(logistic.z_score_expr(name))} AS z_{name}"
            for name in FEATURES
        ]
        return self._scaling.join_to(df, self.keys).selectExpr("*", *z_score_exprs)

    def held_out(self) -> DataFrame:
        """Return holdout examples for groups that have a model, with `boom_prob` and `n_train`."""
        return predict(self.examples.filter("is_test"), self.fitted, self.keys, "inner")


def untrained_groups(
    groups: DataFrame, scaling: Dimension, keys: Sequence[str]
) -> DataFrame:
    """Return `groups` with no training rows or only one class in `scaling`, with the `reason`."""
    reason_expr = """CASE WHEN n_train IS NULL THEN 'no_training_rows'
                     WHEN n_positive IN (0, n_train) THEN 'one_class' END AS reason"""
    groups_with_counts = scaling.join_to(groups, keys, "left")
    return groups_with_counts.selectExpr(*groups.columns, reason_expr).filter(
        "reason IS NOT NULL"
    )


def predict(
    df: DataFrame, models: Dimension, keys: Sequence[str] = MODEL_KEY, how: str = "left"
) -> DataFrame:
    """Add `boom_prob` from a model table. It is null if the model or any feature is missing."""
    joined = models.join_to(df, keys, how)
    return joined.selectExpr("*", f"{logistic.probability(FEATURES)} AS boom_prob")


def expected_value_expr(value_col: str, upside_weight: str) -> str:
    """Build SQL for value plus upside. Being additive, upside also raises negative values."""
    return f"{value_col} + {upside_weight} * boom_prob * replacement_ppg"


def _with_scores(df: DataFrame, value_col: str, upside_weight: float) -> DataFrame:
    expected_value = expected_value_expr(value_col, f"double({upside_weight})")
    return df.selectExpr(
        "*", "1 - boom_prob AS bust_prob", f"{expected_value} AS ex_value"
    )


def build_scoring_input(
    features: DataFrame, valuation: Valuation, season: int
) -> DataFrame:
    """Pair each feature row of `season` with each league, adding the player's value if available.

    The join key is a single season, so this is an intentional cross join of players and leagues.
    """
    season_filter = f"season = {season}"
    leagues = (
        valuation.levels.filter(season_filter).select("season", "league_id").distinct()
    )
    values = valuation.boards(valuation.pools.filter(season_filter)).selectExpr(
        *BOARD_KEY, "vor AS previous_season_vor", "replacement_ppg"
    )
    league_features = valuation.like_levels(leagues).join_to(
        features.filter(season_filter), ["season"]
    )
    return league_features.join(values, list(BOARD_KEY), "left")


def score_rows(df: DataFrame, models: Dimension, upside_weight: float) -> DataFrame:
    """Add `SCORE_COLUMNS` to `build_scoring_input` output without dropping rows or imputing."""
    return _with_scores(predict(df, models), "previous_season_vor", upside_weight)


def scored_boards(
    valuation: Valuation,
    features: DataFrame,
    models: Dimension,
    season: int,
    upside_weight: float,
) -> DataFrame:
    """Score each league's `season` board, using the max `boom_prob` across crosswalk variants."""
    season_filter = f"season = {season}"
    player_keys = ["gsis_id", "position"]
    # Shuffle by player before the fan-out to leagues so the groupBy below reuses the partitioning.
    player_features = (
        features.filter(season_filter)
        .select(*player_keys, *SEASON_FEATURES)
        .hint("merge")
    )
    with_features = valuation.pools.filter(season_filter).join(
        player_features, player_keys, "left"
    )
    variants = valuation.boards(with_features).selectExpr(
        "*", "vor AS previous_season_vor"
    )
    max_probabilities = (
        predict(variants, models)
        .groupBy("league_id", "league_size", *VALUE_COLUMNS)
        .agg(expr("max(boom_prob) AS boom_prob"))
    )
    return _with_scores(max_probabilities, "vor", upside_weight)


def sample_for_spot_check(
    scored: DataFrame, seed: int, n: int = SPOT_CHECK_SIZE
) -> DataFrame:
    """Uniformly sample `n` rows per league, ranked by descending `boom_prob` in `list_rank`.

    Sampling uses a seeded hash of the row key, so it is deterministic across task retries.
    """
    keys = ["gsis_id", "position", *VARIANT]
    hash_expr = f"xxhash64({int(seed)}L, league_id, {', '.join(keys)})"
    sampled = top_n_per_group(scored, ["league_id"], [hash_expr, *keys], n, "draw")
    return top_n_per_group(
        sampled,
        ["league_id"],
        ["boom_prob IS NULL", "-boom_prob", "draw"],
        n,
        "list_rank",
    )
