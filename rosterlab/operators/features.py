"""League-independent model features for each player and season.

Weekly stats and snap counts are first reduced to additive aggregates, so batch, streaming,
training and live scoring all share the same feature definitions.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.numbers import finite_or_null
from rosterlab.functions.rules import SCORING_RULES
from rosterlab.operators.games import WAS_ACTIVE, get_regular_season_lines
from rosterlab.operators.players import crosswalk_copies
from rosterlab.reporting import LOG

# Conflicting crosswalk rows produce one feature row per distinct combination of these columns.
VARIANT = ("pfr_id", "draft_year")
FEATURE_KEY = ("season", "gsis_id", "position", *VARIANT)
SEASON_FEATURES = ("td_per_game", "yox", "offensive_snap_share", "efficiency")

USAGE_KEY = ("season", "gsis_id", "position")
SNAP_KEY = ("season", "pfr_id")

_VOLUMES = (
    "passing_yards",
    "attempts",
    "rushing_yards",
    "carries",
    "receiving_yards",
    "targets",
)

# Each stat line's contribution to season totals. Any null touchdown count nulls its `total_tds`.
USAGE = {
    "n_games": "1",
    "total_tds": "bigint(passing_tds) + rushing_tds + receiving_tds",
    **{name: name for name in _VOLUMES},
}

# Usage metrics that the scoring aggregation already sums, mapped to their column names there.
_SUMMED_FOR_SCORING = {"n_games": "n_lines"} | {
    name: rule for rule, name in SCORING_RULES.items()
}
UNSCORED_USAGE = {
    name: expr for name, expr in USAGE.items() if name not in _SUMMED_FOR_SCORING
}

# The (yards, opportunities) columns whose ratio defines each position's efficiency.
_EFFICIENCY = {
    "QB": ("passing_yards", "attempts"),
    "RB": ("rushing_yards", "carries"),
    "WR": ("receiving_yards", "targets"),
    "TE": ("receiving_yards", "targets"),
}


class CrosswalkError(ValueError):
    """Raised when a season has no players, or none that can be joined to the snap counts."""


def extract_usage_terms(weekly_stats: DataFrame) -> DataFrame:
    """Return the `USAGE` metrics for each regular-season stat line."""
    usage_exprs = (f"{expr} AS {name}" for name, expr in USAGE.items())
    return get_regular_season_lines(weekly_stats).selectExpr(*USAGE_KEY, *usage_exprs)


def extract_usage_from_sums(line_sums: DataFrame) -> DataFrame:
    """Return the `extract_usage_terms` columns from scoring sums that include `UNSCORED_USAGE`."""
    usage_exprs = (
        f"bigint({_SUMMED_FOR_SCORING.get(name, name)}) AS {name}" for name in USAGE
    )
    return line_sums.selectExpr(*USAGE_KEY, *usage_exprs)


def extract_snap_terms(snap_counts: DataFrame) -> DataFrame:
    """Return each regular-season row's contribution to the season's mean snap share.

    Shares are split into whole millionths and trillionths so that their sums are exact and
    independent of row order.
    """
    scaled_share = f"{finite_or_null('offense_pct')} * 1e6"
    return snap_counts.filter(
        "game_type = 'REG' AND pfr_player_id IS NOT NULL"
    ).selectExpr(
        "season",
        "pfr_player_id AS pfr_id",
        f"rint({scaled_share}) AS millionths",
        f"rint(({scaled_share} - rint({scaled_share})) * 1e6) AS trillionths",
        f"int({scaled_share} IS NOT NULL) AS n_values",
    )


def sum_by_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Sum all non-key columns of a batch or stream by `keys`. Null sums default to 0."""
    keys = list(keys)
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*map(F.expr, sum_exprs))


def player_variants(player_ids: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per player and crosswalk variant, with its row count in `copies`."""
    return crosswalk_copies(player_ids, players, VARIANT)


def compute_season_totals(usage: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute the game table's season totals from summed `extract_usage_terms` output."""
    return (
        usage.join(variants, "gsis_id")
        .filter(WAS_ACTIVE)
        .selectExpr(
            "season",
            "gsis_id",
            "display_name",
            "position",
            *VARIANT,
            "rookie_season",
            *(f"{name} * copies AS {name}" for name in USAGE),
        )
    )


def compute_snap_shares(snaps: DataFrame) -> DataFrame:
    """Compute the unweighted mean offensive snap share from summed `extract_snap_terms` output."""
    share_expr = "try_divide(millionths + trillionths / 1e6, n_values * 1e6) AS offensive_snap_share"
    return snaps.selectExpr(*SNAP_KEY, share_expr, "n_values")


def build_features(totals: DataFrame, shares: DataFrame) -> DataFrame:
    """Build one feature row per row of `totals`, leaving missing values as null."""
    efficiency_cases = " ".join(
        f"WHEN position = '{position}' AND {opportunities} > 0 THEN {yards} / {opportunities}"
        for position, (yards, opportunities) in _EFFICIENCY.items()
    )
    return totals.join(shares, list(SNAP_KEY), "left").selectExpr(
        "season",
        "gsis_id",
        "display_name",
        "position",
        *VARIANT,
        "n_games",
        "total_tds / n_games AS td_per_game",
        "season - coalesce(draft_year, rookie_season) AS yox",
        "offensive_snap_share",
        f"CASE {efficiency_cases} END AS efficiency",
    )


def compute_coverage(features: DataFrame, seasons: DataFrame) -> DataFrame:
    """Count the feature rows with a `pfr_id` and with a snap share for each of `seasons`."""
    return (
        features.unionByName(seasons, allowMissingColumns=True)
        .groupBy("season")
        .agg(
            F.expr("count(gsis_id) AS n_rows"),
            F.expr("count(pfr_id) AS n_with_pfr_id"),
            F.expr("count(offensive_snap_share) AS n_with_snap_share"),
        )
        .selectExpr(
            "*",
            """CASE WHEN n_with_pfr_id = 0 THEN 'error'
                    WHEN n_with_snap_share = 0 THEN 'warning'
                    ELSE 'ok' END AS status""",
        )
    )


def check_coverage(features: DataFrame, seasons: DataFrame) -> None:
    """Fail if a season has no players, or none with a pfr_id; warn if none has a snap share."""
    for coverage in sorted(
        compute_coverage(features, seasons).filter("status != 'ok'").collect()
    ):
        if coverage.n_rows == 0:
            raise CrosswalkError(f"season {coverage.season} has no players")
        if coverage.status == "error":
            raise CrosswalkError(f"no player of season {coverage.season} has a pfr_id")
        LOG.warning("no player of season %d has a snap share", coverage.season)
