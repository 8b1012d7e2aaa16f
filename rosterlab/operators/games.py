"""Build game rows from the weekly feed: filter stat lines, derive stats and apply corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from rosterlab.functions.statistics import DERIVED_STATISTICS, RAW_STATISTICS
from rosterlab.operators.joins import lookup
from rosterlab.operators.players import METADATA_COLUMNS
from rosterlab.operators.skew import spread_join

GAME_COLUMNS = (
    *METADATA_COLUMNS,
    "season",
    "week",
    "opponent_team",
    *RAW_STATISTICS,
    *DERIVED_STATISTICS,
)

# Natural key shared by a stat line and its corrections.
LINE_KEY = ("player_id", "season", "week", "team")

# Keep a stat line only if the directory lists the player as active in that season or later.
WAS_ACTIVE = "last_season >= season"


def get_regular_season_lines(weekly_stats: DataFrame) -> DataFrame:
    """Return regular-season stat lines with derived stats and `player_id` renamed to `gsis_id`."""
    regular_season = weekly_stats.filter(
        "season_type = 'REG' AND player_id IS NOT NULL"
    )
    return with_derived_stats(
        regular_season.selectExpr("player_id AS gsis_id", "* EXCEPT (player_id)")
    )


def with_derived_stats(lines: DataFrame) -> DataFrame:
    """Compute the derived statistics. Recomputing them after a shuffle avoids shuffling them."""
    derived_exprs = [
        f"{formula} AS {name}" for name, formula in DERIVED_STATISTICS.items()
    ]
    return lines.drop(*DERIVED_STATISTICS).selectExpr("*", *derived_exprs)


def build_game_table(weekly_stats: DataFrame, known_players: DataFrame) -> DataFrame:
    """Return one row per regular-season stat line and matching crosswalk row, keeping duplicates.

    Team and position are as of the game. The metadata grows with the feed, so this uses a single
    shuffle join. Derived statistics are computed afterwards to keep them out of the shuffle.
    """
    metadata = known_players.drop("team", "position")
    games = spread_join(
        get_regular_season_lines(weekly_stats), metadata, ["gsis_id"], LINE_KEY[1:]
    )
    return with_derived_stats(games.filter(WAS_ACTIVE)).selectExpr(*GAME_COLUMNS)


def get_games_to_score(weekly_stats: DataFrame, known_players: DataFrame) -> DataFrame:
    """Return the same rows as `build_game_table`, omitting metadata that scoring does not use.

    The lookup only holds players whose stat lines are dropped or duplicated. It can be broadcast
    even when the full crosswalk is far too large, which avoids shuffling the stat lines.
    """
    lines = get_regular_season_lines(weekly_stats).filter("season IS NOT NULL")
    crosswalk_counts = known_players.groupBy("gsis_id", "last_season").agg(
        expr("count(*) AS copies")
    )
    row_count_overrides = (
        lines.groupBy("gsis_id")
        .agg(expr("max(season) AS season"))
        .join(crosswalk_counts, "gsis_id", "left")
        .filter(f"(copies = 1 AND {WAS_ACTIVE}) IS NOT TRUE")
        .selectExpr("gsis_id", "last_season", "int(coalesce(copies, 0)) AS copies")
    )
    row_count_expr = (
        f"CASE WHEN copies IS NULL THEN 1 WHEN {WAS_ACTIVE} THEN copies ELSE 0 END"
    )
    games = lookup(lines, row_count_overrides, ["gsis_id"], "left").selectExpr(
        "*", f"explode(array_repeat(true, {row_count_expr})) AS _copy"
    )
    return with_derived_stats(games).select(
        [name for name in GAME_COLUMNS if name in lines.columns]
    )


def get_latest_lines(
    weekly_stats: DataFrame, keys: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Deduplicate stat lines, keeping the entire latest row for each player, game and team.

    Ties on `loaded_at` are broken by the remaining columns, so the result is deterministic.
    `keys` is a permutation of `LINE_KEY` that sets the sort order within each output partition.
    """
    tiebreak_cols = [
        name for name in weekly_stats.columns if name not in (*LINE_KEY, "loaded_at")
    ]
    latest_first = Window.partitionBy(*keys).orderBy(
        *map(desc, ["loaded_at", *tiebreak_cols])
    )
    return (
        weekly_stats.filter("player_id IS NOT NULL")
        .withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def audit_line_counts(
    weekly_stats: DataFrame, player_ids: DataFrame, players: DataFrame
) -> DataFrame:
    """Count the stat lines that the game table drops, keeps or duplicates, by season and reason."""
    crosswalk_counts = player_ids.groupBy(expr("gsis_id AS player_id")).agg(
        expr("count(*) AS copies")
    )
    directory = players.selectExpr(
        "gsis_id AS player_id", "last_season", "true AS is_listed"
    )
    outcome_expr = f"""CASE WHEN NOT is_regular THEN 'not_regular'
                    WHEN player_id IS NULL THEN 'no_player_id'
                    WHEN copies IS NULL THEN 'not_in_crosswalk'
                    WHEN is_listed IS NULL THEN 'not_in_directory'
                    WHEN ({WAS_ACTIVE}) IS NOT TRUE THEN 'inactive'
                    WHEN copies > 1 THEN 'multiplied'
                    ELSE 'kept' END AS fate"""
    return (
        weekly_stats.groupBy(
            "season", "player_id", expr("season_type <=> 'REG' AS is_regular")
        )
        .count()
        .join(crosswalk_counts, "player_id", "left")
        .join(directory, "player_id", "left")
        .selectExpr("*", outcome_expr)
        .groupBy("season", "fate")
        .agg(
            expr("sum(count) AS n_lines"),
            expr("count(DISTINCT player_id) AS n_players"),
            expr(
                "sum(IF(fate IN ('multiplied', 'kept'), count * copies, 0)) AS n_game_rows"
            ),
        )
    )
