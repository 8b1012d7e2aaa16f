"""Compute fantasy points per game, per season, per rule and as a rolling average.

Points are linear in the statistics, and bonuses are per-game flags. Stat lines with the same null
pattern can therefore be summed before scoring, with exactly the same result as scoring them
individually. The feed is aggregated only once, regardless of the number of leagues.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlab.functions import rules
from rosterlab.functions.numbers import round_to_nine_decimals
from rosterlab.functions.rules import MILLION, SCORING_RULES
from rosterlab.functions.text import to_sql_literals
from rosterlab.operators.games import (
    WAS_ACTIVE,
    get_regular_season_lines,
    with_derived_stats,
)
from rosterlab.operators.joins import Dimension, lookup
from rosterlab.operators.players import filter_valued_positions
from rosterlab.session import (
    get_max_task_rows,
    get_shuffle_partitions,
    choose_partition_count,
)
from rosterlab.settings import POSITIONS
from rosterlab.sources.scratch import materialize

GAME_KEY = ("gsis_id", "position", "season", "week", "opponent_team")

# The grains at which a player's points are averaged.
SEASON_GRAIN = ("gsis_id", "season", "position")
WEEK_GRAIN = ("gsis_id", "season", "week")

FORM_WEEKS = 4

# This single-row generator stops Spark from recomputing a game's amounts for every league.
PROJECTION_BARRIER = "inline(array(struct(*)))"

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 400


def replicate_by_position(
    weights: DataFrame, rule_names: Iterable[str] = SCORING_RULES
) -> Dimension:
    """Flatten the `weights` vector into columns and replicate each row per valued position.

    Joining to the result on `position` acts as a cross join for games at valued positions.
    """
    flattened = weights.selectExpr(
        "* EXCEPT (weights)", *rules.weight_columns(rule_names, "weights")
    )
    return Dimension(
        flattened.selectExpr(
            "*", f"explode(array({to_sql_literals(POSITIONS)})) AS position"
        )
    )


def select_scoring_stats(
    games: DataFrame, stat_exprs: Mapping[str, str], keep: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Filter games to valued positions and select the `keep` columns and each rule's amount."""
    return filter_valued_positions(games).selectExpr(
        *keep, *rules.amount_columns(stat_exprs)
    )


def score_games(
    games: DataFrame, weights: Dimension, keep: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return one row per game and `weights` row, with the `keep` columns and `fantasy_points`.

    Points are null if any statistic with a non-zero weight is null. Rules whose statistic column
    is missing from `games` are skipped.
    """
    columns = set(games.columns)
    stat_exprs = {
        rule: name if name in columns else "0" for rule, name in SCORING_RULES.items()
    }
    scored = _score(
        select_scoring_stats(games, stat_exprs, keep).selectExpr(PROJECTION_BARRIER),
        weights,
    )
    return scored.selectExpr("*", f"micropoints / {MILLION} AS fantasy_points")


def get_aggregation_key(grain: Sequence[str]) -> list[str]:
    """Return the grouping columns that let stat lines be summed before scoring."""
    return list(dict.fromkeys([*grain, "position", "unknown"]))


def aggregate_lines(
    weekly_stats: DataFrame,
    grain: Sequence[str],
    extra_amounts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sum each rule's amount over a batch or stream of stat lines, by `get_aggregation_key`.

    If given, `extra_amounts` are summed in the same pass and unvalued positions are also kept.
    """
    games, extra_amounts = get_regular_season_lines(weekly_stats), extra_amounts or {}
    amounts = (games if extra_amounts else filter_valued_positions(games)).selectExpr(
        *GAME_KEY,
        *rules.amount_columns(SCORING_RULES),
        *(f"{amount} AS {name}" for name, amount in extra_amounts.items()),
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in [*SCORING_RULES, *extra_amounts]
    )
    return amounts.groupBy(*get_aggregation_key(grain)).agg(
        expr("count(*) AS n_lines"), *sum_exprs
    )


def materialize_active_sums(
    sums: DataFrame, crosswalk_counts: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Materialize the sums for active players, with each player's name and crosswalk `copies`.

    `is_whole` flags rows that are unique at `grain`, which nearly all are. Scoring fans these
    rows out, so their partitions are not coalesced even when they are small.
    """
    return materialize(
        _as_games(
            sums, crosswalk_counts, grain, get_shuffle_partitions(sums.sparkSession)
        )
    )


def aggregate_active_weeks(
    weekly_stats: DataFrame, crosswalk_counts: DataFrame
) -> DataFrame:
    """Aggregate active players' stat lines by week, leaving the result partitioned by player.

    Weekly aggregation barely reduces the row count, so lines are shuffled once before summing,
    unless one player exceeds the per-task row limit. Unlike `materialize_active_sums`, this does
    not materialize the result, because that would require another shuffle.
    """
    spark = weekly_stats.sparkSession
    player_line_counts = (
        filter_valued_positions(get_regular_season_lines(weekly_stats))
        .groupBy("gsis_id")
        .count()
    )
    n_lines, max_player_lines = player_line_counts.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    n_partitions = max(
        get_shuffle_partitions(spark), choose_partition_count(spark, n_lines or 0)
    )
    if (max_player_lines or 0) <= get_max_task_rows(spark):
        weekly_stats = weekly_stats.repartition(n_partitions, "player_id")
    return _as_games(
        aggregate_lines(weekly_stats, WEEK_GRAIN),
        crosswalk_counts,
        WEEK_GRAIN,
        n_partitions,
    )


def _as_games(
    sums: DataFrame,
    crosswalk_counts: DataFrame,
    grain: Sequence[str],
    n_partitions: int,
) -> DataFrame:
    return (
        sums.repartition(n_partitions, "gsis_id")
        .join(crosswalk_counts.hint("merge"), "gsis_id")
        .filter(WAS_ACTIVE)
        .selectExpr(
            *sums.columns,
            "display_name",
            "copies",
            f"count(*) OVER (PARTITION BY {', '.join(grain)}) = 1 AS is_whole",
        )
    )


def compute_points_per_game(
    season_sums: DataFrame, rule_sets: Dimension, min_games: int
) -> DataFrame:
    """Compute points per game for each player pool (rule set, season and position).

    Players with fewer than `min_games` scored games are excluded.
    """
    keys = ["rule_set", *SEASON_GRAIN, "display_name"]
    return (
        _compute_mean_points(season_sums, rule_sets, [*keys, "copies"])
        .selectExpr(*keys, "points AS fantasy_ppg", "n_scored * copies AS n_games")
        .filter(f"n_games >= {min_games}")
    )


def collect_season_parts(season_sums: DataFrame) -> DataFrame:
    """Collect the sums for each null pattern into `parts`, per player, season and position."""
    part_expr = f"struct(unknown, n_lines, {', '.join(SCORING_RULES)})"
    return season_sums.groupBy(*SEASON_GRAIN, "display_name", "copies").agg(
        expr("sum(n_lines) AS n_lines"), expr(f"collect_list({part_expr}) AS parts")
    )


def build_score_exprs(parts_col: str) -> tuple[str, str]:
    """Build SQL for the points per game and game count of `parts_col` once joined to a rule set."""

    def build_sum_expr(amount_func: Callable[[str], str]) -> str:
        single_part_expr, element_expr = (
            f"IF({rules.all_amounts_known(SCORING_RULES, prefix)}, {amount_func(prefix)}, 0D)"
            for prefix in (f"get({parts_col}, 0).", "part.")
        )
        # Fast path for a single part: it uses codegen, whereas aggregate() is interpreted.
        return f"IF(size({parts_col}) = 1, {single_part_expr}, aggregate({parts_col}, 0D, (s, part) -> s + {element_expr}))"

    n_scored_expr = build_sum_expr("{}n_lines".format)
    micropoints_expr = build_sum_expr(
        lambda prefix: rules.sum_known_points(SCORING_RULES, prefix)
    )
    return (
        f"try_divide({micropoints_expr}, {n_scored_expr} * {MILLION})",
        f"{n_scored_expr} * copies",
    )


def compute_pool_sizes(
    season_sums: DataFrame, rule_sets: Dimension, min_games: int
) -> DataFrame:
    """Compute the `pool_size` of each `compute_points_per_game` pool without scoring any players.

    Whether a game counts depends only on its null pattern. Players with a single pattern, which
    is nearly all of them, are therefore pre-aggregated into counts before the join to rule sets.
    """
    pool_key = ["rule_set", "season", "position"]
    pattern_counts = (
        season_sums.selectExpr("*", f"least(n_lines * copies, {min_games}) AS n_games")
        .filter(f"NOT is_whole OR n_games = {min_games}")
        .groupBy(
            expr("IF(is_whole, NULL, gsis_id) AS mixed"),
            *pool_key[1:],
            "unknown",
            "n_games",
        )
        .count()
    )
    n_players_expr = (
        f"IF(mixed IS NULL, sum(count), int(sum(n_games) >= {min_games})) AS n_players"
    )
    return (
        rule_sets.join_to(pattern_counts, ["position"])
        .filter(rules.all_amounts_known(SCORING_RULES))
        .repartition(*pool_key)
        .groupBy(*pool_key, "mixed")
        .agg(expr(n_players_expr))
        .groupBy(*pool_key)
        .agg(expr("sum(n_players) AS pool_size"))
    )


def compute_points_by_rule(season_sums: DataFrame, leagues: Dimension) -> DataFrame:
    """Break down points by scoring rule for each league, season and position."""
    sum_exprs = [
        f"sum({name} * copies) AS {name}" for name in ("n_lines", *SCORING_RULES)
    ]
    position_totals = season_sums.groupBy("season", "position", "unknown").agg(
        *map(expr, sum_exprs)
    )
    stack_args = ", ".join(f"'{rule}', w_{rule}, {rule}" for rule in SCORING_RULES)
    return (
        leagues.join_to(position_totals, ["position"])
        .filter(rules.all_amounts_known(SCORING_RULES))
        .selectExpr(
            "*",
            f"stack({len(SCORING_RULES)}, {stack_args}) AS (rule, microweight, amount)",
        )
        .filter("microweight != 0")
        .groupBy("league_id", "season", "position", "rule", "microweight")
        .agg(
            expr(f"microweight / {MILLION} AS weight"),
            expr("sum(n_lines) AS n_games"),
            expr("bigint(sum(amount)) AS stat_total"),
            expr(f"microweight * sum(amount) / {MILLION} + 0D AS points"),
        )
        .drop("microweight")
    )


def compute_rolling_form(week_sums: DataFrame, leagues: Dimension) -> DataFrame:
    """Compute weekly mean points and their rolling average over the last `FORM_WEEKS` week numbers.

    Every window is partitioned by player, so the output of `aggregate_active_weeks` is not
    shuffled again after the league join fans it out.
    """
    window_prefix = (
        "PARTITION BY gsis_id, season, league_id ORDER BY week RANGE BETWEEN"
    )
    week_window = f"({window_prefix} CURRENT ROW AND CURRENT ROW)"
    rolling_window = f"({window_prefix} {FORM_WEEKS - 1} PRECEDING AND CURRENT ROW)"
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(WEEK_GRAIN)} ORDER BY position, unknown)"
    divisor_expr = f"IF({rules.all_amounts_known(SCORING_RULES)}, n_lines, 0) * {MILLION} AS divisor"
    mean_expr = f"try_divide(sum(micropoints) OVER {week_window}, sum(divisor) OVER {week_window})"
    weekly_points = (
        _score(week_sums.selectExpr("*", f"{row_number_expr} AS part"), leagues)
        .selectExpr("league_id", *WEEK_GRAIN, "part", "micropoints", divisor_expr)
        .selectExpr("*", f"{mean_expr} AS points")
        .filter("part = 1")
    )
    return weekly_points.selectExpr(
        "league_id",
        *WEEK_GRAIN,
        f"{round_to_nine_decimals('points')} AS week_points",
        f"int(count(points) OVER {rolling_window}) AS n_weeks",
        f"{round_to_nine_decimals(f'avg(points) OVER {rolling_window}')} AS rolling_avg",
    )


def get_latest_form(week_sums: DataFrame, leagues: Dimension) -> DataFrame:
    """Return the latest `compute_rolling_form` average for each league and player."""
    return (
        compute_rolling_form(week_sums, leagues)
        .groupBy("league_id", "gsis_id")
        .agg(expr("max(struct(season, week, rolling_avg)) AS last"))
        .select("league_id", "gsis_id", "last.*")
    )


def filter_recent_lines(
    weekly_stats: DataFrame, crosswalk_counts: DataFrame
) -> DataFrame:
    """Keep only the stat lines `get_latest_form` needs: each player's last `FORM_WEEKS` weeks."""
    last_weeks = (
        filter_valued_positions(get_regular_season_lines(weekly_stats))
        .groupBy("gsis_id", "season")
        .agg(expr("max(week) AS last_week"))
        .join(crosswalk_counts, "gsis_id")
        .filter(WAS_ACTIVE)
        .groupBy("gsis_id")
        .agg(
            expr("max(season) AS season"),
            expr("max_by(last_week, season) AS last_week"),
        )
        .withColumnRenamed("gsis_id", "player_id")
    )
    lines = lookup(weekly_stats, last_weeks, ["player_id", "season"])
    return lines.filter(f"week > last_week - {FORM_WEEKS}").drop("last_week")


def repartition_for_sketches(
    games: DataFrame, n_games: int, rule_sets: Dimension
) -> DataFrame:
    """Range-partition games before the scoring fan-out so each task has few seasons and positions.

    `n_games` is an upper bound on the row count. A task holds only about a hundred sketches in
    memory. Beyond that, Spark falls back to sort-based aggregation, which spills on large inputs.
    """
    spark = games.sparkSession
    if n_games * rule_sets.rows.count() / len(POSITIONS) <= get_max_task_rows(spark):
        return games
    salted = games.selectExpr("*", "pmod(xxhash64(gsis_id, week), 65536) AS _lot")
    salted = salted.repartitionByRange(
        choose_partition_count(spark, n_games), "season", "position", "_lot"
    )
    return with_derived_stats(salted.drop("_lot"))


def estimate_points_percentiles(
    scored_games: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Estimate p10, p50 and p90 points per rule set, season and position, and join to leagues."""
    percentiles_expr = (
        f"percentile_approx(fantasy_points, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})"
    )
    percentiles = (
        scored_games.groupBy("rule_set", "season", "position")
        .agg(expr("count(fantasy_points) AS n_games"), expr(f"{percentiles_expr} AS p"))
        .filter("n_games > 0")
    )
    return lookup(leagues, percentiles, ["rule_set"]).selectExpr(
        "league_id",
        "season",
        "position",
        "n_games",
        "p[0] AS p10",
        "p[1] AS p50",
        "p[2] AS p90",
    )


def _score(amounts: DataFrame, weights: Dimension) -> DataFrame:
    joined = weights.join_to(amounts, ["position"])
    return joined.selectExpr("*", f"{rules.weighted_sum(SCORING_RULES)} AS micropoints")


def _compute_mean_points(
    sums: DataFrame, weights: Dimension, keys: Sequence[str]
) -> DataFrame:
    """Compute the number of scored stat lines and their mean `points`, grouped by `keys`.

    Only groups with multiple partial sums are shuffled again after the join fans out the rows.
    """
    n_scored_expr = (
        f"IF({rules.all_amounts_known(SCORING_RULES)}, n_lines, 0) AS n_scored"
    )
    complete_scores, partial_scores = (
        _score(sums.filter(condition), weights).selectExpr(
            *keys, "micropoints", n_scored_expr
        )
        for condition in ("is_whole", "NOT is_whole")
    )
    merged_scores = partial_scores.groupBy(*keys).agg(
        expr("sum(micropoints) AS micropoints"), expr("sum(n_scored) AS n_scored")
    )
    mean_expr = f"try_divide(micropoints, n_scored * {MILLION}) AS points"
    return complete_scores.unionByName(merged_scores).selectExpr(
        *keys, "n_scored", mean_expr
    )
