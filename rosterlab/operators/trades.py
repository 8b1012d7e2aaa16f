"""One-for-one trades that would improve both teams' starting line-ups.

A same-position swap cannot benefit both teams, so these trades always cross positions. A team's
gain therefore splits into two independent terms: the `loss` of the outgoing player and what the
incoming player `adds`. Both are computed before players are paired, so players who cannot help the
other team are pruned first. Each team is aggregated into a single row, so offers and trades are
never shuffled or materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rosterlab.operators.joins import fan_out_join
from rosterlab.sources.scratch import materialize

# Smaller gains are treated as floating-point error.
_MIN_GAIN = "1e-9"
_TEAM_PAIR_KEY = ["league_id", "roster_a", "roster_b"]


def find_mutually_beneficial_trades(depth_charts: DataFrame) -> DataFrame:
    """Return all one-for-one trades within a league that benefit both teams.

    Each trade is evaluated independently against the current `depth_charts`. `roster_a`, the lower
    ID, sends `gsis_id_a` and gains `gain_a` points per game; likewise for b. Players on both
    rosters are excluded from trades between those teams.
    """
    teams = materialize(_aggregate_teams(depth_charts))
    teams_a, teams_b = (
        teams.selectExpr(
            "league_id", *(f"{name} AS {name}_{side}" for name in teams.columns[1:])
        )
        for side in "ab"
    )
    player_columns = [
        f"{side}.{name} {name}_{side}"
        for name in ("gsis_id", "position")
        for side in "ab"
    ]
    # Use explode_outer: with explode, Spark would recompute the offers to check they are non-empty.
    return (
        fan_out_join(teams_a, teams_b, ["league_id"])
        .filter("roster_a < roster_b")
        .selectExpr(
            *_TEAM_PAIR_KEY,
            _viable_offers_expr("a", "b"),
            _viable_offers_expr("b", "a"),
        )
        .selectExpr(*_TEAM_PAIR_KEY, "offers_b", "explode_outer(offers_a) AS a")
        .selectExpr(*_TEAM_PAIR_KEY, "a", "explode_outer(offers_b) AS b")
        .selectExpr(
            *_TEAM_PAIR_KEY,
            *player_columns,
            "b.adds - a.loss AS gain_a",
            "a.adds - b.loss AS gain_b",
        )
        .filter(f"position_a != position_b AND least(gain_a, gain_b) > {_MIN_GAIN}")
    )


def _aggregate_teams(depth_charts: DataFrame) -> DataFrame:
    """Aggregate depth charts into one row per team.

    `squad` lists the players with the `loss` from trading each away. `to_beat` maps each filled
    position to the points per game of its weakest starter.
    """

    def build_ppg_map(depth_expr: str) -> Column:
        entry_expr = f"IF(depth = {depth_expr}, struct(position, fantasy_ppg), NULL)"
        return expr(f"map_from_entries(collect_list({entry_expr}))")

    loss_expr = "IF(p.depth <= p.starters, p.fantasy_ppg - coalesce(stand_ins[p.position], 0), 0)"
    player_struct = (
        f"struct(p.gsis_id, p.position, p.fantasy_ppg, p.starters, {loss_expr} AS loss)"
    )
    return (
        depth_charts.groupBy("league_id", col("roster_id").alias("roster"))
        .agg(
            expr(
                "collect_list(struct(gsis_id, position, fantasy_ppg, starters, depth)) chart"
            ),
            build_ppg_map("starters").alias("to_beat"),
            build_ppg_map("starters + 1").alias("stand_ins"),
        )
        .selectExpr(
            "league_id",
            "roster",
            "to_beat",
            f"transform(chart, p -> {player_struct}) AS squad",
        )
        .selectExpr("*", "squad.gsis_id AS held", "array_min(squad.loss) AS least_loss")
    )


def _viable_offers_expr(sender: str, receiver: str) -> str:
    """Build SQL for the `sender` players who would add more to `receiver` than its minimum `loss`."""
    starter_threshold = f"to_beat_{receiver}[p.position]"
    # Any player starts in an unfilled slot, even one with negative points per game.
    added_ppg = f"""CASE WHEN p.starters = 0 THEN 0
                    WHEN {starter_threshold} IS NULL THEN p.fantasy_ppg
                    ELSE greatest(p.fantasy_ppg - {starter_threshold}, 0) END"""
    is_viable = f"{added_ppg} > least_loss_{receiver} AND NOT array_contains(held_{receiver}, p.gsis_id)"
    offer_struct = f"struct(p.gsis_id, p.position, p.loss, {added_ppg} AS adds)"
    return f"transform(filter(squad_{sender}, p -> {is_viable}), p -> {offer_struct}) AS offers_{sender}"
