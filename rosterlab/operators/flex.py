"""Replacement levels adjusted for flex slots, which the board's base levels exclude."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlab.functions.numbers import descending_sort_key
from rosterlab.functions.text import to_sql_literals
from rosterlab.operators.leagues import slot_count_expr
from rosterlab.operators.ranking import explode_sequence, running
from rosterlab.operators.valuation import POOL_KEY, Valuation
from rosterlab.sources.scratch import materialize

# Eligible positions for the platform's flex slot types. Each is a superset of the previous one.
FLEX_SLOTS = {
    "REC_FLEX": ("WR", "TE"),
    "FLEX": ("RB", "WR", "TE"),
    "SUPER_FLEX": ("QB", "RB", "WR", "TE"),
}


def compute_flex_replacement_levels(
    leagues: DataFrame, valuation: Valuation
) -> DataFrame:
    """Recompute replacement levels after filling each league's flex slots with top non-starters.

    Non-starters at all positions are assigned greedily, by descending points per game, to the most
    restrictive open slot they are eligible for. Candidates per position are capped at the number
    of eligible slots.
    """
    level_keys = ["league_id", *POOL_KEY]
    eligibility = {
        slot_type: f"position IN ({to_sql_literals(positions)})"
        for slot_type, positions in FLEX_SLOTS.items()
    }
    capacity_exprs = [
        f"bigint(total_rosters) * {slot_count_expr(slot_type)} AS {slot_type}"
        for slot_type in FLEX_SLOTS
    ]
    slot_counts = leagues.selectExpr("league_id", *capacity_exprs).distinct()
    levels = materialize(valuation.levels.join(slot_counts, "league_id"))
    pools = valuation.ranked_pools.select(
        *POOL_KEY, "position_rank", "gsis_id", "fantasy_ppg"
    )

    n_eligible_slots = " + ".join(
        f"IF({is_eligible}, {slot_type}, 0)"
        for slot_type, is_eligible in eligibility.items()
    )
    depth_expr = f"int(least(greatest(pool_size - replacement_rank + 1, 0), {n_eligible_slots})) AS depth"
    levels_with_depth = levels.selectExpr(
        *level_keys, "replacement_rank", *FLEX_SLOTS, depth_expr
    )
    candidates = (
        explode_sequence(levels_with_depth, "depth", "nth")
        .selectExpr(
            *level_keys, *FLEX_SLOTS, "int(replacement_rank + nth - 1) AS position_rank"
        )
        .join(pools, [*POOL_KEY, "position_rank"])
    )
    ranked_candidates = running(
        candidates,
        ["league_id", "season"],
        [descending_sort_key("fantasy_ppg"), "gsis_id", "position"],
        {
            f"admitted_to_{slot_type}": ("sum", f"int({is_eligible})")
            for slot_type, is_eligible in eligibility.items()
        },
    )
    # Rank eligible players for each slot type, excluding those assigned to more restrictive types.
    assignment_conditions, n_assigned = [], "0"
    for slot_type, is_eligible in eligibility.items():
        slot_rank = f"admitted_to_{slot_type} - ({n_assigned})"
        assignment_conditions.append(f"{is_eligible} AND {slot_rank} <= {slot_type}")
        n_assigned += f" + least({slot_rank}, {slot_type})"
    starters_by_level = ranked_candidates.filter(
        " OR ".join(assignment_conditions)
    ).groupBy(*level_keys)
    return (
        levels.join(
            starters_by_level.agg(expr("count(*) AS flex_starters")), level_keys, "left"
        )
        .fillna({"flex_starters": 0})
        .selectExpr("*", "replacement_rank + flex_starters AS position_rank")
        .join(pools, [*POOL_KEY, "position_rank"], "left")
        .selectExpr(
            "league_id",
            "position",
            "replacement_ppg",
            "flex_starters",
            "position_rank AS flex_replacement_rank",
            "fantasy_ppg AS flex_replacement_ppg",
        )
    )
