"""League settings: validation, starter slots and scoring weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, when

from rosterlab.functions.rules import (
    INACTIVE_RULES,
    KNOWN_RULES,
    MILLION,
    SCORING_RULES,
    clean_weight,
    rule_weight,
    weight_vector,
)
from rosterlab.functions.text import to_sql_literals
from rosterlab.settings import POSITIONS

STARTER_COLUMNS = {position: f"{position.lower()}_starters" for position in POSITIONS}


def slot_count_expr(slot_name: str) -> str:
    """Return a SQL expression that counts the `roster_positions` entries equal to `slot_name`."""
    return f"size(filter(roster_positions, slot -> slot = '{slot_name}'))"


def validate_leagues(leagues: DataFrame, sport: str) -> DataFrame:
    """Return one row per league, with starters per position and a rejection `reason` if invalid.

    Only slots that exactly match a position count as starters; flex and bench slots are ignored.
    """
    reason = (
        when(~col("sport").eqNullSafe(sport), "other_sport")
        .when(expr("coalesce(total_rosters, 0) < 1"), "no_teams")
        .when(expr("roster_positions IS NULL"), "no_roster_positions")
        .when(expr("scoring_settings IS NULL"), "no_scoring_settings")
    )
    starter_exprs = [
        f"{slot_count_expr(slot)} AS {column}"
        for slot, column in STARTER_COLUMNS.items()
    ]
    return (
        leagues.withColumn("reason", reason)
        .selectExpr(
            "league_id",
            "name AS league_name",
            "season",
            "total_rosters AS league_size",
            *starter_exprs,
            "scoring_settings",
            "reason",
        )
        .dropDuplicates(["league_id"])
    )


def filter_valid_leagues(validated: DataFrame) -> DataFrame:
    """Return the leagues that passed validation."""
    return validated.filter("reason IS NULL").drop("reason")


def filter_invalid_leagues(validated: DataFrame) -> DataFrame:
    """Return the leagues that failed validation, with their rejection reasons."""
    return validated.filter("reason IS NOT NULL").select(
        "league_id", "league_name", "reason"
    )


def flag_requested(leagues: DataFrame, requests: DataFrame) -> DataFrame:
    """Add a `requested` flag that is true if any board request references the league."""
    requested_leagues = requests.selectExpr("league_id", "true AS requested").distinct()
    return leagues.join(requested_leagues, "league_id", "left").fillna(
        {"requested": False}
    )


def with_rule_set(leagues: DataFrame) -> DataFrame:
    """Select the valuation inputs of valid leagues: format, `weights` and their hash, `rule_set`.

    Leagues with equal weights get the same id, so that games are scored once for all of them.
    """
    return leagues.selectExpr(
        "league_id",
        "league_size",
        *STARTER_COLUMNS.values(),
        f"{weight_vector(SCORING_RULES)} AS weights",
    ).selectExpr("*", "xxhash64(weights) AS rule_set")


def rule_sets(leagues: DataFrame) -> DataFrame:
    """Deduplicate `with_rule_set` output to `rule_set`, `weights`, failing on a hash collision."""
    collision_error = (
        "raise_error('two sets of scoring weights share the id ' || rule_set)"
    )
    weights_expr = (
        f"IF(min(weights) = max(weights), min(weights), {collision_error}) AS weights"
    )
    return leagues.groupBy("rule_set").agg(expr(weights_expr))


def replacement_rank(starters: str) -> str:
    """Return a SQL expression for the rank of the best non-starter, given `starters` per team."""
    return f"(bigint(league_size) * {starters} + 1)"


def get_starter_slots(leagues: DataFrame) -> DataFrame:
    """Unpivot starter counts to one row per league and position, and add `replacement_rank`."""
    stack_args = ", ".join(
        f"'{position}', {column}" for position, column in STARTER_COLUMNS.items()
    )
    return leagues.selectExpr(
        "league_id",
        "rule_set",
        "league_size",
        f"stack({len(POSITIONS)}, {stack_args}) AS (position, starters)",
    ).selectExpr("*", f"{replacement_rank('starters')} AS replacement_rank")


def get_rule_weights(leagues: DataFrame) -> DataFrame:
    """Return the `weight` per valid league and known rule, with `scores` flagging scoring rules."""
    return leagues.selectExpr(
        "*", f"explode(array({to_sql_literals(KNOWN_RULES)})) AS rule"
    ).selectExpr(
        "league_id",
        "rule",
        f"{rule_weight('rule')} AS weight",
        f"rule IN ({to_sql_literals(SCORING_RULES)}) AS scores",
    )


def summarize_rule_set_usage(leagues: DataFrame) -> DataFrame:
    """Aggregate `with_rule_set` output to one row per rule set, with league and format counts."""
    rule_index = list(SCORING_RULES).index
    return (
        leagues.groupBy("weights")
        .agg(
            expr("min(league_id) AS first_league_id"),
            expr("count(*) AS n_leagues"),
            count_distinct("league_size", *STARTER_COLUMNS.values()).alias("n_formats"),
        )
        .selectExpr(
            "* EXCEPT (weights)",
            "size(filter(weights, weight -> weight != 0)) AS n_live_rules",
            f"weights[{rule_index('rec')}] / {MILLION} AS rec_weight",
            f"weights[{rule_index('pass_td')}] / {MILLION} AS pass_td_weight",
        )
    )


def find_unscored_rules(leagues: DataFrame) -> DataFrame:
    """Summarize valid leagues' non-zero rules that valuation ignores as inactive or unknown."""
    return (
        leagues.selectExpr("explode(scoring_settings) AS (rule, setting)")
        .selectExpr(
            "rule",
            f"IF(rule IN ({to_sql_literals(INACTIVE_RULES)}), 'idle', 'unknown') AS kind",
            f"{clean_weight('setting')} AS weight",
        )
        .filter(f"weight != 0 AND rule NOT IN ({to_sql_literals(SCORING_RULES)})")
        .groupBy("rule", "kind")
        .agg(
            expr("count(*) AS n_leagues"),
            expr("min(weight) AS min_weight"),
            expr("max(weight) AS max_weight"),
        )
    )
