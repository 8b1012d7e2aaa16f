"""Estimate a league's best available players at the start of each round from real platform drafts.

In a draft, a position's top player is the best available until picked, then the next best, and so
on. These intervals are computed in one pass over the position's drafted players, which avoids
comparing each round with a board. Leagues with the same rule set and size are computed once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rosterlab.functions.numbers import round_to_nine_decimals
from rosterlab.functions.text import to_sql_literals
from rosterlab.operators.joins import fan_out_join, lookup
from rosterlab.operators.ranking import running
from rosterlab.operators.valuation import POOL_KEY, Valuation
from rosterlab.settings import POSITIONS
from rosterlab.sources.scratch import materialize

_FORMAT_KEY = [*POOL_KEY, "league_size"]


def compute_round_outlook(
    picks: DataFrame, valuation: Valuation, round_counts: DataFrame
) -> DataFrame:
    """Average the best available value across drafts, per valued league, position and round.

    `picks` comes from `get_active_picks`, and `round_counts` has `n_rounds` for each `league_id`.
    Round r begins after (r - 1) * `league_size` picks, and drafts that have not gone further are
    excluded from that round. `wait_cost` is the mean drop in value by the league's next round.
    """
    levels = materialize(valuation.priced_levels.join(round_counts, "league_id"))
    formats = levels.groupBy(*_FORMAT_KEY).agg(F.max("n_rounds").alias("n_rounds"))
    first_round = "int((since + league_size - 1) DIV league_size + 1)"
    last_round = "int(least((until - 1) DIV league_size + 1, n_rounds))"
    next_round_ppg = f"lead(fantasy_ppg) OVER (PARTITION BY {', '.join(_FORMAT_KEY)}, draft ORDER BY round)"
    best_available = (
        lookup(_get_best_available_intervals(picks, valuation), formats, POOL_KEY)
        .filter(f"{first_round} <= {last_round}")
        .selectExpr("*", f"explode(sequence({first_round}, {last_round})) AS round")
        .selectExpr("*", f"fantasy_ppg - {next_round_ppg} AS fall")
    )
    by_player = best_available.groupBy(
        *_FORMAT_KEY, "round", "gsis_id", "fantasy_ppg"
    ).agg(
        expr("count(*) AS n"), expr("count(fall) AS n_falls"), expr("sum(fall) AS fall")
    )
    by_round = by_player.groupBy(*_FORMAT_KEY, "round").agg(
        expr("sum(n) AS n_drafts"),
        expr("sum(n * fantasy_ppg) / sum(n) AS mean_ppg"),
        expr("min(struct(-n, gsis_id)).gsis_id AS likely_gsis_id"),
        expr("try_divide(sum(fall), sum(n_falls)) AS fall"),
    )
    wait_cost = round_to_nine_decimals("IF(fall < 0, 0, fall)")
    return (
        fan_out_join(levels, materialize(by_round), _FORMAT_KEY)
        .filter("round <= n_rounds")
        .selectExpr(
            "league_id",
            "position",
            "round AS draft_round",
            "n_drafts",
            f"{round_to_nine_decimals('mean_ppg - replacement_ppg')} AS mean_vor",
            "likely_gsis_id",
            f"IF(round < n_rounds, {wait_cost}, NULL) AS wait_cost",
        )
    )


def _get_best_available_intervals(picks: DataFrame, valuation: Valuation) -> DataFrame:
    """Return the best available player per `draft`, pool and pick-count range [`since`, `until`)."""
    picks = materialize(
        picks.selectExpr("league_id AS draft", "gsis_id", "pick_number")
    )
    ranked = valuation.ranked_pools.select(
        *POOL_KEY, "position_rank", "gsis_id", "fantasy_ppg"
    )
    drafted = lookup(picks, ranked.drop("fantasy_ppg"), ["gsis_id"]).drop("gsis_id")
    draft_lengths = materialize(
        picks.groupBy("draft").agg(F.max("pick_number").alias("n_picks"))
    )
    # A rank 0 sentinel marks the start of a draft, so a position with no picks gets an interval.
    sentinels = draft_lengths.selectExpr(
        "draft", f"explode(array({to_sql_literals(POSITIONS)})) AS position"
    )
    sentinels = lookup(
        sentinels, valuation.priced_levels.select(*POOL_KEY).distinct(), ["position"]
    )
    running_stats = running(
        drafted.unionByName(
            sentinels.selectExpr("*", "0 AS position_rank", "0L AS pick_number")
        ),
        ["draft", *POOL_KEY],
        ["position_rank"],
        {"n_passed": ("sum", "1"), "since": ("max", "pick_number")},
        group_bound=valuation.largest_pool + 1,
    )
    interval_starts = running_stats.filter("n_passed = position_rank + 1").selectExpr(
        "draft", *POOL_KEY, "position_rank + 1 AS position_rank", "since"
    )
    intervals = (
        interval_starts.join(drafted, ["draft", *POOL_KEY, "position_rank"], "left")
        .join(draft_lengths, "draft")
        .selectExpr(*interval_starts.columns, "coalesce(pick_number, n_picks) AS until")
        .filter("since < until")
    )
    return lookup(materialize(intervals), ranked, [*POOL_KEY, "position_rank"])
