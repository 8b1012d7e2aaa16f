"""Mock drafts of past seasons, which compare drafting by value with drafting by raw points.

Leagues with the same format (rule set, size and starters) have identical drafts, so each format is
simulated once. Spark prunes each pool to the players who are draftable in that format. Only the
picks run in Python, because each one depends on the previous picks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type

from rosterlab.functions import snake
from rosterlab.functions.numbers import descending_sort_key
from rosterlab.functions.snake import simulate_picks_by_seat
from rosterlab.functions.text import to_sql_literals
from rosterlab.operators.joins import Dimension, lookup
from rosterlab.operators.ranking import (
    prune_top_n_candidates,
    get_max_group_size,
    numbered,
    running,
    top_n_per_group,
    filter_to_cutoff,
)
from rosterlab.operators.valuation import BOARD_ORDER, POOL_KEY, Valuation
from rosterlab.session import get_shuffle_partitions
from rosterlab.settings import POSITIONS
from rosterlab.sources.feeds import filter_seasons
from rosterlab.sources.scratch import materialize, materialize_with_metrics

# Pickle the draft logic by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(snake)

_DRAFT_KEY = ["rule_set", "league_size", "lineup", "season"]
_BY_POINTS = (descending_sort_key("fantasy_ppg"), "gsis_id")
_SEATS_PER_ROW = 32
_OUTCOME_SCHEMA = (
    "seat INT, picks ARRAY<STRING>, next_ppg DOUBLE, baseline_next_ppg DOUBLE"
)


def compare_draft_strategies(valuation: Valuation, seasons: Sequence[int]) -> DataFrame:
    """Return `picks` by value and both strategies' next-season points per league, season and seat.

    `valuation` must have its `source` set, and cover `seasons` and the season after each.
    """
    starter_counts = ", ".join(
        f"max(IF(position = '{position}', starters, 0))" for position in POSITIONS
    )
    leagues = materialize(
        filter_seasons(valuation.priced_levels, seasons)
        .where("starters > 0")
        .groupBy("league_id", "rule_set", "league_size", "season")
        .agg(
            expr(f"array({starter_counts}) AS lineup"),
            expr(
                "sort_array(collect_list(struct(position, replacement_ppg))) AS levels"
            ),
        )
    )
    players = _get_draftable_players(valuation, leagues.drop("league_id").distinct())
    outcomes = _simulate_drafts(players)
    league_dim = valuation.like_levels(leagues.drop("levels"))
    return league_dim.join_to(outcomes, _DRAFT_KEY).selectExpr(
        "league_id", "season", "inline(outcomes)"
    )


def _get_candidate_pool_rows(valuation: Valuation, depth: int) -> DataFrame:
    """Return, per rule set, all pool rows of players draftable within `depth` picks at a position.

    Candidates are a pool's top `depth` single-position players for the season, plus multi-position
    players ranked above that cutoff. All other rows are scored and compared, but not shuffled.
    """
    source = valuation.source
    season_key = ["gsis_id", "season"]
    career_key = ["rule_set", "gsis_id"]
    position_counts = source.sums.groupBy(season_key).agg(
        expr("count(DISTINCT position) AS n_positions")
    )
    multi_position_keys = Dimension(
        position_counts.where("n_positions > 1").select(season_key)
    )
    single_position, multi_position = (
        source.score(multi_position_keys.join_to(source.sums, season_key, how))
        for how in ("left_anti", "left_semi")
    )
    single_position = prune_top_n_candidates(
        single_position, POOL_KEY, _BY_POINTS, depth, valuation.largest_pool, "gsis_id"
    )
    top_players = materialize(
        top_n_per_group(single_position, POOL_KEY, _BY_POINTS, depth, "place")
    )
    above_cutoff = filter_to_cutoff(
        multi_position, top_players.where(f"place = {depth}"), POOL_KEY, _BY_POINTS
    )
    candidates = Dimension(
        top_players.select(career_key).union(above_cutoff.select(career_key)).distinct()
    )
    sums = lookup(
        source.sums,
        candidates.rows.select("gsis_id").distinct(),
        ["gsis_id"],
        "left_semi",
    )
    return candidates.join_to(source.score(sums), career_key, "left_semi")


def _get_draftable_players(valuation: Valuation, drafts: DataFrame) -> DataFrame:
    """Return the top N players per draft and position, where N is the number of starter slots.

    A multi-position player is assigned their most valuable position, which depends on the format.
    Only single-position players therefore count towards the cutoff used to prune each pool.
    """
    slots, (depth,) = materialize_with_metrics(
        drafts.selectExpr(
            *_DRAFT_KEY, "map_from_entries(levels) AS level_at", "inline(levels)"
        )
        .selectExpr(
            "*",
            f"int(array_position(array({to_sql_literals(POSITIONS)}), position)) - 1 AS slot",
        )
        .selectExpr("*", "bigint(league_size) * lineup[slot] AS n_slots"),
        "coalesce(max(n_slots), 1)",
    )
    careers = materialize(_get_candidate_pool_rows(valuation, depth))
    max_pool_size = get_max_group_size(careers, POOL_KEY)
    career_partition = "PARTITION BY rule_set, gsis_id"
    next_season = f"lead(struct(season, fantasy_ppg)) OVER ({career_partition}, position ORDER BY season)"
    pools = careers.repartition("rule_set", "gsis_id").selectExpr(
        *POOL_KEY,
        "gsis_id",
        "fantasy_ppg",
        f"collect_list(struct(position, fantasy_ppg)) OVER ({career_partition}, season) AS roles",
        f"{next_season} AS next",
    )
    running_counts = running(
        pools,
        POOL_KEY,
        _BY_POINTS,
        {"n_sure": ("sum", "int(size(roles) = 1)")},
        group_bound=max_pool_size,
    )
    depths = slots.groupBy(*POOL_KEY).agg(F.max("n_slots").alias("depth"))
    pruned_pools = lookup(running_counts, depths, POOL_KEY).where("n_sure <= depth")

    sort_key = f"struct({descending_sort_key('vor')} AS key, position)"
    other_sort_key = f"struct({descending_sort_key('r.fantasy_ppg - level_at[r.position]')} AS key, r.position)"
    candidates = (
        lookup(pruned_pools, slots, POOL_KEY)
        .where("n_sure <= n_slots")
        .selectExpr("*", "fantasy_ppg - replacement_ppg AS vor")
        .where(
            f"NOT exists(roles, r -> level_at[r.position] IS NOT NULL AND {other_sort_key} < {sort_key})"
        )
        .selectExpr(
            *_DRAFT_KEY,
            "slot",
            "n_slots",
            "gsis_id",
            "position",
            "fantasy_ppg",
            "vor",
            "IF(next.season = season + 1, next.fantasy_ppg, 0) AS next_ppg",
        )
    )
    ranked = numbered(
        candidates,
        [*_DRAFT_KEY, "slot"],
        _BY_POINTS,
        "place",
        group_bound=max_pool_size,
    )
    draftable = ranked.where("place <= n_slots")
    return numbered(
        draftable,
        _DRAFT_KEY,
        BOARD_ORDER,
        "value_rank",
        group_bound=len(POSITIONS) * max_pool_size,
    )


def _simulate_drafts(players: DataFrame) -> DataFrame:
    """Simulate each draft and return its per-seat `outcomes`.

    The player array collected into a row is bounded by the number of picks in the draft.
    """

    def simulate_seats(
        pool: pa.Array, lineup: list[int], n_seats: int, first_seat: int
    ) -> Iterator[tuple]:
        slots, value_ranks = (
            pool.field(name).to_numpy() for name in ("slot", "value_rank")
        )
        player_ids = pool.field("gsis_id").to_pylist()
        next_ppg = np.append(pool.field("next_ppg").to_numpy(), 0)
        seats = np.arange(first_seat, min(first_seat + _SEATS_PER_ROW, n_seats))
        by_value, by_points = simulate_picks_by_seat(
            slots, value_ranks, np.array(lineup), n_seats, seats
        )
        for seat, value_picks, baseline_picks in zip(seats, by_value, by_points):
            picks = [player_ids[i] for i in value_picks[value_picks >= 0]]
            yield seat + 1, picks, next_ppg[value_picks].sum(), next_ppg[
                baseline_picks
            ].sum()

    @arrow_udf(f"ARRAY<STRUCT<{_OUTCOME_SCHEMA}>>")
    def simulate_batch(
        pools: pa.Array,
        lineups: pa.Array,
        league_sizes: pa.Array,
        first_seats: pa.Array,
    ) -> pa.Array:
        rows = zip(
            pools,
            lineups.to_pylist(),
            league_sizes.to_pylist(),
            first_seats.to_pylist(),
        )
        return pa.array(
            [list(simulate_seats(pool.values, *args)) for pool, *args in rows],
            arrow_type,
        )

    arrow_type = to_arrow_type(simulate_batch.returnType)
    player_struct = f"struct({', '.join(_BY_POINTS)}, slot, value_rank, next_ppg)"
    return (
        players.groupBy(*_DRAFT_KEY)
        .agg(expr(f"sort_array(collect_list({player_struct})) AS players"))
        .selectExpr(
            "*",
            f"explode(sequence(0, league_size - 1, {_SEATS_PER_ROW})) AS first_seat",
        )
        .repartition(
            get_shuffle_partitions(players.sparkSession), *_DRAFT_KEY, "first_seat"
        )
        .select(
            *_DRAFT_KEY,
            simulate_batch("players", "lineup", "league_size", "first_seat").alias(
                "outcomes"
            ),
        )
    )
