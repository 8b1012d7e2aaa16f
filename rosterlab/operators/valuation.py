"""Value over replacement (VOR): points per game above the best player who would not start.

Within a position, leagues that share a rule set rank players identically and differ only in their
replacement level. Players are therefore stored once per rule set (pools), and leagues once per
position (levels). A league's full board is only built on demand, so reports across all leagues
scale as O(leagues + players) rather than O(leagues * players).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from rosterlab.functions.numbers import descending_sort_key, round_to_nine_decimals
from rosterlab.operators.joins import Dimension, lookup, row_size_expr
from rosterlab.operators.leagues import (
    STARTER_COLUMNS,
    replacement_rank,
    rule_sets,
    get_starter_slots,
    with_rule_set,
)
from rosterlab.operators.ranking import (
    prune_top_n_candidates,
    get_max_group_size,
    get_group_limit_threshold,
    numbered,
    running,
    top_n_per_group,
)
from rosterlab.operators.scoring import (
    replicate_by_position,
    compute_points_per_game,
    compute_pool_sizes,
)
from rosterlab.session import get_max_broadcast_bytes
from rosterlab.sources.scratch import materialize, materialize_with_metrics

POOL_KEY = ("rule_set", "season", "position")
SLOT_KEY = ("league_id", "season", "position")

VALUE_COLUMNS = (
    "gsis_id",
    "display_name",
    "position",
    "fantasy_ppg",
    "n_games",
    "replacement_ppg",
    "vor",
)

# Sort by descending VOR, breaking ties by ID so the order is deterministic.
BOARD_ORDER = (descending_sort_key("vor"), "gsis_id", "position")
_POOL_ORDER = (descending_sort_key("fantasy_ppg"), "gsis_id")


@dataclass(frozen=True)
class PoolSource:
    """The pools' materialized season sums, for filtering players before the rule set fan-out."""

    sums: DataFrame
    rule_sets: Dimension
    min_games: int

    def score(self, season_sums: DataFrame) -> DataFrame:
        """Compute the pool rows for `season_sums`, which may be any subset of `sums`."""
        return compute_points_per_game(season_sums, self.rule_sets, self.min_games)


class PreparedLeagues:
    """Valid leagues, materialized once with size metrics for reuse across valuations.

    Attributes:
        rows: The leagues after applying `with_rule_set`.
        rule_sets: Their distinct weights, ready for scoring.
        slots: The output of `get_starter_slots`, at most `slot_bytes` in memory.
        depth: The largest replacement rank within the group limit threshold.
        has_deeper: Whether any league has a replacement rank beyond that threshold.
    """

    def __init__(self, valid_leagues: DataFrame) -> None:
        spark = valid_leagues.sparkSession
        leagues = with_rule_set(valid_leagues)
        rank_limit = get_group_limit_threshold(spark)
        ranks = [replacement_rank(column) for column in STARTER_COLUMNS.values()]
        ranks_within_limit = (
            f"IF({rank} <= {rank_limit}, {rank}, 1)" for rank in ranks
        )
        # Upper bound: one slot row per position, each no larger than the league row without weights.
        self.rows, (self.slot_bytes, self.depth, self.has_deeper) = (
            materialize_with_metrics(
                leagues,
                f"coalesce(sum({row_size_expr(leagues.drop('weights'))}), 0) * {len(ranks)}",
                f"coalesce(max(greatest({', '.join(ranks_within_limit)})), 1)",
                f"max(greatest({', '.join(ranks)})) > {rank_limit} IS TRUE",
            )
        )
        self.slots = get_starter_slots(self.rows)
        self.rule_sets = replicate_by_position(rule_sets(self.rows))

    def value_sums(
        self,
        season_sums: DataFrame,
        seasons: Sequence[int],
        min_games: int,
        materialize_pools: bool = False,
    ) -> "Valuation":
        """Score `season_sums` into pools and return their valuation.

        Set `materialize_pools` if the pools will be read repeatedly. They are the cross product of
        rule sets and players, so only the top players of each pool are shuffled.
        """
        source = PoolSource(season_sums, self.rule_sets, min_games)
        pools = (
            materialize(source.score(season_sums))
            if materialize_pools
            else source.score(season_sums)
        )
        pool_sizes = (
            None
            if materialize_pools
            else compute_pool_sizes(season_sums, self.rule_sets, min_games)
        )
        valuation = self.value(
            pools,
            seasons,
            pool_sizes,
            get_max_group_size(season_sums, ["season", "position"]),
        )
        valuation.source = source
        return valuation

    def value(
        self,
        pools: DataFrame,
        seasons: Sequence[int],
        pool_sizes: DataFrame | None = None,
        max_pool_size: int = 0,
    ) -> "Valuation":
        """Compute replacement levels from `pools`, the `compute_points_per_game` output for `seasons`.

        If `pool_sizes` is omitted, the pools are scanned twice and should be materialized. Passing
        an upper bound as `max_pool_size` avoids fully sorting large pools.
        """
        if pool_sizes is None:
            pool_sizes = pools.groupBy(*POOL_KEY).agg(expr("count(*) AS pool_size"))
        candidates = prune_top_n_candidates(
            pools, POOL_KEY, _POOL_ORDER, self.depth, max_pool_size, "gsis_id"
        )
        top_by_pool = top_n_per_group(
            candidates, POOL_KEY, _POOL_ORDER, self.depth, "place"
        ).groupBy(*POOL_KEY)
        ppg_arrays = top_by_pool.agg(
            expr("sort_array(collect_list(struct(place, fantasy_ppg))) ladder")
        )
        replacement_entry = (
            f"get(ladder, int(least(replacement_rank - 1, {self.depth})))"
        )
        levels = (
            self.slots.withColumn("season", explode(lit(list(seasons))))
            .join(
                pool_sizes.hint("merge").join(ppg_arrays, list(POOL_KEY)).hint("merge"),
                list(POOL_KEY),
                "left",
            )
            .selectExpr(
                "* EXCEPT (pool_size, ladder)",
                "coalesce(pool_size, 0) AS pool_size",
                f"{replacement_entry}.fantasy_ppg AS replacement_ppg",
            )
        )
        if self.has_deeper:
            levels = self._with_deep_levels(materialize(levels), pools)
        # A level row adds three fixed-width columns to a slot row, so it is under twice the size.
        can_broadcast = 2 * self.slot_bytes * len(seasons) <= get_max_broadcast_bytes(
            pools.sparkSession
        )
        return Valuation(pools, Dimension(materialize(levels), can_broadcast))

    def _with_deep_levels(self, levels: DataFrame, pools: DataFrame) -> DataFrame:
        """Fill in replacement levels ranked beyond `depth`, fully ranking only the affected pools."""
        is_deep = f"replacement_rank BETWEEN {self.depth + 1} AND pool_size"
        deep_levels = levels.filter(is_deep).drop("replacement_ppg")
        ranked = numbered(
            pools.join(deep_levels, list(POOL_KEY), "left_semi"),
            POOL_KEY,
            _POOL_ORDER,
            "place",
        )
        ppg_by_rank = ranked.selectExpr(
            *POOL_KEY, "place AS replacement_rank", "fantasy_ppg replacement_ppg"
        )
        filled_levels = deep_levels.join(ppg_by_rank, [*POOL_KEY, "replacement_rank"])
        return levels.filter(f"NOT ({is_deep})").unionByName(filled_levels)


class Valuation:
    """Player values for a set of leagues, as returned by `PreparedLeagues.value`.

    Attributes:
        pools: One row per rule set, season, position and player.
        levels: One row per league, season and position, with the slot columns, `pool_size` and
            `replacement_ppg`, which is null if the pool is too small to have a replacement player.
        source: The inputs used to score the pools, if built by `PreparedLeagues.value_sums`.
    """

    def __init__(self, pools: DataFrame, levels: Dimension) -> None:
        self.pools = pools
        self.levels = levels.rows
        self.source: PoolSource | None = None
        self._levels = levels

    def like_levels(self, df: DataFrame) -> Dimension:
        """Wrap `df`, which must be no larger than `levels`, in a `Dimension` without measuring it."""
        return Dimension(df, self._levels.is_small)

    @property
    def priced_levels(self) -> DataFrame:
        """The levels that have a replacement player. Only these positions appear on a board."""
        return self.levels.filter("replacement_ppg IS NOT NULL")

    def short_positions(self) -> DataFrame:
        """Return the positions with too few players to have a replacement level."""
        return self.levels.filter("replacement_ppg IS NULL").select(
            "league_id", "season", "position", "replacement_rank", "pool_size"
        )

    @cached_property
    def leagues(self) -> Dimension:
        """The leagues in this valuation, with their `rule_set` and `league_size`."""
        league_formats = self.levels.select("league_id", "rule_set", "league_size")
        return self.like_levels(league_formats.distinct())

    @cached_property
    def ranked_pools(self) -> DataFrame:
        """The pools with every player's `position_rank`."""
        if "position_rank" in self.pools.columns:
            return self.pools
        return materialize(
            numbered(
                self.pools,
                POOL_KEY,
                _POOL_ORDER,
                "position_rank",
                group_bound=self.largest_pool,
            )
        )

    def pool_leaders(self, n: int) -> DataFrame:
        """Return the top `n` players in each pool with their `position_rank`."""
        candidates = prune_top_n_candidates(
            self.pools, POOL_KEY, _POOL_ORDER, n, self.largest_pool, "gsis_id"
        )
        return top_n_per_group(candidates, POOL_KEY, _POOL_ORDER, n, "position_rank")

    def down_to(self, n: int) -> "Valuation":
        """Return a valuation truncated to the top `n` players per pool, for queries that need no more."""
        return Valuation(materialize(self.pool_leaders(n)), self._levels)

    def boards(self, pool_rows: DataFrame | None = None) -> DataFrame:
        """Compute each league's `vor` for all players, or for `pool_rows` derived from the pools."""
        return _with_vor(
            self._levels.join_to(
                self.pools if pool_rows is None else pool_rows, POOL_KEY
            )
        )

    def leaders(self, n: int) -> DataFrame:
        """Return each league's top `n` board rows per position."""
        return _with_vor(lookup(self.levels, self.pool_leaders(n), POOL_KEY))

    def board_rows_of(self, players: DataFrame) -> DataFrame:
        """Join `players` to their board rows by `league_id` and `gsis_id`."""
        pool_rows = self._pool_rows_of(players, self.pools)
        return _with_vor(pool_rows.join(self._levels.hinted, list(SLOT_KEY)))

    def best_left(self, taken_players: DataFrame, n: int) -> DataFrame:
        """Return the top `n` board rows per league and position, excluding `taken_players`.

        `taken_players` must contain distinct (`league_id`, `gsis_id`) pairs. Available players are
        found from the gaps between taken ranks, so the cost scales with the number of picks rather
        than the board size. Results are ranked by `available_rank`.
        """
        taken_ranks = self._pool_rows_of(taken_players, self.ranked_pools).select(
            *SLOT_KEY, "position_rank"
        )
        sentinels = self.priced_levels.selectExpr(
            *SLOT_KEY, "int(pool_size + 1) AS position_rank"
        )
        gap_ends = running(
            taken_ranks.unionByName(sentinels),
            SLOT_KEY,
            ["position_rank"],
            {"n_gone": ("sum", "1"), "last_gone": ("max", "position_rank")},
            include_row=False,
            group_bound=self.largest_pool + 1,
        )
        # A player's available rank is their position rank minus the number of taken ranks before it.
        first_rank = "int(last_gone + 1 - n_gone)"
        last_rank = f"int(least(position_rank - 1 - n_gone, {n}))"
        return (
            gap_ends.fillna({"n_gone": 0, "last_gone": 0})
            .filter(f"{first_rank} <= {last_rank}")
            .selectExpr(
                *SLOT_KEY,
                "n_gone",
                f"explode(sequence({first_rank}, {last_rank})) AS available_rank",
            )
            .selectExpr(
                *SLOT_KEY,
                "available_rank",
                "int(available_rank + n_gone) AS position_rank",
            )
            .join(self._levels.hinted, list(SLOT_KEY))
            .join(self.ranked_pools, [*POOL_KEY, "position_rank"])
            .transform(_with_vor)
        )

    def consensus(self) -> DataFrame:
        """Return each player's mean, min and max VOR and best and worst rank across all leagues."""
        level_stats = self.priced_levels.groupBy(*POOL_KEY).agg(
            expr("count(*) AS n"),
            expr("sum(replacement_ppg) AS sum_level"),
            expr("min(replacement_ppg) AS min_level"),
            expr("max(replacement_ppg) AS max_level"),
        )
        mean_vor = "sum(n * fantasy_ppg - sum_level) / sum(n)"
        return (
            lookup(self.ranked_pools, level_stats, POOL_KEY)
            .groupBy("gsis_id", "position", "display_name")
            .agg(
                expr("sum(n) AS n_leagues"),
                expr(f"{round_to_nine_decimals(mean_vor)} AS mean_vor"),
                expr(
                    f"{round_to_nine_decimals('min(fantasy_ppg - max_level)')} AS min_vor"
                ),
                expr(
                    f"{round_to_nine_decimals('max(fantasy_ppg - min_level)')} AS max_vor"
                ),
                expr("min(position_rank) AS best_rank"),
                expr("max(position_rank) AS worst_rank"),
            )
        )

    @cached_property
    def largest_pool(self) -> int:
        """An upper bound on the number of players in any pool."""
        return self.levels.selectExpr("coalesce(max(pool_size), 0)").first()[0]

    def _pool_rows_of(self, players: DataFrame, pools: DataFrame) -> DataFrame:
        players_with_rule_set = self.leagues.join_to(players, ["league_id"]).drop(
            "league_size"
        )
        return players_with_rule_set.join(pools, ["rule_set", "gsis_id"]).drop(
            "rule_set"
        )


def _with_vor(paired: DataFrame) -> DataFrame:
    """Add `vor` to pool rows joined to their levels, dropping rows with no replacement level."""
    valid_rows = paired.filter("replacement_ppg IS NOT NULL")
    return valid_rows.selectExpr("*", "fantasy_ppg - replacement_ppg AS vor")
