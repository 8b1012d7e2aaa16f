"""Streaming jobs that process draft events."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array

from rosterlab.operators import drafts
from rosterlab.operators.boards import CLIFF_COLUMNS, find_cliffs
from rosterlab.operators.joins import Dimension
from rosterlab.operators.ranking import top_n_per_group
from rosterlab.operators.valuation import BOARD_ORDER, Valuation
from rosterlab.session import run_concurrently
from rosterlab.settings import Settings
from rosterlab.sources.buckets import BucketedTable
from rosterlab.sources.scratch import materialize
from rosterlab.sources.stored import KeyedTable
from rosterlab.streaming.job import StreamJob

_BOARD_ENTRY_COLUMNS = (
    "list_rank gsis_id display_name position position_rank vor n_games".split()
)


class DraftState(StreamJob):
    """Tracks drafted players per league. The highest `seq` wins, regardless of arrival order."""

    def __init__(self, events_df: DataFrame, folder: str) -> None:
        table = KeyedTable(events_df.sparkSession, f"{folder}/table", drafts.PICK_KEY)
        super().__init__(drafts.get_latest_draft_status(events_df), folder, table)

    def absorb(self, batch_df: DataFrame) -> DataFrame:
        return self.table.upsert(batch_df)


class PickTrends(StreamJob):
    """Counts each player's picks and undone picks per UTC day, across all leagues."""

    def __init__(self, events_df: DataFrame, folder: str) -> None:
        table = KeyedTable(
            events_df.sparkSession, f"{folder}/table", ["event_day", "gsis_id"]
        )
        super().__init__(drafts.count_daily_events(events_df), folder, table)

    def absorb(self, batch_df: DataFrame) -> DataFrame:
        return self.table.upsert(batch_df)


class LiveBoards(StreamJob):
    """Maintains each league's best available players and value cliffs under a static valuation.

    A league's top-N board and cliffs are stored in one row, so readers always see both as of the
    same pick. Each micro-batch recomputes only the affected leagues and reads only their buckets
    of picks, replacement levels and player pools.
    """

    def __init__(
        self,
        events_df: DataFrame,
        valuation: Valuation,
        folder: str,
        settings: Settings,
    ) -> None:
        spark = events_df.sparkSession
        table = KeyedTable(spark, f"{folder}/table", ["league_id"])
        super().__init__(drafts.get_latest_draft_status(events_df), folder, table)
        self._state = KeyedTable(
            spark, f"{folder}/draft_state", drafts.PICK_KEY, ["league_id"]
        )
        self._valuation = valuation
        self._settings = settings

    def absorb(self, batch_df: DataFrame) -> DataFrame:
        # The pools are ranked only once. Overlap that with the upsert to speed up the first batch.
        tasks = (
            lambda: self._state.upsert(batch_df),
            lambda: self._valuation.ranked_pools,
        )
        return run_concurrently(self.spark, *tasks)[0]

    def publish(self, upserted_df: DataFrame | None) -> None:
        if upserted_df is None:
            self.table.replace(
                self._boards_and_cliffs(self._valuation, self._state.read())
            )
            return
        affected_leagues_df = Dimension(
            upserted_df.select("league_id").distinct()
        ).hinted
        levels = Dimension(self._levels.matching(affected_leagues_df))
        pools_df = self._pools.matching(levels.hinted.select("rule_set"))
        updates_df = self._boards_and_cliffs(
            Valuation(pools_df, levels), self._state.read(affected_leagues_df)
        )
        self.table.upsert(updates_df)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr("league_id", "inline(board)")

    def cliffs(self) -> DataFrame:
        """Return the published value cliffs among each league's available players."""
        return self.table.read().selectExpr("league_id", "inline(cliffs)")

    @cached_property
    def _levels(self) -> BucketedTable:
        return BucketedTable(self._valuation.levels, ["league_id"])

    @cached_property
    def _pools(self) -> BucketedTable:
        return BucketedTable(self._valuation.ranked_pools, ["rule_set"])

    def _boards_and_cliffs(
        self, valuation: Valuation, state_df: DataFrame
    ) -> DataFrame:
        board_size = self._settings.board_size
        cliff_depth = self._settings.cliff_depth
        drafted_df = state_df.filter("drafted").select(*drafts.PICK_KEY)
        available_df = materialize(
            valuation.best_left(drafted_df, max(board_size, cliff_depth))
        )
        board_df = top_n_per_group(
            available_df, ["league_id"], BOARD_ORDER, board_size, "list_rank"
        )
        cliffs_df = find_cliffs(
            available_df.filter(f"available_rank <= {cliff_depth}"),
            ["league_id", "position"],
            "available_rank",
            "vor",
        )
        entries_df = (
            valuation.levels.select("league_id")
            .unionByName(
                _pack_into_struct(board_df, _BOARD_ENTRY_COLUMNS, "board"),
                allowMissingColumns=True,
            )
            .unionByName(
                _pack_into_struct(cliffs_df, CLIFF_COLUMNS, "cliffs"),
                allowMissingColumns=True,
            )
        )
        agg_exprs = (
            sort_array(collect_list(name)).alias(name) for name in ("board", "cliffs")
        )
        return entries_df.groupBy("league_id").agg(*agg_exprs)


def _pack_into_struct(
    df: DataFrame, fields: Sequence[str], struct_col: str
) -> DataFrame:
    return df.selectExpr("league_id", f"struct({', '.join(fields)}) AS {struct_col}")
