"""Point-in-time queries for the top available ranks in a ranked list.

Ranks are taken and released over time, and many queries ask for the first few available ones.
Joining each query to every earlier event would be quadratic in the length of the history. Instead,
as in a segment tree, each availability interval is split into aligned blocks of 1, 2, 4, ... time
steps. Each block keeps only its top ranks, and a query reads the one block per level that contains
its time step. The cost is O((events + result rows) * log(history length)).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlab.operators.joins import Dimension
from rosterlab.operators.ranking import explode_sequence, numbered, running
from rosterlab.sources.scratch import materialize


def find_first_available_ranks(
    queries: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each query's top available ranks as rows of `keys`, `question`, `place` and `list_rank`.

    Args:
        queries: Rows of `keys`, `question` (query ID), `moment` (time step), `wanted` (number of
            ranks to return) and `n_places` (list length).
        events: Rows of `keys`, `place` (1-based rank), `moment` (effective time step) and `takes`
            (true for a take, false for a release). A rank's events alternate, starting with a take.
        keys: The columns that identify a list and its history. All ranks are available at time 0.
    """
    keys = list(keys)
    events = materialize(events.select(*keys, "place", "moment", "takes"))
    event_counts = events.groupBy(*keys).agg(expr("count(*) AS n_moves"))
    list_stats = Dimension(
        queries.groupBy(*keys, "n_places")
        .agg(
            expr("max(wanted) AS most_wanted"),
            expr("length(bin(max(moment))) AS n_bits"),
        )
        .join(event_counts, keys, "left")
        .fillna({"n_moves": 0})
        .selectExpr("*", "int(least(n_places, most_wanted + n_moves)) AS depth")
        .drop("n_places")
    )
    max_group_size = list_stats.rows.selectExpr(
        "coalesce(max(depth + n_moves), 0)"
    ).first()[0]

    block_key = [*keys, "level", "block"]
    available = _blocks(
        _get_availability_intervals(list_stats, events, keys, max_group_size)
    ).select(*block_key, "place", "most_wanted")
    top_per_block = numbered(
        available, block_key, ["place"], "block_rank", group_bound=max_group_size
    ).filter("block_rank <= most_wanted")
    query_blocks = (
        list_stats.join_to(queries, keys)
        .selectExpr("*", "explode(sequence(0, n_bits)) AS level")
        .selectExpr(
            *keys, "question", "wanted", "level", "shiftright(moment, level) AS block"
        )
    )
    candidates = query_blocks.join(top_per_block, block_key).filter(
        "block_rank <= wanted"
    )
    candidates = candidates.select(*keys, "question", "wanted", "place")
    ranked = numbered(
        candidates,
        ["question", *keys],
        ["place"],
        "list_rank",
        group_bound=max_group_size,
    )
    return ranked.filter("list_rank <= wanted").drop("wanted")


def _get_availability_intervals(
    list_stats: Dimension, events: DataFrame, keys: list[str], max_group_size: int
) -> DataFrame:
    """Return the half-open intervals [`start`, `stop`) during which each rank is available.

    Every rank that can appear in a result gets a sentinel take event at the end of the timeline.
    Each interval then ends at a take and starts at the preceding release, or at 0.
    """
    end_time = "shiftleft(1L, n_bits)"
    common_columns = [*keys, "n_bits", "most_wanted"]
    sentinels = explode_sequence(
        list_stats.rows.select(*common_columns, "depth"), "depth", "place"
    ).selectExpr("*", f"{end_time} AS moment", "true AS takes")
    events_in_range = list_stats.join_to(events, keys).filter(
        f"moment < {end_time} AND place <= depth"
    )
    history = running(
        sentinels.unionByName(events_in_range.select(sentinels.columns)),
        [*keys, "place"],
        ["moment"],
        {
            "given_at": ("max", "IF(takes, NULL, moment)"),
            "taken_at": ("max", "IF(takes, moment, NULL)"),
        },
        include_row=False,
        group_bound=max_group_size,
    )
    return history.filter(
        "takes AND (taken_at IS NULL OR given_at > taken_at)"
    ).selectExpr(
        *common_columns, "place", "coalesce(given_at, 0) AS start", "moment AS stop"
    )


def _blocks(intervals: DataFrame) -> DataFrame:
    """Split each interval into the fewest aligned blocks, at most one per level at either end.

    Block b of a level covers the time steps t with t >> level = b. `low` and `high` are the first
    and last blocks within the interval. Each is emitted unless its parent block is also within it.
    """
    return (
        intervals.selectExpr("*", "explode(sequence(0, n_bits)) AS level")
        .selectExpr(
            "*",
            "-shiftright(-start, level) AS low",
            "shiftright(stop, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr(
            "*",
            "stack(2, IF(low % 2 = 1, low, NULL), IF(high % 2 = 0, high, NULL)) AS block",
        )
        .filter("block IS NOT NULL")
    )
