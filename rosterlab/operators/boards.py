"""Draft board queries: rankings, top-N lists, value cliffs and board diffs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from rosterlab.functions.numbers import descending_sort_key, round_to_nine_decimals
from rosterlab.functions.text import search_text
from rosterlab.operators.ranking import (
    first,
    get_max_group_size,
    numbered,
    top_n_per_group,
)
from rosterlab.operators.valuation import BOARD_ORDER
from rosterlab.settings import POSITIONS
from rosterlab.sources.scratch import materialize

BOARD_KEY = ("league_id", "gsis_id", "position")

# Sort by expected value descending, nulls last.
EXPECTED_VALUE_ORDER = ("ex_value IS NULL", "-ex_value", "gsis_id", "position")

# Supported position filters, sort orders and output columns for board queries.
SCOPES = ("ALL", *POSITIONS)
SORT_ORDERS = {"vor": BOARD_ORDER, "ex_value": EXPECTED_VALUE_ORDER}
DISPLAY_COLUMNS = (
    "gsis_id",
    "position_rank",
    "display_name",
    "position",
    "vor",
    "ex_value",
    "boom_prob",
)

# Cliff report columns, selected from `find_cliffs` output. Requires `league_size`.
CLIFF_COLUMNS = (
    "position",
    "cliff_rank",
    "cliff_size",
    "int(ceil(cliff_rank / league_size)) AS approx_round",
    "player_before_cliff",
    "player_after_cliff",
)

# Row limits for a board's top-N summaries.
TOP_OVERALL = 30
TOP_EXPECTED_VALUE = 20
TOP_PER_POSITION = 12


def with_position_rank(board: DataFrame) -> DataFrame:
    """Rank players on stored boards by league and position. Draft picks do not affect this rank."""
    keys = ["league_id", "position"]
    max_group_size = get_max_group_size(board, keys)
    return numbered(
        board, keys, BOARD_ORDER, "position_rank", group_bound=max_group_size
    )


def get_top_overall(board: DataFrame, n: int = TOP_OVERALL) -> DataFrame:
    """Return each league's top `n` rows by value, with `overall_rank`."""
    return top_n_per_group(board, ["league_id"], BOARD_ORDER, n, "overall_rank")


def get_top_by_expected_value(
    board: DataFrame, positions: Sequence[str], n: int = TOP_EXPECTED_VALUE
) -> DataFrame:
    """Return each league's top `n` players at `positions` by expected value, with `list_rank`."""
    filtered = board.filter(col("position").isin(*positions))
    return top_n_per_group(
        filtered, ["league_id"], EXPECTED_VALUE_ORDER, n, "list_rank"
    )


def build_summaries(
    board: DataFrame, positions: Sequence[str], cliff_depth: int
) -> dict[str, DataFrame]:
    """Return the cliff report and three top-N lists, keyed by name, from one materialized ranking.

    The expected value list only includes players at `positions`.
    """
    expected_value_label = when(col("position").isin(*positions), "EXPECTED")
    list_labels = array(lit("ALL"), "position", expected_value_label)
    order_by = [
        "list = 'EXPECTED' AND ex_value IS NULL",
        f"IF(list = 'EXPECTED', -ex_value, {BOARD_ORDER[0]})",
        *BOARD_ORDER[1:],
    ]
    max_list_size = max(TOP_OVERALL, TOP_EXPECTED_VALUE, TOP_PER_POSITION, cliff_depth)
    exploded = board.withColumn("list", explode(list_labels)).filter("list IS NOT NULL")
    ranking = materialize(
        top_n_per_group(
            exploded, ["league_id", "list"], order_by, max_list_size, "place"
        )
    )

    def select_top_n(list_expr: str, n: int, rank_col: str) -> DataFrame:
        top_rows = ranking.filter(f"list = {list_expr} AND place <= {n}")
        return top_rows.withColumn(rank_col, col("place")).drop("list", "place")

    top_players = select_top_n("position", cliff_depth, "position_rank")
    cliffs = find_cliffs(top_players, ["league_id", "position"], "position_rank", "vor")
    return {
        "cliffs": cliffs.selectExpr("league_id", *CLIFF_COLUMNS),
        "top_overall": select_top_n("'ALL'", TOP_OVERALL, "overall_rank"),
        "top_expected_value": select_top_n(
            "'EXPECTED'", TOP_EXPECTED_VALUE, "list_rank"
        ),
        "top_per_position": select_top_n("position", TOP_PER_POSITION, "position_rank"),
    }


@dataclass(frozen=True)
class BoardQuery:
    """A query for each league's `top_n` players at one position or `ALL` (case-insensitive).

    If `name` is set, only players whose name contains it are returned.
    """

    position: str
    top_n: int
    sort_by: str
    name: str | None = None

    def __post_init__(self) -> None:
        if self.position.upper() not in SCOPES:
            raise ValueError(f"position must be one of {', '.join(SCOPES)}")
        if self.sort_by not in SORT_ORDERS:
            raise ValueError(f"sort_by must be one of {', '.join(SORT_ORDERS)}")
        if self.top_n < 0:
            raise ValueError("top_n must not be negative")

    def answer(self, ranked_board: DataFrame) -> DataFrame:
        """Return the query results, with a per-league `list_rank`."""
        filtered = ranked_board.filter(
            f"'{self.position.upper()}' IN ('ALL', position)"
        )
        if self.name is not None:
            with_search_term = filtered.withColumn("typed", lit(self.name))
            filtered = with_search_term.filter(
                f"contains(lower(display_name), {search_text('typed')})"
            )
        top_players = top_n_per_group(
            filtered, ["league_id"], SORT_ORDERS[self.sort_by], self.top_n, "list_rank"
        )
        return top_players.select("league_id", "list_rank", *DISPLAY_COLUMNS, "n_games")


def find_cliffs(
    top_players: DataFrame, keys: Sequence[str], rank_col: str, value_col: str
) -> DataFrame:
    """Find the largest drop in `value_col` between consecutive players in each group.

    `top_players` holds the top rows of each `keys` group, ranked in `rank_col`. Returns the row
    just before the drop, breaking ties by earliest rank. Single-row groups have no cliff.
    """
    window_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {rank_col})"
    gaps = top_players.selectExpr(
        "*",
        f"{value_col} - lead({value_col}) {window_clause} AS gap",
        f"lead(display_name) {window_clause} AS player_after_cliff",
    ).filter("gap IS NOT NULL")
    return first(gaps, keys, [descending_sort_key("gap"), rank_col]).selectExpr(
        "*",
        f"{rank_col} AS cliff_rank",
        f"round({round_to_nine_decimals('gap')}, 4) AS cliff_size",
        "display_name AS player_before_cliff",
    )


def diff_boards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows that were added, removed or changed (`vor` or `n_games`) in `new`."""
    before = old.selectExpr(*BOARD_KEY, "vor AS old_vor", "n_games AS old_n_games")
    after = new.selectExpr(*BOARD_KEY, "vor AS new_vor", "n_games AS new_n_games")
    change_expr = """CASE WHEN new_n_games IS NULL THEN 'removed'
                     WHEN old_n_games IS NULL THEN 'added'
                     WHEN old_n_games != new_n_games OR abs(new_vor - old_vor) > 1e-9 THEN 'changed'
                END AS change"""
    return (
        before.join(after, list(BOARD_KEY), "full")
        .selectExpr(
            *BOARD_KEY, change_expr, "old_vor", "new_vor", "old_n_games", "new_n_games"
        )
        .filter("change IS NOT NULL")
    )
