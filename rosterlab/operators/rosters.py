"""Build depth charts and compute lineup values for each league's rosters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlab.functions.numbers import round_to_nine_decimals
from rosterlab.operators.players import resolve_roster_players
from rosterlab.operators.ranking import first, get_max_group_size, numbered
from rosterlab.operators.valuation import BOARD_ORDER, Valuation
from rosterlab.sources.scratch import materialize

ROSTER_KEY = ["league_id", "roster_id"]


def build_depth_charts(roster_players: DataFrame, valuation: Valuation) -> DataFrame:
    """Rank the valued players within each roster and position, adding the rank as `depth`.

    A player valued at two positions is assigned the more valuable one, and starts if
    `depth <= starters`. `roster_players` comes from `resolve_roster_players` and is read twice,
    so it should be materialized.
    """
    valued_players = valuation.board_rows_of(roster_players).select(
        *ROSTER_KEY, "gsis_id", "position", "starters", "fantasy_ppg", "vor"
    )
    # Shuffle by roster once; both rankings and later per-roster aggregations reuse the partitions.
    deduplicated = first(
        valued_players.repartition(*ROSTER_KEY), [*ROSTER_KEY, "gsis_id"], BOARD_ORDER
    )
    max_roster_size = get_max_group_size(roster_players, ROSTER_KEY)
    return numbered(
        deduplicated,
        [*ROSTER_KEY, "position"],
        BOARD_ORDER,
        "depth",
        group_bound=max_roster_size,
    )


def compute_lineup_values(
    entries: DataFrame, player_ids: DataFrame, valuation: Valuation
) -> DataFrame:
    """Compute the points and value of the best starting lineup for each roster in a valued league.

    Flex slots are not filled.
    """
    entries = entries.join(valuation.leagues.hinted, "league_id", "left_semi")
    roster_players = materialize(
        resolve_roster_players(entries, player_ids, ROSTER_KEY)
    )
    depth_chart = build_depth_charts(roster_players, valuation)

    starter_filter = "FILTER (WHERE depth <= starters)"
    lineups = depth_chart.groupBy(*ROSTER_KEY).agg(
        expr("count(*) AS n_valued"),
        expr(f"count(*) {starter_filter} AS n_starting"),
        expr(
            f"{round_to_nine_decimals(f'sum(fantasy_ppg) {starter_filter}')} AS lineup_ppg"
        ),
        expr(f"{round_to_nine_decimals(f'sum(vor) {starter_filter}')} AS lineup_vor"),
    )
    roster_sizes = roster_players.groupBy(*ROSTER_KEY).agg(
        expr("count(*) AS n_players")
    )
    rosters = entries.select(*ROSTER_KEY).distinct()
    return (
        rosters.join(roster_sizes, ROSTER_KEY, "left")
        .join(lineups, ROSTER_KEY, "left")
        .fillna(0)
    )
