"""Player identity: join the ID crosswalk to the player directory and cluster shared IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rosterlab.functions.text import to_sql_literals
from rosterlab.operators.graph import connected_components
from rosterlab.operators.ranking import first
from rosterlab.operators.skew import spread_join
from rosterlab.settings import POSITIONS
from rosterlab.sources.schemas import require_columns
from rosterlab.sources.scratch import materialize

# Player metadata columns, in output order.
METADATA_COLUMNS = (
    "gsis_id",
    "sleeper_id",
    "team",
    "position",
    "age",
    "height",
    "weight",
    "display_name",
    "draft_year",
    "pfr_id",
    "rookie_season",
)


def get_known_players(player_ids: DataFrame, players: DataFrame) -> DataFrame:
    """Join the crosswalk to the directory and return the metadata columns and `last_season`."""
    directory = players.select(
        "gsis_id", "display_name", "rookie_season", "last_season"
    )
    return player_ids.join(directory, "gsis_id").select(
        *METADATA_COLUMNS, "last_season"
    )


def get_active_players(
    player_ids: DataFrame, players: DataFrame, active_after: int
) -> DataFrame:
    """Return metadata for players whose last season is later than `active_after`."""
    known_players = get_known_players(player_ids, players)
    return known_players.filter(col("last_season") > active_after).drop("last_season")


def filter_valued_positions(df: DataFrame) -> DataFrame:
    """Keep rows whose position exactly matches one of `POSITIONS`."""
    return df.filter(f"position IN ({to_sql_literals(POSITIONS)})")


def crosswalk_copies(
    player_ids: DataFrame, players: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the directory with `copies`, the crosswalk row count per player and `extra_keys`.

    Joining to the crosswalk duplicates a player's games once per matching row. Multiplying totals
    by `copies` is equivalent, and lets a job aggregate the feed before the join.
    """
    counts = player_ids.groupBy("gsis_id", *extra_keys).agg(expr("count(*) AS copies"))
    directory = players.select(
        "gsis_id", "display_name", "rookie_season", "last_season"
    )
    return counts.join(directory, "gsis_id")


def deduplicate_id_pairs(metadata: DataFrame) -> DataFrame:
    """Keep the first record per ID pair, ordered by position and team with nulls last."""
    require_columns(metadata, METADATA_COLUMNS, "player metadata")
    records = metadata.select(
        "gsis_id", "sleeper_id", "display_name", "position", "team"
    )
    nulls_last = ["position IS NULL", "position", "team IS NULL", "team"]
    return first(records, ["gsis_id", "sleeper_id"], nulls_last)


def resolve_roster_players(
    entries: DataFrame, player_ids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join roster entries to the crosswalk and return the distinct `keys` and `gsis_id` rows."""
    crosswalk = (
        player_ids.filter("gsis_id IS NOT NULL")
        .select("sleeper_id", "gsis_id")
        .distinct()
    )
    distinct_entries = entries.select(*keys, "sleeper_id").distinct()
    # Spark estimates the size of the entries from the compressed responses they were exploded
    # from, so without the hint it would collect them all for a broadcast join.
    return (
        distinct_entries.join(crosswalk.hint("merge"), "sleeper_id")
        .select(*keys, "gsis_id")
        .distinct()
    )


def cluster_player_ids(player_ids: DataFrame) -> DataFrame:
    """Assign each `gsis_id` to its connected component of crosswalk rows linked by shared IDs.

    A row's node is its first non-null ID. IDs are prefixed by source system, which avoids
    collisions between columns and ensures that a cluster's minimum node is a gsis_id.
    """
    ids_expr = "array_compact(array('g' || gsis_id, 'p' || pfr_id, 's' || sleeper_id))"
    id_rows = (
        player_ids.selectExpr(f"{ids_expr} AS ids")
        .filter("size(ids) > 0")
        .selectExpr("ids[0] AS node", "ids")
    )
    node_id_pairs = (
        id_rows.selectExpr("node", "explode(ids) AS id")
        .filter("id NOT LIKE 'g%'")
        .distinct()
    )
    shared_ids = (
        node_id_pairs.groupBy("id")
        .agg(expr("min(node) AS least_user"), expr("count(*) AS count"))
        .filter("count > 1")
    )
    edges = spread_join(node_id_pairs, shared_ids, ["id"], ["node"], counts=shared_ids)
    components = connected_components(edges.select("node", "least_user"))

    nodes = materialize(
        id_rows.groupBy("node")
        .count()
        .join(components, "node", "left")
        .selectExpr(
            "node",
            "coalesce(root, node) AS root",
            "count",
            "node LIKE 'g%' AS is_player",
        )
    )
    cluster_sizes = nodes.groupBy("root").agg(
        expr("count_if(is_player) AS n_players"), expr("sum(count) AS n_rows")
    )
    return spread_join(
        nodes.filter("is_player"), cluster_sizes, ["root"], ["node"]
    ).selectExpr(
        "substr(node, 2) AS gsis_id",
        "substr(root, 2) AS cluster_id",
        "n_players",
        "n_rows",
    )
