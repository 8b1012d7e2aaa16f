"""Helpers for building small test tables."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlab.functions.statistics import RAW_STATISTICS
from rosterlab.sources.schemas import FEED_SCHEMAS, to_ddl

Row = Mapping | Sequence


def arrow_table(schema: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, treating missing keys as null.

    `schema` is a DDL string or a feed name.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(
            to_ddl(FEED_SCHEMAS[schema]) if schema in FEED_SCHEMAS else schema
        )
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_feeds(output_dir: Path, **feeds: Iterable[Row]) -> str:
    """Write every feed to `output_dir` as Parquet, using an empty table for omitted feeds."""
    for name in FEED_SCHEMAS:
        pq.write_table(
            arrow_table(name, feeds.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def line(player_id: str | None, position: str | None = "RB", **columns) -> dict:
    """Build a 2025 regular-season stat line with statistics defaulting to 0."""
    game_defaults = {
        "season": 2025,
        "week": 1,
        "season_type": "REG",
        "team": "AAA",
        "loaded_at": 0,
    }
    zero_stats = dict.fromkeys(RAW_STATISTICS, 0)
    return {
        "player_id": player_id,
        "position": position,
        **game_defaults,
        **zero_stats,
        **columns,
    }


def league(
    league_id: str,
    n_teams: int | None,
    slots: list | None,
    rules: dict | None,
    **overrides,
) -> dict:
    settings = {
        "total_rosters": n_teams,
        "roster_positions": slots,
        "scoring_settings": rules,
    }
    return {
        "league_id": league_id,
        "season": "2026",
        "sport": "nfl",
        **settings,
        **overrides,
    }
