"""Read and write draft boards as human-readable CSV files that round-trip losslessly."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rosterlab.functions.numbers import descending_sort_key
from rosterlab.reporting import LOG
from rosterlab.sources.files import Folder, StateMarker, TempFolder
from rosterlab.sources.schemas import to_ddl

BOARD_SCHEMA = {
    "league_id": "STRING",
    "gsis_id": "STRING",
    "display_name": "STRING",
    "position": "STRING",
    "fantasy_ppg": "DOUBLE",
    "n_games": "BIGINT",
    "replacement_ppg": "DOUBLE",
    "vor": "DOUBLE",
    "boom_prob": "DOUBLE",
    "bust_prob": "DOUBLE",
    "ex_value": "DOUBLE",
}
_SCORE_COLUMNS = ("boom_prob", "bust_prob", "ex_value")

_CURRENT = "boards"
_EARLIER = "earlier_boards"
_NEXT = "next_boards"
# The first marker identifies a folder of saved boards; the second records their lineage.
# CSV readers skip names that start with an underscore.
_MARK, _ORIGIN = "_BOARDS", "_BUILT_FROM"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def save_boards(boards: DataFrame, folder: str) -> None:
    """Write the boards to `<folder>/boards`, partitioned by league and sorted by descending VOR.

    Files are staged and committed only once complete, so a failed write overwrites nothing. The
    previous boards are archived under `earlier_boards`. Complete output is held in `next_boards`
    until the commit, so an interruption at any point leaves a loadable version.

    Missing score columns are written as nulls. Rows are range-partitioned, so a very large board
    is split into several ordered files instead of being written by a single task.
    """
    missing_scores = {
        name: lit(None) for name in _SCORE_COLUMNS if name not in boards.columns
    }
    output_df = boards.withColumns(missing_scores).selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in BOARD_SCHEMA.items()),
        "url_encode(league_id) AS league",
    )
    sorted_df = output_df.orderBy(
        "league", expr(descending_sort_key("vor")), "gsis_id", "position"
    )
    spark = boards.sparkSession
    commit_staged_boards(spark, folder)

    target = Folder(spark, folder)
    staging = TempFolder(spark, folder, "_staging")
    sorted_df.write.options(**_CSV_OPTIONS).partitionBy("league").csv(
        staging / _CURRENT
    )
    staging.create_file(f"{_CURRENT}/{_MARK}", b"")
    target.rename(f"{staging.name}/{_CURRENT}", _NEXT)
    staging.remove()
    commit_staged_boards(spark, folder)
    LOG.info("boards saved in %s", target / _CURRENT)


def commit_staged_boards(spark: SparkSession, folder: str) -> None:
    """Promote any fully staged boards to current, including those left by an interrupted save."""
    target = Folder(spark, folder)
    for name in (_CURRENT, _NEXT):
        if target.has(name) and not target.has(f"{name}/{_MARK}"):
            raise FileExistsError(
                f"{target / name} holds something other than saved boards"
            )
    if target.has(_NEXT):
        if target.has(_CURRENT):
            now = datetime.now(timezone.utc)
            target.rename(_CURRENT, f"{_EARLIER}/until-{now:%Y%m%dT%H%M%S.%fZ}")
        target.rename(_NEXT, _CURRENT)


def get_lineage_marker(spark: SparkSession, folder: str) -> StateMarker:
    """Return the current boards' lineage marker, which may be unset and is archived with them."""
    return StateMarker(spark, f"{folder}/{_CURRENT}/{_ORIGIN}")


def load_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Load the boards last saved in `folder`, using `BOARD_SCHEMA`."""
    source = Folder(spark, folder)
    saved_dirs = [name for name in (_CURRENT, _NEXT) if source.has(f"{name}/{_MARK}")]
    if not saved_dirs:
        raise FileNotFoundError(
            f"no boards are saved in {folder}: run draft_board_build first"
        )
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
    # when nullValue is non-empty, so use a random sentinel that will not collide with real data.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, recursiveFileLookup="true"
    )
    return reader.schema(to_ddl(BOARD_SCHEMA)).csv(source / saved_dirs[0])
