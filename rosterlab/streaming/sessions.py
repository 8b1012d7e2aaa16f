"""Streaming job over the commands users enter during draft sessions."""

from pyspark.sql import DataFrame

from rosterlab.functions.text import to_sql_literals
from rosterlab.operators.joins import Dimension
from rosterlab.operators.names import NameIndex
from rosterlab.operators.sessions import (
    EXIT_COMMANDS,
    PICK_COMMANDS,
    SESSION_KEY,
    validate_commands,
    get_final_picks,
    normalize_commands,
)
from rosterlab.sources.stored import KeyedTable
from rosterlab.streaming.job import StreamJob


class SessionPicks(StreamJob):
    """Maintain each session's drafted players, resolving names against a static board.

    A late exit command can invalidate commands that were already processed, so pick and exit
    commands are kept as state and each micro-batch recomputes the affected sessions. Only those
    sessions' buckets are read, and the name index is built once and reused across batches.
    """

    def __init__(self, commands: DataFrame, board: DataFrame, job_dir: str) -> None:
        spark = commands.sparkSession
        mutating_commands = commands.filter(
            f"lower(command) IN ({to_sql_literals(PICK_COMMANDS + EXIT_COMMANDS)})"
        )
        table = KeyedTable(spark, f"{job_dir}/table", [*SESSION_KEY, "gsis_id"])
        super().__init__(mutating_commands, job_dir, table)
        self._commands = KeyedTable(
            spark, f"{job_dir}/session_commands", [*SESSION_KEY, "seq"], SESSION_KEY
        )
        self._names = NameIndex(board, reusable=True)

    def absorb(self, changes: DataFrame) -> DataFrame:
        return self._commands.upsert(changes.distinct())

    def publish(self, upserted: DataFrame | None) -> None:
        if upserted is None:
            self.table.replace(self._picks(self._commands.read()))
        else:
            affected_sessions = Dimension(upserted.select(*SESSION_KEY).distinct())
            self.table.upsert(
                self._picks(self._commands.read(affected_sessions.hinted))
            )

    def result(self) -> DataFrame:
        return self.table.read().filter("drafted").drop("drafted")

    def _picks(self, commands: DataFrame) -> DataFrame:
        return get_final_picks(
            validate_commands(normalize_commands(commands), self._names)
        )
