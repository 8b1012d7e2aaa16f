"""Repair the structure of chat transcripts with minimum-cost edits.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Spark indexes the rows and flags their faults. Only a few characters per row are passed to the
search in `edit_lattice`, and the texts are joined back once.

Conversations are searched in chunks of at most `stretch` steps. For longer conversations, each chunk
is summarized as a single step and the summaries are searched recursively. This gives the optimal
path's entry and exit states for each chunk.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    right,
    rtrim,
    sha2,
    struct,
    unhex,
)

from rosterlab.llm.edit_lattice import (
    CLOSE,
    NEXT_STATES,
    INSERT,
    KEEP,
    LAST_STEP,
    INITIAL_STATE,
    REROLE,
    EditCosts,
    find_min_cost_route,
    summarize_steps,
)
from rosterlab.llm.runtime import prepare_executors
from rosterlab.operators.ranking import numbered
from rosterlab.session import get_shuffle_partitions
from rosterlab.sources.scratch import Workspace, materialize_as_table

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\v\f\r"
# `conversation` wraps conv_id in a struct to make the join key null-safe.
_POSITION_KEY = ["conversation", "place"]
_TRANSITION_TYPE = pa.struct(
    {
        "entry": pa.string(),
        "edits": pa.string(),
        "states": pa.string(),
        "cost": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000


class RepairResult(NamedTuple):
    """A `report` with one row per conversation, and the repaired `turns`."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch: int = 256
) -> RepairResult:
    """Audit and repair rows of `conv_id`, `turn`, `role` and `text`.

    Each row is flagged with the first fault that applies: blank, duplicate (same role and text as
    an earlier row) or truncated (does not end in one of `.!?`). Blank and duplicate rows are always
    deleted. Other rows are kept, deleted or reassigned to `user` or `assistant`, and empty turns
    may be inserted. Roles are identified by their first character.

    `report` has `conv_id`, `gaps` (unused numbers between the first and last turn), a count for
    each of the `FAULTS`, `illegal` (invalid role transitions between adjacent rows), and the
    repair's `cost` and `audit` (one letter per edit). Cost ties go to the lexicographically smallest
    audit. `turns` has `conv_id`, a zero-based `turn`, `role`, `text`, `edit` and `source_turn`.

    Rows are ordered by turn, role and text, each with nulls first. Null text is blank, a null or
    empty role cannot be kept, and null ids form one conversation. Repeated rows are duplicates,
    texts and conversations may have any length, other columns are ignored, and empty input returns
    no rows.
    """
    if stretch < 2:
        raise ValueError("stretch must be at least 2")
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"), "turn", "role", "text"
    )
    with Workspace(prepare_executors(turns.sparkSession)) as workspace:
        gap_count_expr = (
            "CAST(max(turn) AS DECIMAL(20)) - min(turn) + 1 - count(DISTINCT turn)"
        )
        gaps = expr(f"try_cast(coalesce({gap_count_expr}, 0) AS BIGINT) AS gaps")
        sizes = workspace.store(
            keyed_turns.groupBy("conversation").agg(count("*").alias("n_rows"), gaps)
        )
        max_rows = sizes.selectExpr("coalesce(max(n_rows), 0)").first()[0]

        # A unique tiebreaker lets large runs of identical rows be numbered across several tasks.
        with_tiebreaker = keyed_turns.withColumn("copy", monotonically_increasing_id())
        order_by = ["turn", "role", "text", "copy"]
        indexed = materialize_as_table(
            _add_zero_based_index(with_tiebreaker, order_by, "place", max_rows)
        )
        flagged = workspace.store(_flag_faults(indexed))

        steps = flagged.selectExpr(
            *_POSITION_KEY, "initial || ':' || fault AS step", "false AS is_last"
        )
        end_steps = sizes.selectExpr("conversation", "n_rows", f"'{LAST_STEP}'", "true")
        routes = workspace.store(
            _find_best_routes(
                steps.union(end_steps), max_rows + 1, costs, stretch, workspace
            )
        )
        report = materialize_as_table(_build_report(sizes, flagged, routes))
        output_edits = materialize_as_table(
            _get_output_edits(_explode_routes(routes, stretch), max_rows)
        )

    new_role = "IF(state = 'u', 'user', 'assistant')"
    repaired = output_edits.join(
        indexed.withColumnRenamed("turn", "source"), _POSITION_KEY, "left"
    ).selectExpr(
        "conversation.conv_id",
        "turn",
        f"IF(edit = '{KEEP}', role, {new_role}) AS role",
        f"IF(edit = '{INSERT}', '', text) AS text",
        "edit",
        f"IF(edit = '{INSERT}', NULL, source) AS source_turn",
    )
    return RepairResult(report, repaired)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute a `sha256` per `conv_id` over its repaired turns, formatted as `role:text` lines.

    Hashing is sequential, so one task streams each conversation without buffering it in memory.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            row for batch in batches for row in zip(batch["conv_id"], batch["line"])
        )
        by_conversation = groupby(lines, lambda row: row[0])
        digests = (
            (conv_id, _sha256(conv_lines)) for conv_id, conv_lines in by_conversation
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*digest_batch))), ["conv_id", "sha256"]
            )

    prepare_executors(turns.sparkSession)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
        .selectExpr(
            "conv_id", r"binary(IF(turn = 0, '', '\n') || role || ':' || text) AS line"
        )
        .mapInArrow(compute_digests, f"conv_id {id_type}, sha256 STRING")
    )


def _sha256(lines: Iterator[tuple[pa.Scalar, pa.Scalar]]) -> str:
    digest = hashlib.sha256()
    for _, line in lines:
        digest.update(line.as_buffer())
    return digest.hexdigest()


def _add_zero_based_index(
    df: DataFrame, order_by: list[str], index_col: str, max_rows: int
) -> DataFrame:
    df = numbered(
        df,
        ["conversation"],
        order_by,
        index_col,
        group_bound=max_rows,
        number_type="BIGINT",
    )
    return df.withColumn(index_col, col(index_col) - 1)


def _flag_faults(indexed: DataFrame) -> DataFrame:
    """Return each row's role `initial`, `fault` (empty if none) and the `previous` row's initial."""
    features = indexed.select(
        *_POSITION_KEY,
        expr("make_valid_utf8(coalesce(left(role, 1), '')) AS initial"),
        right(rtrim("text", lit(_WHITESPACE)), lit(1)).alias("ending"),
    )
    first_occurrences = (
        indexed.groupBy("conversation", "role", unhex(sha2("text", 256)))
        .agg(F.min("place").alias("place"))
        .selectExpr(*_POSITION_KEY, "true AS is_first")
    )
    previous_roles = features.selectExpr(
        "conversation", "place + 1 AS place", "initial AS previous"
    )
    fault_expr = """CASE WHEN coalesce(ending, '') = '' THEN 'blank'
                    WHEN is_first IS NULL THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated'
                    ELSE '' END AS fault"""
    joined = features.join(first_occurrences, _POSITION_KEY, "left").join(
        previous_roles, _POSITION_KEY, "left"
    )
    return joined.selectExpr(*_POSITION_KEY, "initial", "previous", fault_expr)


def _find_best_routes(
    steps: DataFrame,
    max_steps: int,
    costs: EditCosts,
    stretch: int,
    workspace: Workspace,
) -> DataFrame:
    """Find each conversation's optimal path as one `route` per chunk, given at most `max_steps`."""

    @arrow_udf("STRING")
    def summarize_chunks(step_lists: pa.Array) -> pa.Array:
        return pa.array(
            [summarize_steps(chunk, costs) for chunk in step_lists.to_pylist()],
            pa.string(),
        )

    @arrow_udf(
        "ARRAY<STRUCT<entry: STRING, edits: STRING, states: STRING, cost: BIGINT>>"
    )
    def find_chunk_routes(
        step_lists: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        search_args = zip(
            map(tuple, step_lists.to_pylist()), entries.to_pylist(), exits.to_pylist()
        )
        return pa.array(
            [find_min_cost_route(*args, costs) for args in search_args],
            pa.list_(_TRANSITION_TYPE),
        )

    chunks = steps.groupBy("conversation", expr(f"place DIV {stretch} AS place")).agg(
        expr("sort_array(collect_list(struct(place, step))).step AS steps"),
        expr("any(is_last) AS is_last"),
    )
    boundary_states = [lit(INITIAL_STATE)] * 2
    if max_steps > stretch:
        # Chunks are small but CPU-heavy, so repartition to stop Spark coalescing them into few tasks.
        chunks = workspace.store(chunks).repartition(
            get_shuffle_partitions(workspace.spark), *_POSITION_KEY
        )
        long_conv_chunks = chunks.filter("place > 0 OR NOT is_last")
        summaries = long_conv_chunks.withColumn("step", summarize_chunks("steps"))
        chunk_transitions = _explode_routes(
            _find_best_routes(
                summaries, -(-max_steps // stretch), costs, stretch, workspace
            ),
            stretch,
        )
        chunks = chunks.join(chunk_transitions, _POSITION_KEY, "left")
        boundary_states = [
            expr(f"coalesce({state_col}, '{INITIAL_STATE}')")
            for state_col in ("entry", "states")
        ]
    return chunks.select(
        *_POSITION_KEY, find_chunk_routes("steps", *boundary_states).alias("route")
    )


def _explode_routes(routes: DataFrame, stretch: int) -> DataFrame:
    """Explode the routes into one row per step."""
    exploded = routes.selectExpr(
        *_POSITION_KEY, "posexplode_outer(route) AS (offset, passage)"
    )
    return exploded.selectExpr(
        "conversation", f"place * {stretch} + offset AS place", "passage.*"
    )


def _build_report(sizes: DataFrame, flagged: DataFrame, routes: DataFrame) -> DataFrame:
    valid_pairs = [
        role + next_role
        for role in NEXT_STATES
        if role != INITIAL_STATE
        for next_role in NEXT_STATES[role]
    ]
    fault_counts = flagged.groupBy("conversation").agg(
        *(count_if(col("fault") == name).alias(name) for name in FAULTS),
        count_if(~concat("previous", "initial").isin(valid_pairs)).alias("illegal"),
    )
    edit_codes_expr = f"replace(array_join(route.edits, ''), '{CLOSE}') AS letters"
    repairs = routes.groupBy("conversation").agg(
        expr("sum(aggregate(route.cost, 0L, (total, cost) -> total + cost)) AS cost"),
        expr(
            f"array_join(sort_array(collect_list(struct(place, {edit_codes_expr}))).letters, '') audit"
        ),
    )
    joined = sizes.join(fault_counts, "conversation").join(repairs, "conversation")
    return joined.select(
        "conversation.conv_id", "gaps", *FAULTS, "illegal", "cost", "audit"
    )


def _get_output_edits(transitions: DataFrame, max_rows: int) -> DataFrame:
    """Return each `edit` that emits a turn, with its new `turn` number and resulting `state`."""
    edits = transitions.selectExpr(
        "*", "explode(sequence(1, length(edits))) AS nth"
    ).selectExpr(
        *_POSITION_KEY,
        "nth",
        "substring(edits, nth, 1) AS edit",
        "substring(states, nth, 1) AS state",
    )
    output_edits = edits.filter(col("edit").isin(KEEP, REROLE, INSERT))
    # A minimum-cost repair inserts at most one turn before each row, and two after the last.
    return _add_zero_based_index(
        output_edits, ["place", "nth"], "turn", 2 * max_rows + 2
    )
