"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

This is a hierarchical variant of best-fit packing (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Pieces are hash-partitioned into groups of bounded size, each packed in one task.
Nearly full bins are final. Underfilled bins become the items of the next, smaller round, forming a
tree. Only lengths are shuffled between rounds; token ids are joined back once.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rosterlab.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from rosterlab.llm.documents import output_columns
from rosterlab.llm.runtime import prepare_executors, distribute_file
from rosterlab.llm.tokenizing import get_library_encoder
from rosterlab.sources.scratch import Workspace, materialize_as_table


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into pieces.

    Returns `doc_id`, `piece`, `start`, `length` and `ids`. Only documents longer than `capacity`
    are split, and only the last piece can be shorter than `capacity`.
    `ids` is an array or, if `as_bytes` is set, a binary of little-endian unsigned 32-bit integers.
    Null or empty text yields one piece containing only `end_id`. Every row is processed,
    regardless of its doc_id.
    """
    tokenizer = distribute_file(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encode = get_library_encoder(tokenizer.local_path())
            ids, offsets = flatten_lists(encode(batch["text"], end_id))
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
            bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            id_bytes = (
                binary_array(ids.to_numpy().astype("<u4"), 4 * bounds)
                if as_bytes
                else None
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()).take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": (
                        id_bytes.cast(pa.binary())
                        if as_bytes
                        else list_array(ids, bounds)
                    ),
                }
            )

    ids_type = "BINARY" if as_bytes else "ARRAY<INT>"
    schema = f"doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids {ids_type}"
    return docs.select("doc_id", "text").mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    min_fill: float = 0.99,
    group_size: int = 20_000,
    min_gain: float = 0.001,
) -> DataFrame:
    """Return `pieces` with each row's assigned `sequence_id` and `offset` within that sequence.

    A piece is any row with a `length` of 1 to `capacity`; other rows get nulls. Pieces are laid out
    contiguously from offset 0. Bins filled to `min_fill` are final, and each task packs about
    `group_size` items. Packing stops when one task has packed all remaining items, or when a round
    merges at most a `min_gain` fraction of them. With 0, it continues while a round merges any.
    Duplicate rows are separate pieces, length ties keep input order, and empty input gives no rows.
    """
    spark = prepare_executors(pieces.sparkSession)
    indexed = materialize_as_table(
        pieces.select(
            struct("*").alias("docs"), monotonically_increasing_id().alias("item")
        )
    )
    items = indexed.select("item", "docs.length").filter(
        f"length BETWEEN 1 AND {capacity}"
    )
    with Workspace(spark) as workspace:
        rounds, n_items = [], items.count()
        while True:
            n_groups = max(1, math.ceil(n_items / group_size))
            rounds.append(workspace.store(_pack_groups(items, n_groups, capacity)))
            underfilled = rounds[-1].filter(
                f"item = bin AND load < {min_fill * capacity}"
            )
            items, n_before = underfilled.selectExpr("item", "load AS length"), n_items
            if (
                n_groups == 1
                or not 1 < (n_items := items.count()) < (1 - min_gain) * n_before
            ):
                break
        assignments = materialize_as_table(_resolve_bin_assignments(rounds))
    new_columns = {"sequence_id": col("bin"), "offset": col("offset")}
    return indexed.join(assignments, "item", "left").select(
        output_columns(pieces, new_columns)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _pack_groups(items: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    """Run one packing round. A bin takes its first item's id, so ids stay unique across rounds."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets, loads = _best_fit(group["length"].to_pylist(), capacity)
        return pa.table(
            {
                "item": group["item"],
                "bin": group["item"].take(bins),
                "offset": offsets,
                "load": [loads[bin_id] for bin_id in bins],
            }
        )

    bucketed = items.withColumn("group", pmod(xxhash64("item"), lit(n_groups)))
    schema = "item BIGINT, bin BIGINT, offset BIGINT, load BIGINT"
    return bucketed.groupBy("group").applyInArrow(pack_group, schema)


def _best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int], dict[int, int]]:
    """Assign each item to the fullest bin it fits in; return item bins, offsets and bin loads."""
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    bins, offsets, loads = [], [], defaultdict(int)
    for item, length in enumerate(lengths):
        pos = bisect_left(free_sizes, length)
        bin_id = item
        if pos < len(free_sizes):
            bin_id = bins_by_free_size[free_sizes[pos]].pop()
            if not bins_by_free_size[free_sizes[pos]]:
                del free_sizes[pos]
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        if free_size := capacity - loads[bin_id]:
            if not bins_by_free_size[free_size]:
                insort(free_sizes, free_size)
            bins_by_free_size[free_size].append(bin_id)
    return bins, offsets, loads


def _resolve_bin_assignments(rounds: Sequence[DataFrame]) -> DataFrame:
    """Resolve each piece's final `bin` and `offset` by joining the rounds from last to first."""
    assignments = rounds[-1].drop("load")
    for child_round in reversed(rounds[:-1]):
        parent_bins = assignments.toDF("bin", "outer_bin", "outer_offset")
        assignments = child_round.join(parent_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + zeroifnull(outer_offset) AS offset",
        )
    return assignments
