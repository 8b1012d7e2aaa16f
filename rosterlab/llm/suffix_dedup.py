"""Exact substring deduplication using a sparse suffix array built by prefix doubling.

A byte is removed if it lies in a window of `min_bytes` bytes that also occurs earlier in the corpus
(Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022). Sorting one row per
byte would shuffle hundreds of times the corpus size, so suffixes are pruned first, without losing
any matches:

1. Split texts into segments around anchors (see `anchors`). A segment with a unique anchor has no
   repeated window and is dropped. Identical segments are deduplicated, keeping the first.
2. Sample every `stride`-th suffix of the remaining segments, aligned to the anchor, so that
   identical windows are sampled at the same offsets.
3. Rank the sampled suffixes by prefix doubling (Manber and Myers, 1993). Each rank is paired with
   the rank one, two, four... strides ahead, and Spark sorts and reranks the pairs. Suffixes are
   dropped once they are unique (Dementiev et al., 2008). Iteration stops when a rank covers a
   window's *core*: the number of full strides that every window is guaranteed to contain.
4. Key each window by its core's rank and the few flanking bytes on either side. All but the first
   window for each key are duplicates.

Ranking compares bytes exactly. Identical segments are detected using two 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lead,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from rosterlab.llm.anchors import ECHO, MAX_WINDOWS, SEGMENT_SCHEMA, Segmenter
from rosterlab.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    run_starts,
    substrings,
    to_utf8_buffers,
)
from rosterlab.llm.documents import KEY, output_columns, keyed_texts, join_findings
from rosterlab.llm.repeats import find_duplicate_records
from rosterlab.llm.runtime import prepare_executors
from rosterlab.operators.skew import spread_join
from rosterlab.session import get_max_task_rows, get_shuffle_partitions
from rosterlab.sources.scratch import Workspace, materialize_as_table

# Segments are grouped by the block they start in, to avoid collecting all of a text's at once.
_BLOCK_BYTES = 1 << 16
_BLOCK = f"CAST(start DIV {_BLOCK_BYTES} AS INT) AS block"
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class _SuffixSampling:
    """Suffix sampling parameters for windows of `window` bytes."""

    window: int

    @property
    def stride(self) -> int:
        return max(1, (self.window + 1) // 9)

    @property
    def core_strides(self) -> int:
        return (self.window - self.stride + 1) // self.stride

    @property
    def most_per_segment(self) -> int:
        return (self.window + MAX_WINDOWS) // self.stride


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    hash_copies: bool = True,
) -> DataFrame:
    """Add `removed_spans` (maximal duplicate byte ranges) and `kept_bytes` (the rest) to `docs`.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also
    occurs in a document with a smaller doc_id, or earlier in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. If
    `whole_characters` is set, spans are extended to character boundaries so that the remaining
    bytes are valid text. If `hash_copies` is false, identical segments also go through prefix
    doubling, which gives the same result without relying on hashes but is more expensive.

    All input rows are returned. A null text is treated as empty, and a null doc_id sorts last.
    Rows with the same doc_id and text count as one document and get the same result; different
    texts that share a doc_id are ordered by hash. Empty input returns no rows. Very long texts are
    processed in blocks, and only their bytes and spans are ever held in memory in full.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    docs_with_spans = join_findings(
        docs, _find_repeated_spans(docs, min_bytes, hash_copies)
    )
    deduplicated = _remove_spans(col("docs.text"), col("found.spans"), whole_characters)
    new_columns = {
        "removed_spans": deduplicated["spans"],
        "kept_bytes": deduplicated["kept"],
    }
    return docs_with_spans.select(output_columns(docs, new_columns))


def _find_repeated_spans(
    docs: DataFrame, window_size: int, hash_copies: bool
) -> DataFrame:
    """Return each document's byte `spans` in repeated windows, sorted but possibly overlapping.

    Windows are flagged in bitmasks, and a window is a duplicate if it is flagged an odd number of
    times. Flagging every candidate once and each first occurrence again finds duplicates by
    aggregation alone, so the copies of a passage never have to be shuffled to a single task.
    """
    segmenter = Segmenter(window_size, with_echoes=hash_copies)
    sampling = _SuffixSampling(window_size)
    spark = prepare_executors(docs.sparkSession)
    with Workspace(spark) as workspace:
        texts, n_bytes = _deduplicate_texts(docs)
        n_segments = segmenter.expected_segments(n_bytes)
        records = workspace.store(
            find_duplicate_records(texts, segmenter, SEGMENT_SCHEMA, n_segments)
        )
        candidates = representatives = records.filter(f"anchor_offset != {ECHO}")
        if hash_copies:
            representatives = workspace.store(
                candidates.groupBy("key", "digest")
                .agg(
                    F.min(struct(*KEY, "start", "n_windows", "anchor_offset")).alias(
                        "first"
                    )
                )
                .select("key", "first.*")
            )
        locations = workspace.store(_find_anchor_collisions(representatives, workspace))
        n_suffixes = locations.count() * sampling.most_per_segment
        n_partitions = max(
            get_shuffle_partitions(spark), n_suffixes // get_max_task_rows(spark)
        )
        segments = workspace.store(_with_bytes(locations, texts, sampling))
        ranks = _rank_cores(segments, sampling, n_partitions, workspace)
        cores = workspace.store(_with_flanks(ranks, segments, sampling))
        workspace.release(segments)

        full_mask_exprs = [*KEY, "start", "shiftleft(1L, n_windows) - 1 AS mask"]
        duplicate_masks = (
            _find_duplicate_windows(cores, n_partitions)
            .join(locations, "segment")
            .select(*KEY, "start", "mask")
        )
        masks = (
            candidates.selectExpr(*full_mask_exprs)
            .union(representatives.selectExpr(*full_mask_exprs))
            .union(duplicate_masks)
        )
        spans = (
            masks.selectExpr("*", _BLOCK)
            .repartition(*KEY, "block")
            .groupBy(*KEY, "block")
            .agg(collect_list(struct("start", "mask")).alias("masks"))
            .select(*KEY, inline(_masks_to_spans("masks", window_size)))
        )
        known_repeats = records.filter(f"anchor_offset = {ECHO}")
        spans = spans.union(
            known_repeats.selectExpr(
                *KEY, "start", f"start + n_windows + {window_size - 1}"
            )
        )
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        return materialize_as_table(spans.groupBy(*KEY).agg(sorted_spans))


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct documents and their total bytes. Texts are shuffled only if duplicates exist."""
    texts = keyed_texts(docs)
    sizes = texts.groupBy(*KEY, octet_length("text").alias("n_bytes")).count()
    n_bytes, has_duplicates = sizes.selectExpr(
        "coalesce(sum(n_bytes), 0)", "max(count) > 1"
    ).first()
    return texts.distinct() if has_duplicates else texts, n_bytes


def _find_anchor_collisions(segments: DataFrame, workspace: Workspace) -> DataFrame:
    """Return segments that share an anchor with another segment, with ids in corpus order."""
    shared_keys = workspace.store(segments.groupBy("key").count().filter("count > 1"))
    collisions = spread_join(
        segments, shared_keys, ["key"], [*KEY, "start"], "left_semi", shared_keys
    )
    ordered = workspace.store(collisions.drop("key")).orderBy(*KEY, "start")
    return ordered.withColumn("segment", monotonically_increasing_id())


def _with_bytes(
    locations: DataFrame, texts: DataFrame, sampling: _SuffixSampling
) -> DataFrame:
    """Return each segment's `bytes` and `phase` (the offset of its first sampled suffix)."""
    segments_by_block = locations.groupBy(*KEY, expr(_BLOCK)).agg(
        collect_list(struct("segment", "start", "n_windows", "anchor_offset")).alias(
            "wanted"
        )
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = to_utf8_buffers(batch["bytes"])
            segments, bounds = flatten_lists(batch["wanted"])
            segment_ids, start, n_windows, anchor_offset = (
                field.to_numpy() for field in segments.flatten()
            )
            starts = np.repeat(offsets[:-1], np.diff(bounds)) + start % _BLOCK_BYTES
            n_windows = n_windows.astype(np.int32)
            yield pa.record_batch(
                {
                    "segment": segment_ids,
                    "n_windows": n_windows,
                    "phase": anchor_offset.astype(np.int32) % sampling.stride,
                    "bytes": substrings(
                        data, starts, starts + n_windows + sampling.window - 1
                    ),
                }
            )

    block_length = _BLOCK_BYTES + MAX_WINDOWS + sampling.window
    starts_expr = f"sequence(0, length(data), {_BLOCK_BYTES})"
    split_lambda = f"data -> transform({starts_expr}, start -> substring(data, start + 1, {block_length}))"
    # Pass the text as a lambda argument so it is copied once rather than once per block.
    explode_expr = f"posexplode_outer(transform(array(binary(text)), {split_lambda})[0]) AS (block, bytes)"
    blocks = texts.selectExpr(*KEY, explode_expr).join(
        segments_by_block, [*KEY, "block"]
    )
    schema = "segment BIGINT, n_windows INT, phase INT, bytes BINARY"
    return blocks.select("bytes", "wanted").mapInArrow(extract_segments, schema)


def _rank_cores(
    segments: DataFrame,
    sampling: _SuffixSampling,
    n_partitions: int,
    workspace: Workspace,
) -> DataFrame:
    """Use prefix doubling to `rank` each possibly duplicated core, keyed by `segment` and `step`.

    The raw bytes of a stride serve as its initial rank, so the first pairs need no prior sort.
    """
    stride = sampling.stride
    steps_expr = f"explode(sequence(0, CAST((length(bytes) - phase) DIV {stride} AS INT) - 2)) AS step"
    pairs = segments.selectExpr("*", steps_expr).selectExpr(
        "segment",
        "step",
        f"substring(bytes, phase + step * {stride} + 1, {stride}) AS head",
        f"substring(bytes, phase + (step + 1) * {stride} + 1, {stride}) AS tail",
    )
    ranked = workspace.store(_sort_and_rank(pairs, n_partitions))
    prefix_strides = 2
    while prefix_strides < sampling.core_strides:
        offset = min(prefix_strides, sampling.core_strides - prefix_strides)
        previous = ranked
        pairs = _pair_ranks(_merge_boundary_ranks(ranked), offset)
        ranked = workspace.store(_sort_and_rank(pairs, n_partitions))
        workspace.release(previous)
        prefix_strides += offset
    return _merge_boundary_ranks(ranked)


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each rank with the one `offset` steps ahead. Unpaired suffixes are unique and dropped."""
    window_spec = Window.partitionBy("segment").orderBy(col("step") % offset, "step")
    return (
        ranks.select(
            "segment",
            "step",
            col("rank").alias("head"),
            lead("rank").over(window_spec).alias("tail"),
            lead("step").over(window_spec).alias("tail_step"),
        )
        .filter(f"tail_step = step + {offset}")
        .drop("tail_step")
    )


def _sort_and_rank(pairs: DataFrame, n_partitions: int) -> DataFrame:
    """Sort and rank pairs within each partition.

    Including `segment` in the partition key spreads a skewed pair across partitions.
    """
    key_type = pairs.schema["head"].dataType.simpleString()
    schema = f"segment BIGINT, step INT, head {key_type}, tail {key_type}, rank BIGINT"
    sort_keys = ["head", "tail"]
    partitioned = pairs.repartitionByRange(n_partitions, *sort_keys, "segment")
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(_rank_sorted, schema)


def _rank_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense-rank a partition's sorted pairs and drop rows known to be unique.

    The first and last runs of equal pairs may continue in other partitions. For each, emit an
    extra boundary row that holds the pair and has a null `segment` and `step`.
    """
    rank = TaskContext.get().partitionId() << 36
    last_row = None
    for batch in batches:
        rows = pa.concat_batches([batch[:1] if last_row is None else last_row, batch])
        changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1]) for name in ("head", "tail")
        ]
        is_run_start = pc.or_(*changes).to_numpy(zero_copy_only=False)
        ranks = rank + np.cumsum(is_run_start)
        ranked = batch.append_column("rank", pa.array(ranks))
        if last_row is None:
            yield _nullify_columns(ranked[:1], "segment", "step")
        is_unique = is_run_start & np.append(is_run_start[1:], False)
        yield _nullify_columns(ranked, "head", "tail").filter(~is_unique)
        rank, last_row = ranks[-1], batch[-1:]
    if last_row is not None:
        yield _nullify_columns(ranked[-1:], "segment", "step")


def _nullify_columns(batch: pa.RecordBatch, *names: str) -> pa.RecordBatch:
    nulls = {name: pa.nulls(len(batch), batch[name].type) for name in names}
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | nulls)


def _merge_boundary_ranks(ranked: DataFrame) -> DataFrame:
    """Assign one rank to each run spanning partitions. Broadcasts at most two rows per partition."""
    first_rank = (
        F.min("rank").over(Window.partitionBy("head", "tail")).alias("first_rank")
    )
    boundary_ranks = (
        ranked.filter("segment IS NULL").select("rank", first_rank).distinct()
    )
    return (
        ranked.filter("segment IS NOT NULL")
        .join(broadcast(boundary_ranks), "rank", "left")
        .selectExpr("segment", "step", "coalesce(first_rank, rank) AS rank")
    )


def _with_flanks(
    ranks: DataFrame, segments: DataFrame, sampling: _SuffixSampling
) -> DataFrame:
    """Return the range of windows around each core: `n_windows` windows starting at `position`.

    The first window starts `lead` bytes before the core. `flanks` holds the windows' bytes,
    excluding the core.
    """
    stride = sampling.stride
    core_length = sampling.stride * sampling.core_strides
    left_flank = "substring(bytes, low + 1, core_start - low)"
    right_flank = f"substring(substring(bytes, 1, high + {sampling.window}), core_start + {core_length + 1})"
    return (
        ranks.join(segments, "segment")
        .selectExpr("*", f"phase + step * {stride} AS core_start")
        .selectExpr(
            "*",
            f"greatest(core_start - {stride - 1}, 0) AS low",
            "least(core_start, n_windows - 1) AS high",
        )
        .filter("low <= high")
        .selectExpr(
            "rank",
            f"segment * {MAX_WINDOWS} + low AS position",
            "high - low + 1 AS n_windows",
            "core_start - low AS lead",
            f"concat({left_flank}, {right_flank}) AS flanks",
        )
    )


def _find_duplicate_windows(cores: DataFrame, n_partitions: int) -> DataFrame:
    """Return a `mask` per `segment` flagging the windows that duplicate an earlier window."""
    first_occurrences = (
        # Colocate equal cores so partial aggregation merges most duplicates before the shuffle.
        cores.repartitionByRange(n_partitions, "rank", "position")
        .selectExpr("*", "explode(sequence(0, n_windows - 1)) AS shift")
        .groupBy(
            "rank",
            expr("lead - shift"),
            expr("substring(flanks, shift + 1, length(flanks) - n_windows + 1)"),
        )
        .agg(expr("min(position + shift) AS position"))
        .selectExpr("position", "1 AS n_windows")
    )
    mask_expr = f"shiftleft(shiftleft(1L, n_windows) - 1, CAST(position % {MAX_WINDOWS} AS INT))"
    return (
        first_occurrences.union(cores.select("position", "n_windows"))
        .groupBy(expr(f"position DIV {MAX_WINDOWS} AS segment"))
        .agg(expr(f"bit_xor({mask_expr}) AS mask"))
        .filter("mask != 0")
    )


def _masks_to_spans(masks: Column | str, window_size: int) -> Column:
    """Return the byte spans covered by windows flagged in an odd number of a block's masks."""

    @arrow_udf(_SPANS_TYPE)
    def compute_spans(mask_lists: pa.Array) -> pa.Array:
        mask_structs, bounds = flatten_lists(mask_lists)
        offsets = np.arange(len(bounds)) << 32
        base_offsets = (
            np.repeat(offsets[:-1], np.diff(bounds))
            + mask_structs.field("start").to_numpy()
        )
        bits = mask_structs.field("mask").to_numpy()
        transitions = np.unpackbits(
            (bits ^ (bits << 1)).astype("<i8").view(np.uint8), bitorder="little"
        )
        mask_indices, bit_indices = np.divmod(
            np.flatnonzero(transitions.view(bool)), 64
        )
        edges, n_transitions = np.unique(
            base_offsets[mask_indices] + bit_indices, return_counts=True
        )
        edges = edges[n_transitions % 2 == 1]
        return _span_lists(
            *_merge_spans(edges[::2], edges[1::2] + window_size - 1, offsets), offsets
        )

    return compute_spans(masks)


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove spans from a text, returning a struct of the merged `spans` and the `kept` bytes."""

    @arrow_udf(f"spans {_SPANS_TYPE}, kept BINARY")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(texts)
        flat_spans, bounds = flatten_lists(span_lists)
        base_offsets = np.repeat(offsets[:-1], np.diff(bounds))
        starts, ends = (
            base_offsets + field.to_numpy() for field in flat_spans.flatten()
        )
        if whole_characters:
            is_continuation = np.append(data & 0xC0 == 0x80, False)
            is_continuation[offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]

        starts, ends = _merge_spans(starts, ends, offsets)
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        n_removed = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
        kept_bytes = binary_array(data[keep_mask], offsets - n_removed).cast(
            pa.binary()
        )
        columns = [_span_lists(starts, ends, offsets), kept_bytes]
        return pa.StructArray.from_arrays(columns, ["spans", "kept"])

    return remove_spans(text, spans)


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Merge sorted spans that overlap or are adjacent within each text delimited by `offsets`."""
    ends = np.maximum.accumulate(ends)
    is_span_start = run_starts(np.searchsorted(offsets, starts, "right")) | (
        starts > np.roll(ends, 1)
    )
    return [starts[is_span_start], ends[np.roll(is_span_start, -1)]]


def _span_lists(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Group spans by text, with positions relative to the start of that text."""
    list_offsets = np.searchsorted(starts, offsets)
    base_offsets = np.repeat(offsets[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return list_array(spans, list_offsets)
