"""Exact top-k inner-product search on an impact-ordered index (Anh and Moffat, 2006).

The index has a posting for every non-zero component. Postings with the same dimension and quantized
value (*impact*) form a segment. A search accumulates segments in descending impact order, and
terminates early once it can prove that only a few vectors may still reach the *threshold*, the k-th
best exact score so far. Those candidates are rescored exactly.

Vectors are hash-partitioned into shards of bounded size and queries into blocks, each stored as one
row. A *tile* pairs a block with a group of shards. Its task scans the shards sequentially, carries
each query's threshold across shards, and returns k rows per query.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, expr, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlab.llm.arrays import flatten_lists
from rosterlab.llm.runtime import prepare_executors
from rosterlab.session import get_shuffle_partitions
from rosterlab.sources.scratch import materialize_as_table

# Impacts keep this many significant bits, so quantization works for values of any scale.
_IMPACT_DIGITS = 3
_QUERIES_PER_BATCH = 512
_VALUES_PER_BATCH = 1 << 21
# Rescoring is cheaper than scanning more segments once only this fraction of a shard remains.
_RESCORE_FRACTION = 1 / 32

# `overflow` is 1 for a score above the range of a long, and -1 for one below it.
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "overflow": pa.int8(),
    }
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` component x to floor(scale * x), returning `vec_id` and `vector`.

    The integer values are stored as doubles, which represent them exactly at any magnitude. Rows
    are dropped if the id or embedding is null, or if any component is null or non-finite. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    scaled = f"{scale} * CAST(x AS DOUBLE)"
    infinity = "double('inf')"
    quantized = f"""CASE WHEN abs({scaled}) < {2**53} THEN double(floor({scaled}))
                     WHEN abs({scaled}) < {infinity} THEN {scaled}
                     ELSE raise_error('a component overflows when it is scaled') END"""
    return (
        embeddings.where(
            f"vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < {infinity})"
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(expr(f"min(transform(embedding, x -> {quantized})) AS vector"))
    )


def build_index(vectors: DataFrame, shard_size: int = 4096) -> DataFrame:
    """Materialize an index of quantized vectors: `members` and sorted `segments` per `shard`."""
    n_shards = max(1, math.ceil(vectors.count() / shard_size))
    sharded = vectors.withColumn("shard", expr(f"pmod(xxhash64(vec_id), {n_shards})"))
    sharded = sharded.repartition(get_shuffle_partitions(vectors.sparkSession), "shard")
    members = expr("sort_array(collect_list(struct(vec_id, vector))) AS members")

    unit = (
        f"pow(2, greatest(floor(log2(abs(value))) - {_IMPACT_DIGITS - 1}, 0)) AS unit"
    )
    impact = (
        "sign(value) * (floor(abs(value) / unit) * unit + greatest(unit / 2 - 1, 0))"
    )
    segment = "struct(abs(impact) AS size, impact, dimension, vec_ids)"
    segments = (
        sharded.selectExpr(
            "shard", "vec_id", "posexplode_outer(vector) AS (dimension, value)"
        )
        .where("value != 0")
        .selectExpr("*", unit)
        .groupBy("shard", "dimension", expr(impact).alias("impact"))
        .agg(collect_list("vec_id").alias("vec_ids"))
        .groupBy("shard")
        .agg(expr(f"sort_array(collect_list({segment}), false) AS segments"))
    )
    return materialize_as_table(
        sharded.groupBy("shard").agg(members).join(segments, "shard", "left")
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int = 16_384,
    group_size: int = 16,
) -> DataFrame:
    """Return the top `k` inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` must also come from `quantize_embeddings`. A query never matches the vector with its
    own id. Ties are broken by ascending vec_id, and shorter vectors are zero-padded. If there are
    fewer than `k` other vectors, all are returned. An empty index or query table returns no rows.
    Vectors may have any magnitude: the search fails only if a returned score overflows a long.

    A task holds `block_size` queries and `group_size` shards, so lower both for wide vectors.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_tile(shards: pa.Table, block: pa.Table) -> pa.Table:
        members = block["members"].combine_chunks().flatten()
        offsets = range(0, len(members), _QUERIES_PER_BATCH)
        searchers = [
            _TopKSearch(_Vectors(members[i : i + _QUERIES_PER_BATCH]), k)
            for i in offsets
        ]
        for row in range(len(shards)):
            shard = _Shard(shards.slice(row, 1))
            for searcher in searchers:
                searcher.read(shard)
        return pa.Table.from_batches(
            [searcher.hits() for searcher in searchers], _HITS_SCHEMA
        )

    # Tiles are compute-heavy for their size, so small tiles must not be coalesced into one task.
    n_tasks = get_shuffle_partitions(prepare_executors(index.sparkSession))
    shards, blocks = (
        df.repartition(n_tasks, "group", "block").groupBy("group", "block")
        for df in _build_tiles(index, queries, block_size, group_size)
    )
    hits = shards.cogroup(blocks).applyInArrow(
        search_tile, from_arrow_schema(_HITS_SCHEMA)
    )
    window = Window.partitionBy("query_id").orderBy(
        desc("overflow"), desc("score"), "vec_id"
    )
    error = "raise_error(format_string('the score of %d and %d overflows', query_id, vec_id))"
    return (
        hits.withColumn("rank", row_number().over(window))
        .where(f"rank <= {k}")
        .selectExpr(
            "query_id", "rank", "vec_id", f"IF(overflow = 0, score, {error}) AS score"
        )
    )


def _build_tiles(
    index: DataFrame, queries: DataFrame, block_size: int, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shards and query blocks, replicated for each (`group`, `block`) tile."""
    n_shards = index.selectExpr("coalesce(max(shard), 0) + 1").first()[0]
    n_blocks = max(1, math.ceil(queries.count() / block_size))
    min_groups = min(
        n_shards, index.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    n_groups = math.ceil(max(n_shards / group_size, min_groups))
    blocks = queries.groupBy(expr(f"pmod(xxhash64(vec_id), {n_blocks}) AS block")).agg(
        expr("collect_list(struct(vec_id, vector)) AS members")
    )
    block_ids_expr = f"explode(sequence(0L, {n_blocks - 1})) AS block"
    return (
        index.selectExpr("*", f"shard % {n_groups} AS group", block_ids_expr),
        blocks.selectExpr("*", f"explode(sequence(0L, {n_groups - 1})) AS group"),
    )


class _Vectors:
    """Vector `ids` and a zero-padded `matrix`. Magnitudes in row i are below 2**`exponents[i]`."""

    def __init__(self, members: pa.StructArray) -> None:
        values, offsets = flatten_lists(members.field("vector"))
        lengths = np.diff(offsets)
        self.ids = members.field("vec_id").to_numpy()
        self.matrix = np.zeros((len(lengths), max(lengths.max(), 1)))
        self.matrix[np.arange(self.matrix.shape[1]) < lengths[:, None]] = (
            values.to_numpy()
        )
        self.exponents = np.frexp(np.abs(self.matrix).max(axis=1))[1]
        self._longs = np.where(self.exponents[:, None] < 63, self.matrix, 0).astype(
            np.int64
        )

    def products(
        self, rows: np.ndarray, other: "_Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products as int64, or as Python integers if any might overflow."""
        width = min(self.matrix.shape[1], other.matrix.shape[1])
        n_batches = 1 + len(rows) * width // _VALUES_PER_BATCH
        batches = zip(
            np.array_split(rows, n_batches), np.array_split(other_rows, n_batches)
        )
        left = self._longs[:, :width]
        right = other._longs[:, :width]
        scores = np.concatenate(
            [np.einsum("ij,ij->i", left[a], right[b]) for a, b in batches]
        )
        n_bits = self.exponents[rows] + other.exponents[other_rows] + width.bit_length()
        for pair in np.flatnonzero(n_bits > 63):
            scores = scores.astype(object, copy=False)
            factors = self.matrix[rows[pair]], other.matrix[other_rows[pair]]
            scores[pair] = sum(map(mul, *(map(int, factor) for factor in factors)))
        return scores


class _Segment(NamedTuple):
    impact: float
    dimension: int
    slots: np.ndarray


class _Tier(NamedTuple):
    """Segments whose impacts have the same bit length, and the residual norms after scoring them.

    By the Cauchy-Schwarz inequality, a score can still change by at most the query norm times
    `unread`, the norm of the vector's residual.
    """

    segments: list[_Segment]
    unread: np.ndarray


class _Shard:
    """One index row, deserialized in a task. Its `tiers` are in units of 2**`exponent`."""

    def __init__(self, row: pa.Table) -> None:
        self.vectors = _Vectors(row["members"].combine_chunks().flatten())
        self.exponent = self.vectors.exponents.max()

        raw_segments = row["segments"].combine_chunks().flatten()
        postings, offsets = flatten_lists(raw_segments.field("vec_ids"))
        slots = np.split(
            np.searchsorted(self.vectors.ids, postings.to_numpy()), offsets[1:-1]
        )
        impacts = np.ldexp(
            raw_segments.field("impact").to_numpy(), -self.exponent
        ).tolist()
        segments = map(
            _Segment, impacts, raw_segments.field("dimension").to_pylist(), slots
        )

        residuals = np.ldexp(self.vectors.matrix, -self.exponent)
        # Scores are summed in single precision, so the bounds allow for rounding and underflow.
        tolerance = (np.linalg.norm(residuals, axis=1) * 2.0**-21 + 2.0**-120) * (
            residuals.shape[1] + 8
        )
        tiers = [
            list(group)
            for _, group in groupby(segments, lambda s: math.frexp(s.impact)[1])
        ]
        self.tiers = []
        for tier in tiers or [[]]:
            for segment in tier:
                residuals[segment.slots, segment.dimension] -= segment.impact
            residual_norms = np.linalg.norm(residuals, axis=1) + tolerance
            self.tiers.append(_Tier(tier, residual_norms.astype(np.float32)))


class _TopKSearch:
    """Track the top `k` results for each query in a batch across the shards scanned so far."""

    def __init__(self, queries: _Vectors, k: int) -> None:
        self._queries, self._k = queries, k
        self._askers = self._ids = self._scores = np.zeros(0, np.int64)
        self._bars = np.full(len(queries.ids), -np.inf)

    def read(self, shard: _Shard) -> None:
        """Rescore the shard's candidates and merge them into each query's top k."""
        query_rows, slots = map(np.concatenate, zip(*self._score_at_a_time(shard)))
        scores = np.append(
            self._scores, self._queries.products(query_rows, shard.vectors, slots)
        )
        query_rows = np.append(self._askers, query_rows)
        ids = np.append(self._ids, shard.vectors.ids[slots])
        order = np.lexsort((ids, -scores, query_rows))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self._askers, self._ids, self._scores = (
            query_rows[top_k],
            ids[top_k],
            scores[top_k],
        )
        self._bars[query_rows[kth]] = _to_float_lower_bounds(scores[kth])

    def hits(self) -> pa.RecordBatch:
        """Return the current top-k results as a record batch with `_HITS_SCHEMA`."""
        scores = np.clip(self._scores, -(2**63), 2**63 - 1)
        overflow = np.sign(self._scores - scores).astype(np.int8)
        columns = [
            self._queries.ids[self._askers],
            self._ids,
            scores.astype(np.int64),
            overflow,
        ]
        return pa.record_batch(columns, _HITS_SCHEMA)

    def _score_at_a_time(
        self, shard: _Shard
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query rows and shard slots of candidates that may still reach the threshold."""
        queries, vectors = self._queries, shard.vectors
        padding = max(0, vectors.matrix.shape[1] - queries.matrix.shape[1])
        weights = np.pad(
            np.ldexp(queries.matrix.T, -queries.exponents), ((0, padding), (0, 0))
        )
        weights = np.ascontiguousarray(weights, np.float32)
        query_rows = np.arange(len(queries.ids))
        # Exclude self-matches with a NaN score, which always fails the threshold comparison.
        scores = np.where(
            vectors.ids[:, None] == queries.ids, np.float32(np.nan), np.float32(0)
        )
        needs_thresholds = np.isinf(self._bars).any() and len(vectors.ids) > self._k
        max_candidates = self._k + len(vectors.ids) * _RESCORE_FRACTION
        for tier in shard.tiers:
            for impact, dimension, slots in tier.segments:
                scores[slots] += impact * weights[dimension]
            if needs_thresholds:
                self._raise_bars(query_rows, scores, vectors)
            thresholds = np.ldexp(
                self._bars[query_rows], -queries.exponents[query_rows] - shard.exponent
            )
            upper_bounds = scores + np.outer(
                tier.unread, np.linalg.norm(weights, axis=0)
            )
            is_candidate = upper_bounds >= np.clip(thresholds, -1e38, 1e38).astype(
                np.float32
            )

            is_done = (np.count_nonzero(is_candidate, axis=0) <= max_candidates) | (
                tier is shard.tiers[-1]
            )
            if is_done.any():
                slots, done_indices = np.nonzero(is_candidate & is_done)
                yield query_rows[done_indices], slots
                query_rows = query_rows[~is_done]
                scores = scores.compress(~is_done, 1)
                weights = weights.compress(~is_done, 1)
            if not len(query_rows):
                return

    def _raise_bars(
        self, query_rows: np.ndarray, scores: np.ndarray, vectors: _Vectors
    ) -> None:
        """Seed the thresholds from the current top k's exact scores, before any shard finishes."""
        top_k = np.argpartition(np.negative(scores.T, order="C"), self._k - 1)[
            :, : self._k
        ]
        exact_scores = self._queries.products(
            np.repeat(query_rows, self._k), vectors, top_k.ravel()
        )
        min_scores = (
            _to_float_lower_bounds(exact_scores).reshape(top_k.shape).min(axis=1)
        )
        self._bars[query_rows] = np.maximum(self._bars[query_rows], min_scores)


def _to_float_lower_bounds(scores: np.ndarray) -> np.ndarray:
    """Convert arbitrary-precision integers to doubles that are lower bounds, up to rounding."""
    clipped = np.clip(scores, -1e300, 1e300).astype(float)
    return np.where(clipped > -1e300, clipped, -np.inf)
