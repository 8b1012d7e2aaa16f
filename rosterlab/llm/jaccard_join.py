"""Exact Jaccard self-join of word n-gram sets using vertical partitioning.

Following Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017), n-grams are globally ordered by ascending frequency, and the ordering is split into
fragments of equal weight. Each set is split into one segment per fragment. The overlap of two sets
is computed per fragment and then summed per pair.

Five filters prune candidate pairs without introducing false negatives:

- Documents with too few n-grams that occur elsewhere in the corpus are excluded from the join.
- Identical sets are deduplicated before the join.
- Prefix filter: two sets are paired only on an n-gram that is early enough in both for the required
  overlap to still be reachable.
- If that n-gram is *hot*, as in pages generated from one template, the sets are joined on keys from
  `covering` instead, provided those are more selective.
- Bitmap filter: the parity bitmaps must not differ by more than the threshold allows (Sandes et
  al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2017).

N-grams are compared by hashes of at least 57 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from rosterlab.llm.arrays import (
    ODD_MULTIPLIER,
    mix_hash,
    run_starts,
    split_words,
    text_slices,
)
from rosterlab.llm.covering import Cover
from rosterlab.llm.documents import (
    KEY,
    key_columns,
    keyed_texts,
    total_text_bytes,
    join_findings,
)
from rosterlab.llm.repeats import find_duplicate_records
from rosterlab.llm.runtime import prepare_executors
from rosterlab.operators.graph import connected_components
from rosterlab.operators.joins import salted_join
from rosterlab.operators.skew import spread_join
from rosterlab.session import get_shuffle_partitions
from rosterlab.sources.scratch import Workspace, materialize_as_table

# An n-gram's sort key is the log2 of its frequency followed by this many hash bits.
_HASH_BITS = 57
_BYTES_PER_WORD = 5
# Up to this many candidates per set and n-gram, verifying pairs is cheaper than pruning them.
_SMALL_CROWD = 64
# Covering keys emit each true candidate many times, so they must cut the pair count by this factor.
_MIN_REDUCTION_FACTOR = 4

# Columns holding the 64-bit words of a set's parity bitmap. Each shared n-gram flips one bit.
_BITMAP = [f"bits_{word}" for word in range(4)]
# Set metadata used to filter candidate pairs. Also defines the sort order of sets.
_SET_SUMMARY = f"struct(size, set_id, reach, n_unshared, {', '.join(_BITMAP)})"


@dataclass(frozen=True)
class Similarity:
    """Match criteria: two texts match if their sets have a Jaccard similarity of `percent` or more.

    A text's set contains its distinct n-grams of `n_words` words, after lowercasing A-Z and
    splitting on ASCII whitespace. A shorter text yields a single n-gram of all its words. A text
    that is null or has no words yields an empty set, which never matches.
    """

    n_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("n_words must be positive, and percent between 1 and 100")

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of n-grams that a set of this size must share with a match."""
        return -(-size * self.percent // 100)


class SimilarPairs(NamedTuple):
    """All matching pairs of distinct sets, and the mapping from documents to sets."""

    links: DataFrame
    members: DataFrame


def find_similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), n_fragments: int = 8
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles` and `component_id` (the component's minimum doc_id) for each row.

    Pairs already known to be connected are skipped, so the cost of a large near-duplicate group is
    linear in its size. Each row is treated as a document, even if its doc_id is duplicated. Null
    doc_ids sort last, long texts are not truncated, and empty input returns no rows.
    """
    return _assign_groups(docs, similarity, n_fragments).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def deduplicate_similar(
    docs: DataFrame, similarity: Similarity = Similarity(), n_fragments: int = 8
) -> DataFrame:
    """Keep the first row of each `find_similar_groups` group, deduplicated on doc_id and text."""
    groups = _assign_groups(docs, similarity, n_fragments)
    first_keys = groups.filter("doc = first.doc AND version = first.version").select(
        *KEY
    )
    unique_docs = docs.select(*key_columns(), struct("*").alias("row")).dropDuplicates(
        KEY
    )
    return unique_docs.join(first_keys, KEY, "left_semi").select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), n_fragments: int = 8
) -> SimilarPairs:
    """Return all matching pairs, with each distinct set represented by its minimum doc_id.

    `links` has `left_id`, `right_id` and `jaccard`; `members` has every row's `doc_id` and
    `representative_id`. Edge cases are handled as in `find_similar_groups`. The number of pairs can
    grow quadratically with group size, so prefer that function if only the groups are needed.
    """
    with Workspace(prepare_executors(docs.sparkSession)) as workspace:
        index = _FragmentIndex(docs, similarity, n_fragments, workspace)
        postings = index.postings.selectExpr("*", "set_id AS component")
        links = index.links(_generate_candidate_pairs(index, postings, workspace))
        for side, other_side in (("a", "b"), ("b", "a")):
            doc_ids = index.sets.selectExpr(
                f"set_id AS {side}", f"first.doc_id AS {side}_id"
            )
            links = workspace.store(spread_join(links, doc_ids, [side], [other_side]))
        link_exprs = [
            "least(a_id, b_id) AS left_id",
            "greatest(a_id, b_id) AS right_id",
            "jaccard",
        ]
        members = index.per_row(index.sets)
        return SimilarPairs(
            materialize_as_table(links.selectExpr(*link_exprs)),
            materialize_as_table(
                members.selectExpr("doc_id", "first.doc_id AS representative_id")
            ),
        )


def _assign_groups(
    docs: DataFrame, similarity: Similarity, n_fragments: int
) -> DataFrame:
    """Return each row's key and set size, with the `first` row of its connected component."""
    with Workspace(prepare_executors(docs.sparkSession)) as workspace:
        index = _FragmentIndex(docs, similarity, n_fragments, workspace)
        star_links = index.links(_star_pairs(index.postings, workspace))
        components = connected_components(star_links.select("a", "b"))
        cross_links = index.links(
            _generate_candidate_pairs(
                index, _with_component(index.postings, components), workspace
            )
        )
        if not cross_links.isEmpty():
            components = connected_components(
                components.union(cross_links.select("a", "b"))
            )

        sets = workspace.store(_with_component(index.sets.drop("shingles"), components))
        aggregations = F.min("first").alias("first"), count("*").alias("count")
        representatives = workspace.store(sets.groupBy("component").agg(*aggregations))
        labeled_sets = spread_join(
            sets.select("digest", "component"),
            representatives,
            ["component"],
            ["digest"],
            counts=representatives,
        )
        return materialize_as_table(index.per_row(labeled_sets))


class _FragmentIndex:
    """Materialized intermediate tables for one similarity join.

    `sets` holds the distinct sets that may have a match, `segments` their n-grams by fragment, and
    `postings` the inverted index of their prefix n-grams. A posting's `reach` is the maximum size
    of a matching set, assuming this is the first n-gram the two sets share.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        n_fragments: int,
        workspace: Workspace,
    ) -> None:
        self.percent = similarity.percent
        self._work = workspace
        self._rows = workspace.store(_with_shingles(docs, similarity))
        self.sets = workspace.store(
            self._rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("row_id").alias("set_id"),
                F.min(struct(*KEY, "doc_id")).alias("first"),
                count("*").alias("count"),
                first("size").alias("size"),
                first("shingles").alias("shingles"),
            )
        )
        self.segments = workspace.store(self._segments(n_fragments))
        self.postings = workspace.store(self._postings())

    def candidates(self, pairs: DataFrame) -> DataFrame:
        """Return distinct id pairs `a`, `b` whose summaries pass the size and bitmap filters."""
        hamming_terms = (f"bit_count(a.{word} ^ b.{word})" for word in _BITMAP)
        n_different = " + ".join(["a.n_unshared", "b.n_unshared", *hamming_terms])
        max_different = (
            f"{100 - self.percent} * (a.size + b.size) DIV {100 + self.percent}"
        )
        return (
            pairs.filter(
                f"b.size <= a.reach AND a.size <= b.reach AND {n_different} <= {max_different}"
            )
            .selectExpr(
                "least(a.set_id, b.set_id) AS a", "greatest(a.set_id, b.set_id) AS b"
            )
            .distinct()
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Verify pairs of set summaries and return the ids `a`, `b` and `jaccard` of each match."""
        pairs = self._work.store(self.candidates(pairs))
        a_segments, b_segments = (
            self.segments.selectExpr(
                f"set_id AS {side}",
                "fragment",
                f"size AS {side}_size",
                f"grams AS {side}_grams",
            )
            for side in "ab"
        )
        with_b = spread_join(pairs, b_segments, ["b"], ["a"])
        pairs_per_a = pairs.groupBy("a").count()
        with_both = spread_join(
            with_b, a_segments, ["a", "fragment"], ["b"], counts=pairs_per_a
        )
        return self._work.store(
            with_both.groupBy("a", "b", expr("a_size + b_size AS total"))
            .agg(expr("sum(size(array_intersect(a_grams, b_grams))) AS overlap"))
            .filter(f"100 * overlap >= {self.percent} * (total - overlap)")
            .selectExpr("a", "b", "overlap / (total - overlap) AS jaccard")
        )

    def covering_postings(self, sets: DataFrame, cover: Cover) -> DataFrame:
        """Build postings whose `gram` is a covering key shared by at least two sets.

        `sets` must hold materialized set summaries without the `reach` column.
        """

        def generate_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for set_id, shingles in zip(batch["set_id"], batch["shingles"]):
                for keys, is_own in cover.keys(shingles.values.to_numpy()):
                    columns = [
                        pa.repeat(set_id, len(keys)),
                        np.full(len(keys), is_own),
                        keys,
                    ]
                    yield pa.record_batch(columns, ["set_id", "is_own", "key"])

        n_differences = (
            sets.groupBy().sum("size").first()[0] * (100 - self.percent) // self.percent
        )
        shingled = self.sets.select("set_id", "shingles").join(
            sets, "set_id", "left_semi"
        )
        repartitioned = shingled.repartition(
            get_shuffle_partitions(sets.sparkSession), "set_id"
        )
        schema = "set_id BIGINT, is_own BOOLEAN, key BIGINT"
        shared_keys = find_duplicate_records(
            repartitioned,
            generate_keys,
            schema,
            n_differences * cover.keys_per_difference,
        )
        reach_expr = f"IF(is_own, size * 100 DIV {self.percent}, size - 1) AS reach"
        postings = shared_keys.join(sets, "set_id").selectExpr(
            "key AS gram", reach_expr, *sets.columns
        )
        return self._work.store(postings)

    def per_row(self, representatives: DataFrame) -> DataFrame:
        """Join each row to its representative `first` by digest, or itself if it has no digest."""
        rows = self._rows.select(*KEY, "doc_id", "size", "digest", "row_id")
        singletons = rows.filter("digest IS NULL").withColumn(
            "first", struct(*KEY, "doc_id")
        )
        indexed_rows = spread_join(
            rows.filter("digest IS NOT NULL"),
            representatives.select("digest", "first"),
            ["digest"],
            ["row_id"],
            counts=self.sets,
        )
        return singletons.unionByName(indexed_rows).drop("digest", "row_id")

    def _segments(self, n_fragments: int) -> DataFrame:
        """Split sets by fragment, dropping n-grams unique to one set since they cannot overlap."""
        shingles = self.sets.selectExpr(
            "set_id", "size", "explode(shingles) AS shingle"
        )
        shared_shingles = self._work.store(
            shingles.groupBy("shingle")
            .count()
            .filter("count > 1")
            .selectExpr("*", "floor(log2(count)) AS band")
        )
        sort_key = f"shiftleft(band, {_HASH_BITS}) | shiftrightunsigned(shingle, {64 - _HASH_BITS})"
        pivot_flags = (
            f"CAST(gram >= {pivot} AS INT)"
            for pivot in _choose_pivots(shared_shingles, n_fragments)
        )
        bitmap_aggs = (
            f"bit_xor(IF(gram DIV 64 % {len(_BITMAP)} = {i}, 1L << int(gram % 64), 0)) {word}"
            for i, word in enumerate(_BITMAP)
        )
        set_window = Window.partitionBy("set_id")
        return (
            spread_join(
                shingles,
                shared_shingles,
                ["shingle"],
                ["set_id"],
                counts=shared_shingles,
            )
            .selectExpr("set_id", "size", f"{sort_key} AS gram")
            .repartition("set_id")
            .groupBy(
                "set_id",
                "size",
                expr(" + ".join(["0", *pivot_flags])).alias("fragment"),
            )
            .agg(
                sort_array(collect_list("gram")).alias("grams"), *map(expr, bitmap_aggs)
            )
            .withColumn(
                "n_onward",
                F.sum(F.size("grams")).over(set_window.orderBy(desc("fragment"))),
            )
            .withColumn("n_unshared", col("size") - F.max("n_onward").over(set_window))
            .withColumns({word: bit_xor(word).over(set_window) for word in _BITMAP})
        )

    def _postings(self) -> DataFrame:
        percent = self.percent
        prefix_length = f"CAST(n_onward - (size * {percent} + 99) DIV 100 + 1 AS INT)"
        return (
            self.segments.filter(f"{prefix_length} > 0")
            .selectExpr(
                "*", f"posexplode(slice(grams, 1, {prefix_length})) AS (place, gram)"
            )
            .selectExpr(
                "gram",
                "set_id",
                "size",
                f"(n_onward - place) * {100 + percent} DIV {percent} - size AS reach",
                "n_unshared",
                *_BITMAP,
            )
        )


def _choose_pivots(shared_shingles: DataFrame, n_fragments: int) -> list[int]:
    """Choose pivots that balance occurrences across fragments, using at most 64 band totals."""
    weights = np.zeros(64)
    for band, weight in shared_shingles.groupBy("band").sum("count").collect():
        weights[band] = weight
    cumulative = np.append(0, np.cumsum(weights))
    targets = cumulative[-1] * np.arange(1, n_fragments) / n_fragments
    bands = np.interp(targets, cumulative, np.arange(65)) if cumulative[-1] else []
    return [int(band * 2**_HASH_BITS) for band in bands]


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each set's `component`, defaulting to its own `set_id` if none is known yet."""
    joined = df.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.selectExpr("* EXCEPT (root)", "coalesce(root, set_id) AS component")


def _star_pairs(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each n-gram's sets with two centres: one maximizing `reach - size`, one chosen by hash.

    This small number of pairs is enough to connect most of each component.
    """
    max_slack_centre = f"max_by({_SET_SUMMARY}, struct(reach - size, set_id))"
    sampled_centre = f"min_by({_SET_SUMMARY}, xxhash64(set_id))"
    centre_aggs = ", ".join(
        f"{agg} FILTER (WHERE size <= reach)"
        for agg in (max_slack_centre, sampled_centre)
    )
    centres = workspace.store(
        postings.groupBy("gram")
        .agg(
            count("*").alias("count"),
            expr(f"array_compact(array({centre_aggs})) AS centres"),
        )
        .filter("count > 1 AND size(centres) > 0")
    )
    return (
        spread_join(postings, centres, ["gram"], ["set_id"])
        .selectExpr("explode(centres) AS a", f"{_SET_SUMMARY} AS b")
        .filter("a.set_id != b.set_id")
    )


def _find_cross_component_ngrams(postings: DataFrame) -> DataFrame:
    """Return the n-grams that span multiple components.

    Each has its `largest` component, candidates per set (`crowd`) and pair count (`n_pairs`).
    """
    largest = "max(struct(count, component, n_hubs))"
    n_pairs = (
        f"double(sum(count)) * sum(n_hubs) - double(max(count)) * {largest}.n_hubs"
    )
    return (
        postings.groupBy("gram", "component")
        .agg(count("*").alias("count"), expr("count_if(size <= reach) AS n_hubs"))
        .groupBy("gram")
        .agg(
            expr(f"{largest}.component AS largest"),
            expr("least(sum(count) - max(count), sum(n_hubs)) AS crowd"),
            expr(f"{n_pairs} AS n_pairs"),
        )
        .filter("crowd > 0")
    )


def _rekey_hot_ngrams(
    index: _FragmentIndex, postings: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return postings and cross-component n-grams, using covering keys for hot n-grams if cheaper.

    Covering keys separate sets that are well below the similarity threshold. Sets just below it
    share many keys, so the pair counts of both strategies are compared before choosing one.
    """
    cross_ngrams = workspace.store(_find_cross_component_ngrams(postings))
    max_fanout, n_pairs = cross_ngrams.selectExpr(
        "coalesce(max(crowd), 0)", "sum(n_pairs)"
    ).first()
    if max_fanout <= _SMALL_CROWD:
        return postings, cross_ngrams
    cover = Cover.for_crowd(index.percent, max_fanout)
    hot_ngrams = cross_ngrams.filter(f"crowd > {cover.keys_per_difference}")
    covered_sets = spread_join(postings, hot_ngrams, ["gram"], ["set_id"], "left_semi")
    covered_sets = workspace.store(covered_sets.drop("gram", "reach").distinct())
    key_postings = index.covering_postings(covered_sets, cover)
    # Covering keys find all matches between covered sets, so drop n-grams found only in those sets.
    remaining_ngrams = (
        postings.join(covered_sets, "set_id", "left_anti").select("gram").distinct()
    )
    rekeyed = workspace.store(
        cross_ngrams.join(remaining_ngrams, "gram", "left_semi").union(
            _find_cross_component_ngrams(key_postings)
        )
    )
    if (
        _MIN_REDUCTION_FACTOR
        * rekeyed.selectExpr("coalesce(sum(n_pairs), 0)").first()[0]
        > n_pairs
    ):
        return postings, cross_ngrams
    return postings.unionByName(key_postings), rekeyed


def _generate_candidate_pairs(
    index: _FragmentIndex, postings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Generate candidate pairs from different components that share an n-gram or covering key.

    Every such pair has a set outside the n-gram's largest component, so that component is never
    joined with itself.
    """
    postings, cross_ngrams = _rekey_hot_ngrams(
        index, workspace.store(postings), workspace
    )
    postings = workspace.store(
        spread_join(postings, cross_ngrams, ["gram"], ["set_id"]).selectExpr(
            *postings.columns, "component != largest AS is_outside"
        )
    )
    hubs = postings.filter("size <= reach").withColumnRenamed(
        "is_outside", "hub_is_outside"
    )
    join_key_expr = (
        "explode(IF(is_outside, array(true, false), array(true))) AS hub_is_outside"
    )
    return _hub_pairs(
        hubs, postings.selectExpr("*", join_key_expr), ["gram", "hub_is_outside"]
    )


def _hub_pairs(hubs: DataFrame, postings: DataFrame, on: list[str]) -> DataFrame:
    """Pair each hub with the sets from other components that sort after it.

    Hubs are postings with `size <= reach`, which holds for the smaller set of any matching pair.
    """
    left = hubs.selectExpr(*on, f"{_SET_SUMMARY} AS a", "component AS hub_component")
    right = postings.selectExpr(*on, f"{_SET_SUMMARY} AS b", "component")
    return salted_join(left, right, on, "inner").filter(
        "a < b AND hub_component != component"
    )


def _with_shingles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's set `size`, plus its `shingles` and `digest` if it may have a match.

    In hash order, the first n-grams shared by two matching sets appear early in both. Only a prefix
    of each set is therefore looked up in the corpus: the number of n-grams a match may be missing,
    plus a margin of 10% of the set.
    """

    def prefix_margin(size: int) -> int:
        return -(-size // 10)

    def extract_prefixes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        prefixes = [
            shingles[
                : len(shingles)
                - similarity.least_overlap(len(shingles))
                + prefix_margin(len(shingles))
            ]
            for shingles in _shingle_sets(batch["text"], similarity.n_words)
        ]
        row_indices = np.repeat(
            np.arange(len(batch)), [len(prefix) for prefix in prefixes]
        )
        yield batch.select(KEY).take(row_indices).append_column(
            "key", pa.array(np.concatenate(prefixes))
        )

    @arrow_udf("size BIGINT, digest BINARY, shingles ARRAY<BIGINT>")
    def compute_shingles(texts: pa.Array, shared_counts: pa.Array) -> pa.Array:
        sets = list(_shingle_sets(texts, similarity.n_words))
        candidate_sets = [
            (
                shingles
                if n_shared
                and n_shared >= prefix_margin(similarity.least_overlap(len(shingles)))
                else None
            )
            for shingles, n_shared in zip(sets, shared_counts.to_pylist())
        ]
        digests = [
            None if shingles is None else xxhash.xxh3_128_digest(shingles)
            for shingles in candidate_sets
        ]
        columns = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(candidate_sets, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "shingles"])

    texts = keyed_texts(docs)
    expected_records = (
        total_text_bytes(texts) // _BYTES_PER_WORD * (110 - similarity.percent) // 100
    )
    shared_shingles = find_duplicate_records(
        texts, extract_prefixes, "doc LONG, version LONG, key LONG", expected_records
    )
    return (
        join_findings(docs, shared_shingles.groupBy(*KEY).count())
        .select(
            *key_columns("docs"),
            "doc_id",
            compute_shingles("text", "found.count").alias("set"),
        )
        .select(*KEY, "doc_id", "set.*", monotonically_increasing_id().alias("row_id"))
    )


def _shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct n-gram hashes in ascending order."""
    for text_slice in text_slices(texts):
        words = split_words(pc.ascii_lower(texts[text_slice]))
        vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero padding stops n-grams from spanning texts and completes a short text's only n-gram.
        starts = words.offsets + n_words * np.arange(len(words.offsets))
        padded = np.zeros(starts[-1] + n_words, np.uint64)
        padded[np.arange(len(words.ids)) + n_words * words.owners] = hashes[words.ids]
        grams = np.zeros(starts[-1], np.uint64)
        for offset in range(n_words):
            grams *= ODD_MULTIPLIER
            grams += padded[offset : offset + len(grams)]
        grams = mix_hash(grams).view(np.int64)
        for start, length in zip(starts.tolist(), np.diff(words.offsets).tolist()):
            sorted_grams = np.sort(
                grams[start : start + max(length - n_words + 1, min(length, 1))]
            )
            yield sorted_grams[run_starts(sorted_grams)]
