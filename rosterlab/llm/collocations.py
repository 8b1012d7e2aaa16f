"""Mine frequent phrases with SETM and rank collocations by association strength.

SETM (Houtsma and Swami, "Set-Oriented Mining for Association Rules in Relational Databases", 1995)
keeps the occurrences of all candidates of one length in a sorted relation. In each iteration:

1. Persist the relation (see `occurrences`).
2. Group it by phrase and count.
3. Semi-join it to the frequent groups, attaching their ids.
4. Merge-join the result with itself on the same text segment and the next position.

A phrase is never more frequent than its subphrases, so pruning loses no frequent phrase. Words are
compared by bytes and phrases by id, never by hash. Counts are pre-aggregated per block, which limits
skew from common words in the aggregation and the join. No phrase list is broadcast or collected.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlab.llm import occurrences
from rosterlab.llm.runtime import prepare_executors
from rosterlab.operators.ranking import top_n_per_group
from rosterlab.operators.skew import spread_join
from rosterlab.session import get_shuffle_partitions
from rosterlab.sources.schemas import to_ddl
from rosterlab.sources.scratch import Workspace, materialize_as_table

UNKNOWN_LANGUAGE = "und"

_BLOCK = from_arrow_schema(occurrences.BLOCK)
_ENTRIES_PER_TASK = 500_000
# Larger relations are shuffled in two sequential passes to halve peak disk usage.
_ENTRIES_IN_ONE_PASS = 10_000_000
# A block can reach a megabyte, so Parquet must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


class FrequentPhrases(NamedTuple):
    """Frequent `phrases`, and `totals` with the word count `n_in_lang` for each `lang`.

    `phrases` has `lang`, `phrase`, `n_words` and `count`. For each split point between two words,
    `left_counts` and `right_counts` hold the counts of the prefix and the suffix.
    """

    phrases: DataFrame
    totals: DataFrame


def frequent_phrases(
    docs: DataFrame, min_count: int = 30, max_words: int = 4, block_size: int = 1 << 19
) -> FrequentPhrases:
    """Find phrases of up to `max_words` words that occur at least `min_count` times in a `lang`.

    Only A-Z are lowercased. Texts are split into segments at `.,;:!?` and line breaks, and segments
    into words at spaces and tabs. A phrase is a run of consecutive words within one segment, joined
    by spaces. Occurrences may overlap.

    Null text is treated as empty, a null `lang` as `und`, and invalid UTF-8 as U+FFFD. Duplicate
    rows are counted, and empty input returns no rows. Very long texts or segments are split across
    blocks of `block_size` words.
    """
    if min(min_count, max_words, block_size) < 1:
        raise ValueError("min_count, max_words and block_size must be positive")
    lang = make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE))).alias("lang")
    texts = docs.select(lang, make_valid_utf8("text").alias("text"))
    build_blocks = partial(
        occurrences.build_word_blocks, block_size=block_size, overlap=max_words - 1
    )

    with Workspace(prepare_executors(docs.sparkSession)) as workspace:
        block_parts = [
            workspace.store(
                texts.mapInArrow(build_blocks, _BLOCK), **_LARGE_ROW_WRITE_OPTIONS
            )
        ]
        totals = (
            block_parts[0]
            .groupBy("lang")
            .agg(F.sum("n_occurrences").alias("n_in_lang"))
        )
        totals, levels = materialize_as_table(totals), []
        while True:
            relation = _PhraseBlocks(reduce(DataFrame.union, block_parts))
            key_schema = occurrences.PAIR_KEY if levels else occurrences.WORD_KEY
            frequent_parts = list(
                map(workspace.store, relation.frequent_entries(key_schema, min_count))
            )
            frequent = reduce(DataFrame.union, frequent_parts)
            groups = frequent.where("whole IS NOT NULL").select("id", "whole.*")
            if levels:
                levels.append(
                    workspace.store(
                        _pairs_to_phrases(workspace.store(groups), levels[-1])
                    )
                )
            else:
                levels.append(workspace.store(_to_unigram_phrases(groups)))
            if len(levels) == max_words or levels[-1].isEmpty():
                break
            previous_parts = block_parts + frequent_parts
            block_parts = [
                workspace.store(part, **_LARGE_ROW_WRITE_OPTIONS)
                for part in relation.extended(frequent)
            ]
            workspace.release(*previous_parts)
        phrases = reduce(DataFrame.unionByName, levels).drop("id")
        return FrequentPhrases(materialize_as_table(phrases), totals)


def collocations(frequent: FrequentPhrases, coverage_percent: int = 80) -> DataFrame:
    """Return multi-word phrases with `score`, `left_count`, `right_count` and `n_in_lang`.

    Each two-way split is scored by its Dice coefficient in integer millionths, using exact
    arithmetic. A phrase takes its lowest-scoring split, the first on ties. It is dropped if a longer
    frequent phrase containing it accounts for at least `coverage_percent` of its count.
    """
    candidates = frequent.phrases.where("n_words > 1")
    dice_expr = "2000000BD * count DIV (CAST(left_count AS DECIMAL(20)) + right_counts[cut]) AS score"
    score_split_expr = f"(left_count, cut) -> struct({dice_expr}, cut, left_count, right_counts[cut] right_count)"
    scored = materialize_as_table(
        candidates.join(_max_superphrase_counts(candidates), ["lang", "phrase"], "left")
        .where(f"(100BD * cover >= {coverage_percent}BD * count) IS NOT TRUE")
        .withColumn(
            "weakest", expr(f"array_min(transform(left_counts, {score_split_expr}))")
        )
        .select("lang", "phrase", "n_words", "count", "weakest.*")
        .drop("cut")
    )
    return spread_join(scored, frequent.totals, ["lang"], ["phrase"])


def rank_collocations(scored: DataFrame, n: int) -> DataFrame:
    """Return each language's top `n` `collocations` with a `rank` by score, count, then bytes."""
    return top_n_per_group(scored, ["lang"], ["-score", "-count", "phrase"], n, "rank")


class _PhraseBlocks:
    """Persisted blocks for one phrase length. Each operation yields a DataFrame per shuffle pass."""

    def __init__(self, blocks: DataFrame) -> None:
        n_entries = blocks.selectExpr("coalesce(sum(n_phrases), 0)").first()[0]
        self._blocks = blocks
        self._n_passes = 1 + (n_entries > _ENTRIES_IN_ONE_PASS)
        n_tasks = n_entries // (self._n_passes * _ENTRIES_PER_TASK)
        self._n_tasks = max(get_shuffle_partitions(blocks.sparkSession), n_tasks)

    def frequent_entries(
        self, key_schema: Mapping[str, str], min_count: int
    ) -> Iterator[DataFrame]:
        """Yield each block's frequent phrases with their `id`.

        One row per phrase also carries the grouping key and total count in `whole`.
        """
        schema = f"{to_ddl(key_schema)}, count INT, block BIGINT, code INT"
        block_phrases = self._blocks.select("block", "phrases")
        aggregates = expr("sum(count) AS total"), expr("min(block + code) AS id")
        group_expr = f"IF(block + code = id, struct({', '.join(key_schema)}, total AS count), NULL) AS whole"
        for entries in self._passes(
            block_phrases.mapInArrow(occurrences.phrase_entries, schema), *key_schema
        ):
            # The aggregation and the join read the same columns, so both reuse this shuffle.
            partitioned = entries.repartition(self._n_tasks, *key_schema)
            frequent = (
                partitioned.groupBy(*key_schema)
                .agg(*aggregates)
                .where(f"total >= {min_count}")
            )
            matched = partitioned.join(frequent.hint("shuffle_hash"), list(key_schema))
            yield matched.selectExpr("block", "code", "count", "id", group_expr)

    def extended(self, frequent: DataFrame) -> Iterator[DataFrame]:
        """Yield blocks of longer candidates, each formed from two overlapping `frequent` phrases."""
        sides = self._blocks.drop("phrases"), frequent.select("block", "code", "id")
        for blocks, codes in zip(*(self._passes(side, "block") for side in sides)):
            cogrouped = blocks.groupBy("block").cogroup(codes.groupBy("block"))
            yield cogrouped.applyInArrow(occurrences.extend_phrase_block, _BLOCK)

    def _passes(self, df: DataFrame, *key_cols: str) -> list[DataFrame]:
        bucket = pmod(xxhash64(*key_cols), lit(self._n_passes))
        return [df.where(bucket == pass_index) for pass_index in range(self._n_passes)]


def _to_unigram_phrases(groups: DataFrame) -> DataFrame:
    empty_split_counts = [
        f"CAST(array() AS ARRAY<BIGINT>) AS {side}_counts" for side in ("left", "right")
    ]
    return groups.selectExpr(
        "id", "lang", "word AS phrase", "1 AS n_words", "count", *empty_split_counts
    )


def _pairs_to_phrases(groups: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Build phrases from frequent id pairs by looking up both ids in `subphrases`."""
    parts = groups.selectExpr(
        "id", "count", "posexplode(array(head, tail)) AS (side, part)"
    )
    lookup = subphrases.select(col("id").alias("part"), struct("*").alias("found"))
    return (
        spread_join(parts, lookup, ["part"], ["id"])
        .groupBy("id", "count")
        .agg(
            min_by("found", "side").alias("head"), max_by("found", "side").alias("tail")
        )
        .selectExpr(
            "id",
            "head.lang",
            "head.phrase || ' ' || substring_index(tail.phrase, ' ', -1) AS phrase",
            "head.n_words + 1 AS n_words",
            "count",
            "array_append(head.left_counts, head.count) AS left_counts",
            "array_prepend(tail.right_counts, tail.count) AS right_counts",
        )
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return the highest count among the candidates that contain each phrase.

    The maximum is always reached by a candidate one word longer, so only those are checked.
    """
    subphrase_exprs = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    return (
        candidates.where("n_words > 2")
        .selectExpr("lang", "count", f"explode(array({subphrase_exprs})) AS phrase")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("cover"))
    )
