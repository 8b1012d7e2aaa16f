"""Remove boilerplate lines that appear on many sites, using only built-in Spark functions.

Boilerplate is identified by distinct site count rather than raw frequency, since one site may
repeat its own content. Each line's sites are counted with a fixed-size HyperLogLog sketch, which is
merged during partial aggregation, so very common lines do not cause task skew. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from rosterlab.llm.documents import KEY, output_columns, key_columns, join_findings
from rosterlab.operators.skew import spread_join
from rosterlab.session import configure_session
from rosterlab.sources.scratch import Workspace, materialize_as_table

_WHITESPACE = " \t\r\f\v"
_LINE_KEY = [*KEY, "number"]
# Skip the exact count if the estimate is this many standard errors away from the threshold.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` distinct sites from `docs`.

    Adds `n_lines` and `n_removed_lines`. Text is split on line feeds, and lines are compared by a
    64-bit hash after trimming whitespace. Blank lines are always kept. With `keep_first`, a line is
    kept in the first document that contains it, so widely syndicated articles are not lost.

    All rows are returned, and null texts stay null. Null sites are not counted, but their documents
    are still cleaned. Duplicate rows do not affect site counts and are cleaned identically. Null
    doc_ids sort last. The cost of a long text is linear in its line count, and empty input returns
    no rows.
    """
    margin = max(1, min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    with Workspace(configure_session(docs.sparkSession)) as workspace:
        lines = workspace.store(_hash_lines(docs, site))
        line_stats = workspace.store(
            _estimate_site_counts(lines, sketch_bits).filter(f"count >= {min_sites}")
        )
        candidates = line_stats.filter(f"n_sites >= {min_sites - margin}")
        occurrences = workspace.store(
            spread_join(lines, candidates, ["line"], _LINE_KEY, counts=line_stats)
        )
        false_positives = (
            occurrences.filter(f"n_sites < {min_sites + margin}")
            .groupBy("line")
            .agg(count_distinct("site").alias("n_sites"))
            .filter(f"n_sites < {min_sites}")
        )
        boilerplate = spread_join(
            occurrences,
            false_positives,
            ["line"],
            _LINE_KEY,
            "left_anti",
            counts=candidates,
        )
        if keep_first:
            boilerplate = boilerplate.filter("doc != first_doc")
        line_numbers = collect_set("number").alias("numbers")
        removals = materialize_as_table(boilerplate.groupBy(*KEY).agg(line_numbers))

    all_lines = split("docs.text", "\n")
    line_numbers = col("found.numbers")
    new_columns = {
        "text": when(line_numbers.isNull(), col("docs.text")).otherwise(
            array_join(_drop_positions(all_lines, line_numbers), "\n")
        ),
        "n_lines": coalesce(array_size(all_lines), lit(0)).cast("long"),
        "n_removed_lines": coalesce(array_size(line_numbers), lit(0)).cast("long"),
    }
    return join_findings(docs, removals).select(output_columns(docs, new_columns))


def _hash_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return the document key, `number`, `line` hash and `site` hash of each non-blank line."""
    site_hash = when(isnotnull(site), xxhash64(site)).alias("site")
    return (
        docs.select(*key_columns(), site_hash, "text")
        .select(
            *KEY, "site", posexplode_outer(split("text", "\n")).alias("number", "line")
        )
        .withColumn("line", btrim("line", lit(_WHITESPACE)))
        .filter("line != ''")
        .withColumn("line", xxhash64("line"))
    )


def _estimate_site_counts(lines: DataFrame, sketch_bits: int) -> DataFrame:
    """Return the estimated `n_sites`, occurrence `count` and `first_doc` for each line hash."""
    return lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
        count("*").alias("count"),
        F.min("doc").alias("first_doc"),
    )


def _drop_positions(values: Column, positions: Column) -> Column:
    """Remove the array elements at the given positions in linear time."""

    def select_remaining(array: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(array) - 1), positions)
        return transform(remaining_positions, lambda position: array[position])

    # Bind `values` to a lambda argument so it is evaluated once rather than once per element.
    return transform(F.array(values), select_remaining)[0]
