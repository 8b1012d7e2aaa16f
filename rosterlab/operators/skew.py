"""Salted join of a skewed fact table to a dimension with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col

from rosterlab.session import get_shuffle_partitions

_PARTS_PER_TASK = 4
_MIN_PART_SIZE = 32


def spread_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `dimension`, salting hot keys with a hash of `salt_columns`.

    A key is hot if it has more than a quarter of an average partition's fact rows, so there are
    fewer than four hot keys per shuffle partition. Only the hot keys are broadcast, and only their
    `dimension` rows are replicated. `how` must be inner, left, left_semi or left_anti. Pass
    precomputed `counts` (a subset of the join keys plus `count`) to avoid scanning `facts` twice.
    """
    if counts is None:
        counts = facts.groupBy(*join_keys).count()
    count_keys = [name for name in join_keys if name in counts.columns]
    n_buckets = _PARTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    bucket_size = counts.selectExpr(
        f"greatest(sum(count) / {n_buckets}, {_MIN_PART_SIZE})"
    ).scalar()
    buckets_per_key = counts.select(
        *count_keys, ceil(col("count") / bucket_size).alias("_n_parts")
    )
    hot_keys = broadcast(buckets_per_key.filter("_n_parts > 1"))

    salt_expr = f"pmod(xxhash64({', '.join(salt_columns)}), coalesce(_n_parts, 1))"
    all_salts_expr = "explode(sequence(0L, coalesce(_n_parts, 1) - 1))"
    salted = facts.join(hot_keys, count_keys, "left").selectExpr(
        "* EXCEPT (_n_parts)", f"{salt_expr} AS _part"
    )
    replicated = dimension.join(hot_keys, count_keys, "left").selectExpr(
        "* EXCEPT (_n_parts)", f"{all_salts_expr} AS _part"
    )
    return salted.join(replicated, [*join_keys, "_part"], how).drop("_part")
