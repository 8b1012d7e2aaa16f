"""Broadcast and salted joins that keep tasks balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from rosterlab.session import (
    get_max_broadcast_bytes,
    get_max_task_rows,
    get_shuffle_partitions,
)
from rosterlab.sources.scratch import materialize, materialize_with_metrics

_VARIABLE_WIDTH = (StringType, ArrayType, MapType, StructType)
_PARTS_PER_TASK = 4


class Dimension:
    """A table that is materialized and measured once, with its size deciding the join strategy.

    Within the broadcast threshold it is broadcast, so the fact table is not shuffled.
    Above the threshold both sides are shuffled, with skewed keys salted across tasks.

    Pass `is_small` when the size is known from an earlier measurement, to skip both materializing
    and measuring.
    """

    def __init__(self, df: DataFrame, is_small: bool | None = None) -> None:
        if is_small is None:
            df, (n_bytes,) = materialize_with_metrics(
                df, f"coalesce(sum({row_size_expr(df)}), 0)"
            )
            is_small = n_bytes <= get_max_broadcast_bytes(df.sparkSession)
        self.rows, self.is_small = df, is_small

    @property
    def hinted(self) -> DataFrame:
        """The rows, with a broadcast hint if they are within the broadcast threshold."""
        return broadcast(self.rows) if self.is_small else self.rows

    def join_to(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to this dimension. `how` is inner, left, left_semi or left_anti."""
        if self.is_small:
            return facts.join(self.hinted, list(on), how)
        return salted_join(facts, self.rows, on, how)


def lookup(
    facts: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `dim_df` through a single-use `Dimension`."""
    return Dimension(dim_df).join_to(facts, on, how)


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression that estimates the in-memory size of a row of `df` in bytes."""
    variable_sizes = [
        f"coalesce(octet_length(CAST({field.name} AS STRING)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    return " + ".join([f"{8 * (len(df.schema) + 2)}L", *variable_sizes])


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with salting, so that no key yields much more than the row limit in one task.

    A skewed key's rows are split into salt buckets on both sides, and each pair of buckets is
    joined in its own task. Other keys are neither split nor replicated. Only an inner join splits
    the right side, because the other join types need all matches of a row together. Spark does not
    push predicates down past the salt, so filter before this join.
    """
    max_rows = get_max_task_rows(left.sparkSession)
    key_hash = f"xxhash64({', '.join(on)}) AS _key"
    left = left.selectExpr("*", key_hash)
    right = right.selectExpr("*", key_hash)

    left_counts = left.groupBy("_key").agg(expr("count(*) AS n_left"))
    right_counts = right.groupBy("_key").agg(expr("count(*) AS n_right"))
    right_bucket_size = f"greatest({math.isqrt(max_rows)}, {max_rows} / n_left)"
    n_right_buckets = f"ceil(n_right / {right_bucket_size})" if how == "inner" else "1L"
    skewed_keys = Dimension(
        left_counts.join(right_counts, "_key", "left")
        .fillna({"n_right": 1})
        .selectExpr("*", f"{n_right_buckets} AS _right_parts")
        .selectExpr(
            "_key",
            f"least(n_left, ceil(n_left / {max_rows} * n_right / _right_parts)) AS _left_parts",
            "_right_parts",
        )
        .filter("_left_parts > 1 OR _right_parts > 1")
    ).hinted

    salt_cols = ["_left_part", "_right_part"]
    salted_left = _salt_and_replicate(left, skewed_keys, *salt_cols)
    salted_right = _salt_and_replicate(right, skewed_keys, *reversed(salt_cols))
    return salted_left.join(salted_right, [*on, *salt_cols], how).drop(*salt_cols)


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join materialized tables with a high fan-out, balancing the output across tasks.

    Spark sizes tasks by their input, so it would run such a join with very little parallelism.
    This uses every shuffle partition, and salts both sides of any key that produces more than a
    quarter of the average task output. Only those keys, fewer than four per shuffle partition, are
    broadcast.
    """
    n_partitions = get_shuffle_partitions(left.sparkSession)
    key_hash = f"xxhash64({', '.join(on)}) AS _key"
    left, right = left.selectExpr("*", key_hash), right.selectExpr("*", key_hash)
    tagged_keys = left.selectExpr("_key", "true AS is_left").union(
        right.selectExpr("_key", "false")
    )
    key_counts = materialize(
        tagged_keys.groupBy("_key")
        .agg(
            expr("double(count_if(is_left)) n_left"),
            expr("count_if(NOT is_left) n_right"),
        )
        .filter("n_left * n_right > 1")
    )
    target_rows = key_counts.selectExpr(
        f"sum(n_left * n_right) / {_PARTS_PER_TASK * n_partitions}"
    ).scalar()
    # Equal bucket sizes on both sides minimize row replication.
    n_left_buckets = (
        "ceil(least(sqrt(n_parts * n_left / n_right), n_parts, n_left)) AS _left_parts"
    )
    n_right_buckets = "ceil(least(n_parts / _left_parts, n_right)) AS _right_parts"
    skewed_keys = broadcast(
        key_counts.withColumn("n_parts", col("n_left") * col("n_right") / target_rows)
        .filter("n_parts > 1")
        .selectExpr("*", n_left_buckets)
        .selectExpr("_key", "_left_parts", n_right_buckets)
    )
    salt_cols = ["_left_part", "_right_part"]
    salted_left, salted_right = (
        salted.repartition(n_partitions, *on, *salt_cols)
        for salted in (
            _salt_and_replicate(left, skewed_keys, *salt_cols),
            _salt_and_replicate(right, skewed_keys, *reversed(salt_cols)),
        )
    )
    return salted_left.join(salted_right.hint("merge"), [*on, *salt_cols]).drop(
        *salt_cols
    )


def _salt_and_replicate(
    df: DataFrame, skewed_keys: DataFrame, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Assign each row a salt bucket and replicate it for every salt bucket of the other side.

    Hashing the partition id separates duplicate rows. Unlike a random salt, it is deterministic
    when a task is retried.
    """
    hashable_cols = [
        field.name for field in df.schema if "map<" not in field.simpleString()
    ]
    return (
        df.selectExpr(
            "*", f"xxhash64({', '.join(hashable_cols)}, spark_partition_id()) AS _salt"
        )
        .join(skewed_keys, "_key", "left")
        .selectExpr(
            "* EXCEPT (_key, _salt, _left_parts, _right_parts)",
            f"pmod(_salt, coalesce({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0L, coalesce({other_salt_col}s, 1) - 1)) AS {other_salt_col}",
        )
    )
