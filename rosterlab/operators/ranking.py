"""Ranks and running totals within groups of any size.

A window function processes each group in a single task. These operators use a plain window only
when every group is known to fit; larger groups are range-partitioned and processed in parallel.

`order` is a list of SQL expressions, sorted ascending with nulls first. It must leave no ties.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from rosterlab.operators.joins import Dimension
from rosterlab.session import get_max_task_rows, get_shuffle_partitions
from rosterlab.sources.scratch import materialize

# Output column -> (sum, min or max; the expression to aggregate).
AggregateSpecs = Mapping[str, tuple[str, str]]

_INCLUSIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_EXCLUSIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates that merge two partial aggregates, either of which may be null.
_MERGE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}

# Pruning is worthwhile only if a group reaches this fraction of the per-task row limit and
# shrinks by at least this factor.
_LARGE_GROUP_FRACTION = 1 / 50
_MIN_PRUNING_FACTOR = 4


def get_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return rows.groupBy(*keys).count().selectExpr("coalesce(max(count), 0)").first()[0]


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: AggregateSpecs,
    *,
    include_row: bool = True,
    group_bound: int | None = None,
) -> DataFrame:
    """Add running aggregates within each group, including the current row by default.

    `group_bound` is an upper bound on group size. If it is within the per-task row limit, the
    pass that counts group sizes is skipped.
    """
    frame = _INCLUSIVE_FRAME if include_row else _EXCLUSIVE_FRAME
    max_task_rows = get_max_task_rows(rows.sparkSession)
    if group_bound is None or group_bound > max_task_rows:
        rows = materialize(rows)
        if get_max_group_size(rows, keys) > max_task_rows:
            return _aggregate_over_range_partitions(
                rows,
                keys,
                order,
                totals,
                frame,
                math.ceil(rows.count() / max_task_rows),
            )
    return _aggregate_over_window(rows, keys, order, totals, frame)


def numbered(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rank_col: str,
    *,
    group_bound: int | None = None,
    number_type: str = "INT",
) -> DataFrame:
    """Add a 1-based row number within each group as `rank_col`."""
    ranked = running(
        rows, keys, order, {rank_col: ("sum", "1")}, group_bound=group_bound
    )
    return ranked.withColumn(rank_col, F.expr(f"CAST({rank_col} AS {number_type})"))


def get_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest `n` for which `top_n_per_group` avoids sorting entire groups."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `rank_col`.

    For small `n`, Spark limits each group to `n` rows per task before the shuffle, so group
    size does not matter.
    """
    if n <= get_group_limit_threshold(rows.sparkSession):
        ranked = rows.selectExpr(
            "*", f"row_number() OVER ({_window_spec(keys, order)}) AS {rank_col}"
        )
    else:
        ranked = numbered(rows, keys, order, rank_col)
    return ranked.filter(f"{rank_col} <= {n}")


def prune_top_n_candidates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    max_group_size: int,
    sample_col: str,
) -> DataFrame:
    """Prune groups of up to `max_group_size` rows while preserving their top `n`.

    A sample's n-th row never sorts before the full group's n-th row, so it is a safe cutoff. Only
    a sample, selected by hashing `sample_col`, is ranked. About sqrt(n * max_group_size) rows per
    group are sorted, and about as many remain after filtering. `rows` is read twice.
    """
    stride = math.isqrt(max_group_size // max(n, 1))
    if (
        stride < _MIN_PRUNING_FACTOR
        or max_group_size < get_max_task_rows(rows.sparkSession) * _LARGE_GROUP_FRACTION
    ):
        return rows
    sample_top_n = top_n_per_group(
        rows.filter(f"pmod(xxhash64({sample_col}), {stride}) = 0"),
        keys,
        order,
        n,
        "_place",
    )
    return filter_to_cutoff(rows, sample_top_n.filter(f"_place >= {n}"), keys, order)


def filter_to_cutoff(
    rows: DataFrame, cutoff_rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop rows that sort after their group's row in `cutoff_rows`, if there is one.

    Return `rows` unchanged if there are too many cutoffs to broadcast.
    """
    sort_key = f"struct({', '.join(order)})"
    cutoffs = Dimension(cutoff_rows.selectExpr(*keys, f"{sort_key} AS _last"))
    if not cutoffs.is_small:
        return rows
    joined = cutoffs.join_to(rows, keys, "left")
    return joined.filter(f"_last IS NULL OR {sort_key} <= _last").select(rows.columns)


def first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def explode_sequence(rows: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Explode each row into one row per integer from 1 to `end_col`, distributed across tasks."""
    spark = rows.sparkSession
    chunk_size = math.isqrt(get_max_task_rows(spark))
    sequence_expr = f"sequence(_from, least(_from + {chunk_size - 1}, {end_col}))"
    return (
        rows.filter(f"{end_col} >= 1")
        .selectExpr("*", f"explode(sequence(1, {end_col}, {chunk_size})) AS _from")
        .repartition(get_shuffle_partitions(spark), *rows.columns, "_from")
        .selectExpr(
            f"* EXCEPT (_from, {end_col})", f"explode({sequence_expr}) AS {output_col}"
        )
    )


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: AggregateSpecs,
    frame: str,
) -> DataFrame:
    over_clause = f"OVER ({_window_spec(keys, order)} {frame})"
    return rows.selectExpr(
        "*",
        *(
            f"{agg_func}({expr}) {over_clause} AS {name}"
            for name, (agg_func, expr) in totals.items()
        ),
    )


def _aggregate_over_range_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: AggregateSpecs,
    frame: str,
    n_partitions: int,
) -> DataFrame:
    """Aggregate within range partitions, then merge in each group's totals from earlier ones."""
    n_partitions = max(n_partitions, get_shuffle_partitions(rows.sparkSession))
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(n_partitions, *map(F.expr, [*keys, *order])).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_totals = partitioned.groupBy(*keys, "_slice").agg(
        *(
            F.expr(f"{agg_func}({expr}) AS _own_{name}")
            for name, (agg_func, expr) in totals.items()
        )
    )
    carry_specs = {
        f"_carry_{name}": (agg_func, f"_own_{name}")
        for name, (agg_func, _) in totals.items()
    }
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    carry_totals = (
        _aggregate_over_window(
            partition_totals, keys, ["_slice"], carry_specs, _EXCLUSIVE_FRAME
        )
        .filter(" OR ".join(f"{carry_col} IS NOT NULL" for carry_col in carry_specs))
        .selectExpr(
            "_slice AS _into", f"struct({', '.join(keys)}) AS _group", *carry_specs
        )
    )
    join_condition = F.expr(f"_slice = _into AND struct({', '.join(keys)}) <=> _group")
    merge_exprs = [
        f"{_MERGE_EXPRS[agg_func].format(name, f'_carry_{name}')} AS {name}"
        for name, (agg_func, _) in totals.items()
    ]
    return (
        _aggregate_over_window(partitioned, [*keys, "_slice"], order, totals, frame)
        .join(broadcast(carry_totals), join_condition, "left")
        .selectExpr(*rows.columns, *merge_exprs)
    )
