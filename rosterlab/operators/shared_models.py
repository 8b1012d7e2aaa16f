"""Train boom models for many leagues from examples stored once per rule set.

Leagues that share a rule set differ only in their replacement levels, which shift one feature and
determine the labels. Examples are therefore stored in blocks, and each Newton step joins the model
parameters to them. Only partial aggregates per block and model are shuffled, and no task has to
hold a model's full training set.
"""

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from rosterlab.functions import block_sums
from rosterlab.operators import logistic
from rosterlab.operators.boom import MODEL_KEY, untrained_groups
from rosterlab.operators.features import SEASON_FEATURES
from rosterlab.operators.joins import Dimension
from rosterlab.operators.ranking import get_max_group_size
from rosterlab.operators.scoring import build_score_exprs
from rosterlab.session import choose_partition_count
from rosterlab.settings import FEATURES
from rosterlab.sources.scratch import materialize, materialize_with_metrics

# Pickle `block_sums` by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(block_sums)

_MODEL_FAMILY_KEY = ["rule_set", "position", "season_n"]
_BLOCK_COLUMNS = ("ppg_n", *SEASON_FEATURES, "ppg_n1")

# Approximate number of examples and maximum number of models that a task processes at a time.
_BLOCK_EXAMPLES = 4096
_BUNDLE_MODELS = 64


def build_example_blocks(
    pairs: DataFrame, rule_sets: Dimension, min_games: int
) -> DataFrame:
    """Score season pairs under every rule set and materialize them in blocks.

    `pairs` is the output of `build_unscored_season_pairs` with features attached. It is partitioned
    into blocks before the fan-out join to the rule sets, so the larger join output is not shuffled.
    """
    pairs, (n_pairs,) = materialize_with_metrics(pairs, "count(*)")
    n_blocks = (
        math.ceil(get_max_group_size(pairs, _MODEL_FAMILY_KEY[1:]) / _BLOCK_EXAMPLES)
        or 1
    )
    n_partitions = choose_partition_count(
        pairs.sparkSession, n_pairs * get_max_group_size(rule_sets.rows, ["position"])
    )
    bucketed = pairs.selectExpr("*", f"pmod(xxhash64(gsis_id), {n_blocks}) AS lot")
    (ppg_n, games_n), (ppg_n1, games_n1) = build_score_exprs(
        "parts_n"
    ), build_score_exprs("parts_n1")
    scored = (
        rule_sets.join_to(
            bucketed.repartition(n_partitions, *_MODEL_FAMILY_KEY[1:], "lot"),
            ["position"],
        )
        .filter(f"least({games_n}, {games_n1}) >= {min_games}")
        .selectExpr(
            *_MODEL_FAMILY_KEY,
            "lot",
            *SEASON_FEATURES,
            f"{ppg_n} AS ppg_n",
            f"{ppg_n1} AS ppg_n1",
        )
    )

    def serialize_block(group: pa.Table) -> pa.Table:
        block = np.array([group[name].to_numpy() for name in _BLOCK_COLUMNS], float)
        return (
            group.select(_MODEL_FAMILY_KEY)
            .take([0])
            .append_column("block", [[block.tobytes()]])
        )

    schema = f"{scored.select(_MODEL_FAMILY_KEY).schema.toDDL()}, block BINARY"
    return materialize(
        scored.groupBy(*_MODEL_FAMILY_KEY, "lot").applyInArrow(serialize_block, schema)
    )


class SharedModels:
    """`BoomModels` per league and position in `level_pairs`, fit on `build_example_blocks` output."""

    def __init__(
        self, blocks: DataFrame, level_pairs: DataFrame, boom_margin: float
    ) -> None:
        self._blocks, self._margin = blocks, boom_margin
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(_MODEL_FAMILY_KEY)} ORDER BY league_id)"
        self._levels = Dimension(
            level_pairs.selectExpr(
                "league_id",
                *_MODEL_FAMILY_KEY,
                f"{row_number_expr} DIV {_BUNDLE_MODELS} AS bundle",
                "array(replacement_ppg, replacement_ppg_n1) AS levels",
            )
        )
        self._scaling = Dimension(self._fit_scaling())

    @cached_property
    def fitted(self) -> Dimension:
        """The model table: means, scales and coefficients of every group with both classes."""
        scaling = self._scaling
        scaling_columns = ", ".join(
            f"{stat}_{name}" for stat in ("mean", "scale") for name in FEATURES
        )
        models = Dimension(
            scaling.join_to(self._levels.rows, MODEL_KEY).selectExpr(
                "league_id",
                *_MODEL_FAMILY_KEY,
                "bundle",
                f"concat(levels, array({scaling_columns})) AS fixed",
            )
        )
        n_coefs = len(FEATURES) + 1
        sum_exprs = [f"sum(sums[{i}])" for i in range(1 + n_coefs + n_coefs * n_coefs)]

        def evaluate_loss(trial_coefs: Dimension) -> DataFrame:
            trial_models = Dimension(
                trial_coefs.join_to(models.rows, MODEL_KEY), models.is_small
            )
            block_stats = self._per_block(
                block_sums.compute_loss_derivatives,
                trial_models,
                "concat(fixed, trial)",
            )
            return block_stats.groupBy(*MODEL_KEY).agg(
                expr(f"{sum_exprs[0]} AS log_loss"),
                expr(f"array({', '.join(sum_exprs[1 : 1 + n_coefs])}) AS gradient"),
                expr(f"array({', '.join(sum_exprs[1 + n_coefs :])}) AS hessian"),
            )

        trainable_groups = scaling.rows.filter(logistic.HAS_BOTH_LABELS).select(
            *MODEL_KEY
        )
        fitted = logistic.fit_distributed(
            evaluate_loss, trainable_groups, FEATURES, scaling.is_small
        )
        return Dimension(
            logistic.build_model_table(fitted, scaling, MODEL_KEY, FEATURES)
        )

    def untrained(self, groups: DataFrame) -> DataFrame:
        """Return the `groups` that have no trained model, with the `reason`."""
        return untrained_groups(groups, self._scaling, MODEL_KEY)

    def _fit_scaling(self) -> DataFrame:
        """Compute `logistic.fit_scaling` statistics, adding within- and between-block variance."""
        model_window = f"OVER (PARTITION BY {', '.join(MODEL_KEY)})"
        mean_exprs = []
        agg_exprs = ["bigint(sum(sums[0])) n_train", "bigint(sum(sums[1])) n_positive"]
        for i, name in enumerate(FEATURES, 2):
            mean_exprs.append(
                f"sum(sums[0] * sums[{i}]) {model_window} / sum(sums[0]) {model_window} AS {name}"
            )
            variance = f"sums[{i + len(FEATURES)}] + pow(sums[{i}] - {name}, 2)"
            stddev = f"sqrt(sum(sums[0] * ({variance})) / sum(sums[0]))"
            agg_exprs.append(f"min({name}) AS mean_{name}")
            agg_exprs.append(f"{logistic.scale_expr(stddev)} AS scale_{name}")
        block_stats = self._per_block(
            block_sums.compute_moments, self._levels, "levels"
        )
        return (
            block_stats.selectExpr("*", *mean_exprs)
            .groupBy(*MODEL_KEY)
            .agg(*map(expr, agg_exprs))
        )

    def _per_block(
        self, aggregate_fn: Callable, models: Dimension, params_expr: str
    ) -> DataFrame:
        """Compute `sums` per block and model with `aggregate_fn`, given the model's `params_expr`."""
        margin = self._margin

        @arrow_udf("ARRAY<ARRAY<DOUBLE>>")
        def aggregate_blocks(blocks: pa.Array, model_batches: pa.Array) -> pa.Array:
            sums = [
                aggregate_fn(
                    np.frombuffer(block.as_py()).reshape(len(_BLOCK_COLUMNS), -1),
                    batch.values.flatten().to_numpy().reshape(len(batch), -1),
                    margin,
                ).tolist()
                for block, batch in zip(blocks, model_batches)
            ]
            return pa.array(sums, pa.list_(pa.list_(pa.float64())))

        models_agg = expr(
            f"collect_list(struct(league_id, {params_expr} AS numbers)) AS models"
        )
        model_batches = Dimension(
            models.rows.groupBy(*_MODEL_FAMILY_KEY, "bundle").agg(models_agg),
            models.is_small,
        )
        sums = aggregate_blocks("block", col("models.numbers")).alias("sums")
        return (
            model_batches.join_to(self._blocks, _MODEL_FAMILY_KEY)
            .select("position", "models.league_id", sums)
            .selectExpr("position", "inline(arrays_zip(league_id, sums))")
        )
