"""Tests for single-task and distributed logistic regression training and scoring."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from rosterlab.functions.newton import fit_block
from rosterlab.operators import boom, evaluation
from rosterlab.operators.joins import Dimension
from rosterlab.settings import FEATURES
from tests import brute_force
from tests.expected import assert_same_rows
from tests.tables import frame, values


def examples() -> pd.DataFrame:
    rng = np.random.default_rng(3)

    def make_group(league_id: str, n_rows: int, labels) -> pd.DataFrame:
        pdf = pd.DataFrame(rng.normal(5, 3, (n_rows, 5)), columns=FEATURES)
        return pdf.assign(
            league_id=league_id, boom=labels, is_test=np.arange(n_rows) % 5 == 4
        )

    # With these heavy-tailed features, a full Newton step increases the loss and must be halved.
    cauchy_pdf = pd.DataFrame(
        np.random.default_rng(1448).standard_cauchy((5000, 5)), columns=FEATURES
    )
    is_outlier = cauchy_pdf.previous_season_vor.abs().rank(ascending=False) <= 3
    groups = [
        cauchy_pdf.assign(league_id="overshoots", boom=is_outlier, is_test=False),
        make_group("noisy", 200, lambda pdf: pdf.yox + rng.normal(0, 4, 200) > 7),
        make_group("separable", 60, lambda pdf: pdf.efficiency > 5),
        make_group("one boom", 80, np.arange(80) == 0).assign(yox=3.0),
        make_group("tiny", 3, [0, 1, 0]),
        make_group("no booms", 30, 0),
        make_group("held out", 30, 1).assign(is_test=True),
    ]
    return pd.concat(groups).assign(position="RB").astype({"boom": "int32"})


def test_models_converge_and_untrainable_groups_are_skipped(any_spark):
    examples_df = any_spark.createDataFrame(examples())
    models = boom.BoomModels(examples_df)
    fitted = values(models.fitted.rows, *boom.MODEL_KEY, "n_train", *boom.COEFFICIENTS)
    assert len(fitted) == 5
    assert_same_rows(fitted, brute_force.boom_models(examples()), tolerance=1e-8)
    assert values(models.untrained(examples_df.select(*boom.MODEL_KEY).distinct())) == [
        ("held out", "RB", "no_training_rows"),
        ("no booms", "RB", "one_class"),
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(arrays(float, (12, 3), elements=st.floats(-300, 300)), st.integers(1, 11))
def test_gradient_converges_to_zero_with_extreme_features(features, n_booms):
    labels = (np.arange(12) < n_booms).astype(float)
    intercept, *coefficients = fit_block(features, labels)
    errors = np.exp(-np.logaddexp(0, -(intercept + features @ coefficients))) - labels
    assert errors.sum() == pytest.approx(0, abs=1e-7)
    assert features.T @ errors + coefficients == pytest.approx(np.zeros(3), abs=1e-6)


def test_standardization_uses_population_stddev_of_training_rows(spark):
    pdf = pd.DataFrame({**dict.fromkeys(FEATURES, 0.1), "yox": [1, 2, 3, 4], "boom": 0})
    pdf = pdf.assign(league_id="L", position="QB", is_test=pdf.yox == 4)
    models = boom.BoomModels(spark.createDataFrame(pdf))
    assert values(
        models.standardize(models.examples), "round(z_yox, 4)", "z_efficiency"
    ) == [
        (-1.2247, 0),
        (0, 0),
        (1.2247, 0),
        (2.4495, 0),
    ]


def test_upside_increases_negative_values_and_nulls_are_not_imputed(spark):
    neutral_params = {"mean": 0.0, "scale": 1.0, "coef": 0.0}
    params = {
        f"{prefix}_{name}": value
        for name in FEATURES
        for prefix, value in neutral_params.items()
    }
    neutral_model_pdf = pd.DataFrame(
        [{"league_id": "L", "position": "RB", "intercept": 0.0, **params}]
    )
    input_schema = ", ".join(
        f"{name} DOUBLE" for name in (*FEATURES, "replacement_ppg")
    )
    features_df = frame(
        spark,
        f"league_id STRING, position STRING, {input_schema}",
        [
            ("L", position, -2, 1, yox, 1, 1, 12)
            for position, yox in (("RB", 1), ("RB", None), ("TE", 1))
        ],
    )
    scored_df = boom.score_rows(
        features_df, Dimension(spark.createDataFrame(neutral_model_pdf)), 0.15
    )
    expected = [
        ("RB", 0.5, 0.5, -1.1),
        ("RB", None, None, None),
        ("TE", None, None, None),
    ]
    assert_same_rows(values(scored_df, "position", *boom.SCORE_COLUMNS), expected)


def test_baseline_log_loss_is_finite_for_zero_probability_outcome(spark):
    rows = [("L", "QB", 0, False), ("L", "QB", 1, True), ("L", "RB", 1, False)]
    labelled_df = frame(
        spark, "league_id STRING, position STRING, boom INT, is_test BOOLEAN", rows
    )
    assert_same_rows(
        values(
            evaluation.compute_baseline_metrics(labelled_df),
            "position",
            "brier",
            "log_loss",
        ),
        [("QB", 1.0, 52 * np.log(2)), ("RB", None, None)],
    )


def test_spot_check_sample_is_uniform_and_depends_on_seed(spark):
    scored_df = spark.range(4000).selectExpr(
        "string(id DIV 10) AS league_id",
        "string(id % 10) AS gsis_id",
        "'RB' AS position",
        "string(NULL) AS pfr_id",
        "int(NULL) AS draft_year",
        "IF(id % 10 < 3, NULL, id % 10 / 10) AS boom_prob",
    )
    samples = [boom.sample_for_spot_check(scored_df, seed, 3) for seed in (0, 1)]
    counts = [values(sample_df.groupBy("gsis_id").count()) for sample_df in samples]
    assert counts[0] != counts[1]
    assert len(counts[0]) == 10 and all(85 <= n <= 155 for _, n in counts[0])


def test_drift_is_measured_in_training_standard_deviations(spark):
    def make_features_df(experience, **columns):
        base_columns = {
            "league_id": "L",
            "position": "RB",
            **dict.fromkeys(FEATURES, 1.0),
            **columns,
        }
        return spark.createDataFrame(pd.DataFrame({**base_columns, "yox": experience}))

    models = boom.BoomModels(make_features_df([0.0, 4.0], boom=[0, 1], is_test=False))
    drift_df = evaluation.compute_feature_drift(
        models, make_features_df([2.0, 10.0, np.nan]).replace(np.nan, None)
    )
    output_columns = [
        "feature",
        "n_live",
        "mean_shift",
        "spread_ratio",
        "outlier_share",
    ]
    assert values(
        drift_df.where("feature IN ('yox', 'efficiency')"), *output_columns
    ) == [
        ("efficiency", 2, 0, 0, 0),
        ("yox", 2, 2, 2, 0.5),
    ]
