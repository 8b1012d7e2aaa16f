"""Tests for features, labels and their validation checks, using hand-computed expected values."""

import pytest

from rosterlab import Settings
from rosterlab.operators import features, training
from rosterlab.operators.joins import Dimension
from rosterlab.plans.run import Run
from tests.tables import frame, line, values, write_feeds


def test_computes_season_features(spark, tmp_path):
    names = ["back", "idle", "kicker", "unknown tds"]
    data_dir = write_feeds(
        tmp_path,
        weekly_stats=[
            line("back", carries=10, rushing_yards=40, rushing_tds=1),
            line("back", carries=20, rushing_yards=110, rushing_tds=2),
            line("idle", "WR"),
            line("kicker", "K", carries=1, rushing_yards=9),
            line("unknown tds", passing_tds=None, rushing_tds=2),
        ],
        player_ids=[{"gsis_id": name, "pfr_id": name} for name in names],
        players=[(name, name, 2022, 2025) for name in names],
        snap_counts=[
            ("back", 2025, 1, *game) for game in (("REG", 0.5), ("REG", 0.7), ("WC", 1))
        ],
    )
    features_df = Run(spark, data_dir, Settings()).checked_features([2025])
    assert values(features_df, "gsis_id", *features.SEASON_FEATURES) == [
        ("back", 1.5, 3, 0.6, 5.0),
        ("idle", 0.0, 3, None, None),
        ("kicker", 0.0, 3, None, None),
        ("unknown tds", 0.0, 3, None, None),
    ]


def check(spark, rows):
    schema = "season INT, gsis_id STRING, pfr_id STRING, offensive_snap_share DOUBLE"
    features_df = frame(spark, schema, rows)
    features.check_coverage(features_df, frame(spark, "season INT", [(2024,), (2025,)]))


def test_season_without_pfr_ids_raises(spark):
    with pytest.raises(features.CrosswalkError, match="2025"):
        check(spark, [(2024, "a", "x", 0.5), (2025, "a", None, None)])


def test_season_without_players_raises(spark):
    with pytest.raises(features.CrosswalkError, match="season 2024 has no players"):
        check(spark, [(2025, "a", "x", 0.5)])


def test_season_without_snaps_logs_warning(spark, caplog):
    check(spark, [(2024, "a", "x", 0.5), (2025, "a", "x", None)])
    assert "no player of season 2025 has a snap share" in caplog.text


def test_snap_share_is_independent_of_partitioning(spark):
    snaps_df = frame(
        spark, "snap_counts", [("a", 2025, 1, "REG", n / 997) for n in range(997)]
    )
    shares = {
        features.compute_snap_shares(features.sum_by_keys(terms_df, features.SNAP_KEY))
        .first()
        .offensive_snap_share
        for terms_df in (
            features.extract_snap_terms(snaps_df.repartition(n)) for n in (1, 3, 7)
        )
    }
    assert len(shares) == 1 and shares.pop() == pytest.approx(498 / 997, abs=1e-12)


def test_value_persistence_regresses_next_season_vor_on_current(spark):
    pairs = [("RB", 0, 1), ("RB", 2, 0), ("RB", 4, 5), ("TE", 3, 1), ("TE", 3, 7)]
    transitions_df = frame(spark, "position STRING, vor_n DOUBLE, vor_n1 DOUBLE", pairs)
    actual = values(
        training.compute_value_persistence(
            transitions_df.selectExpr("*", "'L' AS league_id")
        )
    )
    assert actual[0][1:] == (
        "RB",
        3,
        pytest.approx(2 / 7**0.5),
        pytest.approx(1),
        4 / 3,
    )
    assert actual[1][1:] == ("TE", 2, None, None, 3)


def test_labels_only_consecutive_qualifying_seasons_at_same_position(spark):
    careers = {
        "gains three": [(2022, "WR", 1.4, 6), (2023, "WR", 4.4, 6)],
        "booms": [(2024, "WR", 1.0, 6), (2025, "WR", 4.5, 9)],
        "hurt": [(2022, "WR", 1.0, 6), (2023, "WR", 9.0, 5)],
        "gap year": [(2021, "WR", 1.0, 9), (2023, "WR", 9.0, 9)],
        "moves": [(2022, "WR", 1.0, 9), (2023, "TE", 9.0, 9)],
        None: [(2022, "WR", 1.0, 9), (2023, "WR", 9.0, 9)],
    }
    pool_key_ddl = "rule_set BIGINT, season INT, position STRING"
    pools_df = frame(
        spark,
        f"gsis_id STRING, display_name STRING, {pool_key_ddl}, fantasy_ppg DOUBLE, n_games BIGINT",
        [
            (str(name), name, 0, *season)
            for name, seasons in careers.items()
            for season in seasons
        ],
    )
    levels_df = frame(
        spark,
        f"league_id STRING, {pool_key_ddl}, replacement_ppg DOUBLE",
        [
            ("L", 0, season, pos, 0.0)
            for season in range(2021, 2026)
            for pos in ("WR", "TE")
        ],
    )
    labelled_df = training.label(
        training.season_pairs(pools_df, 6), Dimension(levels_df), Settings()
    )
    assert values(labelled_df, "gsis_id", "boom", "is_test") == [
        ("booms", 1, True),
        ("gains three", 0, False),
    ]


@pytest.mark.parametrize(
    "wrong, message",
    [
        ({"holdout_season": 2023}, "past the held-out seasons"),
        ({"history": ()}, "at least one season"),
        ({"modelled_positions": ("K",)}, "modelled_positions"),
        ({"min_games": 0}, "min_games"),
    ],
)
def test_rejects_invalid_settings(wrong, message):
    with pytest.raises(ValueError, match=message):
        Settings(**wrong)
