"""Tests that results cached between runs avoid recomputation and are never used once stale."""

from pathlib import Path

import pytest

from rosterlab import Settings, plans
from rosterlab.plans import ingest, reuse
from rosterlab.plans.reuse import IncrementalRun, get_cached_valuation
from rosterlab.plans.run import Run
from rosterlab.sources.stored import StoredTable
from tests.feed_files import write_feed_file, corrupt_file
from tests.tables import frame, league, line, values, write_feeds


def inject_failure_after(monkeypatch, target, name: str) -> None:
    """Patch a callable to run normally and then raise InterruptedError."""
    original = getattr(target, name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(target, name, call_then_fail)


def write_running_back_feeds(input_dir: Path) -> str:
    """Write feeds for three running backs whose 2025 ranking is the reverse of 2024."""
    stat_lines = [
        line(player_id, season=season, rushing_yards=yards)
        for season, player_ids in ((2024, "cba"), (2025, "abc"))
        for yards, player_id in enumerate(player_ids)
    ]
    return write_feeds(
        input_dir,
        weekly_stats=stat_lines * 2,
        player_ids=[{"gsis_id": player_id} for player_id in "abc"],
        players=[(player_id, player_id, 2020, 2025) for player_id in "abc"],
        leagues=[league("L", 1, ["RB"], {"rush_yd": 1})],
    )


def test_correction_is_aggregated_without_reading_other_seasons(spark, tmp_path):
    def upsert_stats(*stat_lines: dict) -> None:
        ingest.merge_delivery(
            frame(spark, "weekly_stats", list(stat_lines)), str(tmp_path)
        )

    def get_rushing_totals(*seasons: int) -> list[tuple]:
        totals_df = IncrementalRun(spark, str(tmp_path), Settings()).season_sums(
            "weekly_stats", seasons
        )
        return values(totals_df, "season", "n_lines", "rush_yd")

    upsert_stats(
        *(line("a", season=season, rushing_yards=5) for season in (2023, 2024, 2025))
    )
    assert get_rushing_totals(2024, 2025) == [(2024, 1, 5), (2025, 1, 5)]
    (processed_file,) = tmp_path.glob("current_stats/*/season=2024/*/*.parquet")
    corrupt_file(processed_file)
    upsert_stats(
        line("a", rushing_yards=7, loaded_at=1), line("a", week=2, rushing_yards=1)
    )

    assert get_rushing_totals(2024) == [(2024, 1, 5)]
    assert get_rushing_totals(2022, 2023, 2024, 2025) == [
        (2023, 1, 5),
        (2024, 1, 5),
        (2025, 2, 8),
    ]


def test_aggregates_from_interrupted_run_are_invalidated_when_source_changes(
    spark, tmp_path, monkeypatch
):
    def overwrite_snap_counts(*snap_rows: tuple) -> None:
        snaps_df = frame(spark, "snap_counts", list(snap_rows))
        StoredTable(spark, f"{tmp_path}/snap_counts").replace_partitions(
            snaps_df, ["season"], [[2025]]
        )

    def get_snap_shares() -> list[tuple]:
        return values(
            IncrementalRun(spark, str(tmp_path), Settings()).snap_shares([2025])
        )

    overwrite_snap_counts()
    assert get_snap_shares() == []
    overwrite_snap_counts(("a", 2025, 1, "REG", 0.5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after(patch, StoredTable, "replace_partitions")
        get_snap_shares()
    overwrite_snap_counts()
    assert get_snap_shares() == []
    overwrite_snap_counts(("b", 2025, 1, "REG", 0.25))
    assert get_snap_shares() == [(2025, "b", 0.25, 1)]


def test_restarted_live_board_does_not_reread_stats(spark, tmp_path):
    (inbox_dir := tmp_path / "inbox").mkdir()
    input_dirs = [str(inbox_dir), write_running_back_feeds(tmp_path)]

    def get_board_after_pick(seq: int, player_id: str) -> list[tuple]:
        write_feed_file(
            inbox_dir, "draft_events", player_id, [("L", seq, player_id, "draft", 0)]
        )
        board_df = plans.stream_live_board(spark, input_dirs, output=f"{tmp_path}/out")
        return values(board_df, "list_rank", "gsis_id", "position_rank", "vor")

    assert get_board_after_pick(1, "b") == [(1, "c", 1, 1), (2, "a", 3, -1)]
    corrupt_file(tmp_path / "weekly_stats.parquet")
    assert get_board_after_pick(2, "c") == [(1, "a", 3, -1)]


def test_interrupted_run_does_not_corrupt_valuation_cache(spark, tmp_path, monkeypatch):
    input_dir = write_running_back_feeds(tmp_path)

    def get_player_vor(season: int) -> list[tuple]:
        run = Run(spark, input_dir, Settings(season=season))
        return values(
            get_cached_valuation(run, f"{input_dir}/out", str(season)).boards(),
            "gsis_id",
            "vor",
        )

    assert get_player_vor(2025) == [("a", -1), ("b", 0), ("c", 1)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after(patch, reuse, "replace_tables")
        get_player_vor(2024)
    assert get_player_vor(2025) == [("a", -1), ("b", 0), ("c", 1)]
