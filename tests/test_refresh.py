"""Tests that incremental refreshes read only new files, rewrite only changes, and lose no data."""

import json
import os
from pathlib import Path

import pytest

from rosterlab import plans
from rosterlab.operators import responses
from rosterlab.plans import refresh
from rosterlab.sources.deliveries import DeliveryTracker
from rosterlab.sources.feeds import Feeds
from rosterlab.sources.stored import KeyedTable, StoredTable
from tests.feed_files import write_feed_file, corrupt_file
from tests.tables import league, line, values, write_feeds


def test_refresh_reads_only_new_files_regardless_of_modification_time(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    first_file = write_feed_file(
        tmp_path, "weekly_stats", "first", [line("a", carries=1), line("a", week=2)]
    )
    refresh.refresh_lines(Feeds(spark, str(tmp_path)), output_dir)
    corrupt_file(first_file)
    late_file = write_feed_file(
        tmp_path, "weekly_stats", "late", [line("a", carries=7, loaded_at=1), line("b")]
    )
    os.utime(late_file, (10**9, 10**9))

    refresh.refresh_lines(Feeds(spark, str(tmp_path)), output_dir)

    table = StoredTable(spark, f"{output_dir}/current_stats")
    expected = [("a", 1, 7), ("a", 2, 0), ("b", 1, 0)]
    assert values(table.read(), "player_id", "week", "carries") == expected
    assert len({Path(folder).parents[1] for folder in table.live_folders()}) == 2


def test_failed_batch_is_retried_and_rewritten_file_triggers_full_reload(
    spark, tmp_path
):
    def ingest_player_ids(merge=lambda rows: None) -> list[str]:
        ingested_rows = []
        tracker = DeliveryTracker(
            Feeds(spark, str(tmp_path)), "players", f"{tmp_path}/out"
        )
        has_new_data = tracker.take(
            lambda df: merge(ingested_rows.extend(df.collect()))
        )
        assert has_new_data == bool(ingested_rows)
        return sorted(row.gsis_id for row in ingested_rows)

    write_feed_file(tmp_path, "players", "one", [("a",)])
    assert (ingest_player_ids(), ingest_player_ids()) == (["a"], [])
    write_feed_file(tmp_path, "players", "two", [("b",)])
    with pytest.raises(Exception, match="division"):
        ingest_player_ids(lambda rows: 1 / 0)
    assert ingest_player_ids() == ["b"]
    write_feed_file(tmp_path, "players", "one", [("a",), ("c",)])
    assert (ingest_player_ids(), ingest_player_ids()) == (["a", "b", "c"], [])


def test_only_changed_snap_count_partitions_are_written(spark, tmp_path):
    table_dir = tmp_path / "out/snap_counts"

    def refresh_partitions(seasons=(2023, 2024, 2025)) -> list[str]:
        existing_paths = set(table_dir.glob("stored_version=*/*"))
        refresh.refresh_seasons(
            Feeds(spark, str(tmp_path)), "snap_counts", seasons, table_dir.parent
        )
        return sorted(
            {path.name for path in set(table_dir.glob("*/season=*")) - existing_paths}
        )

    def make_snap_rows(*seasons: int) -> list[tuple]:
        return [("a", season, 1, "REG", 0.5) for season in seasons]

    write_feed_file(tmp_path, "snap_counts", "old", make_snap_rows(2022, 2024, 2025))
    assert (refresh_partitions(), refresh_partitions()) == (
        ["season=2024", "season=2025"],
        [],
    )
    write_feed_file(tmp_path, "snap_counts", "new", make_snap_rows(2025))
    assert refresh_partitions() == ["season=2025"]
    write_feed_file(tmp_path, "snap_counts", "old", make_snap_rows(2022, 2023, 2025))
    assert refresh_partitions([2022, 2023, 2024, 2025]) == [
        "season=2022",
        "season=2023",
    ]
    stored_df = StoredTable(spark, str(table_dir)).read()
    assert values(stored_df, "season") == [(2022,), (2023,), (2025,), (2025,)]


def test_refresh_parses_each_response_once_and_applies_snapshot_changes(
    spark, tmp_path, monkeypatch
):
    original_validate = responses.validate
    parsed_ids = []
    output_dir = f"{tmp_path}/out"

    def recording_validate(responses_df):
        parsed_ids.extend(values(responses_df, "response_id"))
        return original_validate(responses_df)

    def refresh_league_sizes() -> list[tuple]:
        refresh.refresh_leagues(Feeds(spark, str(tmp_path)), output_dir)
        return values(Feeds(spark, output_dir)["leagues"], "league_id", "total_rosters")

    def make_response(response_id: int, league_size: int) -> tuple:
        return (
            response_id,
            "A",
            "league",
            response_id,
            200,
            json.dumps(league("A", league_size, [], {}, name="A")),
        )

    monkeypatch.setattr(responses, "validate", recording_validate)
    write_feed_file(
        tmp_path, "leagues", "all", [league("A", 8, [], {}), league("B", 8, [], {})]
    )
    write_feed_file(
        tmp_path,
        "api_responses",
        "first",
        [make_response(5, 10), (6, "B", "league", 6, 500, "")],
    )
    assert refresh_league_sizes() == [("A", 10), ("B", 8)]
    write_feed_file(
        tmp_path,
        "api_responses",
        "late",
        [make_response(1, 4), (2, "B", "league", 2, 200, "{")],
    )
    assert refresh_league_sizes() == [("A", 10), ("B", 8)]
    write_feed_file(tmp_path, "leagues", "all", [league("C", 6, [], {})])
    assert refresh_league_sizes() == [("A", 10), ("C", 6)]
    assert sorted(parsed_ids) == [(1,), (2,), (5,), (6,)]
    quarantined_df = KeyedTable(
        spark, f"{output_dir}/quarantined_answers", ["response_id"]
    ).read()
    assert values(quarantined_df, "response_id", "verdict") == [
        (2, "bad_json"),
        (6, "http_error"),
    ]


def test_refresh_accepts_landed_tables_as_input(spark, tmp_path):
    raw_dir = write_feeds(
        tmp_path, weekly_stats=[line("a")] * 2, snap_counts=[("a", 2025, 1, "REG")]
    )
    plans.weekly_stats_extract(spark, raw_dir, output=f"{tmp_path}/landed")
    plans.snap_counts_extract(spark, raw_dir, output=f"{tmp_path}/landed")
    refresh.refresh_tables(
        Feeds(spark, [f"{tmp_path}/landed", raw_dir]), [2025], f"{tmp_path}/out"
    )
    merged_feeds = Feeds(spark, f"{tmp_path}/out")
    assert (
        merged_feeds["weekly_stats"].count(),
        merged_feeds["snap_counts"].count(),
    ) == (1, 1)


def test_csv_and_json_ingestion_enforces_feed_schema(spark, tmp_path):
    header = "last_season,gsis_id,display_name,rookie_season"
    (tmp_path / "players.csv").write_text(f"{header}\n2025,007,A,\n")
    (tmp_path / "pick_owners.json").write_text(
        '{"league_id": "L", "seq": 1, "roster_id": 2}'
    )
    (tmp_path / "user_accounts.json").write_text('{"user_id": "u"}')
    feeds = Feeds(spark, str(tmp_path))
    output_dir = f"{tmp_path}/out"
    ingested_rows = []
    for feed_name in ("players", "pick_owners"):
        DeliveryTracker(feeds, feed_name, output_dir).take(
            lambda df: ingested_rows.extend(values(df.drop("file")))
        )
    assert ingested_rows == [("007", "A", None, 2025), ("L", 1, 2)]
    with pytest.raises(ValueError, match="username"):
        DeliveryTracker(feeds, "user_accounts", output_dir).take(ingested_rows.append)
