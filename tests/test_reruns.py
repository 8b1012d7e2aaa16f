"""Tests for rerunning jobs against the same output directory, and for the reports they write."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterlab import Settings, plans
from rosterlab.operators import boards
from rosterlab.operators.features import CrosswalkError
from rosterlab.sources.board_files import load_boards
from rosterlab.sources.stored import StoredTable
from tests import awkward_data
from tests.expected import Expected, assert_same_rows, to_tuples
from tests.tables import arrow_table, league, line, values, write_feeds


def append(input_dir: str, feed_name: str, rows: list) -> None:
    path = f"{input_dir}/{feed_name}.parquet"
    pq.write_table(
        pa.concat_tables([pq.read_table(path), arrow_table(feed_name, rows)]), path
    )


def test_refresh_applies_new_data_and_empty_season_preserves_output(spark, tmp_path):
    input_dir = awkward_data.write(tmp_path)
    output_dir = f"{tmp_path}/out"
    first_board = values(
        plans.refreshed_board_build(spark, input_dir, output=output_dir)
    )

    upserted_rows = Expected(input_dir).table("weekly_stats_upsert").to_pylist()
    latest_rows = [
        row for row in upserted_rows if row["season"] == 2025 and row["week"] == 3
    ]
    correction = {"rushing_yards": 999, "loaded_at": 10**15}
    append(input_dir, "weekly_stats", [row | correction for row in latest_rows])
    new_league = json.dumps(league("apart", 2, ["RB"], {"rush_yd": 1}, name="New"))
    append(
        input_dir, "api_responses", [(900, "apart", "league", 10**15, 200, new_league)]
    )
    append(input_dir, "league_members", [("apart", "u0")])
    append(input_dir, "board_requests", [(30, "ada", "2026", "apart")])
    second_board = values(
        plans.refreshed_board_build(spark, input_dir, output=output_dir)
    )

    assert_same_rows(
        second_board,
        to_tuples(Expected(input_dir).refreshed().table("draft_board_build")),
    )
    assert "apart" in {row[0] for row in second_board} - {row[0] for row in first_board}
    assert {row[:8] for row in first_board} - {row[:8] for row in second_board}
    csv_df = spark.read.csv(
        f"{output_dir}/boards", header=True, multiLine=True, escape='"'
    )
    assert csv_df.count() == len(second_board)
    for quarantine_table in ("quarantined_stats", "quarantined_answers"):
        assert (
            not StoredTable(spark, f"{output_dir}/{quarantine_table}").read().isEmpty()
        )

    existing_paths = set(tmp_path.rglob("*"))
    assert (
        values(plans.refreshed_board_build(spark, input_dir, output=output_dir))
        == second_board
    )
    assert set(tmp_path.rglob("*")) == existing_paths

    with pytest.raises(CrosswalkError, match="season 2026 has no players"):
        plans.refreshed_board_build(spark, input_dir, Settings(season=2026), output_dir)
    assert values(load_boards(spark, output_dir)) == second_board


def test_board_summaries_match_standalone_job_outputs(spark, tmp_path):
    expected = Expected(awkward_data.write(tmp_path))
    league_sizes = expected.table("league_config").select(["league_id", "league_size"])
    board = expected.table("scored_boards").join(league_sizes, "league_id")
    league_ids = set(board["league_id"].to_pylist())

    summaries = boards.build_summaries(
        spark.createDataFrame(board), ["QB", "RB", "WR"], 30
    )

    for name, summary_df in summaries.items():
        expected_table = expected.table("scarcity_cliffs" if name == "cliffs" else name)
        expected_rows = [
            row for row in to_tuples(expected_table) if row[0] in league_ids
        ]
        assert_same_rows(
            values(summary_df, *expected_table.column_names), expected_rows
        )


def test_refresh_rejects_input_directory_as_output(spark, tmp_path):
    with pytest.raises(ValueError, match="must not be an input folder"):
        plans.refreshed_board_build(spark, str(tmp_path), output=f"file:{tmp_path}/")


def test_long_reports_are_stored_without_truncation(spark, tmp_path, caplog):
    league_ids = [f"league {n}" for n in range(40)]
    output_dir = f"{tmp_path}/out"
    input_dir = write_feeds(
        tmp_path,
        weekly_stats=[line("a", season=season) for season in (2024, 2025)] * 6,
        player_ids=[{"gsis_id": "a", "pfr_id": "a"}],
        players=[("a", "A", 2020, 2025)],
        leagues=[league(league_id, 2, [], {}) for league_id in league_ids],
        board_requests=[
            (n, "anyone", "2026", league_id) for n, league_id in enumerate(league_ids)
        ],
    )

    def read_report(name: str, column: str) -> set[tuple]:
        report_df = StoredTable(spark, f"{output_dir}/reports/{name}").read()
        return set(values(report_df, "league_id", column))

    def cross_join_leagues(*entries) -> set[tuple]:
        return {(league_id, entry) for league_id in league_ids for entry in entries}

    settings = Settings(history=(2024, 2025))
    plans.player_vor(spark, input_dir, settings, output_dir)
    assert read_report("short_positions", "position") == cross_join_leagues(
        "QB", "WR", "TE"
    )
    plans.boom_models(spark, input_dir, settings, output_dir)
    assert read_report("untrained_groups", "position") == cross_join_leagues(
        "QB", "RB", "WR"
    )
    plans.training_table(spark, input_dir, settings, output_dir)
    assert read_report("dropped_examples", "n_dropped") == cross_join_leagues(1)
    assert "40 examples were dropped" in caplog.text
