"""End-to-end CLI tests: build the draft boards, then run jobs against the saved output."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rosterlab import plans
from rosterlab.cli import build_parser, main
from rosterlab.reporting import LOG
from rosterlab.sources.stored import StoredTable
from tests import awkward_data
from tests.expected import Expected, assert_same_rows, to_tuples


@pytest.fixture(autouse=True)
def keep_log_level():
    level = LOG.level
    yield
    LOG.setLevel(level)


def test_build_then_query_and_score_from_saved_output(spark, tmp_path, caplog, capsys):
    input_dir = awkward_data.write(tmp_path)
    output_dir = f"{tmp_path}/out"
    expected = Expected(input_dir)
    main(["draft_board_build", input_dir, "--output", output_dir, "--show", "3"])
    assert "boom_prob" in capsys.readouterr().out
    for message in (
        "failed_requests (",
        "short_positions (",
        "untrained_groups (",
        "brier=",
    ):
        assert message in caplog.text

    built_leagues = set(expected.table("draft_board_build")["league_id"].to_pylist())
    definition_by_report = {"cliffs": "scarcity_cliffs", "model_scores": "model_report"}
    for name in (
        "cliffs",
        "model_scores",
        "top_overall",
        "top_expected_value",
        "top_per_position",
    ):
        expected_table = expected.table(definition_by_report.get(name, name))
        stored_df = (
            StoredTable(spark, f"{output_dir}/reports/{name}")
            .read()
            .select(expected_table.column_names)
        )
        assert_same_rows(
            stored_df.collect(),
            [row for row in to_tuples(expected_table) if row[0] in built_leagues],
        )

    for job in ("player_cards", "scored_players"):
        main([job, input_dir, "--saved", output_dir, "--export", f"{tmp_path}/{job}"])
        exported_df = spark.read.parquet(f"{tmp_path}/{job}")
        assert_same_rows(exported_df.collect(), to_tuples(expected.table(job)))


def test_shifting_data_and_settings_by_ten_years_produces_same_boards(spark, tmp_path):
    expected = Expected(awkward_data.write(tmp_path))
    expected_rows = to_tuples(expected.table("draft_board_build"))
    for name in ("weekly_stats", "snap_counts", "player_ids", "players"):
        table = pq.read_table(tmp_path / f"{name}.parquet")
        for index, column in enumerate(table.column_names):
            if column in ("season", "draft_year", "rookie_season", "last_season"):
                table = table.set_column(index, column, pc.add(table[column], 10))
        pq.write_table(table, tmp_path / f"{name}.parquet")

    season_args = [
        "--season",
        "2035",
        "--holdout-season",
        "2034",
        "--history",
        *range(2029, 2036),
    ]
    main(
        [
            "draft_board_build",
            str(tmp_path),
            "--export",
            f"{tmp_path}/boards",
            *map(str, season_args),
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/boards").collect(), expected_rows)


def test_invalid_settings_raise_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["training_table", "anywhere", "--history", "2024", "2025", "2026"])
    assert "past the held-out seasons" in capsys.readouterr().err


def test_help_lists_every_job():
    assert all(job in build_parser().format_help() for job in plans.__all__)
