"""Tests for reading feeds and persisting tables and boards."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterlab import plans
from rosterlab.plans.ingest import merge_delivery
from rosterlab.sources.board_files import (
    BOARD_SCHEMA,
    commit_staged_boards,
    load_boards,
    save_boards,
)
from rosterlab.sources.feeds import Feeds
from rosterlab.sources.files import Folder
from rosterlab.sources.schemas import FEED_SCHEMAS, to_ddl
from rosterlab.sources.scratch import (
    Workspace,
    materialize_with_metrics,
    get_shared_folder,
)
from rosterlab.sources.stored import KeyedTable, StoredTable
from tests.tables import arrow_table, frame, league, line, values, write_feeds


def test_csv_and_json_feeds_use_declared_schema(spark, tmp_path):
    (tmp_path / "players.csv").write_text(
        'last_season,extra,gsis_id,display_name,rookie_season\n2025,x,007,"A ""B"", C",\n'
    )
    (tmp_path / "league_members.json").write_text(
        '{"league_id": "L", "user_id": "01", "display_name": null, "metadata": {"other": 1}}'
    )
    feeds = Feeds(spark, str(tmp_path))
    assert values(feeds["players"]) == [("007", 'A "B", C', None, 2025)]
    assert values(feeds["league_members"], "user_id", "metadata.team_name") == [
        ("01", None)
    ]


def write_single_player_feeds(base_dir):
    (base_dir / "usual").mkdir()
    scoring_rules = {"rush_yd": 0.1, "bonus_rush_yd_100": 3, "rec": 1, "fum_lost": -2}
    return write_feeds(
        base_dir / "usual",
        weekly_stats=[line("a")],
        player_ids=[{"gsis_id": "a"}],
        players=[("a", "A", 2020, 2025)],
        leagues=[league("L", 2, [], scoring_rules)],
        board_requests=[(1, "anyone", "2026", "L")],
    )


def test_csv_accepts_quoted_newlines_and_rejects_malformed_rows(spark, tmp_path):
    feed_dirs = [tmp_path, write_single_player_feeds(tmp_path)]
    header = ",".join(FEED_SCHEMAS["players"])
    (tmp_path / "players.csv").write_text(f'{header}\na,"A\nB",2020,2025\n')
    assert values(plans.player_games(spark, feed_dirs), "gsis_id", "display_name") == [
        ("a", "A\nB")
    ]
    (tmp_path / "players.csv").write_text(f"{header}\na,A\nB,2020,2025\n")
    with pytest.raises(Exception, match="MALFORMED"):
        plans.player_games(spark, feed_dirs).collect()


def test_missing_stat_columns_fail_player_games_but_are_skipped_in_scoring(
    spark, tmp_path
):
    feed_dirs = [tmp_path, write_single_player_feeds(tmp_path)]
    stat_line = line("a", receptions=2, opponent_team="B")
    del stat_line["rushing_yards"], stat_line["sack_fumbles_lost"]
    (tmp_path / "weekly_stats.json").write_text(json.dumps(stat_line))
    with pytest.raises(
        ValueError, match="lacks the columns: rushing_yards, sack_fumbles_lost"
    ):
        plans.player_games(spark, feed_dirs)
    assert values(plans.game_points(spark, feed_dirs), "fantasy_points") == [(2.0,)]


def test_json_field_first_seen_late_in_file_is_detected(spark, tmp_path):
    records = [{"user_id": "early"}] * 2000 + [
        dict.fromkeys(FEED_SCHEMAS["user_accounts"], "late")
    ]
    (tmp_path / "user_accounts.json").write_text("\n".join(map(json.dumps, records)))
    assert (
        Feeds(spark, tmp_path)["user_accounts"].filter("username = 'late'").count() == 1
    )


def test_streaming_partitioned_feed_preserves_partition_column(spark, tmp_path):
    snaps_df = frame(
        spark, "snap_counts", [("a", 2024, 1, "REG", 0.5), ("a", 2025, 1, "REG", 1)]
    )
    snaps_df.write.partitionBy("season").parquet(f"{tmp_path}/snap_counts.parquet")
    stream_df = Feeds(spark, str(tmp_path)).stream("snap_counts")
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/copy", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert values(spark.read.parquet(f"{tmp_path}/copy")) == values(snaps_df)


def test_error_names_missing_table_or_columns(spark, tmp_path):
    incomplete_table = arrow_table("gsis_id STRING, rookie_season INT", [])
    pq.write_table(incomplete_table, tmp_path / "players.parquet")
    feeds = Feeds(spark, str(tmp_path))
    with pytest.raises(
        ValueError, match="players lacks the columns: display_name, last_season"
    ):
        feeds["players"]
    with pytest.raises(FileNotFoundError, match="no table leagues"):
        feeds["leagues"]


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


@pytest.fixture
def unconfigured(spark, tmp_path, monkeypatch):
    """A session without `spark.checkpoint.dir`, whose warehouse is a local folder."""
    session = spark.newSession()
    checkpoint_dirs = [None]
    monkeypatch.setitem(
        vars(session), "conf", {"spark.sql.warehouse.dir": str(tmp_path)}
    )
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    return session


def test_shared_folder_falls_back_to_warehouse_dir(unconfigured, tmp_path):
    assert f"{tmp_path}/scratch-" in get_shared_folder(unconfigured)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_rejects_local_fallback_on_cluster(
    unconfigured, master, monkeypatch
):
    monkeypatch.setattr(unconfigured.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured)


def test_workspace_cleans_up_only_its_own_tables(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))

    def list_entries() -> set[Path]:
        # Ignore RDD checkpoints from earlier tests, which Spark deletes on garbage collection.
        return {
            path for path in shared_dir.iterdir() if not path.name.startswith("rdd-")
        }

    Workspace(spark).store(spark.range(1))
    initial_entries = list_entries()
    with Workspace(spark) as workspace:
        assert workspace.store(spark.range(3)).count() == 3
        assert list_entries() > initial_entries
    assert list_entries() == initial_entries


def test_materialize_with_metrics_runs_single_job(spark):
    spark.sparkContext.setJobGroup("measuring", "")
    materialized_df, metrics = materialize_with_metrics(
        spark.range(5), "sum(id)", "max(id) > 9"
    )
    n_jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("measuring"))
    assert (materialized_df.count(), metrics, n_jobs) == (5, [10, False], 1)
    assert materialize_with_metrics(spark.range(0), "sum(id)", "count(*)")[1] == [
        None,
        0,
    ]


def test_rerun_overwrites_only_requested_seasons(spark, tmp_path):
    old_rows = [line("old", season=season) for season in (2022, 2023, 2024, 2024)]
    new_rows = [line("new", season=season) for season in (2023, 2024)]
    for rows, seasons in (
        (old_rows, range(2022, 2025)),
        (new_rows, [2022, 2023]),
        (new_rows, 2023),
    ):
        data_dir = write_feeds(tmp_path, weekly_stats=rows)
        result_df = plans.weekly_stats_extract(
            spark, data_dir, seasons, f"{tmp_path}/out"
        )
    assert values(result_df, "season", "player_id") == [
        (2023, "new"),
        (2024, "old"),
        (2024, "old"),
    ]


def test_play_by_play_merges_schemas_across_seasons(spark, tmp_path):
    for season, column in ((2024, "wind"), (2025, "`air.yards`")):
        plays = arrow_table(f"season BIGINT, {column} INT", [(season, 7)])
        pq.write_table(plays, tmp_path / "play_by_play.parquet")
        result_df = plans.play_by_play_extract(
            spark, str(tmp_path), season, f"{tmp_path}/out"
        )
    assert values(result_df, "season", "wind", "`air.yards`") == [
        (2024, 7, None),
        (2025, None, 7),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(99).selectExpr("IF(id = 98, raise_error('stopped'), id) AS id")
        )
    assert values(StoredTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_replace_preserves_reader_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    snapshot_df = table.read()
    old_dirs = table.live_folders()
    table.replace(spark.range(5, 6))
    assert (values(snapshot_df), values(table.read())) == ([(0,)], [(5,)])
    assert table.superseded() == old_dirs
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_upsert_keeps_latest_value_across_compactions(spark, tmp_path):
    expected_state, live_dir_counts = {}, []
    for batch_id, keys in enumerate(
        (["a", None, "c"], ["a", "b"], [None], [], ["b"], ["b"], ["a"])
    ):
        table = KeyedTable(spark, str(tmp_path), ["k"], fan_in=2)
        table.upsert(frame(spark, "k STRING, v INT", [(key, batch_id) for key in keys]))
        expected_state.update(dict.fromkeys(keys, batch_id))
        assert dict(values(table.read())) == expected_state
        live_dir_counts.append(len(table.live_folders()))
    assert live_dir_counts == [1, 1, 2, 1, 2, 2, 3]


def test_merge_delivery_is_order_independent_and_idempotent(spark, tmp_path):
    original = [line("a", carries=9, targets=9), line("b", team=None), line(None)]
    corrections = [
        line("a", carries=1, targets=None, loaded_at=5),
        line("a", carries=None, targets=3, loaded_at=5),
        line("b", team=None, carries=2),
        line("c", season=2020),
    ]
    for delivery in (corrections, original, original):
        current_df = merge_delivery(
            frame(spark, "weekly_stats", delivery), str(tmp_path)
        )
    expected_rows = [("a", 1, None), ("b", 2, 0), ("c", 0, 0)]
    assert values(current_df, "player_id", "carries", "targets") == expected_rows
    assert (
        KeyedTable(spark, f"{tmp_path}/quarantined_stats", current_df.columns)
        .read()
        .count()
        == 1
    )


def test_full_redelivery_rewrites_only_corrected_partition(spark, tmp_path):
    stat_lines = [
        line("a", season=season, week=week)
        for season in (2024, 2025)
        for week in (1, 2)
    ]
    table = StoredTable(spark, f"{tmp_path}/current_stats")
    live_dirs = []
    for delivery in (
        stat_lines,
        [*stat_lines, line("a", week=2, carries=7, loaded_at=1)],
    ):
        current_df = merge_delivery(
            frame(spark, "weekly_stats", delivery), str(tmp_path)
        )
        live_dirs.append(set(table.live_folders()))
    (rewritten,) = live_dirs[1] - live_dirs[0]
    assert rewritten.endswith("/season=2025/week=2")
    assert values(current_df, "carries") == [(0,), (0,), (0,), (7,)]


def make_board_rows(league_id, names):
    return [
        (
            league_id,
            f"00{n}",
            name,
            "RB",
            1 / 3,
            2,
            1e-320,
            -n / 7,
            None,
            0.1 + 0.2,
            1e22,
        )
        for n, name in enumerate(names)
    ]


def test_boards_round_trip_losslessly(spark, tmp_path):
    # Synthetic names that exercise CSV edge cases.
    names = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a "b", c',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#",
        "🏈 é",
    ]
    names += ["a\nb", "a\r\nb", "\r", "a\rb", "\n", "\t", "\0", "\ufeffa", "x" * 70_000]
    rows = [
        row
        for league_id in ("007", "", "#a/b=c %")
        for row in make_board_rows(league_id, names)
    ]
    boards_df = frame(spark, to_ddl(BOARD_SCHEMA), rows)
    save_boards(boards_df, str(tmp_path))
    assert load_boards(spark, str(tmp_path)).dtypes == boards_df.dtypes
    assert values(load_boards(spark, str(tmp_path))) == values(boards_df)


def test_save_boards_overwrites_with_plain_sorted_csv(spark, tmp_path):
    output_dir = f"{tmp_path}/not/there/yet"
    for league_id in ("old", "new"):
        save_boards(
            frame(spark, to_ddl(BOARD_SCHEMA), make_board_rows(league_id, "abc")[::-1]),
            output_dir,
        )
    assert values(load_boards(spark, output_dir), "league_id") == [("new",)] * 3
    assert spark.read.csv(f"{output_dir}/boards", header=True).count() == 3
    (csv_path,) = Path(output_dir).glob("boards/**/*.csv")
    rows = list(csv.DictReader(csv_path.read_text().splitlines()))
    assert [(row["display_name"], row["boom_prob"]) for row in rows] == [
        (n, "") for n in "abc"
    ]


def test_failed_save_preserves_existing_boards_and_unmanaged_dir_is_rejected(
    spark, tmp_path
):
    boards_df = frame(spark, to_ddl(BOARD_SCHEMA), make_board_rows("L", "abc"))
    save_boards(boards_df, f"{tmp_path}/ours")
    failing_df = boards_df.selectExpr(
        "* EXCEPT (n_games)", "raise_error('stopped') AS n_games"
    )
    with pytest.raises(Exception, match="stopped"):
        save_boards(failing_df, f"{tmp_path}/ours")
    assert values(load_boards(spark, f"{tmp_path}/ours")) == values(boards_df)

    (tmp_path / "boards").mkdir()
    with pytest.raises(FileExistsError, match="other than saved boards"):
        save_boards(boards_df, str(tmp_path))


@pytest.mark.parametrize(
    ("stopped_at", "loaded"), [("boards", "old"), ("next_boards", "new")]
)
def test_save_interrupted_between_renames_leaves_complete_boards(
    spark, tmp_path, monkeypatch, stopped_at, loaded
):
    old_df, new_df = (
        frame(spark, to_ddl(BOARD_SCHEMA), make_board_rows(name, "a"))
        for name in ("old", "new")
    )
    save_boards(old_df, str(tmp_path))
    rename = Folder.rename
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Folder,
            "rename",
            lambda *args: 1 / 0 if args[1] == stopped_at else rename(*args),
        )
        save_boards(new_df, str(tmp_path))

    assert values(load_boards(spark, str(tmp_path)), "league_id") == [(loaded,)]
    commit_staged_boards(spark, str(tmp_path))
    assert values(spark.read.csv(f"{tmp_path}/boards", header=True), "league_id") == [
        ("new",)
    ]


def test_session_replay_raises_without_saved_boards(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no boards are saved"):
        plans.draft_session_replay(
            spark, write_feeds(tmp_path), saved=f"{tmp_path}/nothing"
        )
