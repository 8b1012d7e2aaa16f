"""Tests that streaming jobs match batch results despite out-of-order data, failures and replays."""

import random
import shutil
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterlab import Settings, plans
from rosterlab.operators import scoring
from rosterlab.operators.valuation import PreparedLeagues
from rosterlab.plans.run import Run
from rosterlab.sources.feeds import Feeds
from rosterlab.sources.scratch import materialize
from rosterlab.streaming.drafts import DraftState, LiveBoards, PickTrends
from rosterlab.streaming.job import StreamJob
from rosterlab.streaming.seasons import SeasonFeatures, SeasonValues
from rosterlab.streaming.sessions import SessionPicks
from tests import awkward_data
from tests.expected import Expected, assert_same_rows, to_tuples
from tests.tables import arrow_table, frame, league, line, values, write_feeds

FEEDS_BY_JOB = {
    "stream_live_board": ["draft_events"],
    "stream_session_state": ["session_commands"],
    "stream_player_vor": ["weekly_stats"],
    "stream_season_features": ["weekly_stats", "snap_counts"],
    "stream_draft_state": ["draft_events"],
    "stream_pick_trends": ["draft_events"],
}


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory) -> Expected:
    return Expected(awkward_data.write(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="module")
def open_job(spark, expected):
    """Return a factory that builds a new job over a directory's feeds, simulating a restart."""
    run = Run(spark, expected.data_dir, Settings())
    valuation = run.valuation(run.usable_leagues)
    leagues = PreparedLeagues(run.requested_leagues)
    boards_df = materialize(
        valuation.boards().join(leagues.rows, "league_id", "left_semi")
    )
    builders = {
        "stream_draft_state": DraftState,
        "stream_pick_trends": PickTrends,
        "stream_live_board": lambda df, out_dir: LiveBoards(
            df, valuation, out_dir, run.settings
        ),
        "stream_session_state": lambda df, out_dir: SessionPicks(
            df, boards_df, out_dir
        ),
        "stream_player_vor": lambda df, out_dir: SeasonValues(
            df, run.crosswalk_copies, leagues, out_dir, run.settings
        ),
        "stream_season_features": lambda stats_df, snaps_df, out_dir: SeasonFeatures(
            stats_df, snaps_df, run.player_variants, out_dir, run.settings
        ),
    }

    def build_job(name: str, job_dir: Path) -> StreamJob:
        for feed in FEEDS_BY_JOB[name]:
            (job_dir / f"{feed}.parquet").mkdir(exist_ok=True)
        streams = [
            Feeds(spark, str(job_dir)).stream(feed, 1) for feed in FEEDS_BY_JOB[name]
        ]
        return builders[name](*streams, f"{job_dir}/out")

    return build_job


def write_feed_batch(base_dir: Path, feed: str, table) -> None:
    feed_dir = base_dir / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(table, base_dir / "staged")
    shutil.move(
        base_dir / "staged", feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
    )


def fail_before_checkpoint_commit(job: StreamJob) -> None:
    """Write one micro-batch to the tables, then fail before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df) -> None:
        original_apply(batch_df)
        raise RuntimeError("stopped on purpose")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up()


@pytest.fixture(scope="module")
def interrupted(open_job, expected, tmp_path_factory) -> Iterator[dict]:
    """Yield a future per job, each run with shuffled input, a mid-batch failure and a restart."""

    def run_with_restart(name: str, job_dir: Path) -> StreamJob:
        # The second feed gets an extra file so that one micro-batch contains only that feed.
        for n_batches, feed in enumerate(FEEDS_BY_JOB[name], 2):
            table = pq.read_table(f"{expected.data_dir}/{feed}.parquet")
            shuffled_indices = random.Random(5).sample(
                range(table.num_rows), table.num_rows
            )
            for batch_id in range(n_batches):
                write_feed_batch(
                    job_dir, feed, table.take(shuffled_indices[batch_id::n_batches])
                )
        fail_before_checkpoint_commit(open_job(name, job_dir))
        restarted_job = open_job(name, job_dir)
        restarted_job.catch_up()
        return restarted_job

    with ThreadPoolExecutor(len(FEEDS_BY_JOB)) as pool:
        yield {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in FEEDS_BY_JOB
        }


@pytest.mark.parametrize("name", FEEDS_BY_JOB)
def test_interrupted_stream_matches_batch_result(name, interrupted, expected):
    result_df = interrupted[name].result().result()
    assert_same_rows(to_tuples(result_df.toArrow()), to_tuples(expected.table(name)))


def test_live_cliffs_match_available_player_cliffs(interrupted, expected):
    cliffs_df = interrupted["stream_live_board"].result().cliffs()
    assert_same_rows(
        to_tuples(cliffs_df.toArrow()), to_tuples(expected.table("available_cliffs"))
    )


def test_publishes_initial_boards_then_only_changed_leagues(open_job, tmp_path):
    job = open_job("stream_live_board", tmp_path)

    def get_top_player_id() -> str:
        return (
            job.result().filter("league_id = 'hot' AND list_rank = 1").first().gsis_id
        )

    query = job.start("100 milliseconds")
    try:
        initial_top_id = get_top_player_id()
        pick = arrow_table("draft_events", [("hot", 1, initial_top_id, "draft")])
        write_feed_batch(tmp_path, "draft_events", pick)
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_top_player_id() != initial_top_id
    assert values(
        job.spark.read.parquet(job.table.live_folders()[-1]), "league_id"
    ) == [("hot",)]


def test_late_arriving_exit_retracts_subsequent_picks(open_job, expected, tmp_path):
    resolved = expected.frame("name_resolution").query(
        "league_id == 'hot' and n_matches == 1"
    )
    player_a, player_b, *_ = resolved.drop_duplicates("gsis_id").search_text
    picks = [
        (1, 1, "hot", 0, "drafted", player_a),
        (1, 3, "hot", 0, "drafted", player_b),
    ]
    row_counts = []
    for commands in (picks, [(1, 2, "hot", 0, "exit")]):
        write_feed_batch(
            tmp_path, "session_commands", arrow_table("session_commands", commands)
        )
        row_counts.append(open_job("stream_session_state", tmp_path).catch_up().count())
    assert row_counts == [2, 1]


def test_pick_reads_only_its_league_bucket(open_job, tmp_path):
    job = open_job("stream_live_board", tmp_path)
    schema = "league_id STRING, gsis_id STRING, drafted BOOLEAN, last_seq BIGINT"

    def get_top_player_id() -> str:
        return (
            job.result().filter("league_id = 'hot' AND list_rank = 1").first().gsis_id
        )

    job.apply(
        frame(
            job.spark,
            schema,
            [(name, "x", True, 1) for name in ["hot", *"abcdefghijk"]],
        )
    )
    initial_top_id = get_top_player_id()
    files = list(tmp_path.glob("out/draft_state/*/*/*.parquet"))
    other_files = [
        path
        for path in files
        if "hot" not in pq.read_table(path)["league_id"].to_pylist()
    ]
    for path in other_files:
        path.write_text("damaged on purpose, so that reading this bucket would fail")
    job.apply(frame(job.spark, schema, [("hot", initial_top_id, True, 2)]))
    assert other_files and get_top_player_id() != initial_top_id


def test_stat_line_recomputes_only_its_season_and_position(
    open_job, expected, tmp_path
):
    job = open_job("stream_player_vor", tmp_path)
    live_dirs = []
    history_df = Feeds(job.spark, expected.data_dir)["weekly_stats"]
    for stats_df in (
        history_df,
        frame(job.spark, "weekly_stats", [line("p01", "RB", season=2023)]),
    ):
        job.apply(scoring.aggregate_lines(stats_df, scoring.SEASON_GRAIN))
        live_dirs.append(set(job.table.live_folders()))
    (rewritten,) = live_dirs[1] - live_dirs[0]
    assert rewritten.endswith("/season=2023/position=RB") and len(live_dirs[1]) == len(
        live_dirs[0]
    )


def test_restart_with_changed_leagues_and_stats_republishes_boards(spark, tmp_path):
    for size, yards in ((1, {"a": 9, "b": 5, "c": 1}), (2, {"a": 9, "b": 1, "c": 7})):
        write_feeds(
            tmp_path,
            weekly_stats=[line(name, rushing_yards=n) for name, n in yards.items()] * 2,
            player_ids=[{"gsis_id": name} for name in yards],
            players=[(name, name, 2020, 2025) for name in yards],
            leagues=[
                league(name, size, ["RB"], {"rush_yd": 1})
                for name in ("both", f"of {size}")
            ],
            draft_events=[("both", 1, "a", "draft", 0)],
        )
        boards_df = plans.stream_live_board(
            spark, str(tmp_path), output=f"{tmp_path}/out"
        )
    assert values(boards_df, "league_id", "list_rank", "gsis_id", "vor") == [
        ("both", 1, "c", 6),
        ("both", 2, "b", 0),
        ("of 2", 1, "a", 8),
        ("of 2", 2, "c", 6),
        ("of 2", 3, "b", 0),
    ]


def test_restart_with_same_inputs_publishes_only_leagues_with_new_picks(
    spark, tmp_path
):
    (stream_dir := tmp_path / "inbox").mkdir()
    static_dir = write_feeds(
        tmp_path,
        weekly_stats=[line(name, rushing_yards=n) for n, name in enumerate("abc")] * 2,
        player_ids=[{"gsis_id": name} for name in "abc"],
        players=[(name, name, 2020, 2025) for name in "abc"],
        leagues=[league(name, 1, ["RB"], {"rush_yd": 1}) for name in "LM"],
    )

    def publish_boards(*picks: tuple, settings: Settings = Settings()) -> list[tuple]:
        old_versions = set(tmp_path.glob("out/live_boards/table/stored_version=*"))
        if picks:
            write_feed_batch(
                stream_dir, "draft_events", arrow_table("draft_events", picks)
            )
        plans.stream_live_board(
            spark, [str(stream_dir), static_dir], settings, f"{tmp_path}/out"
        )
        new_versions = (
            set(tmp_path.glob("out/live_boards/table/stored_version=*")) - old_versions
        )
        rows = [
            row
            for path in new_versions
            for row in pq.read_table(path, partitioning=None).to_pylist()
        ]
        return sorted((row["league_id"], len(row["board"])) for row in rows)

    assert publish_boards(("L", 1, "a", "draft", 0)) == [("L", 2), ("M", 3)]
    assert publish_boards() == []
    assert publish_boards(("M", 1, "c", "draft", 0)) == [("M", 2)]
    assert publish_boards(settings=Settings(board_size=1)) == [("L", 1), ("M", 1)]
