"""Streaming jobs that process all available feed data and return the persisted result.

When rerun with the same `output`, a job resumes from its checkpoint and reads only new files. With
a trigger interval such as `every="10 seconds"`, it runs until stopped. A restart republishes
results only if a setting or a file in one of the job's static input tables has changed.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators.valuation import PreparedLeagues
from rosterlab.plans.reuse import get_cached_valuation
from rosterlab.plans.run import VALUATION_INPUTS, Run
from rosterlab.plans.sessions import load_or_build_boards
from rosterlab.settings import DEFAULTS, Settings
from rosterlab.sources.feeds import DataDir, Feeds
from rosterlab.sources.scratch import resolve_output_folder
from rosterlab.streaming.drafts import DraftState, LiveBoards, PickTrends
from rosterlab.streaming.job import StreamJob
from rosterlab.streaming.seasons import SeasonFeatures, SeasonValues
from rosterlab.streaming.sessions import SessionPicks


def _fingerprint(run: Run, *tables: str) -> str:
    return f"{run.feeds.fingerprint(*tables)} {run.settings}"


def _run_stream(
    job: StreamJob, trigger_interval: str | None, fingerprint: str = "none"
) -> DataFrame:
    job.resume(fingerprint)
    if trigger_interval is None:
        return job.catch_up()
    job.start(trigger_interval).awaitTermination()
    return job.result()


def stream_draft_state(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a persistent table of each league's drafted players as picks stream in."""
    events = Feeds(spark, data_dir).stream("draft_events")
    return _run_stream(
        DraftState(events, f"{resolve_output_folder(spark, output)}/draft_state"), every
    )


def stream_pick_trends(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count each player's picks and undone picks per day across all leagues, as they stream in."""
    events = Feeds(spark, data_dir).stream("draft_events")
    return _run_stream(
        PickTrends(events, f"{resolve_output_folder(spark, output)}/pick_trends"), every
    )


def stream_live_board(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each league's top available players and cliffs as picks stream in.

    The valuation is cached in `output`, so a restart during a draft does not reread the stats.
    """
    run = Run(spark, data_dir, settings)
    folder = f"{resolve_output_folder(spark, output)}/live_boards"
    fingerprint = _fingerprint(run, *VALUATION_INPUTS)
    if output:
        valuation = get_cached_valuation(run, f"{folder}/valuation", fingerprint)
    else:
        valuation = run.valuation(run.usable_leagues)
    job = LiveBoards(run.feeds.stream("draft_events"), valuation, folder, settings)
    return _run_stream(job, every, fingerprint)


def stream_session_state(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each session's drafted players as commands stream in, using the boards in `saved`."""
    run = Run(spark, data_dir, settings)
    folder = f"{resolve_output_folder(spark, output)}/session_picks"
    board = load_or_build_boards(run, saved, with_scores=False)
    checksum_df = board.selectExpr(
        "bit_xor(xxhash64(league_id, gsis_id, position, display_name))"
    )
    job = SessionPicks(run.feeds.stream("session_commands"), board, folder)
    return _run_stream(job, every, str(checksum_df.first()[0]))


def stream_player_vor(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the requested leagues' player values for each historical season as stats arrive."""
    run = Run(spark, data_dir, settings)
    fingerprint = _fingerprint(
        run, "board_requests", "leagues", "player_ids", "players"
    )
    job = SeasonValues(
        run.feeds.stream("weekly_stats"),
        run.crosswalk_copies,
        PreparedLeagues(run.requested_leagues),
        f"{resolve_output_folder(spark, output)}/season_values",
        settings,
    )
    return _run_stream(job, every, fingerprint)


def stream_season_features(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the model features as stats and snap counts arrive on independent streams."""
    run = Run(spark, data_dir, settings)
    fingerprint = _fingerprint(run, "player_ids", "players")
    job = SeasonFeatures(
        run.feeds.stream("weekly_stats"),
        run.feeds.stream("snap_counts"),
        run.player_variants,
        f"{resolve_output_folder(spark, output)}/season_features",
        settings,
    )
    return _run_stream(job, every, fingerprint)
