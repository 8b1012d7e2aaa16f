"""Main pipeline: build and save draft boards from user requests and raw feeds."""

import hashlib
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import boards, evaluation
from rosterlab.plans import refresh
from rosterlab.plans.reuse import IncrementalRun
from rosterlab.plans.run import VALUATION_INPUTS, Modelling, Run
from rosterlab.reporting import report
from rosterlab.session import run_concurrently
from rosterlab.settings import DEFAULTS, Settings
from rosterlab.sources.board_files import (
    commit_staged_boards,
    load_boards,
    get_lineage_marker,
    save_boards,
)
from rosterlab.sources.feeds import DataDir, Feeds, normalize_folders
from rosterlab.sources.files import Folder
from rosterlab.sources.scratch import materialize, resolve_output_folder
from rosterlab.sources.stored import StoredTable, replace_tables

# Input tables that the incremental board build depends on.
_INPUTS = (
    *VALUATION_INPUTS,
    "api_responses",
    "board_requests",
    "league_members",
    "snap_counts",
    "user_accounts",
)


def draft_board_build(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Build and save a board with values and boom probabilities for each validly requested league.

    Players are valued on `settings.season`. Writes `boards` (CSV, sorted by descending value),
    `models` and `reports` to `output`. The reports cover failed requests, position shortages,
    dropped examples, untrained groups, holdout metrics, value cliffs and three shortlists. A rerun
    overwrites all outputs. A failed request does not affect the others, but a season with no
    players fails the job before anything is overwritten.

    Returns:
        The boards, read back from the saved files.
    """
    folder = resolve_output_folder(spark, output)
    _build(Run(spark, data_dir, settings, folder))
    return load_boards(spark, folder)


def refreshed_board_build(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally merge new deliveries into stored tables, then build the boards from them.

    Weekly stat lines and league API responses are upserted into tables in `output`, so corrected
    lines are deduplicated and each league has its latest settings. Snap counts are loaded by
    season. Invalid responses and lines with no player ID are quarantined. The remaining steps match
    `draft_board_build`. An incremental run gives the same result as a full run on all deliveries.

    Only files added since the last run are read, and only the affected weeks and seasons are
    rewritten and reaggregated. The build is skipped if the input files and settings are
    unchanged.
    """
    folder = resolve_output_folder(spark, output)
    if Folder(spark, folder).path in [
        Folder(spark, path).path for path in normalize_folders(data_dir)
    ]:
        raise ValueError(
            "output must not be an input folder, where raw feeds hide merged tables"
        )
    commit_staged_boards(spark, folder)
    feeds = Feeds(spark, data_dir)
    input_fingerprint = feeds.fingerprint(*_INPUTS)

    def compute_lineage_hash() -> str:
        tables = [StoredTable(spark, f"{folder}/{name}") for name in refresh.TABLES]
        versions = [table.exists() and table.live_folders() for table in tables]
        return hashlib.sha256(
            repr((input_fingerprint, settings, versions)).encode()
        ).hexdigest()

    if get_lineage_marker(spark, folder).read() != compute_lineage_hash():
        refresh.refresh_tables(feeds, settings.seasons, folder)
        _build(
            IncrementalRun(
                spark, [folder, *normalize_folders(data_dir)], settings, folder
            )
        )
        get_lineage_marker(spark, folder).write(compute_lineage_hash())
    return load_boards(spark, folder)


def _build(run: Run) -> None:
    spark, folder = run.spark, run.output
    requests, _ = run_concurrently(
        spark, lambda: materialize(run.requests), lambda: run.modelling_sums
    )
    valid_league_ids = requests.filter("status = 'ok'").select("league_id")
    modelling = Modelling(
        run, run.usable_leagues.join(valid_league_ids, "league_id", "left_semi")
    )
    board = materialize(modelling.scored_boards())

    metrics = evaluation.build_metrics_report(modelling.models)
    run_concurrently(
        spark,
        partial(save_boards, board, folder),
        partial(replace_tables, folder, models=modelling.models.fitted.rows),
        partial(report, "failed_requests", requests.filter("status != 'ok'"), folder),
        modelling.report_dropped_examples,
        partial(report, "model_scores", metrics, folder, logging.INFO),
        partial(_report_summaries, board, run.settings, folder),
    )


def _report_summaries(board: DataFrame, settings: Settings, folder: str) -> None:
    summaries = boards.build_summaries(
        board, settings.modelled_positions, settings.cliff_depth
    ).items()
    report_tasks = (
        partial(report, name, df, folder, logging.INFO) for name, df in summaries
    )
    run_concurrently(board.sparkSession, *report_tasks)
