"""Jobs that process draft session commands against saved boards.

Each job takes `saved`, the output folder of `draft_board_build`, and raises a descriptive error if
it contains no boards. If `saved` is omitted, the requested leagues' boards are built and saved
first.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterlab.operators import names
from rosterlab.operators.boards import BoardQuery, with_position_rank
from rosterlab.operators.drafts import PICK_KEY, get_drafted_players
from rosterlab.operators.sessions import SessionReplay, normalize_commands
from rosterlab.plans.run import Modelling, Run
from rosterlab.session import run_concurrently
from rosterlab.settings import DEFAULTS, Settings
from rosterlab.sources.board_files import load_boards, save_boards
from rosterlab.sources.feeds import DataDir
from rosterlab.sources.scratch import materialize, resolve_output_folder


def load_or_build_boards(run: Run, saved: str | None, with_scores: bool) -> DataFrame:
    """Load boards from `saved`, or build them, training models only if `with_scores` is set."""
    folder = resolve_output_folder(run.spark, saved)
    if not saved and with_scores:
        save_boards(Modelling(run, run.requested_leagues).scored_boards(), folder)
    elif not saved:
        save_boards(run.valuation(run.requested_leagues).boards(), folder)
    return materialize(load_boards(run.spark, folder))


def _load_commands_and_boards(
    run: Run,
    transform: Callable[[DataFrame], DataFrame],
    saved: str | None,
    with_scores: bool,
) -> list[DataFrame]:
    return run_concurrently(
        run.spark,
        lambda: transform(run.feeds["session_commands"]),
        lambda: load_or_build_boards(run, saved, with_scores),
    )


def _build_session_replay(
    run: Run, saved: str | None, with_scores: bool
) -> SessionReplay:
    return SessionReplay(
        *_load_commands_and_boards(run, normalize_commands, saved, with_scores)
    )


def _load_searches_and_boards(run: Run, saved: str | None) -> list[DataFrame]:
    return _load_commands_and_boards(
        run, names.extract_name_searches, saved, with_scores=False
    )


def board_query(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
    position: str = "ALL",
    sort_by: str = "vor",
    name: str | None = None,
    show_drafted: bool = False,
) -> DataFrame:
    """Return the top players on each saved board, given its league's current draft state.

    Lists `settings.board_size` players for one or all positions, sorted by `vor` or `ex_value`.
    If `name` is given, searches for players whose name contains it.
    """
    query = BoardQuery(position, settings.board_size, sort_by, name)
    run = Run(spark, data_dir, settings)
    board = with_position_rank(load_or_build_boards(run, saved, with_scores=True))
    if not show_drafted:
        board = board.join(
            get_drafted_players(run.feeds["draft_events"]), list(PICK_KEY), "left_anti"
        )
    return query.answer(board)


def name_search(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
) -> DataFrame:
    """Match each search term to board player names as a literal, case-insensitive substring."""
    return names.search(
        *_load_searches_and_boards(Run(spark, data_dir, settings), saved)
    )


def name_resolution(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
) -> DataFrame:
    """Resolve each input name to exactly one board player, or report no match or the candidates."""
    return names.resolve_names(
        *_load_searches_and_boards(Run(spark, data_dir, settings), saved)
    )


def draft_session_replay(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
) -> DataFrame:
    """Replay each session against its board: validate commands, resolve names and track picks.

    An invalid command records the reason in `outcome` and does not abort any session.
    """
    replay = _build_session_replay(
        Run(spark, data_dir, settings), saved, with_scores=False
    ).replay
    return replay.select(
        "session_id", "seq", "league_id", "outcome", "gsis_id", "n_drafted"
    )


def session_board_answers(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
) -> DataFrame:
    """Return the top available players as of each valid `board` command."""
    sessions = _build_session_replay(
        Run(spark, data_dir, settings), saved, with_scores=True
    )
    return sessions.board_answers(settings.board_size)


def session_cliff_answers(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
) -> DataFrame:
    """Return the value drop-offs among available players as of each `cliffs` command."""
    run = Run(spark, data_dir, settings)
    sessions = _build_session_replay(run, saved, with_scores=False)
    return sessions.cliff_answers(run.usable_leagues, settings.cliff_depth)


def player_cards(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    saved: str | None = None,
) -> DataFrame:
    """Return the player's board row and draft status for each `player` command."""
    return _build_session_replay(
        Run(spark, data_dir, settings), saved, with_scores=True
    ).player_cards()
