"""Draft-night sessions: user commands issued against a saved board, and their results.

A session's drafted set is never materialized. Each command gets a version number, `moment`, that
counts the changes to the set so far. Results are derived from the changes with windows and joins.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlab.functions.numbers import descending_sort_key
from rosterlab.functions.text import to_sql_literals, search_text
from rosterlab.operators.boards import (
    BOARD_KEY,
    CLIFF_COLUMNS,
    SCOPES,
    DISPLAY_COLUMNS,
    SORT_ORDERS,
    find_cliffs,
    with_position_rank,
)
from rosterlab.operators.joins import Dimension, lookup
from rosterlab.operators.names import NameIndex
from rosterlab.operators.ranking import (
    prune_top_n_candidates,
    get_max_group_size,
    numbered,
    running,
)
from rosterlab.operators.timeline import find_first_available_ranks
from rosterlab.session import run_concurrently
from rosterlab.settings import POSITIONS
from rosterlab.sources.scratch import materialize

SESSION_KEY = ("session_id", "league_id")

NAME_COMMANDS = ("player", "drafted", "undraft")
PICK_COMMANDS = ("drafted", "undraft")
EXIT_COMMANDS = ("exit", "quit")
COMMANDS = ("board", "cliffs", *NAME_COMMANDS, "help", *EXIT_COMMANDS)

# Identifies a ranked list: a league's board for one position (or ALL) in one of the two sort orders.
_LIST_KEY = ("league_id", "scope", "sort_by")

_IS_EXIT = f"verb IN ({to_sql_literals(EXIT_COMMANDS)})"
_IS_PICK = f"outcome = 'ok' AND verb IN ({to_sql_literals(PICK_COMMANDS)})"


def normalize_commands(commands: DataFrame) -> DataFrame:
    """Deduplicate commands, normalize their verb, name and list arguments, and materialize them."""
    search_expr = f"IF(verb IN ({to_sql_literals(NAME_COMMANDS)}), {search_text('name_text')}, NULL)"
    return materialize(
        commands.drop("issued_at")
        .distinct()
        .selectExpr(
            *SESSION_KEY,
            "seq",
            "lower(command) AS verb",
            f"{search_expr} AS search_text",
            "upper(position) AS scope",
            "coalesce(sort_by, 'vor') AS sort_by",
            "top_n",
            "show_drafted",
        )
    )


def validate_commands(commands: DataFrame, name_index: NameIndex) -> DataFrame:
    """Validate each normalized command independently, adding its `outcome` and any matched player."""
    with_list_ids = name_index.lists.join_to(commands, ["league_id"], "left")
    searches = with_list_ids.select("list_id", "search_text").dropna().distinct()
    has_valid_list_args = f"""scope IN ({to_sql_literals(SCOPES)}) AND sort_by IN ({to_sql_literals(SORT_ORDERS)})
                     AND coalesce(top_n, 0) >= 0"""
    outcome_expr = f"""
        CASE WHEN list_id IS NULL THEN 'no_board'
             WHEN (verb IN ({to_sql_literals(COMMANDS)})) IS NOT TRUE THEN 'unknown_command'
             WHEN verb = 'board' AND ({has_valid_list_args}) IS NOT TRUE THEN 'bad_arguments'
             WHEN verb IN ({to_sql_literals(NAME_COMMANDS)}) AND search_text IS NULL THEN 'bad_arguments'
             WHEN search_text IS NOT NULL AND n_matches IS NULL THEN 'no_match'
             WHEN n_matches > 1 THEN 'ambiguous'
             ELSE 'ok' END AS outcome"""
    with_players = name_index.matches(searches).join_to(
        with_list_ids, searches.columns, "left"
    )
    return with_players.selectExpr(
        "* EXCEPT (list_id, search_text, n_matches)", outcome_expr
    )


def get_final_picks(validated_commands: DataFrame) -> DataFrame:
    """Return the final `drafted` state and `last_seq` of each player a session drafted or undrafted.

    Players referenced only after an exit are included as not drafted.
    """
    exits = (
        validated_commands.filter(_IS_EXIT)
        .groupBy(*SESSION_KEY)
        .agg(expr("min(seq) AS exit_seq"))
    )
    before_exit_filter = "FILTER (WHERE exit_seq IS NULL OR seq < exit_seq)"
    return (
        validated_commands.filter(_IS_PICK)
        .join(exits, list(SESSION_KEY), "left")
        .groupBy(*SESSION_KEY, "gsis_id")
        .agg(
            expr(
                f"coalesce(max_by(verb = 'drafted', seq) {before_exit_filter}, false) AS drafted"
            ),
            expr(f"max(seq) {before_exit_filter} AS last_seq"),
        )
    )


class SessionReplay:
    """Replays all sessions in the output of `normalize_commands` against read-only boards."""

    def __init__(self, commands: DataFrame, board: DataFrame) -> None:
        self._commands = commands
        self._board = board

    @cached_property
    def replay(self) -> DataFrame:
        """The validated commands with session state accumulated in command order.

        Adds `was_drafted` (the referenced player's prior state), `change` (the change in the size
        of the drafted set), and the values of `n_drafted` and `moment` after the command.
        """
        validated_commands, max_session_size = run_concurrently(
            self._board.sparkSession,
            lambda: validate_commands(self._commands, NameIndex(self._board)),
            lambda: get_max_group_size(self._commands, SESSION_KEY),
        )
        with_exit_flag = running(
            validated_commands,
            SESSION_KEY,
            ["seq"],
            {"has_exited": ("max", _IS_EXIT)},
            include_row=False,
            group_bound=max_session_size,
        )
        is_after_exit = "has_exited AND outcome != 'no_board'"
        with_final_outcome = with_exit_flag.withColumns(
            {
                "outcome": expr(f"IF({is_after_exit}, 'after_exit', outcome)"),
                "gsis_id": expr(f"IF({is_after_exit}, NULL, gsis_id)"),
            }
        )
        pick_expr = f"IF({_IS_PICK}, struct(seq, verb = 'drafted' AS drafted), NULL)"
        changes = (
            running(
                with_final_outcome,
                [*SESSION_KEY, "gsis_id"],
                ["seq"],
                {"last_pick": ("max", pick_expr)},
                include_row=False,
                group_bound=max_session_size,
            )
            .selectExpr(
                "* EXCEPT (has_exited, last_pick)",
                "last_pick.drafted IS TRUE AS was_drafted",
            )
            .selectExpr(
                "*",
                f"IF({_IS_PICK}, int(verb = 'drafted') - int(was_drafted), 0) change",
            )
        )
        running_totals = {
            "n_drafted": ("sum", "change"),
            "moment": ("sum", "abs(change)"),
        }
        return materialize(
            running(
                changes,
                SESSION_KEY,
                ["seq"],
                running_totals,
                group_bound=max_session_size,
            )
        )

    def player_cards(self) -> DataFrame:
        """Return the player's board row and drafted status for each `player` command."""
        cards = self._accepted("player").join(
            with_position_rank(self._board), list(BOARD_KEY)
        )
        return cards.selectExpr(
            "session_id",
            "seq",
            *DISPLAY_COLUMNS,
            "bust_prob",
            "n_games",
            "was_drafted AS drafted",
        )

    def board_answers(self, default_top_n: int) -> DataFrame:
        """Return the top available players as of each `board` command."""
        limit_expr = f"coalesce(top_n, {default_top_n})"
        commands, ranked_lists = self._with_lists("board", limit_expr, _build_all_lists)
        queries = commands.selectExpr(
            "session_id",
            *_LIST_KEY,
            "seq AS question",
            "IF(show_drafted, 0, moment) AS moment",
            f"{limit_expr} AS wanted",
        )
        results = self._best_available(queries.filter("wanted > 0"), ranked_lists)
        return results.select(
            "session_id", "seq", "list_rank", *DISPLAY_COLUMNS, "n_games"
        )

    def cliff_answers(self, leagues: DataFrame, depth: int) -> DataFrame:
        """Return the value drop-offs among available players as of each `cliffs` command."""
        commands, ranked_lists = self._with_lists(
            "cliffs", str(depth), _build_position_lists
        )
        queries = commands.selectExpr(
            *SESSION_KEY,
            f"explode(array({to_sql_literals(POSITIONS)})) AS scope",
            "'vor' AS sort_by",
            "seq AS question",
            "moment",
            f"{depth} AS wanted",
        )
        top_players = self._best_available(queries, ranked_lists)
        cliffs = find_cliffs(
            top_players, ["seq", "session_id", *_LIST_KEY], "list_rank", "vor"
        )
        with_league_size = cliffs.join(
            leagues.select("league_id", "league_size"), "league_id"
        )
        return with_league_size.selectExpr("session_id", "seq", *CLIFF_COLUMNS)

    def _accepted(self, verb: str) -> DataFrame:
        return self.replay.filter(f"outcome = 'ok' AND verb = '{verb}'")

    def _with_lists(
        self,
        verb: str,
        limit_expr: str,
        build_lists: Callable[[DataFrame, int], DataFrame],
    ) -> tuple[DataFrame, Dimension]:
        """Return the accepted `verb` commands and the ranked lists they query.

        A query scans at most `limit_expr` players plus the drafted ones, so lists are truncated there.
        """
        commands, ranked_board = run_concurrently(
            self._board.sparkSession,
            lambda: self._accepted(verb),
            lambda: materialize(with_position_rank(self._board)),
        )
        max_rank = commands.selectExpr(
            f"greatest(max({limit_expr} + n_drafted), 1)"
        ).first()[0]
        entries = build_lists(ranked_board, max_rank)
        return commands, Dimension(
            entries.select(*_LIST_KEY, "place", *DISPLAY_COLUMNS, "n_games")
        )

    def _best_available(self, queries: DataFrame, ranked_lists: Dimension) -> DataFrame:
        """Return the top available board rows for each query, ranked by `list_rank`."""
        timeline_key = ["session_id", *_LIST_KEY]
        list_sizes = ranked_lists.rows.groupBy(*_LIST_KEY).agg(
            expr("count(*) AS n_places")
        )
        changes = (
            self.replay.filter("change != 0")
            .selectExpr(*SESSION_KEY, "gsis_id", "moment", "change > 0 AS takes")
            .join(queries.select(*timeline_key).distinct(), list(SESSION_KEY))
        )
        events = ranked_lists.join_to(changes, [*_LIST_KEY, "gsis_id"])
        available_ranks = find_first_available_ranks(
            lookup(queries, list_sizes, _LIST_KEY), events, timeline_key
        )
        return available_ranks.join(
            ranked_lists.hinted, [*_LIST_KEY, "place"]
        ).withColumnRenamed("question", "seq")


def _build_position_lists(ranked_board: DataFrame, n: int) -> DataFrame:
    """Return the top `n` players per position by VOR."""
    return ranked_board.filter(f"position_rank <= {n}").selectExpr(
        "*", "position AS scope", "'vor' AS sort_by", "position_rank AS place"
    )


def _build_all_lists(ranked_board: DataFrame, n: int) -> DataFrame:
    """Return the top `n` players per position and overall, by VOR and by expected value."""
    with_scope = ranked_board.selectExpr(
        "*", "explode(array(position, 'ALL')) AS scope"
    )
    entries = with_scope.selectExpr(
        "*", f"explode(array({to_sql_literals(SORT_ORDERS)})) AS sort_by"
    )
    sort_key = f"IF(sort_by = 'vor', {descending_sort_key('vor')}, -ex_value)"
    order_by = [f"{sort_key} IS NULL", sort_key, "gsis_id", "position"]
    max_board_size = get_max_group_size(ranked_board, ["league_id"])
    candidates = prune_top_n_candidates(
        entries, _LIST_KEY, order_by, n, max_board_size, "gsis_id"
    )
    return numbered(
        candidates, _LIST_KEY, order_by, "place", group_bound=max_board_size
    ).filter(f"place <= {n}")
