"""Tests for name search, draft logs and sessions, using hand-computed expected results."""

import random

import pytest
from pyspark.sql.functions import explode, lit, size, spark_partition_id

from rosterlab.operators import drafts, names, players
from rosterlab.operators.sessions import SessionReplay, normalize_commands
from tests.tables import frame, values

BOARD_SCHEMA = "league_id STRING, gsis_id STRING, position STRING, display_name STRING"


@pytest.fixture(scope="module")
def board(spark):
    # Synthetic player names.
    display_names = ["A.J. Stone", "Amjo Reed", "Amjo Reed Jr.", "ÖRN ΟΔΥΣ", None]
    rows = [("L", f"p{n}", "RB", name) for n, name in enumerate(display_names)]
    return frame(spark, BOARD_SCHEMA, rows)


def test_names_match_literally_without_prioritizing_exact_matches(spark, board):
    queries = ["a.j", "A.J", "\u2003amjo\u00a0\t REED\n", "zed", "örn οδυς", "orn", "%"]
    queries += [" \u3000", None]
    commands_df = frame(
        spark, "league_id STRING, name_text STRING", [("L", query) for query in queries]
    )
    resolved_df = names.resolve_names(names.extract_name_searches(commands_df), board)
    assert values(resolved_df, "search_text", "status", "gsis_id", "candidates") == [
        ("%", "no_match", None, []),
        ("a.j", "resolved", "p0", []),
        ("amjo reed", "ambiguous", None, ["Amjo Reed", "Amjo Reed Jr."]),
        ("orn", "no_match", None, []),
        ("zed", "no_match", None, []),
        ("örn οδυς", "resolved", "p3", []),
    ]


def test_ngram_join_matches_brute_force_substring_search(spark):
    rng = random.Random(4)
    display_names = {
        "".join(rng.choices("ab🏈", k=rng.randint(0, 45))) for _ in range(80)
    }
    substrings = [
        name[rng.randint(0, 9) :][: rng.randint(1, 40)]
        for name in sorted(display_names)
    ]
    queries = {
        substring + rng.choice(["", "a"]) for substring in substrings if substring
    }
    rows = [("L", name, "RB", name) for name in display_names] + [
        ("other", "p", "RB", "ab")
    ]
    searches_df = frame(
        spark,
        "league_id STRING, search_text STRING",
        [("L", query) for query in queries],
    )
    matches = values(
        names.search(searches_df, frame(spark, BOARD_SCHEMA, rows)),
        "search_text",
        "display_name",
    )
    assert matches == sorted(
        (query, name) for query in queries for name in display_names if query in name
    )


@pytest.mark.parametrize(
    ("job", "n_shared"), [(names.search, 300 + 299), (names.resolve_names, 3)]
)
def test_query_shared_by_all_leagues_is_matched_per_list_and_fanned_out_without_skew(
    spark, monkeypatch, job, n_shared
):
    board_df = spark.range(1, 200 * 300).selectExpr(
        "string(id % 200) AS league_id",
        "string(id DIV 200) AS gsis_id",
        "'RB' AS position",
        "'Anna ' || (id DIV 200) AS display_name",
    )
    searches_df = spark.range(0, 201, 1, 1).selectExpr(
        "string(id) AS league_id", "'a' AS search_text"
    )
    original_join = names.fan_out_join
    shared_counts = []
    monkeypatch.setattr(
        names,
        "fan_out_join",
        lambda *args: shared_counts.append(args[1].count()) or original_join(*args),
    )

    result_df = job(searches_df, board_df)

    n_names = size("candidates") if job is names.resolve_names else lit(1)
    by_task_df = result_df.select(
        spark_partition_id().alias("task"), n_names.alias("n")
    )
    task_loads = [load for _, load in by_task_df.groupBy("task").sum("n").collect()]
    assert shared_counts == [n_shared]
    assert sum(task_loads) == 200 * 300 - 1 and max(task_loads) < sum(task_loads) / 3


@pytest.mark.parametrize("reusable", [False, True])
def test_short_queries_skip_candidate_pairs_and_identical_boards_are_deduplicated(
    spark, monkeypatch, reusable
):
    board_df = spark.range(20 * 500).selectExpr(
        "string(id % 20) AS league_id",
        "string(id DIV 20) AS gsis_id",
        "'RB' AS position",
        "'Anna No.' || (id DIV 20) || '!' AS display_name",
    )
    queries = lit(["a", "z", "499", "no.7!", "no.49", "anna no.7?"])
    original_tested, pair_counts = names._tested, []
    monkeypatch.setattr(
        names,
        "_tested",
        lambda *args: pair_counts.append(original_tested(*args).count())
        or original_tested(*args),
    )

    index = names.NameIndex(board_df, reusable)
    list_ids_df = index.lists.rows.select("list_id").distinct()
    matches_df = index.matches(
        list_ids_df.withColumn("search_text", explode(queries))
    ).rows

    assert values(matches_df, "search_text", "n_matches", "gsis_id") == [
        ("499", 1, "499"),
        ("a", 500, None),
        ("no.49", 11, None),
        ("no.7!", 1, "7"),
    ]
    assert pair_counts == [1 + 11]


def test_pick_is_first_draft_event_after_last_undraft(spark):
    draft_log = ["+a", "+a", "+b", "-a", "-c", "+b", "+a", "+a"]
    events = [
        ("L", seq, player_id, "draft" if sign == "+" else "undraft", 0)
        for seq, (sign, player_id) in enumerate(draft_log, 1)
    ]
    assert values(
        drafts.aggregate_pick_state(frame(spark, "draft_events", events[::-1] * 2))
    ) == [
        ("L", "a", True, 8, 7, 2),
        ("L", "b", True, 6, 3, 1),
        ("L", "c", False, 5, None, None),
    ]


def test_session_continues_after_invalid_command(spark, board):
    # Synthetic commands, each paired with its expected outcome, player ID and drafted count.
    cases = [
        (("Drafted", "stone"), ("ok", "p0", 1)),
        (("drafted", "a.j"), ("ok", "p0", 1)),
        (("drafted", "amjo"), ("ambiguous", None, 1)),
        (("undraft", " "), ("bad_arguments", None, 1)),
        (("undraft", "jr."), ("ok", "p2", 1)),
        (("board", "stone", "rb", 0), ("ok", None, 1)),
        (("board", None, "rb", -1), ("bad_arguments", None, 1)),
        (("quit ",), ("unknown_command", None, 1)),
        (("undraft", "stone"), ("ok", "p0", 0)),
        (("EXIT",), ("ok", None, 0)),
        (("drafted", "stone"), ("after_exit", None, 0)),
    ]
    rows = [(1, seq, "L", 0, *command) for seq, (command, _) in enumerate(cases)]
    rows += [(2, 20, "other", 0, "exit"), (2, 21, "other", 0, "help")]
    replay_df = SessionReplay(
        normalize_commands(frame(spark, "session_commands", rows * 2)), board
    ).replay
    outcomes = [
        row[1:] for row in values(replay_df, "seq", "outcome", "gsis_id", "n_drafted")
    ]
    assert outcomes == [outcome for _, outcome in cases] + [("no_board", None, 0)] * 2


def test_deduplicate_id_pairs_reports_missing_columns(spark):
    metadata_df = frame(spark, "player_ids", [])
    with pytest.raises(ValueError, match="display_name, rookie_season"):
        players.deduplicate_id_pairs(metadata_df)
