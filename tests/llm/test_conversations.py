"""Tests for conversation repair. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import lit

from rosterlab.llm.conversations import repair_conversations, transcript_digests
from rosterlab.llm.edit_lattice import (
    CLOSE,
    LAST_STEP,
    INITIAL_STATE,
    EditCosts,
    find_min_cost_route,
)
from tests.llm import plain_repair
from tests.llm.corpora import COLLIDING_COLUMNS
from tests.tables import arrow_table

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TURN_KINDS = [*product("suax", ["", "truncated"]), ("u", "blank")]


def table(spark, rows):
    extra_names = [
        *COLLIDING_COLUMNS,
        "conversation",
        "place",
        "copy",
        "step",
        "edit",
        "state",
        "source",
        "cost",
    ]
    extra_columns = (lit("extra").alias(name) for name in extra_names)
    return (
        spark.createDataFrame(arrow_table(SCHEMA, rows))
        .repartition(3)
        .select("*", *extra_columns)
    )


def random_turns(seed, conv_id, n_rows):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "agent",
        "tool",
        "User",
        "[[",
        ":",
        "",
        None,
    ]
    endings = [".", "!", "?", ". \n\v", "", ".\xa0", ","]
    return [
        (
            conv_id,
            rng.choice([i] * 8 + [i + 2, None]),
            rng.choice([roles[i % 2], rng.choice(roles)]),
            rng.choice(
                [f"t{i}{rng.choice(endings)}"] * 12 + ["Again.", " \t", "", None]
            ),
        )
        for i in range(n_rows)
    ]


def search_best_repair(kinds, costs=EditCosts()):
    route = find_min_cost_route(
        (*map(":".join, kinds), LAST_STEP), INITIAL_STATE, INITIAL_STATE, costs
    )
    return sum(step.cost for step in route), "".join(
        step.edits for step in route
    ).rstrip(CLOSE)


def assert_matches_reference(spark, rows, **options):
    turns_by_conv_id = defaultdict(list)
    transcripts = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_conv_id[conv_id].append(turn)
    expected = {
        conv_id: plain_repair.repair(turns)
        for conv_id, turns in turns_by_conv_id.items()
    }

    result = repair_conversations(table(spark, rows), **options)

    report = result.report.collect()
    assert len(report) == len(expected)
    assert {row[0]: tuple(row[1:]) for row in report} == {
        c: e[0] for c, e in expected.items()
    }
    for row in result.turns.orderBy("turn").collect():
        assert row.turn == len(transcripts[row.conv_id])
        transcripts[row.conv_id].append((row.role, row.text))
    assert transcripts == {
        conv_id: messages for conv_id, (_, messages) in expected.items() if messages
    }
    digests = {
        conv_id: plain_repair.digest(messages)
        for conv_id, messages in transcripts.items()
    }
    assert dict(transcript_digests(result.turns).collect()) == digests


def test_search_finds_minimum_cost_repair():
    for length in range(4):
        for kinds in product(TURN_KINDS, repeat=length):
            role_initials = "".join(kind[0] for kind in kinds)
            faults = [kind[1] for kind in kinds]
            assert search_best_repair(kinds) == min(
                plain_repair.enumerate_repairs(role_initials, faults)
            )


@pytest.mark.parametrize("seed", range(5))
def test_search_matches_dynamic_programming_on_long_conversations(seed):
    rng = random.Random(seed)
    for length in range(4, 120):
        kinds = rng.choices(
            TURN_KINDS, [rng.random() ** 3 for _ in TURN_KINDS], k=length
        )
        assert (
            search_best_repair(kinds) == plain_repair.find_best_repair(*zip(*kinds))[:2]
        )


def test_edit_costs_determine_selected_repair():
    consecutive_user_turns = [("u", ""), ("u", ""), ("a", "")]
    assert search_best_repair(consecutive_user_turns) == (3, "KIKK")
    assert search_best_repair(consecutive_user_turns, EditCosts(delete=2)) == (2, "DKK")
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Why?"),
        (7, 1, "user", "Why?"),
        (7, 4, "user", "Because"),
        (7, 5, "assistant", " "),
        (7, 6, "user", "Thanks!"),
    ]
    result = repair_conversations(table(spark, rows))
    assert list(map(tuple, result.report.collect())) == [
        (7, 2, 1, 1, 1, 2, 15, "KKDDDR")
    ]
    assert list(map(tuple, result.turns.orderBy("turn").collect())) == [
        (7, 0, "system", "Be brief.", "K", 0),
        (7, 1, "user", "Why?", "K", 1),
        (7, 2, "assistant", "Thanks!", "R", 6),
    ]


def test_edge_case_rows_match_reference(spark):
    rows = [row for i in range(150) for row in random_turns(i, i, i % 12)]
    rows += (
        random_turns(0, None, 5)
        + [(-1, None, None, None)] * 2
        + [(-2, 0, "system", "Alone.")]
    )
    rows += [
        (-3, -(2**61), "user", "é" * 2_000_000 + "."),
        (-3, 2**61, "assistant", "x" * 10**6),
    ]
    assert_matches_reference(spark, rows)


def test_skewed_conversation_is_repaired_in_chunks(cramped):
    rows = random_turns(1, 0, 300) + [(0, 5, "user", "Same.")] * 100
    rows += [
        row for length in range(1, 30) for row in random_turns(length, length, length)
    ]
    assert_matches_reference(cramped, rows, stretch=5)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [])
