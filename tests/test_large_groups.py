"""Test the operators that split skewed groups against plain Python reference results."""

import random
from collections import Counter

import pytest

from rosterlab.operators import graph, ranking
from rosterlab.operators.joins import Dimension, lookup
from rosterlab.operators.skew import spread_join
from rosterlab.operators.timeline import find_first_available_ranks
from rosterlab.session import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from tests.tables import frame, values


@pytest.mark.parametrize("include_row", [True, False])
def test_running_aggregates_match_reference(any_spark, include_row):
    rng = random.Random(1)
    keys = ["hot"] * 3 + ["a", "b", None]
    rows = [
        (rng.choice(keys), seq, rng.choice([None, rng.randint(-99, 99)]))
        for seq in range(300)
    ]
    expected = []
    for key, seq, _ in rows:
        window = [
            v
            for k, t, v in rows
            if k == key and t < seq + include_row and v is not None
        ]
        expected.append(
            (seq, sum(window), min(window), max(window))
            if window
            else (seq, None, None, None)
        )

    aggregates = {"total": ("sum", "v"), "low": ("min", "v"), "high": ("max", "v")}
    df = frame(any_spark, "k STRING, at INT, v INT", rows)
    result_df = ranking.running(df, ["k"], ["at"], aggregates, include_row=include_row)
    assert values(result_df, "at", *aggregates) == expected


@pytest.mark.parametrize("n", [3, 40])
def test_top_n_per_group(any_spark, n):
    df = any_spark.range(150).selectExpr("id < 20 AS k", "id")
    actual = values(
        ranking.top_n_per_group(df, ["k"], ["-id"], n, "place"), "k", "place", "id"
    )
    large_group = [(False, rank, 150 - rank) for rank in range(1, n + 1)]
    assert actual == large_group + [
        (True, rank, 20 - rank) for rank in range(1, min(n, 20) + 1)
    ]


def test_explode_sequence_generates_one_to_n(any_spark):
    df = frame(any_spark, "k STRING, n INT", [("none", 0), ("one", 1), ("many", 13)])
    actual = values(ranking.explode_sequence(df, "n", "i"))
    assert actual == [("many", i) for i in range(1, 14)] + [("one", 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cramped, how):
    fact_keys = (
        ["both"] * 60 + ["left"] * 50 + [None] * 30 + ["right", "cold"] + ["alone"] * 40
    )
    fact_df = frame(
        cramped, "k STRING, a INT", [(k, n % 7) for n, k in enumerate(fact_keys)]
    )
    dim_keys = ["both"] * 12 + ["right"] * 50 + ["left", "cold", None, "unused"]
    dim_df = frame(
        cramped, "k STRING, b INT", [(k, n % 9) for n, k in enumerate(dim_keys)]
    )
    assert values(lookup(fact_df, dim_df, ["k"], how)) == values(
        fact_df.join(dim_df, "k", how)
    )


@pytest.fixture
def not_adaptive(spark):
    """Return a session without auto-broadcast or AQE partition coalescing and skew splitting."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_lookup_distributes_hot_key_across_tasks(not_adaptive):
    not_adaptive.conf.set(MAX_TASK_ROWS, "20")
    not_adaptive.conf.set(MAX_BROADCAST_BYTES, "-1")
    fact_df = not_adaptive.range(4000).selectExpr("IF(id < 5, id, 0) AS id", "id AS a")
    joined_df = lookup(fact_df, not_adaptive.range(5), ["id"])
    rows_per_task = values(
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(n for _, n in rows_per_task) < 4000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join_and_distributes_hot_key(not_adaptive, how):
    fact_df = not_adaptive.range(6000).selectExpr(
        "IF(id < 2000, nullif(id, 7), id % 2) AS k", "id"
    )
    dim_df = not_adaptive.range(1, 3000, 2).selectExpr(
        "id AS k", "explode(array(1, 2)) AS v"
    )
    joined_df = spread_join(fact_df, dim_df, ["k"], ["id"], how)
    actual = values(joined_df, "*", "spark_partition_id()")
    assert [row[:-1] for row in actual] == values(fact_df.join(dim_df, "k", how))
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 3


def test_lookup_joins_table_to_its_own_aggregate(not_adaptive):
    fact_df = not_adaptive.range(6).selectExpr("id % 2 AS k", "id")
    joined_df = lookup(fact_df, fact_df.groupBy("k").count(), ["k"], "left")
    assert values(joined_df, "id", "count") == [(n, 3) for n in range(6)]


def test_broadcast_decision_uses_measured_size_in_bytes(spark):
    assert Dimension(spark.range(100).selectExpr("repeat('x', 10) AS text")).is_small
    assert not Dimension(
        spark.range(100).selectExpr("repeat(id, 400000) AS text")
    ).is_small


def test_finds_first_available_ranks_at_each_point_in_time(spark):
    rng = random.Random(2)
    events, queries, expected = [], [], []
    for key, n_ranks, n_steps in (("long", 25, 300), ("full", 3, 33), ("still", 9, 1)):
        taken: set[int] = set()
        for step in range(n_steps):
            if step and rng.random() < 0.8:
                rank = min(rng.randint(1, n_ranks), rng.randint(1, n_ranks))
                taken ^= {rank}
                events.append((key, rank, step, rank in taken))
            limit = rng.choice([1, 4, 99])
            queries.append((key, step, step, limit, n_ranks))
            available = [rank for rank in range(1, n_ranks + 1) if rank not in taken]
            expected += [
                (key, step, i, rank) for i, rank in enumerate(available[:limit], 1)
            ]

    result_df = find_first_available_ranks(
        frame(
            spark,
            "k STRING, question INT, moment BIGINT, wanted INT, n_places INT",
            queries,
        ),
        frame(spark, "k STRING, place INT, moment BIGINT, takes BOOLEAN", events),
        ["k"],
    )
    assert values(result_df, "k", "question", "list_rank", "place") == sorted(expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(1000), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    cycle = nodes[250:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert values(
        graph.connected_components(frame(spark, "a INT, b INT", edges))
    ) == sorted(expected)


def test_connected_components_with_hub_exceeding_task_limit(cramped):
    edges_df = frame(cramped, "a INT, b INT", [(99, node) for node in range(60)])
    assert values(graph.connected_components(edges_df)) == [
        (node, 0) for node in [*range(1, 60), 99]
    ]


def test_group_distances_use_shortest_path_in_cycle(any_spark):
    memberships = [(n, member % 7) for n in range(7) for member in (n, n + 1)] + [
        (0, 100),
        (50, 50),
    ]
    distances_df = graph.compute_group_distances(
        frame(any_spark, "club INT, person INT", memberships),
        frame(any_spark, "person INT", [(100,), (100,), (None,)]),
        "club",
        "person",
    )
    assert values(distances_df) == list(enumerate([1, 2, 3, 4, 4, 3, 2]))
