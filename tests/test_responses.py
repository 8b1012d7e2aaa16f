"""Tests for API response validation and upserts. Bodies are synthetic, many deliberately invalid."""

import json

from rosterlab import plans
from rosterlab.operators import responses
from rosterlab.sources.stored import StoredTable
from tests.tables import frame, league, values, write_feeds


def body(**overrides) -> str:
    fields = {
        **league("L", 4, ["QB", None], {"rec": 1, "fum": None}),
        "name": "x",
        **overrides,
    }
    return json.dumps({key: value for key, value in fields.items() if value is not ...})


LEAGUE_BODIES = {
    "ok": [
        body(),
        f" \n{body()}\t",
        body(
            sport=...,
            name=None,
            scoring_settings=None,
            roster_positions=None,
            other=[{}],
        ),
        body(
            scoring_settings={"a": 1e300, "b": 10**30, "c": -0.5}, roster_positions=[]
        ),
        body().replace('"name"', '"n\\u0061me"'),
        body().replace('"name"', '"name": 5, "name"'),
    ],
    "bad_json": [
        None,
        "",
        "<html>",
        body()[:-1],
        body() + "]",
        body() + " x",
        body() + "," + body(),
        body().replace('"', "'"),
        body(scoring_settings={"rec": float("nan")}),
    ],
    "wrong_shape": ["null", "12", f"[{body()}]", json.dumps(body())],
    "bad_field": [
        "{}",
        body(name=..., Name="x"),
        body(season=2026),
        body(sport=False),
        body(total_rosters="4"),
        body(total_rosters=4.5),
        body(total_rosters=3_000_000_000),
        body(total_rosters=True),
        body(roster_positions='["QB"]'),
        body(roster_positions=["QB", 1]),
        body(scoring_settings=[]),
        body(scoring_settings={"rec": "1"}),
    ],
}
ROSTER_BODIES = {
    "ok": [
        "[]",
        '[{"roster_id": 1}]',
        '[{"roster_id": 1, "owner_id": null, "players": [null]}]',
    ],
    "wrong_shape": ["null", "{}", "[null]", '[{"roster_id": 1}, 2]', "[[]]"],
    "bad_field": [
        "[{}]",
        '[{"roster_id": null}]',
        '[{"roster_id": "1"}]',
        '[{"roster_id": 1, "owner_id": 2}]',
        '[{"roster_id": 1, "players": [3]}]',
        '[{"roster_id": 1}, {"roster_id": 2, "players": {}}]',
    ],
}


def test_validate_assigns_expected_verdicts(spark):
    cases = [
        (endpoint, 200, payload, verdict)
        for endpoint, bodies in (("league", LEAGUE_BODIES), ("rosters", ROSTER_BODIES))
        for verdict, payloads in bodies.items()
        for payload in payloads
    ]
    cases += [("league", status, body(), "http_error") for status in (None, 400)]
    cases += [("League", 399, body(), "unknown_endpoint")]
    responses_df = frame(
        spark, "endpoint STRING, http_status INT, body STRING, wanted STRING", cases
    )
    mismatched_df = responses.validate(responses_df).filter(
        "verdict IS DISTINCT FROM wanted"
    )
    assert values(mismatched_df, "body", "verdict", "wanted") == []


def test_valid_responses_are_parsed_and_invalid_responses_are_quarantined(
    spark, tmp_path
):
    response_rows = [
        (1, "L", "league", 0, 200, body()),
        (2, "L", "rosters", 0, 200, "[1]"),
    ]
    input_dir = write_feeds(tmp_path, api_responses=response_rows)
    plans.response_validation(spark, input_dir, f"{tmp_path}/out")
    valid_df = StoredTable(spark, f"{tmp_path}/out/league_answers").read()
    assert values(valid_df, "total_rosters", "scoring_settings") == [
        (4, {"rec": 1, "fum": None})
    ]
    quarantined_df = StoredTable(spark, f"{tmp_path}/out/quarantined_answers").read()
    assert values(quarantined_df, "verdict", "body") == [("wrong_shape", "[1]")]


def test_upsert_ignores_stale_and_failed_responses_in_later_runs(spark, tmp_path):
    snapshot = [
        league(league_id, 8, [], {}, name="snapshot") for league_id in ("A", "A", "B")
    ]
    first_batch = [
        (5, "A", "league", 9, 200, body(name="new")),
        (6, "C", "league", 1, 200, body()),
    ]
    second_batch = [
        (7, "A", "league", 8, 200, body(name="older")),
        (4, "A", "league", 9, 200, body(name="lower id")),
        (8, "B", "league", 9, 500, body()),
        (10, "B", "league", 9, 200, body(total_rosters=3_000_000_000)),
        (9, "C", "league", 2, 200, body(name="newer")),
    ]
    for response_rows in (first_batch, second_batch, first_batch):
        input_dir = write_feeds(tmp_path, leagues=snapshot, api_responses=response_rows)
        merged_df = plans.league_refresh_upsert(spark, input_dir, f"{tmp_path}/out")
    assert values(merged_df, "league_id", "name", "n_settings", "origin") == [
        ("A", "new", 2, "updated"),
        ("B", "snapshot", 0, "snapshot"),
        ("C", "newer", 2, "inserted"),
    ]


def test_rerun_applies_snapshot_changes(spark, tmp_path):
    response_rows = [(1, "answered", "league", 9, 200, body())]
    old_snapshot = [league("stays", 8, [], {}), league("goes", 8, [], {})]
    new_snapshot = [
        league(league_id, 10, [], {}) for league_id in ("stays", "comes", "answered")
    ]
    for snapshot in (old_snapshot, new_snapshot):
        input_dir = write_feeds(tmp_path, leagues=snapshot, api_responses=response_rows)
        merged_df = plans.league_refresh_upsert(spark, input_dir, f"{tmp_path}/out")
    assert values(merged_df) == values(plans.league_refresh_upsert(spark, input_dir))
