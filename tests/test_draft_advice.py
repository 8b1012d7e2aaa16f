"""Test draft grades, round outlook and trades against hand-computed results for a small league."""

import json

from rosterlab import plans
from tests.tables import league, line, values, write_feeds

# Points per game. With two teams and one starter each, the replacement levels are 6 and 3.
BACKS = {"r1": 20, "r2": 15, "r3": 6, "r4": 1}
RECEIVERS = {"w1": 12, "w2": 10, "w3": 3, "w4": -2}


def feeds(output_dir, **extra_feeds) -> str:
    players = [(name, "RB", ppg) for name, ppg in BACKS.items()]
    players += [(name, "WR", ppg) for name, ppg in RECEIVERS.items()]
    return write_feeds(
        output_dir,
        weekly_stats=[line(name, pos, rushing_yards=ppg) for name, pos, ppg in players]
        * 2,
        player_ids=[{"gsis_id": name, "sleeper_id": name} for name, *_ in players],
        players=[(name, name, 2020, 2025) for name, *_ in players],
        leagues=[league(name, 2, ["RB", "WR", "BN"], {"rush_yd": 1}) for name in "LMN"],
        board_requests=[(1, "anyone", "2026", "L")],
        **extra_feeds,
    )


def drafted(league_id: str, names: str) -> list[tuple]:
    return [
        (league_id, seq, name, "draft", 0) for seq, name in enumerate(names.split(), 1)
    ]


def test_draft_grades_compare_picks_to_best_available_value(spark, tmp_path):
    owners = [("L", seq, team) for seq, team in enumerate([1, 2, None, 1, 3], 1)]
    picks = drafted("L", "w1 r1 r2 r3 kicker")
    input_dir = feeds(tmp_path, draft_events=picks, pick_owners=owners * 2)
    assert values(plans.draft_grades(spark, input_dir)) == [
        ("L", 1, 2, 2, 9 + 0, 14 + 7, 6, 2),
        ("L", 2, 1, 1, 14, 14, 0, 1),
        ("L", 3, 1, 0, 0, 0, None, 3),
    ]


def test_round_outlook_averages_best_available_value_across_drafts(spark, tmp_path):
    picks = (
        drafted("x", "r2 r1 r3 r4 w1")
        + drafted("y", "w2 r1 kicker")
        + drafted("z", "w1 w2")
    )
    assert values(
        plans.draft_round_outlook(spark, feeds(tmp_path, draft_events=picks))
    ) == [
        ("L", "RB", 1, 3, 14, "r1", (14 + 5) / 2),
        ("L", "RB", 2, 2, (0 + 9) / 2, "r2", None),
        ("L", "WR", 1, 3, 9, "w1", 0),
        ("L", "WR", 2, 2, 9, "w1", 0),
        ("L", "WR", 3, 1, 9, "w1", None),
    ]


def test_trade_candidates_improve_both_lineups(spark, tmp_path):
    teams_by_league = {
        "L": ["r1 r2 w3", "r3 w1 w2"],
        "M": ["r1 r2 w1", "r2 w1 w2"],
        "N": ["w4", "r1 r4 w4", "r2 r3", "w2 w3 w3"],
    }
    responses = [
        (index, league_id, "rosters", 0, 200, json.dumps(rosters))
        for index, (league_id, teams) in enumerate(teams_by_league.items())
        for rosters in [
            [
                {"roster_id": n, "players": team.split()}
                for n, team in enumerate(teams, 1)
            ]
        ]
    ]
    trades_df = plans.trade_candidates(spark, feeds(tmp_path, api_responses=responses))
    assert values(trades_df, "* EXCEPT (position_a, position_b)") == [
        ("L", 1, 2, "r1", "w1", -5 + 9, 14 - 2),
        ("L", 1, 2, "r1", "w2", -5 + 7, 14),
        ("L", 1, 2, "r2", "w1", 9, 9 - 2),
        ("L", 1, 2, "r2", "w2", 7, 9),
        ("N", 2, 4, "r4", "w3", 5, 1),
        ("N", 3, 4, "r2", "w2", -9 + 10, 15 - 7),
        ("N", 3, 4, "r3", "w3", 3, 6),
    ]
