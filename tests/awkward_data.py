"""A small data set with edge cases and skewed keys. All people, leagues and games are synthetic."""

import json
import random
from pathlib import Path

from rosterlab.functions.rules import KNOWN_RULES
from rosterlab.functions.statistics import RAW_STATISTICS
from tests.tables import league, line, write_feeds

_MICROS_PER_DAY = 86_400_000_000
_EDGE_CASE_NAMES = [
    None,
    "",
    " Padded Name ",
    "Two  Spaces",
    "A.J. Stone",
    "Amjo Reed",
    "Amjo Reed Jr.",
    "Twin Name",
    "Twin Name",
    'Quo "Ted", Jr.',
    "Line\nBreak\r\nName",
    "Back\\slash \\N",
    "100% Un_der [a]",
    "Žélék Ñøk 🏈",
    "Long-" * 60,
]
_BASE_RULES = {
    "pass_yd": 0.03999999910593033,
    "rush_yd": 0.1,
    "rec_yd": 0.1,
    "rush_td": 6.0,
}


def write(output_dir: Path, seed: int = 7) -> str:
    """Write all feeds to `output_dir` and return its path."""
    rng = random.Random(seed)
    player_ids = [f"p{i:02d}" for i in range(60)]
    names = _EDGE_CASE_NAMES + [
        f"First{n % 7} Last{n}x" for n in range(len(player_ids) - len(_EDGE_CASE_NAMES))
    ]
    leagues = _leagues(rng)
    league_ids = [*dict.fromkeys(row["league_id"] for row in leagues), "unlisted"]
    return write_feeds(
        output_dir,
        weekly_stats=_add_duplicates(rng, _generate_weekly_stats(rng, player_ids)),
        player_ids=_add_duplicates(rng, _generate_player_ids(rng, player_ids)),
        players=[
            (gsis_id, name, _maybe(rng, 2016), rng.choice([2025] * 15 + [2022, None]))
            for gsis_id, name in zip(player_ids[:-1], names)
        ],
        snap_counts=_add_duplicates(rng, _generate_snap_counts(rng, player_ids)),
        play_by_play=_add_duplicates(rng, _generate_plays(rng, player_ids)),
        leagues=leagues + leagues[:2],
        user_accounts=[
            ("u1", "ada", "Ada"),
            ("u0", "ADA", None),
            ("u2", "örn", "Örn"),
            ("u3",),
        ],
        league_members=_add_duplicates(rng, _generate_members(rng, league_ids)),
        board_requests=[
            *(
                (n, "Ada", "2026", league_id)
                for n, league_id in enumerate(league_ids[:8])
            ),
            (20, "ÖRN", "2026", "hot"),
            (21, "ada ", "2026", "hot"),
            (22, "ada", "2025", "hot"),
            (23, None, None, None),
        ],
        api_responses=_generate_responses(rng, leagues, league_ids, player_ids),
        draft_events=(
            events := _add_duplicates(
                rng, _generate_draft_events(rng, league_ids, player_ids)
            )
        ),
        session_commands=_add_duplicates(rng, _commands(rng, league_ids, names)),
        turnover_plays=_add_duplicates(rng, _generate_turnovers(rng, player_ids)),
        pick_owners=_add_duplicates(rng, _generate_pick_owners(rng, events)),
        completed_passes=_add_duplicates(rng, _passes(rng, player_ids)),
    )


def _maybe(rng: random.Random, value, null_rate: float = 0.05):
    return None if rng.random() < null_rate else value


def _skewed_choice(rng: random.Random, choices: list):
    """Return the first choice with probability 1/3; otherwise sample uniformly from all choices."""
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 12)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _leagues(rng: random.Random) -> list[dict]:
    default_slots = ["QB", "RB", "WR", "TE", "FLEX"]
    all_rules = {rule: round(rng.uniform(-0.2, 0.4), 6) for rule in KNOWN_RULES}
    edge_case_rules = {
        "rec": float("nan"),
        "pass_td": float("inf"),
        "fum": None,
        "REC": 2.0,
        "x": 1e-9,
    }
    return [
        league(
            "hot",
            3,
            default_slots,
            {**_BASE_RULES, "rec": 1.0, "rec_40p": 2.0},
            name="Hot",
        ),
        league("007", 2, ["RB", "RB", None, "qb", "WR "], all_rules),
        league("odd id/%=é", 4, default_slots, {**_BASE_RULES, **edge_case_rules}),
        league("all tied", 2, [], {}),
        league("short", 5, ["QB"] * 9 + default_slots, _BASE_RULES),
        league("vast", 2**31 - 1, default_slots * 2, _BASE_RULES),
        league("no teams", 0, default_slots, _BASE_RULES),
        league("hoops", 4, default_slots, _BASE_RULES, sport="hoops"),
        league("twin", 3, default_slots, {"rec": 1.0, "rec_fd": 0.0, **_BASE_RULES}),
        league("last year", 1, default_slots, {"rush_att": -0.5}, season="2025"),
        league("no slots", 4, None, _BASE_RULES),
        league("no rules", None, default_slots, None),
    ]


def _generate_weekly_stats(rng: random.Random, player_ids: list[str]) -> list[dict]:
    stat_lines = []
    for i, gsis_id in enumerate([*player_ids, "stranger"]):
        primary_position = ["QB", "RB", "WR", "TE"][i % 4]
        positions = (
            [primary_position] * 30
            + ["wr", "K", None]
            + ["WR"] * (20 if i % 9 == 1 else 0)
        )
        for season in range(2018, 2026):
            max_yards = rng.choice([30, 80, 220, 450])
            for _ in range(250 if i == 0 else rng.choice([1, 9, 12, 12])):
                stats = {
                    name: _maybe(
                        rng,
                        rng.randint(-5, max_yards) if "yards" in name else count,
                        0.004,
                    )
                    for name in RAW_STATISTICS
                    for count in [
                        rng.choice([0, 0, 1, 2, 26] if "td" not in name else [0, 0, 1])
                    ]
                }
                game = {
                    "season": season,
                    "week": rng.randint(1, 14),
                    "season_type": rng.choice(["REG"] * 20 + ["POST", "reg"]),
                    "team": _maybe(rng, "AAA"),
                    "opponent_team": _maybe(rng, "BBB"),
                    "loaded_at": rng.randrange(4) * _MICROS_PER_DAY,
                }
                stat_lines.append(
                    line(_maybe(rng, gsis_id), rng.choice(positions), **game, **stats)
                )
    return stat_lines


def _generate_player_ids(rng: random.Random, player_ids: list[str]) -> list[dict]:
    identity_mappings = [
        (gsis_id, gsis_id, gsis_id) for gsis_id in player_ids if gsis_id != "p57"
    ]
    conflicting_mappings = [
        tuple(_maybe(rng, rng.choice(player_ids), 0.3) for _ in range(3))
        for _ in range(14)
    ]
    return [
        {
            "gsis_id": gsis_id,
            "sleeper_id": _maybe(rng, sleeper_id),
            "pfr_id": _maybe(rng, pfr_id),
            "team": rng.choice(["AAA", "BBB", None]),
            "position": rng.choice(["QB", "RB", "WR", "TE", "PK", None]),
            "draft_year": rng.choice([2012, 2015, 2024, None]),
        }
        for gsis_id, sleeper_id, pfr_id in [
            *identity_mappings,
            *conflicting_mappings,
            (None, None, None),
        ]
    ]


def _generate_snap_counts(rng: random.Random, player_ids: list[str]) -> list[tuple]:
    shares = [n / 20 for n in range(21)] + [None, float("nan"), float("inf")]
    return [
        (
            _maybe(rng, pfr_id),
            season,
            week,
            rng.choice(["REG"] * 5 + ["WC"]),
            rng.choice(shares),
        )
        for pfr_id in player_ids
        for season in range(2019, 2026)
        for week in range(1, 4)
    ]


def _generate_plays(rng: random.Random, player_ids: list[str]) -> list[tuple]:
    return [
        (
            f"g{play_id % 9}",
            play_id,
            rng.choice([2018, 2024, 2025]),
            rng.randint(1, 4),
            rng.choice(["REG"] * 5 + ["POST"]),
            _maybe(rng, "AAA"),
            rng.choice(["pass", "pass", "run", "punt", None]),
            *(_maybe(rng, _skewed_choice(rng, player_ids)) for _ in range(3)),
            rng.choice([1, 1, 0, None]),
            rng.choice([-3, 0, 4, 5, 9, 10, 19, 20, 29, 30, 39, 40, 49, 50, None]),
            rng.choice([0, 1, None]),
        )
        for play_id in range(600)
    ]


def _passes(rng: random.Random, player_ids: list[str]) -> list[tuple]:
    return [
        (*play[1:5], *play[7:9], *play[11:13])
        for play in _generate_plays(rng, player_ids)
    ]


def _generate_turnovers(rng: random.Random, player_ids: list[str]) -> list[tuple]:
    return [
        (
            play_id,
            rng.choice([2018, 2024, 2025]),
            rng.randint(1, 14),
            rng.choice(["REG"] * 5 + ["POST"]),
            _maybe(rng, rng.choice(["fumble", "interception"])),
            _maybe(rng, _skewed_choice(rng, player_ids)),
            _maybe(rng, _skewed_choice(rng, player_ids), 0.6),
            _maybe(rng, rng.randint(-3, 40)),
            _maybe(rng, rng.choice([0, 0, 1])),
        )
        for play_id in range(500)
    ]


def _generate_pick_owners(rng: random.Random, events: list[tuple]) -> list[tuple]:
    picks = [*dict.fromkeys(event[:2] for event in events), ("hot", 0)]
    return [
        (*pick, _maybe(rng, rng.randint(1, 5))) for pick in picks if rng.random() < 0.9
    ]


def _generate_members(rng: random.Random, league_ids: list[str]) -> list[tuple]:
    memberships = [(league_id, "u0") for league_id in league_ids[:7]] + [
        ("twin", "u2"),
        ("apart", "u3"),
    ]
    linked_leagues = ["hot", "far 1", "far 2", "last year", "far 3"]
    memberships += [
        (league_id, f"v{n + offset}")
        for n, league_id in enumerate(linked_leagues)
        for offset in (0, 1)
    ]
    teams = [None, {"team_name": None}, {"team_name": " "}, {"team_name": "Reds"}]
    return [
        (*pair, _maybe(rng, pair[1]), rng.choice(teams))
        for pair in memberships + memberships[:4]
    ]


def _generate_responses(
    rng: random.Random,
    leagues: list[dict],
    league_ids: list[str],
    player_ids: list[str],
) -> list[tuple]:
    def generate_rosters() -> list[dict]:
        player_lists = [
            rng.choices([*player_ids, None, "AAA"], k=k) for k in (0, 8, 14, 25)
        ] + [None]
        return [
            {
                "roster_id": n % 3,
                "owner_id": _maybe(rng, "u1", 0.3),
                "players": rng.choice(player_lists),
            }
            for n in range(rng.randint(0, 4))
        ]

    responses = []
    for response_id in range(70):
        endpoint = rng.choice(["league", "rosters"] * 5 + ["users"])
        payload = (
            generate_rosters()
            if endpoint == "rosters"
            else {"name": None, **rng.choice(leagues[3:])}
        )
        body = json.dumps(
            rng.choice([payload] * 8 + [None, [1], {"error": "x"}, [{}]]), indent=1
        )
        responses.append(
            (
                response_id,
                _skewed_choice(rng, league_ids),
                endpoint,
                rng.randrange(3) * _MICROS_PER_DAY,
                rng.choice([200] * 9 + [404, None]),
                rng.choice([body] * 9 + [body[:-1], None]),
            )
        )
    return responses


def _generate_draft_events(
    rng: random.Random, league_ids: list[str], player_ids: list[str]
) -> list[tuple]:
    events = [
        (
            _skewed_choice(rng, league_ids),
            seq,
            rng.choice([*player_ids, "stranger", None]),
            rng.choice(["draft"] * 6 + ["undraft", "undraft", "pause", "DRAFT"]),
            rng.randrange(-2, 3) * _MICROS_PER_DAY - rng.randrange(2),
        )
        for seq in rng.sample(range(-(10**12), 10**12), 500)
    ]
    return events + [
        ("twin", 10**13 + n, gsis_id, "draft", 0)
        for n, gsis_id in enumerate(player_ids)
    ]


def _commands(
    rng: random.Random, league_ids: list[str], names: list[str | None]
) -> list[dict]:
    command_names = ["drafted"] * 9 + [
        "DRAFTED",
        "undraft",
        "undraft",
        "player",
        "Player",
        "cliffs",
    ]
    command_names = (command_names + ["board"] * 5 + ["help", " board", None]) * 6 + [
        "Quit"
    ]
    name_fragments = [
        "a.j",
        "%",
        "_",
        "[a]",
        ".*",
        " \t\u00a0",
        "x",
        "two spaces",
        "ñøk 🏈",
        "last1",
    ]
    padded_names = [
        f"\u2003{name.upper().replace(' ', '   ')} " for name in names if name
    ]
    commands = []
    for seq in rng.sample(range(10**6), 900):
        session_id = _skewed_choice(rng, list(range(9)))
        command_name = rng.choice(command_names)
        commands.append(
            {
                "session_id": session_id,
                "seq": seq,
                "league_id": (
                    rng.choice(league_ids[:2])
                    if session_id == 8
                    else league_ids[session_id]
                ),
                "issued_at": 0,
                "command": (
                    "help"
                    if command_name == "Quit" and session_id == 0
                    else command_name
                ),
                "name_text": rng.choice(names + name_fragments + padded_names),
                "position": rng.choice(
                    ["all", "ALL", "QB", "rb", "WR", "TE", "K", None]
                ),
                "top_n": rng.choice([None, None, 0, 1, 4, -1, 2**31 - 1]),
                "sort_by": rng.choice(
                    [None, None, "vor", "ex_value", "ex_value", "VOR"]
                ),
                "show_drafted": rng.choice([None, False, False, True]),
            }
        )
    return commands
