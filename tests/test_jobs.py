"""Test every job end to end against its reference SQL or a brute-force implementation.

Jobs run on sample data, edge-case data, empty tables, and the edge-case data again in a session
that forces the large-data query plans. Without --exhaustive, the last three scenarios run only a
subset of jobs that together cover every operator.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from rosterlab import plans
from rosterlab.operators.features import CrosswalkError
from rosterlab.plans import definitions
from tests import awkward_data, brute_force
from tests.expected import Expected, assert_same_rows, to_tuples
from tests.tables import write_feeds

_EDGE_CASE_JOBS = """
    all_rules_points available_cliffs best_free_agents board_request_status consensus_values
    draft_board_build draft_state draft_targets feature_coverage league_config league_discovery
    league_refresh_upsert lost_lines_audit member_teams name_resolution player_id_clusters
    player_identities plays_vs_weekly_check points_by_rule response_validation roster_values
    scoring_rule_sets session_board_answers snap_share unscored_rule_audit user_leagues
    weekly_stats_upsert flex_replacement_levels draft_grades draft_strategy_backtest
    draft_round_outlook name_search trade_candidates
""".split()
_TIGHT_LIMIT_JOBS = [
    "pick_values",
    "player_games",
    "rolling_points",
    "session_cliff_answers",
]
_EMPTY_INPUT_JOBS = [
    "average_draft_position",
    "draft_board_build",
    "saved_board_ranks",
    "weekly_stats_upsert",
]


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    jobs = {
        "cramped": _TIGHT_LIMIT_JOBS,
        "sample": plans.__all__,
        "awkward": _EDGE_CASE_JOBS,
        "empty": _EMPTY_INPUT_JOBS,
    }
    if metafunc.config.getoption("--exhaustive"):
        jobs = dict.fromkeys(jobs, plans.__all__)
    metafunc.parametrize(
        "scenario, job", [(name, job) for name in jobs for job in jobs[name]]
    )


@pytest.fixture(scope="module")
def scenarios(spark, cramped, data_dir, tmp_path_factory) -> dict[str, tuple]:
    edge_case_expected = Expected(
        awkward_data.write(tmp_path_factory.mktemp("awkward"))
    )
    return {
        "sample": (spark, Expected(data_dir)),
        "awkward": (spark, edge_case_expected),
        "cramped": (cramped, edge_case_expected),
        "empty": (spark, Expected(write_feeds(tmp_path_factory.mktemp("empty")))),
    }


@pytest.fixture(scope="module")
def results(request, scenarios) -> Iterator[dict]:
    """Run the selected jobs concurrently, since one job on small data leaves most cores idle."""

    def run_job(scenario: str, job: str) -> pa.Table:
        session, expected = scenarios[scenario]
        return getattr(plans, job)(session, expected.data_dir).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["scenario"], item.callspec.params["job"])
        for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_job_matches_reference(scenario, job, scenarios, results):
    error = results[scenario, job].exception()
    if scenario == "empty" and isinstance(error, CrosswalkError):
        assert "has no players" in str(error)
        return
    result = results[scenario, job].result()
    expected = scenarios[scenario][1]
    if job in definitions.load_statements():
        reference = expected.table(job)
        assert result.column_names == reference.column_names
        assert [t.id for t in result.schema.types] == [
            t.id for t in reference.schema.types
        ]
        assert_same_rows(to_tuples(result), to_tuples(reference))
    elif hasattr(brute_force, job):
        reference = getattr(brute_force, job)(expected.frame("training_table"))
        assert_same_rows(to_tuples(result), reference, tolerance=1e-7)
    else:
        _PROPERTY_CHECKS[job](result, expected)


def _with_all_leagues_requested(expected: Expected) -> Expected:
    all_leagues = Expected(expected.data_dir)
    all_leagues.replace_input(
        "board_requests", expected.table("leagues").select(["league_id"])
    )
    return all_leagues


def _check_all_league_models(result: pa.Table, expected: Expected) -> None:
    expected_rows = brute_force.boom_models(
        _with_all_leagues_requested(expected).frame("training_table")
    )
    assert_same_rows(to_tuples(result), expected_rows, tolerance=1e-7)


def _check_board_changes(result: pa.Table, expected: Expected) -> None:
    corrected = Expected(expected.data_dir)
    corrected.replace_input("weekly_stats", expected.table("weekly_stats_upsert"))
    columns = ["league_id", "gsis_id", "position", "vor", "n_games"]
    old, new = (
        {
            row[:3]: row[3:]
            for row in to_tuples(snapshot.table("player_vor").select(columns))
        }
        for snapshot in (expected, corrected)
    )
    expected_rows = []
    for key in old.keys() | new.keys():
        (old_vor, old_n), (new_vor, new_n) = old.get(key, (None, None)), new.get(
            key, (None, None)
        )
        if old_n != new_n or abs(old_vor - new_vor) > 1e-9:
            change = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            expected_rows.append((*key, change, old_vor, new_vor, old_n, new_n))
    assert_same_rows(to_tuples(result), expected_rows)


def _check_spot_check(result: pa.Table, expected: Expected) -> None:
    def to_multiset(table: pa.Table) -> Counter:
        rows = to_tuples(
            table.select([name for name in result.column_names if name != "list_rank"])
        )
        return Counter(
            tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in rows
        )

    scored = expected.table("scored_players")
    assert to_multiset(result) <= to_multiset(scored)
    sizes = Counter(scored["league_id"].to_pylist())
    assert Counter(result["league_id"].to_pylist()) == {
        k: min(n, 30) for k, n in sizes.items()
    }
    for _, sample in result.to_pandas().sort_values("list_rank").groupby("league_id"):
        assert list(sample.list_rank) == list(range(1, len(sample) + 1))
        assert sample.boom_prob.fillna(-1).is_monotonic_decreasing


def _check_quantiles(result: pa.Table, observed: pa.Table) -> None:
    groups: dict[tuple, list] = {}
    for *key, value in to_tuples(observed.drop_null()):
        groups.setdefault(tuple(key), []).append(value)
    assert result.num_rows == len(groups)
    for *key, n, p10, p50, p90 in to_tuples(result):
        sorted_values = sorted(groups[tuple(key)])
        assert n == len(sorted_values)
        for quantile, estimate in ((0.1, p10), (0.5, p50), (0.9, p90)):
            assert estimate in sorted_values
            assert bisect_left(sorted_values, estimate) / n <= quantile + 0.01
            assert bisect_right(sorted_values, estimate) / n >= quantile - 0.01


def _check_points_percentiles(result: pa.Table, expected: Expected) -> None:
    columns = ["league_id", "season", "position", "fantasy_points"]
    _check_quantiles(result, expected.table("game_points").select(columns))


def _check_pick_ranges(result: pa.Table, expected: Expected) -> None:
    _check_quantiles(
        result, expected.table("draft_state").select(["gsis_id", "pick_number"])
    )


def _check_reach(result: pa.Table, expected: Expected) -> None:
    picks = expected.frame("draft_moves").query("action == 'draft'")
    picks_with_members = picks.merge(
        expected.frame("memberships"), on="league_id", how="left"
    )
    exact_counts = picks_with_members.groupby("gsis_id")[
        ["league_id", "user_id"]
    ].nunique()
    assert result.num_rows == len(exact_counts)
    for gsis_id, *estimates in to_tuples(result):
        assert estimates == pytest.approx(list(exact_counts.loc[gsis_id]), rel=0.05)


def _check_refreshed_board(result: pa.Table, expected: Expected) -> None:
    assert_same_rows(
        to_tuples(result), to_tuples(expected.refreshed().table("draft_board_build"))
    )


def _check_mock_drafts(result: pa.Table, expected: Expected) -> None:
    all_leagues = _with_all_leagues_requested(expected)
    values = all_leagues.frame("season_values")
    points = all_leagues.frame("ranked_ppg")
    assert_same_rows(to_tuples(result), brute_force.mock_drafts(values, points))


_PROPERTY_CHECKS = {
    "approx_pick_ranges": _check_pick_ranges,
    "approx_player_reach": _check_reach,
    "approx_points_percentiles": _check_points_percentiles,
    "boom_models_all_leagues": _check_all_league_models,
    "corrected_board_changes": _check_board_changes,
    "draft_strategy_backtest": _check_mock_drafts,
    "refreshed_board_build": _check_refreshed_board,
    "scored_spot_check": _check_spot_check,
}
