"""Naive reference implementations of logic SQL cannot express. They share no code with the library."""

from collections import Counter

import numpy as np
import pandas as pd

FEATURES = [
    "previous_season_vor",
    "td_per_game",
    "yox",
    "offensive_snap_share",
    "efficiency",
]


class ReferenceLogisticRegression:
    """L2-regularised logistic regression fitted by bound optimisation rather than Newton's method."""

    def __init__(self, train: pd.DataFrame, features: list[str] = FEATURES) -> None:
        self.features = features
        values = train[features].to_numpy(float)
        self.means = values.mean(axis=0)
        self.scales = np.where(values.std(axis=0) < 1e-9, 1.0, values.std(axis=0))
        design_matrix = self._design(train)
        labels = train["boom"].to_numpy(float)
        penalty = np.diag([0.0] + [1.0] * len(features))
        inv_hessian_bound = np.linalg.inv(design_matrix.T @ design_matrix / 4 + penalty)
        self.parameters = np.zeros(len(penalty))
        gradient = np.ones(1)
        while np.abs(gradient).max() > 1e-10:
            probabilities = 1 / (1 + np.exp(-design_matrix @ self.parameters))
            gradient = (
                design_matrix.T @ (probabilities - labels) + penalty @ self.parameters
            )
            self.parameters -= inv_hessian_bound @ gradient

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        scaled = (df[self.features].to_numpy(float) - self.means) / self.scales
        return np.hstack([np.ones((len(df), 1)), scaled])

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(df) @ self.parameters))


def scores(
    probabilities: np.ndarray | float, test: pd.DataFrame
) -> tuple[float, float]:
    """Return the Brier score and log loss."""
    labels = test["boom"].to_numpy(float)
    log_losses = -np.log(np.where(labels == 1, probabilities, 1 - probabilities))
    return ((probabilities - labels) ** 2).mean(), log_losses.mean()


def _iter_trainable_groups(examples: pd.DataFrame, positions=("QB", "RB", "WR")):
    for key, group in examples[examples.position.isin(positions)].groupby(
        ["league_id", "position"]
    ):
        train = group[~group.is_test]
        test = group[group.is_test]
        if train.boom.nunique() == 2:
            yield key, train, test


def boom_models(examples: pd.DataFrame) -> list[tuple]:
    return [
        (*key, len(train), *ReferenceLogisticRegression(train).parameters)
        for key, train, _ in _iter_trainable_groups(examples)
    ]


def model_vs_baseline(examples: pd.DataFrame) -> list[tuple]:
    rows = []
    for key, train, test in _iter_trainable_groups(examples, ("QB", "RB", "WR", "TE")):
        if len(test):
            model_scores = scores(
                ReferenceLogisticRegression(train).predict(test), test
            )
            baseline_scores = scores(train.boom.mean(), test)
            rows.append(
                (
                    *key,
                    len(test),
                    model_scores[0],
                    baseline_scores[0],
                    model_scores[1],
                    baseline_scores[1],
                )
            )
    return rows


def walk_forward_report(examples: pd.DataFrame) -> list[tuple]:
    rows = []
    for season in range(2020, 2025):
        fold = examples[examples.season_n <= season]
        for key, train, test in _iter_trainable_groups(
            fold.assign(is_test=fold.season_n == season)
        ):
            if len(test):
                test_scores = scores(
                    ReferenceLogisticRegression(train).predict(test), test
                )
                rows.append((*key, season, len(train), len(test), *test_scores))
    return rows


def feature_ablation(examples: pd.DataFrame) -> list[tuple]:
    rows = []
    for key, train, test in _iter_trainable_groups(examples):
        for dropped_feature in ["none", *FEATURES] if len(test) else []:
            model = ReferenceLogisticRegression(
                train, [name for name in FEATURES if name != dropped_feature]
            )
            rows.append((*key, dropped_feature, *scores(model.predict(test), test)))
    return rows


def _simulate_snake_draft(
    by_points: list, by_value: list, value_seat: int | None
) -> dict[int, list]:
    """Return each seat's picks when `value_seat` drafts by value and all others draft by points."""
    teams = {seat: [] for seat in range(1, by_points[0].league_size + 1)}
    drafted_ids = set()
    filled_slots = Counter()
    draft_order = list(teams)
    while True:
        n_before = len(drafted_ids)
        for seat in draft_order:
            for row in by_value if seat == value_seat else by_points:
                if (
                    row.gsis_id not in drafted_ids
                    and filled_slots[seat, row.position] < row.starters
                ):
                    teams[seat].append(row)
                    drafted_ids.add(row.gsis_id)
                    filled_slots[seat, row.position] += 1
                    break
        if len(drafted_ids) == n_before:
            return teams
        draft_order.reverse()


def mock_drafts(values: pd.DataFrame, points: pd.DataFrame) -> list[tuple]:
    ppg = points.set_index(
        ["league_id", "season", "gsis_id", "position"]
    ).fantasy_ppg.to_dict()
    eligible_players = values[(values.starters > 0) & values.season.between(2019, 2024)]
    rows = []
    for (league_id, season), pool in eligible_players.groupby(["league_id", "season"]):
        by_value = list(
            pool.sort_values("overall_rank").drop_duplicates("gsis_id").itertuples()
        )
        by_points = sorted(
            by_value, key=lambda row: (-round(row.fantasy_ppg, 9), row.gsis_id)
        )
        for seat, baseline_team in _simulate_snake_draft(
            by_points, by_value, None
        ).items():
            value_team = _simulate_snake_draft(by_points, by_value, seat)[seat]
            totals = [
                float(
                    sum(
                        ppg.get((league_id, season + 1, r.gsis_id, r.position), 0)
                        for r in team
                    )
                )
                for team in (value_team, baseline_team)
            ]
            rows.append(
                (league_id, season, seat, [row.gsis_id for row in value_team], *totals)
            )
    return rows
