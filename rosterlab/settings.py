"""Configuration for valuation, training and the draft board."""

from collections.abc import Iterable
from dataclasses import dataclass

# Positions included in the valuation.
POSITIONS = ("QB", "RB", "WR", "TE")

# Boom model features, in coefficient order.
FEATURES = (
    "previous_season_vor",
    "td_per_game",
    "yox",
    "offensive_snap_share",
    "efficiency",
)

# A single season, multiple seasons, or None for all seasons.
Seasons = int | Iterable[int] | None


def normalize_seasons(seasons: int | Iterable[int]) -> list[int]:
    """Return one or more seasons as a sorted, deduplicated list."""
    normalized = (
        [seasons] if isinstance(seasons, int) else sorted({int(s) for s in seasons})
    )
    if not normalized:
        raise ValueError("at least one season is needed")
    return normalized


@dataclass(frozen=True)
class Settings:
    """Valuation and training settings for a run.

    Attributes:
        season: Completed season used to value players.
        history: Historical seasons used to train models.
        holdout_season: The transition from this season to the next is excluded from training.
        sport: Sport to process. Leagues of any other sport are excluded.
        league_season: Season being drafted, in the platform's format.
        active_after: Player metadata covers players last active after this season.
        min_games: Minimum scored games in a season for a player to be valued.
        min_training_games: Minimum scored games in each of a training example's two seasons.
        modelled_positions: Positions that get a boom model. Tight ends boom too rarely to model.
        boom_margin: A boom is a gain in value of more than this many points per game.
        upside_weight: Fraction of the replacement level added to a value at boom probability 1.
        cliff_depth: Number of top ranks per position to search for a cliff.
        board_size: Number of players on a live board, and the default limit for board queries.
    """

    season: int = 2025
    history: tuple[int, ...] = tuple(range(2019, 2026))
    holdout_season: int = 2024
    sport: str = "nfl"
    league_season: str = "2026"
    active_after: int = 2023
    min_games: int = 2
    min_training_games: int = 6
    modelled_positions: tuple[str, ...] = ("QB", "RB", "WR")
    boom_margin: float = 3.0
    upside_weight: float = 0.15
    cliff_depth: int = 30
    board_size: int = 15

    @property
    def seasons(self) -> list[int]:
        """All seasons required to build a board with boom probabilities."""
        return normalize_seasons([*self.history, self.season])

    def __post_init__(self) -> None:
        last_season = normalize_seasons(self.history)[-1]
        if last_season > self.holdout_season + 1:
            raise ValueError(
                f"history runs to {last_season}, past the held-out seasons {self.holdout_season} and "
                f"{self.holdout_season + 1}: models would train on what comes after their test"
            )
        if not self.modelled_positions or not set(self.modelled_positions) <= set(
            POSITIONS
        ):
            raise ValueError(f"modelled_positions must be some of {POSITIONS}")
        for name in ("min_games", "min_training_games", "cliff_depth", "board_size"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")


DEFAULTS = Settings()
