"""Per-game statistics: raw feed columns and the statistics derived from them."""

import re
from collections.abc import Collection

# Columns of the weekly feed, in source order.
RAW_STATISTICS = (
    "passing_yards",
    "passing_tds",
    "passing_interceptions",
    "passing_2pt_conversions",
    "attempts",
    "completions",
    "passing_first_downs",
    "sacks_suffered",
    "rushing_yards",
    "rushing_tds",
    "rushing_2pt_conversions",
    "carries",
    "rushing_first_downs",
    "rushing_fumbles_lost",
    "receiving_fumbles_lost",
    "sack_fumbles_lost",
    "receptions",
    "targets",
    "receiving_yards",
    "receiving_tds",
    "receiving_2pt_conversions",
    "receiving_first_downs",
)


def threshold_indicator(statistic: str, threshold: int) -> str:
    """Return SQL that evaluates to 1 if `statistic` reaches `threshold`, or 0 if lower or null."""
    return f"IF({statistic} >= {threshold}, 1, 0)"


def statistic_for_position(position: str, statistic: str) -> str:
    """Return SQL that evaluates to `statistic` for games played at `position`, otherwise 0."""
    return f"IF(position = '{position}', {statistic}, 0)"


# Statistics that scoring rules need but the feed does not provide, plus the workload metric.
DERIVED_STATISTICS = {
    "passing_inc": "attempts - completions",
    "over_300_passing_yards": threshold_indicator("passing_yards", 300),
    "over_400_passing_yards": threshold_indicator("passing_yards", 400),
    "over_25_completions": threshold_indicator("completions", 25),
    "over_100_rushing_yards": threshold_indicator("rushing_yards", 100),
    "over_200_rushing_yards": threshold_indicator("rushing_yards", 200),
    "over_20_carries": threshold_indicator("carries", 20),
    "te_receptions": statistic_for_position("TE", "receptions"),
    "wr_receptions": statistic_for_position("WR", "receptions"),
    "rb_receptions": statistic_for_position("RB", "receptions"),
    "fumbles_lost": "rushing_fumbles_lost + receiving_fumbles_lost + sack_fumbles_lost",
    "opportunities": "targets + carries",
}


def get_unavailable_statistics(missing: Collection[str]) -> list[str]:
    """Return the `missing` raw statistics and the derived statistics that depend on them."""
    dependencies = {
        name: set(re.findall(r"\w+", formula))
        for name, formula in DERIVED_STATISTICS.items()
    }
    return [
        *missing,
        *(
            name
            for name, inputs in dependencies.items()
            if not inputs.isdisjoint(missing)
        ),
    ]
