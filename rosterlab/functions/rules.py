"""The platform's scoring rules, and SQL that computes points as a weighted sum of statistics.

Weights have six decimals, so points are computed in integer millionths. A double represents these
exactly up to nine billion points: sums do not depend on row order, terms that cancel give exactly
0, equal means are equal doubles, and larger sums lose precision instead of overflowing.

Amounts and weights are non-null scalar columns, and two bitmasks track which amounts are unknown
and which rules have a non-zero weight. This keeps the generated code for each game and league to a
short, branch-free sum. With arrays or a conditional per term, it is too large for the JVM to
compile.
"""

from collections.abc import Collection, Iterable, Mapping

from rosterlab.functions.numbers import finite_or_null
from rosterlab.functions.text import to_sql_literals

MILLION = "1e6"

# Maps each platform rule key used in valuation to the statistic it scores.
SCORING_RULES = {
    "pass_yd": "passing_yards",
    "pass_td": "passing_tds",
    "pass_int": "passing_interceptions",
    "pass_2pt": "passing_2pt_conversions",
    "pass_att": "attempts",
    "pass_cmp": "completions",
    "pass_fd": "passing_first_downs",
    "pass_inc": "passing_inc",
    "pass_sack": "sacks_suffered",
    "bonus_pass_yd_300": "over_300_passing_yards",
    "bonus_pass_yd_400": "over_400_passing_yards",
    "bonus_pass_cmp_25": "over_25_completions",
    "rush_yd": "rushing_yards",
    "rush_td": "rushing_tds",
    "rush_2pt": "rushing_2pt_conversions",
    "rush_att": "carries",
    "rush_fd": "rushing_first_downs",
    "bonus_rush_yd_100": "over_100_rushing_yards",
    "bonus_rush_yd_200": "over_200_rushing_yards",
    "bonus_rush_att_20": "over_20_carries",
    "rec": "receptions",
    "rec_yd": "receiving_yards",
    "rec_td": "receiving_tds",
    "rec_2pt": "receiving_2pt_conversions",
    "rec_fd": "receiving_first_downs",
    "bonus_rec_wr": "wr_receptions",
    "bonus_rec_rb": "rb_receptions",
    "bonus_rec_te": "te_receptions",
    "fum_lost": "fumbles_lost",
}

# Platform rule keys that are accepted in a league's settings but excluded from valuation.
INACTIVE_RULES = (
    "pass_int_td",
    "pass_td_40p",
    "pass_td_50p",
    "pass_cmp_40p",
    "bonus_fd_qb",
    "bonus_fd_rb",
    "rec_td_40p",
    "rec_td_50p",
    "rec_40p",
    "rec_0_4",
    "rec_5_9",
    "rec_10_19",
    "rec_20_29",
    "rec_30_39",
    "bonus_rec_yd_100",
    "bonus_rec_yd_200",
    "bonus_rush_rec_yd_100",
    "bonus_rush_rec_yd_200",
    "bonus_fd_wr",
    "bonus_fd_te",
    "fum",
    "fum_rec",
    "fum_rec_td",
    "fum_ret_yd",
)

KNOWN_RULES = (*SCORING_RULES, *INACTIVE_RULES)


def clean_weight(expr: str) -> str:
    """Return SQL that rounds a weight to six decimals, defaulting to 0 if null or non-finite."""
    return f"coalesce(round({finite_or_null(expr)}, 6), 0D)"


def rule_weight(rule: str) -> str:
    """Return SQL that looks up the weight for the key expression `rule` in `scoring_settings`."""
    return clean_weight(f"try_element_at(scoring_settings, {rule})")


def weight_vector(rules: Iterable[str]) -> str:
    """Return SQL for an array of the weights of `rules`, in millionths of a point."""
    return f"transform(array({to_sql_literals(rules)}), rule -> rint({rule_weight('rule')} * {MILLION}))"


def weight_columns(rules: Iterable[str], vector: str) -> list[str]:
    """Expand a `weight_vector` into a `w_` column per rule and a `paid` mask of non-zero rules."""
    weights = {rule: f"get({vector}, {index})" for index, rule in enumerate(rules)}
    nonzero_mask = " | ".join(
        f"IF({weight} != 0, {_rule_bitmask(rule)}L, 0L)"
        for rule, weight in weights.items()
    )
    columns = [
        f"coalesce({weight}, 0D) AS w_{rule}" for rule, weight in weights.items()
    ]
    return [*columns, f"{nonzero_mask} AS paid"]


def amount_columns(amounts: Mapping[str, str]) -> list[str]:
    """Return an amount column per rule (0 if null) and an `unknown` bitmask of the null amounts."""
    null_mask = " | ".join(
        f"IF(({amount}) IS NULL, {_rule_bitmask(rule)}L, 0L)"
        for rule, amount in amounts.items()
    )
    columns = [
        f"double(coalesce({amount}, 0)) AS {rule}" for rule, amount in amounts.items()
    ]
    return [*columns, f"{null_mask} AS unknown"]


def all_amounts_known(rules: Iterable[str], prefix: str = "") -> str:
    """Return a SQL predicate checking that each of `rules` has a known amount or a zero weight.

    Here and in `sum_known_points`, `prefix` qualifies `amount_columns` nested in a struct.
    """
    return f"{prefix}unknown & paid & {sum(map(_rule_bitmask, rules))}L = 0"


def sum_known_points(rules: Iterable[str], prefix: str = "") -> str:
    """Return SQL that sums `amount_columns` times `weight_columns`, in millionths of a point.

    Unknown amounts contribute 0.
    """
    return " + ".join(f"w_{rule} * {prefix}{rule}" for rule in rules)


def weighted_sum(rules: Collection[str]) -> str:
    """Return SQL that evaluates to `sum_known_points` if `all_amounts_known`, otherwise null."""
    return f"IF({all_amounts_known(rules)}, {sum_known_points(rules)}, NULL)"


def _rule_bitmask(rule: str) -> int:
    return 1 << KNOWN_RULES.index(rule)
