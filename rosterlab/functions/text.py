"""Text expressions for name search."""

from collections.abc import Iterable


def to_sql_literals(constants: Iterable[str]) -> str:
    """Format internal constants as comma-separated SQL string literals, without escaping."""
    return ", ".join(f"'{constant}'" for constant in constants)


def search_text(query: str) -> str:
    """Return SQL that lowercases and trims `query` and collapses whitespace; null if blank."""
    return rf"nullif(lower(trim(regexp_replace({query}, r'(?U)\s+', ' '))), '')"


def grams(text: str, n: str) -> str:
    """Return SQL for the distinct character n-grams of `text`, which must be at least `n` long."""
    starts = f"sequence(1, length({text}) - {n} + 1)"
    return (
        f"array_distinct(transform({starts}, start -> substring({text}, start, {n})))"
    )
