"""SQL expressions that compare and round doubles so floating-point noise cannot affect results."""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of `expr` with null."""
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def round_to_nine_decimals(expr: str) -> str:
    """Return SQL that rounds `expr` to nine decimals. Adding zero normalizes -0.0 to 0.0."""
    return f"(rint(({expr}) * 1e9) / 1e9 + 0D)"


def descending_sort_key(expr: str) -> str:
    """Return an ascending sort key that puts high values first, comparing to nine decimals."""
    return f"-rint(({expr}) * 1e9)"
