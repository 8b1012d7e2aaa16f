"""Compute expected results for a data directory by running the library's SQL definitions in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from rosterlab.plans import definitions
from tests import brute_force


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance=2e-9
):
    """Assert that two multisets of rows are equal, comparing floats within `tolerance`."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected)
    float_mask = [
        any(isinstance(v, float) for v in column) for column in zip(*actual, *expected)
    ]
    column_order = sorted(range(len(float_mask)), key=float_mask.__getitem__)

    def sort_key(row: tuple) -> list:
        return [
            (row[i] is None, (row[i] or 0) if float_mask[i] else str(row[i]))
            for i in column_order
        ]

    def values_match(left, right, is_float: bool) -> bool:
        if is_float and None not in (left, right):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=1e-12, abs_tol=tolerance
            )
        return left == right

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        rows_match = left == right or (
            len(left) == len(right) and all(map(values_match, left, right, float_mask))
        )
        assert rows_match, f"{left} != {right}"


class Expected:
    """Lazily build and cache the expected result of each SQL definition."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self._db = duckdb.connect(config={"threads": 4})
        self._sql = definitions.load_statements()
        self._built: set[str] = set()
        for path in Path(data_dir).glob("*.parquet"):
            self._db.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")

    def replace_input(self, name: str, table: pa.Table) -> None:
        self._db.execute(f"DROP VIEW {name}")
        self._db.register(name, table)

    def refreshed(self) -> "Expected":
        """Return a new instance that uses corrected statistics and each league's latest settings."""
        merged = Expected(self.data_dir)
        merged.replace_input("weekly_stats", self.table("weekly_stats_upsert"))
        merged.replace_input("leagues", self.table("refreshed_leagues"))
        return merged

    def table(self, name: str) -> pa.Table:
        self._build(name)
        return self._db.sql(f"SELECT * FROM {name}").to_arrow_table()

    def frame(self, name: str) -> pd.DataFrame:
        return self.table(name).to_pandas()

    def _build(self, name: str) -> None:
        if name in self._built:
            return
        if name == "boom_models":
            self._fit_models()
        elif name in self._sql:
            for dependency in definitions.resolve_dependencies(name):
                self._build(dependency)
            if not definitions.is_standalone(name):
                self._build("boom_models")
            self._db.execute(f"CREATE TABLE {name} AS {self._sql[name]}")
        self._built.add(name)

    def _fit_models(self) -> None:
        coefficients = ", ".join(f"coef_{name} DOUBLE" for name in brute_force.FEATURES)
        columns = f"league_id TEXT, position TEXT, n_train BIGINT, intercept DOUBLE, {coefficients}"
        self._db.execute(f"CREATE TABLE boom_models ({columns})")
        for row in brute_force.boom_models(self.frame("training_table")):
            self._db.execute(
                f"INSERT INTO boom_models VALUES ({', '.join('?' * len(row))})", row
            )
