"""Validate and parse the platform's raw JSON responses, and merge them into tables.

Bodies are parsed as VARIANT to preserve JSON types. Parsing with a schema would coerce the
number 12 to the string "12" and could not distinguish a missing key from a null.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlab.operators.ranking import first
from rosterlab.sources.schemas import FEED_SCHEMAS, to_ddl

LEAGUE_FIELDS = {
    name: data_type
    for name, data_type in FEED_SCHEMAS["leagues"].items()
    if name != "league_id"
}
_LEAGUE_SCHEMA = f"STRUCT<{to_ddl(LEAGUE_FIELDS)}>"
_ROSTERS_SCHEMA = (
    "ARRAY<STRUCT<roster_id BIGINT, owner_id STRING, players ARRAY<STRING>>>"
)

# Keys required to configure a league.
_REQUIRED_LEAGUE_KEYS = (
    "league_id",
    "name",
    "season",
    "total_rosters",
    "roster_positions",
    "scoring_settings",
)

# Builds a SQL predicate that checks a VARIANT is missing, null or of the expected JSON type.
_TypeCheck = Callable[[str], str]


def _make_scalar_check(type_pattern: str) -> _TypeCheck:
    return (
        lambda value: f"coalesce(schema_of_variant({value}) RLIKE '^(VOID|{type_pattern})', true)"
    )


def _make_integer_check(column_type: str) -> _TypeCheck:
    """Build a check for a JSON integer that fits in `column_type` without overflow."""
    return lambda value: (
        f"({_make_scalar_check('BIGINT')(value)}"
        f" AND try_cast({value} AS {column_type}) <=> try_cast({value} AS BIGINT))"
    )


def _make_collection_check(items_template: str, item_check: _TypeCheck) -> _TypeCheck:
    return lambda value: (
        f"({value} IS NULL OR is_variant_null({value})"
        f" OR coalesce(forall({items_template.format(value)}, item -> {item_check('item')}), false))"
    )


_AS_ARRAY = "try_cast({} AS ARRAY<VARIANT>)"
_AS_OBJECT = "try_cast({} AS MAP<STRING, VARIANT>)"
_TEXT = _make_scalar_check("STRING")
_NUMBER = _make_scalar_check("BIGINT|DECIMAL|DOUBLE")

_LEAGUE_TYPES = {
    "league_id": _TEXT,
    "name": _TEXT,
    "season": _TEXT,
    "sport": _TEXT,
    "total_rosters": _make_integer_check("INT"),
    "roster_positions": _make_collection_check(_AS_ARRAY, _TEXT),
    "scoring_settings": _make_collection_check(f"map_values({_AS_OBJECT})", _NUMBER),
}
_ROSTER_TYPES = {
    "roster_id": _make_integer_check("BIGINT"),
    "owner_id": _TEXT,
    "players": _make_collection_check(_AS_ARRAY, _TEXT),
}


def _field_expr(value: str, key: str) -> str:
    return f"variant_get({value}, '$.{key}')"


def _type_check_expr(value: str, type_checks: dict[str, _TypeCheck]) -> str:
    return " AND ".join(
        check(_field_expr(value, key)) for key, check in type_checks.items()
    )


def validate(responses: DataFrame) -> DataFrame:
    """Add each response's `verdict` and, if it is valid, its parsed `league` or `rosters` body."""
    # The parser ignores trailing content after the first value. Wrap the body in an array
    # that ends with the body's hash to verify that it contains exactly one JSON value.
    wrapped_expr = """try_parse_json(concat('[', body, ',"', md5(body), '"]'))"""
    is_single_value = "try_variant_get(wrapped, '$[1]', 'STRING') = md5(body)"
    rosters_expr = _AS_ARRAY.format("json")
    has_required_keys = " AND ".join(
        f"{_field_expr('json', key)} IS NOT NULL" for key in _REQUIRED_LEAGUE_KEYS
    )
    has_roster_id = "try_variant_get(roster, '$.roster_id', 'BIGINT') IS NOT NULL"
    verdict_expr = f"""
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
             WHEN endpoint NOT IN ('league', 'rosters') THEN 'unknown_endpoint'
             WHEN json IS NULL THEN 'bad_json'
             WHEN endpoint = 'league' THEN
                CASE WHEN {_AS_OBJECT.format("json")} IS NULL THEN 'wrong_shape'
                     WHEN {has_required_keys} AND {_type_check_expr("json", _LEAGUE_TYPES)} THEN 'ok'
                     ELSE 'bad_field' END
             WHEN coalesce(exists({rosters_expr}, item -> {_AS_OBJECT.format("item")} IS NULL), true)
                THEN 'wrong_shape'
             WHEN forall({rosters_expr}, roster -> {has_roster_id} AND {_type_check_expr("roster", _ROSTER_TYPES)})
                THEN 'ok'
             ELSE 'bad_field' END"""
    # Exploding a single-element array stops downstream filters from re-evaluating the expression.
    return (
        responses.selectExpr("*", f"explode(array({wrapped_expr})) AS wrapped")
        .selectExpr(
            "*", f"IF({is_single_value}, variant_get(wrapped, '$[0]'), NULL) AS json"
        )
        .selectExpr("*", f"explode(array({verdict_expr})) AS verdict")
        .selectExpr(
            "* EXCEPT (wrapped, json)",
            f"IF(verdict = 'ok', try_cast(json AS {_LEAGUE_SCHEMA}), NULL) AS league",
            f"IF(verdict = 'ok', try_cast(json AS {_ROSTERS_SCHEMA}), NULL) AS rosters",
        )
    )


def get_accepted_leagues(validated: DataFrame) -> DataFrame:
    """Return valid league responses as league table rows, with their fetch time and response ID."""
    return validated.filter("endpoint = 'league' AND verdict = 'ok'").select(
        "league_id", "league.*", "fetched_at", "response_id"
    )


def get_accepted_rosters(validated: DataFrame) -> DataFrame:
    """Return valid roster responses, each with its `rosters` array."""
    return validated.filter("endpoint = 'rosters' AND verdict = 'ok'").select(
        "league_id", "rosters", "fetched_at", "response_id"
    )


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return responses that failed validation, with their verdict and raw body."""
    return validated.filter("verdict != 'ok'").drop("league", "rosters")


def get_latest_roster_entries(validated: DataFrame) -> DataFrame:
    """Explode each league's latest valid rosters into entries. An empty roster gets slot 0."""
    newest_first = ["-unix_micros(fetched_at)", "~response_id"]
    return (
        first(get_accepted_rosters(validated), ["league_id"], newest_first)
        .selectExpr("league_id", "inline(rosters)")
        .selectExpr(
            "* EXCEPT (players)", "posexplode_outer(players) AS (place, sleeper_id)"
        )
        .selectExpr(
            "league_id",
            "roster_id",
            "owner_id",
            "coalesce(place + 1, 0) AS slot",
            "sleeper_id",
        )
    )


def prepare_league_snapshot(leagues: DataFrame) -> DataFrame:
    """Prepare a league snapshot for `merge_leagues`, marking it as older than any response."""
    return leagues.selectExpr(
        "*",
        "timestamp(NULL) AS fetched_at",
        "bigint(NULL) AS response_id",
        "true AS in_snapshot",
    )


def merge_leagues(current: DataFrame, validated: DataFrame) -> DataFrame:
    """Upsert valid responses into the league table. The latest version replaces the entire row."""
    version_cols = ", ".join([*LEAGUE_FIELDS, "fetched_at", "response_id"])
    return (
        current.unionByName(
            get_accepted_leagues(validated).selectExpr("*", "false AS in_snapshot")
        )
        .groupBy("league_id")
        .agg(
            expr(
                f"max_by(struct({version_cols}), struct(fetched_at, response_id)) AS newest"
            ),
            expr("any(in_snapshot) AS in_snapshot"),
        )
        .select("league_id", "newest.*", "in_snapshot")
    )
