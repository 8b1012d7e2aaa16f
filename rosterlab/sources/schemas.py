"""Fixed schemas for all input tables, mapping column names to Spark SQL types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from rosterlab.functions.statistics import RAW_STATISTICS

FEED_SCHEMAS = {
    "weekly_stats": {
        "player_id": "STRING",
        "season": "INT",
        "week": "INT",
        "season_type": "STRING",
        "position": "STRING",
        "team": "STRING",
        "opponent_team": "STRING",
        **dict.fromkeys(RAW_STATISTICS, "INT"),
        "loaded_at": "TIMESTAMP",
    },
    "player_ids": {
        "gsis_id": "STRING",
        "sleeper_id": "STRING",
        "pfr_id": "STRING",
        "team": "STRING",
        "position": "STRING",
        "age": "DOUBLE",
        "height": "INT",
        "weight": "INT",
        "draft_year": "INT",
    },
    "players": {
        "gsis_id": "STRING",
        "display_name": "STRING",
        "rookie_season": "INT",
        "last_season": "INT",
    },
    "snap_counts": {
        "pfr_player_id": "STRING",
        "season": "INT",
        "week": "INT",
        "game_type": "STRING",
        "offense_pct": "DOUBLE",
    },
    "play_by_play": {
        "game_id": "STRING",
        "play_id": "BIGINT",
        "season": "INT",
        "week": "INT",
        "season_type": "STRING",
        "posteam": "STRING",
        "play_type": "STRING",
        "passer_player_id": "STRING",
        "receiver_player_id": "STRING",
        "rusher_player_id": "STRING",
        "complete_pass": "INT",
        "yards_gained": "INT",
        "touchdown": "INT",
    },
    "completed_passes": {
        "pass_id": "BIGINT",
        "season": "INT",
        "week": "INT",
        "season_type": "STRING",
        "passer_player_id": "STRING",
        "receiver_player_id": "STRING",
        "yards_gained": "INT",
        "touchdown": "INT",
    },
    "turnover_plays": {
        "turnover_id": "BIGINT",
        "season": "INT",
        "week": "INT",
        "season_type": "STRING",
        "kind": "STRING",
        "player_id": "STRING",
        "recovered_by": "STRING",
        "return_yards": "INT",
        "touchdown": "INT",
    },
    "leagues": {
        "league_id": "STRING",
        "name": "STRING",
        "season": "STRING",
        "sport": "STRING",
        "total_rosters": "INT",
        "roster_positions": "ARRAY<STRING>",
        "scoring_settings": "MAP<STRING, DOUBLE>",
    },
    "user_accounts": {
        "user_id": "STRING",
        "username": "STRING",
        "display_name": "STRING",
    },
    "league_members": {
        "league_id": "STRING",
        "user_id": "STRING",
        "display_name": "STRING",
        "metadata": "STRUCT<team_name: STRING>",
    },
    "board_requests": {
        "request_id": "BIGINT",
        "username": "STRING",
        "season": "STRING",
        "league_id": "STRING",
    },
    "api_responses": {
        "response_id": "BIGINT",
        "league_id": "STRING",
        "endpoint": "STRING",
        "fetched_at": "TIMESTAMP",
        "http_status": "INT",
        "body": "STRING",
    },
    "draft_events": {
        "league_id": "STRING",
        "seq": "BIGINT",
        "gsis_id": "STRING",
        "action": "STRING",
        "event_time": "TIMESTAMP",
    },
    "pick_owners": {"league_id": "STRING", "seq": "BIGINT", "roster_id": "BIGINT"},
    "session_commands": {
        "session_id": "BIGINT",
        "seq": "BIGINT",
        "league_id": "STRING",
        "issued_at": "TIMESTAMP",
        "command": "STRING",
        "name_text": "STRING",
        "position": "STRING",
        "top_n": "INT",
        "sort_by": "STRING",
        "show_drafted": "BOOLEAN",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError listing any required columns missing from `df`."""
    present_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in present_cols]
    if missing_cols:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing_cols)}")
