"""Account and membership operators: resolve board requests and the leagues each user can access."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rosterlab.operators.graph import compute_group_distances
from rosterlab.operators.skew import spread_join
from rosterlab.sources.scratch import materialize

NO_TEAM_NAME = "(no team name set)"


def find_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `user_id` by case-insensitive username lookup, using the lowest ID if several match."""
    normalized_requests = requests.selectExpr("*", "lower(username) AS login")
    logins = (
        accounts.selectExpr("user_id", "lower(username) AS login")
        .join(normalized_requests, "login", "left_semi")
        .groupBy("login")
        .agg(expr("min(user_id) AS user_id"))
    )
    return normalized_requests.join(logins, "login", "left").drop("login")


def request_status(
    requests: DataFrame,
    accounts: DataFrame,
    members: DataFrame,
    validated_leagues: DataFrame,
) -> DataFrame:
    """Validate each request's user, league and membership; `status` reports the first failure."""
    leagues = (
        validated_leagues.filter("reason IS DISTINCT FROM 'other_sport'")
        .join(requests, "league_id", "left_semi")
        .selectExpr("league_id", "season", "reason IS NULL AS is_usable")
    )
    memberships = (
        members.join(requests, "league_id", "left_semi")
        .selectExpr("league_id", "user_id", "true AS is_member")
        .distinct()
    )
    return (
        find_accounts(requests, accounts)
        .join(leagues, ["league_id", "season"], "left")
        .join(memberships, ["league_id", "user_id"], "left")
        .selectExpr(
            "request_id",
            "user_id",
            "league_id",
            """CASE WHEN user_id IS NULL THEN 'unknown_user'
                    WHEN is_usable IS NULL THEN 'league_not_found'
                    WHEN is_member IS NULL THEN 'not_member'
                    WHEN NOT is_usable THEN 'unusable_league'
                    ELSE 'ok' END AS status""",
        )
    )


def get_user_leagues(
    accounts: DataFrame, members: DataFrame, leagues: DataFrame, sport: str, season: str
) -> DataFrame:
    """Return one row per account and league for a sport and season, with membership counts."""
    season_leagues = (
        leagues.filter((col("sport") == sport) & (col("season") == season))
        .selectExpr(
            "league_id",
            "name AS league_name",
            "total_rosters AS league_size",
            "roster_positions",
        )
        .dropDuplicates(["league_id"])
    )
    memberships = materialize(
        _get_distinct_memberships(
            members.join(season_leagues, "league_id", "left_semi")
        )
    )
    counts_by_user, counts_by_league = (
        memberships.groupBy(key).count() for key in ("user_id", "league_id")
    )
    leagues_with_counts = season_leagues.join(
        counts_by_league.withColumnRenamed("count", "n_members"), "league_id"
    )
    accounts_with_counts = accounts.join(
        counts_by_user.withColumnRenamed("count", "n_user_leagues"), "user_id"
    )
    league_members = spread_join(
        memberships,
        leagues_with_counts,
        ["league_id"],
        ["user_id"],
        counts=counts_by_league,
    )
    return spread_join(
        league_members,
        accounts_with_counts,
        ["user_id"],
        ["league_id"],
        counts=counts_by_user,
    ).select(*accounts.columns, *season_leagues.columns, "n_members", "n_user_leagues")


def get_team_names(members: DataFrame) -> DataFrame:
    """Return the distinct members of each league with their team names."""
    return members.selectExpr(
        "league_id",
        "user_id",
        "display_name",
        f"coalesce(metadata.team_name, '{NO_TEAM_NAME}') AS team_name",
    ).distinct()


def find_reachable_leagues(members: DataFrame, users: DataFrame) -> DataFrame:
    """Return leagues reachable from `users` via shared members, with `hops` and `n_members`."""
    memberships = materialize(_get_distinct_memberships(members))
    league_distances = compute_group_distances(
        memberships, users, "league_id", "user_id"
    )
    return league_distances.join(_count_members(memberships), "league_id")


def _get_distinct_memberships(members: DataFrame) -> DataFrame:
    return members.select("league_id", "user_id").distinct()


def _count_members(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("league_id").agg(expr("count(*) AS n_members"))
