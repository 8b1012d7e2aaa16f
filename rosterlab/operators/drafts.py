"""Derive league draft state and market statistics from the draft event log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlab.functions.numbers import descending_sort_key, round_to_nine_decimals
from rosterlab.operators.joins import lookup
from rosterlab.operators.ranking import first, numbered, running
from rosterlab.operators.skew import spread_join
from rosterlab.operators.valuation import BOARD_ORDER, Valuation
from rosterlab.sources.scratch import materialize

PICK_KEY = ("league_id", "gsis_id")

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def moves(events: DataFrame) -> DataFrame:
    """Filter a batch or stream to player draft and undraft events, flagged by `is_draft`."""
    valid_events = events.filter(
        "gsis_id IS NOT NULL AND action IN ('draft', 'undraft')"
    )
    return valid_events.selectExpr("* EXCEPT (action)", "action = 'draft' AS is_draft")


def get_latest_draft_status(events: DataFrame) -> DataFrame:
    """Return the latest `drafted` status by `seq` per league and player in a batch or stream."""
    return (
        moves(events)
        .groupBy(*PICK_KEY)
        .agg(expr("max_by(is_draft, seq) AS drafted"), expr("max(seq) AS last_seq"))
    )


def get_drafted_players(events: DataFrame) -> DataFrame:
    """Return the `league_id` and `gsis_id` of all currently drafted players."""
    return get_latest_draft_status(events).filter("drafted").select(*PICK_KEY)


def aggregate_pick_state(events: DataFrame) -> DataFrame:
    """Return `get_latest_draft_status` rows with `pick_seq` and `pick_number` for drafted players.

    A pick is the first draft event after the player's last undraft, so repeats do not change it.
    """
    draft_events = moves(events).select(*PICK_KEY, "seq", "is_draft")
    latest_undrafts = (
        draft_events.filter("NOT is_draft")
        .groupBy(*PICK_KEY)
        .agg(expr("max(seq) AS undone_at"))
    )
    state = (
        lookup(draft_events, latest_undrafts, PICK_KEY, "left")
        .groupBy(*PICK_KEY)
        .agg(
            expr("max(seq) AS last_seq"),
            expr(
                "min(seq) FILTER (WHERE undone_at IS NULL OR seq > undone_at) AS pick_seq"
            ),
        )
    )
    pick_order = ["pick_seq IS NULL", "pick_seq", "gsis_id"]
    return numbered(
        state, ["league_id"], pick_order, "place", number_type="BIGINT"
    ).selectExpr(
        *PICK_KEY,
        "pick_seq IS NOT NULL AS drafted",
        "last_seq",
        "pick_seq",
        "IF(pick_seq IS NULL, NULL, place) AS pick_number",
    )


def get_active_picks(events: DataFrame) -> DataFrame:
    """Return the league, player, `pick_number` and `pick_seq` of every pick that was not undone."""
    return (
        aggregate_pick_state(events)
        .filter("drafted")
        .select(*PICK_KEY, "pick_number", "pick_seq")
    )


def compute_draft_positions(picks: DataFrame) -> DataFrame:
    """Compute each player's draft position statistics and draft rate among leagues with picks."""
    picks = materialize(picks)
    n_drafting_leagues = picks.filter("pick_number = 1").count()
    return picks.groupBy("gsis_id").agg(
        expr("count(*) AS n_leagues"),
        expr("avg(pick_number) AS avg_pick"),
        expr("min(pick_number) AS min_pick"),
        expr("max(pick_number) AS max_pick"),
        expr(f"try_divide(count(*), {n_drafting_leagues}) AS drafted_share"),
    )


def estimate_pick_percentiles(picks: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each player's pick number."""
    percentiles_expr = (
        f"percentile_approx(pick_number, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})"
    )
    return (
        picks.groupBy("gsis_id")
        .agg(expr("count(*) AS n_leagues"), expr(f"{percentiles_expr} AS p"))
        .selectExpr(
            "gsis_id",
            "n_leagues",
            "p[0] AS early_pick",
            "p[1] AS median_pick",
            "p[2] AS late_pick",
        )
    )


def estimate_player_reach(events: DataFrame, members: DataFrame) -> DataFrame:
    """Count the leagues that ever drafted each player and estimate their distinct users.

    Members are aggregated into one HyperLogLog sketch per league to avoid joining picks to members.
    """
    ever_drafted = moves(events).filter("is_draft").select(*PICK_KEY).distinct()
    member_sketches = members.groupBy("league_id").agg(
        expr(f"hll_sketch_agg(xxhash64(user_id), {_SKETCH_BITS}) AS users")
    )
    return (
        spread_join(ever_drafted, member_sketches, ["league_id"], ["gsis_id"], "left")
        .groupBy("gsis_id")
        .agg(
            expr("count(*) AS approx_leagues"),
            expr(
                "coalesce(hll_sketch_estimate(hll_union_agg(users, true)), 0) AS approx_users"
            ),
        )
    )


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count deduplicated draft and undraft events per player and UTC day in a batch or stream."""
    utc_day = (
        "date_from_unix_date(int(floor(unix_seconds(event_time) / 86400))) AS event_day"
    )
    return (
        moves(events)
        .dropDuplicates(["league_id", "seq"])
        .groupBy(expr(utc_day), "gsis_id")
        .agg(
            expr("count_if(is_draft) AS n_drafts"),
            expr("count_if(NOT is_draft) AS n_undrafts"),
        )
    )


def filter_available_players(ranked_board: DataFrame, drafted: DataFrame) -> DataFrame:
    """Remove `drafted` players from the board and rerank each position in `available_rank`."""
    available = ranked_board.join(drafted, list(PICK_KEY), "left_anti")
    return numbered(
        available, ["league_id", "position"], ["position_rank"], "available_rank"
    )


def grade_picks(picks: DataFrame, valuation: Valuation) -> DataFrame:
    """Compare each pick's value with that of the best player available at the time.

    An available player was drafted at that pick, later or never. The best one is therefore a
    running minimum of the sort key in reverse pick order, compared with the best undrafted player.
    """
    sort_struct = (
        f"struct({descending_sort_key('vor')} AS sort_key, gsis_id, position, vor)"
    )
    picks = materialize(
        valuation.leagues.join_to(picks, ["league_id"]).drop("rule_set")
    )
    drafted = picks.select(*PICK_KEY)
    pick_values = (
        valuation.board_rows_of(drafted)
        .groupBy(*PICK_KEY)
        .agg(expr("max(vor) AS vor"), expr(f"min({sort_struct}) AS own"))
    )
    best_undrafted = (
        valuation.best_left(drafted, 1)
        .groupBy("league_id")
        .agg(expr(f"min({sort_struct}) AS unpicked"))
    )
    with_running_best = running(
        picks.join(pick_values, list(PICK_KEY), "left"),
        ["league_id"],
        ["-pick_number"],
        {"picked_from_here": ("min", "own")},
    )
    pick_counts = picks.groupBy("league_id").count()
    return (
        spread_join(
            with_running_best,
            best_undrafted,
            ["league_id"],
            ["pick_number"],
            "left",
            pick_counts,
        )
        .selectExpr("*", "least(picked_from_here, unpicked) AS best")
        .selectExpr(
            "league_id",
            "pick_number",
            "(pick_number - 1) DIV league_size + 1 AS draft_round",
            "gsis_id",
            "vor",
            "best.gsis_id AS best_gsis_id",
            "best.vor AS best_vor",
            "pick_seq",
        )
    )


def grade_teams(graded_picks: DataFrame, pick_owners: DataFrame) -> DataFrame:
    """Rank each league's teams by average missed value, ignoring picks with a null `vor`.

    Picks with an unknown owner are excluded, but still make their player unavailable.
    """
    owners = pick_owners.filter("roster_id IS NOT NULL").withColumnRenamed(
        "seq", "pick_seq"
    )
    available_vor_expr = "coalesce(sum(best_vor) FILTER (WHERE vor IS NOT NULL), 0)"
    missed_vor_expr = "avg(IF(best_vor < vor, 0, best_vor - vor))"
    teams = (
        graded_picks.join(owners.distinct(), ["league_id", "pick_seq"])
        .groupBy("league_id", "roster_id")
        .agg(
            expr("count(*) AS n_picks"),
            expr("count(vor) AS n_valued"),
            expr(f"{round_to_nine_decimals('coalesce(sum(vor), 0)')} AS taken_vor"),
            expr(f"{round_to_nine_decimals(available_vor_expr)} AS available_vor"),
            expr(f"{round_to_nine_decimals(missed_vor_expr)} AS missed_per_pick"),
        )
    )
    grade_order = ["missed_per_pick IS NULL", "missed_per_pick", "roster_id"]
    return numbered(teams, ["league_id"], grade_order, "grade_rank")


def compare_to_market(boards: DataFrame, market: DataFrame) -> DataFrame:
    """Compare each league's value rank with the `avg_pick` rank for players in `market`."""
    joined = boards.join(market, "gsis_id").select(
        "league_id", "gsis_id", "display_name", "position", "vor", "avg_pick"
    )
    deduplicated = first(joined, PICK_KEY, BOARD_ORDER)
    with_value_rank = numbered(deduplicated, ["league_id"], BOARD_ORDER, "value_rank")
    market_order = [round_to_nine_decimals("avg_pick"), "gsis_id"]
    with_market_rank = numbered(
        with_value_rank, ["league_id"], market_order, "market_rank"
    )
    return with_market_rank.selectExpr("*", "market_rank - value_rank AS rank_gap")
