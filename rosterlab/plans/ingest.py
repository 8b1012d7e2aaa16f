"""Jobs that ingest, validate and merge raw feed deliveries."""

from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rosterlab.operators import responses
from rosterlab.operators.games import get_latest_lines
from rosterlab.reporting import report
from rosterlab.session import get_max_task_rows, choose_partition_count
from rosterlab.settings import DEFAULTS, normalize_seasons
from rosterlab.sources.feeds import CURRENT_STATS, DataDir, Feeds, filter_seasons
from rosterlab.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from rosterlab.sources.stored import KeyedTable, StoredTable, replace_tables

_WEEK_KEY = ("season", "week")
_LINE_ORDER = (*_WEEK_KEY, "player_id", "team")

# Hash buckets per week. A bucket's row count is an upper bound on the copies of any line in it.
_N_BATCHES = 64


def weekly_stats_extract(
    spark: SparkSession,
    data_dir: DataDir,
    seasons: int | Iterable[int] = DEFAULTS.history,
    output: str | None = None,
) -> DataFrame:
    """Load the raw weekly stats for `seasons` into a table partitioned by season.

    Rows are written unchanged. A rerun overwrites only the given seasons' partitions.
    """
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/weekly_stats")
    return _land_feed(
        Feeds(spark, data_dir)["weekly_stats"], normalize_seasons(seasons), table
    )


def snap_counts_extract(
    spark: SparkSession,
    data_dir: DataDir,
    seasons: int | Iterable[int] = DEFAULTS.history,
    output: str | None = None,
) -> DataFrame:
    """Load the raw snap counts for `seasons` into a table partitioned by season."""
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/snap_counts")
    return _land_feed(
        Feeds(spark, data_dir)["snap_counts"], normalize_seasons(seasons), table
    )


def play_by_play_extract(
    spark: SparkSession,
    data_dir: DataDir,
    seasons: int | Iterable[int] = DEFAULTS.history,
    output: str | None = None,
) -> DataFrame:
    """Load raw plays for `seasons`, with all source columns, into a table partitioned by season."""
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/play_by_play")
    plays = Feeds(spark, data_dir).with_all_columns("play_by_play")
    return _land_feed(plays, normalize_seasons(seasons), table)


def _land_feed(feed: DataFrame, seasons: list[int], table: StoredTable) -> DataFrame:
    table.replace_partitions(filter_seasons(feed, seasons), ["season"], zip(seasons))
    return table.read()


def merge_delivery(delivery: DataFrame, output: str) -> DataFrame:
    """Upsert a delivery of weekly stats into the current table in `output` and return the table.

    Only changed week partitions are rewritten: a week is skipped if its fingerprint matches its
    previous delivery. Lines with a null player ID go to a quarantine table. The merge is atomic
    and idempotent.
    """
    spark = delivery.sparkSession
    table = StoredTable(spark, f"{output}/{CURRENT_STATS}")
    quarantine = KeyedTable(spark, f"{output}/quarantined_stats", delivery.columns)
    merged_weeks = KeyedTable(
        spark, f"{output}/{CURRENT_STATS}/merged_weeks", _WEEK_KEY
    )

    # Compute weekly fingerprints and find distinct lines with a null player ID in a single pass.
    invalid_row = when(isnull("player_id"), struct(*delivery.columns)).alias("stray")
    buckets = delivery.groupBy(
        *_WEEK_KEY, invalid_row, pmod(xxhash64("player_id", "team"), _N_BATCHES)
    ).agg(compute_checksum(delivery).alias("hashes"), expr("count(*) AS n_lines"))
    agg_exprs = (
        "CAST(sum(hashes) AS DECIMAL(30)) AS fingerprint",
        "max(n_lines) AS largest_lot",
    )
    summary, (max_bucket_rows,) = materialize_with_metrics(
        buckets.groupBy(*_WEEK_KEY, "stray").agg(*map(expr, agg_exprs)),
        "coalesce(max(largest_lot), 0)",
    )
    quarantine.upsert(summary.filter("stray IS NOT NULL").select("stray.*"))
    changed_weeks = summary.filter("stray IS NULL").select(*_WEEK_KEY, "fingerprint")
    if merged_weeks.exists():
        changed_weeks = changed_weeks.join(
            merged_weeks.read(), changed_weeks.columns, "left_anti"
        )
    weeks = changed_weeks.select(*_WEEK_KEY).collect()

    # Deduplicate first if key skew could overload a task, at the cost of a second shuffle.
    lines = (
        get_latest_lines(delivery)
        if max_bucket_rows > get_max_task_rows(spark)
        else delivery
    )
    lines = (lines.unionByName(table.read()) if table.exists() else lines).filter(
        _week_filter_expr(weeks)
    )
    # A single shuffle and sort both co-locates each line's versions and clusters the files by week.
    partitioned = lines.repartitionByRange(
        choose_partition_count(spark, lines.count()), *_LINE_ORDER
    )
    table.replace_partitions(
        get_latest_lines(partitioned, _LINE_ORDER), _WEEK_KEY, weeks
    )
    merged_weeks.upsert(changed_weeks)
    return table.read()


def compute_checksum(df: DataFrame) -> Column:
    """Return the sum of the row hashes. Null flags are hashed too, as Spark's hashes skip nulls.

    The high and low 32 bits are summed separately, since longs add much faster than wide decimals.
    """
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    high = F.sum(shiftright(row_hash, 32))
    low = F.sum(row_hash.bitwiseAND(2**32 - 1))
    return (high.cast("decimal(20)") * 2**32 + low).cast("decimal(30)")


def _week_filter_expr(weeks: list[Row]) -> str:
    """Build a filter on `weeks` that supports Parquet predicate pushdown and partition pruning."""
    by_season = groupby(sorted(weeks), lambda row: row.season)
    week_lists = {
        season: ", ".join(str(row.week) for row in rows) for season, rows in by_season
    }
    return " OR ".join(
        ["false", *(f"season = {s} AND week IN ({w})" for s, w in week_lists.items())]
    )


def weekly_stats_upsert(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Upsert the weekly feed into the current table, applying corrections and removing duplicates.

    The feed is split by delivery time into `n_deliveries` batches, which are applied in order.
    """
    folder = resolve_output_folder(spark, output)
    deliveries = _split_by_delivery_time(
        Feeds(spark, data_dir)["weekly_stats"], n_deliveries
    )
    return [merge_delivery(delivery, folder) for delivery in deliveries][-1]


def _split_by_delivery_time(feed: DataFrame, n_intervals: int) -> Iterator[DataFrame]:
    earliest, latest = feed.selectExpr(
        "coalesce(unix_micros(min(loaded_at)), 0)",
        "coalesce(unix_micros(max(loaded_at)), 0)",
    ).first()
    interval_micros = (latest - earliest) // n_intervals + 1
    for start in range(earliest, latest + 1, interval_micros):
        since = f"timestamp_micros({start})"
        until = f"timestamp_micros({start + interval_micros})"
        yield feed.filter(f"loaded_at >= {since} AND loaded_at < {until}")


def response_validation(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Validate the platform's raw JSON responses and return a verdict for each.

    Accepted responses are stored as typed rows; rejected ones are quarantined with their raw body.
    """
    folder = resolve_output_folder(spark, output)
    validated = materialize(responses.validate(Feeds(spark, data_dir)["api_responses"]))
    replace_tables(folder, **split_responses_by_table(validated))
    verdict_counts = (
        responses.get_rejected_responses(validated).groupBy("verdict").count()
    )
    report("quarantined_by_verdict", verdict_counts, folder)
    return validated.select("response_id", "league_id", "endpoint", "verdict")


def split_responses_by_table(validated: DataFrame) -> dict[str, DataFrame]:
    """Split validated responses into DataFrames keyed by target table name."""
    return {
        "league_answers": responses.get_accepted_leagues(validated),
        "roster_answers": responses.get_accepted_rosters(validated),
        "quarantined_answers": responses.get_rejected_responses(validated),
    }


def merge_responses(
    snapshot: DataFrame, validated: DataFrame, output: str
) -> DataFrame:
    """Merge a snapshot and validated responses into the league table in `output` and return it."""
    table = StoredTable(snapshot.sparkSession, f"{output}/leagues")
    current = responses.prepare_league_snapshot(snapshot)
    if table.exists():
        fetched_leagues = table.read().filter("response_id IS NOT NULL")
        current = current.unionByName(
            fetched_leagues.withColumn("in_snapshot", lit(False))
        )
    table.replace(responses.merge_leagues(current, validated))
    return table.read()


def league_refresh_upsert(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Upsert the settings from each league's latest valid response into the stored league table.

    The table contains the snapshot's leagues and every league ever fetched successfully, with full
    scoring settings. A failed or stale response never overwrites a league, and the merge is
    atomic.
    """
    feeds = Feeds(spark, data_dir)
    validated = responses.validate(feeds["api_responses"].filter("endpoint = 'league'"))
    return merge_responses(
        feeds["leagues"], validated, resolve_output_folder(spark, output)
    ).selectExpr(
        "* EXCEPT (scoring_settings, fetched_at, response_id, in_snapshot)",
        "array_size(map_keys(scoring_settings)) AS n_settings",
        "try_element_at(scoring_settings, 'rec') AS rec_weight",
        "response_id",
        """CASE WHEN response_id IS NULL THEN 'snapshot'
                WHEN in_snapshot THEN 'updated'
                ELSE 'inserted' END AS origin""",
    )


def roster_players(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flatten each league's latest valid roster response into owners and their players."""
    roster_responses = Feeds(spark, data_dir)["api_responses"].filter(
        "endpoint = 'rosters'"
    )
    return responses.get_latest_roster_entries(responses.validate(roster_responses))
