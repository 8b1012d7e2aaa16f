"""Incremental refresh of a recurring job's stored tables, processing only new data."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.operators import responses
from rosterlab.plans import ingest
from rosterlab.reporting import report
from rosterlab.session import run_concurrently
from rosterlab.sources.deliveries import DeliveryTracker
from rosterlab.sources.feeds import CURRENT_STATS, Feeds, filter_seasons
from rosterlab.sources.files import StateMarker
from rosterlab.sources.scratch import materialize
from rosterlab.sources.stored import KeyedTable, StoredTable

# Stored tables that are read in place of the raw feeds.
TABLES = (CURRENT_STATS, "leagues", "snap_counts")


def refresh_tables(feeds: Feeds, seasons: Sequence[int], output: str) -> None:
    """Ingest new feed files into the `TABLES` in `output`, limiting snap counts to `seasons`."""
    run_concurrently(
        feeds.spark,
        partial(refresh_lines, feeds, output),
        partial(refresh_leagues, feeds, output),
        partial(refresh_seasons, feeds, "snap_counts", seasons, output),
    )


def refresh_lines(feeds: Feeds, output: str) -> None:
    """Upsert the weekly stat lines from new files using `ingest.merge_delivery`."""
    tracker = DeliveryTracker(feeds, "weekly_stats", f"{output}/{CURRENT_STATS}")
    tracker.take(lambda lines: ingest.merge_delivery(lines.drop("file"), output))
    if not StoredTable(feeds.spark, f"{output}/{CURRENT_STATS}").exists():
        ingest.merge_delivery(feeds["weekly_stats"], output)


def refresh_leagues(feeds: Feeds, output: str) -> None:
    """Parse each new response once, store it as accepted or quarantined, and update the leagues."""
    spark = feeds.spark

    def get_response_table(name: str) -> KeyedTable:
        return KeyedTable(spark, f"{output}/{name}", ["response_id"])

    def process_delivery(delivery: DataFrame) -> None:
        validated = materialize(responses.validate(delivery.drop("file")))
        responses_by_table = ingest.split_responses_by_table(validated).items()
        run_concurrently(
            spark,
            partial(ingest.merge_responses, feeds["leagues"], validated, output),
            *(
                partial(get_response_table(name).upsert, df)
                for name, df in responses_by_table
            ),
        )
        verdict_counts = (
            get_response_table("quarantined_answers").read().groupBy("verdict").count()
        )
        report("quarantined_by_verdict", verdict_counts, output)

    if not DeliveryTracker(feeds, "api_responses", f"{output}/leagues").take(
        process_delivery
    ):
        empty_responses = responses.validate(feeds["api_responses"].limit(0))
        ingest.merge_responses(feeds["leagues"], empty_responses, output)


def refresh_seasons(
    feeds: Feeds, name: str, seasons: Sequence[int], output: str
) -> None:
    """Sync the stored table `name` with its feed for `seasons`, rewriting only changed partitions.

    Each file is read once to compute a checksum per season. A season's fingerprint is the sum of
    its file checksums, so it reflects added, deleted and rewritten files.
    """
    spark = feeds.spark
    tracker = DeliveryTracker(feeds, name, f"{output}/{name}")
    table = StoredTable(spark, f"{output}/{name}")
    file_checksums = KeyedTable(spark, f"{output}/{name}/file_sums", ["file", "season"])
    marker = StateMarker(spark, f"{output}/{name}/_landed")

    def upsert_checksums(df: DataFrame) -> None:
        checksum = ingest.compute_checksum(df.drop("file")).alias("hashes")
        file_checksums.upsert(df.groupBy("file", "season").agg(checksum))

    def get_partition_states(fingerprints: dict[int, int]) -> dict[str, list]:
        """Pair fingerprints with partition versions so another job's rewrite invalidates them."""
        folders = table.live_folders() if table.exists() else []
        versions = {
            folder.rpartition("=")[2]: folder.split("/")[-2] for folder in folders
        }
        return {str(s): [fingerprints.get(s), versions.get(str(s))] for s in seasons}

    tracker.take(upsert_checksums)
    season_fingerprints = {}
    if file_checksums.exists():
        current_checksums = filter_seasons(file_checksums.read(), seasons).join(
            tracker.files, "file", "left_semi"
        )
        season_fingerprints = {
            s: int(total)
            for s, total in current_checksums.groupBy("season").sum("hashes").collect()
        }
    saved_states = json.loads(marker.read() or "{}")
    stale_seasons = [
        int(s)
        for s, state in get_partition_states(season_fingerprints).items()
        if saved_states.get(s) != state
    ]
    if stale_seasons:
        table.replace_partitions(
            filter_seasons(feeds[name], stale_seasons), ["season"], zip(stale_seasons)
        )
        marker.write(
            json.dumps(saved_states | get_partition_states(season_fingerprints))
        )
