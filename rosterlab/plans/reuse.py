"""Caching of expensive intermediate results across job runs.

Each cached result has a state marker that records its inputs. The marker is invalidated before the
result is overwritten and rewritten afterwards, so an interrupted job never leaves a stale result
marked as current.
"""

import json

from pyspark.sql import DataFrame

from rosterlab.operators.joins import Dimension
from rosterlab.operators.valuation import Valuation
from rosterlab.plans.run import Run
from rosterlab.settings import Seasons, normalize_seasons
from rosterlab.sources.feeds import filter_seasons
from rosterlab.sources.files import StateMarker
from rosterlab.sources.stored import StoredTable, replace_tables


class IncrementalRun(Run):
    """A run over the job's own stored feeds that reads only the changed season partitions.

    A new week rescans one season's stat lines; a new league, request or crosswalk rescans none.
    """

    def season_sums(self, feed: str, seasons: Seasons) -> DataFrame:
        """Return the season sums cached in the feed's folder, recomputing only stale seasons."""
        if seasons is None or not self.feeds.is_stored(feed):
            return super().season_sums(feed, seasons)
        location = self.feeds.location(feed)
        cached_sums = StoredTable(self.spark, f"{location}/season_sums")
        marker = StateMarker(self.spark, f"{location}/season_sums/_summed_from")

        # A stored table's folders are immutable, so their paths identify its content.
        folders = StoredTable(self.spark, location).live_folders()
        sources = {
            str(season): [
                path for path in folders if f"season={season}" in path.split("/")[-2:]
            ]
            for season in normalize_seasons(seasons)
        }
        saved_sources = json.loads(marker.read() or "{}")
        valid_sources = {
            season: paths
            for season, paths in saved_sources.items()
            if sources.get(season, paths) == paths
        }
        if stale_seasons := [
            int(season) for season in sources if season not in valid_sources
        ]:
            marker.write(json.dumps(valid_sources))
            cached_sums.replace_partitions(
                super().season_sums(feed, stale_seasons), ["season"], zip(stale_seasons)
            )
            marker.write(json.dumps(valid_sources | sources))
        return filter_seasons(cached_sums.read(), seasons)


def get_cached_valuation(run: Run, folder: str, fingerprint: str) -> Valuation:
    """Load the valuation of all valid leagues from `folder`, recomputing on a new `fingerprint`."""
    marker = StateMarker(run.spark, f"{folder}/valued_from")
    if marker.read() != fingerprint:
        valuation = run.valuation(run.usable_leagues)
        marker.write("")
        replace_tables(folder, pools=valuation.pools, levels=valuation.levels)
        marker.write(fingerprint)
    pools, levels = (
        StoredTable(run.spark, f"{folder}/{name}") for name in ("pools", "levels")
    )
    return Valuation(pools.read(), Dimension(levels.read()))
