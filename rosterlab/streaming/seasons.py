"""Streaming jobs over the football feeds. Each row is counted exactly once, including late data."""

from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rosterlab.operators import features, scoring
from rosterlab.operators.joins import Dimension
from rosterlab.operators.scoring import SEASON_GRAIN
from rosterlab.operators.valuation import VALUE_COLUMNS, PreparedLeagues
from rosterlab.settings import POSITIONS, Settings, normalize_seasons
from rosterlab.sources.buckets import BucketedTable
from rosterlab.sources.feeds import filter_seasons
from rosterlab.sources.scratch import materialize
from rosterlab.sources.stored import KeyedTable, StoredTable
from rosterlab.streaming.job import StreamJob

# A stat line can only affect the values of players who share these keys.
_RANKING_KEYS = ("season", "position")


class SeasonValues(StreamJob):
    """Maintain points per game, replacement levels and values for fixed leagues from streamed stats.

    The state holds aggregated player statistics, so its size is independent of the number of
    leagues. One stat line can change a replacement level and therefore every value at that
    position, so each micro-batch recomputes the affected (season, position) partitions.
    """

    def __init__(
        self,
        weekly_stats: DataFrame,
        copy_counts: DataFrame,
        leagues: PreparedLeagues,
        job_dir: str,
        settings: Settings,
    ) -> None:
        spark = weekly_stats.sparkSession
        sums = scoring.aggregate_lines(
            filter_seasons(weekly_stats, settings.history), SEASON_GRAIN
        )
        super().__init__(sums, job_dir, StoredTable(spark, f"{job_dir}/table"))
        self._sums = KeyedTable(
            spark,
            f"{job_dir}/line_sums",
            scoring.get_aggregation_key(SEASON_GRAIN),
            _RANKING_KEYS,
        )
        self._copies = materialize(copy_counts)
        self._leagues = leagues
        self._settings = settings

    def absorb(self, changes: DataFrame) -> DataFrame:
        return self._sums.upsert(changes)

    def publish(self, upserted: DataFrame | None) -> None:
        if upserted is None:
            partitions, stored_sums = (
                list(product(set(self._settings.history), POSITIONS)),
                self._sums.read(),
            )
        else:
            affected_keys = broadcast(upserted.select(*_RANKING_KEYS).distinct())
            partitions, stored_sums = affected_keys.collect(), self._sums.read(
                affected_keys
            )
        if not partitions:
            return
        sums = scoring.materialize_active_sums(stored_sums, self._copies, SEASON_GRAIN)
        seasons = normalize_seasons(season for season, _ in partitions)
        boards = self._leagues.value_sums(
            sums, seasons, self._settings.min_games
        ).boards()
        values = boards.select("league_id", "season", *VALUE_COLUMNS).hint(
            "rebalance", *_RANKING_KEYS
        )
        self.table.replace_partitions(values, _RANKING_KEYS, partitions)


class SeasonFeatures(StreamJob):
    """Maintain model features from independent streams of weekly stats and snap counts.

    Both feeds are aggregated in one query, so they share a checkpoint and the table has one writer.
    Aggregates are keyed by `source_id`: gsis_id for weekly stats and pfr_id for snap counts.
    """

    def __init__(
        self,
        weekly_stats: DataFrame,
        snap_counts: DataFrame,
        variants: DataFrame,
        job_dir: str,
        settings: Settings,
    ) -> None:
        spark = weekly_stats.sparkSession
        key_columns = ["is_snap", "source_id", "season", "position"]
        usage_terms = features.extract_usage_terms(weekly_stats).selectExpr(
            "*", "false AS is_snap"
        )
        snap_terms = features.extract_snap_terms(snap_counts).selectExpr(
            "*", "true AS is_snap"
        )
        terms = _with_source_id(usage_terms, "gsis_id").unionByName(
            _with_source_id(snap_terms, "pfr_id"), allowMissingColumns=True
        )
        table = KeyedTable(spark, f"{job_dir}/table", features.FEATURE_KEY)
        super().__init__(
            features.sum_by_keys(filter_seasons(terms, settings.history), key_columns),
            job_dir,
            table,
        )
        self._sums = KeyedTable(
            spark, f"{job_dir}/feed_sums", key_columns, ["source_id"]
        )
        self._variants = materialize(variants)

    def absorb(self, changes: DataFrame) -> DataFrame:
        return self._sums.upsert(changes)

    def publish(self, upserted: DataFrame | None) -> None:
        if upserted is None:
            self.table.replace(
                _build_features(self._sums.read(), self._sums.read(), self._variants)
            )
            return
        line_keys = upserted.filter("NOT is_snap").selectExpr(
            "season", "source_id AS gsis_id"
        )
        snap_keys = Dimension(
            upserted.filter("is_snap").selectExpr("season", "source_id AS pfr_id")
        )
        snap_players = self._by_pfr_id.matching(snap_keys.hinted.select("pfr_id"))
        snap_players = snap_players.join(snap_keys.hinted, "pfr_id").select(
            line_keys.columns
        )
        affected_keys = Dimension(line_keys.union(snap_players).distinct()).hinted

        variants = Dimension(self._by_gsis_id.matching(affected_keys.select("gsis_id")))
        line_sums = self._sums.read(_with_source_id(affected_keys, "gsis_id"))
        snap_sums = self._sums.read(variants.hinted.selectExpr("pfr_id AS source_id"))
        self.table.upsert(_build_features(line_sums, snap_sums, variants.hinted))

    @cached_property
    def _by_gsis_id(self) -> BucketedTable:
        return BucketedTable(self._variants, ["gsis_id"])

    @cached_property
    def _by_pfr_id(self) -> BucketedTable:
        return BucketedTable(self._variants.select("pfr_id", "gsis_id"), ["pfr_id"])


def _with_source_id(df: DataFrame, id_column: str) -> DataFrame:
    return df.withColumnRenamed(id_column, "source_id")


def _build_features(
    line_sums: DataFrame, snap_sums: DataFrame, variants: DataFrame
) -> DataFrame:
    usage = line_sums.filter("NOT is_snap").withColumnRenamed("source_id", "gsis_id")
    snaps = snap_sums.filter("is_snap").withColumnRenamed("source_id", "pfr_id")
    totals = features.compute_season_totals(usage, variants)
    return features.build_features(totals, features.compute_snap_shares(snaps))
