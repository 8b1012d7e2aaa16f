"""Pipeline steps shared across jobs, each computed at most once per run."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from rosterlab.operators import (
    accounts,
    boom,
    features,
    games,
    players,
    scoring,
    training,
)
from rosterlab.operators import leagues as league_settings
from rosterlab.operators.joins import Dimension
from rosterlab.operators.shared_models import SharedModels, build_example_blocks
from rosterlab.operators.valuation import PreparedLeagues, Valuation
from rosterlab.reporting import LOG, report
from rosterlab.session import run_concurrently
from rosterlab.settings import Seasons, Settings, normalize_seasons
from rosterlab.sources.feeds import DataDir, Feeds, filter_seasons
from rosterlab.sources.scratch import materialize, materialize_with_metrics

# Input tables that the valuation of all leagues depends on.
VALUATION_INPUTS = ("leagues", "player_ids", "players", "weekly_stats")

# Modelling aggregation for each large feed. None spans seasons or depends on another table.
_SEASON_SUMS = {
    "weekly_stats": lambda lines: scoring.aggregate_lines(
        lines, scoring.SEASON_GRAIN, features.UNSCORED_USAGE
    ),
    "snap_counts": lambda snaps: features.sum_by_keys(
        features.extract_snap_terms(snaps), features.SNAP_KEY
    ),
}


class Run:
    """Inputs and shared intermediate results for one job. Reports are written to `output`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        settings: Settings,
        output: str | None = None,
    ) -> None:
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        self.settings = settings
        self.output = output

    @cached_property
    def checked_leagues(self) -> DataFrame:
        """One row per league, with the rejection reason if it fails validation."""
        return league_settings.validate_leagues(
            self.feeds["leagues"], self.settings.sport
        )

    @cached_property
    def usable_leagues(self) -> DataFrame:
        """Leagues that pass validation and can be valued."""
        return league_settings.filter_valid_leagues(self.checked_leagues)

    @cached_property
    def requested_leagues(self) -> DataFrame:
        """Valid leagues with at least one board request."""
        return self.usable_leagues.join(
            self.feeds["board_requests"], "league_id", "left_semi"
        )

    @cached_property
    def requests(self) -> DataFrame:
        """Every board request with its account and its `status`."""
        tables = map(
            self.feeds.table, ["board_requests", "user_accounts", "league_members"]
        )
        return accounts.request_status(*tables, self.checked_leagues)

    @cached_property
    def crosswalk_copies(self) -> DataFrame:
        """Players present in both the ID crosswalk and the player directory."""
        return players.crosswalk_copies(self.feeds["player_ids"], self.feeds["players"])

    @cached_property
    def player_variants(self) -> DataFrame:
        """The players in `crosswalk_copies`, with one row per conflicting crosswalk entry."""
        return features.player_variants(self.feeds["player_ids"], self.feeds["players"])

    def season_rows(self, seasons: Sequence[int]) -> DataFrame:
        """Create a DataFrame with one row per `season`."""
        return self.spark.range(0, 1, 1, 1).select(
            explode(lit(list(seasons))).alias("season")
        )

    def games(self, lines: DataFrame, only: DataFrame | None = None) -> DataFrame:
        """Build the game table from weekly `lines`, filtered on `gsis_id` by `only` if given."""
        known_players = players.get_known_players(
            self.feeds["player_ids"], self.feeds["players"]
        )
        if only is not None:
            known_players = known_players.join(only, "gsis_id", "left_semi")
        return games.build_game_table(lines, known_players)

    def valued_games(self, lines: DataFrame | None = None) -> DataFrame:
        """Return games at scored positions. `lines` defaults to the full weekly feed."""
        lines = self.feeds["weekly_stats"] if lines is None else lines
        known_players = players.get_known_players(
            self.feeds["player_ids"], self.feeds["players"]
        )
        return games.get_games_to_score(
            players.filter_valued_positions(lines), known_players
        )

    def season_sums(self, feed: str, seasons: Seasons) -> DataFrame:
        """Aggregate `weekly_stats` or `snap_counts` by player ID and season for modelling."""
        return _SEASON_SUMS[feed](filter_seasons(self.feeds[feed], seasons))

    def line_sums(self, grain: Sequence[str], lines: DataFrame) -> DataFrame:
        """Aggregate each player's games in weekly `lines` to the given `grain`."""
        if tuple(grain) == scoring.WEEK_GRAIN:
            return scoring.aggregate_active_weeks(lines, self.crosswalk_copies)
        return self._as_games(lambda: scoring.aggregate_lines(lines, grain), grain)

    def _as_games(
        self, compute_sums: Callable[[], DataFrame], grain: Sequence[str]
    ) -> DataFrame:
        sums, copies = run_concurrently(
            self.spark, compute_sums, lambda: self.crosswalk_copies
        )
        return scoring.materialize_active_sums(sums, copies, grain)

    @cached_property
    def modelling_sums(self) -> DataFrame:
        """Season sums of points and usage, for the historical seasons and the season to score."""
        return self._as_games(
            lambda: self.season_sums("weekly_stats", self.settings.seasons),
            scoring.SEASON_GRAIN,
        )

    def league_weights(self) -> Dimension:
        """Return the requested leagues' scoring weights, replicated by position."""
        leagues = league_settings.with_rule_set(self.requested_leagues)
        return scoring.replicate_by_position(leagues.select("league_id", "weights"))

    def sums_and_leagues(self, leagues: DataFrame, lines: DataFrame) -> list:
        """Return the season sums of weekly `lines`, and valid `leagues` as `PreparedLeagues`."""
        return run_concurrently(
            self.spark,
            lambda: self.line_sums(scoring.SEASON_GRAIN, lines),
            lambda: PreparedLeagues(leagues),
        )

    def pools(self, sums: DataFrame, leagues: PreparedLeagues) -> DataFrame:
        """Compute points per game under each rule set in `leagues`."""
        return scoring.compute_points_per_game(
            sums, leagues.rule_sets, self.settings.min_games
        )

    def valuation(
        self,
        leagues: DataFrame,
        seasons: Seasons = None,
        lines: DataFrame | None = None,
    ) -> Valuation:
        """Compute player values for valid `leagues` and report positions with too few players.

        `seasons` defaults to the run's season.
        """
        seasons = normalize_seasons(
            self.settings.season if seasons is None else seasons
        )
        lines = self.feeds["weekly_stats"] if lines is None else lines
        sums, prepared_leagues = self.sums_and_leagues(
            leagues, filter_seasons(lines, seasons)
        )
        valuation = prepared_leagues.value_sums(sums, seasons, self.settings.min_games)
        self.report_short_positions(valuation)
        return valuation

    def report_short_positions(self, valuation: Valuation) -> None:
        """Report the positions that have too few players for a replacement level."""
        report("short_positions", valuation.short_positions(), self.output)

    def season_totals(
        self, seasons: Seasons = None, sums: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate usage by player, season and position, from the feed or precomputed `sums`."""
        lines = self.feeds["weekly_stats"]
        terms = (
            features.extract_usage_terms(lines)
            if sums is None
            else features.extract_usage_from_sums(sums)
        )
        usage = features.sum_by_keys(filter_seasons(terms, seasons), features.USAGE_KEY)
        return features.compute_season_totals(usage, self.player_variants)

    def snap_shares(self, seasons: Seasons = None) -> DataFrame:
        """Compute the mean offensive snap share per snap-count player ID and season."""
        return features.compute_snap_shares(self.season_sums("snap_counts", seasons))

    def checked_features(
        self, seasons: Sequence[int], sums: DataFrame | None = None
    ) -> DataFrame:
        """Build features for `seasons` and validate crosswalk and snap-count coverage."""
        totals = self.season_totals(seasons, sums)
        shares = self.snap_shares(seasons)
        coverage_expr = (
            "size(collect_set(IF(offensive_snap_share IS NULL, NULL, season)))"
        )
        features_df, (n_covered,) = materialize_with_metrics(
            features.build_features(totals, shares), coverage_expr
        )
        # Snap shares are joined via the crosswalk, so a season that has one passes both checks.
        if n_covered < len(set(seasons)):
            features.check_coverage(features_df, self.season_rows(seasons))
        return features_df


class Modelling:
    """Valuation, features, training examples and boom models for a set of valid leagues.

    A single scan of the weekly feed yields points and usage for both the historical seasons and
    the season to score. With many rule sets, recomputing the pools is cheaper than materializing
    them with `store_pools`.
    """

    def __init__(self, run: Run, leagues: DataFrame, store_pools: bool = True) -> None:
        self.settings = run.settings
        self._output = run.output
        seasons = self.settings.seasons
        sums, prepared_leagues = run_concurrently(
            run.spark, lambda: run.modelling_sums, lambda: PreparedLeagues(leagues)
        )
        self._sums = sums
        self._rule_sets = prepared_leagues.rule_sets
        self.valuation, self.features = run_concurrently(
            run.spark,
            lambda: prepared_leagues.value_sums(
                sums, seasons, self.settings.min_games, store_pools
            ),
            lambda: run.checked_features(seasons, sums),
        )
        run.report_short_positions(self.valuation)

    @classmethod
    def of_requested(
        cls,
        spark: SparkSession,
        data_dir: DataDir,
        settings: Settings,
        output: str | None = None,
    ) -> "Modelling":
        """Create a `Modelling` instance for the requested leagues in `data_dir`."""
        run = Run(spark, data_dir, settings, output)
        return cls(run, run.requested_leagues)

    def at_modelled_positions(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the positions in `settings.modelled_positions`."""
        return df.filter(col("position").isin(*self.settings.modelled_positions))

    @property
    def modelled_slots(self) -> DataFrame:
        """One replacement-level row per league and modelled position."""
        return self.at_modelled_positions(
            filter_seasons(self.valuation.levels, self.settings.season)
        )

    def season_pairs(self, pools: DataFrame) -> DataFrame:
        """Pair consecutive seasons in `pools` and join the earlier season's features."""
        pools = filter_seasons(pools, self.settings.history)
        pairs = training.season_pairs(pools, self.settings.min_training_games)
        return training.with_features(pairs, self.features)

    def labelled(self, pairs: DataFrame, levels: DataFrame) -> DataFrame:
        """Label the output of `season_pairs` as examples for the leagues in `levels`."""
        return training.label(pairs, self.valuation.like_levels(levels), self.settings)

    @cached_property
    def candidates(self) -> DataFrame:
        """Labelled examples for all leagues, including rows with null features."""
        pairs = self.season_pairs(self.valuation.pools)
        return materialize(self.labelled(pairs, self.valuation.levels))

    @property
    def examples(self) -> DataFrame:
        """Candidates with no null features. Missing values are not imputed."""
        return self.candidates.filter(training.HAS_ALL_FEATURES)

    def report_dropped_examples(self) -> None:
        """Report per-league counts of candidates dropped for null features, and log the total."""
        dropped_counts = training.count_dropped_rows(self.candidates).filter(
            "n_dropped > 0"
        )
        dropped_counts, (total,) = materialize_with_metrics(
            dropped_counts, "sum(n_dropped)"
        )
        report("dropped_examples", dropped_counts, self._output)
        if total:
            LOG.warning("%d examples were dropped for a null feature", total)

    @cached_property
    def models(self) -> boom.BoomModels:
        """One model per league and modelled position. Untrainable groups are reported."""
        expected_groups = self.modelled_slots.select(*boom.MODEL_KEY)
        models = boom.BoomModels(self.at_modelled_positions(self.examples))
        run_concurrently(
            expected_groups.sparkSession,
            lambda: report(
                "untrained_groups", models.untrained(expected_groups), self._output
            ),
            lambda: models.fitted,
        )
        return models

    def shared_models(self, levels: DataFrame) -> SharedModels:
        """Build models for the leagues in `levels` without materializing per-league examples."""
        settings = self.settings
        sums = self.at_modelled_positions(filter_seasons(self._sums, settings.history))
        train_features = self.features.filter(
            f"season != {settings.holdout_season}"
        ).filter(
            " AND ".join(f"{name} IS NOT NULL" for name in features.SEASON_FEATURES)
        )
        min_games = max(settings.min_games, settings.min_training_games)
        pairs = training.with_features(
            training.build_unscored_season_pairs(sums, min_games), train_features
        )
        blocks = build_example_blocks(pairs, self._rule_sets, min_games)
        return SharedModels(
            blocks, training.build_replacement_level_pairs(levels), settings.boom_margin
        )

    def scored_players(self) -> DataFrame:
        """Score every feature row of the run's season for each league."""
        scoring_input = boom.build_scoring_input(
            self.features, self.valuation, self.settings.season
        )
        return boom.score_rows(
            scoring_input, self.models.fitted, self.settings.upside_weight
        )

    def scored_boards(self) -> DataFrame:
        """Build each league's board for the run's season, with boom, bust and expected value."""
        return boom.scored_boards(
            self.valuation,
            self.features,
            self.models.fitted,
            self.settings.season,
            self.settings.upside_weight,
        )
