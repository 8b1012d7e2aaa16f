"""Hash-bucketed storage for looking up a few keys without a full scan."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rosterlab.session import get_shuffle_partitions
from rosterlab.sources.scratch import Workspace

BUCKET_COLUMN = "stored_bucket"


class BucketSpec(NamedTuple):
    """A layout that hashes the `by` columns into `count` buckets."""

    by: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Add `BUCKET_COLUMN` and rebalance for a partitioned write. Spark splits skewed buckets."""
        return self._with_bucket(df).hint("rebalance", BUCKET_COLUMN)

    def matching(self, bucketed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`. Other buckets are pruned if it is broadcast."""
        # Dynamic partition pruning only applies if the other side of the join has a filter.
        lookup_df = self._with_bucket(keys_df).filter(f"{BUCKET_COLUMN} >= 0")
        return bucketed_df.join(lookup_df, lookup_df.columns, "left_semi").drop(
            BUCKET_COLUMN
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET_COLUMN, pmod(F.hash(*self.by), lit(self.count)))


class BucketedTable:
    """A static bucketed table in scratch storage, for repeated lookups of a few keys."""

    def __init__(self, df: DataFrame, bucket_by: Sequence[str]) -> None:
        spark = df.sparkSession
        self._buckets = BucketSpec(bucket_by, get_shuffle_partitions(spark))
        self._stored = Workspace(spark).store(self._buckets.deal(df), BUCKET_COLUMN)
        self.rows = self._stored.drop(BUCKET_COLUMN)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, which should have a broadcast hint if it is small."""
        return self._buckets.matching(self._stored, keys_df)
