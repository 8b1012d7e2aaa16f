"""Versioned result tables with atomic commits.

Each change is written to a new subfolder, then committed by a small manifest that lists the live
subfolders. An interrupted job leaves the table unchanged, and readers are isolated from writers.
Nothing is deleted: `superseded` lists the folders that a retention job may remove.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rosterlab.session import get_shuffle_partitions, run_concurrently
from rosterlab.sources.buckets import BUCKET_COLUMN, BucketSpec
from rosterlab.sources.files import Folder

_VERSION_COLUMN = "stored_version"
_N_BUCKETS = "_n_buckets"


class StoredTable:
    """A table that supports full and partition-level overwrites."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._n_seen = 0

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._n_published() > 0

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._load(*self._manifest()).drop(_VERSION_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._publish([self._write(df)], df.schema)

    def replace_partitions(
        self, df: DataFrame, partition_by: Sequence[str], partitions: Iterable[Sequence]
    ) -> None:
        """Overwrite `partitions` with `df`, clearing any for which `df` has no rows.

        Each partition has one value per `partition_by` column: a number or a string that needs no
        path escaping. Other partitions are unchanged and retain any columns missing from `df`.
        """
        live_dirs, old_schema = (
            self._manifest() if self.exists() else ([], StructType())
        )
        version = self._write(df, partition_by)
        partition_paths = sorted(
            "/".join(map("{}={}".format, partition_by, values)) for values in partitions
        )
        retained_dirs = [
            path for path in live_dirs if path.partition("/")[2] not in partition_paths
        ]
        added_dirs = [
            f"{version}/{name}"
            for name in partition_paths
            if self._folder.has(f"{version}/{name}")
        ]
        retained_fields = [
            field
            for field in old_schema
            if retained_dirs and field.name not in df.columns
        ]
        self._publish(
            retained_dirs + added_dirs, StructType([*df.schema, *retained_fields])
        )

    def live_folders(self) -> list[str]:
        """Return the current version's data folders, for tools that read files directly."""
        return [self._folder / path for path in self._manifest()[0]]

    def superseded(self) -> list[str]:
        """Return the folders of earlier versions that the current manifest no longer references."""
        next_version_prefix = f"{_VERSION_COLUMN}={self._n_published() + 1:010d}"
        live_versions = {path.partition("/")[0] for path in self._manifest()[0]}
        return [
            self._folder / name
            for name in self._folder.names()
            if name.startswith(f"{_VERSION_COLUMN}=")
            and name < next_version_prefix
            and name not in live_versions
        ]

    def _n_published(self) -> int:
        # Manifest numbers are contiguous, so exponential search finds the latest in few requests.
        stride = 1
        while stride:
            if self._folder.has(_manifest_path(self._n_seen + stride)):
                self._n_seen, stride = self._n_seen + stride, stride * 2
            else:
                stride //= 2
        return self._n_seen

    def _manifest(self) -> tuple[list[str], StructType]:
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored in {self._folder.path}")
        manifest = json.loads(self._folder.read_text(_manifest_path(self._n_seen)))
        return manifest["folders"], StructType.fromJson(manifest["schema"])

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        version = (
            f"{_VERSION_COLUMN}={self._n_published() + 1:010d}-{uuid.uuid4().hex[:8]}"
        )
        df.write.partitionBy(*partition_by).parquet(self._folder / version)
        return version

    def _publish(self, data_dirs: list[str], schema: StructType) -> None:
        manifest = json.dumps({"folders": data_dirs, "schema": schema.jsonValue()})
        self._folder.create_file(_manifest_path(self._n_seen + 1), manifest.encode())

    def _load(self, data_dirs: list[str], schema: StructType) -> DataFrame:
        versioned_schema = StructType(
            [*schema, StructField(_VERSION_COLUMN, StringType())]
        )
        if not data_dirs:
            return self.spark.createDataFrame([], versioned_schema)
        reader = self.spark.read.schema(versioned_schema).option(
            "basePath", self._folder.path
        )
        ordered_cols = [
            f"`{name.replace('`', '``')}`" for name in versioned_schema.names
        ]
        return reader.parquet(*(self._folder / path for path in data_dirs)).selectExpr(
            *ordered_cols
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, for frequent small upserts.

    An upsert writes only its own rows as a new segment, and reads return the latest row per key.
    Whenever `fan_in` segments accumulate in the same tier, they are compacted into one. Segment
    count and write amplification therefore grow logarithmically with the number of upserts.

    Set `bucket_by` to the key columns used for lookups. The bucket count is fixed at the number
    of shuffle partitions of the session that first opened the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
        fan_in: int = 8,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        super().__init__(spark, path)
        self._key = key
        self._fan_in = fan_in
        self._buckets = None
        if bucket_by:
            if not self._folder.has(_N_BUCKETS):
                self._folder.create_file(
                    _N_BUCKETS, b"%d" % get_shuffle_partitions(spark)
                )
            self._buckets = BucketSpec(
                bucket_by, int(self._folder.read_text(_N_BUCKETS))
            )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have at most one row per key, and return its rows as stored."""
        version = self._write(df)
        live_dirs = [*(self._manifest()[0] if self.exists() else []), version]
        # Compact one tier for each trailing zero of the commit number in base `fan_in`.
        counter, n_to_compact = self._n_seen + 1, 1
        while counter % self._fan_in == 0:
            counter = counter // self._fan_in
            n_to_compact = n_to_compact + self._fan_in - 1
        if n_to_compact > 1:
            live_dirs[-n_to_compact:] = [
                self._write(self._newest(live_dirs[-n_to_compact:], df.schema))
            ]
        self._publish(live_dirs, df.schema)
        return self._newest([version], df.schema)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in `keys_df`.

        `keys_df` holds a subset of the key columns, which must include `bucket_by`. If it has a
        broadcast hint, only the matching buckets are read and only matching rows are shuffled.
        """
        return self._newest(*self._manifest(), keys_df)

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        if self._buckets is None:
            return super()._write(df, partition_by)
        return super()._write(self._buckets.deal(df), [*partition_by, BUCKET_COLUMN])

    def _newest(
        self, data_dirs: list[str], schema: StructType, keys_df: DataFrame | None = None
    ) -> DataFrame:
        if keys_df is None:
            df = self._load(data_dirs, schema)
        else:
            bucketed_schema = StructType(
                [*schema, StructField(BUCKET_COLUMN, IntegerType())]
            )
            df = self._buckets.matching(self._load(data_dirs, bucketed_schema), keys_df)
        if len(data_dirs) > 1:
            window_spec = (
                f"PARTITION BY {', '.join(self._key)} ORDER BY {_VERSION_COLUMN} DESC"
            )
            df = df.selectExpr("*", f"row_number() OVER ({window_spec}) AS _age")
            df = df.filter("_age = 1")
        return df.selectExpr(*schema.names)


def replace_tables(folder: str, **contents: DataFrame) -> dict[str, StoredTable]:
    """Overwrite the named tables in `folder` concurrently and return them by name."""
    spark = next(iter(contents.values())).sparkSession
    tables = {name: StoredTable(spark, f"{folder}/{name}") for name in contents}
    run_concurrently(
        spark, *(partial(tables[name].replace, df) for name, df in contents.items())
    )
    return tables


def _manifest_path(commit_number: int) -> str:
    return f"_manifests/{commit_number:010d}.json"
