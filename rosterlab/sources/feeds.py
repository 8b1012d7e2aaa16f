"""Batch and streaming readers for the input tables in one or more data folders."""

import os
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, json_object_keys, some

from rosterlab.session import configure_session
from rosterlab.settings import Seasons, normalize_seasons
from rosterlab.sources.files import Folder
from rosterlab.sources.schemas import FEED_SCHEMAS, to_ddl, require_columns
from rosterlab.sources.stored import StoredTable

# One or more folders. Each table is read from the first folder that contains it.
DataDir = str | Sequence[str]

# Reader options per file format, in lookup order.
_FORMATS = {
    "parquet": {},
    "csv": {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
_STORED = "stored"

# The stored table of merged weekly stats, which takes precedence over a stored table of raw stats.
CURRENT_STATS = "current_stats"

# Identifies a row's source file. A file overwritten in place counts as a different file.
FILE_METADATA_EXPR = """struct(
    _metadata.file_path AS path,
    _metadata.file_size AS size,
    _metadata.file_modification_time AS modified
) AS file"""

_SAMPLE_LINES = 1000


def normalize_folders(data_dir: DataDir) -> list[str]:
    """Normalize one or more folder paths to a list."""
    return (
        [str(data_dir)] if isinstance(data_dir, str | os.PathLike) else list(data_dir)
    )


def filter_seasons(df: DataFrame, seasons: Seasons) -> DataFrame:
    """Filter `df` to one or more seasons, or return it unchanged if `seasons` is None."""
    if seasons is None:
        return df
    return df.filter(f"season IN ({', '.join(map(str, normalize_seasons(seasons)))})")


class Feeds:
    """Reads input tables by name from `NAME.parquet`, `NAME.csv`, `NAME.json` or a stored table.

    `feeds["players"]` returns that table cast to its fixed schema. A table with a missing column
    is rejected, since the column would otherwise be read as nulls and silently change results.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir) -> None:
        self.spark = configure_session(spark)
        self._folders = [Folder(spark, path) for path in normalize_folders(data_dir)]
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def table(self, name: str, optional: Collection[str] = ()) -> DataFrame:
        """Return the table cast to its fixed schema, omitting any missing `optional` columns."""
        if name not in self._opened:
            self._opened[name] = self._load(name, *self._find(name))
        return _conform_to_schema(self._opened[name], name, optional)

    def with_all_columns(self, name: str) -> DataFrame:
        """Return the table with all source columns, casting known ones to their declared types."""
        df = self._load(name, *self._find(name), mergeSchema="true")
        schema = FEED_SCHEMAS[name]
        return df.withColumns(
            {c: df[c].cast(schema[c]) for c in df.columns if c in schema}
        )

    def location(self, name: str) -> str:
        """Return the path of the table's file or folder."""
        folder, entry, _ = self._find(name)
        return folder / entry

    def is_stored(self, name: str) -> bool:
        """Return whether the table is a `StoredTable` rather than raw feed files."""
        return self._find(name)[2] == _STORED

    def files(self, *names: str) -> DataFrame:
        """Return a `file` metadata row per current file of these tables, without opening any."""
        paths = []
        for name in names:
            table = StoredTable(self.spark, self.location(name))
            paths += (
                table.live_folders() if self.is_stored(name) else [self.location(name)]
            )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load(paths).selectExpr(FILE_METADATA_EXPR)

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes when a file of these tables is added, removed or rewritten."""
        return (
            self.files(*names)
            .selectExpr("hex(coalesce(bit_xor(xxhash64(file)), 0))")
            .first()[0]
        )

    def stream(
        self, name: str, files_per_batch: int = 2000, like_table: bool = False
    ) -> DataFrame:
        """Stream the feed's existing and newly arriving files with its fixed schema.

        A large backlog is split into micro-batches, so a restart repeats only the one in progress.
        `like_table` validates and casts columns as `table` does, and requires at least one file.
        """
        folder, entry, fmt = self._find(name, may_be_stored=False)
        reader = self.spark.readStream.format(fmt).options(**_FORMATS[fmt])
        # By default Spark ignores files more than a week older than the newest one.
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        # CSV columns resolve by position, so use the header's schema; other formats resolve by name.
        use_source_schema = like_table or fmt == "csv"
        schema = (
            self._load(name, folder, entry, fmt).schema
            if use_source_schema
            else to_ddl(FEED_SCHEMAS[name])
        )
        # Spark can only stream from a single file if its path is a glob pattern.
        source = f"{{{entry}}}" if folder.has_file(entry) else entry
        return _conform_to_schema(reader.schema(schema).load(folder / source), name)

    def _find(self, name: str, may_be_stored: bool = True) -> tuple[Folder, str, str]:
        """Return the table's parent folder, entry name and format."""
        stored_names = [CURRENT_STATS, name] if name == "weekly_stats" else [name]
        for folder in self._folders:
            for fmt in _FORMATS:
                if folder.has(f"{name}.{fmt}"):
                    return folder, f"{name}.{fmt}", fmt
            for entry in stored_names:
                if may_be_stored and StoredTable(self.spark, folder / entry).exists():
                    return folder, entry, _STORED
        searched_paths = " or ".join(folder.path for folder in self._folders)
        raise FileNotFoundError(f"there is no table {name} in {searched_paths}")

    def _load(
        self, name: str, folder: Folder, entry: str, fmt: str, **options: str
    ) -> DataFrame:
        if fmt == _STORED:
            return StoredTable(self.spark, folder / entry).read()
        reader = self.spark.read.format(fmt).options(**_FORMATS[fmt], **options)
        if fmt != "json":
            return reader.load(folder / entry)
        present_cols = _find_present_keys(
            self.spark.read.text(folder / entry), list(FEED_SCHEMAS[name])
        )
        return (
            reader.schema(to_ddl(FEED_SCHEMAS[name]))
            .load(folder / entry)
            .select(present_cols)
        )


def _find_present_keys(json_lines_df: DataFrame, keys: list[str]) -> list[str]:
    """Return the `keys` that appear in at least one JSON line.

    A sample of the first lines usually contains every key, which avoids a full scan. A feed with
    no JSON objects is treated as having all keys.
    """
    keys_df = json_lines_df.select(json_object_keys("value").alias("keys"))
    for scan_df in (keys_df.coalesce(1).limit(_SAMPLE_LINES), keys_df):
        key_presence = scan_df.select(
            [some(array_contains("keys", key)) for key in keys]
        ).first()
        if all(key_presence):
            break
    return [
        key for key, is_present in zip(keys, key_presence) if is_present is not False
    ]


def _conform_to_schema(
    df: DataFrame, name: str, optional: Collection[str] = ()
) -> DataFrame:
    present_cols = df.columns
    schema = {
        c: dtype
        for c, dtype in FEED_SCHEMAS[name].items()
        if c in present_cols or c not in optional
    }
    require_columns(df, schema, name)
    return df.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in schema.items())
    )
