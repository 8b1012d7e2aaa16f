"""Materialize intermediate results in shared storage so they survive executor loss."""

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlab.sources.files import Folder, TempFolder

_FOLDER_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Without that setting it lies in the warehouse directory, until the application ends. On a
    cluster that must not be a local folder, which each executor would take for one of its own.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (current_dir or "").startswith(Folder(spark, configured_dir) / ""):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            warehouse_dir = Folder(
                spark, spark.conf.get("spark.sql.warehouse.dir")
            ).path
            if (
                warehouse_dir.startswith("file:")
                and sc.master.partition("[")[0] != "local"
            ):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(TempFolder(spark, warehouse_dir, "scratch").path)
        return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique path in shared storage."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    # Fresh attribute IDs let the result be joined back to its source without ambiguity.
    return df.toDF(*df.columns).checkpoint()


def materialize_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple[DataFrame, list]:
    """Checkpoint `df` and return it with the values of SQL `agg_exprs`, observed in the same pass."""
    get_shared_folder(df.sparkSession)
    observed_df = df.toDF(*df.columns).observe("measures", *map(expr, agg_exprs))
    checkpointed_df = observed_df.checkpoint()
    # Read the metrics from the executed plan, because a busy listener bus may drop the event.
    metrics = observed_df._jdf.queryExecution().observedMetrics().get("measures")
    if metrics.isEmpty():
        return checkpointed_df, list(checkpointed_df.selectExpr(*agg_exprs).first())
    return checkpointed_df, [metrics.get().get(i) for i in range(len(agg_exprs))]


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table that is deleted when the application ends.

    A table supports column pruning and has accurate size statistics. A checkpoint inherits its
    plan's size estimate, which iterative joins square at every step until planning stalls.
    """
    return Workspace(df.sparkSession).store(df)


class Workspace:
    """Manages the intermediate tables of a multi-step job.

    As a context manager, it enables shuffle file cleanup after each step is written and deletes
    the tables on exit. This limits the job's disk usage to that of its largest step.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folders: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> "Workspace":
        self._drop_shuffles = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_: object) -> None:
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._drop_shuffles)
        self.release(*self._folders)

    def store(self, df: DataFrame, *partition_by: str, **options: str) -> DataFrame:
        """Write `df` to shared storage with the given Parquet `options` and return the table."""
        folder = TempFolder(self.spark, get_shared_folder(self.spark), "table")
        df.write.options(**options).partitionBy(*partition_by).parquet(
            folder.path, mode="append"
        )
        table = self.spark.read.schema(df.schema).parquet(folder.path)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete intermediate tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()
