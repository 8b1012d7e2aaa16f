"""Checkpoint pipeline stage outputs so that an interrupted run can resume."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, xxhash64, zeroifnull

from rosterlab.sources.files import Folder, TempFolder

# Marker file holding the fingerprint of the input files used to build a folder's checkpoints.
_CORPUS = "_CORPUS"


class StageFolder:
    """A checkpoint folder with one Parquet table per completed stage, all derived from `corpus`.

    Raises `FileExistsError` if the input files have changed, so stale and new results never mix.
    """

    def __init__(self, path: str, corpus: DataFrame) -> None:
        self._spark = corpus.sparkSession
        self._folder = Folder(self._spark, path)
        fingerprint = _fingerprint(corpus)
        if not self._folder.has(_CORPUS):
            self._folder.create_file(_CORPUS, fingerprint.encode())
        elif self._folder.read_text(_CORPUS) != fingerprint:
            raise FileExistsError(f"{path} holds the results of other input files")

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table `name`, computing it if missing. Only complete output is committed."""
        if not self._folder.has(name):
            staging = TempFolder(self._spark, self._folder.path, "_staging")
            try:
                compute().write.parquet(staging / name)
                self._folder.rename(f"{staging.name}/{name}", name)
            finally:
                staging.remove()
        return self._spark.read.parquet(self._folder / name)


def corpus_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `stage`, `n_documents` and `n_bytes` for each document table, in input order."""
    sizes = (
        docs.select(
            lit(step).alias("step"),
            lit(name).alias("stage"),
            count("*").alias("n_documents"),
            zeroifnull(F.sum(octet_length("text"))).alias("n_bytes"),
        )
        for step, (name, docs) in enumerate(tables.items())
    )
    return reduce(DataFrame.union, sizes).orderBy("step").drop("step")


def _fingerprint(df: DataFrame) -> str:
    """Hash the path, size and modification time of every file that contributes rows to `df`."""
    metadata = df.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    file_hashes = df.select(file_hash.alias("stamp")).distinct()
    return "{} files, digest {}".format(
        *file_hashes.selectExpr("count(*)", "bit_xor(stamp)").first()
    )
