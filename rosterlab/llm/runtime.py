"""Session setup and dependency distribution for running this package's code on executors."""

import hashlib
import io
import posixpath
import threading
import zipfile
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path
from typing import NamedTuple

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from rosterlab.session import configure_session
from rosterlab.sources.files import Folder, TempFolder
from rosterlab.sources.scratch import get_shared_folder

_ARCHIVE = "rosterlab-tasks.zip"
_DISTRIBUTION_LOCK = threading.Lock()

# Spark's default batch sizes suit rows of a few hundred bytes, but a document can be megabytes.
_TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.orc.columnarReaderBatchSize": "256",
    "spark.sql.orc.columnarWriterBatchSize": "256",
}


class DistributedFile(NamedTuple):
    """A file that Spark distributes to every executor, including executors added later."""

    name: str

    def local_path(self) -> str:
        """Return the file's local path on the current executor."""
        return SparkFiles.get(self.name)


def prepare_executors(spark: SparkSession) -> SparkSession:
    """Limit the session's batch sizes for text data and ship this package to its executors once."""
    configure_session(spark, _TEXT_SETTINGS)
    package = files("rosterlab")
    # If the package is not a directory, it was loaded from an archive that Spark already shipped.
    if isinstance(package, Path):
        _distribute_once(
            spark, _ARCHIVE, lambda: _zip_package(package), spark.sparkContext.addPyFile
        )
    return spark


def distribute_file(spark: SparkSession, path: str) -> DistributedFile:
    """Call `prepare_executors` and distribute a small file from a local path or Spark-readable URI.

    The copy is named by its content hash, so files with the same name do not collide and changes
    to a file are picked up.
    """
    folder, name = posixpath.split(path)
    content = (
        Folder(spark, folder).read_bytes(name)
        if ":/" in path
        else Path(path).read_bytes()
    )
    distributed = DistributedFile(
        hashlib.sha256(content).hexdigest()[:32] + Path(name).suffix
    )
    _distribute_once(
        prepare_executors(spark),
        distributed.name,
        lambda: content,
        spark.sparkContext.addFile,
    )
    return distributed


def _distribute_once(
    spark: SparkSession,
    name: str,
    get_content: Callable[[], bytes],
    add_file: Callable[[str], None],
) -> None:
    with _DISTRIBUTION_LOCK:
        if not any(uri.endswith(name) for uri in spark.sparkContext.listFiles):
            folder = TempFolder(spark, get_shared_folder(spark), "sent")
            folder.create_file(name, get_content())
            add_file(folder / name)


def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    return buffer.getvalue()
