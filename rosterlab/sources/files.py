"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. All names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(str(path))
        self._system = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._system.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or folder called `name` exists."""
        return self._system.exists(self._hadoop_path(self / name))

    def has_file(self, name: str) -> bool:
        """Return whether `name` is a regular file."""
        return self._system.getFileStatus(self._hadoop_path(self / name)).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's immediate children."""
        entries = self._system.listStatus(self._hadoop_path(self.path))
        return sorted(entry.getPath().getName() for entry in entries)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent folders as needed. The destination must not exist."""
        target = self._hadoop_path(self / new_name)
        self._system.mkdirs(target.getParent())
        if self.has(new_name) or not self._system.rename(
            self._hadoop_path(self / name), target
        ):
            raise FileExistsError(f"{self / new_name} was written by another job")

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)


class StateMarker:
    """A short string persisted between job runs. Each update adds a numbered file to a folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def read(self) -> str:
        """Return the latest value, or an empty string if none has been written."""
        latest_version = self._n_written()
        return self._folder.read_text(str(latest_version)) if latest_version else ""

    def write(self, value: str) -> None:
        """Write `value` as a new version if it differs from the current one."""
        if value != self.read():
            self._folder.create_file(str(self._n_written() + 1), value.encode())

    def _n_written(self) -> int:
        names = self._folder.names() if self._folder.has("") else []
        return max(map(int, filter(str.isdigit, names)), default=0)


class TempFolder(Folder):
    """A uniquely named temporary folder that this run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._system.mkdirs(self._hadoop_path(self.path))
        self._system.deleteOnExit(self._hadoop_path(self.path))

    def remove(self) -> None:
        """Remove the folder now rather than when the application ends."""
        self._system.delete(self._hadoop_path(self.path), True)
        self._system.cancelDeleteOnExit(self._hadoop_path(self.path))
