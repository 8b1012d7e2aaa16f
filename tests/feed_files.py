"""Helpers for writing feed files and verifying that processed files are not reread."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from tests.tables import arrow_table


def write_feed_file(data_dir: Path, feed: str, name: str, rows: list) -> Path:
    path = data_dir / f"{feed}.parquet" / f"{name}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(arrow_table(feed, rows), path)
    return path


def corrupt_file(path: Path) -> None:
    """Zero out a Parquet file's data so reads fail, preserving its footer, size and timestamps."""
    original_stat = path.stat()
    content = path.read_bytes()
    footer = content[-8 - pq.read_metadata(path).serialized_size :]
    path.write_bytes(footer.rjust(len(content), b"\0"))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
