"""Reports of non-fatal issues. Each is saved in full, and the `rosterlab` logger logs its path."""

import logging

from pyspark.sql import DataFrame

from rosterlab.sources.scratch import resolve_output_folder
from rosterlab.sources.stored import StoredTable

LOG = logging.getLogger("rosterlab")

_PREVIEW_ROWS = 25


def report(
    name: str, rows: DataFrame, output: str | None, level: int = logging.WARNING
) -> DataFrame:
    """Write `rows` to the table `reports/NAME` in `output`; log its row count, path and a preview.

    If `output` is None, non-empty reports are written to shared storage and empty ones are skipped.

    Returns:
        The persisted report, or `rows` if the write was skipped.
    """
    if output is None and rows.isEmpty():
        return rows
    spark = rows.sparkSession
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/reports/{name}")
    table.replace(rows)
    report_df = table.read()
    if LOG.isEnabledFor(level) and (preview_rows := report_df.take(_PREVIEW_ROWS)):
        total = (
            len(preview_rows)
            if len(preview_rows) < _PREVIEW_ROWS
            else report_df.count()
        )
        lines = (
            " ".join(f"{key}={value}" for key, value in row.asDict().items())
            for row in preview_rows
        )
        preview = "\n  ".join(lines)
        LOG.log(
            level,
            "%s (%d), stored in %s:\n  %s",
            name,
            total,
            *table.live_folders(),
            preview,
        )
    return report_df
