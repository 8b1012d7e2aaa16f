"""Join keys and helpers for attaching per-document findings to the source rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

# `doc` is the doc_id, with nulls mapped to sort last. `version` distinguishes texts sharing a doc_id.
KEY = ["doc", "version"]


def key_columns(table_alias: str = "") -> list[Column]:
    """Derive the two `KEY` columns from `doc_id` and `text`."""
    prefix = table_alias and f"{table_alias}."
    return [
        expr(f"coalesce(CAST({prefix}doc_id AS BIGINT), {2**63 - 1})").alias("doc"),
        xxhash64(f"{prefix}text").alias("version"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `KEY` columns and `text`."""
    return docs.select(*key_columns(), "text")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to findings (at most one row per `KEY`), aliased as `docs` and `found`."""
    doc, version = key_columns("docs")
    join_condition = (doc == col("found.doc")) & (version == col("found.version"))
    return docs.alias("docs").join(findings.alias("found"), join_condition, how)


def output_columns(docs: DataFrame, new_columns: Mapping[str, Column]) -> list[Column]:
    """Build the projection for a `join_findings` result.

    `new_columns` replace document columns of the same name and are otherwise appended.
    """
    doc_columns = {
        name.lower(): col(f"docs.`{name.replace('`', '``')}`") for name in docs.columns
    }
    return list(
        (
            doc_columns
            | {name: value.alias(name) for name, value in new_columns.items()}
        ).values()
    )
