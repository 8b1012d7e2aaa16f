"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns and keep `n_chars` up to date. The first stage filters out null and
empty texts, the third removes duplicate rows, and an empty table passes through. Long texts are not
truncated, and a null doc_id sorts last. See each operator's docstring for other edge cases.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, lit, struct

from rosterlab.llm import jaccard_join, line_dedup, packing, quality, suffix_dedup
from rosterlab.llm.documents import output_columns
from rosterlab.llm.queries import SEQUENCE_LENGTH, WORD_TOKENIZER, read_table
from rosterlab.llm.stage_files import StageFolder, corpus_sizes
from rosterlab.llm.tokenizing import resolve_tokenizer_path
from rosterlab.session import build_session
from rosterlab.sources.scratch import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the weighted quality rules."""
    return quality.filter_by_quality(docs)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each line found in five or more sources from all but the first document with it."""
    cleaned_df = line_dedup.remove_boilerplate(
        _wrap_operator_input(docs, "source"), "source", keep_first=True
    )
    return _replace_text(docs, cleaned_df, col("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard 0.8 on five-word shingles)."""
    return jaccard_join.deduplicate_similar(
        docs, jaccard_join.Similarity(n_words=5, percent=80)
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of 100 bytes or more, respecting character boundaries."""
    deduped_df = suffix_dedup.remove_repeated_spans(
        _wrap_operator_input(docs), min_bytes=100, whole_characters=True
    )
    return _replace_text(docs, deduped_df, col("kept_bytes").cast("string"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, `sequence_id` and `offset`."""
    pieces_df = packing.split_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_LENGTH, end_id=1
    )
    return packing.pack_pieces(pieces_df, SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet.

    The final result stays in scratch space until the application ends. Use `build` for durable
    output.
    """
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir)
    materialized = []
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(*materialized)
        materialized = [docs]
    return docs


def build(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline, writing each stage's table and the training `sequences` to `output`.

    Rerunning after an interruption skips completed stages. If the input files have changed, a new
    `output` directory is required.

    Returns:
        Document and byte counts for the input and after each filtering or deduplication stage.
    """
    docs = read_table(spark, sf_dir)
    stage_folder = StageFolder(output, docs)
    tables = {"documents": docs}
    for name, stage in STAGES:
        docs = tables[name] = stage_folder.result(
            name, partial(stage, spark, docs, sf_dir)
        )
    _, pieces_df = tables.popitem()
    stage_folder.result("sequences", partial(packing.assemble_sequences, pieces_df))
    return corpus_sizes(tables)


def main(argv: Sequence[str] | None = None) -> None:
    """Run `build` from the command line and print the corpus size after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that has documents.parquet")
    parser.add_argument(
        "output", help="a new folder, or that of a run which was stopped"
    )
    parser.add_argument("--master", help="Spark master, such as 'local[*]'")
    args = parser.parse_args(argv)
    build(build_session(args.master), args.data_dir, args.output).show(truncate=False)


def _wrap_operator_input(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the other columns so it cannot overwrite them."""
    row_struct = struct("*").withField("text", lit("")).alias("docs")
    return docs.select("doc_id", "text", *required_cols, row_struct)


def _replace_text(docs: DataFrame, wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Restore the columns of `docs` with the new `text`, dropping rows where it is blank."""
    # A filter would make Spark evaluate the text twice; exploding zero or one element avoids that.
    non_blank_text = explode(F.filter(array(text), lambda x: x.rlike(r"\S")))
    replacements = {"text": col("kept")}
    if "n_chars" in docs.columns:
        replacements["n_chars"] = length("kept").cast(docs.schema["n_chars"].dataType)
    non_blank_df = wrapped_df.select("docs", non_blank_text.alias("kept")).alias(
        "wrapped"
    )
    return non_blank_df.select(output_columns(docs, replacements))


if __name__ == "__main__":
    main()
