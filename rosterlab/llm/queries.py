"""Queries that run each operator on a full table in a data directory, with compact output rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2, size

from rosterlab.llm import (
    bpe,
    collocations,
    html_extraction,
    impact_search,
    jaccard_join,
    licenses,
    line_dedup,
    packing,
    quality,
    sentence_pieces,
    suffix_dedup,
    token_files,
)
from rosterlab.llm.tokenizing import ids_as_bytes, ids_crc32, resolve_tokenizer_path
from rosterlab.sources.scratch import materialize_as_table, resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 100+ bytes; return per-document counts and a hash of the kept bytes."""
    return suffix_dedup.remove_repeated_spans(
        read_table(spark, data_dir), min_bytes=100
    ).selectExpr(
        "doc_id",
        "CAST(zeroifnull(octet_length(text)) AS BIGINT) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(removed_spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches by integer inner product for each `vec_id` divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = materialize_as_table(
        impact_search.quantize_embeddings(embeddings, scale=256)
    )
    index = impact_search.build_index(vectors)
    return impact_search.search(index, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    similarity = jaccard_join.Similarity(n_words=4, percent=85)
    return jaccard_join.find_similar_groups(read_table(spark, data_dir), similarity)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's location and checksum."""
    docs = read_table(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, end_id=1, as_bytes=True
    )
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(with_checksums, SEQUENCE_LENGTH)


def written_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    path = resolve_output_folder(spark, output)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir), path, tokenizer_path, end_id=2
    )
    stored = token_files.read_token_files(spark, path)
    return stored.withColumn("ids_crc32", ids_crc32("ids")).drop("ids")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its filter decision and the reasons for it."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    predictions = quality.score_quality(read_table(spark, data_dir))
    return predictions.select(
        "doc_id", *count_cols, "base_failed", "kept", "probability", "objections"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    cleaned = line_dedup.remove_boilerplate(
        read_table(spark, data_dir), "source", min_sites=5
    )
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and how freely it may be reused."""
    return licenses.scan_licenses(
        read_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with BPE, and hash the ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode_texts(read_table(spark, data_dir), tokenizer_path)
    return bpe.decode_ids(encoded, tokenizer_path).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_extraction.extract_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash the ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    encoded = sentence_pieces.encode_pieces(read_table(spark, data_dir), model_path)
    return sentence_pieces.decode_pieces(encoded, model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_as_bytes("ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-4 words that occur at least 30 times."""
    frequent = collocations.frequent_phrases(
        read_table(spark, data_dir), min_count=30, max_words=4
    )
    return collocations.rank_collocations(
        collocations.collocations(frequent), 2000
    ).selectExpr(
        "lang",
        "CAST(rank AS BIGINT) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_in_lang AS n",
        "score",
    )
