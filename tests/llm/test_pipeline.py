import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    keeps_extra_columns,
    generate_prose,
    collect_dicts,
)
from tests.llm.test_quality import generate_corrupted_text
from tests.llm.test_tokens import (
    WORDS,
    reference_token_ids,
    validate_and_count_sequences,
)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    footer = "Sign up to the newsletter."
    passage = f"«{generate_prose(900, 60)}»"
    clean = {doc_id: generate_prose(doc_id, 150) for doc_id in range(40)}
    texts = (
        clean
        | {doc_id: f"{clean[doc_id]}\n{footer}" for doc_id in range(6)}
        | {10: f"{clean[10]}:{passage}", 11: f"{clean[11]};{passage}"}
        | {50: clean[20], 51: apply_random_edits(clean[21], 1, 1)}
        | dict(
            enumerate(
                [*map(generate_corrupted_text, range(100, 108)), *EDGE_CASE_TEXTS], 60
            )
        )
    )
    rows = [*texts.items(), (30, clean[30])]
    sources = [f"site {doc_id}" if doc_id != 7 else None for doc_id, _ in rows]
    docs = documents(spark, rows, source=sources, kept_bytes=sources, n_lines=sources)
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")

    after_quality = {doc_id: text for doc_id, text in texts.items() if doc_id < 60}
    after_line_dedup = after_quality | {doc_id: clean[doc_id] for doc_id in range(1, 6)}
    after_doc_dedup = {
        doc_id: text for doc_id, text in after_line_dedup.items() if doc_id < 50
    }
    after_passage_dedup = after_doc_dedup | {11: f"{clean[11]};"}
    schema = docs.dtypes
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [after_quality, after_line_dedup, after_doc_dedup, after_passage_dedup],
    ):
        stage(spark, docs, "unused").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        result = collect_dicts(docs)
        assert {row["doc_id"]: row["text"] for row in result} == expected, name
        assert docs.dtypes == schema and keeps_extra_columns(result)
        assert all(row["n_chars"] == len(row["text"]) for row in result)
        assert all(
            row["kept_bytes"] == row["n_lines"] == row["source"] for row in result
        )

    pieces = collect_dicts(corpus_pipeline.STAGES[-1][1](spark, docs, "unused"))
    assert sorted((piece["doc_id"], piece["ids"]) for piece in pieces) == [
        (doc_id, [*reference_token_ids(WORDS, text), 1])
        for doc_id, text in after_passage_dedup.items()
    ]
    assert (
        validate_and_count_sequences(pieces, 4096)
        <= sum(piece["length"] for piece in pieces) / 4096 + 2
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, [], source=[]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_handles_long_text_and_null_id(spark, tmp_path):
    long_text = generate_prose(0, 300_000)
    short_text = generate_prose(1, 150)
    rows = [
        (1, f"{long_text}\n{long_text[:5000]}"),
        (None, short_text),
        (None, short_text),
        (None, apply_random_edits(long_text, 1, 9)),
    ]
    documents(spark, rows, source=[None] * 4).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    token_ids = {1: [], None: []}
    for piece in collect_dicts(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece")
    ):
        token_ids[piece["doc_id"]] += piece["ids"]

    assert token_ids == {
        1: [*reference_token_ids(WORDS, long_text), 1],
        None: [*reference_token_ids(WORDS, short_text), 1],
    }


def test_pipeline_handles_invalid_utf8(spark, tmp_path):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    texts = [
        generate_prose(0, 90).encode() + b" caf\xe9 \xff end",
        b"\x80" + generate_prose(1, 90).encode(),
    ]
    docs = spark.createDataFrame(pa.table({"doc_id": [0, 1], "raw": texts}))
    docs = docs.selectExpr("doc_id", "string(raw) AS text", "'site' AS source")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id"))

    decoded_texts = [text.decode(errors="replace") for text in texts]
    assert [piece["ids"] for piece in pieces] == [
        [*reference_token_ids(WORDS, t), 1] for t in decoded_texts
    ]


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    valid_rows = [(doc_id, generate_prose(doc_id, 150)) for doc_id in range(20)]
    invalid_rows = [(20, None), (21, "one")]
    documents(spark, valid_rows + invalid_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    paths = str(tmp_path), str(tmp_path / "out")
    first_stage, *_, last_stage = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build(spark, *paths)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], interrupt), last_stage]
    )
    sizes = corpus_pipeline.build(spark, *paths).collect()

    n_bytes = sum(len(text) for _, text in valid_rows)
    assert sizes == [("documents", 22, n_bytes + 3), ("quality_rules", 20, n_bytes)]
    sequences = collect_dicts(spark.read.parquet(str(tmp_path / "out/sequences")))
    assert sorted(doc_id for row in sequences for doc_id in row["doc_ids"]) == list(
        range(20)
    )
