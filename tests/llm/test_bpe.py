import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from tokenizers.models import BPE

from rosterlab.llm import bpe, queries
from rosterlab.llm.bpe import PrefixEncoder, decode_ids, encode_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_extra_columns,
    numbered,
    generate_prose,
    collect_dicts,
)
from tests.llm.test_tokens import (
    BYTES,
    REFERENCE_TOKENIZERS,
    TEXTS,
    WORDS,
    reference_token_ids,
)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(sorted(tokens))}
    encoder = PrefixEncoder(vocabulary, merges)
    reference_bpe = BPE(vocabulary, merges)

    for length in range(1, 200):
        word = "".join(rng.choices("abc", [5, 2, 1], k=length))
        assert encoder.encode(word) == [
            token.id for token in reference_bpe.tokenize(word)
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(text=TEXTS)
def test_token_ids_match_reference_tokenizer(text):
    assert bpe._load_column_encoder(BYTES)(pa.array([text])).to_pylist() == [
        reference_token_ids(BYTES, text)
    ]


def test_encode_decode_round_trip_preserves_text(spark):
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            "a" * 100_001,
            " " * 5000,
            "=-" * 999,
            generate_prose(0, 100_000),
        ]
    )
    rows += [rows[3], (None, "no id")]

    result = collect_dicts(
        decode_ids(encode_texts(documents(spark, rows), BYTES), BYTES)
    )

    assert len(result) == len(rows) and keeps_extra_columns(result)
    for row in result:
        assert row["ids"] == reference_token_ids(BYTES, row["text"])
        assert row["decoded"] == (row["text"] or "")


def test_decode_handles_malformed_and_unknown_ids(spark):
    id_lists = [
        reference_token_ids(BYTES, "🙂漢")[1:],
        [50256, 60_000, 64],
        list(range(256)),
        [],
    ]
    ids_df = spark.createDataFrame(
        [[ids] for ids in [*id_lists, None, [None, -1]]], "ids ARRAY<INT>"
    )
    expected = [
        REFERENCE_TOKENIZERS[BYTES].decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert [row.decoded for row in decode_ids(ids_df, BYTES).collect()] == [
        *expected,
        "",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_ids(encode_texts(documents(spark, []), BYTES), BYTES).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe._load_column_encoder(WORDS)


def test_bpe_round_trip_query_matches_reference_on_sample_corpus(spark, data_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"] or ""),
        )
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        for ids in [reference_token_ids(BYTES, row["text"])]
    ]
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, data_dir).collect())
    ) == sorted(expected)
