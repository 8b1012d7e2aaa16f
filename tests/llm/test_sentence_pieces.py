import hashlib
import random
import struct
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rosterlab.llm import queries
from rosterlab.llm.arrays import lengths_to_offsets
from rosterlab.llm.merge_rounds import BpeMerger
from rosterlab.llm.piece_model import PieceModel
from rosterlab.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from rosterlab.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_extra_columns,
    numbered,
    generate_prose,
    collect_dicts,
)

MODEL_PATH = resolve_tokenizer_path(queries.PIECE_TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = PieceModel.parse(Path(MODEL_PATH).read_bytes())
CODEC = PieceCodec(MODEL)
IN_SMALL_CHUNKS = PieceCodec(MODEL, chunk_size=3)

FRAGMENTS = [
    *" ▁\n\t\x00�-=.1aé漢🙂",
    " " * 7,
    "the",
    "ing",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)
IDS = (
    st.integers(0, 3)
    | st.integers(0, 270)
    | st.integers(0, 31_999)
    | st.sampled_from([198, 172])
)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


def reference_bpe_merge(word, ranks):
    tokens = list(word)
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_merge_rounds_match_sequential_bpe_across_ranks_and_chunk_sizes(seed):
    rng, vocab = random.Random(seed), ["a", "b"]
    while len(vocab) < 40:
        parts = [*vocab, "c"]
        new_token = "".join(
            rng.choices(parts, [1 / len(part) ** 2 for part in parts], k=2)
        )
        vocab += [new_token] * (new_token not in vocab)
    ranks = {token: rng.randrange(12) for token in vocab}
    merger = BpeMerger(
        {token: (id_, ranks[token]) for id_, token in enumerate(vocab)}, 40, 1 + seed**2
    )
    words = [
        "".join(rng.choices("abc", [6, 2, 1], k=length)) for length in range(1, 80)
    ]
    words += ["a" * 150, "b" + "ab" * 70]

    code_points = np.array(list(map(ord, "".join(words))))
    symbols, offsets = merger(code_points, lengths_to_offsets(list(map(len, words))))

    tokens = [vocab[symbol] if symbol < 40 else chr(symbol - 40) for symbol in symbols]
    merged = [tokens[start:end] for start, end in zip(offsets, offsets[1:])]
    assert merged == [reference_bpe_merge(word, ranks) for word in words]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.none() | TEXTS, max_size=4))
def test_encode_matches_sentencepiece(texts):
    for codec in (CODEC, IN_SMALL_CHUNKS):
        encoded = codec.encode(pa.array(texts, pa.string()), add_ends=True)
        assert encoded.to_pylist() == list(map(reference_token_ids, texts))


@settings(max_examples=200, deadline=None, database=None)
@given(
    raw=st.lists(
        st.sampled_from(b"a \x80\xa0\xbf\xc3\xe2\xed\xf0\xff"), max_size=9
    ).map(bytes)
)
def test_encode_matches_sentencepiece_on_invalid_utf8(raw):
    encoded = CODEC.encode(pa.array([raw]).view(pa.string()), add_ends=False)
    assert encoded.to_pylist() == [REFERENCE_TOKENIZER.encode(raw)]


@settings(max_examples=500, deadline=None, database=None)
@given(id_lists=st.lists(st.lists(IDS, max_size=8), max_size=4))
def test_decode_matches_sentencepiece(id_lists):
    decoded = CODEC.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


def test_encodes_very_long_words_in_linear_time():
    letters = "".join(random.Random(0).choices("etaoinshr", k=300_000))
    texts = [
        "x" + "-" * 1_000_001,
        "x" + " " * 500_003,
        "abcab" * 100_000,
        "漢字" * 100_000,
        letters,
    ]
    start = time.process_time()
    encoded = CODEC.encode(pa.array(texts), add_ends=True)
    assert time.process_time() - start < 60
    assert encoded.to_pylist() == list(map(reference_token_ids, texts))


def test_edge_case_rows_round_trip(spark):
    rows = numbered([*EDGE_CASE_TEXTS, " lead", "trail  ", generate_prose(0, 100_000)])
    rows += [rows[3], (None, "no id")]

    result = collect_dicts(
        decode_pieces(encode_pieces(documents(spark, rows), MODEL_PATH), MODEL_PATH)
    )

    assert len(result) == len(rows) and keeps_extra_columns(result)
    for row in result:
        assert row["ids"] == reference_token_ids(row["text"]) and row["decoded"] == (
            row["text"] or ""
        )


def test_decode_ignores_null_and_out_of_range_ids():
    id_lists = pa.array(
        [None, [None, -1, 32_000, *REFERENCE_TOKENIZER.encode("so")]],
        pa.list_(pa.int32()),
    )
    assert CODEC.decode(id_lists).to_pylist() == ["", "so"]


def test_empty_input(spark):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )


def test_rejects_model_that_normalizes_text():
    # Append a synthetic normalizer spec that overrides the model's and enables whitespace removal.
    with pytest.raises(ValueError, match="removes spaces"):
        PieceModel.parse(Path(MODEL_PATH).read_bytes() + b"\x1a\x00")


def test_sample_corpus_matches_sentencepiece(spark, data_dir):
    def sha256_hex(content):
        return hashlib.sha256(content).hexdigest()

    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(packed),
            sha256_hex(REFERENCE_TOKENIZER.decode(ids).encode()),
        )
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        for ids in [reference_token_ids(row["text"])]
        for packed in [struct.pack(f"<{len(ids)}I", *ids)]
    ]
    result = queries.piece_round_trip(spark, data_dir)
    assert sorted(map(tuple, result.collect())) == sorted(expected)
