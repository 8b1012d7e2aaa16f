"""Test tokenization, packing and token files against whole-text encoding with `tokenizers`."""

import json
import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pyarrow.orc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlab.llm import queries, tokenizing
from rosterlab.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from rosterlab.llm.token_files import read_token_files, write_token_files
from rosterlab.llm.tokenizing import get_library_encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_prose,
    collect_dicts,
)

BYTES = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
WORDS = resolve_tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}

FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003\u3000'.1aéèΣ\u0301漢",
    "'s",
    "ll",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


def reference_token_ids(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def sample_ids(data_dir, path, end_id):
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {
        row["doc_id"]: [*reference_token_ids(path, row["text"]), end_id] for row in rows
    }


def validate_and_count_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [0, *accumulate(lengths)][:-1] == list(offsets) and sum(
            lengths
        ) <= capacity
    return len(sequences)


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["bytes", "words"])
@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.none() | TEXTS, max_size=5))
def test_wordwise_encoding_matches_whole_text_encoding(path, texts):
    encoded = get_library_encoder(path)(pa.array(texts, pa.string()), end_id=7)
    assert encoded.to_pylist() == [
        [*reference_token_ids(path, text), 7] for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    encoder = tokenizing.WordwiseEncoder(
        lambda parts: [reference_token_ids(BYTES, p) for p in parts]
    )
    for text in (generate_prose(seed, 200, vocabulary=300) for seed in range(5)):
        assert encoder(pa.array([text])).to_pylist() == [
            reference_token_ids(BYTES, text)
        ]


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    config = json.loads(REFERENCE_TOKENIZERS[BYTES].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    expected = Tokenizer.from_file(str(path)).encode("one\ntwo").ids
    assert get_library_encoder(str(path))(pa.array(["one\ntwo"])).to_pylist() == [
        expected
    ]


def test_packing_preserves_documents_and_splits_only_at_capacity(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "a " * 127,
        generate_prose(0, 20_000),
    ]
    rows = numbered(texts + [generate_prose(seed, seed % 25) for seed in range(300)])
    rows += [rows[-1], (None, "no id")]
    expected = Counter(
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for doc_id, text in rows
        for ids in [[*reference_token_ids(WORDS, text), 1]]
        for start in range(0, len(ids), 64)
    )

    pieces_df = split_into_pieces(documents(spark, rows), WORDS, 64, end_id=1)
    packed_df = pack_pieces(pieces_df, 64, group_size=100)

    pieces = collect_dicts(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert expected == Counter(
        (p["doc_id"], p["piece"], p["start"], tuple(ids[: p["length"]]))
        for p in pieces
        for ids in [sequences[p["sequence_id"]][p["offset"] :]]
    )
    assert (
        validate_and_count_sequences(pieces, 64)
        < 1.02 * sum(map(len, sequences.values())) / 64
    )


def test_later_rounds_merge_underfilled_bins_from_small_groups(spark):
    lengths = random.Random(0).choices(range(1, 9), k=2000)
    pieces_df = spark.createDataFrame(
        pa.table({"length": lengths, "item": lengths, "bin": lengths})
    )
    packed = collect_dicts(pack_pieces(pieces_df, 1000, group_size=20))
    assert all(row["item"] == row["bin"] == row["length"] for row in packed)
    assert (
        len(packed) == 2000
        and validate_and_count_sequences(packed, 1000)
        <= math.ceil(sum(lengths) / 1000) + 2
    )


def reference_best_fit_count(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return len(loads)


def test_tree_packing_is_close_to_best_fit_unless_stopped_early(spark):
    lengths = random.Random(1).choices(range(20, 75), k=1500)
    pieces_df = spark.createDataFrame(pa.table({"length": lengths}))
    n_single_task, n_tree, n_early_stop = (
        validate_and_count_sequences(
            collect_dicts(pack_pieces(pieces_df, 100, **options)), 100
        )
        for options in ({}, {"group_size": 150}, {"group_size": 150, "min_gain": 1})
    )
    assert n_single_task == reference_best_fit_count(lengths, 100)
    assert n_tree <= 1.04 * n_single_task and n_tree <= n_early_stop


def test_packing_handles_unpairable_pieces_and_invalid_lengths(spark):
    pieces_df = spark.createDataFrame(pa.table({"length": [51] * 200 + [101, 0, None]}))
    packed = collect_dicts(pack_pieces(pieces_df, 100, group_size=10))
    assert {row["length"] for row in packed if row["sequence_id"] is None} == {
        101,
        0,
        None,
    }
    assert (
        validate_and_count_sequences(
            [row for row in packed if row["length"] == 51], 100
        )
        == 200
    )


def test_sample_corpus_packing_matches_reference(spark, data_dir):
    ids_by_doc = sample_ids(data_dir, WORDS, end_id=1)
    expected = [
        (doc_id, start // 4096, start, len(piece), checksum(piece))
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
        for piece in [ids[start : start + 4096]]
    ]
    packed = collect_dicts(queries.packed_pieces(spark, data_dir))
    assert sorted(tuple(row.values())[:5] for row in packed) == expected
    assert (
        validate_and_count_sequences(packed, 4096)
        <= 1.005 * sum(map(len, ids_by_doc.values())) / 4096 + 1
    )


def test_token_files_round_trip_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            generate_prose(0, 100_000),
            *(generate_prose(n, n % 40) for n in range(500)),
        ]
    )
    rows = [*sorted([*rows, rows[-1]]), (None, "no id")]
    expected_ids = [[*reference_token_ids(BYTES, text), 2] for _, text in rows]
    starts = [0, *accumulate(map(len, expected_ids))]

    write_token_files(documents(session, rows), str(tmp_path), BYTES, end_id=2)

    stored = read_token_files(session, str(tmp_path)).orderBy("start").collect()
    assert list(map(tuple, stored)) == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, expected_ids)
    ]
    files = [
        pyarrow.orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))
    ]
    assert len(files) > 1 and {file.row_index_stride for file in files} == {1000}
    assert [
        ids for file in files for ids in file.read()["ids"].to_pylist()
    ] == expected_ids


def test_point_lookup_skips_rows_using_index_and_bloom_filter(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    docs_df = session.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "repeat(id || ' ', 40) AS text"
    )
    write_token_files(docs_df, str(tmp_path), BYTES, end_id=2, stripe_bytes=1 << 16)
    assert pyarrow.orc.ORCFile(next(tmp_path.glob("tokens/*.orc"))).nstripes > 1

    def count_matched_and_scanned_rows(doc_id):
        matched_df = session.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        n_matched = len(matched_df.collect())
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    n_matched, n_scanned = count_matched_and_scanned_rows(20_100)
    assert n_matched == 1 and n_scanned <= 1000
    assert count_matched_and_scanned_rows(20_101) == (0, 0)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), BYTES, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), WORDS, 64, end_id=1), 64
        ).collect()
        == []
    )


def test_sample_corpus_token_files_match_reference(spark, data_dir):
    ids_by_doc = sample_ids(data_dir, BYTES, end_id=2)
    starts = [0, *accumulate(map(len, ids_by_doc.values()))]
    assert sorted(map(tuple, queries.written_tokens(spark, data_dir).collect())) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
