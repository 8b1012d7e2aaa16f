"""A table of phrase occurrences, sorted by piece and position and stored in blocks.

A *piece* is a text segment between punctuation marks, and a *position* is a word index within it. A
block is one Spark row holding a bounded range of the table, which is far cheaper than one row per
occurrence. It contains two small Parquet tables:

- `occurrences`: `piece`, `position`, and the phrase's dictionary `code`, its index in `phrases`.
- `phrases`: the block's distinct phrases, each with its local `count`. Words are keyed by
  `WORD_KEY`, and longer phrases by `PAIR_KEY`: the ids of their two subphrases one word shorter.

Each block overlaps the next by a few words, so it can build every phrase that starts in it.
Occurrences at or after its `end` belong to the next block and are not counted here. Block ids are
spaced so that `block + code` is unique.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext

from rosterlab.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    run_starts,
    text_slices,
    to_utf8_buffers,
)

BLOCK = pa.schema(
    {
        "block": pa.int64(),
        "lang": pa.string(),
        "end": pa.int64(),
        "n_occurrences": pa.int64(),
        "n_phrases": pa.int64(),
        "occurrences": pa.binary(),
        "phrases": pa.binary(),
    }
)
WORD_KEY = {"lang": "STRING", "word": "STRING"}
PAIR_KEY = {"head": "BIGINT", "tail": "BIGINT"}

# Delimiter bytes that end a piece, and those that only end a word.
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_WORD_ENDS = b" \t"
_IS_PIECE_DELIMITER = np.isin(np.arange(256), list(_PIECE_ENDS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_PIECE_ENDS + _WORD_ENDS))
_TEXT_BYTES_PER_BATCH = 1 << 22

Batches = Iterator[pa.RecordBatch]


def build_word_blocks(batches: Batches, block_size: int, overlap: int) -> Batches:
    """Yield blocks of single-word occurrences from `lang`, `text` rows, lowercasing ASCII only."""
    block_id = TaskContext.get().partitionId() << 38
    for lang, texts in _group_by_language(batches):
        words, piece_ids = _split(pc.ascii_lower(texts))
        for start in range(0, len(words), block_size):
            block_slice = slice(start, start + block_size + overlap)
            is_start = run_starts(piece_ids[block_slice])
            piece = np.cumsum(is_start, dtype=np.int32) - 1
            position = (np.arange(len(piece)) - np.flatnonzero(is_start)[piece]).astype(
                np.int32
            )
            encoded = words[block_slice].dictionary_encode()
            rows = pa.record_batch(
                {"piece": piece, "position": position, "code": encoded.indices}
            )
            keys = {
                "lang": pa.repeat(lang, len(encoded.dictionary)),
                "word": encoded.dictionary,
            }
            yield _build_block(
                block_id,
                lang,
                int(_position_keys(rows)[:block_size][-1]) + 1,
                rows,
                keys,
            )
            block_id += len(rows)


def phrase_entries(blocks: Batches) -> Batches:
    """Explode each block into one row per phrase: its key, `count`, `block` and `code`."""
    for batch in blocks:
        for block_id, serialized in zip(batch["block"], batch["phrases"]):
            phrases = _deserialize_batch(serialized)
            phrases = phrases.append_column("block", pa.repeat(block_id, len(phrases)))
            yield phrases.append_column(
                "code", pa.array(np.arange(len(phrases), dtype=np.int32))
            )


def extend_phrase_block(block: pa.Table, frequent: pa.Table) -> pa.Table:
    """Build the (n+1)-gram block from a block and the `code` and `id` of its frequent n-grams."""
    rows = _deserialize_batch(block["occurrences"][0])
    ids = np.full(block["n_phrases"][0].as_py(), -1)
    ids[frequent["code"].to_numpy()] = frequent["id"].to_numpy()
    rows = rows.filter(ids[rows["code"].to_numpy()] >= 0)

    positions = _position_keys(rows)
    codes = rows["code"].to_numpy()
    left, right = _merge_join(positions + 1, positions)
    if not len(left):
        return BLOCK.empty_table()
    encoded = pa.array(
        codes[left].astype(np.int64) << 32 | codes[right]
    ).dictionary_encode()
    pairs = encoded.dictionary.to_numpy()
    keys = {"head": ids[pairs >> 32], "tail": ids[pairs & 0xFFFFFFFF]}
    rows = rows.drop_columns("code").take(left).append_column("code", encoded.indices)
    header = (block[name][0].as_py() for name in ("block", "lang", "end"))
    return pa.Table.from_batches([_build_block(*header, rows, keys)])


def _build_block(
    block_id: int, lang: str, end: int, rows: pa.RecordBatch, keys: dict
) -> pa.RecordBatch:
    phrases = pa.record_batch(keys)
    owned_codes = rows["code"].to_numpy()[_position_keys(rows) < end]
    counts = np.bincount(owned_codes, minlength=len(phrases)).astype(np.int32)
    tables = map(
        _serialize_batch, [rows, phrases.append_column("count", pa.array(counts))]
    )
    fields = [block_id, lang, end, len(owned_codes), len(phrases), *tables]
    return pa.record_batch([[field] for field in fields], BLOCK)


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    # Small or slowly increasing integers compress far better with byte stream split encoding.
    int_cols = [field.name for field in rows.schema if pa.types.is_integer(field.type)]
    options = {
        "use_byte_stream_split": int_cols,
        "use_dictionary": False,
        "write_statistics": False,
    }
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(rows), sink, compression="zstd", **options)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    rows = pq.ParquetFile(pa.BufferReader(serialized.as_py())).read(use_threads=False)
    return pa.concat_batches(rows.to_batches())


def _group_by_language(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        sorted_batch = batch.sort_by("lang")
        runs = pc.run_end_encode(sorted_batch["lang"])
        ends = runs.run_ends.to_pylist()
        for lang, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            texts = sorted_batch["text"][start:end]
            yield from (
                (lang, texts[chunk])
                for chunk in text_slices(texts, _TEXT_BYTES_PER_BATCH)
            )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, and the id of the piece each belongs to."""
    data, offsets = to_utf8_buffers(texts)
    data = np.insert(data, offsets, _PIECE_ENDS[0])
    is_in_word = _IS_WORD_BYTE[data]
    boundaries = np.flatnonzero(is_in_word[1:] != is_in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    words = binary_array(data[is_in_word], lengths_to_offsets(ends - starts)).cast(
        pa.string()
    )
    return words, np.searchsorted(np.flatnonzero(_IS_PIECE_DELIMITER[data]), starts)


def _position_keys(rows: pa.RecordBatch) -> np.ndarray:
    """Pack `piece` and `position` into one order-preserving 64-bit key."""
    return rows["piece"].to_numpy().astype(np.int64) << 32 | rows["position"].to_numpy()


def _merge_join(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two ascending arrays of unique keys and return the matching indices in each."""
    keys = np.concatenate([left, right])
    # A stable sort detects the two sorted runs and merges them in one pass.
    order = np.argsort(keys, kind="stable")
    matches = np.flatnonzero(~run_starts(keys[order]))
    return order[matches - 1], order[matches] - len(left)
