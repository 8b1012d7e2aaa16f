"""Tokenize text columns, caching the token ids of each distinct word per Python worker."""

import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType
from tokenizers import Tokenizer

from rosterlab.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    text_slices,
    to_utf8_buffers,
)

_IDS_TYPE = pa.list_(pa.int32())
_TEXT_BYTES_PER_BATCH = 1 << 22
_CACHE_BYTES = 40 << 20
_PARTS_PER_CALL = 256

# Synthetic text covering the word boundary cases that tokenizers handle differently.
_PROBE_TEXT = "It's  a\ttest,\n\n 12 345 é\u00a0 x \u0301y ΟΔΟΣ 'll .\r\n... 漢字 end "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@arrow_udf(LongType())
def ids_crc32(id_lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of token ids, serialised as little-endian uint32."""
    ids, offsets = flatten_lists(id_lists)
    id_arrays = np.split(ids.to_numpy().astype("<u4"), offsets[1:])[:-1]
    return pa.array(map(zlib.crc32, id_arrays), pa.int64())


@arrow_udf(BinaryType())
def ids_as_bytes(id_lists: pa.Array) -> pa.Array:
    """Serialise each list of token ids as little-endian uint32."""
    ids, offsets = flatten_lists(id_lists)
    return binary_array(ids.to_numpy().astype("<u4"), 4 * offsets).cast(pa.binary())


class WordwiseEncoder:
    """Tokenizes text columns using `encode`, which maps a batch of strings to token id lists.

    Texts are split at word boundaries and each word's token ids are cached. This is correct as
    long as no token depends on text across a boundary, as with common pre-tokenization patterns.
    If splitting changes the ids of a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]) -> None:
        self._encode = encode
        self._parts = pa.array([], pa.large_binary())
        self._ids = pa.array([], _IDS_TYPE)
        self._may_cut = True
        self._may_cut = self(pa.array([_PROBE_TEXT])).to_pylist() == list(
            encode([_PROBE_TEXT])
        )

    def __call__(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        return pa.concat_arrays(list(self._encoded_slices(texts, end_id)))

    def _encoded_slices(
        self, texts: pa.Array, end_id: int | None
    ) -> Iterator[pa.Array]:
        for batch_slice in text_slices(texts, _TEXT_BYTES_PER_BATCH):
            data, offsets = to_utf8_buffers(texts[batch_slice])
            is_boundary = (
                _word_ends(data) if self._may_cut else np.zeros(len(data) + 1, bool)
            )
            is_boundary[offsets] = True
            splits = np.flatnonzero(is_boundary)
            parts = binary_array(data, splits).dictionary_encode()
            ids, id_offsets = flatten_lists(
                self._look_up(parts.dictionary).take(parts.indices)
            )
            bounds = id_offsets[np.searchsorted(splits, offsets)]
            if end_id is not None:
                ids = np.insert(ids.to_numpy(), bounds[1:], end_id)
                bounds += np.arange(len(bounds))
            yield list_array(ids, bounds)
            # Each slice copies the growing cache, and Arrow's pool would retain the freed memory.
            pa.default_memory_pool().release_unused()

    def _look_up(self, parts: pa.Array) -> pa.Array:
        """Return the token ids for distinct `parts`, encoding and caching any cache misses."""
        part_indices = pc.index_in(self._parts, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(len(misses))
        new_ids = self._encode(
            [part.decode(errors="replace") for part in misses.to_pylist()]
        )
        self._parts = pa.concat_arrays([self._parts, misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, _IDS_TYPE)])
        id_lists = self._ids.take(cache_indices)
        # Evict the newer half of the cache, since frequent words tend to be cached first.
        while self._parts.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._parts) // 2
            self._parts, self._ids = self._parts[:half], self._ids[:half]
        return id_lists


@cache
def get_library_encoder(tokenizer_path: str) -> WordwiseEncoder:
    """Return the encoder for a Hugging Face `tokenizers` file, cached per process.

    The encoder adds no special tokens, does not truncate or pad, and treats a null text as empty.
    """
    # Default to no tokenizer parallelism, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().items()
    separators = [
        (id_, t.content)
        for id_, t in added_tokens
        if not (t.lstrip or t.rstrip or t.single_word)
    ]

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_batch(parts: list[str]) -> Iterable[list[int]]:
        """Encode parts in one call, joined by a special token, to amortise per-call overhead."""
        for separator_id, separator in separators[:1]:
            ids = encode(separator.join(parts))
            splits = [index for index, id_ in enumerate(ids) if id_ == separator_id]
            if len(splits) == len(parts) - 1:
                return (
                    ids[a + 1 : b] for a, b in zip([-1, *splits], [*splits, len(ids)])
                )
        return map(encode, parts)

    def encode_all(parts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(parts), _PARTS_PER_CALL):
            yield from encode_batch(parts[start : start + _PARTS_PER_CALL])

    return WordwiseEncoder(encode_all)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag word boundaries: a space or line feed after non-whitespace, or `.` or `,` after a-z."""
    is_boundary = np.append(
        (data == 0x20) | (data == 0x0A) | (data == 0x2E) | (data == 0x2C), False
    )
    positions = np.flatnonzero(is_boundary)
    prev1, prev2, prev3 = (data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3))
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three with E1, E2 or E3.
    follows_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary[positions] = np.where(
        data[positions] <= 0x20, follows_non_space, (prev1 > 0x60) & (prev1 < 0x7B)
    )
    return is_boundary
