"""NumPy views of Arrow text columns, and the hashing that the operators' tasks share."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words of several texts. Text `i` has the words `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> Words:
    """Cut texts at ASCII white space. A null text has no words."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets that bound each. A null text is empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, bounds, data = filled.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `utf8`, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Ranges of `data`, which may overlap, as a binary column."""
    whole = data.tobytes()
    return pa.array(
        [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists, and the offsets that bound each. A null list is empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.fill_null(lists.value_lengths(), 0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_slices(texts: pa.Array, n_bytes: int = 1 << 20) -> Iterator[slice]:
    """Consecutive ranges of whole texts with about `n_bytes` each, which bounds working memory."""
    starts = to_utf8_buffers(texts)[1][:-1] // n_bytes
    cuts = [0, *np.flatnonzero(np.diff(starts)) + 1, len(texts)]
    return map(slice, cuts, cuts[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, followed by the running total of `lengths`."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs more than once, and whether it is the one chosen of its kind."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    is_repeated, is_chosen = np.empty((2, len(values)), bool)
    is_repeated[order] = ~(starts & np.roll(starts, -1))
    is_chosen[order] = starts
    return is_repeated, is_chosen


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed
