"""Vectorized BPE merging of many words, in rounds over one flat symbol array.

Each round uses a segmented minimum to find every word's lowest-ranked pair, taking the leftmost on
ties. Those pairs are merged in one step, the array is compacted, and words with no mergeable pair
are dropped. The merge order matches running a priority queue on each word separately.

A word needs one round per merge, so long words are merged in chunks. A symbol sequence is the BPE
encoding if and only if every adjacent pair is the BPE encoding of its own text. So only a window
around each chunk boundary needs re-merging, widened until its outermost symbols are unchanged.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np

from rosterlab.llm.arrays import ODD_MULTIPLIER, lengths_to_offsets, run_starts

_NO_PAIR = np.iinfo(np.int32).max
_N_CODE_POINTS = 0x110000
_SYMBOLS_PER_BATCH = 1 << 16
# Initial number of symbols re-merged on each side of a chunk boundary; also the growth factor.
_REACH = 4


class BpeMerger:
    """Apply BPE merges using a vocabulary that maps each piece's text to its id and rank.

    Two symbols merge if their concatenated text is in the vocabulary. An out-of-vocabulary
    character gets the symbol id `n_ids` plus its code point.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, tuple[int, int]],
        n_ids: int,
        chunk_size: int = 128,
    ) -> None:
        self._chunk_size = chunk_size
        self._of_code_point = np.arange(n_ids, n_ids + _N_CODE_POINTS, dtype=np.int32)
        for text, (id_, _) in vocabulary.items():
            if len(text) == 1:
                self._of_code_point[ord(text)] = id_
        symbols = {
            char: int(self._of_code_point[ord(char)])
            for char in set("".join(vocabulary))
        }
        symbols |= {text: id_ for text, (id_, _) in vocabulary.items()}
        self._characters = {
            symbols[text]: [symbols[char] for char in text] for text in vocabulary
        }
        self._ranks = np.full(n_ids + 1, _NO_PAIR, np.int64)
        for id_, rank in vocabulary.values():
            self._ranks[id_] = rank
        self._pairs = _PairTable(
            [
                (symbols[text[:split]], symbols[text[split:]], symbols[text])
                for text in vocabulary
                for split in range(1, len(text))
                if text[:split] in symbols and text[split:] in symbols
            ]
        )

    def __call__(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return merged symbols and their bounds for words `code_points[bounds[i]:bounds[i + 1]]`.

        Words must be non-empty.
        """
        n_chunks = -(-np.diff(bounds) // self._chunk_size)
        first_chunks = lengths_to_offsets(n_chunks)
        words = np.repeat(np.arange(len(n_chunks)), n_chunks)
        starts = (
            bounds[words]
            + (np.arange(len(words)) - first_chunks[words]) * self._chunk_size
        )
        lengths = np.diff(starts, append=bounds[-1])
        symbols, chunk_bounds = self._merge(self._of_code_point[code_points], lengths)

        lengths = np.diff(chunk_bounds[first_chunks])
        parts = []
        copied_to = 0
        long_words = np.flatnonzero(n_chunks > 1)
        offsets_by_word = [
            chunk_bounds[first_chunks[word] :][: n_chunks[word] + 1]
            for word in long_words
        ]
        boundary_windows = (
            symbols[
                max(boundary - _REACH, offsets[0]) : min(boundary + _REACH, end)
            ].tolist()
            for offsets in offsets_by_word
            for boundary, end in zip(offsets[1:], offsets[2:])
        )
        cache = self._merged_anew(set(map(tuple, boundary_windows)))
        for word, offsets in zip(long_words, offsets_by_word):
            merged = symbols[offsets[0] : offsets[1]].tolist()
            for start, end in zip(offsets[1:], offsets[2:]):
                self._append(merged, symbols[start:end].tolist(), cache)
            parts += [symbols[copied_to : offsets[0]], np.array(merged, np.int32)]
            lengths[word], copied_to = len(merged), offsets[-1]
        return np.concatenate([*parts, symbols[copied_to:]]), lengths_to_offsets(
            lengths
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of the given lengths in batches and return the symbols and their bounds."""
        bounds = lengths_to_offsets(lengths)
        batch_starts = np.flatnonzero(run_starts(bounds[:-1] // _SYMBOLS_PER_BATCH))[1:]
        batches = np.split(symbols, bounds[batch_starts]), np.split(
            lengths, batch_starts
        )
        merged = np.concatenate(list(map(self._rounds, *batches)))
        positions = np.flatnonzero(merged >= 0)
        return merged[positions], np.searchsorted(positions, bounds)

    def _rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each fully merged symbol at the index of its first character, and -1 elsewhere."""
        result = np.full(len(symbols), -1, np.int32)
        source_idx = np.arange(len(symbols))
        # The result of merging each symbol with the next in its word; -1 has rank `_NO_PAIR`.
        merges = self._pairs.find(symbols, np.roll(symbols, -1))
        merges[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            ends = np.cumsum(lengths)
            starts = ends - lengths
            min_keys = np.minimum.reduceat(
                self._ranks[merges] << 32 | np.arange(len(merges)), starts
            )
            has_pair = min_keys >> 32 != _NO_PAIR
            is_active = np.repeat(has_pair, lengths)
            result[source_idx[~is_active]] = symbols[~is_active]

            pos = min_keys[has_pair] & 0xFFFFFFFF
            starts = starts[has_pair]
            ends = ends[has_pair]
            symbols[pos], merges[pos], is_active[pos + 1] = merges[pos], -1, False
            with_prev = pos[pos > starts]
            with_next = pos[pos + 2 < ends]
            merges[with_prev - 1] = self._pairs.find(
                symbols[with_prev - 1], symbols[with_prev]
            )
            merges[with_next] = self._pairs.find(
                symbols[with_next], symbols[with_next + 2]
            )

            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            merges = merges[active]
            source_idx = source_idx[active]
            lengths = lengths[has_pair] - 1
        return result

    def _append(
        self, prefix: list[int], chunk: list[int], cache: dict[tuple, list[int]]
    ) -> None:
        """Append a word's next chunk to `prefix` in place, re-merging around the boundary."""
        radius = _REACH
        while True:
            window = (*prefix[-radius:], *chunk[:radius])
            if window not in cache:
                cache |= self._merged_anew({window})
            remerged = cache[window]
            is_left_stable = radius >= len(prefix) or remerged[0] == window[0]
            if is_left_stable and (radius >= len(chunk) or remerged[-1] == window[-1]):
                prefix[-radius:] = remerged + chunk[radius:]
                return
            radius *= _REACH

    def _merged_anew(self, words: set[tuple]) -> dict[tuple, list[int]]:
        """Map each symbol sequence to the result of re-merging it from its characters."""
        expanded = [
            [c for sym in word for c in self._characters.get(sym, [sym])]
            for word in words
        ]
        lengths = np.array([len(word) for word in expanded], np.int64)
        symbols, bounds = self._merge(
            np.fromiter(chain.from_iterable(expanded), np.int32), lengths
        )
        return {
            word: symbols[a:b].tolist() for word, a, b in zip(words, bounds, bounds[1:])
        }


class _PairTable:
    """A hash table from symbol pairs to merged symbols, with vectorized lookup."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._n_bits = (8 * len(merges) + 1).bit_length()
        # Collisions use linear probing; the extra slots keep probes from running off the end.
        self._keys = np.full(2**self._n_bits + len(merges) + 1, -1, np.int64)
        self._values = np.full(len(self._keys), -1, np.int32)
        keys = left << 32 | right
        for key, slot, value in zip(
            keys.tolist(), self._slots(keys).tolist(), merged.tolist()
        ):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._values[slot] = key, value

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged symbol for each pair, or -1 if there is none."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._values[slots]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * ODD_MULTIPLIER >> np.uint64(64 - self._n_bits)
        ).view(np.int64)
