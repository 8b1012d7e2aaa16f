"""Content-defined chunking, so that identical passages are always segmented the same way.

A *window* is a fixed-length byte string. Its *anchor* is its minimizer (Roberts et al., 2004): the
fixed-length substring with the smallest hash. Identical windows have identical anchors at the same
offsets. A *segment* is a run of consecutive windows that share an anchor.

A repeated byte or short pattern produces one segment per repetition. All but the first duplicate
the preceding segment, so they are collapsed into a single record, called an *echo*.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rosterlab.llm.arrays import ODD_MULTIPLIER, mix_hash, run_starts, to_utf8_buffers

# `key` is the hash of the anchor, which starts `anchor_offset` bytes into the segment, and
# `digest` is the hash of the whole segment. Echo records have `anchor_offset` set to `ECHO`.
SEGMENT_SCHEMA = (
    "key BIGINT, digest BIGINT, doc BIGINT, version BIGINT, start INT, "
    "n_windows SMALLINT, anchor_offset TINYINT"
)

# Capped so that a segment's windows fit in a single integer bitmask.
MAX_WINDOWS = 62
ECHO = -1

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)


@dataclass(frozen=True)
class Segmenter:
    """Segments texts using `window`-byte windows, collapsing adjacent repeats if `with_echoes`."""

    window: int
    with_echoes: bool = True

    @property
    def anchor(self) -> int:
        """The anchor length in bytes."""
        return max(1, 2 * self.window // 5, self.window - MAX_WINDOWS + 1)

    def expected_segments(self, n_bytes: int) -> int:
        """Estimate the number of segments in `n_bytes` of typical text."""
        return 2 * n_bytes // (self.window - self.anchor + 2)

    def __call__(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield segments for `doc`, `version`, `text` rows. Each window belongs to exactly one."""
        data, offsets = to_utf8_buffers(docs["text"])
        # Windows starting between a text's pair of end boundaries would cross into the next text.
        boundaries = np.sort(np.concatenate([offsets - self.window + 1, offsets]))
        for base in range(0, len(data) - self.window + 1, _WINDOWS_PER_BATCH):
            block = data[base : base + _WINDOWS_PER_BATCH + self.window - 1]
            hashes = _hash_substrings(block, self.anchor)
            anchors = _find_minimizer_positions(hashes, self.window - self.anchor + 1)

            is_start = run_starts(anchors)
            low, high = np.searchsorted(boundaries, [base, base + len(anchors)])
            is_start[boundaries[low:high] - base] = True
            starts = np.flatnonzero(is_start)
            n_windows = np.diff(starts, append=len(anchors))
            doc_indices = np.searchsorted(offsets, base + starts, "right") - 1
            in_bounds = base + starts + self.window <= offsets[doc_indices + 1]
            starts = starts[in_bounds]
            n_windows = n_windows[in_bounds]
            doc_indices = doc_indices[in_bounds]

            digests = self._digests(hashes, starts, n_windows)
            is_repeat = (
                ~(run_starts(digests) | run_starts(doc_indices)) & self.with_echoes
            )
            keep_indices = np.flatnonzero(~is_repeat | run_starts(is_repeat))
            starts = starts[keep_indices]
            n_windows = np.add.reduceat(n_windows, keep_indices)
            doc_indices = doc_indices[keep_indices]
            anchor_offsets = np.where(
                is_repeat[keep_indices], ECHO, anchors[starts] - starts
            )

            yield pa.record_batch(
                {
                    "key": hashes[anchors[starts]].view(np.int64),
                    "digest": digests[keep_indices].view(np.int64),
                    "doc": docs["doc"].take(doc_indices),
                    "version": docs["version"].take(doc_indices),
                    "start": (base + starts - offsets[doc_indices]).astype(np.int32),
                    "n_windows": n_windows.astype(np.int16),
                    "anchor_offset": anchor_offsets.astype(np.int8),
                }
            )

    def _digests(
        self, hashes: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
    ) -> np.ndarray:
        """Hash each segment by combining the hashes of the anchor-sized substrings covering it."""
        last_offset = n_windows - 1 + self.window - self.anchor
        digests = n_windows.astype(np.uint64)
        for offset in range(0, 2 * self.window - self.anchor, self.anchor):
            digests = mix_hash(
                digests + hashes[starts + np.minimum(offset, last_offset)]
            )
        return digests


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of `length` bytes."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_hashes = mix_hash(uint64_view & np.uint64(256 ** min(length, 8) - 1))
    hashes = chunk_hashes[: len(data) - length + 1].copy()
    for offset in range(8, length, 8):
        hashes *= ODD_MULTIPLIER
        hashes += chunk_hashes[min(offset, length - 8) :][: len(hashes)]
    return hashes


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes.

    Only the upper bits are compared, and ties resolve to the lowest index.
    """
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)
