"""Vectorised SentencePiece BPE encoding and decoding.

SentencePiece (Kudo and Richardson, 2018) applies merges to the whole text and treats spaces as
ordinary symbols. If no piece contains a space after a non-space character, no merge can cross a
word boundary. In that case, texts are split into words and each batch's distinct words are encoded
together by `merge_rounds`. Out-of-vocabulary characters use byte fallback.
"""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rosterlab.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    text_slices,
    to_utf8_buffers,
)
from rosterlab.llm.merge_rounds import BpeMerger
from rosterlab.llm.piece_model import CONTROL, NORMAL, UNKNOWN, PieceModel
from rosterlab.llm.runtime import distribute_file

_SPACE, _SPACE_MARK = 0x20, "▁"
_TEXT_BYTES_PER_BATCH = 1 << 22
_WORD_BYTES_PER_BATCH = 1 << 17
# Python's surrogateescape handler maps each invalid UTF-8 byte to one of these surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model_path: str, add_ends: bool = True) -> DataFrame:
    """Add an `ids` column of token ids that match the output of the `sentencepiece` library.

    The model must be BPE with byte fallback and no normalisation. If `add_ends` is set, each text
    is wrapped in the model's BOS and EOS ids, and a null or empty text yields only those two.
    Each invalid UTF-8 byte is treated as U+FFFD. Very long texts and words are encoded in full, in
    linear time. Rows are encoded independently, so document ids and duplicate rows do not affect
    the result. Empty input returns no rows.
    """
    model_file = distribute_file(docs.sparkSession, model_path)

    @arrow_udf("ARRAY<INT>")
    def encode(texts: pa.Array) -> pa.Array:
        return _load_codec(model_file.local_path()).encode(texts, add_ends)

    return docs.withColumn("ids", encode("text"))


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` column into a new text column, `decoded`.

    Control ids, nulls and out-of-range ids are skipped, and a null list is treated as empty.
    Each byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    model_file = distribute_file(df.sparkSession, model_path)

    @arrow_udf("STRING")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _load_codec(model_file.local_path()).decode(id_lists)

    return df.withColumn("decoded", decode("ids"))


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: PieceModel, chunk_size: int = 128) -> None:
        self._model = model
        self._n_ids = len(model.pieces)
        ranks = np.unique(np.negative(model.scores), return_inverse=True)[1].tolist()
        vocabulary = {
            piece.replace(_SPACE_MARK, " "): (id_, ranks[id_])
            for id_, piece in enumerate(model.pieces)
            if model.kinds[id_] == NORMAL and " " not in piece
        }
        self._merger = BpeMerger(vocabulary, self._n_ids, chunk_size)
        self._may_cut = not any(" " in text.lstrip(" ") for text in vocabulary)
        self._byte_ids = np.array(
            [id_ for _, id_ in sorted(model.byte_ids().items())], np.int32
        )

        # Append a sentinel control piece that all out-of-range ids map to.
        pieces = [*model.pieces, ""]
        self._kinds = np.array([*model.kinds, CONTROL])
        special_texts = {CONTROL: "", UNKNOWN: model.unknown_text}
        piece_bytes = [
            special_texts.get(kind, piece.replace(_SPACE_MARK, " ")).encode()
            for piece, kind in zip(pieces, self._kinds)
        ]
        for byte, id_ in enumerate(self._byte_ids):
            piece_bytes[id_] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        has_space_prefix = np.array([piece.startswith(_SPACE_MARK) for piece in pieces])
        self._may_lead = (
            has_space_prefix & (self._kinds == NORMAL) & model.adds_leading_space
        )

    def encode(self, texts: pa.Array, add_ends: bool) -> pa.Array:
        """Encode each text as a list of token ids."""
        encoded = []
        for batch_slice in text_slices(texts, _TEXT_BYTES_PER_BATCH):
            words, word_offsets = self._words(texts[batch_slice])
            distinct_words = words.dictionary
            word_slices = text_slices(distinct_words, _WORD_BYTES_PER_BATCH)
            ids_by_word = pa.concat_arrays(
                [self._encode_words(distinct_words[s]) for s in word_slices]
            )
            ids, offsets = flatten_lists(ids_by_word.take(words.indices))
            bounds = offsets[word_offsets]
            if add_ends:
                bos_eos_ids = np.tile(
                    [self._model.begin_id, self._model.end_id], len(bounds) - 1
                )
                ids = np.insert(ids.to_numpy(), np.repeat(bounds, 2)[1:-1], bos_eos_ids)
                bounds += 2 * np.arange(len(bounds))
            encoded.append(list_array(ids, bounds))
        return pa.concat_arrays(encoded)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, bounds = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._n_ids), ids, self._n_ids)
        data, offsets = to_utf8_buffers(self._spellings.take(ids))

        # The leading space added during encoding is in each text's first non-control piece.
        is_control = self._kinds[ids] == CONTROL
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, bounds[:-1])
        ]
        first_indices = first_indices[first_indices < bounds[1:]]
        prefix_offsets = offsets[first_indices[self._may_lead[ids[first_indices]]]]
        # Split at control pieces so that bytes on either side cannot combine into one character.
        splits = np.union1d(bounds, np.flatnonzero(is_control))
        split_offsets = offsets[splits] - np.searchsorted(
            prefix_offsets, offsets[splits]
        )
        data, offsets = to_utf8_buffers(
            _replace_invalid_utf8(
                binary_array(np.delete(data, prefix_offsets), split_offsets)
            )
        )
        return binary_array(data, offsets[np.searchsorted(splits, bounds)]).cast(
            pa.string()
        )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words, including leading spaces, and the index of each text's first word."""
        data, offsets = to_utf8_buffers(
            pc.replace_substring(_replace_invalid_utf8(texts), _SPACE_MARK, " ")
        )
        if self._model.adds_leading_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], _SPACE)
            offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        return binary_array(data, splits).dictionary_encode(), np.searchsorted(
            splits, offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, _ = to_utf8_buffers(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        bounds = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )
        symbols, bounds = self._merger(code_points, bounds)

        is_oov = symbols >= self._n_ids
        oov_code_points = symbols[is_oov] - self._n_ids
        n_pieces = np.ones(len(symbols), np.int8)
        n_pieces[is_oov] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        fallback_bytes = (
            oov_code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(symbols, n_pieces)
        ids[ids >= self._n_ids] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return list_array(ids, lengths_to_offsets(n_pieces)[bounds])


@cache
def _load_codec(model_path: str) -> PieceCodec:
    return PieceCodec(PieceModel.parse(Path(model_path).read_bytes()))


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace each invalid UTF-8 byte with U+FFFD."""
    raw = texts.cast(pa.large_binary())
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (
            (text or b"").decode(errors="surrogateescape") for text in raw.to_pylist()
        )
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
            pa.large_string(),
        )
