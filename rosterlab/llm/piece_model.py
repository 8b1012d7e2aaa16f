"""Parse the pieces and options from a SentencePiece model file (a protocol buffer)."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece type enum values defined by the file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
# Wire types: varint, and the byte sizes of the two fixed-width types.
_VARINT, _FIXED_SIZES = 0, {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. Lists are indexed by id; higher scores merge first."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_leading_space: bool = True
    begin_id: int = 1
    end_id: int = 2
    unknown_text: str = " ⁇ "

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model, rejecting any that normalizes text or defines custom symbols."""
        pieces = [
            dict(_parse_fields(value))
            for field_number, value in _parse_fields(content)
            if field_number == _PIECES
        ]
        fields = dict(_parse_fields(content))
        trainer, normalizer, denormalizer = (
            dict(_parse_fields(fields.get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        checks = {
            "is not BPE": trainer.get(_MODEL_TYPE) != _BPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "removes spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "does not escape spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(f"unsupported SentencePiece model: it {', '.join(errors)}")
        return cls(
            [piece[_TEXT].decode() for piece in pieces],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            kinds,
            bool(normalizer.get(_LEADING_SPACE, True)),
            trainer.get(_BEGIN_ID, cls.begin_id),
            trainer.get(_END_ID, cls.end_id),
            trainer.get(_UNKNOWN_TEXT, cls.unknown_text.encode()).decode(),
        )

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the id of its fallback piece, such as `<0x0A>`."""
        indexed = enumerate(zip(self.pieces, self.kinds))
        return {
            int(piece[1:-1], 16): id_ for id_, (piece, kind) in indexed if kind == BYTE
        }


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = _FIXED_SIZES.get(wire_type)
            if size is None:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
