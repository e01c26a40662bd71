"""Parser for SentencePiece model files (protobuf format)."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from hearthbook.errors import ConfigError

SPACE_MARK = "▁"

# Field numbers from the public SentencePiece schema: ModelProto, TrainerSpec and NormalizerSpec, respectively.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
UNIGRAM, BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str  # SPACE_MARK is replaced with a regular space.
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's pieces, indexed by token id, and its encoding settings."""

    pieces: list[Piece]
    is_bpe: bool
    byte_fallback: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str
    character_map: bytes

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE or unigram model. Features the transducer lacks raise `ConfigError` and are never approximated."""
        message = _fields(content)
        trainer, normalizer = (
            _parse_settings(b"".join(message[field_number]))
            for field_number in (TRAINER, NORMALIZER)
        )
        pieces = [_parse_piece(_parse_settings(piece)) for piece in message[PIECES]]
        feature_checks = {
            "a model type other than BPE or unigram": trainer.get(MODEL_TYPE, UNIGRAM)
            not in (UNIGRAM, BPE),
            "unusual space handling": trainer.get(SPACE_AS_SUFFIX)
            or not normalizer.get(ESCAPE_SPACES, True),
            "user-defined or unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
        }
        if unsupported := [
            name for name, is_present in feature_checks.items() if is_present
        ]:
            raise ConfigError(
                f"the SentencePiece model has {' and '.join(unsupported)}"
            )
        return cls(
            pieces,
            is_bpe=trainer.get(MODEL_TYPE) == BPE,
            byte_fallback=bool(trainer.get(BYTE_FALLBACK)),
            dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(CHARACTER_MAP, b""),
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(
        fields[1].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(3, PieceType.NORMAL)),
    )


def _parse_settings(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Decode a protobuf message into lists of values by field number: integers for varints, bytes otherwise."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
