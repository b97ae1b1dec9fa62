"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Enum values and field numbers from the public SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Low enough that literal text is never matched as a control or byte piece.
_UNMATCHABLE_SCORE = -1e6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary and encoding settings. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a serialised model. Raises ``ValueError`` if its token ids cannot be reproduced."""
        fields = list(_iter_proto_fields(model_bytes))
        pieces = [
            _parse_piece(dict(_iter_proto_fields(value)))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer_spec = dict(_iter_proto_fields(dict(fields).get(_TRAINER, b"")))
        normaliser_spec = dict(_iter_proto_fields(dict(fields).get(_NORMALISER, b"")))
        if not pieces or trainer_spec.get(_ALGORITHM, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normaliser_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("the model must mark spaces at the start of pieces")
        if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        return cls(
            pieces,
            algorithm=trainer_spec.get(_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build a serialisable ``Tokenizer`` that produces the same ids as this model.

        ``tokenizers`` applies a character map to whole graphemes. If a grapheme's first character
        is mapped, the remaining characters (such as an accent on a ligature) may be dropped.
        """
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        normaliser_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            normaliser_steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            normaliser_steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
        decoder_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        if self.dummy_prefix:
            normaliser_steps.append(normalizers.Prepend(SPACE_MARKER))
            decoder_steps.append(decoders.Strip(" ", left=1))
        tokenizer.normalizer = normalizers.Sequence(
            [*normaliser_steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        tokenizer.decoder = decoders.Sequence(decoder_steps)
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each piece, indexed by id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]

    def splits_at_spaces(self) -> bool:
        """Return whether "a b" always encodes to the ids of "a" followed by the ids of "b"."""
        has_cross_word_pieces = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        may_introduce_spaces = self.character_map and not self.squeeze_spaces
        return (
            self.dummy_prefix and not has_cross_word_pieces and not may_introduce_spaces
        )

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        scores = [
            (p.text, p.score if p.kind == NORMAL else _UNMATCHABLE_SCORE)
            for p in self.pieces
        ]
        return models.Unigram(scores, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model, deriving merge rules from the vocabulary since the file stores none.

        Any two pieces that concatenate to a third form a merge, ordered by descending score. Ties
        (such as runs of spaces) prefer the longest left piece, so the leftmost pair merges first.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = [
            (text[:split_at], text[split_at:])
            for text in scores
            for split_at in range(1, len(text))
            if text[:split_at] in scores and text[split_at:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("not a SentencePiece model")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model")
