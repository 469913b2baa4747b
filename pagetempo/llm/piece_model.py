"""Parse the vocabulary and normalisation rules from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁"
# Enum values from the SentencePiece protobuf schema: piece types and model types.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed model. `pieces` holds (text, score, type) in id order, with whitespace markers replaced by spaces."""

    pieces: list[tuple[str, float, int]]
    merges_pairs: bool
    rewrites: dict[str, str]
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_text: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised SentencePiece model.

        Raises ValueError unless it is a unigram or BPE model with leading whitespace markers and no unused pieces.
        """
        fields = list(_iter_protobuf_fields(content))
        # Protobuf merges multiple occurrences of an embedded message, which is equivalent to concatenating them.
        specs = (
            b"".join(part for number, part in fields if number == spec_field)
            for spec_field in (2, 3)
        )
        trainer, normaliser = (
            dict(_iter_protobuf_fields(message)) for message in specs
        )
        pieces = [
            (piece[1].decode(), piece.get(2, 0.0), piece.get(3, NORMAL))
            for piece in (
                dict(_iter_protobuf_fields(message))
                for number, message in fields
                if number == 1
            )
        ]
        model_type = trainer.get(3, UNIGRAM)
        has_leading_markers = normaliser.get(5, True) and not trainer.get(24, False)
        if model_type not in (UNIGRAM, BPE) or not has_leading_markers:
            raise ValueError(
                "Only unigram and BPE models with leading space marks are supported."
            )
        if any(piece_type == UNUSED or " " in text for text, _, piece_type in pieces):
            raise ValueError(
                "Models with pieces that are unused or hold an unmarked space are not supported."
            )
        return cls(
            [
                (text.replace(SPACE_MARK, " "), score, piece_type)
                for text, score, piece_type in pieces
            ],
            merges_pairs=model_type == BPE,
            rewrites=_parse_charsmap(normaliser[2]) if normaliser.get(2) else {},
            adds_prefix=bool(normaliser.get(3, True)),
            squeezes_spaces=bool(normaliser.get(4, True)),
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, target_type: int) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given type."""
        return {
            text: piece_id
            for piece_id, (text, _, piece_type) in enumerate(self.pieces)
            if piece_type == target_type
        }

    @property
    def unknown_id(self) -> int:
        (piece_id,) = self.ids_of(UNKNOWN).values()
        return piece_id


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message with varint, float and length-delimited fields."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 5:
            (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
        else:
            value, offset = _read_varint(message, offset)
        if tag & 7 == 2:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = start
    while message[end] > 127:
        end += 1
    return (
        sum((byte & 127) << 7 * i for i, byte in enumerate(message[start : end + 1])),
        end + 1,
    )


def _parse_charsmap(charsmap: bytes) -> dict[str, str]:
    """Extract the rules from a precompiled character map: a double-array trie followed by its replacement strings."""
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
    replacements = charsmap[4 + trie_size :]
    # Each unit encodes its label and the base index of its children, so its parent's base is its own index XOR
    # its label. A unit with the top bit set stores a value instead.
    indices = np.arange(len(units))
    labels = units & 0x800000FF
    bases = (indices ^ (units >> 10 << ((units & 512) >> 6))).tolist()
    is_terminal = (units & 256).tolist()
    children = {}
    for node, label in zip(
        *(
            values[(labels > 0) & (labels < 256)].tolist()
            for values in (indices, labels)
        )
    ):
        children.setdefault(node ^ label, []).append((node, bytes([label])))
    rules, stack = {}, [(0, b"")]
    while stack:
        node, key = stack.pop()
        if is_terminal[node]:
            start = int(units[bases[node]]) & 0x7FFFFFFF
            rules[key.decode()] = replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (child, key + label) for child, label in children.get(bases[node], ())
        ]
    return rules
