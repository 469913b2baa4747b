"""SentencePiece encoding and decoding of whole texts, without a shuffle.

Each task splits its texts at boundaries that no piece can span, runs the transducer once per distinct segment,
and assembles the ids with Arrow. Results are emitted in batches of about one megabyte.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagetempo.llm.arrays import TextBlock, lengths_to_offsets, split_by_cost
from pagetempo.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from pagetempo.llm.transducer import Normaliser, PieceTransducer

BYTES_PER_SLICE, IDS_PER_SLICE = 2**19, 2**17
CACHED_PAIRS = 2**16
CACHED_SEGMENTS = 2**17
LONGEST_CACHED = 64
# Map each `surrogateescape` code point (an invalid UTF-8 byte) to the replacement character.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def read_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Read a `.model` file from any filesystem that Spark supports."""
    return PieceModel.parse(
        bytes(spark.read.format("binaryFile").load(path).first()["content"])
    )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace `text` with its piece `ids`, their count `n_tokens`, and `round_trip` (whether decoding is lossless).

    The round trip fails only if normalisation changes the text, as it does for `▁`, or a character is out of
    vocabulary in a model without byte fallback. Null text gives null ids, and empty text gives an empty list. All
    rows and other columns are preserved, except that existing columns with the three output names are overwritten.
    """
    normalise = Normaliser(model)
    transducer = PieceTransducer(model)
    decode = _Decoder(model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = lru_cache(CACHED_PAIRS)(transducer.grammar)

        def encode_segment(segment: bytes) -> bytes:
            return np.array(
                transducer.ids(segment.decode(), grammar), np.int32
            ).tobytes()

        encode_cached = lru_cache(CACHED_SEGMENTS)(encode_segment)
        for batch in _split_batches(batches, "text", pc.binary_length, BYTES_PER_SLICE):
            texts = batch["text"].to_pylist()
            block = TextBlock.of(
                pa.array([normalise(text or "") for text in texts], pa.large_string())
            )
            segments, bounds = block.cut(transducer.gaps(block.data))
            dict_array = segments.to_arrow().dictionary_encode()
            encoded = [
                (encode_cached if len(seg) <= LONGEST_CACHED else encode_segment)(seg)
                for seg in dict_array.dictionary.to_pylist()
            ]
            packed = TextBlock.of(
                pa.array(encoded, pa.large_binary()).take(dict_array.indices)
            )
            flat_ids, offsets = _collapse_unknown_runs(
                packed.data.view(np.int32),
                packed.bounds[bounds] // 4,
                transducer.unknown_id,
            )
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), flat_ids, mask=batch["text"].is_null()
            )
            round_trip = pa.array(
                [decoded == text for decoded, text in zip(decode(ids), texts)]
            )
            result = batch.append_column("ids", ids).append_column(
                "n_tokens", ids.value_lengths()
            )
            yield result.append_column("round_trip", round_trip).drop_columns("text")

    return _map_column_in_arrow(
        docs, "text", encode_batches, "ids array<int>, n_tokens int, round_trip boolean"
    )


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within each text into one, and return the updated ids and offsets."""
    repeat_idx = np.setdiff1d(
        np.flatnonzero((ids[1:] == unknown_id) & (ids[:-1] == unknown_id)) + 1, offsets
    )
    return np.delete(ids, repeat_idx), offsets - np.searchsorted(repeat_idx, offsets)


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Replace `ids` with the decoded `text`, preserving all rows and other columns.

    A null list gives null. Control pieces decode to an empty string, null and out-of-range ids to the model's
    unknown-token text, and invalid UTF-8 bytes to U+FFFD.
    """
    decoder = _Decoder(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(
            batches, "ids", pc.list_value_length, IDS_PER_SLICE
        ):
            yield batch.append_column(
                "text", pa.array(decoder(batch["ids"]), pa.string())
            ).drop_columns("ids")

    return _map_column_in_arrow(encoded, "ids", decode_batches, "text string")


def _map_column_in_arrow(
    df: DataFrame, column: str, func, new_columns_ddl: str
) -> DataFrame:
    """Apply `func` to replace a column with new ones. Other columns get simple temporary names for `mapInArrow`."""
    new_fields = StructType.fromDDL(new_columns_ddl)
    input_df = df.drop(*new_fields.names)
    aliased_df = input_df.toDF(
        *(
            name if name == column else f"other_{i}"
            for i, name in enumerate(input_df.columns)
        )
    )
    result = aliased_df.mapInArrow(
        func, StructType([*aliased_df.drop(column).schema, *new_fields])
    )
    return result.toDF(*input_df.drop(column).columns, *new_fields.names)


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str, size_fn, target_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in split_by_cost(
                size_fn(batch[column]).fill_null(0).to_numpy(), target_size
            )
        )


class _Decoder:
    """Decode piece ids to text using an id-to-bytes lookup table."""

    def __init__(self, model: PieceModel):
        piece_types = np.array([piece_type for _, _, piece_type in model.pieces])
        piece_bytes = [
            _piece_to_bytes(text, piece_type, model)
            for text, _, piece_type in model.pieces
        ]
        strip_space = np.isin(piece_types, (NORMAL, USER_DEFINED)) & (
            model.adds_prefix or model.squeezes_spaces
        )
        # The table's second half is used for a text's first piece, and omits the leading space added by the normaliser.
        stripped_bytes = [
            piece.removeprefix(b" ") if strip else piece
            for piece, strip in zip(piece_bytes, strip_space)
        ]
        self._table = pa.array(piece_bytes + stripped_bytes, pa.large_binary())
        self._sounds = piece_types != CONTROL
        self._continues = np.array(
            [b"\x80" <= piece < b"\xc0" for piece in piece_bytes]
        )
        self._unknown = model.unknown_id
        self._invalid = model.ids_of(BYTE).get("<0xFF>", model.unknown_id)

    def __call__(self, id_lists: pa.Array) -> list[str | None]:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        vocab_size = len(self._sounds)
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        # A multi-byte UTF-8 sequence cannot span a control piece.
        ids[1:][self._continues[ids[1:]] & ~self._sounds[ids[:-1]]] = self._invalid
        non_control_idx = np.append(np.flatnonzero(self._sounds[ids]), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += vocab_size
        decoded = TextBlock.of(self._table.take(ids))
        texts = TextBlock(decoded.data, decoded.bounds[offsets]).to_arrow().to_pylist()
        return [
            _decode_utf8(text) if valid else None
            for text, valid in zip(texts, id_lists.is_valid().to_pylist())
        ]


def _piece_to_bytes(text: str, piece_type: int, model: PieceModel) -> bytes:
    if piece_type == BYTE:
        return bytes([int(text[1:-1], 16)])
    return {UNKNOWN: model.unknown_text, CONTROL: ""}.get(piece_type, text).encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )
