import random
import struct

import pyarrow as pa
import pytest
import sentencepiece

from pagetempo.llm.piece_model import BPE, UNIGRAM, UNUSED, USER_DEFINED, PieceModel
from pagetempo.llm.pieces import decode_ids, encode_texts, read_piece_model
from pagetempo.llm.queries import read_corpus_table, piece_model_path, sentence_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def noise(alphabet, count: int) -> list[str]:
    """Generate reproducible random strings from `alphabet` for fuzz testing."""
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(count)]


def message(*fields: tuple[int, int | float | bytes]) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, value) -> bytes:
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        return encode_varint(field_number << 3) + encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


def make_synthetic_model(model_type: int, byte_fallback: int = 1, further=()) -> bytes:
    """Build a serialised model with synthetic pieces and scores and SentencePiece's standard NFKC normaliser."""
    rng = random.Random(model_type)
    subwords = "▁ a b c é ▁a ab bc ca abc ▁ab cab aa aaa aaaa fi x▁ bx".split()
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *further]
    pieces += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256 * byte_fallback)]
    pieces += [
        (subword, -rng.uniform(1, 9), 1)
        for subword in subwords
        if model_type == BPE or "aa" not in subword
    ]
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    vocabulary = (
        (1, message((1, text.encode()), (2, score), (3, piece_type)))
        for text, score, piece_type in pieces
    )
    whitespace_options = (3, message((3, 1), (4, 1), (5, 1)))
    return normaliser + message(
        *vocabulary,
        (2, message((3, model_type), (35, byte_fallback))),
        whitespace_options,
    )


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture(scope="module")
def model(spark):
    return read_piece_model(spark, piece_model_path())


def test_corpus_encoding_matches_sentencepiece_and_round_trips(spark, shop, library):
    rows = (
        sentence_pieces(spark, shop)
        .join(read_corpus_table(spark, shop, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000 and all(row.round_trip for row in rows)
    assert [row.ids for row in rows] == library.encode([row.text for row in rows])


def test_edge_case_encoding_matches_sentencepiece_and_round_trips(
    spark, library, model
):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, 32_000)]
    texts = noise(" \n\r=-.aet▁é漢😀\U000e0001", 1500) + noise(pieces, 1500)
    texts += [" " * n for n in range(70)] + ["<s><0x41>"]
    docs = with_conflicting_columns(
        make_df(spark, list(enumerate(texts)) + make_edge_case_documents()), "ids"
    )
    encoded = encode_texts(docs.withColumn("given", docs.text), model)
    rows = decode_ids(encoded.withColumn("pieces", encoded.ids), model).collect()
    assert len(rows) == len(texts) + len(make_edge_case_documents()) and {
        row["a.b c"] for row in rows
    } == {"mine"}
    for row in rows:
        assert row.pieces == (None if row.given is None else library.encode(row.given))
        assert row.text == (
            row.given and row.given.replace("▁", " ")
        ) and row.round_trip == (row.text == row.given)
    for input_rows in ([], [(1, None), (2, "")]):
        assert (
            decode_ids(encode_texts(make_df(spark, input_rows), model), model)
            .select("doc_id", "text")
            .collect()
            == input_rows
        )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, model):
    rng = random.Random(0)
    id_sequences = [
        rng.choices([0, 1, 2, 35, 28705, *range(130, 300, 7)], k=rng.randrange(6))
        for _ in range(2000)
    ]
    ids_df = make_df(
        spark,
        [(ids,) for ids in [*id_sequences, [None, -1, 32_000]]],
        pa.schema({"ids": pa.list_(pa.int32())}),
    )
    decoded = [text for (text,) in decode_ids(ids_df, model).collect()]
    assert decoded == [library.decode(ids) for ids in [*id_sequences, [0, 0, 0]]]


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_synthetic_models_with_nfkc_normalisation_match_sentencepiece(spark, kind):
    model_proto = make_synthetic_model(kind)
    texts = noise([*"abcabc  xe\t́ﬁＡ①​　", "각", "ｶﾞ"], 1500) + EDGE_CASE_TEXTS[1:6]
    encoded = (
        encode_texts(
            make_df(spark, list(enumerate(texts))), PieceModel.parse(model_proto)
        )
        .select("ids")
        .collect()
    )
    assert [ids for (ids,) in encoded] == sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


@pytest.mark.parametrize("byte_fallback", [0, 1])
@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_user_defined_pieces_and_unknown_characters_match_sentencepiece(
    spark, kind, byte_fallback
):
    user_defined_pieces = ["<turn>", "<turn>>", "<Ａ>", "▁<pad>", "\n", "\n\n", "cc"]
    model_proto = make_synthetic_model(
        kind, byte_fallback, [(text, 0.0, USER_DEFINED) for text in user_defined_pieces]
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel.parse(model_proto)
    texts = [
        "漢",
        "字漢",
        "",
        *noise(
            [
                *"abab  x<>Ａ漢😀",
                "<turn>",
                "<Ａ>",
                " <pad>",
                "\na",
                "\n\na",
                "cca",
                "bca",
            ],
            1500,
        ),
    ]
    encoded = encode_texts(make_df(spark, list(enumerate(texts))), model)
    rows = decode_ids(encoded.withColumn("pieces", encoded.ids), model).collect()
    assert [row.pieces for row in rows] == processor.encode(texts)
    assert [row.text for row in rows] == [processor.decode(row.pieces) for row in rows]


@pytest.mark.parametrize("piece", [("zz", 0.0, UNUSED), ("z z", 0.0, USER_DEFINED)])
def test_rejects_model_with_unreachable_piece(piece):
    with pytest.raises(ValueError, match="not supported"):
        PieceModel.parse(make_synthetic_model(BPE, further=[piece]))
