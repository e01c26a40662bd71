import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece

from hearthbook.errors import ConfigError
from hearthbook.llm import piece_model
from hearthbook.llm.piece_model import PieceType, PieceModel
from hearthbook.llm.pieces import PieceCodec
from hearthbook.llm.transducer import Transducer
from hearthbook.llm.vocabularies import PIECE_MODEL, get_tokenizer_path
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import frame, values


@pytest.fixture(scope="module")
def public_model():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_MODEL))
    )


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark)


def field(number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(8 * number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * number + 5) + struct.pack("<f", value)
    return encode_varint(8 * number) + encode_varint(value)


def build_unigram_model(
    byte_fallback: bool, dummy_prefix: bool, squeeze_spaces: bool
) -> bytes:
    """Serialize a small SentencePiece unigram model with a hard-coded vocabulary."""
    scores = {
        "▁": -3.1,
        "a": -3.31,
        "b": -3.73,
        "ab": -4.19,
        "ba": -7.9,
        "▁a": -4.57,
        "bab": -6.01,
        "ca": -5.3,
    }
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        *[(text, score, PieceType.NORMAL) for text, score in scores.items()],
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    encoded_pieces = [
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    normalizer = field(piece_model.DUMMY_PREFIX, dummy_prefix) + field(
        piece_model.SQUEEZE_SPACES, squeeze_spaces
    )
    settings = field(
        piece_model.TRAINER, field(piece_model.BYTE_FALLBACK, byte_fallback)
    )
    settings += field(piece_model.NORMALIZER, normalizer)
    return (
        b"".join(field(piece_model.PIECES, piece) for piece in encoded_pieces)
        + settings
    )


def assert_matches_sentencepiece(model_proto: bytes, texts: list[str]) -> None:
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    transducer = Transducer(PieceModel.parse(model_proto))
    ids = transducer.encode(pa.array(texts))
    assert list(zip(texts, ids.to_pylist())) == list(
        zip(texts, reference.encode(texts))
    )
    assert transducer.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_bpe_ids_match_sentencepiece_for_concatenated_pieces_and_repeated_characters(
    public_model,
):
    rng = random.Random(1)
    pieces = [
        public_model.id_to_piece(piece_id) for piece_id in range(len(public_model))
    ]
    texts = [piece.replace("▁", " ") for piece in pieces] + [
        char * n for char in " a-=*\n" for n in range(70)
    ]
    texts += [
        "".join(rng.choices(pieces, k=4)).replace("▁", rng.choice(["", " ", "▁"]))
        for _ in range(10_000)
    ]
    texts += ["".join(rng.choices("aeinrst  \té😀🜁\0", k=30)) for _ in range(3000)]
    assert_matches_sentencepiece(public_model.serialized_model_proto(), texts)


@pytest.mark.parametrize("options", list(product([True, False], repeat=3)))
def test_unigram_ids_match_sentencepiece(options):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aabb  cé", k=rng.randrange(7))) for _ in range(3000)]
    assert_matches_sentencepiece(build_unigram_model(*options), texts)


@pytest.mark.parametrize(
    ("rules", "squeeze_spaces"),
    [("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", True)],
)
def test_character_map_normalization_matches_sentencepiece(
    public_model, rules, squeeze_spaces
):
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rules
    ).serialized_model_proto()
    whitespace_settings = {
        piece_model.DUMMY_PREFIX: 1,
        piece_model.ESCAPE_SPACES: 1,
        piece_model.SQUEEZE_SPACES: squeeze_spaces,
    }
    normalizer += field(
        piece_model.NORMALIZER,
        b"".join(field(*setting) for setting in whitespace_settings.items()),
    )
    rng = random.Random(3)
    fragments = [
        *"aAe  \t\n\x01\0é①ﬁＡｶﾞ㍿ß¨😀▁",
        "\u0301",
        "\u0323",
        "\u1100",
        "\u1161",
        "\u11a8",
        "\u200b",
        "\u3000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    assert_matches_sentencepiece(
        public_model.serialized_model_proto() + normalizer, texts
    )


def test_rejects_model_that_cannot_be_compiled_exactly():
    user_defined_piece = field(
        piece_model.PIECES, field(1, b"<mask>") + field(3, PieceType.USER_DEFINED)
    )
    with pytest.raises(ConfigError, match="user-defined"):
        PieceModel.parse(build_unigram_model(True, True, True) + user_defined_piece)


def test_encodes_and_decodes_edge_case_rows(spark, codec, public_model):
    rows = [
        (None, " <s> "),
        (1, None),
        (2, ""),
        (3, "a▁b"),
        (3, "a▁b"),
        (4, generate_prose(1, 200_000)),
        (5, "ab" * 100_000),
    ]
    encoded_df = codec.encode(
        with_conflicting_columns(documents(spark, rows), "token_ids", "round_trip")
    )
    decoded_rows = codec.decode(
        encoded_df.withColumnRenamed("text", "original")
    ).collect()
    assert_columns_preserved(decoded_rows)
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        ids = public_model.encode(row.original or "")
        assert (row.token_ids, row.n_tokens, row.round_trip) == (
            ids,
            len(ids),
            row.doc_id != 3,
        )
        assert row.text == (row.original or "").replace("▁", " ")


def test_decode_handles_null_special_and_invalid_ids(spark, codec, public_model):
    hello_id = public_model.piece_to_id("▁Hello")
    lead_byte_id = public_model.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, hello_id, hello_id, 2],
        [lead_byte_id],
        [None, -1, 10**10],
    ]
    decoded_df = codec.decode(
        frame(
            spark, "n int, token_ids array<long>", list(enumerate(id_lists))
        ).coalesce(1)
    )
    assert values(decoded_df, "n", "text") == list(
        enumerate(["", "", "Hello Hello", "�", " ⁇ " * 3])
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_or_all_null_input(spark, codec, rows):
    assert values(codec.encode(documents(spark, rows)), "n_tokens") == [0] * len(rows)
