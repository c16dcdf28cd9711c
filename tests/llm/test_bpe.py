"""Tests that byte-level BPE matches tiktoken and that decoding restores the original bytes."""

import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, column
from triplemill.llm import bpe
from triplemill.llm.tables import resolve_vocabulary_path
from triplemill.scale.frames import literal_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec.from_ranks(resolve_vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    return plain.load_tiktoken_encoding(
        resolve_vocabulary_path(RANKS_FILE)
    ).encode_ordinary


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text(st.sampled_from("  \n\t'stlrea1.é\x1c\x85 ▁漢😀\x00")), max_size=5)
)
def test_token_ids_match_tiktoken(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_basic_multilingual_plane_matches_tiktoken(codec, expected_ids):
    characters = [
        chr(code)
        for code in range(0x10000)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn")
    ]
    text = "".join(f"a{character}'s  {character}1" for character in characters)
    assert codec.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_edge_case_texts_round_trip(odd_documents, codec, expected_ids):
    decoded_df = bpe.decode(bpe.encode(odd_documents, codec), codec)
    assert column(decoded_df, "ids") == [
        expected_ids(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert column(decoded_df, "decoded") == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]


def test_special_tokens_are_encoded_as_ordinary_text(codec, expected_ids):
    assert codec.encode(pa.array(["<|endoftext|> <unk>"])).to_pylist() == [
        expected_ids("<|endoftext|> <unk>")
    ]


def test_lower_ranks_merge_first_and_known_pre_tokens_skip_merging():
    small_codec = bpe.BytePairCodec(
        bpe.serialise_model([*BYTE_TOKENS, b"bc", b"ab", b"xyz", b"aa"])
    )
    ids = small_codec.encode(pa.array(["abc", "xyz", "xyzx", "aaa"])).to_pylist()
    assert ids == [[ord("a"), 256], [258], list(b"xyzx"), [259, ord("a")]]


def test_unknown_ids_decode_to_replacement_character(spark, codec, expected_ids):
    rows = [(0, None), (1, [*expected_ids("a"), None, -1, 2**40])]
    decoded_df = bpe.decode(
        literal_table(spark, rows, "doc_id long, ids array<long>"), codec
    )
    assert column(decoded_df, "decoded") == [b"", "a���".encode()]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.serialise_model(BYTE_TOKENS[1:])
