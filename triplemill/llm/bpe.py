"""Byte-level BPE, implemented with a SentencePiece model built directly from a token ranks file.

SentencePiece merges the adjacent pair whose concatenation scores highest, breaking ties leftmost first. With one
character per byte, the negated rank as the score, and normalisation disabled, this is exactly byte-level BPE.
"""

import base64
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from triplemill.llm.arrays import from_bytes, list_offsets, text_bytes
from triplemill.llm.columns import sanitize_text, with_computed_columns
from triplemill.llm.word_cache import WordCache, bytes_to_unicode

# Byte b maps to the character U+0100 + b, which has no special meaning in SentencePiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}

# Field numbers and enum values from the SentencePiece model protobuf, grouped by message.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def read_vocabulary(path: str) -> list[bytes]:
    """Read the tokens from a ``.tiktoken`` file, ordered by rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} must count up from 0 without gaps")
    return [tokens[rank] for rank in range(len(tokens))]


def serialise_model(vocabulary: Sequence[bytes]) -> bytes:
    """Serialise a vocabulary as a SentencePiece model in which each token's id is its rank."""
    if len({token for token in vocabulary if len(token) == 1}) < 256:
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    unicode_tokens = (bytes_to_unicode(token, _BYTE_ALPHABET) for token in vocabulary)
    pieces = [
        {_PIECE: piece, _SCORE: float(-rank)}
        for rank, piece in enumerate(unicode_tokens)
    ]
    pieces.append({_PIECE: "<unk>", _PIECE_TYPE: _UNKNOWN})
    normalizer_spec = {
        _NAME: "identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_WHITESPACES: 0,
        _ESCAPE_WHITESPACES: 0,
    }
    specs = _encode_field(_TRAINER_SPEC, {_MODEL_TYPE: _BPE}) + _encode_field(
        _NORMALIZER_SPEC, normalizer_spec
    )
    return b"".join(_encode_field(_PIECES, piece) for piece in pieces) + specs


class BytePairCodec:
    """Encodes and decodes Arrow arrays with a model from :func:`serialise_model`."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.get_piece_size() - 1
        pieces = self._processor.id_to_piece(list(range(self._unknown)))
        tokens = [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
        self._tokens = pa.array([*tokens, "\N{REPLACEMENT CHARACTER}".encode()])
        self._cache = WordCache(self._encode_pre_tokens)

    @classmethod
    def from_ranks(cls, path: str) -> "BytePairCodec":
        """Load a codec from a ``.tiktoken`` file. It is serialised with the job, so executors do not need the file."""
        return cls(serialise_model(read_vocabulary(path)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, substituting U+FFFD for null or out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().copy()
        flat_ids[(flat_ids < 0) | (flat_ids > self._unknown)] = self._unknown
        data, offsets = text_bytes(self._tokens.take(flat_ids))
        return from_bytes(data, offsets[list_offsets(ids)], pa.binary())

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> Iterator[list[int]]:
        pieces = [
            bytes_to_unicode(pre_token.encode(), _BYTE_ALPHABET)
            for pre_token in pre_tokens
        ]
        vocab_ids = self._processor.piece_to_id(pieces)
        merged_ids = self._processor.encode(pieces, num_threads=1)
        # A pre-token found in the vocabulary is encoded as a single token, even if no sequence of merges produces it.
        return (
            ids if vocab_id == self._unknown else [vocab_id]
            for vocab_id, ids in zip(vocab_ids, merged_ids, strict=True)
        )


def encode(docs: DataFrame, codec: BytePairCodec, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text. Null or empty text yields an empty array.

    An empty DataFrame stays empty.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text),
        lambda texts: {"ids": codec.encode(texts)},
        "ids array<int>",
    )


def decode(docs: DataFrame, codec: BytePairCodec, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the bytes of each id array, which may end mid-character. Null yields empty bytes."""
    token_ids = coalesce(col(ids_col), array()).cast("array<bigint>")
    return with_computed_columns(
        docs,
        token_ids,
        lambda id_lists: {"decoded": codec.decode(id_lists)},
        "decoded binary",
    )


def round_trip(docs: DataFrame, codec: BytePairCodec, text: str = "text") -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return with_computed_columns(
        docs, sanitize_text(text), encode_and_decode, "ids array<int>, decoded binary"
    )


def _encode_field(field_number: int, value: int | float | str | dict) -> bytes:
    """Encode a field in the protobuf wire format. A dictionary is encoded as a nested message."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = (
        value.encode()
        if isinstance(value, str)
        else b"".join(_encode_field(*item) for item in value.items())
    )
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
