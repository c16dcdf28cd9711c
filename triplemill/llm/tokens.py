"""Vectorised tokenisation of text batches, operating directly on UTF-8 bytes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplemill.llm.arrays import from_bytes, sizes_to_offsets, text_bytes

_BYTE_VALUES = np.arange(256)
_IS_SPACE = np.isin(_BYTE_VALUES, list(string.whitespace.encode()))
_IS_WORD_BYTE = np.isin(
    _BYTE_VALUES, list((string.ascii_letters + string.digits).encode())
) | (_BYTE_VALUES >= 0x80)


class Tokens(NamedTuple):
    """The flattened tokens of a batch of texts, and the offset at which each text's tokens start."""

    values: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace."""
    data, offsets = text_bytes(texts)
    keep_mask = ~_IS_SPACE.take(data)
    return _build_tokens(
        data, offsets, keep_mask, joined=keep_mask[:-1] & keep_mask[1:]
    )


def split_words_and_punctuation(texts: pa.Array) -> Tokens:
    """Split texts into lower-cased words, punctuation and line feeds. A run of the same mark forms one token."""
    data, offsets = text_bytes(pc.replace_substring(pc.utf8_lower(texts), "’", "'"))
    is_word = _IS_WORD_BYTE.take(data)
    # Treat U+0080 to U+00BF and U+2000 to U+2FFF as punctuation. Each range is identified by its UTF-8 lead byte.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        is_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    apostrophes = np.flatnonzero(data == ord("'"))
    inner_apostrophes = apostrophes[
        ~np.isin(apostrophes, offsets) & ~np.isin(apostrophes + 1, offsets)
    ]
    is_word[inner_apostrophes] = (
        is_word[inner_apostrophes - 1] & is_word[inner_apostrophes + 1]
    )

    keep_mask = (data > ord(" ")) | (data == ord("\n"))
    is_continuation = (data[1:] & 0xC0) == 0x80
    is_repeat = (data[1:] == data[:-1]) & keep_mask[1:]
    return _build_tokens(
        data,
        offsets,
        keep_mask,
        joined=(is_word[:-1] & is_word[1:]) | is_continuation | is_repeat,
    )


def _build_tokens(
    data: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray, joined: np.ndarray
) -> Tokens:
    """Build tokens from the bytes in ``keep_mask``. ``joined`` marks bytes in the same token as the next byte."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joined
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & keep_mask)
    lasts = np.flatnonzero(is_boundary[1:] & keep_mask)
    return Tokens(
        from_bytes(data[keep_mask], sizes_to_offsets(lasts - starts + 1)),
        np.searchsorted(starts, offsets),
    )
