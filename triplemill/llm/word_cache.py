"""Encode texts with a word-level cache, so that each distinct word is tokenized only once."""

import codecs
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from triplemill.llm.arrays import from_bytes, list_offsets, text_bytes

# Pre-tokenization pattern for byte-level BPE vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRE_TOKEN_REGEX = regex.compile(SPLIT_PATTERN)

ID_LIST_TYPE = pa.list_(pa.int32())

_MAX_CACHE_BYTES = 16 << 20

_LETTER, _MARK, _SPACE, _LINE_FEED = 1, 2, 4, 8
_VISIBLE = _LETTER | _MARK
_BLANK = _SPACE | _LINE_FEED
_CHARS_BY_CLASS = {
    _LETTER: string.ascii_letters,
    _MARK: string.punctuation + string.digits,
    _SPACE: " ",
    _LINE_FEED: "\n",
}
_BYTE_CLASSES = np.array(
    [
        sum(
            char_class
            for char_class in _CHARS_BY_CLASS
            if chr(byte) in _CHARS_BY_CLASS[char_class]
        )
        for byte in range(256)
    ],
    np.uint8,
)


def bytes_to_unicode(data: bytes, alphabet: str) -> str:
    """Map each byte to the character at that index in the 256-character ``alphabet``."""
    return codecs.charmap_decode(data, "strict", alphabet)[0]


class WordCache:
    """Splits texts by :data:`SPLIT_PATTERN` and encodes pre-tokens only for words that are not yet cached.

    Texts are split into words only where ASCII characters guarantee the start of a pattern match: at a space or line
    feed next to a visible character, at a visible character after a line feed, and at punctuation or a digit after
    a letter.
    """

    def __init__(self, encode_pre_tokens: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_pre_tokens = encode_pre_tokens
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return pa.array([[]] * len(texts), ID_LIST_TYPE)
        byte_classes = np.pad(_BYTE_CLASSES.take(data), (1, 2))
        before = byte_classes[:-2]
        current = byte_classes[1:-1]
        after = byte_classes[2:]
        is_boundary = (current & _BLANK > 0) & ((before | after) & _VISIBLE > 0)
        is_boundary |= ((before == _LINE_FEED) & (current & _VISIBLE > 0)) | (
            (before == _LETTER) & (current == _MARK)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            list_offsets(ids)[np.searchsorted(word_offsets, offsets)], ids.flatten()
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Probe the batch's few distinct words with the cached words, to avoid building a hash table of the whole cache.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_miss = cache_indices < 0
        if is_miss.any():
            new_words = distinct_words.filter(is_miss)
            cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.to_pylist())]
            )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        pre_tokens, word_offsets = [], [0]
        for word in words:
            pre_tokens += _PRE_TOKEN_REGEX.findall(word)
            word_offsets.append(len(pre_tokens))
        ids = pa.array(self._encode_pre_tokens(pre_tokens), ID_LIST_TYPE)
        return pa.ListArray.from_arrays(list_offsets(ids)[word_offsets], ids.flatten())

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], ID_LIST_TYPE)
