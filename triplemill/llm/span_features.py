"""Tokenise lines of text and extract the start, end and span-level features of candidate entities."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

MAX_SPAN_TOKENS = 14

# Each feature is hashed into its own range of cells: start features first, then end features, then span-level ones.
# A feature that does not apply, such as a word feature for an out-of-vocabulary word, maps to its first cell.
CELLS_PER_FEATURE = 1 << 14
_OPENING, _CLOSING, WHOLE_FEATURES = 9, 4, 6
FEATURE_CELLS = (_OPENING + _CLOSING + WHOLE_FEATURES) * CELLS_PER_FEATURE

# Indices of the features that depend on word identity.
WORD_FEATURES = (4, 5, 6, 7, 8, 12)

# A cue is a preceding word within this many tokens. Features look at most two cues back and this many tokens ahead.
_CONTEXT_TOKENS = 4

_ALPHANUMERIC = regex.compile(r"[\p{L}\p{M}\p{N}]*")
_BLANK = regex.compile(r"\s")
_UPPER = 1
_LOWER = 2
_UNCASED = 4
_DIGIT = 8
_MARK = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def luhn_sum(digits: str, shift: int = 0) -> int:
    """Return the Luhn sum of ``digits``, assuming that ``shift`` more digits follow on the right."""
    return sum(
        sum(divmod(int(digit) << (position & 1), 10))
        for position, digit in enumerate(reversed(digits), shift)
    )


class LineTokens:
    """A text tokenised into alphanumeric runs and single punctuation marks. Features never cross line boundaries.

    Words whose hashes are in ``vocabulary`` get word features. All other words are represented only by their shape.
    """

    def __init__(self, text: str, vocabulary: np.ndarray = np.zeros(0, np.uint64)):
        self._codes = codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        classes, lowered = (
            table.take(codes) for table in _build_character_tables(codes)
        )
        is_alnum = (classes > 0) & (classes < _MARK)
        joined = np.concatenate([[False], is_alnum[:-1] & is_alnum[1:], [False]])[
            : len(codes) + 1
        ]
        self.starts = np.flatnonzero((classes > 0) & ~joined[:-1])
        self.ends = np.flatnonzero((classes > 0) & ~joined[1:]) + 1
        line_breaks = np.searchsorted(self.starts, np.flatnonzero(codes == ord("\n")))
        self.offsets = np.concatenate([[0], line_breaks, [len(self)]])
        self.lines = np.repeat(np.arange(len(line_breaks) + 1), np.diff(self.offsets))

        powers, inverses = _hash_powers(len(codes))
        self.words = (
            np.add.reduceat(lowered * powers, self.starts) * inverses[self.starts]
        )
        self._known = (
            pc.index_in(self.words, pa.array(vocabulary)).fill_null(-1).to_numpy() + 1
        ).astype(np.uint64)
        self._holds = flags = np.bitwise_or.reduceat(classes, self.starts)
        # Punctuation shapes encode the code point. Other shapes encode character classes and initial capitalisation.
        shapes = np.where(
            flags == _MARK,
            codes[self.starts] + 2 * _MARK,
            flags + _MARK * (classes[self.starts] & _UPPER),
        )
        self._shapes = shapes.astype(np.uint64)
        self._spaced = (self.starts != np.roll(self.ends, 1)).astype(np.uint64)

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(self, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the valid span lengths ending at each token in ``lasts``, and each span's feature cells."""
        firsts, is_valid = self.firsts(lasts)
        first = firsts[is_valid]
        last = np.broadcast_to(lasts[:, None], is_valid.shape)[is_valid]
        return (
            is_valid,
            np.concatenate(
                [self.opening[:, first], self.closing[:, last], self.whole(first, last)]
            ).T,
        )

    def firsts(self, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return first tokens of spans of up to :data:`MAX_SPAN_TOKENS` ending at ``lasts``, and a same-line mask."""
        firsts = lasts[:, None] - np.arange(MAX_SPAN_TOKENS)
        return firsts, firsts >= self.offsets[self.lines[lasts], None]

    @cached_property
    def opening(self) -> np.ndarray:
        """The feature cells for an entity starting at each token, indexed by feature and token."""
        shape = self._shapes
        word_ids = self._known
        context = self._neighbours
        cue_indices = self._word_before()
        padded_ids = np.append(word_ids, np.uint64(0))
        cue = padded_ids[cue_indices]
        prev_cue = padded_ids[np.append(cue_indices, -1)[cue_indices]]
        features = [
            (context[-1], context[0]),
            (shape, context[1]),
            (shape, context[1], context[2]),
            (shape, context[1], context[2], context[3], context[4]),
            _mask_unknown_word_context(word_ids, shape),
            _mask_unknown_word_context(self._shifted(word_ids, 1), shape),
            _mask_unknown_word_context(cue),
            _mask_unknown_word_context(cue, context[-1], shape),
            _mask_unknown_word_context(prev_cue, cue),
        ]
        return _cells(features, 0)

    @cached_property
    def closing(self) -> np.ndarray:
        """The feature cells for an entity ending at each token, indexed by feature and token."""
        shape, context = self._shapes, self._neighbours
        features = [
            (shape, context[1]),
            (shape, context[1], context[2]),
            (context[-2], context[-1], context[0]),
        ]
        return _cells(
            [*features, _mask_unknown_word_context(self._known, shape)], _OPENING
        )

    def whole(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the cells for length, shape sequence, digits, check digit and punctuation, by feature and span."""
        powers, inverses = _hash_powers(len(self))

        def span_sum(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(values, dtype=np.uint64)
            return prefix_sums[last] - prefix_sums[first] + values[first]

        def hash_shapes(shapes: np.ndarray) -> np.ndarray:
            return (
                span_sum((2 * shapes + self._spaced) * powers) * inverses[first]
                - self._spaced[first]
            )

        sizes = (self.ends - self.starts).astype(np.uint64)
        has_digit = self._holds & _DIGIT > 0
        exact_shapes = self._shapes + (sizes << 32) * (
            has_digit & (self._holds & _LOWER == 0)
        )
        prefix_value = (
            self._codes.take(self.starts[:, None] + np.arange(3), mode="clip")
            - ord("0")
        ) @ [100, 10, 1]
        over_255 = has_digit & ((sizes > 3) | ((sizes == 3) & (prefix_value > 255)))
        at_or_plus_shapes = self._shapes * np.isin(
            self._codes[self.starts], [ord("@"), ord("+")]
        )
        shape_hash, (digit_count, is_luhn_valid) = hash_shapes(
            self._shapes
        ), self._digits(first, last)
        features = [
            (last - first + 1,),
            (shape_hash,),
            (hash_shapes(exact_shapes), is_luhn_valid),
            (shape_hash, span_sum(over_255) > 0),
            (digit_count, is_luhn_valid, span_sum(self._holds < _DIGIT) > 0),
            (
                span_sum(at_or_plus_shapes),
                span_sum(self._spaced) - self._spaced[first] + 1,
            ),
        ]
        return _cells(features, _OPENING + _CLOSING)

    @cached_property
    def _neighbours(self) -> dict[int, np.ndarray]:
        """The shape and leading-whitespace flag of the token at each relative position."""
        symbols = 2 * self._shapes + self._spaced
        return {
            distance: self._shifted(symbols, distance)
            for distance in range(-2, _CONTEXT_TOKENS + 1)
        }

    def _shifted(self, values: np.ndarray, distance: int) -> np.ndarray:
        dst = slice(0, max(len(self) - abs(distance), 0))
        src = slice(abs(distance), None)
        dst, src = (dst, src) if distance > 0 else (src, dst)
        shifted = np.zeros_like(values)
        np.copyto(shifted[dst], values[src], where=self.lines[dst] == self.lines[src])
        return shifted

    def _word_before(self) -> np.ndarray:
        indices = np.arange(len(self))
        prev_word = np.append(
            -1, np.maximum.accumulate(np.where(self._holds < _DIGIT, indices, -1))
        )[:-1]
        return np.where(
            prev_word
            >= np.maximum(indices - _CONTEXT_TOKENS, self.offsets[self.lines]),
            prev_word,
            -1,
        )

    def _digits(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's digit count, and whether it has enough digits for a card and passes the Luhn check."""
        positions = np.flatnonzero(
            (self._codes >= ord("0")) & (self._codes <= ord("9"))
        )
        begin = np.searchsorted(positions, self.starts[first])
        end = np.searchsorted(positions, self.ends[last])
        digits = self._codes[positions] - ord("0")
        terms = np.where(
            np.arange(len(positions)) % 2 == [[0], [1]],
            2 * digits - 9 * (digits > 4),
            digits,
        )
        prefix_sums = np.pad(terms.cumsum(axis=1), ((0, 0), (1, 0)))
        return end - begin, (end - begin > 12) & (
            (prefix_sums[end % 2, end] - prefix_sums[end % 2, begin]) % 10 == 0
        )


def iter_token_windows(
    text: str, vocabulary: np.ndarray, window_size: int
) -> Iterator[tuple[int, LineTokens, range]]:
    """Yield ``(start offset, tokens, owned token range)`` for windows of about ``window_size`` characters.

    Windows overlap so that a span ending at an owned token has the same features as it would in the full text.
    """
    start = end = owned_start = 0
    while end < len(text):
        end = _ALPHANUMERIC.match(text, min(end + window_size, len(text))).end()
        tokens = LineTokens(text[start:end], vocabulary)
        owned = range(
            owned_start,
            (
                len(tokens)
                if end == len(text)
                else max(owned_start, len(tokens) - _CONTEXT_TOKENS)
            ),
        )
        yield start, tokens, owned
        dropped = max(0, owned.stop - MAX_SPAN_TOKENS - 2 * _CONTEXT_TOKENS)
        start = start + (int(tokens.starts[dropped]) if len(tokens) else end - start)
        owned_start = owned.stop - dropped


def _build_character_tables(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build character-class and lower-case lookup tables for the given code points. Whitespace maps to 0 in both."""
    counts = np.bincount(codes)
    classes = np.zeros(len(counts), np.uint8)
    lowered = np.zeros(len(counts), np.uint64)
    for char in map(chr, np.flatnonzero(counts).tolist()):
        if not _BLANK.match(char):
            case_class = (
                _UPPER if char.isupper() else _LOWER if char.islower() else _UNCASED
            )
            char_class = (
                _DIGIT
                if "0" <= char <= "9"
                else case_class if _ALPHANUMERIC.fullmatch(char) else _MARK
            )
            classes[ord(char)], lowered[ord(char)] = char_class, ord(char.lower()[0])
    return classes, lowered


def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return polynomial hash powers modulo 2**64, and their inverses, which make hashes position-independent."""
    return tuple(
        np.full(count, factor, np.uint64).cumprod()
        for factor in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 2**64))
    )


def _mask_unknown_word_context(
    word_ids: np.ndarray, *context: np.ndarray
) -> list[np.ndarray]:
    return [word_ids, *(component * (word_ids > 0) for component in context)]


def _cells(features: Sequence[Sequence[np.ndarray]], first_feature: int) -> np.ndarray:
    cells = np.zeros((len(features), len(features[0][0])), np.uint64)
    for feature_index, (state, components) in enumerate(
        zip(cells, features, strict=True), first_feature
    ):
        for component in components:
            state += component.astype(np.uint64, copy=False)
            state *= np.uint64(_HASH_MULTIPLIER)
        state >>= 65 - CELLS_PER_FEATURE.bit_length()
        state += feature_index * CELLS_PER_FEATURE
    return cells.view(np.int64)
