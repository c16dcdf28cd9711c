"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for tagging entities within a line of text.

A line is split into segments, each either a single non-entity token or an entity with a bounded number of tokens.
Entities are scored with span-level features, such as shape, digit count and check digit, which are not available to
a token-level tagger. Dynamic programming then chooses all boundaries and types jointly.

Decoding is exact, but most spans are pruned before they are fully scored. Start and end features are scored once per
token, and the span-level score is bounded by the sum of the largest weights. If that upper bound cannot beat labelling
the tokens as outside, for any neighbouring labels, the span cannot be part of an optimal segmentation.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from triplemill.llm import arrays
from triplemill.llm.arrays import time_step_indices, sizes_to_offsets
from triplemill.llm.span_features import (
    CELLS_PER_FEATURE,
    FEATURE_CELLS,
    MAX_SPAN_TOKENS,
    WHOLE_FEATURES,
    WORD_FEATURES,
    LineTokens,
    iter_token_windows,
)

_IMPOSSIBLE_SCORE = -1e9
_OUTSIDE_LABEL = 0
_WHOLE_FEATURE_OFFSET = FEATURE_CELLS - WHOLE_FEATURES * CELLS_PER_FEATURE

# Text is scored in windows of this size, which bounds memory use regardless of line length.
_CHARACTERS_AT_A_TIME = 100_000
# Upper bounds are summed in single precision, so the tolerance is set well above the possible rounding error.
_ROUNDING_TOLERANCE = 1e-3

_BATCH_SIZE = 32
# Word features are much sparser than shape features, so they use a higher learning rate.
_LEARNING_RATE, _WORD_LEARNING_RATE = 0.4, 1.5
_MIN_WORD_COUNT = 4
# Span-level weights are clipped to this maximum to keep the pruning bound tight. They have no lower limit.
_MAX_WEIGHT = 0.1

Span = tuple[str, int, int]
Examples = Sequence[tuple[str, Sequence[Span]]]


class _CandidateEntity(NamedTuple):
    """An entity that survived pruning. Token and character positions are global across all lines."""

    line: int
    first: int
    last: int
    label: int
    score: float
    ends_line: bool
    start: int
    end: int


class Gradient(NamedTuple):
    """The negative log-likelihood and its gradient with respect to the active feature cells and the transitions."""

    loss: float
    cells: np.ndarray
    by_cell: np.ndarray
    by_transition: np.ndarray


class SemiMarkovTagger:
    """An entity tagger with a weight per feature cell and entity type, a label transition matrix and a vocabulary."""

    def __init__(self, kinds: Sequence[str]):
        self.kinds = tuple(kinds)
        self.vocabulary = np.zeros(0, np.uint64)
        self.weights = np.zeros((FEATURE_CELLS, len(kinds)), np.float32)
        self.transitions = np.zeros((len(kinds) + 1, len(kinds) + 1))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's entities as ordered ``(kind, start, end)``, using the best segmentation of each line.

        Ties favour the outside label. Ties between entities are broken by earliest end, then earliest start, then
        the order of ``kinds``.
        """
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        spans = [[] for _ in texts]
        for _, candidates in groupby(
            self._contenders("\n".join(texts)), attrgetter("line")
        ):
            for entity in self._best_path(candidates):
                text_id = np.searchsorted(text_offsets, entity.start, "right") - 1
                offset = int(text_offsets[text_id])
                spans[text_id].append(
                    (
                        self.kinds[entity.label - 1],
                        entity.start - offset,
                        entity.end - offset,
                    )
                )
        return spans

    def fit(self, examples: Examples, epochs: int = 1) -> "SemiMarkovTagger":
        """Maximise the conditional likelihood of labelled lines using Adagrad.

        Spans that are too long or not aligned to token boundaries are treated as non-entities.
        """
        words, counts = np.unique(self._tokens(examples).words, return_counts=True)
        self.vocabulary = words[counts >= _MIN_WORD_COUNT]
        weight_sq_sums = np.ones_like(self.weights)
        transition_sq_sums = np.ones_like(self.transitions)
        for start in [*range(0, len(examples), _BATCH_SIZE)] * epochs:
            _, cells, cell_grad, transition_grad = self.gradient(
                examples[start : start + _BATCH_SIZE]
            )
            cell_grad[cells % CELLS_PER_FEATURE == 0] = 0
            weight_sq_sums[cells] += cell_grad**2
            transition_sq_sums += transition_grad**2
            rates = np.where(
                np.isin(cells // CELLS_PER_FEATURE, WORD_FEATURES),
                _WORD_LEARNING_RATE,
                _LEARNING_RATE,
            )
            updated = self.weights[cells] - rates[:, None] * cell_grad / np.sqrt(
                weight_sq_sums[cells]
            )
            self.weights[cells] = np.where(
                cells[:, None] < _WHOLE_FEATURE_OFFSET,
                updated,
                updated.clip(max=_MAX_WEIGHT),
            )
            self.transitions -= (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_sums)
            )
        return self

    def gradient(self, examples: Examples) -> Gradient:
        """Compute the loss and its gradient: expected minus observed counts of each feature and transition."""
        tokens = self._tokens(examples)
        is_valid, cells = tokens.candidates(np.arange(len(tokens)))
        scores = self.segment_scores(is_valid, cells)
        loss, segment_grad, transition_grad = self._expectations(tokens, scores)
        for last, length, prev_label, label in self._labelled_segments(
            tokens, examples, is_valid
        ):
            loss -= scores[last, length, label] + self.transitions[prev_label, label]
            segment_grad[last, length, label] -= 1
            transition_grad[prev_label, label] -= 1
        active_cells, inverse = np.unique(cells, return_inverse=True)
        errors = segment_grad[is_valid][:, 1:].T
        cell_grad = [
            np.bincount(
                inverse.ravel(), error.repeat(cells.shape[1]), len(active_cells)
            )
            for error in errors
        ]
        return Gradient(
            loss, active_cells, np.stack(cell_grad, axis=1), transition_grad
        )

    def segment_scores(self, is_valid: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return candidate scores indexed by last token, length and label. A single outside token scores 0."""
        scores = np.full((*is_valid.shape, len(self.transitions)), _IMPOSSIBLE_SCORE)
        scores[:, 0, _OUTSIDE_LABEL] = 0
        scores[is_valid, 1:] = sum(
            self.weights.take(column, axis=0) for column in cells.T
        )
        return scores

    def _contenders(self, text: str) -> Iterator[_CandidateEntity]:
        """Yield every labelled span that survives upper-bound pruning, in line order."""
        trans = self.transitions
        # Upper bound on the transition gain of an entity of each length, relative to labelling its tokens outside.
        entry_gain = (trans[:, 1:] - trans[:, :1]).max(axis=0)
        exit_gain = (trans[1:] - trans[:1]).max(axis=1).clip(0)
        max_gain = (
            entry_gain
            + exit_gain
            - np.arange(MAX_SPAN_TOKENS)[:, None]
            * trans[_OUTSIDE_LABEL, _OUTSIDE_LABEL]
        )
        max_weights = (
            self.weights[_WHOLE_FEATURE_OFFSET:]
            .reshape(WHOLE_FEATURES, CELLS_PER_FEATURE, -1)
            .max(axis=1)
        )
        slack = (max_gain + max_weights.sum(axis=0) + _ROUNDING_TOLERANCE).astype(
            self.weights.dtype
        )

        tokens_seen = lines_seen = prev_offset = 0
        for offset, tokens, owned in iter_token_windows(
            text, self.vocabulary, _CHARACTERS_AT_A_TIME
        ):
            lines_seen = lines_seen + text.count("\n", prev_offset, offset)
            prev_offset = offset
            token_offset = tokens_seen - owned.start
            tokens_seen = tokens_seen + len(owned)
            first, last, scores = self._within_reach(tokens, owned, slack)
            if not len(first):
                continue
            scores = scores + self._summed(tokens.whole(first, last))
            span_ids, kind_ids = np.nonzero(scores + max_gain[last - first] > 0)
            first, last, line = (
                first[span_ids],
                last[span_ids],
                tokens.lines[last[span_ids]],
            )
            positions = line + lines_seen, first + token_offset, last + token_offset
            extents = (
                tokens.offsets[line + 1] == last + 1,
                tokens.starts[first] + offset,
                tokens.ends[last] + offset,
            )
            columns = (*positions, kind_ids + 1, scores[span_ids, kind_ids], *extents)
            yield from map(_CandidateEntity, *(column.tolist() for column in columns))

    def _within_reach(
        self, tokens: LineTokens, owned: range, slack: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune spans by their start and end features. Return the survivors' first tokens, last tokens and scores."""
        start_scores = self._summed(tokens.opening)
        end_scores = self._summed(tokens.closing)
        # Find the best start score for each last token, including the slack for that span length. Slack is linear in
        # the length, so each pass can double the range of lengths covered.
        best = start_scores + slack[0]
        for stride in (
            1 << power for power in range((MAX_SPAN_TOKENS - 1).bit_length())
        ):
            np.maximum(
                best[stride:],
                best[:-stride] + (slack[stride, 0] - slack[0, 0]),
                out=best[stride:],
            )
        viable = np.flatnonzero(best + end_scores > 0) // len(self.kinds)
        lasts = viable[
            arrays.firsts(viable) & (viable >= owned.start) & (viable < owned.stop)
        ]

        firsts, is_valid = tokens.firsts(lasts)
        scores = (
            start_scores.take(firsts, axis=0, mode="clip") + end_scores[lasts, None]
        )
        selected = np.nonzero(is_valid & (scores + slack > 0).any(axis=2))
        return firsts[selected], lasts[selected[0]], scores[selected]

    def _summed(self, cells: np.ndarray) -> np.ndarray:
        total = self.weights.take(cells[0], axis=0)
        for feature_cells in cells[1:]:
            total += self.weights.take(feature_cells, axis=0)
        return total

    def _best_path(
        self, candidates: Iterable[_CandidateEntity]
    ) -> list[_CandidateEntity]:
        """Run Viterbi decoding on one line. Scores are gains over the all-outside path, so gaps can be skipped."""
        trans = (
            self.transitions - self.transitions[_OUTSIDE_LABEL, _OUTSIDE_LABEL]
        ).tolist()
        # A path is a (gain, linked list of entities) pair. It is pending until an outside token can follow it.
        best_closed, pending, paths_by_end = (0.0, None), [], {}

        def close_paths(before: float) -> tuple:
            best = best_closed
            while pending and pending[0][0] < before:
                last, _, path = heapq.heappop(pending)
                paths_by_end.pop(last, None)
                best = path if path[0] > best[0] else best
            return best

        for entity in sorted(candidates):
            gain, parent = best_closed = close_paths(entity.first - 1)
            gain += trans[_OUTSIDE_LABEL][entity.label]
            for adjacent_gain, node in paths_by_end.get(entity.first - 1, ()):
                if adjacent_gain + trans[node[0].label][entity.label] > gain:
                    gain = adjacent_gain + trans[node[0].label][entity.label]
                    parent = node
            gain = (
                gain
                + entity.score
                - (entity.last - entity.first) * self.transitions[0, 0]
            )
            node = (entity, parent)
            paths_by_end.setdefault(entity.last, []).append((gain, node))
            closed_gain = (
                gain if entity.ends_line else gain + trans[entity.label][_OUTSIDE_LABEL]
            )
            heapq.heappush(pending, (entity.last, entity, (closed_gain, node)))

        entities, (_, node) = [], close_paths(np.inf)
        while node:
            entity, node = node
            entities.append(entity)
        return entities[::-1]

    def _tokens(self, examples: Examples) -> LineTokens:
        return LineTokens(
            "\n".join(line.replace("\n", " ") for line, _ in examples), self.vocabulary
        )

    def _expectations(
        self, tokens: LineTokens, scores: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward. Return the log-partition and the expected segment and transition counts."""
        steps = time_step_indices(tokens.offsets)
        alpha_start, alpha_end, start_probs, end_probs = np.zeros(
            (4, len(tokens), len(self.transitions))
        )
        for step, lasts in enumerate(steps):
            alpha_start[lasts] = _logsumexp(self._arrivals(alpha_end, lasts, step))
            alpha_end[lasts] = _logsumexp(
                _segment_end_scores(alpha_start, scores[lasts], lasts, step)
            )

        final_tokens = tokens.offsets[1:][np.diff(tokens.offsets) > 0] - 1
        log_partitions = _logsumexp(alpha_end[final_tokens])
        end_probs[final_tokens] = np.exp(
            alpha_end[final_tokens] - log_partitions[:, None]
        )
        segment_counts = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        for step, lasts in reversed(list(enumerate(steps))):
            marginals = (
                np.exp(
                    _segment_end_scores(alpha_start, scores[lasts], lasts, step)
                    - alpha_end[lasts, None]
                )
                * end_probs[lasts, None]
            )
            segment_counts[lasts, : step + 1] = marginals
            start_probs[lasts[:, None] - np.arange(marginals.shape[1])] += marginals
            trans_probs = (
                np.exp(
                    self._arrivals(alpha_end, lasts, step) - alpha_start[lasts, None]
                )
                * start_probs[lasts, None]
            )
            transition_counts += trans_probs.sum(axis=0)
            if step:
                end_probs[lasts - 1] = trans_probs.sum(axis=2)
        return log_partitions.sum(), segment_counts, transition_counts

    def _arrivals(
        self, alpha_end: np.ndarray, firsts: np.ndarray, step: int
    ) -> np.ndarray:
        """Score a segment start at each token, by previous and current label. Lines start in the outside state."""
        if step:
            return alpha_end[firsts - 1, :, None] + self.transitions
        initial_scores = np.full(
            (len(firsts), *self.transitions.shape), _IMPOSSIBLE_SCORE
        )
        initial_scores[:, _OUTSIDE_LABEL] = self.transitions[_OUTSIDE_LABEL]
        return initial_scores

    def _labelled_segments(
        self, tokens: LineTokens, examples: Examples, is_valid: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(last token, length - 1, previous label, label)`` for each ground-truth segment."""
        offsets = sizes_to_offsets([len(line) + 1 for line, _ in examples]).tolist()
        for (_, spans), offset, (first, end) in zip(
            examples, offsets, pairwise(tokens.offsets.tolist()), strict=False
        ):
            token_by_end = dict(
                zip(
                    (tokens.ends[first:end] - offset).tolist(),
                    range(first, end),
                    strict=True,
                )
            )
            entities = {
                start: (token_by_end.get(stop, -1), self.kinds.index(kind) + 1)
                for kind, start, stop in spans
            }
            prev_label = _OUTSIDE_LABEL
            while first < end:
                last, label = entities.get(
                    int(tokens.starts[first]) - offset, (-1, _OUTSIDE_LABEL)
                )
                if not (
                    0 <= last - first < MAX_SPAN_TOKENS and is_valid[last, last - first]
                ):
                    last, label = first, _OUTSIDE_LABEL
                yield last, last - first, prev_label, label
                first, prev_label = last + 1, label


def _segment_end_scores(
    alpha_start: np.ndarray, scores: np.ndarray, lasts: np.ndarray, step: int
) -> np.ndarray:
    """Return the forward score at each token in ``lasts``, by the length and label of the segment ending there."""
    scores = scores[:, : step + 1]
    return alpha_start[lasts[:, None] - np.arange(scores.shape[1])] + scores


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_values = values.max(axis=1, keepdims=True)
    return (
        max_values + np.log(np.exp(values - max_values).sum(axis=1, keepdims=True))
    ).squeeze(1)
