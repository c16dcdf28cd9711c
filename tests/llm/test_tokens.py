"""Test that the byte-level tokenizers match the equivalent regular expressions."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from triplemill.llm.arrays import time_step_indices, sizes_to_offsets, runs
from triplemill.llm.tokens import Tokens, split_words, split_words_and_punctuation


def split_tokens_by_text(tokens: Tokens) -> list[list[str]]:
    return [
        tokens.values[start:end].to_pylist() for start, end in pairwise(tokens.offsets)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(st.sampled_from("ab \n\t\x0b\x00\x1c\x85é😀"))))
def test_splits_words_on_ascii_whitespace(texts):
    assert split_tokens_by_text(split_words(pa.array(["skipped", *texts])[1:])) == [
        plain.WORD.findall(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(st.sampled_from("aB1 \n'’!«é漢😀"))))
def test_batch_tokenization_matches_per_text_tokenization(texts):
    expected = [
        split_tokens_by_text(split_words_and_punctuation(pa.array([text])))[0]
        for text in texts
    ]
    assert (
        split_tokens_by_text(split_words_and_punctuation(pa.array(texts, pa.string())))
        == expected
    )


def test_splits_punctuation_into_separate_tokens():
    actual = split_words_and_punctuation(
        pa.array(["Don’t!!! 'Été', «oui»\nA1"])
    ).values.to_pylist()
    assert actual == ["don't", "!!!", "'", "été", "'", ",", "«", "oui", "»", "\n", "a1"]


def test_runs_cover_all_items_without_splitting_oversized_ones():
    assert list(runs([4, 4, 4, 50, 0, 1], limit=10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert not list(runs([]))


def test_time_step_indices_traverse_each_sequence_in_order():
    offsets = sizes_to_offsets(np.array([1, 0, 3]))
    assert [step.tolist() for step in time_step_indices(offsets)] == [[1, 0], [2], [3]]
    assert [step.tolist() for step in time_step_indices(offsets, backwards=True)] == [
        [3, 0],
        [2],
        [1],
    ]
