"""Test that sequence packing places every token exactly once, within the token, segment and loss-token limits."""

import random
from collections import defaultdict
from dataclasses import astuple
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from triplemill.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    load_encoder,
    pack_examples,
)
from triplemill.llm.tables import resolve_vocabulary_path
from triplemill.scale.frames import literal_table

VOCABULARY_FILE = "byte_bpe_50k.json"


def reference_token_ids(
    vocabulary_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary_file))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(resolve_vocabulary_path(VOCABULARY_FILE))


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), "a <|endoftext|> b"]
    assert load_encoder(resolve_vocabulary_path(name))(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(name, texts)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30))),
    st.builds(
        SequenceLimits, st.integers(1, 24), st.integers(1, 5), st.integers(1, 24)
    ),
    st.none() | st.integers(1, 4),
)
def test_every_token_is_packed_once_within_limits(sizes, limits, min_cut):
    examples = [
        Piece(i, 0, prompt_len + answer_len, answer_len)
        for i, (prompt_len, answer_len) in enumerate(sizes)
    ]
    sequences = list(fill_sequences(examples, limits, min_cut))
    assert all(
        (np.sum([piece.demand for piece in sequence], axis=0) <= astuple(limits)).all()
        for sequence in sequences
    )

    def explode_tokens(pieces: list[Piece]) -> list[tuple[int, int, bool]]:
        return sorted(
            (example, start + i, i >= size - loss)
            for example, start, size, loss in pieces
            for i in range(size)
        )

    assert explode_tokens(
        [piece for sequence in sequences for piece in sequence]
    ) == explode_tokens(examples)


def test_pairs_examples_with_complementary_demands():
    examples = [Piece(i, 0, 50, 45 if i < 10 else 5) for i in range(20)]
    sequences = list(
        fill_sequences(examples, SequenceLimits(tokens=100, segments=4, loss_tokens=50))
    )
    assert [[piece.example for piece in sequence] for sequence in sequences] == [
        [n, n + 10] for n in range(10)
    ]


def test_pieces_reconstruct_documents_with_little_padding(spark, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, random.Random(seed).randint(1, 400)) for seed in range(100)),
    ]
    pieces = (
        pack_examples(
            documents(spark, texts), encoder, 1, SequenceLimits(512, 64, 512), min_cut=8
        )
        .coalesce(1)
        .collect()
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(by_document[piece.example_id])
        by_document[piece.example_id] += np.frombuffer(piece.ids, "<u4").tolist()
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert by_document == {
        doc_id: [*ids, 1]
        for doc_id, ids in enumerate(reference_token_ids(VOCABULARY_FILE, texts))
    }
    assert all(
        piece.example_tokens == len(by_document[piece.example_id]) for piece in pieces
    )
    for segments in map(sorted, by_sequence.values()):
        *offsets, size = accumulate((length for _, length in segments), initial=0)
        assert offsets == [offset for offset, _ in segments] and size <= 512
    assert sum(piece.length for piece in pieces) > 0.99 * 512 * len(by_sequence)


def test_prompts_are_excluded_from_loss_and_sequences_are_padded(spark, encoder):
    # These chat turns are synthetic.
    rows = [("a", "What is two and two?", "Four"), ("b", None, "Yes")]
    examples_df = literal_table(
        spark, rows, "name string, question string, text string"
    ).coalesce(1)
    pieces_df = pack_examples(
        examples_df, encoder, 1, SequenceLimits(16, 2, 4), key="name", prompt="question"
    )
    (sequence,) = assemble_sequences(pieces_df, 16, pad_id=7).collect()
    question_ids, four_ids, yes_ids = reference_token_ids(
        VOCABULARY_FILE, ["What is two and two?", "Four", "Yes"]
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *question_ids,
        *four_ids,
        1,
        *yes_ids,
        1,
        *[7] * 6,
    ]
    assert [tuple(segment) for segment in sequence.segments] == [
        (0, 8, 2, "a", 0),
        (8, 2, 2, "b", 0),
    ]


def test_unsplit_exchanges_nearly_saturate_tightest_limit(spark, encoder, corpus_dir):
    turns_df = spark.read.parquet(f"{corpus_dir}/conversations.parquet")
    with_question_df = turns_df.selectExpr(
        "*", "lag(text) OVER (PARTITION BY conv_id ORDER BY turn) AS question"
    )
    exchanges_df = with_question_df.where("role = 'assistant'").coalesce(1)
    limits = SequenceLimits(4096, 9, 3300)
    pieces = pack_examples(
        exchanges_df, encoder, 1, limits, key="conv_id", prompt="question"
    ).collect()
    usage = defaultdict(lambda: np.zeros(3))
    for piece in pieces:
        usage[piece.sequence_id] += piece.length, 1, piece.loss_tokens
    utilization = np.array(list(usage.values())) / astuple(limits)
    assert (
        len(pieces) == exchanges_df.count()
        and utilization.max() <= 1
        and utilization.mean(axis=0).max() > 0.9
    )


def test_packs_rows_with_null_or_duplicate_keys(spark, encoder):
    df = literal_table(
        spark,
        [(None, "a", 0), (1, "a", 0), (1, "a", 0)],
        "doc_id long, text string, start int",
    )
    assert sorted(
        str(row.example_id) for row in pack_examples(df, encoder, 1).collect()
    ) == ["1", "1", "None"]
    assert pack_examples(df.limit(0), encoder, 1).isEmpty()


def test_piece_selection_matches_reference_dot_product_heuristic():
    rng, capacity = random.Random(0), (100, 6, 60)
    lengths = [rng.randint(1, 60) for _ in range(80)]
    pending = [
        Piece(i, 0, length, rng.randint(0, length)) for i, length in enumerate(lengths)
    ]
    weights = [
        sum(piece.demand[dim] for piece in pending) / capacity[dim] for dim in range(3)
    ]

    def weighted_dot(a: tuple, b: tuple) -> float:
        return sum(
            weight * (x / limit) * (y / limit)
            for weight, x, y, limit in zip(weights, a, b, capacity, strict=True)
        )

    for sequence in list(fill_sequences(pending, SequenceLimits(*capacity))):
        remaining, expected = capacity, []
        while candidates := [
            piece for piece in pending if all(np.less_equal(piece.demand, remaining))
        ]:
            scores = [
                weighted_dot(p.demand, remaining)
                / weighted_dot(p.demand, p.demand) ** 0.4
                for p in candidates
            ]
            expected.append(candidates[scores.index(max(scores))])
            pending.remove(expected[-1])
            remaining = np.subtract(remaining, expected[-1].demand)
        assert sequence == expected
    assert not pending
