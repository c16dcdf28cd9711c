"""Tests that the masked language model is a valid probability distribution and uses bidirectional context."""

import math
import random

import numpy as np
import pytest

from tests.llm.samples import column, documents
from triplemill.llm.likelihood import score_likelihood, train_masked_model
from triplemill.llm.window_network import VOCABULARY_SIZE, WindowNetwork


@pytest.fixture(scope="module")
def network():
    counts = 1000 // np.arange(1, 101)
    return WindowNetwork(
        counts,
        np.random.default_rng(0).normal(0, 0.3, len(WindowNetwork(counts).weights)),
    )


def make_correlated_word_pairs(seed: int) -> list[str]:
    """Generate a flat list of random word pairs in which each word determines the other."""
    return [
        f"{prefix}{n}"
        for n in random.Random(seed).choices(range(20), k=250)
        for prefix in ("open", "close")
    ]


def test_token_probabilities_at_one_position_sum_to_one(network):
    ids = np.array([[3, 70, token, 0, 12] for token in range(100)]).ravel()
    assert np.exp(
        network.log_probabilities(ids, np.arange(0, 501, 5))[2::5]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_untrained_network_matches_unigram_model(network):
    actual = WindowNetwork(network.counts).log_probabilities(
        np.arange(100), np.array([0, 100])
    )
    assert actual == pytest.approx(
        np.log(network.counts / network.counts.sum()), abs=1e-5
    )


def test_context_window_does_not_cross_document_boundaries(network):
    batched = network.log_probabilities(
        np.array([1, 2, 3, 4, 5]), np.array([0, 2, 2, 5])
    )
    assert batched[2:] == pytest.approx(
        network.log_probabilities(np.array([3, 4, 5]), np.array([0, 3]))
    )


def test_gradient_matches_finite_difference(network):
    gradient = network.gradient(np.array([[3, 70, 0, 12]]), np.array([41]))

    def compute_loss(step: float) -> float:
        perturbed = WindowNetwork(network.counts, network.weights + step * gradient)
        return -perturbed.log_probabilities(
            np.array([3, 70, 41, 0, 12]), np.array([0, 5])
        )[2]

    assert (compute_loss(1e-3) - compute_loss(-1e-3)) / 2e-3 == pytest.approx(
        gradient @ gradient, rel=0.01
    )


def test_predicts_held_out_text_from_bidirectional_context(spark):
    model = train_masked_model(
        documents(
            spark, [" ".join(make_correlated_word_pairs(seed)) for seed in range(1500)]
        )
    )
    held_out = make_correlated_word_pairs(-1_000_000)
    texts = [
        " ".join(held_out),
        " ".join(random.Random(0).sample(held_out, len(held_out))),
        "unheard of words",
    ]
    ordered_loss, shuffled_loss, oov_loss = column(
        score_likelihood(documents(spark, texts), model), "nats_per_token"
    )
    # With left context only, every second word would have 20 equally likely candidates.
    assert (
        ordered_loss < math.log(20) / 4
        and shuffled_loss > math.log(40)
        and oov_loss > math.log(40)
    )


def test_each_vocabulary_token_yields_distinct_context():
    counts = np.ones(VOCABULARY_SIZE, int)
    network = WindowNetwork(
        counts,
        np.random.default_rng(0).normal(0, 0.5, len(WindowNetwork(counts).weights)),
    )
    ids = np.column_stack(np.broadcast_arrays(1, 2, np.arange(VOCABULARY_SIZE), 3, 4))
    context_log_probs = network.log_probabilities(
        ids.ravel(), np.arange(0, ids.size + 1, 5)
    ).reshape(-1, 5)[:, [0, 1, 3, 4]]
    assert len(np.unique(context_log_probs.round(4), axis=0)) == VOCABULARY_SIZE


def reference_log_likelihood(model, words: list[str]) -> float:
    """Compute the score by looping over tokens and their base-8 id digits. Assumes no tokens share an embedding."""
    counts = model.network.counts
    ids = [model.vocabulary.to_pylist().index(word) for word in words]
    embeddings, hidden_weights, output_weights = np.split(
        model.network.weights.astype(float), [-32 * 16 - 16 * 40, -16 * 40]
    )
    total = 0.0
    padded = embeddings.reshape(-1, 8)[[-1, -1, *ids, -1, -1]]
    for i, token in enumerate(ids):
        hidden = padded[[i, i + 1, i + 3, i + 4]].ravel() @ hidden_weights.reshape(
            32, 16
        )
        logits = 2 * np.arcsinh(
            hidden / (1 + abs(hidden)) @ output_weights.reshape(16, 40)
        ).reshape(5, 8)
        for digit_logits, width in zip(logits, (8**4, 8**3, 8**2, 8, 1), strict=True):
            start = token - token % (8 * width)
            scores = np.exp(digit_logits) * [
                counts[start + digit * width :][:width].sum() for digit in range(8)
            ]
            total += math.log(scores[token // width % 8] / scores.sum())
    return total


def test_trained_model_matches_reference_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("triplemill.llm.likelihood._GROUP_TOKENS", 10_000)
    texts = [make_correlated_word_pairs(seed) for seed in range(200)]
    docs = documents(spark, list(map(" ".join, texts)))
    baseline_model, partitioned_model = (
        train_masked_model(docs.repartition(n), phases=3) for n in (1, 32)
    )
    assert (baseline_model.network.weights == partitioned_model.network.weights).all()
    actual = column(
        score_likelihood(docs.repartition(32), partitioned_model),
        "pseudo_log_likelihood",
    )
    assert actual[:3] == pytest.approx(
        [reference_log_likelihood(baseline_model, words) for words in texts[:3]],
        rel=1e-5,
    )
    assert min(actual) > -500 * math.log(40)


def test_vocabulary_contains_most_frequent_tokens_across_all_rows(spark):
    words = [f"w{i}" for i in range(50_000)]
    texts = [" ".join(words[:end]) for end in (50_000, 40_000, 20_000, 10)]
    model = train_masked_model(documents(spark, texts), epochs=0)
    tied_words = sorted(words[20_000:40_000])[: VOCABULARY_SIZE - 20_001]
    assert set(model.vocabulary.to_pylist()) == {"", *words[:20_000], *tied_words}


@pytest.mark.parametrize("session", ["spark", "huge"])
def test_rare_tokens_are_scored_by_frequency(request, session):
    spark = request.getfixturevalue(session)
    common_text = " ".join(f"w{i}" for i in range(VOCABULARY_SIZE - 1))
    model = train_masked_model(
        documents(spark, [common_text] * 12 + ["listen " * 11 + "silent"]), epochs=0
    )
    texts = [
        "listen",
        "silent",
        "w1 listen silent listen",
        "tsilne",
        None,
        *["listen"] * 40,
    ]
    rows = score_likelihood(documents(spark, texts).drop("doc_id"), model).collect()
    scores = {row.text: row.pseudo_log_likelihood for row in rows}
    w1, listen, silent = (
        math.log(count / (12 * VOCABULARY_SIZE + 1)) for count in (12, 11, 1)
    )
    assert len(rows) == len(texts) and len(set(rows)) == len(scores)
    assert [scores[text] for text in texts[:3]] == pytest.approx(
        [listen, silent, w1 + 2 * listen + silent], abs=1e-4
    )
    assert scores["tsilne"] < silent and scores[None] == 0


def test_texts_without_tokens_score_zero_even_with_empty_corpus(spark, odd_documents):
    rows = sorted(
        score_likelihood(
            odd_documents, train_masked_model(documents(spark, []))
        ).collect()
    )
    assert [
        (row.n_tokens, row.pseudo_log_likelihood, row.nats_per_token)
        for row in rows[:2]
    ] == [(0, 0.0, None)] * 2
    assert all(-math.inf < row.pseudo_log_likelihood < 0 for row in rows[2:])
    assert rows[-1].n_tokens == 32_500
