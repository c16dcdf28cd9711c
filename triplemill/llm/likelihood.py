"""Score documents by masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, 2020).

The score is the sum of each token's log-probability given its left and right context. The vocabulary and the network
are both fitted on the full corpus. Rows are assigned to phases and groups, and sorted, by hash. Each phase trains one
replica of the network per group, and Spark averages the replicas exactly. The model is therefore independent of the
input partitioning, and failed tasks can safely be retried.

The network predicts the most frequent tokens individually and all other tokens as one out-of-vocabulary (OOV) class.
A join with the full token count table gives each rare token its exact probability within that class. The class
reserves one pseudo-count for tokens not seen in the corpus, which is distributed by a byte-level fallback model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    log,
    pmod,
    rint,
    sha2,
    substring,
    try_divide,
    unhex,
    xxhash64,
    zeroifnull,
)

from triplemill.llm.arrays import (
    from_bytes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    runs,
    text_bytes,
)
from triplemill.llm.batches import batches_to_rows
from triplemill.llm.columns import sanitize_text, unused_name, with_computed_columns
from triplemill.llm.tokens import Tokens, split_words_and_punctuation
from triplemill.llm.window_network import VOCABULARY_SIZE, WindowNetwork
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Workspace, pin
from triplemill.session import shuffle_partitions

# Tokens are never empty, so the empty string is a safe sentinel for OOV tokens.
_UNKNOWN_TOKEN = ""

# Approximate number of tokens each replica is trained on, and the number it loads at a time.
_GROUP_TOKENS, _SLICE_TOKENS = 500_000, 200_000

# Binary fixed-point values sum exactly in any order, so results do not depend on shuffle order.
_QUANTIZATION_SCALE = 2.0**24


@dataclass(frozen=True)
class MaskedModel:
    """A frequency-sorted vocabulary, the network that predicts its ids, and the ``(token, uses)`` count table."""

    vocabulary: pa.Array
    network: WindowNetwork
    counts: DataFrame | None

    @property
    def unknown_id(self) -> int:
        """The id shared by all OOV tokens."""
        return self.vocabulary.index(_UNKNOWN_TOKEN).as_py()

    def ids(self, tokens: Tokens) -> np.ndarray:
        """Map each token to its vocabulary id."""
        return (
            pc.index_in(tokens.values, self.vocabulary)
            .fill_null(self.unknown_id)
            .to_numpy()
        )

    def spelled(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-probability under a byte-level unigram model fitted on the vocabulary."""
        byte_counts = np.append(
            np.bincount(text_bytes(self.vocabulary)[0], minlength=256) + 1,
            len(self.vocabulary),
        )
        *byte_log_probs, end_log_prob = np.log(byte_counts / byte_counts.sum())
        data, offsets = text_bytes(tokens)
        return (
            np.add.reduceat(np.take(byte_log_probs, data), offsets[:-1]) + end_log_prob
        )

    def for_tasks(self) -> "MaskedModel":
        """Return a bounded-size copy without the count table, which can be serialised to executors."""
        return replace(self, counts=None)


def train_masked_model(
    docs: DataFrame,
    phases: int = 6,
    epochs: int = 1,
    key: str = "doc_id",
    text: str = "text",
) -> MaskedModel:
    """Train on all tokens for ``epochs`` epochs, averaging the replicas ``phases`` times per epoch.

    Rows are bucketed and sorted by a hash of their key and text. If the input has no tokens, the model relies
    entirely on the byte-level fallback.
    """
    hashed_df = docs.select(
        sanitize_text(text).alias("text"), xxhash64(key, text).alias("place")
    )
    model = _fit_unigram_model(hashed_df.select("text"))
    task_model = model.for_tasks()
    network = model.network
    n_groups = math.ceil(network.counts.sum() / phases / _GROUP_TOKENS)
    squared_grads = np.ones_like(network.weights)

    def encode(texts: pa.Array) -> dict:
        tokens = split_words_and_punctuation(texts)
        return {
            "ids": from_bytes(
                task_model.ids(tokens).astype(np.uint16),
                2 * tokens.offsets,
                pa.binary(),
            )
        }

    if not epochs:
        return model
    with Workspace(docs.sparkSession) as workspace:
        bucket = pmod("place", phases * n_groups).alias("lot")
        encoded = workspace.pin(
            with_computed_columns(hashed_df, col("text"), encode, "ids binary").select(
                bucket, "place", "ids"
            )
        )
        for step in range(epochs * phases):
            phase_df = encoded.frame.where(col("lot") % phases == step % phases)
            network, squared_grads = _train_and_average(
                network, squared_grads, phase_df, n_groups
            )
    return replace(model, network=network)


def score_likelihood(
    docs: DataFrame, model: MaskedModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` (in nats) and ``nats_per_token``, computed on the full text.

    Lower nats per token indicate more predictable text. Null or empty text has no tokens, a log-likelihood of 0 and
    null nats per token. Empty input produces empty output.
    """
    task_model = model.for_tasks()
    digest_col, n_rare_col, mean_log_prob_col = map(
        unused_name, ("digest", "n_rare", "mean_share")
    )

    def score_texts(texts: pa.Array) -> dict:
        tokens = split_words_and_punctuation(texts)
        ids = task_model.ids(tokens)
        text_indices = offsets_to_segment_ids(tokens.offsets)
        totals = np.bincount(
            text_indices,
            task_model.network.log_probabilities(ids, tokens.offsets),
            len(texts),
        ).astype(float)
        rare_counts = np.bincount(
            text_indices[ids == task_model.unknown_id], minlength=len(texts)
        )
        return {
            "n_tokens": np.diff(tokens.offsets),
            "pseudo_log_likelihood": totals,
            n_rare_col: rare_counts,
        }

    # Use the text digest as the join key, because the rows may not have a unique key.
    keyed_df = docs.withColumn(
        digest_col, unhex(substring(sha2(sanitize_text(text), 256), 1, 32))
    )
    log_probs_df = _mean_rare_token_log_probs(
        keyed_df.select(
            col(digest_col).alias("digest"), sanitize_text(text).alias("text")
        ),
        model,
    )
    scored_df = with_computed_columns(
        keyed_df,
        sanitize_text(text),
        score_texts,
        f"n_tokens long, pseudo_log_likelihood double, {n_rare_col} long",
    )
    joined_df = balanced_join(
        scored_df,
        pin(log_probs_df.toDF(digest_col, mean_log_prob_col)),
        digest_col,
        "left",
        profile=keyed_df,
    )
    log_likelihood = col("pseudo_log_likelihood") + col(n_rare_col) * zeroifnull(
        mean_log_prob_col
    )
    score_cols = {
        "pseudo_log_likelihood": log_likelihood,
        "nats_per_token": try_divide(-log_likelihood, "n_tokens"),
    }
    return joined_df.withColumns(score_cols).drop(
        digest_col, n_rare_col, mean_log_prob_col
    )


def _mean_rare_token_log_probs(texts_df: DataFrame, model: MaskedModel) -> DataFrame:
    """Average the within-class log-probability of rare tokens per ``digest``. Duplicate texts do not affect it."""
    task_model = model.for_tasks()

    # Emit one row per distinct token per chunk of texts, so that repeated tokens do not become hot join keys.
    def extract_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in runs(pc.binary_length(batch["text"]).to_numpy()):
                tokens = split_words_and_punctuation(batch["text"][chunk])
                is_rare = task_model.ids(tokens) == task_model.unknown_id
                rare_tokens = tokens.values.filter(is_rare).dictionary_encode()
                distinct_tokens = rare_tokens.dictionary
                codes = rare_tokens.indices.to_numpy()
                flat_digests = batch["digest"][chunk].take(
                    offsets_to_segment_ids(tokens.offsets)[is_rare][
                        np.argsort(codes, kind="stable")
                    ]
                )
                digests = pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(codes)), flat_digests
                )
                yield pa.record_batch(
                    {
                        "token": distinct_tokens,
                        "spelled": task_model.spelled(distinct_tokens),
                        "digests": digests,
                    }
                )

    rare_tokens_df = texts_df.mapInArrow(
        extract_rare_tokens, "token string, spelled double, digests array<binary>"
    )
    log_prob = coalesce(log("uses"), "spelled") - math.log(
        model.network.counts[model.unknown_id]
    )
    quantised_log_prob = (
        rint(log_prob * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    ).alias("log_share")
    joined_df = rare_tokens_df.join(model.counts, "token", "left").select(
        "digests", quantised_log_prob
    )
    return (
        joined_df.select(explode("digests").alias("digest"), "log_share")
        .groupBy("digest")
        .agg(avg("log_share"))
    )


def _fit_unigram_model(texts_df: DataFrame) -> MaskedModel:
    partial_counts_df = texts_df.mapInArrow(_count_tokens, "token string, uses long")
    counts_df = pin(
        partial_counts_df.groupBy("token").agg(F.sum("uses").alias("uses"))
    ).frame
    counts = _select_top_tokens(counts_df)
    total_tokens = counts.pop(_UNKNOWN_TOKEN, 0)
    counts[_UNKNOWN_TOKEN] = total_tokens - sum(counts.values()) + 1
    vocabulary = sorted(counts, key=lambda token: (-counts[token], token))
    network = WindowNetwork(np.array([counts[token] for token in vocabulary]))
    return MaskedModel(pa.array(vocabulary), network, counts_df)


def _select_top_tokens(counts_df: DataFrame) -> dict[str, int]:
    """Return the ``VOCABULARY_SIZE`` most frequent tokens and their counts, breaking ties lexicographically.

    A log2 histogram of the counts filters out rare tokens first. Otherwise each task would send a full vocabulary of
    candidates to the driver.
    """
    histogram = dict(counts_df.groupBy(length(F.bin("uses"))).count().collect())
    bit_lengths = sorted(histogram, reverse=True)
    cumulative_counts = zip(
        bit_lengths, accumulate(map(histogram.get, bit_lengths)), strict=True
    )
    min_count = next(
        (
            2 ** (bits - 1)
            for bits, n_tokens in cumulative_counts
            if n_tokens >= VOCABULARY_SIZE
        ),
        0,
    )
    return dict(
        counts_df.where(col("uses") >= min_count)
        .orderBy(desc("uses"), "token")
        .take(VOCABULARY_SIZE)
    )


def _train_and_average(
    network: WindowNetwork,
    squared_grads: np.ndarray,
    phase_df: DataFrame,
    n_groups: int,
) -> tuple[WindowNetwork, np.ndarray]:
    """Train one replica per group of ``(lot, place, ids)`` rows.

    Return the averaged network and the geometric mean of the replicas' squared-gradient accumulators.
    """

    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            replica = WindowNetwork(network.counts, network.weights)
            replica_squared_grads = squared_grads.copy()
            while sequences := _read_next_slice(rows):
                replica.train(
                    np.concatenate(sequences),
                    sizes_to_offsets(list(map(len, sequences))),
                    replica_squared_grads,
                )
            state = np.rint(
                np.append(replica.weights, np.log(replica_squared_grads))
                * _QUANTIZATION_SCALE
            ).astype(np.int64)
            yield pa.record_batch({"index": np.arange(len(state)), "value": state})

    # Groups are small but slow to train, so set an explicit partition count to keep AQE from coalescing them.
    n_partitions = min(n_groups, 4 * shuffle_partitions(phase_df.sparkSession))
    sorted_df = phase_df.repartition(n_partitions, "lot").sortWithinPartitions(
        "lot", "place", "ids"
    )
    replicas_df = sorted_df.mapInArrow(train_replicas, "index long, value long")
    means = (
        replicas_df.groupBy("index")
        .agg((F.sum("value") / count("*") / _QUANTIZATION_SCALE).alias("mean"))
        .toArrow()
    )
    if not len(means):
        return network, squared_grads
    weights, log_squared_grads = np.split(
        means.sort_by("index")["mean"].to_numpy().astype(np.float32), 2
    )
    return WindowNetwork(network.counts, weights), np.exp(log_squared_grads)


def _read_next_slice(rows: Iterator[tuple]) -> list[np.ndarray]:
    sequences, n_tokens = [], 0
    while n_tokens < _SLICE_TOKENS and (row := next(rows, None)):
        sequences.append(np.frombuffer(row[-1], np.uint16))
        n_tokens += len(sequences[-1]) + 1
    return sequences


def _tokenize_batch(batch: pa.RecordBatch) -> Iterator[Tokens]:
    return (
        split_words_and_punctuation(batch["text"][chunk])
        for chunk in runs(pc.binary_length(batch["text"]).to_numpy())
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token counts for each batch, with the batch total stored under the empty string."""
    for batch in batches:
        partial_counts = []
        for tokens in _tokenize_batch(batch):
            partial_counts.append(
                pa.table(
                    tokens.values.value_counts().flatten(), names=["token", "uses"]
                )
            )
            partial_counts.append(
                pa.table({"token": [_UNKNOWN_TOKEN], "uses": [len(tokens.values)]})
            )
        batch_counts = (
            pa.concat_tables(partial_counts)
            .group_by("token", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        yield from batch_counts.rename_columns(["token", "uses"]).to_batches()
