"""Pack training examples into sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing: each piece has a demand vector, and each open sequence a remaining-capacity vector. Of the
pieces that fit, the one with the largest weighted dot product with the remaining capacity is placed next (Panigrahy,
Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011). Each task packs its own partition, one bounded
pool at a time, so no tokens are shuffled and there are no hot keys.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from triplemill.llm.arrays import list_offsets, release_memory, runs
from triplemill.llm.columns import sanitize_text
from triplemill.llm.word_cache import ID_LIST_TYPE, WordCache, bytes_to_unicode
from triplemill.scale.frames import with_column_evaluated_once

# A pool is packed once it reaches either limit. Only its last sequence runs short of candidate pieces.
_MAX_POOL_EXAMPLES = 2048
_MAX_POOL_TOKENS = 4 << 20

# The dot product is divided by the piece's size raised to this exponent. At 0, the largest pieces would always go
# first, leaving small ones that hit the segment limit; at 1, large pieces would be left over.
_SIZE_DISCOUNT = 0.8

# Byte-level tokenizers map printable bytes to their Latin-1 characters, and the rest to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NUMERIC_COLUMNS = (
    "start",
    "length",
    "loss_tokens",
    "example_tokens",
    "sequence_id",
    "offset",
)

Encoder = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A contiguous span of an example, whose last ``loss_tokens`` tokens contribute to the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        """The capacity this piece uses in each dimension of :class:`SequenceLimits`."""
        return self.length, 1, self.loss_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder."""
        prompt_length = self.length - self.loss_tokens
        head_length = min(self.length, max_tokens, prompt_length + max_loss_tokens)
        head_loss_tokens = max(0, head_length - prompt_length)
        remainder = Piece(
            self.example,
            self.start + head_length,
            self.length - head_length,
            self.loss_tokens - head_loss_tokens,
        )
        return Piece(self.example, self.start, head_length, head_loss_tokens), remainder


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a ``tokenizers`` file. It adds no special tokens and encodes their strings as plain text."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        # Set this here because the option is lost when the tokenizer is serialized to an executor.
        tokenizer.encode_special_tokens = True
        return pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            ID_LIST_TYPE,
        )

    def encode_pre_tokens(pre_tokens: list[str]) -> Iterator[list[int]]:
        tokenize = tokenizer.model.tokenize
        return (
            [
                token.id
                for token in tokenize(
                    bytes_to_unicode(pre_token.encode(), _BYTE_ALPHABET)
                )
            ]
            for pre_token in pre_tokens
        )

    return (
        WordCache(encode_pre_tokens).encode
        if _is_plain_byte_level(json.loads(tokenizer_json))
        else encode_texts
    )


def pack_examples(
    examples: DataFrame,
    encoder: Encoder,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    min_cut: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize and pack every row, and return one row per piece.

    An example consists of its ``prompt`` token ids (excluded from the loss), its ``text`` token ids and ``end_id``.
    It is split only if it exceeds the limits on its own or, when ``min_cut`` is set, to fill a gap of at least that
    many tokens.

    Each output row has the source ``key`` as ``example_id``, the piece's ``start`` and ``length`` within the
    ``example_tokens``, its ``loss_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian 32-bit integers. Sequence ids are unique but not consecutive. A null text is treated as empty and
    produces only the end id. Rows with null or duplicate keys are packed normally. Ties between pieces are broken by
    input order. Empty input gives an empty result.
    """
    input_df = examples.select(
        col(key).alias("key"),
        (sanitize_text(prompt) if prompt else lit("")).alias("prompt"),
        sanitize_text(text).alias("text"),
    )
    # As a plain column, the partition id would be 0 for every partition of a local relation.
    input_df = with_column_evaluated_once(input_df, "partition", spark_partition_id())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        num_sequences = 0
        for pool in _group_into_pools(_tokenize_examples(batches, encoder, end_id)):
            pieces = [
                Piece(index, 0, len(example.ids), example.loss_tokens)
                for index, example in enumerate(pool)
            ]
            sequences = list(fill_sequences(pieces, limits, min_cut))
            for chunk in runs(
                [limits.tokens * _TOKEN_ID_DTYPE.itemsize] * len(sequences)
            ):
                yield _build_piece_batch(
                    pool,
                    sequences[chunk],
                    first_id=(pool[0].partition << 33) + num_sequences + chunk.start,
                )
            num_sequences += len(sequences)

    fields = StructType.fromDDL(
        ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    )
    return input_df.mapInArrow(
        pack_partition,
        StructType([StructField("example_id", input_df.schema[0].dataType), *fields]),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``sequence_length`` and ``segments`` for building masks.

    Materialize ``pieces`` first: a retried task that sees its rows in a different order would pack them differently.
    """
    segment = struct("offset", "length", "loss_tokens", "example_id", "start")
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    padded_ids = rpad(
        concatenated_ids,
        sequence_length * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    segments = sort_array(collect_list(segment))
    return pieces.groupBy("sequence_id").agg(
        padded_ids.alias("ids"), segments.alias("segments")
    )


def fill_sequences(
    examples: list[Piece], limits: SequenceLimits, min_cut: int | None = None
) -> Iterator[list[Piece]]:
    """Fill sequences one at a time using the dot-product heuristic until every token is placed."""
    pending = [
        piece for example in examples for piece in _split_to_limits(example, limits)
    ]
    capacity = np.array(astuple(limits))
    demands = (
        np.array([piece.demand for piece in pending], float).reshape(-1, 3).T.copy()
    )
    # Normalize each dimension by its limit, and weight it by the number of sequences that limit alone would require.
    weights = demands.sum(axis=1) / capacity / capacity / capacity

    def compute_discount(demand: np.ndarray) -> np.ndarray:
        return (weights @ np.square(demand)) ** (-_SIZE_DISCOUNT / 2)

    discounts = compute_discount(demands)
    unplaced = np.ones(len(pending), bool)
    while unplaced.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1]:
            fits = (
                unplaced & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            best_index = int(
                (
                    (weights * remaining)
                    @ demands
                    * discounts
                    * (fits if fits.any() else unplaced)
                ).argmax()
            )
            head, tail = pending[best_index].cut(int(remaining[0]), int(remaining[2]))
            if not unplaced[best_index] or (
                tail.length and not (min_cut and head.length >= min_cut)
            ):
                break
            sequence.append(head)
            remaining -= head.demand
            pending[best_index], demands[:, best_index], unplaced[best_index] = (
                tail,
                tail.demand,
                tail.length > 0,
            )
            discounts[best_index] = (
                compute_discount(demands[:, best_index]) if tail.length else 0
            )
        yield sequence


class _Example(NamedTuple):
    key: pa.Scalar
    ids: np.ndarray
    loss_tokens: int
    partition: int


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _split_to_limits(piece: Piece, limits: SequenceLimits) -> Iterator[Piece]:
    while piece.length:
        head, piece = piece.cut(limits.tokens, limits.loss_tokens)
        yield head


def _tokenize_examples(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Example]:
    def encode(texts: pa.Array) -> list[np.ndarray]:
        id_lists = encoder(texts)
        return np.split(id_lists.flatten().to_numpy(), list_offsets(id_lists)[1:-1])

    for batch in batches:
        for chunk in runs(
            pc.add(
                pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])
            ).to_numpy()
        ):
            rows = batch[chunk]
            partition_id = batch["partition"][0].as_py()
            for key, prompt_ids, text_ids in zip(
                rows["key"], encode(rows["prompt"]), encode(rows["text"]), strict=True
            ):
                ids = np.concatenate(
                    [prompt_ids, text_ids, [end_id]],
                    dtype=_TOKEN_ID_DTYPE,
                    casting="unsafe",
                )
                yield _Example(key, ids, len(text_ids) + 1, partition_id)


def _group_into_pools(examples: Iterator[_Example]) -> Iterator[list[_Example]]:
    pool, num_tokens = [], 0
    for example in examples:
        pool.append(example)
        num_tokens += len(example.ids)
        if len(pool) == _MAX_POOL_EXAMPLES or num_tokens >= _MAX_POOL_TOKENS:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _build_piece_batch(
    pool: list[_Example], sequences: list[list[Piece]], first_id: int
) -> pa.RecordBatch:
    keys, numeric_rows, ids = [], [], []
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for example_index, start, length, loss_tokens in sequence:
            example = pool[example_index]
            keys.append(example.key)
            numeric_rows.append(
                (start, length, loss_tokens, len(example.ids), sequence_id, offset)
            )
            ids.append(example.ids[start : start + length].tobytes())
            offset += length
    columns = [
        pa.array(keys, keys[0].type),
        *map(pa.array, np.array(numeric_rows, np.int64).T),
        pa.array(ids),
    ]
    return pa.record_batch(columns, names=["example_id", *_NUMERIC_COLUMNS, "ids"])
