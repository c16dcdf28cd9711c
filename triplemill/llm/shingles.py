"""Convert texts to sets of word shingles, each ordered by corpus document frequency, rarest first.

Texts are hash-partitioned into blocks of bounded size, and each block looks up the document frequency of its shingles
through :mod:`triplemill.llm.rarity`. Lookups are deduplicated, so a block requests each distinct shingle only once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from triplemill.llm.arrays import (
    firsts,
    hash_strings,
    mix_hash,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from triplemill.llm.rarity import (
    RARITY_REQUEST_SCHEMA,
    Route,
    lookup_rarities,
    decode_rarities,
)
from triplemill.llm.tokens import split_words

# A token packs a shingle's rarity (0 for one text, plus one per doubling) above this many leading bits of its hash.
_HASH_BITS = 57

# Number of keys a task caches for map-side deduplication before it clears the cache.
_MAX_SEEN_KEYS = 500_000


class _ShingledBlock(NamedTuple):
    """A block's inverted index: its distinct texts, its distinct shingles sorted by hash, and their posting lists."""

    keys: pa.ChunkedArray
    hashes: np.ndarray
    counts: np.ndarray
    holders: np.ndarray


def build_rarity_ordered_sets(
    texts_df: DataFrame, parts: int, max_fan: int, width: int, percent: int
) -> DataFrame:
    """Return one row per distinct ``key`` of ``(key, text)``, with its set ``size`` and ordered ``shared`` tokens.

    Shingles unique to one text sort first and cannot be in any intersection, so they are omitted. If the remaining
    shingles make up less than ``percent`` of the set, ``shared`` is empty. ``parts`` is the number of blocks, and
    ``max_fan`` is the maximum number of buckets that one block may query.
    """
    prefiltered_df = texts_df.select("key", "text").mapInArrow(
        _drop_seen_duplicates, "key binary, text string"
    )
    partitioned_df = prefiltered_df.withColumn(
        "block", pmod(xxhash64("key"), parts)
    ).repartition("block")
    blocks = partitioned_df.dropDuplicates(["block", "key"]).groupBy("block")
    route = Route.among(parts, max_fan)

    def build_requests(block: pa.Table) -> pa.Table:
        shingles = _shingle_block(block, width)
        return route.questions(
            block["block"][0].as_py(), shingles.hashes, shingles.counts
        )

    def build_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            _shingle_block(block, width), decode_rarities(responses), percent
        )

    responses_df = lookup_rarities(
        blocks.applyInArrow(build_requests, RARITY_REQUEST_SCHEMA), route
    )
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        build_sets, "key binary, size long, shared array<long>"
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle, after ASCII lower-casing, and the index of its text.

    A text with fewer than ``width`` words produces a single shingle, and a text without words produces none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    text_ids = offsets_to_segment_ids(offsets)
    # Pad each text with zeros so that shingles never cross a text boundary.
    positions = np.arange(len(words)) + width * text_ids
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[positions] = hash_strings(words)
    multipliers = mix_hash(np.zeros(width, np.uint64), np.arange(width)) | np.uint64(1)
    hashes = sum(
        padded[step : step - width] * multiplier
        for step, multiplier in enumerate(multipliers)
    )
    is_start = np.arange(len(words)) <= np.repeat(
        offsets[:-1] + np.maximum(lengths - width, 0), lengths
    )
    return mix_hash(hashes[positions[is_start]], np.array(width)), text_ids[is_start]


def _drop_seen_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within a task, best effort, so that a heavily duplicated text does not skew its block."""
    seen_keys = set()
    for batch in batches:
        if len(seen_keys) > _MAX_SEEN_KEYS:
            seen_keys.clear()
        new_rows = {
            key: row
            for row, key in enumerate(batch["key"].to_pylist())
            if key not in seen_keys
        }
        seen_keys.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _shingle_block(block: pa.Table, width: int) -> _ShingledBlock:
    hashes, text_ids = hash_shingles(block["text"].combine_chunks(), width)
    order = np.argsort(hashes)
    hashes = hashes[order]
    is_first = firsts(hashes)
    pairs = np.sort((np.cumsum(is_first) - 1) << 32 | text_ids[order], kind="stable")
    pairs = pairs[firsts(pairs)]
    return _ShingledBlock(
        block["key"], hashes[is_first], np.bincount(pairs >> 32), pairs & 0xFFFFFFFF
    )


def _build_ordered_sets(
    block: _ShingledBlock, rarities: np.ndarray, percent: int
) -> pa.Table:
    tokens = rarities.astype(np.int64) << _HASH_BITS | (
        block.hashes >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int64)
    is_shared = np.repeat(rarities > 0, block.counts)
    sizes = np.bincount(block.holders, minlength=len(block.keys))
    shared_sizes = np.bincount(block.holders[is_shared], minlength=len(block.keys))
    can_match = 100 * shared_sizes >= percent * sizes
    keep_mask = is_shared & can_match[block.holders]
    tokens = np.repeat(tokens, block.counts)[keep_mask]
    text_ids = block.holders[keep_mask]
    lists = pa.ListArray.from_arrays(
        sizes_to_offsets(shared_sizes * can_match),
        tokens[np.lexsort((tokens, text_ids))],
    )
    return pa.table({"key": block.keys, "size": sizes, "shared": lists})
