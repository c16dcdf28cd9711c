"""Look up the corpus-wide frequency of each block's hashes.

Nearly all shingles occur once, so shuffling one row per shingle would move several times the size of the text.
Instead, hashes are partitioned into about as many buckets as there are blocks. A block sends each bucket one *request*,
a row that packs its distinct hashes and their counts. The bucket sums the counts and *responds* with one byte per hash.

With very many blocks, those rows would shrink to single hashes, and a ubiquitous passage would skew its buckets.
Requests are therefore routed over multiple hops, as in a butterfly network: each node aggregates the requests of a
bounded number of senders and forwards the result. Rows stay packed, and no node holds much more than one block of
data, regardless of corpus size.
"""

import math
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from triplemill.llm.arrays import firsts, from_bytes, text_bytes

RARITY_REQUEST_SCHEMA = "asker long, bucket long, hashes binary, counts binary"
_RARITY_RESPONSE_SCHEMA = "asker long, bucket long, rarities binary"


@dataclass(frozen=True)
class Route:
    """Butterfly routing plan.

    Node IDs have ``digits`` digits in base ``fan``. Each of the remaining ``hops`` sets one digit from the hash.
    """

    fan: int
    digits: int
    hops: int

    @classmethod
    def among(cls, num_blocks: int, max_fan_out: int) -> "Route":
        """Return the route with the fewest hops in which no node has more than ``max_fan_out`` peers."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= num_blocks)
        return cls(
            next(
                fan
                for fan in count(math.floor(num_blocks ** (1 / hops)))
                if fan**hops >= num_blocks
            ),
            hops,
            hops,
        )

    @property
    def word(self) -> np.dtype:
        """The hash dtype for this hop. The last hop truncates to 32 bits; a collision only overestimates frequency."""
        return np.dtype(np.uint32 if self.hops == 1 else np.uint64)

    def questions(
        self, sender_id: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build one request row per next-hop node. ``hashes`` must be distinct and sorted in ascending order."""
        stride = self.fan ** (self.hops - 1)
        final_buckets = (
            (hashes >> np.uint64(32)) * np.uint64(self.fan**self.digits)
            >> np.uint64(32)
        ).astype(np.int64)
        starts = np.flatnonzero(firsts(final_buckets // stride))
        buckets = (
            sender_id
            + (
                final_buckets[starts] // stride % self.fan
                - sender_id // stride % self.fan
            )
            * stride
        )

        def pack(values: np.ndarray) -> pa.Array:
            return from_bytes(
                values, values.itemsize * np.append(starts, len(values)), pa.binary()
            )

        payload = {
            "hashes": pack(hashes.astype(self.word)),
            "counts": pack(counts.astype(np.float32)),
        }
        return pa.table(
            {"asker": np.full(len(starts), sender_id), "bucket": buckets, **payload}
        )


def lookup_rarities(requests_df: DataFrame, route: Route) -> DataFrame:
    """Return one response per request, keyed by ``asker``. Decode a sender's responses with :func:`decode_rarities`."""
    grouped_requests = requests_df.groupBy("bucket")
    next_route = replace(route, hops=route.hops - 1)

    def resolve_requests(requests: pa.Table) -> pa.Table:
        _, totals, inverse = _aggregate_hash_counts(requests, route.word)
        return _build_responses(
            requests, np.frexp(totals - 1)[1].astype(np.uint8)[inverse]
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        hashes, totals, _ = _aggregate_hash_counts(requests, route.word)
        return next_route.questions(requests["bucket"][0].as_py(), hashes, totals)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        *_, inverse = _aggregate_hash_counts(requests, route.word)
        return _build_responses(requests, decode_rarities(responses)[inverse])

    if not next_route.hops:
        return grouped_requests.applyInArrow(resolve_requests, _RARITY_RESPONSE_SCHEMA)
    responses_df = lookup_rarities(
        grouped_requests.applyInArrow(forward_requests, RARITY_REQUEST_SCHEMA),
        next_route,
    )
    return grouped_requests.cogroup(responses_df.groupBy("asker")).applyInArrow(
        relay_responses, _RARITY_RESPONSE_SCHEMA
    )


def decode_rarities(responses: pa.Table) -> np.ndarray:
    """Return the log-scale frequency of each requested hash, in order: 0 for a count of one, plus 1 per doubling."""
    return np.frombuffer(
        b"".join(responses.sort_by("bucket")["rarities"].to_pylist()), np.uint8
    )


def _aggregate_hash_counts(
    requests: pa.Table, hash_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, their total counts, and the index of each requested hash among them."""
    (hashes, _), (counts, _) = (
        text_bytes(requests[name].combine_chunks()) for name in ("hashes", "counts")
    )
    distinct_hashes, inverse = np.unique(hashes.view(hash_dtype), return_inverse=True)
    return distinct_hashes, np.bincount(inverse, counts.view(np.float32)), inverse


def _build_responses(requests: pa.Table, rarities: np.ndarray) -> pa.Table:
    _, offsets = text_bytes(requests["counts"].combine_chunks())
    packed = from_bytes(rarities, offsets // np.float32().itemsize, pa.binary())
    return requests.select(["asker", "bucket"]).append_column("rarities", packed)
