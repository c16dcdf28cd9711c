"""Streaming digests of texts that are split across rows and may be too large to concatenate in memory."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from triplemill.llm.batches import rows_to_batches, batches_to_rows


def concat_sha256_by_key(
    df: DataFrame, key: str, order_by: Column, text: Column, separator: str
) -> DataFrame:
    """Return ``(key, sha256)`` for each key's non-null ``text``, sorted by ``order_by`` and joined by ``separator``.

    SHA-256 is sequential, so the parts are computed in parallel and a single task then hashes all parts of a key.
    """
    parts_df = df.select(key, order_by, text.cast("binary")).toDF(
        "key", "order", "text"
    )
    column_types = {
        "key": to_arrow_type(parts_df.schema["key"].dataType),
        "sha256": pa.string(),
    }

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key_value, rows in groupby(batches_to_rows(batches), itemgetter(0)):
            hasher = hashlib.sha256(next(rows)[2])
            for *_, part in rows:
                hasher.update(separator.encode() + part)
            yield key_value, hasher.hexdigest()

    sorted_df = parts_df.repartition("key").sortWithinPartitions("key", "order")
    hashed_df = sorted_df.mapInArrow(
        lambda batches: rows_to_batches(compute_digests(batches), **column_types),
        from_arrow_schema(pa.schema(column_types)),
    )
    return hashed_df.toDF(key, "sha256")
