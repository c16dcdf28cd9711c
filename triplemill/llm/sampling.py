"""Bounded samples for fitting classifiers. Sampling is hash-based, so task retries select the same rows."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import pmod, xxhash64


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to roughly ``max_rows`` distinct rows, keeping their duplicates. Rows are filtered map-side."""
    return df.where(pmod(xxhash64("*"), math.ceil(df.count() / max_rows) or 1) == 0)


def collect_sample(sample_df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to ``max_rows`` distinct rows of a :func:`sample_by_hash` result, in deterministic hash order.

    This does not scale to a full table, because every task would send its own top rows.
    """
    return sample_df.distinct().orderBy(xxhash64(*sample_df.columns)).take(max_rows)
