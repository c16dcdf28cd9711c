"""Search, slice and sample the raw lines of a dump, including malformed lines."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    regexp_replace,
    replace,
    shiftright,
    xxhash64,
)

from triplemill.operators.triples import split_terms
from triplemill.scale.ordering import top_rows
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

MAX_RANDOM_START = 1_000_000

# Each radix selection pass narrows the position range by this many bits, so the histogram collected
# to the driver has at most 65,537 rows.
_BITS_PER_PASS = 16


def search_entity(
    lines: DataFrame, entity: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the lines that contain the entity's full term."""
    return lines.where(col("line").contains(vocabulary.term(entity)))


def search_subject(
    lines: DataFrame, subject: str, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the lines that start with the subject's full term."""
    return lines.where(col("line").startswith(vocabulary.term(subject)))


def search_property(lines: DataFrame, uri: str) -> DataFrame:
    """Return the lines that contain the URI, including as a substring of a longer URI."""
    return lines.where(col("line").contains(uri))


def compact_lines(
    lines: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Strip the namespace and trailing dot for readability, leaving terms like ``</m.01>``."""
    without_namespace = replace("line", lit(vocabulary.namespace.removesuffix("/")))
    return lines.withColumn(
        "line", regexp_replace(without_namespace, r"(?<!\s)\s++\.\z", "")
    )


def random_start_line(seed: int | None = None) -> int:
    """Return a random line number below ``MAX_RANDOM_START``."""
    return random.Random(seed).randrange(1, MAX_RANDOM_START)


def preview_lines(
    lines: DataFrame, start: int | None = None, size: int = 25, seed: int | None = None
) -> DataFrame:
    """Return lines ``start`` to ``start + size`` (1-based, inclusive) as ``(line_no, line)``.

    If ``start`` is omitted, it is chosen at random.
    """
    start = random_start_line(seed) if start is None else start
    if start < 1 or size < 0:
        raise ValueError("start must be at least 1, and size at least 0")
    start_pos = _find_line_position(lines, start)
    remaining_lines = lines.where(
        lit(False) if start_pos is None else col("pos") >= start_pos
    )
    ranked = top_rows(remaining_lines.select("pos", "line"), ["pos"], size + 1)
    return ranked.select(
        (col("rank").cast("long") + (start - 1)).alias("line_no"), "line"
    )


def sample_subjects(lines: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all triples for a hash-based sample of subjects. Inclusion depends only on the subject term and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    num_buckets = 2**53
    is_sampled = pmod(xxhash64(lit(seed).cast("long"), "s"), lit(num_buckets)) < int(
        fraction * num_buckets
    )
    return (
        split_terms(lines)
        .where(col("s").isNotNull() & is_sampled)
        .select(*lines.columns)
    )


def _find_line_position(lines: DataFrame, line_no: int) -> int | None:
    """Find the ``line_no``-th smallest position by radix selection, without reading line text or sorting the data."""
    pos = col("pos")
    candidates, span = lines.select(pos), 2**64 - 1
    while True:
        bucket = shiftright(pos, max(0, span.bit_length() - _BITS_PER_PASS))
        histogram = (
            candidates.groupBy(bucket)
            .agg(F.min(pos), F.max(pos), F.count("*"))
            .collect()
        )
        for _, low, high, count in sorted(histogram):
            if line_no <= count:
                break
            line_no -= count
        else:
            return None
        span = high - low
        if span < count:
            return min(low + line_no - 1, high)
        candidates = candidates.where(pos.between(low, high))
