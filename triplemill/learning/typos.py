"""Find all string pairs within a small edit distance without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from triplemill.scale.joins import balanced_join, tiled_join
from triplemill.scale.pinning import pin
from triplemill.session import shuffle_partitions

MAX_EDITS = 2

# Characters required per allowed edit. Without this, any two very short names would match.
_CHARACTERS_PER_EDIT = 3

# If two strings share a deletion variant, so do their prefixes. Indexing only a prefix bounds the number of variants.
_INDEXED_CHARACTERS = 32


def is_fuzzy_match(a: Column, b: Column) -> Column:
    """Return whether the edit distance is at most one per three characters of the shorter string, capped at two."""
    return levenshtein(a, b, MAX_EDITS).between(
        0, least(_allowed_edits(a), _allowed_edits(b))
    )


def char_bitmask(text: Column) -> Column:
    """Return a 64-bit mask of the characters in a string, for use with :func:`passes_bitmask_filter`."""
    one = lit(1).cast("long")
    bits = transform(
        split(text, ""),
        lambda char: call_function("shiftleft", one, F.ascii(char) % 64),
    )
    return aggregate(bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit))


def passes_bitmask_filter(a_bits: Column, b_bits: Column) -> Column:
    """Apply a cheap prefilter with no false negatives, since each edit adds and removes at most one character."""
    shared_count = bit_count(a_bits.bitwiseAND(b_bits))
    return greatest(bit_count(a_bits), bit_count(b_bits)) - shared_count <= MAX_EDITS


def find_fuzzy_matches(texts: DataFrame) -> DataFrame:
    """Return ``(kind, text, other)`` for all ordered pairs of distinct strings of the same kind that fuzzy-match.

    Uses symmetric deletion: matching strings become equal when the edited characters are deleted from both. The
    ``(kind, text)`` rows are self-joined on their deletion variants, and only the resulting candidate pairs are
    compared in full. Nulls never match.
    """
    repartitioned = texts.dropna().repartition(
        shuffle_partitions(texts.sparkSession), "kind", "text"
    )
    variants = pin(repartitioned.distinct()).frame.withColumn(
        "rest", left("text", lit(_INDEXED_CHARACTERS))
    )
    variants = variants.withColumn("at", lit(1))
    for edit in range(MAX_EDITS):
        # Deletions are applied left to right. Deleting past the end of the string is a no-op.
        past_end = length("rest") + 1
        start = when(_allowed_edits(col("text")) > edit, col("at")).otherwise(past_end)
        variants = variants.withColumn("at", explode(sequence(start, past_end)))
        variants = variants.withColumn("rest", overlay("rest", lit(""), "at", 1))
    keyed = variants.select("kind", "text", xxhash64("kind", "rest").alias("variant"))

    text_hash = xxhash64("text")
    shared_variants = (
        keyed.groupBy("variant")
        .agg((F.min(text_hash) < F.max(text_hash)).alias("shared"))
        .where("shared")
    )
    candidates = pin(
        balanced_join(
            keyed, pin(shared_variants.select("variant")), "variant", "left_semi"
        ).distinct()
    )
    other_candidates = candidates.view(
        candidates.frame.withColumnRenamed("text", "other")
    )
    pairs = tiled_join(candidates, other_candidates, ["kind", "variant"]).select(
        "kind", "text", "other"
    )
    return pairs.where(
        (col("text") != col("other")) & is_fuzzy_match(col("text"), col("other"))
    ).distinct()


def _allowed_edits(text: Column) -> Column:
    return least(floor(length(text) / _CHARACTERS_PER_EDIT), lit(MAX_EDITS))
