"""Find all pairs of names with similar trigram sets, using a similarity self-join that avoids a cross join.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007) with multi-token blocking keys (Wang, Li and Feng,
2012). With trigrams sorted by ascending frequency, two similar names must have their first few shared trigrams
in the prefix of both lists. Names are joined only on combinations of prefix tokens, which leaves out common words.
Each candidate pair is then verified on the full names, so there are no false negatives or false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from triplemill.scale.frames import with_column_evaluated_once
from triplemill.scale.joins import balanced_join, tiled_join
from triplemill.scale.pinning import pin, pin_all

# Floating-point tolerance for the filter bounds, always applied so that more candidates pass.
_EPSILON = 1e-9


def find_similar_names(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs in the ``name`` column with a trigram Jaccard ``similarity`` of at least ``threshold``.

    Names are compared and returned in lowercase. Names shorter than three characters are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    normalized = (
        names.select(lower("name").alias("name")).where(length("name") >= 3).distinct()
    )
    candidates = _generate_candidate_pairs(
        _sort_tokens_by_frequency(pin(normalized).frame), threshold
    )
    with_trigrams = candidates.withColumns(
        {"a": _trigrams("name_a"), "b": _trigrams("name_b")}
    )
    similarity = F.size(array_intersect("a", "b")) / F.size(array_union("a", "b"))
    return (
        with_column_evaluated_once(with_trigrams, "similarity", similarity)
        .where(col("similarity") >= threshold)
        .drop("a", "b")
    )


def _trigrams(column: str) -> Column:
    """Extract the distinct trigrams (three consecutive code points) of a string column."""
    return array_distinct(regexp_extract_all(column, lit(r"(?s)(?=(...))."), 1))


def _generate_candidate_pairs(tokenized: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct ``(name_a, name_b)`` pairs that share a blocking key and pass the positional filter."""
    # Similar names overlap by at least this fraction of their combined size. That is at least ``threshold`` of
    # the larger name's size, and at least twice this fraction of the smaller name's size.
    overlap_ratio = threshold / (1 + threshold)
    larger_keys, smaller_keys = pin_all(
        _generate_blocking_keys(
            tokenized, threshold, overlap=threshold, partner=threshold
        ).toDF("key", "a", "size_a", "left_a"),
        _generate_blocking_keys(
            tokenized, threshold, overlap=2 * overlap_ratio, partner=1.0
        ).toDF("key", "b", "size_b", "left_b"),
    )
    size_a, size_b = col("size_a"), col("size_b")
    a_is_larger = (size_a > size_b) | ((size_a == size_b) & (col("a") > col("b")))
    can_reach_threshold = least("left_a", "left_b") >= (size_a + size_b) * (
        overlap_ratio - _EPSILON
    )
    return (
        tiled_join(larger_keys, smaller_keys, "key")
        .where(a_is_larger & can_reach_threshold)
        .select(least("a", "b").alias("name_a"), greatest("a", "b").alias("name_b"))
        .distinct()
    )


def _sort_tokens_by_frequency(names: DataFrame) -> DataFrame:
    """Return ``(name, tokens)`` with each name's trigrams sorted by ascending document frequency."""
    trigrams = names.select("name", explode(_trigrams("name")).alias("gram"))
    with_counts = balanced_join(trigrams, trigrams.groupBy("gram").count(), "gram")
    sorted_tokens = sort_array(collect_list(struct("count", "gram")))["gram"]
    return pin(with_counts.groupBy("name").agg(sorted_tokens.alias("tokens"))).frame


def _blocking_key_length(size: Column, threshold: float) -> Column:
    """Return the number of tokens per blocking key for pairs whose smaller name has ``size`` trigrams.

    Longer keys are more selective, but the number of keys grows with the number of unmatched trigrams allowed.
    """
    max_unmatched = size * (1 - threshold)
    max_key_length = (
        when(max_unmatched <= 7, 3).when(max_unmatched <= 30, 2).otherwise(1)
    )
    return least(max_key_length, ceil(size * (threshold - _EPSILON)).cast("int"))


def _generate_blocking_keys(
    tokenized: DataFrame, threshold: float, overlap: float, partner: float
) -> DataFrame:
    """Generate a blocking key for each token combination that could be the first a name shares with a similar name.

    ``overlap`` is the minimum fraction of the name's tokens that must be shared. ``partner`` is the minimum size of
    the pair's smaller name relative to this one. Each key includes the name's size and an upper bound on the overlap.
    """
    size = F.size("tokens")
    partner_sizes = sequence(ceil(size * (partner - _EPSILON)).cast("int"), size)
    key_lengths = array_distinct(
        transform(partner_sizes, lambda n: _blocking_key_length(n, threshold))
    )
    keys = tokenized.select(
        "name",
        "tokens",
        (size - ceil(size * (overlap - _EPSILON))).cast("int").alias("spare"),
        explode(key_lengths).alias("length"),
        lit(0).alias("skipped"),
        lit(0).cast("long").alias("key"),
    )
    for key_index in range(3):
        needs_token = col("length") > key_index
        skipped = col("skipped")
        skip_counts = sequence(
            skipped, when(needs_token, col("spare")).otherwise(skipped)
        )
        token = when(needs_token, get("tokens", skipped + key_index))
        keys = keys.withColumn("skipped", explode(skip_counts)).withColumn(
            "key", xxhash64("key", token)
        )
    return keys.select(
        "key", "name", size.alias("size"), (size - col("skipped")).alias("left")
    )
