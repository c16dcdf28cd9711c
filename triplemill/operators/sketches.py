"""Approximate distinct counts using HyperLogLog sketches, which can be saved per shard and merged later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    substring_index,
    when,
    xxhash64,
)

from triplemill.functions import terms
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a string column into a HyperLogLog sketch."""
    # Hash the values first: sketches ignore empty strings, which must be counted here.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )


def summarize_domains(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count triples and sketch subjects and objects per ``shard`` and domain (the predicate id's first segment)."""
    domain = substring_index(terms.local_id("p", vocabulary), ".", 1)
    return (
        triples.where(terms.in_namespace("p", vocabulary))
        .groupBy("shard", domain.alias("domain"))
        .agg(
            count("*").alias("triples"),
            distinct_sketch("s").alias("subjects"),
            distinct_sketch("o").alias("objects"),
        )
    )


def estimate_domain_cardinalities(summaries: DataFrame) -> DataFrame:
    """Merge shard summaries into exact ``triples`` and estimated distinct ``subjects`` and ``objects`` per domain."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("subjects", "objects")
    )
    return summaries.groupBy("domain").agg(
        F.sum("triples").alias("triples"), *estimates
    )
