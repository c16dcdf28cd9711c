"""Map entity keys from external datasets to current graph ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    left,
    length,
    lit,
    substring_index,
    when,
)

from triplemill.functions import terms
from triplemill.functions.escapes import decode_key, decode_literal
from triplemill.functions.text import null_if_empty
from triplemill.scale.frames import with_column_evaluated_once
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import pin
from triplemill.vocabulary import DEFAULT_VOCABULARY, OBJECT_KEY, Vocabulary

_KEY_COLUMNS = ["namespace", "external_key"]


def parse_keys(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Select the key triples, add the entity ``id``, and split each key literal at its last slash.

    ``problem`` is null for valid rows. Otherwise it says why ``namespace`` and ``external_key`` could not be parsed.
    """
    key_triples = triples.where(
        (col("p") == vocabulary.term(OBJECT_KEY)) & terms.in_namespace("s", vocabulary)
    )
    raw_keys = key_triples.withColumn(
        "text", when(terms.is_literal("o"), terms.raw_text("o"))
    )
    text = col("text")
    key = substring_index("text", "/", -1)
    problem = (
        when(text.isNull(), "no_literal")
        .when(~text.contains("/"), "no_slash")
        .when(key == "", "empty_key")
    )
    return with_column_evaluated_once(raw_keys, "text", decode_literal("text")).select(
        *triples.columns,
        terms.local_id("s", vocabulary).alias("id"),
        left(text, length(text) - length(key) - 1).alias("namespace"),
        key.alias("external_key"),
        problem.alias("problem"),
    )


def key_crosswalk(keys: DataFrame, redirects: DataFrame, names: DataFrame) -> DataFrame:
    """Build a crosswalk with one row per distinct key and id from the valid rows of :func:`parse_keys`.

    ``current_id`` is resolved through ``redirects``, and defaults to ``id`` if there is no redirect or a cycle.
    ``owners`` counts the distinct current ids per key. A key with more than one is not safe to use as a join key.
    """
    valid_keys = keys.where(isnull("problem")).select(*_KEY_COLUMNS, "id").distinct()
    with_redirects = balanced_join(
        valid_keys, redirects.select("id", "current_id"), "id", "left", profile=keys
    )
    resolved_keys = pin(
        with_redirects.withColumn("current_id", coalesce("current_id", "id"))
    ).frame
    owner_counts = resolved_keys.groupBy(*_KEY_COLUMNS).agg(
        count_distinct("current_id").alias("owners")
    )
    with_owner_counts = balanced_join(
        resolved_keys, owner_counts.where(col("owners") > 1), _KEY_COLUMNS, "left"
    )
    with_names = balanced_join(
        with_owner_counts,
        names.toDF("current_id", "name"),
        "current_id",
        "left",
        profile=resolved_keys,
    )
    return with_names.select(
        *_KEY_COLUMNS,
        "id",
        decode_key("external_key").alias("decoded_key"),
        "current_id",
        null_if_empty("name").alias("name"),
        coalesce("owners", lit(1)).alias("owners"),
    )
