"""Build the fact and event tables from triples and names."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from triplemill.functions import terms
from triplemill.functions.escapes import decode_literal
from triplemill.functions.text import unix_newlines
from triplemill.operators import cleaning
from triplemill.operators.cleaning import ENGLISH, MAX_LITERAL_CHARS
from triplemill.operators.names import (
    Statements,
    is_title_triple,
    join_names,
    join_subject_names,
)
from triplemill.operators.triples import (
    include_predicates,
    predicate_in,
    predicate_under,
    filter_by_prefixes,
)
from triplemill.rules import RuleBook, default_rules
from triplemill.schemas import EVENT_COLUMNS, FACT_COLUMNS
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Reserved routing target ids. They are negative because the prefix lists are numbered from 0.
TITLES, DATES = -2, -1


def route_triples(
    triples: DataFrame,
    domains: Sequence[Sequence[str]] = (),
    dates: Sequence[str] = (),
    include_titles: bool = True,
    language: str | None = ENGLISH,
    max_chars: int = MAX_LITERAL_CHARS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Filter and clean the triples for several tables in one pass, emitting one row per triple and ``target``.

    Each prefix list in ``domains`` is a target whose rows match :func:`clean_facts`. For the ``DATES`` and ``TITLES``
    targets, ``object`` is the literal's raw text. ``pos`` is set only for titles, and entity objects appear only in
    ``object_id``.
    """
    conditions = {
        TITLES: is_title_triple(vocabulary) & lit(include_titles),
        DATES: predicate_in(dates),
    }
    conditions |= enumerate(map(predicate_under, domains))
    statements = cleaning.classify_objects(
        triples.where(reduce(operator.or_, conditions.values())), vocabulary
    )
    targets = array(
        *(when(condition, target) for target, condition in conditions.items())
    )
    routed = (
        cleaning.valid_objects(statements)
        .withColumn("target", explode(targets))
        .dropna(subset="target")
    )

    is_fact = col("target") >= 0
    kind = col("object_kind")
    filtered = routed.where(
        when(is_fact, cleaning.matches_language(col("lang"), language)).otherwise(
            kind == "literal"
        )
    )
    cleaned = cleaning.clean_literals(
        filtered.withColumn("object_kind", when(is_fact, kind)), max_chars
    )
    return cleaning.shorten_ids(cleaned, vocabulary).select(
        "target",
        when(col("target") == TITLES, col("pos")).alias("pos"),
        "subject",
        "predicate",
        when(isnull("object_id"), col("object")).alias("object"),
        "object_id",
        "truncated",
    )


def enrich_facts_with_names(
    facts: DataFrame | Statements, names: DataFrame
) -> DataFrame:
    """Join names to cleaned or routed facts, returning the fact table columns and the ``truncated`` flag."""
    enriched = join_names(facts, names).withColumn(
        "object", coalesce("object_id", "object")
    )
    return cleaning.empty_to_null(enriched.select(*FACT_COLUMNS, "truncated"))


def clean_facts(
    triples: DataFrame,
    language: str | None = ENGLISH,
    max_chars: int = MAX_LITERAL_CHARS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Drop triples with invalid objects or literals in other languages, and add the cleaned fact columns."""
    return (
        triples.transform(cleaning.classify_objects, vocabulary)
        .transform(cleaning.valid_objects)
        .transform(cleaning.filter_language, language)
        .transform(cleaning.shorten_ids, vocabulary)
        .transform(cleaning.clean_literals, max_chars)
    )


def build_domain(
    triples: DataFrame,
    names: DataFrame,
    prefixes: Sequence[str],
    language: str | None = ENGLISH,
    max_chars: int = MAX_LITERAL_CHARS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build the fact table for the given predicate prefixes: one row per triple, with names and a ``truncated`` flag.

    ``language=None`` keeps literals in all languages. Both inputs are scanned several times; for an unparsed
    dump, ``plans.stage`` produces the same rows in a single pass.
    """
    facts = clean_facts(
        filter_by_prefixes(triples, prefixes), language, max_chars, vocabulary
    )
    return enrich_facts_with_names(
        facts.select("subject", "predicate", "object", "object_id", "truncated"), names
    )


def build_people(
    triples: DataFrame, names: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build the English fact table for the default people prefixes."""
    prefixes = default_rules(vocabulary)["people"]
    return build_domain(triples, names, prefixes, vocabulary=vocabulary).select(
        *FACT_COLUMNS
    )


def build_locations(
    triples: DataFrame, names: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build the English fact table for the default location prefixes."""
    prefixes = default_rules(vocabulary)["locations"]
    return build_domain(triples, names, prefixes, vocabulary=vocabulary).select(
        *FACT_COLUMNS
    )


def extract_date_facts(
    triples: DataFrame,
    predicates: Sequence[str],
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Extract ``(date, subject, predicate)`` for each literal of the given predicates, in any language."""
    return (
        include_predicates(triples, predicates)
        .transform(cleaning.classify_objects, vocabulary)
        .transform(cleaning.extract_dates)
        .transform(cleaning.shorten_ids, vocabulary)
        .select("date", "subject", "predicate")
    )


def enrich_events_with_names(
    date_facts: DataFrame | Statements, names: DataFrame
) -> DataFrame:
    """Join subject names to date facts, returning the events table columns."""
    return cleaning.empty_to_null(
        join_subject_names(date_facts, names).select(*EVENT_COLUMNS)
    )


def build_events(
    triples: DataFrame,
    names: DataFrame,
    predicates: Sequence[str],
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build the unsorted events table: one row per date fact, with its subject name."""
    return enrich_events_with_names(
        extract_date_facts(triples, predicates, vocabulary), names
    )


def date_order() -> list[Column]:
    """Return the events table's sort keys. Dates sort as strings with nulls last, so ``-0031`` precedes ``-0480``."""
    return [asc_nulls_last("date"), asc("subject"), asc("predicate")]


def sort_events(events: DataFrame) -> DataFrame:
    """Sort events in the order of the saved table."""
    return events.orderBy(*date_order())


def pass_metrics(
    triples: DataFrame,
    rules: RuleBook,
    language: str | None = ENGLISH,
    max_chars: int = MAX_LITERAL_CHARS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Count the rows each build pass would select, keep and truncate, in one scan and without building any tables."""
    object_term = col("o")
    is_literal = terms.is_literal("o")
    is_matching_literal = is_literal & cleaning.matches_language(
        terms.language("o"), language
    )
    # Decoding never lengthens a string, so only decode the few literals that already exceed the limit.
    long_text = when(
        is_matching_literal & (octet_length(object_term) > max_chars),
        terms.raw_text("o"),
    )
    flagged = triples.select(
        predicate_in([vocabulary.title]).alias("names"),
        predicate_under(rules["people"]).alias("people"),
        predicate_under(rules["locations"]).alias("locations"),
        predicate_in(rules["dates"]).alias("events"),
        when(is_title_triple(vocabulary), terms.local_id("s", vocabulary)).alias(
            "named_id"
        ),
        is_literal.alias("literal"),
        (is_matching_literal | ~object_term.startswith('"')).alias("fact"),
        long_text.alias("long_text"),
    ).withColumn("long_text", decode_literal("long_text"))
    is_too_long = length(unix_newlines("long_text")) > max_chars

    def aggregate_pass(name: str, kept_count: Column, is_truncated: Column) -> Column:
        return struct(
            lit(name), count_if(name), kept_count, count_if(col(name) & is_truncated)
        )

    pass_metrics = array(
        aggregate_pass("names", count_distinct("named_id"), lit(False)),
        *(
            aggregate_pass(name, count_if(col(name) & col("fact")), is_too_long)
            for name in ("people", "locations")
        ),
        aggregate_pass("events", count_if(col("events") & col("literal")), lit(False)),
    )
    totals = flagged.agg(pass_metrics.alias("passes"))
    return totals.select(
        inline("passes").alias("pass_name", "scanned", "kept", "truncated")
    )
