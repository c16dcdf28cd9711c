"""Data quality checks for a dump: malformed lines, dangling references and schema violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    every,
    least,
    lit,
    posexplode,
    stack,
    when,
)

from triplemill.functions import terms
from triplemill.functions.text import is_data_line
from triplemill.operators.triples import (
    extract_links,
    format_triple,
    is_link,
    split_terms,
)
from triplemill.scale.frames import union_all
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Pinned, pin
from triplemill.vocabulary import (
    DEFAULT_VOCABULARY,
    EXPECTED_TYPE,
    OBJECT_TYPE,
    REVERSE_PROPERTY,
    TYPE_INSTANCE,
    UNIQUE_PROPERTY,
    Vocabulary,
    bracketed,
)


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that a build would silently drop or misparse, each with its first ``problem``."""

    def is_uri(col_name: str) -> Column:
        return col(col_name).startswith("<") & col(col_name).endswith(">")

    object_term = col("o")
    is_unterminated = (object_term.startswith('"') & ~terms.is_literal("o")) | (
        object_term.startswith("<") & ~object_term.endswith(">")
    )
    problem = (
        when(object_term.isNull(), "too_few_fields")
        .when(~is_uri("s"), "bad_subject")
        .when(~is_uri("p"), "bad_predicate")
        .when((object_term == "") | is_unterminated, "bad_object")
        .when(col("line") != format_triple(), "bad_ending")
    )
    validated = split_terms(lines.where(is_data_line("line"))).withColumn(
        "problem", problem
    )
    return validated.where(col("problem").isNotNull()).select("pos", "problem", "line")


def dangling_references(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return ids that are linked to but never appear as a subject, with link and referrer counts."""
    local_triples = triples.where(terms.in_namespace("s", vocabulary)).select(
        "pos",
        terms.local_id("s", vocabulary).alias("subject"),
        when(is_link(vocabulary), terms.local_id("o", vocabulary)).alias("object"),
    )
    # A null referrer marks an id that appears as a subject. This covers subjects and objects in one scan, with no join.
    endpoints = local_triples.select(
        "pos", "subject", posexplode(array("subject", "object")).alias("end", "id")
    )
    occurrences = (
        endpoints.where(col("id").isNotNull())
        .groupBy("id", when(col("end") == 1, col("subject")).alias("referrer"))
        .agg(count("*").alias("links"), F.min("pos").alias("pos"))
    )
    per_id = occurrences.groupBy("id").agg(
        F.sum("links").alias("links"),
        count("referrer").alias("referrers"),
        F.min("pos").alias("first_pos"),
        every(col("referrer").isNotNull()).alias("dangling"),
    )
    return per_id.where("dangling").drop("dangling")


def find_inconsistent_type_assertions(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return entity-type pairs asserted by only one or two of the dump's three redundant type predicates."""
    type_predicates = {
        "has_object_type": vocabulary.term(OBJECT_TYPE),
        "has_instance": vocabulary.term(TYPE_INSTANCE),
        "has_rdf_type": bracketed(vocabulary.rdf_type),
    }
    s, p, o = col("s"), col("p"), col("o")
    assertions = triples.where(
        p.isin(*type_predicates.values())
        & terms.in_namespace(s, vocabulary)
        & terms.in_namespace(o, vocabulary)
    )
    is_inverse = p == type_predicates["has_instance"]
    assertion_flags = assertions.groupBy(
        terms.local_id(when(is_inverse, o).otherwise(s), vocabulary).alias("entity"),
        terms.local_id(when(is_inverse, s).otherwise(o), vocabulary).alias("type_id"),
    ).agg(*(bool_or(p == term).alias(name) for name, term in type_predicates.items()))
    return assertion_flags.where(~least(*type_predicates))


def schema_violations(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Validate facts against the dump's schema and return violations as ``(subject, predicate, problem, n)``.

    ``multiple_values``: a single-valued property has ``n`` distinct objects. ``wrong_type``: ``n`` objects
    are typed, but have none of the property's expected types.
    """
    predicate = col("predicate")
    is_local = terms.in_namespace("s", vocabulary) & terms.in_namespace("p", vocabulary)
    facts = triples.where(is_local).select(
        terms.local_id("s", vocabulary).alias("subject"),
        terms.local_id("p", vocabulary).alias("predicate"),
        when(
            terms.in_namespace("o", vocabulary), terms.local_id("o", vocabulary)
        ).alias("object"),
        "o",
    )
    is_unique_constraint = (
        (predicate == UNIQUE_PROPERTY)
        & terms.is_literal("o")
        & (terms.raw_text("o") == "true")
    )
    is_type_constraint = (predicate == EXPECTED_TYPE) & col("object").isNotNull()
    # One row per constraint; a null ``type_id`` means the property is single-valued.
    constraints = pin(
        facts.where(is_unique_constraint | is_type_constraint)
        .select("subject", "object")
        .distinct()
    )
    constraints = constraints.renamed("predicate", "type_id")

    # A second scan keeps only the rows the checks need: constrained facts and entity types.
    constrained_predicates = constraints.view(
        constraints.frame.select("predicate", lit(True).alias("constrained")).distinct()
    )
    flagged_facts = balanced_join(facts, constrained_predicates, "predicate", "left")
    relevant_facts = pin(
        flagged_facts.where(col("constrained") | (predicate == OBJECT_TYPE)).distinct()
    ).frame

    violations_by_problem = {
        "multiple_values": _find_cardinality_violations(relevant_facts, constraints),
        "wrong_type": _find_type_violations(relevant_facts, constraints),
    }
    return union_all(
        violations.select(
            "subject",
            "predicate",
            lit(problem).alias("problem"),
            col("count").alias("n"),
        )
        for problem, violations in violations_by_problem.items()
    )


def missing_reverse_links(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return links that are implied by the schema's reverse properties but missing from the dump."""
    links = extract_links(triples, vocabulary)
    reverse_declarations = links.where(col("predicate") == REVERSE_PROPERTY)
    symmetric_pairs = stack(lit(2), "subject", "object", "object", "subject").alias(
        "predicate", "reverse"
    )
    reversible_links = balanced_join(
        links, reverse_declarations.select(symmetric_pairs).distinct(), "predicate"
    )

    # The reverse relation is symmetric, so any link that matches an expected link is itself in reversible_links.
    actual_cols = ("subject", "predicate", "object", lit(False))
    expected_cols = ("object", "reverse", "subject", lit(True))
    candidate_links = reversible_links.select(
        stack(lit(2), *actual_cols, *expected_cols).alias(
            "subject", "predicate", "object", "derived"
        )
    )
    flagged_links = candidate_links.groupBy("subject", "predicate", "object").agg(
        every("derived").alias("missing")
    )
    return flagged_links.where("missing").drop("missing")


def _find_cardinality_violations(facts: DataFrame, constraints: Pinned) -> DataFrame:
    single_valued = constraints.view(constraints.frame.where(col("type_id").isNull()))
    constrained_facts = balanced_join(facts, single_valued, "predicate", "left_semi")
    return (
        constrained_facts.groupBy("subject", "predicate")
        .count()
        .where(col("count") > 1)
    )


def _find_type_violations(facts: DataFrame, constraints: Pinned) -> DataFrame:
    links = facts.where(col("object").isNotNull()).select(
        "subject", "predicate", "object"
    )
    types = (
        links.where(col("predicate") == OBJECT_TYPE)
        .select("subject", "object")
        .toDF("object", "type_id")
    )
    expected_types = constraints.view(
        constraints.frame.dropna().withColumn("fits", lit(True))
    )

    # Deduplicate so each object is checked once per predicate, regardless of how many subjects link to it.
    targets = (
        balanced_join(links, expected_types, "predicate", "left_semi")
        .select("predicate", "object")
        .distinct()
    )
    typed_targets = balanced_join(
        balanced_join(types, targets, "object"),
        expected_types,
        ["predicate", "type_id"],
        "left",
    )
    mismatches = (
        typed_targets.groupBy("predicate", "object")
        .agg(count("fits").alias("fits"))
        .where(col("fits") == 0)
    )
    invalid_links = balanced_join(
        links, mismatches, ["predicate", "object"], "left_semi"
    )
    return invalid_links.groupBy("subject", "predicate").agg(
        count_distinct("object").alias("count")
    )
