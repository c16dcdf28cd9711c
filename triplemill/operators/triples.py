"""Parse lines into triples and filter triples by predicate."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    size,
    split,
    substring,
    when,
)

from triplemill.functions.reuse import column_function
from triplemill.functions.terms import in_namespace, local_id
from triplemill.scale.frames import with_column_evaluated_once
from triplemill.schemas import STATEMENT_COLUMNS
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary, bracketed

# Up to this many prefixes use individual startswith filters, which Parquet scans can push down to skip row groups.
_MAX_PUSHDOWN_PREFIXES = 32


def split_terms(lines: DataFrame) -> DataFrame:
    """Add the first three tab-separated fields as ``s``, ``p`` and ``o``; all are null if a line has fewer."""
    with_fields = with_column_evaluated_once(lines, "_fields", split("line", "\t", 4))
    is_triple = size("_fields") >= 3
    terms = {
        name: when(is_triple, get("_fields", index))
        for index, name in enumerate(STATEMENT_COLUMNS)
    }
    return with_fields.withColumns(terms).drop("_fields")


def parse_triples(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its terms ``s``, ``p`` and ``o``, dropping lines that are not triples."""
    return split_terms(lines).where(col("p").isNotNull()).drop("line")


def format_triple() -> Column:
    """Format the ``s``, ``p`` and ``o`` columns as a dump line."""
    return concat_ws("\t", *STATEMENT_COLUMNS, lit("."))


def predicate_in(rules: Sequence[str]) -> Column:
    """Check whether ``p`` exactly matches any rule. The result is null for lines that are not triples."""
    return _equals_any("p", tuple(rules))


def predicate_under(prefixes: Sequence[str]) -> Column:
    """Check whether ``p`` starts with any of the prefixes, using a literal, case-sensitive match."""
    return _starts_with_any("p", tuple(prefixes))


def exclude_predicates(triples: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Drop triples whose predicate is in ``rules``. Subjects and objects are not checked."""
    return triples.where(col("p").isNull() | ~predicate_in(rules))


def include_predicates(triples: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Keep triples whose predicate is in ``rules``."""
    return triples.where(predicate_in(rules))


def filter_by_prefixes(triples: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Keep triples whose predicate starts with any of the prefixes. Overlapping prefixes do not duplicate rows."""
    return triples.where(predicate_under(prefixes))


def exclude_lines(lines: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Drop lines whose predicate is in ``rules``. The rest, including blank, comment and malformed lines, stay as is."""
    return lines.where(~_has_any_predicate("line", tuple(rules)))


def filter_lines_by_predicate(lines: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Keep lines whose predicate is in ``rules``, without modifying them."""
    return lines.where(_has_any_predicate("line", tuple(rules)))


def is_link(vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Check whether all three terms of a triple are in the namespace."""
    return reduce(
        operator.and_, (in_namespace(term, vocabulary) for term in ("o", "p", "s"))
    )


def extract_links(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract entity-to-entity triples, replacing their terms with short ids."""
    source_columns = {"subject": "s", "predicate": "p", "object": "o"}
    id_columns = {
        name: local_id(term, vocabulary) for name, term in source_columns.items()
    }
    return (
        triples.where(is_link(vocabulary))
        .withColumns(id_columns)
        .drop(*STATEMENT_COLUMNS)
    )


@column_function
def _equals_any(term: Column, rules: tuple[str, ...]) -> Column:
    return term.isin([bracketed(rule) for rule in rules])


@column_function
def _has_any_predicate(line: Column, rules: tuple[str, ...]) -> Column:
    """Check whether a line is a triple whose predicate is in ``rules``."""
    # If the line has fewer than two tabs, the padding puts a newline in the second field, so it cannot match a rule.
    return _equals_any(split(concat(line, lit("\n\t\n")), "\t", 3)[1], rules)


@column_function
def _starts_with_any(term: Column, prefixes: tuple[str, ...]) -> Column:
    term_prefixes = sorted(
        {f"<{prefix}" for prefix in prefixes}, key=lambda prefix: (len(prefix), prefix)
    )
    if len(term_prefixes) <= _MAX_PUSHDOWN_PREFIXES:
        conditions = [term.startswith(prefix) for prefix in term_prefixes]
    else:
        conditions = [
            substring(term, 1, length).isin(*group)
            for length, group in groupby(term_prefixes, len)
        ]
    return reduce(operator.or_, conditions, lit(False))
