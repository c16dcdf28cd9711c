"""Parse the parts of an RDF term: ``<uri>``, ``"text"@lang``, ``"text"^^<type>`` or a bare value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    substr,
    substring,
    substring_index,
    when,
)

from triplemill.functions.reuse import column_function
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary


@column_function
def in_namespace(term: Column, vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Check whether a term is an entity or predicate in the graph's namespace."""
    return term.startswith(vocabulary.prefix)


@column_function
def local_id(term: Column, vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Extract the short id from a term that is known to be in the namespace."""
    return _strip_delimiters(term, vocabulary.prefix)


@column_function
def short_id(term: Column, vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Strip the namespace and angle brackets from a term. Terms without brackets are returned unchanged."""
    return (
        when(in_namespace(term, vocabulary), local_id(term, vocabulary))
        .when(term.startswith("<"), _strip_delimiters(term, "<"))
        .otherwise(term)
    )


@column_function
def is_literal(term: Column) -> Column:
    """Check whether a term starts with a quote and contains a closing quote."""
    return term.startswith('"') & (
        octet_length(_literal_suffix(term)) < octet_length(term) - 1
    )


@column_function
def object_kind(term: Column, vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Classify a term as ``entity``, ``uri``, ``literal``, ``invalid`` (an unclosed quote) or ``bare``."""
    return (
        when(in_namespace(term, vocabulary), "entity")
        .when(term.startswith("<"), "uri")
        .when(is_literal(term), "literal")
        .when(term.startswith('"'), "invalid")
        .otherwise("bare")
    )


@column_function
def raw_text(literal: Column) -> Column:
    """Extract the text between a literal's first and last quote, without unescaping it."""
    return _trim_bytes(literal, 1, octet_length(_literal_suffix(literal)) + 1)


@column_function
def language(literal: Column) -> Column:
    """Return a literal's raw language tag, which may be empty, or null if it has none."""
    return _extract_annotation(literal, "@")


@column_function
def datatype(literal: Column) -> Column:
    """Return a literal's raw datatype term, or null if it has none."""
    return _extract_annotation(literal, "^^")


def _strip_delimiters(term: Column, prefix: str) -> Column:
    """Remove the prefix and the last character, which may be multi-byte if the term is truncated."""
    char_slice = substring(term, len(prefix) + 1, length(term) - (len(prefix) + 1))
    return when(
        term.endswith(">"), _trim_bytes(term, len(prefix.encode()), 1)
    ).otherwise(char_slice)


def _trim_bytes(text: Column, leading: int, trailing: Column | int) -> Column:
    # Slicing by bytes avoids the two scans of the string that slicing by characters requires.
    return substring(
        text.cast("binary"), leading + 1, octet_length(text) - (trailing + leading)
    ).cast("string")


def _literal_suffix(literal: Column) -> Column:
    return substring_index(literal, '"', -1)


def _extract_annotation(literal: Column, marker: str) -> Column:
    suffix = _literal_suffix(literal)
    return when(suffix.startswith(marker), substr(suffix, lit(len(marker) + 1)))
