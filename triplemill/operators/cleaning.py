"""Cleaning steps that turn raw triples into readable statements. All are projections or filters, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    substring,
    when,
)

from triplemill.functions import terms
from triplemill.functions.escapes import decode_literal
from triplemill.functions.text import null_if_empty, unix_newlines
from triplemill.scale.frames import with_column_evaluated_once
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

MAX_LITERAL_CHARS = 65_536
ENGLISH = "en"


def shorten_ids(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``subject`` and ``predicate``, the short ids of ``s`` and ``p``."""
    source_columns = {"subject": "s", "predicate": "p"}
    return triples.withColumns(
        {
            name: terms.short_id(term, vocabulary)
            for name, term in source_columns.items()
        }
    )


def classify_objects(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add ``object_kind``, ``object``, ``object_id``, ``lang`` and ``datatype``.

    ``object`` is the raw text for literals, the short id for other terms, or null if invalid. ``object_id`` is set
    for entities only, so a literal that looks like an id is never mistaken for one.
    """
    kind = col("object_kind")
    is_literal = _is_literal()
    return with_column_evaluated_once(
        triples, "object_kind", terms.object_kind("o", vocabulary)
    ).withColumns(
        {
            "object": when(is_literal, terms.raw_text("o")).when(
                kind != "invalid", terms.short_id("o", vocabulary)
            ),
            "object_id": when(kind == "entity", terms.local_id("o", vocabulary)),
            "lang": when(is_literal, terms.language("o")),
            "datatype": when(is_literal, terms.datatype("o")),
        }
    )


def valid_objects(statements: DataFrame, literals_only: bool = False) -> DataFrame:
    """Drop unterminated literals, and all non-literal objects if ``literals_only`` is set."""
    return statements.where(
        _is_literal() if literals_only else col("object_kind") != "invalid"
    )


def matches_language(tag: Column, language: str | None) -> Column:
    """Check that a tag is null or exactly ``language`` (``en-GB`` does not match ``en``). None matches every tag."""
    return lit(True) if language is None else coalesce(tag == language, lit(True))


def filter_language(statements: DataFrame, language: str | None = ENGLISH) -> DataFrame:
    """Drop literals tagged with a different language."""
    return statements.where(matches_language(col("lang"), language))


def decode_literals(statements: DataFrame) -> DataFrame:
    """Decode escape sequences in the ``object`` of literals."""
    return _rewrite_literals(statements, decode_literal("object"))


def normalize_newlines(statements: DataFrame) -> DataFrame:
    """Remove U+0001 and convert CRLF and CR to LF in literals."""
    return _rewrite_literals(statements, unix_newlines("object"))


def truncate_literals(
    statements: DataFrame, max_chars: int = MAX_LITERAL_CHARS
) -> DataFrame:
    """Truncate literals to ``max_chars`` code points, and flag the affected rows as ``truncated``."""
    is_too_long = (
        _is_literal()
        & (octet_length("object") > max_chars)
        & (length("object") > max_chars)
    )
    truncated_object = when(is_too_long, substring("object", 1, max_chars)).otherwise(
        col("object")
    )
    return statements.withColumns(
        {"truncated": is_too_long, "object": truncated_object}
    )


def clean_literals(
    statements: DataFrame, max_chars: int = MAX_LITERAL_CHARS
) -> DataFrame:
    """Decode, normalize and truncate literals, in that order."""
    return truncate_literals(normalize_newlines(decode_literals(statements)), max_chars)


def extract_dates(statements: DataFrame) -> DataFrame:
    """Keep only literals and add their raw text as ``date``, without decoding, parsing or validating it."""
    return valid_objects(statements, literals_only=True).withColumn(
        "date", col("object")
    )


def empty_to_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace empty strings with null in the given columns, or in all string columns by default."""
    column_names = columns or [
        name for name, data_type in df.dtypes if data_type == "string"
    ]
    return df.withColumns({name: null_if_empty(name) for name in column_names})


def clean_statements(
    triples: DataFrame,
    max_chars: int = MAX_LITERAL_CHARS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Clean every triple without dropping any, keeping each object's kind, language and datatype."""
    cleaned = clean_literals(
        classify_objects(shorten_ids(triples, vocabulary), vocabulary), max_chars
    )
    datatype = terms.short_id("datatype", vocabulary).alias("datatype")
    return empty_to_null(
        cleaned.select(
            "pos",
            "subject",
            "predicate",
            "object_kind",
            "object",
            "lang",
            datatype,
            "truncated",
        )
    )


def _is_literal() -> Column:
    return col("object_kind") == "literal"


def _rewrite_literals(statements: DataFrame, replacement: Column) -> DataFrame:
    return statements.withColumn(
        "object", when(_is_literal(), replacement).otherwise(col("object"))
    )
