"""Text cleaning helpers. Whitespace means ASCII space, tab, LF, VT, FF and CR only."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

from triplemill.functions.reuse import column_function


@column_function
def trim_space(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(" \t\n\v\f\r"))


@column_function
def is_data_line(line: Column) -> Column:
    """Check whether a line is neither a comment nor blank."""
    return line.startswith("<") | (~line.startswith("#") & line.rlike(r"\S"))


@column_function
def spaced_field(line: Column, number: int) -> Column:
    """Return the n-th field (1-based) of a line split on runs of spaces and tabs, or an empty string if missing."""
    return regexp_extract(
        line, r"^[ \t]*+" + r"[^ \t]++[ \t]++" * (number - 1) + r"([^ \t]++)", 1
    )


@column_function
def unix_newlines(text: Column) -> Column:
    """Remove U+0001, then normalize CRLF and CR to LF."""
    cleaned = regexp_replace(replace(text, lit("\x01")), "\r\n?", "\n")
    return when(text.contains("\r") | text.contains("\x01"), cleaned).otherwise(text)


@column_function
def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


@column_function
def fold_name(name: Column) -> Column:
    """Normalize a user-entered or stored name for comparison: lowercase, with single spaces between words."""
    return lower(trim(regexp_replace(name, r"[\s_]+", " ")))


@column_function
def without_qualifier(name: Column) -> Column:
    """Remove one trailing qualifier, such as `` (writer)``, from a name."""
    return regexp_replace(name, r" \([^()]*+\)\z", "")
