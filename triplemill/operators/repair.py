"""Normalize complete statements with non-standard whitespace to the tab-separated format that a build expects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from triplemill.scale.frames import with_column_evaluated_once

_URI_PATTERN = r"<[^<>\s]*+>"
_BLANK_NODE_PATTERN = r"_:\S++"
_LITERAL_PATTERN = (
    rf'"[^"\\\t]*+(?:\\[^\t][^"\\\t]*+)*+"(?:@[A-Za-z0-9-]++|\^\^{_URI_PATTERN})?+'
)
_BARE_TOKEN_PATTERN = r'[^<"\s]\S*+'
_STATEMENT_PATTERN = rf"\A[ \t]*+({_URI_PATTERN}|{_BLANK_NODE_PATTERN})[ \t]++({_URI_PATTERN})[ \t]++({_URI_PATTERN}|{_LITERAL_PATTERN}|{_BARE_TOKEN_PATTERN})[ \t]*+\.\s*+\z"


def repair_lines(lines: DataFrame) -> DataFrame:
    """Rewrite each complete statement as three terms and a dot, tab-separated, and flag changed lines as ``repaired``.

    This recovers space-separated N-Triples and aligned columns, which a build would skip, and removes
    indentation and CR line endings. Truncated lines and lines that are not statements are left unchanged.
    """
    rewritten = with_column_evaluated_once(
        lines, "_tidy", regexp_replace("line", _STATEMENT_PATTERN, "$1\t$2\t$3\t.")
    )
    normalized_line = col("_tidy")
    return rewritten.withColumns(
        {"repaired": normalized_line != col("line"), "line": normalized_line}
    ).drop("_tidy")
