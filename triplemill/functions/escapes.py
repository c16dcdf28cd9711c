r"""Decode escape sequences in literals and titles.

Chained replacements would misread ``\\n``, so each string is tokenized once, from left to right, and each
token is decoded independently. Most strings contain no escape character and skip tokenization.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from triplemill.functions.reuse import column_function

REPLACEMENT_CHARACTER = "\ufffd"

_CODE_UNIT = r"\p{XDigit}{4}"
_HIGH_SURROGATE = r"[dD][89abAB]\p{XDigit}{2}"
_LOW_SURROGATE = r"[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE = r"(?i)^d[89a-f]..$"
_SCALAR_VALUE = r"(?i)^(?!0000d[89a-f])00(0.|10)"


def _utf16_token_pattern(prefix: str) -> str:
    """Build a regex matching either a maximal run of well-formed UTF-16 code units or a lone surrogate."""
    char_pattern = f"{prefix}(?:{_HIGH_SURROGATE}{prefix}{_LOW_SURROGATE}|(?![dD][89a-fA-F]){_CODE_UNIT})"
    return f"(?:{char_pattern})++|{prefix}{_CODE_UNIT}"


_LITERAL_TOKEN = "|".join(
    [
        r"[^\\]+",
        _utf16_token_pattern(r"\\u"),
        r"\\U\p{XDigit}{8}",
        r"\\[^\n\r\u2028\u2029]?",
    ]
)
_TITLE_TOKEN = "|".join([r"[^$]+", _utf16_token_pattern(r"\$"), r"\$"])


@column_function
def decode_literal(raw: Column) -> Column:
    r"""Decode ``\n``, ``\t``, ``\r``, ``\uXXXX`` and ``\UXXXXXXXX``; any other ``\x`` becomes ``x``.

    Malformed escapes never fail a job: a truncated ``\u`` becomes U+0000, and a truncated ``\U``, a lone surrogate
    or an out-of-range code point becomes U+FFFD. A backslash at the end of the string or of a line is preserved.
    """
    return _decode_tokens(raw, "\\", _LITERAL_TOKEN, _decode_literal_token)


@column_function
def decode_key(key: Column) -> Column:
    """Decode each ``$XXXX`` as a UTF-16 code unit. An unpaired surrogate becomes U+FFFD."""
    return _decode_tokens(key, "$", _TITLE_TOKEN, _decode_title_token)


@column_function
def decode_title(raw: Column) -> Column:
    """Convert a title key to a name: decode literal escapes, then ``$XXXX``, then replace ``_`` with a space."""
    # The one-element array binds the decoded text to a variable, so that it is computed only once.
    decoded = transform(array(decode_literal(raw)), decode_key)
    return replace(get(decoded, 0), lit("_"), lit(" "))


def _decode_tokens(
    text: Column, escape_char: str, pattern: str, decode: Callable[[Column], Column]
) -> Column:
    tokens = regexp_extract_all(text, lit(pattern), 0)
    decoded = transform(
        tokens,
        lambda token: when(
            token.startswith(escape_char) & (token != escape_char), decode(token)
        ).otherwise(token),
    )
    return when(text.contains(escape_char), array_join(decoded, "")).otherwise(text)


def _decode_literal_token(escape: Column) -> Column:
    return (
        when(escape == "\\u", "\0")
        .when(
            length(escape) == 2,
            translate(
                substring(escape, 2, 1), "ntrU", "\n\t\r" + REPLACEMENT_CHARACTER
            ),
        )
        .when(escape.startswith("\\u"), _decode_utf16(replace(escape, lit("\\u"))))
        .otherwise(_decode_code_point(substring(escape, 3, 8)))
    )


def _decode_title_token(escape: Column) -> Column:
    return _decode_utf16(replace(escape, lit("$")))


def _decode_utf16(hex_digits: Column) -> Column:
    decoded = F.decode(unhex(hex_digits), "UTF-16BE")
    return when(hex_digits.rlike(_LONE_SURROGATE), REPLACEMENT_CHARACTER).otherwise(
        decoded
    )


def _decode_code_point(hex_digits: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve an escaped U+FEFF.
    decoded = F.decode(unhex(concat(lit("0000FEFF"), hex_digits)), "UTF-32")
    return when(hex_digits.rlike(_SCALAR_VALUE), decoded).otherwise(
        REPLACEMENT_CHARACTER
    )
