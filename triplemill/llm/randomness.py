"""Statistical randomness tests for a single token, implemented as a column expression.

A token's encoding is the smallest known alphabet containing all of its characters. For a token drawn at random from
that alphabet, each test statistic is standard normal or chi-squared, regardless of length. Names, paths and words are
structured, so their squared scores grow with length. ``excess`` measures, in standard deviations, how much more
structure a token has than expected for a non-random token of that length. The p-value is the lower-tail probability
under this conservative null hypothesis; :mod:`triplemill.llm.secret_scan` calibrates it against the corpus.
"""

import math
import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    exp,
    least,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from triplemill.llm.columns import let

_BASE62 = string.ascii_uppercase + string.ascii_lowercase + string.digits

# The alphabet of each encoding, smallest first. All sizes are even, so each splits into an upper and a lower half.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
    "mixed base64": _BASE62 + "+/-_",
}

# Per-symbol counts are sparse in short tokens, so uniformity and runs are also tested on these character classes.
_CHAR_CLASS_PATTERNS = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")

# The typical sum of squared scores for a random token, and the increase per character for a non-random one.
EXPECTED_RANDOM_STRUCTURE = 4.5
_STRUCTURE_PER_CHARACTER = 0.8

# Correlation between the runs and serial scores for uniform symbols, used to avoid double-counting their overlap.
_RUNS_SERIAL_CORRELATION = -0.75


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of ``encoding``, each test's score, ``structure``, ``excess`` and ``p_value``.

    The token must have at least two characters.
    """

    def compute_scores(encoding: Column, symbols: Column) -> Column:
        alphabet_size = F.length(encoding.alphabet)
        return struct(
            encoding["name"].alias("encoding"),
            _class_chi_squared(token, encoding.shares).alias("class_chi_squared"),
            _uniformity_score(token, encoding.alphabet).alias("uniformity"),
            _runs_score(symbols).alias("runs"),
            _class_runs_score(token, encoding.shares).alias("class_runs"),
            _serial_correlation_score(symbols, alphabet_size).alias(
                "serial_correlation"
            ),
        )

    def score_token(encoding: Column) -> Column:
        midpoint = (F.length(encoding.alphabet) + 1) / 2
        centered = transform(
            split(token, ""),
            lambda symbol: position(symbol, encoding.alphabet) - midpoint,
        )
        return let(centered, lambda symbols: compute_scores(encoding, symbols))

    scores_expr = let(_detect_encoding(token), score_token)
    return let(scores_expr, lambda scores: _combine_scores(scores, F.length(token)))


def _detect_encoding(token: Column) -> Column:
    def match_encoding(name: str, alphabet: str) -> Column:
        class_probs = [
            len(re.findall(pattern, alphabet)) / len(alphabet)
            for pattern in _CHAR_CLASS_PATTERNS
        ]
        fields = (
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            lit(class_probs).alias("shares"),
        )
        return when(~token.rlike(f"[^{re.escape(alphabet)}]"), struct(*fields))

    return coalesce(
        *(match_encoding(name, alphabet) for name, alphabet in ENCODINGS.items())
    )


def _class_chi_squared(token: Column, class_probs: Column) -> Column:
    def term(pattern: str, expected: Column) -> Column:
        return when(
            expected > 0, (regexp_count(token, lit(pattern)) - expected) ** 2 / expected
        ).otherwise(0.0)

    return sum(
        term(pattern, class_probs[index] * F.length(token))
        for index, pattern in enumerate(_CHAR_CLASS_PATTERNS)
    )


def _uniformity_score(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic over all symbols as a z-score, using the Wilson-Hilferty transform."""
    length = octet_length(token)
    alphabet_size = F.length(alphabet)
    symbols = split(alphabet, "")
    squared_counts = transform(
        symbols, lambda symbol: (length - octet_length(replace(token, symbol))) ** 2
    )
    chi_squared = _array_sum(squared_counts) * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)


def _runs_score(symbols: Column) -> Column:
    """Return the z-score of the number of runs above and below the alphabet's midpoint."""
    return -_array_sum(
        transform(_adjacent_products(symbols), lambda x: signum(x))
    ) / sqrt(size(symbols) - 1)


def _class_runs_score(token: Column, class_probs: Column) -> Column:
    """Return the z-score of the number of character-class runs. Words have fewer, longer runs than random tokens."""
    num_runs = regexp_count(
        token, lit("|".join(f"{pattern}++" for pattern in _CHAR_CLASS_PATTERNS))
    )
    p_same_pair, p_same_triple = (
        sum(class_probs[index] ** power for index in range(len(_CHAR_CLASS_PATTERNS)))
        for power in (2, 3)
    )
    num_pairs = F.length(token) - 1
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * (num_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return (num_runs - 1 - num_pairs * (1 - p_same_pair)) / sqrt(variance)


def _serial_correlation_score(symbols: Column, alphabet_size: Column) -> Column:
    """Return the lag-1 autocorrelation of the symbols, in standard errors."""
    return (
        _array_sum(_adjacent_products(symbols))
        / ((alphabet_size * alphabet_size - 1) / 12)
        / sqrt(size(symbols) - 1)
    )


def _combine_scores(scores: Column, length: Column) -> Column:
    decorrelated_serial = (
        scores.serial_correlation - _RUNS_SERIAL_CORRELATION * scores.runs
    ) / math.sqrt(1 - _RUNS_SERIAL_CORRELATION**2)
    # The class runs test is one-sided: too few runs suggest words, while too many come from rare classes, which are
    # already accounted for.
    z_scores = (
        scores.uniformity,
        scores.runs,
        decorrelated_serial,
        least(scores.class_runs, lit(0.0)),
    )
    structure = sum((score**2 for score in z_scores), scores.class_chi_squared)
    # The square root of a non-central chi-squared variable is approximately normal with unit variance.
    excess = sqrt(structure) - sqrt(
        EXPECTED_RANDOM_STRUCTURE + _STRUCTURE_PER_CHARACTER * length
    )
    with_structure = scores.withField("structure", structure)
    return let(
        excess,
        lambda z: with_structure.withField("excess", z).withField(
            "p_value", normal_cdf(z)
        ),
    )


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF (Börjesson and Sundberg), accurate to within 0.3% in either tail."""
    tail = (
        exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
    )
    return when(z < 0, tail).otherwise(1 - tail)


def _adjacent_products(symbols: Column) -> Column:
    return transform(
        F.slice(symbols, 2, size(symbols)),
        lambda symbol, prev_index: symbol * symbols[prev_index],
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
