"""Detect credentials using known patterns and randomness tests, without Python UDFs.

Every token that looks encoded is scored by :mod:`triplemill.llm.randomness`. For each length bucket, the null
distribution of non-random tokens is fitted from the corpus, and the Benjamini-Hochberg procedure sets a p-value
threshold. Bucketing stops the many short look-alikes from tightening the threshold for long keys, and long keys from
loosening it for short look-alikes.
"""

from collections.abc import Callable, Mapping
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from triplemill.llm.columns import let, sanitize_text, unused_name, with_struct_fields
from triplemill.llm.randomness import (
    EXPECTED_RANDOM_STRUCTURE,
    normal_cdf,
    run_randomness_tests,
)
from triplemill.llm.spans import drop_contained_spans, find_matches, redact

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"

# A candidate is a maximal run of 16 or more encoding characters that is not a plain word or number.
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{16}})(?!(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?!{_TOKEN_CHAR_PATTERN})){_TOKEN_CHAR_PATTERN}++"

KNOWN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Excess scores are rounded up to fixed bins, which keeps the histogram small regardless of corpus size.
_BINS_PER_STDDEV = 50
_EXCESS_RANGE = (-12.0, 6.0)

# Only the least structured non-random tokens can be mistaken for keys, so the fit uses these two lower quantiles.
_LOW, _HIGH = 0.05, 0.25

# Separator lines or serial numbers can dominate a bucket. Clamp the fit so they cannot make plain names look random.
_LOW_QUANTILE_RANGE = (NormalDist().inv_cdf(_LOW), 1.0)
_STDDEV_RANGE = (1.0, 1.5)

# Weight of the conservative prior, as an equivalent number of non-random tokens.
_PRIOR_TOKENS = 100


def fit_p_value_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.05, text: str = "text"
) -> dict[int, float]:
    """Return the largest significant uncorrected p-value for each token length bucket that has one.

    Candidates are deduplicated across all rows and tested once, so repeated tokens do not affect the thresholds.
    There are two buckets per doubling of length, so at most 62 in total. Buckets with fewer non-random tokens get a
    smaller p-value correction.
    """
    candidates = regexp_extract_all(sanitize_text(text), lit(_CANDIDATE_PATTERN), 0)
    tokens_df = docs.select(explode(candidates).alias("token")).distinct()
    scored_df = tokens_df.select(
        _length_bucket(tokens_df.token).alias("band"),
        inline(array(run_randomness_tests(tokens_df.token))),
    )
    histogram_df = scored_df.groupBy(
        "band", _quantize_excess(scored_df.excess).alias("excess")
    ).agg(
        count("*").alias("tokens"),
        count_if(scored_df.structure <= EXPECTED_RANDOM_STRUCTURE).alias("featureless"),
    )
    bucket_window = Window.partitionBy("band")
    ranked_df = histogram_df.select(
        "band",
        "excess",
        F.sum("tokens").over(bucket_window.orderBy("excess")).alias("rank"),
        F.sum("tokens").over(bucket_window).alias("tests"),
        # Estimate the number of random tokens: about half of them count as "featureless", and almost no others do.
        least(
            2 * F.sum("featureless").over(bucket_window),
            F.sum("tokens").over(bucket_window),
        ).alias("random"),
    )
    significant_df = _with_corrected_p_value(ranked_df).where(
        col("p") <= false_discovery_rate * col("rank") / col("tests")
    )
    return dict(
        significant_df.groupBy("band").agg(F.max(normal_cdf(col("excess")))).collect()
    )


def find_secrets(
    docs: DataFrame, limits: Mapping[int, float] | None = None, text: str = "text"
) -> DataFrame:
    """Scan each full text and add ``secret_spans``, sorted by start and then by kind. Null text has no spans.

    The pattern-based kinds may overlap each other: ``assign`` (a name such as password with a value of 12 or more
    characters), ``access`` (a cloud access key) and ``hex`` (16 or more hex digits). ``random`` marks a token flagged
    by the randomness tests and not covered by any of those. ``limits`` defaults to :func:`fit_p_value_thresholds` on
    ``docs``. Empty input produces empty output.
    """
    limits = fit_p_value_thresholds(docs, text=text) if limits is None else limits
    temp_col = unused_name("text")
    spans = _find_secret_spans(col(temp_col), limits).alias("secret_spans")
    return with_struct_fields(
        docs.withColumn(temp_col, sanitize_text(text)), struct(spans)
    ).drop(temp_col)


def redact_secrets(
    docs: DataFrame,
    limits: Mapping[int, float] | None = None,
    text: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Run :func:`find_secrets` and replace secrets with ``placeholder``. Span offsets refer to the original text."""
    return find_secrets(docs, limits, text).withColumn(
        text, redact(col(text), col("secret_spans"), placeholder)
    )


def _find_secret_spans(text: Column, limits: Mapping[int, float]) -> Column:
    kinds = [*KNOWN_KINDS, RANDOM_KIND]

    def match_spans(
        kind: str,
        pattern: str,
        predicate: Callable[[Column], Column] = lambda _: lit(True),
    ) -> Column:
        matches = F.filter(
            find_matches(text, pattern), lambda match: predicate(match.value)
        )
        kind_order = lit(kinds.index(kind)).alias("order")
        return transform(
            matches,
            lambda match: struct(
                match.start.alias("start"), kind_order, match.end.alias("end")
            ),
        )

    def has_min_value_length(assignment: Column) -> Column:
        return (
            length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def is_significant(token: Column) -> Column:
        thresholds = lit(
            [limits.get(bucket, 0.0) for bucket in range(max(limits, default=0) + 1)]
        )
        return get(thresholds, _length_bucket(token)) >= _p_value(token)

    def label_span(span: Column) -> Column:
        return struct(
            lit(kinds)[span.order].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    spans = concat(
        match_spans("assign", _ASSIGNMENT_PATTERN, has_min_value_length),
        match_spans("access", _ACCESS_KEY_PATTERN),
        match_spans("hex", _HEX_PATTERN),
        match_spans(RANDOM_KIND, _CANDIDATE_PATTERN, is_significant),
    )
    return drop_contained_spans(transform(sort_array(spans), label_span), RANDOM_KIND)


def _length_bucket(token: Column) -> Column:
    return floor(2 * log2(length(token) + 0.5)).cast("int")


def _with_corrected_p_value(ranked_df: DataFrame) -> DataFrame:
    """Add ``p`` under a normal distribution fitted per bucket, excluding the ``random`` lowest-scoring tokens."""
    num_non_random = col("tests") - col("random")
    inv_cdf = NormalDist().inv_cdf

    def smoothed_quantile(q: float) -> Column:
        upper_excess = when(
            col("rank") >= col("random") + q * num_non_random, col("excess")
        )
        empirical_quantile = F.min(upper_excess).over(Window.partitionBy("band"))
        return (num_non_random * empirical_quantile + _PRIOR_TOKENS * inv_cdf(q)) / (
            num_non_random + _PRIOR_TOKENS
        )

    fitted_df = ranked_df.withColumns(
        {"low": smoothed_quantile(_LOW), "high": smoothed_quantile(_HIGH)}
    )
    stddev = _clamp(
        (fitted_df.high - fitted_df.low) / (inv_cdf(_HIGH) - inv_cdf(_LOW)),
        *_STDDEV_RANGE,
    )
    stddevs_above_low = (
        fitted_df.excess - _clamp(fitted_df.low, *_LOW_QUANTILE_RANGE)
    ) / stddev
    # Never increase a p-value: non-random tokens that look more random than expected are indistinguishable from keys.
    return fitted_df.withColumn(
        "p", let(least(inv_cdf(_LOW) + stddevs_above_low, fitted_df.excess), normal_cdf)
    )


def _p_value(token: Column) -> Column:
    return let(_quantize_excess(run_randomness_tests(token).excess), normal_cdf)


def _quantize_excess(excess: Column) -> Column:
    return ceil(_clamp(excess, *_EXCESS_RANGE) * _BINS_PER_STDDEV) / _BINS_PER_STDDEV


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
