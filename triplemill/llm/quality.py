"""Score document quality against per-language reference distributions, without Python UDFs.

Each document has two histograms: character classes, and the most common words of its language. Each is compared with
a reference using Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). References are medians
over the whole corpus, so they are robust to junk and to large clusters of duplicates or near-duplicates.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode_outer,
    expr,
    find_in_set,
    flatten,
    get,
    greatest,
    grouping,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from triplemill.llm.columns import let, sanitize_text, unused_name, with_struct_fields
from triplemill.scale.frames import run_concurrently
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Pinned, pin

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Most text is plain letters and spaces, so stripping them first leaves little to scan for the other classes.
# Latin-1 letters are listed explicitly because that matches many times faster than a Unicode category.
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_TEXT_PATTERN = rf"[ {_LOWERCASE_LETTERS}]+|[\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+"

# The remaining classes, in the order they are stripped. Any characters left over count as symbols.
_RARE_CLASS_PATTERNS = {
    "space": r"[\x09-\x0D]+",
    "capital": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
    "punctuation": r"""[.,;:'"()。，、।،\p{Pd}\p{Pi}\p{Pf}]+""",
    "exclamation": r"[!?¡¿！？]+",
}
CHARACTER_CLASSES = ("letter", *_RARE_CLASS_PATTERNS, "symbol")

# Frequencies are computed per fold, and the median across folds is used. Documents are assigned to folds by their
# minimum shingle hash, so all exact duplicates and most near-duplicates land in the same fold.
_NUM_FOLDS = 3

# Prior weight, in documents. For a language with n documents, character frequencies are shrunk towards the corpus-wide
# ones in the ratio of this value to n, and the squared distance thresholds are widened by the same ratio.
_NOISE_TOLERANCE = 3

# Sampling noise gives a histogram of n words in k bins a divergence of about k / (8 n ln 2). This is added to each
# squared threshold.
_EXPECTED_SAMPLING_DIVERGENCE = 1 / (8 * math.log(2))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.6
    common_words: int = 16
    max_relative_word_distance: float = 0.6


@dataclass(frozen=True)
class ReferenceDistributions:
    """Reference histograms: a table with one row per language, plus character frequencies over all ``documents``."""

    languages: Pinned
    characters: list[float] | None
    documents: int
    common_words: int


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
) -> ReferenceDistributions:
    """Fit the reference distributions on all rows with non-empty text."""
    df = docs.select(
        col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    words = col("words")
    hashes = transform(
        words, lambda word, position: F.hash(*_trigram_at(words, word, position))
    )
    min_hash = zeroifnull(array_min(hashes))
    df = df.withColumn("words", _words(col("text"))).withColumn(
        "fold", pmod(min_hash, _NUM_FOLDS)
    )
    char_refs, word_refs = run_concurrently(
        docs.sparkSession,
        lambda: _fit_character_references(df),
        lambda: pin(_fit_word_references(df, rules)),
    )
    overall = lit(char_refs.metrics["overall"]).cast("array<double>")
    documents = col("documents")
    smoothed = zip_with(
        "characters",
        overall,
        lambda freq, prior: freq
        + (prior - freq) * _NOISE_TOLERANCE / (documents + _NOISE_TOLERANCE),
    )
    smoothed_df = char_refs.frame.where(col("lang").isNotNull()).select(
        "lang", smoothed.alias("characters"), "documents"
    )
    languages = pin(balanced_join(smoothed_df, word_refs, "lang", "left"))
    return ReferenceDistributions(
        languages,
        char_refs.metrics["overall"],
        char_refs.metrics["all"] or 0,
        rules.common_words,
    )


def judge_quality(
    docs: DataFrame,
    references: ReferenceDistributions | None = None,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add full-text quality metrics and a ``kept`` flag. By default, references are fitted on ``docs``.

    Words are split on ASCII whitespace. The count columns are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a trigram
    that occurs more than once). ``base_failed`` flags text that is too short to score, including null and empty text,
    or mostly repetitive.

    Any other document is kept if the squares of ``character_distance`` and ``word_distance``, each divided by its
    threshold, sum to at most 1. A document with fewer common words than the reference must also stay within
    ``max_relative_word_distance`` times the word distance of a document with no common words. Thresholds are wider
    for shorter documents and for references fitted on fewer documents.

    If the language is null or has no reference, the corpus-wide character frequencies are used. A distance is null
    when its reference or text is missing, and is treated as 0. Ties in word frequency are broken by ascending code
    point. Empty input produces empty output.
    """
    references = references or fit_references(docs, rules, text, lang)
    temp_cols = {
        key: unused_name(key)
        for key in (
            "lang",
            "usual",
            "text",
            "words",
            "rare",
            "windows",
            "ranks",
            "uses",
        )
    }
    (
        _,
        reference,
        clean_text,
        words,
        rare_chars,
        trigram_hashes,
        positions,
        word_counts,
    ) = map(col, temp_cols.values())
    reference_df = references.languages.frame.select(
        "lang", struct("characters", "words", "shares", "documents")
    )
    df = docs.withColumn(temp_cols["lang"], col(lang).cast("string"))
    # Sort and count in separate projections, because Spark only generates code for them outside of lambdas.
    prepared_df = (
        balanced_join(
            df,
            references.languages.view(
                reference_df.toDF(temp_cols["lang"], temp_cols["usual"])
            ),
            temp_cols["lang"],
            "left",
        )
        .withColumn(temp_cols["text"], sanitize_text(text))
        .withColumns(
            {
                temp_cols["words"]: _words(clean_text),
                temp_cols["rare"]: regexp_replace(clean_text, _PLAIN_TEXT_PATTERN, ""),
            }
        )
        .withColumns(
            {
                temp_cols["windows"]: _trigram_hashes(words),
                temp_cols["ranks"]: _common_word_positions(words, reference.words),
            }
        )
        .withColumn(
            temp_cols["uses"],
            _word_histogram(words, positions, reference.words, references.common_words),
        )
    )
    reference_char_freqs = coalesce(
        reference.characters, lit(references.characters).cast("array<double>")
    )

    def compute_metrics(class_counts: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            (length(clean_text) - class_counts[CHARACTER_CLASSES.index("space")])
            .cast("long")
            .alias("word_chars"),
            regexp_count(rare_chars, lit(_SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
            _count_repeated_lines(clean_text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words, trigram_hashes)
            .cast("long")
            .alias("n_repeat_words"),
            jensen_shannon_distance(class_counts, reference_char_freqs).alias(
                "character_distance"
            ),
            jensen_shannon_distance(word_counts, reference.shares).alias(
                "word_distance"
            ),
        )

    metrics_expr = let(_character_histogram(clean_text, rare_chars), compute_metrics)
    baseline_distance = _distance_without_common_words(
        word_counts, words, reference.shares
    )
    tolerance_factor = 1 + _NOISE_TOLERANCE / coalesce(
        reference.documents, lit(references.documents or 1)
    )
    result = let(
        metrics_expr,
        lambda metrics: _apply_quality_rules(
            metrics, baseline_distance, tolerance_factor, rules
        ),
    )
    return with_struct_fields(prepared_df, result).drop(*temp_cols.values())


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 distance between two unnormalized histograms, or null if either is null or all zero."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def normalize(counts: Column) -> Column:
        return let(
            array_sum(counts),
            lambda total: when(
                total > 0, transform(counts, lambda count: count / total)
            ),
        )

    def half_kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = zip_with(
        let(left, normalize),
        let(right, normalize),
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return sqrt(F.abs(array_sum(terms)))


def _distance_without_common_words(
    word_counts: Column, words: Column, reference_freqs: Column
) -> Column:
    """Return the word distance of a document with no common words; null unless this one has fewer than the reference.

    Most words in any document are not common words, so this distance is well below 1 and varies by language.
    """
    other_freq = element_at(reference_freqs, -1)
    distance = jensen_shannon_distance(
        lit([0.0, 1.0]), array(1 - other_freq, other_freq)
    )
    return when(element_at(word_counts, -1) > other_freq * size(words), distance)


def _apply_quality_rules(
    metrics: Column,
    baseline_distance: Column,
    tolerance_factor: Column,
    rules: QualityRules,
) -> Column:
    def normalized_divergence(
        distance: Column, threshold: float | Column, num_bins: int
    ) -> Column:
        max_divergence = (
            tolerance_factor * threshold**2
            + _EXPECTED_SAMPLING_DIVERGENCE
            * num_bins
            / greatest(metrics.n_words, lit(1))
        )
        return zeroifnull(distance * distance / max_divergence)

    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeated_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | is_repetitive
    char_score = normalized_divergence(
        metrics.character_distance, rules.max_character_distance, len(CHARACTER_CLASSES)
    )
    word_score = normalized_divergence(
        metrics.word_distance, rules.max_word_distance, rules.common_words
    )
    relative_word_score = normalized_divergence(
        metrics.word_distance,
        rules.max_relative_word_distance * baseline_distance,
        rules.common_words,
    )
    passed = ~base_failed & (char_score + word_score <= 1) & (relative_word_score <= 1)
    return metrics.withField("base_failed", base_failed).withField("kept", passed)


def _fit_character_references(df: DataFrame) -> Pinned:
    text = col("text")
    histogram = let(
        regexp_replace(text, _PLAIN_TEXT_PATTERN, ""),
        lambda rare_chars: _character_histogram(text, rare_chars),
    )
    counts_df = with_struct_fields(
        df, struct(histogram.alias("classes"), length(text).alias("size"))
    ).where("size > 0")
    # An exact median keeps one counter per distinct value, so round to bound the aggregation state.
    freqs = (
        F.round(col("classes")[index] / col("size"), 3)
        for index in range(len(CHARACTER_CLASSES))
    )
    folds_df = counts_df.groupingSets([["lang", "fold"], ["fold"]], "lang", "fold").agg(
        *(
            F.median(freq).alias(name)
            for name, freq in zip(CHARACTER_CLASSES, freqs, strict=True)
        ),
        F.count("*").alias("documents"),
        grouping("lang").cast("boolean").alias("is_overall"),
    )
    medians_df = folds_df.groupBy("lang", "is_overall").agg(
        array(*map(F.median, CHARACTER_CLASSES)).alias("characters"),
        F.sum("documents").alias("documents"),
    )
    return pin(
        medians_df,
        overall=F.max(when(col("is_overall"), col("characters"))),
        all=F.max("documents"),
    )


def _fit_word_references(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each language's most common ``words`` and their frequencies (``shares``).

    Words containing a comma are excluded. The last entry of ``shares`` is the combined frequency of all other words.
    """
    labeled_df = df.where(col("lang").isNotNull())
    # Documents are weighted equally. Each also adds an empty-string sentinel with its full weight to track the total.
    sized_df = labeled_df.select(
        "lang",
        "fold",
        size("words").alias("size"),
        array_append("words", "").alias("words"),
    )
    exploded_df = sized_df.select(
        "lang", "fold", "size", explode_outer("words").alias("word")
    )
    weight = expr(
        "CASE WHEN size = 0 THEN 0 WHEN word = '' THEN 1e7 ELSE 1e7 / size END"
    ).cast("long")
    fold_weights = array(
        *(
            F.sum(when(col("fold") == index, weight).otherwise(0))
            for index in range(_NUM_FOLDS)
        )
    )
    weights_df = (
        exploded_df.where(~col("word").contains(","))
        .groupBy("lang", "word")
        .agg(fold_weights.alias("weights"))
    )

    def median(values: Column) -> Column:
        return sort_array(values)[_NUM_FOLDS // 2]

    def median_frequency(entry: Column) -> Column:
        totals = col("top")[0].weights
        return median(
            zip_with(
                entry.weights,
                totals,
                lambda word_weight, total: word_weight / greatest(total, lit(1)),
            )
        )

    rank = row_number().over(
        Window.partitionBy("lang").orderBy(median(col("weights")).desc(), "word")
    )
    top_words_df = weights_df.withColumn("rank", rank).where(
        col("rank") <= rules.common_words + 1
    )
    per_lang_df = top_words_df.groupBy("lang").agg(
        sort_array(collect_list(struct("word", "weights"))).alias("top")
    )
    entries = F.slice("top", 2, rules.common_words)
    freqs = transform(entries, median_frequency)
    other_freq = greatest(aggregate(freqs, lit(1.0), lambda acc, x: acc - x), lit(0.0))
    return per_lang_df.select(
        "lang",
        entries.word.alias("words"),
        array_append(freqs, other_freq).alias("shares"),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _character_histogram(text: Column, rare_chars: Column) -> Column:
    """Count characters by :data:`CHARACTER_CLASSES`. ``rare_chars`` is ``text`` without plain letters and spaces."""

    def count_classes(remaining: Column, patterns: list[str]) -> Column:
        def count_and_recurse(stripped: Column) -> Column:
            return concat(
                array(length(remaining) - length(stripped)),
                count_classes(stripped, patterns[1:]),
            )

        return (
            let(regexp_replace(remaining, patterns[0], ""), count_and_recurse)
            if patterns
            else array(length(remaining))
        )

    def build_histogram(num_spaces: Column, rare_counts: Column) -> Column:
        num_other_whitespace, *other_counts = (
            rare_counts[index] for index in range(len(_RARE_CLASS_PATTERNS) + 1)
        )
        return array(
            length(text) - length(rare_chars) - num_spaces,
            num_spaces + num_other_whitespace,
            *other_counts,
        )

    num_spaces_expr = octet_length(text) - octet_length(replace(text, lit(" ")))
    return let(
        num_spaces_expr,
        count_classes(rare_chars, list(_RARE_CLASS_PATTERNS.values())),
        build_histogram,
    )


def _common_word_positions(words: Column, common_words: Column) -> Column:
    """Map each word to its 1-based position in ``common_words``, dropping words that are not found."""
    positions = let(
        array_join(common_words, ","),
        lambda joined: transform(words, lambda word: find_in_set(word, joined)),
    )
    return array_remove(positions, 0)


def _word_histogram(
    words: Column, positions: Column, common_words: Column, max_common_words: int
) -> Column:
    """Return the count of each common word (up to ``max_common_words``), followed by the count of all other words."""
    counts = array(
        *(
            size(positions) - size(array_remove(positions, index + 1))
            for index in range(max_common_words)
        )
    )
    return array_append(
        F.slice(counts, 1, size(common_words)), size(words) - size(positions)
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _trigram_at(
    words: Column, first_word: Column, position: Column
) -> tuple[Column, Column, Column]:
    """Return a word and the next two. The last two trigrams of a text are incomplete, so they cannot be duplicates."""
    return first_word, get(words, position + 1), get(words, position + 2)


def _trigram_hashes(words: Column) -> Column:
    """Return a sorted array with one long per trigram: its hash in the high 32 bits, its position in the low 32."""

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        return (
            xxhash64(*_trigram_at(words, word, position))
            .bitwiseAND(-(2**32))
            .bitwiseOR(position)
        )

    return sort_array(transform(words, pack_hash_and_position))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by duplicate trigrams. Only trigrams with matching hashes are compared as strings."""

    def index_if_repeat(packed_hash: Column, index: Column) -> Column:
        return call_function(
            "if",
            packed_hash.bitwiseAND(-(2**32)) <= get(hashes, index - 1),
            index,
            lit(0),
        )

    def lookup_trigram(index: Column) -> Column:
        position = hashes[index].bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *_trigram_at(words, words[position], position)).alias(
                "text"
            ),
            position.alias("at"),
        )

    def find_repeated_positions(trigrams: Column) -> Column:
        def positions_if_duplicate(current: Column, index: Column) -> Column:
            previous = get(trigrams, index - 1)
            positions = (
                trigram.at + offset
                for trigram in (previous, current)
                for offset in range(3)
            )
            return when(current.text == previous.text, array(*positions))

        return _union_arrays(transform(trigrams, positions_if_duplicate))

    repeat_indices = array_remove(transform(hashes, index_if_repeat), 0)
    candidate_indices = _union_arrays(
        transform(repeat_indices, lambda index: array(index - 1, index))
    )
    return size(
        let(
            sort_array(transform(candidate_indices, lookup_trigram)),
            find_repeated_positions,
        )
    )


def _union_arrays(arrays: Column) -> Column:
    return array_distinct(flatten(array_compact(arrays)))
