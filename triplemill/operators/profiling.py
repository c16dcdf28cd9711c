"""Exact dump profiling, used to decide which predicates to drop, keep and load into tables.

Distinct counts use two-stage aggregation, first by a fine-grained key and then by the reported key, so that a
skewed predicate covering a third of the dump is still spread across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    grouping,
    inline,
    lag,
    length,
    lit,
    octet_length,
    size,
    split,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from triplemill.functions import terms
from triplemill.functions.text import null_if_empty, spaced_field
from triplemill.operators.cleaning import ENGLISH, matches_language
from triplemill.operators.triples import predicate_in, split_terms
from triplemill.rules import PREFIX_LISTS, RuleBook
from triplemill.scale.frames import literal_table, union_all, with_column_evaluated_once
from triplemill.scale.pinning import pin
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary, bracketed

DATE_DATATYPES = ("date", "dateTime", "gYear", "gYearMonth")

_MAX_LIMIT_ROWS = 2**30


def count_lines(lines: DataFrame) -> DataFrame:
    """Return a single row with the line count as ``n``."""
    return lines.agg(count("*").alias("n"))


def count_predicates(lines: DataFrame) -> DataFrame:
    """Count lines by their second field, splitting on spaces or tabs to include space-aligned lines."""
    return lines.groupBy(spaced_field("line", 2).alias("predicate")).agg(
        count("*").alias("n")
    )


def build_size_report(
    lines: DataFrame, excluded_predicates: Sequence[str]
) -> DataFrame:
    """Report line count, bytes and share of lines for each excluded predicate, the kept lines and the total."""
    rule = when(predicate_in(excluded_predicates), substring("p", 2, length("p") - 2))
    sizes = (
        split_terms(lines)
        .groupBy(rule.alias("rule"))
        .agg(count("*").alias("lines"), F.sum(octet_length("line") + 1).alias("bytes"))
    )
    zero_rows = literal_table(
        lines.sparkSession,
        [(rule, 0, 0) for rule in [*excluded_predicates, None]],
        sizes.schema,
    )
    section = when(grouping("rule") == 1, "total").when(col("rule").isNull(), "kept")
    sections = pin(
        sizes.union(zero_rows)
        .rollup("rule")
        .agg(
            section.otherwise("excluded").alias("section"),
            *_sum_columns("lines", "bytes"),
        ),
        total=F.max("lines"),
    )
    share = try_divide("lines", lit(sections.metrics["total"]))
    return sections.frame.select(
        "section", "rule", "lines", "bytes", share.alias("share")
    )


def rule_hit_counts(
    triples: DataFrame, rules: RuleBook, prefix_lists: Sequence[str] = PREFIX_LISTS
) -> DataFrame:
    """Count the ``triples`` and distinct ``predicates`` each rule matches. Unused rules have zero counts."""
    patterns = [
        (
            name,
            rule,
            name in prefix_lists,
            f"<{rule}" if name in prefix_lists else bracketed(rule),
        )
        for name, rule_list in rules.lists.items()
        for rule in rule_list
    ]
    rule_table = literal_table(
        triples.sparkSession,
        patterns,
        "list_name string, rule string, is_prefix boolean, text string",
    )
    # Use the full predicate plus one key per distinct prefix length, so prefix matching becomes an equi-join.
    prefix_lengths = sorted(
        {len(text) for _, _, is_prefix, text in patterns if is_prefix}
    )
    join_keys = array(
        struct(lit(False).alias("is_prefix"), col("p").alias("text")),
        *(
            struct(lit(True).alias("is_prefix"), substring("p", 1, n).alias("text"))
            for n in prefix_lengths
        ),
    )
    keyed_counts = (
        triples.groupBy("p").count().select("count", inline(array_distinct(join_keys)))
    )
    # Safe to broadcast: the rules come from configuration, and their count is validated on load.
    hits = keyed_counts.join(broadcast(rule_table), ["is_prefix", "text"])
    return (
        union_all([hits, rule_table])
        .groupBy("list_name", "rule")
        .agg(
            zeroifnull(F.sum("count")).alias("triples"),
            count("count").alias("predicates"),
        )
    )


def predicate_profile(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Profile each predicate: triples, distinct statements, subjects and objects, max fan-out and object kinds."""
    statements = triples.groupBy(
        terms.short_id("p", vocabulary).alias("predicate"), "s", "o"
    ).count()
    term_counts = statements.groupingSets(
        [["predicate", "s"], ["predicate", "o"]], "predicate", "s", "o"
    ).agg(F.sum("count").alias("triples"), count("*").alias("statements"))
    is_subject_row = col("s").isNotNull()
    return term_counts.groupBy("predicate").agg(
        _sum_if(is_subject_row, "triples").alias("triples"),
        _sum_if(is_subject_row, "statements").alias("statements"),
        count("s").alias("subjects"),
        count("o").alias("objects"),
        F.max(when(is_subject_row, col("statements"))).alias("max_fan_out"),
        _sum_if(terms.in_namespace("o", vocabulary), "triples").alias("entity_objects"),
        _sum_if(terms.is_literal("o"), "triples").alias("literal_objects"),
    )


def language_profile(triples: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Count literals, distinct subjects and properties lost to a language filter, per language tag.

    A subject's property is lost if none of its literals is in ``language`` or untagged.
    """
    literals = triples.where(terms.is_literal("o"))
    language_counts = literals.groupBy(
        "s", "p", terms.language("o").alias("lang")
    ).count()
    # Pre-aggregation leaves one row per property and language for each subject, so a subject fits in one task.
    passes_filter = F.max(matches_language(col("lang"), language)).over(
        Window.partitionBy("s", "p")
    )
    return (
        language_counts.repartition("s")
        .withColumn("lost", ~passes_filter)
        .groupBy("lang")
        .agg(
            F.sum("count").alias("literals"),
            count_distinct("s").alias("subjects"),
            count_if("lost").alias("lost_properties"),
        )
    )


def discover_date_predicates(
    triples: DataFrame,
    known_predicates: Sequence[str],
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Find predicates with date-typed literals and their date ranges, flagging known ones as ``listed``."""
    datatypes = [bracketed(vocabulary.xsd + name) for name in DATE_DATATYPES]
    date = when(
        terms.is_literal("o") & terms.datatype("o").isin(datatypes), terms.raw_text("o")
    )
    # Count first so the full scan uses a hash aggregate; min/max on a string column requires a sort aggregate.
    date_counts = triples.groupBy("p", date.alias("date")).count()
    profile = date_counts.groupBy("p").agg(
        F.sum("count").alias("triples"),
        _sum_if(col("date").isNotNull(), "count").alias("dated"),
        F.min(null_if_empty("date")).alias("first_date"),
        F.max(null_if_empty("date")).alias("last_date"),
    )
    flagged = profile.where(col("dated") > 0).withColumn(
        "listed", predicate_in(known_predicates)
    )
    return flagged.withColumnRenamed("p", "predicate")


def predicate_rollup(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count triples and distinct subjects per ``domain.type.property`` (level 3), type (2), domain (1) and total (0)."""
    namespace_triples = triples.where(terms.in_namespace("p", vocabulary))
    subject_counts = namespace_triples.groupBy(
        terms.local_id("p", vocabulary).alias("predicate"), "s"
    ).count()
    with_parts = with_column_evaluated_once(
        subject_counts, "parts", split("predicate", r"\.")
    )
    path = {
        "domain": array_join(F.slice("parts", 1, size("parts") - 2), "."),
        "type_name": element_at("parts", -2),
        "property": element_at("parts", -1),
    }
    # Each subject has one row per predicate. Sorted by path, a row adds a distinct subject from the first level where
    # it differs from the previous row. Only per-predicate totals, not subject rows, are then exploded to four levels.
    previous = {
        name: lag(name).over(Window.partitionBy("s").orderBy(*path))
        for name in ("domain", "type_name")
    }
    first_changed_level = (
        when(previous["domain"].isNull(), 0)
        .when(previous["domain"] != col("domain"), 1)
        .when(previous["type_name"] != col("type_name"), 2)
        .otherwise(3)
    )
    masked_path = {
        name: when(col("level") > depth, col(name)) for depth, name in enumerate(path)
    }
    per_level = (
        with_parts.where(size("parts") >= 3)
        .withColumns(path)
        .withColumn("new_from", first_changed_level)
        .groupBy("new_from", *path)
        .agg(F.sum("count").alias("triples"), count("s").alias("subjects"))
        .withColumn("level", explode(lit([0, 1, 2, 3])))
        .withColumns(masked_path)
    )
    empty_total = literal_table(
        triples.sparkSession, [(0, 0)], "level int, triples bigint"
    )
    return (
        union_all([per_level, empty_total])
        .groupBy("level", *path)
        .agg(
            *_sum_columns("triples"),
            _sum_if(col("new_from") <= col("level"), "subjects").alias("subjects"),
        )
    )


def literal_length_quantiles(
    triples: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute the literal count and the quantiles and maximum of raw literal length for each predicate."""
    histogram = (
        triples.where(terms.is_literal("o"))
        .groupBy("p", length(terms.raw_text("o")).alias("length"))
        .count()
        .withColumn("predicate", terms.short_id("p", vocabulary))
    )
    # Window partitions stay small: one row per distinct length, and n lengths need about n * n / 2 input characters.
    predicate_window = Window.partitionBy("predicate")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(predicate_window.orderBy("length")),
            "all": F.sum("count").over(predicate_window),
        }
    )
    quantiles = (
        F.min(when(col("up_to") * 100 >= col("all") * percentile, col("length"))).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    return cumulative.groupBy("predicate").agg(
        F.sum("count").alias("literals"),
        *quantiles,
        F.max("length").alias("max_length"),
    )


def frequent_entities(links: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find entities with at least ``min_share`` of all mentions, counting the subject and object of each link."""
    # Emit a null sentinel id per link, so its count is half the total mentions. At most 1 / min_share ids can reach
    # the threshold, so each task only needs to return its top candidates.
    endpoints = links.select(explode(array("subject", "object", lit(None))).alias("id"))
    counts = endpoints.groupBy("id").agg(count("*").alias("mentions"))
    if min_share * _MAX_LIMIT_ROWS > 1:
        counts = counts.orderBy(col("id").isNotNull(), desc("mentions")).limit(
            int(1 / min_share) + 2
        )
    candidates = pin(counts, total=F.sum(when(col("id").isNull(), 2 * col("mentions"))))
    return candidates.frame.dropna().where(
        try_divide("mentions", lit(candidates.metrics["total"])) >= min_share
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
