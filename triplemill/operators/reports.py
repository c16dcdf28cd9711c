"""Data quality reports for output tables.

Each report takes tables keyed by label, such as ``{"people": people}``, and returns the label in a ``file`` column.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_estimate,
    lit,
    nullifzero,
    substring,
)

from triplemill.operators.sketches import distinct_sketch
from triplemill.scale.frames import union_all
from triplemill.scale.ordering import top_rows

CARD_MAX_FACTS = 15
CARD_WIDTH = 60
CARD_COLUMNS = ("predicate", "object", "subject_name", "object_name")

Tables = Mapping[str, DataFrame]


def count_table_rows(tables: Tables) -> DataFrame:
    """Count the ``rows`` in each table."""
    return _report_per_table(tables, lambda table: table.agg(count("*").alias("rows")))


def compute_table_stats(tables: Tables, exact: bool = False) -> DataFrame:
    """Count rows, distinct predicates and distinct subjects. Unless ``exact``, subjects are estimated (~1% error)."""
    subject_count = (
        count_distinct("subject")
        if exact
        else hll_sketch_estimate(distinct_sketch("subject"))
    )
    counts = count("*").alias("rows"), count_distinct("predicate").alias("predicates")
    return _report_per_table(
        tables, lambda table: table.agg(*counts, subject_count.alias("subjects"))
    )


def top_predicates(tables: Tables, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent predicates per table, breaking ties by predicate in ascending order."""

    def rank_predicates(table: DataFrame) -> DataFrame:
        return top_rows(
            table.groupBy("predicate").agg(count("*").alias("n")),
            [desc("n"), "predicate"],
            k,
        )

    return _report_per_table(tables, rank_predicates)


def compute_name_coverage(tables: Tables) -> DataFrame:
    """Compute the percentages of rows with a subject name and with an object name, rounded to one decimal place."""

    def percent_named(role: str) -> Column:
        # Round half up with integer arithmetic; floating-point error could round an exact half down.
        row_count = nullifzero(count("*"))
        per_mille = call_function(
            "div", count(f"{role}_name") * 2000 + row_count, row_count * 2
        )
        return (per_mille / 10).alias(f"pct_{role}_named")

    return _report_per_table(
        tables,
        lambda table: table.agg(percent_named("subject"), percent_named("object")),
    )


def compute_predicate_coverage(tables: Tables) -> DataFrame:
    """Count all ``rows`` and those with a subject name (``named_rows``) for each predicate."""
    counts = count("*").alias("rows"), count("subject_name").alias("named_rows")
    return _report_per_table(
        tables, lambda table: table.groupBy("predicate").agg(*counts)
    )


def build_entity_card(
    tables: Tables,
    subjects: Mapping[str, str],
    k: int = CARD_MAX_FACTS,
    width: int = CARD_WIDTH,
) -> DataFrame:
    """Return the first ``k`` facts of one subject per table, with objects truncated to ``width`` characters."""
    filtered = {
        label: tables[label].where(col("subject") == subject)
        for label, subject in subjects.items()
    }
    return _report_per_table(
        filtered,
        lambda facts: top_rows(
            format_card_rows(facts, width).drop("subject"), card_order(), k
        ),
    )


def format_card_rows(facts: DataFrame, width: int) -> DataFrame:
    """Select the subject and entity card columns, truncating objects to ``width`` characters."""
    return facts.withColumn("object", substring("object", 1, width)).select(
        "subject", *CARD_COLUMNS
    )


def card_order() -> list[Column]:
    """Return sort keys that totally order an entity card's rows, so the output is deterministic."""
    return [asc_nulls_last(column) for column in CARD_COLUMNS]


def _report_per_table(
    tables: Tables, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        report_fn(table).select(lit(label).alias("file"), "*")
        for label, table in tables.items()
    )
