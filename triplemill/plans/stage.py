"""Staging tables for a build: statements cleaned in one pass over the dump, and names, both bucketed by subject.

Literals are shuffled only once, during staging. For every table built from the staged data, the subject-name join
is then a shuffle-free bucketed join, and only links whose object is not a hot key are shuffled again.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from triplemill.operators.names import Statements, decode_titles, select_first_titles
from triplemill.operators.tables import (
    DATES,
    TITLES,
    enrich_events_with_names,
    enrich_facts_with_names,
)
from triplemill.scale.buckets import bucketed
from triplemill.scale.frames import run_concurrently
from triplemill.scale.skew import find_hot_values


@dataclass(frozen=True)
class StagingTables:
    """Staged statements for all targets, and the co-bucketed ``(id, name)`` dictionary."""

    statements: Statements
    names: DataFrame

    def of(self, target: int) -> Statements:
        """Return the statements for one target, which are stored in their own partition directory."""
        return self.statements.where(col("target") == target)

    def facts(self, domain_index: int = 0) -> DataFrame:
        """Return name-enriched facts for the prefix list at ``domain_index`` among the routed lists."""
        return enrich_facts_with_names(self.of(domain_index), self.names)

    def events(self) -> DataFrame:
        """Return the unsorted events table."""
        return enrich_events_with_names(
            self.of(DATES).transform(lambda df: df.withColumnRenamed("object", "date")),
            self.names,
        )


@contextmanager
def staged(
    routed: DataFrame, names: DataFrame | None = None
) -> Iterator[StagingTables]:
    """Stage the result of ``tables.route_triples``. The tables are dropped on exit, so save derived results first.

    If ``names`` is not provided, it is built from each entity's first title in the routed triples.
    """
    with ExitStack() as stack:
        statements_table = stack.enter_context(bucketed(routed, "subject", "target"))
        if names is None:
            titles = statements_table.splits.where(col("target") == TITLES).selectExpr(
                "subject AS id", "object AS title", "pos"
            )
            names = decode_titles(select_first_titles(titles))
        hot_keys, names_table = run_concurrently(
            routed.sparkSession,
            lambda: find_hot_values(statements_table.splits, "subject", "object_id"),
            lambda: stack.enter_context(bucketed(names, "id", unique=True)),
        )
        yield StagingTables(
            Statements(statements_table.buckets, statements_table.splits, hot_keys),
            names_table.buckets,
        )
