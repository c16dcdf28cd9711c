"""Catalog of the tables in a data directory, each stored as ``NAME.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from triplemill import schemas
from triplemill.operators.names import build_names
from triplemill.operators.triples import (
    exclude_predicates,
    extract_links,
    parse_triples,
)
from triplemill.plans.build import TABLES as BUILT_TABLES
from triplemill.rules import RuleBook
from triplemill.session import (
    apply_defaults,
    session_for_input,
    session_vocabulary,
    task_input_limit,
)
from triplemill.sources import filesystem
from triplemill.sources.rule_lists import parse_rules, to_rule_book
from triplemill.sources.scratch import ScratchFolder
from triplemill.sources.tables import split_large_row_groups, read_table

_INPUT_TABLE_HINT = "put the table into the data folder"

# Maps each table name to its schema and the hint shown if the table is missing.
TABLES = {
    "dump_lines": (schemas.DUMP_LINES, _INPUT_TABLE_HINT),
    "next_dump_lines": (schemas.DUMP_LINES, _INPUT_TABLE_HINT),
    "rule_lines": (schemas.RULE_LINES, _INPUT_TABLE_HINT),
    "name_file_lines": (schemas.NAME_FILE_LINES, _INPUT_TABLE_HINT),
    "dump_patches": (schemas.PATCHES, _INPUT_TABLE_HINT),
    "entity_lookups": (schemas.ENTITY_LOOKUPS, _INPUT_TABLE_HINT),
    "date_lookups": (schemas.DATE_LOOKUPS, _INPUT_TABLE_HINT),
    "people_facts": BUILT_TABLES["people"],
    "location_facts": BUILT_TABLES["locations"],
    "event_facts": BUILT_TABLES["events"],
}


class Catalog:
    """Provides access to the tables in a data directory and the derived views that jobs share.

    ``stage`` is the path of a staged table of filtered triples, read instead of the dump. Tables are read through
    ``self.spark``, a session with tasks sized for the largest table; its settings do not affect other queries.

    Set ``grouping`` for jobs that group most triples by high-cardinality keys, where each task holds its entire input.
    It keeps tasks small regardless of the dump's file layout, at the cost of decoding large row groups several times.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        stage: str | None = None,
        grouping: bool = False,
    ):
        apply_defaults(spark)
        self.data_dir = data_dir
        self.stage = stage
        self.grouping = grouping
        self._sizes = {
            path: sum(
                filesystem.size(spark, matched_path)
                for matched_path in filesystem.glob(spark, path)
            )
            for path in filter(None, [stage, *map(self.path, TABLES)])
        }
        self.spark = session_for_input(spark, max(self._sizes.values()), grouping)
        self.vocabulary = session_vocabulary(spark)

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return filesystem.join(self.data_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read one of the :data:`TABLES` with its declared schema."""
        return read_table(self.spark, self.path(name), *TABLES[name])

    def output(self, out: str | None, purpose: str) -> str:
        """Return ``out``, or a new scratch path if it is ``None``."""
        return ScratchFolder(self.spark, purpose).path if out is None else out

    @cached_property
    def rules(self) -> RuleBook:
        """The parsed rule lists."""
        return to_rule_book(parse_rules(self.table("rule_lines")))

    @cached_property
    def lines(self) -> DataFrame:
        """The raw lines of the dump."""
        return self.table("dump_lines").select("pos", "line")

    @cached_property
    def triples(self) -> DataFrame:
        """All triples in the dump."""
        return self._triples_of("dump_lines")

    @cached_property
    def next_triples(self) -> DataFrame:
        """All triples in the next dump."""
        return self._triples_of("next_dump_lines")

    @cached_property
    def filtered_triples(self) -> DataFrame:
        """The triples whose predicate is not excluded."""
        if self.stage is not None:
            return read_table(
                self.spark, self.stage, schemas.TRIPLES, "run stage_triples first"
            )
        return exclude_predicates(self.triples, self.rules["exclude"])

    @cached_property
    def filtered_links(self) -> DataFrame:
        """The links extracted from the filtered triples."""
        return extract_links(self.filtered_triples, self.vocabulary)

    @cached_property
    def names(self) -> DataFrame:
        """The name dictionary built from the filtered triples."""
        return build_names(self.filtered_triples, self.vocabulary)

    @cached_property
    def fact_tables(self) -> dict[str, DataFrame]:
        """The people and locations tables, keyed by label."""
        return {
            "people": self.table("people_facts"),
            "locations": self.table("location_facts"),
        }

    @cached_property
    def facts(self) -> DataFrame:
        """The union of the people and locations tables."""
        return self.fact_tables["people"].union(self.fact_tables["locations"])

    def _triples_of(self, name: str) -> DataFrame:
        lines = self.table(name)
        if self.grouping and self._sizes[self.path(name)] > task_input_limit(
            self.spark
        ):
            lines = split_large_row_groups(lines)
        return parse_triples(lines.select("pos", "line"))
