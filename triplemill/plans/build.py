"""Pipeline that builds the people, locations and date-sorted events tables from a gzipped dump."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from triplemill import schemas
from triplemill.operators import tables
from triplemill.operators.cleaning import ENGLISH, MAX_LITERAL_CHARS
from triplemill.operators.names import build_names
from triplemill.operators.repair import repair_lines
from triplemill.operators.reports import count_table_rows
from triplemill.operators.triples import (
    exclude_lines,
    exclude_predicates,
    parse_triples,
)
from triplemill.plans.stage import StagingTables, staged
from triplemill.rules import RuleBook
from triplemill.scale.frames import run_concurrently, counted
from triplemill.scale.pinning import pin_as_table
from triplemill.sources import filesystem
from triplemill.sources.dump import copy_dump, read_dump
from triplemill.sources.names import Layout, read_names, write_names
from triplemill.sources.scratch import ManagedFolder
from triplemill.sources.tables import read_table, write_sorted, write_table
from triplemill.sources.versions import (
    MissingInputError,
    current_version,
    publishing,
    replacing,
    retire_versions,
)
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)

_NO_MATCH_HINT = "if the dump uses other namespaces than the settings and rules, `triplemill vocabulary` shows which"

UNSORTED_EVENTS = "events-unsorted"

# Output folder of each step.
STEPS = {
    1: "filtered",
    2: "names",
    3: "people",
    4: "locations",
    5: UNSORTED_EVENTS,
    6: "events",
}

# Schema of each table, and the hint to show if the table is missing.
TABLES = {
    "people": (schemas.FACTS, "run step 3 (people) first"),
    "locations": (schemas.FACTS, "run step 4 (locations) first"),
    UNSORTED_EVENTS: (schemas.EVENTS, "run step 5 (unsorted events) first"),
    "events": (
        schemas.EVENTS,
        "run step 5 (unsorted events) and step 6 (sort events) first",
    ),
}
RELEASED_TABLES = ("people", "locations", "events")

# Strategy for publishing a table: add a new version, or overwrite the same path.
Publisher = Callable[[SparkSession, str], AbstractContextManager[str]]


@dataclass(frozen=True)
class StepReport:
    """Number of rows written and literals truncated by a step."""

    rows: int
    truncated: int = 0


def save_triples(
    lines: DataFrame, excluded_predicates: Sequence[str], path: str
) -> StepReport:
    """Parse and filter a dump once, and save it as a splittable triples table that preserves line positions."""
    triples = exclude_predicates(parse_triples(lines), excluded_predicates).select(
        "pos", *schemas.STATEMENT_COLUMNS
    )
    with publishing(lines.sparkSession, path) as output_dir:
        return _log_step_report(path, write_table(triples, output_dir)["rows"])


def save_filtered_dump(
    spark: SparkSession, dump_path: str, excluded_predicates: Sequence[str], path: str
) -> StepReport:
    """Copy a dump as gzip text, dropping lines with excluded predicates, and replace ``path`` with the result."""
    with replacing(spark, path) as output_dir:
        return _log_step_report(
            path,
            copy_dump(
                spark,
                dump_path,
                output_dir,
                partial(exclude_lines, rules=excluded_predicates),
            ),
        )


def save_repaired_dump(spark: SparkSession, dump_path: str, path: str) -> StepReport:
    """Copy a dump as gzip text, normalizing complete statements to the tab-separated format the build expects."""
    with publishing(spark, path) as output_dir:
        return _log_step_report(
            path, copy_dump(spark, dump_path, output_dir, repair_lines)
        )


def save_names(
    names: DataFrame,
    path: str,
    layout: Layout = "parquet",
    publisher: Publisher = publishing,
) -> StepReport:
    """Save the name dictionary."""
    with publisher(names.sparkSession, path) as output_dir:
        return _log_step_report(path, write_names(names, output_dir, layout))


def save_facts(
    facts: DataFrame, path: str, publisher: Publisher = publishing
) -> StepReport:
    """Save the result of ``build_domain`` as a five-column table."""
    observed_facts, observation = counted(facts, truncated=count_if("truncated"))
    with publisher(facts.sparkSession, path) as output_dir:
        write_table(observed_facts.select(*schemas.FACT_COLUMNS), output_dir)
    return _log_step_report(path, **observation.get)


def save_events(events: DataFrame, path: str) -> StepReport:
    """Save events without sorting them."""
    with publishing(events.sparkSession, path) as output_dir:
        return _log_step_report(path, write_table(events, output_dir)["rows"])


def save_sorted_events(
    events: DataFrame, path: str, publisher: Publisher = publishing
) -> StepReport:
    """Save events sorted by date. Sorting scans the input twice, so it should come from a saved table."""
    with publisher(events.sparkSession, path) as output_dir:
        return _log_step_report(
            path, write_sorted(events, tables.date_order(), output_dir)
        )


def read_build_table(spark: SparkSession, build_dir: str, table: str) -> DataFrame:
    """Read a table from ``build_dir``. If it is missing, the error names the step to run."""
    path, (schema, hint) = filesystem.join(build_dir, table), TABLES[table]
    if table == UNSORTED_EVENTS and not current_version(spark, path):
        raise MissingInputError(f"{path} is missing, used up or incomplete: {hint}")
    return read_table(spark, path, schema, hint)


@dataclass(frozen=True)
class BuildPipeline:
    """Pipeline that writes to the folder ``out`` and runs either end to end or one step at a time.

    ``rules`` supplies the ``exclude``, ``people``, ``locations`` and ``dates`` lists. An output is replaced only
    once its new version is complete, so any step can be rerun after an interruption. The filtered dump, the names
    and the final tables are stored directly in ``out/NAME``, so any reader sees only the latest version.
    """

    spark: SparkSession
    out: str
    rules: RuleBook
    vocabulary: Vocabulary = DEFAULT_VOCABULARY
    language: str | None = ENGLISH
    max_chars: int = MAX_LITERAL_CHARS
    _own_unsorted: list[ManagedFolder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def run(self, dump_path: str) -> DataFrame:
        """Run the full build and return ``(file, rows)`` counts read back from the three saved tables.

        The raw and filtered dumps are each scanned once. Names and unsorted events are not retained.
        """
        self.run_step(1, dump_path)
        self.release(self._filtered_triples())
        return count_table_rows({table: self.read(table) for table in RELEASED_TABLES})

    def release(self, filtered_triples: DataFrame) -> None:
        """Build and publish the three tables in a single scan of the filtered triples."""
        with self._staged(
            filtered_triples, ("people", "locations"), self.rules["dates"]
        ) as staging:
            run_concurrently(
                self.spark,
                lambda: save_facts(staging.facts(0), self.path("people"), replacing),
                lambda: save_facts(staging.facts(1), self.path("locations"), replacing),
                partial(self._save_timeline, staging),
                partial(self._expect_names, staging),
            )

    def run_step(
        self, step: int, dump_path: str | None = None, names: DataFrame | None = None
    ) -> StepReport:
        """Run one of the :data:`STEPS` on the outputs of earlier steps. Only step 1 reads the raw ``dump_path``.

        Step 2 saves the names as a single JSON object, which steps 3 to 5 use unless ``names`` is provided.
        Step 6 retires the unsorted events once the sorted ones are saved, so rerunning it requires rerunning step 5.
        It deletes only the unsorted events this instance wrote; an earlier run's files are left for their owner.
        """
        if step not in STEPS:
            raise ValueError(f"unknown step {step!r}: use 1 to {len(STEPS)}")
        output_path = self.path(STEPS[step])
        if step == 1:
            if dump_path is None:
                raise ValueError("step 1 needs the path of the raw dump")
            return save_filtered_dump(
                self.spark, dump_path, self.rules["exclude"], output_path
            )
        if step == 2:
            return save_names(
                build_names(self._filtered_triples(), self.vocabulary),
                output_path,
                "object",
                replacing,
            )
        if step == 6:
            report = save_sorted_events(
                self.read(UNSORTED_EVENTS), output_path, replacing
            )
            retire_versions(self.spark, self.path(UNSORTED_EVENTS))
            while self._own_unsorted:
                self._own_unsorted.pop().remove()
            return report
        if step == 5:
            names = self._saved_names() if names is None else names
            with self._staged(
                self._filtered_triples(), (), self.rules["dates"], names
            ) as staging:
                return self._save_unsorted(staging.events(), output_path)
        return self.run_domain(STEPS[step], names)

    def run_domain(self, domain: str, names: DataFrame | None = None) -> StepReport:
        """Build the fact table for any prefix list, in a folder named after the list. Requires steps 1 and 2."""
        names = self._saved_names() if names is None else names
        with self._staged(self._filtered_triples(), [domain], (), names) as staging:
            return save_facts(staging.facts(), self.path(domain), replacing)

    def read(self, table: str) -> DataFrame:
        """Read one of the saved :data:`TABLES`."""
        return read_build_table(self.spark, self.out, table)

    def path(self, output: str) -> str:
        """Return the path of a table or of the output of one of the :data:`STEPS`."""
        return filesystem.join(self.out, output)

    def _saved_names(self) -> DataFrame:
        return read_names(self.spark, self.path("names"), "object")

    def _filtered_triples(self) -> DataFrame:
        return parse_triples(
            read_dump(
                self.spark, self.path("filtered"), "run step 1 (filter the dump) first"
            )
        )

    def _staged(
        self,
        triples: DataFrame,
        domains: Sequence[str],
        date_predicates: Sequence[str],
        names: DataFrame | None = None,
    ) -> AbstractContextManager[StagingTables]:
        prefix_lists = [self.rules[domain] for domain in domains]
        settings = self.language, self.max_chars, self.vocabulary
        return staged(
            tables.route_triples(
                triples, prefix_lists, date_predicates, names is None, *settings
            ),
            names,
        )

    def _save_unsorted(self, events: DataFrame, path: str) -> StepReport:
        with publishing(self.spark, path) as output_dir:
            managed_folder = ManagedFolder(self.spark, output_dir)
            report = _log_step_report(path, write_table(events, output_dir)["rows"])
        self._own_unsorted.append(managed_folder)
        return report

    def _expect_names(self, staging: StagingTables) -> None:
        if staging.names.isEmpty():
            log.warning(
                "no entity has a title under %s: %s",
                self.vocabulary.title,
                _NO_MATCH_HINT,
            )

    def _save_timeline(self, staging: StagingTables) -> StepReport:
        with pin_as_table(staging.events()) as unsorted_events:
            return save_sorted_events(
                unsorted_events.frame, self.path("events"), replacing
            )


def _log_step_report(path: str, rows: int, truncated: int = 0) -> StepReport:
    log.info(
        "saved %d rows to %s%s",
        rows,
        path,
        f", with {truncated} literals cut" if truncated else "",
    )
    if not rows:
        log.warning("%s is empty: %s", path, _NO_MATCH_HINT)
    return StepReport(rows, truncated)
