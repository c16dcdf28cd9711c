"""Update saved tables incrementally instead of rebuilding them from a dump.

Each merge reads a table's current version and publishes the next one, so merges are atomic for readers.
They are also idempotent. Feeds must be merged in full or in edit order; for a feed with late-arriving
rows, merge the state maintained by ``streaming.patches`` instead.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from triplemill import schemas
from triplemill.operators import names as naming
from triplemill.operators import patches as patching
from triplemill.operators.cleaning import ENGLISH, MAX_LITERAL_CHARS, empty_to_null
from triplemill.operators.tables import clean_facts
from triplemill.operators.triples import (
    exclude_predicates,
    predicate_under,
    filter_by_prefixes,
)
from triplemill.plans.build import TABLES, save_sorted_events
from triplemill.rules import RuleBook
from triplemill.scale.frames import run_concurrently, union_all
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Pinned, pin
from triplemill.sources import filesystem
from triplemill.sources.tables import read_table, write_table
from triplemill.sources.versions import current_version, publishing, resolve_read_path
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)

_PATCHED_TRIPLES_SCHEMA = (
    f"{schemas.TRIPLES}, patch_id bigint, changed_at timestamp_ntz"
)
_PART_SCHEMAS = {
    "triples": _PATCHED_TRIPLES_SCHEMA,
    "titles": _PATCHED_TRIPLES_SCHEMA,
    "names": schemas.NAMES,
    "facts": f"{schemas.FACTS}, s string, p string, o string, subject_id string, object_id string",
    "unusable": f"{schemas.PATCHES}, problem string",
}


@dataclass(frozen=True)
class PatchedTable(ABC):
    """A saved table that supports patch merges. Its parts are subfolders of one version, so they update atomically."""

    spark: SparkSession
    path: str

    @abstractmethod
    def save(self, triples: DataFrame) -> None:
        """Initialize the table from a dump's triples."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows."""

    def exists(self) -> bool:
        """Return whether the table has been saved."""
        return current_version(self.spark, self.path) is not None

    def merge(self, patches: DataFrame) -> None:
        """Apply a patch feed and quarantine invalid patches."""
        self._publish(
            {
                **self._merged(patching.get_latest_patches(patches)),
                "unusable": patching.unusable_patches(patches),
            }
        )

    def merge_state(self, latest_patches: DataFrame) -> None:
        """Apply patches that are already deduplicated to the latest one per statement."""
        self._publish(self._merged(latest_patches))

    def unusable_patches(self) -> DataFrame:
        """Return the patches quarantined by the latest merge, each with its ``problem``."""
        return self._read("unusable")

    @abstractmethod
    def _merged(self, latest_patches: DataFrame) -> Mapping[str, DataFrame]:
        """Return the parts of the next version, keyed by name."""

    def _read(self, part: str) -> DataFrame:
        version_dir = resolve_read_path(
            self.spark, self.path, "save the table before patching it"
        )
        return read_table(
            self.spark,
            filesystem.join(version_dir, part),
            _PART_SCHEMAS[part],
            "merge a feed first",
        )

    def _publish(self, parts: Mapping[str, DataFrame]) -> None:
        with publishing(self.spark, self.path) as version_dir:
            write_tasks = (
                partial(write_table, df, filesystem.join(version_dir, name))
                for name, df in parts.items()
            )
            write_metrics = run_concurrently(self.spark, *write_tasks)
        log.info(
            "published %s: %s",
            version_dir,
            dict(zip(parts, write_metrics, strict=True)),
        )


@dataclass(frozen=True)
class TripleTable(PatchedTable):
    """A saved triples table that supports patch merges."""

    def save(self, triples: DataFrame) -> None:
        """Initialize the table from a dump's triples."""
        self._publish({"triples": triples.select("pos", *schemas.STATEMENT_COLUMNS)})

    def read(self) -> DataFrame:
        """Return the current triples. Rows from the dump have a ``pos``; inserted rows have a ``patch_id``."""
        return self._read("triples").select(
            *schemas.STATEMENT_COLUMNS, "pos", "patch_id"
        )

    def _merged(self, latest_patches: DataFrame) -> Mapping[str, DataFrame]:
        return {
            "triples": patching.apply_patches(self._read("triples"), latest_patches)
        }


@dataclass(frozen=True)
class DomainTable(PatchedTable):
    """A saved fact table that matches a full rebuild from the patched dump after every merge.

    Patches match on raw terms, which cleaning discards, so each fact is stored with its raw terms. All titles are
    stored alongside the names, so an entity falls back to its next title when the first is deleted.
    """

    rules: RuleBook
    domain: str = "people"
    vocabulary: Vocabulary = DEFAULT_VOCABULARY
    language: str | None = ENGLISH
    max_chars: int = MAX_LITERAL_CHARS

    def save(self, triples: DataFrame) -> None:
        """Build facts, titles and names from a dump's triples."""
        relevant_triples = self._relevant(
            triples.select("pos", *schemas.STATEMENT_COLUMNS)
        ).frame
        titles = relevant_triples.where(naming.is_title_triple(self.vocabulary))
        names = pin(naming.build_names(titles, self.vocabulary))
        self._publish(
            {
                "facts": self._facts(relevant_triples, names),
                "titles": titles,
                "names": names.frame,
            }
        )

    def read(self) -> DataFrame:
        """Return the current facts."""
        return self._read("facts").select(*schemas.FACT_COLUMNS)

    def names(self) -> DataFrame:
        """Return the current name dictionary."""
        return self._read("names")

    def _merged(self, latest_patches: DataFrame) -> Mapping[str, DataFrame]:
        relevant_patches = self._relevant(latest_patches)
        title_patches = relevant_patches.view(
            relevant_patches.frame.where(naming.is_title_triple(self.vocabulary))
        )
        titles = patching.apply_patches(self._read("titles"), title_patches)
        name_updates = self._renames(titles, title_patches.frame)
        names = pin(
            balanced_join(self.names(), name_updates, "id", "left_anti").union(
                name_updates.frame.dropna()
            )
        )

        retained_facts, inserted_triples = patching.split_changes(
            self._read("facts"), relevant_patches
        )
        for role in ("subject", "object"):
            retained_facts = naming.update_names(
                retained_facts, name_updates, f"{role}_id", f"{role}_name"
            ).drop("changed")
        return {
            "facts": retained_facts.unionByName(self._facts(inserted_triples, names)),
            "titles": titles,
            "names": names.frame,
        }

    def _relevant(self, statements: DataFrame) -> Pinned:
        is_relevant = naming.is_title_triple(self.vocabulary) | predicate_under(
            self.rules[self.domain]
        )
        return pin(
            exclude_predicates(statements, self.rules["exclude"]).where(is_relevant)
        )

    def _facts(self, triples: DataFrame, names: Pinned) -> DataFrame:
        domain_triples = filter_by_prefixes(triples, self.rules[self.domain])
        enriched_facts = naming.join_names(
            clean_facts(domain_triples, self.language, self.max_chars, self.vocabulary),
            names.frame,
        )
        key_cols = [
            *schemas.STATEMENT_COLUMNS,
            col("subject").alias("subject_id"),
            "object_id",
        ]
        return empty_to_null(
            enriched_facts.select(*schemas.FACT_COLUMNS, *key_cols),
            *schemas.FACT_COLUMNS,
        )

    def _renames(self, titles: DataFrame, title_patches: DataFrame) -> Pinned:
        """Return the new name of each entity with a patched title, or null if it has no titles left."""
        affected_ids = pin(
            naming.select_titles(title_patches, self.vocabulary).select("id").distinct()
        )
        remaining_titles = balanced_join(
            naming.select_titles(titles, self.vocabulary),
            affected_ids,
            "id",
            "left_semi",
        )
        new_names = naming.decode_titles(
            naming.select_first_titles(remaining_titles, patching.patched_order())
        )
        return pin(
            union_all([new_names, affected_ids.frame])
            .groupBy("id")
            .agg(F.max("name").alias("name"))
        )


def refresh_event_names(
    spark: SparkSession, source_path: str, names: DataFrame, target_path: str
) -> DataFrame:
    """Update the event names in ``source_path`` from a newer dictionary and save the result to ``target_path``.

    The two paths may be the same. Returns the saved rows, with a ``changed`` flag marking updated names.
    """
    events = read_table(spark, source_path, *TABLES["events"])
    refreshed_events = pin(
        naming.update_names(events, names), changed=count_if("changed")
    )
    save_sorted_events(refreshed_events.frame, target_path)
    log.info("changed %d names in %s", refreshed_events.metrics["changed"], target_path)
    return read_table(spark, target_path, f"{schemas.EVENTS}, changed boolean")
