"""Streaming jobs that consume Parquet files of dump lines, ``(pos, shard, line)``, which may arrive out of order."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by
from pyspark.sql.streaming import DataStreamWriter

from triplemill import schemas
from triplemill.operators.names import decode_titles, select_titles
from triplemill.operators.tables import build_events
from triplemill.operators.triples import exclude_predicates, parse_triples
from triplemill.rules import RuleBook
from triplemill.scale.pinning import Pinned, ensure_pinned
from triplemill.streaming.job import StreamingJob
from triplemill.streaming.sinks import BatchTables, UpsertTable


class PredicateCounts(StreamingJob):
    """Maintain a running triple count per predicate, along with its first occurrence in the dump."""

    def result(self) -> DataFrame:
        """Return ``(predicate, n, first_pos, first_shard)``."""
        return self._counts().read()

    def _counts(self) -> UpsertTable:
        schema = "predicate string, n bigint, first_pos bigint, first_shard string"
        return UpsertTable(self.spark, self._path("counts"), schema, ["predicate"])

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        triples = parse_triples(self._source(schemas.DUMP_LINES))
        counts = triples.groupBy(col("p").alias("predicate")).agg(
            count("*").alias("n"),
            F.min("pos").alias("first_pos"),
            min_by("shard", "pos").alias("first_shard"),
        )
        return {
            "counts": counts.writeStream.outputMode("update").foreachBatch(
                self._counts().apply
            )
        }


class FirstTitles(StreamingJob):
    """Maintain the name dictionary, keeping the title with the lowest ``pos`` per ID regardless of arrival order."""

    def result(self) -> DataFrame:
        """Return ``(id, name, pos, titles)``, where ``titles`` is the number of titles seen."""
        return self._names().read()

    def _names(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            self._path("names"),
            f"{schemas.NAMES}, pos bigint, titles bigint",
            ["id"],
        )

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        titles = select_titles(
            parse_triples(self._source(schemas.DUMP_LINES)), self.vocabulary
        )
        first_titles = titles.groupBy("id").agg(
            min_by("title", "pos").alias("title"),
            F.min("pos").alias("pos"),
            count("*").alias("titles"),
        )
        return {
            "names": decode_titles(first_titles)
            .writeStream.outputMode("update")
            .foreachBatch(self._names().apply)
        }


@dataclass
class EventAppender(StreamingJob):
    """Append to the events table using the ``dates`` and ``exclude`` rule lists and a static ``names`` dictionary."""

    rules: RuleBook
    names: DataFrame | Pinned

    def result(self) -> DataFrame:
        """Return ``(date, subject, predicate, subject_name)``."""
        return self._events().read("events", schemas.EVENTS)

    def _events(self) -> BatchTables:
        return BatchTables(self.spark, self._path("events"))

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        names = ensure_pinned(self.names).frame

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            triples = exclude_predicates(parse_triples(batch_df), self.rules["exclude"])
            events = build_events(triples, names, self.rules["dates"], self.vocabulary)
            self._events().append(batch_id, {"events": events})

        return {
            "events": self._source(schemas.DUMP_LINES).writeStream.foreachBatch(
                append_batch
            )
        }
