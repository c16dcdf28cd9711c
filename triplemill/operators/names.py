"""Derive entity names, join them to facts, and report conflicting, ambiguous or missing names."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    get,
    isnull,
    lit,
    lower,
    min_by,
    size,
    sort_array,
    struct,
    substring_index,
    translate,
    when,
)

from triplemill.functions import terms
from triplemill.functions.escapes import decode_literal, decode_title
from triplemill.functions.text import null_if_empty, without_qualifier
from triplemill.operators.cleaning import ENGLISH
from triplemill.scale.frames import union_all, with_column_evaluated_once
from triplemill.scale.joins import balanced_join
from triplemill.scale.ordering import top_rows
from triplemill.scale.pinning import Pinned, ensure_pinned, pin
from triplemill.scale.skew import find_hot_values
from triplemill.vocabulary import DEFAULT_VOCABULARY, OBJECT_NAME, Vocabulary, bracketed


@dataclass(frozen=True)
class Statements:
    """Rows to join names to, with the ``hot`` keys of each id column that would cause task skew.

    Rows with hot subjects are read from ``splits``, which has the same data as ``rows`` but is never bucketed.
    """

    rows: DataFrame
    splits: DataFrame
    hot: Mapping[str, Sequence[str]]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Statements":
        """Apply ``func`` to both DataFrames. It may filter rows or change non-id columns."""
        return Statements(func(self.rows), func(self.splits), self.hot)

    def where(self, condition: Column) -> "Statements":
        """Filter the rows by ``condition``."""
        return self.transform(lambda df: df.where(condition))


def is_title_triple(vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Return a condition matching triples that give an entity a literal title, in any language."""
    return (
        (col("p") == bracketed(vocabulary.title))
        & terms.in_namespace("s", vocabulary)
        & terms.is_literal("o")
    )


def select_titles(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Filter to title triples and add the entity ``id`` and the raw, escaped ``title``."""
    columns = {"id": terms.local_id("s", vocabulary), "title": terms.raw_text("o")}
    return triples.where(is_title_triple(vocabulary)).withColumns(columns)


def select_first_titles(titles: DataFrame, order_by: Column | str = "pos") -> DataFrame:
    """Return the first title for each id as ``(id, title)``, even if it is empty."""
    return titles.groupBy("id").agg(min_by("title", order_by).alias("title"))


def decode_titles(titles: DataFrame) -> DataFrame:
    """Replace the ``title`` column with the decoded ``name``."""
    return with_column_evaluated_once(titles, "name", decode_title("title")).drop(
        "title"
    )


def build_names(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build the ``(id, name)`` lookup table from each id's first title. Only the selected titles are decoded."""
    return decode_titles(select_first_titles(select_titles(triples, vocabulary)))


def join_subject_names(
    statements: DataFrame | Statements, names: DataFrame
) -> DataFrame:
    """Add ``subject_name`` from the ``(id, name)`` lookup table, or null if the subject has no name.

    Non-skewed subjects use a regular join, which needs no shuffle if both sides come from a stage. Hot subjects
    use a broadcast join against their few names, so their rows are not shuffled.
    """
    statements = _profile_statements(statements, "subject")
    names = names.toDF("subject", "subject_name")
    if not (hot_ids := statements.hot["subject"]):
        return statements.rows.join(names, "subject", "left")
    is_hot = col("subject").isin(hot_ids)
    non_hot_rows = statements.rows.where(~is_hot | isnull("subject")).join(
        names, "subject", "left"
    )
    return non_hot_rows.union(
        _broadcast_join_hot_names(statements.splits.where(is_hot), names, hot_ids)
    )


def join_object_names(
    statements: DataFrame | Statements, names: DataFrame
) -> DataFrame:
    """Add ``object_name`` by joining on ``object_id``, or null if the object is not an entity or has no name.

    Literals and links to hot objects are not shuffled. For the remaining links, the lookup table is filtered to the
    referenced ids, and adaptive query execution (AQE) picks the join strategy from the filtered size.
    """
    return _join_object_names(
        _profile_statements(statements, "object_id"), names, attrgetter("splits")
    )


def join_names(statements: DataFrame | Statements, names: DataFrame) -> DataFrame:
    """Add both ``subject_name`` and ``object_name``.

    Both inputs are read several times without being persisted, so they should come from a stage or other saved tables.
    """
    return _join_object_names(
        _profile_statements(statements, "subject", "object_id"),
        names,
        partial(join_subject_names, names=names),
    )


def update_names(
    df: DataFrame,
    names: DataFrame | Pinned,
    id_column: str = "subject",
    name_column: str = "subject_name",
) -> DataFrame:
    """Overwrite names from a lookup table and flag the modified rows in a ``changed`` column.

    An empty or null entry clears the name. Rows with no matching entry keep their existing name.
    """
    names = ensure_pinned(names)
    entries = names.view(
        names.frame.select(col("id").alias(id_column), struct("name").alias("_entry"))
    )
    old_name = col(name_column)
    new_name = when(col("_entry").isNull(), old_name).otherwise(
        null_if_empty(col("_entry.name"))
    )
    updated_df = balanced_join(df, entries, id_column, "left").withColumns(
        {"changed": ~new_name.eqNullSafe(old_name), name_column: new_name}
    )
    return updated_df.select(*df.columns, "changed")


def title_conflicts(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return ids with multiple distinct titles, with the selected ``name`` and the sorted ``other_titles``."""
    decoded_titles = decode_titles(select_titles(triples, vocabulary))
    distinct_titles = decoded_titles.groupBy("id", "name").agg(
        F.min("pos").alias("pos")
    )
    titles_by_id = distinct_titles.groupBy("id").agg(
        min_by("name", "pos").alias("name"),
        sort_array(collect_list("name")).alias("titles"),
    )
    other_titles = array_remove("titles", col("name")).alias("other_titles")
    return titles_by_id.where(size("titles") > 1).select("id", "name", other_titles)


def ambiguous_names(names: DataFrame) -> DataFrame:
    """Return ids that share a ``base_name`` (lowercased, qualifier removed), with the group size in ``namesakes``."""
    base_names = pin(
        names.withColumn("base_name", lower(without_qualifier("name")))
    ).frame
    name_counts = (
        base_names.where(col("base_name") != "")
        .groupBy("base_name")
        .agg(count("*").alias("namesakes"))
    )
    ambiguous_names = balanced_join(
        base_names, name_counts.where(col("namesakes") > 1), "base_name"
    )
    return ambiguous_names.select("id", "name", "base_name", "namesakes")


def names_with_fallback(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Name each id by its first title, falling back to an English name, an English label, then any language.

    ``source`` records which was used: ``title``, ``name_en``, ``label_en`` or ``other``. Empty strings are ignored.
    """
    title = bracketed(vocabulary.title)
    name = vocabulary.term(OBJECT_NAME)
    label = bracketed(vocabulary.label)
    predicate = col("p")
    sources = array(*map(lit, ("title", "name_en", "label_en", "other")))
    is_english = terms.language("o") == ENGLISH
    preference = (
        when(predicate == title, 0)
        .when(is_english & (predicate == name), 1)
        .when(is_english, 2)
    )
    candidate_names = triples.where(
        predicate.isin(title, name, label)
        & terms.in_namespace("s", vocabulary)
        & terms.is_literal("o")
    ).select(
        terms.local_id("s", vocabulary).alias("id"),
        preference.otherwise(3).alias("preference"),
        "pos",
        terms.raw_text("o").alias("text"),
    )

    # Pick the first title before dropping empty strings: if it is empty, later titles must not be used.
    candidate = struct("preference", "pos", "text")
    is_title = col("preference") == 0
    first_title = F.min(when(is_title, candidate))
    fallback = F.min(when(~is_title & (col("text") != ""), candidate))
    best_by_id = candidate_names.groupBy("id").agg(
        when(first_title["text"] != "", first_title).otherwise(fallback).alias("winner")
    )
    selected_names = best_by_id.where(col("winner").isNotNull()).select(
        "id", "winner.*"
    )
    return selected_names.select(
        "id",
        when(is_title, decode_title("text"))
        .otherwise(decode_literal("text"))
        .alias("name"),
        get(sources, "preference").alias("source"),
    )


def label_unnamed_nodes(links: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``(id, name, owner, predicate)`` for each unnamed id that a named entity links to.

    The first such link by ``pos`` determines the ``owner`` and a ``name`` such as ``Port Town (geolocation)``. Pass
    the result to :func:`update_names` to give these ids readable names in a saved table.
    """
    non_empty_names = pin(names.where(col("name") != ""))
    links_with_owner = balanced_join(
        links, non_empty_names.renamed("subject", "owner_name"), "subject"
    )
    first_link = min_by(struct("subject", "predicate", "owner_name"), "pos").alias(
        "link"
    )
    first_links = links_with_owner.groupBy(col("object").alias("id")).agg(first_link)
    unnamed_nodes = balanced_join(
        first_links, non_empty_names, "id", "left_anti", profile=non_empty_names.frame
    ).select("id", "link.*")
    role = translate(substring_index("predicate", ".", -1), "_", " ")
    label = concat("owner_name", lit(" ("), role, lit(")"))
    return unnamed_nodes.select(
        "id", label.alias("name"), col("subject").alias("owner"), "predicate"
    )


def most_cited_unnamed(links: DataFrame, names: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` unnamed ids by distinct referrers, each with its most frequent incoming predicate."""
    link_counts = links.groupingSets(
        [["object", "subject"], ["object", "predicate"]],
        "object",
        "subject",
        "predicate",
    ).agg(count("*").alias("n"))
    is_predicate_group = col("predicate").isNotNull()
    reference_stats = link_counts.groupBy(col("object").alias("id")).agg(
        count("subject").alias("referrers"),
        F.sum(when(is_predicate_group, col("n"))).alias("links"),
        F.min(when(is_predicate_group, struct(-col("n"), "predicate")))[
            "predicate"
        ].alias("top_predicate"),
    )
    # Materialize the named ids so that no task sorts both titles and link counts, and links are aggregated only once.
    named_ids = pin(names.where(col("name") != "").select("id"))
    unnamed_stats = balanced_join(
        reference_stats, named_ids, "id", "left_anti", profile=named_ids.frame
    )
    return top_rows(unnamed_stats, [desc("referrers"), "id"], k)


def _profile_statements(
    statements: DataFrame | Statements, *id_columns: str
) -> Statements:
    if isinstance(statements, Statements):
        return statements
    return Statements(statements, statements, find_hot_values(statements, *id_columns))


def _join_object_names(
    statements: Statements, names: DataFrame, prepare: Callable[[Statements], DataFrame]
) -> DataFrame:
    """Join object names, applying ``prepare`` to each subset of the statements before it is shuffled."""
    names = names.toDF("object_id", "object_name")
    hot_ids = statements.hot["object_id"]
    is_null_or_hot = isnull("object_id") | col("object_id").isin(hot_ids)
    non_hot_links = statements.where(~is_null_or_hot)
    # The rebalance hint adds an exchange, which lets AQE measure the size of the referenced names.
    referenced_names = names.join(
        non_hot_links.splits.select("object_id").distinct(), "object_id", "left_semi"
    )
    joined_links = prepare(non_hot_links).join(
        referenced_names.hint("rebalance", "object_id"), "object_id", "left"
    )
    return union_all(
        [
            joined_links,
            _broadcast_join_hot_names(
                prepare(statements.where(is_null_or_hot)), names, hot_ids
            ),
        ]
    )


def _broadcast_join_hot_names(
    df: DataFrame, names: DataFrame, hot_ids: Sequence[str]
) -> DataFrame:
    """Broadcast join the names of the hot ids. There are at most four hot ids per shuffle partition."""
    join_key = names.columns[0]
    return df.join(
        broadcast(names.where(col(join_key).isin(hot_ids))), join_key, "left"
    )
