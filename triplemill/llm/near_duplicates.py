"""Find and group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by a 57-bit hash.
Identical texts, identified by 128 bits of their SHA-256, are deduplicated before the join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from triplemill.llm.columns import sanitize_text, unused_name
from triplemill.llm.prefix_join import PrefixJoin
from triplemill.llm.shingles import build_rarity_ordered_sets
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Pinned, Workspace, pin


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their shingles of ``words`` words have a Jaccard similarity of at least ``percent`` percent.
    ``block_bytes`` is the amount of text a task shingles at a time, and ``max_fan`` is the maximum number of blocks
    whose counts are merged in one aggregation step. Neither affects the result.
    """

    words: int = 5
    percent: int = 80
    block_bytes: int = 3 << 20
    max_fan: int = 8192

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word or more, and the similarity must be from 1 to 100 percent"
            )
        if self.block_bytes < 1 or self.max_fan < 2:
            raise ValueError(
                "a block needs a byte or more, and a step two blocks or more"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id``, the smallest key in its connected component.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no shingles and matches
    nothing, not even identical texts. Duplicate rows are preserved. A null key becomes the component id only if the
    group has no other key. Empty input gives an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        members_df = _assign_groups(docs, similarity, key, text, workspace)
        min_ids_df = (
            members_df.where(col("group").isNotNull())
            .groupBy("group")
            .agg(F.min("id").alias("smallest"))
        )
        joined_df = balanced_join(
            members_df, workspace.pin(min_ids_df), "group", "left"
        )
        component_id = coalesce("smallest", "id").alias("component_id")
        return pin(
            joined_df.select(
                col("id").alias(key), col("size").alias("n_shingles"), component_id
            )
        ).frame


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key (nulls last) in each group from :func:`find_near_duplicate_groups`.

    Rows with the same key and text are deduplicated. Rows with null or blank text belong to no group and are all kept.
    """
    hash_col = unused_name("key")
    survivor_col = unused_name("verdict")
    with Workspace(docs.sparkSession) as workspace:
        members_df = _assign_groups(docs, similarity, key, text, workspace).where(
            col("group").isNotNull()
        )
        first_member = F.min(struct(col("id").isNull(), "id", "key")).alias("first")
        duplicate_groups_df = (
            members_df.groupBy("group")
            .agg(first_member, count("*").alias("rows"))
            .where("rows > 1")
        )
        is_first_member = (col("key") == col("first.key")) & col("id").eqNullSafe(
            col("first.id")
        )
        grouped_by_hash = balanced_join(
            members_df, workspace.pin(duplicate_groups_df), "group"
        ).groupBy(col("key").alias(hash_col))
        survivor_agg = struct(
            count_if(is_first_member).alias("rows"), first("first.id").alias("id")
        ).alias(survivor_col)
        survivor_lookup = pin(
            grouped_by_hash.agg(survivor_agg),
            most_winners=F.max(col(survivor_col).rows),
        )

    joined_df = balanced_join(
        docs.withColumn(hash_col, _text_hash(text)), survivor_lookup, hash_col, "left"
    )
    is_unique = col(survivor_col).isNull()
    is_survivor = (col(survivor_col).rows > 0) & col(key).eqNullSafe(
        col(survivor_col).id
    )
    if (survivor_lookup.metrics["most_winners"] or 0) > 1:
        return (
            joined_df.where(is_unique)
            .union(joined_df.where(is_survivor).dropDuplicates([hash_col]))
            .drop(hash_col, survivor_col)
        )
    return joined_df.where(is_unique | is_survivor).drop(hash_col, survivor_col)


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(left_id, right_id, jaccard)`` for every matching pair of distinct texts.

    Each text is identified by its smallest key. A group of n near duplicates produces O(n^2) pairs, which
    :func:`find_near_duplicate_groups` avoids generating.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_hashes, shingle_sets = _build_rows_and_shingle_sets(
            docs, similarity, key, text, workspace
        )
        min_ids = workspace.pin(
            doc_hashes.frame.groupBy("key").agg(F.min("id").alias("id"))
        )
        pairs_df = PrefixJoin(shingle_sets, similarity.percent, workspace).links()
        joined_df = balanced_join(
            balanced_join(pairs_df, min_ids.renamed("a", "a_id"), "a"),
            min_ids.renamed("b", "b_id"),
            "b",
        )
        sorted_ids = sort_array(array("a_id", "b_id"))
        jaccard = col("intersection") / col("union")
        return pin(
            joined_df.select(
                sorted_ids[0].alias("left_id"),
                sorted_ids[1].alias("right_id"),
                jaccard.alias("jaccard"),
            )
        ).frame


def _text_hash(text: str) -> Column:
    return unhex(substring(sha2(sanitize_text(text), 256), 1, 32))


def _build_rows_and_shingle_sets(
    docs: DataFrame,
    similarity: SimilarityConfig,
    key: str,
    text: str,
    workspace: Workspace,
) -> tuple[Pinned, Pinned]:
    """Return the ``id`` and text hash (``key``) of each row, and the rarity-ordered shingle set of each text."""
    texts_df = docs.select(
        col(key).alias("id"),
        _text_hash(text).alias("key"),
        sanitize_text(text).alias("text"),
    )
    doc_hashes = workspace.pin(
        texts_df.select("id", "key", octet_length("text").alias("bytes")),
        bytes=F.sum("bytes"),
    )
    num_blocks = math.ceil((doc_hashes.metrics["bytes"] or 1) / similarity.block_bytes)
    shingle_sets_df = build_rarity_ordered_sets(
        texts_df, num_blocks, similarity.max_fan, similarity.words, similarity.percent
    )
    return doc_hashes, workspace.pin(shingle_sets_df)


def _assign_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    key: str,
    text: str,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(id, key, size, group)`` for each row. ``group`` is null for a text with no words."""
    doc_hashes, shingle_sets = _build_rows_and_shingle_sets(
        docs, similarity, key, text, workspace
    )
    components = PrefixJoin(shingle_sets, similarity.percent, workspace).components()
    labelled_df = balanced_join(
        shingle_sets.frame.select("key", "size"),
        components.renamed("key", "component"),
        "key",
        "left",
    )
    group = when(col("size") > 0, coalesce("component", "key")).alias("group")
    text_groups = workspace.pin(labelled_df.select("key", "size", group))
    return workspace.pin(
        balanced_join(doc_hashes.frame.select("id", "key"), text_groups, "key")
    ).frame
