"""Set similarity self-join over ordered sets, using prefix, length, positional and suffix filters.

The filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Two sets can reach a Jaccard similarity of t only if their prefixes, the first 1 - t of each set, share a token.
A *posting* is one prefix ``token`` of the set ``key``, with the set's ``size`` and the number of tokens from that
position onward (``remain``). Every similar pair passes all filters at its first common token.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from triplemill.graph.components import connected_components
from triplemill.llm.arrays import list_offsets
from triplemill.scale.frames import union_all
from triplemill.scale.joins import balanced_join, tiled_join
from triplemill.scale.pinning import Pinned, Workspace

# Number of pivot tokens at which the suffix filter splits both sets.
_NUM_PIVOTS = 15

# Switch to an exhaustive join once at most this many pairs per posting remain.
_PAIRS_PER_POSTING = 8

_POSTING_COLUMNS = ("token", "key", "size", "remain")
_VERIFICATION_SCHEMA = (
    "a binary, b binary, intersection long, union long, linked boolean"
)


class PrefixJoin:
    """Self-join of the sets ``(key, size, shared)`` on a Jaccard similarity of at least ``percent`` percent."""

    def __init__(self, sets: Pinned, percent: int, workspace: Workspace):
        self._sets = sets.view(sets.frame.where(F.size("shared") > 0))
        self._percent = percent
        self._workspace = workspace
        self._pin = workspace.pin
        min_overlap = expr(f"(size * {percent} + 99) div 100")
        prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
        prefixes = self._sets.frame.select(
            "key", "size", F.size("shared").alias("length"), prefix.alias("prefix")
        )
        tokens = prefixes.select(
            "key", "size", "length", posexplode_outer("prefix").alias("place", "token")
        )
        remaining = (col("length") - col("place")).cast("long")
        self._postings = self._pin(
            tokens.withColumn("remain", remaining).select(*_POSTING_COLUMNS)
        )

    def links(self) -> DataFrame:
        """Return each similar pair ``(a, b)`` once, with its ``intersection`` and ``union`` sizes."""
        postings = self._postings.frame
        joined = tiled_join(
            self._postings,
            self._pin(_as_join_partner(postings.where(self._in_short_prefix()))),
            "token",
        )
        return (
            self._verify(self._candidates(joined)).frame.where("linked").drop("linked")
        )

    def components(self) -> Pinned:
        """Return ``(node, component)`` for every linked set, skipping pairs already known to be connected.

        Each posting is first compared with a single leader for its token, which connects a near-duplicate cluster of
        any size in linear time. This repeats while it reduces the remaining cost enough. Finally, all postings that
        share a token but are still in different components are compared, so no link that could merge components is
        missed. No pair is verified twice.
        """
        results = []
        postings = self._postings.frame
        cost = None
        for iteration in count():
            results.append(
                self._verify(
                    self._candidates(self._with_leaders(postings, iteration)), results
                )
            )
            labels = self._connect(results)
            unresolved = self._unsettled(postings, labels)
            previous_cost = cost
            postings = unresolved.frame
            cost = unresolved.metrics["cost"] or 0
            if cost <= _PAIRS_PER_POSTING * self._postings.rows or (
                previous_cost and 2 * cost > previous_cost
            ):
                break
        if not cost:
            return labels
        results.append(
            self._verify(self._candidates(self._across_components(postings)), results)
        )
        return self._connect(results) if results[-1].metrics["links"] else labels

    def _may_link(
        self,
        size: Column,
        remaining: Column,
        other_size: Column,
        other_remaining: Column,
    ) -> Column:
        """Build the positional filter, which bounds the overlap by the smaller number of remaining tokens."""
        return (100 + self._percent) * least(
            remaining, other_remaining
        ) >= self._percent * (size + other_size)

    def _in_short_prefix(self) -> Column:
        """Build a predicate that the smaller set of a similar pair satisfies at the pair's first common token."""
        return self._may_link(col("size"), col("remain"), col("size"), col("remain"))

    def _candidates(self, joined: DataFrame) -> DataFrame:
        """Return the distinct candidate pairs among joined postings that pass the length and positional filters."""
        size, other = col("size"), col("other")
        length_filter = 100 * least(size, other["size"]) >= self._percent * greatest(
            size, other["size"]
        )
        id_column = "component" if "component" in joined.columns else "key"
        filtered = joined.where(col(id_column) != other[id_column]).where(
            length_filter
            & self._may_link(size, col("remain"), other["size"], other.remain)
        )
        return filtered.select(
            least("key", other.key).alias("a"), greatest("key", other.key).alias("b")
        ).distinct()

    def _with_leaders(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Join each posting to the leader of its token.

        The first iteration picks the set in which the token comes earliest relative to the set's size, usually the
        original among near-duplicates. Later iterations pick a set by hash.
        """
        sort_key = (
            xxhash64(lit(iteration), "other.key")
            if iteration
            else -col("other.remain") / col("other.size")
        )
        eligible = _as_join_partner(postings.where(self._in_short_prefix()))
        leaders = eligible.groupBy("token").agg(
            F.min(struct(sort_key, "other")).other.alias("other")
        )
        return balanced_join(postings, self._pin(leaders), "token")

    def _unsettled(self, postings: DataFrame, labels: Pinned) -> Pinned:
        """Return the postings of tokens that span components, with the ``cost`` in pairs of an exhaustive join.

        A token's *main* component is the one with the most postings for it. A posting outside that component is
        flagged ``meets_main`` if it could link to a posting inside, and ``meets_rest`` if it is in its set's short
        prefix.
        """
        with_roots = balanced_join(
            postings.select(*_POSTING_COLUMNS),
            labels.renamed("key", "root"),
            "key",
            "left",
        )
        labelled = with_roots.withColumn("component", coalesce("root", "key")).drop(
            "root"
        )
        component_stats = labelled.groupBy("token", "component").agg(
            F.count("*").alias("members"),
            F.min("size").alias("size"),
            F.max("remain").alias("remain"),
        )
        token_stats = component_stats.groupBy("token").agg(
            F.max(struct("members", "component", "size", "remain")).alias("main"),
            F.sum("members").alias("members"),
        )
        main = col("main")
        spanning_tokens = self._pin(token_stats.where(col("members") > main.members))
        joined = balanced_join(labelled, spanning_tokens, "token", profile=postings)
        outside_main = col("component") != main.component
        probes_main = outside_main & self._may_link(
            col("size"), col("remain"), main["size"], main.remain
        )
        probes_rest = outside_main & self._in_short_prefix()
        cost = probes_main.cast("long") * main.members + probes_rest.cast("long") * (
            col("members") - main.members
        )
        columns = {
            "in_main": ~outside_main,
            "meets_main": probes_main,
            "meets_rest": probes_rest,
            "cost": cost.cast("double"),
        }
        return self._pin(
            joined.withColumns(columns).drop("main", "members"), cost=F.sum("cost")
        )

    def _across_components(self, unresolved: DataFrame) -> DataFrame:
        targets = array_compact(
            array(when(col("meets_main"), True), when(col("meets_rest"), False))
        )
        probe_side = _as_join_partner(
            unresolved.withColumn("in_main", explode(targets)), "in_main"
        )
        index_side = unresolved.select(*_POSTING_COLUMNS, "in_main", "component")
        return tiled_join(
            self._pin(index_side), self._pin(probe_side), ["token", "in_main"]
        )

    def _connect(self, results: list[Pinned]) -> Pinned:
        links = union_all(
            result.frame.where("linked").select("a", "b") for result in results
        )
        return self._workspace.enter_context(connected_components(links))

    def _verify(
        self, pairs: DataFrame, previous_results: Sequence[Pinned] = ()
    ) -> Pinned:
        for result in previous_results:
            pairs = pairs.join(result.frame.select("a", "b"), ["a", "b"], "left_anti")
        pairs = pairs_with_sets = self._pin(pairs).frame
        for side in "ab":
            sets = self._sets.renamed(side, f"{side}_size", f"{side}_shared")
            pairs_with_sets = balanced_join(pairs_with_sets, sets, side, profile=pairs)
        percent = self._percent
        verified = pairs_with_sets.mapInArrow(
            lambda batches: _verify_pairs(batches, percent), _VERIFICATION_SCHEMA
        )
        return self._pin(verified, links=count_if("linked"))


def overlap_upper_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return the suffix filter's upper bound on the overlap of two ordered sets.

    Both sets are split at the same pivot tokens, and each range contributes at most the size of its smaller side.
    """
    right_bounds = len(right) * np.arange(_NUM_PIVOTS + 2) // (_NUM_PIVOTS + 1)
    left_bounds = np.append(left.searchsorted(right[right_bounds[:-1]]), len(left))
    return int(
        np.minimum(
            left_bounds[1:] - left_bounds[:-1], right_bounds[1:] - right_bounds[:-1]
        ).sum()
    )


def _as_join_partner(postings: DataFrame, *extra_join_keys: str) -> DataFrame:
    fields = [
        name
        for name in ("key", "size", "remain", "component")
        if name in postings.columns
    ]
    return postings.select("token", *extra_join_keys, struct(*fields).alias("other"))


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Compute the exact overlap of pairs that pass the suffix filter. Other pairs report its upper bound instead."""

    def to_arrays(lists: pa.ListArray) -> list[np.ndarray]:
        return np.split(lists.flatten().to_numpy(), list_offsets(lists)[1:-1])

    def compute_overlap(left: np.ndarray, right: np.ndarray, total_size: int) -> int:
        bound = overlap_upper_bound(left, right)
        if (100 + percent) * bound < percent * total_size:
            return bound
        return np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )

    for batch in batches:
        sizes = batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
        overlaps = np.fromiter(
            map(
                compute_overlap,
                to_arrays(batch["a_shared"]),
                to_arrays(batch["b_shared"]),
                sizes,
            ),
            np.int64,
        )
        columns = {
            "intersection": overlaps,
            "union": sizes - overlaps,
            "linked": 100 * overlaps >= percent * (sizes - overlaps),
        }
        yield pa.record_batch({"a": batch["a"], "b": batch["b"], **columns})
