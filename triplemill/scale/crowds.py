"""Rank choices by the groups they share with a voter, without a pairwise self-join on large groups.

Voters belong to groups, and each group has ballots for some choices. A voter's vote count for a choice is the sum
over the voter's groups. For example, with films as groups and cast members as both voters and choices, it is the
number of shared films.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    desc,
    lit,
    max_by,
    struct,
    xxhash64,
    zeroifnull,
)

from triplemill.scale.frames import union_all
from triplemill.scale.groups import top_per_group
from triplemill.scale.joins import SkewedJoinSide, balanced_join, tiled_join
from triplemill.scale.pinning import Pinned, pin

# Maximum voters per group for a regular join with its ballots. Affects the join strategy, not the result.
MAX_SMALL_GROUP_SIZE = 100


def split_by_group_size(
    memberships: DataFrame, max_group_size: int = MAX_SMALL_GROUP_SIZE
) -> tuple[DataFrame, "Crowds | None"]:
    """Split distinct ``(voter, group)`` rows into small-group rows and a :class:`Crowds` of large groups, if any."""
    memberships = memberships.toDF("voter", "group")
    large_groups = pin(
        memberships.groupBy("group").count().where(col("count") > max_group_size)
    )
    if not large_groups.rows:
        return memberships, None
    by_group = SkewedJoinSide(memberships, "group")
    return by_group.join(large_groups, "left_anti").select("voter", "group"), Crowds(
        by_group.join(large_groups)
    )


class Crowds:
    """Exact vote aggregation for large groups.

    Voters with the same set of large groups (a ``portfolio``) have the same ballots, so votes are aggregated once per
    portfolio. A portfolio's largest group is never fully expanded: a choice that appears in none of its other groups
    can be in the portfolio's top k only if it is in that group's own top k.
    """

    def __init__(self, sized_memberships: DataFrame):
        pinned = pin(sized_memberships)
        self.memberships = pinned.view(pinned.frame.select("voter", "group"))
        self.by_voter = SkewedJoinSide(self.memberships.frame, "voter")

        # Identify each set of large groups by a 128-bit hash to avoid collecting the groups into an array.
        group_set_hash = concat_ws(
            ":", *(bit_xor(xxhash64(lit(seed), "group")) for seed in range(2))
        )
        largest = max_by("group", struct("count", "group"))
        self._owners = pin(
            pinned.frame.groupBy("voter").agg(
                group_set_hash.alias("portfolio"), largest.alias("largest")
            )
        )
        self._holdings = pin(
            self.by_voter.join(self._owners)
            .select("portfolio", "largest", "group")
            .distinct()
        )

    def add_votes(self, votes: DataFrame, ballots: DataFrame, k: int) -> DataFrame:
        """Add the large groups' ``(group, choice)`` ballots to the small groups' ``(voter, choice, votes)``.

        Returns exact totals for every choice in ``votes``, and for each voter's top ``k`` choices from large groups.
        """
        vote_counts = pin(
            ballots.groupBy("group", "choice").agg(count("*").alias("votes"))
        )
        top_choices = balanced_join(
            self._owners.frame, self._favourites(vote_counts, k), "portfolio"
        )
        candidates = pin(
            _sum_votes(
                votes.union(top_choices.select("voter", "choice", lit(0))), "voter"
            )
        )
        lookup_keys = tiled_join(
            candidates.view(candidates.frame.drop("votes")), self.memberships, "voter"
        )
        group_votes = balanced_join(
            lookup_keys, vote_counts, ["group", "choice"]
        ).select("voter", "choice", "votes")
        return _sum_votes(candidates.frame.union(group_votes), "voter")

    def _favourites(self, vote_counts: Pinned, k: int) -> DataFrame:
        """Return each portfolio's top ``k`` choices by votes, breaking ties by ascending choice."""
        rank_order = [desc("votes"), "choice"]
        portfolio_groups = self._holdings.frame
        is_largest = col("group") == col("largest")
        other_group_votes = tiled_join(
            self._holdings.view(portfolio_groups.where(~is_largest)),
            vote_counts,
            "group",
        )
        group_top_k = top_per_group(
            vote_counts.frame, ["group"], rank_order, k
        ).withColumn("votes", lit(0))
        largest_group_top_k = balanced_join(
            portfolio_groups.where(is_largest), group_top_k, "group"
        )
        subtotals = pin(
            _sum_votes(
                union_all([other_group_votes, largest_group_top_k]),
                "portfolio",
                "largest",
            )
        ).frame
        joined = balanced_join(
            subtotals,
            vote_counts.renamed("largest", "choice", "more"),
            ["largest", "choice"],
            "left",
        )
        totals = joined.withColumn("votes", col("votes") + zeroifnull("more"))
        return top_per_group(totals, ["portfolio"], rank_order, k).select(
            "portfolio", "choice"
        )


def _sum_votes(votes: DataFrame, *keys: str) -> DataFrame:
    return votes.groupBy(*keys, "choice").agg(F.sum("votes").alias("votes"))
