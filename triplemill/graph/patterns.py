"""Match graph patterns: multi-fact queries expressed as links between variables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from triplemill.scale.joins import balanced_join, tiled_join, tiled_left_join
from triplemill.scale.pinning import Pinned, Workspace, pin


class TriplePattern(NamedTuple):
    """A subject variable and an object variable, linked by a predicate's short id."""

    subject: str
    predicate: str
    object: str

    @property
    def variables(self) -> set[str]:
        """The subject and object variables, which may be the same."""
        return {self.subject, self.object}


@dataclass(frozen=True)
class Pattern:
    """A graph pattern of ``required``, ``optional`` and ``absent`` links, plus ``different`` variable pairs.

    Each link is a subject variable, a predicate and an object variable. Required links must be connected, and every
    other link must share a variable with them. An unbound variable in an absent link matches any id. Required links
    are joined in order, so list the most selective first: for example, join people on film before country.
    """

    required: Sequence[Sequence[str]]
    optional: Sequence[Sequence[str]] = ()
    absent: Sequence[Sequence[str]] = ()
    different: Sequence[Sequence[str]] = ()


def match_pattern(links: DataFrame, pattern: Pattern) -> DataFrame:
    """Return one row per distinct binding, with a column per variable. Unmatched optional variables are null.

    Columns are ordered as the subjects of the required links, then their objects, then the optional variables.
    """
    required, optional, absent = (
        [TriplePattern(*link) for link in clause]
        for clause in (pattern.required, pattern.optional, pattern.absent)
    )
    if not required:
        raise ValueError("a pattern needs a required link")
    relevant_links = links.where(
        col("predicate").isin([link.predicate for link in required + optional + absent])
    )
    with Workspace(links.sparkSession) as workspace:
        triples = workspace.pin(
            relevant_links.select("subject", "predicate", "object").distinct()
        )
        matches = _match_required(triples, required, workspace)
        for left, right in pattern.different:
            matches = matches.where(col(left) != col(right))
        for link in absent:
            matches = balanced_join(
                matches,
                _select_bindings(triples, link),
                _get_shared_variables(link, matches),
                "left_anti",
            )
        for link in optional:
            matches = tiled_left_join(
                workspace.pin(matches),
                _select_bindings(triples, link),
                _get_shared_variables(link, matches),
            )
        column_order = [
            *(link.subject for link in required),
            *(link.object for link in required),
            *matches.columns,
        ]
        return pin(matches.select(*dict.fromkeys(column_order))).frame


def _match_required(
    triples: Pinned, required: list[TriplePattern], workspace: Workspace
) -> DataFrame:
    """Join the required links in the given order.

    A link is deferred until one of its variables is bound, and is applied as a semi join as soon as both are.
    """
    first, *remaining = required
    matches = _select_bindings(triples, first)
    while remaining:
        bound = set(matches.frame.columns)
        fully_bound = [link for link in remaining if link.variables <= bound]
        joinable = [link for link in remaining if link.variables & bound]
        remaining.remove(link := (fully_bound or joinable or remaining)[0])
        bindings = _select_bindings(triples, link)
        join_keys = _get_shared_variables(link, matches.frame)
        joined = (
            balanced_join(matches.frame, bindings, join_keys, "left_semi")
            if fully_bound
            else tiled_join(matches, bindings, join_keys)
        )
        matches = workspace.pin(joined)
    return matches.frame


def _select_bindings(triples: Pinned, link: TriplePattern) -> Pinned:
    rows = triples.frame.where(col("predicate") == link.predicate)
    if link.subject == link.object:
        return triples.view(
            rows.where("subject = object").select(col("subject").alias(link.subject))
        )
    return triples.view(
        rows.select("subject", "object").toDF(link.subject, link.object)
    )


def _get_shared_variables(link: TriplePattern, matches: DataFrame) -> list[str]:
    if shared := sorted(link.variables.intersection(matches.columns)):
        return shared
    raise ValueError(
        f"the link {' '.join(link)} shares no variable with the rest of the pattern"
    )
