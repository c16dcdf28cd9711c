"""Check that a dump uses the namespaces expected by the settings and rule lists."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    regexp_extract,
    when,
    zeroifnull,
)

from triplemill.rules import RuleBook
from triplemill.scale.frames import literal_table, union_all
from triplemill.scale.pinning import pin
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)


def check_vocabulary(
    triples: DataFrame, rules: RuleBook, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Report the ``status`` and counts of ``triples``, distinct ``predicates`` and ``rules`` per ``namespace``.

    A namespace is a URI up to its last / or #. It is ``missing`` if the vocabulary or a rule expects it but no
    predicate uses it, ``unknown`` if it is used but not expected, and ``ok`` otherwise. A warning is logged for
    each missing namespace, because a build would match nothing in it and still succeed.
    """
    expected_uris = [
        (rule, 1) for rule_list in rules.lists.values() for rule in rule_list
    ]
    expected_uris += [(vocabulary.namespace, 0), (vocabulary.title, 0)]
    predicate_counts = triples.groupBy(col("p").alias("uri")).agg(
        count("*").alias("triples")
    )
    uris = union_all(
        [
            predicate_counts,
            literal_table(
                triples.sparkSession, expected_uris, "uri string, rules long"
            ),
        ]
    )
    status = (
        when(count("triples") == 0, "missing")
        .when(count("rules") == 0, "unknown")
        .otherwise("ok")
    )
    report = uris.groupBy(_extract_namespace("uri").alias("namespace")).agg(
        status.alias("status"),
        zeroifnull(F.sum("triples")).alias("triples"),
        count("triples").alias("predicates"),
        zeroifnull(F.sum("rules")).alias("rules"),
    )
    pinned_report = pin(
        report, missing=collect_list(when(col("status") == "missing", col("namespace")))
    )
    for namespace in sorted(pinned_report.metrics["missing"]):
        log.warning(
            "no predicate of the dump lies in the expected namespace %r", namespace
        )
    return pinned_report.frame


def _extract_namespace(uri_column: str) -> Column:
    return regexp_extract(uri_column, r"(?s)^<?+(.*[/#])", 1)
