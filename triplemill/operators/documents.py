"""Nest facts into documents for a search index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, sort_array, struct

from triplemill.operators.facts import get_display_names
from triplemill.scale.groups import SkewAwareWindow
from triplemill.scale.joins import balanced_join

FACTS_PER_PAGE = 200


def build_entity_documents(
    facts: DataFrame, page_size: int = FACTS_PER_PAGE
) -> DataFrame:
    """Collect each subject's distinct facts in sorted order, paginated to bound the document size."""
    non_null_facts = facts.select("subject", "predicate", "object").dropna()
    subject_window = SkewAwareWindow(
        non_null_facts, ["subject"], ["predicate", "object"]
    )
    page = ceil(col("position") / page_size).cast("int")
    pages = (
        subject_window.row_number(non_null_facts.distinct(), "position")
        .groupBy("subject", page.alias("page"))
        .agg(sort_array(collect_list(struct("predicate", "object"))).alias("facts"))
    )
    documents = balanced_join(
        pages,
        get_display_names(facts).toDF("subject", "name"),
        "subject",
        "left",
        profile=non_null_facts,
    )
    return documents.select("subject", "page", "name", "facts")
