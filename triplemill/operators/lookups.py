"""Batch lookups. Each distinct lookup is computed once and the result is joined back to the requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    stack,
    struct,
    when,
    zeroifnull,
)

from triplemill.functions.text import fold_name
from triplemill.operators.reports import (
    CARD_COLUMNS,
    CARD_MAX_FACTS,
    CARD_WIDTH,
    card_order,
    format_card_rows,
)
from triplemill.scale.frames import union_all, with_column_evaluated_once
from triplemill.scale.groups import top_per_group
from triplemill.scale.joins import balanced_join
from triplemill.scale.ordering import (
    running_max,
    running_min,
    running_sum,
    add_running_aggregates,
)
from triplemill.scale.pinning import Pinned, pin, pin_all


def build_entity_cards(
    requests: DataFrame,
    facts: DataFrame,
    k: int = CARD_MAX_FACTS,
    width: int = CARD_WIDTH,
) -> DataFrame:
    """Return the entity's first ``k`` facts and its ``total_facts`` count for each ``(request_id, entity_id)``."""
    valid_requests = requests.select(
        "request_id", col("entity_id").alias("subject")
    ).dropna()
    card_rows = format_card_rows(
        balanced_join(
            facts, valid_requests.select("subject").distinct(), "subject", "left_semi"
        ),
        width,
    )
    fact_counts = card_rows.groupBy("subject").agg(count("*").alias("total_facts"))
    cards = top_per_group(card_rows, ["subject"], card_order(), k).join(
        fact_counts, "subject"
    )
    return balanced_join(valid_requests, cards, "subject").select(
        "request_id", "rank", *CARD_COLUMNS, "total_facts"
    )


def resolve_names(requests: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the ``candidates`` for each ``(request_id, entity_name)`` and pick the one with the most facts.

    ``mentions`` has one ``(subject, subject_name)`` row per fact. Matching ignores case, underscores and spacing.
    """
    entity_name = col("entity_name")
    normalized_requests = requests.where(entity_name.isNotNull()).select(
        "request_id", fold_name("entity_name").alias("folded")
    )
    name_counts, requested_names = pin_all(
        mentions.where(col("subject").isNotNull())
        .groupBy("subject", "subject_name")
        .count(),
        normalized_requests.select("folded").distinct().where(col("folded") != ""),
    )
    normalized_names = with_column_evaluated_once(
        name_counts.frame, "folded", fold_name("subject_name")
    )
    candidates = balanced_join(
        normalized_names.select("subject", "folded"),
        requested_names,
        "folded",
        "left_semi",
    ).distinct()
    fact_counts = name_counts.frame.groupBy("subject").agg(
        F.sum("count").alias("facts")
    )
    best_id = min_by("subject", struct(-col("facts"), "subject")).alias("best_id")
    matches = (
        balanced_join(fact_counts, candidates, "subject")
        .groupBy("folded")
        .agg(best_id, count("*").alias("candidates"))
    )
    results = balanced_join(normalized_requests, matches, "folded", "left")
    return results.select(
        "request_id", "best_id", zeroifnull("candidates").alias("candidates")
    )


def date_range_counts(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the event count and first and last dates for each ``(request_id, date_from, date_to, named_only)``.

    Ranges are half-open and compared as strings; a null bound means unbounded. Each count is the difference of
    two running totals, which avoids a range join, so overlapping ranges add no extra cost.
    """
    ranges = requests.select(
        "request_id",
        coalesce("named_only", lit(False)).alias("named_only"),
        # Encode bounds as (at_end, text) so that a missing upper bound sorts after every string.
        lit(False).alias("from_at_end"),
        coalesce("date_from", lit("")).alias("from_text"),
        col("date_to").isNull().alias("to_at_end"),
        coalesce("date_to", lit("")).alias("to_text"),
    )
    keys_by_side = {
        side: [f"{side}_at_end", f"{side}_text", "named_only"]
        for side in ("from", "to")
    }
    bounds = ranges.select(
        stack(lit(2), *keys_by_side["from"], *keys_by_side["to"]).alias(
            "at_end", "text", "named_only"
        )
    )
    boundary_stats = _compute_boundary_stats(bounds.distinct(), events)

    with_stats = ranges
    for side, join_keys in keys_by_side.items():
        side_stats = boundary_stats.renamed(
            *join_keys, f"{side}_below", f"{side}_previous", f"{side}_next"
        )
        with_stats = balanced_join(with_stats, side_stats, join_keys, profile=ranges)
    event_count = col("to_below") - col("from_below")
    return with_stats.select(
        "request_id",
        greatest(event_count, lit(0)).alias("event_count"),
        when(event_count > 0, col("from_next")).alias("first_date"),
        when(event_count > 0, col("to_previous")).alias("last_date"),
    )


def _compute_boundary_stats(bounds: DataFrame, events: DataFrame) -> Pinned:
    """For each bound, compute the event count and last date before it, and the first date at or after it."""
    date_counts = (
        events.where(col("date").isNotNull())
        .groupBy(col("date").alias("text"))
        .agg(
            lit(False).alias("at_end"),
            count("*").alias("all"),
            count("subject_name").alias("named"),
        )
    )
    preceding_aggs, following_aggs = {}, {}
    for scope in ("all", "named"):
        date = when(col(scope) > 0, col("text"))
        preceding_aggs |= {
            f"below_{scope}": running_sum(scope),
            f"previous_{scope}": running_max(date),
        }
        following_aggs |= {f"next_{scope}": running_min(date)}

    # Bound rows have null counts, so they sort immediately before an equal date.
    with_aggs = add_running_aggregates(
        union_all([bounds, date_counts]),
        ["at_end", "text", asc_nulls_first("all")],
        preceding_aggs,
        following_aggs,
    )
    stat_cols = (
        when(col("named_only"), col(f"{stat}_named"))
        .otherwise(col(f"{stat}_all"))
        .alias(stat)
        for stat in ("below", "previous", "next")
    )
    return pin(with_aggs.where(col("all").isNull()).select(*bounds.columns, *stat_cols))
