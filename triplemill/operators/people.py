"""Reshape and summarize the people table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, desc, sort_array

from triplemill import vocabulary as ids
from triplemill.operators.facts import (
    get_distinct_pairs,
    filter_by_predicates,
    get_display_names,
    get_bidirectional_pairs,
    object_for_predicate,
)
from triplemill.scale.crowds import split_by_group_size
from triplemill.scale.groups import top_per_group
from triplemill.scale.joins import balanced_join, tiled_join
from triplemill.scale.pinning import pin, pin_all


def person_profiles(people: DataFrame) -> DataFrame:
    """Build one row per person. Conflicting values resolve to the minimum; arrays are deduplicated and sorted."""
    scalar_fields = {
        "birth_date": ids.BIRTH_DATE,
        "death_date": ids.DEATH_DATE,
        "gender": ids.GENDER,
        "birth_place": ids.BIRTH_PLACE,
    }
    array_fields = {"nationalities": ids.NATIONALITY, "professions": ids.PROFESSION}
    profiles = (
        people.where(col("subject").isNotNull())
        .groupBy("subject")
        .agg(
            bool_or(col("predicate").startswith(ids.PERSON_PREFIX)).alias("is_person"),
            F.min("subject_name").alias("name"),
            *(
                F.min(object_for_predicate(predicate)).alias(name)
                for name, predicate in scalar_fields.items()
            ),
            *(
                sort_array(collect_set(object_for_predicate(predicate))).alias(name)
                for name, predicate in array_fields.items()
            ),
        )
    )
    return profiles.where("is_person").drop("is_person")


def married_couples(people: DataFrame) -> DataFrame:
    """Collapse marriage nodes into one row per couple, with both names and the marriage dates."""
    marriage_dates = (
        filter_by_predicates(people, ids.MARRIAGE_FROM, ids.MARRIAGE_TO)
        .groupBy(col("subject").alias("marriage"))
        .agg(
            F.min(object_for_predicate(ids.MARRIAGE_FROM)).alias("from_date"),
            F.max(object_for_predicate(ids.MARRIAGE_TO)).alias("to_date"),
        )
    )
    names, marriage_dates = pin_all(
        get_display_names(people).toDF("person", "name"), marriage_dates
    )
    members = get_bidirectional_pairs(
        people, ids.MARRIAGE_SPOUSE, ids.PERSON_MARRIAGE
    ).toDF("marriage", "person")
    named_members = balanced_join(members, names, "person", "left")
    spouses = pin(
        balanced_join(
            named_members, marriage_dates, "marriage", "left", profile=members
        )
    )

    spouses_a = spouses.frame.withColumnsRenamed(
        {"person": "person_a", "name": "name_a"}
    )
    spouses_b = spouses.frame.select("marriage", "person", "name").toDF(
        "marriage", "person_b", "name_b"
    )
    couples = tiled_join(spouses.view(spouses_a), spouses.view(spouses_b), "marriage")
    return couples.where(col("person_a") < col("person_b")).select(
        "marriage", "person_a", "person_b", "name_a", "name_b", "from_date", "to_date"
    )


def top_professions_by_nationality(people: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` professions per nationality, each with its ``share`` of that nationality's people."""
    # Map person to "group", nationality to "voter" and profession to "choice" so oversized groups can be split off.
    # This avoids a join explosion on a malformed record with very many nationalities and professions.
    nationalities = pin(
        get_distinct_pairs(people, ids.NATIONALITY)
        .select("object", "subject")
        .toDF("voter", "group")
    )
    professions = get_distinct_pairs(people, ids.PROFESSION).toDF("group", "choice")
    small_groups, large_groups = split_by_group_size(nationalities.frame)
    pairs = balanced_join(professions, nationalities.view(small_groups), "group")
    pair_counts = pairs.groupBy("voter", "choice").agg(count("*").alias("votes"))
    if large_groups is not None:
        pair_counts = large_groups.add_votes(pair_counts, professions, k)

    top_professions = top_per_group(
        pair_counts, ["voter"], [desc("votes"), "choice"], k
    )
    with_totals = top_professions.join(
        nationalities.frame.groupBy("voter").count(), "voter"
    )
    shares = with_totals.select(
        "voter", "rank", "choice", "votes", col("votes") / col("count")
    )
    return shares.toDF("nationality", "rank", "profession", "people", "share")
