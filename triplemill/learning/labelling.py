"""Predict missing entity types and nationalities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    posexplode,
    sort_array,
    stack,
    when,
    xxhash64,
)

from triplemill import vocabulary as ids
from triplemill.functions import terms
from triplemill.graph.ancestry import find_ancestors
from triplemill.learning.bayes import classify
from triplemill.learning.holdout import PredictionResult, is_held_out
from triplemill.operators.facts import (
    get_distinct_pairs,
    filter_by_predicates,
    get_subjects_by_predicate_prefix,
    get_bidirectional_pairs,
)
from triplemill.operators.triples import extract_links, is_link
from triplemill.operators.type_schema import extract_entity_types
from triplemill.scale.frames import run_concurrently, union_all
from triplemill.scale.joins import tiled_join
from triplemill.scale.pinning import pin, pin_all
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary, bracketed


def predict_entity_types(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> PredictionResult:
    """Predict a type for every subject with non-type facts, using its outgoing and incoming predicates as features."""
    type_predicates = [
        vocabulary.term(ids.OBJECT_TYPE),
        vocabulary.term(ids.TYPE_INSTANCE),
        bracketed(vocabulary.rdf_type),
    ]
    endpoints = array("s", when(is_link(vocabulary), col("o")))
    # An entity has at most two features per schema predicate, and most entities share their feature set with others.
    feature_set = sort_array(
        collect_set(concat_ws(" ", "incoming", terms.short_id("p", vocabulary)))
    )
    entity_features = (
        triples.where(
            ~col("p").isin(type_predicates) & terms.in_namespace("s", vocabulary)
        )
        .select("p", posexplode(endpoints).alias("incoming", "term"))
        .where(col("term").isNotNull())
        .groupBy(terms.local_id("term", vocabulary).alias("id"))
        .agg(
            feature_set.alias("features"),
            bool_or(col("incoming") == 0).alias("is_subject"),
        )
    )
    subjects, labels = pin_all(
        entity_features.where("is_subject").select(
            "id", xxhash64("features").alias("case"), "features"
        ),
        extract_entity_types(extract_links(triples, vocabulary)).toDF("id", "label"),
    )
    features = (
        subjects.frame.drop("id")
        .distinct()
        .select("case", explode("features").alias("feature"))
    )
    return classify(
        subjects.view(subjects.frame.drop("features")), features, labels.frame
    )


def predict_nationalities(people: DataFrame, locations: DataFrame) -> PredictionResult:
    """Predict each person's nationality from their places and enclosing regions, languages and relatives."""
    labels = get_distinct_pairs(people, ids.NATIONALITY).toDF("id", "label")
    parents = get_bidirectional_pairs(people, ids.PARENTS, ids.CHILDREN)
    place_facts = filter_by_predicates(
        people, ids.BIRTH_PLACE, ids.DEATH_PLACE, ids.PLACES_LIVED
    )
    regions, persons, person_places, relative_pairs, training_labels = run_concurrently(
        people.sparkSession,
        lambda: find_ancestors(
            place_facts.select("object"),
            get_bidirectional_pairs(locations, ids.CONTAINED_BY, ids.CONTAINS),
        ),
        lambda: pin(
            get_subjects_by_predicate_prefix(people, ids.PERSON_PREFIX).selectExpr(
                "subject AS id", "subject AS case"
            )
        ),
        lambda: pin(place_facts.distinct()),
        lambda: pin(
            parents.select(stack(lit(2), "subject", "object", "object", "subject"))
        ),
        lambda: pin(labels.where(~is_held_out("id"))),
    )
    person_places = person_places.renamed("id", "predicate", "node")
    relative_labels = tiled_join(
        relative_pairs.renamed("id", "relative"),
        training_labels.renamed("relative", "label"),
        "relative",
    )
    languages = filter_by_predicates(people, ids.LANGUAGES).withColumnRenamed(
        "subject", "id"
    )
    features = union_all(
        [
            _build_feature(
                tiled_join(person_places, regions, "node"), "predicate", "ancestor"
            ),
            _build_feature(languages, "predicate", "object"),
            _build_feature(relative_labels, lit("relative"), "label"),
        ]
    )
    return classify(persons, features, labels)


def _build_feature(df: DataFrame, kind: Column | str, value_col: str) -> DataFrame:
    return df.select(
        col("id").alias("case"), concat_ws(" ", kind, value_col).alias("feature")
    )
