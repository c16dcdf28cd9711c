"""Models beat a naive baseline on held-out entities, do not leak held-out labels, and are deterministic."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from tests.support import (
    LINKS_SCHEMA,
    TITLE,
    bag,
    make_facts_df,
    line,
    ns,
    rows,
    make_triples_df,
)
from triplemill import vocabulary as ids
from triplemill.jobs.catalog import Catalog
from triplemill.learning.bayes import classify
from triplemill.learning.birth_years import estimate_birth_years
from triplemill.learning.clustering import cluster_subjects
from triplemill.learning.duplicates import match_duplicate_people
from triplemill.learning.holdout import is_held_out
from triplemill.learning.labelling import predict_entity_types, predict_nationalities
from triplemill.learning.links import predict_links
from triplemill.operators.facts import get_distinct_pairs
from triplemill.operators.triples import extract_links
from triplemill.scale.frames import run_concurrently, literal_table
from triplemill.scale.pinning import pin

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(scope="module")
def data(spark, data_root) -> Catalog:
    return Catalog(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def split_links(data) -> tuple[list[tuple], list[tuple]]:
    """Randomly split the graph's links into a 95% training set and a 5% held-out set."""
    links = sorted(set(rows(data.filtered_links.drop("pos"))))
    random.Random(0).shuffle(links)
    return links[len(links) // 20 :], links[: len(links) // 20]


def corrupt_held_out_facts(df, predicate, column, value):
    """Overwrite every held-out label with ``value`` and repartition the result."""
    is_held_out_label = (col("predicate") == predicate) & is_held_out("subject")
    return df.withColumn(
        column, when(is_held_out_label, value).otherwise(col(column))
    ).repartition(3)


def corrupt_held_out_triples(triples, predicate, term):
    is_held_out_label = (col("p") == ns(predicate)) & col("s").rlike("[0-9].$")
    return triples.withColumn(
        "o", when(is_held_out_label, term).otherwise(col("o"))
    ).repartition(3)


def assert_beats_majority_baseline(result, ground_truth, margin):
    labels = defaultdict(set)
    for id_, label in ground_truth:
        labels[id_].add(label)
    majority_label = statistics.mode(
        label for id_, label in ground_truth if not id_[-1].isdigit()
    )
    test_rows = [
        (id_, label)
        for id_, held_out, label, _ in rows(result.predictions)
        if held_out and id_ in labels
    ]
    accuracy = statistics.mean(label in labels[id_] for id_, label in test_rows)
    assert result.quality == {
        "held_out": len(test_rows),
        "accuracy": pytest.approx(accuracy),
    }
    assert len(test_rows) >= 100
    assert (
        accuracy
        >= statistics.mean(majority_label in labels[id_] for id_, _ in test_rows)
        + margin
    )


def test_predict_entity_types(spark, data):
    result, corrupted_result = run_concurrently(
        spark,
        lambda: predict_entity_types(data.triples),
        lambda: predict_entity_types(
            corrupt_held_out_triples(data.triples, ids.OBJECT_TYPE, ns("film.film"))
        ),
    )
    types = get_distinct_pairs(extract_links(data.triples), ids.OBJECT_TYPE).where(
        "object <> 'common.topic'"
    )
    assert_beats_majority_baseline(result, rows(types), 0.25)
    assert bag(corrupted_result.predictions) == bag(result.predictions)


def test_predict_nationalities(spark, data):
    people, locations = data.fact_tables.values()
    result, corrupted_result = run_concurrently(
        spark,
        lambda: predict_nationalities(people, locations),
        lambda: predict_nationalities(
            corrupt_held_out_facts(people, ids.NATIONALITY, "object", "m.0e07"),
            locations,
        ),
    )
    assert_beats_majority_baseline(
        result, rows(get_distinct_pairs(people, ids.NATIONALITY)), 0.2
    )
    assert all(0 <= confidence <= 1 for *_, confidence in rows(result.predictions))
    assert bag(corrupted_result.predictions) == bag(result.predictions)


def test_classify_can_predict_label_ranked_thirteenth_for_every_feature(spark):
    training = [
        (f"{feature}{n}", feature, copy)
        for feature in "fgh"
        for n in range(12)
        for copy in "abc"
    ]
    training += [("all-round", feature, "a") for feature in "fgh"]
    entities = [
        (f"{label} {feature}{copy}", feature) for label, feature, copy in training
    ]
    labels = [
        (id_, label) for (id_, _), (label, _, _) in zip(entities, training, strict=True)
    ]
    result = classify(
        pin(
            literal_table(
                spark, [*entities, ("asked", "fgh")], "id string, case string"
            )
        ),
        literal_table(
            spark,
            [(case, feature) for case in (*"fgh", "fgh") for feature in case],
            "case string, feature string",
        ),
        literal_table(spark, labels, "id string, label string"),
    )
    assert rows(result.predictions.where("id = 'asked'").select("label")) == [
        ("all-round",)
    ]


def test_estimate_birth_years(spark, data):
    people = data.table("people_facts")
    events = data.table("event_facts")
    result, corrupted_result = run_concurrently(
        spark,
        lambda: estimate_birth_years(people, events),
        lambda: estimate_birth_years(
            corrupt_held_out_facts(people, ids.BIRTH_DATE, "object", "1000"),
            corrupt_held_out_facts(events, ids.BIRTH_DATE, "date", "1000"),
        ),
    )
    labelled_rows = rows(result.predictions.where("known_year IS NOT NULL"))
    median_year = statistics.median(
        actual for _, held_out, actual, _ in labelled_rows if not held_out
    )
    test_rows = [
        (actual, estimate)
        for _, held_out, actual, estimate in labelled_rows
        if held_out
    ]
    error = statistics.median(abs(actual - estimate) for actual, estimate in test_rows)
    assert (
        error
        <= statistics.median(abs(actual - median_year) for actual, _ in test_rows) / 2
    )
    assert result.quality == {
        "held_out": len(test_rows),
        "median_absolute_error": pytest.approx(error, abs=0.5),
    }
    assert bag(corrupted_result.predictions.drop("known_year")) == bag(
        result.predictions.drop("known_year")
    )


def test_predictions_are_null_without_training_labels(spark, data):
    people = make_facts_df(
        spark, [("m.1", ids.NATIONALITY, "m.land"), ("m.1", ids.BIRTH_DATE, "1950")]
    )
    assert rows(predict_nationalities(people, people.limit(0)).predictions) == [
        ("m.1", True, None, 0.0)
    ]
    assert rows(
        estimate_birth_years(people, data.table("event_facts")).predictions
    ) == [("m.1", True, 1950, None)]


def test_match_duplicate_people(spark, data_root):
    triples = Catalog(spark, str(data_root / "sf0.1")).triples
    result, corrupted_result = run_concurrently(
        spark,
        lambda: match_duplicate_people(triples),
        lambda: match_duplicate_people(
            corrupt_held_out_triples(triples, ids.REPLACED_BY, ns("m.0a01")),
            max_share=0.01,
        ),
    )
    subjects = (
        triples.where(col("p").startswith(ns(ids.PERSON_PREFIX)[:-1]))
        .select("s")
        .distinct()
    )
    people = {
        term[len(ns("")) - 1 : -1]
        for (term,) in rows(subjects)
        if term.startswith(ns("")[:-1])
    }
    merges = rows(get_distinct_pairs(extract_links(triples), ids.REPLACED_BY))
    held_out_merges = [
        (old, new)
        for old, new in merges
        if old != new and {old, new} <= people and old[-1].isdigit()
    ]
    matches = sorted(rows(result.predictions), key=lambda match: (-match[2], match[0]))
    match_by_id = {id_: match for id_, match, _ in matches}

    recall = statistics.mean(
        match_by_id.get(old) == new for old, new in held_out_merges
    )
    assert result.quality == {
        "held_out": len(held_out_merges),
        "recall": pytest.approx(recall),
    }
    assert recall >= 0.7
    assert len(match_by_id) == len(matches) <= math.ceil(len(people) / 5)
    assert all(
        id_ != match and {id_, match} <= people and 0 <= score <= 1
        for id_, match, score in matches
    )
    assert bag(corrupted_result.predictions) == Counter(
        matches[: math.ceil(len(people) / 100)]
    )


@pytest.mark.parametrize("namesakes", [2, 40])
def test_matches_duplicates_among_people_with_similar_names(spark, namesakes):
    # These people are synthetic. The second pair differs in one fact.
    middle_names = {f"m.{'az'[n % 2]}{n}x": f"{n}" * 5 for n in range(namesakes)}
    middle_names |= {
        "m.p": "Quincy",
        "m.q": "Quincy",
        "m.r": "Bartholomew",
        "m.s": "Bartholomew",
    }
    facts = {
        ids.BIRTH_DATE: '"1950"',
        ids.BIRTH_PLACE: ns("m.town"),
        ids.NATIONALITY: ns("m.land"),
    }
    lines = [
        line(id_, TITLE, f'"John_{name}_Smith"') for id_, name in middle_names.items()
    ]
    lines += [line(id_, *fact) for id_ in middle_names for fact in facts.items()]
    triples = make_triples_df(
        spark, [*lines, line("m.s", ids.PROFESSION, ns("m.smith"))]
    )
    matched_pairs = {
        row[:2]
        for row in rows(
            match_duplicate_people(triples, min_score=0, max_share=1).predictions
        )
    }
    assert {
        ("m.p", "m.q"),
        ("m.q", "m.p"),
        ("m.r", "m.s"),
        ("m.s", "m.r"),
    } <= matched_pairs


@pytest.mark.parametrize("session", ["spark", "huge"])
def test_matches_near_duplicates_in_large_block(request, session):
    # These people are synthetic. One pair differs by a typo, the other by both a typo and date precision.
    people = {f"m.{'az'[n % 2]}{n}x": (f"{n}" * 5, "1950") for n in range(40)}
    people |= {"m.p": ("Quincy", "1950"), "m.q": ("Quincey", "1950")}
    people |= {"m.r": ("Bartholomew", "1950"), "m.s": ("Bartholomeu", "1950-03-02")}
    facts = {ids.BIRTH_PLACE: ns("m.town"), ids.NATIONALITY: ns("m.land")}
    lines = [
        line(id_, TITLE, f'"John_{name}_Smith"') for id_, (name, _) in people.items()
    ]
    lines += [
        line(id_, ids.BIRTH_DATE, f'"{birth_date}"')
        for id_, (_, birth_date) in people.items()
    ]
    lines += [line(id_, *fact) for id_ in people for fact in facts.items()]
    triples = make_triples_df(request.getfixturevalue(session), lines)
    matched_pairs = {
        row[:2]
        for row in rows(
            match_duplicate_people(triples, min_score=0, max_share=1).predictions
        )
    }
    assert {
        ("m.p", "m.q"),
        ("m.q", "m.p"),
        ("m.r", "m.s"),
        ("m.s", "m.r"),
    } <= matched_pairs


def test_clusters_explain_substantial_variance(data):
    people = data.table("people_facts")
    assignments = rows(cluster_subjects(people))
    predicate_sets = defaultdict(set)
    for subject, predicate in rows(people.select("subject", "predicate").dropna()):
        predicate_sets[subject].add(predicate)
    predicates = sorted(set().union(*predicate_sets.values()))
    vectors = np.array(
        [
            [name in predicate_sets[subject] for name in predicates]
            for subject, _, _ in assignments
        ],
        float,
    )
    clusters = np.array([cluster for _, _, cluster in assignments])

    assert sorted(row[:2] for row in assignments) == sorted(
        (subject, len(names)) for subject, names in predicate_sets.items()
    )
    assert set(clusters) == set(range(8))
    assert len(
        {(*vector, cluster) for vector, cluster in zip(vectors, clusters)}
    ) == len(np.unique(vectors, axis=0))
    within_variance = sum(
        vectors[clusters == cluster].var(axis=0).sum() * (clusters == cluster).mean()
        for cluster in range(8)
    )
    assert within_variance <= 0.6 * vectors.var(axis=0).sum()
    assert bag(cluster_subjects(people.repartition(5))) == Counter(assignments)


def test_no_empty_clusters_with_exactly_k_distinct_predicate_sets(spark):
    facts = [
        (f"s{size}-{copy}", f"p{n}", None)
        for size in range(1, 9)
        for copy in range(size)
        for n in range(size)
    ]
    assignments = {
        row[1:]
        for row in rows(
            cluster_subjects(make_facts_df(spark, [*facts, (None, "p0", "x")]))
        )
    }
    assert sorted(cluster for _, cluster in assignments) == list(range(8))


def test_link_prediction_recall_beats_popularity_baseline(spark, split_links):
    train_links, test_links = split_links
    predictions = rows(predict_links(literal_table(spark, train_links, LINKS_SCHEMA)))
    predicted_links = {
        (subject, predicate, target)
        for subject, predicate, _, target, _, _ in predictions
    }
    target_counts = defaultdict(Counter)
    for _, predicate, target in train_links:
        target_counts[predicate][target] += 1
    baseline_recall = statistics.mean(
        target in dict(target_counts[predicate].most_common(3))
        for _, predicate, target in test_links
    )

    assert not predicted_links & set(train_links)
    assert (
        len({row[:3] for row in predictions})
        == len(predicted_links)
        == len(predictions)
        < len(train_links)
    )
    assert (
        statistics.mean(link in predicted_links for link in test_links)
        > baseline_recall + 0.2
    )


def test_predicts_both_nationalities_of_parent_for_child(huge):
    links = [(f"child{n}", ids.PARENTS, f"parent{n}") for n in range(21)]
    links += [
        (f"{role}{n}", ids.NATIONALITY, f"land{n}")
        for n in range(20)
        for role in ("child", "parent")
    ]
    links += [("parent20", ids.NATIONALITY, country) for country in ("far", "land0")]
    predictions = rows(
        predict_links(literal_table(huge, links, LINKS_SCHEMA)).where(
            col("predicate") == ids.NATIONALITY
        )
    )
    score = pytest.approx(20 / (22 + 5))
    rule = f"{ids.PARENTS} {ids.NATIONALITY}"
    assert sorted(predictions) == [
        ("child20", ids.NATIONALITY, *ranked_target, score, rule)
        for ranked_target in ((1, "land0"), (2, "far"))
    ]
