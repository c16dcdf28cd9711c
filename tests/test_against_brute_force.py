"""Tests that algorithms optimised to avoid all-pairs comparisons or reduce iterations match brute-force results."""

import math
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise

import pytest

from tests.support import LINKS_SCHEMA, bag, make_facts_df, rows, settings
from triplemill.graph.ancestry import transitive_closure
from triplemill.graph.components import connected_components
from triplemill.graph.encoding import encode_graph
from triplemill.graph.films import film_communities, top_collaborators
from triplemill.graph.redirects import resolve_replaced_ids
from triplemill.operators.people import top_professions_by_nationality
from triplemill.operators.places import find_nearest_places
from triplemill.operators.similarity import find_similar_names
from triplemill.plans.exports import export_graph
from triplemill.scale.frames import run_concurrently, literal_table
from triplemill.vocabulary import NATIONALITY, PROFESSION, REPLACED_BY


@pytest.fixture(scope="module")
def films_of() -> dict[str, set[str]]:
    """Map each person to their films, with cast sizes ranging from one person to nearly everyone (two films)."""
    rng = random.Random(3)
    films_by_person = defaultdict(set)
    for film, cast_size in enumerate([55, 50, 20, 12, 9, 7, 6, 5, *[4, 3, 2, 1] * 8]):
        for person in rng.sample(range(70), cast_size):
            films_by_person[f"p{person}"].add(f"f{film}")
    for community in "abc":
        for member in range(7):
            films_by_person[f"{community}{member}"] = {
                f"{community}-film{n}" for n in rng.sample(range(5), 4)
            } | {"crossover"}
    return films_by_person


def make_credits_df(spark, films_by_person):
    credits = [
        (person, film) for person, films in films_by_person.items() for film in films
    ]
    return literal_table(spark, credits, "person string, film string")


def test_top_collaborators_are_independent_of_cast_size_threshold(spark, films_of):
    expected = Counter()
    for person, films in films_of.items():
        candidates = sorted(
            (-len(films & other_films), other)
            for other, other_films in films_of.items()
            if other != person
        )
        for rank, (neg_overlap, other) in enumerate(candidates[:5], start=1):
            if neg_overlap:
                expected[
                    person,
                    rank,
                    other,
                    -neg_overlap,
                    -neg_overlap / len(films | films_of[other]),
                ] = 1
    jobs = (
        partial(
            top_collaborators, make_credits_df(spark, films_of), small_cast=threshold
        )
        for threshold in (0, 4, 30)
    )
    assert [bag(result_df) for result_df in run_concurrently(spark, *jobs)] == [
        expected
    ] * 3


def propagate_labels(films_by_person, iterations) -> set[tuple]:
    labels = {person: person for person in films_by_person}
    for _ in range(iterations):
        votes_by_person = {person: Counter([label]) for person, label in labels.items()}
        for a, b in combinations(films_by_person, 2):
            votes_by_person[a][labels[b]] += len(
                films_by_person[a] & films_by_person[b]
            )
            votes_by_person[b][labels[a]] += len(
                films_by_person[a] & films_by_person[b]
            )
        labels = {
            person: min((-n, label) for label, n in votes.items())[1]
            for person, votes in votes_by_person.items()
        }
    community_sizes = Counter(labels.values())
    return {(person, label, community_sizes[label]) for person, label in labels.items()}


def test_film_communities_are_independent_of_cast_size_threshold(spark, films_of):
    cases = [(1, 0), (2, 4), (3, 30)]
    results = run_concurrently(
        spark,
        *(
            partial(film_communities, make_credits_df(spark, films_of), *case)
            for case in cases
        ),
    )
    for (iterations, _), result_df in zip(cases, results, strict=True):
        assert set(rows(result_df)) == propagate_labels(films_of, iterations)


def test_top_professions_handles_people_with_many_nationalities(spark):
    rng = random.Random(2)
    facts = []
    counts = defaultdict(Counter)
    population = Counter()
    for person, size in enumerate([140, 130, 120, *[1, 2, 3] * 40]):
        countries, professions = (
            [f"{prefix}{n}" for n in rng.sample(range(150), size)]
            for prefix in ("land", "trade")
        )
        facts += [(str(person), NATIONALITY, country) for country in countries] + [
            (str(person), PROFESSION, p) for p in professions
        ]
        population.update(countries)
        for country in countries:
            counts[country].update(professions)
    expected = Counter(
        (
            country,
            rank,
            profession,
            profession_counts[profession],
            profession_counts[profession] / population[country],
        )
        for country, profession_counts in counts.items()
        for rank, (_, profession) in enumerate(
            sorted((-n, profession) for profession, n in profession_counts.items())[:5],
            start=1,
        )
    )
    assert bag(top_professions_by_nationality(make_facts_df(spark, facts))) == expected


def test_connected_components_handles_long_chains_and_hub_across_partitions(spark):
    rng = random.Random(4)
    ascending = [f"a{n:04d}" for n in range(400)]
    shuffled = [f"b{n}" for n in rng.sample(range(400), 400)]
    chains = [ascending, shuffled, ["\U0001f600", "\uff21"]]
    star = ["hub", *(f"h{n}" for n in range(400))]
    edges = [
        *(edge for chain in chains for edge in pairwise(chain)),
        *(("hub", leaf) for leaf in star),
        ("", ""),
    ]
    rng.shuffle(edges)
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "8",
    }
    with settings(spark, multi_partition_conf):
        result_df = connected_components(
            literal_table(spark, edges, "a string, b string")
        ).frame
    assert bag(result_df) == Counter(
        (node, min(component))
        for component in (*chains, star, [""])
        for node in component
    )


def test_transitive_closure_finds_shortest_paths_in_long_cycle(spark):
    edges = [(str(n), str((n + 1) % 21)) for n in range(21)]
    expected = {
        (str(a), str(b), (b - a - 1) % 21 + 1) for a in range(21) for b in range(21)
    }
    assert bag(
        transitive_closure(literal_table(spark, edges, "a string, b string")).frame
    ) == Counter(expected)


def test_resolves_long_redirect_chains_and_returns_null_for_cycles(spark):
    redirects = (
        [(f"c{n}", f"c{n + 1}") for n in range(70)]
        + [(f"t{n}", f"t{n + 1}") for n in range(9)]
        + [("t9", "t6")]
    )
    links = [
        (pos, old, REPLACED_BY, new)
        for pos, (old, new) in enumerate(
            [*redirects, ("self", "self"), ("c0", "later")]
        )
    ]
    result_df = resolve_replaced_ids(
        literal_table(spark, links, f"pos long, {LINKS_SCHEMA}")
    )
    unresolved = [(f"t{n}", None, None) for n in range(10)] + [("self", None, None)]
    assert bag(result_df) == Counter(
        [(f"c{n}", "c70", 70 - n) for n in range(70)] + unresolved
    )


def test_exported_dictionaries_decode_exported_edges(spark, tmp_path):
    links = [
        ("b", "q", "a"),
        ("b", "q", "a"),
        ("\U0001f600", "p", "\uff21"),
        ("a", "a", "a"),
        ("", "", "b"),
    ]
    links_df = literal_table(spark, links, LINKS_SCHEMA)
    graph = export_graph(encode_graph(links_df), str(tmp_path))
    entities, predicates = (
        {index: id_ for id_, index in rows(df)}
        for df in (graph.entities, graph.predicates)
    )
    assert entities == dict(enumerate(["", "a", "b", "\uff21", "\U0001f600"]))
    assert sorted(
        (entities[s], predicates[p], entities[o]) for s, p, o in rows(graph.edges)
    ) == sorted(set(links))


def test_nearest_places_match_brute_force_across_distance_scales(spark):
    rng, positions = random.Random(5), []
    for latitude, longitude in ((48.0, 11.0), (0.0, 180.0), (89.9, 0.0), (-90.0, 45.0)):
        for jitter in (0, 3e-9, 1e-6, 1e-3, 0.3, 3):
            for _ in range(12):
                lat, lon = (
                    centre + rng.uniform(-jitter, jitter)
                    for centre in (latitude, longitude)
                )
                positions.append((max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180))
    rng.shuffle(positions)
    places = {f"p{index}": position for index, position in enumerate(positions)}

    def haversine_km(a, b):
        (phi_a, theta_a), (phi_b, theta_b) = map(math.radians, a), map(math.radians, b)
        lon_term = (
            math.cos(phi_a) * math.cos(phi_b) * math.sin((theta_b - theta_a) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(
                min(1, math.sqrt(math.sin((phi_b - phi_a) / 2) ** 2 + lon_term))
            )
        )

    place_rows = [(place, *position) for place, position in places.items()]
    actual = rows(
        find_nearest_places(
            literal_table(
                spark, place_rows, "place string, latitude double, longitude double"
            )
        )
    )
    assert sorted(place for place, _, _ in actual) == sorted(places)
    for place, neighbour, distance in actual:
        distances = {
            other: haversine_km(places[place], position)
            for other, position in places.items()
            if other != place
        }
        max_km = min(50, min(distances.values()) + 1e-6)
        assert neighbour == min(
            (other for other, km in distances.items() if km <= max_km), default=None
        )
        assert distance == pytest.approx(distances.get(neighbour), abs=1e-9)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_names_match_brute_force_across_name_lengths(spark, threshold):
    rng = random.Random(6)
    names = [
        None,
        "",
        "ab",
        "abc",
        "aaa",
        "AAAA",
        "abab",
        "baba",
        "a\nb\U0001f600c",
        "A\nB\U0001f600C!",
    ]
    for length in (5, 6, 7, 11, 20, 33, 36, 39, 44, 70, 150, 160, 400):
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé ", k=length))
        for _ in range(12):
            edit_pos = rng.randrange(length)
            num_trimmed = rng.randrange(1 + length // 4)
            names += [
                text[: length - num_trimmed],
                f"{text[:edit_pos]}x{text[edit_pos + 1 :]}",
                f"{text} county",
            ]
    lowercase_names = sorted(
        {name.lower() for name in names if name and len(name) >= 3}
    )
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in lowercase_names
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(lowercase_names, 2)
    )
    result_df = find_similar_names(
        literal_table(spark, zip(names), "name string"), threshold
    )
    assert bag(result_df) == Counter(
        pair for pair in scored_pairs if pair[2] >= threshold
    )
