"""Small input datasets, each with the expected job output, computed by hand from the job's definition.

All lines are synthetic test data, including the deliberately malformed ones.
"""

from datetime import datetime
from typing import NamedTuple

from tests.odd_graph import LABEL, NAMESPACE, RDF_TYPE
from tests.support import TITLE, line, ns
from triplemill import vocabulary as ids
from triplemill.vocabulary import DEFAULT_VOCABULARY

BORN = ids.BIRTH_DATE
DIED = ids.DEATH_DATE
START = ids.EVENT_START
END = ids.EVENT_END_DATE
ACTED, DIRECTED, _, WROTE = ids.FILM_CREDITS
A_DATE, A_YEAR = (f"^^<{DEFAULT_VOCABULARY.xsd}{name}>" for name in ("date", "gYear"))


class Example(NamedTuple):
    tables: dict[str, list[tuple]]
    expected: list[tuple]


def link_line(subject: str, predicate: str, target: str) -> str:
    return line(subject, predicate, ns(target))


def dump(*lines: str, table: str = "dump_lines") -> dict:
    """Build a dump table with lines at positions 10, 20, 30 and so on, stored in reverse order."""
    return {
        table: [(10 * number, "shard", text) for number, text in enumerate(lines, 1)][
            ::-1
        ]
    }


def rules(**lists: str) -> dict:
    entries = [
        (name, NAMESPACE + short_id)
        for name, short_ids in lists.items()
        for short_id in short_ids.split()
    ]
    return {"rule_lines": [(number, *entry) for number, entry in enumerate(entries)]}


def people_tables(*facts: tuple) -> dict:
    return {"people_facts": [(*fact, None, None)[:5] for fact in facts]}


def location_tables(*facts: tuple) -> dict:
    return {"location_facts": people_tables(*facts)["people_facts"]}


def events(*facts: tuple) -> dict:
    return {"event_facts": [(*fact, None)[:4] for fact in facts]}


def life_events(**lifespans: tuple[str, str]) -> list[tuple]:
    return [
        (date, name, predicate)
        for name, dates in lifespans.items()
        for date, predicate in zip(dates, (BORN, DIED))
    ]


def march_date(day: int | None) -> datetime | None:
    return day and datetime(2024, 3, day)


def statement(target: str) -> tuple[str, str, str]:
    return ns("a"), ns("p"), ns(target)


# Patch id, day of the edit, editor, operation and the object of the statement. Patch 2 is delivered twice.
_EDITS = [
    (5, 20, "ann", "add", "old"),
    (1, 2, "bot", "add", "old"),
    (2, 3, "bot", "delete", "old"),
    (2, 3, "bot", "delete", "old"),
    (3, 5, "ann", "add", "brief"),
    (4, 5, "bot", "delete", "brief"),
    (6, 6, "ann", "delete", "never"),
    (7, None, "ann", "add", "undated"),
    (8, 7, "ann", "ADD", "misspelt"),
    (9, 15, "ann", "add", "new"),
]
PATCHED_TABLES = dump(link_line("a", "p", "old"), link_line("a", "p", "untouched")) | {
    "dump_patches": [
        (
            patch_id,
            march_date(day),
            march_date(28),
            editor,
            op,
            link_line("a", "p", target),
        )
        for patch_id, day, editor, op, target in _EDITS
    ]
}

BUILD_EXAMPLES = {
    "clean_statements": Example(
        dump(
            link_line("a", "p", "b"),
            line("<x:s>", "p", "<x:o>"),
            line("a", "p", r'"\u0001x\r\ny\rz"@de'),
            line("a", "p", '""^^<x:t>'),
            line("a", "p", '"open'),
            "\t\t1.8",
            "no triple",
            line("a", "p", f'"{"é" * 65_537}"@'),
        ),
        [
            (10, "a", "p", "entity", "b", None, None, False),
            (20, "x:s", "p", "uri", "x:o", None, None, False),
            (30, "a", "p", "literal", "x\ny\nz", "de", None, False),
            (40, "a", "p", "literal", None, None, "x:t", False),
            (50, "a", "p", "invalid", None, None, None, False),
            (60, None, None, "bare", "1.8", None, None, False),
            (80, "a", "p", "literal", "é" * 65_536, None, None, True),
        ],
    ),
    "pass_metrics": Example(
        rules(
            exclude="people.bulk",
            people="people.",
            locations="location.",
            dates="people.born",
        )
        | dump(
            *(
                line(subject, TITLE, term)
                for subject, term in [
                    ("a", '"A"'),
                    ("a", '"B"'),
                    ("<x:s>", '"C"'),
                    ("b", "1"),
                ]
            ),
            link_line("a", "people.bulk", "b"),
            line("a", "people.born", '"1950"@fr'),
            link_line("a", "people.born", "b"),
            line("a", "people.said", '"open'),
            line("a", "people.said", f'"{"x" * 65_537}"@en'),
            line("a", "people.said", f'"{"x" * 65_537}"@de'),
            line("a", "people.said", '"' + "x" * 65_535 + r'\r\n"'),
        ),
        [
            ("names", 4, 1, 0),
            ("people", 6, 3, 1),
            ("locations", 0, 0, 0),
            ("events", 2, 1, 0),
        ],
    ),
    "named_month_from_dump": Example(
        rules(dates="on")
        | dump(
            *(
                line("a", "on", f'"{date}"@fr')
                for date in ("1986", "1986-03", "1986-03", "1986-03-31T1", "1986-04")
            ),
            *(line(subject, "on", '"1986-03-02"') for subject in "bc"),
            line("a", "other", '"1986-03-02"'),
            *(
                line(subject, TITLE, f'"{title}"')
                for subject, title in [("a", "A_a"), ("a", "Z"), ("b", ""), ("b", "B")]
            ),
        ),
        [("1986-03", "a", "on", "A a")] * 2 + [("1986-03-31T1", "a", "on", "A a")],
    ),
    "publish_next_release": Example(
        rules(
            exclude="people.bulk", people="people.", locations="location.", dates="on"
        )
        | dump(
            line("b", TITLE, '"Old"'),
            *[link_line("a", "people.knows", "c")] * 3,
            link_line("a", "people.knows", "b"),
            line("a", "on", '""'),
            link_line("a", "location.in", "c"),
        )
        | dump(
            line("b", TITLE, '"New"'),
            *(link_line("a", "people.knows", target) for target in "bc"),
            *(line("a", "on", date) for date in ('""', '"1950"')),
            link_line("a", "people.bulk", "c"),
            table="next_dump_lines",
        ),
        [
            ("people", "people.knows", 4, 2, 1, 3),
            ("locations", "location.in", 1, 0, 0, 1),
            ("events", "on", 1, 2, 1, 0),
        ],
    ),
    "export_rule_lists": Example(
        {
            "rule_lines": [
                (9, "exclude", "<x:b>"),
                (2, "exclude", "x:a"),
                (1, "exclude", " x:b\r"),
                (3, "media", "<x:A.>"),
                (4, "dates", "<x:b"),
                (5, "dates", ""),
                (6, "blank", " "),
            ]
        },
        [
            ("exclude", 1, "<x:b>"),
            ("exclude", 2, "<x:a>"),
            ("media", 1, "<x:A."),
            ("dates", 1, "x:b"),
        ],
    ),
}

PROFILE_EXAMPLES = {
    "dump_size_report": Example(
        {
            "rule_lines": [
                (1, "exclude", "p"),
                (2, "exclude", "<p>"),
                (3, "exclude", "unused"),
            ]
        }
        | dump("é\t<p>\to", "é\t<p>\to", "s\t<p>", ""),
        [
            ("excluded", "p", 2, 18, 0.5),
            ("excluded", "unused", 0, 0, 0.0),
            ("kept", None, 2, 7, 0.5),
        ]
        + [("total", None, 4, 25, 1.0)],
    ),
    "rule_hit_counts": Example(
        rules(people="a. a. a.b a_", exclude="a.b", dates="a. A.b")
        | dump(
            *(
                link_line("s", predicate, "a.b")
                for predicate in ("a.b", "a.b", "a.bc", "a.d", "ax")
            )
        ),
        [
            (name, NAMESPACE + rule, *counts)
            for name, rule, *counts in [
                ("people", "a.", 4, 3),
                ("people", "a.b", 3, 2),
                ("people", "a_", 0, 0),
                ("exclude", "a.b", 2, 1),
                ("dates", "a.", 0, 0),
                ("dates", "A.b", 0, 0),
            ]
        ],
    ),
    "predicate_profile": Example(
        dump(
            *[link_line("a", "p", "x")] * 2,
            line("a", "p", '"A"'),
            line("a", "p", '"\\x41"'),
            line("b", "p", ""),
            "a\tb",
        ),
        [("p", 5, 4, 2, 4, 3, 2, 2)],
    ),
    "language_profile": Example(
        dump(
            *(line("a", "p", f'"x"{tag}') for tag in ("@en", "@fr")),
            *(line("a", "q", f'"x"{tag}') for tag in ("@fr", "@fr", "@EN")),
            *(line("b", "p", f'"x"{tag}') for tag in ("", "@", "@fr")),
            link_line("c", "p", "x"),
        ),
        [
            ("en", 1, 1, 0),
            ("fr", 4, 2, 1),
            ("EN", 1, 1, 1),
            ("", 1, 1, 0),
            (None, 1, 1, 0),
        ],
    ),
    "discover_date_predicates": Example(
        rules(dates="p r")
        | dump(
            *(
                line("a", "p", term)
                for term in (
                    f'"1950"{A_YEAR}',
                    f'"soon"{A_DATE}',
                    f'""{A_DATE}',
                    '"1000"',
                )
            ),
            line("a", "q", f'""{A_DATE}'),
            line("a", "r", '"1950"'),
        ),
        [(ns("p"), 4, 3, "1950", "soon", True), (ns("q"), 1, 1, None, None, False)],
    ),
    "predicate_rollup": Example(
        dump(
            *(
                link_line(*fact.split(), "o")
                for fact in (
                    "a u.v.t.p",
                    "a u.v.t.p",
                    "a u.v.t.q",
                    "b u.v.T.p",
                    "c t.p",
                )
            )
        ),
        [
            (3, "u.v", "t", "p", 2, 1),
            (3, "u.v", "t", "q", 1, 1),
            (3, "u.v", "T", "p", 1, 1),
            (2, "u.v", "t", None, 3, 1),
            (2, "u.v", "T", None, 1, 1),
            (1, "u.v", None, None, 4, 2),
            (0, None, None, None, 4, 2),
        ],
    ),
    "literal_length_quantiles": Example(
        dump(
            *(line("a", "p", f'"{"😀" * size}"@fr') for size in range(11)),
            line("a", "q", r'"\n"'),
            link_line("a", "r", "b"),
        ),
        [("p", 11, 5, 9, 10, 10), ("q", 1, 2, 2, 2, 2)],
    ),
    "frequent_entities": Example(
        dump(
            *[link_line("hub", "p", "hub")] * 998,
            link_line("two", "p", "hub"),
            link_line("two", "p", "one"),
            line("one", "p", '"one"'),
        ),
        [("hub", 1997), ("two", 2)],
    ),
    "infer_type_schema": Example(
        rules(exclude=ids.OBJECT_TYPE)
        | dump(
            *(
                link_line(id_, ids.OBJECT_TYPE, type_id)
                for id_, type_id in [
                    "aT",
                    "aU",
                    "bT",
                    "xV",
                    "xW",
                    ("c", "common.topic"),
                ]
            ),
            *[link_line("a", "p", "x")] * 2,
            *(line("b", "p", term) for term in ('"x"', '"y"')),
            link_line("c", "p", "z"),
            line("<x:s>", "p", "1"),
        ),
        [
            *(
                (subject_type, "p", "entity", object_type, 1, 1, share)
                for subject_type, share in (("T", 0.5), ("U", 1.0))
                for object_type in "VW"
            ),
            ("T", "p", "literal", None, 2, 1, 0.5),
            (None, "p", "entity", None, 1, 1, None),
        ],
    ),
}

AUDIT_EXAMPLES = {
    "audit_dump_lines": Example(
        dump(
            "# x",
            " \t",
            "a\tb",
            "a\tb",
            "<s\tp\t\t.",
            "<s>\tp>\t\t.",
            '<s>\t<p>\t"\t.',
            "<s>\t<p>\t<o",
            "<s>\t<p>\t1\t.\r",
        ),
        [
            (30, "too_few_fields", "a\tb"),
            (40, "too_few_fields", "a\tb"),
            (50, "bad_subject", "<s\tp\t\t."),
            (60, "bad_predicate", "<s>\tp>\t\t."),
            (70, "bad_object", '<s>\t<p>\t"\t.'),
            (80, "bad_object", "<s>\t<p>\t<o"),
            (90, "bad_ending", "<s>\t<p>\t1\t.\r"),
        ],
    ),
    "check_vocabulary": Example(
        rules(people="a. a.", dates="a.")
        | dump(
            *(
                f"s\t{term}\to"
                for term in (ns("p"), ns("p"), ns("q"), "<x:/a#b>", "bare")
            ),
            table="next_dump_lines",
        ),
        [
            (NAMESPACE, "ok", 3, 2, 2),
            ("http://rdf.graph.example/key/", "missing", 0, 0, 0),
            ("x:/a#", "unknown", 1, 1, 0),
            ("", "unknown", 1, 1, 0),
        ],
    ),
    "dangling_references": Example(
        dump(
            link_line("a", "p", "b"),
            *[link_line("a", "p", "x")] * 2,
            link_line("c", "q", "x"),
            line("b", "<x:p>", '"y"'),
        ),
        [("x", 3, 2, 20)],
    ),
    "type_mirror_check": Example(
        dump(
            *(link_line(id_, ids.OBJECT_TYPE, "t") for id_ in "abb"),
            *(link_line("t", ids.TYPE_INSTANCE, id_) for id_ in "ac"),
            *(link_line(id_, RDF_TYPE, "t") for id_ in "ac"),
            line("d", ids.OBJECT_TYPE, '"t"'),
        ),
        [("b", "t", True, False, False), ("c", "t", False, True, True)],
    ),
    "schema_violations": Example(
        dump(
            line("p", ids.UNIQUE_PROPERTY, '"true"'),
            line("q", ids.UNIQUE_PROPERTY, '"false"'),
            *(link_line("q", ids.EXPECTED_TYPE, type_id) for type_id in "TU"),
            *(
                link_line(id_, ids.OBJECT_TYPE, type_id)
                for id_, type_id in ("xU", "xV", "yV")
            ),
            *(
                line(id_, "p", term)
                for id_, term in [("a", '"1"'), ("a", '"1"@en'), ("b", "1"), ("b", "1")]
            ),
            *(link_line("a", "q", target) for target in "xyyz"),
        ),
        [("a", "p", "multiple_values", 2), ("a", "q", "wrong_type", 1)],
    ),
    "missing_reverse_links": Example(
        dump(
            *(
                link_line(forward, ids.REVERSE_PROPERTY, reverse)
                for forward, reverse in ("pq", "pr", "ss")
            ),
            *(link_line(*fact) for fact in ("apb", "apb", "bqa", "cqd", "esf", "gsg")),
        ),
        [("b", "r", "a"), ("d", "p", "c"), ("f", "s", "e")],
    ),
    "title_conflicts": Example(
        dump(
            *(line("a", TITLE, f'"{title}"') for title in ("M", "m", "", "M")),
            *(line("b", TITLE, f'"{title}"') for title in ("A_B", "$0041 B")),
        ),
        [("a", "M", ("", "m"))],
    ),
    "ambiguous_names": Example(
        dump(
            *(
                line(id_, TITLE, f'"{name}"')
                for id_, name in zip(
                    "abcdeff", "É é_(x) É_(x)_(y) _(x) _(y) F É".split()
                )
            )
        ),
        [("a", "É", "é", 2), ("b", "é (x)", "é", 2)],
    ),
    "names_with_fallback": Example(
        dump(
            *(line(id_, LABEL, f'"label {n}"@en') for n, id_ in enumerate("bcc")),
            *(line(id_, ids.OBJECT_NAME, r'" x_\t"@en') for id_ in "ab"),
            *(
                line(id_, TITLE, f'"{title}"')
                for id_, title in [("a", "T_t"), ("b", ""), ("b", "Late"), ("e", "")]
            ),
            *(
                line(id_, ids.OBJECT_NAME, term)
                for id_ in "cd"
                for term in ('""@en', '"nom"@fr', '"plain"')
            ),
        ),
        [
            ("a", "T t", "title"),
            ("b", " x_\t", "name_en"),
            ("c", "label 1", "label_en"),
            ("d", "nom", "other"),
        ],
    ),
    "most_cited_unnamed": Example(
        rules(exclude="e")
        | dump(
            *(
                link_line(*fact)
                for fact in ("aqx", "aqx", "bpx", "aqy", "ypy", "cey", "apn", "apz")
            ),
            line("n", TITLE, '"Named"'),
            line("y", TITLE, '""'),
        ),
        [(1, "x", 2, 3, "q"), (2, "y", 2, 2, "p"), (3, "z", 1, 1, "p")],
    ),
}

LOOKUP_EXAMPLES = {
    "batch_entity_cards": Example(
        {
            "entity_lookups": [
                (1, "a", None),
                (2, "b", None),
                (3, "b", None),
                (4, "unknown", None),
                (5, None, "a"),
            ]
        }
        | people_tables(
            ("a", "p", None),
            *[("a", "q", "x", "A")] * 20,
            ("b", "p", "y"),
            (None, "p", "z"),
        )
        | location_tables(("a", "p", "é" * 61)),
        [
            (1, 1, "p", "é" * 60, None, None, 22),
            (1, 2, "p", None, None, None, 22),
            *((1, rank, "q", "x", "A", None, 22) for rank in range(3, 16)),
            *((request_id, 1, "p", "y", None, None, 1) for request_id in (2, 3)),
        ],
    ),
    "resolve_name_lookups": Example(
        {
            "entity_lookups": [
                (1, "z", " ZOË_\tlee"),
                (2, None, "Zoe Lee"),
                (3, None, "_"),
                (4, "a", None),
                (5, None, "tie"),
            ]
        }
        | people_tables(
            ("a", "p", "x", "Zoë Lee"),
            ("b", "p", "x"),
            ("c", "p", "x", " "),
            (None, "p", "x", "Zoë Lee"),
        )
        | location_tables(("e", "p", "x", "Tie"), ("d", "p", "x", "TIE"))
        | events(("1950", "b", "p", "zoë__lee")),
        [(1, "b", 2), (2, None, 0), (3, None, 0), (5, "d", 2)],
    ),
    "date_range_counts": Example(
        {
            "date_lookups": [
                (1, "1986-03", "1986-04", None),
                (2, None, None, True),
                (3, "1986", "1986", False),
                (4, "2000", "1000", False),
                (5, "1986-04", None, False),
            ]
        }
        | events(
            ("1986", "a", "p", "A"),
            *[("1986-03", "b", "p")] * 2,
            ("1986-04", "a", "p", "A"),
            (None, "a", "p", "A"),
        ),
        [
            (1, 2, "1986-03", "1986-03"),
            (2, 2, "1986", "1986-04"),
            (3, 0, None, None),
            (4, 0, None, None),
        ]
        + [(5, 1, "1986-04", "1986-04")],
    ),
}

ANALYSIS_EXAMPLES = {
    "married_couples": Example(
        people_tables(
            *(("m", ids.MARRIAGE_SPOUSE, person) for person in "bbc"),
            ("a", ids.PERSON_MARRIAGE, "m", "Ann"),
            ("b", "p", "x", "Zed"),
            ("b", "p", "y", "Bo"),
            *(
                ("m", predicate, date)
                for predicate in (ids.MARRIAGE_FROM, ids.MARRIAGE_TO)
                for date in ("1950", "later")
            ),
            ("alone", ids.MARRIAGE_SPOUSE, "a"),
        ),
        [
            ("m", *pair, "1950", "later")
            for pair in (
                ("a", "b", "Ann", "Bo"),
                ("a", "c", "Ann", None),
                ("b", "c", "Bo", None),
            )
        ],
    ),
    "place_gazetteer": Example(
        location_tables(
            *(("a", ids.GEOLOCATION, node, "Ayr") for node in "12345"),
            *(
                (node, ids.LATITUDE, value)
                for node, value in zip("1223445", "90.1 1 2 1e1 -90 -90 7".split())
            ),
            *((node, ids.LONGITUDE, "4.5") for node in "12345"),
            *(("b", ids.CONTAINED_BY, parent) for parent in ("z", "y", "z", None)),
        ),
        [("a", "Ayr", -90.0, 4.5, ()), ("b", None, None, None, ("y", "z"))],
    ),
    "chronological_timeline": Example(
        events(
            *(
                (date, "a", "p")
                for date in ("1986-01", "1986", "1986", "-0031", "1900-02-29")
            ),
            ("-0480-09-20T1", "b", "p"),
            ("1950", None, "p"),
        ),
        [
            (1, "-0480-09-20T1", "b", "p", -480, 9, 20, None),
            (2, "-0031", "a", "p", -31, None, None, None),
            (3, "1986", "a", "p", 1986, None, None, 2017),
            (4, "1986-01", "a", "p", 1986, 1, None, 0),
        ],
    ),
    "events_per_decade": Example(
        events(
            *(
                (date, "a", "p")
                for date in ("-0005", "1980", "1980", "1989-12", "soon", None)
            ),
            ("1985-01-01", None, "p"),
            ("1990", "a", "q"),
        ),
        [
            ("p", -10, 1, 1, 0, 1, 1),
            ("p", 1980, 4, 2, 1, 1, 5),
            ("p", None, 2, 0, 0, 1, None),
            ("q", 1990, 1, 1, 0, 1, 1),
        ],
    ),
    "lifespans": Example(
        events(
            *life_events(
                a=("1900", "2020"),
                b=("1909", "1910"),
                c=("1905", "1904"),
                d=("-0005", "0116"),
                e=("1900", "?"),
            ),
            ("1950", "a", BORN),
        ),
        [
            ("a", 1900, 2020, 120, True, 60.5),
            ("b", 1909, 1910, 1, True, 60.5),
            ("c", 1905, 1904, -1, False, 60.5),
            ("d", -5, 116, 121, False, None),
        ],
    ),
    "people_alive_during_events": Example(
        events(
            *life_events(
                a=("1900", "1914"),
                b=("1918", "1990"),
                c=("1917", "1915"),
                d=("1900", None),
            ),
            *zip(
                ("1914", "1916", "1918", "1916", "1900", "1910"),
                "wwwxxy",
                (START, START, END, START, END, END),
            ),
        ),
        [("w", 1914, 1918, 2), ("x", 1916, 1916, 0)],
    ),
    "date_conflicts": Example(
        events(
            *life_events(
                a=("1986-03-15", "1986"),
                b=("1950", "1949-12-31"),
                c=("1950-01", "2000"),
                d=("1950", "2000"),
            ),
            *zip(("1986", "1950-02", "2001", "soon"), "acdd", (BORN, BORN, DIED, BORN)),
        ),
        [
            ("b", "life", "ends_before_start"),
            ("c", "life", "starts_disagree"),
            ("d", "life", "ends_disagree"),
        ],
    ),
    "export_entity_documents": Example(
        people_tables(
            *(("a", "p", f"{n:03}") for n in range(201)),
            ("a", "p", None, "Ann"),
            ("b", "p", None),
            ("c", "p", "x"),
        )
        | location_tables(("a", "p", "000", "Bo"), ("a", "q", "0")),
        [
            ("a", 1, "Ann", tuple(("p", f"{n:03}") for n in range(200))),
            ("a", 2, "Ann", (("p", "200"), ("q", "0"))),
            ("c", 1, None, (("p", "x"),)),
        ],
    ),
}

UPDATE_EXAMPLES = {
    "statement_history": Example(
        PATCHED_TABLES,
        [
            (*statement("old"), 1, None, march_date(3)),
            (*statement("old"), 2, march_date(20), None),
            (*statement("brief"), 1, march_date(5), march_date(5)),
            (*statement("new"), 1, march_date(15), None),
        ],
    ),
    "graph_as_of": Example(PATCHED_TABLES, [statement("untouched"), statement("new")]),
    "editor_impact": Example(PATCHED_TABLES, [("ann", 4, 3, 1), ("bot", 3, 2, 1)]),
}

GRAPH_EXAMPLES = {
    "births_by_region": Example(
        people_tables(
            *(
                (person, ids.BIRTH_PLACE, place)
                for person, place in ("px", "px", "py", "qx", "rz")
            )
        )
        | location_tables(
            *(
                (place, ids.CONTAINED_BY, parent, place.upper())
                for place, parent in ("xz", "yz", "zw", "wz", "xv", "uv")
            )
        ),
        [
            ("x", "X", 2, 2),
            ("y", "Y", 1, 1),
            ("z", "Z", 1, 3),
            ("w", "W", 0, 3),
            ("v", None, 0, 2),
        ],
    ),
    "ancestor_counts": Example(
        people_tables(
            *(
                (child, ids.PARENTS, parent)
                for child, parent in "ab ab ac bc ss xy yx".split()
            ),
            ("d", ids.CHILDREN, "c"),
        ),
        [
            ("a", 3, 2, False),
            ("b", 2, 2, False),
            ("c", 1, 1, False),
            ("s", 0, 0, True),
            ("x", 1, 1, True),
            ("y", 1, 1, True),
        ],
    ),
    "family_trees": Example(
        people_tables(
            ("c", ids.PARENTS, "b"),
            ("c", ids.PERSON_MARRIAGE, "1"),
            ("1", ids.MARRIAGE_SPOUSE, "d"),
            ("d", ids.CHILDREN, "e"),
            ("s", ids.PERSON_MARRIAGE, "2"),
            ("n", ids.PARENTS, None),
        ),
        [*((person, "b", 4) for person in "bcde"), ("s", "s", 1)],
    ),
    "graph_components": Example(
        rules(exclude="e")
        | dump(
            *(link_line(*fact) for fact in "bpa bpa bqa cpa ces sps".split()),
            line("n", "p", '"a"'),
        ),
        [("a", 3, 3), ("s", 1, 1)],
    ),
    # With a single edge from a to b, a's score converges to the fixed point a = 0.075 + 0.425 (1 - a).
    "entity_rank": Example(
        dump(*(link_line(*fact) for fact in ("apb", "aqb", "bpb", "sps"))),
        [("a", 0.5 / 1.425, 0, 1), ("b", 0.925 / 1.425, 1, 0)],
    ),
    "degrees_of_separation": Example(
        people_tables(
            ("m.0e01", DIRECTED, "1"),
            *(
                (person, ACTED, film)
                for person, film in "b1 c1 c2 d2 d3 d4 a4 x9".split()
            ),
            ("b", WROTE, "3"),
        ),
        [
            ("m.0e01", 0, None),
            ("b", 1, "m.0e01"),
            ("c", 1, "m.0e01"),
            ("d", 2, "b"),
            ("a", 3, "d"),
        ],
    ),
    "merge_replaced_entities": Example(
        dump(
            *(link_line(old, ids.REPLACED_BY, new) for old, new in ("ab", "bc", "ll")),
            *(link_line(*fact) for fact in ("apb", "bpl", "cpl")),
            line("l", "p", '"a"'),
        ),
        [
            (ns("a"), ns(ids.REPLACED_BY), ns("b"), 10, 1, False),
            (ns("b"), ns(ids.REPLACED_BY), ns("c"), 20, 1, False),
            (ns("l"), ns(ids.REPLACED_BY), ns("l"), 30, 1, False),
            (ns("c"), ns("p"), ns("c"), 40, 1, True),
            (ns("c"), ns("p"), ns("l"), 50, 2, False),
            (ns("l"), ns("p"), '"a"', 70, 1, False),
        ],
    ),
    "match_graph_pattern": Example(
        dump(
            *(
                link_line(person, ACTED, film)
                for person, film in ("a1", "a1", "a2", "c1", "d1", "f1")
            ),
            *(link_line("d", DIRECTED, film) for film in "12"),
            *(
                link_line(person, ids.NATIONALITY, country)
                for person, country in ("aX", "cX", "dX", "fY")
            ),
            link_line("c", ids.PARENTS, "d"),
            link_line("d", ids.CHILDREN, "a"),
            *(link_line("1", "film.film.genre", genre) for genre in "gh"),
            line("1", TITLE, '"One"'),
            line("2", TITLE, '""'),
        ),
        [
            ("a", "d", "1", "X", "g", "One"),
            ("a", "d", "1", "X", "h", "One"),
            ("a", "d", "2", "X", None, None),
        ],
    ),
}

EXAMPLES = (
    BUILD_EXAMPLES
    | PROFILE_EXAMPLES
    | AUDIT_EXAMPLES
    | LOOKUP_EXAMPLES
    | ANALYSIS_EXAMPLES
    | UPDATE_EXAMPLES
    | GRAPH_EXAMPLES
)
