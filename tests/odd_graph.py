"""Generate a small dataset covering the edge cases that the input tables allow.

All data is synthetic, including the deliberately corrupted lines and escape sequences. Values are sampled from
small pools so that duplicates, ties, conflicts and cycles are common, and one hot key gets a third of the rows.
"""

import json
import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TITLE, line, ns
from triplemill import vocabulary as ids
from triplemill.jobs.catalog import TABLES
from triplemill.vocabulary import DEFAULT_VOCABULARY, bracketed

NAMESPACE = DEFAULT_VOCABULARY.namespace
LABEL = bracketed(DEFAULT_VOCABULARY.label)
RDF_TYPE = bracketed(DEFAULT_VOCABULARY.rdf_type)

ENTITIES = [
    "m.0a00",
    "m.0a01",
    "m.0a011",
    "m.é",
    "m.\U0001f600",
    "m.\uff21",
    "",
    *(f"m.0b{n}" for n in range(60)),
]
TYPES = ["people.person", "location.location", "film.film", "common.topic"]
NAMES = [
    "Ann Lee",
    "ann_lee",
    " Ann \t Lee ",
    "Ann Lee (writer)",
    "Zoë",
    "Zoe\u0308",
    "\U0001f600 Bo",
    "",
    "_",
    "Bo",
    "Bartholomew Quill",
    "Bartholomew Quills",
    "bartholomew quill.",
    "aaa",
    "aaaa",
    "abab",
    "baba",
]
TEXTS = [
    *NAMES[:2],
    "",
    "m.0a01",
    "Ann_Lee_$0028poet$0029",
    "_(only)",
    "A_(b)_(c)",
    "$005F$D83D$DE00$D83D$12$",
    r"say \"hi\",\r\nbye\r",
    r"a\\nb\b\u0001",
    r"\uD83D\uDE00\U0001F600\uDE00",
    r"\u12\U1\U00110000",
    r"\u00240041",
    "raw\rreturn\u2028",
    "ends with \\",
    'a "quoted" word',
    "é" * 2001,
    ns("m.0a01"),
]
DATES = [
    "1986",
    "1986-03",
    "1986-03-15",
    "1986-03-31T23:59:59",
    "1986-04",
    "1950-02-30",
    "1900-02-29",
    "2000-02-29",
    "0000-02-29",
    "-0005",
    "-0480-09",
    "-0031",
    "1905",
    "1911-11",
    "1960",
    "9999",
    "",
    "c. 1900",
    "1986\n",
    "1986-13",
]
ANNOTATIONS = [
    "",
    "",
    "@en",
    "@en",
    "@en-GB",
    "@EN",
    "@fr",
    "@",
    "^^",
    f"^^<{DEFAULT_VOCABULARY.xsd}date>",
    " @en",
]
MALFORMED_TERMS = [
    "",
    '"',
    '"open',
    "<",
    "<m.0a01>",
    "m.0a01",
    "1.8",
    f"<{NAMESPACE}",
    f"<{NAMESPACE}m.0a01",
    "#x",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_edge_case_graph(data_dir: Path, seed: int) -> str:
    """Generate every input table, write it to the data directory, and return the directory path."""
    rng = _RandomDataGenerator(seed)
    lines = [*_generate_schema_lines(), *(rng.dump_line() for _ in range(3100))]
    lines.append(
        line("m.0b1", "people.person.quotations", '"' + "x" * 65_535 + r'\r\ny"@en')
    )
    positions = sorted(rng.sample(range(-(2**61), 2**61), len(lines) // 2))
    positions += range(2**62, 2**62 + len(lines) - len(positions))
    tables = {
        "dump_lines": [
            (pos, f"shard-{n // 500}", text)
            for n, (pos, text) in enumerate(zip(positions, lines))
        ],
        "rule_lines": [(n, *rule) for n, rule in enumerate(_generate_rule_lines())],
        "name_file_lines": list(
            enumerate(["{", *(rng.name_entry() for _ in range(80)), '"cut":"off', "}"])
        ),
        "dump_patches": rng.with_repeats([rng.patch(n, lines) for n in range(900)]),
        "people_facts": rng.with_repeats(
            [rng.named(*rng.person_fact()) for _ in range(900)]
        ),
        "location_facts": rng.with_repeats(
            [rng.named(*fact) for fact in rng.place_facts()]
        ),
        "event_facts": rng.with_repeats([rng.event() for _ in range(400)]),
        "entity_lookups": [
            (n, rng.or_null(rng.person()), rng.or_null(rng.choice(NAMES)))
            for n in range(60)
        ],
        "date_lookups": [
            (
                n,
                *(rng.choice([None, *DATES]) for _ in range(2)),
                rng.choice([True, False, None]),
            )
            for n in range(150)
        ],
    }
    next_lines = [text if rng.random() < 0.9 else rng.dump_line() for text in lines]
    tables["next_dump_lines"] = [
        (pos, "shard", text) for pos, text in enumerate(next_lines[::-1])
    ]
    for table in tables.values():
        rng.shuffle(table)
    return write_tables(data_dir, tables)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every catalog table as Parquet and return the directory path. Tables not provided are written empty."""
    for name, (ddl, _) in TABLES.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            data_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(data_dir)


def _generate_rule_lines() -> Iterator[tuple[str, str]]:
    yield from (
        ("exclude", text)
        for text in (
            ns(ids.OBJECT_TYPE) + "\r",
            RDF_TYPE,
            RDF_TYPE,
            ns("unused"),
            " ",
            "<>",
        )
    )
    yield from (
        ("people", f"\t<{NAMESPACE}{prefix}")
        for prefix in ("people.", "people.person.", "film.actor.")
    )
    yield from (
        ("locations", f"{NAMESPACE}{prefix}") for prefix in ("location.", "loc_tion.")
    )
    yield from (
        ("dates", NAMESPACE + predicate)
        for predicate in (ids.BIRTH_DATE, ids.EVENT_START, ids.EVENT_START)
    )
    yield from (
        ("media", text)
        for text in (f"<{NAMESPACE}film.", "<http://vocab.example/", LABEL)
    )
    yield from (("skim", text) for text in (TITLE, DEFAULT_VOCABULARY.rdf_type, ""))


def _generate_schema_lines() -> Iterator[str]:
    yield line(ids.BIRTH_PLACE, ids.UNIQUE_PROPERTY, '"true"')
    yield line(ids.BIRTH_DATE, ids.UNIQUE_PROPERTY, '"true"@en')
    yield line(ids.PARENTS, ids.UNIQUE_PROPERTY, "true")
    yield line(ids.BIRTH_PLACE, ids.EXPECTED_TYPE, ns("location.citytown"))
    yield line(ids.BIRTH_PLACE, ids.EXPECTED_TYPE, ns("location.location"))
    yield line(ids.PARENTS, ids.EXPECTED_TYPE, ns("people.person"))
    yield line(ids.PARENTS, ids.REVERSE_PROPERTY, ns(ids.CHILDREN))
    yield line(ids.PARENTS, ids.REVERSE_PROPERTY, ns("people.person.heirs"))
    yield line("film.actors.rival", ids.REVERSE_PROPERTY, ns("film.actors.rival"))


class _RandomDataGenerator(random.Random):
    def skewed(self, pool: Sequence):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def or_null(self, value):
        return None if self.random() < 0.07 else value

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8) + rows[:1] * 30

    def literal(self, texts: Sequence[str]) -> str:
        return (
            '"' + self.choice(texts).replace("\n", "") + '"' + self.choice(ANNOTATIONS)
        )

    def dump_line(self) -> str:
        subject = ns(self.skewed(ENTITIES))
        entity = ns(self.skewed([*ENTITIES[1:], "m.gone", "m.lost"]))
        type_term = ns(self.choice(TYPES))
        text = self.literal(TEXTS)
        date = self.literal(DATES)
        link_predicates = (
            ids.BIRTH_PLACE,
            ids.PARENTS,
            ids.CHILDREN,
            ids.CONTAINED_BY,
            "film.actor.film",
            "film.actors.rival",
        )
        text_predicates = (
            "people.person.quotations",
            "location.location.motto",
            "People.person.x",
            "nodots",
            "a.b.c.d",
            "..",
        )
        terms = list(
            self.choice(
                [
                    *(
                        (subject, ns(predicate), entity)
                        for predicate in self.sample(link_predicates, 3)
                    ),
                    (
                        subject,
                        ns(
                            self.choice(
                                [
                                    ids.REPLACED_BY,
                                    "event.disaster.type_of_disaster",
                                    "x.y",
                                ]
                            )
                        ),
                        entity,
                    ),
                    (subject, ns(self.choice(text_predicates)), text),
                    (
                        subject,
                        self.choice([TITLE, TITLE, LABEL, ns(ids.OBJECT_NAME)]),
                        text,
                    ),
                    (
                        subject,
                        ns(
                            self.choice(
                                [
                                    ids.BIRTH_DATE,
                                    ids.EVENT_START,
                                    f"{ids.EVENT_START}_note",
                                ]
                            )
                        ),
                        date,
                    ),
                    (subject, self.choice([ns(ids.OBJECT_TYPE), RDF_TYPE]), type_term),
                    (type_term, ns(ids.TYPE_INSTANCE), subject),
                    (
                        ns(f"m.i{self.randrange(700)}"),
                        ns("x.island"),
                        ns(f"m.i{self.randrange(700)}"),
                    ),
                ]
            )
        )
        if self.random() < 0.15:
            terms[self.choice([0, 1, 2, 2, 2])] = self.choice(MALFORMED_TERMS)
        base_line = "\t".join([*terms, "."])
        corrupted = [
            "",
            " \t\v\t\f",
            "# note",
            f"#{base_line}",
            f" {base_line}",
            f"{base_line}\r",
            f"{base_line}\tmore",
            base_line[:-2],
        ]
        corrupted += [
            base_line.replace("\t", "   "),
            base_line[: self.randrange(len(base_line))],
        ]
        return self.choice(corrupted) if self.random() < 0.12 else base_line

    def name_entry(self) -> str:
        key = self.choice([self.choice(ENTITIES), self.person()])
        name = self.choice([*NAMES, 'a":"b",{', "back\\slash"])
        return f"{json.dumps(key)}:{json.dumps(name, ensure_ascii=self.random() < 0.5)}{self.choice(',, ').strip()}"

    def patch(self, patch_id: int, lines: Sequence[str]) -> tuple:
        changed_at = datetime(2024, 3, 10) + timedelta(minutes=20 * self.randrange(15))
        received_at = changed_at + timedelta(minutes=self.choice([1, 60, 61, 5000]))
        new_title_line = line(
            self.choice([*ENTITIES, "m.gone"]), TITLE, self.literal(TEXTS)
        )
        title_lines = [text for text in lines if TITLE in text]
        text = self.skewed(
            [
                lines[0],
                self.choice(lines),
                self.choice(title_lines),
                self.dump_line(),
                new_title_line,
            ]
        )
        op = self.choice(["add"] * 5 + ["delete"] * 5 + ["ADD", None])
        return (
            patch_id,
            self.or_null(changed_at),
            received_at,
            self.or_null(self.skewed("abcde")),
            op,
            self.or_null(text),
        )

    def person(self) -> str:
        return self.skewed(
            [
                "m.0e01",
                "",
                "m.\uff21",
                "m.\U0001f600",
                *(f"m.p{n:x}" for n in range(60)),
            ]
        )

    def place(self) -> str:
        return self.skewed(["m.0e02", *(f"m.l{n:x}" for n in range(50))])

    def named(self, subject: str, predicate: str, value: str) -> tuple:
        names = (self.choice([None, None, *NAMES]) for _ in range(2))
        return self.or_null(subject), predicate, self.or_null(value), *names

    def person_fact(self) -> tuple:
        marriage = f"m.w{self.skewed(range(30))}"
        film = f"m.f{self.skewed(range(45))}"
        spouse = self.person()
        relatives = (f"m.p{self.randrange(160):x}" for _ in range(2))
        return self.choice(
            [
                (self.person(), self.choice(ids.FILM_CREDITS), film),
                (
                    self.person(),
                    self.choice([ids.BIRTH_DATE, ids.DEATH_DATE]),
                    self.choice(DATES),
                ),
                (
                    self.person(),
                    self.choice([ids.BIRTH_PLACE, ids.BIRTH_PLACE, ids.DEATH_PLACE]),
                    self.place(),
                ),
                (
                    self.person(),
                    self.choice([ids.NATIONALITY, ids.PROFESSION, ids.GENDER]),
                    self.skewed("abcdefgh"),
                ),
                (
                    "m.0e01",
                    "people.person.quotations",
                    "long\n" * 12 + str(self.random()),
                ),
                (
                    next(relatives),
                    self.choice([ids.PARENTS, ids.CHILDREN]),
                    next(relatives),
                ),
                self.choice(
                    [
                        (spouse, ids.PERSON_MARRIAGE, marriage),
                        (marriage, ids.MARRIAGE_SPOUSE, spouse),
                    ]
                ),
                (
                    marriage,
                    self.choice([ids.MARRIAGE_FROM, ids.MARRIAGE_TO]),
                    self.choice(DATES),
                ),
            ]
        )

    def place_facts(self) -> Iterator[tuple]:
        latitudes = [
            "10",
            "10.0",
            "10.2",
            "10.000001",
            "10.7",
            "90",
            "89.9",
            "-0",
            "0",
            "90.1",
            "NaN",
            "1e1",
        ]
        longitudes = ["180", "-180", "179.9", "-179.8", "0", "0.3", "181", "+5"]
        for node in (f"m.g{n}" for n in range(90)):
            yield self.choice([self.place(), f"m.spot{node}"]), ids.GEOLOCATION, node
            for predicate, pool in (
                (ids.LATITUDE, latitudes),
                (ids.LONGITUDE, longitudes),
            ):
                yield from (
                    (node, predicate, self.skewed(pool))
                    for _ in range(self.choice([1] * 9 + [2]))
                )
        for _ in range(70):
            child, parent = f"m.l{self.randrange(50):x}", self.place()
            yield self.choice(
                [(child, ids.CONTAINED_BY, parent)] * 2
                + [(parent, ids.CONTAINS, child)]
            )
        yield from (
            ("m.0e02", ids.CONTAINED_BY, parent)
            for parent in ("m.0e02", "m.l1", "m.unknown")
        )

    def event(self) -> tuple:
        predicate = self.choice(
            [ids.BIRTH_DATE, ids.DEATH_DATE, ids.EVENT_START, ids.EVENT_END_DATE]
        )
        return (
            self.or_null(self.skewed(DATES)),
            self.or_null(self.person()),
            predicate,
            self.choice([None, *NAMES[:3]]),
        )
