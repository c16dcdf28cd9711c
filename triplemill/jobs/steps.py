"""Individual build steps, each run over the whole dump, for debugging where a value was changed or dropped.

Results with one row per dump line keep ``pos`` as a join key, so that the outputs of two steps can be compared.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triplemill.jobs.catalog import Catalog
from triplemill.operators import cleaning, names, triples
from triplemill.operators.cleaning import ENGLISH, MAX_LITERAL_CHARS
from triplemill.plans.stage import staged
from triplemill.scale.pinning import pin

_STATEMENT_COLUMNS = ("pos", "subject", "predicate", "object")


def parse_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines into triples, dropping lines with fewer than three fields."""
    return Catalog(spark, data_dir).triples


def exclude_predicates(
    spark: SparkSession, data_dir: str, rule_list: str = "exclude"
) -> DataFrame:
    """Keep the lines, including malformed ones, whose predicate is not in ``rule_list``."""
    data = Catalog(spark, data_dir)
    return triples.exclude_lines(data.lines, data.rules[rule_list])


def include_predicates(
    spark: SparkSession, data_dir: str, rule_list: str = "dates"
) -> DataFrame:
    """Keep the triples whose predicate is in ``rule_list``."""
    data = Catalog(spark, data_dir)
    return triples.include_predicates(data.triples, data.rules[rule_list])


def select_prefixes(
    spark: SparkSession, data_dir: str, rule_list: str = "people"
) -> DataFrame:
    """Keep the triples whose predicate starts with a prefix in ``rule_list``."""
    data = Catalog(spark, data_dir)
    return triples.filter_by_prefixes(data.triples, data.rules[rule_list])


def shorten_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert subjects and predicates to their short ids."""
    return _load_statements(Catalog(spark, data_dir)).select(
        "pos", "subject", "predicate"
    )


def classify_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's kind, raw (still escaped) value, entity id and language."""
    return _load_statements(Catalog(spark, data_dir)).select(
        "pos", "object_kind", "object", "object_id", "lang"
    )


def valid_objects(
    spark: SparkSession, data_dir: str, literals_only: bool = False
) -> DataFrame:
    """Drop statements with an unterminated literal."""
    return cleaning.valid_objects(
        _load_statements(Catalog(spark, data_dir)), literals_only
    ).select("pos", "o")


def filter_language(
    spark: SparkSession, data_dir: str, language: str = ENGLISH
) -> DataFrame:
    """Drop literals tagged with a language other than ``language``."""
    return cleaning.filter_language(
        _load_statements(Catalog(spark, data_dir)), language
    ).select("pos", "o", "lang")


def decode_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the escape sequences in every literal."""
    return cleaning.decode_literals(_load_literals(spark, data_dir)).select(
        "pos", "object"
    )


def normalize_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every literal and normalize its line endings to LF."""
    return cleaning.normalize_newlines(
        cleaning.decode_literals(_load_literals(spark, data_dir))
    ).select("pos", "object")


def truncate_literals(
    spark: SparkSession, data_dir: str, max_chars: int = MAX_LITERAL_CHARS
) -> DataFrame:
    """Clean every literal and flag those truncated to ``max_chars``."""
    return cleaning.clean_literals(_load_literals(spark, data_dir), max_chars).select(
        "pos", "object", "truncated"
    )


def extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dates as raw text from the literals of the ``dates`` predicates."""
    data = Catalog(spark, data_dir)
    date_statements = triples.include_predicates(
        _load_statements(data), data.rules["dates"]
    )
    return cleaning.extract_dates(date_statements).select(
        "pos", "date", "subject", "predicate"
    )


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty ids and values with null."""
    return cleaning.empty_to_null(
        _load_statements(Catalog(spark, data_dir)).select(*_STATEMENT_COLUMNS)
    )


def first_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each entity's first title, without decoding the key."""
    data = Catalog(spark, data_dir)
    return names.select_first_titles(names.select_titles(data.triples, data.vocabulary))


def decode_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every title key into a readable name."""
    data = Catalog(spark, data_dir)
    return names.decode_titles(
        names.select_titles(data.triples, data.vocabulary)
    ).select("pos", "id", "name")


def join_subject_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name of every statement's subject."""
    return _named(
        Catalog(spark, data_dir), names.join_subject_names, "subject", "subject_name"
    )


def join_object_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name of every statement's object, where the object is an entity."""
    return _named(
        Catalog(spark, data_dir), names.join_object_names, "object_id", "object_name"
    )


def _named(
    data: Catalog,
    join_fn: Callable[[names.Statements, DataFrame], DataFrame],
    *columns: str
) -> DataFrame:
    statements = _load_statements(data).selectExpr(
        "0 AS target", "pos", "subject", "object_id"
    )
    with staged(
        statements, names.build_names(data.triples, data.vocabulary)
    ) as staging:
        return pin(
            join_fn(staging.statements, staging.names).select("pos", *columns)
        ).frame


def _load_statements(data: Catalog) -> DataFrame:
    return cleaning.classify_objects(
        cleaning.shorten_ids(data.triples, data.vocabulary), data.vocabulary
    )


def _load_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_objects(
        _load_statements(Catalog(spark, data_dir)), literals_only=True
    )
