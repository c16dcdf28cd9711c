"""Detect duplicate person records with a Fellegi-Sunter model trained on known merges.

Exact duplicates are paired directly and collapsed into one record. Records are then blocked on every pair of
blocking attributes and on the full name. The model is trained to distinguish merges from baseline within-block pairs.
:mod:`triplemill.learning.blocking` then finds each record's best match across its blocks, regardless of block size.
"""

import logging
import math
from collections import Counter
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    avg,
    bitwise_not,
    bool_or,
    col,
    count,
    desc,
    exp,
    explode,
    getbit,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    shiftright,
    size,
    stack,
    struct,
    substring_index,
    when,
    xxhash64,
)

from triplemill import vocabulary as ids
from triplemill.functions import terms
from triplemill.functions.text import fold_name, null_if_empty, without_qualifier
from triplemill.learning.blocking import (
    SMALL_CELL_SIZE,
    generate_candidate_pairs,
    sample_baseline_pairs,
)
from triplemill.learning.holdout import PredictionResult, is_held_out
from triplemill.learning.typos import (
    find_fuzzy_matches,
    is_fuzzy_match,
    char_bitmask,
    passes_bitmask_filter,
)
from triplemill.operators.cleaning import classify_objects
from triplemill.operators.names import names_with_fallback
from triplemill.operators.triples import extract_links, predicate_in, predicate_under
from triplemill.scale.frames import counted, union_all, with_column_evaluated_once
from triplemill.scale.joins import balanced_join, tiled_join
from triplemill.scale.ordering import add_row_numbers
from triplemill.scale.pinning import Pinned, pin
from triplemill.session import overriding
from triplemill.vocabulary import DEFAULT_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)

_ATTRIBUTE_PREDICATES = {
    "born": ids.BIRTH_DATE,
    "died": ids.DEATH_DATE,
    "birth_place": ids.BIRTH_PLACE,
    "death_place": ids.DEATH_PLACE,
    "nationality": ids.NATIONALITY,
    "gender": ids.GENDER,
    "profession": ids.PROFESSION,
}
_BLOCKING_ATTRIBUTES = (
    "given_name",
    "family_name",
    "born",
    "died",
    "birth_place",
    "nationality",
)
_NAME_ATTRIBUTES = ("name", "given_name", "family_name")
_DATE_ATTRIBUTES = ("born", "died")
_ATTRIBUTES = (*_NAME_ATTRIBUTES, *_ATTRIBUTE_PREDICATES)

# Year, year-month and year-month-day prefixes. Each matches only if the date is more precise than the prefix.
_DATE_PREFIX_PATTERNS = (
    r"^-?[0-9]+(?=-)",
    r"^-?[0-9]+-[0-9]+(?=-)",
    r"^-?[0-9]+-[0-9]+-[0-9]+(?=T)",
)

# Attribute comparison outcomes and their pseudo-counts among merged pairs.
# These priors keep the model stable when there are only a few known merges to train on.
_MATCH_PRIOR_COUNTS = {"same": 3.0, "close": 0.5, "unknown": 1.4, "different": 0.1}

# Whole-stage codegen fuses the record comparison with its join into a method too large for the JVM to JIT-compile.
# With this limit, Spark falls back to generating smaller methods for that stage.
_HUGE_METHOD_LIMIT_CONF = ("spark.sql.codegen.hugeMethodLimit", "8000")


def match_duplicate_people(
    triples: DataFrame,
    min_score: float = 0.05,
    max_share: float = 0.2,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    small_cell: int = SMALL_CELL_SIZE,
) -> PredictionResult:
    """Return ``(id, match_id, score)`` for each person's most likely duplicate that scores at least ``min_score``.

    People in a training merge are known to have a duplicate, so the threshold does not apply to them.
    The result is a manual review queue, limited to the top-scoring matches for at most ``max_share`` of all people.
    Ties are broken by the smallest id. ``small_cell`` is the largest cell that is compared exhaustively rather than
    sub-blocked; it has no effect on the result.
    """
    predicates = [
        vocabulary.namespace + name
        for name in (ids.OBJECT_NAME, ids.REPLACED_BY, *_ATTRIBUTE_PREDICATES.values())
    ]
    is_person_predicate = predicate_under([vocabulary.namespace + ids.PERSON_PREFIX])
    relevant_triples = pin(
        triples.where(
            is_person_predicate
            | predicate_in([vocabulary.title, vocabulary.label, *predicates])
        )
    ).frame
    people = _build_records(relevant_triples, is_person_predicate, vocabulary)
    merges = _get_known_merges(relevant_triples, people, vocabulary)

    records, members, exact_duplicates = _build_blocks(people)
    training_pairs = _attach_records(merges.where(~is_held_out("id")), people)
    known_ids = pin(training_pairs.select("id", lit(True).alias("known")).distinct())

    # Embed the flag in the record struct so pairs can be filtered in the join task that produces them.
    flagged = balanced_join(records.frame, known_ids, "id", "left")
    flagged_records = pin(
        flagged.select(
            "id", col("record").withField("known", col("known")).alias("record")
        )
    )
    candidate_pairs = generate_candidate_pairs(
        flagged_records, members, _build_blocking_keys, small_cell
    ).withColumn("known", col("record.known"))
    direct_pairs = union_all(
        [
            balanced_join(exact_duplicates, known_ids, "id", "left"),
            training_pairs.withColumn("known", lit(True)),
        ]
    )
    with overriding(triples.sparkSession, *_HUGE_METHOD_LIMIT_CONF):
        score = _fit_match_scorer(
            sample_baseline_pairs(records, members).union(exact_duplicates),
            training_pairs,
        )
        columns = "id", "match_id", score.alias("score"), "known"
        # Filters are not pushed down past the row count, so each score is evaluated only once.
        scored, comparisons = counted(
            candidate_pairs.select(*columns).union(direct_pairs.select(*columns))
        )
        matches = pin(_select_best_matches(scored, min_score))
    log.info("compared %d pairs of %d people", comparisons.get["rows"], people.rows)
    max_matches = math.ceil(people.rows * max_share - 1e-9)
    if matches.rows > max_matches:
        ranked = add_row_numbers(matches.frame, [desc("score"), "id"], "rank")
        matches = pin(ranked.where(col("rank") <= max_matches).drop("rank"))

    evaluated = balanced_join(
        merges.where(is_held_out("id")), matches, ["id", "match_id"], "left"
    )
    recall = avg(col("score").isNotNull().cast("int"))
    return PredictionResult(
        matches.frame,
        evaluated.agg(count("*").alias("held_out"), recall.alias("recall"))
        .first()
        .asDict(),
    )


def _select_best_matches(scored: DataFrame, min_score: float) -> DataFrame:
    """Return each person's best match. Nearly all pairs are below the threshold and are dropped before the sort."""
    return (
        scored.where((col("score") >= min_score) | col("known"))
        .groupBy("id")
        .agg(
            min_by("match_id", struct(-col("score"), "match_id")).alias("match_id"),
            F.max("score").alias("score"),
        )
    )


def _build_records(
    triples: DataFrame, is_person_predicate: Column, vocabulary: Vocabulary
) -> Pinned:
    """Return ``(id, record)`` per person, with one value per attribute and a character bitmask per name field."""
    attribute_aggs = (
        F.min(
            when(col("p") == vocabulary.term(predicate), null_if_empty("object"))
        ).alias(name)
        for name, predicate in _ATTRIBUTE_PREDICATES.items()
    )
    is_relevant = is_person_predicate | col("p").isin(
        *map(vocabulary.term, _ATTRIBUTE_PREDICATES.values())
    )
    facts = (
        classify_objects(
            triples.where(is_relevant & terms.in_namespace("s", vocabulary)), vocabulary
        )
        .groupBy(terms.local_id("s", vocabulary).alias("id"))
        .agg(bool_or(is_person_predicate).alias("is_person"), *attribute_aggs)
    )
    with_names = facts.where("is_person").join(
        names_with_fallback(triples, vocabulary), "id", "left"
    )
    normalized_name = regexp_replace(
        fold_name(without_qualifier("name")), r",? (i{2,3}|iv|[js]r\.?)\z", ""
    )
    name_parts = {
        "given_name": substring_index("name", " ", 1),
        "family_name": substring_index("name", " ", -1),
    }
    normalized = with_column_evaluated_once(
        with_names, "name", normalized_name
    ).withColumns(name_parts)
    bitmasks = (
        char_bitmask(col(name)).alias(f"{name}_letters") for name in _NAME_ATTRIBUTES
    )
    return pin(normalized.select("id", struct(*_ATTRIBUTES, *bitmasks).alias("record")))


def _get_known_merges(
    triples: DataFrame, people: Pinned, vocabulary: Vocabulary
) -> DataFrame:
    links = extract_links(
        triples.where(col("p") == vocabulary.term(ids.REPLACED_BY)), vocabulary
    )
    merges = (
        links.where(col("subject") != col("object"))
        .select("subject", "object")
        .toDF("id", "match_id")
    )
    for id_column in merges.columns:
        merges = balanced_join(
            merges,
            people.view(people.frame.select(col("id").alias(id_column))),
            id_column,
            "left_semi",
        )
    return pin(merges.select("id", "match_id").distinct()).frame


def _build_blocks(people: Pinned) -> tuple[Pinned, Pinned, DataFrame]:
    """Return deduplicated records (keeping the smallest id), their block memberships and exact-duplicate pairs."""
    null_mask = sum(
        col("record")[name].isNull().cast("int") * (1 << bit)
        for bit, name in enumerate(_ATTRIBUTES)
    )
    deduplicated = people.frame.groupBy("record").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    records = pin(deduplicated.withColumn("lacking", null_mask))
    masks = F.filter(
        lit(_block_masks()), lambda mask: mask.bitwiseAND(col("lacking")) == 0
    )

    duplicated_records = records.frame.where(
        (col("copies") > 1) & (size(masks) > 0)
    ).selectExpr("record", "id AS match_id")
    exact_duplicates = balanced_join(people.frame, duplicated_records, "record").where(
        "id <> match_id"
    )

    mask = col("mask")
    key_values = (
        when(getbit(mask, lit(bit)) == 1, col("record")[name])
        for bit, name in enumerate(_ATTRIBUTES)
    )
    membership_cols = (
        xxhash64(mask, *key_values).alias("block"),
        "lacking",
        bitwise_not(mask).alias("free"),
    )
    return (
        records.view(records.frame.select("id", "record")),
        pin(
            records.frame.withColumn("mask", explode(masks)).select(
                "id", *membership_cols
            )
        ),
        _symmetrize_pairs(exact_duplicates.withColumn("match_record", col("record"))),
    )


def _block_masks() -> list[int]:
    """Return a bitmask of the key attributes for each blocking rule, with bits in ``_ATTRIBUTES`` order."""
    blocking_rules = [*combinations(_BLOCKING_ATTRIBUTES, 2), ("name",)]
    return [
        sum(1 << _ATTRIBUTES.index(name) for name in rule) for rule in blocking_rules
    ]


def _build_blocking_keys(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each record's index keys, and probe keys covering all exact and fuzzy matches of its values."""

    def unpivot(attributes: tuple[str, ...]) -> DataFrame:
        stack_args = [
            arg
            for name in attributes
            for arg in (lit(_ATTRIBUTES.index(name)), col("record")[name])
        ]
        return records.select(
            "id", stack(lit(len(attributes)), *stack_args).alias("kind", "text")
        ).dropna()

    def hash_keys(df: DataFrame, relation: str, value_col: str) -> DataFrame:
        return df.select(
            "id",
            col("kind").alias("attribute"),
            xxhash64(lit(relation), value_col).alias("key"),
        )

    exact_keys = hash_keys(unpivot(_ATTRIBUTES), "is", "text")
    names = unpivot(_NAME_ATTRIBUTES)
    date_prefixes = unpivot(_DATE_ATTRIBUTES).withColumn(
        "period", explode(_date_prefixes(col("text")))
    )
    fuzzy_names = tiled_join(
        names, find_fuzzy_matches(names.drop("id")), ["kind", "text"]
    )
    finer_date_keys = hash_keys(unpivot(_DATE_ATTRIBUTES), "within", "text")
    return (
        exact_keys.union(hash_keys(date_prefixes, "within", "period")),
        exact_keys.union(hash_keys(fuzzy_names, "is", "other"))
        .union(hash_keys(date_prefixes, "is", "period"))
        .union(finer_date_keys),
    )


def _date_prefixes(date: Column) -> Column:
    return array_remove(
        array(*(regexp_extract(date, pattern, 0) for pattern in _DATE_PREFIX_PATTERNS)),
        "",
    )


def _attach_records(pairs: DataFrame, people: Pinned) -> DataFrame:
    with_record = balanced_join(pairs, people, "id")
    return _symmetrize_pairs(
        balanced_join(
            with_record,
            people.renamed("match_id", "match_record"),
            "match_id",
            profile=pairs,
        )
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    left_cols = ("id", "record")
    right_cols = ("match_id", "match_record")
    return pairs.select(
        stack(lit(2), *left_cols, *right_cols, *right_cols, *left_cols).alias(
            *left_cols, *right_cols
        )
    )


def _select_by_comparison(attribute: str, outcome_values: dict[str, float]) -> Column:
    """Compare a pair's records on ``attribute`` and return the corresponding entry of ``outcome_values``."""
    left = col("record")[attribute]
    right = col("match_record")[attribute]
    result = when(left.isNull() | right.isNull(), outcome_values["unknown"]).when(
        left == right, outcome_values["same"]
    )
    if attribute in _NAME_ATTRIBUTES:
        bitmasks = (
            col(side)[f"{attribute}_letters"] for side in ("record", "match_record")
        )
        result = result.when(
            passes_bitmask_filter(*bitmasks) & is_fuzzy_match(left, right),
            outcome_values["close"],
        )
    elif attribute in _DATE_ATTRIBUTES:
        for fine, coarse in ((left, right), (right, left)):
            result = result.when(
                fine.startswith(coarse) & array_contains(_date_prefixes(fine), coarse),
                outcome_values["close"],
            )
    return result.otherwise(outcome_values["different"])


def _fit_match_scorer(baseline_pairs: DataFrame, merges: DataFrame) -> Column:
    """Build a score expression from outcome counts in merged and other pairs. Only a few dozen counts are collected."""
    # Pack each pair's comparison vector into one integer for the shuffle, using two bits per attribute.
    outcome_names = list(_MATCH_PRIOR_COUNTS)
    packed_outcomes = sum(
        _select_by_comparison(
            name,
            {
                outcome: code << 2 * attr_idx
                for code, outcome in enumerate(outcome_names)
            },
        )
        for attr_idx, name in enumerate(_ATTRIBUTES)
    )
    codes = array(
        *(
            shiftright("outcomes", 2 * attr_idx).bitwiseAND(3)
            for attr_idx in range(len(_ATTRIBUTES))
        )
    )
    labelled = baseline_pairs.withColumn("merged", lit(False)).union(
        merges.withColumn("merged", lit(True))
    )
    pairs = labelled.groupBy("id", "match_id", packed_outcomes.alias("outcomes")).agg(
        bool_or("merged").alias("merged")
    )
    patterns = (
        pairs.groupBy("merged", "outcomes")
        .count()
        .select("merged", "count", posexplode(codes))
    )
    count_rows = patterns.groupBy("merged", "pos", "col").agg(F.sum("count")).collect()
    counts = Counter(
        {
            (is_merged, attr_idx, outcome_names[code]): n
            for is_merged, attr_idx, code, n in count_rows
        }
    )
    match_total = sum(
        counts[True, 0, outcome] + prior
        for outcome, prior in _MATCH_PRIOR_COUNTS.items()
    )
    non_match_total = sum(
        counts[False, 0, outcome] + 1 for outcome in _MATCH_PRIOR_COUNTS
    )

    def compute_match_weight(attr_idx: int, *outcomes: str) -> float:
        m_probability = (
            sum(
                counts[True, attr_idx, outcome] + _MATCH_PRIOR_COUNTS[outcome]
                for outcome in outcomes
            )
            / match_total
        )
        u_probability = (
            sum(counts[False, attr_idx, outcome] + 1 for outcome in outcomes)
            / non_match_total
        )
        return math.log(m_probability / u_probability)

    def compute_outcome_weights(attr_idx: int) -> dict[str, float]:
        # Blocking requires that a match never weighs less than a mismatch, so pool any such outcome with "different".
        raw_weights = {
            outcome: compute_match_weight(attr_idx, outcome)
            for outcome in _MATCH_PRIOR_COUNTS
        }
        pooled = ["different"]
        for outcome in sorted(("same", "close"), key=raw_weights.get):
            if raw_weights[outcome] < compute_match_weight(attr_idx, *pooled):
                pooled.append(outcome)
        return raw_weights | dict.fromkeys(
            pooled, compute_match_weight(attr_idx, *pooled)
        )

    attribute_weights = (
        _select_by_comparison(name, compute_outcome_weights(attr_idx))
        for attr_idx, name in enumerate(_ATTRIBUTES)
    )
    return 1 / (
        1 + exp(-sum(attribute_weights, lit(math.log(match_total / non_match_total))))
    )
