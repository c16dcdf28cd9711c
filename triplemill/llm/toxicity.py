"""Score toxicity from the clauses matched by a weighted finite-state grammar.

The grammar (:mod:`triplemill.llm.transducers`) and its function words are fixed. The insult lexicon and the score
calibration are learned from labelled documents, so the approach transfers to any language with labelled data.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct, xxhash64

from triplemill.llm.arrays import sigmoid
from triplemill.llm.columns import sanitize_text, with_computed_columns
from triplemill.llm.insult_lexicon import learn_insult_lexicon, get_candidate_entries
from triplemill.llm.sampling import sample_by_hash
from triplemill.llm.shingles import hash_shingles
from triplemill.llm.tokens import split_words_and_punctuation
from triplemill.llm.transducers import Symbol, build_abuse_grammar
from triplemill.scale.joins import balanced_join
from triplemill.scale.pinning import Workspace

# Words and punctuation for each grammar symbol, in English, German, French and Spanish.
GRAMMAR_WORDS = {
    Symbol.INTENSIFIER: "absolute complete damn total totally utter utterly verdammter völlig espèce sale maldito",
    Symbol.INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    Symbol.VIOLENCE: "hurt kill murder shoot stab strangle töten umbringen étrangler tuer apuñalar matar",
    Symbol.TARGET: "you you're your yourself dich dir toi tu vous tú usted",
    Symbol.ADDRESS: "bist êtes eres",
    Symbol.PERSON: "everyone her him them ihn euch eux ellos",
    Symbol.SPEAKER: "i i've we we've ich wir j'ai je nous yo",
    Symbol.DENIAL: "no",
    Symbol.NEGATION: "ain't aren't don't isn't never not wasn't weren't won't kein keine nicht nie jamais pas nunca",
    Symbol.REPORT: "called claimed said says shouted told wrote nannte sagte schrieb dit écrit dijo escribió llamó",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but aber sondern mais pero sino",
    Symbol.STOP: ". ! ? ; …",
    Symbol.LINE_END: "\n",
}

_SHINGLE_WORDS = 5
_CALIBRATION_STEPS = 300
_CLAUSES_SCHEMA = "array<struct<start: int, end: int, kind: string, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of lower-case insults, as words or wildcard (``*``) stems. Weight 1 is a definite insult.

    ``calibration`` holds the logistic regression coefficients for the intercept, the log of the total clause weight
    and the log of the text length. By default, one definite insult makes a text of any length toxic.
    """

    insults: Mapping[str, float]
    calibration: tuple[float, ...] = (1.0, 3.0, 0.0)


def train_toxicity(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Learn the insult lexicon and calibration from a hash-based sample of up to about ``max_examples`` rows.

    Exact and near duplicates are approximately deduplicated, so that their benign words are not learned as insults.
    Rows with a null label are ignored. Without toxic rows the lexicon is empty, and only threats are detected.
    """
    sampled_df = sample_by_hash(labelled_df.where(col(label).isNotNull()), max_examples)
    examples_df = sampled_df.select(
        sanitize_text(text).alias("text"), (col(label).cast("int") == 1).alias("toxic")
    )
    hashed_df = with_computed_columns(
        examples_df, col("text"), _min_max_shingle_hashes, "lowest long, highest long"
    )
    with Workspace(labelled_df.sparkSession) as workspace:
        row_id = struct(xxhash64("text"), monotonically_increasing_id())
        sample = workspace.pin(hashed_df.withColumn("row", row_id))
        deduped_df = balanced_join(
            sample.frame,
            workspace.pin(_deduplicate_sample(sample.frame)),
            "row",
            "left_semi",
        )
        model = ToxicityModel(learn_insult_lexicon(deduped_df.select("text", "toxic")))
        counts_df = (
            score_toxicity(deduped_df, model)
            .groupBy("clause_weight", "n_tokens", "toxic")
            .count()
        )
        weights, lengths, labels, counts = (
            np.array(sorted(counts_df.collect()), float).reshape(-1, 4).T
        )
    return ToxicityModel(
        model.insults,
        _fit_calibration(
            _build_calibration_features(weights, lengths),
            labels,
            counts,
            model.calibration,
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``toxic_clauses``, their total ``clause_weight``, ``n_tokens`` and a ``toxicity`` score from 0 to 1.

    Clauses are token ranges over the full text. A null or empty text has no clauses and is scored like any other text
    without clauses. An empty DataFrame produces an empty result.
    """
    grammar = build_abuse_grammar()
    lexicon = {
        entry: (Symbol.INSULT, weight) for entry, weight in model.insults.items()
    }
    for symbol, words in GRAMMAR_WORDS.items():
        lexicon |= dict.fromkeys(
            words.split(" "), (symbol, float(symbol == Symbol.VIOLENCE))
        )
    entries = pa.array(list(lexicon))
    symbols, weights = map(
        np.array, zip(*lexicon.values(), (Symbol.WORD, 0.0), strict=True)
    )

    def score_batch(texts: pa.Array) -> dict:
        tokens, offsets = split_words_and_punctuation(texts)
        encoded = tokens.dictionary_encode()
        distinct_tokens = pc.replace_substring_regex(
            encoded.dictionary, r"^([.!?\n])[.!?\n]+", r"\1"
        )
        best_match = pc.coalesce(
            *(
                pc.index_in(form, entries)
                for form in get_candidate_entries(distinct_tokens)
            )
        )
        entry_ids = best_match.fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
        clauses = [[] for _ in range(len(texts))]
        # Skip texts with no weighted tokens, since every path through the grammar would have zero weight.
        for text_id in np.unique(
            np.searchsorted(offsets, np.flatnonzero(weights[entry_ids]), "right") - 1
        ):
            text_entry_ids = entry_ids[offsets[text_id] : offsets[text_id + 1]]
            clauses[text_id] = list(
                grammar.clauses(
                    symbols[text_entry_ids].tolist(), weights[text_entry_ids]
                )
            )
        totals = np.array(
            [sum(clause.weight for clause in row) for row in clauses], float
        )
        lengths = np.diff(offsets)
        toxicity = sigmoid(
            _build_calibration_features(totals, lengths) @ model.calibration
        )
        return {
            "toxic_clauses": clauses,
            "clause_weight": totals,
            "n_tokens": lengths,
            "toxicity": toxicity,
        }

    output_schema = f"toxic_clauses {_CLAUSES_SCHEMA}, clause_weight double, n_tokens long, toxicity double"
    return with_computed_columns(docs, sanitize_text(text), score_batch, output_schema)


def _min_max_shingle_hashes(texts: pa.Array) -> dict:
    """Return each text's minimum and maximum shingle hash. Near duplicates almost always share at least one."""
    hashes, text_ids = hash_shingles(texts, _SHINGLE_WORDS)
    min_hashes = np.full(len(texts), 2**63 - 1)
    max_hashes = np.full(len(texts), -(2**63))
    np.minimum.at(min_hashes, text_ids, hashes.view(np.int64))
    np.maximum.at(max_hashes, text_ids, hashes.view(np.int64))
    return {"lowest": min_hashes, "highest": max_hashes}


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    by_min_hash_df = sample_df.groupBy("toxic", "lowest").agg(
        F.min(struct("row", "highest")).alias("first")
    )
    return (
        by_min_hash_df.groupBy("toxic", "first.highest")
        .agg(F.min("first.row").alias("row"))
        .select("row")
    )


def _build_calibration_features(
    clause_weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(lengths)), np.log(clause_weights + 0.1), np.log1p(lengths / 200)]
    )


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: tuple
) -> tuple[float, ...]:
    """Fit a logistic regression regularised towards ``prior``. Each step maximises the Jaakkola-Jordan lower bound."""
    coefficients = np.array(prior)
    for _ in range(_CALIBRATION_STEPS):
        margins = np.abs(features @ coefficients) + 1e-9
        curvature = (
            features.T * (counts * np.tanh(margins / 2) / (2 * margins))
        ) @ features + np.eye(len(prior))
        coefficients = np.linalg.solve(
            curvature, features.T @ (counts * (labels - 0.5)) + prior
        )
    return tuple(coefficients.tolist())
