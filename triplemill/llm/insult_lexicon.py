"""Learn a lexicon of insulting words and stems, with confidence scores, from labelled documents.

A single occurrence in a long text is weak evidence, so counts are normalised to *match weights*. An entry reaches the
maximum weight of 1 in a document at two occurrences, plus one for every 200 tokens. Candidates are the entries whose
weight comes mostly from toxic documents. They are selected by greedy set cover: each step picks the candidate that
covers the most of the weight that toxic documents still need to reach 1. This excludes the benign words of a heavily
duplicated toxic document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from triplemill.llm.arrays import (
    SLICE_BYTES,
    firsts,
    list_offsets,
    offsets_to_segment_ids,
    runs,
)
from triplemill.llm.columns import with_computed_columns
from triplemill.llm.tokens import split_words_and_punctuation

# An entry is either a whole word or a stem of one of these lengths followed by a "*" wildcard.
_STEM_LENGTHS = (6, 5, 4, 3)

_MENTIONS_PER_DOSE = 2
_TOKENS_PER_FURTHER_MENTION = 200

# Per-entry minimums: fraction of match weight from toxic documents, coverage gain, and number of toxic documents.
_MIN_PRECISION = 0.75
_MIN_GAIN = 0.5
_MIN_DOCUMENTS = 2

# Discount factor for already covered documents. Non-zero so that insults that only co-occur with others are learned.
_SURPLUS_WEIGHT = 0.25

# Smoothing term for an entry's confidence score, counted as extra match weight in clean documents.
_UNCERTAINTY_PENALTY = 1.0

# Shorter stems match more benign words, so each dropped letter requires this factor more gain.
_GAIN_PER_LETTER = 1.05


class _EntryMatches(NamedTuple):
    """The entries matched in a batch of texts and the match weight of each (text, entry) pair, sorted by text."""

    entries: pa.Array
    text_numbers: np.ndarray
    entry_numbers: np.ndarray
    amounts: np.ndarray


def learn_insult_lexicon(examples_df: DataFrame) -> dict[str, float]:
    """Learn lexicon entries, each with a confidence score below 1, from a bounded sample of ``(text, toxic)`` rows.

    Ties go to the longer entry, and punctuation-only entries are excluded. If toxic examples are the majority, clean
    examples are upweighted to balance the classes.
    """
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    class_weights = {
        "toxic": 1,
        "clean": max(1, class_counts.get(True, 0) / class_counts.get(False, 1)),
    }
    weight_aggs = (
        (F.sum(name) * class_weight / 1000).alias(name)
        for name, class_weight in class_weights.items()
    )
    toxic, clean = col("toxic"), col("clean")
    candidates = (
        examples_df.mapInArrow(
            _sum_match_weights, "entry string, documents long, toxic long, clean long"
        )
        .groupBy("entry")
        .agg(F.sum("documents").alias("documents"), *weight_aggs)
        .where(
            (col("documents") >= _MIN_DOCUMENTS)
            & (toxic >= _MIN_PRECISION * (toxic + clean))
        )
        .where(col("entry").rlike(r"[^\p{P}\p{Punct}\s]"))
        .orderBy((toxic - clean).desc(), F.length("entry").desc(), "entry")
        .toArrow()
    )
    entries = candidates["entry"].combine_chunks()

    def match_candidates(texts: pa.Array) -> dict:
        matches = _compute_match_weights(texts)
        candidate_ids = (
            pc.index_in(matches.entries, entries)
            .fill_null(-1)
            .to_numpy()[matches.entry_numbers]
        )
        is_candidate = candidate_ids >= 0
        offsets = np.searchsorted(
            matches.text_numbers[is_candidate], np.arange(len(texts) + 1)
        )
        columns = {"numbers": candidate_ids, "amounts": matches.amounts / 1000}
        return {
            name: pa.ListArray.from_arrays(offsets, values[is_candidate])
            for name, values in columns.items()
        }

    output_ddl = "numbers array<int>, amounts array<double>"
    toxic_matches_df = with_computed_columns(
        examples_df.where("toxic"), col("text"), match_candidates, output_ddl
    )
    return _greedy_set_cover(
        toxic_matches_df.select("numbers", "amounts").toArrow(), candidates
    )


def get_candidate_entries(words: pa.Array) -> list[pa.Array]:
    """Return the entries matching each word: the word, then its stems, longest first (null if the word is too short)."""
    lengths = pc.utf8_length(words)

    def get_stems(stem_length: int) -> pa.Array:
        wildcard_stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        return pc.if_else(pc.greater_equal(lengths, stem_length), wildcard_stems, None)

    return [words, *map(get_stems, _STEM_LENGTHS)]


def _compute_match_weights(texts: pa.Array) -> _EntryMatches:
    """Compute match weights in whole thousandths, so that their sums do not depend on summation order."""
    tokens, offsets = split_words_and_punctuation(texts)
    words = tokens.dictionary_encode()
    word_forms = get_candidate_entries(words.dictionary)
    entries = pa.concat_arrays(word_forms).dictionary_encode()
    token_entry_ids = (
        entries.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(word_forms), -1)[:, words.indices.to_numpy()]
    )
    match_keys = np.sort(
        (offsets_to_segment_ids(offsets) << 32 | token_entry_ids)[token_entry_ids >= 0]
    )
    starts = np.flatnonzero(firsts(match_keys))
    text_ids = match_keys[starts] >> 32
    entry_ids = match_keys[starts] & 0xFFFFFFFF
    saturation_counts = (
        _MENTIONS_PER_DOSE + np.diff(offsets) / _TOKENS_PER_FURTHER_MENTION
    )
    weights = np.minimum(
        np.diff(starts, append=len(match_keys)) / saturation_counts[text_ids], 1
    )
    return _EntryMatches(
        entries.dictionary, text_ids, entry_ids, np.ceil(1000 * weights)
    )


def _sum_match_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Each token is stored again for each of its stems, so shrink the slices accordingly.
        for row_slice in runs(
            pc.binary_length(batch["text"]).to_numpy(),
            SLICE_BYTES // len(_STEM_LENGTHS),
        ):
            entries, text_ids, entry_ids, weights = _compute_match_weights(
                batch["text"][row_slice]
            )
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                text_ids
            ]
            columns = {
                "documents": is_toxic,
                "toxic": weights * is_toxic,
                "clean": weights * ~is_toxic,
            }
            sums = {
                name: np.bincount(entry_ids, values, len(entries)).astype(np.int64)
                for name, values in columns.items()
            }
            yield pa.record_batch({"entry": entries, **sums})


def _greedy_set_cover(
    toxic_matches: pa.Table, candidates: pa.Table
) -> dict[str, float]:
    toxic = candidates["toxic"].to_numpy()
    clean = candidates["clean"].to_numpy()
    doc_ids = offsets_to_segment_ids(
        list_offsets(toxic_matches["numbers"].combine_chunks())
    )
    candidate_ids, weights = (
        toxic_matches[name].combine_chunks().flatten().to_numpy()
        for name in ("numbers", "amounts")
    )
    entry_lengths = pc.utf8_length(pc.utf8_rtrim(candidates["entry"], "*")).to_numpy()
    length_bonus = _GAIN_PER_LETTER ** entry_lengths.clip(0, max(_STEM_LENGTHS))
    uncovered = np.ones(len(toxic_matches))
    lexicon = {}
    while len(candidate_ids):
        surplus = (weights - uncovered[doc_ids]).clip(0)
        gains = np.round(
            np.bincount(
                candidate_ids, weights - (1 - _SURPLUS_WEIGHT) * surplus, len(clean)
            )
            - clean,
            3,
        )
        support = np.bincount(
            candidate_ids,
            np.where(uncovered[doc_ids] > 0, 1, _SURPLUS_WEIGHT),
            len(clean),
        )
        # Gains never increase, so ineligible candidates can be pruned permanently.
        is_eligible = (gains >= _MIN_GAIN) & (support >= _MIN_DOCUMENTS)
        if not is_eligible.any():
            break
        best_id = int((gains * is_eligible * length_bonus).argmax())
        entry = candidates["entry"][best_id].as_py()
        lexicon[entry] = float(
            toxic[best_id] / (toxic[best_id] + clean[best_id] + _UNCERTAINTY_PENALTY)
        )
        coverage = np.bincount(
            doc_ids, weights * (candidate_ids == best_id), len(uncovered)
        )
        uncovered = (uncovered - coverage).clip(0)
        weights = (
            weights
            - coverage[doc_ids]
            * _overlap_mask(entry, candidates["entry"])[candidate_ids]
        )
        is_active = is_eligible[candidate_ids] & (weights > 0)
        doc_ids = doc_ids[is_active]
        candidate_ids = candidate_ids[is_active]
        weights = weights[is_active]
    return lexicon


def _overlap_mask(entry: str, entries: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of the entries that match the same tokens as ``entry``, to avoid double counting."""
    prefix = entry.removesuffix("*")
    is_entry_or_stem = pc.is_in(
        entries, pa.array([entry, *(f"{prefix[:length]}*" for length in _STEM_LENGTHS)])
    )
    return is_entry_or_stem.to_numpy() | (
        pc.starts_with(entries, prefix).to_numpy() & (prefix not in ("", entry))
    )
