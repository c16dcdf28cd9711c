"""Test PII detection with regex patterns and the semi-Markov tagger. All names and numbers are synthetic."""

import math
import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.samples import column, documents, prose
from triplemill.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from triplemill.llm.personal_data_examples import generate_labelled_lines
from triplemill.llm.semi_crf import SemiMarkovTagger
from triplemill.llm.span_features import LineTokens
from triplemill.scale.frames import literal_table


@pytest.fixture(scope="module")
def tagger():
    return train_tagger()


@pytest.fixture
def random_tagger():
    tagger = SemiMarkovTagger(["x", "y"])
    rng = np.random.default_rng(1)
    tagger.weights = rng.normal(0, 0.3, tagger.weights.shape)
    tagger.transitions = rng.normal(0, 1, tagger.transitions.shape)
    return tagger


def enumerate_segmentations(tagger: SemiMarkovTagger, line: str) -> dict[tuple, float]:
    tokens = LineTokens(line)
    scores = tagger.segment_scores(*tokens.candidates(np.arange(len(tokens))))

    def segment_suffix(first: int, prev_label: int):
        if first == len(tokens):
            yield (), 0.0
        for last in range(first, len(tokens)):
            for label in np.flatnonzero(scores[last, last - first] > -1e6):
                head = (
                    (
                        (
                            tagger.kinds[label - 1],
                            tokens.starts[first],
                            tokens.ends[last],
                        ),
                    )
                    if label
                    else ()
                )
                for tail, score in segment_suffix(last + 1, label):
                    yield head + tail, score + scores[
                        last, last - first, label
                    ] + tagger.transitions[prev_label, label]

    return dict(segment_suffix(0, 0))


def test_dynamic_programming_matches_exhaustive_search(random_tagger):
    lines = ["call 12-34 now", "a b 7", "", "no anchor", "1 a 2 b 3 c"]
    for line, predicted in zip(lines, random_tagger.tag(lines), strict=True):
        scores = enumerate_segmentations(random_tagger, line)
        assert tuple(predicted) == max(scores, key=scores.get)
        loss = math.log(sum(map(math.exp, scores.values()))) - scores[tuple(predicted)]
        assert random_tagger.gradient([(line, predicted)]).loss == pytest.approx(
            loss, abs=1e-9
        )


def decode_without_pruning(tagger: SemiMarkovTagger, line: str) -> list[tuple]:
    """Decode a line with the standard semi-Markov Viterbi recurrence, fully scoring every span."""
    tokens = LineTokens(line, tagger.vocabulary)
    scores = tagger.segment_scores(*tokens.candidates(np.arange(len(tokens))))
    best = np.full((len(tokens) + 1, len(tagger.transitions)), -np.inf)
    backpointers = []
    best[0, 0] = 0
    for last, span_scores in enumerate(scores):
        starts = np.arange(last, -1, -1)[: len(span_scores)]
        path_scores = (
            best[starts, :, None]
            + tagger.transitions
            + span_scores[: len(starts), None]
        ).reshape(-1, best.shape[1])
        best[last + 1] = path_scores.max(axis=0)
        backpointers.append(path_scores.argmax(axis=0))
    spans = []
    last = len(tokens) - 1
    label = best[-1].argmax()
    while last >= 0:
        offset, prev_label = divmod(backpointers[last][label], best.shape[1])
        spans += (
            [(tagger.kinds[label - 1], tokens.starts[last - offset], tokens.ends[last])]
            if label
            else []
        )
        last, label = last - offset - 1, prev_label
    return spans[::-1]


@pytest.mark.parametrize("window", [7, 300, 100_000])
def test_pruning_and_windowing_do_not_change_segmentation(
    tagger, random_tagger, window
):
    lines = [line for line, _ in generate_labelled_lines(120, seed=5)]
    lines += ["", " " * 40, " ".join(lines[:60]), prose(3), "é" * 50 + " 7"]
    with patch("triplemill.llm.semi_crf._CHARACTERS_AT_A_TIME", window):
        assert tagger.tag(lines) == [
            decode_without_pruning(tagger, line) for line in lines
        ]
        # Random weights tag ordinary words as entities, so scores tie when a run of similar words can be split two ways.
        for line, predicted in zip(lines, random_tagger.tag(lines), strict=True):
            if predicted != (expected := decode_without_pruning(random_tagger, line)):
                actual_loss, expected_loss = (
                    random_tagger.gradient([(line, spans)]).loss
                    for spans in (predicted, expected)
                )
                assert actual_loss == pytest.approx(expected_loss, abs=1e-9)


def test_ties_prefer_outside_label_then_first_entity_type():
    uniform_tagger = SemiMarkovTagger(["x", "y"])
    assert uniform_tagger.tag(["a b 7"]) == [[]]
    uniform_tagger.weights[:] = 1
    assert uniform_tagger.tag(["a"]) == [[("x", 0, 1)]]


def test_peak_memory_is_bounded_for_ten_megabyte_line(tagger):
    line = f"{prose(4, 2000)} " * 900 + "call me at (212) 555-0142"
    tracemalloc.start()
    predicted = tagger.tag([line])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        len(line) > 10**7
        and peak < 30 << 20
        and predicted == [[("phone", len(line) - 14, len(line))]]
    )


def test_tagger_trained_on_corpus_does_not_tag_its_prose(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    spans_df = find_personal_data(docs_df, train_tagger(prose=docs_df)).selectExpr(
        "text", "inline(personal_spans)"
    )
    tagged_values = [
        row.text[row.start : row.end]
        for row in spans_df.where("NOT by_pattern").collect()
    ]
    assert [value for value in tagged_values if not any(map(str.isdigit, value))] == []


def test_gradient_matches_finite_difference(random_tagger):
    examples = [("call 12-34 now", [("x", 5, 10)]), ("7 b", [("y", 0, 3)])]
    loss, weight_indices, weight_grad, transition_grad = random_tagger.gradient(
        examples
    )
    random_tagger.weights[weight_indices] += 1e-7 * weight_grad
    random_tagger.transitions += 1e-7 * transition_grad
    slope = (random_tagger.gradient(examples).loss - loss) / 1e-7
    assert slope == pytest.approx(
        (weight_grad**2).sum() + (transition_grad**2).sum(), rel=1e-3
    )


def test_precision_and_recall_on_held_out_lines(tagger):
    lines, expected = zip(*generate_labelled_lines(1000, seed=99), strict=True)
    predicted = tagger.tag(lines)
    true_positives = sum(
        len(set(spans) & set(gold))
        for spans, gold in zip(predicted, expected, strict=True)
    )
    assert true_positives > 0.95 * sum(
        map(len, expected)
    ) and true_positives > 0.95 * sum(map(len, predicted))


def test_pattern_spans_match_reference_regexes(spark, tagger):
    fragments = [
        *"aab..@@--  +(1290\n_😀",
        "255",
        "256",
        "4111111111111111",
        "+44 20 7946 0000",
        "10.0.0.1",
        "x@example.org",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=25)) for seed in range(400)
    ]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0001.02.3.4",
        "4111 1111 1111 1112",
    ]
    actual = column(
        find_personal_data(documents(spark, texts), tagger), "personal_spans"
    )
    assert [
        [span[:3] for span in spans if span.by_pattern] for spans in actual
    ] == list(map(plain.personal_spans, texts))


def test_tagger_detects_pii_missed_by_patterns_without_false_positives(spark, tagger):
    cases = {
        "😀\nPlease ask Dr. Ada Quillfeather about it": [("name", "Ada Quillfeather")],
        "she lives at 221 Larch Street in town": [("address", "221 Larch Street")],
        "call me at (212) 555-0142 today": [("phone", "(212) 555-0142")],
        "write to ada [at] example [dot] org soon": [
            ("email", "ada [at] example [dot] org")
        ],
        "born on 1984-03-12, SSN 987-65-4320": [
            ("birth_date", "1984-03-12"),
            ("national_id", "987-65-4320"),
        ],
        "released on 2021-03-12 under the General Public License, version 3.": [],
        "Contact Sarah Connor for details": [("name", "Sarah Connor")],
        "12 rue de la Paix": [("address", "12 rue de la Paix")],
        "IBAN FR14 2004 1010 0505 0001 3M02 606": [
            ("bank_account", "FR14 2004 1010 0505 0001 3M02 606")
        ],
        "they signed The Treaty in spring": [],
        prose(1, 2000): [],
    }
    actual = column(
        find_personal_data(documents(spark, list(cases)), tagger), "personal_spans"
    )
    entities = [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(cases, actual, strict=True)
    ]
    assert entities == list(cases.values())


def test_detects_single_word_uppercase_and_uncased_names(spark, tagger):
    texts = [
        "my name is Anna",
        "Dear JOHN SMITH",
        "my name is 山田太郎",
        "my name is أحمد حسن",
        "READ THIS",
        "今日は晴れ",
    ]
    redacted = column(
        redact_personal_data(documents(spark, texts), tagger, placeholder="#"), "text"
    )
    assert redacted == [
        "my name is #",
        "Dear #",
        "my name is #",
        "my name is #",
        *texts[-2:],
    ]


def test_learns_labelled_spans_of_ordinary_words():
    words = prose(2, 400).lower().replace(".", "").split()
    examples = [
        (f"{cue} {word} here", [("alias", 6, 6 + len(word))] * (cue == "alias"))
        for word in words
        for cue in ("alias", "about")
    ]
    tagger = SemiMarkovTagger(["alias"]).fit(examples)
    assert tagger.tag(["alias fox here", "about fox here"]) == [[("alias", 6, 9)], []]


def test_long_character_runs_take_linear_time(spark, tagger):
    texts = [
        "a" * 300_000 + " x@example.org",
        "7" * 100_000 + " 10.0.0.1",
        "0" * 9000 + ".1.1.1",
    ]
    actual = column(
        find_personal_data(documents(spark, texts), tagger), "personal_spans"
    )
    assert [[span.kind for span in spans if span.by_pattern] for spans in actual] == [
        ["email"],
        ["ip"],
        ["ip"],
    ]


def test_redaction_replaces_overlapping_spans_once(spark, tagger):
    texts = ["é x@10.0.0.1 and 10.0.0.2", None, "nothing"]
    redacted = column(
        redact_personal_data(documents(spark, texts), tagger, placeholder="#"), "text"
    )
    assert redacted == ["é # and #", None, "nothing"]


def test_learns_new_entity_type_from_labelled_table(spark):
    rows = [
        (f"{cue} {n} here", [("badge", 6, 9)] * (cue == "badge"))
        for n in range(100, 300)
        for cue in ("badge", "floor")
    ]
    labelled_df = literal_table(
        spark,
        [*rows, (None, None)],
        "line string, spans array<struct<kind: string, start: int, end: int>>",
    )
    assert train_tagger(labelled_df).tag(["badge 777 here", "floor 777 here"]) == [
        [("badge", 6, 9)],
        [],
    ]
