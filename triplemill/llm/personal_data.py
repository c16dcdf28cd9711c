"""Find personal data: well-formed values by their patterns, and further spans with a semi-Markov tagger."""

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from triplemill.llm.arrays import list_offsets, sizes_to_offsets, offsets_to_segment_ids
from triplemill.llm.columns import sanitize_text, with_computed_columns
from triplemill.llm.personal_data_examples import PII_KINDS, generate_labelled_lines
from triplemill.llm.sampling import collect_sample, sample_by_hash
from triplemill.llm.semi_crf import SemiMarkovTagger, Span
from triplemill.llm.span_features import luhn_sum
from triplemill.llm.spans import redact

_PHRASE_PATTERN = r"(?<!\S)\S{1,40}+(?: \S{1,40}+){0,3}(?!\S)"
_PHRASES_PER_TEXT = 20
_RESULT_SCHEMA = "personal_spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def _digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ipv4_address(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card_number(value: str) -> bool:
    return 16 <= len(_digits(value)) <= 19 and luhn_sum(_digits(value)) % 10 == 0


# The regex and validator for each PII kind. (*SKIP) does not affect what matches; it stops the engine from retrying
# a long failed run at each of its characters.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ipv4_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_digits(value)) <= 15,
    ),
}


def train_tagger(
    labelled_df: DataFrame | None = None,
    max_examples: int = 12_000,
    epochs: int = 1,
    prose: DataFrame | None = None,
) -> SemiMarkovTagger:
    """Train a PII tagger on at most ``max_examples`` lines.

    ``labelled_df`` has ``line`` and ``spans`` columns and is sampled by hash. If it is omitted, synthetic lines are
    used instead. They cover the four kinds in :data:`PATTERNS`, including less strict formats, as well as names,
    street addresses, dates of birth, national ids and bank accounts. If ``prose`` is given, the context around the
    synthetic values is sampled from its ``text`` column, so the tagger learns what non-PII text in that corpus is like.
    """
    if labelled_df is None:
        phrases = () if prose is None else _sample_phrases(prose, max_examples)
        return SemiMarkovTagger(PII_KINDS).fit(
            generate_labelled_lines(max_examples, phrases=phrases), epochs
        )
    lines = labelled_df.select(sanitize_text("line").alias("line"), "spans")
    sample = collect_sample(sample_by_hash(lines, max_examples), max_examples)
    examples = [
        (row.line, [(span.kind, span.start, span.end) for span in row.spans or ()])
        for row in sample
    ]
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
    return SemiMarkovTagger(kinds or PII_KINDS).fit(examples, epochs)


def find_personal_data(
    docs: DataFrame, tagger: SemiMarkovTagger, text: str = "text"
) -> DataFrame:
    """Add a ``personal_spans`` column with the PII spans in each full text, sorted by kind and then start offset.

    Spans flagged ``by_pattern`` are the leftmost, non-overlapping matches of each regex in :data:`PATTERNS` that pass
    its validator. Tagger entities are added if they overlap no such match; on a tie, the tagger leaves tokens untagged.
    Lines of any length are tagged in bounded memory. Null text has no spans, and empty input gives empty output.
    """
    kind_order = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys([*PATTERNS, *tagger.kinds]))
    }

    def find_spans(texts: pa.Array) -> dict:
        merged = map(
            _merge_matches_and_entities,
            _find_pattern_matches(texts),
            tagger.tag(texts.to_pylist()),
        )
        return {
            "personal_spans": [
                sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))
                for spans in merged
            ]
        }

    return with_computed_columns(docs, sanitize_text(text), find_spans, _RESULT_SCHEMA)


def redact_personal_data(
    docs: DataFrame,
    tagger: SemiMarkovTagger,
    text: str = "text",
    placeholder: str = "[PERSONAL]",
) -> DataFrame:
    """Run :func:`find_personal_data` and redact the detected spans. Span offsets refer to the original text."""
    annotated = find_personal_data(docs, tagger, text)
    return annotated.withColumn(
        text, redact(col(text), col("personal_spans"), placeholder)
    )


def _sample_phrases(prose: DataFrame, limit: int) -> list[str]:
    """At most so many runs of a few words, without the digits and signs that would suggest personal data."""
    texts = sample_by_hash(
        prose.select(sanitize_text("text").alias("text")),
        limit // _PHRASES_PER_TEXT + 1,
    )
    phrases = texts.select(
        explode(regexp_extract_all("text", lit(_PHRASE_PATTERN), 0)).alias("phrase")
    )
    return [
        row.phrase
        for row in collect_sample(phrases.where(~col("phrase").rlike("[0-9@]")), limit)
    ]


def _find_pattern_matches(texts: pa.Array) -> list[list[tuple[int, int, str]]]:
    """Return the ``(start, end, kind)`` of the valid regex matches in each text.

    A match never spans a newline and always contains a digit or ``@``, so only lines with one of those are scanned.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = list_offsets(line_lists)
    text_ids = offsets_to_segment_ids(offsets)
    line_starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    candidates = np.flatnonzero(pc.match_substring_regex(lines, "[0-9@]"))
    shifts = line_starts[candidates] - line_starts[offsets[text_ids[candidates]]]

    spans_by_text = [[] for _ in range(len(texts))]
    for text_id, shift, line in zip(
        text_ids[candidates],
        shifts.tolist(),
        lines.take(candidates).to_pylist(),
        strict=True,
    ):
        for kind, (pattern, is_valid) in PATTERNS.items():
            matches = (match for match in pattern.finditer(line) if is_valid(match[0]))
            spans_by_text[text_id] += (
                (match.start() + shift, match.end() + shift, kind) for match in matches
            )
    return [sorted(spans) for spans in spans_by_text]


def _merge_matches_and_entities(
    matched: list[tuple[int, int, str]], entities: list[Span]
) -> list[tuple[str, int, int, bool]]:
    starts = [span[0] for span in matched]
    max_ends = list(accumulate((span[1] for span in matched), max, initial=0))
    disjoint = [
        (kind, start, end, False)
        for kind, start, end in entities
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return [(kind, start, end, True) for start, end, kind in matched] + disjoint
