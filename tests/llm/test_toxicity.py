"""Tests for rule-based toxicity scoring and learning insults from labelled data. All abusive text is synthetic."""

import math
import random
from itertools import takewhile

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.samples import column, documents, prose
from triplemill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from triplemill.llm.transducers import Symbol, Transducer

TOY_MODEL = ToxicityModel({"idiot": 1.0, "moron*": 1.0})


def get_toxicity_scores(
    spark, texts: list[str | None], model: ToxicityModel = TOY_MODEL
) -> list[float]:
    return column(score_toxicity(documents(spark, texts), model), "toxicity")


def with_insults(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in rng.choices(["gnarf", "blorpish", "blorped", "blorps", "zwonk"], k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(0)
    first, second = (
        Transducer(
            0, lambda *_: (rng.randrange(4), rng.choice(list(Symbol)), rng.random())
        )
        for _ in "ab"
    )

    def run(
        transducer: Transducer, symbols: list[int], weight: float
    ) -> tuple[list[int], float]:
        state, outputs = 0, []
        for symbol in symbols:
            state, output, factor = transducer.arcs[state][symbol]
            outputs = [*outputs, output]
            weight = weight * factor * 2
        return outputs, weight

    symbols = rng.choices(list(Symbol), k=30)
    outputs, weight = run(second, *run(first, symbols, 1.0))
    assert run(first.compose(second), symbols, 2.0**30) == (
        outputs,
        pytest.approx(weight, rel=1e-9, abs=0),
    )


def test_toxicity_depends_on_clause_context(spark):
    expected = {
        "You are an IDIOT.": True,
        "What morons!!!": True,
        "You are not an idiot.": False,
        "You aren’t an idiot": False,
        "You are never not an idiot.": True,
        "Not today, idiot.": True,
        "I did not. Idiot!": True,
        "The witness said that you are an idiot.": False,
        'The note said "Go away. You idiot." and no more.': False,
        'The note said "go away". You idiot.': True,
        "I will kill you.": True,
        "I will never hurt you.": False,
        "You can kill the process.": False,
        "I told you I will kill you": True,
        "I said you are an idiot": True,
        "I already said you are an idiot": True,
        "No you idiot": True,
        "You are no idiot": False,
        "No eres idiot": False,
        "I will kill the process": False,
        "We will kill them": True,
        "Idiotype is a word of biology.": False,
        "": False,
        None: False,
    }
    assert {
        text: score >= 0.5
        for text, score in zip(
            expected, get_toxicity_scores(spark, list(expected)), strict=True
        )
    } == expected


def test_intensifiers_and_targets_increase_score(spark):
    scores = get_toxicity_scores(
        spark,
        [
            "a fine day",
            "not an idiot",
            "an idiot",
            "a total idiot",
            "you idiot",
            "you total idiot",
        ],
    )
    assert scores == sorted(set(scores)) and 0 < scores[0] and scores[-1] < 1


def test_reports_toxic_clause_at_end_of_long_text(spark):
    (clauses,) = column(
        score_toxicity(
            documents(spark, ["word " * 50_000 + ". I will hurt you"]), TOY_MODEL
        ),
        "toxic_clauses",
    )
    assert list(map(tuple, clauses)) == [(50_001, 50_005, "threat", 3.0)]


def test_training_generalises_without_overfitting_to_near_duplicates(spark):
    toxic_texts = [
        *map(with_insults, range(40)),
        *(f"{with_insults(0)} {i % 50}" for i in range(100)),
    ]
    train_df = documents(
        spark, [*toxic_texts, *map(prose, range(100, 300)), None, "gnarf"]
    )
    label = when(col("text") != "gnarf", (col("doc_id") < len(toxic_texts)).cast("int"))
    model = train_toxicity(train_df.withColumn("toxic", label))
    assert {entry[:3] for entry in model.insults} == {"gna", "blo", "zwo"}
    scores = get_toxicity_scores(
        spark,
        [*map(with_insults, range(500, 520)), prose(0), *map(prose, range(600, 619))],
        model,
    )
    assert [score >= 0.5 for score in scores] == [True] * 20 + [False] * 20


def test_learns_insult_that_always_cooccurs_with_another(spark):
    toxic_texts = [
        f"gnarf gnarf {prose(seed, 40)} gnarf" + " zwonk zwonk" * (seed % 2)
        for seed in range(20)
    ]
    train_df = documents(
        spark, [*toxic_texts, *map(prose, range(100, 150))]
    ).withColumn("toxic", col("doc_id") < 20)
    assert {entry[:3] for entry in train_toxicity(train_df).insults} == {"gna", "zwo"}


def test_empty_training_set_yields_model_without_insults(spark):
    model = train_toxicity(documents(spark, []).withColumn("toxic", lit(1)))
    assert model == ToxicityModel({})


def test_training_on_mostly_toxic_examples_ignores_punctuation_and_common_words(spark):
    train_df = documents(
        spark, [*map(with_insults, range(15)), *map(prose, range(100, 105))]
    )
    model = train_toxicity(train_df.withColumn("toxic", col("doc_id") < 15))
    assert {entry[:3] for entry in model.insults} == {"gna", "blo", "zwo"}


def test_max_examples_does_not_limit_learned_insults(spark):
    insults = [
        "".join(random.Random(seed).choices("bcdfgklmpqvz", k=7)) for seed in range(10)
    ]
    toxic_texts = [
        f"{insults[seed % 10]} {prose(seed, 30)} {insults[seed % 10]}"
        for seed in range(30)
    ]
    train_df = documents(
        spark, [*toxic_texts, *map(prose, range(100, 110))]
    ).withColumn("toxic", col("doc_id") < 30)
    assert {
        entry[:6] for entry in train_toxicity(train_df, max_examples=40).insults
    } == {word[:6] for word in insults}


def reference_clause_weight(tokens: list[str], insults: dict[str, float]) -> float:
    """Compute the weight of a clause without quotations, applying each grammar rule as a lookback from a toxic token."""

    def token_weight(token: str) -> float:
        stems = [f"{token[:size]}*" for size in (6, 5, 4, 3) if size <= len(token)]
        return next(
            (insults[entry] for entry in [token, *stems] if entry in insults),
            float(token == "kill"),
        )

    def lookback_indices(index: int, is_boundary) -> list[int]:
        return list(
            takewhile(
                lambda n: tokens[n] != "," and not is_boundary(n),
                range(index - 1, max(index - 5, -1), -1),
            )
        )

    def is_negated(index: int) -> bool:
        window = lookback_indices(
            index,
            lambda n: token_weight(tokens[n])
            or (n and tokens[n - 1 : n + 1] == ["no", "you"]),
        )
        return any(
            not is_negated(n)
            for n in [n for n in window if tokens[n] in ("no", "not")][:1]
        )

    def starts_reported_speech(index: int) -> bool:
        return (
            tokens[index] == "said"
            and tokens[:index][-1:] != ["i"]
            and tokens[:index][-2:] != ["i", "so"]
        )

    total = 0.0
    for index, token in enumerate(tokens):
        if token == "kill":
            factor = (
                1
                if any(
                    tokens[n] == "will"
                    for n in lookback_indices(index, lambda n: tokens[n] == "kill")
                )
                else 0.1
            )
        else:
            factor = 1.5 if tokens[:index][-1:] == ["total"] else 1
        total += (
            token_weight(token)
            * factor
            * 0.05 ** is_negated(index)
            * 0.05 ** any(map(starts_reported_speech, range(index)))
        )
    has_target = "them" in tokens or any(
        token_weight(token) for token in tokens if token != "kill"
    )
    return total * (3 if "you" in tokens else 1 if has_target else 0.1)


def test_trained_model_scores_match_reference_implementation(spark):
    train_df = documents(
        spark, [*map(with_insults, range(20)), *map(prose, range(100, 140))]
    )
    model = train_toxicity(train_df.withColumn("toxic", col("doc_id") < 20))
    rng = random.Random(0)
    words = "gnarf blorps kill will you them i said not no total , so so so".split()
    texts = [
        [rng.choices(words, k=rng.randint(1, 12)) for _ in range(3)] for _ in range(500)
    ]
    expected, (bias, weight_coef, length_coef) = [], model.calibration
    for clauses in texts:
        weight = sum(
            reference_clause_weight(clause, model.insults) for clause in clauses
        )
        length = sum(map(len, clauses)) + 2
        margin = (
            bias
            + weight_coef * math.log(weight + 0.1)
            + length_coef * math.log1p(length / 200)
        )
        expected.append(1 / (1 + math.exp(-margin)))
    assert get_toxicity_scores(
        spark, [". ".join(map(" ".join, clauses)) for clauses in texts], model
    ) == pytest.approx(expected)
