"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, make_df
from wordkin.llm import deobfuscation, queries, ragged, toxicity
from wordkin.llm.char_model import to_symbols

INSULTS = ("idiot", "loser", "stupid", "fool", "crétin")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "l0$er!": "loser!",
    "S T U P I D,": "stupid,",
    "c r é t i n": "crétin",
    "i.d.i.o.t": "idiot",
    "st*p!d": "stupid",
    "fooooool": "fool",
    "stuupid": "stupid",
    "1 0 0 0 5 3 r": "loser",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "id iot": "idiot",
    "(Stu pid)": "(stupid)",
    "cr ét in!": "crétin!",
}


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows = [
        (
            i,
            f"{generate_text(i)} {INSULTS[i % 5] if i % 3 == 0 else ''} {generate_text(-i, 9)}",
        )
        for i in range(600)
    ]
    label_rows = [(i, int(i % 3 == 0)) for i in range(600)] + [(901, 0), (None, 1)]
    return toxicity.fit(
        documents(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, label_rows, "doc_id BIGINT, label INT"),
    )


def test_deobfuscate_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        generate_text(700),
        "in 2015 it cost $5, or 1 2 3",
        "\n  two  spaces\t\U0001f600 ",
    ]
    rows = [*enumerate([*OBFUSCATED_INSULTS, *plain_texts]), (None, None)]
    restored_df = deobfuscation.deobfuscate(documents(spark, rows), model.spelling)
    assert to_multiset(restored_df) == to_multiset(
        (i, OBFUSCATED_INSULTS.get(text, text or "")) for i, text in rows
    )


def test_fragments_merge_only_into_known_words_within_a_line(model):
    unchanged_texts = [
        "id",
        " iot",
        "id\niot",
        "id, iot",
        "id  iot",
        "an be",
        "xq zv",
        "idiot xq",
        "",
        generate_text(701, 5000),
    ]
    restored = deobfuscation.Deobfuscator(model.spelling)(
        pa.array([*unchanged_texts, "an id iot stu pid be"])
    )
    assert restored.to_pylist() == [*unchanged_texts, "an idiot stupid be"]


def test_decoding_finds_minimum_cost_path(model):
    def compute_cost(text: str) -> float:
        state, total = np.zeros(1, np.uint64), 0.0
        for symbol in to_symbols(np.array([*map(ord, text + " ")])):
            state, cost = model.spelling.characters.advance(state, np.array([symbol]))
            total += cost[0]
        return total

    rng = random.Random(7)
    words = ["".join(rng.choices("ioo1t0$-d", k=5)) for _ in range(30)]
    for word, restored in zip(
        words, deobfuscation.Deobfuscator(model.spelling)(pa.array(words)).to_pylist()
    ):
        lattice, costs = (
            deobfuscation._CharCandidates(
                *ragged.code_points(pa.array([f" {word}"]))
            ).lattice(),
            {},
        )
        for path in itertools.product(
            *map(range, lattice.bounds[1:], lattice.bounds[2:])
        ):
            candidate = "".join(
                chr(code_point)
                for code_point in lattice.outputs[list(path)]
                if code_point >= 0
            )
            costs[candidate] = min(
                costs.get(candidate, np.inf),
                lattice.costs[list(path)].sum() + compute_cost(candidate),
            )
        assert costs[restored] == pytest.approx(min(costs.values()), abs=1e-4)


def test_single_obfuscated_insult_is_toxic_regardless_of_text_length(spark, model):
    rows = [
        (i, f"{generate_text(800 + i, 3000 * (i % 2))} {insult}")
        for i, insult in enumerate(OBFUSCATED_INSULTS)
    ]
    scores = toxicity.score(documents(spark, rows + EDGE_CASE_ROWS), model).collect()
    expected = [(i, True) for i, _ in rows] + [(i, False) for i, _ in EDGE_CASE_ROWS]
    assert to_multiset((i, score >= 0.3) for i, score in scores) == to_multiset(
        expected
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_out_of_vocabulary_text_gets_small_nonzero_score(spark, model):
    scores = toxicity.score(
        documents(spark, [(1, "xqzv wwyk"), (2, None)]), model
    ).collect()
    assert all(0.001 < score < 0.01 for _, score in scores)


def test_toxicity_query_is_accurate_on_held_out_documents(
    spark, corpus_dir, sample_rows, labels
):
    predictions = queries.toxicity_scores(spark, corpus_dir).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]["toxic"]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert len(predictions) == len(sample_rows) and sum(is_correct) >= 0.96 * len(
        is_correct
    )


def test_model_fit_on_empty_table_scores_zero(spark):
    empty_model = toxicity.fit(
        documents(spark, []), make_df(spark, [], "doc_id BIGINT, label INT")
    )
    assert to_multiset(
        toxicity.score(documents(spark, [(1, "1d10t"), (2, None)]), empty_model)
    ) == to_multiset([(1, 0.0), (2, 0.0)])
    assert toxicity.score(documents(spark, []), empty_model).isEmpty()
