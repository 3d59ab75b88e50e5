import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corpusflow.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
    viterbi,
)
from corpusflow.llm.queries import predicted_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    check_and_drop_passthrough,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, records

# Alphabets of synthetic languages. The first two share a script and most of their letters.
ALPHABETS = {"aa": "aeioumnlrs", "bb": "aeiouktprs", "cc": "абвгдежзик"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (prose(rng, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    rows += [(None, "aa"), ("42", "aa"), (prose(rng, 500, "αβγ"), None)]
    return train_language_model(
        with_conflicting_columns(make_df(spark, "text string, lang string", rows)), 20
    )


@given(st.lists(st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=6), max_size=4))
def test_viterbi_finds_optimal_label_sequence(sequences):
    def score_path(emissions: list[tuple], labels: tuple) -> int:
        num_switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(emission[label] for emission, label in zip(emissions, labels))
            - 4 * num_switches
        )

    scores = (
        np.array(
            [emission for emissions in sequences for emission in emissions], np.float32
        )
        .reshape(-1, 3)
        .T
    )
    offsets = np.cumsum([0, *map(len, sequences)])
    labels = viterbi(scores, offsets, penalty=4)
    for emissions, (start, end) in zip(sequences, pairwise(offsets)):
        best_score = max(
            score_path(emissions, path)
            for path in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, labels[start:end]) == best_score


def test_detects_language_spans_in_mixed_text(spark, model):
    rng = random.Random(2)
    parts = [
        prose(rng, 90, ALPHABETS["aa"]) + " manomel ",
        "kitakup " + prose(rng, 30, ALPHABETS["bb"]) + " ",
        prose(rng, 2, ALPHABETS["cc"]),
    ]
    rows = [(1, "".join(parts)), (2, parts[0] + "kitakup " + parts[0])]
    mixed_doc, loanword_doc = check_and_drop_passthrough(
        identify_languages(documents(spark, rows), model)
    )
    bounds = pairwise(np.cumsum([0, *map(len, parts)]))
    assert mixed_doc["lang_spans"] == [
        {"lang": lang, "start": start, "end": end}
        for lang, (start, end) in zip(ALPHABETS, bounds)
    ]
    assert mixed_doc["lang_pred"] == "aa" and 0.6 < mixed_doc["score"] < 0.85
    assert [span["lang"] for span in loanword_doc["lang_spans"]] == ["aa"]


def test_handles_edge_case_rows(spark, model):
    long_text = prose(random.Random(3), 40_000, ALPHABETS["bb"]).upper()
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 ²"), (2, "αβγ δ"), (3, long_text), (4, "ж")]
    predictions = check_and_drop_passthrough(
        identify_languages(documents(spark, rows), model)
    )
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    by_doc_id = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in predictions}
    assert [by_doc_id[doc_id] for doc_id in (-1, -2, -3, 1)] == [("und", 0)] * 4
    assert [by_doc_id[doc_id] for doc_id in (2, 3, 4)] == [
        ("aa", 0),
        ("bb", 1),
        ("cc", 1),
    ]
    filtered_rows = check_and_drop_passthrough(
        filter_by_language_score(documents(spark, rows[:3] + rows[-4:]), model)
    )
    assert filtered_rows == [
        {"doc_id": 3, "text": long_text},
        {"doc_id": 4, "text": "ж"},
    ]


def test_handles_untrained_model_and_empty_input(spark, model):
    untrained_model = train_language_model(
        make_df(spark, "text string, lang string", [("word", None)])
    )
    predictions = check_and_drop_passthrough(
        identify_languages(documents(spark, EDGE_CASE_ROWS), untrained_model)
    )
    assert {(row["lang_pred"], row["score"]) for row in predictions} == {("und", 0)}
    assert (
        filter_by_language_score(
            documents(spark, EDGE_CASE_ROWS), untrained_model
        ).count()
        == 5
    )
    assert (
        check_and_drop_passthrough(identify_languages(documents(spark, []), model))
        == []
    )
    (null_text_doc,) = check_and_drop_passthrough(
        identify_languages(documents(spark, [(1, None)]), model)
    )
    assert null_text_doc["lang_spans"] == []


def test_held_out_accuracy_on_sample(spark, sample):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample.rows("documents")}
    predictions = records(predicted_languages(spark, sample.dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97
