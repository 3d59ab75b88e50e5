import random
import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpusflow.llm.spot_signatures import (
    SpotSignatures,
    fingerprint_classes,
    format_fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    connected_component_ids,
    check_and_drop_passthrough,
    prose,
)
from tests.support import assert_same_rows, make_df, records


def extract_signatures(
    text: str | None, spec: SpotSignatures = SpotSignatures()
) -> set[tuple]:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    is_anchor_word = [word.decode() in spec.anchors for word in words]
    anchors = [i for i in range(len(words)) if i == 0 or is_anchor_word[i]]
    signatures = set()
    for anchor, next_anchor in pairwise([*anchors, len(words)]):
        use_every_word = len(anchors) == 1 or next_anchor - anchor > spec.max_gap
        for start in range(anchor, next_anchor if use_every_word else anchor + 1):
            lookahead = range(start + 1, min(start + 200, len(words)))
            content_words = [words[i] for i in lookahead if not is_anchor_word[i]]
            signatures.add(
                (
                    words[start],
                    *content_words[spec.distance - 1 :: spec.distance][: spec.chain],
                )
            )
    return signatures


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second) if first or second else 1.0


@pytest.mark.parametrize(
    "spec", [SpotSignatures(), SpotSignatures(("the", "de"), 3, 2, 9)]
)
def test_fingerprint_similarity_matches_jaccard_of_signatures(spark, sample, spec):
    texts = [doc["text"] for doc in sample.rows("documents")[:60]] + [
        t for _, t in EDGE_CASE_ROWS
    ]
    texts += ["the the the", "The End", "the end!", prose(random.Random(1), 5000)]
    pairs = [*pairwise(texts), *((text, (text or "")[:900]) for text in texts)]
    fingerprints_df = make_df(spark, "a string, b string", pairs).withColumns(
        {"x": spec(col("a")), "y": spec(col("b"))}
    )
    result = fingerprints_df.select(
        "a",
        "b",
        F.size("x").alias("size"),
        fingerprint_similarity(col("x"), col("y"), 0.2).alias("near"),
    )
    expected = []
    for a, b in pairs:
        similarity = jaccard(
            a_signatures := extract_signatures(a, spec), extract_signatures(b, spec)
        )
        expected.append(
            {
                "a": a,
                "b": b,
                "size": len(a_signatures),
                "near": similarity * (similarity >= 0.2),
            }
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("first", ["red", "the"])
def test_short_text_without_anchors_has_one_signature_per_word(spark, first):
    prefixes = [
        " ".join([first, *(f"w{n}" for n in range(size - 2))]) for size in range(4, 27)
    ]
    pairs_df = make_df(
        spark,
        "a string, b string",
        [(f"{prefix} oak", f"{prefix} elm") for prefix in prefixes],
    )
    spec = SpotSignatures()
    similarity = fingerprint_similarity(col("x"), col("y")).alias("near")
    fingerprints_df = pairs_df.withColumns({"x": spec(col("a")), "y": spec(col("b"))})
    for row in records(
        fingerprints_df.select("a", F.size("x").alias("size"), similarity)
    ):
        word_count = len(row["a"].split())
        assert row["size"] == word_count and row["near"] == pytest.approx(
            (word_count - 3) / (word_count + 3)
        )


def test_fingerprint_is_independent_of_other_rows(spark):
    long_text = prose(random.Random(2), 300_000)
    texts = [
        "it is the end",
        long_text,
        "it is the end",
        "and more",
        None,
        "",
        "it is the end",
        long_text,
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    fingerprints = records(
        docs.select(format_fingerprint(SpotSignatures()(col("text"))).alias("print"))
    )
    assert (
        fingerprints[0] == fingerprints[2] == fingerprints[6] != fingerprints[3]
        and fingerprints[1] == fingerprints[7]
    )
    assert fingerprints[4] == fingerprints[5] == {"print": ""}
    assert documents(spark, []).select(SpotSignatures()(col("text"))).collect() == []


def test_fingerprint_classes_match_brute_force(spark, sample):
    rng = random.Random(3)
    texts = [
        doc["text"] for doc in sample.rows("documents") if 900 < len(doc["text"]) < 2000
    ][:40]
    texts += [
        replace_random_words(rng, text, rng.randrange(40))[: rng.randrange(800, 2000)]
        for text in texts
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    signature_sets = [extract_signatures(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if signature_sets[a] and jaccard(signature_sets[a], signature_sets[b]) >= 0.5
    ]
    components = connected_component_ids([doc_id for doc_id, _ in rows], edges)
    expected = [
        {
            "doc_id": doc_id,
            "text": text,
            "set_size": len(signatures),
            "component_id": component,
        }
        for (doc_id, text), signatures, component in zip(
            rows, signature_sets, components
        )
    ]
    assert len(edges) > 10
    assert_same_rows(
        check_and_drop_passthrough(fingerprint_classes(documents(spark, rows), 0.5)),
        expected,
    )
