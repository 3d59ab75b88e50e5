import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corpusflow.llm.queries import repeated_strings
from corpusflow.llm.repeats import remove_repeats, deduplicate_substrings
from corpusflow.llm.suffix_sort import deep_shallow_sort
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    check_and_drop_passthrough,
    prose,
)
from tests.support import assert_same_rows


def brute_force(texts: list[str | None], length: int) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + length]
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if counts[data[offset : offset + length]] > 1:
                repeat_mask[offset : offset + length] = b"\x01" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", repeat_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    expected = [
        {
            "doc_id": doc_id,
            "text": text,
            "repeated_spans": spans,
            "kept_bytes": kept_bytes,
        }
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, brute_force([t for _, t in rows], length)
        )
    ]
    result = remove_repeats(documents(spark, rows), length, **options)
    assert_same_rows(check_and_drop_passthrough(result), expected)


@given(
    st.lists(st.lists(st.lists(st.integers(0, 95), max_size=3), min_size=1), min_size=1)
)
def test_deep_shallow_sort_orders_each_bucket(buckets):
    def make_byte_string(changes: list[int]) -> bytes:
        return bytes(
            sum(85 * (c % 3) for c in set(changes) if c // 3 == offset)
            for offset in range(32)
        )

    buckets = [[make_byte_string(changes) for changes in bucket] for bucket in buckets]
    strings = [string for bucket in buckets for string in bucket]
    bucket_start_mask = np.array(
        [i == 0 for bucket in buckets for i in range(len(bucket))]
    )
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 32)
    order, lcp_lengths = deep_shallow_sort(matrix, bucket_start_mask, shallow_depth=8)
    expected = [string for bucket in buckets for string in sorted(bucket)]
    assert sorted(order) == list(range(len(strings)))
    assert [strings[row] for row in order] == expected
    assert lcp_lengths.tolist() == [
        0 if is_bucket_start else len(os.path.commonprefix(expected[i - 1 : i + 1]))
        for i, is_bucket_start in enumerate(bucket_start_mask)
    ]


def test_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    rng = random.Random(1)
    passage = prose(rng, 60)
    article = prose(rng, 400)
    long_text = prose(rng, 200_000)
    boundary_text = "".join(rng.choices("xyz", k=400))
    texts = [
        article,
        article,
        article,
        replace_random_words(rng, article, 8),
        long_text + passage + long_text[70_000:70_300],
    ]
    texts += [f"{prose(rng, n)} {passage} {prose(rng, 30 - n)}" for n in range(30)]
    texts += [
        f"1{boundary_text[:200]}2",
        f"3{boundary_text[:200]}4",
        f"5{boundary_text[200:399]}6",
        f"7{boundary_text[200:399]}8",
    ]
    texts += ["q" * 200, "w" * 201, "ab" * 40_000 + prose(rng, 50), prose(rng, 5) * 30]
    # A passage split across adjacent rows must not count as a repeat.
    split_passage = prose(rng, 90, "abc")
    texts += [
        split_passage[:300],
        prose(rng, 20) + split_passage[:150],
        split_passage[150:300] + prose(rng, 20),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS, (0, article)], 200
    )


@pytest.mark.parametrize("length, max_group", [(200, 4), (14, 2)])
def test_splitting_oversized_groups_preserves_result(spark, length, max_group):
    rng = random.Random(length)
    passage = prose(rng, length // 3, "ab")
    texts = [
        prose(rng, rng.randrange(40), "ab")
        + passage[rng.randrange(length // 2) : -rng.randrange(1, length // 2)]
        + prose(rng, rng.randrange(40), "ab")
        for _ in range(40)
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], length, max_group=max_group
    )


def test_deduplication_preserves_multibyte_characters(spark):
    shared = "0123456789" + "abcdefghij"
    rows = [
        (1, f"ä{shared}é"),
        (2, f"Ĥ{shared}è"),
        (3, f" {shared}"),
        (4, None),
        (5, ""),
    ]
    cleaned = check_and_drop_passthrough(
        deduplicate_substrings(documents(spark, rows), min_length=20)
    )
    assert {row["doc_id"]: row["text"] for row in cleaned} == {
        1: "äé",
        2: "Ĥè",
        4: None,
        5: "",
    }


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 200)


def test_repeated_strings_on_sample_data(spark, sample):
    docs = sample.rows("documents")
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_removed": len(doc["text"].encode()) - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force([doc["text"] for doc in docs], 200)
        )
    ]
    assert_same_rows(repeated_strings(spark, sample.dir), expected)
