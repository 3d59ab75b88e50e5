import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from corpusflow.llm.token_counts import (
    SegmentCounter,
    SegmentTree,
    apply_edits,
    count_tokens,
)
from corpusflow.llm.token_ids import tokenizer_file
from corpusflow.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    check_and_drop_passthrough,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\xa0",
    "\x1c",
    "the",
    "ing",
    "'",
    "s",
    "'ll",
    "12",
    "🙂",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
EDITS_SCHEMA = "edits array<struct<start: long, end: long, replacement: string>>"


@pytest.fixture(scope="module")
def ranks() -> str:
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def counter(ranks) -> SegmentCounter:
    return SegmentCounter(ranks, segment_chars=2)


@pytest.fixture(scope="module")
def true_count():
    """Return a reference full-text token counter using the same vocabulary in another library."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@given(
    TEXTS,
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 12), TEXTS), max_size=8),
)
def test_incremental_count_matches_full_count_after_each_edit(
    counter, true_count, text, edits
):
    tree = SegmentTree.over(counter.segments(text))
    assert tree.tokens[1] == true_count(text)
    for start, length, replacement in edits:
        expected = text[:start] + replacement + text[start + length :]
        text, _ = counter.edit(text, tree, start, start + length, replacement)
        assert (text, tree.tokens[1]) == (expected, true_count(expected))
        for sums in (tree.chars, tree.tokens):
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )
        tree = SegmentTree.parse(bytes(tree))


@pytest.mark.parametrize("length", [100, 101, 102, 103, 202, 1_100_000])
def test_counts_tokens_in_long_whitespace_runs(counter, true_count, length):
    text = "\n" * length + "a" + "\n" * (length % 1000)
    assert SegmentTree.over(counter.segments(text)).tokens[1] == true_count(text)


def test_rejects_tree_built_from_different_text(counter):
    with pytest.raises(ValueError, match="another text"):
        counter.edit("longer", SegmentTree.over(counter.segments("short")), 0, 1, "")


def test_stored_trees_update_incrementally_and_handle_edge_cases(
    spark, ranks, true_count
):
    invalid_edits = [None, (None, 3, "x"), (2, None, "x")]
    edits = [(-5, 1, "Ünder "), (9, 12, None), *invalid_edits, (10**9, 0, " end")]
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(random.Random(1), 100_000)),
        (2, "x" * 9 + " " + "y" * 5000),
    ]
    docs = make_df(
        spark,
        f"doc_id long, text string, {EDITS_SCHEMA}",
        [(*row, edits) for row in rows],
    )
    counts_df = materialize(count_tokens(with_conflicting_columns(docs), ranks))
    assert all(
        row["n_tokens"] == true_count(row["text"])
        for row in check_and_drop_passthrough(counts_df)
    )

    actual = check_and_drop_passthrough(
        apply_edits(counts_df.withColumn("before", col("text")), ranks)
    )
    assert len(actual) == len(rows)
    for row in actual:
        after_first_edit = "Ünder " + (row["before"] or "")[1:]
        assert row["text"] == f"{after_first_edit[:9]}{after_first_edit[12:]} end"
        assert row["n_tokens"] == true_count(row["text"])
        assert row["doc_id"] != 1 or row["reencoded_chars"] < 1000


def test_missing_trees_missing_edits_and_empty_tables(spark, ranks, true_count):
    docs = make_df(
        spark,
        f"body string, token_tree binary, {EDITS_SCHEMA}",
        [("two words", None, None)],
    )
    (row,) = apply_edits(docs, ranks, text="body").collect()
    assert (row.body, row.n_tokens, row.reencoded_chars) == ("two words", 2, 0)
    assert check_and_drop_passthrough(count_tokens(documents(spark, []), ranks)) == []
