import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.functions.chunking import TextSplitter
from tests.brute_force.text import chunks

FRAGMENTS = st.sampled_from(["a", "🌲", "word", "x" * 17, " ", ". ", ".", "\n", "\n\n"])
TEXTS = st.lists(FRAGMENTS).map("".join)
SPLITTERS = st.integers(2, 20).flatmap(
    lambda size: st.builds(TextSplitter, st.just(size), st.integers(0, size - 1))
)


@pytest.mark.parametrize("text", [None, "", " \n\u3000"])
def test_blank_text_has_no_chunks(text):
    assert TextSplitter().split(text) == []


def test_overlap_aligns_with_split_boundaries():
    assert TextSplitter(8, 3).split("aa bb cc dd ee") == ["aa bb cc", "cc dd", "dd ee"]


def test_oversized_word_is_split_by_character():
    assert [len(chunk) for chunk in TextSplitter().split("a" * 2500)] == [
        1000,
        1000,
        700,
    ]


def test_oversized_word_is_not_split_without_empty_separator():
    assert TextSplitter(5, 0, (" ",)).split("a bbbbbbbb c") == ["a", "bbbbbbbb", "c"]


def test_overlap_must_be_smaller_than_chunk_size():
    with pytest.raises(ValueError, match="chunk_overlap"):
        TextSplitter(10, 10)


@settings(max_examples=1000)
@given(TEXTS, SPLITTERS)
def test_split_matches_reference_implementation(text, splitter):
    assert splitter.split(text) == chunks(
        text, splitter.chunk_size, splitter.chunk_overlap
    )


@given(TEXTS, st.integers(1, 20))
def test_chunks_respect_size_limit_and_preserve_content(text, size):
    text_chunks = TextSplitter(size, 0).split(text)
    assert all(len(chunk) <= size for chunk in text_chunks)
    assert "".join("".join(text_chunks).split()) == "".join(text.split())
