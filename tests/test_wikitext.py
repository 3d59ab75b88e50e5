import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from corpusflow.functions.wikitext import strip_wikitext
from tests.brute_force.text import strip_markup


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (None, ""),
        ("{{only}}", ""),
        ("a {{x{{y}}}} ''b'' [[C]] &amp; d", "a b C & d"),
        ("a {{t|{{{p|}}}}} b", "a b"),
        ("a {{open {{closed}} b", "a {{open b"),
        ("a }} b ]] c", "a }} b ]] c"),
        ("[[open [[Target|label]]s", "[[open labels"),
        ("[[fIle:x.jpg|thumb|[[inner]]]][[Category:C]]kept", "kept"),
        ("a<!-- {{ -->b}}<!-- open", "ab}}<!-- open"),
        ('a<ref name="n" />b<ref>{{cite}}</ref>c<references />', "abc"),
        (
            "[http://x.example two words] [https://y.example] http://z",
            "two words http://z",
        ),
        ("1 < 2 <small>tiny</small><br />", "1 < 2 tiny"),
        ("== Head ==\n=== a = b ===\nx = y =", "Head a = b x = y ="),
        ("* one\n#: two\n * three", "one two * three"),
        (
            "{| class=x\n|+ cap\n! a !! b\n|-\n| c || d\n|}\ne || f",
            "cap a b c d e || f",
        ),
        ("&amp;lt; &lt;b&gt; a&nbsp;b it's", "&lt; <b> a b it's"),
    ],
)
def test_strips_markup_to_plain_text(markup, expected):
    assert strip_wikitext(markup) == expected


def nested(inner):
    markup_formats = [
        "{{t|%s }}",
        "[[T|%s ]]",
        "[[File:f|%s ]]",
        "''%s ''",
        "<b>%s</b>",
        "\n* %s\n",
    ]
    content_strategy = st.lists(inner, max_size=4).map(" ".join)
    return st.builds(str.__mod__, st.sampled_from(markup_formats), content_strategy)


@given(
    st.recursive(
        st.sampled_from(["word", "&amp;", "<!-- x -->", "{{{p}}}", "é"]), nested
    )
)
def test_nested_markup_stripping_matches_reference(markup):
    assert strip_wikitext(markup) == strip_markup(markup)


@pytest.mark.parametrize(
    "opener", ["{{ ", "{", "[[ ", "<!-- ", "<ref>", "<ref ", "<b ", "[http://x ", "="]
)
def test_many_unclosed_delimiters_are_parsed_within_time_limit(opener):
    start_time = time.process_time()
    strip_wikitext(opener * 200_000 + " end")
    assert time.process_time() - start_time < 5


def test_deep_nesting_does_not_exceed_recursion_limit():
    assert strip_wikitext("a " + "{{t|" * 50_000 + "}}" * 50_000 + " b") == "a b"


def test_only_complete_entities_are_decoded():
    url = "http://x.org/?a=1&copy=2&section=3&region=eu"
    assert (
        strip_wikitext(f"{url} &copy; &#169; &#xA9; &copyright;")
        == f"{url} © © © &copyright;"
    )
