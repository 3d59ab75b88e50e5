import html as standard
import sys
import time
from html.entities import html5

import pytest

from corpusflow.functions import html
from corpusflow.functions.text import decode_entities_sql, normalize_whitespace_sql
from tests.support import make_df

PAGE_SQL = html.strip_non_content_sql("source")


def evaluate(spark, expression, source):
    return (
        make_df(spark, "source string", [(source,)])
        .selectExpr(f"{expression} AS x")
        .first()
        .x
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>a<B>b</B><br>c</p>", "ab c"),
        ("<head><title>t</title></head><nav>n</nav><article>in</article>", "in"),
        ("<nav>n</nav><article>never closed", "n never closed"),
        ("a<script>'</p>'</script>b", "ab"),
        ("a<script>never closed<p>b", "a"),
        ("a<!-- never closed <p>b", "a"),
        ("1 < 2 &lt;p&gt;", "1 < 2 <p>"),
    ],
)
def test_extracts_text(spark, source, expected):
    assert (
        evaluate(spark, html.text_sql(html.content_sql(PAGE_SQL, "false")), source)
        == expected
    )


def test_renders_markdown(spark):
    source = "<h2>Head</h2><ul><li><a href='/a?b&amp;c'>one</a><li>two</ul><p> </p>tail<img src=x>"
    expected = "## Head\n\n- [one](/a?b&c)\n\n- two\n\ntail"
    assert evaluate(spark, html.markdown_sql(PAGE_SQL), source) == expected


def test_decodes_all_named_entities(spark):
    source = " ".join(f"&{name}" for name in html5 if name.endswith(";"))
    assert evaluate(spark, decode_entities_sql("source"), source) == standard.unescape(
        source
    )


def test_preserves_invalid_numeric_character_references(spark):
    source = "&#0; &#xD800; &#x110000; &#99999999999; &#; &#x;"
    assert evaluate(spark, decode_entities_sql("source"), source) == source


def test_whitespace_normalization_matches_python_split(spark):
    characters = [
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    ]
    source = "x".join(characters) + "".join(characters[:100])
    assert evaluate(spark, normalize_whitespace_sql("source"), source) == " ".join(
        source.split()
    )


@pytest.mark.parametrize(
    ("unit", "end", "shown"),
    [
        ("if a<b then ", "", "if a<b then "),
        ("<article>word ", "", "word "),
        ("<head>word ", "", "word "),
        ("<title>word ", "", "word "),
        ("<article ", ">", ""),
        ("<a ", ">", ""),
        ("<img <link ", "", "<img <link "),
    ],
)
def test_large_page_with_unclosed_tags_renders_fully_within_time_limit(
    spark, unit, end, shown
):
    repeats = 2**20 // len(unit)
    content_expr = html.content_sql("page", "false")
    expressions = [html.text_sql(content_expr), html.markdown_sql(content_expr)]
    expressions += [
        html.title_sql("page"),
        html.images_sql("page"),
        html.favicon_sql("page"),
    ]
    source_df = make_df(
        spark, "source string", [(f"<p>{unit * repeats}{end}end",)]
    ).repartition(1)
    start_time = time.monotonic()
    (rendered,) = (
        source_df.selectExpr(f"{PAGE_SQL} AS page")
        .selectExpr(*expressions)
        .toDF(*"abcde")
        .collect()
    )
    assert time.monotonic() - start_time < 30
    is_complete = [
        text.replace("\n\n", " ") == f"{shown * repeats}end" for text in rendered[:2]
    ]
    assert (is_complete, *rendered[2:]) == ([True, True], None, [], None)
