import html
import random
import re
import time

import pytest

from corpusflow.llm.main_text import extract_main_text, infer_wrappers
from corpusflow.llm.page_trees import parse_page
from corpusflow.llm.queries import page_articles
from corpusflow.llm.wrappers import TEXT, Term, generalise, build_page_wrapper
from tests.llm.corpora import (
    check_and_drop_passthrough,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, records


def fit_wrapper(*pages: str) -> Term:
    wrapper, *others = (build_page_wrapper(parse_page(page)) for page in pages)
    for other in others:
        generalise(wrapper, other)
    return Term.from_json(wrapper.to_json())


def assert_extracts(spark, pages: list[tuple]) -> None:
    pages_df = with_conflicting_columns(
        make_df(spark, "url string, html string, wanted string", pages)
    )
    actual = check_and_drop_passthrough(extract_main_text(pages_df.repartition(3)))
    assert len(actual) == len(pages)
    for row in actual:
        assert row["text"] == row["wanted"], row["html"][:2000]


@pytest.mark.parametrize(
    "pages, pattern",
    [
        (["<h1>a</h1><p>b", "<h1>c</h1><p>d<p>e"], "<h1>#text</h1>(<p>#text</p>)+"),
        (["<h1>a</h1><p>b", "<p>d"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<p>d", "<h1>a</h1><p>b"], "(<h1>#text</h1>)?<p>#text</p>"),
        (
            ["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d<dt>e<dd>f"],
            "(<dt>#text</dt><dd>#text</dd>)+",
        ),
        (
            [
                "<ul class=top10><li><p>a</ul>",
                "<ul class=top3><li><h2>b</h2><p>c<li><p>d</ul>",
            ],
            "<ul.top>(<li>(<h2>#text</h2>)?<p>#text</p></li>)+</ul>",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated(pages, pattern):
    assert fit_wrapper(*pages).pattern() == pattern


def test_wrapper_counts_all_text_when_site_has_no_template():
    rng = random.Random(1)

    def make_random_tree(depth: int) -> str:
        inner = (
            "".join(make_random_tree(depth - 1) for _ in range(3)) if depth else "text"
        )
        return f"<div class={prose(rng, 1, 'abcdef')}>{inner}</div>"

    terms = fit_wrapper(*(make_random_tree(3) for _ in range(100))).terms()
    assert sum(
        term.characters for term in terms if term.tag == TEXT
    ) == 100 * 3**3 * len("text")


def make_multi_layout_pages(num_layouts: int, outline: str) -> list[tuple]:
    # The site and its legal notices are synthetic test data.
    rng, pages = random.Random(4), []
    for layout in range(num_layouts):
        name = "x" + "".join(chr(ord("a") + int(digit)) for digit in str(layout))
        boilerplate = "".join(
            f"<div class={name}-{suffix}>{prose(rng, 30)}</div>" for suffix in "uvwxyz"
        )
        for page_index in range(4 + layout % 3):
            blocks = [prose(rng, 4), prose(rng, 15)]
            article = f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p><div>Tell a friend</div>"
            inner = f"<div class={name}-story>{article}</div><div class={name}-end>{boilerplate}</div>"
            markup = outline.format(name=name, inner=inner)
            pages.append(
                (f"//many.example/{layout}/{page_index}", markup, "\n".join(blocks))
            )
    return pages


@pytest.mark.parametrize(
    "outline", ["<body>{inner}", "<body><div class={name}>{inner}</div>"]
)
def test_learns_template_for_every_layout_of_large_host(spark, outline):
    pages = make_multi_layout_pages(120, outline)
    extra_pages = [
        ("//many.example/", None, ""),
        ("//a.example/", "<p>a", "a"),
        (None, "<p>b", "b"),
    ]
    assert_extracts(spark, [*pages, pages[0], *extra_pages])
    assert len(fit_wrapper(*(markup for _, markup, _ in pages)).terms()) > 2000


@pytest.mark.parametrize(
    "unit", ["a<b ", "<div>", "<!--", "<p a='", "</i>", "<h2>a<p>b", "<nav>"]
)
def test_pathological_markup_takes_linear_time(unit):
    start_time = time.process_time()
    fit_wrapper(unit * 50_000, unit * 40_000)
    assert time.process_time() - start_time < 20


def test_learns_template_without_semantic_markup(spark):
    rng, pages = random.Random(2), []
    boilerplate = prose(rng, 120)
    for page_index in range(40):
        blocks = [prose(rng, 4), *(prose(rng, 60) for _ in range(page_index % 5))]
        menu = "".join(
            f"<li><a href=/{n}>{prose(rng, 2)}</a>" for n in range(rng.randint(1, 9))
        )
        article = f"<h1>{blocks[0]}</h1>" + "".join(
            f"<p>{block}</p>" for block in blocks[1:]
        )
        teaser = f"<div><h3>{prose(rng, 12)}</h3></div>" * (page_index % 3 == 0)
        markup = (
            f"<body><div><ul>{menu}</ul></div>{teaser}"
            f"<div>{article}<div>Tell a friend</div></div><div>{boilerplate}</div></body>"
        )
        pages.append((f"https://Plain.example/{page_index}", markup, "\n".join(blocks)))
    assert_extracts(spark, pages)


def test_removes_tagged_boilerplate_and_handles_edge_cases(spark):
    markup = """<!DOCTYPE html><HEAD><title>t</title><script>x = "</p><p>no"</script></HEAD>
        <header><h1>Site</h1></header><div class="cookie-notice">Accept?</div>
        <div class="page has-sidebar"><ARTICLE><header><h1>A &amp; B</h1><p>By me</p></header>
        <p title="a>b">one <b>t</b>wo<br>three&nbsp;\n 1 < 2<span class=ad>Buy</span>.<!-- <p>x -->
        <ul><li>first<li><a href=/>linked</a> second</ul><form><p>Mail</p></form>
        <p hidden>unseen</p><pre>&lt;p&gt;</pre>tail<section id=comments><article>Me too</article>
        </section></ARTICLE><aside>More</aside></div><footer>End</footer>"""
    expected = "A & B\none two three 1 < 2.\nfirst\nlinked second\n<p>\ntail"
    paragraphs = [prose(random.Random(n), 20) for n in range(10_000)]
    assert_extracts(
        spark,
        [
            *[("http://copies.example/", markup, expected)] * 5,
            (None, markup, expected),
            ("no url", "just text", "just text"),
            ("http://a.example/1", None, ""),
            ("http://a.example/2", "", ""),
            ("http://a.example/3", "<nav>Only a menu</nav>", ""),
            (
                "http://b.example/",
                "<main><p>" + "<p>".join(paragraphs),
                "\n".join(paragraphs),
            ),
            (
                "http://c.example/",
                "<div>" * 5000 + "deep &#" + "1" * 5000 + ";",
                "deep �",
            ),
            ("http://d.example/", "<body><form><div><p>All in a form", "All in a form"),
        ],
    )


@pytest.mark.parametrize("depth", [63, 70, 100, 5000])
def test_extraction_is_independent_of_nesting_depth(spark, depth):
    article = (
        "<article><p>story</p><div class=comments>y</div></article><footer>z</footer>"
    )
    pages = [
        (f"//{i}.example/", open_tags * depth + advert + article, "story")
        for i, open_tags in enumerate(["<div>", "<ul><li>", "<main>"])
        for advert in ("", "<div class=ad>x</div>")
    ]
    for i in range(5):
        plain_markup = (
            f"<div><p>Story {i}</p></div><div>The same long notice on every page</div>"
        )
        pages.append(
            (f"//plain.example/{i}", "<div>" * depth + plain_markup, f"Story {i}")
        )
    assert_extracts(spark, pages)


def test_unmatched_end_tags_in_deeply_nested_markup_take_linear_time():
    start_time = time.process_time()
    assert len(fit_wrapper("<div>" * 50_000 + "</p>" * 50_000).terms()) == 50_001
    assert time.process_time() - start_time < 20


def test_wrapper_inference_uses_all_pages_regardless_of_partitioning(spark):
    pages = [
        (f"//hot.example/{n}", f"<h2>{n}</h2><p>{n}</p>" * (n % 9 + 1))
        for n in range(300)
    ]
    pages_df = make_df(spark, "url string, html string", pages)
    (wrapper_row,) = records(infer_wrappers(pages_df.repartition(4)))
    assert Term.from_json(wrapper_row["wrapper"]).pages == 300
    assert records(infer_wrappers(pages_df.coalesce(1))) == [wrapper_row]


def test_empty_table(spark):
    assert_extracts(spark, [])


def test_page_articles_on_sample_data(spark, sample):
    expected = []
    for page in sample.rows("pages"):
        article = re.search("(?s)<article>(.*)</article>", page.pop("html"))[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append({**page, "text": text, "n_chars": len(text)})
    assert_same_rows(page_articles(spark, sample.dir), expected)
