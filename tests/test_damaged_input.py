"""Differential fuzz tests against reference parsers, using corrupted synthetic XML, JSON and HTML."""

import json
import random
from datetime import date
from xml.etree import ElementTree

from pyspark.sql.functions import isnotnull

from corpusflow import schemas
from corpusflow.functions.documents import validate_json_object
from corpusflow.operators import web_pages
from corpusflow.operators.pages import parse_pages
from corpusflow.operators.responses import parse_company_search, parse_stock_info
from tests.awkward_tables import NOON, make_page_xml, revision
from tests.brute_force.web import render
from tests.support import assert_same_rows, make_df, records


def corrupted_variants(text, insert_chars, ending=""):
    """Yield variants of the text with a truncation, deletion or insertion at each position."""
    for position in range(len(text)):
        head, tail = text[:position], text[position:]
        yield from {
            head,
            head + ending,
            head + tail[1:],
            *(head + x + tail for x in insert_chars),
        }


def test_xml_well_formed_flag_matches_elementtree(spark):
    def is_well_formed(xml):
        try:
            return ElementTree.fromstring(xml) is not None
        except ElementTree.ParseError:
            return False

    revision_xml = revision(1, "a & <b> é🌲").replace(
        "</id>", "</id><minor/><sha1 a='1'>x&#38;</sha1>"
    )
    variants = set(
        corrupted_variants(
            make_page_xml(1, "T", revision_xml, to='R"'),
            '<>&"/ x\x01',
            ending="\n</page>",
        )
    )
    rows = [(i, date(2025, 1, 1), xml) for i, xml in enumerate(variants)]
    parsed = records(parse_pages(make_df(spark, schemas.DUMP_RECORD, rows)))
    assert [
        r["page_xml"]
        for r in parsed
        if r["well_formed"] != is_well_formed(r["page_xml"])
    ] == []


def test_json_object_validation_matches_stdlib(spark):
    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    payload = {"error": None, "sector": 'é"', "marketCap": 10, "trailingPE": -1.5e-9}
    payload |= {"items": [{"title": "x"}, {}], "other": {"list": [True, "\n", 0.5]}}
    variants = set(corrupted_variants(json.dumps(payload), "{}[],:\"'\\ 0.e-x\n"))
    bodies_df = make_df(spark, "body string", [(text,) for text in variants])
    validated = records(
        bodies_df.withColumn("valid", isnotnull(validate_json_object("body")))
    )
    assert [
        row["body"] for row in validated if row["valid"] != is_json_object(row["body"])
    ] == []

    for row in records(parse_stock_info(bodies_df)):
        fields = json.loads(row["body"]) if is_json_object(row["body"]) else {}
        assert (row["sector"], row["pe_ratio"]) == (
            fields.get("sector"),
            fields.get("trailingPE"),
        )
    assert {row["body"] for row in records(parse_company_search(bodies_df))} == variants


def test_malformed_html_rendering_matches_reference_implementation(spark):
    tokens = "<p> </p> <li> <H2> </h2> <b> </B> <br/> <article> </article> <head> </head>".split()
    tokens += [
        "<a href='u&amp;'>",
        "<a>",
        "</a>",
        "<img src='s' alt=\"a\">",
        "<title>",
        "</title>",
    ]
    tokens += ["<!-- <p> -->", "<script>'<i>'</script>", "<!DOCTYPE html>", "< ", ">"]
    tokens += ["word", "$1\\", " ", "\n", "&nbsp;", "&lt;", "& ", "é🌲"]
    rng = random.Random(0)
    pages = {
        str(n): "".join(rng.choices(tokens, k=rng.randrange(25))) for n in range(2000)
    }
    fetches_df = make_df(
        spark, schemas.WEB_FETCH, [(0, url, NOON, None, x) for url, x in pages.items()]
    )
    rendered_df = web_pages.get_latest_pages(fetches_df).select(
        "url",
        web_pages.page_title(),
        web_pages.page_text().alias("text_basic"),
        web_pages.page_text(whole=True).alias("text_advanced"),
        web_pages.page_markdown().alias("markdown_basic"),
        web_pages.page_markdown(whole=True).alias("markdown_advanced"),
        *web_pages.page_media(),
    )
    assert_same_rows(
        rendered_df, [{"url": url, **render(html)} for url, html in pages.items()]
    )
