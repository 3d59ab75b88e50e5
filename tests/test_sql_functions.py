"""Tests for calling the SQL functions with literals, named arguments and default values."""

import json
import random

import pytest

from corpusflow import schemas
from corpusflow.operators.web_pages import extract_url_lists
from corpusflow.sources.catalog import Warehouse
from corpusflow.sql import (
    register_market_functions,
    register_registry_functions,
    register_web_functions,
)
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import make_df, measure_shuffle_bytes, values


@pytest.fixture
def call(spark):
    return lambda expression: json.loads(spark.sql(f"SELECT {expression}").first()[0])


def make_input_dfs(spark, *table_names):
    return [make_df(spark, *EDGE_CASE_TABLES[name]) for name in table_names]


def test_registry_functions(spark, call):
    companies, officers, filings = make_input_dfs(
        spark, "companies", "officers", "filings"
    )
    register_registry_functions(companies, officers, filings)
    response = call("search_companies(query => 'shell LTD')")
    assert (len(response["items"]), response["total_results"]) == (10, 130)
    assert call("get_company_profile('0001')")["title"] == "Shell 1 LTD"
    assert len(call("get_company_officers(company_number => '7')")["items"]) == 35
    assert len(call("get_filing_history('7', start_index => 270)")["items"]) == 5
    assert call("get_filing_history('a\"b')") == {
        "error": 'No data found for company: a"b'
    }

    renamed_companies = make_df(spark, schemas.COMPANY, [("0001", "Renamed")])
    register_registry_functions(renamed_companies, officers, filings)
    assert call("get_company_profile('0001')")["title"] == "Renamed"


def test_market_functions(spark, call):
    register_market_functions(
        *make_input_dfs(spark, "api_responses", "price_ticks", "symbol_facts")
    )
    assert call("get_stock_info(symbol => 'EDGE')")["shortName"] == "café LTD"
    history = call(
        "get_stock_history(interval_val => '1d', period => '5d', symbol => 'ZERO')"
    )
    assert [bar["Date"] for bar in history["data"]] == ["2025-03-31", "2025-04-02"]
    assert (
        call("get_financials('EDGE', 'income')")["data"]["2022-12-31"]["Net Income"]
        is None
    )
    assert call("get_financials('none', 'equity')")["error"].startswith(
        "Invalid statement_type"
    )
    assert len(call("get_recommendations('EDGE')")["recommendations"]) == 5
    assert call("get_dividends('NULLS')") == {
        "error": "No dividend data found for symbol: NULLS"
    }


def test_web_functions(spark, call):
    register_web_functions(*make_input_dfs(spark, "web_pages"))
    assert len(call("web_search(search_query => 'river')")["results"]) == 5
    (hit,) = call("web_search('second', search_depth => 'advanced', max_results => 1)")[
        "results"
    ]
    assert [passage["chunk_text"] for passage in hit["passages"]] == ["second stone"]
    page = {"url": "https://site.example/tie", "content": "second stone"}
    assert call("web_extract(urls => 'https://site.example/tie')") == {
        "results": [page]
    }
    error_response = {"error": "No content found for url: nowhere"}
    assert call("web_extract('nowhere')") == error_response
    assert call(f"web_extract_all('{page['url']}')") == {
        "results": [page],
        "failed": [],
    }
    batch_response = call(
        f"web_extract_all('{json.dumps(['nowhere', page['url'], page['url']])}')"
    )
    assert batch_response == {
        "results": [page],
        "failed": [{"url": "nowhere", **error_response}],
    }


def test_extract_url_lists_returns_one_row_per_call_and_distinct_url(spark):
    url = "https://site.example/tie"
    call_rows = [(1, url, None), (2, json.dumps(['no"where', url, url]), "stone")]
    calls = make_df(spark, "call_id long, urls string, query string", call_rows)
    results = extract_url_lists(*make_input_dfs(spark, "web_pages"), calls)
    assert values(results, "call_id", "position", "content", "error") == [
        (1, 0, "second stone", None),
        (2, 0, None, 'No content found for url: no"where'),
        (2, 1, "second stone", None),
    ]


def test_warehouse_functions_are_callable_from_other_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, "lookups", str(tmp_path))
    market_dfs = make_input_dfs(spark, "api_responses", "price_ticks", "symbol_facts")
    register_registry_functions(
        *make_input_dfs(spark, "companies", "officers", "filings"), warehouse
    )
    register_market_functions(*market_dfs, warehouse)
    register_web_functions(*make_input_dfs(spark, "web_pages"), warehouse)
    new_session = spark.newSession()

    def call(expression):
        return json.loads(new_session.sql(f"SELECT lookups.{expression}").first()[0])

    assert call("search_companies(query => 'shell LTD')")["total_results"] == 130
    assert len(call("get_filing_history('7', start_index => 270)")["items"]) == 5
    assert len(call("get_stock_history('ZERO', '5d', '1d')")["data"]) == 2
    assert len(call("web_search('river', max_results => 2)")["results"]) == 2
    (page,) = call("web_extract('https://site.example/tie')")["results"]
    assert page["content"] == "second stone"


def test_registering_web_functions_does_not_shuffle_every_posting(spark, tmp_path):
    # Each synthetic page samples 400 terms from a shared 500-term vocabulary.
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(500)]
    bodies = [f"<p>{' '.join(rng.sample(vocabulary, 400))}</p>" for _ in range(500)]
    pages = [
        {"fetch_id": n, "url": f"u{n}", "html": html} for n, html in enumerate(bodies)
    ]
    fetches = make_df(spark, schemas.WEB_FETCH, pages)
    warehouse = Warehouse(spark, "wordy", str(tmp_path))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: register_web_functions(fetches, warehouse)
    )
    assert 0 < shuffle_bytes < 3 * sum(map(len, bodies))
