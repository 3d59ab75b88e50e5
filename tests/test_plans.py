"""Tests for physical plan properties that determine whether queries scale to large datasets."""

import os
import re

import pytest

from corpusflow.plans import articles, companies, feeds, stocks, vectors
from tests.support import settings


@pytest.fixture
def plan_of(spark):
    """Yield a function that returns a query's physical plan with auto-broadcast joins disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    with settings(spark, conf):
        yield lambda query: query(
            spark, data_dir
        )._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        companies.sql_registry_functions,
        companies.link_quotes_to_companies,
        companies.get_filing_history,
        stocks.sql_market_functions,
        stocks.history_with_dividends,
        vectors.vector_neighbours,
    ],
)
def test_every_join_and_window_has_a_key(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(query)
    )


@pytest.mark.parametrize(
    ("query", "step"),
    [
        (feeds.chunk_changes, "strip_wiki_markup("),
        (feeds.chunk_changes, "split_into_chunks("),
        (feeds.chunk_changes, "text:string"),
        (feeds.clean_changes, "strip_wiki_markup("),
        (feeds.top_markup_removed, "strip_wiki_markup("),
        (articles.pick_latest_revision, "from_xml("),
    ],
)
def test_expensive_steps_run_once(plan_of, query, step):
    assert plan_of(query).count(step) == 1


@pytest.mark.parametrize(
    "query",
    [
        articles.corpus_stats,
        feeds.sample_changes,
        feeds.article_history,
        feeds.feed_consistency_audit,
    ],
)
def test_unused_text_column_is_pruned(plan_of, query):
    assert "text:string" not in plan_of(query)


@pytest.mark.parametrize("query", [stocks.ticker_report])
def test_rendering_and_lookups_avoid_python_udfs(plan_of, query):
    assert not re.search("EvalPython|InArrow|InPandas", plan_of(query))


@pytest.mark.parametrize(
    "query", [feeds.cleaning_stats, feeds.article_history, stocks.get_stock_info]
)
def test_latest_rows_are_selected_before_shuffle(plan_of, query):
    assert "row_number(), 1, Partial" in plan_of(query)


def test_literal_symbol_filter_is_pushed_down_to_tick_scan(plan_of):
    def query_stock_history(spark, data_dir):
        stocks.sql_market_functions(spark, data_dir)
        return spark.sql("SELECT get_stock_history('ABC', '1y', '1d')")

    assert re.search(
        r"price_ticks.*PushedFilters: [^\]]*\(symbol,ABC\)",
        plan_of(query_stock_history),
    )


def test_filters_are_pushed_down_to_scans(plan_of):
    plan = plan_of(stocks.get_dividends)
    assert "EqualTo(kind,dividend)" in plan and "EqualTo(tool,get_dividends)" in plan
