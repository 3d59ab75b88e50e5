import random

import pytest

from corpusflow.operators.keywords import StoredKeywordIndex, score_candidates
from corpusflow.operators.web_search import index_pages, search_pages
from corpusflow.sources.catalog import Warehouse
from tests.brute_force.text import make_bm25_scorer, rank_scores
from tests.support import assert_same_rows, executed_plan, make_df, settings, values

REQUEST_SCHEMA = "request_id long, search_query string, topic string, max_results int"


@pytest.fixture(scope="module")
def pages():
    """Generate pages with Zipf-distributed terms, where term n has relative frequency 1/n."""
    rng, term_ranks = random.Random(0), range(1, 400)

    def generate_text() -> str:
        sampled_ranks = rng.choices(
            term_ranks, [1 / n for n in term_ranks], k=rng.randint(20, 90)
        )
        return " ".join(f"w{n}" for n in sampled_ranks)

    return [
        (f"u{n}", "news" if n % 200 == 0 else None, generate_text())
        for n in range(2000)
    ]


@pytest.fixture(scope="module")
def index(spark, pages):
    return index_pages(make_df(spark, "url string, topic string, text string", pages))


def test_prunes_candidates_for_frequent_terms(spark, index):
    search_rows = [(1, ["w1"], 5), (2, ["w1", "w2", "w300"], 5)]
    searches = make_df(
        spark, "search_id long, query_terms array<string>, depth int", search_rows
    )
    assert (
        max(
            values(
                score_candidates(index, searches).groupBy("search_id").count(), "count"
            )
        )
        < 50
    )


def test_stored_index_matches_brute_force_bm25(spark, tmp_path, pages, index):
    index.store(Warehouse(spark, "keywords", str(tmp_path)), "pages")
    stored_index = StoredKeywordIndex(
        Warehouse(spark, "keywords", str(tmp_path)), "pages"
    )
    rng = random.Random(1)
    queries = [
        " ".join(f"w{int(400 ** rng.random())}" for _ in range(n % 5))
        for n in range(40)
    ]
    requests = [
        (n, query, "news" if n % 3 == 0 else None, n % 7)
        for n, query in enumerate(queries)
    ]
    requests.append((40, "w1 w9", None, 5000))

    scorer = make_bm25_scorer({url: text for url, _, text in pages})
    expected = []
    for request_id, query, topic, limit in requests:
        topic_urls = {
            url for url, page_topic, _ in pages if topic in (None, page_topic)
        }
        scores_by_url = {
            url: score for url, score in scorer(query).items() if url in topic_urls
        }
        for rank, url, score in rank_scores(scores_by_url, limit):
            expected.append(
                {"request_id": request_id, "rank": rank, "url": url, "score": score}
            )
    hits = search_pages(stored_index, make_df(spark, REQUEST_SCHEMA, requests))
    assert_same_rows(hits.drop("raw_content"), expected)

    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        plan = executed_plan(
            stored_index.postings(make_df(spark, "term string", [("w7",), ("w8",)]))
        )
    assert "PushedFilters: [In(shard" in plan and "text:string" not in plan
