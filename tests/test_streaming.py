"""Tests for streaming jobs, covering restarts between batches and replay of a written batch."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, lit

from corpusflow import schemas
from corpusflow.functions.embedders import Embedder
from corpusflow.operators.cleaning import compare_cleaning
from corpusflow.operators.web_search import search_pages
from corpusflow.sources.dumps import stream_dump
from corpusflow.sources.feed import ChangeFeed
from corpusflow.sources.tables import Table
from corpusflow.streaming import articles, market, registry
from corpusflow.streaming.batches import stream_parquet
from corpusflow.streaming.chunks import ChunkFeedIndex
from corpusflow.streaming.crawl import CrawlIndex
from tests.awkward_tables import (
    DUMP_DATES,
    NOON,
    make_article,
    make_dump_file,
    make_page_xml,
    prose,
    revision,
)
from tests.brute_force import articles as brute
from tests.brute_force.web import Crawl
from tests.support import make_arrow_table, assert_same_rows, make_df, values


def make_change(page_id, version, change_type, text=None):
    commit = {
        "_change_type": change_type,
        "_commit_version": version,
        "_commit_timestamp": NOON,
    }
    return {**make_article(page_id, version, text), **commit}


FIRST_CHANGES = [
    make_change(1, 5, "update_postimage", "''newer''"),
    make_change(2, 5, "delete"),
    make_change(3, 1, "insert", prose(50)),
    make_change(4, 1, "insert", "emptied later"),
    make_change(5, 2, "insert", "inserted again"),
]
LATER_CHANGES = [
    FIRST_CHANGES[0],
    make_change(1, 4, "insert", "late and older"),
    make_change(2, 4, "insert", "must not revive"),
    make_change(3, 6, "update_postimage", "shortened"),
    make_change(4, 6, "update_postimage", "{{nothing}}"),
    make_change(5, 2, "delete"),
]
CURRENT_ARTICLES = brute.current_articles(FIRST_CHANGES + LATER_CHANGES)


class FileStreamFixture:
    """Manage the input and checkpoint directories for a file-source stream."""

    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.folder = tmp_path / "inbox"
        self.checkpoint = tmp_path / "checkpoint"
        self.folder.mkdir()

    def follow(self, schema, batches, job, *job_args):
        """Run the job after each input batch, replay the last batch, then run with no new data."""

        def run_job():
            stream = stream_parquet(self.spark, str(self.folder), schema)
            return job(stream, *job_args, str(self.checkpoint))

        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(schema, rows), self.folder / f"{batch_id}.parquet"
            )
            assert len(run_job()) == 1
        for commit_file in (self.checkpoint / "commits").glob(f"*{len(batches) - 1}*"):
            commit_file.unlink()
        assert run_job() == [0]
        assert run_job() == []


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamFixture(spark, tmp_path)


def test_incremental_clean(spark, tmp_path, inbox):
    cleaned_table = articles.cleaned_table(spark, str(tmp_path / "cleaned"))
    batches = [FIRST_CHANGES, LATER_CHANGES]
    inbox.follow(
        schemas.ARTICLE_CHANGE, batches, articles.incremental_clean, cleaned_table
    )
    assert_same_rows(cleaned_table.read(), map(brute.cleaned, CURRENT_ARTICLES))
    latest_df = make_df(spark, schemas.ARTICLE, CURRENT_ARTICLES)
    assert_same_rows(
        compare_cleaning(latest_df, cleaned_table.read()), compare_cleaning(latest_df)
    )


def test_batches_from_new_checkpoint_are_not_skipped_as_committed(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path / "feed"))
    cleaned_table = articles.cleaned_table(spark, str(tmp_path / "cleaned"))
    for name, rows in {"first": FIRST_CHANGES, "later": LATER_CHANGES}.items():
        feed.append(make_df(spark, schemas.ARTICLE_CHANGE, rows), name)
        articles.incremental_clean(
            feed.stream_changes(), cleaned_table, str(tmp_path / name)
        )
    assert_same_rows(cleaned_table.read(), map(brute.cleaned, CURRENT_ARTICLES))


def test_change_feed_streams_from_starting_version(spark, tmp_path):
    feed, replica = (
        ChangeFeed(spark, str(tmp_path / name)) for name in ("feed", "replica")
    )
    feed.append(make_df(spark, schemas.ARTICLE_CHANGE, FIRST_CHANGES), "export")
    articles.replicate_changes(
        feed.stream_changes(2), replica, str(tmp_path / "checkpoint")
    )
    assert values(replica.read(), "_commit_version") == [2, 5, 5]


def test_stream_ignores_uncommitted_writes(spark, tmp_path, monkeypatch):
    def fail_before_success_marker(table, df, path):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        raise InterruptedError

    feed, replica = (
        ChangeFeed(spark, str(tmp_path / name)) for name in ("feed", "replica")
    )
    changes = make_df(spark, schemas.ARTICLE_CHANGE, FIRST_CHANGES)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Table, "_save", fail_before_success_marker)
        feed.append(changes, "export")
    for expected in ([], FIRST_CHANGES):
        articles.replicate_changes(
            feed.stream_changes(), replica, str(tmp_path / "checkpoint")
        )
        assert_same_rows(replica.read(), expected)
        feed.append(changes, "export")


def test_reembeds_only_edited_chunk(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path / "feed"))
    chunks = articles.chunks_table(spark, str(tmp_path / "chunks"))
    index = articles.index_table(spark, str(tmp_path / "index"))
    text = prose(50)
    for version, change_type in ((1, "insert"), (2, "update_postimage")):
        change = make_change(1, version, change_type, f"{text} Version {version}")
        feed.append(make_df(spark, schemas.ARTICLE_CHANGE, [change]), change_type)
        version_embedder = Embedder(
            "stamps", lambda text, version_tag=version: array(lit(float(version_tag)))
        )
        articles.follow_into_index(
            feed.stream_changes(), chunks, index, f"{tmp_path}/c", version_embedder
        )
    *unchanged, edited = values(index.read(), "embedding")
    assert unchanged and unchanged == [[1.0]] * len(unchanged) and edited == [2.0]


def test_follow_into_index(spark, tmp_path, inbox):
    chunks = articles.chunks_table(spark, str(tmp_path / "chunks"))
    index = articles.index_table(spark, str(tmp_path / "index"))
    batches = [FIRST_CHANGES, LATER_CHANGES]
    inbox.follow(
        schemas.ARTICLE_CHANGE, batches, articles.follow_into_index, chunks, index
    )
    assert_same_rows(chunks.read().drop("metadata"), brute.chunk_rows(CURRENT_ARTICLES))
    assert_same_rows(index.read().drop("metadata"), brute.index_rows(CURRENT_ARTICLES))


def test_chunk_index_applies_changes_and_is_searchable_after_each_run(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path / "feed"), schemas.CHUNK_CHANGE)
    index = ChunkFeedIndex(spark, str(tmp_path / "index"))
    checkpoint = tmp_path / "checkpoint"
    first_batch = [(f"c{n}", 2, n, "0", "insert", f"the word{n}") for n in range(30)]
    second_batch = [
        ("c1", 3, 1, "0", "delete", None),
        ("c2", 3, 2, "0", "update", "word1"),
    ]
    late_batch = [
        ("c1", 1, 1, "0", "insert", "word1"),
        ("c2", 1, 2, "0", "insert", "older"),
    ]
    requests = make_df(spark, "request_id long, search_query string", [(1, "word1")])
    runs = [
        (first_batch * 2, (30, 0), "c1"),
        (second_batch, (1, 1), "c2"),
        (late_batch, (2, 0), "c2"),
    ]
    for batch_id, (rows, expected_counts, expected_chunk_id) in enumerate(runs):
        feed.append(make_df(spark, schemas.CHUNK_CHANGE, rows), str(batch_id))
        assert index.follow(feed.stream_changes(), str(checkpoint)) == expected_counts
        for approximate in (False, True):
            assert values(index.search(requests, 1, approximate), "chunk_id") == [
                expected_chunk_id
            ]
    for commit_file in (checkpoint / "commits").glob("*2*"):
        commit_file.unlink()
    assert index.follow(feed.stream_changes(), str(checkpoint)) == (0, 0)
    assert values(index.read(), "embedded_version") == [2] * 28 + [3]


def test_keyword_index_updates_from_crawl_stream(spark, tmp_path, inbox):
    def make_fetch(fetch_id, url, html):
        fetched_at = NOON + timedelta(days=fetch_id)
        return {
            "fetch_id": fetch_id,
            "url": url,
            "fetched_at": fetched_at,
            "topic": None,
            "html": html,
        }

    first_batch = [
        make_fetch(2, "a", "river stone"),
        make_fetch(3, "b", "river"),
        make_fetch(4, "c", "old river"),
    ]
    second_batch = [
        make_fetch(1, "a", "late"),
        make_fetch(5, "a", None),
        make_fetch(6, "b", "<p>"),
        make_fetch(7, "c", "new"),
    ]
    index = CrawlIndex(spark, str(tmp_path / "index"))
    inbox.follow(schemas.WEB_FETCH, [first_batch, second_batch], index.follow)
    assert values(index.read(), "term", "url") == [
        ("new", "c"),
        ("river", "a"),
        ("stone", "a"),
    ]
    request = {"request_id": 1, "search_query": "river new"}
    hits = search_pages(
        index, make_df(spark, "request_id long, search_query string", [request])
    )
    assert_same_rows(
        hits.select("url", "score"), Crawl(first_batch + second_batch).search(request)
    )


def test_replicate_changes(spark, tmp_path, inbox):
    replica = ChangeFeed(spark, str(tmp_path / "replica"))
    batches = [FIRST_CHANGES * 2, [], LATER_CHANGES]
    inbox.follow(schemas.ARTICLE_CHANGE, batches, articles.replicate_changes, replica)
    assert_same_rows(replica.read(), FIRST_CHANGES + LATER_CHANGES[1:])


def test_ingest_dump_stream(spark, tmp_path, inbox):
    latest_table = articles.latest_articles_table(spark, str(tmp_path / "articles"))
    malformed_table = Table(
        spark, str(tmp_path / "malformed"), schemas.MALFORMED_RECORD
    )
    pages_by_dump_date = {
        DUMP_DATES[1]: [
            make_page_xml(1, "Newer", revision(1)),
            "<page>made up and cut short",
        ],
        DUMP_DATES[0]: [
            make_page_xml(1, "Older dump", revision(9)),
            make_page_xml(2, "Vanished", revision(1)),
        ],
    }
    merged_counts = []
    for dump_date, pages in pages_by_dump_date.items():
        (inbox.folder / f"dump_date={dump_date}").mkdir()
        (inbox.folder / f"dump_date={dump_date}" / "pages.xml").write_bytes(
            make_dump_file(*pages)
        )
        stream = stream_dump(spark, str(inbox.folder))
        merged_counts += articles.ingest_dump_stream(
            stream, latest_table, malformed_table, str(inbox.checkpoint)
        )
    assert merged_counts == [1, 2]
    latest_rows = values(latest_table.read(), "title", "dump_date")
    assert latest_rows == [("Newer", DUMP_DATES[1]), ("Vanished", DUMP_DATES[0])]
    assert malformed_table.read().count() == 1


def test_follow_ticks(spark, tmp_path, inbox):
    bars = market.bars_table(spark, str(tmp_path / "bars"))
    trades = market.trades_table(spark, str(tmp_path / "trades"))
    old_bar_start = datetime(2014, 1, 2, 9, 30)
    one_second = timedelta(seconds=1)
    first_batch = [
        (1, "A", old_bar_start + 5 * one_second, 10.0, 3),
        (2, "A", NOON, 20.0, None),
    ]
    late_batch = [
        first_batch[0],
        (3, "A", old_bar_start + one_second, 9.0, 4),
        (4, "A", NOON, None, 7),
    ]
    inbox.follow(
        schemas.PRICE_TICK,
        [first_batch, late_batch, first_batch],
        market.follow_ticks,
        bars,
        trades,
    )
    assert values(
        bars.read(), "bar_start", "open", "close", "volume", "tick_count"
    ) == [
        (old_bar_start, 9.0, 10.0, 7, 2),
        (NOON, 20.0, 20.0, 0, 1),
    ]


def test_tick_batch_reads_only_affected_month_partitions(spark, tmp_path, inbox):
    def generate_batches():
        yield [(1, "A", datetime(2014, 1, 2), 10.0, 3), (2, "A", NOON, 20.0, 1)]
        (old_file,) = tmp_path.glob("trades/*/trade_month=2014-01-01/*.parquet")
        old_file.write_bytes(b"spoilt on purpose")
        yield [(3, "A", NOON, 21.0, 1)]

    bars = market.bars_table(spark, str(tmp_path / "bars"))
    trades = market.trades_table(spark, str(tmp_path / "trades"))
    for batch_id, rows in enumerate(generate_batches()):
        pq.write_table(
            make_arrow_table(schemas.PRICE_TICK, rows),
            inbox.folder / f"{batch_id}.parquet",
        )
        ticks = stream_parquet(spark, str(inbox.folder), schemas.PRICE_TICK)
        market.follow_ticks(ticks, bars, trades, str(inbox.checkpoint))
    assert values(bars.read(), "close", "tick_count") == [(10.0, 1), (21.0, 2)]


def test_follow_quotes(spark, tmp_path, inbox):
    def make_quote(response_id, symbol, body):
        return response_id, "quote", symbol, NOON + timedelta(days=response_id), body

    quotes = market.quotes_table(spark, str(tmp_path / "quotes"))
    price_template = '{"regularMarketPrice": %d}'
    first_batch = [
        make_quote(5, "KEPT", price_template % 5),
        make_quote(6, "REMOVED", "{}"),
        make_quote(1, "GONE", price_template % 1),
    ]
    late_batch = [
        make_quote(2, "KEPT", price_template % 2),
        make_quote(3, "REMOVED", price_template % 3),
        make_quote(7, "GONE", "{}"),
    ]
    error_batch = [
        make_quote(8, "KEPT", '{"error": "down"}'),
        make_quote(9, "KEPT", "{"),
    ]
    inbox.follow(
        schemas.API_RESPONSE,
        [first_batch, late_batch, error_batch],
        market.follow_quotes,
        quotes,
    )
    assert values(quotes.read(), "symbol", "regular_market_price") == [("KEPT", 5.0)]


def test_answer_profile_requests(spark, tmp_path, inbox):
    responses = registry.answers_table(spark, str(tmp_path / "answers"))
    companies = make_df(spark, schemas.COMPANY, [("007", "Known")])
    batches = [
        [(1, "get_company_profile", "007", NOON), (2, "get_dividends", "007", NOON)],
        [(3, "get_company_profile", "7", datetime(2001, 1, 1))],
    ]
    job = registry.answer_profile_requests
    inbox.follow(schemas.LOOKUP_REQUEST, batches, job, companies, responses)
    assert values(responses.read(), "request_id", "title", "error") == [
        (1, "Known", None),
        (3, None, "No data found for company: 7"),
    ]
