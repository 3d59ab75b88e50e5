"""Incremental keyword indexing of a web crawl from a stream of fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, explode_outer, isnull, size

from corpusflow.functions.text import terms
from corpusflow.operators.keywords import (
    filter_postings_by_terms,
    term_shard,
    with_term_weights,
)
from corpusflow.operators.web_pages import page_text, get_latest_pages
from corpusflow.sources.tables import DELETED, KeyedTable, Table
from corpusflow.streaming.batches import process_available

_PAGE_SCHEMA = (
    "url string, fetched_at timestamp_ntz, fetch_id bigint, topic string, length bigint"
)
_VERSION_COLUMNS = ["fetched_at", "fetch_id"]


class CrawlIndex:
    """A persistent index of the text and term counts of the latest page for each URL.

    Pass it to ``search_pages`` as the index to search without reading any HTML.
    """

    columns = ("url", "topic")

    def __init__(self, spark: SparkSession, path: str):
        counts_schema = f"{_PAGE_SCHEMA}, term string, count bigint, shard int"
        self.pages = KeyedTable(
            spark,
            f"{path}/pages",
            f"{_PAGE_SCHEMA}, text string",
            ["url"],
            _VERSION_COLUMNS,
        )
        self.counts = _ShardSortedTable(
            spark, f"{path}/terms", counts_schema, ["url"], _VERSION_COLUMNS
        )
        self.totals = Table(spark, f"{path}/totals", "pages bigint, mean_length double")

    def follow(self, fetches: DataFrame, checkpoint: str) -> list[int]:
        """Render and index pending fetches. Return the number of pages in each batch."""

        def upsert_batch(batch: DataFrame, label: str) -> int:
            pages = get_latest_pages(batch).withColumn("text", page_text())
            upserted_count = self.pages.upsert(
                pages.withColumn("length", size(terms("text"))), label
            )
            # A page with no terms produces one tombstone row that deletes its earlier postings.
            term = explode_outer(terms("text"))
            occurrences = (
                self.pages.written_as(label).withColumn("term", term).drop("text")
            )
            metadata_columns = {"shard": term_shard(), DELETED: isnull("term")}
            self.counts.upsert(
                occurrences.groupBy(*occurrences.columns)
                .count()
                .withColumns(metadata_columns),
                label,
            )
            corpus_stats = self.documents.agg(count("*"), avg("length"))
            self.totals.overwrite(corpus_stats.toDF("pages", "mean_length"))
            return upserted_count

        return process_available(fetches, checkpoint, upsert_batch)

    @property
    def documents(self) -> DataFrame:
        """The current pages."""
        return self.pages.read()

    def postings(self, query_terms: DataFrame) -> DataFrame:
        """Return the BM25 ``weight`` of each query term in each page."""
        weighted = self._weighted(
            filter_postings_by_terms(self.counts.read(), query_terms)
        )
        return weighted.select(*self.columns, "term", "weight")

    def read(self) -> DataFrame:
        """Return one row per page and term, with its weight and the counts used to compute it."""
        count_columns = ["count AS tf", "length AS page_length", "holders AS df"]
        weighted = self._weighted(self.counts.read())
        return weighted.selectExpr(
            "term", "url", "fetch_id", "topic", *count_columns, "weight"
        )

    def _weighted(self, term_counts: DataFrame) -> DataFrame:
        page_count, mean_length = self.totals.read().first() or (0, None)
        return with_term_weights(term_counts, page_count, mean_length or 1.0)


class _ShardSortedTable(KeyedTable):
    def _save(self, df: DataFrame, path: str) -> None:
        super()._save(df.sortWithinPartitions("shard"), path)
