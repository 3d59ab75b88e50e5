"""Counts, statistics and samples for profiling the article tables and their change feed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    find_in_set,
    first,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    last,
    lit,
    percentile_approx,
    row_number,
    size,
    sort_array,
    substring,
    when,
)

from corpusflow.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIME,
    VERSION,
    deduplicate_changes,
)
from corpusflow.operators.chunks import chunk_text
from corpusflow.operators.cleaning import strip_markup
from corpusflow.operators.pages import deduplicate_pages, classify_record
from corpusflow.operators.ranking import SortOrder, top_per_key
from corpusflow.sources.scratch import materialize_with_metrics

STAGES = ("records", "pages", "articles", "latest", "non_empty", "chunks")


def corpus_stats(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute article and contributor counts, text length statistics and the edit time range."""
    return articles.groupBy(*by).agg(
        *_article_count_aggs(),
        avg("text_length").alias("avg_text_length"),
        F.max("text_length").alias("max_text_length"),
        *_edit_time_range_aggs(),
    )


def cleaning_stats(cleaned_articles: DataFrame) -> DataFrame:
    """Compute counts, mean lengths before and after cleaning, and the edit time range."""
    original_length = col("text_length_original")
    cleaned_length = col("text_length_cleaned")
    return cleaned_articles.agg(
        *_article_count_aggs(),
        avg(original_length).alias("avg_original_length"),
        avg(cleaned_length).alias("avg_cleaned_length"),
        avg(original_length - cleaned_length).alias("avg_markup_removed"),
        *_edit_time_range_aggs(),
    )


def approx_corpus_stats(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate contributor counts and length percentiles in one scan, shuffling only sketches."""
    # The HLL sketch ignores empty strings, so prefix every name.
    contributor_sketch = hll_sketch_agg(concat(lit(":"), "contributor_name"), 14)
    stats = articles.groupBy(*by).agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(contributor_sketch).alias("unique_contributors"),
        percentile_approx("text_length", [0.5, 0.9, 0.99]).alias("lengths"),
    )
    quantile_names = ["median_text_length", "p90_text_length", "p99_text_length"]
    quantile_columns = {
        name: col("lengths")[index] for index, name in enumerate(quantile_names)
    }
    return stats.withColumns(quantile_columns).drop("lengths")


def change_summary(changes: DataFrame) -> DataFrame:
    """Count distinct changes for each of the four change types, ranked by descending count.

    The unpartitioned window is safe because there is only one row per type.
    """
    rank_window = Window.orderBy(desc("change_count"), CHANGE_TYPE)
    counts = (
        deduplicate_changes(changes)
        .groupBy(CHANGE_TYPE)
        .agg(count("*").alias("change_count"))
    )
    return counts.withColumn("rank", row_number().over(rank_window))


def commit_summary(changes: DataFrame) -> DataFrame:
    """Count rows and sum text length per commit and change type, for replica reconciliation."""
    return changes.groupBy(VERSION, CHANGE_TYPE).agg(
        count("*").alias("change_count"),
        F.sum(coalesce("text_length", lit(0))).alias("text_length_sum"),
    )


def sample_changes(changes: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` distinct changes of each type, with that type's total count."""
    unique_changes = deduplicate_changes(changes)
    totals = unique_changes.groupBy(CHANGE_TYPE).agg(count("*").alias("type_count"))
    return (
        top_per_key(unique_changes, [CHANGE_TYPE], [VERSION, "page_id"], n)
        .join(totals, CHANGE_TYPE)
        .select(
            CHANGE_TYPE, "rank", VERSION, COMMIT_TIME, "page_id", "title", "type_count"
        )
    )


def preview(
    df: DataFrame, order: SortOrder, n: int, truncate: int | None = None
) -> DataFrame:
    """Return the first ``n`` sorted rows, limiting strings to ``truncate`` characters if set."""
    first_rows = df.orderBy(*order).limit(n)
    if truncate is None:
        return first_rows
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return first_rows.withColumns(
        {name: substring(name, 1, truncate) for name in string_columns}
    )


def preview_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return one row for each of the ``n`` lowest keys, with the key count as ``total_rows``.

    The keys are selected first to avoid shuffling the text of other rows.
    """
    keys = df.select(key).distinct()
    first_rows = df.join(
        broadcast(preview(keys, [key], n)), key, "left_semi"
    ).dropDuplicates([key])
    return preview(first_rows, [key], n).withColumn(
        "total_rows", keys.agg(count("*")).scalar()
    )


def chunk_preview(chunks: DataFrame) -> DataFrame:
    """Return the first five chunks in document order, truncated to 100 characters."""
    return preview(
        chunks, ["parent_id", col("chunk_index").cast("int")], n=5, truncate=100
    )


def stage_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``row_count`` of each named ``stage`` in one job."""
    counts = (
        df.agg(lit(stage).alias("stage"), count("*").alias("row_count"))
        for stage, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def count_stage_rows_by_dump(pages: DataFrame) -> DataFrame:
    """Compute each dump's row count at every stage of the article job, without running the job."""
    first_revision = get("revisions", 0)
    revision_columns = [
        first_revision[name].alias(name) for name in ("revision_id", "text")
    ]
    records, metrics = materialize_with_metrics(
        pages.select(
            "dump_date",
            "page_id",
            classify_record().alias("outcome"),
            *revision_columns,
        ),
        days=array_join(
            sort_array(collect_set("dump_date")).cast("array<string>"), ","
        ),
    )
    is_article = col("outcome") == "article"
    parsed_counts = records.groupBy("dump_date").agg(
        count("*").alias("records"),
        count_if(col("outcome") != "malformed").alias("pages"),
        count_if(is_article).alias("articles"),
    )
    commit_number = find_in_set(col("dump_date").cast("string"), lit(metrics["days"]))
    snapshots = deduplicate_pages(records.filter(is_article), within=["dump_date"])
    merged = _with_merged_chunk_count(snapshots.withColumn("commit", commit_number))
    merged_counts = merged.groupBy("dump_date").agg(
        count("*").alias("latest"),
        count_if(col("chunk_count") > 0).alias("non_empty"),
        F.sum("chunk_count").alias("chunks"),
    )
    counts = parsed_counts.join(merged_counts, "dump_date", "left").fillna(0)
    return counts.unpivot("dump_date", list(STAGES), "stage", "row_count")


def _with_merged_chunk_count(snapshots: DataFrame) -> DataFrame:
    """Add the ``chunk_count`` of the text stored in the latest table after each ``commit``.

    Uses gaps and islands: ``stay`` identifies a run of consecutive dumps containing the page.
    Within each island, the first text is inserted and then updated only when the stored and
    incoming revision ids are non-null and differ. Only upserted texts are cleaned.
    """
    page_window = Window.partitionBy("page_id").orderBy("commit")
    island_window = Window.partitionBy("page_id", "stay").orderBy("commit")
    preceding_window = island_window.rowsBetween(Window.unboundedPreceding, -1)
    stored_revision = when(
        first("revision_id").over(island_window).isNotNull(),
        last("revision_id", ignorenulls=True).over(preceding_window),
    )
    is_upserted = (row_number().over(island_window) == 1) | (
        col("revision_id") != stored_revision
    )
    texts = (
        snapshots.withColumn("stay", col("commit") - row_number().over(page_window))
        .withColumn("taken", is_upserted)
        .withColumn("text", when(col("taken"), col("text")))
    )
    upserted_chunk_count = when(col("taken"), size("chunks"))
    return chunk_text(strip_markup(texts), "text_cleaned").withColumn(
        "chunk_count", last(upserted_chunk_count, ignorenulls=True).over(island_window)
    )


def _article_count_aggs() -> list[Column]:
    return [
        count("*").alias("total_articles"),
        count_distinct("contributor_name").alias("unique_contributors"),
    ]


def _edit_time_range_aggs() -> list[Column]:
    return [
        F.min("timestamp").alias("earliest_edit"),
        F.max("timestamp").alias("latest_edit"),
    ]
