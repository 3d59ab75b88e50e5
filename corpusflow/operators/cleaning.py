"""Clean article text and compare the result with the original."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, length, lit, substring, when

from corpusflow import schemas
from corpusflow.functions.text import normalize_whitespace_sql
from corpusflow.functions.wikitext import markup_to_text
from corpusflow.operators.changes import CHANGE_TYPE, INSERT, POSTIMAGE
from corpusflow.operators.ranking import top_rows


def strip_markup(
    df: DataFrame, column: str = "text", output_column: str = "text_cleaned"
) -> DataFrame:
    """Add a whitespace-normalized plain text column from wiki markup. Nulls become empty strings."""
    return df.withColumn(output_column, markup_to_text(column))


def normalize_whitespace(
    df: DataFrame, column: str, output_column: str | None = None
) -> DataFrame:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return df.withColumn(
        output_column or column, expr(normalize_whitespace_sql(f"`{column}`"))
    )


def clean_articles(articles: DataFrame) -> DataFrame:
    """Replace each article's raw text with cleaned text, plus the original and cleaned lengths."""
    return _with_cleaned_text(articles, wanted=lit(True))


def clean_changes(changes: DataFrame) -> DataFrame:
    """Clean the inserts and post-images in a change feed; other changes get null cleaned text."""
    return _with_cleaned_text(changes, wanted=col(CHANGE_TYPE).isin(INSERT, POSTIMAGE))


def filter_non_empty_text(cleaned: DataFrame) -> DataFrame:
    """Keep articles with non-empty cleaned text and select the columns needed for chunking."""
    non_empty = cleaned.filter(col("text_cleaned") != "")
    return non_empty.select(
        "page_id", "title", "text_cleaned", "revision_id", "timestamp"
    )


def compare_cleaning(
    articles: DataFrame, cleaned: DataFrame | None = None, preview_length: int = 500
) -> DataFrame:
    """Return each article's original and cleaned lengths, their difference and text previews.

    The cleaned text is joined from ``cleaned`` if provided, or computed inline without a join.
    """
    if cleaned is None:
        combined = strip_markup(articles)
    else:
        combined = articles.join(cleaned.select("page_id", "text_cleaned"), "page_id")
    return combined.withColumn("length_cleaned", length("text_cleaned")).select(
        "page_id",
        "title",
        col("text_length").alias("length_original"),
        "length_cleaned",
        (col("text_length") - col("length_cleaned")).alias("markup_removed"),
        substring("text", 1, preview_length).alias("original_preview"),
        substring("text_cleaned", 1, preview_length).alias("cleaned_preview"),
    )


def top_markup_removed(
    articles: DataFrame, cleaned: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` rows of ``compare_cleaning``, ranked by characters removed."""
    comparison = compare_cleaning(articles, cleaned)
    ranked = top_rows(comparison, [desc("markup_removed"), "page_id"], n)
    return ranked.select("rank", *comparison.columns)


def _with_cleaned_text(df: DataFrame, wanted: Column) -> DataFrame:
    # Spark evaluates a UDF on every row even inside a conditional, so mask its input as well.
    cleaned_text = when(wanted, markup_to_text(when(wanted, col("text"))))
    article_columns = schemas.column_names(schemas.ARTICLE)
    other_columns = [column for column in df.columns if column not in article_columns]
    return (
        df.withColumn("text_cleaned", cleaned_text)
        .withColumn("text_length_cleaned", length("text_cleaned"))
        .withColumnRenamed("text_length", "text_length_original")
        .select(*schemas.column_names(schemas.CLEANED_ARTICLE), *other_columns)
    )
