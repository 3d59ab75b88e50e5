"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from corpusflow.llm.language import filter_by_language_score, train_language_model
from corpusflow.llm.near_duplicates import drop_near_duplicates, word_shingles
from corpusflow.llm.queries import packing_layout, read_corpus
from corpusflow.llm.repeats import deduplicate_substrings
from corpusflow.llm.secret_scan import mask_secrets
from corpusflow.sources.scratch import drop_materialized, materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_by_language_score(docs, train_language_model(docs))


def one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard >= 0.8), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs, word_shingles(5), threshold=0.8)


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and drop documents left blank."""
    return _update_char_count(deduplicate_substrings(docs, min_length=200))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents."""
    return _update_char_count(mask_secrets(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with token ids and position in a 4096-token sequence."""
    return packing_layout(docs, keep_ids=True)


STAGES = [
    ("language_id", known_languages),
    ("ngram_jaccard_join", one_per_class),
    ("suffix_array_dedup", unrepeated_text),
    ("secret_scan", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
