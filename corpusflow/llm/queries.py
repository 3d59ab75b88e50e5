"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a whole table.

Large outputs are reported as hashes so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from corpusflow.llm.frames import text_or_empty
from corpusflow.llm.language import identify_languages, train_language_model
from corpusflow.llm.main_text import extract_main_text
from corpusflow.llm.near_duplicates import near_duplicate_classes, word_shingles
from corpusflow.llm.packing import pack_pieces, tokenize_into_pieces
from corpusflow.llm.repeats import remove_repeats
from corpusflow.llm.secret_scan import PATTERNS, scan_secrets
from corpusflow.llm.sentence_pieces import encode_pieces
from corpusflow.llm.token_ids import tokenizer_file
from corpusflow.llm.vector_duplicates import find_vector_duplicates
from corpusflow.operators.sizing import repartition_if_small
from corpusflow.sources.datasets import read_dataset

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read an input table, repartitioning across all cores if Spark would read it in one task."""
    return repartition_if_small(
        read_dataset(spark, data_dir, name), below_bytes=16 << 20
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal stats for repeated 200-byte substrings and hash the remainder."""
    num_bytes = octet_length(text_or_empty("text")).cast("long")
    return remove_repeats(read_corpus(spark, data_dir), min_length=200).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        _array_size("repeated_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by their 4-word shingles at a Jaccard similarity threshold of 0.85."""
    clusters = near_duplicate_classes(
        read_corpus(spark, data_dir), word_shingles(4), threshold=0.85
    )
    return clusters.select(
        "doc_id", col("set_size").alias("n_shingles"), "component_id"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(read_corpus(spark, data_dir))


def packing_layout(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of 4096 tokens, with a checksum of each piece's token IDs.

    If ``keep_ids`` is set, also retain the ``ids`` column for ``assemble_sequences``.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(WORD_VOCABULARY), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    checksummed = pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "ids"
    )
    return pack_pieces(
        checksummed if keep_ids else checksummed.drop("ids"), SEQUENCE_TOKENS
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, data_dir)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        _format_spans(col("lang_spans"), "lang").alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret pattern match counts, a hash of the matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(_format_spans(filter_by_kind(*PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_dataset(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count, cluster and ``kept`` flag at cosine similarity 0.95."""
    clusters = find_vector_duplicates(
        read_dataset(spark, data_dir, "embeddings"), threshold=0.95
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's SentencePiece token IDs and their decoded text."""
    encoded = encode_pieces(
        read_corpus(spark, data_dir), tokenizer_file(PIECE_MODEL), decode=True
    )
    return encoded.select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""

    def format_span(span: Column) -> Column:
        return concat_ws(":", span[label_field], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")
