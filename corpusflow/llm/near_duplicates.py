"""Near-duplicate detection using the exact Jaccard similarity of word n-grams."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, struct, when, xxhash64

from corpusflow.llm.arrays import (
    ODD_MULTIPLIER,
    WHITE_SPACE,
    mix64,
    counts_to_offsets,
    ragged_indices,
    to_sets,
    word_hashes,
)
from corpusflow.llm.frames import (
    ColumnFunction,
    batched_udf,
    text_key,
    text_or_empty,
    unique_column_name,
    join_results,
)
from corpusflow.llm.set_join import Jaccard, cluster_similar_texts
from corpusflow.operators.ranking import top_per_key


def word_shingles(shingle_size: int = 5) -> ColumnFunction:
    """Return a column function that maps a text to the 64-bit hashes of its distinct shingles.

    Words are split on ASCII whitespace and A-Z are lowercased. A text with fewer than
    ``shingle_size`` words gives one shingle, and a text without words gives none.
    """
    if shingle_size < 1:
        raise ValueError("A shingle has at least one word")

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = word_hashes(texts, WHITE_SPACE)
        word_counts = np.diff(offsets)
        padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size), 0)
        shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for shift in range(shingle_size):
            shingles *= ODD_MULTIPLIER
            shingles += padded[shift : shift + len(shingles)]
        counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        text_idx, position = ragged_indices(counts)
        return to_sets(
            mix64(shingles[offsets[text_idx] + shingle_size * text_idx + position]),
            counts_to_offsets(counts),
        )

    return batched_udf(hash_shingles, "array<long>")


def near_duplicate_classes(
    docs: DataFrame,
    token_sets: ColumnFunction | None = None,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each document's ``set_size`` and ``component_id``.

    Two documents are linked if the Jaccard similarity of their ``token_sets`` (five-word shingles
    by default) is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component. Documents with an empty set, such as those with null text, are never linked.
    Documents with null ids are linked as usual, but a component's id is null only if it has no
    other id. Duplicate rows get the same result.
    """
    classes_df = _compute_duplicate_classes(docs, token_sets, threshold, doc_id, text)
    results_df = classes_df.select("key", struct("size", "component_id"))
    docs, result_col = join_results(docs, text_key(text_or_empty(text)), results_df)
    size = col(result_col)["size"]
    component_id = col(result_col)["component_id"]
    new_columns = {
        "set_size": size,
        "component_id": when(size > 0, component_id).otherwise(col(doc_id)),
    }
    return docs.withColumns(new_columns).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame,
    token_sets: ColumnFunction | None = None,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` component.

    Ties are broken by row content. Texts with an empty token set are deduplicated by exact match
    only, so a single row is kept among all those with null or empty text.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    classes_df = _compute_duplicate_classes(docs, token_sets, threshold, doc_id, text)
    canonical_keys_df = classes_df.filter("key = component_key").select(
        col("key").alias(key_col)
    )
    tiebreaker = struct(*(f"`{column}`" for column in docs.drop(text).columns)).cast(
        "string"
    )
    keyed_df = docs.withColumn(key_col, text_key(text_or_empty(text)))
    deduped_df = top_per_key(
        keyed_df, [key_col], [asc_nulls_last(doc_id), xxhash64(tiebreaker)], 1, rank_col
    )
    return deduped_df.join(canonical_keys_df, key_col).drop(key_col, rank_col)


def _compute_duplicate_classes(
    docs: DataFrame,
    token_sets: ColumnFunction | None,
    threshold: float,
    doc_id: str,
    text: str,
) -> DataFrame:
    texts_df = docs.select(
        col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
    )
    tokens = (token_sets or word_shingles())(col("text"))
    return cluster_similar_texts(texts_df, tokens, Jaccard(threshold))
