"""A text embedder trained on the corpus itself, for use when no pretrained model is available.

This is latent semantic analysis (LSA): each text's TF-IDF vector is projected onto the top singular
vectors of the document-term matrix. Co-occurring terms get similar vectors, so related texts have
similar embeddings even if they share few words. The singular vectors are computed by randomized
subspace iteration (Halko, Martinsson and Tropp, 2011), with one full scan of the texts per pass.

Feature hashing bounds the model size without dropping any terms.
"""

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, crc32, explode, transform

from corpusflow.functions.batches import sliced_udf, iter_batch_slices
from corpusflow.functions.embedders import VECTOR_TYPE, Embedder, term_occurrences
from corpusflow.functions.text import terms
from corpusflow.functions.vectors import to_matrix, to_vectors, normalize_rows
from corpusflow.operators.sizing import coalesce_partitions
from corpusflow.sources.tables import Table

# Oversample by a few dimensions so that the retained components converge in fewer passes.
_EXTRA_DIMENSIONS = 8
_TERMS_PER_BLOCK = 512
_NUM_FEATURES = 1 << 16


class TermVectorModel:
    """An LSA embedding model, stored at a path as a table of features and their vectors."""

    def __init__(self, spark: SparkSession, path: str, dimensions: int = 64):
        self.spark = spark
        self.dimensions = dimensions
        self.table = Table(
            spark, path, "feature long, rarity double, vector array<double>"
        )

    def train(self, df: DataFrame, column: str, passes: int = 2) -> None:
        """Fit and store a vector for every feature that occurs in the texts."""
        texts = df.select(col(column).alias("text"))
        features = transform(terms("text"), lambda term: crc32(term) % _NUM_FEATURES)
        doc_freqs = (
            texts.select(explode(array_distinct(features)).alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
            .sort_by("feature")
        )
        vocabulary = doc_freqs["feature"].combine_chunks()
        idf = np.log((texts.count() + 1) / (doc_freqs["count"].to_numpy() + 0.5))
        shape = (len(vocabulary), self.dimensions + _EXTRA_DIMENSIONS)
        basis = np.random.default_rng(0).standard_normal(shape)
        for _ in range(passes if len(vocabulary) else 0):
            updated_vectors = _update_term_vectors(texts, vocabulary, idf, basis)
            basis = np.linalg.svd(updated_vectors, full_matrices=False)[0]
        vectors = np.pad(basis, ((0, 0), (0, self.dimensions)))[:, : self.dimensions]
        model = pa.table(
            {"feature": vocabulary, "rarity": idf, "vector": to_vectors(vectors)}
        )
        self.table.overwrite(
            self.spark.createDataFrame(model), f"terms-{uuid.uuid4().hex[:12]}"
        )

    def embedder(self) -> Embedder:
        """Load the stored model. Embeddings have unit length, or are zero if no feature is known."""
        model_versions = self.table.labels()
        if not model_versions:
            raise FileNotFoundError(f"No trained model at {self.table.path}")
        model = self.table.read().toArrow().sort_by("feature")
        vectors = (
            to_matrix(model["vector"]) if len(model) else np.zeros((0, self.dimensions))
        )
        vocabulary = model["feature"].combine_chunks()
        idf = model["rarity"].to_numpy()
        model_bc = self.spark.sparkContext.broadcast(
            (vocabulary, idf, np.asfortranarray(vectors))
        )

        @sliced_udf(VECTOR_TYPE)
        def project_terms(texts: pa.Array) -> pa.Array:
            vocabulary, idf, vectors = model_bc.value
            projected = _sparse_matmul(
                *_tfidf_matrix(texts, vocabulary, idf), vectors, len(texts)
            )
            return to_vectors(normalize_rows(projected))

        return Embedder(model_versions[-1], project_terms)


def _update_term_vectors(
    texts: DataFrame, vocabulary: pa.Array, idf: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Run one pass, recomputing each term's vector as the weighted sum of its texts' vectors."""
    model = (vocabulary, idf, np.asfortranarray(vectors))
    model_bc = texts.sparkSession.sparkContext.broadcast(model)
    schema = "first_term long, sums binary"

    def serialize_block(first_term: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"first_term": [first_term], "sums": [sums.tobytes()]})

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, idf, vectors = model_bc.value
        sums = np.zeros(vectors.shape, order="F")
        for batch in iter_batch_slices(batches):
            rows, columns, values = _tfidf_matrix(batch["text"], vocabulary, idf)
            projected = _sparse_matmul(rows, columns, values, vectors, len(batch))
            _accumulate_sparse_matmul(columns, rows, values, projected, sums)
        for start in range(0, len(sums), _TERMS_PER_BLOCK):
            yield serialize_block(start, sums[start : start + _TERMS_PER_BLOCK])

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        serialized = (sums for batch in batches for sums in batch["sums"].to_pylist())
        yield serialize_block(key[0].as_py(), sum(map(np.frombuffer, serialized)))

    partials = coalesce_partitions(texts).mapInArrow(compute_partial_sums, schema)
    totals = (
        partials.groupBy("first_term")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    model_bc.unpersist()
    serialized = b"".join(totals.sort_by("first_term")["sums"].to_pylist())
    return np.frombuffer(serialized).reshape(vectors.shape)


def _tfidf_matrix(
    texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a TF-IDF matrix with L2-normalized rows in COO format: (rows, columns, values)."""
    rows, occurrences, batch_terms = term_occurrences(texts)
    features = [zlib.crc32(term.encode()) % _NUM_FEATURES for term in batch_terms]
    vocab_indices = pc.index_in(pa.array(features, pa.int64()), vocabulary).fill_null(
        -1
    )
    columns = vocab_indices.to_numpy()[occurrences]
    flat_indices, counts = np.unique(
        (rows * len(vocabulary) + columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    values = (1 + np.log(counts)) * idf[columns]
    return rows, columns, values / np.sqrt(np.bincount(rows, values**2))[rows]


def _sparse_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix with ``num_rows`` rows by a dense matrix."""
    product = np.zeros((num_rows, dense.shape[1]))
    _accumulate_sparse_matmul(rows, columns, values, dense, product)
    return product


def _accumulate_sparse_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    out: np.ndarray,
) -> None:
    """Add a sparse-dense product to ``out`` in place. A column-major ``dense`` is not copied."""
    for dense_column, out_column in zip(np.ascontiguousarray(dense.T), out.T):
        out_column += np.bincount(rows, values * dense_column[columns], len(out_column))
