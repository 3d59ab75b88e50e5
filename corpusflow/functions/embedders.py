"""Embedders: named functions that map a text column to a vector column."""

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import ArrayType, DoubleType

from corpusflow.functions.batches import sliced_udf
from corpusflow.functions.vectors import to_vectors

VECTOR_TYPE = ArrayType(DoubleType())
HASHED_DIMENSIONS = 256

# Matches anything except letters, digits and the newlines used as word delimiters.
_TERM_SEPARATOR = re.compile(r"[^\w\n]|_")


@dataclass(frozen=True)
class Embedder:
    """Maps text to fixed-length vectors, which are comparable only under the same ``name``.

    ``sparse`` indicates that embeddings of short texts are mostly zeros.
    """

    name: str
    embed: Callable[[Column], Column]
    sparse: bool = False

    @property
    def fingerprint(self) -> str:
        """A path-safe hash of the embedder name."""
        return hashlib.sha256(self.name.encode()).hexdigest()[:16]


def model_embedder(
    name: str,
    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    batch_size: int = 64,
) -> Embedder:
    """Create an embedder backed by a custom model.

    ``load_model`` runs once per Python worker and returns a function that maps an array of texts
    to a matrix with one row per text.
    """

    def embed(text: Column) -> Column:
        predict = predict_batch_udf(
            load_model, return_type=VECTOR_TYPE, batch_size=batch_size
        )
        return predict(coalesce(text, lit("")))

    return Embedder(name, embed)


def term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return the row index and term id of every term occurrence, plus the batch's vocabulary.

    Arrow splits the texts on whitespace. Only the distinct words are then passed to Python, as a
    single string, to be tokenized and lowercased.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded_words = words.flatten().dictionary_encode()
    normalized = _TERM_SEPARATOR.sub(
        " ", "\n".join(encoded_words.dictionary.to_pylist())
    ).lower()
    tokens = pc.split_pattern(pa.array(normalized.split("\n")), " ")
    encoded_terms = pc.if_else(
        pc.equal(tokens.values, ""), None, tokens.values
    ).dictionary_encode()

    ids_per_word = pa.ListArray.from_arrays(tokens.offsets, encoded_terms.indices).take(
        encoded_words.indices
    )
    term_ids = ids_per_word.flatten()
    row_ids = words.value_parent_indices().take(ids_per_word.value_parent_indices())
    row_ids = row_ids.filter(term_ids.is_valid())
    return (
        row_ids.to_numpy(),
        term_ids.drop_null().to_numpy(),
        encoded_terms.dictionary.to_pylist(),
    )


def _hashing_embedding(text: Column) -> Column:
    """Embed text with signed feature hashing (Weinberger et al., 2009).

    This measures word overlap, not meaning. The first byte of a term's MD5 digest selects its
    bucket. The term adds 1 to that bucket if the second byte is even, and subtracts 1 otherwise.
    """

    @sliced_udf(VECTOR_TYPE)
    def hash_terms(texts: pa.Array) -> pa.Array:
        row_ids, term_ids, vocabulary = term_occurrences(texts)
        digests = b"".join(
            hashlib.md5(term.encode()).digest()[:2] for term in vocabulary
        )
        buckets, sign_bytes = np.frombuffer(digests, np.uint8).reshape(-1, 2).T
        sums = np.bincount(
            row_ids * HASHED_DIMENSIONS + buckets[term_ids],
            weights=np.where(sign_bytes % 2, -1.0, 1.0)[term_ids],
            minlength=len(texts) * HASHED_DIMENSIONS,
        )
        return to_vectors(sums.reshape(-1, HASHED_DIMENSIONS))

    return hash_terms(text)


HASHING_EMBEDDER = Embedder("hashed-terms", _hashing_embedding, sparse=True)
