"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature consists of a stop word (the anchor) and the chain of content words that follows it.
Stop words occur mostly in prose, so short menus and captions contribute little to a fingerprint.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    least,
    lit,
    size,
    transform,
    when,
)

from corpusflow.llm.arrays import (
    ODD_MULTIPLIER,
    mix64,
    slice_by_bytes,
    to_sets,
    word_hashes,
)
from corpusflow.llm.frames import SLICE_BYTES
from corpusflow.llm.near_duplicates import near_duplicate_classes
from corpusflow.llm.set_join import Jaccard

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    the a an is are was were be been has have had of and to in that it for on with as by this from
    der die das den dem ein eine ist sind war und zu von mit nicht sich auf für im
    le la les un une des du de est sont et en que qui dans pour pas sur par avec au
    el los las una es son y del por con para se no
    """.split())

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())


@dataclass(frozen=True)
class SpotSignatures:
    """Extracts chains of ``chain`` content words, taking every ``distance``-th one after an anchor.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Chains are
    truncated at the end of the text. The first word is always an anchor. If a span has no further
    anchor and either exceeds ``max_gap`` words or covers the whole text, all of its words become
    anchors. This fallback handles lists and other languages, so a fingerprint is empty only if the
    text is null or has no words.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain: int = 2
    distance: int = 1
    max_gap: int = 24

    def __call__(self, text: Column) -> Column:
        """Return a text's fingerprint: its distinct signatures as ascending 64-bit hashes."""

        @arrow_udf("array<long>")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._of(part) for part in slice_by_bytes(texts, SLICE_BYTES)]
            )

        return compute_fingerprints(coalesce(text.cast("string"), lit("")))

    def _of(self, texts: pa.Array) -> pa.Array:
        words, offsets = word_hashes(texts, _SEPARATORS)
        anchor_hashes, _ = word_hashes(pa.array(self.anchors, pa.string()), _SEPARATORS)
        is_stop_word = pc.is_in(words, pa.array(anchor_hashes)).to_numpy(
            zero_copy_only=False
        )
        content_indices = np.append(np.flatnonzero(~is_stop_word), len(words))

        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[offsets] = True
        is_anchor = np.append(is_stop_word, True) | is_boundary
        gaps = np.diff(np.flatnonzero(is_anchor))
        at_boundary = is_boundary[is_anchor]
        needs_fallback = (gaps > self.max_gap) | (at_boundary[:-1] & at_boundary[1:])
        anchor_indices = np.flatnonzero(
            is_anchor[:-1] | np.repeat(needs_fallback, gaps)
        )
        signature_offsets = np.searchsorted(anchor_indices, offsets)
        text_end = np.repeat(offsets[1:], np.diff(signature_offsets))

        signatures = words[anchor_indices]
        chain_starts = np.cumsum(~is_stop_word)[anchor_indices]
        for step in range(1, self.chain + 1):
            pos = content_indices.take(
                chain_starts + step * self.distance - 1, mode="clip"
            )
            signatures = signatures * ODD_MULTIPLIER + words.take(pos, mode="clip") * (
                pos < text_end
            )
        return to_sets(mix64(signatures), signature_offsets)


def fingerprint_similarity(
    left: Column, right: Column, threshold: float = 0.1
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    Signatures are compared only if the fingerprints fall in the same or adjacent length partitions
    and their sizes allow enough overlap. Two empty fingerprints have a similarity of 1.
    """
    metric = Jaccard(threshold)
    n_left = size(left)
    n_right = size(right)
    partition_gap = F.abs(
        metric.length_partition(n_left) - metric.length_partition(n_right)
    )
    is_candidate = (partition_gap <= 1) & metric.reached(
        least(n_left, n_right), n_left, n_right
    )

    def score_overlap(overlap: Column) -> Column:
        return when(
            metric.reached(overlap, n_left, n_right),
            overlap / (n_left + n_right - overlap),
        )

    # Wrap the overlap in a single-element array so the intersection is evaluated only once.
    jaccard = transform(array(size(array_intersect(left, right))), score_overlap)[0]
    return coalesce(
        when(n_left + n_right == 0, 1.0).when(is_candidate, jaccard), lit(0.0)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated hexadecimal signatures."""
    return array_join(transform(fingerprint, lambda signature: F.hex(signature)), ",")


def fingerprint_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    signatures: SpotSignatures = SpotSignatures(),
) -> DataFrame:
    """Group documents by fingerprint similarity. See ``near_duplicate_classes`` for the output.

    Candidates come from an index of each fingerprint's rarest signatures, partitioned by length.
    """
    return near_duplicate_classes(docs, signatures, threshold)
