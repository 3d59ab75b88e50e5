"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches unit vectors whose dot product with it exceeds the cap
threshold. Similar vectors tend to collide in a filter; dissimilar ones rarely do. The directions of
a *code* are all concatenations of one codeword per block of coordinates, so a vector's matching
filters can be enumerated without evaluating millions of non-matching ones.
"""

import math
from dataclasses import dataclass

import numpy as np

from corpusflow.llm.arrays import mix64

_MIN_BLOCKS = 3
_MAX_WORDS = 512
_MIN_BLOCK_WIDTH = 12
_FILTERS_PER_CODE = 2
# Enough directions per vector to make random collisions rare.
_DIRECTIONS_PER_VECTOR = 400
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes (``words[code, block, coordinate, word]``) and a cap threshold."""

    words: np.ndarray
    rotations: np.ndarray
    cap: float

    @staticmethod
    def design(
        num_vectors: int, dimensions: int, cosine: float, recall: float
    ) -> "CapFilters":
        """Build filters in which a pair at exactly ``cosine`` collides with probability ``recall``.

        Code size grows with the number of vectors. The number of codes is calibrated on random
        pairs, which is valid for any data because each code is randomly rotated. The result is
        deterministic, so every task can build the same filters independently.
        """
        num_directions = _DIRECTIONS_PER_VECTOR * max(num_vectors, 100)
        num_blocks = max(_MIN_BLOCKS, math.ceil(math.log(num_directions, _MAX_WORDS)))
        codebook_size = math.ceil(num_directions ** (1 / num_blocks))
        width = max(_MIN_BLOCK_WIDTH, math.ceil(dimensions / num_blocks))
        cap = _cap_threshold(
            num_blocks * width, _FILTERS_PER_CODE / codebook_size**num_blocks
        )
        rng = np.random.default_rng(dimensions)

        def sample_code() -> np.ndarray:
            samples = rng.standard_normal(
                (num_blocks, width, codebook_size), np.float32
            )
            return normalize_vectors(samples) / math.sqrt(num_blocks)

        def sample_rotation() -> np.ndarray:
            samples = rng.standard_normal((num_blocks * width, dimensions), np.float32)
            return np.linalg.qr(samples).Q.T

        trial = CapFilters(
            sample_code()[None], np.eye(num_blocks * width, dtype=np.float32)[None], cap
        )
        num_codes = math.log1p(-recall) / math.log1p(
            -trial._share_of_pairs(cosine, rng)
        )
        samples = [
            (sample_code(), sample_rotation()) for _ in range(math.ceil(num_codes))
        ]
        return CapFilters(*map(np.stack, zip(*samples)), cap)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all filter matches for unit vectors, as arrays of row indices and 64-bit IDs.

        The best codeword in each block gives a vector's maximum dot product. Other codewords are
        explored block by block, pruning candidates that can no longer reach the cap threshold.
        """
        matches = []
        for code_idx, (codebooks, rotation) in enumerate(
            zip(self.words, self.rotations)
        ):
            subvectors = (vectors.astype(np.float32) @ rotation).reshape(
                len(vectors), len(codebooks), -1
            )
            scores = subvectors.transpose(1, 0, 2) @ codebooks
            max_scores = scores.max(axis=2)
            slack = max_scores.sum(axis=0) - self.cap
            rows = np.flatnonzero(slack >= 0)
            slack = slack[rows]
            filter_ids = mix64(
                np.full(len(rows), code_idx << 32 | vectors.shape[1], np.uint64)
            )
            for block in range(len(codebooks)):
                remaining_slack = (
                    scores[block, rows] + (slack - max_scores[block, rows])[:, None]
                )
                prefix_idx, codeword_idx = np.nonzero(remaining_slack >= 0)
                rows = rows[prefix_idx]
                slack = remaining_slack[prefix_idx, codeword_idx]
                filter_ids = mix64(
                    filter_ids[prefix_idx] + codeword_idx.astype(np.uint64)
                )
            matches.append((rows, filter_ids))
        return tuple(map(np.concatenate, zip(*matches)))

    def _share_of_pairs(self, cosine: float, rng: np.random.Generator) -> float:
        """Conservatively estimate the collision probability of random pairs at this cosine."""
        anchors, noise = rng.standard_normal((2, _TRIAL_PAIRS, self.rotations.shape[1]))
        anchors = normalize_vectors(anchors)
        orthogonal = normalize_vectors(
            noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
        )
        neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        anchor_hits, neighbor_hits = (
            set(zip(*self.decode(side))) for side in (anchors, neighbors)
        )
        num_collisions = len({row for row, _ in anchor_hits & neighbor_hits})
        if num_collisions < 10:
            raise ValueError(
                f"A cosine of {cosine} is too low for near-duplicate filters"
            )
        return (num_collisions - math.sqrt(num_collisions)) / _TRIAL_PAIRS


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors along axis 1, rescaling first to avoid overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cap_threshold(dimensions: int, fraction: float) -> float:
    """Return the dot product threshold for a cap covering ``fraction`` of the unit sphere."""
    dot_products = np.linspace(1, -1, 20_001)
    density = (1 - dot_products**2) ** ((dimensions - 3) / 2)
    return float(
        dot_products[np.searchsorted(np.cumsum(density), fraction * density.sum())]
    )
