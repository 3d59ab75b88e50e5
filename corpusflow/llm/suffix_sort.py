"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort is fast when suffixes differ early, so it runs only to a shallow depth. The
remaining ties share long prefixes and are sorted with a blind trie, which scans each prefix only
once per suffix.
"""

import numpy as np

from corpusflow.llm.arrays import ragged_indices

SHALLOW_DEPTH = 64


def deep_shallow_sort(
    suffixes: np.ndarray,
    is_bucket_start: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within buckets of consecutive rows.

    The width must be a multiple of eight. Returns the suffix array and the longest common prefix
    (LCP) array, which compares each entry with the previous one and is 0 at the start of a bucket.
    """
    n_rows, width = suffixes.shape
    words = suffixes.view(">u8")[:, : shallow_depth // 8].astype(np.uint64)
    order, starts = _multikey_quicksort(words, is_bucket_start)

    ends = np.append(starts[1:], n_rows)
    has_ties = ends - starts > 1
    strings = suffixes.view(f"V{width}").ravel().tolist()
    indices = order.tolist()
    for start, end in zip(starts[has_ties].tolist(), ends[has_ties].tolist()):
        indices[start:end] = _blind_trie_sort(indices[start:end], strings)
    order = np.array(indices)

    sorted_suffixes = suffixes[order]
    mismatches = sorted_suffixes != np.roll(sorted_suffixes, 1, axis=0)
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return order, np.where(is_bucket_start, 0, lcp)


def _multikey_quicksort(
    words: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row indices and the start offset of each group of equal rows.

    Each pass applies a three-way partition to every unfinished group. Only rows equal to their
    group's pivot advance to the next word.
    """
    n_rows, max_depth = words.shape
    order = np.arange(n_rows)
    depth = np.zeros(n_rows, np.int64)
    is_start = is_start.copy()
    rng = np.random.default_rng(0)
    while True:
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=n_rows)
        unfinished = (sizes > 1) & (depth[starts] < max_depth)
        if not unfinished.any():
            return order, starts
        starts = starts[unfinished]
        sizes = sizes[unfinished]
        group_ids, offsets = ragged_indices(sizes)
        positions = starts[group_ids] + offsets
        keys = words[order[positions], depth[positions]]
        pivots = words[order[starts + rng.integers(sizes)], depth[starts]][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = (
            order[positions][permutation],
            partition_ids[permutation],
        )
        depth[positions] += partition_ids % 3 == 1
        is_start[positions[1:]] = partition_ids[1:] != partition_ids[:-1]


def _blind_trie_sort(indices: list[int], strings: list[bytes]) -> list[int]:
    """Sort indices by the strings they refer to, which must all have the same length.

    A leaf lists the indices of identical strings. An internal node is ``(depth, children)``, with
    children keyed by the byte at that depth. Skipped bytes are not stored, so a lookup only finds a
    candidate leaf. One full comparison with that leaf then gives the actual mismatch position.
    """
    root = {0: indices[:1]}
    for index in indices[1:]:
        string, node = strings[index], root[0]
        while type(node) is tuple:
            depth, children = node
            node = children.get(string[depth]) or next(iter(children.values()))
        candidate = strings[node[0]]
        if candidate == string:
            node.append(index)
            continue
        xor_bit_length = (
            int.from_bytes(string) ^ int.from_bytes(candidate)
        ).bit_length()
        lcp = len(string) - (xor_bit_length + 7) // 8
        siblings, byte = root, 0
        while type(node := siblings[byte]) is tuple and node[0] < lcp:
            siblings, byte = node[1], string[node[0]]
        if type(node) is tuple and node[0] == lcp:
            node[1][string[lcp]] = [index]
        else:
            siblings[byte] = (lcp, {candidate[lcp]: node, string[lcp]: [index]})

    sorted_indices, stack = [], [root[0]]
    while stack:
        node = stack.pop()
        if type(node) is tuple:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            sorted_indices += node
    return sorted_indices
