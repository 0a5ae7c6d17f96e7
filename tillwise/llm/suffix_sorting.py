"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the buckets of one task.

Multikey quicksort sorts suffixes up to a shallow depth, which resolves most of them. The remaining ties share a long
prefix that would be rescanned on every comparison, so each tied group is sorted with a blind trie, which stores
only the depths at which suffixes branch and compares each suffix with just one other.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.batches import parent_indices, concat_ranges, run_bounds

KEY_BYTES = 7
COMPARED_BYTES = 32


class Suffixes:
    """A collection of suffixes ``text[start:end]``, each bounded by the end of its own chunk."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.text = text.tobytes() + bytes(COMPARED_BYTES)
        self.starts = starts
        self.ends = ends
        self.lengths = ends - starts
        self._words = np.ndarray(len(text) + 1, ">u8", self.text, strides=1)

    def keys(self, indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return sort keys: seven bytes from each depth, then the valid byte count so that a prefix sorts first."""
        key_lengths = np.minimum(self.lengths[indices] - depths, KEY_BYTES).astype(
            np.uint64
        )
        return (
            self._words[self.starts[indices] + depths]
            & ~(np.uint64(2**64 - 1) >> 8 * key_lengths)
            | key_lengths
        )

    def strings(self, indices: np.ndarray) -> list[bytes]:
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.text[start:end] for start, end in bounds]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(
            np.frombuffer(self.text, np.uint8), COMPARED_BYTES
        )
        lcp = np.minimum(self.lengths[left], self.lengths[right])
        pending, depth = np.flatnonzero(lcp), 0
        while len(pending):
            differs = (
                windows[self.starts[left[pending]] + depth]
                != windows[self.starts[right[pending]] + depth]
            )
            mismatched = differs.any(axis=1)
            lcp[pending[mismatched]] = np.minimum(
                lcp[pending[mismatched]], depth + differs[mismatched].argmax(axis=1)
            )
            depth += COMPARED_BYTES
            pending = pending[lcp[pending] > depth]
        return lcp


def multikey_quicksort(
    suffixes: Suffixes, bounds: np.ndarray, shallow_depth: int
) -> tuple[np.ndarray, list[slice]]:
    """Sort each bucket delimited by ``bounds`` up to ``shallow_depth``; return the order and the ranges still tied.

    Each pass three-way partitions all unsorted ranges around a pivot key. The equal partition advances to the next key.
    """
    order, ties = np.arange(bounds[-1]), []
    rng = np.random.default_rng(0)
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    depths = np.zeros(len(bounds) - 1, np.int64)
    while len(starts):
        positions = concat_ranges(starts, sizes)
        range_ids = parent_indices(sizes)
        keys = suffixes.keys(order[positions], depths[range_ids])
        pivot = suffixes.keys(order[starts + rng.integers(sizes)], depths)
        partition_ids = (
            3 * range_ids + (keys >= pivot[range_ids]) + (keys > pivot[range_ids])
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions] = order[positions[permutation]]
        runs = run_bounds(partition_ids[permutation])
        parent, side = np.divmod(partition_ids[permutation[runs[:-1]]], 3)
        starts = positions[runs[:-1]]
        sizes = np.diff(runs)
        depths = depths[parent] + KEY_BYTES * (side == 1)
        is_exhausted = (side == 1) & (pivot[parent] & 0xFF < KEY_BYTES)
        is_unsorted = (sizes > 1) & ~is_exhausted
        deep = is_unsorted & (depths >= shallow_depth)
        shallow = is_unsorted & (depths < shallow_depth)
        ties += map(slice, starts[deep].tolist(), (starts + sizes)[deep].tolist())
        starts = starts[shallow]
        sizes = sizes[shallow]
        depths = depths[shallow]
    return order, ties


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    return (
        length
        - (
            (
                int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
            ).bit_length()
            + 7
        )
        // 8
    )


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Return the indices that sort ``strings``, using a blind trie.

    An internal node is a ``(depth, children)`` tuple, with children keyed by the byte at that depth, or ``b""`` for
    end of string. A leaf is a list of the indices of equal strings.
    """
    root = {b"": [0]}
    for index in range(1, len(strings)):
        string, node = strings[index], root[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(string[depth : depth + 1]) or next(
                iter(children.values())
            )
        closest = strings[node[0]]
        if string == closest:
            node.append(index)
            continue
        lcp = _common_prefix_length(string, closest)
        siblings, label = root, b""
        while isinstance(node := siblings[label], tuple) and node[0] < lcp:
            siblings, label = node[1], string[node[0] : node[0] + 1]
        if not (isinstance(node, tuple) and node[0] == lcp):
            node = siblings[label] = (lcp, {closest[lcp : lcp + 1]: node})
        node[1][string[lcp : lcp + 1]] = [index]
    order, stack = [], [root[b""]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack += (node[1][label] for label in sorted(node[1], reverse=True))
        else:
            order += node
    return order


def suffix_array(
    suffixes: Suffixes, bounds: np.ndarray, shallow_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted within each bucket, and its longest common prefix (LCP) array.

    Each LCP is measured against the preceding suffix and is -1 for the first suffix in a bucket.
    """
    order, ties = multikey_quicksort(suffixes, bounds, shallow_depth)
    for tie in ties:
        order[tie] = order[tie][blind_trie_order(suffixes.strings(order[tie]))]
    lcp = suffixes.common_prefixes(np.roll(order, 1), order)
    lcp[bounds[:-1]] = -1
    return order, lcp
