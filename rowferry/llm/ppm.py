"""Compute code lengths with a static prediction by partial matching (PPM) model.

A *gram* packs a byte and its preceding context into one integer, with the byte itself in the lowest bits and the
earliest context byte in the highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowferry.llm.arrays import get_bytes_and_offsets, lookup_sorted, owners

MAX_ORDER = 6

_BLOCK_BYTES = 1 << 20


def gram_mask(depth: int) -> int:
    """Return the bitmask that selects a gram's byte and `depth` bytes of context."""
    return (1 << 8 * (depth + 1)) - 1


def gram_blocks(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and gram of every byte, in blocks.

    Context before the start of a text is padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = get_bytes_and_offsets(texts)
    for start in range(0, len(data), _BLOCK_BYTES):
        stop = min(start + _BLOCK_BYTES, len(data))
        padded = np.pad(data[max(start - 7, 0) : stop], (max(7 - start, 0), 0))
        grams = np.ndarray(stop - start, ">i8", padded, strides=(1,)).astype(
            np.int64
        ) & gram_mask(order)
        for depth in range(order):
            positions = offsets + depth
            grams[
                positions[(positions >= start) & (positions < stop)] - start
            ] |= gram_mask(order) ^ gram_mask(depth)
        yield owners(offsets, start, stop), grams


class _TreeLevel(NamedTuple):
    """The nodes of a context tree at one depth.

    Each row of `nodes` holds the context's total count, the number of distinct bytes that followed it, and the total
    count of those bytes in the next lower-order context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    nodes: np.ndarray


class ContextTree:
    """PPM model using escape method C with full exclusion (Moffat, 1990). Probabilities sum to one in any context."""

    def __init__(
        self, order: int, depths: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ):
        """Build the tree from gram counts, which must also include every gram's lower-order suffixes."""
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            rows = np.flatnonzero(depths == depth)
            rows = rows[np.argsort(grams[rows])]
            keys, level_counts = grams[rows], counts[rows]
            parent_counts = np.zeros(len(keys))
            if depth:
                parent_counts = lookup_sorted(
                    self._levels[-1].grams,
                    self._levels[-1].counts,
                    keys & gram_mask(depth - 1),
                )
            contexts, node_ids = np.unique(keys >> 8, return_inverse=True)
            nodes = np.column_stack(
                [
                    np.bincount(node_ids, weights)
                    for weights in (level_counts, np.ones(len(keys)), parent_counts)
                ]
            )
            self._levels.append(_TreeLevel(keys, level_counts, contexts, nodes))

    def __len__(self) -> int:
        return sum(len(level.grams) for level in self._levels)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's byte, given its context.

        Starting from the longest context, each byte is either encoded or incurs an escape cost and backs off to a
        shorter one. After an escape, the bytes seen in that context are excluded and the rest are renormalized.
        """
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_count = excluded_distinct = np.zeros(len(grams))
        for depth, level in reversed(list(enumerate(self._levels))):
            keys = grams[pending] & gram_mask(depth)
            total, n_distinct, parent_counts = lookup_sorted(
                level.contexts, level.nodes, keys >> 8
            ).T
            count = lookup_sorted(level.grams, level.counts, keys)
            # An unseen context has all-zero counts, so escaping from it costs no bits.
            escape_count = np.maximum(n_distinct, 1)
            bits[pending] += np.log2(
                (total - excluded_count + escape_count)
                / np.where(count > 0, count, escape_count)
            )
            escaped = count == 0
            pending = pending[escaped]
            excluded_count = parent_counts[escaped]
            excluded_distinct = n_distinct[escaped]
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits
