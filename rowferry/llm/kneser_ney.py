"""Interpolated Kneser-Ney n-gram models over integer symbols (Chen and Goodman, 1998).

Each n-gram is packed into one integer: the predicted symbol in the lowest bits, then its history, most recent first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rowferry.llm.arrays import lookup_sorted

MAX_ORDER = 3


def symbol_bits(order: int) -> int:
    """Return the number of bits per symbol in a packed n-gram."""
    return 60 // order


class _NgramLevel(NamedTuple):
    """Lookup tables for the n-grams of one length.

    `ngrams` and `keep` hold the n-grams with a positive discounted count, and those counts. `totals` holds the
    (total count, total discount) of each entry in `histories`.
    """

    ngrams: np.ndarray
    keep: np.ndarray
    histories: np.ndarray
    totals: np.ndarray


class KneserNey:
    """Kneser-Ney model of the given `order`, built from sorted n-grams and their counts.

    Each count is reduced by `discount`, down to zero at most, and the removed mass is redistributed according to the
    lower-order model. Lower-order counts are derived from that mass; for a discount of up to 1 they are continuation
    counts (the number of distinct preceding symbols). The mass removed from the unigrams gives the `backoff` counts.
    """

    def __init__(
        self,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        discount: float,
        vocab_size: int,
    ):
        self._bits = symbol_bits(order)
        self._levels: list[_NgramLevel] = []
        for length in range(order, 0, -1):
            discounts = np.minimum(counts, discount)
            histories, history_indices = np.unique(
                ngrams >> self._bits, return_inverse=True
            )
            totals = np.column_stack(
                [
                    np.bincount(history_indices, counts),
                    np.bincount(history_indices, discounts),
                ]
            )
            self._levels.insert(
                0,
                _NgramLevel(
                    ngrams[counts > discounts],
                    (counts - discounts)[counts > discounts],
                    histories,
                    totals,
                ),
            )
            ngrams, suffix_indices = np.unique(
                self._last(ngrams, max(length - 1, 1)), return_inverse=True
            )
            counts = np.bincount(suffix_indices, discounts / min(discount, 1))
        self.backoff = np.bincount(ngrams, counts, vocab_size)

    def probabilities(self, ngrams: np.ndarray, base_probs: np.ndarray) -> np.ndarray:
        """Return P(symbol | history) for each n-gram, using `base_probs` as the lowest-order distribution."""
        probability = base_probs[self._last(ngrams, 1)]
        for length, level in enumerate(self._levels, 1):
            keys = self._last(ngrams, length)
            total, discount = lookup_sorted(
                level.histories, level.totals, keys >> self._bits
            ).T
            smoothed = (
                lookup_sorted(level.ngrams, level.keep, keys) + discount * probability
            ) / np.maximum(total, 1)
            probability = np.where(total > 0, smoothed, probability)
        return probability

    def _last(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        return ngrams & (1 << self._bits * length) - 1
