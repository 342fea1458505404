"""CGK embedding of edit distance into Hamming distance, and exact edit distance for verifying candidates.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string. Each step emits the current
symbol and advances according to a random bit determined by the step and the symbol. An edit misaligns the walks of two
strings, but because they share their random bits they soon realign, so their outputs differ in few positions.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate

import numpy as np

_SAMPLED_STEPS = 6

# Limit the band length, because the memory used by its bitmasks grows quadratically.
_BAND_SYMBOLS = 1 << 14


class SampledWalk:
    """Locality-sensitive hash function for windows, defined by a CGK random walk and a sample of its steps.

    Symbols are 32-bit hashes. Steps are sampled from the start of the embedding, before the padding that follows
    a window's end, so a hash depends only on where the window starts.
    """

    def __init__(self, window: int, rng: np.random.Generator):
        num_steps = max(window, min(2 * window - 1, 12))
        strata = np.array_split(np.arange(num_steps), min(_SAMPLED_STEPS, num_steps))
        multipliers = rng.integers(-(2**31), 2**31, (2, num_steps), np.int32) | 1
        self._weights = {
            int(step): multipliers[0, step] for step in map(rng.choice, strata)
        }
        self._coins = multipliers[1, : max(self._weights)]

    def hash_all(self, symbols: np.ndarray) -> np.ndarray:
        """Hash the window at every position. Windows that extend past the end get arbitrary hashes.

        Uses dynamic programming from the last step to the first. A walk's remaining samples depend only on its step
        and position, so each step selects between two adjacent cells, vectorized over all windows.
        """
        hashes = np.zeros(len(symbols) + 1, np.int32)
        current_hashes = hashes[:-1]
        next_hashes = hashes[1:]
        advance_mask = np.empty_like(symbols)
        delta = np.empty_like(symbols)
        for step in range(len(self._coins), -1, -1):
            if step < len(self._coins):
                np.right_shift(
                    np.multiply(symbols, self._coins[step], out=advance_mask),
                    31,
                    out=advance_mask,
                )
                current_hashes ^= np.bitwise_and(
                    np.bitwise_xor(current_hashes, next_hashes, out=delta),
                    advance_mask,
                    out=delta,
                )
            if step in self._weights:
                current_hashes += np.multiply(symbols, self._weights[step], out=delta)
        return current_hashes

    def long_hashes(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of the windows at `starts`, for large indexes where `hash_all` collides by chance."""
        hashes = np.zeros(len(starts), np.int64)
        for weight, positions in zip(
            self._weights.values(), self.sampled_positions(symbols, starts)
        ):
            hashes = (hashes + symbols.take(positions, mode="clip")) * (
                int(weight) << 32 | 0x7F4A7C15
            )
            hashes ^= hashes >> 29 & 2**35 - 1
        return hashes

    def sampled_positions(
        self, symbols: np.ndarray, starts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the positions sampled by the windows at `starts` (default: all), with shape (samples, windows)."""
        positions = np.arange(len(symbols)) if starts is None else starts
        samples = []
        for step, multiplier in enumerate(self._coins):
            if step in self._weights:
                samples.append(positions)
            positions = positions + (
                symbols.take(positions, mode="clip") * multiplier < 0
            )
        return np.array([*samples, positions])


def substring_distance(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`.

    Uses the bit-vector algorithm of Myers (1999). The distance matrix has one row, and therefore one bit, per
    pattern symbol, and is computed one band of rows at a time.
    """
    deltas = [0] * len(text)
    for start in range(0, len(pattern), _BAND_SYMBOLS):
        deltas = list(
            _compute_band_deltas(pattern[start : start + _BAND_SYMBOLS], text, deltas)
        )
    return min(accumulate(deltas, initial=len(pattern)))


def _compute_band_deltas(
    band: Sequence[Hashable], text: Sequence[Hashable], prev_deltas: Sequence[int]
) -> Iterator[int]:
    """Yield the horizontal distance deltas of a band's last row, given those of the row above the band."""
    symbol_masks: dict[Hashable, int] = {}
    for index, symbol in enumerate(band):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    band_mask = (1 << len(band)) - 1
    last_bit = 1 << len(band) - 1
    vert_pos, vert_neg = band_mask, 0
    for symbol, prev_delta in zip(text, prev_deltas):
        match_mask = symbol_masks.get(symbol, 0) | (prev_delta < 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        yield bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        horiz_pos = horiz_pos << 1 | (prev_delta > 0)
        horiz_neg = horiz_neg << 1 | (prev_delta < 0)
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & band_mask
        vert_neg = horiz_pos & diag_zero & band_mask
