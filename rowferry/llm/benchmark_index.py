"""Locality-sensitive hashing (LSH) index of benchmark items, with enough tables to reach a target recall."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress

import numpy as np
import xxhash

from rowferry.llm.arrays import (
    flag_group_starts,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from rowferry.llm.cgk import SampledWalk, substring_distance

Words = Sequence[str]

_MAX_WINDOW = 32
_MAX_REPETITIONS = 500
_TRIALS_PER_LENGTH = 1000

# Recall varies little between long patterns, so trials above this length are stratified into four bins per doubling.
_EXACT_LENGTHS = 64

# Maximum words sampled per trial. This is conservative: the full pattern has more windows that can collide.
_TRIAL_WORDS = 256

# A hash that samples fewer distinct word positions than this would collide with too many common phrases.
_MIN_WORDS_READ = 4


def create_seeded_walk(seed: int, window: int, repetition: int) -> SampledWalk:
    """Create a walk that is independent of the items, so a text can be hashed once and looked up in many indexes."""
    return SampledWalk(window, np.random.default_rng([seed, window, repetition + 1]))


def hash_texts_to_symbols(texts: Sequence[Words]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the offsets of the texts within it."""
    offsets = lengths_to_offsets([len(words) for words in texts])
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, chain.from_iterable(texts))),
        np.uint32,
    )
    return hashes.view(np.int32), offsets


def _find_informative_windows(
    walk: SampledWalk, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the start positions of windows whose walk stays within their pattern and samples enough words."""
    pattern_idx = owners(offsets)
    positions = walk.sampled_positions(symbols)
    words_read = 1 + np.count_nonzero(np.diff(positions, axis=0), axis=0)
    min_words = np.minimum(np.diff(offsets), _MIN_WORDS_READ)[pattern_idx]
    return np.flatnonzero(
        (positions[-1] < offsets[pattern_idx + 1]) & (words_read >= min_words)
    )


class _LshTable:
    """Hash table for one LSH repetition, mapping the window hashes of one sampled walk to pattern ids."""

    def __init__(
        self,
        walk: SampledWalk,
        symbols: np.ndarray,
        offsets: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        starts = _find_informative_windows(walk, symbols, offsets)
        entries = np.unique(
            walk.hash_all(symbols)[starts].astype(np.int64) << 32
            | pattern_ids[owners(offsets)[starts]]
        )
        self.patterns = entries.astype(np.int32)
        self._walk = walk
        self._hashes = (entries >> 32).astype(np.int32)
        # This prefilter rejects nearly all windows with a single lookup, avoiding the binary search.
        self._occupied = np.zeros(1 << max(18, (4 * len(entries)).bit_length()), bool)
        self._occupied[self._hashes & len(self._occupied) - 1] = True

    def collisions(self, symbols: np.ndarray) -> np.ndarray:
        """Return all (pattern, window) pairs that share a hash, packed as pattern_id << 32 | position."""
        hashes = self._walk.hash_all(symbols)
        positions = np.flatnonzero(
            self._occupied.take(hashes & len(self._occupied) - 1)
        )
        start, stop = (
            np.searchsorted(self._hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        return self.patterns[concat_ranges(start, stop - start)].astype(
            np.int64
        ) << 32 | np.repeat(positions, stop - start)


class BenchmarkIndex:
    """LSH index of the items' distinct word sequences (patterns), calibrated to a target recall at every length.

    Patterns are grouped by window size: the largest power of two that does not exceed the pattern length, capped at
    `_MAX_WINDOW`. Each pattern is indexed by all of its informative windows.
    """

    def __init__(
        self,
        items: Iterable[tuple[int | None, Words]],
        max_edit_share: float,
        target_recall: float,
        seed: int,
    ):
        ids_by_pattern = defaultdict(set)
        for item_id, words in items:
            if words:
                ids_by_pattern[tuple(words)].add(item_id)
        self._patterns = sorted(ids_by_pattern)
        self._item_ids = [ids_by_pattern[pattern] for pattern in self._patterns]
        lengths = np.array([len(pattern) for pattern in self._patterns], np.int64)
        self._edit_share = max_edit_share
        self._max_edits = _compute_max_edits(lengths, max_edit_share)
        self._seed = seed
        self._windows = np.minimum(1 << np.log2(lengths).astype(np.int64), _MAX_WINDOW)
        self._reach = lengths + self._max_edits + self._windows
        self._classes = {
            window: list(self._repeat(window, target_recall))
            for window in set(self._windows.tolist())
        }
        self.tables = list(chain.from_iterable(self._classes.values()))

    def entries(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (window size, repetition, 32-bit hashes, 64-bit hashes) for the windows indexed in each table."""
        for window, tables in self._classes.items():
            symbols, offsets = hash_texts_to_symbols(
                list(compress(self._patterns, self._windows == window))
            )
            for repetition in range(len(tables)):
                walk = create_seeded_walk(self._seed, window, repetition)
                starts = _find_informative_windows(walk, symbols, offsets)
                yield window, repetition, walk.hash_all(symbols)[
                    starts
                ], walk.long_hashes(symbols, starts)

    def quotes(self, texts: Sequence[Words]) -> Iterator[tuple[int, int | None, int]]:
        """Yield (text index, item id, edit distance) for each verified match in `texts`."""
        symbols, offsets = hash_texts_to_symbols(texts)
        hits = np.unique(
            np.concatenate(
                [
                    np.empty(0, np.int64),
                    *(table.collisions(symbols) for table in self.tables),
                ]
            )
        )
        pattern_ids = hits >> 32
        positions = hits & 0xFFFFFFFF
        rows = np.searchsorted(offsets, positions, "right") - 1
        starts = np.maximum(positions - offsets[rows] - self._reach[pattern_ids], 0)
        stops = positions - offsets[rows] + self._reach[pattern_ids]

        # Merge overlapping candidate spans so that each word is verified at most once per pattern.
        is_span_start = flag_group_starts(pattern_ids, rows) | (
            starts > np.roll(stops, 1)
        )
        spans = (
            pattern_ids[is_span_start],
            rows[is_span_start],
            starts[is_span_start],
            stops[np.roll(is_span_start, -1)],
        )
        for pattern_id, text_idx, start, stop in zip(
            *(values.tolist() for values in spans)
        ):
            pattern = self._patterns[pattern_id]
            candidate = texts[text_idx][start:stop]
            max_edits = self._max_edits[pattern_id]
            may_match = (
                len(pattern) - len(candidate) <= max_edits
                and len(set(pattern).difference(candidate)) <= max_edits
            )
            if (
                may_match
                and (edits := substring_distance(pattern, candidate)) <= max_edits
            ):
                yield from (
                    (text_idx, item_id, edits) for item_id in self._item_ids[pattern_id]
                )

    def _repeat(self, window: int, target_recall: float) -> Iterator[_LshTable]:
        """Yield tables for one window size until all patterns are indexed and each length stratum meets the target."""
        pattern_ids = np.flatnonzero(self._windows == window)
        rng = np.random.default_rng([self._seed, window])
        symbols, offsets = hash_texts_to_symbols(
            [self._patterns[pattern_id] for pattern_id in pattern_ids]
        )
        lengths = np.minimum(np.diff(offsets), _TRIAL_WORDS)
        strata = np.where(
            lengths <= _EXACT_LENGTHS,
            lengths,
            _EXACT_LENGTHS + np.floor(4 * np.log2(lengths)),
        )
        samples = (
            rng.choice(np.flatnonzero(strata == stratum), _TRIALS_PER_LENGTH)
            for stratum in np.unique(strata)
        )
        sample_idx = np.concatenate(list(samples))
        trial_symbols, trial_ids = _generate_recall_trials(
            symbols, offsets, sample_idx, self._edit_share, rng
        )

        unindexed_ids = pattern_ids
        is_found = np.zeros(len(sample_idx), bool)
        for repetition in range(_MAX_REPETITIONS):
            table = _LshTable(
                create_seeded_walk(self._seed, window, repetition),
                symbols,
                offsets,
                pattern_ids,
            )
            yield table
            hits = table.collisions(trial_symbols)
            hit_trials = trial_ids[hits & 0xFFFFFFFF]
            is_found[hit_trials[pattern_ids[sample_idx[hit_trials]] == hits >> 32]] = (
                True
            )
            trial_symbols = trial_symbols[~is_found[trial_ids]]
            trial_ids = trial_ids[~is_found[trial_ids]]
            unindexed_ids = np.setdiff1d(unindexed_ids, table.patterns)
            min_recall = is_found.reshape(-1, _TRIALS_PER_LENGTH).mean(1).min()
            if not len(unindexed_ids) and min_recall >= target_recall:
                return
        raise ValueError(
            f"{_MAX_REPETITIONS} repetitions reach a recall of only {min_recall:.3f}"
        )


def _compute_max_edits(lengths: np.ndarray | int, max_edit_share: float) -> np.ndarray:
    return np.floor(lengths * max_edit_share + 1e-9).astype(np.int64)


def _generate_recall_trials(
    symbols: np.ndarray,
    offsets: np.ndarray,
    sample_idx: np.ndarray,
    max_edit_share: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Generate an excerpt of each sampled pattern with the maximum allowed edits, followed by a random separator.

    Returns the concatenated symbols of all trials and the trial id of each symbol.
    """
    full_lengths = np.diff(offsets)[sample_idx]
    lengths = np.minimum(full_lengths, _TRIAL_WORDS)
    trial_symbols = symbols.take(
        concat_ranges(
            offsets[sample_idx] + rng.integers(full_lengths - lengths + 1), lengths + 1
        ),
        mode="clip",
    )
    trial_offsets = lengths_to_offsets(lengths + 1)
    trial_ids = owners(trial_offsets)
    sort_keys = rng.random(len(trial_symbols)) / 2
    sort_keys[trial_offsets[1:] - 1] = 0.75
    edit_idx = np.argsort(trial_ids + sort_keys)[
        concat_ranges(trial_offsets[:-1], _compute_max_edits(lengths, max_edit_share))
    ]

    # An edited symbol is repeated 0 (deletion), 1 (substitution) or 2 (insertion) times. The first copy is randomized.
    repeats = np.ones(len(trial_symbols), np.int64)
    repeats[edit_idx] = rng.integers(3, size=len(edit_idx))
    noise_idx = lengths_to_offsets(repeats)[
        np.concatenate([edit_idx[repeats[edit_idx] > 0], trial_offsets[1:] - 1])
    ]
    trial_symbols = np.repeat(trial_symbols, repeats)
    trial_symbols[noise_idx] = rng.integers(-(2**31), 2**31, len(noise_idx))
    return trial_symbols, np.repeat(trial_ids, repeats)
