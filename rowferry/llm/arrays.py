"""Array helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Odd constants with well-spread bits, for multiplicative hashing.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, not copied, and the offsets at which its values start and end."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive ranges of texts with at most `max_bytes` each. A longer text is a range of its own."""
    _, offsets = get_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The rows of some batches in blocks that are balanced by the bytes of their `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], max_bytes)
    )


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """The texts one by one, so that a batch is never held twice."""
    return (text.as_py() for text in texts)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of a row of pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The index of the piece that holds each position from `start` to `stop`."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.clip(offsets, start, stop))
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flag_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of `keys`."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def flag_duplicates(starts: np.ndarray) -> np.ndarray:
    """Whether each row's group has a second member, given which rows start a group."""
    return ~(starts & np.roll(starts, -1))


def group_minimum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each row, the smallest value of its group."""
    return np.minimum.reduceat(values, np.flatnonzero(starts))[np.cumsum(starts) - 1]


def sum_by_key(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys of some (keys, counts) and the sum of each."""
    keys, counts = map(np.concatenate, zip(*parts))
    distinct, index = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(index, counts, len(distinct)).astype(np.int64)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The row of `values` for each `wanted` one of the sorted `keys`, or zeros."""
    if not len(keys):
        return np.zeros((len(wanted), *values.shape[1:]), values.dtype)
    index = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = values[index]
    found[keys[index] != wanted] = 0
    return found


def compute_rolling_hashes(
    values: np.ndarray, length: int, multiplier: int = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """A hash of each `length` consecutive unsigned `values`, of the same type, in log(length) passes."""
    bits = 8 * values.itemsize
    factor = values.dtype.type(multiplier % 2**bits)
    for step in _doubling_steps(length):
        mixed = values[:-step] * factor
        mixed ^= mixed >> bits // 2
        mixed += values[step:]
        mixed *= factor
        values = mixed
    return values


def compute_rolling_min(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each `length` consecutive values."""
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
