"""Exact substring deduplication across documents using a distributed sparse suffix array.

The *seed* of a window is its minimizer: the short substring with the smallest hash. Identical windows have their
seeds at the same offset, so sorting only the suffixes that start at seeds (one per 18 bytes at the default length)
finds every match. Each suffix is truncated at the end of its seed's last window, and also stores the preceding bytes
back to the start of the first window.

1. Each task sorts its suffixes in bounded-size runs, front-codes them and partitions them by bucket for the shuffle.
2. Each bucket merges its runs with an LCP loser tree, producing its partition of the suffix array and the LCP array.
3. Two windows match if the LCP array shows a long enough common prefix and the bytes before the seed also match.

Buckets are hash-partitioned by seed, which needs no range boundaries and co-locates all suffixes that can match. To
avoid skew, each window of a hot seed is sorted as a separate suffix instead, and deduplicated map-side within each run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from rowferry.llm.arrays import (
    iter_texts,
    get_bytes_and_offsets,
    group_minimum,
    flag_group_starts,
    flag_duplicates,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    compute_rolling_hashes,
    compute_rolling_min,
)
from rowferry.llm.corpus import Corpus, with_struct_fields
from rowferry.llm.exchange import (
    SPAN_LIST,
    Batches,
    ShuffleBlock,
    Spans,
    compute_bucket_count,
    assign_buckets,
    iter_bucket_slices,
    find_spans,
    decode_byte_planes,
    find_span_gaps,
    take,
    encode_byte_planes,
    unpack_spans,
)
from rowferry.llm.lcp_merge import FrontCoded, merge_runs, compute_adjacent_lcps

_PIECE_BYTES = 1 << 16
_SUFFIXES_IN_MEMORY = 300_000

# Hot seeds are tracked by hash modulo this value to bound the list size. False positives only affect performance.
_HOT_SLOTS = 1 << 22
_SAMPLES_PER_HOT_SEED = 16

# A suffix has `length` bytes from `position` and `reach` bytes before it. `echo` marks a window repeated in its text.
_HEADER_DTYPE = np.dtype(
    [("doc", "i8"), ("variant", "i8"), ("position", "i4"), ("hot", "?"), ("echo", "?")]
    + [("lcp", "u1"), ("length", "u1"), ("reach", "u1")]
)


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_length: int = 50,
    seed_length: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller id.

    Adds `kept_bytes`, `n_bytes`, `n_removed` and `removed_spans` (maximal byte ranges `[start, stop)`).
    The result is exact: bytes are compared, not hashes. Texts are read as UTF-8 and a span may end mid-character,
    so the output is binary. Matching uses the original input and never crosses document boundaries.

    Nothing is removed from null, empty or short texts. Rows with the same id are not deduplicated against each other.

    `seed_length` defaults to a third of `min_length` and only affects performance. Longer seeds produce more suffixes
    but fewer hot seeds, which helps when the corpus is so large that common phrases cause skew.
    """
    shape = _WindowConfig(min_length, seed_length or min_length // 3)
    if not 0 < shape.seed < shape.window <= 255:
        raise ValueError("a seed must be shorter than min_length, and that at most 255")
    corpus = Corpus(docs, id_col, text_col)
    texts = corpus.texts()

    n_suffixes = (
        (texts.agg(F.sum(F.length("text"))).first()[0] or 0) * 2 / (shape.reach + 2)
    )
    hot_slots = _estimate_hot_slots(
        texts,
        shape,
        n_suffixes / compute_bucket_count(texts, n_suffixes, _SUFFIXES_IN_MEMORY),
    )
    matcher = _SuffixMatcher(
        shape, docs.sparkSession.sparkContext.broadcast(hot_slots), _SUFFIXES_IN_MEMORY
    )
    spans_df = find_spans(texts, matcher, n_suffixes)

    joined_df, spans = corpus.attach(spans_df, "spans")
    schema = "kept_bytes binary, n_bytes bigint, n_removed bigint, removed_spans array<struct<start int, stop int>>"
    remove_spans_udf = arrow_udf(
        lambda text, row_spans: _remove_byte_spans(text, row_spans, min_length), schema
    )
    fields = ["kept_bytes", "n_bytes", "n_removed", "removed_spans"]
    return with_struct_fields(
        joined_df, remove_spans_udf(corpus.text.cast("binary"), spans), fields
    ).drop(spans)


@dataclass(frozen=True)
class _WindowConfig:
    """Window and seed lengths, and the record layout derived from them."""

    window: int
    seed: int

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of its window."""
        return self.window - self.seed

    @property
    def record(self) -> np.dtype:
        """In-memory suffix dtype. `after` is the zero-padded text; `before` holds the preceding bytes, reversed."""
        key_fields = [
            ("bucket", ">u4"),
            ("after", "u1", (self.window,)),
            ("length", "u1"),
        ]
        return np.dtype(
            [
                *key_fields,
                ("before", "u1", (self.reach,)),
                ("route", "u4"),
                ("head", _HEADER_DTYPE),
            ]
        )

    @property
    def sort_key(self) -> np.dtype:
        """Dtype that views a record's leading fields as one byte string, to sort by bucket and then by text."""
        return np.dtype(f"S{4 + self.window + 1}")


@dataclass(frozen=True)
class _SuffixMatcher:
    shape: _WindowConfig
    hot_slots: Broadcast
    run_size: int

    def records(self, batches: Batches) -> Iterator[np.ndarray]:
        return (
            chunk
            for batch in batches
            for chunk in _generate_suffixes(batch, self.shape, self.hot_slots.value)
        )

    def routes(self, records: np.ndarray) -> np.ndarray:
        return records["route"]

    def deal(
        self, run: np.ndarray, buckets: int
    ) -> tuple[dict[int, ShuffleBlock], Spans]:
        run["bucket"], run["length"] = (
            assign_buckets(run["route"], buckets),
            run["head"]["length"],
        )
        order = np.argsort(run.getfield(self.shape.sort_key), kind="stable")
        run, duplicate_spans = _deduplicate_hot_windows(run, order, self.shape)
        return _front_code(run, self.shape), duplicate_spans

    def reopen(self, parcel: ShuffleBlock) -> np.ndarray:
        return _front_decode(parcel, self.shape)

    def settle(self, blocks: list[ShuffleBlock]) -> Spans:
        return _merge_bucket(blocks, self.shape)


def _find_seed_positions(data: np.ndarray, shape: _WindowConfig) -> np.ndarray:
    """Return the seed position for each window of `data`, breaking hash ties by leftmost position."""
    hashes = compute_rolling_hashes(data.astype(np.uint32), shape.seed)
    sort_keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    return compute_rolling_min(sort_keys, shape.reach + 1).astype(np.int32)


def _hash_at(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash of the `length` bytes at each position, independent of the seed selection hash."""
    weights = compute_rolling_hashes(np.arange(length + 7, dtype=np.uint64), 8) | 1
    return (sliding_window_view(data, length)[positions] @ weights >> 32).astype(
        np.int64
    )


def _estimate_hot_slots(
    texts: DataFrame, shape: _WindowConfig, bucket_size: float
) -> np.ndarray:
    """Return the sorted hash slots of seeds shared by roughly `bucket_size` or more windows.

    The estimate samples one window per stride. It only affects partitioning, never the result.
    """
    stride = max(shape.window, int(bucket_size / _SAMPLES_PER_HOT_SEED))
    sample_df = texts.selectExpr(
        f"""explode(transform(sequence(0, length(text), {stride}), start ->
            substring(text, start + 1 + int(rand(0) * {stride}), {shape.window}))) AS sample"""
    ).where(F.length("sample") == shape.window)

    def compute_slots(samples: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(samples)
        return pa.array(
            _hash_at(data, _find_seed_positions(data, shape)[offsets[:-1]], shape.seed)
            % _HOT_SLOTS
        )

    counts_df = (
        sample_df.select(arrow_udf(compute_slots, "bigint")("sample").alias("slot"))
        .groupBy("slot")
        .count()
    )
    return np.sort(
        counts_df.where(col("count") >= _SAMPLES_PER_HOT_SEED)
        .select("slot")
        .toArrow()["slot"]
        .to_numpy()
    )


def _generate_suffixes(
    batch: pa.RecordBatch, shape: _WindowConfig, hot_slots: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a batch's suffix records, one text chunk at a time. Every window belongs to exactly one suffix."""
    batch_bytes, offsets = get_bytes_and_offsets(batch["text"])
    doc = batch["doc"].to_numpy()
    variant = batch["variant"].to_numpy()
    for base in range(0, len(batch_bytes) - shape.window + 1, _PIECE_BYTES):
        data = batch_bytes[base : base + _PIECE_BYTES + shape.window - 1]
        seeds = _find_seed_positions(data, shape)
        first = np.flatnonzero(flag_group_starts(seeds))
        seed, last = seeds[first].astype(np.int64), np.append(first[1:], len(seeds)) - 1

        # Clip the window range from `first` to `last` to the text in which the seed starts.
        row = np.searchsorted(offsets, base + seed, "right") - 1
        first = np.maximum(first, offsets[row] - base)
        last = np.minimum(last, offsets[row + 1] - base - shape.window)
        shuffle_key = _hash_at(data, seed, shape.seed)
        is_hot = np.isin(shuffle_key % _HOT_SLOTS, hot_slots)

        counts = np.clip(last - first + 1, 0, np.where(is_hot, shape.window, 1))
        start = concat_ranges(first, counts)
        seed, last, row, shuffle_key, is_hot = (
            np.repeat(values, counts)
            for values in (seed, last, row, shuffle_key, is_hot)
        )
        seed[is_hot] = last[is_hot] = start[is_hot]
        shuffle_key[is_hot] = _hash_at(data, start[is_hot], shape.window)

        records = np.zeros(len(seed), shape.record)
        header = records["head"]
        header["doc"], header["variant"], header["position"] = (
            doc[row],
            variant[row],
            base - offsets[row] + seed,
        )
        header["length"], header["reach"], header["hot"] = (
            last + shape.window - seed,
            seed - start,
            is_hot,
        )
        context = sliding_window_view(
            np.pad(data, shape.reach), shape.reach + shape.window
        )[seed]
        records["after"] = context[:, shape.reach :] * _length_mask(
            header["length"], shape.window
        )
        records["before"], records["route"] = (
            context[:, shape.reach - 1 :: -1],
            shuffle_key,
        )
        yield records


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask with `width` columns, where row `i` has its first `lengths[i]` entries set."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def _deduplicate_hot_windows(
    run: np.ndarray, order: np.ndarray, shape: _WindowConfig
) -> tuple[np.ndarray, Spans]:
    """Return the run in `order`, keeping each hot window only for its smallest id, and the spans for larger ids."""
    keep_mask = ~run["head"]["hot"][order]
    hot_indices = np.flatnonzero(~keep_mask)
    header = run["head"][order[hot_indices]]
    is_new_window = (
        compute_adjacent_lcps(run["after"][order[hot_indices]]) < shape.window
    )
    is_duplicate = header["doc"] > group_minimum(header["doc"], is_new_window)
    min_doc_indices = hot_indices[~is_duplicate]
    is_first = flag_group_starts(
        np.cumsum(is_new_window)[~is_duplicate], header["variant"][~is_duplicate]
    )
    run["head"]["echo"][order[min_doc_indices]] |= flag_duplicates(is_first)
    keep_mask[min_doc_indices[is_first]] = True
    return take(run, order[keep_mask]), _build_spans(
        header[is_duplicate], 0, shape.window
    )


def _front_code(run: np.ndarray, shape: _WindowConfig) -> dict[int, ShuffleBlock]:
    """Front-code a sorted run into one block per bucket: headers, bytes after the LCP, and bytes before the seed."""
    header = run["head"].copy()
    header["lcp"] = compute_adjacent_lcps(
        run["after"], header["length"]
    ) * ~flag_group_starts(run["bucket"])
    tails = run["after"][
        _length_mask(header["length"], shape.window)
        ^ _length_mask(header["lcp"], shape.window)
    ]
    left_context = run["before"][_length_mask(header["reach"], shape.reach)]
    ragged = [
        (tails, lengths_to_offsets(header["length"] - header["lcp"])),
        (left_context, lengths_to_offsets(header["reach"])),
    ]
    return {
        bucket: [
            encode_byte_planes(header[rows]),
            *(
                data[offsets[rows.start] : offsets[rows.stop]].data
                for data, offsets in ragged
            ),
        ]
        for bucket, rows in iter_bucket_slices(run["bucket"])
    }


def _front_decode(parcel: ShuffleBlock, shape: _WindowConfig) -> np.ndarray:
    header_buffer, tails, left_context = parcel
    header = decode_byte_planes([header_buffer], _HEADER_DTYPE)
    prefix_mask, suffixes = _length_mask(header["lcp"], shape.window), np.zeros(
        (len(header), shape.window), np.uint8
    )
    suffixes[_length_mask(header["length"], shape.window) ^ prefix_mask] = (
        np.frombuffer(tails, np.uint8)
    )
    # Forward-fill each shared prefix byte from the most recent suffix that stores it.
    suffixes = np.take_along_axis(
        suffixes,
        np.maximum.accumulate(np.arange(len(header))[:, None] * ~prefix_mask),
        axis=0,
    )

    records = np.zeros(len(header), shape.record)
    records["head"], records["after"] = header, suffixes
    records["before"][_length_mask(header["reach"], shape.reach)] = np.frombuffer(
        left_context, np.uint8
    )
    starts = np.arange(len(header)) * shape.window
    window_hash, seed_hash = (
        _hash_at(suffixes.ravel(), starts, length)
        for length in (shape.window, shape.seed)
    )
    records["route"] = np.where(header["hot"], window_hash, seed_hash)
    return records


def _merge_bucket(blocks: list[ShuffleBlock], shape: _WindowConfig) -> Spans:
    """Merge one bucket's sorted runs and return the spans of its duplicate windows."""
    header_buffers, tails, context_buffers = zip(*blocks)
    header = decode_byte_planes(header_buffers, _HEADER_DTYPE)
    bounds = lengths_to_offsets(
        [len(buffer) // _HEADER_DTYPE.itemsize for buffer in header_buffers]
    ).tolist()
    lcps = header["lcp"].tobytes()
    lengths = header["length"].tobytes()
    runs = [
        FrontCoded(lcps[lo:hi], lengths[lo:hi], tail)
        for lo, hi, tail in zip(bounds, bounds[1:], tails)
    ]
    order, lcp = merge_runs(runs)

    left_context = np.zeros((len(header), shape.reach), np.uint8)
    left_context[_length_mask(header["reach"], shape.reach)] = np.frombuffer(
        b"".join(context_buffers), np.uint8
    )
    shares_seed = flag_duplicates(lcp < shape.seed)
    order = order[shares_seed]
    return _find_duplicate_windows(
        take(header, order), left_context[order], lcp[shares_seed], shape
    )


def _find_duplicate_windows(
    head: np.ndarray, left_context: np.ndarray, lcp: np.ndarray, shape: _WindowConfig
) -> Spans:
    """Return the spans of windows that also occur under a smaller id, given sorted suffixes and their LCP array.

    Two windows that start `offset` bytes before their seeds match if no LCP between their suffixes is below
    `window - offset` and the preceding `offset` bytes are equal. A suffix's windows all overlap, so they form one span.
    """
    left_order = np.argsort(left_context.view(f"S{shape.reach}").ravel())
    left_rank = np.argsort(left_order)
    left_lcp = compute_adjacent_lcps(left_context[left_order])
    doc = head["doc"].copy()
    reach = head["reach"].copy()
    min_offset = np.full(len(head), shape.reach)
    max_offset = np.full(len(head), -1)
    for offset in range(shape.reach + 1):
        is_group_start = lcp < shape.window - offset
        candidates = np.flatnonzero(flag_duplicates(is_group_start) & (reach >= offset))
        window_key = (
            np.cumsum(is_group_start)[candidates] << 32
            | np.cumsum(left_lcp < offset)[left_rank[candidates]]
        )
        order = np.argsort(window_key)
        candidates = candidates[order]
        duplicates = candidates[
            doc[candidates]
            > group_minimum(doc[candidates], flag_group_starts(window_key[order]))
        ]
        min_offset[duplicates], max_offset[duplicates] = (
            np.minimum(min_offset[duplicates], offset),
            offset,
        )
    has_match = max_offset >= 0
    return _build_spans(
        take(head, has_match),
        max_offset[has_match],
        shape.window - min_offset[has_match],
    )


def _build_spans(
    head: np.ndarray, bytes_before: np.ndarray | int, bytes_after: np.ndarray | int
) -> Spans:
    """Build a byte span around each suffix position. Records flagged `echo` get an empty span as a repeat marker."""
    start = head["position"] - bytes_before
    return Spans(
        head["doc"],
        head["variant"],
        start,
        np.where(head["echo"], start, head["position"] + bytes_after),
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array, window: int) -> pa.Array:
    kept_bytes, n_bytes, removed_spans = [], [], []
    for text, row_spans in zip(iter_texts(texts), spans):
        gaps = [slice(0, len(text))]
        if row_spans.is_valid:
            gaps = find_span_gaps(
                *_expand_repeat_markers(text, *unpack_spans(row_spans.values), window),
                len(text),
            )
        kept_bytes.append(b"".join(text[gap] for gap in gaps))
        n_bytes.append(len(text))
        removed_spans.append(
            [
                (prev_gap.stop, next_gap.start)
                for prev_gap, next_gap in zip(gaps, gaps[1:])
            ]
        )
    return to_struct_array(
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        n_bytes=pa.array(n_bytes, pa.int64()),
        n_removed=pa.array(
            [size - len(remaining) for size, remaining in zip(n_bytes, kept_bytes)],
            pa.int64(),
        ),
        removed_spans=pa.array(removed_spans, SPAN_LIST),
    )


def _expand_repeat_markers(
    text: bytes, start: np.ndarray, stop: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each repeat marker (an empty span) with spans for all occurrences of the window that starts there."""
    is_marker = start == stop
    if not is_marker.any():
        return start, stop
    windows = {text[i : i + window] for i in start[is_marker].tolist()}
    match_starts = np.fromiter(
        (i for i in range(len(text) - window + 1) if text[i : i + window] in windows),
        np.int64,
    )
    return np.append(start[~is_marker], match_starts), np.append(
        stop[~is_marker], match_starts + window
    )
