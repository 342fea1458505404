"""Passage-level deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted into it by a common
offset smaller than the period. Two identical windows therefore contain an identical shorter n-gram (an *anchor*) at
cover positions, regardless of alignment, so only anchors need to be compared across the whole corpus. Duplicate anchors
are then expanded to the candidate windows that contain them, which are compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, length, lit

from rowferry.llm.arrays import (
    HASH_MULTIPLIERS,
    iter_texts,
    flag_group_starts,
    flag_duplicates,
    lengths_to_offsets,
    owners,
    to_struct_array,
    rebatch_by_bytes,
    compute_rolling_hashes,
)
from rowferry.llm.corpus import Corpus, stage, with_struct_fields
from rowferry.llm.exchange import (
    SPAN_LIST,
    Batches,
    ShuffleBlock,
    Spans,
    assign_buckets,
    iter_bucket_slices,
    find_spans,
    decode_byte_planes,
    find_span_gaps,
    span_length,
    take,
    encode_byte_planes,
    unpack_spans,
)

# Perfect difference sets (Singer, 1938), keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_BLOCK_BYTES = 1 << 19
_RECORDS_IN_MEMORY = 500_000

# One occurrence of a hashed anchor or window, with the span to report if its hash is duplicated.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("check", "u8"),
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("stop", "i4"),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once, within or across documents.

    Adds `kept_text` (the remaining words, joined by single spaces), `n_words`, `n_removed` and `removed_spans`
    (word ranges `[start, stop)`). All occurrences are removed, including the first, and matching uses the original
    input. Words are split on ASCII whitespace and are not normalized; windows are compared by 128-bit hashes.

    Nothing is removed from null, empty or short texts. Each row counts separately, so duplicate rows match each other.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    period = choose_cover_period(window)
    corpus = Corpus(docs, id_col, text_col)
    texts = corpus.texts()

    # Upper bound: a word and its separator take at least two bytes.
    max_words = (texts.agg(F.sum(length("text") + 1)).first()[0] or 0) / 2
    max_anchors = max_words * len(DIFFERENCE_COVERS[period]) / period
    candidates = stage(
        _find_repeated_spans(
            texts, lambda block: _extract_anchors(block, window, period), max_anchors
        ),
        windows=F.sum(
            aggregate(
                "spans",
                lit(0).cast("bigint"),
                lambda acc, span: acc + span_length(span),
            )
        ),
    )
    max_windows = min(max_words, candidates.metrics["windows"] or 0)
    candidate_texts = texts.join(candidates.table, ["doc", "variant"])
    spans_df = _find_repeated_spans(
        candidate_texts,
        lambda block: _extract_candidate_windows(block, window),
        max_windows,
    )

    joined_df, spans = corpus.attach(spans_df, "spans")
    schema = "kept_text string, n_words bigint, n_removed bigint, removed_spans array<struct<start int, stop int>>"
    result_col = arrow_udf(_remove_word_spans, schema)(
        corpus.text.cast("binary"), spans
    )
    return with_struct_fields(
        joined_df, result_col, ["kept_text", "n_words", "n_removed", "removed_spans"]
    ).drop(spans)


def choose_cover_period(window: int) -> int:
    """Return the largest period whose anchors span at least a third of the window, to limit chance matches."""
    return max(
        period for period in DIFFERENCE_COVERS if window - period + 1 >= window / 3
    )


class _TokenizedBlock(NamedTuple):
    """Flattened word hashes and positions for a block of documents."""

    hashes: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    position: np.ndarray
    remaining: np.ndarray


def _tokenize_block(block: pa.RecordBatch) -> _TokenizedBlock:
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in iter_texts(block["text"])
    ]
    offsets = lengths_to_offsets([len(word_hashes) for word_hashes in hashes])
    row = owners(offsets)
    index = np.arange(offsets[-1])
    return _TokenizedBlock(
        np.concatenate(hashes),
        offsets,
        row,
        index - offsets[row],
        offsets[row + 1] - index,
    )


def _build_occurrences(
    block: pa.RecordBatch, row: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    occurrences = np.zeros(len(row), _OCCURRENCE_DTYPE)
    for name, values in (
        fields | {name: block[name].to_numpy()[row] for name in ("doc", "variant")}
    ).items():
        occurrences[name] = values
    return occurrences


def _extract_anchors(block: pa.RecordBatch, window: int, period: int) -> np.ndarray:
    """Return the anchors in a block. Each span covers the start positions of the windows containing that anchor."""
    words = _tokenize_block(block)
    anchor_length = window - period + 1
    indices = np.flatnonzero(
        np.isin(words.position % period, DIFFERENCE_COVERS[period])
        & (words.remaining >= anchor_length)
        & (words.position + words.remaining >= window)
    )
    position = words.position[indices]
    return _build_occurrences(
        block,
        words.row[indices],
        key=compute_rolling_hashes(words.hashes, anchor_length)[indices],
        start=np.maximum(position - period + 1, 0),
        stop=position + np.minimum(words.remaining[indices] - window, 0) + 1,
    )


def _extract_candidate_windows(block: pa.RecordBatch, window: int) -> np.ndarray:
    """Return one record per window that contains a duplicate anchor. Each span is the window's word range."""
    words = _tokenize_block(block)
    base = words.offsets[
        owners(lengths_to_offsets(block["spans"].value_lengths().to_numpy()))
    ]
    start, stop = unpack_spans(block["spans"].flatten())
    size = len(words.hashes) + 1
    indices = np.flatnonzero(
        np.cumsum(
            np.bincount(base + start, minlength=size)
            - np.bincount(base + stop, minlength=size)
        )
    )
    key, check = (
        compute_rolling_hashes(words.hashes, window, multiplier)[indices]
        for multiplier in HASH_MULTIPLIERS
    )
    position = words.position[indices]
    return _build_occurrences(
        block,
        words.row[indices],
        key=key,
        check=check,
        start=position,
        stop=position + window,
    )


@dataclass(frozen=True)
class _RepeatMatcher:
    """Finds the spans of all occurrences with a duplicate hash.

    Each run is deduplicated map-side and shuffles only one record per hash, so frequent passages do not cause skew.
    """

    places_of: Callable[[pa.RecordBatch], np.ndarray]
    run_size: int

    def records(self, batches: Batches) -> Iterator[np.ndarray]:
        return map(self.places_of, rebatch_by_bytes(batches, _BLOCK_BYTES))

    def routes(self, records: np.ndarray) -> np.ndarray:
        return records["key"] >> 32

    def deal(
        self, run: np.ndarray, buckets: int
    ) -> tuple[dict[int, ShuffleBlock], Spans]:
        distinct, duplicate_spans = _deduplicate_occurrences(run)
        bucket_slices = iter_bucket_slices(
            assign_buckets(self.routes(distinct), buckets)
        )
        return {
            bucket: [encode_byte_planes(distinct[rows])]
            for bucket, rows in bucket_slices
        }, duplicate_spans

    def reopen(self, parcel: ShuffleBlock) -> np.ndarray:
        return decode_byte_planes(parcel, _OCCURRENCE_DTYPE)

    def settle(self, blocks: list[ShuffleBlock]) -> Spans:
        return _deduplicate_occurrences(
            decode_byte_planes((encoded for (encoded,) in blocks), _OCCURRENCE_DTYPE)
        )[1]


def _find_repeated_spans(
    texts: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], np.ndarray],
    max_records: float,
) -> DataFrame:
    return find_spans(
        texts, _RepeatMatcher(extract_fn, _RECORDS_IN_MEMORY), max_records
    )


def _deduplicate_occurrences(places: np.ndarray) -> tuple[np.ndarray, Spans]:
    """Return one occurrence per hash, sorted by hash, and the spans of all occurrences with a duplicate hash."""
    places = take(places, np.lexsort((places["check"], places["key"])))
    is_first = flag_group_starts(places["key"], places["check"])
    duplicates = take(places, flag_duplicates(is_first))
    return take(places, is_first), Spans(
        *(duplicates[field] for field in Spans._fields)
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_texts = []
    n_words = []
    n_removed = []
    removed_spans = []
    for text, row_spans in zip(iter_texts(texts), spans):
        words = text.split()
        gaps = (
            find_span_gaps(*unpack_spans(row_spans.values), len(words))
            if row_spans.is_valid
            else [slice(0, len(words))]
        )
        kept_texts.append(
            b" ".join(b" ".join(words[gap]) for gap in gaps if gap.start < gap.stop)
        )
        n_words.append(len(words))
        n_removed.append(len(words) - sum(gap.stop - gap.start for gap in gaps))
        removed_spans.append(
            [
                (prev_gap.stop, next_gap.start)
                for prev_gap, next_gap in zip(gaps, gaps[1:])
            ]
        )
    return to_struct_array(
        kept_text=pa.array(kept_texts, pa.binary()).view(pa.string()),
        n_words=pa.array(n_words, pa.int64()),
        n_removed=pa.array(n_removed, pa.int64()),
        removed_spans=pa.array(removed_spans, SPAN_LIST),
    )
