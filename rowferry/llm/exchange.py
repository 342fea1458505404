"""Block-based shuffle for operators that emit a record for every few bytes of text.

As Spark rows, these records would be many times larger than the corpus. Instead, each task sorts its records and
partitions the sorted run into one compressed block per bucket (the `parcel` column), and Spark shuffles the blocks.
The output is a comparatively small set of document spans.

Splitting a run into too many blocks makes them too small to compress well. With many buckets, records are therefore
shuffled through several levels of increasingly fine buckets. Each level writes another copy of the records to disk,
so to offset this the records are divided among as many sequential passes as there are levels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, shiftright, spark_partition_id

from rowferry.frames import union_all
from rowferry.llm.arrays import HASH_MULTIPLIERS, flag_group_starts
from rowferry.llm.corpus import get_shuffle_partitions, stage

_MAX_PARCELS_PER_RUN = 512
_MAX_BUCKETS_PER_TASK = 4

SPAN_LIST = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))

# The records of one run that belong to one bucket. Each section is compressed separately.
ShuffleBlock = list[bytes]
Batches = Iterator[pa.RecordBatch]

_SPAN_NAMES = ["doc", "variant", "span"]
_SPAN_SCHEMA = ", ".join(f"{name} bigint" for name in _SPAN_NAMES)
_SHUFFLE_SCHEMA = f"bucket int, parcel array<binary>, {_SPAN_SCHEMA}"


class Spans(NamedTuple):
    """Half-open ranges [start, stop) within documents."""

    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def rows(self) -> dict[str, np.ndarray]:
        """Merge overlapping or adjacent non-empty spans and return one row per `span`, packed into a long."""
        order = np.lexsort((self.start, self.variant, self.doc))
        doc, variant, start, stop = (field[order].astype(np.int64) for field in self)
        is_empty = start == stop
        is_span_start = (
            flag_group_starts(doc, variant)
            | is_empty
            | np.roll(is_empty, 1)
            | (start > np.roll(stop, 1))
        )
        packed = start[is_span_start] << 32 | np.maximum.reduceat(
            stop, np.flatnonzero(is_span_start)
        )
        return {
            "doc": doc[is_span_start],
            "variant": variant[is_span_start],
            "span": packed,
        }


class Matcher(Protocol):
    """Operator interface. Records are rows of a structured array; equal records must have equal partition hashes."""

    run_size: int

    def records(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield the records for the given documents in small chunks."""

    def routes(self, records: np.ndarray) -> np.ndarray:
        """Return a 32-bit partition hash for each record."""

    def deal(
        self, run: np.ndarray, buckets: int
    ) -> tuple[dict[int, ShuffleBlock], Spans]:
        """Partition a run into blocks with `assign_buckets`, and also return the spans resolved within the run."""

    def reopen(self, parcel: ShuffleBlock) -> np.ndarray:
        """Deserialize a shuffle block into records."""

    def settle(self, blocks: list[ShuffleBlock]) -> Spans:
        """Reduce all shuffle blocks of one bucket to spans."""


def unpack_spans(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the spans returned by `find_spans` into start and stop offsets."""
    values = packed.to_numpy()
    return values >> 32, values & 0xFFFFFFFF


def span_length(packed: Column) -> Column:
    return packed.bitwiseAND(0xFFFFFFFF) - shiftright(packed, 32)


def find_span_gaps(start: np.ndarray, stop: np.ndarray, length: int) -> list[slice]:
    """Return the gaps before, between and after the merged spans: n + 1 slices for n merged spans."""
    order = np.argsort(start)
    gap_start = np.concatenate([[0], np.maximum.accumulate(stop[order])])
    gap_stop = np.append(start[order], length)
    keep_mask = gap_start < gap_stop
    keep_mask[[0, -1]] = True
    return list(map(slice, gap_start[keep_mask].tolist(), gap_stop[keep_mask].tolist()))


def encode_byte_planes(records: np.ndarray) -> bytes:
    """Serialize fixed-width records as byte planes (all first bytes, all second bytes, ...) for better compression."""
    return records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes()


def decode_byte_planes(sections: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(section, np.uint8).reshape(dtype.itemsize, -1)
        for section in sections
    ]
    return np.ascontiguousarray(np.hstack(planes).T).view(dtype).ravel()


def take(records: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return `records[rows]`, copying whole records instead of one field at a time."""
    return records.view(f"V{records.itemsize}")[rows].view(records.dtype)


def concat_into_runs(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate record arrays into runs of about `size` records."""

    def flush(buffer: list[np.ndarray]) -> np.ndarray:
        run = np.concatenate([chunk.view(np.uint8) for chunk in buffer]).view(
            buffer[0].dtype
        )
        buffer.clear()
        return run

    buffer, num_records = [], 0
    for chunk in filter(len, chunks):
        buffer.append(chunk)
        num_records += len(chunk)
        if num_records >= size:
            yield flush(buffer)
            num_records = 0
    if buffer:
        yield flush(buffer)


def iter_bucket_slices(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over (bucket id, slice) pairs for each distinct value of a sorted array."""
    starts = np.flatnonzero(flag_group_starts(buckets)).tolist()
    return zip(
        buckets[starts].tolist(), map(slice, starts, [*starts[1:], len(buckets)])
    )


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 32-bit hashes into buckets, so that each coarse bucket overlaps few fine buckets."""
    return hashes.astype(np.uint64) * np.uint64(buckets) >> 32


def compute_bucket_count(df: DataFrame, records: float, records_per_bucket: int) -> int:
    """Return the number of buckets needed for each to fit in memory, as a multiple of the shuffle partition count."""
    num_partitions = get_shuffle_partitions(df)
    return num_partitions * max(
        1, math.ceil(records / records_per_bucket / num_partitions)
    )


def compute_task_count(df: DataFrame, buckets: int) -> int:
    """Return the smallest multiple of the shuffle partition count that keeps tasks within `_MAX_BUCKETS_PER_TASK`."""
    return compute_bucket_count(df, buckets, _MAX_BUCKETS_PER_TASK)


def find_spans(texts: DataFrame, matcher: Matcher, records: float) -> DataFrame:
    """Co-locate equal records of `texts` and return (doc, variant, spans). `records` is the estimated record count."""
    num_levels = max(
        1,
        math.ceil(
            math.log(
                compute_bucket_count(texts, records, matcher.run_size),
                _MAX_PARCELS_PER_RUN,
            )
        ),
    )
    buckets = compute_bucket_count(texts, records / num_levels, matcher.run_size)
    bucket_counts = [
        math.ceil(buckets ** (level / num_levels)) for level in range(1, num_levels)
    ] + [buckets]
    # The spans resolved within a run depend on row order, so sort to make task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("doc", "variant")
    pass_results = [
        stage(_run_shuffle_pass(sorted_texts, matcher, bucket_counts, pass_idx)).table
        for pass_idx in range(num_levels)
    ]
    return (
        union_all(pass_results)
        .groupBy("doc", "variant")
        .agg(collect_list("span").alias("spans"))
    )


def _run_shuffle_pass(
    texts: DataFrame, matcher: Matcher, bucket_counts: list[int], pass_idx: int
) -> DataFrame:
    """Shuffle the records of one pass through one level per entry in `bucket_counts`, and return their spans."""
    num_tasks = compute_task_count(texts, bucket_counts[-1])
    num_passes = len(bucket_counts)

    def map_partition(batches: Batches) -> Batches:
        pass_records = (
            take(chunk, matcher.routes(chunk) % num_passes == pass_idx)
            for chunk in matcher.records(batches)
        )
        return _partition_records(pass_records, matcher, bucket_counts[0])

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        resolved_spans = bucket.select(_SPAN_NAMES).drop_null()
        blocks = list(_decompress_blocks(bucket.to_batches()))
        return (
            pa.concat_tables([resolved_spans, pa.table(matcher.settle(blocks).rows())])
            if blocks
            else resolved_spans
        )

    map_output = texts.mapInArrow(map_partition, _SHUFFLE_SCHEMA)
    for coarse_buckets, fine_buckets in zip(bucket_counts, bucket_counts[1:]):
        # A coarse bucket is too large for one task, so split it across tasks by source partition.
        tasks_per_bucket = math.ceil(num_tasks / coarse_buckets)
        map_output = map_output.withColumn(
            "task",
            col("bucket") * tasks_per_bucket + spark_partition_id() % tasks_per_bucket,
        )
        shuffled = (
            map_output.repartitionById(num_tasks, "task")
            .sortWithinPartitions("bucket", "parcel")
            .drop("task")
        )
        map_output = shuffled.mapInArrow(
            _make_repartition_step(matcher, fine_buckets), _SHUFFLE_SCHEMA
        )
    return (
        map_output.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, _SPAN_SCHEMA)
    )


def _make_repartition_step(
    matcher: Matcher, buckets: int
) -> Callable[[Batches], Batches]:
    """Build a function that merges each coarse bucket's blocks into runs and repartitions them into finer buckets."""

    def repartition(batches: Batches) -> Batches:
        def split_by_bucket() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
            for batch in batches:
                group_keys = 2 * batch["bucket"].to_numpy() + batch[
                    "parcel"
                ].is_valid().to_numpy(zero_copy_only=False)
                yield from (
                    (divmod(group_key, 2), batch[rows])
                    for group_key, rows in iter_bucket_slices(group_keys)
                )

        for (_, has_blocks), group in groupby(split_by_bucket(), itemgetter(0)):
            group_batches = map(itemgetter(1), group)
            if has_blocks:
                yield from _partition_records(
                    map(matcher.reopen, _decompress_blocks(group_batches)),
                    matcher,
                    buckets,
                )
            else:
                spans = (
                    {name: batch[name].to_numpy() for name in _SPAN_NAMES}
                    for batch in group_batches
                )
                yield from (_build_span_batch(columns, buckets) for columns in spans)

    return repartition


def _partition_records(
    chunks: Iterable[np.ndarray], matcher: Matcher, buckets: int
) -> Batches:
    compress = zstandard.ZstdCompressor(level=1).compress
    for run in concat_into_runs(chunks, matcher.run_size):
        blocks, resolved_spans = matcher.deal(run, buckets)
        yield _build_record_batch(
            bucket=list(blocks),
            parcel=[list(map(compress, block)) for block in blocks.values()],
        )
        if len(resolved_spans.doc):
            yield _build_span_batch(resolved_spans.rows(), buckets)


def _decompress_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[ShuffleBlock]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (
        list(map(decompress, block.as_py()))
        for batch in batches
        for block in batch["parcel"].drop_null()
    )


def _build_span_batch(spans: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Bucket resolved spans by document to avoid skew from hot keys. They pass through any bucket unchanged."""
    doc_hashes = spans["doc"].view(np.uint64) * np.uint64(HASH_MULTIPLIERS[0]) >> 32
    return _build_record_batch(
        bucket=assign_buckets(doc_hashes, buckets).astype(np.int32), **spans
    )


def _build_record_batch(**columns: list | np.ndarray) -> pa.RecordBatch:
    field_types = {
        "bucket": pa.int32(),
        "parcel": pa.list_(pa.binary()),
    } | dict.fromkeys(_SPAN_NAMES, pa.int64())
    arrays = [
        columns.get(name, pa.nulls(len(columns["bucket"]), dtype))
        for name, dtype in field_types.items()
    ]
    return pa.record_batch(arrays, schema=pa.schema(field_types))
