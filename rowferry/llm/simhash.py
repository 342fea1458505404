"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments. If two fingerprints are within a small Hamming distance, at least one segment is
within a smaller radius, so it is enough to enumerate a small Hamming ball around each segment and look up the
fingerprints indexed under those values (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing", 2012). The search is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    nullif,
    sort_array,
    struct,
)

from rowferry.llm.arrays import iter_texts
from rowferry.llm.components import find_component_roots, find_local_roots
from rowferry.llm.corpus import (
    MAX_LONG,
    Corpus,
    get_shuffle_partitions,
    get_unused_column_name,
    stage,
    with_struct_fields,
)
from rowferry.operators.joins import lookup

_FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 20

# Relative cost of a probe: it shuffles a row, while a false-positive candidate only evaluates a join condition.
_CANDIDATES_PER_PROBE = 20


class Segment(NamedTuple):
    """A `width`-bit slice of a fingerprint starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int

    def ball_size(self) -> int:
        return sum(math.comb(self.width, flips) for flips in range(self.radius + 1))

    def ball(self) -> list[int]:
        """Return all masks with at most `radius` bits set."""
        bit_positions = (
            bits
            for flips in range(self.radius + 1)
            for bits in combinations(range(self.width), flips)
        )
        return [sum(1 << bit for bit in bits) for bits in bit_positions]


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
    block_size: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each text's 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. A bit is set if it is set in more
    than half of the XXH64 hashes (seed 42) of the text's shingles, after lowercasing A-Z. A text with fewer than
    `shingle_words` words is a single shingle. Null and blank texts have fingerprint zero and are matched like any
    other. Sharing an id does not connect two rows, and a component with only null ids has a null `component_id`.

    `segments` (by default the cheapest for the corpus) and `block_size` affect only performance, not the result.
    """
    corpus = Corpus(docs, id_col, text_col)
    members = _assign_components(
        corpus, shingle_words, max_distance, segments, block_size
    )
    result = struct(
        "fingerprint", nullif("first.doc", lit(MAX_LONG)).alias("component_id")
    )
    joined, result_col = corpus.attach(members, result)
    return with_struct_fields(
        joined, col(result_col), ["fingerprint", "component_id"]
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` component, choosing a row with the smallest id."""
    corpus = Corpus(docs, id_col, text_col)
    members = _assign_components(corpus, shingle_words, max_distance)
    is_first = expr("struct(doc, variant) = first")
    if corpus.has_unique_ids:
        # Materialize the duplicate ids so their size is known. A small set is then broadcast and no text is shuffled.
        duplicate_ids = stage(
            members.where(~is_first).select(
                col("doc").alias(get_unused_column_name(docs, "_dropped"))
            )
        ).table
        return docs.join(duplicate_ids, corpus.doc == duplicate_ids[0], "left_anti")
    joined, fingerprint_col = corpus.attach(members.where(is_first), "fingerprint")
    return (
        joined.where(isnotnull(fingerprint_col))
        .dropDuplicates([fingerprint_col])
        .drop(fingerprint_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def split_fingerprint(max_distance: int, n_segments: int) -> list[Segment]:
    """Split a fingerprint into `n_segments` segments and return those that need to be searched.

    The sum of `radius + 1` over the segments is `max_distance + 1`, which guarantees that no match is missed.
    """
    if not 2 <= n_segments <= _FINGERPRINT_BITS:
        raise ValueError(
            f"a fingerprint has between 2 and {_FINGERPRINT_BITS} segments"
        )
    widths = [
        (_FINGERPRINT_BITS + n_segments - 1 - i) // n_segments
        for i in range(n_segments)
    ]
    radii = [
        (max_distance + n_segments - i) // n_segments - 1 for i in range(n_segments)
    ]
    return [
        Segment(sum(widths[:i]), widths[i], radius)
        for i, radius in enumerate(radii)
        if radius >= 0
    ]


def choose_optimal_split(max_distance: int, n_fingerprints: int) -> list[Segment]:
    """Return the split with the lowest estimated search cost.

    Short segments need fewer probes but produce more false positives, so larger corpora get longer segments.
    """

    def estimate_cost(split: list[Segment]) -> float:
        return sum(
            segment.ball_size()
            * (_CANDIDATES_PER_PROBE + n_fingerprints / 2**segment.width)
            for segment in split
        )

    # Cap the segment count to keep a radius of one in the first segment; exact matching alone yields quadratically
    # many candidates.
    return min(
        (
            split_fingerprint(max_distance, n_segments)
            for n_segments in range(2, max(3, max_distance // 2 + 2))
        ),
        key=estimate_cost,
    )


def _assign_components(
    corpus: Corpus,
    shingle_words: int,
    max_distance: int,
    segments: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return each document's key, its `fingerprint`, and the smallest key in its component as `first`."""
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"shingles need a word, and the distance must lie between 0 and {_FINGERPRINT_BITS - 1}"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in iter_texts(texts)], pa.int64()
        )

    fingerprinted = corpus.select(
        arrow_udf(compute_fingerprints, "bigint")(corpus.text.cast("binary")).alias(
            "fingerprint"
        )
    )
    fingerprinted = stage(
        fingerprinted if corpus.has_unique_ids else fingerprinted.distinct()
    ).table
    # Deduplicate by fingerprint so that each is searched once, however many documents share it.
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(struct("doc", "variant")).alias("first")
        )
    )

    split = (
        split_fingerprint(max_distance, segments)
        if segments
        else choose_optimal_split(max_distance, distinct.rows)
    )
    roots = find_component_roots(
        build_fingerprint_edges(distinct.table, split, max_distance, block_size)
    )
    with_roots = lookup(distinct.table, roots, {"node": "fingerprint"})
    with_roots = with_roots.selectExpr(
        "fingerprint", "first", "ifnull(root, fingerprint) AS root"
    )
    min_keys = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return lookup(
        fingerprinted,
        lookup(with_roots.drop("first"), min_keys, "root").drop("root"),
        "fingerprint",
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    split: list[Segment],
    max_distance: int,
    block_size: int,
) -> DataFrame:
    """Return a sparse edge list with the same connected components as all `fingerprint` pairs within `max_distance`."""
    blocks = stage(
        _build_segment_index(distinct_fingerprints, split, block_size).withColumn(
            "head", get("members", 0)
        )
    ).table
    block_index = blocks.drop("members")
    flip_masks = from_json(
        lit(str([segment.ball() for segment in split])), "array<array<bigint>>"
    )
    probes = (
        block_index.select("*", explode(get(flip_masks, "segment")).alias("flips"))
        .withColumn("wanted", expr("value ^ flips"))
        .where("wanted > value OR (wanted = value AND crowd > 1)")
    )
    # Bits set in every member of one block and no member of the other give a lower bound on each pair's Hamming
    # distance. The bound is exact when both blocks hold a single fingerprint, which is the usual case.
    join_condition = expr(
        f"""a.segment = b.segment AND a.wanted = b.value AND (a.flips != 0 OR a.block <= b.block)
        AND bit_count((a.in_all & ~b.in_any) | (b.in_all & ~a.in_any)) <= {max_distance}"""
    )
    edge_exprs = (
        "a.head AS node",
        "b.head AS root",
        "a.in_all = a.in_any AND b.in_all = b.in_any AS linked",
    )
    pairs = (
        probes.alias("a")
        .join(block_index.alias("b"), join_condition)
        .selectExpr("a.segment", *edge_exprs)
    )
    pairs, _, metrics = stage(pairs, unverified=expr("count_if(NOT linked)"))
    edges = pairs.where("linked AND node != root").select("node", "root")
    if not metrics["unverified"]:
        return edges

    unverified_pairs = pairs.where("NOT linked")
    for endpoint_col, members_col in (("node", "ours"), ("root", "theirs")):
        members = blocks.selectExpr("segment", "head", f"members AS {members_col}")
        unverified_pairs = lookup(
            unverified_pairs, members, {"segment": "segment", "head": endpoint_col}
        )
    repartitioned = unverified_pairs.repartition(
        get_shuffle_partitions(pairs), "node", "root"
    ).select("ours", "theirs")
    # A retried task may produce a different spanning forest, so materialize the edges before a shuffle can mix attempts.
    forests = stage(
        repartitioned.mapInArrow(
            lambda batches: _verify_candidates(batches, max_distance),
            "node bigint, root bigint",
        )
    )
    return edges.union(forests.table)


def _build_segment_index(
    distinct_fingerprints: DataFrame, split: list[Segment], block_size: int
) -> DataFrame:
    """Build the hash index for each segment. Skewed values are salted into blocks of about `block_size` members."""
    segment_exprs = [
        f"named_struct('segment', {i}, 'value', shiftrightunsigned(fingerprint, {shift}) & {(1 << width) - 1}L)"
        for i, (shift, width, _) in enumerate(split)
    ]
    entries = distinct_fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(segment_exprs)}))"
    )
    bucket_sizes = (
        entries.groupBy("segment", "value")
        .agg(count("*").alias("crowd"))
        .where("crowd > 1")
    )
    return (
        lookup(entries, bucket_sizes, ["segment", "value"])
        .withColumn(
            "block",
            expr(f"pmod(xxhash64(fingerprint), ceil(ifnull(crowd, 1) / {block_size}))"),
        )
        .repartition("segment", "value", "block")
        .groupBy("segment", "value", "crowd", "block")
        .agg(
            sort_array(collect_list("fingerprint")).alias("members"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        )
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the full Hamming distance between members of paired blocks, and yield spanning forests of the matches."""
    edge_buffer, buffer_size = [], 0
    for batch in batches:
        for pair in zip(batch["ours"], batch["theirs"]):
            left, right = (members.values.to_numpy() for members in pair)
            left_idx, right_idx = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            edge_buffer.append(np.stack([left[left_idx], right[right_idx]]))
            buffer_size += len(left_idx) + _FINGERPRINT_BITS
            if buffer_size >= _EDGE_BATCH_SIZE:
                yield _build_spanning_forest(np.hstack(edge_buffer))
                edge_buffer, buffer_size = [], 0
    if edge_buffer:
        yield _build_spanning_forest(np.hstack(edge_buffer))


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(edges.shape))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
