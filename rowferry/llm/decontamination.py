"""Detect benchmark contamination: documents that contain exact or approximate copies of benchmark items.

Each document window is embedded with CGK walks and hashed by sampling the embedding. Windows that collide with an
item's window are candidates, which are verified by exact edit distance. The corpus is hashed once regardless of
benchmark size: a small benchmark is broadcast as an index, and a large one is joined after Bloom filtering.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    expr,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rowferry.llm.arrays import iter_texts, rebatch_by_bytes
from rowferry.llm.benchmark_index import (
    BenchmarkIndex,
    Words,
    create_seeded_walk,
    hash_texts_to_symbols,
)
from rowferry.llm.corpus import (
    Corpus,
    BroadcastModel,
    as_binary_column,
    column,
    get_shuffle_partitions,
    stage,
)
from rowferry.llm.words import bare_words
from rowferry.operators.joins import lookup

# Builds an index from a table of (item_id, text).
Indexer = Callable[[pa.Table], BenchmarkIndex]

_BLOCK_BYTES = 1 << 18
_MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_ENTRY = 64

# Target bytes of candidate text for one task to verify against a shard.
_CANDIDATE_BYTES = 1 << 26

_MATCH_SCHEMA = "doc bigint, variant bigint, item_id bigint, edits bigint"
_MATCH_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["doc", "variant", "item_id", "edits"], pa.int64())
)


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_share: float = 0.15,
    target_recall: float = 0.99,
    min_line_words: int | None = 13,
    shard_bytes: int = 2_000_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of each matched `item_id` and its minimum word-level `edits`.

    A document matches an item if it has a span within an edit distance (word insertions, deletions and substitutions)
    of `max_edit_share` times the item's word count. Case, punctuation and whitespace are ignored, and in scripts
    without spaces each character is a word. Item lines with at least `min_line_words` words are also matched
    individually, and shorter lines are combined into passages of that length. This is because a question often leaks
    without its answer, and deduplication may have removed lines from a copy.

    There are no false positives, and exact matches are never missed. Hash tables are added until, for every item
    length, `target_recall` is reached on synthetic matches with the maximum allowed edits. At most `shard_bytes` of
    the benchmark is collected to the driver; larger benchmarks are indexed on executors in shards of about that size.

    Items without words match nothing, and null or empty documents are never flagged. Duplicate items are reported
    once per id. Very long items are indexed and verified without truncation.
    """
    if not (0 <= max_edit_share < 0.5 and 0 < target_recall < 1):
        raise ValueError(
            "max_edit_share must lie in [0, 0.5) and target_recall in (0, 1)"
        )
    corpus = Corpus(docs, id_col, text_col)
    items = benchmark.select(
        column(item_id_col).cast("bigint").alias("item_id"),
        as_binary_column(item_text_col).alias("text"),
    )
    items, _, metrics = stage(items.distinct(), size=F.sum(length("text") + 8))

    def build_index(shard: pa.Table) -> BenchmarkIndex:
        item_rows = zip(shard["item_id"].to_pylist(), shard["text"].to_pylist())
        passages = (
            (item_id, words)
            for item_id, text in item_rows
            for words in extract_search_passages(text, min_line_words)
        )
        return BenchmarkIndex(passages, max_edit_share, target_recall, seed)

    num_shards = math.ceil((metrics["size"] or 0) / shard_bytes)
    if num_shards <= 1:
        matches = _search_broadcast(corpus.texts(), build_index(items.toArrow()))
    else:
        sharded_items = items.withColumn(
            "shard", pmod(xxhash64("item_id", "text"), lit(num_shards))
        )
        matches = _search_shards(corpus, sharded_items, build_index, seed)

    leaks = (
        matches.groupBy("doc", "variant", "item_id")
        .agg(F.min("edits").alias("edits"))
        .groupBy("doc", "variant")
        .agg(sort_array(collect_list(struct("item_id", "edits"))).alias("leaks"))
    )
    joined, leaks_col = corpus.attach(leaks, "leaks")
    return joined.withColumns(
        {"contaminated": isnotnull(leaks_col), "leaks": coalesce(leaks_col, array())}
    ).drop(leaks_col)


def extract_search_passages(item_text: bytes, min_words: int | None) -> Iterator[Words]:
    """Yield the words of the full item, then of lines and groups of consecutive lines with at least `min_words`."""
    lines = [bare_words(line) for line in item_text.split(b"\n")]
    yield [word for line in lines for word in line]
    if min_words is None:
        return
    yield from (line for line in lines if len(line) >= min_words)
    # Group lines in both directions so that the first and last lines are each covered by a passage.
    for step in (1, -1):
        passage = []
        for line in lines[::step]:
            passage += line[::step]
            if len(passage) >= min_words:
                yield passage[::step]
                passage = []


def _find_matches(
    index: BenchmarkIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
        if matches := list(
            index.quotes([bare_words(text) for text in iter_texts(batch["text"])])
        ):
            rows, item_ids, edits = (
                pa.array(values, pa.int64()) for values in zip(*matches)
            )
            yield pa.record_batch(
                [batch["doc"].take(rows), batch["variant"].take(rows), item_ids, edits],
                _MATCH_ARROW_SCHEMA,
            )


def _search_broadcast(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = BroadcastModel(texts.sparkSession, index)
    matches = stage(
        texts.mapInArrow(
            lambda batches: _find_matches(broadcast_index.value, batches), _MATCH_SCHEMA
        )
    ).table
    broadcast_index.destroy()
    return matches


def _search_shards(
    corpus: Corpus, items: DataFrame, build_index: Indexer, seed: int
) -> DataFrame:
    """Join corpus windows to benchmark windows by hash, then verify only the candidate texts against each shard."""

    def build_index_entries(key: tuple, shard: pa.Table) -> pa.Table:
        tables = [
            (0, 0, np.empty(0, np.int32), np.empty(0, np.int64)),
            *build_index(shard).entries(),
        ]
        rows = [np.broadcast_arrays(key[0].as_py(), *table) for table in tables]
        return pa.table(
            list(map(np.concatenate, zip(*rows))),
            ["shard", "window", "repetition", "hash", "key"],
        )

    def verify_candidates(texts: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_matches(build_index(shard), texts.to_batches()) if len(texts) else [],
            _MATCH_ARROW_SCHEMA,
        )

    num_partitions = get_shuffle_partitions(items)
    entry_schema = (
        "shard bigint, window bigint, repetition bigint, hash int, key bigint"
    )
    entries = stage(
        items.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(build_index_entries, entry_schema)
    )
    shard_keys = stage(entries.table.select("key", "shard").distinct()).table
    hits = _bloom_filter_windows(
        corpus.texts(), entries.table, entries.rows, seed
    ).join(shard_keys, "key")
    candidates = stage(hits.drop("key").distinct()).table

    salt_counts = candidates.groupBy("shard").agg(
        ceil(F.sum("size") / _CANDIDATE_BYTES).alias("parts")
    )
    salted_candidates = lookup(candidates, salt_counts, "shard").withColumn(
        "part", pmod(xxhash64("doc", "variant"), "parts")
    )
    texts = (
        corpus.texts()
        if corpus.has_unique_ids
        else corpus.texts().dropDuplicates(["doc", "variant"])
    )
    candidate_texts = texts.join(salted_candidates, ["doc", "variant"]).select(
        "shard", "part", "doc", "variant", "text"
    )
    replicate_exprs = (
        "shard AS shard",
        "explode(sequence(0L, parts - 1)) AS part",
        "item_id",
        "text",
    )
    cogroup_inputs = candidate_texts, lookup(items, salt_counts, "shard").selectExpr(
        *replicate_exprs
    )
    candidate_texts, shards = (
        df.repartition(num_partitions, "shard", "part").groupBy("shard", "part")
        for df in cogroup_inputs
    )
    return stage(
        candidate_texts.cogroup(shards).applyInArrow(verify_candidates, _MATCH_SCHEMA)
    ).table


def _bloom_filter_windows(
    texts: DataFrame, entries: DataFrame, num_entries: int, seed: int
) -> DataFrame:
    """Return (doc, variant, size, key) for each corpus window that passes a Bloom filter built from `entries`.

    The filter size is capped. A very large benchmark only adds false positives, which the subsequent join drops.
    """
    mask = (
        min(
            1 << (_FILTER_BITS_PER_ENTRY * (num_entries + 1)).bit_length(),
            _MAX_FILTER_BITS,
        )
        - 1
    )
    bits = entries.selectExpr(
        f"explode(array(hash & {mask}L, key & {mask}, shiftright(key, 32) & {mask})) AS bit"
    )
    bitmap_words = (
        bits.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(mask // 64 + 1, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    walks = [
        create_seeded_walk(seed, *row)
        for row in entries.select("window", "repetition").distinct().collect()
    ]
    broadcast_bitmap = BroadcastModel(texts.sparkSession, bitmap)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        return broadcast_bitmap.value[(hashes & mask) >> 6] >> (hashes & 63) & 1 > 0

    def filter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            symbols, offsets = hash_texts_to_symbols(
                [bare_words(text) for text in iter_texts(batch["text"])]
            )
            doc_metadata = batch.select(["doc", "variant", "size"])
            for walk in walks:
                starts = np.flatnonzero(might_contain(walk.hash_all(symbols)))
                keys = walk.long_hashes(symbols, starts)
                if (
                    is_candidate := might_contain(keys) & might_contain(keys >> 32)
                ).any():
                    rows = np.searchsorted(offsets, starts[is_candidate], "right") - 1
                    yield doc_metadata.take(rows).append_column(
                        "key", pa.array(keys[is_candidate])
                    )

    texts_with_size = texts.withColumn("size", length("text"))
    return texts_with_size.mapInArrow(
        filter_windows, "doc bigint, variant bigint, size int, key bigint"
    )
