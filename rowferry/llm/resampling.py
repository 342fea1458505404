"""Select documents similar to a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

Both corpora are modelled as bags of hashed n-grams. A document's weight is its log-likelihood ratio between the target
and source models. Taking the top weights after adding Gumbel noise samples without replacement in proportion to the
likelihood ratio. Logarithms are stored as integer thousandths, so results do not depend on summation order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    count_if,
    expr,
    floor,
    lit,
    log,
    sha2,
    struct,
    substring,
    when,
)

from rowferry.frames import run_concurrently
from rowferry.llm.arrays import (
    slice_by_bytes,
    get_bytes_and_offsets,
    flag_group_starts,
    to_struct_array,
)
from rowferry.llm.corpus import (
    Corpus,
    BroadcastModel,
    as_binary_column,
    stage,
    with_struct_fields,
)
from rowferry.operators.numbering import number_rows

MAX_BUCKETS = 1 << 22

_BLOCK_BYTES = 1 << 22
_UNITS_PER_NAT = 1000

# Matches all ASCII characters except digits and lowercase letters. Text is lowercased before splitting.
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_METRIC_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes space-joined n-grams of 1 to `max_words` words into `buckets` using CRC-32.

    A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_words must be positive, and buckets must lie between 1 and {MAX_BUCKETS}"
            )

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (n-gram length, row indices, bucket ids) for each block of texts and each n-gram length."""
        for block in slice_by_bytes(texts, _BLOCK_BYTES):
            for length, (row_ids, ngram_ids, checksums) in enumerate(
                self._ngrams(texts[block]), 1
            ):
                yield length, block.start + row_ids, (checksums % self.buckets).take(
                    ngram_ids
                )

    def _ngrams(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, dictionary indices, checksums by dictionary index) for each n-gram length.

        An n-gram is encoded as the pair of its prefix's index and its last word's index. Only distinct pairs are
        hashed, and each checksum is computed incrementally from the prefix's, so n-gram strings are never materialized.
        """
        row_ids, encoded = _dictionary_encode_words(texts)
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_ids = encoded.indices.to_numpy()
        ngram_ids = word_ids
        checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
        yield row_ids, ngram_ids, checksums

        last_pos = np.arange(len(word_ids))
        has_next = np.append(row_ids[1:] == row_ids[:-1], False)
        for _ in range(1, self.max_words):
            ngram_ids = ngram_ids[has_next[last_pos]]
            last_pos = last_pos[has_next[last_pos]] + 1
            pairs = pc.dictionary_encode(
                pa.array(ngram_ids.astype(np.int64) << 32 | word_ids[last_pos])
            )
            ngram_ids, distinct_pairs = (
                pairs.indices.to_numpy(),
                pairs.dictionary.to_numpy(),
            )
            suffixes = (b" " + word for word in vocabulary[distinct_pairs & 0xFFFFFFFF])
            checksums = np.fromiter(
                map(zlib.crc32, suffixes, checksums[distinct_pairs >> 32].tolist()),
                np.int64,
            )
            yield row_ids[last_pos], ngram_ids, checksums


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weighting model. `gains` holds each bucket's log ratio of target to source probability."""

    features: HashedNgrams
    gains: np.ndarray

    def measure(self, texts: pa.Array) -> pa.Array:
        n_words, n_features, weight = np.zeros((3, len(texts)), np.int64)
        for length, row_ids, bucket_ids in self.features.blocks(texts):
            starts = np.flatnonzero(flag_group_starts(row_ids))
            ngram_counts = np.diff(starts, append=len(row_ids))
            weight[row_ids[starts]] += np.add.reduceat(
                self.gains.take(bucket_ids), starts
            )
            n_features[row_ids[starts]] += ngram_counts
            if length == 1:
                n_words[row_ids[starts]] = ngram_counts
        return to_struct_array(n_words=n_words, n_features=n_features, weight=weight)


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    *,
    text_col: str = "text",
    target_text_col: str = "text",
) -> ImportanceModel:
    """Fit an importance model on feature counts from the full texts of both corpora.

    Each task emits at most one count per bucket. Counts use add-one smoothing, so either corpus may be empty. Null
    texts have no features, and duplicate rows are counted each time they occur.
    """
    corpora = [
        docs.select(as_binary_column(text_col).alias("text")),
        target.select(as_binary_column(target_text_col).alias("text")),
    ]
    source_counts, target_counts = run_concurrently(
        docs.sparkSession, lambda texts: _count_buckets(texts, features) + 1.0, corpora
    )
    log_ratios = np.floor(
        _UNITS_PER_NAT
        * np.log(
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
    )
    return ImportanceModel(features, log_ratios.astype(np.int64))


def compute_importance_weights(
    docs: DataFrame, model: ImportanceModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the sum of all features' log ratios. Requires no shuffle.

    All three are zero for a text that is null or has no words.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    def compute_batch_weights(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.measure(texts)

    schema = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    return with_struct_fields(
        docs,
        arrow_udf(compute_batch_weights, schema)(as_binary_column(text_col)),
        _METRIC_COLUMNS,
    )


def resample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the `compute_importance_weights` columns, a noisy `score`, and a 1-based `rank` for sampled documents.

    Among documents with at least `min_words` words, the top `percent` by score are sampled, rounding down and breaking
    ties by smaller id. All others have a null rank. The noise depends only on `seed` and the id, so task retries are
    deterministic. Rows with the same id and text count as one document and share its rank.

    Ranking uses a range-partitioned sort, so it scales to any sample size.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    corpus = Corpus(docs, id_col, text_col)
    weighted = compute_importance_weights(corpus.texts(), model).drop("text")
    score = col("weight") + _gumbel_noise(col("doc"), seed)
    too_short = col("n_words") < min_words
    candidates = weighted.withColumns({"too_short": too_short, "handicap": -score})
    candidates, _, counts = stage(
        candidates if corpus.has_unique_ids else candidates.distinct(),
        long=count_if(~too_short),
    )

    ranked = number_rows(
        candidates, ["too_short", "handicap", "doc", "variant"], "place"
    )
    rank = when(col("place") <= percent * counts["long"] // 100, col("place"))
    joined, result_col = corpus.attach(
        ranked, struct(*_METRIC_COLUMNS, expr("-handicap AS score"), rank.alias("rank"))
    )
    return with_struct_fields(
        joined, col(result_col), [*_METRIC_COLUMNS, "score", "rank"]
    ).drop(result_col)


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each word's row index and the encoded words. Texts are split as bytes, so need not be valid UTF-8."""
    data, offsets = get_bytes_and_offsets(texts)
    lowercased = pc.ascii_lower(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
        )
    )
    token_lists = pc.split_pattern_regex(
        lowercased.view(pa.large_binary()), _WORD_SEPARATOR
    )
    tokens = pc.list_flatten(token_lists)
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    return pc.list_parent_indices(token_lists).filter(
        non_empty
    ).to_numpy(), pc.dictionary_encode(tokens.filter(non_empty))


def _count_buckets(texts: DataFrame, features: HashedNgrams) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for _, _, bucket_ids in features.blocks(batch["text"]):
                counts += np.bincount(bucket_ids, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    bucket_totals = (
        texts.mapInArrow(count_partition, "bucket bigint, seen bigint")
        .groupBy("bucket")
        .sum("seen")
    )
    bucket_ids, counts = (
        values.to_numpy() for values in bucket_totals.toArrow().columns
    )
    return np.bincount(bucket_ids, counts, features.buckets)


def _gumbel_noise(key: Column, seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, derived from the first 32 bits of the SHA-256 of `<seed>:<key>`."""
    digest = sha2(concat(lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return floor(-_UNITS_PER_NAT * log(-log(uniform)))
