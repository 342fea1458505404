"""Toxicity scoring using the likelihood ratio of Kneser-Ney models trained on toxic and non-toxic text.

The models share a vocabulary that covers every training word as a stem and a suffix, so they generalize to unseen
inflections of an insult. The counts discounted from rare n-grams are pooled into a shared backoff distribution, so a
word seen once or twice is about equally likely in either class, while a frequent word is evidence for its own class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, lit, pmod, when, xxhash64

from rowferry.llm.arrays import (
    slice_by_bytes,
    lengths_to_offsets,
    owners,
    to_struct_array,
    sum_by_key,
    rebatch_by_bytes,
)
from rowferry.llm.corpus import (
    BroadcastModel,
    as_binary_column,
    column,
    stage,
    with_struct_fields,
)
from rowferry.llm.kneser_ney import MAX_ORDER, KneserNey, symbol_bits
from rowferry.llm.training import sample_texts
from rowferry.llm.words import dictionary_encode_words
from rowferry.sources.scratch import scratch_space

_BLOCK_BYTES = 1 << 19

# End-of-word and start-of-suffix markers. Neither can occur inside a word.
_WORD_END, _ENDING = ".", "-"

# Reserved symbol ids for out-of-vocabulary subwords and start-of-text padding.
_UNSEEN, _START = 0, 1

# One in this many training rows is held out of the initial fit for calibration.
_CALIBRATION_SHARE = 4

# Above roughly this word count, non-toxic texts vary more by topic and language than by sampling noise.
_CONCLUSIVE_WORDS = 500


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for `fit_toxicity`.

    Training uses at most `max_training_rows` labelled rows and `max_training_bytes` of their text. Nothing is pruned,
    so these two limits alone bound how much data is collected and broadcast. Toxic texts get only `toxic_portion` of
    the byte budget: an n-gram indicates toxicity if it occurs more than `discount` times in them and not in the much
    larger non-toxic sample. If the labelled classes are roughly balanced, increase the discount.

    Most words in toxic text are neutral, and noise in their frequencies would outweigh the few informative ones. Toxic
    text is therefore modelled as a mixture in which only `toxic_share` of the symbols come from the toxic model.
    """

    order: int = 2
    discount: float = 2.0
    stem_length: int = 4
    toxic_share: float = 0.02
    max_training_rows: int = 200_000
    max_training_bytes: int = 20_000_000
    toxic_portion: float = 0.1


class Vocabulary:
    """Encodes texts as n-grams over a vocabulary of `subwords` (stems and suffixes)."""

    def __init__(self, settings: ToxicitySettings, subwords: pa.Array):
        self.settings = settings
        self.size = 2 + len(subwords)
        self._pieces = subwords
        if self.size > 1 << symbol_bits(settings.order):
            raise ValueError(
                f"n-grams of order {settings.order} have no room for {self.size} symbols"
            )

    def ngram_blocks(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per block, the row index of each word, the row index of each symbol, and each symbol's n-gram."""
        bits = symbol_bits(self.settings.order)
        for rows in slice_by_bytes(texts, _BLOCK_BYTES):
            words = dictionary_encode_words(texts[rows])
            subwords = _pieces(words.distinct, self.settings.stem_length)
            ids = (
                pc.add(pc.index_in(subwords, self._pieces), 2)
                .fill_null(_UNSEEN)
                .to_numpy()
                .astype(np.int64)
            )
            pairs = (
                np.where(subwords.is_valid().to_numpy(zero_copy_only=False), ids, -1)
                .reshape(2, -1)
                .T[words.index]
            )
            symbols = pairs[pairs >= 0]
            offsets = lengths_to_offsets(1 + (pairs[:, 1] >= 0))[words.offsets]
            row, ngrams = owners(offsets), symbols.copy()
            position = np.arange(len(row)) - offsets[row]
            for lag in range(1, self.settings.order):
                ngrams |= (
                    np.where(position >= lag, np.roll(symbols, lag), _START)
                    << bits * lag
                )
            yield rows.start + owners(words.offsets), rows.start + row, ngrams


class ClassModels:
    """Toxic and non-toxic models built from sorted `ngrams` and their counts. Identical if either class has no text."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        ngrams: np.ndarray,
        toxic: np.ndarray,
        non_toxic: np.ndarray,
    ):
        self.vocabulary = vocabulary
        settings = vocabulary.settings
        self._toxic, self._ordinary = (
            KneserNey(
                settings.order,
                ngrams[counts > 0],
                counts[counts > 0],
                settings.discount,
                vocabulary.size,
            )
            for counts in (
                (toxic, non_toxic)
                if toxic.any() and non_toxic.any()
                else (non_toxic, non_toxic)
            )
        )
        # Add a pseudocount of 0.5 so that unseen symbols have non-zero probability.
        pooled_counts = self._toxic.backoff + self._ordinary.backoff + 0.5
        self._base = pooled_counts / pooled_counts.sum()

    def compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-word log-likelihood ratio (toxic vs. non-toxic) and its word count."""
        total = np.zeros(len(texts))
        word_counts = np.zeros(len(texts), np.int64)
        for word_rows, symbol_rows, ngrams in self.vocabulary.ngram_blocks(texts):
            distinct, index = np.unique(ngrams, return_inverse=True)
            p_toxic, p_non_toxic = (
                model.probabilities(distinct, self._base)
                for model in (self._toxic, self._ordinary)
            )
            log_ratios = np.log1p(
                self.vocabulary.settings.toxic_share * (p_toxic / p_non_toxic - 1)
            )
            total += np.bincount(symbol_rows, log_ratios[index], len(texts))
            word_counts += np.bincount(word_rows, minlength=len(texts))
        return total / np.maximum(word_counts, 1), word_counts


class Calibration:
    """Logistic calibration that maps the per-word log-likelihood ratio to a probability.

    Non-toxic texts cluster around one ratio, while toxic texts exceed it by widely varying amounts, so the distance
    is log-scaled. It is weighted more heavily for longer texts, which have less sampling noise.
    """

    def __init__(self, ratio: np.ndarray, words: np.ndarray, is_toxic: np.ndarray):
        self._centre = float(np.median(ratio[~is_toxic])) if (~is_toxic).any() else 0.0
        features = self._features(ratio, words)
        # With little or no data the weights stay near this prior, which gives 0.5 at one clearly toxic word in fifty.
        prior = np.array([-3.0, 3.0])
        self._weights = prior.copy()
        # A fixed bound on the Hessian ensures that updates never overshoot (Böhning and Lindsay, 1988).
        hessian_bound = features.T @ features / 4 + np.eye(2)
        for _ in range(1000):
            gradient = (
                features.T @ (is_toxic - _logistic(features @ self._weights))
                + prior
                - self._weights
            )
            self._weights += np.linalg.solve(hessian_bound, gradient)

    def probability(self, ratio: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.where(
            words > 0, _logistic(self._features(ratio, words) @ self._weights), 0.0
        )

    def _features(self, ratio: np.ndarray, words: np.ndarray) -> np.ndarray:
        scale = np.sqrt(1 / np.maximum(words, 1) + 1 / _CONCLUSIVE_WORDS) / 2
        return np.column_stack(
            [np.ones(len(ratio)), np.arcsinh((ratio - self._centre) / scale)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    models: ClassModels
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on the full text of the documents that `labels` marks as toxic (1) or non-toxic (0).

    Rows are sampled by hash, within the limits in `settings`. Null ids and labels are ignored, texts are deduplicated,
    and an id or sampled text with conflicting labels counts as toxic. The models are first fitted with a quarter of the
    texts held out for calibration, then refitted on all texts. If either class is missing, all scores are low.
    """
    if not (
        1 <= settings.order <= MAX_ORDER
        and settings.discount > 0
        and 0 < settings.toxic_share <= 1
    ):
        raise ValueError(
            f"the order must lie between 1 and {MAX_ORDER}, the discount above 0, and the share in (0, 1]"
        )
    labels_df = labels.select(
        column(id_col).alias("id"), (column(label_col).cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels_df = _sample_by_hash(
        labels_df.groupBy("id").agg(F.max("toxic").alias("toxic")),
        settings.max_training_rows,
    )
    texts = docs.select(
        column(id_col).alias("id"), as_binary_column(text_col).alias("text")
    )
    with scratch_space(docs.sparkSession):
        labelled_texts = texts.join(
            F.broadcast(stage(sampled_labels_df).table), "id"
        ).selectExpr("toxic AS label", "text")
        class_fraction = when(col("label"), settings.toxic_portion).otherwise(
            1 - settings.toxic_portion
        )
        sample_df = sample_texts(
            labelled_texts, settings.max_training_bytes, class_fraction
        )
        train_df = sample_df.groupBy("text").agg(F.max("label").alias("toxic"))
        train_df = stage(
            train_df.withColumn("held_back", crc32("text") % _CALIBRATION_SHARE == 0)
        ).table
        vocabulary = _build_vocabulary(train_df, settings)
        ngrams, counts = _count_ngrams(train_df, vocabulary)
        calibration = _calibrate(
            train_df.where("held_back"), ClassModels(vocabulary, ngrams, *counts[0])
        )
        return ToxicityModel(
            ClassModels(vocabulary, ngrams, *counts.sum(axis=0)), calibration
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity` (the probability that the full text is toxic) and the underlying per-word `log_ratio`.

    Both are zero for null texts and texts with no words. Rows are scored independently, without a shuffle.
    """
    broadcast = BroadcastModel(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        ratio, word_counts = broadcast.value.models.compare(texts)
        return to_struct_array(
            toxicity=broadcast.value.calibration.probability(ratio, word_counts),
            log_ratio=ratio,
        )

    result_col = arrow_udf(score_batch, "toxicity double, log_ratio double")(
        as_binary_column(text_col)
    )
    return with_struct_fields(docs, result_col, ["toxicity", "log_ratio"])


def _sample_by_hash(labels_df: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` rows by id hash. Rows are pre-filtered so that few reach the final task."""
    hash_bucket = pmod(xxhash64("id"), lit(max(labels_df.count(), 1)))
    return (
        labels_df.where(hash_bucket < 2 * size).orderBy(hash_bucket, "id").limit(size)
    )


def _pieces(words: pa.Array, stem_length: int) -> pa.Array:
    """Return all word stems followed by their suffixes. The suffix is null for words shorter than `stem_length`."""
    terminated = pc.binary_join_element_wise(words, _WORD_END, "")
    remainder = pc.utf8_slice_codeunits(terminated, stem_length)
    suffixes = pc.if_else(
        pc.equal(remainder, ""),
        None,
        pc.binary_join_element_wise(_ENDING, remainder, ""),
    )
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(terminated, 0, stem_length), suffixes]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _build_vocabulary(train_df: DataFrame, settings: ToxicitySettings) -> Vocabulary:
    def extract_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES):
            subwords = _pieces(
                dictionary_encode_words(block["text"]).distinct, settings.stem_length
            )
            yield pa.record_batch({"piece": subwords.drop_null().unique()})

    distinct = (
        train_df.mapInArrow(extract_subwords, "piece string").distinct().toArrow()
    )
    return Vocabulary(
        settings, distinct["piece"].combine_chunks().cast(pa.string()).sort()
    )


def _count_ngrams(
    train_df: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, indexed by `[is_holdout, is_non_toxic, ngram]`."""
    broadcast = BroadcastModel(train_df.sparkSession, vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            flags = batch["kind"].to_numpy()
            packed_keys = (
                ngrams << 2 | flags[row]
                for _, row, ngrams in broadcast.value.ngram_blocks(batch["text"])
            )
            keys, key_counts = sum_by_key(
                np.unique(keys, return_counts=True) for keys in packed_keys
            )
            yield pa.record_batch({"key": keys, "seen": key_counts})

    flagged_df = train_df.selectExpr(
        "text", "2 * int(held_back) + int(NOT toxic) AS kind"
    )
    totals = (
        flagged_df.mapInArrow(count_partition, "key bigint, seen bigint")
        .groupBy("key")
        .sum("seen")
        .toArrow()
    )
    broadcast.destroy()
    keys, key_counts = (values.to_numpy() for values in totals.columns)
    ngrams, index = np.unique(keys >> 2, return_inverse=True)
    counts = np.zeros((2, 2, len(ngrams)), np.int32)
    counts[keys >> 1 & 1, keys & 1, index] = key_counts
    return ngrams, counts


def _calibrate(holdout_df: DataFrame, models: ClassModels) -> Calibration:
    broadcast = BroadcastModel(holdout_df.sparkSession, models)

    def score_batch(texts: pa.Array) -> pa.Array:
        ratio, word_counts = broadcast.value.compare(texts)
        return to_struct_array(ratio=ratio, words=word_counts)

    scored_df = holdout_df.select(
        arrow_udf(score_batch, "ratio double, words bigint")("text").alias("compared"),
        "toxic",
    )
    scores = (
        scored_df.select("compared.*", "toxic")
        .toArrow()
        .sort_by([("ratio", "ascending"), ("words", "ascending")])
    )
    broadcast.destroy()
    return Calibration(*(values.to_numpy() for values in scores.columns))
