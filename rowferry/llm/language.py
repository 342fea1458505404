"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, when

from rowferry.llm.arrays import (
    get_bytes_and_offsets,
    flag_group_starts,
    to_struct_array,
    sum_by_key,
)
from rowferry.llm.corpus import (
    BroadcastModel,
    as_binary_column,
    column,
    as_text_column,
    with_struct_fields,
)
from rowferry.llm.ppm import MAX_ORDER, ContextTree, gram_blocks, gram_mask
from rowferry.llm.training import sample_texts
from rowferry.sources.scratch import scratch_space

UNDETERMINED = "und"

_BLOCKS_PER_MERGE = 16


@dataclass(frozen=True)
class LanguageModels:
    """One frozen context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language model (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for row_indices, ngrams in gram_blocks(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(unique_ngrams)
            ngram_bits = np.empty(len(unique_ngrams))
            row_starts = np.flatnonzero(flag_group_starts(row_indices))
            for lang_index, tree in enumerate(self.trees.values()):
                ngram_bits[sort_order] = tree.bits(unique_ngrams[sort_order])
                bits[row_indices[row_starts], lang_index] += np.add.reduceat(
                    ngram_bits[ngram_indices], row_starts
                )
        return bits


def fit_languages(
    docs: DataFrame,
    *,
    order: int = 4,
    max_training_bytes: int = 12_000_000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModels:
    """Fit one unpruned model per language by counting the bytes that follow each context of up to `order` bytes.

    The training set holds up to `max_training_bytes` of whole labelled texts, which `sample_texts` splits evenly
    across languages. Each byte adds at most `order` + 1 counts. Rows with a missing language or text are ignored,
    and duplicate texts are counted once.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("label"),
        as_binary_column(text_col).alias("text"),
    ).dropna()
    suffix_exprs = [
        f"named_struct('depth', {depth}, 'gram', gram & {gram_mask(depth)}L)"
        for depth in range(order + 1)
    ]
    with scratch_space(docs.sparkSession):
        training_df = sample_texts(labelled_df, max_training_bytes).withColumnRenamed(
            "label", "lang"
        )
        ngram_counts = (
            training_df.mapInArrow(
                lambda batches: _count_ngrams(batches, order),
                "lang string, gram bigint, seen bigint",
            )
            .groupBy("lang", "gram")
            .agg(F.sum("seen").alias("seen"))
            .selectExpr("lang", "seen", f"inline(array({', '.join(suffix_exprs)}))")
            .groupBy("lang", "depth", "gram")
            .agg(F.sum("seen").alias("seen"))
            .toArrow()
        )
    encoded_langs = ngram_counts["lang"].combine_chunks().dictionary_encode()
    fields = [ngram_counts[name].to_numpy() for name in ("depth", "gram", "seen")]
    trees = {
        lang: ContextTree(
            order,
            *(
                values[encoded_langs.indices.to_numpy() == lang_index]
                for values in fields
            ),
        )
        for lang_index, lang in enumerate(encoded_langs.dictionary.to_pylist())
    }
    return LanguageModels(order, dict(sorted(trees.items())))


def identify_languages(
    docs: DataFrame, models: LanguageModels, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its posterior probability `lang_score` under a uniform prior, and its `bits_per_byte`.

    Ties are broken alphabetically. Texts that are null or contain no letters get `und`, a score of zero and a null
    `bits_per_byte`, as do all texts if `models` has no languages. Rows are scored independently, without a shuffle.
    """
    broadcast_models = BroadcastModel(docs.sparkSession, models)

    def predict_language(texts: pa.Array) -> pa.Array:
        labels = np.array([*broadcast_models.value.trees, UNDETERMINED], object)
        bits = broadcast_models.value.code_lengths(texts)
        byte_lengths = np.diff(get_bytes_and_offsets(texts)[1])
        is_scorable = (byte_lengths > 0) & (bits.shape[1] > 0)
        best_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        if is_scorable.any():
            best_index[is_scorable], min_bits[is_scorable] = bits[is_scorable].argmin(
                axis=1
            ), bits[is_scorable].min(axis=1)
            score[is_scorable] = 1 / np.exp2(
                min_bits[is_scorable, None] - bits[is_scorable]
            ).sum(axis=1)
        bits_per_byte = pa.array(
            min_bits / np.maximum(byte_lengths, 1), mask=~is_scorable
        )
        return to_struct_array(
            lang_pred=pa.array(labels[best_index], pa.string()),
            lang_score=score,
            bits_per_byte=bits_per_byte,
        )

    text_bytes = when(
        as_text_column(text_col).rlike(r"\p{L}"), as_binary_column(text_col)
    ).otherwise(lit(b""))
    prediction = arrow_udf(
        predict_language, "lang_pred string, lang_score double, bits_per_byte double"
    )(text_bytes)
    return with_struct_fields(
        docs, prediction, ["lang_pred", "lang_score", "bits_per_byte"]
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_langs = batch["lang"].dictionary_encode()
        for lang_index, lang in enumerate(encoded_langs.dictionary):
            texts = batch["text"].filter(encoded_langs.indices.to_numpy() == lang_index)
            block_counts = (
                np.unique(ngrams, return_counts=True)
                for _, ngrams in gram_blocks(texts, order)
            )
            while chunk := list(islice(block_counts, _BLOCKS_PER_MERGE)):
                ngrams, counts = sum_by_key(chunk)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "seen": counts,
                    }
                )
