"""Quality filtering that uses compression ratios to reject text too repetitive or too random to be prose."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    percentile,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rowferry.functions.basics import case_when
from rowferry.llm.arrays import iter_texts
from rowferry.llm.corpus import WHITESPACE, as_binary_column, with_struct_fields


class CompressionBand(NamedTuple):
    """The accepted range of compressed-to-raw size ratios for lengths from `min_bytes` up to the next band."""

    min_bytes: int
    low: float
    high: float


class TukeyFence(NamedTuple):
    """A length-dependent lower bound on the ratio: `width` interquartile ranges (IQR) below the first quartile.

    A compressor adapts to a text's vocabulary as it reads, so the first `quartile` and the IQR (`distance`) are both
    roughly linear in 1 / sqrt(length). Each is an (intercept, slope) pair, the intercept being its asymptotic value.
    """

    quartile: tuple[float, float] = (0.0, 0.0)
    distance: tuple[float, float] = (0.0, 0.0)
    width: float = 2.0

    def limit(self, n_bytes: Column) -> Column:
        inv_sqrt_length = F.pow(greatest(n_bytes, lit(1)), -0.5)
        q1, iqr = (
            intercept + slope * inv_sqrt_length
            for intercept, slope in (self.quartile, self.distance)
        )
        return q1 - self.width * greatest(
            iqr, _CHANCE_SPREAD * inv_sqrt_length, lit(_LEAST_SPREAD)
        )


_UNBOUNDED_BAND = CompressionBand(0, 0.0, float("inf"))

# Prose compresses to about 0.75 at 200 bytes, 0.5 at 2 KB and 0.3 to 0.4 in long texts. Base64 noise stays at 0.75
# or more at any length. Below 128 bytes, frame overhead dominates the ratio, so no band applies.
PROSE_BANDS = (
    CompressionBand(128, 0.35, 1.10),
    CompressionBand(256, 0.33, 0.90),
    CompressionBand(512, 0.30, 0.77),
    CompressionBand(1024, 0.27, 0.73),
    CompressionBand(4096, 0.22, 0.68),
    CompressionBand(16384, 0.17, 0.65),
    CompressionBand(65536, 0.14, 0.62),
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_STEPS_PER_OCTAVE = 4

# Ratios vary even among texts of the same type and length, so the IQR is floored at _LEAST_SPREAD, or at
# _CHANCE_SPREAD / sqrt(length) for short texts.
_LEAST_SPREAD, _CHANCE_SPREAD = 0.01, 0.5

# Number of texts at which a length bucket reaches half of its maximum weight in the fit.
_HALF_WEIGHT_TEXTS = 20
_FIT_ITERATIONS = 3

# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per word character.
_NON_WORD_CHAR_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_bytes bigint, ratio double, n_chunks bigint, n_repetitive_chunks bigint, n_incompressible_chunks bigint"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`. The default bands suit alphabetic prose at compression `level` 3."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Sequence[CompressionBand] = PROSE_BANDS
    fence: TukeyFence = TukeyFence()
    chunk_bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_percent: int = 30
    level: int = 3


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_col: str = "text"
) -> DataFrame:
    """Run `compute_text_metrics` and `apply_rules` in one scan.

    Rows are evaluated independently, so ids and duplicate rows do not affect the result.
    """
    return apply_rules(compute_text_metrics(docs, rules, text_col=text_col), rules)


def compute_text_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_col: str = "text"
) -> DataFrame:
    """Add the metrics that `fit_bands` and `apply_rules` need. Persist the result to run both without rereading texts.

    The columns are `text_hash`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `n_bytes`, the
    zstandard `ratio`, `n_chunks`, `n_repetitive_chunks` and `n_incompressible_chunks`. To keep all chunks the same
    size, the last one is aligned to the end of the text and may overlap the previous one. A null or empty text has
    zero counts and a null ratio.
    """
    schema = StructType.fromDDL(_METRICS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        chunk_args = rules.chunk_bytes, _get_band_for_size(
            rules.chunk_bands, rules.chunk_bytes
        )
        return pa.array(
            [
                _compute_text_counts(text)
                + _compute_compression_stats(text, compressor, *chunk_args)
                for text in iter_texts(texts)
            ],
            arrow_type,
        )

    hashed = docs.withColumn("text_hash", xxhash64(as_binary_column(text_col)))
    return with_struct_fields(
        hashed,
        arrow_udf(compute_batch_metrics, schema)(as_binary_column(text_col)),
        schema.names,
    )


def apply_rules(metrics: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add a `kept` flag and the first rejection `reason` to the text metrics. Requires no shuffle.

    The base rules (`base_failed`) reject texts with too few words, including null and empty ones, or with too many
    words in repeated five-word windows. The compression rules (`compression_failed`) reject a text if its ratio is
    below the fence or outside the band for its length, or if too many chunks are outside the band for the chunk size.
    Chunk checks catch low-quality sections that the overall ratio would hide.
    """
    n_words, ratio = col("n_words"), col("ratio")
    n_repetitive = col("n_repetitive_chunks")
    n_incompressible = col("n_incompressible_chunks")
    too_short = n_words < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_many_bad_chunks = 100 * (
        n_repetitive + n_incompressible
    ) > rules.max_bad_chunk_percent * col("n_chunks")
    base_reason = when(too_short, "too_short").when(too_many_repeats, "repeated_words")
    compression_reason = (
        when(
            ratio
            < greatest(
                _band_limit(rules.bands, "low"), rules.fence.limit(col("n_bytes"))
            ),
            "repetitive",
        )
        .when(ratio > _band_limit(rules.bands, "high"), "incompressible")
        .when(
            too_many_bad_chunks & (n_repetitive >= n_incompressible),
            "repetitive_chunks",
        )
        .when(too_many_bad_chunks, "incompressible_chunks")
    )
    failure_flags = {
        "base_failed": base_reason.isNotNull(),
        "compression_failed": compression_reason.isNotNull(),
    }
    reason = coalesce(base_reason, compression_reason)
    return metrics.withColumns(
        failure_flags | {"reason": reason, "kept": reason.isNull()}
    )


def fit_bands(metrics: DataFrame, rules: QualityRules = QualityRules()) -> QualityRules:
    """Return `rules` with a Tukey fence fitted to this corpus, tightening the bands' lower bounds for each length.

    Tables and symbol-heavy text compress only slightly better than prose, so fixed bands cannot reject them. This
    function groups the distinct texts that pass `rules` into length buckets (four per doubling), computes each bucket's
    quartiles, and fits the fence's two lines by weighted least squares. Sparse buckets draw on data from all the
    others, so the same rule works for any corpus size. The fit is repeated to downweight outlier buckets, such as
    those dominated by a large cluster of near duplicates. With no texts to fit, the fence rejects nothing.

    Compression ratios vary by writing system. If the corpus mixes them, fit and apply the rules per language.
    """
    passing = (
        apply_rules(metrics, rules)
        .where("kept AND n_bytes > 0")
        .select("text_hash", "n_bytes", "ratio")
    )
    bucket_stats = (
        passing.distinct()
        .groupBy(floor(log2("n_bytes") * _STEPS_PER_OCTAVE))
        .agg(
            count("*"),
            avg("n_bytes"),
            *(percentile(F.round("ratio", 3), quantile) for quantile in (0.25, 0.75)),
        )
    )
    _, n_texts, avg_bytes, q1, q3 = (
        np.array(sorted(bucket_stats.collect()), float).reshape(-1, 5).T
    )
    design_matrix = np.column_stack([avg_bytes**0, avg_bytes**-0.5])
    min_spread = np.maximum(_CHANCE_SPREAD * avg_bytes**-0.5, _LEAST_SPREAD)
    residual = np.zeros(len(avg_bytes))
    for _ in range(_FIT_ITERATIONS):
        weight = np.sqrt(n_texts / (n_texts + _HALF_WEIGHT_TEXTS)) / np.hypot(
            min_spread, residual
        )
        q1_coefs, iqr_coefs = (
            np.linalg.lstsq(design_matrix * weight[:, None], weight * y)[0]
            for y in (q1, q3 - q1)
        )
        residual = q1 - design_matrix @ q1_coefs
    return replace(
        rules,
        fence=TukeyFence(
            tuple(q1_coefs.tolist()), tuple(iqr_coefs.tolist()), rules.fence.width
        ),
    )


def _get_band_for_size(bands: Sequence[CompressionBand], size: int) -> CompressionBand:
    return max(
        (band for band in bands if band.min_bytes <= size), default=_UNBOUNDED_BAND
    )


def _band_limit(bands: Sequence[CompressionBand], bound: str) -> Column:
    """Return the `low` or `high` bound of the band that each row's `n_bytes` falls into."""
    cases = [
        (col("n_bytes") >= band.min_bytes, getattr(band, bound))
        for band in sorted(bands, reverse=True)
    ]
    return case_when(cases, getattr(_UNBOUNDED_BAND, bound))


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_CHAR_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by any sliding window that occurs more than once."""
    shifted = [words[offset:] for offset in range(_REPEAT_WINDOW)]
    window_counts = Counter(zip(*shifted))
    if len(window_counts) == len(shifted[-1]):
        return 0
    starts = [
        start for start, window in enumerate(zip(*shifted)) if window_counts[window] > 1
    ]
    return _REPEAT_WINDOW + int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum())


def _compute_compression_stats(
    text: bytes,
    compressor: zstandard.ZstdCompressor,
    chunk_bytes: int,
    band: CompressionBand,
) -> tuple:
    last_start = len(text) - chunk_bytes
    starts = [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
    ratios = [
        len(compressor.compress(text[start : start + chunk_bytes])) / chunk_bytes
        for start in starts
    ]
    return (
        len(text),
        len(compressor.compress(text)) / len(text) if text else None,
        len(ratios),
        sum(ratio < band.low for ratio in ratios),
        sum(ratio > band.high for ratio in ratios),
    )
