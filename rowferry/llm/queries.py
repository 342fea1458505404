"""Queries that run each operator with its production settings.

The input folder holds the `documents`, `labels`, `benchmark` and `embeddings` tables. Results are narrow, mostly one
row per document. Rewritten text is reported as its SHA-256 hash, so runs can be compared without storing the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from rowferry.llm.corpus import stage
from rowferry.llm.decontamination import find_benchmark_leaks
from rowferry.llm.language import fit_languages, identify_languages
from rowferry.llm.lines import remove_common_lines
from rowferry.llm.mixing import Level, Recipe, mix_sources
from rowferry.llm.neighbours import top_inner_products
from rowferry.llm.quality import apply_rules, fit_bands, compute_text_metrics
from rowferry.llm.resampling import HashedNgrams, fit_importance, resample_documents
from rowferry.llm.simhash import group_near_duplicates
from rowferry.llm.substrings import remove_repeated_passages
from rowferry.llm.suffixes import remove_repeated_bytes
from rowferry.llm.tokens import count_tokens
from rowferry.llm.toxicity import fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.3
VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# The curated sources by domain. All others are web text.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Folds are deterministic and exclude null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def domain() -> Column:
    cases = (
        when(col("source").isin(*sources), name) for name, sources in DOMAINS.items()
    )
    return coalesce(*cases, lit("web"))


def build_training_recipe() -> Recipe:
    """Build a recipe that samples 80% of corpus tokens in at most two epochs, favouring curated and non-English text."""
    levels = [
        Level(domain(), {"web": 0.5, "books": 0.3, "news": 0.2}),
        Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.02),
        Level("source"),
    ]
    return Recipe(levels, corpus_share=0.8, max_epochs=2, seed=42)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add toxicity scores from models trained without the evaluation fold's labels."""
    return score_toxicity(docs, fit_toxicity(docs, labels.where(~in_fold(4, 2))))


def compute_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it belongs to the evaluation fold."""
    return with_toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ).select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "log_ratio",
    )


def build_training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each time the training recipe samples a document."""
    mixed = mix_sources(read_table(spark, folder, "documents"), build_training_recipe())
    return mixed.select(
        "doc_id",
        domain().alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
        "n_taken",
    )


def find_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return grouped.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def detect_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    flagged = find_benchmark_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id",
        "contaminated",
        "CAST(size(leaks) AS bigint) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
        "array_min(leaks.edits) AS fewest_edits",
    )


def compute_passage_dedup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics from removing 35-word passages that occur more than once."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def evaluate_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, compression ratio and quality filter result, using bands fitted to the corpus."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metrics = stage(
        compute_text_metrics(
            read_table(spark, folder, "documents").select("doc_id", "text")
        ).drop("text")
    ).table
    evaluated = apply_rules(metrics, fit_bands(metrics))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "compression_failed",
        "reason",
        "ratio",
    )


def compute_byte_dedup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics from removing substrings of 50 or more bytes found in an earlier document."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(removed_spans) AS bigint) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using models trained without the evaluation fold."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics from removing lines found in an earlier document."""
    deduplicated = remove_common_lines(
        read_table(spark, folder, "documents"), min_documents=2, min_length=10
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def compute_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context window."""
    token_counts = count_tokens(read_table(spark, folder, "documents"), VOCABULARY)
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each id divisible by 100, return the ten other embeddings with the highest inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(
        vectors.where(col("vec_id") % 100 == 0), vectors, k=10, scale=1024
    )


def sample_by_benchmark_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by its unigram similarity to the benchmark, and rank the 10% sampled by that weight."""
    docs = read_table(spark, folder, "documents")
    model = fit_importance(
        docs,
        read_table(spark, folder, "benchmark"),
        HashedNgrams(max_words=1, buckets=10_000),
    )
    resampled = resample_documents(docs, model, percent=10, min_words=20, seed=2024)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
