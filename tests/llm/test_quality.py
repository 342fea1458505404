import base64
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard

from rowferry.llm.quality import (
    PROSE_BANDS,
    CompressionBand,
    QualityRules,
    fit_bands,
    evaluate_quality,
    compute_text_metrics,
)
from rowferry.llm.queries import evaluate_document_quality
from tests.helpers import to_multiset, physical_plan, rows, stored_plans
from tests.llm.corpora import (
    documents,
    load_corpus_into_duckdb,
    make_edge_case_docs,
    generate_text,
    read_stored_docs,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SYLLABLES = [consonant + vowel for consonant in "bcdfghklmnprst" for vowel in "aeiou"]


def reference_base_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def generate_base64_noise(size):
    """Generate random base64 lines resembling an email attachment."""
    return base64.encodebytes(random.Random(size).randbytes(size * 3 // 4)).decode()


def generate_boilerplate(n_lines):
    """Generate text that is mostly boilerplate but has no repeated word 5-grams."""
    return "\n".join(
        f"connection_accepted_from_the_primary_gateway status=all_systems_go {i}"
        for i in range(n_lines)
    )


def test_base_metrics_match_reference_on_edge_cases():
    docs = make_edge_case_docs() + [
        (1, "a b c d e f\n \na b c d e f\n \nA b c d e f \n"),
        (2, "one two three four"),
    ]
    result_df = evaluate_quality(documents(docs))
    assert to_multiset(rows(result_df, *BASE_COLUMNS)) == to_multiset(
        reference_base_metrics(*doc) for doc in docs
    )
    assert (
        rows(result_df.where("doc_id IN (9001, 9002)"), "ratio", "kept", "reason")
        == [(None, False, "too_short")] * 2
    )


def test_each_compression_rule_rejects_text_that_passes_base_rules():
    texts_by_reason = {
        "repetitive": generate_boilerplate(100),
        "incompressible": generate_base64_noise(5000),
        "repetitive_chunks": generate_text(1, 2000, SYLLABLES)
        + "\n"
        + generate_boilerplate(100),
        "incompressible_chunks": generate_text(2, 1400, SYLLABLES)
        + "\n"
        + generate_base64_noise(5200),
    }
    result_df = evaluate_quality(documents(list(enumerate(texts_by_reason.values()))))
    assert rows(
        result_df.where("NOT kept AND NOT base_failed"), "doc_id", "reason"
    ) == list(enumerate(texts_by_reason))


def test_keeps_prose_of_any_length_despite_decreasing_compression_ratio():
    result_df = evaluate_quality(
        documents(
            [
                (size, generate_text(size, size, SYLLABLES))
                for size in (10, 30, 100, 1000, 50_000)
            ]
        )
    )
    _, ratios, keep_flags = zip(*rows(result_df, "doc_id", "ratio", "kept"))
    assert all(keep_flags) and ratios[0] > 0.9 and ratios[-1] < 0.55


def test_band_is_selected_by_length_and_chunks_cover_full_text():
    text = generate_text(3, 400, SYLLABLES)
    rules = QualityRules(
        bands=[CompressionBand(2000, 0.9, 1.0), CompressionBand(0, 0.0, 1.0)],
        chunk_bytes=600,
    )
    ratio = (
        len(
            zstandard.ZstdCompressor(3, write_content_size=False).compress(
                text[:1999].encode()
            )
        )
        / 1999
    )
    actual = rows(
        evaluate_quality(documents([(1, text[:1999]), (2, text[:2000])]), rules),
        "n_bytes",
        "kept",
        "n_chunks",
    )
    assert actual == [(1999, True, 4), (2000, False, 4)]
    assert rows(evaluate_quality(documents([(1, text[:1999])]), rules), "ratio") == [
        (ratio,)
    ]


def test_fitted_bands_reject_table_markup_and_are_robust_to_near_duplicates():
    clean_docs = [(i, generate_text(i, 60 + i // 3, SYLLABLES)) for i in range(900)]
    high_entropy_text = generate_base64_noise(300) + generate_text(
        "dense", 200, SYLLABLES
    )
    near_duplicates = [(1000 + i, f"{high_entropy_text} {i}") for i in range(900)]
    docs_df = documents(
        [
            *clean_docs,
            *near_duplicates,
            (-1, " <td> | ".join(generate_text("table", 120, SYLLABLES).split())),
            (-2, None),
        ]
    )
    rule_sets = QualityRules(), fit_bands(compute_text_metrics(docs_df))
    default_rejected_df, fitted_rejected_df = (
        evaluate_quality(docs_df, rules).where("NOT kept") for rules in rule_sets
    )
    assert set(rows(fitted_rejected_df, "doc_id")) - set(
        rows(default_rejected_df, "doc_id")
    ) == {(-1,)}


@pytest.mark.parametrize("count", [12, 60, 900])
def test_fitted_bands_reject_same_documents_for_any_corpus_size(count):
    clean_docs = [
        (i, generate_text(i, 60 + i * 900 // count, SYLLABLES)) for i in range(count)
    ]
    markup_docs = [
        (-size, " <td> | ".join(generate_text(size, size, SYLLABLES).split()))
        for size in (60, 500)
    ]
    docs_df = documents(clean_docs + markup_docs)
    assert rows(
        evaluate_quality(docs_df, fit_bands(compute_text_metrics(docs_df))).where(
            "NOT kept"
        ),
        "doc_id",
    ) == [(-500,), (-60,)]


def test_fit_bands_returns_defaults_without_valid_text():
    assert (
        fit_bands(compute_text_metrics(documents([(1, None), (2, "too short")])))
        == QualityRules()
    )


def reference_keep_flags(docs):
    """Return (doc_id, kept) for each document, computing compression ratios and fitting thresholds without Spark."""

    def compression_ratio(data):
        return len(
            zstandard.ZstdCompressor(3, write_content_size=False).compress(data)
        ) / len(data)

    def in_band(data):
        bands = [band for band in PROSE_BANDS if band.min_bytes <= len(data)]
        return not bands or bands[-1].low <= compression_ratio(data) <= bands[-1].high

    def passes_default_rules(doc_id, data):
        chunks = [
            data[min(offset, len(data) - 1024) :][:1024]
            for offset in range(0, len(data), 1024)
        ] * (len(data) > 1024)
        n_bad_chunks = sum(not in_band(chunk) for chunk in chunks)
        return (
            not reference_base_metrics(doc_id, data.decode())[-1]
            and in_band(data)
            and 100 * n_bad_chunks <= 30 * len(chunks)
        )

    candidates = {
        text.encode()
        for doc_id, text in docs
        if passes_default_rules(doc_id, text.encode())
    }
    length_buckets = defaultdict(list)
    for data in candidates:
        length_buckets[math.floor(4 * math.log2(len(data)))].append(
            (len(data), math.floor(1000 * compression_ratio(data) + 0.5) / 1000)
        )
    inv_sqrt_lengths = np.array(
        [
            np.mean([size for size, _ in bucket]) ** -0.5
            for bucket in length_buckets.values()
        ]
    )
    q1, q3 = np.array(
        [
            np.percentile([ratio for _, ratio in bucket], [25, 75])
            for bucket in length_buckets.values()
        ]
    ).T
    count_weights = np.sqrt(
        [len(bucket) / (len(bucket) + 20) for bucket in length_buckets.values()]
    )
    residuals = 0
    for _ in range(3):
        weights = count_weights / np.sqrt(
            np.maximum(inv_sqrt_lengths / 2, 0.01) ** 2 + residuals**2
        )
        q1_fit, iqr_fit = (
            np.poly1d(np.polyfit(inv_sqrt_lengths, values, 1, w=weights))
            for values in (q1, q3 - q1)
        )
        residuals = q1 - q1_fit(inv_sqrt_lengths)

    def lower_bound(inv_sqrt_length):
        return q1_fit(inv_sqrt_length) - 2 * max(
            iqr_fit(inv_sqrt_length), inv_sqrt_length / 2, 0.01
        )

    accepted = {
        data
        for data in candidates
        if compression_ratio(data) >= lower_bound(len(data) ** -0.5)
    }
    return [(doc_id, text.encode() in accepted) for doc_id, text in docs]


def test_report_matches_reference_keeps_good_documents_and_computes_metrics_once(
    spark, tables
):
    with stored_plans() as plans:
        report_df = evaluate_document_quality(spark, tables)
    assert to_multiset(rows(report_df, "doc_id", "kept")) == to_multiset(
        reference_keep_flags(read_stored_docs(tables))
    )
    assert to_multiset(rows(report_df, *BASE_COLUMNS)) == to_multiset(
        reference_base_metrics(*doc) for doc in read_stored_docs(tables)
    )
    high_quality_ids = (
        load_corpus_into_duckdb(tables)
        .sql("SELECT doc_id FROM labels WHERE quality = 1")
        .fetchall()
    )
    assert not set(high_quality_ids) & set(
        rows(report_df.where("NOT kept AND NOT base_failed"), "doc_id")
    )
    plan = "".join(plans) + physical_plan(report_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
