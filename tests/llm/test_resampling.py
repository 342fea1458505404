import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from rowferry.llm import resampling
from rowferry.llm.corpus import MAX_LONG
from rowferry.llm.queries import sample_by_benchmark_similarity
from rowferry.llm.resampling import (
    HashedNgrams,
    fit_importance,
    resample_documents,
    compute_importance_weights,
)
from tests.helpers import to_multiset, frame, physical_plan, rows
from tests.llm.corpora import (
    documents,
    load_corpus_into_duckdb,
    make_edge_case_docs,
    generate_text,
    read_stored_docs,
)

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_buckets(text, features):
    words = reference_words(text)
    ngrams = (
        words[i : i + size]
        for size in range(1, features.max_words + 1)
        for i in range(len(words) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]


def reference_sample(docs, targets, features, percent, min_words, seed):
    raw_counts = Counter(
        bucket for _, text in docs for bucket in reference_buckets(text, features)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_buckets(text, features)
    )
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }

    def doc_key(doc):
        return MAX_LONG if doc[0] is None else doc[0]

    metrics = {}
    for doc in docs:
        buckets = reference_buckets(doc[1], features)
        weight = sum(map(log_ratios.get, buckets))
        hash_prefix = hashlib.sha256(f"{seed}:{doc_key(doc)}".encode()).hexdigest()[:8]
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(hash_prefix, 16) + 0.5) / 2**32))
        )
        metrics[doc] = len(buckets), weight, weight + gumbel_noise
    candidates = [doc for doc in metrics if len(reference_words(doc[1])) >= min_words]
    sampled = sorted(candidates, key=lambda doc: (-metrics[doc][2], doc_key(doc)))[
        : percent * len(candidates) // 100
    ]
    ranks = {doc: rank for rank, doc in enumerate(sampled, 1)}
    return [(doc[0], *metrics[doc], ranks.get(doc)) for doc in docs]


def texts(*values):
    return frame("text string", *((value,) for value in values))


@pytest.mark.parametrize(
    "features",
    [HashedNgrams(1), HashedNgrams(2, 97), HashedNgrams(4, 1 << 16)],
    ids=str,
)
def test_resampling_matches_reference_on_edge_cases(features):
    docs = (
        [(i, generate_text(i, 5 + i)) for i in range(60)]
        + make_edge_case_docs()
        + [(61, "--A_b[c]`d{1}\x7f2--"), (62, "one")]
    )
    targets = [generate_text(7, 12), generate_text(40, 45), None, "", "a B c"]
    model = fit_importance(documents(docs), texts(*targets), features)
    result_df = resample_documents(
        documents(docs), model, percent=35, min_words=20, seed=5
    )
    assert to_multiset(result_df.select(RESULT_COLUMNS).collect()) == to_multiset(
        reference_sample(docs, targets, features, 35, 20, 5)
    )


def test_weights_are_independent_of_block_size(monkeypatch):
    docs_df = documents([(i, generate_text(i, i % 7)) for i in range(40)], 1)
    model = fit_importance(docs_df, texts(generate_text(3, 30)), HashedNgrams(3, 50))
    text_array = (
        docs_df.selectExpr("CAST(text AS binary)").toArrow()["text"].combine_chunks()
    )
    expected = model.measure(text_array)
    monkeypatch.setattr(resampling, "_BLOCK_BYTES", 30)
    assert (
        model.measure(text_array) == expected
        and model.measure(text_array[11:]) == expected[11:]
    )


def test_invalid_utf8_bytes_are_treated_as_word_characters():
    docs_df = frame("doc_id bigint, text binary", (1, b"A\xffb \xc3"))
    assert rows(
        compute_importance_weights(docs_df, fit_importance(docs_df, texts())),
        "n_words",
        "n_features",
    ) == [(2, 3)]


def test_score_ties_break_by_ascending_id():
    docs = [(i, "same words") for i in range(600)]
    result_df = resample_documents(
        documents(docs),
        fit_importance(documents(docs), texts()),
        percent=100,
        min_words=0,
    )
    ranked = rows(result_df, "rank", "-score", "doc_id")
    assert len({score for _, score, _ in ranked}) < 600
    assert [row[1:] for row in ranked] == sorted(row[1:] for row in ranked) and ranked[
        -1
    ][0] == 600


def test_sample_resembles_target_and_avoids_single_partition_sort():
    target_syllables = ("zu", "qi", "vex", "ob")
    docs_df = documents(
        [
            (
                i,
                (
                    generate_text(i, 40, target_syllables)
                    if i % 10 == 3
                    else generate_text(i, 40)
                ),
            )
            for i in range(300)
        ]
    )
    result_df = resample_documents(
        docs_df,
        fit_importance(docs_df, texts(generate_text("target", 3000, target_syllables))),
        percent=8,
    )
    assert [
        doc_id % 10 for (doc_id,) in rows(result_df.where("rank IS NOT NULL"), "doc_id")
    ] == [3] * 24
    assert "SinglePartition" not in physical_plan(result_df)


def test_report_matches_reference_on_stored_documents(spark, tables):
    targets = [
        text
        for (text,) in load_corpus_into_duckdb(tables)
        .sql("SELECT text FROM benchmark")
        .fetchall()
    ]
    report_df = sample_by_benchmark_similarity(spark, tables)
    assert report_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert to_multiset(report_df.collect()) == to_multiset(
        reference_sample(
            read_stored_docs(tables), targets, HashedNgrams(1), 10, 20, 2024
        )
    )
