import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from rowferry.llm import ppm
from rowferry.llm.language import fit_languages, identify_languages
from rowferry.llm.queries import in_fold, predict_document_languages, read_table
from rowferry.llm.training import sample_texts
from tests.helpers import frame, rows
from tests.llm.corpora import documents, make_edge_case_docs, generate_text

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ren"],
    "bb": ["sto", "wu", "nd", "ka"],
    "cc": ["до", "ма", "é", "lo"],
}
TRAINING = [
    (lang, generate_text(i, 40, syllables))
    for lang, syllables in SYLLABLES.items()
    for i in range(12)
]


def make_training_df():
    return frame(
        "lang string, text string",
        *TRAINING,
        (None, "zzz"),
        ("aa", None),
        ("empty", "")
    ).repartition(3)


@pytest.fixture(scope="module")
def models():
    return fit_languages(make_training_df(), order=3)


def reference_code_length(training_texts, text, order):
    """Return the code length in bits using textbook byte-by-byte PPM with an explicit exclusion set."""

    def iter_contexts(text):
        padded = b"\xff" * order + text.encode()
        for i in range(order, len(padded)):
            yield [padded[i - depth : i] for depth in range(order, -1, -1)], padded[i]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in iter_contexts(training_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(context_counts.get, contexts)):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(monkeypatch, models):
    monkeypatch.setattr(ppm, "_BLOCK_BYTES", 5)
    texts = [
        "k",
        "",
        "ka",
        "kalo mi stowu дома",
        "never seen 日本",
        generate_text(99, 50),
    ]
    expected = [
        [
            reference_code_length(
                [example for label, example in TRAINING if label == lang], text, 3
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert models.code_lengths(
        pa.array([text.encode() for text in texts])
    ) == pytest.approx(np.array(expected))


def test_models_fit_on_capped_sample_keep_all_counts_and_stay_normalized(models):
    labelled_df = (
        make_training_df()
        .union(make_training_df())
        .selectExpr("lang AS label", "CAST(text AS binary) AS text")
        .dropna()
    )
    sample = [
        (lang, text.decode())
        for lang, text in sample_texts(labelled_df, 3000).collect()
    ]
    assert all(
        500 < sum(len(text.encode()) for label, text in sample if label == lang) <= 1000
        for lang in SYLLABLES
    )
    capped_models = fit_languages(make_training_df(), order=3, max_training_bytes=3000)
    text = generate_text(99, 50)
    expected = [
        reference_code_length(
            [example for label, example in sample if label == lang], text, 3
        )
        for lang in SYLLABLES
    ]
    assert capped_models.code_lengths(pa.array([text.encode()]))[0] == pytest.approx(
        expected
    )
    for tree in (*models.trees.values(), *capped_models.trees.values()):
        for context in (b"kal", b"\xff\xff\xff", b"zzo", b"???"):
            ngrams = int.from_bytes(context) << 8 | np.arange(256)
            assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(models):
    mostly_bb = (
        generate_text(1, 500, SYLLABLES["aa"])
        + " "
        + generate_text(2, 5000, SYLLABLES["bb"])
    )
    docs = [
        (1, "mirenka lomi"),
        (2, mostly_bb),
        (3, "мадо"),
        (4, "12 + 34 = ?"),
        *make_edge_case_docs(),
    ]
    predictions = identify_languages(documents(docs), models).collect()
    assert len(predictions) == len(docs) and all(
        0 <= row.lang_score <= 1 for row in predictions
    )
    assert sorted(row.lang_pred for row in predictions if row.doc_id in (1, 2, 3)) == [
        "aa",
        "bb",
        "cc",
    ]
    undetermined = {
        (row.doc_id, row.lang_score, row.bits_per_byte)
        for row in predictions
        if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0, None) for doc_id in (4, 9001, 9002, 9003, None)}


def test_ties_resolve_to_first_language():
    identical_models = fit_languages(
        frame("lang string, text string", ("y", "same text"), ("x", "same text"))
    )
    assert rows(
        identify_languages(documents([(1, "text")]), identical_models),
        "lang_pred",
        "lang_score",
    ) == [("x", 0.5)]


def test_empty_training_set_predicts_undetermined():
    untrained = fit_languages(frame("lang string, text string"))
    assert rows(
        identify_languages(documents([(1, "text")]), untrained), "lang_pred"
    ) == [("und",)]


def test_held_out_accuracy_does_not_depend_on_label_leakage(spark, tables, tmp_path):
    docs_df = read_table(spark, tables, "documents")
    masked_df = docs_df.withColumn(
        "lang", when(in_fold(5, 0), "leaked").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    correct_flags = rows(
        predict_document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs_df, "doc_id"),
        "lang_pred = lang",
    )
    assert len(correct_flags) > 150 and correct_flags.count((True,)) >= 0.98 * len(
        correct_flags
    )
