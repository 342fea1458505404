import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from rowferry.llm import toxicity
from rowferry.llm.kneser_ney import KneserNey, symbol_bits
from rowferry.llm.queries import in_fold, read_table, compute_toxicity_scores
from rowferry.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from rowferry.llm.training import sample_texts
from tests.helpers import frame, rows
from tests.llm.corpora import (
    documents,
    generate_words,
    make_edge_case_docs,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed, n_words):
    """Generate text with synthetic insults: one fixed word and one stem with several suffixes."""
    words = generate_words(seed, n_words)
    rng = random.Random(seed)
    for index in rng.sample(range(n_words), max(2, n_words // 25)):
        words[index] = rng.choice(
            ["blargh", "Blargh!", "grunxle", "grunxish", "grunxer", "grunxy"]
        )
    return " ".join(words)


TRAINING = [
    (
        doc_id,
        (
            generate_toxic_text(doc_id, 80)
            if doc_id % 5 == 0
            else generate_text(doc_id, 80)
        ),
    )
    for doc_id in range(400)
]


@pytest.fixture(scope="module")
def model():
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING] + [
        (0, 0),
        (None, 1),
        (9001, 1),
        (9002, None),
        (-99, 1),
    ]
    return fit_toxicity(
        documents(TRAINING + make_edge_case_docs()), frame(LABELS_SCHEMA, *labels)
    )


def reference_probability(counts, ngram, base_probs, discount=0.75):
    """Compute the Kneser-Ney probability recursively. N-grams are tuples in reading order."""
    if not ngram[1:]:
        lower_order_prob = base_probs[ngram[0]]
    else:
        lower_order_prob = reference_probability(
            Counter(observed[1:] for observed in counts), ngram[1:], base_probs
        )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        )
        / sum(successor_counts)
        if successor_counts
        else lower_order_prob
    )


def test_kneser_ney_matches_reference_and_sums_to_one():
    def pack_ngrams(ngrams, bits=symbol_bits(3)):
        return np.array(
            [
                (first << bits | second) << bits | third
                for first, second, third in ngrams
            ]
        )

    symbols = random.Random(6).choices(range(5), [9, 5, 3, 1, 1], k=80)
    counts = Counter(zip(symbols, symbols[1:], symbols[2:]))
    base_probs = np.array([0.3, 0.2, 0.1, 0.1, 0.1, 0.2])
    language_model = KneserNey(
        3,
        pack_ngrams(sorted(counts)),
        np.array([counts[key] for key in sorted(counts)]),
        0.75,
        6,
    )
    all_trigrams = list(np.ndindex(6, 6, 6))
    actual = language_model.probabilities(pack_ngrams(all_trigrams), base_probs)
    assert actual == pytest.approx(
        [reference_probability(counts, ngram, base_probs) for ngram in all_trigrams]
    )
    assert actual.reshape(36, 6).sum(axis=1) == pytest.approx(1)


def test_detects_toxicity_in_unseen_texts_unseen_suffixes_and_end_of_long_text(model):
    text_with_toxic_tail = f"{generate_text(8, 3000)} {generate_toxic_text(9, 1500)}"
    toxic_texts = [
        generate_toxic_text(1000, 20),
        generate_toxic_text(1001, 2000),
        f"{generate_text(7, 30)} grunxation GRUNXOID",
        text_with_toxic_tail,
    ]
    non_toxic_texts = [
        generate_text(1002, 5),
        generate_text(1003, 2000),
        "words that were never seen before",
    ]
    scored_df = score_toxicity(
        documents(list(enumerate(toxic_texts + non_toxic_texts))), model
    )
    assert [
        is_toxic for _, is_toxic in rows(scored_df, "doc_id", "toxicity >= 0.3")
    ] == [True] * 4 + [False] * 3


def test_edge_case_docs_score_low_and_blank_docs_score_zero(model):
    scored_rows = score_toxicity(documents(make_edge_case_docs()), model).collect()
    assert len(scored_rows) == len(make_edge_case_docs()) and all(
        0 <= row.toxicity < 0.3 for row in scored_rows
    )
    assert {
        (row.toxicity, row.log_ratio)
        for row in scored_rows
        if row.doc_id in (9001, 9002, 9003)
    } == {(0, 0)}


def test_log_ratio_is_normalized_by_word_count(model):
    text = generate_toxic_text(1004, 100)
    scored_df = score_toxicity(documents([(1, text), (2, f"{text} " * 20)]), model)
    (_, original_ratio), (_, repeated_ratio) = rows(scored_df, "doc_id", "log_ratio")
    assert repeated_ratio == pytest.approx(original_ratio, rel=0.1)


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, 0)], [(0, 1), (5, 1)]],
    ids=["none", "ordinary", "toxic"],
)
def test_predicts_non_toxic_when_training_class_is_missing(labels):
    docs_df = documents(TRAINING[:20])
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, frame(LABELS_SCHEMA, *labels)))
        .where("toxicity >= 0.3")
        .isEmpty()
    )


def reference_bigrams(text):
    """Return the bigrams of stem and suffix tokens, and the word count."""
    words = [f"{word}." for word in re.findall(r"\w+", text.casefold())]
    tokens = [
        "<start>",
        *(
            token
            for word in words
            for token in (word[:4], f"-{word[4:]}")
            if token != "-"
        ),
    ]
    return list(zip(tokens, tokens[1:])), len(words)


def reference_log_ratio(texts_by_class, text, discount, toxic_weight):
    bigram_counts = [
        Counter(
            bigram
            for training_text in texts
            for bigram in reference_bigrams(training_text)[0]
        )
        for texts in texts_by_class
    ]
    unigram_counts, shared_counts = [Counter(), Counter()], Counter()
    for class_bigrams, class_unigrams in zip(bigram_counts, unigram_counts):
        for (_, token), count in class_bigrams.items():
            class_unigrams[token] += min(count, discount)
        shared_counts += Counter(
            {token: min(count, discount) for token, count in class_unigrams.items()}
        )

    def interpolate(counts, token, lower_order_prob):
        discounted_mass = sum(min(count, discount) for count in counts.values())
        return (
            (max(counts[token] - discount, 0) + discounted_mass * lower_order_prob)
            / counts.total()
            if counts
            else lower_order_prob
        )

    def compute_probability(class_index, history, token):
        base_prob = (shared_counts[token] + 0.5) / (
            shared_counts.total() + 0.5 * (len(shared_counts) + 2)
        )
        successor_counts = Counter(
            {
                second: count
                for (first, second), count in bigram_counts[class_index].items()
                if first == history
            }
        )
        return interpolate(
            successor_counts,
            token,
            interpolate(unigram_counts[class_index], token, base_prob),
        )

    bigrams, n_words = reference_bigrams(text)
    toxic_probs, non_toxic_probs = (
        np.array([compute_probability(class_index, *bigram) for bigram in bigrams])
        for class_index in (0, 1)
    )
    return (
        np.log(toxic_weight * toxic_probs + (1 - toxic_weight) * non_toxic_probs).sum()
        - np.log(non_toxic_probs).sum()
    ) / n_words


def test_log_ratio_matches_reference_fitted_on_all_training_words():
    training_docs = TRAINING[:100]
    settings = ToxicitySettings()
    fitted_model = fit_toxicity(
        documents(training_docs * 2),
        frame(
            LABELS_SCHEMA,
            *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in training_docs),
        ),
    )
    texts_by_class = [
        [text for doc_id, text in training_docs if (doc_id % 5 == 0) == is_toxic]
        for is_toxic in (True, False)
    ]
    texts = [
        generate_toxic_text(2000, 40),
        generate_text(2001, 60),
        "blargh",
        "never seen",
        training_docs[5][1],
    ]
    actual = rows(
        score_toxicity(documents(list(enumerate(texts))), fitted_model),
        "doc_id",
        "log_ratio",
    )
    expected = [
        reference_log_ratio(
            texts_by_class, text, settings.discount, settings.toxic_share
        )
        for text in texts
    ]
    assert [ratio for _, ratio in actual] == pytest.approx(expected)


@pytest.mark.parametrize(
    "bound", [{"max_training_rows": 30}, {"max_training_bytes": 15_000}], ids=str
)
def test_training_sample_limit_bounds_vocabulary_size(model, bound):
    labels_df = frame(
        LABELS_SCHEMA, *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING)
    )
    bounded_model = fit_toxicity(
        documents(TRAINING), labels_df, ToxicitySettings(**bound)
    )
    assert 500 < bounded_model.models.vocabulary.size < model.models.vocabulary.size / 2


def test_sample_allocates_most_of_byte_budget_to_non_toxic_text(monkeypatch):
    size_by_label = Counter()

    def sample_texts_spy(*args):
        sample_df = sample_texts(*args)
        size_by_label.update(
            dict(sample_df.groupBy("label").agg(F.sum(length("text"))).collect())
        )
        return sample_df

    monkeypatch.setattr(toxicity, "sample_texts", sample_texts_spy)
    labels_df = frame(
        LABELS_SCHEMA, *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING)
    )
    fit_toxicity(
        documents(TRAINING), labels_df, ToxicitySettings(max_training_bytes=60_000)
    )
    assert (
        50_000 < size_by_label[False] <= 54_000 and 4000 < size_by_label[True] <= 6000
    )


def test_held_out_f1_does_not_rely_on_label_leakage(spark, tables, tmp_path):
    labels_df = read_table(spark, tables, "labels")
    read_table(spark, tables, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(in_fold(4, 2).cast("int"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    scored_rows = (
        compute_toxicity_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[1, 0] + confusion_matrix[0, 1])
        >= 0.75
    )
