import hashlib
import random
from collections import Counter

import pytest

from rowferry.llm import exchange, substrings
from rowferry.llm.queries import compute_passage_dedup_stats
from rowferry.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.helpers import to_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_docs,
    generate_text,
    find_true_ranges,
    read_stored_docs,
    words,
)


def brute_force(docs, window):
    def sliding_windows(tokens):
        return list(zip(*(tokens[offset:] for offset in range(window))))

    tokenized_docs = [(doc_id, words(text)) for doc_id, text in docs]
    passage_counts = Counter(
        passage for _, tokens in tokenized_docs for passage in sliding_windows(tokens)
    )
    for doc_id, tokens in tokenized_docs:
        removal_mask = [False] * len(tokens)
        for start, passage in enumerate(sliding_windows(tokens)):
            if passage_counts[passage] > 1:
                removal_mask[start : start + window] = [True] * window
        yield doc_id, " ".join(
            word for word, removed in zip(tokens, removal_mask) if not removed
        ), len(tokens), sum(removal_mask), find_true_ranges(removal_mask)


def assert_matches_brute_force(docs, window):
    actual = (
        remove_repeated_passages(documents(docs), window=window).drop("text").collect()
    )
    assert to_multiset(
        (*row[:4], list(map(tuple, row.removed_spans))) for row in actual
    ) == to_multiset(brute_force(docs, window))
    return actual


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_removes_only_full_window_matches_at_every_alignment():
    docs = []
    for length in (35, 34):
        for shifts in [(left, right) for left in range(21) for right in range(21)]:
            passage = generate_text((length, shifts), length)
            for shift in shifts:
                docs.append(
                    (
                        len(docs),
                        "".join(f"own{len(docs)}x{i} " for i in range(shift)) + passage,
                    )
                )
    assert Counter(row.n_removed for row in assert_matches_brute_force(docs, 35)) == {
        35: 882,
        0: 882,
    }


def test_handles_edge_cases_intra_document_repeats_and_hot_passage():
    repeated_passage = generate_text("own", 36)
    hot_passage = generate_text("hot", 40)
    whitespace_variant = hot_passage.replace(" ", " \n\t")
    docs = [
        (-1, f"{repeated_passage} between {repeated_passage}"),
        (-2, whitespace_variant),
        (-3, hot_passage.upper()),
    ]
    assert_matches_brute_force(
        docs
        + [(i, f"{generate_text(i, i % 30)} {hot_passage} end{i}") for i in range(500)]
        + make_edge_case_docs(),
        35,
    )


@pytest.mark.parametrize(("window", "parcels_per_run"), [(1, 512), (4, 512), (13, 4)])
def test_random_texts_match_brute_force_across_small_runs_and_levels(
    monkeypatch, window, parcels_per_run
):
    monkeypatch.setattr(exchange, "_MAX_PARCELS_PER_RUN", parcels_per_run)
    monkeypatch.setattr(substrings, "_BLOCK_BYTES", 300)
    monkeypatch.setattr(substrings, "_RECORDS_IN_MEMORY", 400)
    rng = random.Random(window)
    vocab_size = round(9000 ** (1 / window))
    texts = [
        " ".join(str(rng.randrange(vocab_size)) for _ in range(rng.randrange(60)))
        for _ in range(80)
    ]
    assert_matches_brute_force(list(enumerate(texts)), window)


def test_passage_dedup_stats_match_brute_force_on_stored_documents(spark, tables):
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(deduped_text.encode()).hexdigest())
        for doc_id, deduped_text, n_words, n_removed, _ in brute_force(
            read_stored_docs(tables), 35
        )
    ]
    assert to_multiset(
        compute_passage_dedup_stats(spark, tables).collect()
    ) == to_multiset(expected)
