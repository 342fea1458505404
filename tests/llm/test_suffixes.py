import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import exchange, suffixes
from rowferry.llm.lcp_merge import FrontCoded, merge_runs
from rowferry.llm.queries import compute_byte_dedup_stats
from rowferry.llm.suffixes import remove_repeated_bytes
from tests.helpers import to_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_docs,
    generate_text,
    rank,
    find_true_ranges,
    read_stored_docs,
)


def brute_force(docs, min_length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_rank_by_substring = {}
    for doc_id, text in sorted(encoded_docs, key=lambda doc: -rank(doc[0])):
        min_rank_by_substring.update(
            (text[start : start + min_length], rank(doc_id))
            for start in range(len(text) - min_length + 1)
        )
    for doc_id, text in encoded_docs:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if min_rank_by_substring[text[start : start + min_length]] < rank(doc_id):
                removal_mask[start : start + min_length] = True
        yield doc_id, np.frombuffer(text, np.uint8)[~removal_mask].tobytes(), len(
            text
        ), removal_mask.sum(), find_true_ranges(removal_mask.tolist())


def assert_matches_brute_force(docs, min_length, seed_length=None):
    actual = (
        remove_repeated_bytes(
            documents(docs), min_length=min_length, seed_length=seed_length
        )
        .drop("text")
        .collect()
    )
    assert to_multiset(
        (*row[:4], list(map(tuple, row.removed_spans))) for row in actual
    ) == to_multiset(brute_force(docs, min_length))


def front_encode(strings):
    lcps = [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]
    return FrontCoded(
        bytes(lcps),
        bytes(map(len, strings)),
        b"".join(s[lcp:] for s, lcp in zip(strings, lcps)),
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.lists(st.sampled_from(b"\x00a\xff"), max_size=6).map(bytes)).map(
            sorted
        ),
        max_size=9,
    )
)
def test_loser_tree_returns_sorted_order_and_lcp_array(sorted_runs):
    strings = [string for run in sorted_runs for string in run]
    order, lcps = merge_runs([front_encode(run) for run in sorted_runs])
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert bytes(lcps) == front_encode(sorted(strings)).lcps


def test_loser_tree_reads_common_prefix_once_per_run():
    read_offsets = []

    class TrackedBytes(bytes):
        def __getitem__(self, offset):
            read_offsets.append(offset)
            return super().__getitem__(offset)

    class TrackedRun(FrontCoded):
        def strings(self):
            return (
                (TrackedBytes(string), lcp) for string, lcp in FrontCoded.strings(self)
            )

    rng, prefix = random.Random(1), b"p" * 200
    merge_runs(
        [
            TrackedRun(
                *front_encode(sorted(prefix + rng.randbytes(4) for _ in range(100)))
            )
            for _ in range(8)
        ]
    )
    # Seven comparisons between run heads read the prefix on both sides, and seven against empty sentinels read one byte each.
    assert (
        sum(offset < len(prefix) for offset in read_offsets) == 7 * 2 * len(prefix) + 7
    )


def test_handles_edge_cases_and_min_length_boundary():
    source = random.Random(2).randbytes(100).hex()
    boundary_docs = [
        (1, source),
        (2, f"<{source[:49]}>"),
        (3, f"<{source[60:110]}>"),
        (4, source[150:175]),
        (5, source[175:]),
    ]
    assert_matches_brute_force(boundary_docs + make_edge_case_docs(), 50)


@pytest.mark.parametrize(("length", "seed"), [(3, None), (14, None), (14, 13)])
def test_random_texts_match_brute_force_across_small_runs(monkeypatch, length, seed):
    monkeypatch.setattr(suffixes, "_PIECE_BYTES", 257)
    monkeypatch.setattr(suffixes, "_SUFFIXES_IN_MEMORY", 500)
    rng = random.Random(length)
    alphabet = "a\x00" if length > 3 else "abcdefghijklmnopqrstuvwxyzé"
    assert_matches_brute_force(
        [
            (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(200))))
            for doc_id in range(120)
        ],
        length,
        seed,
    )


@pytest.mark.parametrize("parcels_per_run", [512, 3], ids=["one level", "three levels"])
def test_handles_hot_passage_with_intra_document_repeats(monkeypatch, parcels_per_run):
    monkeypatch.setattr(exchange, "_MAX_PARCELS_PER_RUN", parcels_per_run)
    monkeypatch.setattr(suffixes, "_PIECE_BYTES", 5000)
    monkeypatch.setattr(suffixes, "_SUFFIXES_IN_MEMORY", 1000)
    hot_passage = generate_text("hot", 30)
    assert_matches_brute_force(
        [
            (
                i,
                f"{generate_text(i, 5)} {hot_passage} {generate_text(i % 250, 12)} {hot_passage}",
            )
            for i in range(600)
        ],
        50,
    )


def test_byte_dedup_stats_match_brute_force_on_stored_documents(spark, tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, deduped_bytes, n_bytes, n_removed, spans in brute_force(
            read_stored_docs(tables), 50
        )
    ]
    assert to_multiset(
        compute_byte_dedup_stats(spark, tables).collect()
    ) == to_multiset(expected)
