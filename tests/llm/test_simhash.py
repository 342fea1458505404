import random

import numpy as np
import pytest
import xxhash

from rowferry.llm.components import find_component_roots, find_local_roots
from rowferry.llm.queries import find_near_duplicate_groups
from rowferry.llm.simhash import (
    choose_optimal_split,
    drop_near_duplicates,
    group_near_duplicates,
    build_fingerprint_edges,
    split_fingerprint,
)
from tests.helpers import to_multiset, frame, rows
from tests.llm.corpora import (
    documents,
    generate_words,
    make_edge_case_docs,
    rank,
    read_stored_docs,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component using pairwise Hamming distances."""
    unvisited, components = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            members += neighbours
        components |= dict.fromkeys(members, frozenset(members))
    return components


def brute_force(docs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    components = reference_components(
        {fingerprint for _, fingerprint in fingerprints}, 4
    )
    first_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(fingerprints, key=lambda doc: -rank(doc[0]))
    }
    return [
        (doc_id, fingerprint, first_ids[components[fingerprint]])
        for doc_id, fingerprint in fingerprints
    ]


def generate_near_duplicates():
    """Generate a chain of single-word edits whose endpoints match only transitively, plus a heavily duplicated text."""
    words, docs = generate_words("drift", 300), []
    for step in range(150):
        words[2 * step] = f"changed{step}"
        docs.append((1000 - step, " ".join(words)))
    return (
        docs
        + [(i, "One hot text, COPIED often") for i in range(300)]
        + [(2000, "one  hot text,\ncopied often")]
    )


def test_groups_match_brute_force():
    docs = generate_near_duplicates() + make_edge_case_docs()
    actual = group_near_duplicates(documents(docs)).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(brute_force(docs))


def test_dedup_keeps_exactly_one_row_per_group():
    docs = generate_near_duplicates() + make_edge_case_docs()
    group_keys = {
        (first_id, fingerprint if first_id in (None, 9005) else 0)
        for _, fingerprint, first_id in brute_force(docs)
    }
    assert to_multiset(
        rows(drop_near_duplicates(documents(docs)), "doc_id")
    ) == to_multiset((first_id,) for first_id, _ in group_keys)


@pytest.mark.parametrize(
    ("segments", "distance", "block_size"),
    [(2, 4, 512), (3, 4, 7), (4, 6, 50), (2, 0, 512)],
)
def test_components_match_reference_for_any_split_with_skewed_buckets(
    segments, distance, block_size
):
    rng = random.Random(segments)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *centres,
        *(flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)),
    }
    fingerprints |= {flip_bits(centres[0], rng.randrange(8)) for _ in range(600)}
    signed_fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    fingerprints_df = frame(
        "fingerprint bigint", *((value,) for value in signed_fingerprints)
    )
    roots_df = find_component_roots(
        build_fingerprint_edges(
            fingerprints_df, split_fingerprint(distance, segments), distance, block_size
        )
    )
    expected = {
        value: min(members)
        for value, members in reference_components(
            signed_fingerprints, distance
        ).items()
    }
    assert rows(roots_df) == sorted(
        (value, root) for value, root in expected.items() if value != root
    )


def test_larger_corpus_uses_longer_segments():
    assert [len(choose_optimal_split(4, size)) for size in (0, 10**6, 10**10)] == [
        3,
        3,
        2,
    ]


def test_finds_connected_components_of_chain_and_star_graphs():
    chain = random.Random(3).sample(range(2000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(3000, 4000)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 2000)] + [
        (node, 3000) for node in [*range(3001, 4000), 5000]
    ]
    assert rows(find_component_roots(frame("a bigint, b bigint", *edges))) == expected
    roots = find_local_roots(7001, *np.array(edges).T)
    assert [(node, root) for node, root in enumerate(roots) if node != root] == expected


def test_report_matches_brute_force_on_stored_documents(spark, small_tables):
    expected = [
        (doc_id, f"{fingerprint:016x}", first_id)
        for doc_id, fingerprint, first_id in brute_force(read_stored_docs(small_tables))
    ]
    assert to_multiset(
        find_near_duplicate_groups(spark, small_tables).collect()
    ) == to_multiset(expected)
