from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import expr, lit

from rowferry.llm.corpus import stage
from rowferry.llm.manifest import TreeShape, build_manifest, verify_documents
from tests.helpers import to_multiset, frame, rows
from tests.llm.corpora import make_edge_case_docs, generate_text
from tests.llm.test_every_operator import fail_first_task_attempts

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
RESULT_COLUMNS = ["doc_id", "leaf", "subroot", "root", "proof", "places"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof path, with one (siblings, position) pair per level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for leaf_index, path in enumerate(paths):
            group_index, position = divmod(leaf_index // span, arity)
            path.append(
                (
                    "".join(
                        groups[group_index][:position]
                        + groups[group_index][position + 1 :]
                    ),
                    position,
                )
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], paths


def reference_manifest(docs, arity=8):
    """Return each row with its leaf hash, subroot, root, proof and proof positions."""
    sorted_docs = sorted(
        docs, key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(row))
    )
    sorted_docs.sort(key=lambda row: (row[2] is not None, (row[2] or "").encode()))
    groups = [
        list(members) for _, members in groupby(sorted_docs, key=lambda row: row[2])
    ]
    subtrees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in members], arity)
        for members in groups
    ]
    root, subroot_paths = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (
            row,
            reference_leaf_hash(row),
            subroot,
            root,
            [step[0] for step in path + subroot_path],
            [step[1] for step in path + subroot_path],
        )
        for members, (subroot, paths), subroot_path in zip(
            groups, subtrees, subroot_paths
        )
        for row, path in zip(members, paths)
    ]


def expected(docs, arity=8):
    return to_multiset(
        (row[0], *rest) for row, *rest in reference_manifest(docs, arity)
    )


def corpus(sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        (i * 37 % 1009, f"s{i % 3}", lang, i, generate_text(i, 4))
        for i, lang in enumerate(langs)
    ]


# Group sizes are at, just below and just above the arity and the superblock size. Keys are only partly in byte order.
SKEWED_CORPUS = corpus(
    {
        "en": 65,
        "de": 64,
        None: 9,
        "": 8,
        "é": 1,
        "Z": 2,
        "\uffff": 7,
        "😀": 27,
        "fr": 28,
        "x": 1,
    }
)


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(8, 1), TreeShape(3, 1), TreeShape(2, 3)], ids=str
)
def test_manifest_matches_reference_for_any_superblock_size(shape):
    actual = build_manifest(
        frame(SCHEMA, *SKEWED_CORPUS).repartition(3), shape=shape
    ).collect()
    assert to_multiset(
        [row[name] for name in RESULT_COLUMNS] for row in actual
    ) == expected(SKEWED_CORPUS, shape.arity)
    assert all(row.verified and row.folded_root == row.root for row in actual)


def test_single_leaf_equals_subroot_and_root():
    (row,) = build_manifest(frame(SCHEMA, (1, None, "en", 2, "é"))).collect()
    assert (
        row.leaf
        == row.subroot
        == row.root
        == row.folded_root
        == digest("1:1-2:en1:22:é")
    )
    assert (row.proof, row.places, row.verified) == ([], [], True)


def test_handles_edge_cases_column_name_collisions_and_task_retries():
    docs = [
        (doc_id, None, "ab"[len(text or "") % 2], None, text)
        for doc_id, text in make_edge_case_docs()
    ]
    docs += [(2**62 + 1, "big id", "a", 0, ""), (None,) * 5]
    colliding_columns = "id group digest shown copy number tree block position width leaf root proof verified a.b".split()
    flaky_df = fail_first_task_attempts(frame(SCHEMA, *docs).coalesce(2)).select(
        "*", *(lit("mine").alias(name) for name in colliding_columns)
    )
    assert to_multiset(
        build_manifest(flaky_df).select(RESULT_COLUMNS).collect()
    ) == expected(docs)


def test_empty_input_returns_no_rows_with_same_schema():
    empty_df = build_manifest(frame(SCHEMA))
    assert (
        empty_df.collect() == []
        and empty_df.dtypes == build_manifest(frame(SCHEMA, *SKEWED_CORPUS[:2])).dtypes
    )


def test_only_modified_rows_fail_verification():
    modified_text = expr("CASE n_chars WHEN 3 THEN NULL WHEN 70 THEN 'x' ELSE text END")
    docs_df = frame(SCHEMA, *SKEWED_CORPUS).withColumn("now", modified_text)
    manifest_df = stage(
        build_manifest(docs_df, presented={"text": "now"}, shape=TreeShape(8, 1))
    ).table
    assert to_multiset(manifest_df.select(RESULT_COLUMNS).collect()) == expected(
        SKEWED_CORPUS
    )
    assert rows(manifest_df.where("NOT verified"), "doc_id") == sorted(
        [SKEWED_CORPUS[3][:1], SKEWED_CORPUS[70][:1]]
    )


def test_verifies_subset_against_root_hash_only():
    manifest_df = stage(build_manifest(frame(SCHEMA, *SKEWED_CORPUS))).table
    valid = SKEWED_CORPUS[5]
    bad_proof = SKEWED_CORPUS[6]
    edited = (*SKEWED_CORPUS[7][:4], "edited")
    unknown = (5000, None, None, None, None)
    corrupted_df = manifest_df.withColumn(
        "proof", expr(f"IF(doc_id = {bad_proof[0]}, reverse(proof), proof)")
    )
    result_df = verify_documents(
        frame(SCHEMA, valid, valid, bad_proof, edited, unknown),
        corrupted_df,
        manifest_df.first().root,
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        [(*valid, True)] * 2 + [(*row, False) for row in (bad_proof, edited, unknown)]
    )
