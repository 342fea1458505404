from collections import defaultdict

import pytest

from rowferry.jobs.framework import load_expected_sql
from rowferry.llm.lines import remove_common_lines
from rowferry.llm.queries import common_lines
from tests.helpers import to_multiset, rows
from tests.llm.corpora import (
    documents,
    load_corpus_into_duckdb,
    make_edge_case_docs,
    generate_text,
    rank,
)


def brute_force(docs, min_documents, keep_first):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in docs]
    doc_ranks_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ranks_by_line[normalize(line)].add(rank(doc_id))
    common = {
        line: min(ranks)
        for line, ranks in doc_ranks_by_line.items()
        if len(line) >= 10 and len(ranks) >= min_documents
    }
    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if normalize(line) not in common
            or keep_first
            and common[normalize(line)] == rank(doc_id)
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_dedup_keys_ignore_only_surrounding_whitespace_and_ascii_case():
    docs = [
        (1, "Terms of use\nterms of use\nÉcole de nuit\nnine é cp\nten é c.p."),
        (
            2,
            "first\n\t TERMS OF USE\r\n\nécole de nuit\nterms  of use\nnine é cp\nTEN é c.p.\n",
        ),
        (3, "terms of use"),
    ]
    assert rows(
        remove_common_lines(documents(docs)),
        "doc_id",
        "kept_text",
        "n_lines",
        "n_dropped",
    ) == [
        (1, docs[0][1], 5, 0),
        (2, "first\n\nécole de nuit\nterms  of use\nnine é cp\n", 8, 2),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (5, False)])
def test_handles_edge_cases_and_hot_key(min_documents, keep_first):
    many_lines = "\n".join(f"line number {i % 30_000}" for i in range(40_000))
    docs = [
        (i, f"{generate_text(i % 140, 6)}\nAll rights reserved\n{i}")
        for i in range(600)
    ]
    docs += [(700, many_lines), (701, many_lines), *make_edge_case_docs()]
    result_df = remove_common_lines(
        documents(docs), min_documents=min_documents, keep_first=keep_first
    )
    assert to_multiset(result_df.drop("text").collect()) == to_multiset(
        brute_force(docs, min_documents, keep_first)
    )


def test_report_matches_reference_sql(spark, tables):
    assert to_multiset(common_lines(spark, tables).collect()) == to_multiset(
        load_corpus_into_duckdb(tables).sql(load_expected_sql(common_lines)).fetchall()
    )
