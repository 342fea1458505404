import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import cgk
from rowferry.llm.benchmark_index import BenchmarkIndex
from rowferry.llm.cgk import SampledWalk, substring_distance
from rowferry.llm.decontamination import find_benchmark_leaks
from rowferry.llm.queries import detect_benchmark_contamination
from tests.helpers import frame, rows, stored_plans
from tests.llm.corpora import (
    documents,
    load_corpus_into_duckdb,
    generate_words,
    make_edge_case_docs,
    generate_text,
)


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != symbol),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def edited(item, num_edits, rng):
    tokens = list(item)
    for i in range(num_edits):
        position = rng.randrange(len(tokens))
        operation = rng.choice(["insert", "delete", "replace"])
        tokens[position : position + (operation != "insert")] = (
            [] if operation == "delete" else [f"edit{i}"]
        )
    return tokens


@pytest.mark.parametrize("band", [1, 7, cgk._BAND_SYMBOLS])
@settings(max_examples=500)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_vector_distance_matches_dynamic_programming_reference(band, pattern, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cgk, "_BAND_SYMBOLS", band)
        assert substring_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("window", [1, 4, 32])
def test_window_hashes_collide_iff_sampled_symbols_match(window):
    rng = np.random.default_rng(window)
    symbols = rng.choice(rng.integers(-(2**31), 2**31, 3, np.int32), 3000)
    walk = SampledWalk(window, rng)
    samples = list(map(tuple, symbols[walk.sampled_positions(symbols)[:, :2900]].T))
    hashes = walk.hash_all(symbols)[:2900].tolist()
    assert (
        len(set(samples)) == len(set(hashes)) == len(set(zip(samples, hashes))) < 2900
    )


def test_index_has_high_recall_and_no_false_positives_against_brute_force():
    rng = random.Random(4)
    items = [
        generate_words(("item", i), length)
        for i, length in enumerate([5, 7, 8, 13, 16, 20, 27, 32, 40, 90])
    ]
    texts = []
    for i in range(400):
        item = items[i % len(items)]
        edited_item = edited(item, int(0.15 * len(item)) + (i >= 300), rng)
        texts.append(
            generate_words(i, rng.randrange(15))
            + edited_item
            + generate_words(-i, rng.randrange(15))
        )
    distances = {
        (i, item_id, reference_edit_distance(items[item_id], texts[i]))
        for i, item_id in np.ndindex(len(texts), len(items))
    }
    expected = {
        (i, item_id, edits)
        for i, item_id, edits in distances
        if edits <= 0.15 * len(items[item_id])
    }
    matches = set(BenchmarkIndex(enumerate(items), 0.15, 0.99, seed=0).quotes(texts))
    assert matches <= expected and len(matches) >= 0.97 * len(expected) >= 290


@pytest.mark.parametrize(("common", "rare"), [(250, 34), (15, 8), (250, 40), (31, 20)])
def test_recall_holds_for_both_rare_and_common_item_lengths(common, rare):
    rng = random.Random(common + rare)
    items = [generate_words((common, i), rare if i < 5 else common) for i in range(500)]
    index = BenchmarkIndex(enumerate(items), 0.15, 0.99, seed=0)
    for item_ids in (range(5), range(5, 500)):
        sampled_ids = [rng.choice(item_ids) for _ in range(600)]
        texts = [
            [
                "before",
                *edited(items[item_id], int(0.15 * len(items[item_id])), rng),
                "after",
            ]
            for item_id in sampled_ids
        ]
        assert (
            len(
                {(i, item_id) for i, item_id, _ in index.quotes(texts)}
                & set(enumerate(sampled_ids))
            )
            >= 0.98 * 600
        )


def test_detects_item_embedded_in_script_without_spaces():
    question = "小明有三个苹果他吃了一个还剩几个苹果"
    docs = [
        (1, f"老师问我们{question}大家都答对了"),
        (2, f"请回答{question.replace('三', '五')}吧"),
    ]
    docs.append((3, "小明有一本书"))
    result_df = find_benchmark_leaks(
        documents(docs), frame("item_id bigint, text string", (7, question))
    )
    assert rows(result_df, "doc_id", "leaks.edits") == [(1, [0]), (2, [1]), (3, [])]


def test_sharded_benchmark_hashes_corpus_once():
    rng = random.Random(8)
    items = [generate_words(("sharded", i), 30) for i in range(100)]
    docs = [
        (i, " ".join(generate_words(i, 20) + edited(items[i], i % 2, rng)))
        for i in range(100)
    ]
    benchmark_df = frame(
        "item_id bigint, text string",
        *((i, " ".join(item)) for i, item in enumerate(items)),
    )
    with stored_plans() as plans:
        result_df = find_benchmark_leaks(
            documents(docs + [(500, generate_text(500, 900))]),
            benchmark_df,
            shard_bytes=2200,
        )
    assert rows(result_df, "doc_id", "leaks.item_id") == [
        *((i, [i]) for i in range(100)),
        (500, []),
    ]
    assert "".join(plans).count("MapInArrow search") == 1


def test_finds_all_exact_matches_regardless_of_length():
    items = [[f"w{length}x{i}" for i in range(length)] for length in range(1, 140)] + [
        ["same"] * 4,
        ["echo"] * 50,
    ]
    matches = BenchmarkIndex(enumerate(items), 0.15, 0.5, seed=1).quotes(items)
    assert sorted(matches) == [(i, i, 0) for i in range(len(items))]


def test_long_item_is_indexed_in_bounded_memory_and_verified_in_full():
    item = generate_words("long item", 20_000)
    edited_item = [f"edit{i}" if i % 7 == 3 else word for i, word in enumerate(item)]
    tracemalloc.start()
    try:
        index = BenchmarkIndex([(1, item)], 0.15, 0.99, seed=0)
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()
    assert list(index.quotes([edited_item, item[:10_000]])) == [(0, 1, len(item[3::7]))]


def test_higher_recall_requires_more_hash_tables():
    items = [(i, generate_words(i, 20)) for i in range(50)]
    assert len(BenchmarkIndex(items, 0.15, 0.6, 0).tables) < len(
        BenchmarkIndex(items, 0.15, 0.999, 0).tables
    )


@pytest.mark.parametrize("shard_bytes", [2_000_000, 500])
def test_handles_edge_case_documents_and_items(shard_bytes):
    question = generate_text("question", 20)
    answer = generate_text("answer", 12)
    other_words = generate_text("other", 40).split()
    items = [
        (1, f"{question}\n{answer}"),
        (2, " ".join(other_words)),
        (2, " ".join(other_words)),
        (None, generate_text("shared", 50)),
    ]
    benchmark_df = frame(
        "item_id bigint, text string", *items, (3, None), (4, ""), (5, "?!")
    )
    docs = [
        (1, "Intro:\n" + question.upper().replace(" ", ",  ")),
        (2, answer),
        (
            3,
            " ".join(
                [
                    *other_words[:10],
                    "inserted",
                    *other_words[10:20],
                    *other_words[21:],
                    question,
                    answer,
                ]
            ),
        ),
        (4, " ".join(other_words[:20])),
        (5, " ".join(other_words[20:])),
    ]
    actual = find_benchmark_leaks(
        documents(docs + make_edge_case_docs(), 1),
        benchmark_df,
        shard_bytes=shard_bytes,
    ).collect()
    assert len(actual) == len(docs + make_edge_case_docs()) and all(
        row.contaminated == bool(row.leaks) for row in actual
    )
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in actual if row.leaks} == {
        1: [(1, 0)],
        3: [(1, 0), (2, 2)],
        **dict.fromkeys([9005, None, -7, 9009], [(None, 0)]),
    }


def test_empty_benchmark_flags_no_documents():
    result_df = find_benchmark_leaks(
        documents([(1, "some text")]), frame("item_id bigint, text string")
    )
    assert rows(result_df, "contaminated", "leaks") == [(False, [])]


def test_report_flags_stored_documents_containing_benchmark_items(spark, tables):
    normalize_sql = (
        r"' ' || trim(regexp_replace(lower({}.text), '[^\pL\pN]+', ' ', 'g')) || ' '"
    )
    match_sql = f"FROM documents d, benchmark b WHERE contains(d.text, b.text) OR contains({normalize_sql}, {normalize_sql})".format(
        *"db"
    )
    expected = (
        load_corpus_into_duckdb(tables)
        .sql(f"SELECT DISTINCT doc_id {match_sql} ORDER BY 1")
        .fetchall()
    )
    assert (
        expected
        and rows(
            detect_benchmark_contamination(spark, tables).where("contaminated"),
            "doc_id",
        )
        == expected
    )
