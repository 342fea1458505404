import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from rowferry.llm.corpus import stage
from rowferry.llm.queries import read_table
from rowferry.sources.target import Target
from tests.helpers import to_multiset, frame, rows, read_target
from tests.llm.corpora import (
    documents,
    load_corpus_into_duckdb,
    make_edge_case_docs,
    generate_text,
)
from tests.llm.test_simhash import reference_components, reference_fingerprint

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_pipeline_stages(spark, df, folder):
    """Run the stages in sequence and return the input and each stage's output, keyed by name."""
    results = {"input": df}
    for name, transform in STAGES:
        df = results[name] = stage(transform(spark, df, folder)).table
    return results


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module")
def results(spark, tables, folder):
    run(spark, tables, folder)
    return {"input": read_table(spark, tables, "documents"), **read_target(folder)}


@pytest.fixture(scope="module")
def texts(results):
    return {
        name: {row.doc_id: row.text for row in df.collect()}
        for name, df in results.items()
    }


def test_all_stages_except_last_preserve_schema(results):
    assert [df.dtypes for df in results.values()][:-1] == [
        results["input"].dtypes
    ] * len(STAGES)


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(texts, tables):
    labels = (
        load_corpus_into_duckdb(tables)
        .sql("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    clean_retained, toxic_retained = (
        [
            doc_id in texts["toxicity"]
            for doc_id, label in labels
            if label == class_label
        ]
        for class_label in (0, 1)
    )
    assert sum(clean_retained) >= 0.98 * len(clean_retained) and sum(
        toxic_retained
    ) <= 0.25 * len(toxic_retained)


def test_line_dedup_removes_long_lines_repeated_across_documents(results, texts):
    assert (
        texts["line_dedup"].keys() == texts["toxicity"].keys()
        and texts["line_dedup"] != texts["toxicity"]
    )
    lines = [
        line
        for text in texts["line_dedup"].values()
        for line in set(text.split("\n"))
        if len(line.strip()) >= 10
    ]
    assert len(lines) == len(set(lines))
    assert results["line_dedup"].where("n_chars != length(text)").isEmpty()


def test_near_dedup_keeps_first_document_per_simhash_group(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in texts["line_dedup"].items()
    }
    components = reference_components(fingerprints.values(), 4)
    first_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    assert texts["simhash_near_dedup"] == {
        doc_id: texts["line_dedup"][doc_id] for doc_id in first_ids.values()
    }


def test_decontamination_drops_only_documents_with_benchmark_overlap(texts, tables):
    items = [
        text
        for (text,) in load_corpus_into_duckdb(tables)
        .sql("SELECT text FROM benchmark")
        .fetchall()
    ]
    lines = [
        line.lower()
        for item in items
        for line in item.split("\n")
        if len(line.split()) > 8
    ]
    dropped = [
        text
        for doc_id, text in texts["simhash_near_dedup"].items()
        if doc_id not in texts["decontamination"]
    ]
    assert not any(
        item in text for item in items for text in texts["decontamination"].values()
    )
    assert dropped and all(
        any(line in " ".join(text.lower().split()) for line in lines)
        for text in dropped
    )


def test_mix_samples_filtered_documents_and_rerun_skips_completed_stages(
    spark, tables, folder, results, texts
):
    mixed_rows = run(spark, tables, folder).collect()
    assert [entry.job for entry in Target(spark, folder).entries] == [
        name for name, _ in STAGES
    ]
    assert to_multiset(mixed_rows) == to_multiset(results["mixing"].collect())
    assert mixed_rows and all(
        texts["decontamination"][row.doc_id] == row.text for row in mixed_rows
    )


def test_all_stages_handle_edge_cases_and_column_name_collisions(spark, small_tables):
    extra_columns = [
        "toxicity",
        "kept_text",
        "n_dropped",
        "fingerprint",
        "contaminated",
        "leaks",
        "_1",
        "doc",
    ]
    docs_df = frame(
        SCHEMA, *((*doc, None, None, None) for doc in make_edge_case_docs())
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys([*extra_columns, "epoch", "n_tokens", "n_taken"], lit("mine"))
    )
    *filtered_dfs, mixed_df = run_pipeline_stages(spark, docs_df, small_tables).values()
    assert [df.dtypes for df in filtered_dfs] == [docs_df.dtypes] * len(filtered_dfs)
    # Three of the four blank texts are dropped as near-duplicates of the first, along with one copy of the duplicated row.
    assert [df.count() for df in filtered_dfs] == [14, 14, 14, 10, 10]
    assert mixed_df.select(*extra_columns).distinct().collect() == [
        ("mine",) * len(extra_columns)
    ]
    assert all(
        0 < n_taken <= n_tokens
        for n_taken, n_tokens in rows(mixed_df, "n_taken", "n_tokens")
    )


def test_decontamination_detects_item_partially_removed_by_line_dedup(spark, tmp_path):
    lines = [generate_text(("item", i), 10) for i in range(5)]
    stages = dict(STAGES)
    frame("item_id bigint, text string", (1, "\n".join(lines))).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    for duplicate_index in (0, 2):
        docs_df = documents(
            [
                (1, f"{generate_text(1, 30)}\n{lines[duplicate_index]}"),
                (2, "\n".join([generate_text(2, 30), *lines])),
            ],
            1,
        )
        deduped_df = stage(stages["line_dedup"](spark, docs_df, str(tmp_path))).table
        assert lines[duplicate_index] not in deduped_df.where("doc_id = 2").first().text
        assert rows(
            stages["decontamination"](spark, deduped_df, str(tmp_path)), "doc_id"
        ) == [(1,)]


def test_all_stages_handle_empty_input(spark, small_tables):
    assert all(
        df.isEmpty()
        for df in run_pipeline_stages(spark, frame(SCHEMA), small_tables).values()
    )
