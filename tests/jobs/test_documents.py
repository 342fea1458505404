import re
from importlib.resources import files

import pytest

from rowferry.jobs.documents import access, folders, links
from rowferry.sources.snapshot import Snapshot
from rowferry.sources.target import Target
from tests.helpers import (
    to_multiset,
    collect_ordered_by_id,
    make_snapshot,
    load_into_duckdb,
    frame,
    rows,
    read_target,
)


@pytest.mark.parametrize("folder", ["tables", "damaged_tables"])
def test_merged_documents_match_reference_sql_and_get_unique_tokens(
    spark, request, folder, target
):
    source = request.getfixturevalue(folder)
    connection = load_into_duckdb(source)
    report_df = folders.migrate_documents(spark, source, target)
    reference_sql = (
        files(folders.__package__).joinpath("merged_documents.sql").read_text()
    )
    assert to_multiset(report_df.drop("token").collect()) == to_multiset(
        connection.sql(reference_sql).fetchall()
    )

    tokens = dict(rows(report_df, "id", "token"))
    existing_tokens = dict(
        connection.sql(
            "SELECT id, access_token FROM doc_files WHERE access_token IS NOT NULL"
        ).fetchall()
    )
    new_tokens = [
        token
        for document_id, token in tokens.items()
        if document_id not in existing_tokens
    ]
    assert existing_tokens.items() <= tokens.items()
    assert len(set(new_tokens)) == len(new_tokens) and all(
        re.fullmatch("[0-9a-f]{32}", token) for token in new_tokens
    )

    documents_df = read_target(target)["doc_files"]
    assert dict(rows(documents_df, "id", "access_token")) == tokens
    assert rows(documents_df.select("access_via_link").distinct()) == [("none",)]


def test_tokens_are_not_derivable_from_row_data(spark):
    source = make_snapshot(folders=[{"id": 1}])
    assert rows(folders.migrate_documents(spark, source), "token") != rows(
        folders.migrate_documents(spark, source), "token"
    )


def test_missing_referencing_tables_and_columns_are_skipped(spark, target):
    full_snapshot = make_snapshot(
        folders=[{"id": 1}],
        doc_files=[{"id": 5}],
        messages=[{"id": 9, "model": "folders", "res_id": 1}],
    )
    tables = {
        name: full_snapshot[name] for name in ("folders", "doc_files", "messages")
    }
    partial_snapshot = Snapshot(
        spark,
        tables | {"companies": full_snapshot["companies"].drop("account_folder_id")},
    )
    assert rows(folders.remap_folder_references(spark, partial_snapshot, target)) == [
        ("messages", 9, 1, True, "doc_files", 6)
    ]
    assert rows(
        read_target(target)["messages"], "model", "res_id", "legacy_folder_id"
    ) == [("doc_files", 6, 1)]


def test_existing_access_rows_are_not_upgraded(spark, target):
    source = make_snapshot(
        folders=[{"id": 1, "write_group_ids": [7]}],
        doc_files=[{"id": 5, "folder_id": 1}],
        partners=[
            {"id": 2, "share": False, "group_ids": [7]},
            {"id": 3, "share": None, "group_ids": [7]},
        ],
    )
    existing_df = frame(
        "document_id bigint, partner_id bigint, role string", (5, 2, "view")
    )
    access.migrate_document_access(
        spark, source.replacing({"document_access": existing_df}), target
    )
    assert rows(read_target(target)["document_access"]) == [
        (5, 2, "view"),
        (6, 2, "edit"),
    ]


def test_managers_need_no_access_rows_even_without_a_system_group(spark):
    source = make_snapshot(
        folders=[{"id": 1, "read_group_ids": [7]}],
        partners=[
            {"id": 2, "share": False, "group_ids": [7, 8]},
            {"id": 3, "share": False, "group_ids": [7]},
        ],
        external_ids=[(1, "documents", "group_manager", "access_group", 8, None)],
    )
    assert rows(access.promote_document_admins(spark, source)) == []
    assert rows(access.migrate_document_access(spark, source), "partner_id") == [(3,)]


def test_missing_source_link_is_treated_as_empty(spark, target):
    source = make_snapshot(
        folders=[{"id": 1, "write_group_ids": [7], "read_group_ids": [8]}]
    )
    links.merge_link_tables(
        spark,
        source.replacing({"folders": source["folders"].drop("write_group_ids")}),
        target,
    )
    links.merge_link_tables(spark, source, target)
    assert [entry.totals for entry in Target(spark, target).entries] == [
        {"added": 0},
        {"added": 1},
    ]
    assert rows(read_target(target)["folder_read_groups"]) == [(1, 7), (1, 8)]


def test_only_duplicate_tag_names_are_rewritten(spark, target):
    models = ["tag", "tag", "facet"]
    source = make_snapshot(
        setup_records=[
            {"id": record_id, "model": model, "name": "x"}
            for record_id, model in enumerate(models)
        ]
    )
    links.dedupe_tag_names(spark, source, target)
    assert collect_ordered_by_id(read_target(target)["setup_records"], "name") == [
        "x",
        '{"en_US":"x (2)"}',
        "x",
    ]
