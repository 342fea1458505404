"""Post-upgrade audits. Each compares the upgraded snapshot with its source snapshot, `origin`."""

from __future__ import annotations

import operator
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, get, lit

from rowferry.frames import run_concurrently, create_literal_df, union_all
from rowferry.functions.basics import case_when
from rowferry.jobs.certificates import migration
from rowferry.jobs.certificates.migration import (
    CERTIFICATES,
    KEYS,
    SOURCE_KEY_COLUMNS,
    SIGNING_MODEL,
    get_crosswalk_mappings,
)
from rowferry.jobs.documents import folders
from rowferry.jobs.documents.access import (
    ACCESS,
    derive_required_access,
    with_document_ids,
)
from rowferry.jobs.payroll.payslips import pension_accounts
from rowferry.jobs.tables import (
    SYSTEM_USER_ID,
    TABLE_MODELS,
    model_renames,
    get_record_keys,
)
from rowferry.operators.audits import compare_roles
from rowferry.operators.checks import summarize_checks
from rowferry.operators.columns import recode_values
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import flag_matches, lookup, matching, without
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

# Placeholder models for records referenced only by foreign keys. The brackets avoid collisions with stored model names.
_FOLDER = "'<folder>'"
_CERTIFICATE = "'<certificate>'"
_PENSION_ACCOUNT = "'<pension account>'"

# Relationships (edges) per table of the target schema, as SQL expressions for the referenced model and id.
EDGES = {
    "doc_files": {
        "document.folder": (_FOLDER, "folder_id"),
        "document.owner": ("'partners'", "owner_id"),
        "document.certificate": (_CERTIFICATE, "certificate_id"),
    },
    "companies": {"company.folder": (_FOLDER, "account_folder_id")},
    "payslip_lines": {
        "line.contract": ("'hr_contracts'", "contract_id"),
        "line.rule": ("'salary_rule'", "salary_rule_id"),
        "line.pension": (_PENSION_ACCOUNT, "pension_account_id"),
    },
    "messages": {"message.record": ("model", "res_id")},
    "external_ids": {"registry.record": ("model", "res_id")},
}

# To reduce shuffle size, references carry an index into this list instead of the table and edge names.
_NUMBERED_EDGES = [(table, edge) for table, edges in EDGES.items() for edge in edges]


def audit_edges(new: Snapshot) -> Outcome:
    """Count the references per edge that were `checked`, already dangling in the source, or newly `broken`.

    A reference is `inherited` if the same row had it in the source and the referenced record was missing there. It is
    reported as a finding only if a new record now uses that id.

    All references are joined to their records once. Only those whose record is missing, or whose id was dangling in
    the source, are then compared with the source row by row.
    """
    old = new.origin
    # The owner is the only document reference that is migrated unchanged; the others are rebuilt.
    owners = old["doc_files"].selectExpr(
        "'file' AS origin", "id AS origin_id", f"{folders.FILE_OWNER} AS owner_id"
    )
    owners = owners.union(
        old["folders"].selectExpr("'folder'", "id", str(SYSTEM_USER_ID))
    )
    documents = with_document_ids(owners, new[folders.CROSSWALK]).selectExpr(
        "document_id AS id", "owner_id", "NULL AS folder_id", "NULL AS certificate_id"
    )
    old_records = [
        get_record_keys(old),
        _select_record_keys(old["folders"], _FOLDER),
        _get_pension_record_keys(old),
    ]
    old_references = union_all(
        _extract_references(old.replacing({"doc_files": documents})).values()
    )
    old_dangling = materialize(
        without(old_references, union_all(old_records), ["model", "id"])
    )
    table_name, edge_name = (
        get(lit(list(names)), col("edge_no")) for names in zip(*_NUMBERED_EDGES)
    )
    old_dangling = old_dangling.where(table_name != "messages").union(
        old_dangling.where(table_name == "messages").distinct()
    )

    new_records = [
        get_record_keys(new, [model for model in TABLE_MODELS if model != "folders"]),
        _select_record_keys(new["doc_files"].where("origin = 'folder'"), _FOLDER),
        _select_record_keys(new[CERTIFICATES], _CERTIFICATE),
        _get_pension_record_keys(new),
    ]
    flagged_records = flag_matches(
        union_all(new_records), old_dangling, ["model", "id"], "dangled"
    )
    new_references = union_all(
        df.distinct() if table == "messages" else df
        for table, df in _extract_references(new).items()
    )
    joined_references = lookup(
        new_references, flagged_records, ["model", "id"], found="resolves"
    )
    # Valid references are only counted, so a single pass produces both the report and the findings.
    suspect_reference = expr(
        "IF(resolves AND NOT dangled, NULL, struct(row_id, model, id)) AS doubtful"
    )
    reference_counts = (
        joined_references.groupBy("edge_no", "resolves", suspect_reference)
        .count()
        .select("*", "doubtful.*")
    )

    classified = lookup(
        reference_counts,
        old_dangling,
        ["edge_no", "row_id", "model", "id"],
        found="inherited",
    )
    reasons = {
        "inherited AND resolves": "id_taken_by_new_record",
        "NOT (inherited OR resolves)": "broken_reference",
    }
    label_columns = {
        "table_name": table_name,
        "edge": edge_name,
        "reason": case_when(reasons.items()),
    }
    finding_struct = expr(
        "IF(reason IS NULL, NULL, struct(table_name, row_id, model, id)) AS listed"
    )
    grouped = classified.withColumns(label_columns).groupBy(
        "edge", "inherited", "reason", finding_struct
    )
    aggregated = materialize(grouped.agg(expr("sum(count) AS count")))

    counts = aggregated.groupBy("edge").agg(
        expr("sum(count) AS checked"),
        expr("sum(IF(inherited, count, 0)) AS inherited"),
        expr("sum(IF(reason = 'broken_reference', count, 0)) AS broken"),
    )
    report = add_check_results(
        counts, (edge for edges in EDGES.values() for edge in edges), "broken"
    )
    violations = aggregated.where("reason IS NOT NULL").select(
        "edge", "reason", "listed.*"
    )
    detail = "edge || ': ' || model || ' ' || id"
    findings = as_findings(
        violations, col("table_name"), col("reason"), detail, key="row_id"
    )
    return Outcome(report, findings=findings, totals=summarize_checks(report))


def audit_access(new: Snapshot) -> Outcome:
    """Check that the document for each source folder and file has the (partner, role) pairs its source grants require.

    Access rows for a missing document grant no access, so its expected pairs count as lost.
    """
    old = new.origin
    document_key = ["origin", "origin_id"]
    source_documents = old["folders"].selectExpr(
        "'folder' AS origin", "id AS origin_id"
    )
    source_documents = source_documents.union(
        old["doc_files"].selectExpr("'file'", "id")
    )
    migrated_documents = matching(
        with_document_ids(source_documents, new[folders.CROSSWALK]),
        new["doc_files"],
        {"id": "document_id"},
    )
    role_comparison = compare_roles(
        derive_required_access(old),
        lookup(new[ACCESS], migrated_documents, "document_id"),
        [*document_key, "partner_id"],
    )

    finding_struct = expr(
        "IF(difference IS NULL, NULL, struct(partner_id, demanded, stored)) AS listed"
    )
    aggregated = materialize(
        role_comparison.groupBy(*document_key, "difference", finding_struct).agg(
            expr("count(demanded) AS expected"), expr("sum(size(stored)) AS actual")
        )
    )
    diff_types = ["lost", "extra", "changed"]
    counts = aggregated.groupBy(*document_key).agg(
        *(F.sum(column).alias(column) for column in ("expected", "actual")),
        *(
            count_if(col("difference") == diff_type).alias(diff_type)
            for diff_type in diff_types
        ),
    )
    report = lookup(source_documents, counts, document_key).fillna(
        0, ["expected", "actual", *diff_types]
    )
    report = report.withColumn("passed", expr("lost + extra + changed = 0"))

    mismatches = aggregated.where("difference IS NOT NULL").select(
        *document_key, "difference", "listed.*"
    )
    table_name = expr(
        f"CASE origin WHEN 'folder' THEN 'folders' WHEN 'file' THEN 'doc_files' ELSE '{ACCESS}' END"
    )
    detail = """format_string('partner %s: demanded %s, stored %s',
        partner_id, ifnull(demanded, 'nothing'), IF(size(stored) = 0, 'nothing', array_join(stored, ' and ')))"""
    findings = as_findings(
        mismatches, table_name, expr("'access_' || difference"), detail, key="origin_id"
    )
    check_results = report.select("passed").union(
        mismatches.where("origin IS NULL").selectExpr("false")
    )
    totals = summarize_checks(
        check_results.selectExpr("IF(passed, 'PASS', 'FAIL') AS result")
    )
    return Outcome(report, findings=findings, totals=totals)


def audit_certificates(new: Snapshot) -> Outcome:
    """Validate the certificate crosswalk. A certificate or key is live if it exists and has non-empty content.

    `live_target`: every mapping references a live record.
    `source_mapped`: every source certificate, even an invalid one, maps to a live certificate.
    `key_linked`: if the source had a key, the migrated certificate references the live key mapped from that source.
    `document_link`: every signed document references the live certificate mapped from its source certificate.
    """
    old = new.origin

    def load_live_records() -> DataFrame:
        target_dfs = (
            new[table].withColumn("target_model", lit(table))
            for table in (CERTIFICATES, KEYS)
        )
        live_records = union_all(target_dfs).where("octet_length(content) > 0")
        return materialize(
            live_records.selectExpr("target_model", "id AS target_id", "private_key_id")
        )

    def load_signing_sources() -> DataFrame:
        sources_with_certificate = migration.get_signing_sources(old, {}).where(
            "sign_cert IS NOT NULL"
        )
        return materialize(
            sources_with_certificate.selectExpr(
                *SOURCE_KEY_COLUMNS, "sign_key IS NOT NULL AS has_key"
            )
        )

    live_records, sources = run_concurrently(
        new.spark, operator.call, [load_live_records, load_signing_sources]
    )
    certificates, keys = (
        get_crosswalk_mappings(new, table).join(
            live_records.where(col("target_model") == table).drop("target_model"),
            "target_id",
        )
        for table in (CERTIFICATES, KEYS)
    )
    mappings = lookup(
        migration.load_crosswalk(new),
        live_records,
        ["target_model", "target_id"],
        found="live",
    )
    sources = lookup(
        lookup(sources, certificates, SOURCE_KEY_COLUMNS),
        keys.selectExpr(*SOURCE_KEY_COLUMNS, "target_id AS key_id"),
        SOURCE_KEY_COLUMNS,
    )

    signed_documents = (
        old["doc_files"]
        .where("certificate_id IS NOT NULL")
        .selectExpr("id", "certificate_id AS old_id")
    )
    signed_documents = lookup(
        signed_documents, new["doc_files"].select("id", "certificate_id"), "id"
    )
    signing_crosswalk = certificates.where(col("source_model") == SIGNING_MODEL).select(
        "source_id", "target_id"
    )
    signed_documents = lookup(
        signed_documents, signing_crosswalk, {"source_id": "old_id"}
    )
    rules = {
        "live_target": mappings.select(*SOURCE_KEY_COLUMNS, "live"),
        "source_mapped": sources.selectExpr(
            *SOURCE_KEY_COLUMNS, "target_id IS NOT NULL"
        ),
        "key_linked": sources.where("has_key").selectExpr(
            *SOURCE_KEY_COLUMNS, "private_key_id = key_id"
        ),
        "document_link": signed_documents.selectExpr(
            "'doc_files'", "id", "certificate_id = target_id"
        ),
    }
    rule_dfs = (
        df.toDF("table_name", "id", "holds").withColumn("code", lit(code))
        for code, df in rules.items()
    )
    row_results = materialize(union_all(rule_dfs))
    is_failure = expr("holds IS NOT TRUE")
    counts = row_results.groupBy("code").agg(
        count("*").alias("checked"), count_if(is_failure).alias("failed")
    )
    report = add_check_results(counts, rules, "failed")
    findings = as_findings(
        row_results.where(is_failure), col("table_name"), expr("code || '_failed'")
    )
    return Outcome(report, findings=findings, totals=summarize_checks(report))


def _select_record_keys(df: DataFrame, model_expr: str) -> DataFrame:
    return df.selectExpr(f"{model_expr} AS model", "id")


def _get_pension_record_keys(db: Snapshot) -> DataFrame:
    return _select_record_keys(pension_accounts(db), _PENSION_ACCOUNT).distinct()


def _extract_references(db: Snapshot) -> dict[str, DataFrame]:
    """Extract non-null references as (row_id, edge_no, model, id) in one scan per table. Messages may be duplicated."""
    original_model_names = {new: old for old, new in model_renames(db).items()}
    references_by_table = {}
    for table, edges in EDGES.items():
        stack_args = ", ".join(
            f"{_NUMBERED_EDGES.index((table, edge))}, {model_expr}, bigint({id_expr})"
            for edge, (model_expr, id_expr) in edges.items()
        )
        unpivoted = db[table].selectExpr(
            "id AS row_id",
            f"stack({len(edges)}, {stack_args}) AS (edge_no, model, target)",
        )
        references = unpivoted.withColumnRenamed("target", "id").dropna(
            subset=["model", "id"]
        )
        references_by_table[table] = (
            recode_values(references, "model", original_model_names)
            if original_model_names
            else references
        )
    return references_by_table


def add_check_results(
    counts: DataFrame, check_names: Iterable[str], failure_column: str
) -> DataFrame:
    """Return one result row per check name, joined on the first column of `counts`.

    A check passes only if it covered at least one row and had no failures.
    """
    join_key = counts.columns[0]
    declared_checks = create_literal_df(
        counts.sparkSession,
        ({join_key: name} for name in check_names),
        f"{join_key} string",
    )
    result_expr = f"IF(checked > 0 AND {failure_column} = 0, 'PASS', 'FAIL') AS result"
    return (
        declared_checks.join(counts, join_key, "left")
        .fillna(0)
        .selectExpr("*", result_expr)
    )
