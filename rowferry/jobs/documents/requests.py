"""Migrate signature requests and link documents to contracts."""

from __future__ import annotations

from rowferry.functions.ordering import archived_last
from rowferry.jobs.framework import job
from rowferry.operators.children import repoint_to_first_child
from rowferry.operators.columns import fill_references, recode_values
from rowferry.operators.findings import as_findings
from rowferry.sources.snapshot import Outcome, Snapshot


@job("doc_files", preview=True)
def migrate_sign_requests(db: Snapshot) -> Outcome:
    """Cancel refused signature requests and link each request to its contract by a generic reference.

    Signers can no longer ignore requests, so open requests that were ignored are reported and left open.
    """
    requests = recode_values(db["doc_files"], "sign_state", {"refused": "canceled"})
    requests = fill_references(
        requests,
        "reference_doc",
        "hr_contracts",
        "contract_id",
        where="sign_state IS NOT NULL",
    )
    report = requests.selectExpr(
        "id",
        "sign_state",
        "reference_doc",
        "(sign_ignored AND sign_state = 'sent') IS TRUE AS needs_review",
    )
    return Outcome(
        report,
        tables={"doc_files": requests},
        findings=as_findings(
            report.where("needs_review"), "doc_files", "ignored_signer"
        ),
    )


@job("doc_files", "hr_contracts", preview=True)
def repoint_to_first_contract(db: Snapshot) -> Outcome:
    """Link each document to its partner's first contract, and report documents whose partner has no contract."""
    files = repoint_to_first_child(
        db["doc_files"],
        "partner_id",
        db["hr_contracts"],
        "employee_id",
        [archived_last(), "id"],
        "contract_id",
    )
    files = recode_values(
        files, "outcome", {"no_parent": "no_partner", "no_child": "no_contract"}
    )
    unmatched = files.where("outcome = 'no_contract'")
    return Outcome(
        files.select("id", "contract_id", "outcome"),
        tables={"doc_files": files.drop("outcome")},
        findings=as_findings(
            unmatched,
            "doc_files",
            "partner_without_contract",
            "'partner ' || partner_id",
        ),
    )
