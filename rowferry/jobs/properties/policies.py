"""Migrate service policies from per-company partner properties to policy-partner links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowferry.jobs.framework import job
from rowferry.jobs.tables import get_setup_records
from rowferry.operators.findings import as_findings
from rowferry.operators.joins import matching
from rowferry.operators.links import copy_pairs, explode_links, find_unmatched_links
from rowferry.operators.properties import properties_to_links, get_field_rows
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

LINKS = "policy_partners"
LINK_KEY_COLUMNS = ["policy_id", "partner_id"]


def _get_partner_policies(db: Snapshot) -> DataFrame:
    return get_field_rows(db["property_values"], "partners", "sla_policy")


def _merge_policy_links(db: Snapshot) -> DataFrame:
    """Merge existing links with those derived from partner properties, returning (policy_id, partner_id, added)."""
    policies = get_setup_records(db, "sla_policy")
    existing_links = (
        db[LINKS]
        if LINKS in db
        else explode_links(policies, "link_ids").toDF(*LINK_KEY_COLUMNS)
    )
    property_links = properties_to_links(
        _get_partner_policies(db), db["partners"], "sla_policy", policies
    )
    return copy_pairs(property_links.toDF(*LINK_KEY_COLUMNS), existing_links)


@job("property_values", "partners", "setup_records")
def migrate_service_policies(db: Snapshot) -> Outcome:
    """Populate `policy_partners` by linking each policy to the partners that use it in any company.

    Default policies cannot be represented as links, so they are reported instead.
    """
    links = materialize(_merge_policy_links(db))
    defaults = _get_partner_policies(db).where(
        "res_id IS NULL AND value_reference != ''"
    )
    return Outcome(
        links,
        tables={LINKS: links.drop("added")},
        findings=as_findings(
            defaults, "property_values", "default_policy_dropped", "value_reference"
        ),
    )


@job("doc_files", "property_values", "partners", "setup_records", preview=True)
def unexplained_policy_links(db: Snapshot) -> Outcome:
    """Report document-level policies that are not linked to the document's partner.

    Adding the link would apply the policy to all of the partner's documents, so these are left for manual review. For
    pairs with too many files to list in the report, `unexplained_policy_files` has one row per file.
    """
    file_policies = db["doc_files"].selectExpr(
        "explode(array_distinct(policy_ids)) AS policy_id",
        "partner_id",
        "id AS file_id",
    )
    unmatched_dfs = find_unmatched_links(
        file_policies.dropna(),
        _merge_policy_links(db).select(*LINK_KEY_COLUMNS),
        "file_id",
    )
    files, pairs = (
        matching(df, db["partners"], {"id": "partner_id"}) for df in unmatched_dfs
    )
    report = pairs.selectExpr(
        *LINK_KEY_COLUMNS, "count AS file_count", "ids AS file_ids"
    )
    return Outcome(report, {"unexplained_policy_files": files})
