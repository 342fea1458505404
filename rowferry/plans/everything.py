"""The full upgrade plan: all jobs that modify data, in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.accounting import accounts, charts, reports
from rowferry.jobs.audits.areas import AREA_CHECKS
from rowferry.jobs.certificates import details, migration
from rowferry.jobs.certificates import links as certificate_links
from rowferry.jobs.documents import access, folders, links, requests
from rowferry.jobs.framework import Source, as_snapshot, open_target
from rowferry.jobs.messaging import revisions, threads
from rowferry.jobs.organization import companies, partners, templates
from rowferry.jobs.payroll import contracts, deductions, employees, payslips, structures
from rowferry.jobs.properties import conversion, policies, values
from rowferry.jobs.registry import entries, models, modules, purge, records
from rowferry.plans.runner import Plan, Relay, run_plan
from rowferry.plans.verification import DELETING_JOBS, verify_target

# These jobs read each module's `fate` and name lists, so they must run before renames and module merges.
RELEASE_LIST_JOBS = Relay(
    [
        reports.migrate_report_lines,
        structures.retire_pay_structures,
        records.cascade_delete_folders,
        modules.release_removed_module_records,
        entries.unregister_retired_records,
        revisions.link_revision_parents,
    ]
)
REGISTRY_NAME_JOBS = Relay(
    [
        entries.move_external_ids,
        entries.rename_external_ids,
        modules.apply_module_map,
        modules.reconcile_module_list,
        charts.quarantine_chart_ids,
    ]
)
# The tax category is derived from the legacy contract type, so this must not read `retire_pay_structures` output.
PARTNER_COLUMN_JOBS = Relay(
    [
        partners.migrate_partner_flags,
        partners.collapse_single_company,
        values.spread_ledger_numbers,
        partners.convert_pickup_radius,
        employees.split_tax_treatment,
    ]
)
PARTNER_LINK_JOBS = Relay(
    [
        access.promote_document_admins,
        partners.carry_extraction_state,
        certificate_links.link_partner_certificates,
        templates.promote_addenda_views,
        employees.move_contract_fields_to_employees,
    ]
)
CONTRACT_COLUMN_JOBS = Relay(
    [
        contracts.migrate_states_and_periods,
        contracts.rescale_contract_amounts,
        contracts.copy_amounts_by_policy,
        contracts.match_job_codes,
        values.collapse_property_to_column,
        contracts.plan_shift_ends,
    ]
)
# A signature request must reference its document's final contract.
DOCUMENT_COLUMN_JOBS = Relay(
    [
        links.collapse_to_preferred_tag,
        links.column_to_links,
        requests.repoint_to_first_contract,
        requests.migrate_sign_requests,
        threads.last_customer_message,
    ]
)
# Backfill the company first, since the tax number, tax report and deferred account all depend on it.
PAYSLIP_COLUMN_JOBS = Relay(
    [
        payslips.backfill_line_company,
        payslips.backfill_closed_tax_numbers,
        deductions.remap_deductions_by_code,
        reports.assign_tax_reports,
        accounts.assign_deferred_accounts,
        accounts.route_analytic_accounts,
    ]
)
# Deletions run first, so links and maps are built only for the remaining records.
CONFIGURATION_JOBS = Relay(
    [
        records.delete_obsolete_records,
        structures.keep_used_payroll_records,
        policies.migrate_service_policies,
        policies.unexplained_policy_links,
        conversion.convert_company_properties,
    ]
)
# The purge must run after all references are remapped, and may delete tax tags that then need reseeding. Models are
# renamed last because all other jobs use the legacy model names.
FINAL_REFERENCE_JOBS = Relay(
    [
        folders.remap_folder_references,
        threads.retarget_tax_activities,
        purge.purge_dropped_records,
        entries.clean_up_registry,
        reports.seed_tax_tags,
        threads.fill_company_from_attachments,
        models.rename_stored_models,
    ]
)

# This plan migrates posts to their social networks, so it omits the alternative job, `remove_retired_posts`.
FULL_PLAN: Plan = {
    "pre": [
        (RELEASE_LIST_JOBS, PARTNER_COLUMN_JOBS),
        (
            REGISTRY_NAME_JOBS,
            CONTRACT_COLUMN_JOBS,
            DOCUMENT_COLUMN_JOBS,
            links.dedupe_tag_names,
            links.merge_link_tables,
            threads.fan_out_social_posts,
        ),
    ],
    "post": [
        (
            Relay([records.load_missing_records, charts.load_chart_accounts]),
            Relay([folders.migrate_documents, access.migrate_document_access]),
            Relay(
                [templates.extract_feedback_templates, deductions.merge_deduction_types]
            ),
            migration.migrate_certificates,
            payslips.link_pension_accounts,
        ),
        (
            Relay(
                [companies.migrate_company_switches, companies.apply_global_settings]
            ),
            Relay(
                [details.migrate_certificate_files, details.derive_certificate_details]
            ),
            certificate_links.relink_certificates,
            PARTNER_LINK_JOBS,
            PAYSLIP_COLUMN_JOBS,
        ),
    ],
    "end": [CONFIGURATION_JOBS, FINAL_REFERENCE_JOBS],
}


def upgrade_everything(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run all jobs to build a complete new snapshot and return the ledger. Rerunning resumes an interrupted upgrade.

    Only row counts are stored for reports, except those that later audits need to identify intentional deletions.
    """
    snapshot = as_snapshot(spark, source)
    store = open_target(spark, source, target, "upgrade_everything")
    run_plan(FULL_PLAN, snapshot, store, keep_reports=DELETING_JOBS)
    store.complete(snapshot)
    return store.ledger().where("stage IS NOT NULL").drop("totals")


def verify_every_area(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run the full upgrade into `target` if not already done, then run the checks for each functional area."""
    target_path = open_target(spark, source, target, "verify_every_area").location.path
    upgrade_everything(spark, source, target_path)
    return verify_target(spark, source, target_path, AREA_CHECKS)
