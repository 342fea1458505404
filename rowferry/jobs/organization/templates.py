"""Jobs that resolve translations and extract text from columns or views into separate records."""

from __future__ import annotations

from pyspark.sql.functions import col, expr

from rowferry.frames import union_all
from rowferry.functions.basics import case_when
from rowferry.functions.translations import (
    BASE_LANGUAGE,
    has_content,
    get_translated_text,
)
from rowferry.jobs.framework import job
from rowferry.jobs.tables import get_setup_records
from rowferry.operators.backfill import backfill_from_parent
from rowferry.operators.entities import extract_entity, promote_rows
from rowferry.operators.joins import lookup
from rowferry.sources.snapshot import Outcome, Snapshot


@job("companies", "setup_records")
def extract_feedback_templates(db: Snapshot) -> Outcome:
    """Extract company and department feedback text into `feedback_template` records, with all translations.

    A department without custom feedback inherits its company's template.
    """
    companies = db["companies"].selectExpr(
        "'company' AS owner_model",
        "id",
        "id AS company_id",
        "name",
        "true AS custom",
        "feedback AS body",
        "template_id",
    )
    departments = get_setup_records(db, "department").selectExpr(
        "'department'",
        "id",
        "company_id",
        "name",
        "enabled IS TRUE",
        "body",
        "category_id",
    )
    owners, templates = extract_entity(
        companies.union(departments),
        ["owner_model", "id"],
        "template_id",
        col("custom") & has_content("body"),
        db["setup_records"].select("id"),
    )
    company_owners = owners.where("owner_model = 'company'")
    owners = backfill_from_parent(
        owners,
        company_owners,
        "company_id",
        {"template_id": "template_id"},
        where="NOT custom",
        mark="inherited",
    )

    outcome = case_when(
        [
            ("created", "created"),
            ("inherited", "inherited"),
            ("template_id IS NOT NULL", "kept"),
        ],
        "none",
    )
    report = lookup(
        owners, templates.selectExpr("template_id", "body AS feedback"), "template_id"
    ).select(
        "owner_model",
        expr("id AS owner_id"),
        outcome.alias("outcome"),
        "template_id",
        "feedback",
    )
    department_owners = owners.where("owner_model = 'department'")
    setup_records = backfill_from_parent(
        db["setup_records"], department_owners, "id", {"category_id": "template_id"}
    )
    template_records = templates.selectExpr(
        "template_id AS id",
        "'feedback_template' AS model",
        "name",
        "company_id",
        "true AS active",
        "body",
    )
    tables = {
        "companies": backfill_from_parent(
            db["companies"], company_owners, "id", {"template_id": "template_id"}
        ),
        "setup_records": union_all([setup_records, template_records]),
    }
    return Outcome(report, tables)


@job("setup_records", "partners")
def promote_addenda_views(db: Snapshot) -> Outcome:
    """Copy invoice addenda views into the `addenda` table, and link the partners that use them."""
    views = (
        get_setup_records(db, "view")
        .where("enabled")
        .select(
            "id",
            get_translated_text("name", default="Addenda", any_language=False).alias(
                "name"
            ),
            get_translated_text("body", default="").alias("arch"),
        )
    )
    addenda, crosswalk = promote_rows(
        views, db.get("addenda"), db.get("addenda_crosswalk")
    )
    addenda_by_view = crosswalk.withColumnRenamed("source_id", "id")
    column_mapping = {"addenda_id": "target_id"}
    partners = backfill_from_parent(
        db["partners"], addenda_by_view, "addenda_view_id", column_mapping, sparse=True
    )

    promoted = crosswalk.toDF("view_id", "addenda_id").join(
        addenda.withColumnRenamed("id", "addenda_id"), "addenda_id"
    )
    report = promoted.join(
        partners.groupBy("addenda_id").count(), "addenda_id", "left"
    ).selectExpr(
        "view_id", "addenda_id", "name", "arch", "ifnull(count, 0) AS partner_count"
    )
    return Outcome(
        report,
        {"addenda": addenda, "addenda_crosswalk": crosswalk, "partners": partners},
    )


@job("setup_records", preview=True)
def resolve_translations(db: Snapshot, lang: str = BASE_LANGUAGE) -> Outcome:
    """Resolve setup record names and bodies, translated or plain, to a single language."""
    report = db["setup_records"].select(
        "id",
        get_translated_text("name", lang, "Unnamed").alias("name_text"),
        get_translated_text("body", lang, "", skip_empty=True).alias("body_text"),
    )
    return Outcome(report)
