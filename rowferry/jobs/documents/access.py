"""Migrate document access from group grants on folders to user grants on individual documents."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rowferry.frames import run_concurrently
from rowferry.functions.collections import contains_id
from rowferry.jobs.documents.folders import (
    CROSSWALK,
    FILE_OWNER,
    folder_crosswalk,
    get_legacy_files,
)
from rowferry.jobs.framework import job
from rowferry.jobs.tables import SYSTEM_USER_ID
from rowferry.operators.access import expand_group_access, promote_members
from rowferry.operators.joins import insert_missing, lookup
from rowferry.operators.links import explode_links
from rowferry.operators.registry import lookup_record_ids
from rowferry.sources.scratch import materialize
from rowferry.sources.snapshot import Outcome, Snapshot

ACCESS = "document_access"

MANAGER_GROUP = "documents.group_manager"
SYSTEM_GROUP = "documents.group_system"
TEMPLATE_USER = "base.default_user"


def _is_admin_eligible(template_user_id: Column) -> Column:
    """Match internal users except the template user, since new users are copied from it and would all become admins."""
    return expr("share IS NOT TRUE") & ~col("id").eqNullSafe(template_user_id)


@job("partners", "external_ids", preview=True)
def promote_document_admins(db: Snapshot) -> Outcome:
    """Add the internal document managers to the new system group, so that they keep full access."""
    manager_group, system_group, template_user = lookup_record_ids(
        db.origin["external_ids"], MANAGER_GROUP, SYSTEM_GROUP, TEMPLATE_USER
    )
    partners = promote_members(
        db["partners"],
        "group_ids",
        manager_group,
        system_group,
        _is_admin_eligible(template_user),
        mark="added",
    )
    members = partners.where(contains_id("group_ids", system_group))
    report = members.select(
        expr("id AS partner_id"), system_group.alias("group_id"), "added"
    )
    return Outcome(report, {"partners": partners.drop("added")})


def _get_non_admin_members(db: Snapshot) -> DataFrame:
    """Return (person_id, group_id) for internal users, excluding existing admins and those due to be promoted."""
    manager_group, system_group, template_user = lookup_record_ids(
        db["external_ids"], MANAGER_GROUP, SYSTEM_GROUP, TEMPLATE_USER
    )
    is_admin = contains_id("group_ids", system_group) | (
        contains_id("group_ids", manager_group) & _is_admin_eligible(template_user)
    )
    return explode_links(
        db["partners"].where(~col("share") & ~is_admin), "group_ids"
    ).toDF("person_id", "group_id")


def _explode_group_grants(
    folders: DataFrame, groups_column: str, can_edit: bool, owner_only_column: str
) -> DataFrame:
    return folders.selectExpr(
        "id AS container_id",
        f"explode(array_distinct({groups_column})) AS group_id",
        f"{can_edit} AS can_edit",
        f"{owner_only_column} IS NOT TRUE AS reaches_items",
    )


def derive_required_access(db: Snapshot) -> DataFrame:
    """Expand the group grants on legacy folders into (origin, origin_id, partner_id, role) rows."""
    folders = db["folders"]
    grants = _explode_group_grants(
        folders, "write_group_ids", True, "user_specific_write"
    ).union(_explode_group_grants(folders, "read_group_ids", False, "user_specific"))
    files = get_legacy_files(db).selectExpr(
        "id AS item_id", "folder_id AS container_id", f"{FILE_OWNER} AS owner_id"
    )
    folder_access, file_access = expand_group_access(
        grants, _get_non_admin_members(db), files, SYSTEM_USER_ID
    )
    grant_columns = ["person_id AS partner_id", "role"]
    return folder_access.selectExpr(
        "'folder' AS origin", "container_id AS origin_id", *grant_columns
    ).union(file_access.selectExpr("'file'", "item_id", *grant_columns))


def with_document_ids(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add the post-merge `document_id` for each (origin, origin_id). Only folders need the crosswalk."""
    mapped = lookup(
        df, crosswalk, {"source_id": "origin_id"}, where="origin = 'folder'"
    )
    return mapped.selectExpr(
        *df.columns, "IF(origin = 'folder', target_id, origin_id) AS document_id"
    )


@job("folders", "doc_files", "partners", "external_ids")
def migrate_document_access(db: Snapshot) -> Outcome:
    """Expand the group grants on legacy folders into one `document_access` row per document and user.

    External users are excluded, and administrators and owners need no explicit grant. Existing rows are unchanged.
    """
    tasks = [
        lambda: materialize(derive_required_access(db.origin)),
        lambda: folder_crosswalk(db),
    ]
    report, crosswalk = run_concurrently(db.spark, operator.call, tasks)
    grants = with_document_ids(report, crosswalk).select(
        "document_id", "partner_id", "role"
    )
    access = insert_missing(db.get(ACCESS), grants, ["document_id", "partner_id"])
    return Outcome(
        report, {ACCESS: access} | ({} if CROSSWALK in db else {CROSSWALK: crosswalk})
    )
