"""Migrate signing certificates from legacy records to the new schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.certificates.migration import (
    PASSTHROUGH_COLUMNS,
    CERTIFICATES,
    KEYS,
    SOURCE_KEY_COLUMNS,
    get_crosswalk_mappings,
    migrate_certificates,
)
from rowferry.jobs.framework import Source, open_target
from rowferry.sources.target import Target


def upgrade_certificates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    carried: Mapping[str, Sequence[str]] = PASSTHROUGH_COLUMNS,
) -> DataFrame:
    """Write each certificate and its selected key to the target, link them, and report what was stored.

    `carried` maps each source table to the extra columns passed through to its certificates. The result has one row
    per legacy record with a stored certificate or key. Content is reported as a hash, and passwords are excluded.
    """
    target_path = open_target(
        spark, source, target, "upgrade_certificates"
    ).location.path
    migrate_certificates(spark, source, target_path, carried=carried)

    target_db = Target(spark, target_path).tables()
    passthrough_columns = list(
        dict.fromkeys(name for names in carried.values() for name in names)
    )

    def read_migrated_records(table: str, prefix: str, *columns: str) -> DataFrame:
        common_columns = [
            f"company_id AS {prefix}_company",
            f"name AS {prefix}_name",
            f"sha1(content) AS {prefix}_sha1",
        ]
        records_df = target_db[table].selectExpr(
            "id AS target_id", *common_columns, *columns
        )
        return (
            get_crosswalk_mappings(target_db, table)
            .join(records_df, "target_id")
            .drop("target_id")
        )

    certificates_df = read_migrated_records(
        CERTIFICATES, "cert", "private_key_id", *passthrough_columns
    )
    keys_df = read_migrated_records(
        KEYS, "key", "id AS key_id", "password IS NOT NULL AS keeps_password"
    )
    return certificates_df.join(keys_df, SOURCE_KEY_COLUMNS, "full").selectExpr(
        *SOURCE_KEY_COLUMNS,
        "IF(cert_name IS NULL, key_company, cert_company) AS company_id",
        "cert_name",
        "cert_sha1",
        *passthrough_columns,
        "key_name",
        "key_sha1",
        "keeps_password",
        "(private_key_id = key_id) IS TRUE AS linked",
    )
