"""Load attachment contents from an external file store in which files are named by SHA-1 checksum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ifnull, substring_index

from rowferry.operators.joins import lookup


def load_attachment_contents(attachments: DataFrame, file_store: str) -> DataFrame:
    """Fill null `db_datas` values from the file named after the attachment's `checksum`, searching recursively.

    If the file is missing, the value stays null so that `audit_payloads` can report it.
    """
    files_df = attachments.sparkSession.read.load(
        file_store, format="binaryFile", recursiveFileLookup=True
    )
    contents_df = files_df.select(
        substring_index("path", "/", -1).alias("checksum"), "content"
    ).dropDuplicates(["checksum"])
    joined_df = lookup(attachments, contents_df, "checksum", where="db_datas IS NULL")
    return joined_df.withColumn("db_datas", ifnull("db_datas", "content")).drop(
        "content"
    )
