"""Migration of old-schema catalogue tables to the current schema and vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.functions import vocabulary as V

def added_columns() -> dict:
    """Columns the current projects table has and old ones lack, with their fill values."""
    return {
        "version": F.lit(None).cast("string"),
        "download_version_folder": F.lit(None).cast("string"),
        "download_method": F.lit(None).cast("string"),
        "is_harvested": F.lit(0).cast("int"),
        "harvested_from": F.lit(None).cast("string"),
    }


# Old status and role values and their current forms.
LEGACY_SUCCESS = "SUCCESS"
LEGACY_ROLES = {"CREATOR": V.ROLE_AUTHOR, "CONTRIBUTOR": V.ROLE_OTHER}


def is_legacy(projects: DataFrame) -> bool:
    """Old-schema catalogues lack the version and harvest columns."""
    return any(c not in projects.columns for c in added_columns())


def migrate_projects(projects: DataFrame) -> DataFrame:
    """Add the missing current columns: null, except is_harvested 0."""
    missing = {name: value for name, value in added_columns().items() if name not in projects.columns}
    return projects.withColumns(missing) if missing else projects


def migrate_file_status(files: DataFrame, legacy: bool) -> DataFrame:
    """In an old catalogue SUCCESS becomes SUCCEEDED and every other status,
    null included, FAILED_SERVER_UNRESPONSIVE; current catalogues pass unchanged."""
    if not legacy:
        return files
    return files.withColumn(
        "status",
        F.when(F.col("status") == LEGACY_SUCCESS, F.lit(V.SUCCEEDED)).otherwise(F.lit(V.FAILED_SERVER_UNRESPONSIVE)),
    )


def migrate_roles(persons: DataFrame, legacy: bool) -> DataFrame:
    """Old roles to current ones: CREATOR to AUTHOR, CONTRIBUTOR to OTHER, others UNKNOWN."""
    if not legacy:
        return persons
    role = F.col("role")
    mapped = F.lit(V.ROLE_UNKNOWN)
    for old, new in LEGACY_ROLES.items():
        mapped = F.when(role == old, F.lit(new)).otherwise(mapped)
    return persons.withColumn("role", mapped)


def migrate_legacy_catalog(projects: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(projects, files) in the current schema and vocabulary."""
    legacy = is_legacy(projects)
    return migrate_projects(projects), migrate_file_status(files, legacy)
