"""Types of nested dataset records and columns of the catalogue's projects table."""

from __future__ import annotations

from pyspark.sql import types as T

ASSET = T.StructType(
    [
        T.StructField("asset_url", T.StringType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("local_dir", T.StringType()),
        T.StructField("local_filename", T.StringType()),
        T.StructField("downloaded_at", T.TimestampType()),
        T.StructField("checksum_sha256", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("download_status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

PERSON = T.StructType([T.StructField("name", T.StringType()), T.StructField("role", T.StringType())])

PROJECT_COLUMNS = [
    "id", "query_string", "repository_id", "repository_url", "project_url", "version", "title",
    "description", "language", "doi", "upload_date", "download_date",
    "download_repository_folder", "download_project_folder", "download_version_folder",
    "download_method", "is_harvested", "harvested_from",
]
