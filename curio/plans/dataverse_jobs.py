"""Jobs for the dataverse and QDR sources: file listings, harvest detection
and consortium bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.operators import dataverse
from curio.sources import landed
from curio.sources.tables import Tables

HOME_HOST = "dataverse.example.edu"
CLASSIC_HOST = "www.icpsr.example.edu"
OPEN_HOST = "www.openicpsr.example.org"

_ASSET4 = "array<struct<asset_url:string,local_filename:string,size_bytes:bigint,file_type:string>>"


def _assets4(col: str):
    return F.transform(
        F.col(col),
        lambda a: F.struct(a["asset_url"].alias("asset_url"), a["local_filename"].alias("local_filename"),
                           a["size_bytes"].alias("size_bytes"), a["file_type"].alias("file_type")),
    ).cast(_ASSET4)


def attach_file_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Dataverse records with their files and licence from the landed detail lookups."""
    t = Tables(spark, folder)
    out = dataverse.attach_file_listings(landed.read_dataverse_records(t.api_pages), t.detail_pages)
    return out.select("page_id", "position", "source_dataset_id", "license", _assets4("files").alias("assets"))


def detect_harvested(spark: SparkSession, folder: str) -> DataFrame:
    """Dataverse records marked harvested when their landing page is on another host."""
    t = Tables(spark, folder)
    out = dataverse.detect_harvested(landed.read_dataverse_records(t.api_pages), t.redirects, HOME_HOST)
    return out.select("page_id", "position", "source_dataset_id", "is_harvested", "harvested_from")


def enriched_dataverse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Dataverse records with files, licence, harvest marks and consortium bundles."""
    t = Tables(spark, folder)
    recs = landed.read_dataverse_records(t.api_pages)
    recs = dataverse.attach_file_listings(recs, t.detail_pages)
    recs = dataverse.detect_harvested(recs, t.redirects, HOME_HOST)
    return dataverse.derive_bundle_assets(recs, CLASSIC_HOST, OPEN_HOST)


def derive_bundle_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The bundle asset of every harvested, file-less record from a consortium host."""
    recs = enriched_dataverse_records(spark, folder)
    bundles = recs.select(
        "page_id", "position", "source_dataset_id", "harvested_from", "landing_url",
        F.explode(F.filter("files", lambda a: a["asset_type"] == "zip_bundle")).alias("a"),
    )
    return bundles.select(
        "page_id", "position", "source_dataset_id", "harvested_from", "landing_url",
        F.col("a.asset_url").alias("asset_url"), F.col("a.local_filename").alias("local_filename"),
        F.col("a.download_status").alias("download_status"),
    )
