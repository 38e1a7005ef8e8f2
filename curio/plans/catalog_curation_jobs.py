"""Curation jobs over a catalogue folder (projects and files tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.functions import vocabulary as V
from curio.operators import catalog_curation as cc
from curio.session import run_dir
from curio.sources.tables import Tables


def classify_qda_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue file with its suffix and asset class."""
    files = Tables(spark, folder).catalog_files
    return cc.classify_files(files).select(F.col("id").alias("file_id"), "suffix", "asset_type")


def blocklist_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """Projects kept by the default suffix blocklist (analysis files bypass it)."""
    t = Tables(spark, folder)
    prof = cc.with_profile(t.catalog_projects, t.catalog_files)
    return prof.filter(cc.keep_blocklist()).select(F.col("id").alias("project_id"))


def filter_by_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """Projects with at least one analysis-data file, with their file counts."""
    t = Tables(spark, folder)
    prof = cc.with_profile(t.catalog_projects, t.catalog_files, categories=(V.ANALYSIS_DATA,))
    return prof.filter(cc.keep_extensions()).select(
        F.col("id").alias("project_id"), F.col("n_files").alias("file_count")
    )


def extension_ratio_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Projects whose share of analysis and primary files reaches one half."""
    t = Tables(spark, folder)
    prof = cc.with_profile(t.catalog_projects, t.catalog_files)
    return prof.filter(cc.keep_ratio(0.5)).select(
        F.col("id").alias("project_id"), cc.ratio_column().alias("ratio")
    )


def validate_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Projects with a title and at least one file, every file with a URL."""
    t = Tables(spark, folder)
    prof = cc.with_profile(t.catalog_projects, t.catalog_files)
    return prof.filter(cc.keep_required()).select(F.col("id").alias("project_id"))


def curate(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Pre-load curation of every project; writes kept and rejected projects.

    Returns one row per project with the first rejecting step (null = kept),
    read back from the written table.
    """
    t = Tables(spark, folder)
    out = out_dir or run_dir(spark, "curate")
    curated = cc.curate_catalog(t.catalog_projects, t.catalog_files)
    cols = [c for c in t.catalog_projects.columns] + ["dropped_by"]
    # One write, so that the plan runs once: `kept=true` and `kept=false` are a folder each.
    judged = curated.select(*cols, F.col("dropped_by").isNull().alias("kept"))
    judged.write.mode("overwrite").partitionBy("kept").parquet(f"{out}/projects")
    return spark.read.parquet(f"{out}/projects").select(F.col("id").alias("project_id"), "dropped_by")


def limit_datasets(spark: SparkSession, folder: str, max_items: int = 1000) -> DataFrame:
    """The first max_items projects, by id, that survive pre-load curation."""
    t = Tables(spark, folder)
    curated = cc.curate_catalog(t.catalog_projects, t.catalog_files)
    return cc.limit_survivors(curated, max_items).select(F.col("id").alias("project_id"))


def deduplicate_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue files minus later repeats of a URL within the same project."""
    files = Tables(spark, folder).catalog_files
    return cc.deduplicate_files(files).select(F.col("id").alias("file_id"), "project_id", "asset_url")


def infer_filetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue file with a coarse type where it had none."""
    files = Tables(spark, folder).catalog_files
    return cc.infer_file_types(files).select(F.col("id").alias("file_id"), "file_type")


def slugify_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """A URL-safe slug for every catalogue project."""
    projects = Tables(spark, folder).catalog_projects
    return cc.project_slugs(projects).select(F.col("id").alias("project_id"), "dataset_slug")


def curation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Which projects survive pre-load curation, which step rejects the others,
    and how many projects, files and bytes that is per repository."""
    t = Tables(spark, folder)
    curated = cc.curate_catalog(t.catalog_projects, t.catalog_files)
    sizes = t.catalog_files.groupBy("project_id").agg(
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes")
    ).withColumnRenamed("project_id", "id")
    per = curated.select("id", "repository_id", "dropped_by", "n_files").join(sizes, "id", "left")
    return per.groupBy("repository_id", F.coalesce("dropped_by", F.lit("kept")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("n_files").cast("bigint").alias("files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def near_duplicate_titles(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of projects whose title word pairs have Jaccard similarity >= threshold."""
    from curio.operators.similarity import jaccard_pairs, title_tokens

    projects = Tables(spark, folder).catalog_projects.filter(F.col("title").isNotNull())
    items = projects.select("id", title_tokens(F.col("title")).alias("tokens"))
    return jaccard_pairs(items, "id", "tokens", threshold)
