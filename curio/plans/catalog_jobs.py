"""Report, cleaning and download-queue jobs over a catalogue folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.operators import cleaning, downloads, reports
from curio.sources.tables import Tables


# Reports -------------------------------------------------------------------

def catalog_status(spark: SparkSession, folder: str) -> DataFrame:
    """Projects, files and files per status."""
    t = Tables(spark, folder)
    return reports.catalog_status(t.catalog_projects, t.catalog_files)


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: empty, complete, partial, skipped and not-started projects."""
    t = Tables(spark, folder)
    return reports.completeness_report(t.catalog_projects, t.catalog_files)


def catalog_growth_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Projects and files catalogued per download month."""
    t = Tables(spark, folder)
    return reports.catalog_growth_by_month(t.catalog_projects, t.catalog_files)


def file_type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and projects per suffix."""
    return reports.file_type_census(Tables(spark, folder).catalog_files)


def approx_distinct_types_per_repository(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct suffixes and file names per repository."""
    t = Tables(spark, folder)
    return reports.approx_distinct_types_per_repository(t.catalog_projects, t.catalog_files)


# Download attempts ---------------------------------------------------------

def classify_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts classed as login-required or unresponsive."""
    out = downloads.classify_failures(Tables(spark, folder).fetch_outcomes)
    return out.select("attempt_id", "status", "retryable", "suppressed")


def host_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts ranked by the share of files whose last attempt failed."""
    out = downloads.host_failure_rates(Tables(spark, folder).fetch_outcomes)
    return out.orderBy(F.col("failure_rate").desc(), F.col("files").desc(), F.col("host").asc_nulls_last())


def retry_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose last attempt failed in a retryable way, with attempts left."""
    t = Tables(spark, folder)
    return downloads.retry_backlog(t.fetch_outcomes, t.catalog_files)


def fetch_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration quantiles of download attempts per host."""
    return downloads.fetch_duration_quantiles(Tables(spark, folder).fetch_outcomes)


def duplicate_files_by_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Stored files with identical content."""
    return downloads.duplicate_files_by_checksum(Tables(spark, folder).fetch_outcomes)


# Queue and policies --------------------------------------------------------

def apply_size_cap(spark: SparkSession, folder: str, max_dataset_size_gb: float = 1.0) -> DataFrame:
    """Files of projects above the size cap marked too large."""
    out = downloads.apply_size_cap(Tables(spark, folder).catalog_files, max_dataset_size_gb)
    return out.select(F.col("id").alias("file_id"), "project_total_bytes", "status", "error_message")


def restore_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue file's stored status, by URL first and then by name."""
    files = Tables(spark, folder).catalog_files
    out = downloads.restore_file_status(files, files)
    return out.select(F.col("id").alias("file_id"), "prior_status")


def apply_skip_policy(
    spark: SparkSession,
    folder: str,
    policy: str = "incremental",
    run_mode: str = "incremental",
    fresh_download: bool = False,
    retry_failed: bool = True,
    skip_hosts: tuple[str, ...] = ("archive.example.ac.uk",),
) -> DataFrame:
    """Fetch-or-skip decision per catalogue file under the chosen policy."""
    files = Tables(spark, folder).catalog_files
    restored = downloads.restore_file_status(files, files)
    out = downloads.apply_skip_policy(restored, policy, run_mode, fresh_download, retry_failed, skip_hosts)
    return out.select(F.col("id").alias("file_id"), "skip", "status")


def pending_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Projects with unfinished files, re-nested with their downloadable files."""
    t = Tables(spark, folder)
    out = downloads.pending_downloads(t.catalog_projects, t.catalog_files)
    return out.select("project_id", "repository_id", "files")


def union_work_queue(spark: SparkSession, folder: str, repository_id: int = 1) -> DataFrame:
    """This run's projects (one repository) followed by other pending projects."""
    t = Tables(spark, folder)
    projects = t.catalog_projects
    collected = projects.filter(F.col("repository_id") == repository_id).select(F.col("id").alias("project_id"))
    pending = downloads.pending_projects(projects, t.catalog_files).select(F.col("id").alias("project_id"))
    return downloads.union_work_queue(collected, pending).select("seq", "project_id", "origin")


def select_download_scope(
    spark: SparkSession, folder: str, download_all: bool = False, percentage: float = 25, exact_count: int | None = None
) -> DataFrame:
    """The prefix of the work queue this run fetches."""
    queue = union_work_queue(spark, folder)
    out = downloads.select_download_scope(queue, download_all, percentage, exact_count)
    return out.select("seq", "project_id", "selected")


def volume_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets, files and bytes that the pending downloads would touch."""
    t = Tables(spark, folder)
    return downloads.volume_summary(t.catalog_projects, t.catalog_files)


# Cleaning ------------------------------------------------------------------

def clean_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-text catalogue descriptions."""
    projects = Tables(spark, folder).catalog_projects
    return cleaning.clean_descriptions(projects).select(F.col("id").alias("project_id"), "description")


def canonicalize_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical DOIs, language codes and years of catalogue projects."""
    projects = Tables(spark, folder).catalog_projects
    return cleaning.canonicalize_metadata(projects).select(F.col("id").alias("project_id"), "doi", "language", "year")


def assign_storage_paths(spark: SparkSession, folder: str, root: str = "downloads") -> DataFrame:
    """Target directory and safe file name of every catalogue file."""
    t = Tables(spark, folder)
    cols = ["id", "title", "download_repository_folder", "download_project_folder", "download_version_folder"]
    projects = t.catalog_projects.select(*cols).withColumnRenamed("id", "project_id")
    files = t.catalog_files.select(F.col("id").alias("file_id"), "project_id", "file_name")
    out = cleaning.assign_storage_paths(files.join(projects, "project_id", "left"), root)
    return out.select("file_id", "local_dir", "local_filename")


