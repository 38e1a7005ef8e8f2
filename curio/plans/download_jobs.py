"""The download phase and checks of what it left in the catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.functions import vocabulary as V
from curio.functions.paths import asset_class, asset_suffix, suffix_of
from curio.operators import archives, cleaning, dataverse, downloads, fetching, merges
from curio.session import run_dir
from curio.sources import landed
from curio.sources.tables import Tables

RESULT = ["file_id", "project_id", "status", "attempts", "size_bytes", "checksum_sha256", "error_message"]


def placed_queue(files: DataFrame, projects: DataFrame) -> DataFrame:
    """Files with the directory and name under which they will be stored."""
    folders = projects.select(
        F.col("id").alias("project_id"), "title", "download_repository_folder", "download_project_folder",
        "download_version_folder",
    )
    named = cleaning.assign_storage_paths(files.join(folders, "project_id", "left"), root="")
    return named.drop("title", *(c for c in folders.columns if c.startswith("download_")))


def fetch_assets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Download every unfinished file that has a URL, from the hosts' recorded answers.

    Files go to `files` under the output folder. Returns a row per requested file with
    status, requests made, size, checksum and error."""
    t = Tables(spark, folder)
    out = out_dir or run_dir(spark, "fetch_assets")
    unfinished = F.coalesce(F.col("asset_url") != "", F.lit(False)) & ~F.coalesce(
        F.col("status") == V.SUCCEEDED, F.lit(False)
    )
    queue = placed_queue(t.catalog_files.filter(unfinished).withColumnRenamed("id", "file_id"), t.catalog_projects)
    fetched = fetching.fetch_assets(queue, t.host_responses, f"{out}/files")
    fetched.write.mode("overwrite").parquet(f"{out}/fetched")
    return spark.read.parquet(f"{out}/fetched").select(*RESULT)


def download_phase(
    projects: DataFrame,
    files: DataFrame,
    answers: DataFrame,
    out: str,
    percentage: float = 100,
    exact_count: int | None = None,
    max_dataset_size_gb: float | None = 1.0,
    policy: str = "incremental",
) -> DataFrame:
    """Queue, scope, size cap, skip policy, fetch, unpack, store.

    Writes the requested files' results to `fetched`, the archives' members to
    `members` and the new files table to `files_table`, which a next run takes as its
    `files`. Returns the results; files that the cap or the policy leaves out aren't
    requested, those over the cap are marked in the table."""
    spark = projects.sparkSession
    # Only ids are queued: a wide project's files are never gathered into one row.
    pending = downloads.pending_projects(projects, files).select(F.col("id").alias("project_id"))
    queue = downloads.union_work_queue(pending.limit(0), pending)
    scope = downloads.select_download_scope(queue, percentage == 100, percentage, exact_count)
    scoped = files.join(scope.filter("selected").select("project_id"), "project_id", "left_semi")

    capped = downloads.apply_size_cap(scoped, max_dataset_size_gb).withColumn(
        "over_cap",
        F.lit(False) if max_dataset_size_gb is None
        else F.col("project_total_bytes") > int(max_dataset_size_gb * 1024**3),
    )
    restored = downloads.restore_file_status(capped, files)
    judged = downloads.apply_skip_policy(restored, policy, retry_failed=True)
    judged.write.mode("overwrite").parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")

    has_url = F.coalesce(F.col("asset_url") != "", F.lit(False))
    wanted = judged.filter(has_url & ~F.col("skip") & ~F.col("over_cap"))
    wanted = wanted.select(F.col("id").alias("file_id"), "project_id", "file_name", "asset_url")
    # Written once: fetching reads the queue several times.
    placed_queue(wanted, projects).write.mode("overwrite").parquet(f"{out}/queue")
    queued = spark.read.parquet(f"{out}/queue")
    fetching.fetch_assets(queued, answers, f"{out}/files").write.mode("overwrite").parquet(f"{out}/fetched")
    fetched = spark.read.parquet(f"{out}/fetched")

    done = fetched.select(F.col("file_id").alias("id"), "project_id", "file_name", "status")
    expanded = archives.expand_archives(fetching.archive_listings(fetched), done)
    expanded.write.mode("overwrite").parquet(f"{out}/members")
    expanded = spark.read.parquet(f"{out}/members")
    fetching.unpack_archives(fetched, expanded).write.mode("overwrite").parquet(f"{out}/unpacked")

    def written(rows: DataFrame, file_id: str, rank: int) -> DataFrame:
        return rows.select(
            F.col(file_id).alias("id"), "project_id", "file_name", F.lit(None).cast("string").alias("file_type"),
            *merges.FILE_FIELDS, merges.write_order(rank, None, F.col(file_id)).alias("_order"),
        )

    writes = (
        merges.current_file_writes(files)
        .unionByName(written(judged.filter("over_cap"), "id", 1))
        .unionByName(written(fetched, "file_id", 1))
        .unionByName(merges.with_file_ids(merges.member_file_writes(expanded), files))
    )
    merges.fold_file_writes(writes).write.mode("overwrite").parquet(f"{out}/files_table")
    return fetched


def download_queued_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole download phase over the catalogue, with the hosts' recorded answers."""
    from curio.plans.pipelines import write_manifest

    started = dt.datetime.now(dt.timezone.utc)
    t = Tables(spark, folder)
    out = out_dir or run_dir(spark, "download_queued_files")
    fetched = download_phase(t.catalog_projects, t.catalog_files, t.host_responses, out)
    downloaded, failed = fetched.agg(
        F.count_if(F.col("status") == V.SUCCEEDED), F.count_if(F.col("status") != V.SUCCEEDED)
    ).first()
    left_out = spark.read.parquet(f"{out}/judged").filter("skip or over_cap").count()
    counts = {"extracted": 0, "transformed": 0, "loaded": 0, "downloaded": downloaded, "failed": failed, "skipped": left_out}
    write_manifest(spark, out, "download_queued_files", counts, started)
    return fetched.select(*RESULT)


def reconcile_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose catalogue status or size disagrees with the recorded attempts."""
    t = Tables(spark, folder)
    return downloads.reconcile_downloads(t.catalog_files, t.fetch_outcomes)


def import_ready_projects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Projects with a downloaded analysis file, loose or inside an archive.

    The files at hand of these projects are written to `files_at_hand`."""
    t = Tables(spark, folder)
    out = out_dir or run_dir(spark, "import_ready_projects")
    members = archives.expand_archives(t.archive_members, t.catalog_files).select(
        "project_id", "archive_file_id", F.col("relative_path").alias("name"), "size_bytes",
        asset_class(suffix_of(F.col("relative_path"))).alias("asset_type"),
    )
    replaced = members.select(F.col("archive_file_id").alias("id"))
    loose = t.catalog_files.filter(F.col("status") == V.SUCCEEDED).join(replaced, "id", "left_anti").select(
        "project_id", F.lit(None).cast("long").alias("archive_file_id"), F.col("file_name").alias("name"), "size_bytes",
        asset_class(asset_suffix(F.col("file_name"), F.col("asset_url"))).alias("asset_type"),
    )
    # Written once; the projects are judged on the stored rows.
    loose.unionByName(members).write.mode("overwrite").parquet(f"{out}/downloaded")
    at_hand = spark.read.parquet(f"{out}/downloaded")

    def of(kind: str):
        return F.col("asset_type") == kind

    ready = at_hand.groupBy("project_id").agg(
        F.count_if(of(V.ANALYSIS_DATA)).alias("analysis_files"),
        F.count_if(of(V.PRIMARY_DATA)).alias("primary_files"),
        F.count_if(of(V.ADDITIONAL_DATA)).alias("additional_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes"),
        (F.count_if(of(V.ANALYSIS_DATA) & F.col("archive_file_id").isNull()) == 0).alias("only_in_archives"),
    ).filter("analysis_files > 0")
    missing = t.catalog_files.filter(~F.coalesce(F.col("status") == V.SUCCEEDED, F.lit(False)))
    missing = missing.groupBy("project_id").agg(F.count("*").alias("missing_files"))
    projects = t.catalog_projects.select(F.col("id").alias("project_id"), "title")
    found = projects.join(ready, "project_id").join(missing, "project_id", "left")
    found = found.withColumn("missing_files", F.coalesce("missing_files", F.lit(0)))
    found.write.mode("overwrite").parquet(f"{out}/projects")
    found = spark.read.parquet(f"{out}/projects")
    at_hand.join(found.select("project_id"), "project_id", "left_semi").write.mode("overwrite").parquet(
        f"{out}/files_at_hand"
    )
    return found


def latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """(project_url, persons, keywords, license) from the page fetched last of all
    zenodo, dataverse and QDR pages that show the project."""
    t = Tables(spark, folder)
    found = [
        landed.read_zenodo_records(t.api_pages),
        dataverse.attach_file_listings(landed.read_dataverse_records(t.api_pages), t.detail_pages),
        dataverse.attach_file_listings(landed.read_qdr_records(t.api_pages), t.detail_pages, dialect="qdr"),
    ]
    columns = ["source_url", "page_id", "position", "persons", "keywords", "license"]
    rows = found[0].select(columns).unionByName(found[1].select(columns)).unionByName(found[2].select(columns))
    rows = rows.join(t.api_pages.select("page_id", "fetched_at"), "page_id")
    last = F.max_by(F.struct("persons", "keywords", "license"), F.struct("fetched_at", "page_id", "position"))
    return rows.groupBy(F.col("source_url").alias("project_url")).agg(last.alias("r")).select("project_url", "r.*")


def archive_import_package(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A document for every import-ready project: its files at hand, people, keywords and
    licence. Written as JSON, a line for each project, under `documents`."""
    out = out_dir or run_dir(spark, "archive_import_package")
    ready = import_ready_projects(spark, folder, f"{out}/ready").select("project_id")
    at_hand = spark.read.parquet(f"{out}/ready/files_at_hand")
    # A project's document has all of its files, so they end in one row.
    files = at_hand.groupBy("project_id").agg(
        F.sort_array(F.collect_list(F.struct("name", "size_bytes", "asset_type"))).alias("files")
    )
    projects = Tables(spark, folder).catalog_projects.select(
        F.col("id").alias("project_id"), "project_url", "title", "description"
    )
    projects = cleaning.clean_descriptions(projects.join(ready, "project_id"))
    packed = projects.join(files, "project_id").join(latest_records(spark, folder), "project_url", "left").select(
        "project_id", "project_url", "title", "description", F.nullif("license", F.lit("")).alias("license"),
        F.coalesce("persons", F.array().cast("array<struct<name:string,role:string>>")).alias("persons"),
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
        F.transform(
            "files",
            lambda f: F.struct(f["name"].alias("file_name"), f["asset_type"].alias("asset_type"), f["size_bytes"].alias("size_bytes")),
        ).alias("files"),
    )
    packed.write.mode("overwrite").option("ignoreNullFields", False).json(f"{out}/documents")
    return spark.read.schema(packed.schema).json(f"{out}/documents")
