"""End-to-end metadata phases: landed pages to a curated, merged catalogue.

Every phase writes what it produces into one run folder (by default a fresh
folder under the session's shared folder): quarantined pages, rejected
records with their step, the merged projects and files, child rows and a
run manifest. Results are read back from the written tables, so the rows
returned are the rows stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.functions import vocabulary as V
from curio.functions.paths import asset_class, asset_suffix, last_segment, url_path
from curio.operators import crawl, curation, dataverse, fields, harvest, merges, relevance
from curio.session import run_dir
from curio.sources import landed, seed_list
from curio.sources.changed_rows import ChangedRows
from curio.sources.tables import Tables, read_if_written

FILE_FIELDS = ["asset_url", "local_filename", "size_bytes", "file_type", "download_status", "asset_type"]
CHILDREN_TYPE = "array<struct<kind:string,pos:int,value:string,role:string>>"
HARVEST_DATE = "2027-01-01T00:00:00+00:00"

REPOSITORIES = {
    "zenodo": (1, "https://zenodo.example.org", "zenodo"),
    "harvard_dataverse": (2, "https://dataverse.example.edu", "harvard_dataverse"),
    "syracuse_qdr": (3, "https://qdr.example.edu", "syracuse_qdr"),
    "static_list": (6, "https://portal.example.de", "static_list"),
}


def _post_steps() -> list[curation.Step]:
    return [
        curation.Step("normalize_fields", transform=fields.normalize_fields),
        curation.deduplicate_assets_step(),
        curation.slugify_dataset_step(),
    ]


def _named_assets(ds: DataFrame) -> DataFrame:
    """Assets without a local file name are named by the last segment of their URL."""
    return ds.withColumn(
        "assets",
        F.transform(
            F.coalesce(F.col("assets"), F.array()),
            lambda a: a.withField(
                "local_filename",
                F.coalesce(F.nullif(a["local_filename"], F.lit("")), last_segment(url_path(a["asset_url"]))),
            ),
        ),
    )


def curate_records(ds: DataFrame, out: str, spark: SparkSession, folder: str, with_relevance: bool) -> DataFrame:
    """Pre-steps, optional relevance filter and post-steps; rejected records are
    written with their step and the kept ones returned."""
    # Verdicts are stored before kept and rejected records part ways, so each is made once.
    curation.curate(ds, curation.production_pre_steps()).write.mode("overwrite").parquet(f"{out}/screened")
    screened = spark.read.parquet(f"{out}/screened")
    rejected, kept = screened.filter("dropped_by is not null"), curation.kept(screened)
    if with_relevance:
        t = Tables(spark, folder)
        scored = relevance.keyword_score(relevance.normalize_text(kept))
        judged = relevance.metadata_relevance_filter(scored, t.record_vectors, relevance.centroid_values(t.reference_texts))
        step = F.when(~F.col("kept"), F.lit("metadata_relevance_filter"))
        judged = judged.withColumn("dropped_by", step).drop("kept", "reason", "text", "score", "similarity")
        judged.write.mode("overwrite").parquet(f"{out}/judged")
        judged = spark.read.parquet(f"{out}/judged")
        rejected = rejected.unionByName(judged.filter("dropped_by is not null"), allowMissingColumns=True)
        kept = judged.filter("dropped_by is null").drop("dropped_by")
    rejected.select("page_id", "position", "source_dataset_id", "source_url", "title", "dropped_by").write.mode(
        "overwrite"
    ).parquet(f"{out}/rejected")
    return curation.curate(kept, [], _post_steps()).drop("dropped_by", "dropped_stage")


@dataclass
class Catalog:
    """The catalogue's tables. `children` holds keywords, persons and licences by
    project id; None before any were stored."""

    projects: DataFrame
    files: DataFrame
    children: DataFrame | None = None


def merge_projects(
    spark: SparkSession, projects: DataFrame, children: DataFrame | None, incoming: DataFrame, out: str
) -> DataFrame:
    """Upsert projects and replace their child rows; write both under `out`.

    The stored projects also tell which incoming row wrote them (`_touched_ord`).
    """
    harvest.upsert_projects(projects, incoming).write.mode("overwrite").parquet(f"{out}/projects")
    merged = spark.read.parquet(f"{out}/projects")
    harvest.replace_children(incoming, merged, children).write.mode("overwrite").partitionBy("kind").parquet(
        f"{out}/children"
    )
    return merged


def merge_into_catalog(
    spark: SparkSession, current: Catalog, kept: DataFrame, repo: tuple[int, str, str], out: str
) -> DataFrame:
    """Upsert projects, replace child rows and fold files; write all of them."""
    repo_id, repo_url, repo_folder = repo
    incoming = harvest.incoming_projects(kept, repo_id, repo_url, repo_folder, HARVEST_DATE)
    merged = merge_projects(spark, current.projects, current.children, incoming, out)

    writes = merges.with_file_ids(kept_file_writes(kept, merged), current.files)
    writes = merges.current_file_writes(current.files).unionByName(writes)
    merges.fold_file_writes(writes).write.mode("overwrite").parquet(f"{out}/files")
    return merged.drop("_touched_ord")


def kept_file_writes(kept: DataFrame, merged: DataFrame) -> DataFrame:
    """Files of the kept records as writes to the projects they went to, without
    ids, every status reset to UNKNOWN."""
    touched = merged.filter(F.col("_touched_ord").isNotNull()).select(
        F.col("id").alias("project_id"), F.col("_touched_ord").alias("_ord")
    )
    asset = F.col("a")
    return (
        kept.select(
            F.struct(*[F.col(c) for c in landed.ARRIVAL_ORDER]).alias("_ord"),
            F.posexplode(F.coalesce("assets", F.array())).alias("_i", "a"),
        )
        .join(touched, "_ord")
        .select(
            "project_id",
            F.coalesce(
                F.nullif(asset["local_filename"], F.lit("")), last_segment(url_path(asset["asset_url"]))
            ).alias("file_name"),
            asset["file_type"].alias("file_type"),
            asset["asset_url"].alias("asset_url"),
            asset["size_bytes"].alias("size_bytes"),
            F.lit("UNKNOWN").alias("status"),
            F.lit(None).cast("string").alias("error_message"),
            merges.write_order(1, None, F.col("_i")).alias("_order"),
        )
    )


def merge_successive_harvests(
    spark: SparkSession, folder: str, split_at: str = "2025-04-01", out_dir: str | None = None
) -> DataFrame:
    """Merge the zenodo pages fetched before `split_at`, then all others, into the
    catalogue, and show every project that either harvest touched.

    Projects that the second harvest leaves alone keep their keywords, persons and
    licences from the first. Each harvest writes the tables it ends with."""
    out = out_dir or run_dir(spark, "merge_successive_harvests")
    t = Tables(spark, folder)
    early = F.col("fetched_at") < F.lit(split_at).cast("timestamp")
    projects, children, touched = t.catalog_projects, None, []
    for name, pages in (("first", t.api_pages.filter(early)), ("second", t.api_pages.filter(~early))):
        records = harvest.deduplicate_across_queries(landed.read_zenodo_records(pages))
        incoming = harvest.incoming_projects(records, *REPOSITORIES["zenodo"], HARVEST_DATE)
        incoming.write.mode("overwrite").parquet(f"{out}/{name}/incoming")
        incoming = spark.read.parquet(f"{out}/{name}/incoming")
        projects = merge_projects(spark, projects, children, incoming, f"{out}/{name}")
        children = spark.read.parquet(f"{out}/{name}/children")
        touched.append(projects.filter(F.col("_touched_ord").isNotNull()).select("id"))

    def values(kind: str, value: Column) -> Column:
        # A project has the few children of one record.
        rows = F.collect_list(F.when(F.col("kind") == kind, F.struct("pos", value.alias("v"))))
        return F.transform(F.sort_array(rows), lambda row: row.v)

    person = F.struct(F.col("value").alias("name"), F.col("role"))
    gathered = children.groupBy(F.col("project_id").alias("id")).agg(
        values("keyword", F.col("value")).alias("keywords"),
        values("person", person).alias("persons"),
        F.max(F.when(F.col("kind") == "license", F.col("value"))).alias("license"),
    )
    shown = projects.join(touched[0].union(touched[1]).distinct(), "id").join(gathered, "id", "left")
    return shown.select(
        "download_project_folder", "version", "project_url", "title",
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
        F.coalesce("persons", F.array().cast("array<struct<name:string,role:string>>")).alias("persons"),
        "license",
    )


def write_manifest(
    spark: SparkSession, out: str, pipeline_id: str, counts: dict[str, int], started: dt.datetime,
    run_id: str | None = None, config_hash: str | None = None, ended: dt.datetime | None = None,
) -> None:
    """One JSON manifest row for the run. By default the id is the output folder's
    name, the hash that of the pipeline's name, and the run ends now."""
    if config_hash is None:
        config_hash = hashlib.sha256(json.dumps({"pipeline": pipeline_id}, sort_keys=True).encode()).hexdigest()
    row = {
        "run_id": run_id or out.rstrip("/").rsplit("/", 1)[-1],
        "pipeline_id": pipeline_id,
        "started_at": started.isoformat(),
        "ended_at": (ended or dt.datetime.now(dt.timezone.utc)).isoformat(),
        "config_hash": config_hash,
        "counts": counts,
        "failures": [],
    }
    spark.createDataFrame([(json.dumps(row),)], "body string").coalesce(1).write.mode("overwrite").text(f"{out}/manifest")


def _phase(spark, folder, source, records, with_relevance, out):
    started = dt.datetime.now(dt.timezone.utc)
    t = Tables(spark, folder)
    pages = t.api_pages.filter(F.col("source_name") == source)
    crawl.quarantined_pages(pages, crawl.page_verdicts(pages)).write.mode("overwrite").parquet(f"{out}/quarantine")
    repo = REPOSITORIES[source]
    # The parsed records are written once; every later step reads the stored copy.
    records.write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    fresh = harvest.exclude_known_datasets(records, t.catalog_projects, repo[0])
    kept = curate_records(fresh, out, spark, folder, with_relevance)
    kept.write.mode("overwrite").parquet(f"{out}/kept")
    kept = spark.read.parquet(f"{out}/kept")
    projects = merge_into_catalog(spark, Catalog(t.catalog_projects, t.catalog_files), kept, repo, out)
    loaded = kept.count()
    irrelevant = spark.read.parquet(f"{out}/rejected").filter("dropped_by = 'metadata_relevance_filter'")
    counts = {"extracted": records.count(), "transformed": loaded + irrelevant.count(), "loaded": loaded,
              "downloaded": 0, "failed": 0, "skipped": 0}
    write_manifest(spark, out, f"harvest_{source}", counts, started)
    return projects


def harvest_zenodo_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Zenodo pages to curated, relevant records merged into the catalogue."""
    out = out_dir or run_dir(spark, "harvest_zenodo_catalog")
    records = harvest.deduplicate_across_queries(landed.read_zenodo_records(Tables(spark, folder).api_pages))
    projects = _phase(spark, folder, "zenodo", records, True, out)
    return projects.select("id", "repository_id", "download_project_folder", "version", "project_url", "title", "query_string")


def harvest_dataverse_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Dataverse pages with file listings and harvest detection, merged into the catalogue."""
    from curio.plans.dataverse_jobs import HOME_HOST

    t = Tables(spark, folder)
    out = out_dir or run_dir(spark, "harvest_dataverse_catalog")
    recs = landed.first_per_key(landed.read_dataverse_records(t.api_pages), "source_dataset_id", landed.ARRIVAL_ORDER)
    recs = dataverse.attach_file_listings(recs, t.detail_pages)
    recs = dataverse.detect_harvested(recs, t.redirects, HOME_HOST)
    recs = recs.withColumn("assets", landed.as_assets(F.col("files"), FILE_FIELDS)).drop("files")
    projects = _phase(spark, folder, "harvard_dataverse", recs, False, out)
    return projects.filter(F.col("repository_id") == 2).select(
        "id", "download_project_folder", "version", "project_url", "title", "is_harvested", "harvested_from"
    )


def harvest_qdr_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """QDR pages with file listings, merged into the catalogue."""
    t = Tables(spark, folder)
    out = out_dir or run_dir(spark, "harvest_qdr_catalog")
    recs = landed.read_qdr_records(t.api_pages)
    recs = dataverse.attach_file_listings(recs, t.detail_pages, dialect="qdr")
    recs = recs.withColumn("assets", landed.as_assets(F.col("files"), FILE_FIELDS)).drop("files")
    projects = _phase(spark, folder, "syracuse_qdr", recs, False, out)
    return projects.filter(F.col("repository_id") == 3).select(
        "id", "download_project_folder", "version", "project_url", "title", "doi"
    )


def harvest_rest_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """REST listing pages, curated, into flat dataset and asset tables written as CSV."""
    from curio.plans.file_jobs import write_csv

    out = out_dir or run_dir(spark, "harvest_rest_catalog")
    recs = _named_assets(landed.read_rest_records(Tables(spark, folder).api_pages))
    staged = curation.curate(
        recs, curation.production_pre_steps(), [curation.deduplicate_assets_step(), curation.slugify_dataset_step()]
    )
    kept = curation.kept(staged).withColumn("dataset_key", F.coalesce("source_dataset_id", "source_url"))
    order = F.struct(*[F.col(c) for c in landed.ARRIVAL_ORDER])
    datasets = kept.groupBy("dataset_key").agg(
        F.max_by(F.struct("title", "description", "source_url", "dataset_slug", "query_string"), order).alias("d")
    ).select("dataset_key", "d.*")
    assets = (
        kept.select("dataset_key", order.alias("_o"), F.explode("assets").alias("a"))
        .filter(F.col("a.asset_url").isNotNull())
        .groupBy(F.col("a.asset_url").alias("asset_url"))
        .agg(F.max_by(F.struct("dataset_key", F.col("a.local_filename").alias("file_name"),
                               F.col("a.asset_type").alias("asset_type")), "_o").alias("w"))
        .select("asset_url", "w.*")
    )
    write_csv(datasets, f"{out}/datasets")
    write_csv(assets, f"{out}/assets")
    stored_d = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/datasets")
    stored_a = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/assets")
    counts = stored_a.groupBy("dataset_key").agg(F.countDistinct("asset_url").alias("assets"))
    return stored_d.join(counts, "dataset_key", "left").select(
        "dataset_key", "title", F.coalesce("assets", F.lit(0)).cast("bigint").alias("assets")
    )


def harvest_html_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """HTML listing pages into documents keyed by source URL, written as JSON lines."""
    from curio.plans.harvest_jobs import HTML_SELECTORS
    from curio.sources.html_listing import read_html_listings

    out = out_dir or run_dir(spark, "harvest_html_catalog")
    items = read_html_listings(Tables(spark, folder).api_pages, **HTML_SELECTORS)
    valid = items.filter(F.coalesce(F.col("title") != "", F.lit(False)))
    docs = valid.groupBy("source_url").agg(
        F.max_by(F.struct("title", "description", "query_string", "asset_urls", "page_id", "position"),
                 F.struct("page_id", "position")).alias("d")
    ).select("source_url", "d.*")
    docs.write.mode("overwrite").json(f"{out}/documents")
    stored = spark.read.schema(docs.schema).json(f"{out}/documents")
    return stored.select("source_url", "title", F.size(F.coalesce("asset_urls", F.array())).cast("bigint").alias("assets"))


def harvest_static_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The seed list merged into the catalogue: datasets with an analysis or primary file.

    Datasets of the same URL are one project with the files of all of them. Writes the
    new projects and files tables; returns the projects that the list gave or changed."""
    out = out_dir or run_dir(spark, "harvest_static_catalog")
    started = dt.datetime.now(dt.timezone.utc)
    t = Tables(spark, folder)
    records = seed_list.read_static_records(t.seed_datasets)
    of_use = F.exists(
        "assets",
        lambda a: asset_class(asset_suffix(a["local_filename"], a["asset_url"])).isin(V.ANALYSIS_DATA, V.PRIMARY_DATA),
    )
    records.filter(of_use).write.mode("overwrite").parquet(f"{out}/kept")
    kept = spark.read.parquet(f"{out}/kept")
    incoming = harvest.incoming_projects(kept, *REPOSITORIES["static_list"], HARVEST_DATE)
    harvest.upsert_projects(t.catalog_projects, incoming).write.mode("overwrite").parquet(f"{out}/projects")
    touched = spark.read.parquet(f"{out}/projects").filter(F.col("_touched_ord").isNotNull())

    given = kept.select("source_url", "page_id", F.posexplode("assets").alias("_i", "a")).join(
        touched.select(F.col("id").alias("project_id"), F.col("project_url").alias("source_url")), "source_url"
    )
    none = F.lit(None).cast("string")
    writes = given.select(
        "project_id", F.col("a.local_filename").alias("file_name"), none.alias("file_type"),
        F.col("a.asset_url").alias("asset_url"), F.lit(None).cast("long").alias("size_bytes"),
        F.lit(V.UNKNOWN).alias("status"), none.alias("error_message"),
        merges.write_order(1, None, F.col("page_id")).alias("_order"),
    )
    writes = merges.current_file_writes(t.catalog_files).unionByName(merges.with_file_ids(writes, t.catalog_files))
    merges.fold_file_writes(writes).write.mode("overwrite").parquet(f"{out}/files")
    loaded = kept.count()
    counts = {"extracted": records.count(), "transformed": loaded, "loaded": loaded, "downloaded": 0, "failed": 0, "skipped": 0}
    write_manifest(spark, out, "harvest_static_list", counts, started)
    names = given.groupBy(F.col("project_id").alias("id")).agg(
        F.sort_array(F.collect_set("a.local_filename")).alias("file_names")
    )
    return touched.join(names, "id").select("project_url", "title", "description", "file_names")


def screen_dataverse_qdr_harvests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every dataverse and QDR record with the curation step that rejects it, relevance
    included. Kept records are written with their files, rejected ones with their step."""
    out = out_dir or run_dir(spark, "screen_dataverse_qdr_harvests")
    t = Tables(spark, folder)
    found = landed.first_per_key(landed.read_dataverse_records(t.api_pages), "source_dataset_id", landed.ARRIVAL_ORDER)
    sources = (
        dataverse.attach_file_listings(found, t.detail_pages),
        dataverse.attach_file_listings(landed.read_qdr_records(t.api_pages), t.detail_pages, dialect="qdr"),
    )
    columns = ["source_name", "source_dataset_id", "source_url", "title", "description", "keywords"]
    one, two = (r.select(*columns, landed.as_assets(F.col("files"), FILE_FIELDS).alias("assets")) for r in sources)
    steps = [curation.validate_required_fields_step(("source_url", "has_assets")), *curation.production_pre_steps()[1:]]
    staged = curation.curate(one.unionByName(two), steps).drop("dropped_stage")
    scored = relevance.keyword_score(relevance.normalize_text(staged))
    judged = relevance.metadata_relevance_filter(scored, t.record_vectors, relevance.centroid_values(t.reference_texts))
    step = F.coalesce("dropped_by", F.when(~F.col("kept"), F.lit("metadata_relevance_filter")))
    judged.select(*columns, "assets", step.alias("dropped_by")).write.mode("overwrite").parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    judged.filter("dropped_by is null").drop("dropped_by").write.mode("overwrite").parquet(f"{out}/kept")
    verdicts = judged.select("source_name", "source_dataset_id", "dropped_by")
    verdicts.filter("dropped_by is not null").write.mode("overwrite").parquet(f"{out}/rejected")
    return verdicts


class IngestedCatalog:
    """The catalogue as batches of new pages change it: projects, files by id, and for
    each project the list of its keywords, persons and licences."""

    def __init__(self, spark: SparkSession, folder: str, work: str, whole_every: int = 50):
        t = Tables(spark, folder)
        self.spark, self.work = spark, work
        files = merges.fold_file_writes(merges.current_file_writes(t.catalog_files))
        none = spark.createDataFrame([], f"project_id bigint, children {CHILDREN_TYPE}")
        starts = {"projects": ("id", t.catalog_projects), "files": ("id", files), "children": ("project_id", none)}
        self.projects, self.files, self.children = (
            ChangedRows(spark, f"{work}/{name}", key, start, whole_every) for name, (key, start) in starts.items()
        )

    def last_batch(self) -> int:
        """The last batch that was stored whole, -1 before any."""
        seen = read_if_written(self.spark, f"{self.work}/seen")
        last = None if seen is None else seen.agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def merge(self, batch: int, kept: DataFrame, repository: tuple[int, str, str]) -> None:
        """Merges kept records into the tables, writing only rows that change."""
        incoming = harvest.incoming_projects(kept, *repository, HARVEST_DATE)
        changed = harvest.changed_projects(self.projects.after(batch - 1), incoming)
        changed = self.projects.write(batch, changed)

        own = F.sort_array(F.collect_list(F.struct("kind", "pos", "value", "role")))
        children = harvest.child_rows(incoming).groupBy("_ord").agg(own.alias("children"))
        touched = changed.select(F.col("id").alias("project_id"), F.col("_touched_ord").alias("_ord"))
        children = touched.join(children, "_ord", "left")
        none = F.array().cast(CHILDREN_TYPE)
        self.children.write(batch, children.select("project_id", F.coalesce("children", none).alias("children")))

        files = self.files.after(batch - 1)
        writes = merges.with_file_ids(kept_file_writes(kept, changed), files)
        named = writes.select("project_id", "file_name").distinct()
        before = merges.current_file_writes(files).join(named, ["project_id", "file_name"], "left_semi")
        self.files.write(batch, merges.fold_file_writes(before.unionByName(writes)))


def incremental_ingest(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Zenodo pages ingested as a stream, batch by batch, into the catalogue.

    Each micro-batch reads its pages' records, drops ids already seen in
    earlier batches (kept as state, one folder per batch), excludes known
    projects, curates, and merges projects, files and child rows. It writes only
    the rows that it changes, before Spark commits its progress, and a replayed
    batch replaces its own rows, so a restart changes nothing.
    """
    from curio.streaming.progress import file_stream

    work = work_dir or run_dir(spark, "incremental_ingest")
    pages = file_stream(spark, folder, "api_pages").filter(F.col("source_name") == "zenodo")
    known = Tables(spark, folder).catalog_projects

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        out = f"{work}/batches/{batch_id}"
        records = harvest.deduplicate_across_queries(landed.read_zenodo_records(batch))
        seen = read_if_written(s, f"{work}/seen")
        if seen is not None:
            seen = seen.filter(F.col("batch") < batch_id).select("source_dataset_id")
            records = records.join(seen, "source_dataset_id", "left_anti")
        records.write.mode("overwrite").parquet(f"{out}/records")
        records = s.read.parquet(f"{out}/records")
        repo = REPOSITORIES["zenodo"]
        fresh = harvest.exclude_known_datasets(records, known, repo[0])
        curate_records(fresh, out, s, folder, True).write.mode("overwrite").parquet(f"{out}/kept")
        IngestedCatalog(s, folder, work).merge(batch_id, s.read.parquet(f"{out}/kept"), repo)
        # Last, as it tells that the batch is whole; the row with a null id marks
        # batches that brought nothing new.
        ids = records.select("source_dataset_id").union(s.range(1).select(F.lit(None).cast("string")))
        ids.write.mode("overwrite").parquet(f"{work}/seen/batch={batch_id}")

    q = pages.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work}/checkpoint").trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    catalog = IngestedCatalog(spark, folder, work)
    final = catalog.projects.after(catalog.last_batch())
    return final.select("id", "repository_id", "download_project_folder", "version", "project_url", "title")


def downloaded_files(successes: DataFrame, members: DataFrame) -> DataFrame:
    """A row per successful attempt, but for expanded archives one per member."""
    archive = members.select(F.col("archive_file_id").alias("file_id"))
    plain = successes.select("file_id").join(archive, "file_id", "left_anti")
    return plain.unionAll(archive.join(successes, "file_id", "left_semi"))


def over_size_cap(files: DataFrame, max_dataset_size_gb: float) -> DataFrame:
    """Files that the cap left out; not those marked too large for another reason."""
    over = F.col("project_total_bytes") > int(max_dataset_size_gb * 1024**3)
    return files.filter(over & (F.col("status") == "FAILED_TOO_LARGE")).select("file_id")


def run_summary(
    spark: SparkSession, folder: str, out_dir: str | None = None, run_id: str | None = None,
    config_hash: str | None = None, started: dt.datetime | None = None, ended: dt.datetime | None = None,
) -> DataFrame:
    """The manifest row of a zenodo harvest and download run: six counters.

    extracted: records after de-duplication across queries; transformed:
    those the pre-load curation keeps; loaded: those also kept by the
    relevance filter and merged; downloaded: successful attempts, those of an
    expanded archive counted as its members; failed: files whose last
    attempt failed; skipped: files left out by the download scope, the size
    cap or the skip policy. Failures go to their own table.
    """
    from curio.operators import archives, downloads
    from curio.plans import catalog_jobs

    out = out_dir or run_dir(spark, "run_summary")
    started = started or dt.datetime.now(dt.timezone.utc)
    t = Tables(spark, folder)
    records = harvest.deduplicate_across_queries(landed.read_zenodo_records(t.api_pages))
    records.write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    kept = curate_records(records, out, spark, folder, True)
    transformed = spark.read.parquet(f"{out}/screened").filter("dropped_by is null")

    outcomes = t.fetch_outcomes
    ok = downloads.attempt_succeeded(F.col("http_status"), F.col("content_type"), F.col("checksum_sha256"))
    downloaded = downloaded_files(outcomes.filter(ok), archives.expand_archives(t.archive_members, t.catalog_files))
    last = outcomes.groupBy("file_id").agg(
        F.max_by(F.struct("asset_url", "error_message", ok.alias("ok")), F.struct("recorded_at", "attempt_id")).alias("l")
    ).select("file_id", "l.*")
    failures = last.filter(~F.col("ok")).select("asset_url", F.col("error_message").alias("error"))
    failures.write.mode("overwrite").parquet(f"{out}/failures")

    scope = catalog_jobs.select_download_scope(spark, folder)
    unselected = scope.filter(~F.col("selected")).select("project_id")
    scoped_out = t.catalog_files.join(unselected, "project_id", "left_semi").select(F.col("id").alias("file_id"))
    capped = over_size_cap(catalog_jobs.apply_size_cap(spark, folder, max_dataset_size_gb=1.0), 1.0)
    policy = catalog_jobs.apply_skip_policy(spark, folder).filter(F.col("skip")).select("file_id")
    skipped = scoped_out.unionByName(capped).unionByName(policy).distinct()

    counts = {
        "extracted": records.count(),
        "transformed": transformed.count(),
        "loaded": kept.count(),
        "downloaded": downloaded.count(),
        "failed": spark.read.parquet(f"{out}/failures").count(),
        "skipped": skipped.count(),
    }
    write_manifest(spark, out, "harvest_zenodo", counts, started, run_id, config_hash, ended)
    row = spark.createDataFrame([tuple(counts.values())], ", ".join(f"{k} bigint" for k in counts))
    return row
