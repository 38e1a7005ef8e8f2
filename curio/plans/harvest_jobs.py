"""Metadata-phase jobs over a folder of landed pages and the catalogue:
readers, de-duplication, exclusion, relevance, searches and merges."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curio.operators import fields, harvest, relevance, vectors
from curio.session import checkpointed, run_dir
from curio.sources import landed, seed_list
from curio.sources.tables import Tables

log = logging.getLogger(__name__)

ZENODO = "zenodo"
ZENODO_REPOSITORY = (1, "https://zenodo.example.org", "zenodo")
HARVEST_DATE = "2027-01-01T00:00:00+00:00"

_ASSET4 = "array<struct<asset_url:string,local_filename:string,size_bytes:bigint,file_type:string>>"


def _assets4(col: str = "assets"):
    return F.transform(
        F.col(col),
        lambda a: F.struct(a["asset_url"].alias("asset_url"), a["local_filename"].alias("local_filename"),
                           a["size_bytes"].alias("size_bytes"), a["file_type"].alias("file_type")),
    ).cast(_ASSET4).alias(col)


def zenodo_records(spark: SparkSession, folder: str) -> DataFrame:
    return landed.read_zenodo_records(Tables(spark, folder).api_pages, ZENODO)


# Readers -------------------------------------------------------------------


def read_zenodo_records(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of every good zenodo page; unparsable pages are counted."""
    pages = Tables(spark, folder).api_pages
    bad = landed.unparsable_pages(pages, ZENODO).count()
    if bad:
        log.warning("%d zenodo pages with status 200 did not parse", bad)
    ds = landed.read_zenodo_records(pages, ZENODO)
    return ds.select(
        "page_id", "position", "source_dataset_id", "source_url", "title", "description", "doi", "license",
        "year", "language", "version", "query_string", "download_project_folder", "persons", "keywords",
        _assets4(),
    )


def read_dataverse_records(spark: SparkSession, folder: str) -> DataFrame:
    ds = landed.read_dataverse_records(Tables(spark, folder).api_pages)
    return ds.select(
        "page_id", "position", "source_dataset_id", "source_url", "title", "description", "doi", "query_string",
        "download_project_folder", "persons", "keywords",
    )


def read_qdr_records(spark: SparkSession, folder: str) -> DataFrame:
    ds = landed.read_qdr_records(Tables(spark, folder).api_pages)
    return ds.select(
        "page_id", "position", "source_dataset_id", "source_url", "title", "description", "doi", "year",
        "owner_name", "query_string", "download_project_folder", "persons", "keywords",
    )


def read_rest_records(spark: SparkSession, folder: str) -> DataFrame:
    ds = landed.read_rest_records(Tables(spark, folder).api_pages)
    return ds.select(
        "page_id", "position", "source_dataset_id", "source_url", "title", "description", "query_string", "asset_urls"
    )


def read_static_records(spark: SparkSession, folder: str) -> DataFrame:
    """The hand-made seed list as canonical records."""
    ds = seed_list.read_static_records(Tables(spark, folder).seed_datasets)
    return ds.select(
        F.col("page_id").alias("seed_id"), "source_dataset_id", "source_url", "title", "description",
        F.transform("assets", lambda a: a["asset_url"]).alias("asset_urls"), "raw",
    )


def normalize_fields(spark: SparkSession, folder: str) -> DataFrame:
    """REST records with null title, description and owner filled from the raw item."""
    ds = landed.read_rest_records(Tables(spark, folder).api_pages)
    out = fields.normalize_fields(ds)
    return out.select("page_id", "position", "title", "description", "owner_name", "owner_email")


# De-duplication and exclusion ---------------------------------------------


def deduplicate_across_queries(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.deduplicate_across_queries(zenodo_records(spark, folder))


def exclude_known_datasets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ds = landed.read_zenodo_records(t.api_pages, ZENODO)
    return harvest.exclude_known_datasets(ds, t.catalog_projects, ZENODO_REPOSITORY[0])


# Text and relevance --------------------------------------------------------


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    ds = relevance.normalize_text(zenodo_records(spark, folder))
    return ds.select("page_id", "position", "text")


def keyword_score(spark: SparkSession, folder: str) -> DataFrame:
    ds = relevance.keyword_score(relevance.normalize_text(zenodo_records(spark, folder)))
    return ds.select("page_id", "position", "score")


def reference_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """(dim, value) of the unit-length mean of the positive reference vectors."""
    return relevance.centroid_table(Tables(spark, folder).reference_texts)


def centroid_similarity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    centroid = relevance.centroid_values(t.reference_texts)
    out = relevance.centroid_similarity(t.record_vectors, centroid)
    return out.select("vector_id", "source_dataset_id", "similarity")


def centroid_separation(spark: SparkSession, folder: str) -> DataFrame:
    ref = Tables(spark, folder).reference_texts
    return relevance.centroid_separation(ref, relevance.centroid_values(ref)).select(
        "label", "n", "mean_similarity", "min_similarity", "max_similarity", "overlap"
    )


def relevance_decisions(spark: SparkSession, folder: str, ds: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, folder)
    ds = ds if ds is not None else zenodo_records(spark, folder)
    scored = relevance.keyword_score(relevance.normalize_text(ds))
    centroid = relevance.centroid_values(t.reference_texts)
    return relevance.metadata_relevance_filter(scored, t.record_vectors, centroid)


def metadata_relevance_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Keep/drop decision and its reason for every zenodo record."""
    return relevance_decisions(spark, folder).select("page_id", "position", "kept", "reason")


def reference_corpus(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    """Curated reference texts plus the lowest-id catalogued projects with a title as positives."""
    t = Tables(spark, folder)
    curated = t.reference_texts.select(
        F.lit("curated").alias("origin"), F.col("text_id").cast("bigint").alias("origin_id"), "label", "text"
    )
    catalog = (
        t.catalog_projects.filter(F.col("title").isNotNull())
        .orderBy("id")
        .limit(limit)
        .select(
            F.lit("catalog").alias("origin"),
            F.col("id").alias("origin_id"),
            F.lit("positive").alias("label"),
            F.concat(F.col("title"), F.lit(" "), F.coalesce(F.substring("description", 1, 500), F.lit(""))).alias("text"),
        )
    )
    return curated.unionByName(catalog)


# Searches ------------------------------------------------------------------


def search_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Zenodo datasets that each configured search finds, whatever search they were harvested by."""
    pages = Tables(spark, folder).api_pages.filter(F.col("source_name") == ZENODO)
    stored = f"{run_dir(spark, 'search_catalog')}/queries"
    pages.select("query_rank", "query_string").dropna().distinct().write.parquet(stored)
    return harvest.search_catalog(landed.read_zenodo_records(pages, ZENODO), spark.read.parquet(stored))


def query_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.query_overlap(zenodo_records(spark, folder))


def search_string_yield(spark: SparkSession, folder: str) -> DataFrame:
    """What each search string finds: datasets, relevant ones, and those of them that no
    other string finds. Strings that find nothing have a row too."""
    strings = Tables(spark, folder).api_pages.filter(F.col("source_name") == ZENODO).select("query_string").distinct()
    records = zenodo_records(spark, folder).filter(F.col("source_dataset_id").isNotNull())
    hits = relevance_decisions(spark, folder, records)
    hits = hits.groupBy("source_dataset_id", "query_string").agg(F.bool_or("kept").alias("kept"))
    # A dataset has at most one row per search string here.
    dataset = Window.partitionBy("source_dataset_id")
    hits = hits.withColumns(
        {"relevant": F.max("kept").over(dataset), "strings": F.count("*").over(dataset)}
    )
    counts = hits.groupBy("query_string").agg(
        F.count("*").alias("found"),
        F.count_if("relevant").alias("relevant"),
        F.count_if(F.col("relevant") & (F.col("strings") == 1)).alias("only_here"),
    )
    filled = {c: F.coalesce(c, F.lit(0)) for c in ("found", "relevant", "only_here")}
    shown = strings.join(counts, "query_string", "left").withColumns(filled)
    return shown.withColumn("relevant_share", F.try_divide(F.col("relevant"), F.col("found")))


# Merges --------------------------------------------------------------------


def zenodo_incoming(spark: SparkSession, folder: str) -> DataFrame:
    ds = harvest.deduplicate_across_queries(zenodo_records(spark, folder))
    repo_id, repo_url, repo_folder = ZENODO_REPOSITORY
    return harvest.incoming_projects(ds, repo_id, repo_url, repo_folder, HARVEST_DATE)


def upsert_projects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The projects table after merging this harvest's zenodo records, as written."""
    out = out_dir or run_dir(spark, "upsert_projects")
    incoming = checkpointed(zenodo_incoming(spark, folder))
    merged = harvest.upsert_projects(Tables(spark, folder).catalog_projects, incoming)
    merged.drop("_touched_ord").write.mode("overwrite").parquet(f"{out}/projects")
    back = spark.read.parquet(f"{out}/projects")
    return back.select(
        "id", "repository_id", "download_project_folder", "version", "project_url", "title", "description", "doi",
        "query_string", "download_date",
    )


def replace_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword, person and licence rows of every project the harvest touched."""
    return harvest.child_rows(zenodo_incoming(spark, folder)).select("project_url", "kind", "pos", "value", "role")


def upsert_documents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Nested zenodo documents, last write per (source, id) or URL, written as JSON lines."""
    out = out_dir or run_dir(spark, "upsert_documents")
    docs = harvest.upsert_documents(None, zenodo_records(spark, folder), ZENODO)
    docs.drop("_key_url").write.mode("overwrite").json(f"{out}/documents")
    back = spark.read.schema(docs.drop("_key_url").schema).json(f"{out}/documents")
    return back.select("source_dataset_id", "source_url", "page_id", "position", "title", "keywords", "persons")


# Record vectors ------------------------------------------------------------


def nearest_records_to_references(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most similar record vectors to each positive reference text."""
    t = Tables(spark, folder)
    refs = t.reference_texts.filter(F.col("label") == "positive")
    return vectors.nearest_records(t.record_vectors, refs, k=k)


def relevance_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Relevance probability of every record vector from a classifier trained on the references."""
    t = Tables(spark, folder)
    model = vectors.train_relevance_classifier(t.reference_texts)
    return vectors.score_relevance(model, t.record_vectors)


def record_vector_clusters(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """k-means topic clusters of the record vectors."""
    return vectors.kmeans(Tables(spark, folder).record_vectors, k=k)


# HTML listings -------------------------------------------------------------

HTML_SELECTORS = {
    "list_selector": "div.item",
    "title_selector": "h2.title",
    "link_selector": "a.link",
    "description_selector": "p.desc",
    "asset_selector": "a.asset",
}


def read_html_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the landed HTML listing pages, by the listing's element selectors."""
    from curio.sources.html_listing import read_html_listings as scrape

    out = scrape(Tables(spark, folder).api_pages, **HTML_SELECTORS)
    return out.select("page_id", "position", "source_url", "title", "description", "query_string", "asset_urls")


def embed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A unit-length vector per zenodo record from its normalised text (offline hashing encoder)."""
    ds = relevance.normalize_text(zenodo_records(spark, folder))
    return relevance.embed_texts(ds).select("page_id", "position", "source_dataset_id", "embedding")


def build_relevance_centroid(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reference corpus -> vectors -> centroid -> separation check.

    The corpus texts are encoded with the offline encoder, the centroid of
    the positives is written to the run folder, and the separation of
    positives from negatives under it is returned.
    """
    out = out_dir or run_dir(spark, "build_relevance_centroid")
    corpus = reference_corpus(spark, folder)
    vectors_df = relevance.embed_texts(relevance.normalize_text(corpus.withColumn("title", F.col("text"))
                                                                .withColumn("description", F.lit(None).cast("string"))
                                                                .withColumn("keywords", F.array().cast("array<string>"))))
    vectors_df.select("origin", "origin_id", "label", "embedding").write.mode("overwrite").parquet(f"{out}/vectors")
    stored = spark.read.parquet(f"{out}/vectors")
    relevance.centroid_table(stored).write.mode("overwrite").parquet(f"{out}/centroid")
    centroid = [float(r["value"]) for r in spark.read.parquet(f"{out}/centroid").orderBy("dim").collect()]
    return relevance.centroid_separation(stored, centroid).select(
        "label", "n", "mean_similarity", "min_similarity", "max_similarity", "overlap"
    )
