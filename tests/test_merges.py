"""Merges and streams on small tables made by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curio.operators import harvest, storage
from curio.plans import pipelines, stream_jobs
from curio.sources.changed_rows import ChangedRows
from curio.sources.tables import Tables, read_if_written

FILE = "id long, project_id long, file_name string, file_type string, asset_url string, size_bytes long, status string, error_message string"
ATTEMPT = (
    "attempt_id long, file_id long, project_id long, asset_url string, recorded_at timestamp, http_status int, "
    "content_type string, size_bytes long, checksum_sha256 string, error_message string"
)
NOON = dt.datetime(2024, 1, 1, 12)


def attempt(number, file_id, status=200, url="http://h/x", checksum="ab"):
    return (number, file_id, 1, url, NOON, status, "text/plain", 5, checksum, None if status == 200 else "refused")


def test_an_archive_counts_only_after_a_successful_attempt(spark):
    successes = spark.createDataFrame([(1,), (1,), (2,)], "file_id long")
    members = spark.createDataFrame([(2, 1), (2, 2), (2, 3), (5, 4)], "archive_file_id long, member_id long")
    assert pipelines.downloaded_files(successes, members).count() == 2 + 3


def test_files_marked_before_are_not_left_out_by_the_cap(spark):
    rows = [(1, 10, "FAILED_TOO_LARGE"), (2, 2 * 1024**3, "FAILED_TOO_LARGE"), (3, 2 * 1024**3, "SUCCEEDED")]
    files = spark.createDataFrame(rows, "file_id long, project_total_bytes long, status string")
    assert [r.file_id for r in pipelines.over_size_cap(files, 1.0).collect()] == [2]


def test_a_new_document_replaces_a_stored_one_of_a_later_page(spark):
    schema = "source_dataset_id string, source_url string, title string, page_id long, position int, query_rank int, page_no int"
    stored = spark.createDataFrame([("d", "u", "old", 99, 0, 9, 9), ("e", "v", "kept", 1, 0, 0, 0)], schema)
    new = spark.createDataFrame([("d", "u", "new", 1, 0, 0, 0)], schema)
    documents = harvest.upsert_documents(stored.withColumn("_source", F.lit("s")), new, "s").collect()
    assert {r.source_dataset_id: r.title for r in documents} == {"d": "new", "e": "kept"}


def test_children_of_untouched_projects_stay(spark, sf001):
    found = pipelines.merge_successive_harvests(spark, sf001).collect()
    assert any(r.keywords for r in found)
    # With no page after the cut the first harvest's result is all there is.
    alone = pipelines.merge_successive_harvests(spark, sf001, split_at="2100-01-01").collect()
    assert {r.project_url for r in alone} == {r.project_url for r in found}
    assert sum(bool(r.keywords) for r in alone) > 0


def test_streams_equal_batches_over_folders_and_several_batches(spark, sf01, tmp_path):
    pages = Tables(spark, sf01).api_pages
    for name in ("catalog_projects", "catalog_files", "record_vectors", "reference_texts", "crawl_log"):
        getattr(Tables(spark, sf01), name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    early = F.col("page_id") % 2 == 0
    pages.filter(early).write.parquet(f"{tmp_path}/api_pages.parquet")
    work = f"{tmp_path}/work"
    first = pipelines.incremental_ingest(spark, str(tmp_path), work)
    before = first.count()
    pages.filter(~early).write.mode("append").parquet(f"{tmp_path}/api_pages.parquet")
    columns = ["repository_id", "download_project_folder", "version", "project_url", "title"]
    stream = {tuple(r) for r in pipelines.incremental_ingest(spark, str(tmp_path), work).select(columns).collect()}
    batch = {tuple(r) for r in pipelines.harvest_zenodo_catalog(spark, sf01).select(columns).collect()}
    assert stream == batch and before < len(batch)
    catalog = pipelines.IngestedCatalog(spark, str(tmp_path), work)
    assert catalog.last_batch() == 1 and catalog.children.after(1).filter("size(children) > 0").count() > 0
    files = catalog.files.after(1)
    assert files.filter("id is null").count() == 0 and files.count() == files.select("id").distinct().count()
    # A batch stores only what it changed.
    stored = read_if_written(spark, f"{work}/projects/changes").groupBy("batch").count().collect()
    assert sum(r["count"] for r in stored) < catalog.projects.after(1).count() / 2
    assert read_if_written(spark, f"{work}/nothing") is None
    again = {tuple(r) for r in pipelines.incremental_ingest(spark, str(tmp_path), work).select(columns).collect()}
    assert again == stream
    log = Tables(spark, sf01).crawl_log
    log.filter("event_seq % 2 = 0").write.mode("overwrite").parquet(f"{tmp_path}/crawl_log.parquet")
    progress_dir = f"{tmp_path}/progress"
    stream_jobs.crawl_progress_stream(spark, str(tmp_path), progress_dir)
    log.filter("event_seq % 2 = 1").write.mode("append").parquet(f"{tmp_path}/crawl_log.parquet")
    parts = stream_jobs.crawl_progress_stream(spark, str(tmp_path), progress_dir)
    assert {tuple(map(str, r)) for r in parts.collect()} == {tuple(map(str, r)) for r in stream_jobs.crawl_progress_stream(spark, sf01).collect()}
    progress = [{tuple(map(str, r)) for r in stream_jobs.crawl_progress_stream(spark, d).collect()} for d in (str(tmp_path), sf01)]
    assert progress[0] == progress[1] and progress[0]


def test_large_files_are_digested_in_chunks(spark, tmp_path):
    import hashlib

    data = bytes(range(256)) * 100
    (tmp_path / "a b%20.bin").write_bytes(data)
    found = storage.checksum_files(spark, str(tmp_path), chunk_bytes=1000).collect()
    assert [(r["size"], r["checksum"]) for r in found] == [(len(data), hashlib.sha256(data).hexdigest())]
    with pytest.raises(ValueError):
        storage.checksum_files(spark, str(tmp_path), algo="crc-of-sorts")


PROJECT = (
    "id long, query_string string, repository_id int, repository_url string, project_url string, version string, "
    "title string, description string, language string, doi string, upload_date string, download_date string, "
    "download_repository_folder string, download_project_folder string, download_version_folder string, "
    "download_method string, is_harvested int, harvested_from string"
)


def project(number, url, folder=None, version=None, title="old", repository=1):
    return (number, "q", repository, "r", url, version, title, *[None] * 6, folder, version, "API-CALL", 0, None)


def merged_titles(spark, current, incoming):
    """{id: title} after merging rows of (url, folder, version, title) in this order."""
    rows = [(*project(0, url, folder, version, title)[1:], (0, 0, i, 0)) for i, (url, folder, version, title) in enumerate(incoming)]
    schema = PROJECT.removeprefix("id long, ") + ", _ord struct<query_rank: int, page_no: int, page_id: int, position: int>"
    merged = harvest.upsert_projects(spark.createDataFrame(current, PROJECT), spark.createDataFrame(rows, schema))
    return {r.id: r.title for r in merged.collect()}


def test_a_row_without_folder_replaces_only_the_oldest_project_of_its_url(spark):
    current = [project(4, "u", "f", "1"), project(7, "u", "f", "2"), project(9, "v", "g")]
    assert merged_titles(spark, current, [("u", None, None, "new")]) == {4: "new", 7: "old", 9: "old"}


def test_a_row_with_folder_goes_first_and_replaces_the_oldest_of_its_key(spark):
    current = [project(4, "u", "f", "1"), project(7, "u", "f", "2"), project(8, "x", "f", "1"), project(9, "y", "f")]
    incoming = [("u", None, None, "by url"), ("z", "f", "1", "early"), ("z", "f", "1", "late"), ("n", "f", None, "null"), ("w", "h", None, "made")]
    assert merged_titles(spark, current, incoming) == {4: "late", 7: "by url", 8: "old", 9: "null", 10: "made"}


def test_a_row_without_folder_never_takes_a_project_of_the_same_merge(spark):
    current = [project(4, "u", "f", "1")]
    incoming = [("u", "f", "1", "by folder"), ("u", None, None, "by url"), ("t", "h", None, "made"), ("t", None, None, "beside")]
    assert merged_titles(spark, current, incoming) == {4: "by folder", 5: "by url", 6: "made", 7: "beside"}


def test_changed_rows_replace_those_before_them(spark, tmp_path):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "id long, name string")

    table = ChangedRows(spark, str(tmp_path), "id", rows((1, "a"), (2, "b")), whole_every=3)

    def after(batch):
        return {r.id: r.name for r in table.after(batch).collect()}

    batches = [rows((2, "c"), (3, "d")), rows().limit(0), rows((3, None)), rows((1, "e")), rows((9, "f"))]
    for number, changed in enumerate(batches):
        table.write(number, changed)
        table.write(number, changed)  # a batch that runs again
    assert after(-1) == {1: "a", 2: "b"} and after(1) == {1: "a", 2: "c", 3: "d"}
    assert after(2) == {1: "a", 2: "c", 3: None} and after(4) == {1: "e", 2: "c", 3: None, 9: "f"}
