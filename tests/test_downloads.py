"""The download phase, the seed list and the harvest screens."""

import base64
import hashlib
import io
import os
import zipfile
from collections import Counter

from pyspark.sql import functions as F

from curio.operators import fetching
from curio.plans import download_jobs, harvest_jobs, pipelines
from curio.sources.tables import Tables

ANSWER = "response_id long, file_id long, http_status int, content_type string, error string, body string"
QUEUE = "file_id long, local_dir string, local_filename string"
LOST = "Temporary failure in name resolution"


def packed(**members) -> bytes:
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as archive:
        for name, text in members.items():
            archive.writestr(name.replace("__", "/"), text)
    return made.getvalue()


def answer(number, file_id, status=200, body=b"text", error=None, kind="text/plain"):
    return (number, file_id, status, kind, error, None if body is None else base64.b64encode(body).decode())


def test_fetching_retries_transient_errors_only(spark, tmp_path):
    # Answers made up for the test.
    answers = [
        answer(1, 1, None, None, LOST), answer(2, 1, 200, b"te", "RemoteProtocolError: peer closed"), answer(3, 1),
        answer(4, 2, 404, None), answer(5, 2),
        answer(6, 3, body=b"<html>", kind="text/html; charset=utf-8"),
        *(answer(10 + i, 4, None, None, LOST) for i in range(4)), answer(14, 4),
        answer(20, 5, body=None), answer(21, 99),
    ]
    queue = spark.createDataFrame([(i, "a" if i < 5 else "../up", "n.txt") for i in range(1, 7)], QUEUE)
    found = fetching.fetch_assets(queue, spark.createDataFrame(answers, ANSWER), str(tmp_path))
    rows = {r.file_id: r for r in found.collect()}
    assert {i: (r.status, r.attempts, r.size_bytes) for i, r in rows.items()} == {
        1: ("SUCCEEDED", 3, 4), 2: ("FAILED_LOGIN_REQUIRED", 1, None), 3: ("FAILED_LOGIN_REQUIRED", 1, None),
        4: ("FAILED_SERVER_UNRESPONSIVE", 4, None), 5: ("SUCCEEDED", 1, 0), 6: ("FAILED_SERVER_UNRESPONSIVE", 0, None),
    }
    assert rows[1].checksum_sha256 == hashlib.sha256(b"text").hexdigest()
    with open(rows[1].local_path, "rb") as stored:
        assert stored.read() == b"text"
    assert os.path.dirname(rows[5].local_path) == f"{tmp_path}/5"


def test_many_tasks_store_and_unpack_the_files_of_a_few_short_rows(spark, tmp_path):
    rows = [(i, f"{tmp_path}/{i}/a.zip", packed(x=f"text {i}")) for i in range(60)]
    bodies = spark.createDataFrame(rows, "file_id long, local_path string, body binary").coalesce(1)
    members = spark.range(60).select(
        F.col("id").alias("archive_file_id"), F.lit(0).cast("long").alias("member_id"), F.lit("x").alias("relative_path")
    )
    for work in (fetching.store_bodies(bodies), fetching.unpack_archives(bodies, members.coalesce(1))):
        done = work.withColumn("task", F.spark_partition_id()).collect()
        assert sorted(r.file_id for r in done) == list(range(60))
        assert max(Counter(r.task for r in done).values()) < 30
    assert all((tmp_path / str(i) / "unpacked/x").read_text() == f"text {i}" for i in range(60))


def test_a_second_run_requests_nothing_that_succeeded(spark, tmp_path):
    projects = spark.createDataFrame(
        [(1, "T", "r", "p", None), (2, "U", "r", "q", None)],
        "id long, title string, download_repository_folder string, download_project_folder string, download_version_folder string",
    )
    schema = "id long, project_id long, file_name string, file_type string, asset_url string, size_bytes long, status string, error_message string"
    files = spark.createDataFrame(
        [
            (1, 1, "a.zip", None, "http://h/a.zip", None, "UNKNOWN", None),
            (2, 1, "b.txt", None, "http://h/b.txt", None, None, None),
            (3, 1, "c.txt", None, "http://h/c.txt", 5, "SUCCEEDED", None),
            (4, 2, "d.zip", None, "http://h/d.zip", 2 << 30, "UNKNOWN", None),
            (5, 1, "e.zip", None, "http://h/e.zip", None, "UNKNOWN", None),
        ],
        schema,
    )
    answers = [
        answer(1, 1, body=packed(top__x__y="one", top__z="two")), answer(2, 2, 503, None), answer(3, 3), answer(4, 4),
        answer(5, 5, body=packed(**{"..__up": "out"})),
    ]
    answers = spark.createDataFrame(answers, ANSWER)
    first = download_jobs.download_phase(projects, files, answers, f"{tmp_path}/1")
    assert {r.file_id: r.status for r in first.collect()} == {
        1: "SUCCEEDED", 2: "FAILED_SERVER_UNRESPONSIVE", 5: "SUCCEEDED",
    }
    stored = spark.read.parquet(f"{tmp_path}/1/files_table")
    assert {(r.file_name, r.status) for r in stored.collect()} == {
        ("a.zip", "SUCCEEDED"), ("x/y", "SUCCEEDED"), ("z", "SUCCEEDED"), ("b.txt", "FAILED_SERVER_UNRESPONSIVE"),
        ("c.txt", "SUCCEEDED"), ("d.zip", "FAILED_TOO_LARGE"), ("e.zip", "SUCCEEDED"),
    }
    path = next(r.local_path for r in first.collect() if r.file_id == 1)
    with open(f"{os.path.dirname(path)}/unpacked/x/y") as member:
        assert member.read() == "one"
    second = download_jobs.download_phase(projects, stored, answers, f"{tmp_path}/2")
    assert [r.file_id for r in second.collect()] == [2]


def test_harvesting_the_seed_list_again_changes_nothing(spark, sf001, tmp_path):
    first = pipelines.harvest_static_catalog(spark, sf001, f"{tmp_path}/1")
    shown = sorted(map(tuple, first.collect()), key=str)
    assert shown and len({row[0] for row in shown}) == len(shown)
    Tables(spark, sf001).seed_datasets.write.parquet(f"{tmp_path}/next/seed_datasets.parquet")
    for table in ("projects", "files"):
        spark.read.parquet(f"{tmp_path}/1/{table}").write.parquet(f"{tmp_path}/next/catalog_{table}.parquet")
    again = pipelines.harvest_static_catalog(spark, f"{tmp_path}/next", f"{tmp_path}/2")
    assert sorted(map(tuple, again.collect()), key=str) == shown
    for table in ("projects", "files"):
        one, two = (spark.read.parquet(f"{tmp_path}/{n}/{table}") for n in (1, 2))
        assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0


def test_search_strings_are_credited_with_what_they_find(spark, sf001):
    kept, found = set(), {}
    records = harvest_jobs.zenodo_records(spark, sf001).filter(F.col("source_dataset_id").isNotNull())
    for r in harvest_jobs.relevance_decisions(spark, sf001, records).collect():
        found.setdefault(r.query_string, set()).add(r.source_dataset_id)
        if r.kept:
            kept.add(r.source_dataset_id)
    rows = harvest_jobs.search_string_yield(spark, sf001).collect()
    assert set(found) <= {r.query_string for r in rows}
    for r in rows:
        own = found.get(r.query_string, set())
        others = set().union(*(ids for text, ids in found.items() if text != r.query_string))
        assert (r.found, r.relevant, r.only_here) == (len(own), len(own & kept), len((own & kept) - others))
        assert r.relevant_share == (r.relevant / r.found if r.found else None)


def test_screening_names_the_rejecting_step(spark, sf001, tmp_path):
    rows = pipelines.screen_dataverse_qdr_harvests(spark, sf001, str(tmp_path)).collect()
    assert {r.source_name for r in rows} == {"harvard_dataverse", "syracuse_qdr"}
    assert len({(r.source_name, r.source_dataset_id) for r in rows}) == len(rows)
    without_files = spark.read.parquet(f"{tmp_path}/judged").filter(F.size("assets") == 0)
    assert {r.dropped_by for r in without_files.collect()} <= {"validate_required_fields"}
    kept = spark.read.parquet(f"{tmp_path}/kept")
    assert kept.count() == sum(r.dropped_by is None for r in rows) and kept.filter(F.size("assets") == 0).count() == 0
