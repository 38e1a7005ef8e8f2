"""Downloads through a transport made by the tests, and files that change their place."""

import hashlib
import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curio.operators import transfer

QUEUE = "file_id long, asset_url string, local_dir string, local_filename string"


def made_transport():
    restarts = {}

    def request(url, start):
        """Hosts made up for the test: chunks of 1,000 bytes, and what can go wrong."""
        data = bytes(range(250)) * 40

        def chunks(begin, fail_at=None):
            for at in range(begin, len(data), 1000):
                if at == fail_at:
                    raise ConnectionResetError("peer closed")
                yield data[at : at + 1000]

        if "missing" in url:
            return transfer.Answer(404)
        if "login" in url:
            return transfer.Answer(200, chunks(0), "text/html; charset=utf-8")
        if "dead" in url:
            raise TimeoutError("timed out")
        if "resumes" in url:
            return transfer.Answer(206 if start else 200, chunks(start, fail_at=None if start else 3000))
        if "restarts" in url:
            restarts[url] = restarts.get(url, 0) + 1
            return transfer.Answer(200, chunks(0, fail_at=5000 if restarts[url] == 1 else None))
        return transfer.Answer(200, chunks(0), "text/plain")

    return request


def test_files_arrive_in_chunks_whatever_breaks(spark, tmp_path):
    names = ["plain", "missing", "login", "dead", "resumes", "restarts"]
    rows = [(i, f"http://h{i % 2}/{name}", "a", "f.bin") for i, name in enumerate(names)] + [(9, None, "a", "g")]
    found = transfer.download_files(spark.createDataFrame(rows, QUEUE), made_transport(), str(tmp_path), max_attempts=3)
    found = {r.file_id: r for r in found.collect()}
    whole = hashlib.sha256(bytes(range(250)) * 40).hexdigest()
    assert {i: (r.status, r.attempts, r.size_bytes) for i, r in found.items()} == {
        0: ("SUCCEEDED", 1, 10_000), 1: ("FAILED_LOGIN_REQUIRED", 1, None), 2: ("FAILED_LOGIN_REQUIRED", 1, None),
        3: ("FAILED_SERVER_UNRESPONSIVE", 3, None), 4: ("SUCCEEDED", 2, 10_000), 5: ("SUCCEEDED", 2, 10_000),
        9: ("FAILED_SERVER_UNRESPONSIVE", 0, None),
    }
    assert all(r.checksum_sha256 == whole for r in found.values() if r.status == "SUCCEEDED")
    stored = [name for _, _, names in os.walk(tmp_path) for name in names if not name.startswith(".")]
    assert stored == ["f.bin"] * 3


def test_the_supplied_transport_reads_urls_and_lists_archives(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "in.zip", "w") as archive:
        archive.writestr("x/y.txt", "text " * 9000)
    rows = [(1, f"file://{tmp_path}/in.zip", None, "a.zip"), (2, f"file://{tmp_path}/none", None, "b")]
    transport = transfer.http_transport(lambda url: {"X-Made-Up": "1"}, chunk_bytes=100)
    found = transfer.download_files(spark.createDataFrame(rows, QUEUE), transport, f"{tmp_path}/out").orderBy("file_id")
    one, two = found.collect()
    assert one.size_bytes == os.path.getsize(tmp_path / "in.zip") and [m.member_name for m in one.members] == ["x/y.txt"]
    assert two.status == "FAILED_SERVER_UNRESPONSIVE" and two.local_path is None


def test_files_move_once_and_never_over_each_other(spark, tmp_path):
    projects = spark.createDataFrame(
        [(1, "T", "r", "p", "v1"), (2, "T", "r", "p", "v2"), (3, "T", "r", "a/../b", None), (4, "About us", None, None, None)],
        "id long, title string, download_repository_folder string, download_project_folder string, download_version_folder string",
    )
    owners = {10: (1, "a b.txt"), 11: (2, "a b.txt"), 12: (1, "c.txt"), 13: (3, "d.txt"), 14: (99, "e.txt"), 15: (4, "f")}
    files = spark.createDataFrame([(i, *own) for i, own in owners.items()], "id long, project_id long, file_name string")
    os.makedirs(tmp_path / "in")
    for i in owners:
        (tmp_path / "in" / str(i)).write_text(f"text {i}")
    os.makedirs(tmp_path / "new/r/p")
    (tmp_path / "new/r/p/c.txt").write_text("was here before")
    stored = spark.createDataFrame([(i, f"{tmp_path}/in/{i}") for i in owners], "file_id long, path string")

    def run(stored):
        moved = transfer.relocate_files(stored, files, projects, "{source_name}/{dataset_slug}/", f"{tmp_path}/new")
        return {r.file_id: r for r in moved.collect()}

    found = run(stored)
    assert {i: r.new_path for i, r in found.items()} == {
        10: "r/p/a_b.txt", 11: None, 12: None, 13: None, 14: None, 15: "about-us/f",
    }
    for i, row in found.items():
        with open(row.path) as file:
            assert file.read() == f"text {i}"
        assert row.checksum_sha256 == hashlib.sha256(f"text {i}".encode()).hexdigest()
    assert (tmp_path / "new/r/p/c.txt").read_text() == "was here before"
    again = run(spark.createDataFrame([(i, r.path) for i, r in found.items()], "file_id long, path string"))
    assert {i: r.path for i, r in again.items()} == {i: r.path for i, r in found.items()}
    assert not any(r.new_path for r in again.values())


def test_many_tasks_move_the_files_of_a_few_short_rows(spark, tmp_path):
    projects = spark.createDataFrame(
        [(1, "T", "r", "p", None)],
        "id long, title string, download_repository_folder string, download_project_folder string, download_version_folder string",
    )
    files = spark.range(60).select("id", F.lit(1).cast("long").alias("project_id"), F.concat(F.lit("f"), "id").alias("file_name"))
    os.makedirs(tmp_path / "in")
    for i in range(60):
        (tmp_path / "in" / str(i)).write_text(f"text {i}")
    stored = files.select(F.col("id").alias("file_id"), F.concat(F.lit(f"{tmp_path}/in/"), "id").alias("path")).coalesce(1)
    moved = transfer.relocate_files(stored, files, projects, "{source_name}/{dataset_slug}/", f"{tmp_path}/new")
    rows = moved.withColumn("task", F.spark_partition_id()).collect()
    assert {r.new_path for r in rows} == {f"r/p/f{i}" for i in range(60)} and len(rows) == 60
    assert max(Counter(r.task for r in rows).values()) < 30
