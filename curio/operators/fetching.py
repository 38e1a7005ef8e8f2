"""Downloading queued files: which answer of a host counts, storing it, unpacking archives.

A transport gives answers as rows (response_id, file_id, http_status, content_type,
error, body), the body in base64, in response_id order per file. Retries are decided
on these rows without their bodies; only the body that counts is joined back.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curio.functions import vocabulary as V
from curio.functions.paths import contains_any, has_dotdot_segment
from curio.operators.downloads import failure_status
from curio.operators.storage import CHUNK_BYTES, dealt_by_file, file_system

MAX_ATTEMPTS = 4
NO_ANSWER = "No answer"
_MEMBER = "array<struct<member_name:string,declared_size:long,compressed_size:long,is_dir:boolean>>"
STORED_FIELDS = f"file_id long, size_bytes long, checksum_sha256 string, members {_MEMBER}"


def answer_error(http_status: Column, content_type: Column, error: Column) -> Column:
    """Why an answer is no file, or null if it is one."""
    return (
        F.when(F.trim(error) != "", error)
        .when(http_status.isNull(), F.lit(NO_ANSWER))
        .when(http_status != 200, F.concat(F.lit("HTTP status "), http_status))
        .when(F.lower(content_type).contains("text/html"), F.lit(V.HTML_LOGIN_ERROR))
    )


def final_answers(answers: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """(file_id, response_id, attempts, error_message): the answer at which requests for
    a file end. Only transient errors are retried, `max_attempts` requests at most."""
    first = Window.partitionBy("file_id").orderBy("response_id")
    tried = (
        answers.select(
            "file_id", "response_id",
            answer_error(F.col("http_status"), F.col("content_type"), F.col("error")).alias("error_message"),
        )
        # Spark keeps only the first rows of a file before it shuffles them.
        .withColumn("attempts", F.row_number().over(first))
        .filter(F.col("attempts") <= max_attempts)
    )
    again = F.coalesce(contains_any(F.col("error_message"), V.TRANSIENT_MARKERS), F.lit(False))
    answer = F.struct("attempts", "response_id", "error_message")
    ends = F.coalesce(F.min(F.when(~again, answer)), F.max(answer))
    return tried.groupBy("file_id").agg(ends.alias("a")).select("file_id", "a.*")


def placed(queue: DataFrame, root: str) -> DataFrame:
    """Queued files with the path at which each will be stored."""
    directory = F.when(~has_dotdot_segment(F.col("local_dir")), F.col("local_dir"))
    path = F.concat_ws("/", F.lit(root), directory, F.col("file_id").cast("string"), F.col("local_filename"))
    return queue.drop("status", "size_bytes", "error_message").withColumn("local_path", path)


def fetch_assets(queue: DataFrame, answers: DataFrame, root: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Request every file of `queue` and store those that arrive.

    `queue` has file_id, local_dir (null: directly under `root`) and local_filename.
    Each file gets a folder of its own named by its id, so equal names never overwrite
    each other, and a repeated task writes the same bytes to the same place. Adds
    local_path, status, attempts, size_bytes, checksum_sha256, error_message and, for
    readable ZIP files, `members`; a file nobody answers for is unresponsive."""
    wanted = placed(queue, root)
    asked = answers.join(wanted.select("file_id"), "file_id", "left_semi")
    ended = final_answers(asked, max_attempts)
    arrived = ended.filter(F.col("error_message").isNull()).select("file_id", "response_id")
    # Short rows are joined first, so that bodies are shuffled for one join only.
    places = arrived.join(wanted.select("file_id", "local_path"), "file_id")
    bodies = (
        answers.select("file_id", "response_id", "body")
        .join(places, ["file_id", "response_id"])
        .select("file_id", "local_path", F.unbase64(F.coalesce("body", F.lit(""))).alias("body"))
    )
    stored = store_bodies(bodies)
    error = F.when(F.col("attempts").isNull(), F.lit(NO_ANSWER)).otherwise(F.col("error_message"))
    found = wanted.join(ended.drop("response_id"), "file_id", "left").join(stored, "file_id", "left")
    return judged(found.withColumn("error_message", error))


def judged(found: DataFrame) -> DataFrame:
    """Requested files with the status that follows from their error, if any."""
    arrived = F.col("error_message").isNull()
    return found.withColumns(
        {
            "status": F.when(arrived, F.lit(V.SUCCEEDED)).otherwise(failure_status(F.col("error_message"))),
            "attempts": F.coalesce("attempts", F.lit(0)),
            "local_path": F.when(arrived, F.col("local_path")),
        }
    )


def store_bodies(bodies: DataFrame) -> DataFrame:
    """Write each `body` to its `local_path`; returns size, digest and archive members by file_id."""
    return dealt_by_file(bodies.select("file_id", "local_path", "body")).mapInArrow(_store, STORED_FIELDS)


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for file_id, path, body in zip(*(batch.column(i).to_pylist() for i in range(3))):
            system, name = file_system(path)
            system.create_dir(name.rsplit("/", 1)[0], recursive=True)
            with system.open_output_stream(name, compression=None) as stream:
                stream.write(body)
            rows.append(
                {
                    "file_id": file_id,
                    "size_bytes": len(body),
                    "checksum_sha256": hashlib.sha256(body).hexdigest(),
                    "members": archive_members(path, io.BytesIO(body)),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=STORED_SCHEMA)


STORED_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("size_bytes", pa.int64()),
        ("checksum_sha256", pa.string()),
        (
            "members",
            pa.list_(
                pa.struct(
                    [
                        ("member_name", pa.string()),
                        ("declared_size", pa.int64()),
                        ("compressed_size", pa.int64()),
                        ("is_dir", pa.bool_()),
                    ]
                )
            ),
        ),
    ]
)


def archive_members(path: str, file) -> list[dict] | None:
    """Members of a ZIP file, open for reading; one without a name if it can't be read."""
    if not path.lower().endswith(".zip"):
        return None
    try:
        with zipfile.ZipFile(file) as archive:
            return [
                {
                    "member_name": m.filename,
                    "declared_size": m.file_size,
                    "compressed_size": m.compress_size,
                    "is_dir": m.is_dir(),
                }
                for m in archive.infolist()
            ]
    except (zipfile.BadZipFile, NotImplementedError, ValueError):
        return [{"member_name": None, "declared_size": None, "compressed_size": None, "is_dir": None}]


def archive_listings(fetched: DataFrame) -> DataFrame:
    """Members of the fetched archives as rows; member_id orders them within an archive."""
    return fetched.select(
        F.col("file_id").alias("archive_file_id"), F.posexplode("members").alias("member_id", "m")
    ).select("archive_file_id", F.col("member_id").cast("long").alias("member_id"), "m.*")


def unpack_archives(fetched: DataFrame, expanded: DataFrame) -> DataFrame:
    """Extract the `expanded` members (archive_file_id, member_id, relative_path) of safe
    archives beside them, under `unpacked/`. Returns (file_id, unpacked), the number of
    members written; members that are encrypted or damaged are passed over."""
    # An archive's own table of contents is the bound of its list.
    lists = expanded.groupBy(F.col("archive_file_id").alias("file_id")).agg(
        F.collect_list(F.struct("member_id", "relative_path")).alias("targets")
    )
    work = dealt_by_file(fetched.select("file_id", "local_path").join(lists, "file_id"))
    return work.select("file_id", "local_path", "targets").mapInArrow(_unpack, "file_id long, unpacked long")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, counts = [], []
        for file_id, path, targets in zip(*(batch.column(i).to_pylist() for i in range(3))):
            system, name = file_system(path)
            folder, done = name.rsplit("/", 1)[0] + "/unpacked", 0
            with system.open_input_file(name) as source, zipfile.ZipFile(source) as archive:
                members = archive.infolist()
                for target in targets:
                    done += _extract(archive, members[target["member_id"]], system, f"{folder}/{target['relative_path']}")
            ids.append(file_id)
            counts.append(done)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64())], ["file_id", "unpacked"])


def _extract(archive: zipfile.ZipFile, member: zipfile.ZipInfo, system, target: str) -> int:
    system.create_dir(target.rsplit("/", 1)[0], recursive=True)
    try:
        with archive.open(member) as packed, system.open_output_stream(target, compression=None) as stream:
            while chunk := packed.read(CHUNK_BYTES):
                stream.write(chunk)
    except (zipfile.BadZipFile, RuntimeError, NotImplementedError):
        return 0
    return 1
