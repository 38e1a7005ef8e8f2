"""Files that move in chunks: downloads through a caller's transport, and stored files
that change their place. A task needs the same memory for a large file as for a small one.
"""

from __future__ import annotations

import hashlib
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curio.functions import vocabulary as V
from curio.functions.paths import url_host
from curio.operators import cleaning, fetching
from curio.operators.storage import CHUNK_BYTES, dealt_by_file, file_system


@dataclass
class Answer:
    """What a host answers to a request. Its chunks are read once, in order."""

    status: int
    chunks: Iterable[bytes] = ()
    content_type: str | None = None


#: Requests a URL from a byte on. An answer that does start there has status 206. A
#: connection that fails or breaks raises an OSError or an HTTPException.
Transport = Callable[[str, int], Answer]


def http_transport(
    headers_for: Callable[[str], dict[str, str]] | None = None, timeout: float = 60, chunk_bytes: int = CHUNK_BYTES
) -> Transport:
    """A transport for http, https, ftp and file URLs. `headers_for` gives each URL's
    headers, such as an access token for its host."""

    def request(url: str, start: int) -> Answer:
        headers = dict(headers_for(url)) if headers_for else {}
        if start:
            headers["Range"] = f"bytes={start}-"
        try:
            response = urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout)
        except urllib.error.HTTPError as refused:
            return Answer(refused.code)

        def chunks() -> Iterator[bytes]:
            with response:
                while chunk := response.read(chunk_bytes):
                    yield chunk

        return Answer(getattr(response, "status", None) or 200, chunks(), response.headers.get("Content-Type"))

    return request


def _problem(answer: Answer, start: int) -> str | None:
    if answer.status not in (200, 206) or (answer.status == 206 and not start):
        return f"HTTP status {answer.status}"
    return V.HTML_LOGIN_ERROR if "text/html" in (answer.content_type or "").lower() else None


def _download(url: str, path: str, transport: Transport, max_attempts: int) -> dict:
    """Stores one file. A broken connection is taken up where it ended, if the host can;
    the file has its name only once it is whole."""
    system, name = file_system(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    part, attempts, error = f"{name}.part", 0, None
    stream, size, digest = system.open_output_stream(part, compression=None), 0, hashlib.sha256()
    try:
        while attempts < max_attempts:
            attempts += 1
            try:
                answer = transport(url, size)
                error = _problem(answer, size)
                if error:
                    break
                if size and answer.status == 200:
                    stream.close()
                    stream, size, digest = system.open_output_stream(part, compression=None), 0, hashlib.sha256()
                for chunk in answer.chunks:
                    stream.write(chunk)
                    digest.update(chunk)
                    size += len(chunk)
                break
            except (OSError, http.client.HTTPException) as broken:
                error = f"{type(broken).__name__}: {broken}"
    finally:
        stream.close()
    if error:
        system.delete_file(part)
        return {"attempts": attempts, "error_message": error}
    system.move(part, name)
    with system.open_input_file(name) as stored:
        members = fetching.archive_members(path, stored)
    return {"attempts": attempts, "size_bytes": size, "checksum_sha256": digest.hexdigest(), "members": members}


def download_files(
    queue: DataFrame, transport: Transport, root: str, connections_per_host: int = 4,
    max_attempts: int = fetching.MAX_ATTEMPTS, tasks: int | None = None,
) -> DataFrame:
    """Request every file of `queue` (file_id, asset_url, local_dir, local_filename)
    and store those that arrive; the result is that of `fetching.fetch_assets`.

    A host's files are dealt to at most `connections_per_host` tasks, which take one
    after the other. Only broken connections are tried again."""
    wanted = fetching.placed(queue, root)
    slot = F.pmod(F.xxhash64("file_id"), F.lit(connections_per_host))
    key = F.coalesce(url_host(F.col("asset_url")), F.lit("")), slot
    dealt = wanted.select("file_id", "asset_url", "local_path")
    dealt = dealt.repartition(tasks, *key) if tasks else dealt.repartition(*key)
    schema = fetching.STORED_SCHEMA.append(pa.field("attempts", pa.int32())).append(pa.field("error_message", pa.string()))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _download(row["asset_url"], row["local_path"], transport, max_attempts)
                yield pa.RecordBatch.from_pylist([{"file_id": row["file_id"], **found}], schema=schema)

    stored = dealt.filter("asset_url is not null").mapInArrow(
        fetch, f"{fetching.STORED_FIELDS}, attempts int, error_message string"
    )
    missing = F.when(F.col("attempts").isNull(), F.lit(fetching.NO_ANSWER)).otherwise(F.col("error_message"))
    return fetching.judged(wanted.join(stored, "file_id", "left").withColumn("error_message", missing))


# Another layout ------------------------------------------------------------


def new_places(stored: DataFrame, files: DataFrame, projects: DataFrame, layout: str, root: str) -> DataFrame:
    """`stored` (file_id, path) with `new_path`, each file's place under `root` by the
    layout, or null if it stays where it is.

    Of several files with one place the lowest id gets it. Files without a project, or
    with '.' or '..' in their place, stay and keep it from nobody."""
    folders = projects.select(
        F.col("id").alias("project_id"), "title", "download_repository_folder", "download_project_folder",
        "download_version_folder",
    )
    # Only stored files are named.
    named = stored.select("file_id", "path").join(
        files.select(F.col("id").alias("file_id"), "project_id", "file_name"), "file_id"
    )
    placed = cleaning.assign_storage_paths(named.join(folders, "project_id"), root="", layout=layout).select(
        "file_id", "path", F.concat_ws("/", F.nullif("local_dir", F.lit("")), "local_filename").alias("place"),
        F.col("local_dir").isNotNull().alias("allowed"),
    )
    sound = F.col("allowed") & ~F.exists(F.split("place", "/"), lambda s: s.isin(".", ".."))
    # Spark keeps only the first files of a place before it shuffles them.
    claim = F.rank().over(Window.partitionBy("place").orderBy("file_id"))
    first = placed.filter(sound).withColumn("claim", claim).filter("claim = 1")
    target = F.concat(F.lit(root.rstrip("/") + "/"), "place")
    moving = first.filter(F.col("path") != target)
    return stored.join(moving.select("file_id", F.col("place").alias("new_path")), "file_id", "left")


def relocate_files(stored: DataFrame, files: DataFrame, projects: DataFrame, layout: str, root: str) -> DataFrame:
    """Move stored files to their places under `root` by the layout.

    Returns file_id, path (where the file now lies), new_path (its place under `root`,
    null if it stayed), size_bytes and checksum_sha256, read from there. No file is ever
    overwritten: one whose place another file holds stays. A task that runs again finds
    its files moved; a second run moves nothing."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = set()
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                system, name = file_system(row["path"])
                if row["new_path"] is not None:
                    target = f"{root.rstrip('/')}/{row['new_path']}"
                    _, new_name = file_system(target)
                    if system.get_file_info(new_name).type == fs.FileType.NotFound:
                        folder = new_name.rsplit("/", 1)[0]
                        if folder not in made:
                            system.create_dir(folder, recursive=True)
                            made.add(folder)
                        system.move(name, new_name)
                        row["path"], name = target, new_name
                    elif system.get_file_info(name).type == fs.FileType.NotFound:
                        row["path"], name = target, new_name
                    else:
                        row["new_path"] = None
                size, digest = 0, hashlib.sha256()
                with system.open_input_stream(name, compression=None) as stream:
                    while chunk := stream.read(CHUNK_BYTES):
                        size += len(chunk)
                        digest.update(chunk)
                row |= {"size_bytes": size, "checksum_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist(rows, schema=RELOCATED_SCHEMA)

    placed = new_places(stored, files, projects, layout, root).select("file_id", "path", "new_path")
    return dealt_by_file(placed).mapInArrow(
        move, "file_id long, path string, new_path string, size_bytes long, checksum_sha256 string"
    )


RELOCATED_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()), ("path", pa.string()), ("new_path", pa.string()), ("size_bytes", pa.int64()),
        ("checksum_sha256", pa.string()),
    ]
)
