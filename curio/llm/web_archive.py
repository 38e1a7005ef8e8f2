"""Web pages written to WARC files and read back, payloads in chunks.

Between Spark and the files a payload is never one value: it travels as rows of
record and chunk number, each of bounded size. The writer streams the chunks of
a record into one gzip member; the reader streams members back into chunk rows
that carry the length and SHA-1 digest of the payload up to their end, so that
the last row of a record has both for the whole.

Of pages with equal payloads only one is stored; the others become revisit
records that name it. Files are written through Arrow's file systems, so the
folder may be any that these reach from every executor (file, hdfs, s3, gs).
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
#: Smaller payloads are stored each time: a revisit record would save nothing.
LEAST_REVISITED = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"


def archive_records(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of `pages` (page_id, url, html), in the order of writing.

    Of equal payloads of at least LEAST_REVISITED bytes, that of the largest
    page_id is a response, all others revisit it and have one row without data.
    A null html is an empty payload; exactly repeated rows become repeated records."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")
    )
    facts = pages.select("page_id", "digest", "size").where(F.col("size") >= LEAST_REVISITED)
    stored = facts.groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
    revisits = (
        facts.distinct()
        .join(stored.where("n > 1"), "digest")
        .where(F.col("page_id") < F.col("stored_id"))
        .select("page_id", "digest", F.col("stored_id").alias("refers_to"))
    )
    records = pages.join(revisits, ["page_id", "digest"], "left").withColumn(
        "chunks",
        F.when(F.col("refers_to").isNotNull() | (F.col("size") == 0), 1).otherwise(
            F.ceil(F.col("size") / chunk_bytes)
        ),
    )
    # Keeps the chunks of repeated rows apart.
    records = records.withColumn("row", F.monotonically_increasing_id())
    data = F.when(
        F.col("refers_to").isNull(),
        F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)),
    )
    return (
        records.select(
            "row", "page_id", "url", "digest", "size", "refers_to", "payload",
            F.explode(F.sequence(F.lit(0), (F.col("chunks") - 1).cast("int"))).alias("chunk"),
        )
        .select("row", "page_id", "url", "digest", "size", "refers_to", "chunk", data.alias("data"))
        .sortWithinPartitions("page_id", "digest", "row", "chunk")
        .drop("row")
    )


def _lines(first: str, fields: dict[str, object]) -> bytes:
    named = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"{first}\r\n{named}\r\n".encode()


def _record_head(row: dict, date: str) -> bytes:
    http = _lines(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": row["size"]},
    )
    revisit = row["refers_to"] is not None
    url = "".join((row["url"] or "").split())
    return (
        _lines(
            "WARC/1.1",
            {
                "WARC-Type": "revisit" if revisit else "response",
                "WARC-Record-ID": f"<{_RECORD}{row['page_id']}>",
                "WARC-Date": date,
                "WARC-Target-URI": url or None,
                "WARC-Payload-Digest": f"sha1:{row['digest']}",
                "WARC-Refers-To": f"<{_RECORD}{row['refers_to']}>" if revisit else None,
                "WARC-Profile": _PROFILE if revisit else None,
                "Content-Type": "application/http;msgtype=response",
                "Content-Length": len(http) + (0 if revisit else row["size"]),
            },
        )
        + http
    )


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes the rows of archive_records, one file per partition, and returns
    (path, records) of the files. `date` is the records' WARC-Date.

    A repeated task writes a file of its own; only files that the result names
    are complete, so keep it (or a checkpoint of it) to read them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, out, member, count = f"{uuid.uuid4().hex}.warc.gz", None, None, 0

        def close_member() -> None:
            if member is not None:
                member.write(b"\r\n\r\n")
                member.close()

        for batch in batches:
            for i in range(len(batch)):
                row = {field: batch.column(field)[i].as_py() for field in batch.schema.names}
                if out is None:
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                if row["chunk"] == 0:
                    close_member()
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0)
                    member.write(_record_head(row, date))
                    count += 1
                if row["data"]:
                    member.write(row["data"])
        if out is not None:
            close_member()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return records.mapInArrow(write, "path string, records long")


def _fields(stream: gzip.GzipFile) -> tuple[dict[str, str], int]:
    """Named lines up to an empty one, names in lower case, and their bytes."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def _page_of(reference: str | None) -> int | None:
    return int(reference.strip("<>").removeprefix(_RECORD)) if reference else None


def read_archive(stream: gzip.GzipFile, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Chunk rows of one archive. `bytes` and `digest` cover the payload up to the
    end of the chunk; a revisit has one row, with those of the page it refers to."""
    while line := stream.readline():
        if not line.strip():
            continue
        head, _ = _fields(stream)
        http, http_bytes = _fields(stream)
        left = int(head["content-length"]) - http_bytes
        row = {
            "page_id": _page_of(head["warc-record-id"]), "record_type": head["warc-type"],
            "refers_to": _page_of(head.get("warc-refers-to")), "chunk": 0,
        }
        if head["warc-type"] == "revisit":
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            yield row | {"data": None, "bytes": int(http["content-length"]), "digest": digest, "last": True}
            continue
        seen, running = 0, hashlib.sha1()
        while True:
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise EOFError(f"the record of page {row['page_id']} ends early")
            left -= len(data)
            seen += len(data)
            running.update(data)
            yield row | {"data": data, "bytes": seen, "digest": running.hexdigest(), "last": left == 0}
            row = row | {"chunk": row["chunk"] + 1}
            if not left:
                break


def read_archives(files: DataFrame, data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of the archives that `files` names in `path`. Without `data`,
    payloads are read and digested, but only each record's last row is returned,
    with null data."""
    schema = pa.schema(
        [
            ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("chunk", pa.int32()), ("data", pa.binary()), ("bytes", pa.int64()),
            ("digest", pa.string()), ("last", pa.bool_()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_stream(name, compression=None) as raw:
                    for row in read_archive(gzip.GzipFile(fileobj=raw), chunk_bytes):
                        if not data:
                            if not row["last"]:
                                continue
                            row["data"] = None
                        waiting.append(row)
                        size += len(row["data"] or b"") + 100
                        if size > 8 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(waiting, schema)
                            waiting, size = [], 0
        yield pa.RecordBatch.from_pylist(waiting, schema)

    return files.select("path").mapInArrow(
        read,
        "page_id long, record_type string, refers_to long, chunk int, data binary, "
        "bytes long, digest string, last boolean",
    )
