"""Checks over stored files: true size and digest of every file under a folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20


def checksum_files(
    spark: SparkSession, path: str, algo: str = "sha256", glob: str | None = None, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """(path, size, checksum) of every file under `path`, recursively.

    `algo` is one of hashlib's names, or 'none' for a null checksum. Files are
    read in chunks through Arrow's file systems (file, hdfs, s3, gs), so a task
    needs no more memory for a large file than for a small one.
    """
    if algo != "none" and algo not in hashlib.algorithms_guaranteed:
        raise ValueError(f"unknown checksum algorithm {algo!r}")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Without the content column, only the listing is read.
    files = reader.load(path).select("path", F.col("length").alias("size"))
    if algo == "none":
        return files.withColumn("checksum", F.lit(None).cast("string"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uri in batch.column("path").to_pylist():
                system, name = file_system(uri)
                state = hashlib.new(algo)
                with system.open_input_stream(name, compression=None) as stream:
                    while chunk := stream.read(chunk_bytes):
                        state.update(chunk)
                found.append(state.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("size"), pa.array(found, pa.string())], ["path", "size", "checksum"]
            )

    return files.mapInArrow(digest, "path string, size long, checksum string")


def dealt_by_file(rows: DataFrame, file_id: str = "file_id") -> DataFrame:
    """`rows` dealt evenly to as many tasks as a shuffle has, the rows of a file to one.

    For work on the files that short rows name: Spark sizes tasks by the bytes of their
    rows, so a single task would get very many files."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By the id itself, Spark would take over the few tasks of a join by it.
    return rows.repartition(tasks, F.xxhash64(file_id))


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path, and the path in it. Spark writes local files as
    file:/..., which names them unescaped; a path without a scheme is local too."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
