"""Streaming jobs: crawl progress kept current as crawl events arrive, and
download throughput per day from a stream of download attempts.

Both read a folder of landed Parquet files as a file stream, so a restart
resumes from the checkpoint and only new files are read. Outputs are
written per micro-batch under the batch id, so a batch that Spark replays
after a failure overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.operators import crawl
from curio.operators.downloads import attempt_succeeded
from curio.session import checkpointed
from curio.sources.tables import read_if_written

QUERY_KEY = ["pipeline_id", "query_label"]
#: Parts of the stored event log, of which a batch reads those of its own queries.
QUERY_GROUPS = 64


def file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 100) -> DataFrame:
    """A stream over the landed Parquet files of one table in `folder`.

    `{table}*.parquet` may be single files, folders of part files, or both.
    """
    folder = folder.rstrip("/")
    schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(f"{folder}/{table}*.parquet")


# ---------------------------------------------------------------------------
# Crawl progress
# ---------------------------------------------------------------------------


def crawl_progress_stream(events: DataFrame, state_dir: str, checkpoint_dir: str, output_dir: str):
    """Start the stream that keeps harvest progress current.

    State is the event log under `state_dir/events`, in one part per group of
    queries and batch. Each batch stores its new events, then recomputes progress
    only for the (pipeline, query) keys it touched, reading only their groups (order
    is event_seq, so late `logged_at` values and events delivered late change
    nothing), and writes their rows under `output_dir`. Returns the StreamingQuery.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        group = F.pmod(F.xxhash64(*QUERY_KEY), F.lit(QUERY_GROUPS)).cast("int")
        events = batch.withColumn("query_group", group)
        events.write.mode("overwrite").partitionBy("query_group").parquet(f"{state_dir}/events/batch={batch_id}")
        touched = checkpointed(events.select("query_group", *QUERY_KEY).distinct())
        # At most QUERY_GROUPS numbers.
        groups = [row.query_group for row in touched.select("query_group").distinct().collect()]
        if groups:
            stored = spark.read.schema(events.schema.add("batch", "long")).parquet(f"{state_dir}/events")
            stored = stored.filter((F.col("batch") <= batch_id) & F.col("query_group").isin(groups))
            own = stored.drop("batch", "query_group").join(touched.drop("query_group"), QUERY_KEY, "left_semi")
            crawl.harvest_progress(own).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    return (
        events.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def latest_progress(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Each query's progress as the last batch that touched it left it."""
    written = read_if_written(spark, output_dir)
    if written is None:
        return None
    latest = written.groupBy(*QUERY_KEY).agg(F.max_by(F.struct("*"), "batch").alias("row"))
    return latest.select("row.*").drop("batch")


# ---------------------------------------------------------------------------
# Throughput per day
# ---------------------------------------------------------------------------

THROUGHPUT_COLUMNS = ["day", "attempts", "successes", "bytes"]


def daily_throughput(attempts: DataFrame, lateness: str = "5 days") -> DataFrame:
    """Attempts, successes and bytes per UTC day of `started_at`, as a stream.

    The watermark is the attempts' `started_at` less the allowed lateness: an
    attempt may arrive up to that long after it started, so none is dropped,
    and a day is emitted once, when the watermark passes its end. Rows equal
    except for `attempt_id` are counted once.
    """
    cols = [c for c in attempts.columns if c != "attempt_id"]
    ok = attempt_succeeded(F.col("http_status"), F.col("content_type"), F.col("checksum_sha256"))
    return (
        attempts.withWatermark("started_at", lateness)
        .dropDuplicates(cols)
        .groupBy(F.window("started_at", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(ok).alias("successes"),
            F.sum(F.when(ok, F.coalesce("size_bytes", F.lit(0))).otherwise(0)).alias("bytes"),
        )
        .select(F.to_date(F.col("w.start")).alias("day"), "attempts", "successes", "bytes")
    )


def daily_throughput_batch(attempts: DataFrame) -> DataFrame:
    """The same figures over a finished table, for days the stream has not closed yet."""
    cols = [c for c in attempts.columns if c != "attempt_id"]
    ok = attempt_succeeded(F.col("http_status"), F.col("content_type"), F.col("checksum_sha256"))
    return (
        attempts.dropDuplicates(cols)
        .groupBy(F.to_date("started_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(ok).alias("successes"),
            F.sum(F.when(ok, F.coalesce("size_bytes", F.lit(0))).otherwise(0)).alias("bytes"),
        )
    )
