"""Streaming jobs over landed tables, run to the end of the available input.

Each run takes a fresh folder under the session's shared folder for its
checkpoint, state and output unless one is given; passing the same folder
again resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.session import run_dir
from curio.sources.tables import Tables
from curio.streaming import progress


def crawl_progress_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Harvest progress per pipeline and query, kept current batch by batch as
    crawl events stream in; returns the table after the last batch."""
    work = work_dir or run_dir(spark, "crawl_progress_stream")
    events = progress.file_stream(spark, folder, "crawl_log")
    q = progress.crawl_progress_stream(events, f"{work}/state", f"{work}/checkpoint", f"{work}/progress")
    q.awaitTermination()
    out = progress.latest_progress(spark, f"{work}/progress")
    if out is None:
        return progress.crawl.harvest_progress(Tables(spark, folder).crawl_log.limit(0))
    return out.select("pipeline_id", "query_label", "resume_page", "records", "open_failed_pages", "complete")


def download_throughput_by_day(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Successful downloads and bytes per UTC day of attempt start.

    Closed days come from the stream's append-only output; days still open
    when the available input ends (within the lateness bound of the newest
    attempt) are computed from the same table in batch, so the result
    covers every attempt.
    """
    work = work_dir or run_dir(spark, "download_throughput_by_day")
    attempts = progress.file_stream(spark, folder, "fetch_outcomes")
    q = (
        progress.daily_throughput(attempts)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/days")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    closed = spark.read.schema("day date, attempts bigint, successes bigint, bytes bigint").parquet(f"{work}/days")
    table = Tables(spark, folder).fetch_outcomes
    last_closed = closed.agg(F.max("day")).first()[0]
    if last_closed is not None:
        # Only attempts of days after the last closed one are read again.
        table = table.filter(F.col("started_at") >= F.lit(last_closed) + F.expr("INTERVAL 1 DAY"))
    open_days = progress.daily_throughput_batch(table).join(closed.select("day"), "day", "left_anti")
    return closed.select(*progress.THROUGHPUT_COLUMNS).unionByName(open_days.select(*progress.THROUGHPUT_COLUMNS))
