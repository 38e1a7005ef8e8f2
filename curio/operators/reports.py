"""Catalogue reports: status counts, completeness, growth, file census.

File-level counters are first summed per project (partial aggregation,
so a very wide project is combined map-side), and only the per-project rows
are joined to projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curio.functions import vocabulary as V
from curio.functions.paths import asset_class, asset_suffix


def catalog_status(projects: DataFrame, files: DataFrame) -> DataFrame:
    """(metric, n): projects, files, and files per status, zeros included."""
    status_counts = [F.count_if(F.col("status") == s).alias(s) for s in V.ALL_STATUSES]
    f = files.agg(F.count(F.lit(1)).alias("files"), *status_counts)
    rows = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("n")) for m in ["files", *V.ALL_STATUSES]]
    stacked_f = f.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    stacked_p = projects.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit("projects").alias("metric"), "n")
    return stacked_p.unionByName(stacked_f)


def project_file_counts(files: DataFrame) -> DataFrame:
    """Per project_id: total, succeeded, skipped (login or too large), not started."""
    s = F.col("status")
    return files.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == V.SUCCEEDED).alias("succeeded"),
        F.count_if(s.isin(V.FAILED_LOGIN_REQUIRED, V.FAILED_TOO_LARGE)).alias("skipped"),
        F.count_if((s == V.FAILED_SERVER_UNRESPONSIVE) & F.col("error_message").isNull()).alias("not_started"),
    )


def completeness_report(projects: DataFrame, files: DataFrame) -> DataFrame:
    counts = project_file_counts(files).withColumnRenamed("project_id", "id")
    per = projects.select("id", "repository_url").join(counts, "id", "left").fillna(
        0, ["total", "succeeded", "skipped", "not_started"]
    )
    t, s = F.col("total"), F.col("succeeded")
    return per.groupBy("repository_url").agg(
        F.count_if(t == 0).alias("empty"),
        F.count_if((t > 0) & (s == t)).alias("complete"),
        F.count_if((s > 0) & (s < t)).alias("partial"),
        F.count_if((t > 0) & (s == 0) & (F.col("skipped") == t)).alias("all_skipped"),
        F.count_if((t > 0) & (s == 0) & (F.col("not_started") == t)).alias("not_started"),
        F.count(F.lit(1)).alias("projects"),
        F.sum("succeeded").cast("bigint").alias("succeeded_files"),
        F.sum("total").cast("bigint").alias("total_files"),
    )


def catalog_growth_by_month(projects: DataFrame, files: DataFrame) -> DataFrame:
    """Projects and files per download month, with a running project total.

    The month is the first seven characters of download_date when they read
    YYYY-MM; other dates form one null group, listed last and not cumulated.
    """
    head = F.substring("download_date", 1, 7)
    month = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}$"), head)
    counts = files.groupBy("project_id").agg(F.count(F.lit(1)).alias("nf")).withColumnRenamed("project_id", "id")
    per = projects.select("id", month.alias("month")).join(counts, "id", "left")
    agg = per.groupBy("month").agg(
        F.count(F.lit(1)).alias("projects"), F.coalesce(F.sum("nf"), F.lit(0)).cast("bigint").alias("files")
    )
    running = Window.partitionBy(F.col("month").isNull()).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return agg.withColumn(
        "cumulative_projects", F.when(F.col("month").isNotNull(), F.sum("projects").over(running)).cast("bigint")
    ).orderBy(F.col("month").asc_nulls_last())


def file_type_census(files: DataFrame) -> DataFrame:
    suffix = asset_suffix(F.col("file_name"), F.col("asset_url"))
    f = files.select(suffix.alias("suffix"), "size_bytes", "project_id", "status")
    return f.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.coalesce("size_bytes", F.lit(0))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("size_bytes").isNull()).alias("unsized"),
        F.count_distinct("project_id").alias("projects"),
        F.count_if(F.col("status") == V.SUCCEEDED).alias("succeeded"),
    ).withColumn("asset_type", asset_class(F.col("suffix"))).select(
        "suffix", "asset_type", "files", "bytes", "unsized", "projects", "succeeded"
    )


def approx_distinct_types_per_repository(projects: DataFrame, files: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimates of distinct suffixes and file names per repository.

    Files are first folded into one HyperLogLog sketch per project (partial
    aggregation, so a wide project is combined map-side); only these sketches
    are joined to projects and unioned per repository. lg_config_k = 14 has a
    relative standard error of about 0.8%.
    """
    suffix = asset_suffix(F.col("file_name"), F.col("asset_url"))
    per_project = files.select("project_id", suffix.alias("suffix"), "file_name").groupBy("project_id").agg(
        F.hll_sketch_agg("suffix", lg_config_k).alias("s_suffix"),
        F.hll_sketch_agg("file_name", lg_config_k).alias("s_name"),
    )
    repo = projects.select(F.col("id").alias("project_id"), "repository_id")
    joined = per_project.join(repo, "project_id", "left")
    agg = joined.groupBy("repository_id").agg(
        F.hll_union_agg("s_suffix").alias("u_suffix"), F.hll_union_agg("s_name").alias("u_name")
    )
    return agg.select(
        "repository_id",
        F.hll_sketch_estimate("u_suffix").alias("distinct_suffixes"),
        F.hll_sketch_estimate("u_name").alias("distinct_names"),
    )
