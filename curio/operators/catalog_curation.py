"""Curation over the relational catalogue (projects plus files).

The nested filters in `curation` read a dataset's assets from its own row.
Over the catalogue, a project's files live in another table and one project
may hold a large share of all files, so the files are never gathered into an
array here. Instead each file contributes counters that are summed per
project with a partial (map-side) aggregation, and every filter is a
decision over those counters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curio.functions import vocabulary as V
from curio.functions.paths import asset_class, asset_suffix, slugify, suffix_of, url_path
from curio.operators.curation import allowed_suffixes, blocked_suffixes


def classify_files(files: DataFrame) -> DataFrame:
    """Adds `suffix` and `asset_type` to every catalogue file."""
    suffix = asset_suffix(F.col("file_name"), F.col("asset_url"))
    return files.withColumn("suffix", suffix).withColumn("asset_type", asset_class(F.col("suffix")))


def file_profile(
    files: DataFrame,
    categories: Sequence[str] = ("all",),
    extra_extensions: Sequence[str] = (),
    extra_blocked: Sequence[str] = (),
    exempt: Sequence[str] = (),
) -> DataFrame:
    """Per project_id: counters that every catalogue filter decides on."""
    allowed = allowed_suffixes(categories, extra_extensions)
    blocked = blocked_suffixes(extra_blocked, exempt)
    suffix = asset_suffix(F.col("file_name"), F.col("asset_url"))
    f = files.select("project_id", "asset_url", suffix.alias("suffix"))
    allowed_hit = f["suffix"].isin(*allowed) if allowed else F.lit(False)
    return f.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.coalesce(F.col("asset_url"), F.lit("")) == "").alias("n_empty_url"),
        F.count_if(f["suffix"].isin(*blocked)).alias("n_blocked"),
        F.count_if(f["suffix"].isin(*V.ANALYSIS_SUFFIXES)).alias("n_analysis"),
        F.count_if(f["suffix"].isin(*V.PRIMARY_SUFFIXES) & ~f["suffix"].isin(*V.ANALYSIS_SUFFIXES)).alias("n_primary"),
        F.count_if(allowed_hit).alias("n_allowed"),
    )


def with_profile(projects: DataFrame, files: DataFrame, **profile_options) -> DataFrame:
    """Projects with their file counters; projects without files get zeros."""
    prof = file_profile(files, **profile_options).withColumnRenamed("project_id", "id")
    out = projects.join(prof, "id", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
            ("n_files", "n_empty_url", "n_blocked", "n_analysis", "n_primary", "n_allowed")}
    return out.withColumns(zero)


# Decisions over the counters (true = kept).

def keep_required(title_required: bool = True, has_assets: bool = True, urls_required: bool = True) -> Column:
    keep = F.lit(True)
    if title_required:
        keep = keep & F.coalesce(F.col("title") != "", F.lit(False))
    if has_assets or urls_required:
        keep = keep & (F.col("n_files") > 0)
    if urls_required:
        keep = keep & (F.col("n_empty_url") == 0)
    return keep


def keep_blocklist(bypass_with_analysis_data: bool = True) -> Column:
    if bypass_with_analysis_data:
        return (F.col("n_blocked") == 0) | (F.col("n_analysis") > 0)
    return F.col("n_blocked") == 0


def keep_extensions() -> Column:
    return F.col("n_allowed") > 0


def ratio_column() -> Column:
    return F.try_divide((F.col("n_analysis") + F.col("n_primary")).cast("double"), F.col("n_files").cast("double"))


def keep_ratio(min_primary_ratio: float = 0.5, bypass_with_analysis_data: bool = True) -> Column:
    keep = (F.col("n_files") > 0) & F.coalesce(ratio_column() >= F.lit(float(min_primary_ratio)), F.lit(False))
    if bypass_with_analysis_data:
        keep = keep | (F.col("n_analysis") > 0)
    return keep


def curate_catalog(projects: DataFrame, files: DataFrame, min_primary_ratio: float = 0.5) -> DataFrame:
    """The pre-load steps over the catalogue; `dropped_by` names the first rejecting step."""
    prof = with_profile(projects, files, categories=("all",))
    dropped = (
        F.when(~keep_required(title_required=False, urls_required=False), F.lit("validate_required_fields"))
        .when(~keep_blocklist(), F.lit("blocklist_extensions"))
        .when(~keep_extensions(), F.lit("filter_by_extensions"))
        .when(~keep_ratio(min_primary_ratio), F.lit("extension_ratio_filter"))
    )
    return prof.withColumn("dropped_by", dropped)


def limit_survivors(curated: DataFrame, max_items: int, order_col: str = "id") -> DataFrame:
    """The first max_items kept rows in order; rejected rows do not count.

    A top-k: each partition keeps at most max_items candidates, so the final
    merge is bounded by partitions x max_items, whatever the input size.
    """
    return curated.filter(F.col("dropped_by").isNull()).orderBy(order_col).limit(int(max_items))


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Within each project keep the first file (lowest id) per exact URL; null URLs stay."""
    named = files.filter(F.col("asset_url").isNotNull())
    first = named.groupBy("project_id", "asset_url").agg(F.min_by(F.struct(*files.columns), "id").alias("f"))
    return files.filter(F.col("asset_url").isNull()).unionByName(first.select("f.*"))


def infer_file_types(files: DataFrame) -> DataFrame:
    """A coarse type for untyped files from their URL path's extension."""
    ext = F.regexp_replace(suffix_of(url_path(F.col("asset_url"))), r"^\.", "")
    coarse = F.lit("unknown")
    for key, value in V.COARSE_TYPES.items():
        coarse = F.when(ext == key, F.lit(value)).otherwise(coarse)
    coarse = F.when(F.col("asset_url").isNull(), F.lit("unknown")).otherwise(coarse)
    return files.withColumn("file_type", F.coalesce(F.col("file_type"), coarse))


def project_slugs(projects: DataFrame) -> DataFrame:
    """dataset_slug from the title, else the project folder, else 'dataset'."""
    title = F.col("title")
    folder = F.col("download_project_folder")
    slug = (
        F.when(F.coalesce(title != "", F.lit(False)), slugify(title))
        .when(F.coalesce(folder != "", F.lit(False)), slugify(folder))
        .otherwise(F.lit("dataset"))
    )
    return projects.withColumn("dataset_slug", slug)
