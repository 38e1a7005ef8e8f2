"""Curation steps over nested `datasets` rows.

Every filter keeps or drops whole datasets and reads only the dataset's own
row (its nested assets), so none of them shuffles. `curate` runs the steps in
order and records the first one that rejects each dataset instead of
dropping it, so kept plus rejected always equals the input.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.functions import vocabulary as V
from curio.functions.paths import asset_class, asset_suffix, slugify, url_path, suffix_of

log = logging.getLogger(__name__)

def _assets() -> Column:
    return F.coalesce(F.col("assets"), F.array())


def _suffix(a: Column) -> Column:
    return asset_suffix(a["local_filename"], a["asset_url"])


def _non_empty(value: Column, dtype_name: str) -> Column:
    """Python truthiness: null, '', 0, false and empty collections are empty."""
    if dtype_name.startswith("array") or dtype_name.startswith("map"):
        return F.coalesce(F.size(value) > 0, F.lit(False))
    if dtype_name == "string":
        return F.coalesce(value != "", F.lit(False))
    if dtype_name == "boolean":
        return F.coalesce(value, F.lit(False))
    if dtype_name in ("int", "bigint", "double", "float", "smallint", "tinyint"):
        return F.coalesce(value != 0, F.lit(False))
    return value.isNotNull()


def allowed_suffixes(categories: Sequence[str], extra_extensions: Sequence[str] = ()) -> list[str]:
    out: set[str] = set()
    for cat in categories:
        if cat in (V.ANALYSIS_DATA, "all"):
            out.update(V.ANALYSIS_SUFFIXES)
        if cat in (V.PRIMARY_DATA, "all"):
            out.update(V.PRIMARY_SUFFIXES)
    out.update(extra_extensions)
    return sorted(out)


def blocked_suffixes(extra_blocked: Sequence[str] = (), exempt: Sequence[str] = ()) -> list[str]:
    blocked = set(V.BLOCKED_SUFFIXES) | {e.lower() for e in extra_blocked}
    return sorted(blocked - {e.lower() for e in exempt})


# ---------------------------------------------------------------------------
# Predicates: one boolean column per step, true when the dataset is kept.
# ---------------------------------------------------------------------------


def required_fields_predicate(ds: DataFrame, required_fields: Sequence[str]) -> Column:
    types = dict(ds.dtypes)
    asset_fields = {"asset_url", "asset_type", "file_type", "local_dir", "local_filename",
                    "checksum_sha256", "size_bytes", "download_status", "error_message",
                    "downloaded_at"}
    keep = F.lit(True)
    for name in required_fields:
        if name == "has_assets":
            keep = keep & (F.size(_assets()) > 0)
        elif name.startswith("assets."):
            attr = name.split(".", 1)[1]
            if attr not in asset_fields:
                log.warning("unknown asset field %r in required fields: every dataset is dropped", attr)
                return F.lit(False)
            kind = "bigint" if attr == "size_bytes" else "string"
            every = F.forall(_assets(), lambda a: _non_empty(a[attr], kind))
            keep = keep & (F.size(_assets()) > 0) & every
        elif name in types:
            keep = keep & _non_empty(F.col(name), types[name])
        else:
            log.warning("unknown required field %r: every dataset is dropped", name)
            return F.lit(False)
    return keep


def blocklist_predicate(extra_blocked=(), exempt=(), bypass_with_analysis_data=True) -> Column:
    blocked = blocked_suffixes(extra_blocked, exempt)
    has_blocked = F.exists(_assets(), lambda a: _suffix(a).isin(*blocked))
    if bypass_with_analysis_data:
        has_analysis = F.exists(_assets(), lambda a: _suffix(a).isin(*V.ANALYSIS_SUFFIXES))
        return ~has_blocked | has_analysis
    return ~has_blocked


def extensions_predicate(categories=(V.ANALYSIS_DATA,), extra_extensions=()) -> Column:
    allowed = allowed_suffixes(categories, extra_extensions)
    if not allowed:
        return F.lit(False)
    return F.exists(_assets(), lambda a: _suffix(a).isin(*allowed))


def ratio_expr() -> Column:
    n = F.size(_assets())
    relevant = F.size(F.filter(_assets(), lambda a: a["asset_type"].isin(V.ANALYSIS_DATA, V.PRIMARY_DATA)))
    return F.try_divide(relevant.cast("double"), n.cast("double"))


def ratio_predicate(min_primary_ratio=0.5, bypass_with_analysis_data=True) -> Column:
    keep = (F.size(_assets()) > 0) & F.coalesce(ratio_expr() >= F.lit(float(min_primary_ratio)), F.lit(False))
    if bypass_with_analysis_data:
        keep = F.exists(_assets(), lambda a: F.coalesce(a["asset_type"] == V.ANALYSIS_DATA, F.lit(False))) | keep
    return keep


# ---------------------------------------------------------------------------
# Transforms: rewrite assets or add columns, keep every row.
# ---------------------------------------------------------------------------


def classify_qda_files(ds: DataFrame) -> DataFrame:
    """Overwrite every asset_type by suffix: analysis, primary or additional data."""
    return ds.withColumn(
        "assets", F.transform(_assets(), lambda a: a.withField("asset_type", asset_class(_suffix(a))))
    )


def infer_filetypes(ds: DataFrame) -> DataFrame:
    """Type untyped assets from the extension of their URL path."""
    def coarse(url: Column) -> Column:
        ext = F.regexp_replace(suffix_of(url_path(url)), r"^\.", "")
        out = F.lit("unknown")
        for key, value in reversed(list(V.COARSE_TYPES.items())):
            out = F.when(ext == key, F.lit(value)).otherwise(out)
        return F.when(url.isNull(), F.lit("unknown")).otherwise(out)

    return ds.withColumn(
        "assets",
        F.transform(
            _assets(),
            lambda a: a.withField("file_type", F.coalesce(a["file_type"], coarse(a["asset_url"]))),
        ),
    )


def deduplicate_assets(ds: DataFrame) -> DataFrame:
    """Keep the first asset per exact URL within each dataset, in order.

    Sort (url, index) pairs, mark the first of each equal run, and map the
    marks back to the original order: O(n log n) per row, not pairwise.
    Assets with a null URL are all kept.
    """
    def dedup(assets: Column) -> Column:
        pairs = F.transform(assets, lambda a, i: F.struct(a["asset_url"].alias("u"), i.alias("i")))
        ordered = F.array_sort(pairs)
        marks = F.transform(
            ordered,
            lambda p, k: F.struct(
                p["i"].alias("i"),
                (p["u"].isNull() | ~p["u"].eqNullSafe(F.get(ordered, k - 1)["u"])).alias("keep"),
            ),
        )
        by_index = F.array_sort(marks)
        flagged = F.zip_with(assets, by_index, lambda a, m: F.when(m["keep"], a))
        return F.filter(flagged, lambda a: a.isNotNull())

    return ds.withColumn("assets", dedup(_assets()))


def slugify_dataset(ds: DataFrame) -> DataFrame:
    """dataset_slug from the title, else the source id, else 'dataset'."""
    title = F.col("title")
    sid = F.col("source_dataset_id")
    slug = (
        F.when(F.coalesce(title != "", F.lit(False)), slugify(title))
        .when(F.coalesce(sid != "", F.lit(False)), slugify(sid))
        .otherwise(F.lit("dataset"))
    )
    return ds.withColumn("dataset_slug", slug)


# ---------------------------------------------------------------------------
# Steps and the chain
# ---------------------------------------------------------------------------


@dataclass
class Step:
    """A curation step: a keep predicate, a row transform, or both."""

    name: str
    predicate: Callable[[DataFrame], Column] | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None


def validate_required_fields_step(required_fields=("has_assets",)) -> Step:
    return Step("validate_required_fields", lambda ds: required_fields_predicate(ds, required_fields))


def blocklist_extensions_step(extra_blocked=(), exempt=(), bypass_with_analysis_data=True) -> Step:
    return Step("blocklist_extensions", lambda ds: blocklist_predicate(extra_blocked, exempt, bypass_with_analysis_data))


def filter_by_extensions_step(categories=(V.ANALYSIS_DATA,), extra_extensions=()) -> Step:
    return Step("filter_by_extensions", lambda ds: extensions_predicate(categories, extra_extensions))


def classify_qda_files_step() -> Step:
    return Step("classify_qda_files", transform=classify_qda_files)


def extension_ratio_filter_step(min_primary_ratio=0.5, bypass_with_analysis_data=True) -> Step:
    return Step("extension_ratio_filter", lambda ds: ratio_predicate(min_primary_ratio, bypass_with_analysis_data))


def deduplicate_assets_step() -> Step:
    return Step("deduplicate_assets", transform=deduplicate_assets)


def slugify_dataset_step() -> Step:
    return Step("slugify_dataset", transform=slugify_dataset)


def infer_filetypes_step() -> Step:
    return Step("infer_filetypes", transform=infer_filetypes)


def production_pre_steps() -> list[Step]:
    """The pre-load curation order: validate, blocklist, extensions (all), classify, ratio."""
    return [
        validate_required_fields_step(("has_assets",)),
        blocklist_extensions_step(),
        filter_by_extensions_step(("all",)),
        classify_qda_files_step(),
        extension_ratio_filter_step(),
    ]


def curate(ds: DataFrame, pre_steps: Sequence[Step], post_steps: Sequence[Step] = ()) -> DataFrame:
    """Apply the steps in order; add `dropped_by` and `dropped_stage` (null when kept).

    A rejected dataset keeps flowing through later transforms, but later
    predicates cannot override the first rejection.
    """
    out = ds.withColumn("dropped_by", F.lit(None).cast("string")).withColumn(
        "dropped_stage", F.lit(None).cast("string")
    )
    for stage, steps in (("pre", pre_steps), ("post", post_steps)):
        for step in steps:
            if step.predicate is not None:
                keep = step.predicate(out)
                rejected = F.col("dropped_by").isNull() & ~F.coalesce(keep, F.lit(False))
                out = out.withColumns(
                    {
                        "dropped_stage": F.when(rejected, F.lit(stage)).otherwise(F.col("dropped_stage")),
                        "dropped_by": F.when(rejected, F.lit(step.name)).otherwise(F.col("dropped_by")),
                    }
                )
            if step.transform is not None:
                out = step.transform(out)
    return out


def kept(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("dropped_by").isNull()).drop("dropped_by", "dropped_stage")
