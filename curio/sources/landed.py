"""Readers of landed search-result pages: one canonical dataset row per record.

Each reader filters `api_pages` to its source, parses the body once into a
VARIANT (`try_parse_json`, so a truncated body gives null instead of an
error), explodes the record list with its 0-based position, and maps fields
with `try_variant_get`. Fields whose JSON type varies between records
(licence as object or string, ids as number or text) are handled by asking
the variant for its type. Everything is JVM-side and row-local: no reader
shuffles, except the per-query cut-offs of the REST reader (a tiny
aggregate) and the first-per-id rule of the QDR reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curio.functions import vocabulary as V
from curio.functions.text import clean_html
from curio.schema import ASSET, PERSON

# Columns every reader carries ahead of the record's own fields: where the
# record was landed and its arrival order (query_rank, page_no, page_id, position).
PAGE_COLUMNS = ["page_id", "query_rank", "query_string", "page_no", "request_url"]
ARRIVAL_ORDER = ["query_rank", "page_no", "page_id", "position"]

_STRING_ARRAY = T.ArrayType(T.StringType())
_PERSONS = T.ArrayType(PERSON)
_ASSETS = T.ArrayType(ASSET)


def vget(v: Column, path: str, dtype: str = "string") -> Column:
    """The value at `path` cast to `dtype`, null when absent or not castable."""
    return F.try_variant_get(v, path, dtype)


def vtype(v: Column) -> Column:
    """The JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, ... or null."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v) == "OBJECT", F.lit(False))


def non_empty_string(v: Column) -> Column:
    """The variant's text when it is a non-empty JSON string, else null."""
    return F.when((vtype(v) == "STRING") & (vget(v, "$") != ""), vget(v, "$"))


def parsed_pages(api_pages: DataFrame, source_name: str, require_ok: bool = True) -> DataFrame:
    """Pages of one source whose body parses as JSON, with the parsed `doc`."""
    pages = api_pages.filter(F.col("source_name") == source_name)
    if require_ok:
        pages = pages.filter(F.col("http_status") == 200)
    pages = spread(pages.select(*PAGE_COLUMNS, "body"))
    return pages.select(*PAGE_COLUMNS, F.try_parse_json("body").alias("doc")).filter(F.col("doc").isNotNull())


def unparsable_pages(api_pages: DataFrame, source_name: str) -> DataFrame:
    """Pages of one source, status 200, whose body is missing or not valid JSON."""
    pages = api_pages.filter((F.col("source_name") == source_name) & (F.col("http_status") == 200))
    return pages.filter(F.try_parse_json("body").isNull()).select("page_id", "request_url")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's parallelism when the input has
    fewer partitions than that (a few large landed files); large inputs
    already arrive in many splits and pass through without a shuffle.

    Per-record work once a page is parsed (HTML cleaning in Python,
    nested mappings) is far heavier than the scan, so it must not stay in
    the handful of tasks that read the files.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def explode_list(pages: DataFrame, path: str) -> DataFrame:
    """One row per element of the list at `path`, with its 0-based `position`."""
    return pages.select(
        *PAGE_COLUMNS,
        F.posexplode(vget(F.col("doc"), path, "array<variant>")).alias("position", "item"),
    )


def suffix_type(name: Column) -> Column:
    """File type from a name: text after the last dot, case kept; '' without a dot."""
    return F.when(
        F.coalesce(name, F.lit("")) != "",
        F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(F.lit("")),
    )


def prefixed_doi(doi: Column) -> Column:
    """https://doi.org/ form of a DOI: any http(s)://doi.org/ prefix replaced."""
    return F.when(
        doi.isNotNull(),
        F.concat(F.lit("https://doi.org/"), F.regexp_replace(doi, r"^https?://doi\.org/", "")),
    )


def licence_text(lic: Column) -> Column:
    """An object's id, else its title, else ''; a string passes; null stays null."""
    return F.when(
        is_object(lic), F.coalesce(vget(lic, "$.id"), vget(lic, "$.title"), F.lit(""))
    ).otherwise(vget(lic, "$"))


def leading_year(text: Column) -> Column:
    """The first four characters as an integer, else null."""
    head = F.substring(text, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def _named(people: Column, role: str) -> Column:
    """(name, role) for every element of a JSON array of objects with a non-empty name."""
    arr = F.coalesce(people, F.array().cast("array<variant>"))
    structs = F.transform(
        arr, lambda p: F.struct(vget(p, "$.name").alias("name"), F.lit(role).alias("role"))
    )
    return F.filter(structs, lambda s: F.coalesce(s["name"] != "", F.lit(False)))


def _string_authors(authors: Column) -> Column:
    """AUTHOR rows for array elements that are non-empty JSON strings, in order."""
    arr = F.coalesce(authors, F.array().cast("array<variant>"))
    names = F.transform(arr, lambda a: non_empty_string(a))
    return F.transform(
        F.filter(names, lambda n: n.isNotNull()),
        lambda n: F.struct(n.alias("name"), F.lit(V.ROLE_AUTHOR).alias("role")),
    )


def _asset(url: Column, name: Column, size: Column, ftype: Column) -> Column:
    fields = {"asset_url": url, "local_filename": name, "size_bytes": size, "file_type": ftype}
    return F.struct(
        *[
            (fields[f.name] if f.name in fields else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in ASSET.fields
        ]
    )


def as_assets(files: Column, present: list[str]) -> Column:
    """An array of structs holding some asset fields (`present`) as canonical assets."""
    return F.transform(
        F.coalesce(files, F.array()),
        lambda a: F.struct(
            *[
                (a[f.name] if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in ASSET.fields
            ]
        ),
    )


# ---------------------------------------------------------------------------
# zenodo
# ---------------------------------------------------------------------------


def read_zenodo_records(api_pages: DataFrame, source_name: str = "zenodo", include_files: bool = True) -> DataFrame:
    """One canonical row per object in hits.hits of each good zenodo page.

    A page landed twice yields its rows twice; de-duplication is a separate step.
    """
    hits = explode_list(parsed_pages(api_pages, source_name), "$.hits.hits").filter(is_object(F.col("item")))
    h = F.col("item")
    md = vget(h, "$.metadata", "variant")
    record_id = vget(h, "$.id")
    files = F.coalesce(vget(h, "$.files", "array<variant>"), F.array().cast("array<variant>"))
    if include_files:
        assets = F.transform(
            F.filter(files, lambda f: is_object(f) & (F.schema_of_variant(f) != "OBJECT<>")),
            lambda f: _asset(
                F.coalesce(vget(f, "$.links.self"), F.lit("")),
                vget(f, "$.key"),
                vget(f, "$.size", "bigint"),
                suffix_type(vget(f, "$.key")),
            ),
        )
    else:
        assets = F.array().cast(_ASSETS)
    creators = vget(md, "$.creators", "array<variant>")
    persons = F.concat(_named(creators, V.ROLE_AUTHOR), _named(vget(md, "$.contributors", "array<variant>"), V.ROLE_OTHER))
    first_creator = vget(F.get(F.coalesce(creators, F.array().cast("array<variant>")), 0), "$.name")
    return hits.select(
        *PAGE_COLUMNS,
        "position",
        F.lit(source_name).alias("source_name"),
        record_id.alias("source_dataset_id"),
        F.coalesce(vget(h, "$.links.html"), F.col("request_url")).alias("source_url"),
        vget(md, "$.title").alias("title"),
        clean_html(vget(md, "$.description")).alias("description"),
        prefixed_doi(vget(md, "$.doi")).alias("doi"),
        licence_text(vget(md, "$.license", "variant")).alias("license"),
        leading_year(vget(md, "$.publication_date")).alias("year"),
        vget(md, "$.language").alias("language"),
        vget(md, "$.version").alias("version"),
        vget(md, "$.publication_date").alias("upload_date"),
        record_id.alias("download_project_folder"),
        vget(md, "$.version").alias("download_version_folder"),
        F.coalesce(persons, F.array().cast(_PERSONS)).alias("persons"),
        F.coalesce(vget(md, "$.keywords", "array<string>"), F.array().cast(_STRING_ARRAY)).alias("keywords"),
        first_creator.alias("owner_name"),
        assets.alias("assets"),
        F.to_json(h).alias("raw"),
    )


# ---------------------------------------------------------------------------
# dataverse and qdr (same search envelope, different mappings)
# ---------------------------------------------------------------------------


def _search_items(api_pages: DataFrame, source_name: str) -> DataFrame:
    items = explode_list(parsed_pages(api_pages, source_name), "$.data.items").filter(is_object(F.col("item")))
    gid = non_empty_string(vget(F.col("item"), "$.global_id", "variant"))
    return items.withColumn("global_id", gid).filter(F.col("global_id").isNotNull())


def read_dataverse_records(api_pages: DataFrame, source_name: str = "harvard_dataverse") -> DataFrame:
    """One canonical row per search item with a non-empty string global_id; no files."""
    items = _search_items(api_pages, source_name)
    it, gid = F.col("item"), F.col("global_id")
    bare = F.regexp_replace(gid, "^doi:", "")
    return items.select(
        *PAGE_COLUMNS,
        "position",
        F.lit(source_name).alias("source_name"),
        gid.alias("source_dataset_id"),
        vget(it, "$.url").alias("source_url"),
        vget(it, "$.name").alias("title"),
        clean_html(vget(it, "$.description")).alias("description"),
        F.when(gid.startswith("doi:"), F.concat(F.lit("https://doi.org/"), bare)).alias("doi"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("string").alias("version"),
        vget(it, "$.published_at").alias("upload_date"),
        F.translate(bare, "/", "_").alias("download_project_folder"),
        _string_authors(vget(it, "$.authors", "array<variant>")).alias("persons"),
        F.coalesce(vget(it, "$.keywords", "array<string>"), F.array().cast(_STRING_ARRAY)).alias("keywords"),
        F.lit(None).cast("string").alias("owner_name"),
        F.array().cast(_ASSETS).alias("assets"),
        F.to_json(it).alias("raw"),
    )


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The earliest row per non-null `key` in `order`; rows with a null key all stay.

    An aggregation (`min_by` over a struct of all columns) rather than a window,
    so a key repeated across a third of the input is combined map-side before
    the shuffle instead of landing whole in one task.
    """
    cols = df.columns
    keyed = df.filter(F.col(key).isNotNull())
    firsts = keyed.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("r")
    ).select("r.*")
    return firsts.unionByName(df.filter(F.col(key).isNull()))


def read_qdr_records(api_pages: DataFrame, source_name: str = "syracuse_qdr", max_datasets: int = 5000) -> DataFrame:
    """QDR search items: first occurrence per global_id, then at most
    `max_datasets` per query string, both in arrival order."""
    items = _search_items(api_pages, source_name)
    it, gid = F.col("item"), F.col("global_id")
    persons = _string_authors(vget(it, "$.authors", "array<variant>"))
    rows = items.select(
        *PAGE_COLUMNS,
        "position",
        F.lit(source_name).alias("source_name"),
        gid.alias("source_dataset_id"),
        vget(it, "$.url").alias("source_url"),
        vget(it, "$.name").alias("title"),
        vget(it, "$.description").alias("description"),
        F.regexp_replace(gid, "^doi:", "").alias("doi"),
        leading_year(vget(it, "$.published_at")).alias("year"),
        F.lit(None).cast("string").alias("version"),
        vget(it, "$.published_at").alias("upload_date"),
        gid.alias("download_project_folder"),
        persons.alias("persons"),
        F.coalesce(vget(it, "$.subjects", "array<string>"), F.array().cast(_STRING_ARRAY)).alias("keywords"),
        F.get(persons, 0)["name"].alias("owner_name"),
        F.array().cast(_ASSETS).alias("assets"),
        F.to_json(it).alias("raw"),
    )
    firsts = first_per_key(rows, "source_dataset_id", ARRIVAL_ORDER)
    if max_datasets is None:
        return firsts
    from pyspark.sql import Window

    w = Window.partitionBy("query_string").orderBy(*ARRIVAL_ORDER)
    return firsts.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= max_datasets).drop("_n")


# ---------------------------------------------------------------------------
# generic REST listings
# ---------------------------------------------------------------------------


def read_rest_records(
    api_pages: DataFrame,
    source_name: str = "generic_rest",
    records_path: str = "items",
    fallback_path: str = "data.results",
) -> DataFrame:
    """Object elements of each page's record list, reading every query's pages
    in page order up to its first page whose list is missing, empty or not a list."""
    pages = parsed_pages(api_pages, source_name, require_ok=False)
    doc = F.col("doc")
    primary = vget(doc, f"$.{records_path}", "array<variant>")
    records = F.coalesce(primary, vget(doc, f"$.{fallback_path}", "array<variant>"))
    pages = pages.withColumn("records", records)
    terminal = pages.filter(F.coalesce(F.size("records"), F.lit(0)) == 0)
    cutoffs = terminal.groupBy("query_string").agg(F.min(F.struct("page_no", "page_id")).alias("cut"))
    live = pages.join(cutoffs, "query_string", "left").filter(
        F.col("cut").isNull() | (F.struct("page_no", "page_id") < F.col("cut"))
    )
    items = live.select(*PAGE_COLUMNS, F.posexplode("records").alias("position", "item")).filter(
        is_object(F.col("item"))
    )
    it = F.col("item")
    asset_list = F.coalesce(vget(it, "$.assets", "array<variant>"), F.array().cast("array<variant>"))
    urls = F.filter(
        F.transform(asset_list, lambda a: F.when(vtype(a) == "STRING", vget(a, "$"))), lambda u: u.isNotNull()
    )
    return items.select(
        *PAGE_COLUMNS,
        "position",
        F.lit(source_name).alias("source_name"),
        vget(it, "$.id").alias("source_dataset_id"),
        F.coalesce(vget(it, "$.url"), F.col("request_url")).alias("source_url"),
        vget(it, "$.title").alias("title"),
        vget(it, "$.description").alias("description"),
        urls.alias("asset_urls"),
        F.transform(urls, lambda u: _asset(u, F.lit(None), F.lit(None), F.lit(None))).alias("assets"),
        F.array().cast(_STRING_ARRAY).alias("keywords"),
        F.array().cast(_PERSONS).alias("persons"),
        F.to_json(it).alias("raw"),
    )
