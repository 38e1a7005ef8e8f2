"""Harvest-level operators over canonical dataset rows: de-duplication across
queries, known-record exclusion, catalogue merges, documents, searches and
query overlap.

Arrival order is the column tuple (query_rank, page_no, page_id, position);
first-wins and last-wins rules are aggregations with `min_by` / `max_by`
over that tuple, which combine map-side, so a record or key repeated across
a large share of the input never lands whole in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.functions import vocabulary as V
from curio.functions.paths import asset_suffix
from curio.operators.ordering import number_rows
from curio.schema import PROJECT_COLUMNS
from curio.session import checkpointed
from curio.sources.landed import ARRIVAL_ORDER, first_per_key

log = logging.getLogger(__name__)


def _order() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def deduplicate_across_queries(ds: DataFrame) -> DataFrame:
    """The first occurrence of each source id in arrival order; null ids all stay."""
    return first_per_key(ds, "source_dataset_id", ARRIVAL_ORDER)


def exclude_known_datasets(ds: DataFrame, projects: DataFrame, repository_id: int) -> DataFrame:
    """Drop records whose project folder is already catalogued for the repository.

    Versions are ignored; records with a null folder always stay.
    """
    known = (
        projects.filter((F.col("repository_id") == repository_id) & F.col("download_project_folder").isNotNull())
        .select(F.col("download_project_folder").alias("_folder"))
        .distinct()
    )
    return ds.join(known, ds["download_project_folder"] == known["_folder"], "left_anti")


# ---------------------------------------------------------------------------
# Catalogue merge of projects
# ---------------------------------------------------------------------------


def incoming_projects(
    ds: DataFrame,
    repository_id: int,
    repository_url: str,
    repository_folder: str,
    download_date: str,
    download_method: str = V.METHOD_API,
) -> DataFrame:
    """Canonical rows as project rows (all columns but id), with their arrival order."""
    def opt(name: str, default=None) -> Column:
        return F.col(name) if name in ds.columns else F.lit(default).cast("string" if default is None else "boolean")

    harvested = opt("is_harvested", False)
    harvested_from = opt("harvested_from")
    return ds.select(
        F.col("query_string"),
        F.lit(repository_id).cast("int").alias("repository_id"),
        F.lit(repository_url).alias("repository_url"),
        F.col("source_url").alias("project_url"),
        opt("version").alias("version"),
        opt("title").alias("title"),
        opt("description").alias("description"),
        opt("language").alias("language"),
        opt("doi").alias("doi"),
        opt("upload_date").alias("upload_date"),
        F.lit(download_date).alias("download_date"),
        F.lit(repository_folder).alias("download_repository_folder"),
        F.col("download_project_folder"),
        opt("version").alias("download_version_folder"),
        F.lit(download_method).alias("download_method"),
        F.when(F.coalesce(harvested, F.lit(False)), 1).otherwise(0).cast("int").alias("is_harvested"),
        harvested_from.alias("harvested_from"),
        _order().alias("_ord"),
        *[F.col(c) for c in ("keywords", "persons", "license") if c in ds.columns],
    )


def last_per_natural_key(incoming: DataFrame) -> DataFrame:
    """The last incoming row per key: (repository, folder, version) with nulls
    equal, or the project URL for rows without a folder."""
    by_folder = incoming.filter(F.col("download_project_folder").isNotNull())
    by_url = incoming.filter(F.col("download_project_folder").isNull())
    cols = [c for c in incoming.columns]
    last_folder = by_folder.groupBy("repository_id", "download_project_folder", "version").agg(
        F.max_by(F.struct(*cols), F.col("_ord")).alias("r")
    ).select("r.*")
    last_url = by_url.groupBy("project_url").agg(F.max_by(F.struct(*cols), F.col("_ord")).alias("r")).select("r.*")
    return last_folder.unionByName(last_url)


def _placed(projects: DataFrame, incoming: DataFrame) -> DataFrame:
    """The last incoming row per key with `_id`, the project it replaces (null: a new one)."""
    last = last_per_natural_key(incoming)
    by_folder = last.filter(F.col("download_project_folder").isNotNull()).alias("i")
    by_url = last.filter(F.col("download_project_folder").isNull())
    key = ["repository_id", "download_project_folder", "version"]
    # Several current projects may match one row; only the oldest of them is replaced.
    owners = projects.groupBy(*key).agg(F.min("id").alias("_id")).alias("c")
    same = (
        (F.col("c.repository_id") == F.col("i.repository_id"))
        & (F.col("c.download_project_folder") == F.col("i.download_project_folder"))
        & F.col("c.version").eqNullSafe(F.col("i.version"))
    )
    by_folder = checkpointed(by_folder.join(owners, same, "left").select("i.*", "c._id"))
    taken = by_folder.filter(F.col("_id").isNotNull()).select(F.col("_id").alias("id"))
    free = projects.select("id", "project_url").join(taken, "id", "left_anti")
    free = free.groupBy("project_url").agg(F.min("id").alias("_id"))
    return by_folder.unionByName(by_url.join(free, "project_url", "left"))


def changed_projects(projects: DataFrame, incoming: DataFrame) -> DataFrame:
    """The projects that a merge writes, with `_touched_ord` naming the incoming row.

    Rows with a project folder match on (repository, folder, version), nulls
    equal; the last such row per key replaces every value of the matched
    project, nulls included, and keeps its id. Rows without a folder then
    match on project URL, in any repository, a project that no row with a folder
    replaces. Of several matching projects the one of lowest id is replaced and the
    others stay. Unmatched rows become new projects with ids above the current
    maximum, in arrival order. Merging twice is the same as merging once."""
    values = [c for c in PROJECT_COLUMNS if c != "id"]
    placed = checkpointed(_placed(projects, incoming))
    replaced = placed.filter(F.col("_id").isNotNull()).select(
        F.col("_id").alias("id"), *values, F.col("_ord").alias("_touched_ord")
    )
    fresh = number_rows(placed.filter(F.col("_id").isNull()), ["_ord"], name="_n")
    # A global aggregate: exactly one row, so broadcasting it is safe.
    last = F.broadcast(projects.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last")))
    created = fresh.crossJoin(last).select(
        (F.col("_last") + F.col("_n") + 1).cast("bigint").alias("id"), *values, F.col("_ord").alias("_touched_ord")
    )
    return replaced.unionByName(created)


def upsert_projects(projects: DataFrame, incoming: DataFrame) -> DataFrame:
    """The whole projects table after a merge: what `changed_projects` writes and all
    other projects as they are, those with a null `_touched_ord`."""
    changed = checkpointed(changed_projects(projects, incoming))
    same = projects.select(*PROJECT_COLUMNS).join(changed.select("id"), "id", "left_anti")
    return changed.unionByName(same, allowMissingColumns=True)


def child_rows(incoming: DataFrame) -> DataFrame:
    """Keyword, person and licence rows of every project a merge touches, with
    the order (`_ord`) of the incoming row they come from.

    Every last-per-key incoming row either updates or creates a project and
    sets its project URL, so the child rows come straight from those rows,
    without waiting for the merge's new ids.
    """
    src = last_per_natural_key(incoming).select("_ord", "project_url", "keywords", "persons", "license")

    def child(kind: str, pos: Column, value: Column, role: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), pos.cast("int").alias("pos"), value.alias("value"),
                        role.cast("string").alias("role"))

    none = F.lit(None).cast("string")
    kids = F.concat(
        F.transform(F.coalesce("keywords", F.array().cast("array<string>")), lambda k, i: child("keyword", i, k, none)),
        F.transform(
            F.coalesce("persons", F.array().cast("array<struct<name:string,role:string>>")),
            lambda p, i: child("person", i, p["name"], p["role"]),
        ),
        F.when(
            F.coalesce(F.col("license") != "", F.lit(False)),
            F.array(child("license", F.lit(0), F.col("license"), none)),
        ).otherwise(F.array().cast("array<struct<kind:string,pos:int,value:string,role:string>>")),
    )
    # One pass over the merged rows: all three kinds come out of one explode.
    return src.select("_ord", "project_url", F.explode(kids).alias("c")).select("_ord", "project_url", "c.*")


def replace_children(incoming: DataFrame, merged: DataFrame, current: DataFrame | None) -> DataFrame:
    """The child table (project_id, kind, pos, value, role) after a merge.

    `merged` is what upsert_projects returned for `incoming`. Projects it touched
    have exactly the children of the row that wrote them; all others keep those
    in `current`.
    """
    touched = merged.filter(F.col("_touched_ord").isNotNull()).select(
        F.col("id").alias("project_id"), F.col("_touched_ord").alias("_ord")
    )
    columns = ["project_id", "kind", "pos", "value", "role"]
    new = child_rows(incoming).join(touched, "_ord").select(*columns)
    if current is None:
        return new
    return current.select(*columns).join(touched, "project_id", "left_anti").unionByName(new)


# ---------------------------------------------------------------------------
# Documents
# ---------------------------------------------------------------------------


def upsert_documents(current: DataFrame | None, ds: DataFrame, source_name: str) -> DataFrame:
    """Whole-document last write wins per (source, source id); a null id falls
    back to the source URL. Any new document comes after the `current` ones."""
    writes = ds.withColumns({"_source": F.lit(source_name), "_rank": F.lit(1)})
    if current is not None:
        writes = current.withColumn("_rank", F.lit(0)).unionByName(writes, allowMissingColumns=True)
    key_url = F.when(F.col("source_dataset_id").isNull(), F.col("source_url"))
    cols = [c for c in writes.columns if c != "_rank"]
    return (
        writes.withColumn("_key_url", key_url)
        .groupBy("_source", "source_dataset_id", "_key_url")
        .agg(F.max_by(F.struct(*cols), F.struct("_rank", _order().alias("_o"))).alias("d"))
        .select("d.*")
    )


# ---------------------------------------------------------------------------
# Searches
# ---------------------------------------------------------------------------

_NON_WORD = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """Lower-cased words of text, parted by one space."""
    return F.trim(F.regexp_replace(F.lower(text), _NON_WORD, " "))


def search_terms(queries: DataFrame) -> DataFrame:
    """`queries` (query_rank, query_string) with what a dataset needs to be a hit.

    `terms` are the words and quoted phrases that its text must hold. `token` is one
    word or file suffix that every hit has: of a text query the longest word, as long
    words tend to be rare. A query without any word finds nothing and is left out.
    """
    query = F.col("query_string")
    phrases = F.transform(F.regexp_extract_all(query, F.lit('"([^"]*)"')), _words)
    single = F.split(_words(F.regexp_replace(query, '"[^"]*"', " ")), " ")
    terms = F.filter(F.array_distinct(F.concat(phrases, single)), lambda term: term != "")
    by_length = F.transform(
        F.split(F.array_join("terms", " "), " "), lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))
    )
    is_suffix = query.startswith(".")
    parsed = queries.withColumn("terms", F.when(is_suffix, F.array().cast("array<string>")).otherwise(terms))
    token = F.when(is_suffix, F.lower(query)).otherwise(F.array_max(by_length)["word"])
    return parsed.withColumn("token", token).filter(F.col("token") != "")


def searchable_text(ds: DataFrame) -> Column:
    """' ' + lower-cased title, description and keywords, non-word runs as one space + ' '."""
    kw = F.array_join(F.coalesce(F.col("keywords"), F.array().cast("array<string>")), " ")
    joined = F.concat_ws(" ", F.col("title"), F.col("description"), kw)
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(joined), _NON_WORD, " "), F.lit(" "))


def search_catalog(ds: DataFrame, queries: DataFrame) -> DataFrame:
    """One row per (dataset, query) hit; `queries` has query_rank and query_string.

    Queries are looked up by the distinct words and suffixes of each dataset, so a
    text is read once however many queries there are, and only queries whose token it
    has are checked in full. `queries` should be a stored table: Spark then knows its
    size, and sends it to every task if it is small.
    """
    key = ["page_id", "position", "source_dataset_id"]
    assets = F.coalesce("assets", F.array())
    suffixes = F.transform(assets, lambda a: asset_suffix(a["local_filename"], a["asset_url"]))
    texts = ds.select(*key, searchable_text(ds).alias("text"), suffixes.alias("suffixes"))
    tokens = F.array_distinct(F.concat(F.split(F.trim("text"), " "), "suffixes"))
    found = texts.select(*key, "text", F.explode(tokens).alias("token")).join(search_terms(queries), "token")
    holds_all = F.forall("terms", lambda term: F.contains(F.col("text"), F.concat(F.lit(" "), term, F.lit(" "))))
    return found.filter(holds_all).select(*key, "query_rank", "query_string")


def query_overlap(ds: DataFrame) -> DataFrame:
    """Records found in common by each pair of query strings.

    Each record's set of queries is bounded by the number of configured
    queries, so its pairs are generated inside the record's row; the only
    shuffles are the per-record set and the per-pair counts.
    """
    hits = ds.filter(F.col("source_dataset_id").isNotNull()).select("query_string", "source_dataset_id").distinct()
    per_id = hits.groupBy("source_dataset_id").agg(F.array_sort(F.collect_set("query_string")).alias("qs"))
    pairs = per_id.select(
        F.explode(
            F.flatten(
                F.transform(
                    "qs",
                    lambda a, i: F.transform(
                        F.filter("qs", lambda b, j: j > i),
                        lambda b: F.struct(a.alias("query_a"), b.alias("query_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.*")
    shared = pairs.groupBy("query_a", "query_b").agg(F.count(F.lit(1)).alias("shared"))
    sizes = hits.groupBy("query_string").agg(F.count(F.lit(1)).alias("n"))
    a = sizes.select(F.col("query_string").alias("query_a"), F.col("n").alias("ids_a"))
    b = sizes.select(F.col("query_string").alias("query_b"), F.col("n").alias("ids_b"))
    return shared.join(a, "query_a").join(b, "query_b").select("query_a", "query_b", "shared", "ids_a", "ids_b")
