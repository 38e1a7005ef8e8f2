"""The download work queue: attempts, failure classes, policies and scope.

Per-file state is folded with `max_by` aggregations keyed by file, which are
partially aggregated before the shuffle, so a project with very many files
spreads over many tasks. Per-project figures are computed once per project
and joined back; the joined side has one row per project.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.functions import vocabulary as V
from curio.functions.paths import contains_any, url_host
from curio.operators.ordering import number_rows

_URL_RE = r"https?://\S*"
_BLANK_RE = r"^(?U)\s*$"


def attempt_succeeded(http_status: Column, content_type: Column, checksum: Column) -> Column:
    """A download succeeded: status 200, not an HTML page, and a checksum recorded."""
    html = F.coalesce(content_type, F.lit("")).contains("text/html")
    return F.coalesce((http_status == 200) & ~html & checksum.isNotNull(), F.lit(False))


def failure_text(error_message: Column, content_type: Column) -> Column:
    """The error with URLs removed; an HTML page with no error reads as a login page."""
    err = F.regexp_replace(F.coalesce(error_message, F.lit("")), _URL_RE, "")
    html = F.coalesce(content_type, F.lit("")).contains("text/html")
    return F.when(html & err.rlike(_BLANK_RE), F.lit(V.HTML_LOGIN_ERROR)).otherwise(err)


def failure_status(err: Column) -> Column:
    return F.when(contains_any(err, V.ACCESS_MARKERS), F.lit(V.FAILED_LOGIN_REQUIRED)).otherwise(
        F.lit(V.FAILED_SERVER_UNRESPONSIVE)
    )


def classify_failures(outcomes: DataFrame) -> DataFrame:
    """Failed attempts with status, retryable and suppressed.

    Markers are case-sensitive substrings of the error after URLs are
    removed, so a '404' inside a link does not count.
    """
    ok = attempt_succeeded(F.col("http_status"), F.col("content_type"), F.col("checksum_sha256"))
    failed = outcomes.filter(~ok).withColumn("_err", failure_text(F.col("error_message"), F.col("content_type")))
    access = contains_any(F.col("_err"), V.ACCESS_MARKERS)
    transient = contains_any(F.col("_err"), V.TRANSIENT_MARKERS)
    return failed.withColumns(
        {
            "status": failure_status(F.col("_err")),
            "retryable": transient,
            "suppressed": F.col("_err").rlike(_BLANK_RE) | access | transient,
        }
    ).drop("_err")


def with_attempt_status(outcomes: DataFrame) -> DataFrame:
    """Adds `succeeded` and `attempt_status` (SUCCEEDED or the failure class)."""
    ok = attempt_succeeded(F.col("http_status"), F.col("content_type"), F.col("checksum_sha256"))
    err = failure_text(F.col("error_message"), F.col("content_type"))
    return outcomes.withColumns(
        {"succeeded": ok, "attempt_status": F.when(ok, F.lit(V.SUCCEEDED)).otherwise(failure_status(err))}
    )


def last_attempts(outcomes: DataFrame) -> DataFrame:
    """One row per file_id: its last attempt by (recorded_at, attempt_id), plus
    `attempts` = distinct attempt numbers made."""
    cols = [c for c in outcomes.columns if c != "file_id"]
    order = F.struct("recorded_at", "attempt_id")
    last = F.max_by(F.struct(*cols), order)
    agg = outcomes.groupBy("file_id").agg(last.alias("_last"), F.count_distinct("attempt").alias("attempts"))
    return agg.select("file_id", "_last.*", F.col("attempts").cast("int").alias("attempts"))


def distinct_attempts(outcomes: DataFrame) -> DataFrame:
    """Attempts logged twice (equal in everything but attempt_id) count once; the lowest id stays."""
    cols = [c for c in outcomes.columns if c != "attempt_id"]
    return outcomes.groupBy(*cols).agg(F.min("attempt_id").alias("attempt_id"))


def host_failure_rates(outcomes: DataFrame) -> DataFrame:
    last = with_attempt_status(last_attempts(outcomes)).withColumn(
        "host", F.when(F.col("asset_url").isNotNull(), url_host(F.col("asset_url")))
    )
    agg = last.groupBy("host").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("succeeded")).alias("failed"),
        F.count_if(~F.col("succeeded") & (F.col("attempt_status") == V.FAILED_LOGIN_REQUIRED)).alias("login_required"),
    )
    return agg.select(
        "host", "files", "failed", (F.col("failed") / F.col("files")).alias("failure_rate"), "login_required"
    )


def retry_backlog(outcomes: DataFrame, files: DataFrame, max_attempts: int = 4) -> DataFrame:
    """Files whose last attempt failed transiently or unresponsively, with attempts left."""
    last = last_attempts(outcomes)
    ok = attempt_succeeded(F.col("http_status"), F.col("content_type"), F.col("checksum_sha256"))
    err = failure_text(F.col("error_message"), F.col("content_type"))
    retry = contains_any(err, V.TRANSIENT_MARKERS) | (failure_status(err) == V.FAILED_SERVER_UNRESPONSIVE)
    backlog = last.filter(~ok & retry & (F.col("attempts") < max_attempts))
    done = files.filter(F.col("status") == V.SUCCEEDED).select(F.col("id").alias("file_id"))
    backlog = backlog.join(done, "file_id", "left_anti")
    return backlog.select("file_id", "project_id", "attempts", F.col("error_message").alias("last_error"))


def fetch_duration_quantiles(outcomes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of attempt durations per host (rank error 1/accuracy)."""
    dur = (F.unix_micros("recorded_at") - F.unix_micros("started_at")) / F.lit(1e6)
    host = F.when(F.col("asset_url").isNotNull(), url_host(F.col("asset_url")))
    d = outcomes.select(host.alias("host"), dur.alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("host").agg(F.count(F.lit(1)).alias("attempts"), q.alias("q"))
    return agg.select("host", "attempts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def duplicate_files_by_checksum(outcomes: DataFrame) -> DataFrame:
    """Checksums of succeeded downloads held by two or more distinct files."""
    ok = attempt_succeeded(F.col("http_status"), F.col("content_type"), F.col("checksum_sha256"))
    hits = (
        outcomes.filter(ok)
        .select(F.lower("checksum_sha256").alias("checksum"), "file_id", "project_id")
        .distinct()
    )
    agg = hits.groupBy("checksum").agg(
        F.count_distinct("file_id").alias("files"),
        F.count_distinct("project_id").alias("projects"),
        F.sort_array(F.collect_set("file_id")).alias("file_ids"),
    )
    return agg.filter(F.col("files") >= 2)


def reconcile_downloads(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Files on which the catalogue and the recorded attempts disagree, each with the
    first finding that applies; a file's last successful attempt is its proof."""
    ok = attempt_succeeded(F.col("http_status"), F.col("content_type"), F.col("checksum_sha256"))
    attempts = outcomes.groupBy(F.col("file_id").alias("_file")).agg(
        F.max(F.when(ok, F.struct("recorded_at", "attempt_id", "size_bytes"))).alias("proof")
    )
    both = files.select(F.col("id"), "status", F.col("size_bytes").alias("catalog_bytes")).join(
        attempts, F.col("id") == F.col("_file"), "full"
    )
    stored = F.coalesce(F.col("status") == V.SUCCEEDED, F.lit(False))
    proven = F.col("proof").isNotNull()
    finding = (
        F.when(F.col("id").isNull(), F.lit("not_catalogued"))
        .when(stored & ~proven, F.lit("unproven_success"))
        .when(~stored & proven, F.lit("missed_success"))
        .when(stored & (F.col("catalog_bytes") != F.col("proof.size_bytes")), F.lit("size_differs"))
    )
    return both.select(
        F.coalesce("id", "_file").alias("file_id"), finding.alias("finding"), "catalog_bytes",
        F.col("proof.size_bytes").alias("proof_bytes"),
    ).filter(F.col("finding").isNotNull())


def apply_size_cap(files: DataFrame, max_dataset_size_gb: float | None = 1.0) -> DataFrame:
    """Mark all unfinished files of a project too large when its total exceeds the cap."""
    totals = files.groupBy("project_id").agg(F.sum(F.coalesce("size_bytes", F.lit(0))).alias("project_total_bytes"))
    out = files.join(totals, "project_id", "left")
    if max_dataset_size_gb is None:
        return out
    cap = int(max_dataset_size_gb * 1024**3)
    label = f"{max_dataset_size_gb:.1f}"
    over = (F.col("project_total_bytes") > cap) & ~F.coalesce(F.col("status") == V.SUCCEEDED, F.lit(False))
    return out.withColumns(
        {
            "status": F.when(over, F.lit(V.FAILED_TOO_LARGE)).otherwise(F.col("status")),
            "error_message": F.when(over, F.lit(f"Dataset exceeds size cap of {label} GB")).otherwise(
                F.col("error_message")
            ),
        }
    )


def stored_status(files: DataFrame) -> DataFrame:
    """(project_id, key, status): URLs and names share one key space; lowest id wins;
    UNKNOWN and null statuses are ignored."""
    usable = files.filter(F.col("status").isNotNull() & (F.col("status") != V.UNKNOWN))
    by_url = usable.filter(F.col("asset_url").isNotNull()).select("project_id", F.col("asset_url").alias("key"), "id", "status")
    by_name = usable.filter(F.col("file_name").isNotNull()).select("project_id", F.col("file_name").alias("key"), "id", "status")
    keys = by_url.unionByName(by_name)
    return keys.groupBy("project_id", "key").agg(F.min_by("status", "id").alias("stored_status"))


def restore_file_status(queue: DataFrame, files: DataFrame, url_col: str = "asset_url", name_col: str = "file_name") -> DataFrame:
    """Adds `prior_status`: the stored status for the entry's URL, else for its name."""
    stored = stored_status(files)
    s_url = stored.select(F.col("project_id").alias("_pu"), F.col("key").alias("_ku"), F.col("stored_status").alias("_su"))
    s_name = stored.select(F.col("project_id").alias("_pn"), F.col("key").alias("_kn"), F.col("stored_status").alias("_sn"))
    out = queue.join(s_url, (queue["project_id"] == s_url["_pu"]) & (queue[url_col] == s_url["_ku"]), "left")
    out = out.join(s_name, (out["project_id"] == s_name["_pn"]) & (out[name_col] == s_name["_kn"]), "left")
    return out.withColumn("prior_status", F.coalesce("_su", "_sn")).drop("_pu", "_ku", "_su", "_pn", "_kn", "_sn")


def skip_decision(
    prior: Column,
    policy: str = "incremental",
    run_mode: str = "incremental",
    fresh_download: bool = False,
    retry_failed: bool = False,
) -> Column:
    """True when the policy skips a file with this prior status."""
    if policy == "retry":
        skip = prior.isin(V.SUCCEEDED, V.SKIPPED)
        if not retry_failed:
            skip = skip | (prior == V.FAILED_SERVER_UNRESPONSIVE)
    elif fresh_download or run_mode != "incremental":
        skip = prior == V.SKIPPED
    else:
        skip = prior.isin(V.SKIPPED, V.SUCCEEDED)
    return F.coalesce(skip, F.lit(False))


def apply_skip_policy(
    queue: DataFrame,
    policy: str = "incremental",
    run_mode: str = "incremental",
    fresh_download: bool = False,
    retry_failed: bool = False,
    skip_hosts: Sequence[str] = (),
    prior_col: str = "prior_status",
    status_col: str = "status",
    url_col: str = "asset_url",
) -> DataFrame:
    """Adds `skip`; skipped files become SKIPPED unless already SUCCEEDED."""
    skip = skip_decision(F.col(prior_col), policy, run_mode, fresh_download, retry_failed)
    if skip_hosts:
        skip = skip | F.coalesce(contains_any(F.col(url_col), skip_hosts), F.lit(False))
    keep_status = F.coalesce(F.col(status_col) == V.SUCCEEDED, F.lit(False))
    return queue.withColumn("skip", skip).withColumn(
        status_col, F.when(F.col("skip") & ~keep_status, F.lit(V.SKIPPED)).otherwise(F.col(status_col))
    )


def pending_projects(projects: DataFrame, files: DataFrame) -> DataFrame:
    """Projects with an unfinished file that has a URL."""
    unfinished = files.filter(F.col("asset_url").isNotNull() & ~F.coalesce(F.col("status") == V.SUCCEEDED, F.lit(False)))
    return projects.join(unfinished.select(F.col("project_id").alias("id")), "id", "left_semi")


def pending_downloads(projects: DataFrame, files: DataFrame, repository_id: int | None = None) -> DataFrame:
    """Projects with an unfinished file, re-nested with all their downloadable files.

    Files are filtered to pending projects before they are gathered, and
    the gathered list holds only the five queue fields.
    """
    pending = pending_projects(projects, files)
    if repository_id is not None:
        pending = pending.filter(F.col("repository_id") == repository_id)
    downloadable = files.filter(F.coalesce(F.col("asset_url"), F.lit("")) != "").join(
        pending.select(F.col("id").alias("project_id")), "project_id", "left_semi"
    )
    entry = F.struct(
        F.col("id").alias("file_id"), "asset_url", "file_name", "size_bytes", "status"
    )
    nested = downloadable.groupBy("project_id").agg(F.sort_array(F.collect_list(entry)).alias("files"))
    empty = F.array().cast("array<struct<file_id:bigint,asset_url:string,file_name:string,size_bytes:bigint,status:string>>")
    out = pending.join(nested.withColumnRenamed("project_id", "id"), "id", "left")
    return out.withColumn("files", F.coalesce("files", empty)).withColumnRenamed("id", "project_id")


def union_work_queue(collected: DataFrame, pending: DataFrame) -> DataFrame:
    """This run's projects in id order, then pending projects not among them, numbered from 0.

    Both inputs carry `project_id`; collected keeps its first row per id.
    """
    first = collected.groupBy("project_id").agg(F.lit("collected").alias("origin"))
    rest = pending.select("project_id").distinct().join(first, "project_id", "left_anti").withColumn("origin", F.lit("pending"))
    queue = first.unionByName(rest).withColumn("_rank", F.when(F.col("origin") == "collected", 0).otherwise(1))
    return number_rows(queue, ["_rank", "project_id"], "seq").drop("_rank")


def select_download_scope(
    queue: DataFrame, download_all: bool = True, percentage: float = 100, exact_count: int | None = None
) -> DataFrame:
    """Adds `selected`: a prefix of the numbered queue, never a sample."""
    n = F.col("_n")
    if exact_count is not None:
        k = F.greatest(F.lit(1), F.least(n, F.lit(int(exact_count))))
    elif percentage <= 0:
        k = F.lit(0)
    elif not download_all:
        k = F.greatest(F.lit(1), F.floor(n * F.lit(float(percentage)) / F.lit(100.0)))
    else:
        k = n
    counted = queue.withColumn("_one", F.lit(0)).join(
        F.broadcast(queue.groupBy().agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(0))), "_one"
    )
    return counted.withColumn("selected", (n > 0) & (F.col("seq") < k)).drop("_one", "_n")


def format_size(total: Column) -> Column:
    """'unknown' at 0 or below; else base-1024 with one decimal (half to even) and a unit."""
    units = ["B", "KB", "MB", "GB", "TB", "PB"]
    out = None
    for i, unit in reversed(list(enumerate(units))):
        value = total.cast("double") / F.lit(float(1024**i))
        text = F.concat(F.format_string("%.1f", F.bround(value, 1)), F.lit(" " + unit))
        cond = total >= F.lit(1024**i) if i > 0 else F.lit(True)
        out = F.when(cond, text) if out is None else out.when(cond, text)
    return F.when(F.coalesce(total, F.lit(0)) <= 0, F.lit("unknown")).otherwise(out.otherwise(F.lit(None)))


def volume_summary(
    projects: DataFrame, files: DataFrame, restricted_hosts: Sequence[str] = ("dataverse.example.edu",)
) -> DataFrame:
    """Datasets, files, bytes and restricted files a download would touch, as one row."""
    pending = pending_projects(projects, files).select(F.col("id").alias("project_id"))
    touched = files.filter(F.coalesce(F.col("asset_url") != "", F.lit(False))).join(pending, "project_id", "left_semi")
    # Both sides are single rows.
    agg = pending.agg(F.count("*").alias("datasets")).crossJoin(
        touched.agg(
            F.count("*").alias("files"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes"),
            F.count_if(url_host(F.col("asset_url")).isin(*restricted_hosts)).alias("restricted_files"),
        )
    )
    return agg.withColumn("size_label", format_size(F.col("total_bytes")))
