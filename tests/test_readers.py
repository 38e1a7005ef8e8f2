"""Readers checked against a plain-Python reading of the same landed pages,
and end-to-end phases checked for agreement between batch and stream."""

import html
import json
import re

import pandas as pd
import pytest

from curio.plans import harvest_jobs as H
from curio.plans import pipelines as P


def _pages(folder, source):
    df = pd.read_parquet(f"{folder}/api_pages.parquet")
    return df[df.source_name == source]


def _clean(text):
    if text is None:
        return None
    t = re.sub(r"<[^>]*>", "", html.unescape(text))
    t = re.sub(r"\s+", " ", t).strip()
    return t or None


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_zenodo_reader_matches_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = {}
    for p in _pages(folder, "zenodo").itertuples():
        if p.http_status != 200 or p.body is None:
            continue
        try:
            doc = json.loads(p.body)
        except ValueError:
            continue
        hits = ((doc.get("hits") or {}) if isinstance(doc, dict) else {}).get("hits") or []
        for i, h in enumerate(hits):
            if not isinstance(h, dict):
                continue
            md = h.get("metadata") or {}
            rid = h.get("id")
            want[(p.page_id, i)] = (
                None if rid is None else str(rid),
                ((h.get("links") or {}).get("html")) or p.request_url,
                _clean(md.get("description")),
                [f.get("key") for f in (h.get("files") or []) if f],
            )
    got = {
        (r.page_id, r.position): (r.source_dataset_id, r.source_url, r.description, [a.local_filename for a in r.assets])
        for r in H.read_zenodo_records(spark, folder).collect()
    }
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0], k
        assert got[k][1] == want[k][1], k
        assert got[k][3] == want[k][3], k
        # Python's \s also covers a few control separators Java's does not.
        assert (got[k][2] or "").split() == (want[k][2] or "").split(), k


def test_rest_reader_stops_at_first_empty_page(spark, sf001):
    pages = _pages(sf001, "generic_rest")
    want = set()
    for q, group in pages.groupby("query_string"):
        for p in group.sort_values(["page_no", "page_id"]).itertuples():
            try:
                doc = json.loads(p.body) if p.body is not None else None
            except ValueError:
                continue
            if doc is None:
                continue
            items = doc.get("items") if isinstance(doc, dict) else None
            if not isinstance(items, list):
                items = ((doc.get("data") or {}).get("results")) if isinstance(doc, dict) and isinstance(doc.get("data"), dict) else None
            if not isinstance(items, list) or not items:
                break
            want |= {(p.page_id, i) for i, it in enumerate(items) if isinstance(it, dict)}
    got = {(r.page_id, r.position) for r in H.read_rest_records(spark, sf001).collect()}
    assert got == want


def test_stream_ingest_equals_batch_harvest(spark, sf001):
    cols = ["repository_id", "download_project_folder", "version", "project_url", "title"]
    batch = {tuple(r[c] for c in cols) for r in P.harvest_zenodo_catalog(spark, sf001).collect()}
    stream = {tuple(r[c] for c in cols) for r in P.incremental_ingest(spark, sf001).collect()}
    assert batch == stream


def test_project_merge_is_idempotent(spark, sf001):
    from curio.operators import harvest
    from curio.sources.tables import Tables

    incoming = H.zenodo_incoming(spark, sf001)
    once = harvest.upsert_projects(Tables(spark, sf001).catalog_projects, incoming).drop("_touched_ord")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = harvest.upsert_projects(once, incoming).drop("_touched_ord")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
