"""Jobs that look after a catalogue, against plain Python over the same tables."""

import html
import json
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from curio.plans import download_jobs, harvest_jobs

pytestmark = pytest.mark.parametrize("scale", ["sf001", "odd"])


@pytest.fixture
def folder(request, scale):
    return request.getfixturevalue(scale)


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet").astype(object).replace({np.nan: None}).to_dict("records")


def suffix(name, url):
    found = re.search(r"\.[^./]*$", (name or re.sub(r"[?#].*", "", url or "")).lower())
    return found[0] if found else ""


def test_import_documents_hold_files_people_and_licence(spark, folder):
    fetched = {r["page_id"]: r["fetched_at"] for r in table(folder, "api_pages")}
    lookups = {}
    for r in sorted(table(folder, "detail_pages"), key=lambda r: (r["fetched_at"], r["detail_id"])):
        if r["endpoint"] == "dataset":
            lookups[r["global_id"]] = r

    def licence(record):
        lookup = lookups.get(record.source_dataset_id)
        try:
            version = json.loads(lookup["body"])["data"]["latestVersion"] if lookup and lookup["ok"] else {}
        except (TypeError, ValueError, KeyError):
            version = {}
        return ((version or {}).get("license") or {}).get("name")

    latest = {}
    for read in (harvest_jobs.read_zenodo_records, harvest_jobs.read_dataverse_records, harvest_jobs.read_qdr_records):
        for r in read(spark, folder).collect():
            own = r.license if read is harvest_jobs.read_zenodo_records else licence(r)
            order = fetched[r.page_id], r.page_id, r.position
            if r.source_url not in latest or latest[r.source_url][0] < order:
                latest[r.source_url] = order, own or None, r.persons or [], r.keywords or []
    ready = {r.project_id: r for r in download_jobs.import_ready_projects(spark, folder).collect()}
    documents = download_jobs.archive_import_package(spark, folder).collect()
    assert {r.project_id for r in documents} == set(ready) and len(documents) == len(ready)
    for r in documents:
        assert (r.license, r.persons, r.keywords) == latest.get(r.project_url, (None, None, [], []))[1:]
        of, counts = ready[r.project_id], Counter(f.asset_type for f in r.files)
        assert counts["analysis_data"] == of.analysis_files and counts["primary_data"] == of.primary_files
        assert sum(f.size_bytes or 0 for f in r.files) == of.total_bytes
        order = [(f.file_name, f.size_bytes is not None, f.size_bytes or 0) for f in r.files]
        assert order == sorted(order)
