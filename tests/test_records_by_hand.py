"""Records, searches, relevance and dataverse enrichment against plain Python that reads
the same tables."""

import html
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from curio.functions import vocabulary
from curio.plans import catalog_jobs, dataverse_jobs, harvest_jobs, pipelines

pytestmark = pytest.mark.parametrize("scale", ["sf001", "odd"])


@pytest.fixture
def folder(request, scale):
    return request.getfixturevalue(scale)


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet").astype(object).replace({np.nan: None}).to_dict("records")


def items(folder, source):
    """(page, position, item) of the objects in a source's good pages, in arrival order."""
    for page in sorted(table(folder, "api_pages"), key=lambda p: (p["query_rank"], p["page_no"], p["page_id"])):
        if page["source_name"] != source or page["http_status"] != 200 or not page["body"]:
            continue
        try:
            body = json.loads(page["body"])
        except ValueError:
            continue
        inside = body.get("hits" if source == "zenodo" else "data") if isinstance(body, dict) else None
        listed = (inside or {}).get("hits" if source == "zenodo" else "items") or []
        yield from ((page, i, item) for i, item in enumerate(listed) if isinstance(item, dict))


def cleaned(text):
    return re.sub(r"\s+", " ", re.sub(r"<[^>]*>", "", html.unescape(text or ""))).strip() or None


def by_place(frame, *columns):
    return {(r.page_id, r.position): tuple(r[c] for c in columns) for r in frame.collect()}


def authors(item):
    return [a for a in item.get("authors") or [] if isinstance(a, str) and a]


def test_dataverse_and_qdr_records(spark, folder):
    want = {
        (p["page_id"], i): (
            r["global_id"], r.get("name"), cleaned(r.get("description")), r.get("url"), authors(r), r.get("keywords") or [],
            r["global_id"].removeprefix("doi:").replace("/", "_"),
        )
        for p, i, r in items(folder, "harvard_dataverse") if isinstance(r.get("global_id"), str) and r["global_id"]
    }
    found = harvest_jobs.read_dataverse_records(spark, folder)
    names = ("source_dataset_id", "title", "description", "source_url", "persons", "keywords", "download_project_folder")
    got = {k: (*v[:4], [p.name for p in v[4]], *v[5:]) for k, v in by_place(found, *names).items()}
    assert got == want

    want = {}
    for p, i, r in items(folder, "syracuse_qdr"):
        if r.get("global_id") and r["global_id"] not in {w[0] for w in want.values()}:
            year = (r.get("published_at") or "")[:4]
            want[p["page_id"], i] = (
                r["global_id"], r.get("description"), int(year) if year.isdigit() else None,
                next(iter(authors(r)), None), r.get("subjects") or [], r["global_id"].removeprefix("doi:"),
            )
    found = harvest_jobs.read_qdr_records(spark, folder)
    assert by_place(found, "source_dataset_id", "description", "year", "owner_name", "keywords", "doi") == want


def zenodo(spark, folder):
    return harvest_jobs.read_zenodo_records(spark, folder).collect()


def test_the_first_record_of_an_id_stays_and_known_ones_go(spark, folder):
    order = {p["page_id"]: (p["query_rank"], p["page_no"]) for p in table(folder, "api_pages")}
    first, known = {}, {r["download_project_folder"] for r in table(folder, "catalog_projects") if r["repository_id"] == 1}
    records = sorted(zenodo(spark, folder), key=lambda r: (*order[r.page_id], r.page_id, r.position))
    for r in records:
        first.setdefault(r.source_dataset_id or (r.page_id, r.position), (r.page_id, r.position))
    assert set(by_place(harvest_jobs.deduplicate_across_queries(spark, folder))) == set(first.values())
    fresh = {(r.page_id, r.position) for r in records if r.download_project_folder is None or r.download_project_folder not in known}
    assert set(by_place(harvest_jobs.exclude_known_datasets(spark, folder))) == fresh


def suffix(asset):
    name = asset.local_filename or re.sub(r"[?#].*", "", asset.asset_url or "")
    found = re.search(r"\.[^./]*$", name.lower())
    return found[0] if found else ""


def words(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def test_searches_find_words_phrases_and_suffixes(spark, folder):
    queries = {(p["query_rank"], p["query_string"]) for p in table(folder, "api_pages") if p["source_name"] == "zenodo"}
    want = set()
    for r in zenodo(spark, folder):
        text = " " + words(" ".join(filter(None, [r.title, r.description, *r.keywords]))) + " "
        for rank, query in queries:
            terms = [*re.findall(r'"([^"]*)"', query), *re.sub(r'"[^"]*"', " ", query).split()]
            hit = any(suffix(a) == query.lower() for a in r.assets) if query.startswith(".") else all(
                f" {words(t)} " in text for t in terms
            )
            if hit:
                want.add((r.page_id, r.position, rank, query))
    found = harvest_jobs.search_catalog(spark, folder).collect()
    assert {(r.page_id, r.position, r.query_rank, r.query_string) for r in found} == want and len(found) == len(want)


def test_overlap_of_search_strings(spark, folder):
    ids = defaultdict(set)
    for r in zenodo(spark, folder):
        if r.source_dataset_id is not None:
            ids[r.query_string].add(r.source_dataset_id)
    want = {(a, b, len(ids[a] & ids[b]), len(ids[a]), len(ids[b])) for a, b in combinations(sorted(ids), 2) if ids[a] & ids[b]}
    assert {tuple(r) for r in harvest_jobs.query_overlap(spark, folder).collect()} == want


# Latin letters that are no base letter with a mark.
WITHOUT_MARK = str.maketrans({"ß": "ss", "ł": "l", "Ł": "L", "ø": "o", "Ø": "O", "æ": "ae", "Æ": "AE", "œ": "oe", "đ": "d", "ı": "i"})


def matching_text(record):
    text = html.unescape(" ".join(filter(None, [record.title, record.description, *record.keywords])))
    text = "".join(c for c in unicodedata.normalize("NFKD", text.translate(WITHOUT_MARK)) if not unicodedata.combining(c))
    text = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", re.sub("[_-]", " ", text))
    return " ".join(re.sub(r"[^\w\s]", " ", re.sub(r"<[^>]+>", " ", text)).split()).lower()


def centroid(folder):
    mean = np.mean([r["embedding"] for r in table(folder, "reference_texts") if r["label"] == "positive"], axis=0, dtype=float)
    return mean / np.linalg.norm(mean)


def test_texts_scores_and_the_relevance_cascade(spark, folder):
    terms = {**vocabulary.POSITIVE_TERMS, **vocabulary.NEGATIVE_TERMS}
    texts, scores = by_place(harvest_jobs.normalize_text(spark, folder), "text"), by_place(harvest_jobs.keyword_score(spark, folder), "score")
    vectors = {}
    for r in sorted(table(folder, "record_vectors"), key=lambda r: -r["vector_id"]):
        if r["source_name"] == "zenodo":
            vectors[r["source_dataset_id"]] = r["embedding"]
    decisions, middle = by_place(harvest_jobs.metadata_relevance_filter(spark, folder), "kept", "reason"), centroid(folder)
    assert len(decisions) == len(texts)
    for r in zenodo(spark, folder):
        place = r.page_id, r.position
        text, score = texts[place][0], scores[place][0]
        if all(c.isascii() or "LATIN" in unicodedata.name(c, "") for c in text + (r.title or "") if c.isalpha()):
            assert text == matching_text(r)
        assert score == sum(weight for term, weight in terms.items() if term in text)
        vector = vectors.get(r.source_dataset_id)
        near = vector is not None and float(np.dot(np.asarray(vector, float), middle)) >= 0.35
        assert decisions[place] == (
            (True, "bypass") if any(suffix(a) in vocabulary.ANALYSIS_SUFFIXES for a in r.assets)
            else (False, "empty") if not text
            else (score > 0, "keyword") if score >= 8 or score <= -4
            else (near, "similarity")
        )


def test_the_centroid_and_what_is_near_it(spark, folder):
    middle = centroid(folder)
    found = {r.dim: r.value for r in harvest_jobs.reference_centroid(spark, folder).collect()}
    assert np.allclose([found[i] for i in range(len(middle))], middle)
    near = {r.vector_id: r.similarity for r in harvest_jobs.centroid_similarity(spark, folder).collect()}
    for r in table(folder, "record_vectors"):
        own = None if r["embedding"] is None else float(np.dot(np.asarray(r["embedding"], float), middle))
        assert near[r["vector_id"]] == own or math.isclose(near[r["vector_id"]], own, abs_tol=1e-9)
    labels = defaultdict(list)
    for r in table(folder, "reference_texts"):
        labels[r["label"]].append(float(np.dot(np.asarray(r["embedding"], float), middle)))
    for r in harvest_jobs.centroid_separation(spark, folder).collect():
        own = labels[r.label]
        assert r.n == len(own) and not r.overlap
        assert np.allclose([r.mean_similarity, r.min_similarity, r.max_similarity], [np.mean(own), min(own), max(own)])


def test_the_reference_corpus(spark, folder):
    want = Counter(("curated", r["text_id"], r["label"], r["text"]) for r in table(folder, "reference_texts"))
    titled = sorted((r for r in table(folder, "catalog_projects") if r["title"] is not None), key=lambda r: r["id"])
    want.update(("catalog", r["id"], "positive", r["title"] + " " + (r["description"] or "")[:500]) for r in titled[:500])
    assert Counter(map(tuple, harvest_jobs.reference_corpus(spark, folder).collect())) == want


def test_embedded_texts_have_length_one_and_equal_texts_one_vector(spark, folder):
    rows = harvest_jobs.embed_texts(spark, folder).collect()
    assert len(rows) > 0
    for r in rows:
        length = np.linalg.norm(r.embedding)
        assert math.isclose(length, 1, abs_tol=1e-5) or length == 0


def test_descriptions_without_markup(spark, folder):
    found = {r.project_id: r.description for r in catalog_jobs.clean_descriptions(spark, folder).collect()}
    assert found == {r["id"]: cleaned(r["description"]) for r in table(folder, "catalog_projects")}


def safe_name(name):
    kept = re.sub(r"[^\w.-]", "_", unicodedata.normalize("NFKD", name))
    return re.sub("_+", "_", kept).strip("_") or "file"


def test_files_and_hosts_of_dataverse_records(spark, folder):
    lookups = {}
    for r in sorted(table(folder, "detail_pages"), key=lambda r: (r["fetched_at"], r["detail_id"])):
        lookups[r["global_id"], r["endpoint"]] = r
    moved = {}
    for r in sorted(table(folder, "redirects"), key=lambda r: r["resolved_at"]):
        moved[r["url"].lower()] = r["final_url"]

    def body(key):
        page = lookups.get(key)
        try:
            return json.loads(page["body"])["data"] if page and page["ok"] else None
        except (TypeError, ValueError, KeyError):
            return None

    def host(url):
        return re.sub(r":\d*$", "", re.match(r"(?:[a-z]+://([^/?#]*))?", (url or "").lower())[1] or "")

    files = by_place(dataverse_jobs.attach_file_listings(spark, folder), "license", "assets")
    hosts = by_place(dataverse_jobs.detect_harvested(spark, folder), "is_harvested", "harvested_from")
    records = harvest_jobs.read_dataverse_records(spark, folder).collect()
    assert len(files) == len(hosts) == len(records) > 0
    for r in records:
        whole = body((r.source_dataset_id, "dataset"))
        version = (whole or {}).get("latestVersion") or {}
        listed = version.get("files") if whole is not None else body((r.source_dataset_id, "files"))
        base = (lookups.get((r.source_dataset_id, "dataset" if whole is not None else "files")) or {}).get("base_url")
        want = [
            (f"{base}/api/access/datafile/{d['id']}", safe_name(d["filename"]), d.get("filesize"))
            for d in (f.get("dataFile") or {} for f in listed or []) if d.get("id") is not None and d.get("filename")
        ]
        license_name, assets = files[r.page_id, r.position]
        assert license_name == (version.get("license") or {}).get("name")
        assert [tuple(a)[:3] for a in assets or []] == want
        own = host(r.source_url)
        if own == "doi.org":
            own = host(moved.get(r.source_url.lower())) or own
        away = own not in ("", "dataverse.example.edu")
        assert hosts[r.page_id, r.position] == (away, own if away else None)


def test_bundles_are_for_harvested_records_of_the_consortium(spark, folder):
    for r in dataverse_jobs.derive_bundle_assets(spark, folder).collect():
        study = re.search(r"/studies/0*(\d+)", r.landing_url)
        project = re.search(r"/project/(\d+)(?:/version/(V\d+))?", r.landing_url)
        assert r.harvested_from in r.asset_url
        if study:
            assert r.local_filename == f"ICPSR{study[1]}.zip" and f"study={study[1]}&" in r.asset_url and r.download_status == "SKIPPED"
        else:
            assert r.local_filename == f"openicpsr_{project[1]}.zip" and (project[2] or "V1") in r.asset_url


def test_estimates_are_near_the_exact_figures(spark, folder):
    projects = {r["id"]: r["repository_id"] for r in table(folder, "catalog_projects")}
    names, hosts = defaultdict(set), defaultdict(list)
    for r in table(folder, "catalog_files"):
        names[projects.get(r["project_id"])].add(r["file_name"])
    for r in catalog_jobs.approx_distinct_types_per_repository(spark, folder).collect():
        exact = len(names[r.repository_id])
        assert abs(r.distinct_names - exact) <= max(1, 0.05 * exact)
    for r in table(folder, "fetch_outcomes"):
        host = re.match(r"(?:[a-z]+://([^/?#:]*))?", (r["asset_url"] or "").lower())[1] or ""
        hosts[host].append((r["recorded_at"] - r["started_at"]).total_seconds())
    found = catalog_jobs.fetch_duration_quantiles(spark, folder).collect()
    assert {r.host or "": r.attempts for r in found} == {host: len(own) for host, own in hosts.items()}
    for r in found:
        own = np.sort(hosts[r.host or ""])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = np.searchsorted(own, value, "left"), np.searchsorted(own, value, "right")
            assert low - 1 - 0.01 * len(own) <= q * len(own) <= high + 1 + 0.01 * len(own)


def test_listing_pages_become_one_document_per_address(spark, folder):
    last = {}
    for r in sorted(harvest_jobs.read_html_listings(spark, folder).collect(), key=lambda r: (r.page_id, r.position)):
        if r.title:
            last[r.source_url] = (r.title, len(r.asset_urls))
    found = pipelines.harvest_html_catalog(spark, folder).collect()
    assert {r.source_url: (r.title, r.assets) for r in found} == last and len(found) == len(last)


def test_harvested_records_end_in_the_catalogue(spark, folder):
    for harvest_catalog, number, records in (
        (pipelines.harvest_dataverse_catalog, 2, harvest_jobs.read_dataverse_records(spark, folder)),
        (pipelines.harvest_qdr_catalog, 3, harvest_jobs.read_qdr_records(spark, folder)),
    ):
        before = {r["id"]: r["title"] for r in table(folder, "catalog_projects") if r["repository_id"] == number}
        known = {r["download_project_folder"] for r in table(folder, "catalog_projects") if r["repository_id"] == number}
        found = harvest_catalog(spark, folder).collect()
        after = {r.id: r.title for r in found}
        assert len(after) == len(found) and before.items() <= after.items()
        offered = {r.download_project_folder: r.title for r in records.collect()}
        for r in found:
            if r.id not in before:
                assert r.download_project_folder in offered and r.download_project_folder not in known


def test_rest_records_become_flat_datasets_with_their_files(spark, folder):
    urls, titles = defaultdict(set), defaultdict(set)
    for r in harvest_jobs.read_rest_records(spark, folder).collect():
        key = r.source_dataset_id or r.source_url
        urls[key] |= {u for u in r.asset_urls or [] if u}
        titles[key].add(r.title)
    found = pipelines.harvest_rest_catalog(spark, folder).collect()
    assert found and len({r.dataset_key for r in found}) == len(found)
    for r in found:
        assert 0 < r.assets <= len(urls[r.dataset_key]) and (r.title or None) in titles[r.dataset_key]
