from curio.operators import harvest


def test_any_number_of_searches_in_one_pass(spark):
    # Invented datasets and searches.
    rows = [
        (1, 0, "a", "Interview-Study of nurses", None, ["care"], [("x.NVPX", "u")]),
        (1, 1, "b", None, None, None, None),
        (2, 0, "c", "study interview", "Nurses’ care", [], [("", "http://h/f.txt")]),
    ]
    schema = (
        "page_id long, position int, source_dataset_id string, title string, description string, "
        "keywords array<string>, assets array<struct<local_filename:string,asset_url:string>>"
    )
    searches = ['"interview study"', 'CARE "of nurses"', "care care", ".nvpx", ".TXT", "", '"', '""', "nurse", "."]
    searches += [f"absent{n}" for n in range(20_000)]
    queries = spark.createDataFrame(list(enumerate(searches)), "query_rank int, query_string string")
    found = harvest.search_catalog(spark.createDataFrame(rows, schema), queries).collect()
    want = [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("c", 2), ("c", 4)]
    assert sorted((r.source_dataset_id, r.query_rank) for r in found) == want
