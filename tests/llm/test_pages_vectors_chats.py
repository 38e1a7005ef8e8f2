import hashlib
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from curio.llm import chat_transcripts, jobs, vector_search, web_archive


def test_archives_return_what_was_written(spark, tmp_path):
    long, forged = "é" * 4000, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 60
    pages = [(1, "http://a", long), (2, None, long), (3, "u\nv", "short"), (4, "u", "short"), (5, "u", None), (6, "u", forged)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in jobs.page_archive(spark, str(tmp_path), f"file://{tmp_path}/out").collect()}
    digest = {i: hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in pages}
    size = {i: len((html or "").encode()) for i, _, html in pages}
    assert found == {i: (size[i], digest[i], "revisit" if i == 1 else "response", 2 if i == 1 else None) for i in digest}


def test_oversized_payloads_travel_in_chunks(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "abcdefghij" * 100)], "page_id long, url string, html string")
    records = web_archive.archive_records(pages, chunk_bytes=300)
    assert [len(r.data) for r in records.collect()] == [300, 300, 300, 100]
    files = web_archive.write_archives(records, f"file://{tmp_path}/warc", "2024-01-01T00:00:00Z")
    kept = spark.createDataFrame(files.collect(), files.schema)
    rows = web_archive.read_archives(kept, chunk_bytes=400).orderBy("chunk").collect()
    assert b"".join(r.data for r in rows) == b"abcdefghij" * 100
    assert [(r.bytes, r.last) for r in rows] == [(400, False), (800, False), (1000, True)]
    assert rows[0].digest == hashlib.sha1(b"abcdefghij" * 40).hexdigest()


def test_repeated_rows_become_whole_records(spark, tmp_path):
    html = "abcdefghij" * 100
    pages = spark.createDataFrame([(1, "u", html)] * 3, "page_id long, url string, html string").coalesce(1)
    records = web_archive.archive_records(pages, chunk_bytes=300)
    files = web_archive.write_archives(records, f"file://{tmp_path}/warc", "2024-01-01T00:00:00Z")
    kept = spark.createDataFrame(files.collect(), files.schema)
    rows = web_archive.read_archives(kept, data=False).collect()
    assert [(r.bytes, r.digest) for r in rows] == [(1000, hashlib.sha1(html.encode()).hexdigest())] * 3


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(size=(700, 12)), 1)
    vectors[100:350] = vectors[3]  # one very common vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = table.select("vec_id", vector_search.whole_components(F.col("embedding")).alias("vector"))
    found = vector_search.top_inner_products(whole, F.col("vec_id") % 50 == 0).collect()
    scaled = np.floor(256 * vectors)
    scores = scaled @ scaled.T
    expected = []
    for query in range(0, 700, 50):
        others = [i for i in np.lexsort((np.arange(700), -scores[query])) if i != query][:5]
        expected += [(query, n, i, int(scores[query, i])) for n, i in enumerate(others, 1)]
    assert sorted(map(tuple, found)) == expected
    in_passes = vector_search.top_inner_products(whole, F.col("vec_id") % 50 == 0, pass_bytes=1024)
    assert sorted(map(tuple, in_passes.collect())) == expected
    assert vector_search.top_inner_products(whole.limit(0), F.lit(True)).count() == 0


def test_a_repeated_id_asks_once_with_its_first_vector(spark):
    rows = [(1, [5.0, 1.0]), (1, [2.0, 9.0]), (2, [3.0]), (3, [1.0, 4.0]), (3, [1.0, 4.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.top_inner_products(table, F.col("vec_id") == 1).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 38), (1, 2, 3, 38), (1, 3, 2, 6)]


def test_roles_of_marked_and_unmarked_turns():
    # An invented conversation.
    transcript = "Q: Is it on?\nA: Yes.\nIt has been on since noon.\n### Human\nThanks <|end|>\n[assistant] Any time."
    turns = chat_transcripts.RoleModel().turns(transcript)
    assert turns == [
        ("user", "Is it on?"), ("assistant", "Yes.\nIt has been on since noon."),
        ("user", "Thanks <|end|>"), ("assistant", "Any time."),
    ]
    assert chat_transcripts.render(turns).count("<|end|>") == 4
    assert chat_transcripts.RoleModel().turns(None) == []


def test_model_learns_that_long_turns_are_answers(spark):
    # Invented turns: short questions without a mark, long answers.
    turns = [(c, t, ("user", "assistant")[t % 2], ("short one", "long answer " * 30)[t % 2]) for c in range(30) for t in range(6)]
    table = spark.createDataFrame([*turns, (None, None, None, None)], "conv_id long, turn int, role string, text string")
    model = chat_transcripts.train_on(table)
    transcript = "\n".join(text for _, _, _, text in turns[:6])
    parsed = chat_transcripts.parse_transcripts(F.col("t"), model)
    rows = spark.createDataFrame([(transcript,), ("",), (None,)], "t string").select(parsed.alias("p")).collect()
    assert rows[0].p.roles == ["user", "assistant"] * 3
    assert rows[1].p.roles == rows[2].p.roles == []


def test_best_path_equals_all_paths():
    draw = np.random.default_rng(7)
    model = chat_transcripts.RoleModel(seen=np.log(draw.dirichlet(np.ones(16), 3)))
    for _ in range(20):
        lines = [(draw.choice([None, None, "user", "assistant"]), int(draw.integers(16))) for _ in range(5)]
        steps = list(model._steps(lines))

        def probability(path):
            score = model.first[path[0]] + steps[0][1][path[0]]
            return score + sum(c[a, b] + seen[b] for (c, seen), a, b in zip(steps[1:], path, path[1:]))

        best = max(product(range(3), repeat=5), key=probability)
        assert np.isclose(probability(model.decode(lines)), probability(best))
        assert np.isclose(model.passage(lines)[3, :3].max(), probability(best))


def test_parts_are_read_as_one_transcript(spark):
    # Invented lines: questions are short, answers long, few are marked.
    draw = np.random.default_rng(3)
    model = chat_transcripts.RoleModel(seen=np.log(draw.dirichlet(np.ones(16), 3)))
    marks = ["", "", "", "Q: ", "A: "]
    lines = [str(draw.choice(marks)) + "word " * int(draw.integers(1, 80)) for _ in range(60)]
    whole = [role for role, text in model.turns("\n".join(lines)) for _ in text.split("\n")]
    parts = [("long", n, "\n".join(lines[n * 6 : n * 6 + 6]), n) for n in range(10)]
    parts += [("long", 10, None, 0), ("long", -1, "\n", 0), ("short", 0, "Q: x", 0), (None, None, None, None), (None, None, "A: x", 1)]
    table = spark.createDataFrame(parts, "conv_id string, part int, transcript string, before int")
    rows = chat_transcripts.parse_in_parts(table, model).collect()
    assert sorted(map(str, (r[:4] for r in rows))) == sorted(map(str, parts))
    found = []
    for row in sorted((r for r in rows if r.conv_id == "long"), key=lambda r: r.part):
        for turn in filter(None, row.parsed.chat.split("<|end|>\n")):
            role, text = turn.removeprefix("<|").split("|>\n")
            found += [role] * len(text.strip().split("\n"))
    assert found == whole and len(set(whole)) > 1
    assert {tuple(r.parsed.roles) for r in rows if r.conv_id is None} == {(), ("assistant",)}
    assert chat_transcripts.parse_in_parts(table.limit(0), model).count() == 0
