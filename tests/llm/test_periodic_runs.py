import random

from pyspark.sql import functions as F

from curio.llm import periodic_runs


def runs_by_trying(words):
    """Every run, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(
                all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)
            )
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def made_texts():
    draw = random.Random(2)
    for _ in range(600):
        words = [str(draw.randrange(draw.choice([1, 2, 3, 9]))) for _ in range(draw.randint(0, 70))]
        begin, period = draw.randint(0, 40), draw.randint(1, 8)
        for i in range(begin + period, len(words)):
            words[i] = words[i - period] if draw.random() < 0.98 else words[i]
        yield draw.choice([" ", "\n ", "\t"]).join(words)


def test_runs_equal_those_found_by_trying_every_period(spark):
    texts = [None, "", " \x0b ", "one", "é\x85é\xa0 " * 9, "a " * 50_000, *made_texts()]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, found in rows.select("text", periodic_runs.periodic_runs(F.col("text")).alias("found")).collect():
        words = (text or "").encode().split()
        runs = [tuple(r) for r in found.runs]
        assert runs == ([(0, 50_000, 1)] if len(words) == 50_000 else runs_by_trying(words))
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found.collapsed == b" ".join(w for i, w in enumerate(words) if i not in repeated)


def test_an_empty_table_has_no_rows(spark):
    rows = spark.createDataFrame([], "text string, found int")
    assert rows.select("found", periodic_runs.periodic_runs(F.col("text"))).collect() == []
