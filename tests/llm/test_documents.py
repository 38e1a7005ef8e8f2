import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curio.llm import byte_language, personal_data, quality_rules, simhash_dedup
from curio.llm.components import connected_components, smallest_members

# Made up for the tests: no real person, account or address.
PERSONAL = [
    "a.b@mail.example.com.x@y.z, 1.2.3.4.5 and 300.1.1.1",
    "4111 1111-1111 1111 or 4111111111111112; +1 (017) 555-7713 +",
    "é😀 a@b.com_c@d.e 0.0.0.0 ++49 30 1234567-",
    "1" * 3000 + " " + "a" * 3000 + "@x",
]
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub(r"\D", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = "".join(str(int(d) * (1 + i % 2)) if i % 2 == 0 or int(d) < 5 else str(int(d) * 2 - 9)
                          for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_fixed_formats_equal_plain_matching_and_are_redacted(spark):
    docs = spark.createDataFrame([(t,) for t in [*PERSONAL, "", None]], "text string")
    none = {kind: personal_data.BoostedTrees([], float("inf")) for kind in personal_data.PROPOSED}
    found = personal_data.personal_spans(docs, none)
    for row in found.withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans"))).collect():
        for kind, pattern in FORMATS.items():
            matches = re.finditer(pattern, row.text or "")
            assert [tuple(s) for s in row.spans[kind]] == [m.span() for m in matches if valid(kind, m[0])]
            assert all((row.text or "")[s.start : s.end] not in row.clean for s in row.spans[kind])
        assert (row.clean is None) == (row.text is None)


def test_a_text_of_very_many_spans_is_found_and_redacted(spark):
    rng = np.random.default_rng(9)
    addresses = [".".join(map(str, a)) for a in rng.integers(0, 256, (70_000, 4))]  # made-up addresses
    texts = [" é ".join(addresses), "x@y.z " + "é" * 9000 + " a1.2.3.4.5.6.7.8@h.i " + "b" * 9000]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, found string")
    none = {kind: personal_data.BoostedTrees([], float("inf")) for kind in personal_data.PROPOSED}
    found = personal_data.personal_spans(docs, none)
    many, few = found.select("*", personal_data.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert [texts[0][s.start : s.end] for s in many.spans.ip] == addresses and many.found == "kept"
    assert many.clean == " é ".join(["<ip>"] * len(addresses))
    assert few.clean == "<email> " + "é" * 9000 + " <email> " + "b" * 9000


def test_numbers_are_proposed_whatever_follows_them(spark):
    # Made-up numbers.
    numbers = ["030 1234567", "(0)17-555.0199", "4111111111111112", "12 345"]
    ends = ["", " ", ".", " and", ". Next", ") ", " - ", "x", " " * 3000]
    made = [(f"at {number}{end}", number.lstrip("(")) for number in numbers for end in ends]
    docs = spark.createDataFrame([*made, ("in 2024. Then 12 of 345", None)], "text string, number string")
    for row in personal_data._proposals(docs, "text").collect():
        assert [s.value for s in row.found.number] == ([row.number] if row.number else [])


def test_trees_learn_numbers_outside_the_fixed_formats(spark):
    # Made-up phone numbers.
    phones = [f"Please phone 030 {1234567 + 7919 * i} today." for i in range(60)]
    dates = [f"It was on 2024-{1 + i % 12:02}-{10 + i % 19} or so." for i in range(60)]
    alone = "Ask at 030 7654321. It is open."
    docs = spark.createDataFrame([(t,) for t in [*phones, *dates, alone]], "text string")
    found = personal_data.personal_spans(docs, personal_data.train_on(docs)).collect()
    spans = {r.text: [r.text[s.start : s.end] for s in r.spans.number] for r in found}
    assert spans[alone] == ["030 7654321"]
    assert all(spans[t] == [t[13:24]] for t in phones) and not any(spans[t] for t in dates)


@pytest.mark.parametrize(
    "before, introduced",
    [("Telefonnummer: ", True), ("my phone number is ", True), ("TÉLÉPHONE (", True), ("account no. ", True),
     ("the hotel ", False), ("discard ", False), ("page ", False)],
)
def test_introduced_numbers_need_no_training(spark, before, introduced):
    none = {kind: personal_data.BoostedTrees([], float("inf")) for kind in personal_data.PROPOSED}
    docs = spark.createDataFrame([(before + "0301234567 now",)], "text string")  # made-up number
    assert len(personal_data.personal_spans(docs, none).first().spans.number) == introduced


def test_trees_add_introduced_codes_and_leave_plain_text(spark):
    secret = "token = \"{:040x}\" and so on"  # made-up values
    texts = [secret.format(7**40 + i) for i in range(60)] + [f"see {10**20 + i}abcdef there" for i in range(60)]
    docs = spark.createDataFrame([(t,) for t in [*texts, "version 3.0 of 2024, a plain line"]], "text string")
    models = personal_data.train_on(docs)
    rows = personal_data.personal_spans(docs, models).collect()
    assert [r.text for r in rows if bool(r.spans.code) != r.text.startswith("token")] == []


def test_trees_find_codes_that_no_word_introduces(spark):
    draw = np.random.default_rng(3)

    def code(letters, size):
        return "".join(draw.choice(list(letters), size)) + "7"  # made-up codes

    hexadecimal = [code("0123456789abcdef", 39) for _ in range(90)]
    texts = [f"password={c} and" for c in hexadecimal[:60]] + [f"so {c} was" for c in hexadecimal[60:]]
    plain = [f"see report_of_chapter_{i} there" for i in range(60)]
    docs = spark.createDataFrame([(t,) for t in [*texts, *plain]], "text string")
    models = personal_data.train_on(docs.where("text like 'password%' or text like 'see%'"))
    chosen = {r.text for r in personal_data.personal_spans(docs, models).collect() if r.spans.code}
    assert models["code"].precision >= 0.9 and len(chosen & set(texts[60:])) >= 27 and not chosen & set(plain)


def test_trees_reach_what_single_cuts_cannot():
    draw = np.random.default_rng(1)
    x = draw.integers(0, 9, (900, 3))
    y = (x[:, 0] > 4) & (x[:, 1] > 4)
    trees = personal_data.BoostedTrees.fit(x, y)

    def score(row):
        total = 0
        for feature, cut, sides in trees.trees:
            below, at, low, high = sides[int(row[feature] > cut)]
            total += low if row[below] <= at else high
        return total

    assert [score(r) >= trees.threshold for r in x] == y.tolist() and trees.precision == 1


def test_measures_equal_plain_counting(spark):
    texts = ["a a a a a a a b", "a b c d e f a b c d e", "", None, "\n\n x\n x\nx", "a b c d", "ß é 😀\t\x0bq #$", "w " * 3000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, own in quality_rules.measured(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        assert own.n_words == len(words) and own.word_chars == sum(map(len, words))
        assert own.n_repeat_words == len(covered)
        assert own.n_dup_lines == len(lines) - len(set(lines))
        assert own.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


CLEAN = " ".join(f"w{i}" for i in range(40))


def with_symbols(share):
    """A clean text whose share of symbols is about this part of the limit."""
    return CLEAN + " " + "#" * round(len(CLEAN.replace(" ", "")) * share * 0.1)


def test_a_host_record_scales_the_limits_of_its_documents(spark):
    doubtful, borderline = with_symbols(1.3), with_symbols(0.9)
    rows = [("bad", "few words")] * 70 + [("bad", CLEAN)] * 27 + [("middling", "few words")] * 15 + [("middling", CLEAN)] * 82
    rows += [("good", CLEAN)] * 97 + [("new", CLEAN), (None, CLEAN)]
    rows += [(host, text) for host in ("bad", "middling", "good") for text in (doubtful, borderline)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "source string, text string"))
    kept = {(r.source, r.text) for r in judged.collect() if r.kept}
    assert {host for host, text in kept if text == CLEAN} == {"bad", "middling", "good", "new", None}
    assert {host for host, text in kept if text == doubtful} == {"good"}
    assert {host for host, text in kept if text == borderline} == {"middling", "good"}
    assert not any(text == "few words" for _, text in kept)


def test_rates_are_drawn_to_the_mean_of_all_hosts(spark):
    made = {"a": (30, 100), "b": (10, 100), "c": (0, 100), "d": (1, 1), "e": (2, 40)}
    rows = [(h, "few" if i < failed else CLEAN) for h, (failed, count) in made.items() for i in range(count)]
    measured = quality_rules.measured(spark.createDataFrame(rows, "source string, text string"))
    rates = np.array([failed / count for failed, count in made.values()])
    strength = max(1, rates.mean() * (1 - rates.mean()) / rates.var() - 1)
    for r in quality_rules.host_records(measured, "source").collect():
        failed, count = made[r.source]
        shrunk = (failed + rates.mean() * strength) / (count + strength)
        assert (r.failed, r.documents) == (failed, count) and abs(r.rate - shrunk) < 1e-9
        assert abs(r.allowance - min(2, max(0.5, rates.mean() / shrunk))) < 1e-9


def test_quality_without_failures_or_rows(spark):
    docs = spark.createDataFrame([("a", CLEAN, 1), (None, CLEAN, 2)], "source string, text string, kept int")
    assert [r.kept for r in quality_rules.judge(docs).collect()] == [True, True]
    assert quality_rules.judge(docs.limit(0)).collect() == []


@pytest.mark.parametrize("compared", [10_000, 4])
def test_links_connect_what_brute_force_links(spark, compared):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 30, dtype=np.int64).view(np.uint64)
    near = [base]
    for flips in range(1, 6):
        near.append(near[-1] ^ (np.uint64(1) << draw.integers(0, 64, 30).astype(np.uint64)))
    prints = np.unique(np.concatenate([*near, [base[0] ^ np.uint64(1 << i) for i in range(20)]]))
    left, right = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    expected = smallest_members(len(prints), left, right)
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    table = spark.createDataFrame([(p,) for p in place], "fingerprint long")
    links = simhash_dedup.linked_fingerprints(table, compared=compared).collect()
    found = smallest_members(
        len(prints), np.array([place[r.left] for r in links]), np.array([place[r.right] for r in links])
    )
    assert (found == expected).all()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "left long, right long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_near_duplicates_of_wordless_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(500))
    rows = [(4, text), (2, text.upper()), (9, text + " end"), (5, ""), (6, None), (7, "lone words here now"), (7, "lone words here now")]
    found = simhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {4: 2, 2: 2, 9: 2, 5: 5, 6: 5, 7: 7}
    assert len(found) == 7


def test_language_of_held_out_texts(spark):
    words = {"xx": "the and of which there", "yy": "der und nicht über schön", "zz": "que los ñandú está para"}
    draw = np.random.default_rng(1)
    made = [(lang, " ".join(draw.choice(own.split(), 60))) for lang, own in words.items() for _ in range(120)]
    net = byte_language.train_on(spark.createDataFrame(made[::2], "lang string, text string"))
    found = net.predict([text for _, text in made[1::2]])
    assert np.mean([lang == own for (lang, _), (own, _) in zip(found, made[1::2])]) > 0.95
    assert net.predict([None, "", "12 !?", "x"])[:3] == [("und", 0.0)] * 3


def test_sample_has_every_language_and_counts_copies_once(spark):
    copied = [(f"l{i}", f"the only text of {i}") for i in range(20) for _ in range(200)]
    varied = [("many", f"text number {i}") for i in range(2000)]
    docs = spark.createDataFrame([*copied, *varied], "lang string, text string")
    sample = [tuple(r) for r in byte_language.labelled_sample(docs, 20, 100).collect()]
    assert len(set(sample)) == len(sample)
    assert Counter(lang for lang, _ in sample) == {f"l{i}": 1 for i in range(20)} | {"many": 20}


def test_an_unlabelled_corpus_loses_only_texts_without_a_letter(spark):
    rows = [(1, "plain words", None), (2, "12 !?", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def test_stages_keep_columns_and_bear_odd_and_empty_tables(spark):
    clean = " ".join(f"wort{i} and" for i in range(60))
    rows = [(1, clean, "en", "s", 1, 5), (2, clean, None, None, None, 6), (3, None, "en", "s", 0, 7), (None, clean[9:], "en", "t", 1, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept int")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == docs.columns
        assert corpus_pipeline.pack_sequences(spark, table, "").count() == table.count()
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {1, 3} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id = 2").count() == 0
