"""Quality rules for documents, sharpened by the record of their host.

All measures are column expressions over the whole text. A document's shares of
symbols and repeated lines are compared with limits. Failures are summed per
host, and each host's failure rate is drawn towards that of all hosts by a beta
prior estimated from the hosts themselves, so that a host with few documents is
not judged by one of them. The limits of a host's documents then scale with its
record: the mean rate of all hosts divided by its own, from half to twice the plain
limits. So a doubtful document stays on a host of good record and goes on a bad one,
while a document far within the limits is kept wherever it comes from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.session import run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Largest tolerated share of symbols among word characters, and of repeated lines.
SYMBOL_LIMIT = 0.10
LINE_LIMIT = 0.30
#: How far a host's record may tighten and widen the limits.
TIGHTEST, WIDEST = 0.5, 2.0


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more. `windows` has a hash for
    each position; equal ones end up side by side when sorted."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(placed: Column) -> Column:
        return F.sort_array(
            F.filter(
                F.transform(
                    placed,
                    lambda w, k: F.when(
                        (w.h == F.get(placed, k - 1).h) | (w.h == F.get(placed, k + 1).h), w.i
                    ),
                ),
                lambda i: i.isNotNull(),
            )
        )

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(
                starts,
                lambda s, k: F.coalesce(F.least(F.get(starts, k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)),
            ),
            F.lit(0),
            lambda total, own: total + own,
        )

    return _with(_with(placed, repeated), covered)


def _with(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words in
    a struct column `measures`. A null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_CHARACTER))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(
            starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))
        )

    def repeats(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _repeated_words(hashes)
        )

    def of_words(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.when(F.size(words) < WINDOW, 0)
            .otherwise(_with(_with(hashes, windows), repeats))
            .cast("long")
            .alias("n_repeat_words"),
        )

    words = F.array_remove(F.split(whole, WHITE_SPACE), "")
    return docs.withColumn(
        "measures",
        F.struct(
            _with(words, of_words).alias("words"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _with(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))
            .cast("long")
            .alias("n_dup_lines"),
            _with(lines, F.size).cast("long").alias("n_lines"),
        ),
    ).withColumn(
        "measures",
        F.struct(
            *(f"measures.words.{c}" for c in ("n_words", "word_chars", "n_repeat_words")),
            *(f"measures.{c}" for c in ("n_symbols", "n_dup_lines", "n_lines")),
        ),
    )


def base_failed() -> Column:
    """Too few words, or more than a fifth of them in repeated passages."""
    n = F.col("measures.n_words")
    return (n < 10) | (100 * F.col("measures.n_repeat_words") > 20 * n)


def _excess() -> Column:
    """The largest of the measured shares, each relative to its limit."""
    symbols = F.col("measures.n_symbols") / F.greatest("measures.word_chars", F.lit(1))
    lines = F.col("measures.n_dup_lines") / F.greatest("measures.n_lines", F.lit(1))
    return F.greatest(symbols / SYMBOL_LIMIT, lines / LINE_LIMIT)


def host_records(measures: DataFrame, host: str) -> DataFrame:
    """Per host: failures, documents, the shrunk failure rate and `allowance`, by which
    its documents' limits are multiplied.

    The prior's mean and strength come from the mean and variance of the hosts'
    own rates (method of moments), each host weighing as much as any other."""
    failed = (base_failed() | (_excess() > 1)).cast("long")
    hosts = measures.groupBy(host).agg(F.sum(failed).alias("failed"), F.count("*").alias("documents"))
    rate = F.col("failed") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).select(
        F.col("mean"),
        # Between one document's weight and a thousand, also where all rates agree.
        F.greatest(
            F.lit(1.0),
            F.least(
                F.lit(1000.0),
                F.col("mean") * (1 - F.col("mean")) / F.greatest("variance", F.lit(1e-9)) - 1,
            ),
        ).alias("strength"),
    )
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (
        F.col("documents") + F.col("strength")
    )
    # The prior is a single row.
    rated = hosts.crossJoin(F.broadcast(prior)).withColumn("rate", shrunk)
    # Without any failure all records are alike.
    own = F.when(F.col("rate") > 0, F.col("mean") / F.col("rate")).otherwise(1.0)
    allowance = F.greatest(F.lit(TIGHTEST), F.least(F.lit(WIDEST), own))
    return rated.select(host, "failed", "documents", "rate", allowance.alias("allowance"))


def judge(
    docs: DataFrame, host: str = "source", text: str = "text", carry_text: bool = True
) -> DataFrame:
    """`docs` with columns measures, base_failed and kept, which replace any of these
    names; other columns stay, the text only with `carry_text`.

    Rows without a host share one record. The measured rows are written once to
    the shared folder, as hosts must be judged before documents are."""
    spark = docs.sparkSession
    key = f"host_{uuid.uuid4().hex[:8]}"
    folder = run_dir(spark, "quality-rules")
    rows = measured(docs, text).withColumn(key, F.coalesce(F.col(host), F.lit("")))
    (rows if carry_text else rows.drop(text)).write.parquet(f"{folder}/measured")
    rows = spark.read.parquet(f"{folder}/measured")
    hosts = host_records(rows, key).select(key, F.col("allowance").alias(f"{key}_allowance"))
    hosts.write.parquet(f"{folder}/hosts")
    # Read back, the list has a known size, by which Spark picks the join.
    hosts = spark.read.parquet(f"{folder}/hosts")
    return (
        rows.join(hosts, key)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~base_failed() & (_excess() <= F.col(f"{key}_allowance")))
        .drop(key, f"{key}_allowance")
    )
