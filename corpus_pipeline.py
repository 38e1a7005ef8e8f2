"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and decides on all of
them; its result is written as Parquet and read again for the next stage, so a
lost executor repeats one stage's tasks at most. Columns that a stage doesn't
know pass through. In every stage a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.llm import (
    byte_language,
    packing,
    personal_data,
    quality_rules,
    simhash_dedup,
    token_counts,
)
from curio.llm.jobs import WORD_TOKENIZER, tokenizer_file
from curio.session import run_dir
from curio.sources.tables import read_table


def _rows(docs: DataFrame) -> Column:
    """All columns in one, so that none can clash with a stage's own."""
    return F.struct(*docs.columns).alias("row")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without a letter go. The network learns from
    the documents that name their language. If none does, the language of the others
    stays unknown, which is no reason to drop them."""
    net = byte_language.train_on(docs)
    found = docs.select(_rows(docs), byte_language.predict_language(F.col("text"), net).alias("found"))
    return found.where(~F.col("found.lang").eqNullSafe(byte_language.UNDETERMINED)).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, by their text and their source's record."""
    judged = quality_rules.judge(docs.select(_rows(docs), "source", "text"), carry_text=False)
    return judged.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest doc_id."""
    found = simhash_dedup.near_duplicates(docs, shingle_words=3, max_bits=3)
    # A missing id is a value of its own here.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key")
    kept = found.where("representative").select(key, "text_hash").distinct()
    marked = docs.select(_rows(docs), key, F.xxhash64("text").alias("text_hash"))
    one_each = marked.join(kept, ["key", "text_hash"]).dropDuplicates(["key", "text_hash"])
    return one_each.select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in its place."""
    models = personal_data.train_on(docs)
    found = personal_data.personal_spans(docs.select(_rows(docs), "text"), models)
    clean = personal_data.redacted(F.col("text"), F.col("spans"))
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document in training sequences of 512 to 4,096 tokens."""
    definition = tokenizer_file(WORD_TOKENIZER).decode()
    counted = token_counts.count_tokens(F.col("text"), definition)
    return packing.pack(docs.select("doc_id", counted.alias("n_tokens")))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages over `documents` in turn; what each kept stays in a new folder
    under the shared one. Returns the packed sequences."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
