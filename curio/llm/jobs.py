"""Jobs over a folder of Parquet tables, one per operator: `(spark, folder)` gives
the result as a DataFrame.

Tokenizer files are read from `tokenizer_dir`, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.llm import (
    byte_bpe,
    byte_language,
    packing,
    personal_data,
    quality_rules,
    shingle_join,
    simhash_dedup,
    token_counts,
    vector_search,
    web_archive,
)
from curio.session import run_dir
from curio.sources.tables import read_table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizers' folder in tokenizer_dir or TOKENIZER_DIR")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to byte-level BPE tokens and decode them again.

    Returns doc_id, n_tokens and digests of the ids and of the decoded text; a
    null text counts as empty. Equal digests before and after a change of the
    tokenizer or the library prove that nothing moved."""
    ranks = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    docs = read_table(spark, folder, "documents")
    both = docs.select("doc_id", byte_bpe.encode_and_decode(F.col("text"), ranks).alias("both"))
    return both.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("both.ids", " "), 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(
    spark: SparkSession, folder: str, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose SimHash fingerprints are at most `max_bits` apart.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links lead to."""
    found = simhash_dedup.near_duplicates(
        read_table(spark, folder, "documents"), shingle_words, max_bits
    )
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 % of their distinct four-word shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to."""
    return shingle_join.similar_documents(
        read_table(spark, folder, "documents").select("doc_id", "text"), shingle_words=4, percent=85
    )


def document_token_counts(
    spark: SparkSession, folder: str, limit: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens of every document and mark those that exceed a context of `limit`.

    Returns doc_id, n_bytes, n_tokens and over_limit; a null text counts as empty."""
    definition = tokenizer_file(WORD_TOKENIZER, tokenizer_dir).decode()
    docs = read_table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), definition).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document, learning from three quarters of them.

    Documents whose crc32 of the id has remainder 2 by 4 are held out of the
    training, so that accuracy can be measured on them. Returns doc_id, held_out,
    lang_pred (`und` without a letter, null if no document names a language) and score."""
    docs = read_table(spark, folder, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    held_out = F.coalesce(remainder == 2, F.lit(False))
    net = byte_language.train_on(docs.where(~held_out))
    found = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        byte_language.predict_language(F.col("text"), net).alias("found"),
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score")
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack every document into training sequences of 512 to 4,096 tokens.

    Returns one row per piece of a document with its sequence and place in it."""
    definition = tokenizer_file(WORD_TOKENIZER, tokenizer_dir).decode()
    docs = read_table(spark, folder, "documents")
    counted = token_counts.count_tokens(F.col("text"), definition)
    return packing.pack(docs.select("doc_id", counted.alias("n_tokens")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors of largest inner product for every 50th embedding.

    Components are scaled by 256 and rounded down, so that scores are whole and
    exact. Returns query_id, rank, vec_id and score."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector_search.whole_components(F.col("embedding")).alias("vector")
    )
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document.

    Returns doc_id, the number of e-mail addresses, IP addresses, card and phone
    numbers in their fixed formats, a digest of these spans, and all spans as
    kind:start:end with those that the trees add."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.personal_spans(docs, personal_data.train_on(docs))

    def written(kinds) -> Column:
        return F.array_join(
            F.concat(
                *(
                    F.transform(
                        f"spans.{kind}", lambda s: F.concat_ws(":", F.lit(kind), s.start, s.end)
                    )
                    for kind in kinds
                )
            ),
            ",",
        )

    return found.select(
        "doc_id",
        *(F.size(f"spans.{k}").cast("long").alias(f"n_{k}") for k in personal_data.BASE),
        F.sha2(written(personal_data.BASE), 256).alias("base_sha256"),
        written(personal_data.KINDS).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its text and by the record of its source.

    Returns doc_id, the measures, base_failed and kept."""
    docs = read_table(spark, folder, "documents")
    # Only the measures go on: texts are not written again.
    judged = quality_rules.judge(docs.select("doc_id", "source", "text"), carry_text=False)
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"measures.{m}" for m in measures), "base_failed", "kept")


def page_archive(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every page to WARC files and read the files back.

    Returns page_id, payload_bytes, payload_digest (SHA-1), record_type and
    refers_to as the archives have them. Files go to `out_dir`, by default a new
    folder in the shared one."""
    out_dir = out_dir or run_dir(spark, "page-archive")
    records = web_archive.archive_records(read_table(spark, folder, "pages"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    web_archive.write_archives(records, f"{out_dir}/warc", date).write.parquet(f"{out_dir}/files")
    files = spark.read.parquet(f"{out_dir}/files")
    # One archive to a task, however small the list of them is.
    files = files.repartition(max(1, files.count()), "path")
    read = web_archive.read_archives(files, data=False)
    return read.select(
        "page_id",
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
