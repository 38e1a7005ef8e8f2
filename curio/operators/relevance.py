"""Relevance scoring: normalised text, weighted keyword terms, the reference
centroid of positive example vectors, cosine similarity and the keep/drop
cascade of the metadata relevance filter.

Vectors are `array<float>` columns of unit length. The centroid has one
value per model dimension, so it is small by construction and is carried
into expressions as a literal array after a size check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curio.functions import vocabulary as V
from curio.functions.paths import asset_suffix
from curio.functions.text import combined_text, normalize_for_matching
from curio.session import checkpointed

# Largest vector the centroid may have before it is refused as a literal.
MAX_DIMENSIONS = 65_536


def bind(value: Column, fn) -> Column:
    """fn(value) with value evaluated once: the optimizer may substitute a
    column's defining expression into later filters and projections, and a
    lambda argument is the one place it cannot be copied into each use."""
    return F.get(F.transform(F.array(value), fn), 0)


def normalize_text(ds: DataFrame, out: str = "text") -> DataFrame:
    """Add one normalised lower-case matching text from title, description and keywords."""
    return ds.withColumn(out, normalize_for_matching(combined_text(F.col("title"), F.col("description"), F.col("keywords"))))


def keyword_score_expr(
    text: Column,
    extra_positive: Mapping[str, int] | None = None,
    extra_negative: Mapping[str, int] | None = None,
) -> Column:
    """Sum of the weights of terms found in text as substrings, each counted once."""
    positive = {**V.POSITIVE_TERMS, **(extra_positive or {})}
    negative = {**V.NEGATIVE_TERMS, **(extra_negative or {})}
    score = F.lit(0)
    for term, weight in list(positive.items()) + list(negative.items()):
        score = score + F.when(text.contains(term.lower()), F.lit(int(weight))).otherwise(F.lit(0))
    return F.coalesce(score, F.lit(0)).cast("int")


def keyword_score(ds: DataFrame, text: str = "text", out: str = "score", **extras) -> DataFrame:
    return ds.withColumn(out, bind(F.col(text), lambda t: keyword_score_expr(t, **extras)))


# ---------------------------------------------------------------------------
# Vectors
# ---------------------------------------------------------------------------


def centroid_table(vectors: DataFrame, label: str = "positive") -> DataFrame:
    """(dim, value): element-wise mean of the `label` vectors, L2-normalised.

    Partial means are combined map-side per dimension; the normalisation runs
    over one row per dimension.
    """
    parts = vectors.filter(F.col("label") == label).select(F.posexplode("embedding").alias("dim", "x"))
    means = parts.groupBy("dim").agg(F.avg(F.col("x").cast("double")).alias("m"))
    norm = F.sqrt(F.sum(F.col("m") * F.col("m")).over(Window.partitionBy(F.lit(0))))
    return means.select(F.col("dim").cast("int").alias("dim"), (F.col("m") / norm).alias("value"))


def centroid_values(vectors: DataFrame, label: str = "positive") -> list[float]:
    """The centroid as a Python list, in dimension order (bounded by the model's dimension)."""
    table = centroid_table(vectors, label)
    dims = table.count()
    if dims > MAX_DIMENSIONS:
        raise ValueError(f"centroid of {dims} dimensions is too large to use as a literal")
    rows = table.orderBy("dim").collect()
    return [float(r["value"]) for r in rows]


def dot_with(embedding: Column, vector: list[float]) -> Column:
    """Dot product of an array column with a constant vector; null stays null."""
    lit = F.array(*[F.lit(float(v)) for v in vector])
    products = F.zip_with(embedding, lit, lambda a, b: a.cast("double") * b)
    return F.when(
        embedding.isNotNull(),
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))),
    )


def centroid_similarity(df: DataFrame, centroid: list[float], embedding: str = "embedding", out: str = "similarity") -> DataFrame:
    return df.withColumn(out, dot_with(F.col(embedding), centroid))


def centroid_separation(reference: DataFrame, centroid: list[float]) -> DataFrame:
    """Similarity statistics per label; `overlap` flags a negative mean at or
    above the positive mean (set on both rows)."""
    scored = centroid_similarity(reference, centroid)
    stats = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("similarity").alias("mean_similarity"),
        F.min("similarity").alias("min_similarity"),
        F.max("similarity").alias("max_similarity"),
    )
    everything = Window.partitionBy(F.lit(0))
    pos = F.max(F.when(F.col("label") == "positive", F.col("mean_similarity"))).over(everything)
    neg = F.max(F.when(F.col("label") == "negative", F.col("mean_similarity"))).over(everything)
    return stats.withColumn("overlap", F.coalesce(neg >= pos, F.lit(False)))


# ---------------------------------------------------------------------------
# The filter
# ---------------------------------------------------------------------------


def relevance_stage(ds: DataFrame, keep_threshold: int = 8, drop_threshold: int = -4, bypass_with_analysis_data: bool = True) -> DataFrame:
    """Decide every row that needs no vector; the rest get `kept` null.

    Adds `kept` and `reason`: bypass (an analysis-data file), empty text,
    keyword score at or above the keep threshold or at or below the drop one.
    """
    has_analysis = F.exists(
        F.coalesce(F.col("assets"), F.array()),
        lambda a: asset_suffix(a["local_filename"], a["asset_url"]).isin(*V.ANALYSIS_SUFFIXES),
    )
    bypass = has_analysis if bypass_with_analysis_data else F.lit(False)
    def cascade(r: Column) -> Column:
        return (
            F.when(r["bypass"], F.struct(F.lit(True).alias("kept"), F.lit("bypass").alias("reason")))
            .when(r["text"] == "", F.struct(F.lit(False).alias("kept"), F.lit("empty").alias("reason")))
            .when(r["score"] >= keep_threshold, F.struct(F.lit(True).alias("kept"), F.lit("keyword").alias("reason")))
            .when(r["score"] <= drop_threshold, F.struct(F.lit(False).alias("kept"), F.lit("keyword").alias("reason")))
        )

    inputs = F.struct(bypass.alias("bypass"), F.col("text").alias("text"), F.col("score").alias("score"))
    decided = bind(inputs, cascade)
    return ds.withColumn("_d", decided).withColumns({"kept": F.col("_d.kept"), "reason": F.col("_d.reason")}).drop("_d")


def metadata_relevance_filter(
    ds: DataFrame,
    vectors: DataFrame,
    centroid: list[float],
    similarity_threshold: float = 0.35,
    keep_threshold: int = 8,
    drop_threshold: int = -4,
    bypass_with_analysis_data: bool = True,
) -> DataFrame:
    """Keep/drop every dataset: analysis files, empty text, keyword score, then
    similarity of its vector to the centroid. Only the rows the first steps
    leave undecided are joined with `vectors` (source_name, source_dataset_id,
    embedding; the lowest vector_id per record is used).

    `ds` needs `text` and `score` (see `normalize_text`, `keyword_score`).
    """
    # Saved once, as decided and open rows part ways here.
    staged = checkpointed(relevance_stage(ds, keep_threshold, drop_threshold, bypass_with_analysis_data))
    decided = staged.filter(F.col("kept").isNotNull())
    open_rows = staged.filter(F.col("kept").isNull())
    first_vec = (
        vectors.groupBy("source_name", "source_dataset_id")
        .agg(F.min_by("embedding", "vector_id").alias("_embedding"))
    )
    joined = open_rows.join(first_vec, ["source_name", "source_dataset_id"], "left")
    sim = dot_with(F.col("_embedding"), centroid)
    judged = joined.withColumns(
        {
            "similarity": sim,
            "kept": F.coalesce(sim >= F.lit(similarity_threshold), F.lit(False)),
            "reason": F.lit("similarity"),
        }
    ).drop("_embedding")
    return decided.withColumn("similarity", F.lit(None).cast("double")).unionByName(judged)


# ---------------------------------------------------------------------------
# Encoders
# ---------------------------------------------------------------------------


def hashing_encoder(dimensions: int = 32):
    """An offline lexical encoder: hashed word counts of the normalised text,
    scaled to unit length. A sentence model can be passed to `embed_texts`
    instead; this one needs no model files and is fully JVM-side."""
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    def encode(df: DataFrame, text: str, out: str) -> DataFrame:
        words = df.withColumn("_words", F.filter(F.split(F.col(text), " "), lambda w: w != ""))
        tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=dimensions).transform(words)
        unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
        return unit.withColumn(out, vector_to_array("_unit", "float32")).drop("_words", "_tf", "_unit")

    return encode


def embed_texts(df: DataFrame, encoder=None, text: str = "text", out: str = "embedding") -> DataFrame:
    """Add a unit-length vector per text with the supplied encoder (hashing by default).

    An encoder is a function (DataFrame, text column, output column) ->
    DataFrame; a sentence model would be wrapped in an iterator pandas UDF
    that loads the model once per task.
    """
    encoder = encoder or hashing_encoder()
    return encoder(df, text, out)
