"""Work over record vectors: nearest records to reference texts, a relevance
classifier trained on the labelled references, and k-means topic clusters.

Reference sets are small curated lists, so they travel to the tasks whole
after a size check; the record vectors are only ever scanned in parallel
and reduced with per-partition partial results, never paired with every
reference in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# Most reference vectors x dimensions shipped to every task.
MAX_REFERENCE_VALUES = 20_000_000

_NEAREST = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("vector_id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def _reference_matrix(references: DataFrame, id_col: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids, matrix) of the references, refused when larger than the task budget."""
    stats = references.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("d")).first()
    n, d = int(stats["n"] or 0), int(stats["d"] or 0)
    if n * max(d, 1) > MAX_REFERENCE_VALUES:
        raise ValueError(f"{n} reference vectors of {d} values exceed the budget of {MAX_REFERENCE_VALUES} values")
    rows = references.select(id_col, "embedding").collect()
    ids = np.array([int(r[id_col]) for r in rows], dtype=np.int64)
    mat = np.array([list(r["embedding"]) for r in rows], dtype=np.float64).reshape(len(rows), d)
    return ids, mat


def _of_length(records: DataFrame, dims: int) -> DataFrame:
    """`records`, where reading a vector of another length than `dims` ends the job."""
    other = F.concat(F.lit(f"expected {dims} values in the vector of record "), F.col("vector_id"))
    vector = F.when(F.size("embedding") == dims, F.col("embedding")).otherwise(F.raise_error(other))
    return records.withColumn("embedding", vector)


def nearest_records(records: DataFrame, references: DataFrame, k: int = 10, ref_id: str = "text_id") -> DataFrame:
    """For each reference, the k records of highest dot product (ties by lower
    vector_id), ranked from 1. Records without a vector take no part; one of another
    length than the references' ends the job.

    Each task keeps only its own k best per reference; the global ranking then
    sees k rows per reference and task.
    """
    ids, mat = _reference_matrix(references, ref_id)
    dims = mat.shape[1]

    def partial_top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best_vid = np.empty((len(ids), 0), dtype=np.int64)
        best_sim = np.empty((len(ids), 0), dtype=np.float64)
        for batch in batches:
            if batch.empty:
                continue
            vec = np.stack([np.asarray(e, dtype=np.float64) for e in batch["embedding"]]).reshape(len(batch), dims)
            sims = mat @ vec.T
            vids = np.broadcast_to(batch["vector_id"].to_numpy(dtype=np.int64), sims.shape)
            all_sim = np.concatenate([best_sim, sims], axis=1)
            all_vid = np.concatenate([best_vid, vids], axis=1)
            order = np.lexsort((all_vid, -all_sim), axis=1)[:, :k]
            best_sim = np.take_along_axis(all_sim, order, axis=1)
            best_vid = np.take_along_axis(all_vid, order, axis=1)
        if best_sim.shape[1]:
            yield pd.DataFrame(
                {
                    "text_id": np.repeat(ids, best_sim.shape[1]),
                    "vector_id": best_vid.reshape(-1),
                    "similarity": best_sim.reshape(-1),
                }
            )

    usable = _of_length(records.filter(F.col("embedding").isNotNull()), dims)
    partial = usable.select("vector_id", "embedding").mapInPandas(partial_top, _NEAREST)
    w = Window.partitionBy("text_id").orderBy(F.col("similarity").desc(), F.col("vector_id").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("text_id").cast("int").alias(ref_id), F.col("rank").cast("int"), "vector_id", "similarity")


def train_relevance_classifier(reference: DataFrame, reg: float = 0.005, max_iter: int = 1000):
    """Logistic regression on the labelled reference vectors.

    Minimises mean log-loss + reg * sum of squared weights, intercept not
    penalised. Spark's L2 penalty is regParam/2 * |w|^2 on unstandardised
    features, so regParam = 2 * reg.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    train = reference.select(
        array_to_vector(F.col("embedding").cast("array<double>")).alias("features"),
        F.when(F.col("label") == "positive", 1.0).otherwise(0.0).alias("y"),
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="y",
        regParam=2 * reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-12,
    )
    return lr.fit(train)


def score_relevance(model, records: DataFrame) -> DataFrame:
    """probability = sigmoid(w.x + b) per record vector, relevant when >= 0.5.

    The weights have one value per dimension, so they are applied as a
    literal expression inside whole-stage code, without a Python step.
    """
    w = [float(x) for x in model.coefficients.toArray()]
    b = float(model.intercept)
    lit = F.array(*[F.lit(x) for x in w])
    margin = F.aggregate(
        F.zip_with(F.col("embedding"), lit, lambda a, c: a.cast("double") * c), F.lit(b), lambda acc, x: acc + x
    )
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return records.filter(F.col("embedding").isNotNull()).select(
        "vector_id", prob.alias("probability"), (prob >= 0.5).alias("relevant")
    )


# ---------------------------------------------------------------------------
# k-means
# ---------------------------------------------------------------------------


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each vector (of equally near ones the first) and the squared distance."""
    distances = np.stack([((vectors - centre) ** 2).sum(axis=1) for centre in centres])
    return distances.argmin(axis=0), distances.min(axis=0)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(batch), -1)


def _cluster_sums(points: DataFrame, centres: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, int]:
    """Per centre the sum of its points' vectors, followed by their number; and how many
    points had another cluster with the centres `before`."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, changed = np.zeros((len(centres), centres.shape[1] + 1)), 0
        for batch in batches:
            vectors = _matrix(batch)
            cluster, _ = _nearest(vectors, centres)
            members = (cluster == np.arange(len(centres))[:, None]).astype(np.float64)
            sums += np.column_stack([members @ vectors, members.sum(axis=1)])
            changed += len(batch) if before is None else int((_nearest(vectors, before)[0] != cluster).sum())
        yield pa.RecordBatch.from_pydict({"sums": [sums.ravel()], "changed": [changed]})

    parts = points.mapInArrow(add_up, "sums array<double>, changed long")
    places = parts.select("changed", F.posexplode("sums")).groupBy("pos").agg(F.sum("col"), F.sum("changed"))
    rows = sorted(places.collect())
    if not rows:
        return np.zeros((len(centres), centres.shape[1] + 1)), 0
    return np.array([total for _, total, _ in rows]).reshape(len(centres), -1), rows[0][2]


def kmeans(points: DataFrame, k: int = 3, max_rounds: int = 50) -> DataFrame:
    """Lloyd's k-means seeded with the k lowest vector_id points.

    Each round is one pass over the points: every task assigns its own to the nearest
    centre and returns one sum per centre, so k rows of sums reach the driver. Iteration
    stops when no point changes its cluster. Points without a vector take no part; one
    of another length than the first's ends the job.
    Returns (vector_id, cluster, distance2) for the last assignment.
    """
    from pyspark import StorageLevel

    known = points.filter(F.col("embedding").isNotNull()).select("vector_id", "embedding")
    seeds = known.orderBy("vector_id").limit(k).collect()
    if not seeds:
        return known.select("vector_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance2"))
    centres = np.array([r["embedding"] for r in seeds], dtype=np.float64)
    known = _of_length(known, centres.shape[1])
    cached = known.persist(StorageLevel.MEMORY_AND_DISK)
    used = None
    for _ in range(max_rounds):
        before, used = used, centres
        sums, changed = _cluster_sums(cached.select("embedding"), used, before)
        if not changed:
            break
        size = sums[:, -1:]
        centres = np.where(size > 0, sums[:, :-1] / np.maximum(size, 1), used)
    cached.unpersist()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = _nearest(_matrix(batch), used)
            yield pa.RecordBatch.from_pydict(
                {"vector_id": batch["vector_id"], "cluster": cluster.astype(np.int32), "distance2": distance}
            )

    return known.mapInArrow(assign, "vector_id long, cluster int, distance2 double")
