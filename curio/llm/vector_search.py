"""Exact search for the vectors of largest inner product.

Candidates are visited by descending length. As no inner product exceeds the
product of the lengths, a query skips all slices whose longest vector can't reach
its k-th best score. In the others, vectors are compared in a rotated
basis (the singular vectors of a sample) that gathers most of the length in the
first coordinates: a partial sum over these, plus the product of the remaining
lengths, bounds the score from above, and only pairs whose bound reaches the
k-th best score are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curio.session import run_dir

#: Queries compared with a slice of candidates at once.
QUERIES_AT_ONCE = 2048
#: Room for the queries that one pass over the candidates answers.
PASS_BYTES = 64 << 20
#: The longest vectors, which give every query a first k-th best score.
HEAD = 2048
SAMPLE = 4096
_SLICE = 2048
#: Relative allowance for rounding in the rotated sums.
_SLACK = 1e-9


class _Best:
    """The k best candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.rotated = queries @ rotation
        self.lengths = np.linalg.norm(queries, axis=1)
        self.half = max(1, rotation.shape[0] // 4)
        self.rest = np.linalg.norm(self.rotated[:, self.half :], axis=1)
        self.rotation = rotation
        self.least = np.full(len(ids), -np.inf)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Takes in candidates; cheap if all are too short to matter."""
        length = np.linalg.norm(vectors, axis=1)
        slack = _SLACK * (1 + self.lengths * length.max())
        open_queries = np.flatnonzero(self.lengths * length.max() + slack >= self.least)
        if not len(open_queries):
            return
        rotated = vectors @ self.rotation
        rest = np.linalg.norm(rotated[:, self.half :], axis=1)
        bound = self.rotated[open_queries, : self.half] @ rotated[:, : self.half].T
        bound += np.outer(self.rest[open_queries], rest) + slack[open_queries, None]
        hopeful = bound >= self.least[open_queries, None]
        for row in np.flatnonzero(hopeful.any(axis=1)):
            query = open_queries[row]
            near = np.flatnonzero(hopeful[row])
            near = near[ids[near] != self.ids[query]]
            scores = np.r_[self.scores[query], vectors[near] @ self.queries[query]]
            found = np.r_[self.found[query], ids[near]]
            best = np.lexsort((found, -scores))[: self.k]
            self.scores[query], self.found[query] = scores[best], found[best]
            self.least[query] = max(self.least[query], scores[best[-1]])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, as doubles; null if the vector is null or
    has a null or non-finite component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(
        sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    )


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """For each row of `vectors` (vec_id, vector) that `is_query` selects: the `k`
    rows of largest inner product among all others, ties to the smaller vec_id.

    Components must be whole numbers (as doubles) whose products sum to less than
    2^53, so that scores are exact. Null vectors take no part; shorter vectors
    count as filled up with zeros; a repeated vec_id asks once, with the first of its
    vectors in their order as arrays, and is never its own match. Returns query_id,
    rank (from 1), vec_id and score.

    One pass over all candidates answers as many queries as fit in `pass_bytes`, so
    neither side has to fit in memory."""
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector-search")
    vectors = vectors.where("vector is not null")
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    filled = vectors.select(
        "vec_id", F.concat("vector", zeros).alias("vector"), squares.alias("square"),
        is_query.alias("asks"),
    )
    # Ids part vectors of equal length, of which there may be very many.
    order = (F.col("square").desc(), F.col("vec_id"))
    filled.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{folder}/sorted")
    candidates = spark.read.parquet(f"{folder}/sorted")

    head = candidates.orderBy(*order).limit(HEAD).select("vec_id", "vector").toArrow()
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    sampled = _matrix(sample["vector"].combine_chunks(), width)
    rotation = np.linalg.svd(sampled.T @ sampled)[0] if len(sampled) else np.eye(width)

    asking = candidates.where("asks")
    # A query takes its vector, the rotated one, and k scores and ids.
    passes = max(1, -(-asking.count() * 16 * (width + k) // pass_bytes))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(passes)).alias("pass")
    queries = asking.groupBy("vec_id").agg(F.min("vector").alias("vector")).select("*", number)
    queries.write.partitionBy("pass").parquet(f"{folder}/queries")
    queries = spark.read.schema(queries.schema).parquet(f"{folder}/queries")
    for number in range(passes):
        asked = queries.where(F.col("pass") == number).select("vec_id", "vector").toArrow()
        blocks = []
        for begin in range(0, len(asked), QUERIES_AT_ONCE):
            block = asked.slice(begin, QUERIES_AT_ONCE).combine_chunks()
            ids, own = block["vec_id"].to_numpy(), _matrix(block["vector"].combine_chunks(), width)
            best, first = (_Best(ids, own, rotation, k) for _ in range(2))
            # Only the score to beat is kept: the pass itself finds these rows again.
            first.visit(head["vec_id"].to_numpy(), _matrix(head["vector"].combine_chunks(), width))
            best.least = first.least
            blocks.append(best)
        found = candidates.select("vec_id", "vector").mapInArrow(
            _search(blocks, width), "query_id long, vec_id long, score long"
        )
        found.write.parquet(f"{folder}/found/pass={number}")
    found = spark.read.parquet(f"{folder}/found").drop("pass")
    place = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    )
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(blocks: list[_Best], width: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch) if blocks else 0, _SLICE):
                part = batch.slice(begin, _SLICE)
                ids, vectors = part["vec_id"].to_numpy(), _matrix(part["vector"], width)
                for best in blocks:
                    best.visit(ids, vectors)
        for best in blocks:
            query, place = np.nonzero(np.isfinite(best.scores))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(best.ids[query], pa.int64()),
                    pa.array(best.found[query, place], pa.int64()),
                    pa.array(best.scores[query, place].astype(np.int64)),
                ],
                ["query_id", "vec_id", "score"],
            )

    return search
