"""Hard negatives for contrastive training: rows of another label that score nearly
as high against an anchor as its positives do, but not so high that their label is in doubt.

Every vector is stored with its angles to a few reference directions. By the
triangle inequality on the sphere, the angle between an anchor and a vector is at
least the difference of their angles to any reference and at most their sum. Rows
are sorted by label, nearest reference and angle to it, and cut into slices. The
range of a slice's angles and lengths gives an interval for its inner products with an
anchor; only if that overlaps a window that is still open is the slice scored.

Anchors and candidates meet in a grid of blocks of bounded size: each cell is one
group of a Spark shuffle, so neither side has to fit in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from curio.session import run_dir

#: Anchors and candidates in a cell of the grid, about.
BLOCK = 32_768
#: Vectors from which the reference directions are chosen.
SAMPLE = 4096
REFERENCES = 16
_SLICE = 256
_ANCHORS = 4096
#: Allowance for rounding in angles, relative to the product of the lengths.
_SLACK = 1e-6


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def reference_directions(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Up to `count` unit vectors of the sample, each as far as can be from those before it."""
    lengths = np.linalg.norm(sample, axis=1)
    units = sample[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1)
    lengths[lengths == 0] = 1
    return np.arccos(np.clip(vectors @ references.T / lengths[:, None], -1, 1))


class _Best:
    """The `k` best (score, then smaller id) of what is offered to each of `count` queries."""

    def __init__(self, count: int, k: int):
        self.k, self.least = k, np.full(count, -np.inf)
        self.rows = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(query):
            return
        query, ids, scores = (np.concatenate(p) for p in zip(self.rows, (query, ids, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
        place = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
        full = place == self.k - 1
        self.least[query[full]] = scores[full]
        kept = place < self.k
        self.rows = query[kept], ids[kept], scores[kept]


class _Slices:
    """The candidates of a cell in slices of one label and similar direction."""

    def __init__(self, table: pa.Table):
        angles, labels = _matrix(table["angles"]), table["label"].to_numpy()
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles.min(axis=1), nearest, labels))
        self.vectors, labels, angles = _matrix(table["vector"])[order], labels[order], angles[order]
        self.ids = table["vec_id"].to_numpy()[order]
        heads = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
        ends = np.r_[heads[1:], len(labels)]
        self.begin = np.concatenate([np.arange(b, e, _SLICE) for b, e in zip(heads, ends)])
        self.end = np.r_[self.begin[1:], len(labels)]
        self.labels = labels[self.begin]
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.angles = [reduce.reduceat(angles, self.begin) for reduce in (np.minimum, np.maximum)]
        self.lengths = [reduce.reduceat(lengths, self.begin) for reduce in (np.minimum, np.maximum)]

    def bounds(self, anchors: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each anchor with each slice."""
        low = np.zeros((len(anchors), len(self.begin)))
        high = np.full_like(low, np.pi)
        for own, least, most in zip(angles.T[:, :, None], self.angles[0].T, self.angles[1].T):
            low = np.maximum(low, np.maximum(own - most, least - own))
            high = np.minimum(high, np.minimum(own + most, 2 * np.pi - own - least))
        shortest, longest = self.lengths
        length = np.linalg.norm(anchors, axis=1)[:, None]
        slack = 1 + _SLACK * length * longest
        least, most = np.cos(high), np.cos(low)
        return (
            length * least * np.where(least < 0, longest, shortest) - slack,
            length * most * np.where(most < 0, shortest, longest) + slack,
        )


def _chunks(anchors: pa.Table):
    for begin in range(0, len(anchors), _ANCHORS):
        chunk = anchors.slice(begin, _ANCHORS)
        yield chunk, _matrix(chunk["vector"]), chunk["label"].to_numpy(), chunk["vec_id"].to_numpy()


def _positives(k: int):
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        slices = _Slices(candidates) if len(candidates) and len(anchors) else None
        for chunk, vectors, labels, ids in _chunks(anchors) if slices else ():
            best = _Best(len(ids), k)
            _, most = slices.bounds(vectors, _matrix(chunk["angles"]))
            for s, (begin, end) in enumerate(zip(slices.begin, slices.end)):
                open_ = np.flatnonzero((labels == slices.labels[s]) & (most[:, s] >= best.least))
                scores = vectors[open_] @ slices.vectors[begin:end].T
                scores[ids[open_, None] == slices.ids[begin:end]] = -np.inf
                row, column = np.nonzero((scores >= best.least[open_, None]) & np.isfinite(scores))
                best.offer(open_[row], slices.ids[begin + column], scores[row, column])
            query, near, scores = best.rows
            found.append((ids[query], near, scores.astype(np.int64)))
        return _table(found, ["anchor_id", "vec_id", "score"])

    return search


def _negatives(k: int, least_percent: int, most_percent: int):
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        slices = _Slices(candidates) if len(candidates) and len(anchors) else None
        for chunk, vectors, labels, ids in _chunks(anchors) if slices else ():
            own = chunk["positives"].combine_chunks()
            anchor = np.repeat(np.arange(len(ids)), own.value_lengths().to_numpy())
            positive, score = (own.flatten().field(f).to_numpy() for f in ("vec_id", "score"))
            # The window of each anchor and positive, in whole scores.
            low, high = -(-least_percent * score // 100), most_percent * score // 100
            best = _Best(len(anchor), k)
            least, most = slices.bounds(vectors, _matrix(chunk["angles"]))
            for s, (begin, end) in enumerate(zip(slices.begin, slices.end)):
                floor = np.maximum(low, best.least)
                open_ = np.flatnonzero(
                    (labels[anchor] != slices.labels[s])
                    & (most[anchor, s] >= floor) & (least[anchor, s] <= high) & (low <= high)
                )
                if not len(open_):
                    continue
                asked, row = np.unique(anchor[open_], return_inverse=True)
                scores = (vectors[asked] @ slices.vectors[begin:end].T)[row]
                row, column = np.nonzero((scores >= floor[open_, None]) & (scores <= high[open_, None]))
                best.offer(open_[row], slices.ids[begin + column], scores[row, column])
            query, near, scores = best.rows
            found.append((ids[anchor[query]], positive[query], near, score[query], scores.astype(np.int64)))
        return _table(
            found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        )

    return search


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _over_grid(anchors: DataFrame, candidates: DataFrame, rows: int, columns: int, search, schema: str):
    """`search` over every block of anchors with every block of candidates."""

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = anchors.select("*", block(rows).alias("row"), each(columns).alias("column"))
    right = candidates.select("*", block(columns).alias("column"), each(rows).alias("row"))
    cells = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    return cells.applyInArrow(search, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    block: int = BLOCK,
) -> DataFrame:
    """Hard negatives for each row of `vectors` (vec_id, label, vector) that
    `is_anchor` selects.

    An anchor's positives are its `positives` best rows of the same label, itself
    left out. For each of them, up to `negatives` best rows of another label are
    returned whose score is from `least_percent` to `most_percent` of the positive's.
    The score is the inner product; ties go to the smaller vec_id.

    Components must be whole numbers (as doubles) whose products sum to less than
    2^53, so that scores are exact. Rows with a null vec_id, label or vector take no
    part; shorter vectors count as filled up with zeros; of rows with one vec_id, that of
    the smallest label, then vector, counts. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score."""
    spark = vectors.sparkSession
    folder = run_dir(spark, "hard-negatives")
    usable = vectors.select("vec_id", F.struct("label", "vector", is_anchor.alias("asks")).alias("row")).where(
        "vec_id is not null and row.label is not null and row.vector is not null"
    )
    rows = usable.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    size = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if("asks")).first()
    width, count, asking = max(1, size[0] or 0), size[1], size[2]
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", zeros))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    references = reference_directions(_matrix(sample["vector"]) if len(sample) else np.zeros((0, width)))

    @F.arrow_udf(ArrayType(DoubleType()))
    def angles(own: pa.Array) -> pa.Array:
        found = angles_to(_matrix(own), references) if len(own) else np.zeros((0, 1))
        ends = np.arange(len(own) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    rows.withColumn("angles", angles("vector")).write.parquet(f"{folder}/angles")
    # Read once for each side of the grid, so that Spark can tell their columns apart.
    anchors = spark.read.parquet(f"{folder}/angles").where("asks").drop("asks")
    candidates = spark.read.parquet(f"{folder}/angles").drop("asks")
    blocks = max(1, -(-asking // block)), max(1, -(-count // block))

    near = _over_grid(
        anchors, candidates, *blocks, _positives(positives), "anchor_id long, vec_id long, score long"
    )
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = near.withColumn("place", place).where(F.col("place") <= positives)
    own = best.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    own.write.parquet(f"{folder}/positives")
    own = spark.read.parquet(f"{folder}/positives").withColumnRenamed("anchor_id", "vec_id")

    found = _over_grid(
        anchors.join(own, "vec_id"), candidates, *blocks,
        _negatives(negatives, least_percent, most_percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    place = F.row_number().over(
        Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    )
    return found.withColumn("rank", place).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
