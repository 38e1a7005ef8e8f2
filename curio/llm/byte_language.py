"""Language identification by a small convolutional network over bytes.

A text is cut into fixed-length windows of UTF-8 bytes. Filters of several
widths slide over each window; each filter keeps its largest response, and a
softmax over these gives the languages' probabilities. As the input is one of
256 bytes, a filter is a table lookup per byte, so numpy alone trains and
applies the network. A document gets the mean of its windows' probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
_BLOCK = 64
_LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteConvNet:
    """`tables[i]` has the responses of one filter width: (offset, byte, filter)."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 7) -> ByteConvNet:
        random = np.random.default_rng(seed)
        features = FILTERS * len(WIDTHS)
        return cls(
            languages,
            [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
            np.zeros(features, np.float32),
            random.normal(0, 0.1, (features, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, and where it begins."""
        best, at = [], []
        for table in self.tables:
            width = len(table)
            span = windows.shape[1] - width + 1
            response = table[0].take(windows[:, :span], axis=0)
            for k in range(1, width):
                response += table[k].take(windows[:, k : k + span], axis=0)
            best.append(response.max(axis=1))
            at.append(response.argmax(axis=1))
        return np.concatenate(best, 1) + self.bias, np.concatenate(at, 1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(
        self, windows: np.ndarray, labels: np.ndarray, rounds: int = 5, batch: int = 64,
        rate: float = 0.01, seed: int = 7,
    ) -> None:
        """Adam on the cross-entropy; only each filter's best position has a gradient."""
        random = np.random.default_rng(seed)
        values = [*self.tables, self.bias, self.weights, self.offset]
        first = [np.zeros_like(v) for v in values]
        second = [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(windows))
            for begin in range(0, len(order), batch):
                rows = order[begin : begin + batch]
                x = windows[rows]
                pooled, at = self.pooled(x)
                error = self.probabilities(pooled)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.weights.T) * (pooled > 0)
                slopes = []
                for i, table in enumerate(self.tables):
                    own = slice(i * FILTERS, (i + 1) * FILTERS)
                    slope = np.zeros_like(table)
                    for k in range(len(table)):
                        seen = np.take_along_axis(x, at[:, own] + k, axis=1)
                        np.add.at(slope[k], (seen, np.arange(FILTERS)), back[:, own])
                    slopes.append(slope)
                slopes += [back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(0)]
                step += 1
                for value, slope, m, v in zip(values, slopes, first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: list[str | None]) -> list[tuple[str | None, float]]:
        """Language and probability per text; `und` and 0 where there is no letter,
        None and 0 for all other texts if the network has learnt no language.
        Windows of several short texts go through the network together."""
        totals = np.zeros((len(texts), len(self.languages)))
        owners, blocks, weights = [], [], []

        def flush() -> None:
            shares = self.probabilities(self.pooled(np.concatenate(blocks))[0])
            np.add.at(totals, np.concatenate(owners), shares * np.concatenate(weights)[:, None])
            owners.clear(), blocks.clear(), weights.clear()

        lettered = [bool(text and _LETTER.search(text)) for text in texts]
        if not self.languages:
            return [(None if has_letter else UNDETERMINED, 0.0) for has_letter in lettered]
        for i, text in enumerate(texts):
            for windows, sizes in window_blocks(text.encode()) if lettered[i] else ():
                owners.append(np.full(len(sizes), i))
                blocks.append(windows)
                weights.append(sizes)
                if sum(map(len, blocks)) >= _BLOCK:
                    flush()
        if blocks:
            flush()
        return [
            (self.languages[total.argmax()], min(1.0, float(total.max() / total.sum())))
            if has_letter
            else (UNDETERMINED, 0.0)
            for total, has_letter in zip(totals, lettered)
        ]


def window_blocks(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All of `data` as rows of WINDOW bytes, the last one filled with zero bytes,
    with the number of own bytes per row; a bounded number of rows at a time."""
    for begin in range(0, len(data), WINDOW * _BLOCK):
        part = np.frombuffer(data, np.uint8, min(len(data) - begin, WINDOW * _BLOCK), begin)
        rows = -(-len(part) // WINDOW)
        filled = np.zeros(rows * WINDOW, np.intp)
        filled[: len(part)] = part
        sizes = np.full(rows, WINDOW)
        sizes[-1] = len(part) - (rows - 1) * WINDOW
        yield filled.reshape(rows, WINDOW), sizes


def labelled_sample(labelled: DataFrame, per_language: int, characters: int) -> DataFrame:
    """At most `per_language` different texts of each language, those of the smallest
    hashes, each cut to a stretch of at most `characters` from its middle.

    Copies count once, so a language of a few much-copied texts has them all. Rows
    without text or language are no examples."""
    labelled = labelled.where("text is not null and lang is not null").select(
        "lang", "text", F.xxhash64("text").alias("hash")
    )
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    # Twice as many as needed, so that chance leaves enough for the exact limit.
    share = F.lit(0.0)
    for language, texts in sorted(map(tuple, counts)):
        share = F.when(F.col("lang") == language, 2 * per_language / max(1, texts)).otherwise(share)
    place = F.pmod("hash", F.lit(1_000_000_000)) / 1_000_000_000
    begin = F.greatest(F.lit(1), ((F.length("text") - characters) / 2).cast("int"))
    drawn = labelled.where(place < share).select(
        "lang", place.alias("place"), "hash", F.substring("text", begin, F.lit(characters)).alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "hash", "text"))
    return drawn.distinct().withColumn("rank", rank).where(F.col("rank") <= per_language).select("lang", "text")


def train_on(labelled: DataFrame, per_language: int = 300, characters: int = 1024) -> ByteConvNet:
    """A network trained on the driver from a bounded sample of `labelled`
    (text, lang): at most `per_language` texts a language, `characters` of each."""
    rows = sorted(labelled_sample(labelled, per_language, characters).collect())
    languages = sorted({row["lang"] for row in rows})
    net = ByteConvNet.untrained(languages)
    windows, labels = [], []
    for row in rows:
        for block, _ in window_blocks(row["text"].encode()):
            windows.append(block)
            labels += [languages.index(row["lang"])] * len(block)
    if windows:
        net.train(np.concatenate(windows), np.array(labels))
    return net


def predict_language(text: Column, net: ByteConvNet) -> Column:
    """Struct (lang, score) for each whole text, as ByteConvNet.predict gives them."""

    @F.arrow_udf(
        StructType([StructField("lang", StringType()), StructField("score", DoubleType())])
    )
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = net.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays(
                [
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                names=["lang", "score"],
            )

    return predict(text)
