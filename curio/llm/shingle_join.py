"""Join of similar documents by the Jaccard similarity of their word shingles.

Two similar sets differ in few shingles. If the range of shingle hashes is cut into
more parts than that, the sets agree in a whole part. Documents are banded by set
size, which fixes the number of parts; documents of a band with an equal part form a
tile, and only members of a tile are compared. Each document also has a bitmap in
which every shingle flips one bit: the bits in which two bitmaps differ bound the
overlap from above, and only pairs that pass are intersected as sorted arrays.

Asked for is what links connect, not every link. So first each member of a tile
is compared with the tile's smallest member. In tiles that this leaves unconnected,
the bitmaps of members of different components are compared; large tiles are cut into
cells for that. As most pairs that pass are links, just enough of them to connect the
members are tried first, and all others only if they still part components. Copies have
one set and count as one member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curio.llm.components import connected_components
from curio.session import run_dir

BITS = 2048
#: Growth of set sizes from one band to the next, at least 100 / percent.
BAND = 1.5
#: Members of a tile that are compared in one task.
CELL = 4096
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KNOWN_WORDS = 1 << 20

_SETS = "key long, size int, bitmap binary, tiles array<long>"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


class _Words(dict):
    """Hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes | None, shingle_words: int, words: _Words) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text, A-Z in lower case.
    Fewer words than a shingle has are one shingle; no words are none."""
    found = (text or b"").lower().split()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    taken = min(len(found), shingle_words)
    if not taken:
        return hashes
    count = len(found) - taken + 1
    total = np.full(count, taken, np.uint64)
    for i in range(taken):
        total = _mixed(total + hashes[i : i + count])
    total.sort()
    return total[np.r_[True, total[1:] != total[:-1]]]


class Tiling:
    """Which tiles a set belongs to, for pairs of at least `percent` similarity."""

    def __init__(self, percent: int):
        if not 67 <= percent <= 99:
            raise ValueError("percent must be from 67 to 99")
        self.percent = percent
        #: The smallest set that can be similar to another one.
        self.edges = [-(-percent // (100 - percent))]

    def band(self, size: int) -> int:
        while self.edges[-1] <= size:
            self.edges.append(max(self.edges[-1] + 1, int(self.edges[-1] * BAND)))
        return int(np.searchsorted(self.edges, size, side="right")) - 1

    @lru_cache(maxsize=256)
    def parts(self, band: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Limits of the parts, a salt for each, and how many agreeing parts beyond
        the first any similar pair has whose smaller set is in `band`."""
        smaller = self.edges[band + 1] - 1
        both = smaller + smaller * 100 // self.percent
        differing = both * (100 - self.percent) // (100 + self.percent)
        spare = differing // 16
        count = differing + 1 + spare
        limits = np.array([(i << 64) // count for i in range(1, count)], np.uint64)
        salts = _mixed(np.arange(count, dtype=np.uint64) + np.uint64(band << 40))
        return limits, salts, spare

    def tiles(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        if size < self.edges[0]:
            return shingles[:0]
        own, sums = self.band(size), np.r_[np.uint64(0), np.cumsum(shingles)]
        found = []
        for band in (own, own - 1):
            # Below its own band a set can only be the larger one of a pair.
            if band < own and (band < 0 or size * self.percent > 100 * (self.edges[own] - 1)):
                continue
            limits, salts, spare = self.parts(band)
            cuts = np.r_[0, np.searchsorted(shingles, limits), size]
            tiles = _mixed((sums[cuts[1:]] - sums[cuts[:-1]]) ^ salts)
            filled = cuts[1:] > cuts[:-1]
            # With few empty parts, a similar set agrees in a filled one as well.
            found.append(tiles[filled] if np.count_nonzero(~filled) <= spare else tiles)
        return np.concatenate(found)


def _bitmap(shingles: np.ndarray) -> bytes:
    flips = np.bincount((shingles & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def _measured(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Key (hash of the set), size, bitmap and tiles of each document. Only the first
    document of a set in a task has tiles, so that copies don't fill the shuffle."""

    @F.arrow_udf(f"struct<{_SETS.replace(' ', ':')}>".replace(",:", ","))
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, tiling, seen = _Words(), Tiling(percent), set()
        for texts in batches:
            keys, sizes, bitmaps, tiles = [], [], [], []
            for text in texts:
                shingles = shingle_set(text.as_py(), shingle_words, words)
                key = xxhash.xxh64_intdigest(shingles.tobytes())
                keys.append(key)
                sizes.append(len(shingles))
                tiles.append(None if key in seen else tiling.tiles(shingles).view(np.int64))
                bitmaps.append(None if key in seen else _bitmap(shingles))
                seen.add(key)
            if len(seen) > _KNOWN_WORDS:
                seen.clear()
            yield pa.StructArray.from_arrays(
                [
                    pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(sizes, pa.int32()),
                    pa.array(bitmaps, pa.binary()), pa.array(tiles, pa.list_(pa.int64())),
                ],
                ["key", "size", "bitmap", "tiles"],
            )

    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), measure(F.col("text").cast("binary")).alias("own")
    ).select("doc_id", "text_hash", "own.*")


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and bitmaps of a pair leave room for the similarity."""

    @F.arrow_udf("int")
    def differing(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(np.bitwise_count(_bits(left) ^ _bits(right)).sum(axis=1, dtype=np.int32))

    both = F.col("left_size") + F.col("right_size")
    overlap = F.least(
        (both - differing("left_bitmap", "right_bitmap")) / 2, F.least("left_size", "right_size")
    )
    return (100 + percent) * overlap >= percent * both


def _bits(bitmaps: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(bitmaps.to_pylist()), np.uint64).reshape(len(bitmaps), -1)


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (left, right) of keys that are similar. Shingles are only made again
    for sets in pairs that pass the bound."""
    folder = run_dir(pairs.sparkSession, "shingle-join")
    for side in ("left", "right"):
        own = sets.select(*(F.col(c).alias(f"{side}_{c}" if c != "key" else side) for c in ("key", "size", "bitmap")))
        pairs = pairs.join(own, side)
    pairs.where(_may_be_similar(percent)).select("left", "right").write.parquet(f"{folder}/pairs")
    pairs = pairs.sparkSession.read.parquet(f"{folder}/pairs")

    wanted = pairs.select(F.explode(F.array("left", "right")).alias("key")).distinct()
    # One document stands for each set.
    wanted = sets.join(wanted, "key").select("key", "first.doc_id", "first.text_hash")

    @F.arrow_udf("array<long>")
    def shingles_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _Words()
        for texts in batches:
            found = [shingle_set(t.as_py(), shingle_words, words).view(np.int64) for t in texts]
            yield pa.array(found, pa.list_(pa.int64()))

    @F.arrow_udf("int")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
            found.append(np.count_nonzero(b[np.searchsorted(b, a).clip(max=len(b) - 1)] == a))
        return pa.array(found, pa.int32())

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).alias("d")
    chosen = texts.join(
        wanted.alias("w"),
        F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_hash") == F.col("w.text_hash")),
    )
    arrays = chosen.select("key", shingles_of(F.col("text").cast("binary")).alias("shingles"))
    arrays.write.parquet(f"{folder}/shingles")
    arrays = pairs.sparkSession.read.parquet(f"{folder}/shingles").dropDuplicates(["key"])
    for side in ("left", "right"):
        pairs = pairs.join(arrays.select(F.col("key").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    shared = pairs.select(
        "left", "right", (F.size("left_set") + F.size("right_set")).alias("both"),
        overlap("left_set", "right_set").alias("shared"),
    )
    return shared.where((100 + percent) * F.col("shared") >= percent * F.col("both")).select("left", "right")


def _open_pairs(
    stars: DataFrame, components: DataFrame, sets: DataFrame, percent: int, cell: int, few: bool
) -> DataFrame:
    """Pairs of tile members in different components that pass the bound, the tile's
    smallest member left out, which was compared with all. With `few`, only the
    likeliest pairs that would connect the members of a cell."""
    placed = stars.join(components.withColumnRenamed("key", "right"), "right").select("tile", "right", "component")
    members = F.xxhash64("right").cast("decimal(38,0)")
    tiles = placed.groupBy("tile").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("*").alias("members"), F.sum(members).alias("content"),
    )
    # Tiles of the same members are one tile.
    tiles = tiles.where("low < high").groupBy("members", "content").agg(F.min("tile").alias("tile"))
    pieces = F.ceil(F.col("members") / cell).cast("int")
    own = F.pmod(F.xxhash64("right"), F.col("pieces")).cast("int")
    cells = (
        placed.join(tiles.select("tile", pieces.alias("pieces")), "tile")
        .withColumn("piece", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(
            "tile", F.least("piece", "other").alias("row"), F.greatest("piece", "other").alias("column"),
            "piece", "right", "component",
        )
        .join(sets.select(F.col("key").alias("right"), "size", "bitmap"), "right")
    )

    def compare(table: pa.Table) -> pa.Table:
        key, component, piece = (table[c].to_numpy() for c in ("right", "component", "piece"))
        size, bits = table["size"].to_numpy().astype(np.int64), _bits(table["bitmap"].combine_chunks())
        component, found = component.copy(), [np.zeros((2, 0), np.int64)]
        crossing = table["row"][0].as_py() != table["column"][0].as_py()
        for i in range(len(key)):
            apart = component != component[i]
            apart[: i + 1] = False
            if crossing:
                apart &= piece != piece[i]
            near = np.flatnonzero(apart)
            both = size[near] + size[i]
            differing = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
            passed = (100 + percent) * (both - differing) >= 2 * percent * both
            near, differing = near[passed], differing[passed]
            if few and len(near):
                near = near[np.argsort(differing, kind="stable")]
                joined, first = np.unique(component[near], return_index=True)
                near = near[first]
                component[np.isin(component, joined)] = component[i]
            found.append(np.stack([np.minimum(key[near], key[i]), np.maximum(key[near], key[i])]))
        left, right = np.concatenate(found, axis=1)
        return pa.table([left, right], ["left", "right"])

    return cells.groupBy("tile", "row", "column").applyInArrow(compare, "left long, right long").distinct()


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """(key, component) after joining the components that links (left, right) connect."""
    for side in ("left", "right"):
        own = components.select(F.col("key").alias(side), F.col("component").alias(f"{side}_whole"))
        links = links.join(own, side)
    wholes = connected_components(links.select(F.col("left_whole").alias("left"), F.col("right_whole").alias("right")))
    wholes = wholes.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return components.join(wholes, "component", "left").select("key", F.coalesce("whole", "component").alias("component"))


def similar_documents(
    docs: DataFrame, shingle_words: int = 4, percent: int = 85, cell: int = CELL
) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked if their sets of distinct shingles have a Jaccard
    similarity of at least `percent` hundredths; component_id is the smallest doc_id
    that links lead to. A document of fewer words than a shingle has one shingle, one
    without words (or a null text) none: it is linked with nothing. A null doc_id
    names a component only if no other can."""
    spark = docs.sparkSession
    folder = run_dir(spark, "shingle-join")
    _measured(docs, shingle_words, percent).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    known = measured.where("size > 0").groupBy("key").agg(
        F.min(place).alias("first"), F.max("size").alias("size"), F.max("bitmap").alias("bitmap")
    )
    known.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    entries = measured.where("tiles is not null").select(F.explode("tiles").alias("tile"), F.col("key").alias("right"))
    heads = entries.groupBy("tile").agg(F.min("right").alias("left"), F.max("right").alias("last"))
    stars = entries.join(heads.where("left < last").drop("last"), "tile").where("left < right").distinct()
    stars.write.parquet(f"{folder}/stars")
    stars = spark.read.parquet(f"{folder}/stars")

    pairs = stars.select("left", "right").distinct()
    components = sets.select("key", F.col("key").alias("component"))
    for number, few in enumerate((True, False, None)):
        links = _similar(pairs, sets, docs, shingle_words, percent)
        _merged(components, links).write.parquet(f"{folder}/components-{number}")
        components = spark.read.parquet(f"{folder}/components-{number}")
        if few is not None:
            pairs = _open_pairs(stars, components, sets, percent, cell, few)
    classes = sets.join(components, "key").select("key", "first", "component")
    leaders = classes.groupBy("component").agg(F.min("first").alias("leader"))
    classes = classes.join(leaders, "component").select("key", "leader")
    return measured.join(classes, "key", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("leader.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
