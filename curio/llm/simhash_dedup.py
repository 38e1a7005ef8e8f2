"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most 3 bits agree in at least 5 of
their 8 bytes. An inverted index lists fingerprints under the values of each
choice of 5 byte positions, so two fingerprints meet exactly if they share
that minimum of positional bytes. A pair is taken up only under the first five
positions it shares, hence once, and its differing bits are then counted.

Documents with equal fingerprints enter the index once. All fingerprints of one
list agree in 40 bits, so a list has at most 2^24 members; from lists only as
many links leave as are needed to keep their members connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from curio.llm.components import connected_components, smallest_members
from curio.session import checkpointed

SEED = 42
BYTES = 8
#: Lists longer than this are searched by flipping bits, not by comparing members.
COMPARED_MEMBERS = 16_384
_BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash over word shingles, repeats included. A bit is set
    if over half of the shingles' XXH64 hashes have it; no words give 0."""
    words = (text or "").encode().lower().split()
    count = max(len(words) - shingle_words + 1, min(len(words), 1))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for begin in range(0, count, _BLOCK):
        hashes = np.fromiter(
            (
                digest(b" ".join(words[i : i + shingle_words]), SEED)
                for i in range(begin, min(count, begin + _BLOCK))
            ),
            np.dtype("<u8"),
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > count).tolist()))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each whole text, as a (signed) long."""

    @F.arrow_udf(LongType())
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint_of(text.as_py(), shingle_words) for text in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprint(text)


def _position_sets(max_bits: int) -> list[tuple[int, ...]]:
    return list(combinations(range(BYTES), BYTES - max_bits))


def _must_differ(kept: tuple[int, ...]) -> list[int]:
    """Positions in which a pair taken up under `kept` differs: those before the
    last of `kept` that are not in it. Else the pair shares an earlier choice."""
    return [p for p in range(kept[-1]) if p not in kept]


@lru_cache(maxsize=BYTES * BYTES)
def _differences(kept: tuple[int, ...], max_bits: int) -> np.ndarray:
    """Every difference of up to `max_bits` bits outside `kept` that is taken up there."""
    free = [8 * p + b for p in range(BYTES) if p not in kept for b in range(8)]
    found = [
        sum(1 << bit for bit in bits)
        for n in range(1, max_bits + 1)
        for bits in combinations(free, n)
        if {b // 8 for b in bits} >= set(_must_differ(kept))
    ]
    return np.array(found, np.uint64)


def _links_by_comparing(lists: np.ndarray, prints: np.ndarray, max_bits: int):
    """Index pairs of linked members of the same list, for many sorted short lists at once."""
    sets = _position_sets(max_bits)
    needed = np.zeros((len(sets), BYTES), bool)
    for i, kept in enumerate(sets):
        needed[i, _must_differ(kept)] = True
    apart, begin = 1, np.arange(len(lists) - 1)
    while len(begin):
        begin = begin[begin + apart < len(lists)]
        begin = begin[lists[begin] == lists[begin + apart]]
        difference = prints[begin] ^ prints[begin + apart]
        near = np.bitwise_count(difference) <= max_bits
        left, difference = begin[near], difference[near]
        changed = difference.view(np.uint8).reshape(-1, BYTES) != 0
        own = (changed | ~needed[lists[left] >> 8 * (BYTES - max_bits)]).all(axis=1)
        yield left[own], left[own] + apart
        apart += 1


def _links_by_flipping(kept: tuple[int, ...], prints: np.ndarray, max_bits: int):
    """The same for one long list in time proportional to its length: looks up
    each member with each permitted difference."""
    order = np.argsort(prints)
    known = prints[order]
    for difference in _differences(kept, max_bits):
        wanted = prints ^ difference
        at = np.searchsorted(known, wanted).clip(max=len(known) - 1)
        hit = np.flatnonzero((known[at] == wanted) & (prints < wanted))
        if len(hit):
            yield hit, order[at[hit]]


def _spanning_links(lists: np.ndarray, prints: np.ndarray, max_bits: int, compared: int):
    """Fingerprint pairs that keep connected what is linked within sorted lists."""
    heads = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    sizes = np.diff(np.r_[heads, len(lists)])
    found = []
    for head, size in zip(heads[sizes > compared], sizes[sizes > compared]):
        kept = _position_sets(max_bits)[int(lists[head]) >> 8 * (BYTES - max_bits)]
        for left, right in _links_by_flipping(kept, prints[head : head + size], max_bits):
            found.append((left + head, right + head))
    short = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= compared), sizes))
    for left, right in _links_by_comparing(lists[short], prints[short], max_bits):
        found.append((short[left], short[right]))
    if not found:
        return prints[:0], prints[:0]
    left, right = (np.concatenate(side) for side in zip(*found))
    members, position = np.unique(np.r_[left, right], return_inverse=True)
    label = smallest_members(len(members), position[: len(left)], position[len(left) :])
    moved = np.flatnonzero(label != np.arange(len(label)))
    return prints[members[moved]], prints[members[label[moved]]]


def linked_fingerprints(
    prints: DataFrame, max_bits: int = 3, compared: int = COMPARED_MEMBERS
) -> DataFrame:
    """(left, right) links that connect all fingerprints at `max_bits` or fewer
    differing bits. `prints` has one long column `fingerprint` of distinct values."""
    if not 1 <= max_bits <= 6:
        raise ValueError("max_bits must be from 1 to 6")
    entries = []
    for number, kept in enumerate(_position_sets(max_bits)):
        value = F.lit(number).cast("long")
        for p in kept:
            byte = F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255))
            value = F.shiftleft(value, 8).bitwiseOR(byte)
        entries.append(value)
    index = (
        prints.select("fingerprint", F.explode(F.array(*entries)).alias("list"))
        .repartition("list")
        .sortWithinPartitions("list")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, members = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def result(lists: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
            sides = _spanning_links(lists, members, max_bits, compared)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(s).view(np.int64)) for s in sides], ["left", "right"]
            )

        for batch in batches:
            if not len(batch):
                continue
            lists = batch.column("list").to_numpy()
            members = batch.column("fingerprint").to_numpy().view(np.uint64)
            last = int(np.searchsorted(lists, lists[-1]))
            if last:
                waiting.append((lists[:last], members[:last]))
                yield result(*(np.concatenate(side) for side in zip(*waiting)))
                waiting = []
            elif waiting and waiting[-1][0][-1] != lists[0]:
                yield result(*(np.concatenate(side) for side in zip(*waiting)))
                waiting = []
            waiting.append((lists[last:], members[last:]))
        if waiting:
            yield result(*(np.concatenate(side) for side in zip(*waiting)))

    return index.select("list", "fingerprint").mapInArrow(link, "left long, right long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_hash, fingerprint
    (long), component_id and representative.

    component_id is the smallest doc_id that links of at most `max_bits` bits
    lead to; `representative` marks that document's row, told apart by text_hash
    where a doc_id repeats. Null and wordless texts have fingerprint 0 and are
    linked like any other."""
    marked = checkpointed(
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"),
            simhash(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    # A row without an id stands for a group only if no other does.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    classes = marked.groupBy("fingerprint").agg(F.min(place).alias("first"))
    links = linked_fingerprints(classes.select("fingerprint"), max_bits)
    stars = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = classes.join(stars, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    leaders = classes.groupBy("component").agg(F.min("first").alias("leader"))
    classes = classes.join(leaders, "component").select("fingerprint", "leader")
    return marked.join(classes, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        place.eqNullSafe(F.col("leader")).alias("representative"),
    )
