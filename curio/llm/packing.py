"""Packing documents into training sequences of several permitted lengths.

Pieces are placed longest first, each into the open sequence with the least room
that still takes it. Where none does, a new sequence is opened at the permitted
length that costs least for each token still to come, and in the end every
sequence shrinks to the smallest permitted length that holds its contents.

Pieces are dealt into shards of a bounded number of rows by a hash, and each
shard is packed on its own: with many pieces to a shard, the room lost at its
end is negligible. Repeated rows are counted first and their copies numbered, so
that they are dealt like any others.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.session import checkpointed

#: Cost of one sequence per permitted length: attention makes long ones dearer
#: per token, a fixed share speaks against very short ones.
SEQUENCE_COSTS = {n: 128 + n + n * n / 32768 for n in (512, 1024, 2048, 4096)}
SHARD_PIECES = 200_000
#: Copies of one row that are written out at once.
COPIES_AT_ONCE = 10_000


def place(lengths: list[int], costs: Mapping[int, float]) -> tuple[list[int], list[int], list[int]]:
    """Sequence number and offset for each of `lengths` (descending), and the
    final length of each sequence."""
    permitted = sorted(costs)
    rooms: dict[int, list[int]] = {}
    present = 0  # bit r is set while an open sequence has room r
    numbers, offsets, opened, room_of = [], [], [], []
    left = sum(lengths)
    for length in lengths:
        if fitting := present >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                present ^= 1 << room
        else:
            fit = [n for n in permitted if n >= length]
            room = min(fit, key=lambda n: (costs[n] / min(n, left), n))
            number = len(opened)
            opened.append(room)
            room_of.append(room)
        numbers.append(number)
        offsets.append(opened[number] - room)
        room -= length
        room_of[number] = room
        left -= length
        if room:
            rooms.setdefault(room, []).append(number)
            present |= 1 << room
    used = [size - room for size, room in zip(opened, room_of)]
    return numbers, offsets, [next(n for n in permitted if n >= u) for u in used]


def pack(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    separator_tokens: int = 1,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Sequences for `docs` (doc_id, n_tokens), one row per piece of a document.

    A document takes its tokens and `separator_tokens` after them, so an empty one
    takes part too (null counts as 0 tokens). One longer than the largest permitted
    length is cut into pieces of that length and a rest; no token is left out.

    Returns doc_id, piece, start (in the document's tokens), length, sequence_id,
    sequence_length and position (in the sequence). Repeated rows are packed as
    often as they occur."""
    if not costs or min(costs) < 1 or separator_tokens < 1:
        raise ValueError("sequences and separators need a length of at least 1")
    largest = max(costs)
    total = F.coalesce("n_tokens", F.lit(0)).cast("long") + separator_tokens
    rows = docs.select("doc_id", total.alias("total")).groupBy("doc_id", "total").agg(F.count("*").alias("copies"))
    rows = checkpointed(rows)
    count = rows.agg(F.expr(f"sum(copies * ((total - 1) div {largest} + 1))")).first()[0] or 0
    shards = max(1, -(-count // shard_pieces))
    block = F.expr(f"explode(sequence(0, (copies - 1) div {COPIES_AT_ONCE}))").alias("block")
    last = f"least(copies, (block + 1) * {COPIES_AT_ONCE}) - 1"
    pieces = (
        rows.select("*", block)
        .select("doc_id", "total", F.expr(f"explode(sequence(block * {COPIES_AT_ONCE}, {last}))").alias("copy"))
        .select("*", F.expr(f"explode(sequence(0, (total - 1) div {largest}))").alias("piece"))
        .select(
            "doc_id", "copy", "piece", (F.col("piece") * largest).alias("start"),
            F.least(F.lit(largest), F.col("total") - F.col("piece") * largest).alias("length"),
        )
    )
    kind = dict(docs.dtypes)["doc_id"]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        numbers, offsets, sizes = place(shard["length"].to_pylist(), costs)
        first = shard["shard"][0].as_py() << 32
        columns = {
            "sequence_id": np.array(numbers, np.int64) + first,
            "sequence_length": np.array(sizes, np.int32)[numbers],
            "position": np.array(offsets, np.int32),
        }
        shard = shard.drop_columns(["shard"])
        for name, values in columns.items():
            shard = shard.append_column(name, pa.array(values))
        return shard

    shard = F.pmod(F.xxhash64("doc_id", "copy", "piece", "length"), F.lit(shards))
    return pieces.withColumn("shard", shard).drop("copy").groupBy("shard").applyInArrow(
        pack_shard,
        f"doc_id {kind}, piece long, start long, length long, "
        "sequence_id long, sequence_length int, position int",
    )
