"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Every shard owns many virtual nodes on it; a document
belongs to the first node at or after the cell of its id's hash. No shard takes more than
its bound: documents beyond it continue clockwise to the next node whose shard has room,
so loads stay balanced while most documents keep their shard when shards are added.

Only the documents in each cell are counted on the driver (a table of fixed size); a
document's rank within its cell then says which part of the cell's plan it falls into.

Defined results: a null text counts as an empty one; a row without an id is placed by its text;
repeated rows take a slot each; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from math import ceil

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 14


def ring_nodes(shards: int, points: int) -> list[tuple[int, int]]:
    """Virtual nodes (cell, shard) in ring order."""
    place = lambda shard, point: xxhash.xxh64_intdigest(f"{shard}:{point}") >> (64 - CELL_BITS)
    return sorted((place(shard, point), shard) for shard in range(shards) for point in range(points))


def bounds(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard. Without slack they add up to ``rows`` and differ by one at most."""
    if slack > 0:
        return [ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def ring_plan(counts: dict[int, int], nodes: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Ranges (cell, first rank, end rank, shard, first slot) that place every row of every cell."""
    room, filled, plan, waiting = list(room), [0] * len(room), [], []

    def take(cell: int, rank: int, count: int, shard: int) -> int:
        taken = min(count, room[shard])
        if taken:
            plan.append((cell, rank, rank + taken, shard, filled[shard]))
            room[shard] -= taken
            filled[shard] += taken
        return taken

    for cell in sorted(counts):
        at = bisect_left(nodes, (cell, -1)) % len(nodes)
        taken = take(cell, 0, counts[cell], nodes[at][1])
        if taken < counts[cell]:
            waiting.append((cell, taken, at))
    for cell, rank, at in waiting:  # a full shard's rows go on clockwise
        while rank < counts[cell]:
            at = (at + 1) % len(nodes)
            rank += take(cell, rank, counts[cell] - rank, nodes[at][1])
    return plan


def shard_documents(docs: DataFrame, shards: int = 24, points: int = 128, slack: float = 0.0) -> DataFrame:
    """Every row of ``docs`` with all its columns, its ``shard`` and its ``slot`` there.

    Columns of ``docs`` that are called ``shard`` or ``slot`` themselves are replaced.
    """
    own = {name: f"_own{i}" for i, name in enumerate(docs.columns)}  # no column of docs can clash with those made here
    doc_id, text = F.col(own["doc_id"]), F.coalesce(own["text"], F.lit(""))
    place = F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))
    rows = docs.toDF(*own.values()).withColumn("_cell", F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int"))
    counts = {r._cell: r.n for r in rows.groupBy("_cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = ring_plan(counts, ring_nodes(shards, points), bounds(sum(counts.values()), shards, slack))
    ranges = docs.sparkSession.createDataFrame(plan, "_cell int, _first bigint, _last bigint, shard int, _slot bigint")
    in_order = Window.partitionBy("_cell").orderBy(doc_id, F.crc32(text.cast("binary")), F.octet_length(text))
    return (
        rows.withColumn("_rank", F.row_number().over(in_order) - 1)
        .join(ranges, "_cell")
        .filter((F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last")))
        .select(
            *[F.col(column).alias(name) for name, column in own.items() if name.lower() not in ("shard", "slot")],
            "shard",
            (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"),
        )
    )
