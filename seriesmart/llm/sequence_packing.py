"""Packing of tokenised documents into training sequences as a cutting-stock problem.

A document is cut only where it fills a whole sequence; what remains is one piece.
Pieces are counted by length, in steps of a few tokens. A linear program over
patterns (which lengths share a sequence, and how often) is solved by column
generation: a knapsack by dynamic programming finds the pattern that the current
prices value most, until none is worth more than one sequence. Patterns are used as
often as their rounded-down share says, and the few pieces left over are packed
first-fit. Only the length histogram, whose size is fixed, reaches the driver.

Pieces of one length are ranked by document, and a rank falls into one pattern's
range, which names its sequence. The token ids stay aside while places are found.

Defined results: a null or empty text is the end id alone; repeated rows are packed
as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.storage import saved
from seriesmart.llm.merge_automaton import AutomatonEncoder
from seriesmart.llm.token_ids import text_encoder
from seriesmart.llm.words import text_slices

SPREAD = 64


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of sizes 1..capacity that fits: its value and how often it holds each size."""
    sizes = np.arange(1, capacity + 1)
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = value[room - sizes[:room]] + prices[:room]
        last[room] = worth.argmax()
        value[room] = worth[last[room]]
        if value[room] <= value[room - 1]:
            value[room], last[room] = value[room - 1], -1
    pattern, room = np.zeros(capacity, np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= last[room] + 1
    return float(value[capacity]), pattern


def _first_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pattern for each size in demand, its largest, and how often to use it to meet the demand exactly."""
    capacity, left = len(demand), demand.astype(float)
    patterns, uses = [], []
    for size in np.flatnonzero(demand)[::-1] + 1:
        pattern, room = np.zeros(capacity, np.int64), capacity % size
        pattern[size - 1] = capacity // size
        use = left[size - 1] / pattern[size - 1]
        left[size - 1] = 0
        while use and room:
            fits = np.flatnonzero(left[: min(room, size - 1)] >= use)
            if not len(fits):
                break
            pattern[fits[-1]] += 1
            left[fits[-1]] -= use
            room -= fits[-1] + 1
        patterns.append(pattern)
        uses.append(use)
    return np.array(patterns[::-1]), np.array(uses[::-1])


def cutting_patterns(demand: np.ndarray, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that together they hold ``demand[s - 1]`` pieces of every size s.

    The linear program is solved to within ``gap`` of its optimum, or one sequence.
    """
    capacity = len(demand)
    held = np.flatnonzero(demand)
    if not len(held):
        return []
    basis, share = _first_patterns(demand)
    inverse = np.linalg.inv(basis[:, held].T.astype(float))
    while True:
        prices = np.zeros(capacity)
        prices[held] = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(prices, 0), capacity)
        # Prices divided by the value are feasible for the dual program and so bound the optimum from below.
        least = (prices @ demand) / max(value, 1)
        if value <= 1 + 1e-9 or share.sum() - least <= max(1, gap * least):
            break
        pattern[np.setdiff1d(np.arange(capacity), held)] = 0
        column = inverse @ pattern[held]
        ratio = np.where(column > 1e-9, share / np.where(column > 1e-9, column, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        share = share - step * column
        share[out] = step
        pivot = inverse[out] / column[out]
        inverse -= np.outer(column, pivot)
        inverse[out] = pivot
        basis[out] = pattern
    used = np.floor(np.maximum(share, 0) + 1e-9).astype(np.int64)
    left = demand - used @ basis
    while (left < 0).any():  # a share rounded up by the tolerance
        over = int(np.flatnonzero(left < 0)[0])
        row = int(np.flatnonzero((basis[:, over] > 0) & (used > 0))[0])
        used[row] -= 1
        left += basis[row]
    plan = [(basis[i], int(n)) for i, n in enumerate(used) if n]
    while left.any():
        room, pattern = capacity, np.zeros(capacity, np.int64)
        for size in np.flatnonzero(left)[::-1] + 1:
            pattern[size - 1] = min(left[size - 1], room // size)
            room -= size * pattern[size - 1]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left = left - times * pattern
    return plan


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of every text with their ids: full sequences, then the rest with the end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, AutomatonEncoder)
        for batch in text_slices(batches):
            offsets, ids = encoder.encode(batch.column("text"))
            offsets = np.asarray(offsets, np.int64)
            ended = np.insert(ids[offsets[0] : offsets[-1]].astype(np.int32), offsets[1:] - offsets[0], end_id)
            totals = np.diff(offsets) + 1
            pieces = -(-totals // capacity)
            rows = np.repeat(np.arange(batch.num_rows), pieces)
            starts = (np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            lengths = np.minimum(totals[rows] - starts, capacity)
            ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            numbers = [pa.array(x, pa.int64()) for x in (starts, lengths, totals[rows])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), *numbers, pa.ListArray.from_arrays(pa.array(ends), pa.array(ended))],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids array<int>"
    )


def _seats(plan: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    """Ranges of ranks by size: first rank (size in the upper bits), first sequence, pieces of the size in a sequence."""
    first, sequence, each = [], [], []
    next_rank, next_sequence = np.zeros(max((len(p) for p, _ in plan), default=0), np.int64), 0
    for pattern, times in plan:
        for size in np.flatnonzero(pattern):
            first.append(((int(size) + 1) << 48) + int(next_rank[size]))
            sequence.append(next_sequence)
            each.append(int(pattern[size]))
            next_rank[size] += pattern[size] * times
        next_sequence += times
    order = np.argsort(np.array(first, np.int64))
    return tuple(np.array(x, np.int64)[order] for x in (first, sequence, each))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 2048, step: int = 8) -> DataFrame:
    """One row for each piece: its token ids, where it lies in its document and in which sequence, at which offset."""
    spread = F.pmod(F.xxhash64("doc_id", "start"), F.lit(SPREAD)).cast("int")
    size = F.ceil(F.col("length") / step).cast("int")
    pieces = saved(
        document_pieces(docs, tokenizer_path, end_id, capacity)
        .withColumns({"size": size, "part": spread, "ids_key": F.xxhash64("ids"), "piece": F.monotonically_increasing_id()})
    )
    parts = pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    demand = np.zeros(capacity // step, np.int64)
    for row in parts.groupBy("size").agg(F.sum("n").alias("n")).collect():
        demand[row.size - 1] = row.n
    first, sequence, each = _seats(cutting_patterns(demand))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(first, rank, side="right") - 1
            taken = sequence[at] + (rank - first[at]) // each[at]
            columns = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "rank"]
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(taken)], [*names, "sequence_id"])

    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_key")) - 1
    ranked = pieces.drop("ids").withColumn("own", own).join(earlier, ["size", "part"])
    columns = ["doc_id", "start", "length", "doc_tokens", "piece"]
    ranked = ranked.select(*columns, (F.shiftleft(F.col("size").cast("bigint"), 48) + F.col("earlier") + F.col("own")).alias("rank"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    seated = ranked.mapInArrow(
        seat, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, piece bigint, sequence_id bigint"
    )
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = seated.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)).cast("bigint"))
    return placed.join(pieces.select("piece", "ids"), "piece").drop("piece")
