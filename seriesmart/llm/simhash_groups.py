"""Groups of near copies by SimHash, with candidates found by the generalised pigeonhole principle.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word
shingles. To find fingerprints that differ in few bits, the bit positions are dealt
into parts, correlated bits together, and part i gets a threshold t_i of its own. If
the sum of all t_i + 1 is the allowed distance + 1, two near fingerprints differ in at
most t_i bits of some part i. Dynamic programming picks the thresholds (and the number
of parts) with the least estimated work, from bit statistics of all fingerprints.

Fingerprints meet in a bucket if they agree on a part after t_i of its bits are masked.
A bucket is searched outward from one member: whatever is near joins and leaves the
pool, so a dense bucket costs few comparisons and gives one link a member, not all pairs.

Defined results: texts without words have fingerprint zero and are linked like any
other; a null id takes part but never names a group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.components import star_links
from seriesmart.llm.storage import saved, text_key

BITS = 64
#: Work of writing and sorting one bucket row, in comparisons of two fingerprints.
ROW_COST = 50
SMALL_BUCKET = 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip((ends - lengths).tolist(), ends[span - 1 :].tolist())),
        np.uint64,
        len(words) - span + 1,
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``row_key`` (equal for equal rows) and the signed 64-bit ``bits`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(bits.view(np.int64))], ["doc_id", "row_key", "bits"]
            )

    return docs.select("doc_id", text_key("text").alias("row_key"), "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key bigint, bits bigint"
    )


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bit positions how often both are set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        count = 0
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            count += len(bits)
        cells = np.append(both.ravel(), count).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], ["cell", "n"])

    sums = prints.mapInArrow(run, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").collect()
    cells = np.array([r.n for r in sums] or [0] * (BITS * BITS + 1), np.float64)
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def _parts(both: np.ndarray, count: int, number: int) -> list[list[int]]:
    """Deal the bit positions into parts of near equal width, correlated bits together."""
    mean = np.diag(both) / count
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(both / count - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, parts = set(range(BITS)), []
    for k in range(number):
        width = (BITS + k) // number
        part = [max(sorted(free), key=lambda i: related[i, sorted(free)].sum())]
        while len(part) < width:
            part.append(max(sorted(free - set(part)), key=lambda i: related[i, part].sum()))
        free -= set(part)
        parts.append(sorted(part))
    return parts


def _pair_shares(mean: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` of the bits with these means."""
    chances = np.zeros(most + 1)
    chances[0] = 1
    for differ in 2 * mean * (1 - mean):
        chances[1:] = chances[1:] * (1 - differ) + chances[:-1] * differ
        chances[0] *= 1 - differ
    return np.cumsum(chances)


def choose_thresholds(both: np.ndarray, count: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts (bit positions) with their thresholds that promise the least work; parts left out are not probed."""
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for number in range(1, distance + 2):
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in _parts(both, count, number):
            shares = _pair_shares(np.diag(both)[part] / count, distance)
            work = [0.0] + [
                comb(len(part), t) * ROW_COST * count + shares[t] * count * count / 2 for t in range(min(distance, len(part) - 1) + 1)
            ]
            following: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for spent, (cost, chosen) in plans.items():
                for slots in range(min(distance + 1 - spent, len(work) - 1) + 1):
                    new = (cost + work[slots], chosen + [(part, slots - 1)] * bool(slots))
                    if new[0] < following.get(spent + slots, (np.inf,))[0]:
                        following[spent + slots] = new
            plans = following
        best = min(best, plans.get(distance + 1, (np.inf, [])), key=lambda x: x[0])
    return best[1]


def bucket_masks(parts: list[tuple[list[int], int]]) -> list[int]:
    """Signed 64-bit masks: two fingerprints within the distance are equal under at least one."""
    masks = [sum(1 << b for b in set(part) - set(out)) for part, t in parts for out in combinations(part, t)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _search(pool: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within one bucket."""
    while len(pool):
        reached, pool = [pool[:1]], pool[1:]
        while reached and len(pool):
            for member in reached.pop():
                near = np.bitwise_count(pool ^ member) <= distance
                if near.any():
                    found = pool[near]
                    yield np.full(len(found), member), found
                    reached.append(found)
                    pool = pool[~near]


def _link_buckets(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(mask: np.ndarray, value: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        bucket = np.concatenate(([0], np.cumsum((mask[1:] != mask[:-1]) | (value[1:] != value[:-1]))))
        sizes = np.bincount(bucket)
        small = np.flatnonzero((sizes[bucket] > 1) & (sizes[bucket] <= SMALL_BUCKET))
        found = []
        for ahead in range(1, SMALL_BUCKET):
            a, b = small[:-ahead], small[ahead:]
            near = (bucket[a] == bucket[b]) & (np.bitwise_count(bits[a] ^ bits[b]) <= distance)
            found.append((bits[a[near]], bits[b[near]]))
        starts = np.cumsum(sizes) - sizes
        for k in np.flatnonzero(sizes > SMALL_BUCKET):
            found += _search(bits[starts[k] : starts[k] + sizes[k]], distance)
        one, other = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], ["one", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # rows of the bucket that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [c.to_numpy() for c in batch.columns]
            rows[2] = rows[2].view(np.uint64)
            last = int(np.searchsorted((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]), True))
            same = held and held[0][0][0] == rows[0][0] and held[0][1][0] == rows[1][0]
            if not (last == 0 and same):
                yield links(*(np.concatenate(x) for x in zip(*held, [r[:last] for r in rows], strict=True)))
                held = []
            held.append([r[last:] for r in rows])
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return run


def near_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links between the distinct fingerprints in column ``bits`` that connect all within ``distance`` bits."""
    count, both = bit_statistics(prints)
    masks = bucket_masks(choose_thresholds(both, max(count, 1), distance))
    return (
        prints.select("bits", F.posexplode(F.lit(masks).cast("array<bigint>")).alias("mask", "cover"))
        .select("mask", F.col("bits").bitwiseAND(F.col("cover")).alias("value"), "bits")
        .repartition("mask", "value")
        .sortWithinPartitions("mask", "value")
        .mapInArrow(_link_buckets(distance), "one bigint, other bigint")
    )


def _rooted(docs: DataFrame, distance: int, shingle_words: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``bits``, ``root`` (a fingerprint that names the group) and ``component_id`` of every row."""
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    stars = star_links(near_fingerprints(distinct.select("bits"), distance))
    rooted = distinct.join(stars.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("low", "bits"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(first, "root").select("bits", "root", "component_id"), "bits")


def near_copy_groups(docs: DataFrame, distance: int = 4, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex), ``component_id`` (smallest id of the group) and ``row_key`` of every row."""
    return _rooted(docs, distance, shingle_words).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "row_key"
    )


def first_of_groups(docs: DataFrame, distance: int = 4, shingle_words: int = 4) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns.

    Groups are told apart by fingerprint, so null and repeated ids lose no document.
    """
    groups = _rooted(docs, distance, shingle_words)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = groups.groupBy("root").agg(F.min(place).alias("first")).select("first.doc_id", "first.row_key")
    first = first.select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
    kept = docs.withColumn("_text_key", text_key("text")).join(
        first, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    )
    return kept.dropDuplicates(["_text_key", "doc_id"]).select(*docs.columns)
