"""Hard negatives for contrastive training, ranked by exact integer scores.

Vectors are scaled to whole numbers. Their inner products are computed in a residue number
system: the component matrices are multiplied modulo several small primes in float32, where
each product is exact, and Chinese remaindering puts the signed scores together. So a
score is the same on every machine, and ties are real ties.

Anchors are compared with all rows in blocks of bounded size. A first pass finds each
anchor's positives, the best rows of its own label; a second selects, for each positive, the
best rows of other labels whose score lies in a window below the positive's.

Equal rows (in whole numbers and label) have equal scores, so only the few smallest ids
of a group of copies can be among the first; the others are left out before the search.

Defined results: rows without a label or a vector, with a null or non-finite component, of another
length than most, or with a scaled length of 2**28 or more take no part; of rows with one id
only the smallest (by label, then vector) does; ties go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.storage import saved

#: The largest primes whose residues, centred on zero, have products that float32 sums exactly over CHUNK places.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
CHUNK = 64
#: Scaled vectors are shorter than two to this power, so 100 times any score fits 64 bits.
LENGTH_BITS = 28
#: Rows or anchors of a block at most, and how many of each are multiplied at once.
BLOCK, ROWS_AT_ONCE, ANCHORS_AT_ONCE = 32_768, 8192, 256
#: Stands in for the score of a row that may not be chosen.
UNFIT = -(2**62)


def residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2."""
    half = prime // 2
    return ((values + half) % prime - half).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole numbers; exact within 2**57 of zero."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    length = lambda x: float(np.sqrt((x.astype(float) ** 2).sum(axis=1).max()))
    span, total, step = 2 * length(a) * length(b) * 1.001 + 2, np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        left, right = residues(a, prime), residues(b, prime)
        rest = np.zeros(total.shape, np.float32)
        for start in range(0, a.shape[1], CHUNK):
            part = left[:, start : start + CHUNK] @ right[:, start : start + CHUNK].T
            rest = part if a.shape[1] <= CHUNK else (rest + part % prime) % prime
        # The next digit of the score in the mixed base of the primes, centred so that signs come out right.
        digit = (rest.astype(np.int64) - total) % prime * pow(step, -1, prime) % prime
        total += step * (digit - prime * (digit > prime // 2))
        step *= prime
        if step > span:
            break
    return total


def usable_rows(vectors: DataFrame, label: Column, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers) of the rows that take part, one for each id."""
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**LENGTH_BITS / scale))
    whole = F.transform(value, lambda x: F.floor(x * scale).cast("int"))
    short = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x) < 4.0**LENGTH_BITS
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), label.cast("bigint").alias("label"), whole.alias("vector"))
    rows = rows.filter(F.col("label").isNotNull() & short)
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    one = rows.filter(F.size("vector") == (width.n if width else 0)).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def _first_positives(anchors: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray, count: int) -> pd.DataFrame:
    """For each anchor the first rows of its label."""
    own, ids = anchors.vec_id.to_numpy(), rows.vec_id.to_numpy()
    fits = (anchors.label.to_numpy()[:, None] == rows.label.to_numpy()) & (own[:, None] != ids)
    scores = np.where(fits, scores, UNFIT)
    least = np.partition(scores, max(len(ids) - count, 0), axis=1)[:, max(len(ids) - count, 0)]
    a, r = np.nonzero((scores >= least[:, None]) & (scores > UNFIT))
    found = pd.DataFrame({"anchor_id": own[a], "positive_id": ids[r], "positive_score": scores[a, r]})
    found = found.sort_values(["anchor_id", "positive_score", "positive_id"], ascending=[True, False, True])
    return found.groupby("anchor_id").head(count)


def _first_negatives(anchors: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray, count: int, least: int, most: int) -> pd.DataFrame:
    """For each anchor and positive the first rows of other labels that score from ``least`` to ``most`` per cent of the positive's score."""
    ids, found = rows.vec_id.to_numpy(), []
    falling = -np.where(anchors.label.to_numpy()[:, None] == rows.label.to_numpy(), UNFIT, scores)
    order = np.argsort(falling, axis=1, kind="stable")  # rows lie in the order of their ids, so ties go to the smaller
    for anchor, line, places in zip(anchors.itertuples(), np.take_along_axis(falling, order, axis=1), order, strict=True):
        scored = np.asarray(anchor.positive_scores)
        starts = np.searchsorted(line, -(most * scored // 100))
        for name, score, start in zip(anchor.positive_ids, scored, starts, strict=True):
            end = start + int(np.searchsorted(line[start : start + count], least * -score // 100, side="right"))
            found.append((anchor.vec_id, name, score, ids[places[start:end]], -line[start:end]))
    sizes = [len(x[3]) for x in found]
    columns = [np.repeat(np.array([x[k] for x in found], np.int64), sizes) for k in range(3)]
    columns += [np.concatenate([np.zeros(0, np.int64), *(x[k] for x in found)]) for k in (3, 4)]
    return pd.DataFrame(dict(zip(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], columns, strict=True)))


def _compare(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], pick: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """Score all ``anchors`` against all ``rows`` (so many of each), block by block; ``pick`` chooses what stays of a block."""
    spark = rows.sparkSession
    cores = max(spark.sparkContext.defaultParallelism, 1)
    anchor_blocks = -(-counts[0] // BLOCK) or 1
    row_blocks = max(-(-counts[1] // BLOCK), min(2 * cores, -(-counts[1] // 1024)), 1)

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            ours, theirs = np.stack(left.vector.to_numpy()), np.stack(right.vector.to_numpy())
            for a in range(0, len(left), ANCHORS_AT_ONCE):
                for r in range(0, len(right), ROWS_AT_ONCE):
                    scores = exact_products(ours[a : a + ANCHORS_AT_ONCE], theirs[r : r + ROWS_AT_ONCE])
                    found.append(pick(left.iloc[a : a + ANCHORS_AT_ONCE], right.iloc[r : r + ROWS_AT_ONCE], scores))
        return pd.concat(found) if found else pd.DataFrame({part.split()[0]: np.zeros(0, np.int64) for part in schema.split(", ")})

    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys, parts = ["anchor_block", "row_block"], anchor_blocks * row_blocks
    left = anchors.select("*", own(anchor_blocks).alias(keys[0]), every(row_blocks).alias(keys[1])).repartition(parts, *keys)
    right = rows.select("*", every(anchor_blocks).alias(keys[0]), own(row_blocks).alias(keys[1])).repartition(parts, *keys)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column | None = None,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
) -> DataFrame:
    """For each row where ``is_anchor`` holds (a condition on ``vec_id``) and each of its ``positives``, the first ``negatives``.

    A negative has another label, and a score from ``least`` to ``most`` per cent of the positive's. Columns: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.
    """
    usable = saved(usable_rows(vectors, F.col("label") if label is None else label))
    copies = Window.partitionBy("vector", "label").orderBy("vec_id")
    rows = saved(usable.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= max(positives + 1, negatives)).drop("copy"))
    anchors = usable.filter(is_anchor)
    counts = anchors.count(), rows.count()
    found = _compare(anchors, rows, counts, partial(_first_positives, count=positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
    lists = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("positive_score", "positive_id"))).alias("found"))
    known = F.col("found.positive_id").alias("positive_ids"), F.col("found.positive_score").alias("positive_scores")
    anchors = saved(anchors.join(lists, "vec_id").select("vec_id", "label", "vector", *known))
    names = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = _compare(anchors, rows, counts, partial(_first_negatives, count=negatives, least=least, most=most), names)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
