"""Approximate nearest neighbours with learned partitions.

On a bounded sample a graph links each vector to its nearest ones. The graph is halved
again and again along its second eigenvector, which gives partitions of equal size that
cut few links. A small neural classifier learns to name a vector's partition. Every row
is filed under its most probable partition; a query visits the several partitions it most
probably has neighbours in, as many as the sample needs for the wanted recall, and what it
meets there is ranked by exact cosine.

Copies of a vector cannot crowd a partition: of equal vectors only the few smallest ids
can be among the nearest, and only they are filed.

Defined results: vectors that are null, zero, of another length than most, or hold a null
or non-finite component take no part; ties go to the smaller id; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.storage import saved

BLOCK = 20_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(queries: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """For each query its ``count`` nearest other rows (equal positions are the same vector)."""
    scores = queries @ rows.T
    np.fill_diagonal(scores, -np.inf)
    return np.argpartition(-scores, min(count, len(rows) - 1) - 1, axis=1)[:, :count]


def balanced_parts(links: np.ndarray, halvings: int, seed: int = 5) -> np.ndarray:
    """Split the graph (row i links to ``links[i]``) into 2**halvings parts of equal size that cut few links."""
    count = len(links)
    part = np.zeros(count, np.int64)
    one, other = np.repeat(np.arange(count), links.shape[1]), links.ravel()
    rng = np.random.default_rng(seed)
    for _ in range(halvings):
        inside = part[one] == part[other]
        a, b = np.concatenate((one[inside], other[inside])), np.concatenate((other[inside], one[inside]))
        degree = np.bincount(a, minlength=count) + 1.0
        sizes = np.bincount(part)
        side = rng.standard_normal(count)
        for _ in range(60):  # power iteration, with the constant vector of each part taken out
            side = (side + (np.bincount(a, side[b], minlength=count) + side) / degree) / 2
            side -= (np.bincount(part, side * degree) / np.bincount(part, degree))[part]
            side /= np.sqrt(np.bincount(part, side**2) / sizes)[part] + 1e-12
        order = np.lexsort((side, part))
        place = np.empty(count, np.int64)
        place[order] = np.arange(count) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (place >= sizes[part] // 2)
    return part


@dataclass
class Router:
    """One hidden layer; ``probes`` is how many partitions a query visits."""

    hidden: np.ndarray
    out: np.ndarray
    probes: int = 1

    def chances(self, units: np.ndarray) -> np.ndarray:
        inner = np.maximum(units @ self.hidden[:-1] + self.hidden[-1], 0)
        scores = inner @ self.out[:-1] + self.out[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def fit_router(vectors: np.ndarray, neighbours: int = 10, rows_each: int = 256, recall: float = 0.985, seed: int = 5) -> Router:
    """Learn partitions of about ``rows_each`` sample vectors, and how many to visit for ``recall`` on the sample."""
    units = _unit(vectors)
    count, width = units.shape
    halvings = max(0, int(np.log2(max(count / rows_each, 1))))
    rng = np.random.default_rng(seed)
    router = Router(rng.standard_normal((width + 1, 128)) * width**-0.5, np.zeros((129, 2**halvings)))
    if not halvings:
        return router
    links = _nearest(units, units, neighbours)
    truth = balanced_parts(links, halvings)
    # A vector should be routed to where its neighbours are, so they share in its label.
    target = (np.eye(2**halvings)[truth] + np.eye(2**halvings)[truth[links]].mean(axis=1)) / 2
    scale = [np.zeros_like(router.hidden), np.zeros_like(router.out)]
    speed = [np.zeros_like(router.hidden), np.zeros_like(router.out)]
    inputs = np.hstack([units * width**0.5, np.ones((count, 1))])
    for step in range(1, 151):
        inner = np.maximum(inputs @ router.hidden, 0)
        full = np.hstack([inner, np.ones((count, 1))])
        scores = full @ router.out
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (scores / scores.sum(axis=1, keepdims=True) - target) / count
        slopes = [inputs.T @ ((error @ router.out[:-1].T) * (inner > 0)), full.T @ error]
        for weights, slope, v, s in zip((router.hidden, router.out), slopes, speed, scale, strict=True):
            v += 0.1 * (slope - v)
            s += 0.01 * (slope**2 - s)
            weights -= 0.01 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    router.hidden[:-1] *= width**0.5
    chances = router.chances(units)
    filed, visits = chances.argmax(axis=1), np.argsort(-chances, axis=1)
    rank = np.argsort(visits, axis=1)
    needed = np.sort(rank[np.arange(count)[:, None], filed[links]].ravel())
    router.probes = int(needed[min(int(np.ceil(recall * len(needed))), len(needed) - 1)]) + 1
    return router


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part."""
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    sound = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select("vec_id", value.alias("vector"))
    width = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.filter(F.size("vector") == (width.n if width else 0))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy())


def _search(nearest: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids, vectors = rows.vec_id.to_numpy(), _matrix(rows.vector)
            units, lengths = _unit(vectors), np.sqrt((vectors**2).sum(axis=1))
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                own = _matrix(part.vector)
                scores = _unit(own) @ units.T
                scores[part.vec_id.to_numpy()[:, None] == ids] = -np.inf
                last = np.partition(scores, max(len(ids) - nearest, 0), axis=1)[:, max(len(ids) - nearest, 0)]
                # Near ties stay in, and are settled by the exact measure.
                q, r = np.nonzero((scores >= last[:, None] - 1e-9) & np.isfinite(scores))
                exact = (own[q] * vectors[r]).sum(axis=1) / (np.sqrt((own**2).sum(axis=1))[q] * lengths[r])
                found.append(pd.DataFrame({"query_id": part.vec_id.to_numpy()[q], "vec_id": ids[r], "score": exact}))
        if not found:
            return pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        found = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(nearest)

    return run


def nearest_vectors(vectors: DataFrame, is_query, nearest: int = 5, sample_rows: int = 4096) -> DataFrame:
    """The ``nearest`` rows of each row for which the condition ``is_query`` holds: query_id, rank, vec_id, score.

    The partitions are learned on at most ``sample_rows`` vectors; every row is filed and can be found.
    """
    usable = saved(usable_vectors(vectors))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    filed = usable.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= nearest + 1).drop("copy")
    sample = [r.vector for r in filed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()]
    router = fit_router(np.array(sample)) if len(sample) > 1 else Router(np.zeros((len(sample[0]) + 1 if sample else 1, 1)), np.zeros((2, 1)))

    def route(probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    visits = np.argsort(-router.chances(_unit(_matrix(batch.column("vector")))), axis=1, kind="stable")[:, :probes]
                    place = pa.array(np.repeat(np.arange(batch.num_rows), visits.shape[1]))
                    yield pa.RecordBatch.from_arrays([*batch.take(place).columns, pa.array(visits.ravel())], ["vec_id", "vector", "part"])

        return run

    schema = "vec_id bigint, vector array<double>, part bigint"
    columns = [F.col("vec_id").cast("bigint"), F.col("vector")]
    rows = saved(filed.select(*columns).mapInArrow(route(1), schema))
    queries = usable.filter(is_query).select(*columns).mapInArrow(route(router.probes), schema)
    # A partition is searched in blocks of bounded size, so a crowded one is shared by many tasks.
    blocks = rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(blocks, "part").select("part", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), "vec_id", "vector")
    searched = blocks.select(F.col("part").alias("searched"), F.sequence(F.lit(0), F.col("blocks") - 1).alias("all"))
    queries = queries.join(searched, F.col("part") == F.col("searched")).select("part", F.explode("all").alias("block"), "vec_id", "vector")
    found = (
        rows.groupBy("part", "block")
        .cogroup(queries.groupBy("part", "block"))
        .applyInPandas(_search(nearest), "query_id bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
