"""Connected components of an undirected graph too large for one machine.

Rounds of two steps on the links: every node hands its larger neighbours to the
smallest node it knows, then its smaller ones. Links end as stars around the
smallest node of each component. Each round is written to the shared checkpoint
folder; rounds continue until no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.storage import saved


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node that it knows."""
    both = links if not larger else links.union(links.select("low", "node"))
    least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
    met = both.join(least, "node")
    if larger:
        return met.filter("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
    moved = met.select(F.inline(F.array(F.struct(F.col("low").alias("node"), F.col("least").alias("low")), F.struct("node", F.col("least").alias("low")))))
    return moved.filter("node > low").distinct()


def star_links(pairs: DataFrame) -> DataFrame:
    """``node`` and ``low``, the smallest node of its component, for every node that is not its own smallest.

    ``pairs`` has two columns of one ordered type; order, repeats and self-links do not matter.
    """
    a, b = (F.col(c) for c in pairs.columns)
    links = saved(pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).filter("node > low").distinct())
    digest = None
    while True:
        links = saved(_hand_over(_hand_over(links, larger=True), larger=False))
        # The links are distinct, so equal counts and sums of hashes mean an unchanged set.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == digest:
            return links
        digest = now
