"""Economies whose indicator values are most alike."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.operators.analysis import member_economies

#: (series, year) cells compared in one task at a time.
CELLS = 2000


def _compared(cells: pd.DataFrame) -> pd.DataFrame:
    """For each two economies: how many of these cells both have, and the sum of the absolute differences."""
    row, codes = pd.factorize(cells.country_code, sort=True)
    column = cells.groupby(["series_code", "year"]).ngroup().to_numpy()
    values = np.full((len(codes), column.max() + 1), np.nan)
    values[row, column] = cells.value
    found = []
    for i in range(len(codes) - 1):
        gaps = np.abs(values[i + 1 :] - values[i])
        found.append(pd.DataFrame({"a": codes[i], "b": codes[i + 1 :], "n": (~np.isnan(gaps)).sum(axis=1), "gap": np.nansum(gaps, axis=1)}))
    found = pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "n": [], "gap": []})
    return found[found.n > 0]


def closest_peers(cv: DataFrame, economies: DataFrame, catalog: DataFrame, peers: int = 5, min_shared: int = 30) -> DataFrame:
    """The ``peers`` economies nearest to each one by mean absolute difference over the percentages both have.

    Pairs that share fewer than ``min_shared`` cells are left out; ties go to the smaller code. Cells are dealt to tasks in blocks,
    each of which compares its economies as a matrix; only one sum for each pair leaves a block. The number of pairs is
    bounded by the economies list, whatever the number of series.
    """
    series = catalog.filter(F.col("unit").startswith("%")).select("series_code").distinct()
    cells = member_economies(cv, economies).filter(F.col("value").between(0, 100)).join(series, "series_code", "left_semi")
    blocks = max(1, ceil(5 * series.count() / CELLS))
    block = F.pmod(F.xxhash64("series_code", "year"), F.lit(blocks)).alias("block")
    compared = cells.select(block, "country_code", "series_code", "year", "value").groupBy("block")
    pairs = compared.applyInPandas(_compared, "a string, b string, n bigint, gap double").groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("gap").alias("gap"))
    side = lambda own, other: F.struct(F.col(own).alias("country_code"), F.col(other).alias("peer_code"))
    sides = F.array(side("a", "b"), side("b", "a"))
    near = pairs.filter(F.col("n") >= min_shared).select(F.inline(sides), F.round(F.col("gap") / F.col("n"), 6).alias("distance"), F.col("n").alias("shared_cells"))
    order = Window.partitionBy("country_code").orderBy("distance", "peer_code")
    ranked = near.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= peers)
    return ranked.select("country_code", "position", "peer_code", "distance", "shared_cells")
