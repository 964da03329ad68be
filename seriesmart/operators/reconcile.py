"""Slices of a population brought in line with the published percentage of the whole.

A percentage of everybody is the mean of the percentages of two complementary slices (women and
men, say), weighted by the slices' shares of the population. The shares of an economy are the
same for all its series of a year, so they are estimated from all of them together. A pair of slices is
then adjusted by proportional fitting: the table of slice by answer is scaled until its
margins are the shares and the total. For two slices the end of that iteration is the root of a
quadratic equation, so every pair is adjusted within its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.labels import parse_measurement
from seriesmart.operators.analysis import paired_slices

GROUP = ("country_code", "year", "facet")
#: Share of the first slice where the slices are cut by share ("richest 60%").
KNOWN_SHARES = {"income": 0.6}
#: Largest difference, in percentage points, between a total and the mean of its adjusted slices.
TOLERANCE = 1e-4


def _scaled(value: Column, factor: Column) -> Column:
    """The percentage after its odds were multiplied by ``factor``."""
    return F.try_divide(100 * value * factor, value * factor + 100 - value)


def odds_factor(a: Column, b: Column, total: Column, share: Column) -> Column:
    """Factor on the odds of two percentages that moves their weighted mean to ``total``; null if there is none."""
    a, b, total = a / 100, b / 100, total / 100
    square = a * b * (1 - total)
    single = (share - total) * a * (1 - b) + (1 - share - total) * (1 - a) * b
    rest = total * (1 - a) * (1 - b)
    root = F.sqrt(single * single + 4 * square * rest)
    # Each form of the root is exact where the other one subtracts nearly equal numbers.
    return F.when(single >= 0, F.try_divide(2 * rest, single + root)).otherwise(F.try_divide(root - single, 2 * square))


def reconcile_slices(values: DataFrame, pairs=spec.MARKER_PAIRS) -> DataFrame:
    """Every pair of slices of a percentage whose total is published, with adjusted values.

    ``share_a`` is the first slice's share of the population. Slices whose total contradicts them keep their values, and
    ``contradiction`` says why: a value is no percentage (``out_of_range``), the total lies outside both slices
    (``outside_slices``), or it would need a slice of 0 or 100 to move (``fixed_slice``).
    """
    slices = paired_slices(values, pairs).filter(parse_measurement("slice_label").startswith("%"))
    totals = values.select("country_code", "year", F.col("series_name").alias("base_label"), F.col("value").alias("total_value"))
    a, b, total, share = F.col("value_a"), F.col("value_b"), F.col("total_value"), F.col("share_a")
    possible = F.greatest(a, b, total) <= 100
    possible &= F.least(a, b, total) >= 0
    between = (total >= F.least(a, b)) & (total <= F.greatest(a, b))
    known = slices.join(totals, ["country_code", "year", "base_label"])
    fit = F.try_divide(F.sum((total - b) * (a - b)), F.sum((a - b) * (a - b)))
    shares = known.filter(possible & between).groupBy(*GROUP).agg(fit.alias("_fit"))
    given = F.coalesce(*[F.when(F.col("facet") == facet, F.lit(value)) for facet, value in KNOWN_SHARES.items()], "_fit", F.lit(0.5))
    mean = lambda x, y: share * x + (1 - share) * y
    agrees = lambda x, y: F.coalesce(F.abs(mean(x, y) - total) <= TOLERANCE, F.lit(False))
    factor = F.when(agrees(a, b), F.lit(1.0)).otherwise(odds_factor(a, b, total, share))
    new_a, new_b = (F.when(F.col("_factor") == 1, x).otherwise(_scaled(x, F.col("_factor"))) for x in (a, b))
    contradiction = (
        F.when(~possible, F.lit("out_of_range")).when(~between, F.lit("outside_slices")).when(~agrees(F.col("_a"), F.col("_b")), F.lit("fixed_slice"))
    )
    kept = lambda new, old: F.when(F.col("contradiction").isNull(), F.col(new)).otherwise(old)
    return (
        known.join(shares, list(GROUP), "left")
        .withColumn("share_a", given)
        .withColumn("_factor", F.when(possible & between, factor))
        .withColumns({"_a": new_a, "_b": new_b})
        .withColumn("contradiction", contradiction)
        .select(
            *GROUP, "slice_label", F.col("base_label").alias("total_label"), "total_value", "share_a", "value_a", "value_b",
            kept("_a", a).alias("adjusted_a"), kept("_b", b).alias("adjusted_b"), "contradiction",
        )
    )
