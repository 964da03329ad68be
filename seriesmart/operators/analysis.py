"""Reports over current values (one value per economy, series and year).

Group sizes: per (series, year) groups are restricted to non-aggregate
economies of the fixed economies list, so exact medians and ranks work on a
bounded number of rows per group. Per (economy, series) windows span the survey
years only. Everything else is a hash aggregate with map-side combine.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.labels import parse_measurement

PAIR = ("country_code", "series_code")


def with_values(cv: DataFrame) -> DataFrame:
    return cv.filter(F.col("value").isNotNull())


def member_economies(cv: DataFrame, economies: DataFrame) -> DataFrame:
    """Cells of economies listed as non-aggregates (exact code match); unknown codes drop out."""
    members = economies.filter(F.col("is_aggregate") == F.lit(False)).select("country_code")
    return cv.join(members, "country_code", "left_semi")


def _year_value(year: int) -> Column:
    return F.max(F.when((F.col("year") == year) & F.col("value").isNotNull(), F.col("value")))


def change_between(cv: DataFrame, first: int = 2017, second: int = 2022) -> DataFrame:
    """Per (economy, series) with values in both years: both values and their difference."""
    both = (
        cv.filter(F.col("year").isin(first, second))
        .groupBy(*PAIR)
        .agg(_year_value(first).alias(f"value_{first}"), _year_value(second).alias(f"value_{second}"))
        .filter(F.col(f"value_{first}").isNotNull() & F.col(f"value_{second}").isNotNull())
    )
    return both.withColumn("change", F.col(f"value_{second}") - F.col(f"value_{first}"))


def rank_economies(cv: DataFrame, economies: DataFrame, top: int | None = None) -> DataFrame:
    """Rank member economies per series and year by value, highest first; ties share a rank.

    NaN sorts above every number. With ``top``, only ranks up to ``top`` are
    kept (ties at the boundary included); Spark then applies the limit per
    task before the shuffle.
    """
    cells = member_economies(with_values(cv), economies).select("series_code", "year", "country_code", "value")
    w = Window.partitionBy("series_code", "year").orderBy(F.col("value").desc())
    ranked = cells.withColumn("value_rank", F.rank().over(w))
    if top is not None:
        ranked = ranked.filter(F.col("value_rank") <= top)
    return ranked.withColumn("value_rank", F.col("value_rank").cast("int"))


def regional_weighted(cv: DataFrame, economies: DataFrame) -> DataFrame:
    """Population-weighted mean per region, series and year over member economies with a population."""
    weights = economies.filter(
        (F.col("is_aggregate") == F.lit(False))
        & F.col("region").isNotNull()
        & (F.col("adult_population") > 0)
    ).select("country_code", "region", "adult_population")
    cells = with_values(cv).join(weights, "country_code")
    return cells.groupBy("region", "series_code", "year").agg(
        (F.sum(F.col("value") * F.col("adult_population")) / F.sum("adult_population")).alias("weighted_mean"),
        F.count(F.lit(1)).cast("bigint").alias("economies"),
        F.sum("adult_population").cast("bigint").alias("population"),
    )


def region_income_rollup(cv: DataFrame, economies: DataFrame) -> DataFrame:
    """Mean value per series and year at three levels: region and income group, region, all."""
    members = economies.filter(F.col("is_aggregate") == F.lit(False)).select("country_code", "region", "income_group")
    cells = with_values(cv).join(members, "country_code")
    sets = [
        ["series_code", "year", "region", "income_group"],
        ["series_code", "year", "region"],
        ["series_code", "year"],
    ]
    grouped = cells.groupingSets(sets, "series_code", "year", "region", "income_group").agg(
        F.avg("value").alias("mean_value"),
        F.count(F.lit(1)).cast("bigint").alias("cells"),
        F.grouping("region").alias("_gr"),
        F.grouping("income_group").alias("_gi"),
    )
    return grouped.select(
        "series_code",
        "year",
        "region",
        "income_group",
        (F.lit(2) - F.col("_gr") - F.col("_gi")).cast("int").alias("level"),
        "mean_value",
        "cells",
    )


def coverage(staged: DataFrame, years=spec.SURVEY_YEARS, year_columns=spec.YEAR_COLUMNS) -> DataFrame:
    """Per economy and survey year: staged lines, lines with a value that year, and their share."""
    counts = staged.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count(c).alias(c) for c in year_columns]
    )
    cells = F.array(*[F.struct(F.lit(y).cast("int").alias("year"), F.col(c).alias("with_value")) for y, c in zip(years, year_columns)])
    long = counts.select("country_code", F.col("lines").cast("bigint").alias("lines"), F.inline(cells))
    return long.select(
        "country_code",
        "year",
        "lines",
        F.col("with_value").cast("bigint").alias("with_value"),
        (F.col("with_value") / F.col("lines")).alias("share"),
    )


def missing_share(long: DataFrame) -> DataFrame:
    """Per series: long rows, rows without a value, their share and distinct economies."""
    rows = long.filter(F.col("series_code").isNotNull())
    return rows.groupBy("series_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("missing"),
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias("share_missing"),
        F.countDistinct("country_code").cast("bigint").alias("economies"),
    )


def latest_value(cv: DataFrame) -> DataFrame:
    """Per (economy, series): the latest year with a value, and that value."""
    best = F.max(F.struct("year", "value")).alias("_b")
    return (
        with_values(cv)
        .groupBy(*PAIR)
        .agg(best)
        .select(*PAIR, F.col("_b.year").alias("latest_year"), F.col("_b.value").alias("value"))
    )


def interpolate(cv: DataFrame) -> DataFrame:
    """Straight-line fill of NULL cells lying between two known years of the same (economy, series)."""
    w = Window.partitionBy(*PAIR).orderBy("year")
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("year").alias("y"), F.col("value").alias("v")))
    prev = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.first(known, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    framed = cv.select(*PAIR, "year", "value", prev.alias("_p"), nxt.alias("_n"))
    gaps = framed.filter(F.col("value").isNull() & F.col("_p").isNotNull() & F.col("_n").isNotNull())
    v = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * (F.col("year") - F.col("_p.y")) / (F.col("_n.y") - F.col("_p.y"))
    return gaps.select(*PAIR, "year", v.alias("value"))


def year_over_year(cv: DataFrame) -> DataFrame:
    """Change from the previous year with a value, in total and per year elapsed."""
    w = Window.partitionBy(*PAIR).orderBy("year")
    rows = with_values(cv).select(
        *PAIR,
        "year",
        "value",
        F.lag("year").over(w).alias("previous_year"),
        F.lag("value").over(w).alias("previous_value"),
    ).filter(F.col("previous_year").isNotNull())
    change = F.col("value") - F.col("previous_value")
    return rows.select(
        *PAIR,
        "year",
        "previous_year",
        "value",
        "previous_value",
        change.alias("change"),
        (change / (F.col("year") - F.col("previous_year"))).alias("annual_change"),
    )


def median_per_series(cv: DataFrame, economies: DataFrame) -> DataFrame:
    """Exact median of member economies' values per series and year."""
    cells = member_economies(with_values(cv), economies)
    return cells.groupBy("series_code", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("economies"), F.median("value").alias("median")
    )


def quartiles_per_series(cv: DataFrame, economies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (bounded sketch per group) of member economies' values per series and year."""
    cells = member_economies(with_values(cv), economies)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        cells.groupBy("series_code", "year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("economies"), q.alias("_q"))
        .select(
            "series_code",
            "year",
            "economies",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def distinct_series_per_economy(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per economy: HyperLogLog estimate of distinct delivered series, exact count of deliveries."""
    rows = staged.filter(F.col("series_code").isNotNull())
    return rows.groupBy("country_code").agg(
        F.approx_count_distinct("series_code", rsd).cast("double").alias("approx_series"),
        F.countDistinct("delivery_id").cast("bigint").alias("deliveries"),
    )


def repivot_wide(cv: DataFrame, years=spec.SURVEY_YEARS, year_columns=spec.YEAR_COLUMNS) -> DataFrame:
    """Back to the wide layout: one row per (economy, series), one column per survey year."""
    cells = cv.filter(F.col("year").isin(*years))
    wide = cells.groupBy(*PAIR).pivot("year", list(years)).agg(F.first("value"))
    return wide.select(*PAIR, *[F.col(str(y)).alias(c) for y, c in zip(years, year_columns)])


def out_of_range(cv: DataFrame, catalog: DataFrame) -> DataFrame:
    """Values of percentage series (unit starting with '%') below 0, above 100 or NaN."""
    pct = catalog.filter(F.col("unit").startswith("%")).select("series_code", "unit")
    bad = F.isnan("value") | (F.col("value") < 0) | (F.col("value") > 100)
    return with_values(cv).join(pct, "series_code").filter(bad).select(*PAIR, "year", "value", "unit")


def facet_cube(long: DataFrame) -> DataFrame:
    """Counts and mean values over every combination of gender, income level and geography (cube)."""
    rows = long.filter(F.col("value").isNotNull())
    return rows.cube("gender", "income_level", "geography").agg(
        F.grouping_id().cast("int").alias("grouping_mask"),
        F.count(F.lit(1)).cast("bigint").alias("facts"),
        F.avg("value").alias("mean_value"),
    ).select("grouping_mask", "gender", "income_level", "geography", "facts", "mean_value")


def _replace_first(c: Column, old: str, new: str) -> Column:
    pattern = "(?s)^(.*?)" + re.escape(old)
    replacement = "$1" + new.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(c, pattern, replacement)


def label_values(
    staged: DataFrame, years: tuple[int, ...] = spec.SURVEY_YEARS, year_columns: tuple[str, ...] = spec.YEAR_COLUMNS
) -> DataFrame:
    """Value per (country_code, series_name, year): among lines with a value, the largest line_no wins."""
    best = [F.max(F.when(F.col(c).isNotNull(), F.struct("line_no", F.col(c).alias("value")))).alias(c) for c in year_columns]
    wide = staged.filter(F.col("series_name").isNotNull()).groupBy("country_code", "series_name").agg(*best)
    cells = [F.struct(F.lit(y).cast("int").alias("year"), F.col(c)["value"].alias("value")) for y, c in zip(years, year_columns)]
    return wide.select("country_code", "series_name", F.inline(F.array(*cells))).filter(F.col("value").isNotNull())


def paired_slices(values: DataFrame, pairs=spec.MARKER_PAIRS) -> DataFrame:
    """Both slices of every label that holds the first marker of a pair and whose counterpart has a value too.

    ``values`` comes from ``label_values``. Every label yields its candidate pairs in one
    pass (one array entry per marker pair it contains); one join then finds the
    counterparts. ``base_label`` is the label without the marker.
    """
    label = F.col("series_name")
    options = F.array(
        *[
            F.when(
                label.contains(a),
                F.struct(
                    F.lit(facet).alias("facet"),
                    _replace_first(label, a, "").alias("base_label"),
                    _replace_first(label, a, b).alias("_partner"),
                ),
            )
            for a, b, facet in pairs
        ]
    )
    sides = (
        values.select("country_code", "year", label.alias("slice_label"), F.col("value").alias("value_a"), F.explode(options).alias("_o"))
        .filter(F.col("_o").isNotNull())
        .select("country_code", "year", "slice_label", "_o.facet", "_o.base_label", "_o._partner", "value_a")
    )
    partners = values.select("country_code", "year", label.alias("_partner"), F.col("value").alias("value_b"))
    return sides.join(partners, ["country_code", "year", "_partner"]).drop("_partner")


def demographic_gaps(values: DataFrame, pairs=spec.MARKER_PAIRS) -> DataFrame:
    """Gap between paired slices of one label (female - male, richest - poorest, ...) per economy and year."""
    return paired_slices(values, pairs).select(
        "country_code", "year", "facet", "base_label", "value_a", "value_b", (F.col("value_a") - F.col("value_b")).alias("gap")
    )


def totals_outside_slices(values: DataFrame, pairs=spec.MARKER_PAIRS) -> DataFrame:
    """Percentages of a whole population below or above both of its complementary slices, and by how much."""
    slices = paired_slices(values, pairs).filter(parse_measurement("slice_label").startswith("%"))
    totals = values.select("country_code", "year", F.col("series_name").alias("base_label"), F.col("value").alias("total_value"))
    low, high, total = F.least("value_a", "value_b"), F.greatest("value_a", "value_b"), F.col("total_value")
    excess = F.when(total < low, low - total).when(total > high, total - high)
    return (
        slices.join(totals, ["country_code", "year", "base_label"])
        .withColumn("excess", excess)
        .filter(F.col("excess").isNotNull())
        .select("country_code", "year", "facet", "slice_label", F.col("base_label").alias("total_label"), "value_a", "value_b", "total_value", "excess")
    )


def wave_correlation(cv: DataFrame, economies: DataFrame, first: int = 2017, second: int = 2022, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation across member economies of each series' values in two waves; NULL if one has no variance."""
    pairs = change_between(member_economies(cv, economies), first, second)
    x, y = F.col(f"value_{first}"), F.col(f"value_{second}")
    stats = pairs.groupBy("series_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.covar_pop(x, y).alias("_xy"),
        F.stddev_pop(x).alias("_x"),
        F.stddev_pop(y).alias("_y"),
    )
    r = F.try_divide("_xy", F.col("_x") * F.col("_y"))  # corr() fails where a wave has no variance
    return stats.filter(F.col("pairs") >= min_pairs).select("series_code", "pairs", r.alias("r"))


def linear_trend(cv: DataFrame, at_year: int = 2017) -> DataFrame:
    """Least-squares line of value on year per (economy, series) with two or more years.

    Values are centred on their pair's means before the sums, so large values
    with a small trend keep their precision. The means come from a window on
    the same partitioning as the aggregate, so no extra shuffle is added.
    """
    w = Window.partitionBy(*PAIR)
    rows = with_values(cv).select(
        *PAIR,
        (F.col("year") - F.avg("year").over(w)).alias("_dx"),
        (F.col("value") - F.avg("value").over(w)).alias("_dy"),
        F.avg("year").over(w).alias("_mx"),
        F.avg("value").over(w).alias("_my"),
    )
    fit = rows.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        (F.sum(F.col("_dx") * F.col("_dy")) / F.sum(F.col("_dx") * F.col("_dx"))).alias("slope"),
        F.first("_mx").alias("_mx"),
        F.first("_my").alias("_my"),
    )
    level = F.col("_my") + F.col("slope") * (F.lit(at_year) - F.col("_mx"))
    # Current values hold one cell per (economy, series, year), so points are distinct years.
    return fit.filter(F.col("points") >= 2).select(*PAIR, "points", "slope", level.alias(f"level_{at_year}"))


def undominated(rows: DataFrame, group: str, measures: list[str], blocks: int = 64) -> DataFrame:
    """Rows that no other row of their group beats: as high in all ``measures`` and higher in one.

    Each block of a group first drops what is beaten inside it, so that only few rows of each
    block meet in the end. Rows that are equal in all measures stay or go together.
    """

    def keep(part: pd.DataFrame) -> pd.DataFrame:
        values = part[measures].to_numpy(float)
        best, kept = np.zeros((0, len(measures))), []
        for i in np.lexsort(-values.T[::-1]):  # a row can only be beaten by one that comes before it
            ahead = best[(best >= values[i]).all(axis=1)]
            if not (ahead > values[i]).any():
                kept.append(i)
                best = np.vstack([best, values[i]])
        return part.iloc[kept]

    block = F.pmod(F.xxhash64(*rows.columns), F.lit(blocks))
    local = rows.withColumn("_block", block).groupBy(group, "_block").applyInPandas(keep, rows.withColumn("_block", block).schema)
    return local.drop("_block").groupBy(group).applyInPandas(keep, rows.schema)


def improvement_candidates(values: DataFrame, catalog: DataFrame, economies: DataFrame, before: int, after: int) -> DataFrame:
    """Level, gain and population of each economy's percentage series with values from 0 to 100 in both years."""
    series = catalog.filter(F.col("unit").startswith("%")).select("series_code", "topic")
    people = economies.filter(~F.col("is_aggregate") & (F.col("adult_population") > 0)).select("country_code", F.col("adult_population").alias("population"))
    in_year = lambda year: F.max(F.when(F.col("year") == year, F.col("value")))
    both = values.filter(F.col("year").isin(before, after) & F.col("value").between(0, 100)).groupBy("country_code", "series_code")
    both = both.agg(in_year(before).alias("_old"), in_year(after).alias("level")).filter(F.col("_old").isNotNull() & F.col("level").isNotNull())
    found = both.join(series, "series_code").join(people, "country_code")
    return found.select("topic", "country_code", "series_code", "level", (F.col("level") - F.col("_old")).alias("gain"), "population")
