"""Next-wave forecast per (economy, series) from its past survey waves.

The forecast extends each pair's least-squares trend to the target year; a
pair with a single known year carries that value forward. Percentage series
(unit starting with '%') are clipped to 0..100. All fitting is aggregation
per pair, so it scales with the number of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.operators.analysis import PAIR, latest_value, linear_trend, with_values

NEXT_WAVE = 2025


def forecast_next_wave(cv: DataFrame, catalog: DataFrame | None = None, target_year: int = NEXT_WAVE) -> DataFrame:
    trend = linear_trend(cv, at_year=target_year).withColumnRenamed(f"level_{target_year}", "_trend")
    last = latest_value(cv)
    counts = with_values(cv).groupBy(*PAIR).agg(F.count(F.lit(1)).cast("bigint").alias("points"))
    joined = last.join(counts, list(PAIR)).join(trend.drop("points"), list(PAIR), "left")
    forecast = F.coalesce(F.col("_trend"), F.col("value"))
    method = F.when(F.col("_trend").isNotNull(), F.lit("trend")).otherwise(F.lit("last_value"))
    out = joined.select(
        *PAIR,
        F.lit(target_year).cast("int").alias("target_year"),
        forecast.alias("forecast"),
        method.alias("method"),
        "points",
        F.col("latest_year").alias("last_year"),
        F.col("value").alias("last_value"),
    )
    if catalog is not None:
        pct = catalog.filter(F.col("unit").startswith("%")).select("series_code", F.lit(True).alias("_pct"))
        out = out.join(pct, "series_code", "left").withColumn(
            "forecast",
            F.when(F.col("_pct"), F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("forecast")))).otherwise(
                F.col("forecast")
            ),
        ).drop("_pct")
    return out.select(*PAIR, "target_year", "forecast", "method", "points", "last_year", "last_value")
