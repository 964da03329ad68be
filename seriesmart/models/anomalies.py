"""Unusual corrections: size and timing far from what is typical for the series and the source.

Size is the absolute change from the cell's previous correction; timing is the
delay between revision and arrival. Each is scored as a robust z-score,
|x - median| / (1.4826 * MAD) (the mean absolute deviation times 1.2533
where the MAD is zero). Centre and scale are those of the corrections of the same series
and source, drawn towards those of the whole source: a group of n corrections counts n
times and its source ``PRIOR`` times, so small groups lean on their source and large ones
on themselves. Medians come from bounded quantile sketches per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.operators.revisions import CELL, with_cell_key
from seriesmart.session import checkpoint_dir

THRESHOLD = 3.5
PRIOR = 8


def _typical(rows: DataFrame, metric: str, keys: list[str], prefix: str) -> DataFrame:
    """Centre, scale and number of the values of ``metric`` in each group."""
    center = rows.groupBy(*keys).agg(F.percentile_approx(metric, 0.5, 10000).alias("_med"), F.count(metric).alias("_n"))
    off = rows.join(center, keys).withColumn("_off", F.abs(F.col(metric) - F.col("_med")))
    spread = off.groupBy(*keys).agg(F.percentile_approx("_off", 0.5, 10000).alias("_mad"), F.avg("_off").alias("_mean_off"))
    # Where most values coincide the MAD is zero; the mean absolute deviation scales instead.
    scale = F.when(F.col("_mad") > 0, F.lit(1.4826) * F.col("_mad")).otherwise(F.lit(1.2533) * F.col("_mean_off"))
    return center.join(spread, keys).select(
        *keys, F.col("_med").alias(f"{prefix}_med"), scale.alias(f"{prefix}_scale"), F.col("_n").alias(f"{prefix}_n")
    )


def _blended(name: str, prior: int) -> Column:
    group, source = F.coalesce(f"f_{name}", f"c_{name}"), F.col(f"c_{name}")
    return (F.col("f_n") * group + prior * source) / (F.col("f_n") + prior)


def revision_anomalies(feed: DataFrame, threshold: float = THRESHOLD, prior: int = PRIOR) -> DataFrame:
    cells = with_cell_key(feed)
    order = Window.partitionBy(*CELL).orderBy("revised_at", "revision_id")
    checkpoint_dir(feed.sparkSession)
    # Written once: the eight group statistics below all read it.
    rows = cells.select(
        "revision_id",
        *CELL,
        "source",
        F.abs(F.col("value") - F.lag("value").over(order)).alias("size"),
        ((F.unix_micros("received_at") - F.unix_micros("revised_at")) / 1e6).alias("delay_seconds"),
    ).checkpoint()
    scored = rows
    for metric in ("size", "delay_seconds"):
        fine = _typical(rows, metric, ["series_code", "source"], "f")
        coarse = _typical(rows, metric, ["source"], "c")
        scale = _blended("scale", prior)
        score = F.when(scale > 0, F.abs(F.col(metric) - _blended("med", prior)) / scale)
        scored = scored.join(fine, ["series_code", "source"]).join(coarse, ["source"])
        scored = scored.withColumn(f"{metric}_score", score).drop("f_med", "f_scale", "f_n", "c_med", "c_scale", "c_n")
    size_flag = F.coalesce(F.col("size_score") > threshold, F.lit(False))
    time_flag = F.coalesce(F.col("delay_seconds_score") > threshold, F.lit(False))
    reason = (
        F.when(size_flag & time_flag, F.lit("size_and_timing"))
        .when(size_flag, F.lit("size"))
        .when(time_flag, F.lit("timing"))
    )
    return scored.select(
        "revision_id", *CELL, "source", "size", "delay_seconds", "size_score", "delay_seconds_score", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
