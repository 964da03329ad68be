"""Delivery history: freshness per economy, value versions across exports (SCD type 2), export diffs.

Windows here are partitioned by economy over its files (one row per file), or
by series over the economy's exports containing it; both are bounded by the number of
files an economy sent, never by the number of lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.operators.staging import supported_deliveries


def freshness(deliveries: DataFrame) -> DataFrame:
    """Per economy: files, latest export and arrival, current supported export, files arriving out of order."""
    arrival = Window.partitionBy("country_code").orderBy(F.unix_micros("received_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    flagged = deliveries.withColumn(
        "_late", F.max("exported_at").over(arrival) > F.col("exported_at")
    )
    stats = flagged.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.max("exported_at").alias("latest_exported_at"),
        F.max("received_at").alias("latest_received_at"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).cast("bigint").alias("out_of_order"),
    )
    best = (
        supported_deliveries(deliveries)
        .groupBy("country_code")
        .agg(F.max(F.struct("exported_at", "delivery_id")).alias("_b"))
        .select("country_code", F.col("_b.delivery_id").alias("current_delivery_id"))
    )
    return stats.join(best, "country_code", "left").select(
        "country_code", "deliveries", "latest_exported_at", "latest_received_at", "current_delivery_id", "out_of_order"
    )


def series_rows_per_delivery(staged: DataFrame, year_columns=spec.YEAR_COLUMNS) -> DataFrame:
    """Per (delivery, series_code): the year values of its line with the largest line_no. Copies of a line don't matter.

    Lines are dealt by economy and series, so that comparing a series across deliveries needs no other shuffle.
    """
    best = F.max(F.struct("line_no", *year_columns)).alias("_b")
    return (
        staged.filter(F.col("series_code").isNotNull())
        .select("delivery_id", "country_code", "series_code", "line_no", *year_columns)
        .repartition("country_code", "series_code")
        .groupBy("delivery_id", "country_code", "series_code")
        .agg(best)
        .select("delivery_id", "country_code", "series_code", *[F.col(f"_b.{c}").alias(c) for c in year_columns])
    )


def value_history(staged: DataFrame, deliveries: DataFrame, years=spec.SURVEY_YEARS, year_columns=spec.YEAR_COLUMNS) -> DataFrame:
    """Versions of every delivered cell across exports, with validity intervals (SCD type 2).

    A version starts at the first export containing the cell and at every later
    export whose value differs (NULL equals NULL).
    """
    exported = F.broadcast(deliveries.select("delivery_id", "exported_at"))
    return cell_versions(series_rows_per_delivery(staged, year_columns).join(exported, "delivery_id"), years, year_columns)


def cell_versions(rows: DataFrame, years=spec.SURVEY_YEARS, year_columns=spec.YEAR_COLUMNS) -> DataFrame:
    """Versions of every cell, from one row for each delivery and series with the delivery's export time.

    All years of a row are compared together, and only the versions found become rows of their own.
    """
    series = Window.partitionBy("country_code", "series_code")
    order = series.orderBy("exported_at", "delivery_id")
    later = series.orderBy(F.desc("exported_at"), F.desc("delivery_id")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.lag(F.struct(*year_columns)).over(order)
    starts = lambda c: F.col("_before").isNull() | ~F.col(f"_before.{c}").eqNullSafe(F.col(c))
    begun = rows.withColumn("_before", before).select(
        "country_code", "series_code", "delivery_id", "exported_at", *year_columns, *[F.when(starts(c), F.col("exported_at")).alias(f"_from_{c}") for c in year_columns]
    )
    ended = begun.select("*", *[F.last(f"_from_{c}", ignorenulls=True).over(later).alias(f"_to_{c}") for c in year_columns])
    cells = [
        F.struct(F.lit(y).cast("int").alias("year"), F.col(f"_from_{c}").alias("valid_from"), F.col(f"_to_{c}").alias("valid_to"), F.col(c).alias("value"))
        for y, c in zip(years, year_columns)
    ]
    versions = ended.select("country_code", "series_code", "delivery_id", F.inline(F.array(*cells))).filter(F.col("valid_from").isNotNull())
    return versions.select(
        "country_code", "series_code", "year", "valid_from", "valid_to", "value", "delivery_id", F.col("valid_to").isNull().alias("is_current")
    )


def delivery_diff(staged: DataFrame, deliveries: DataFrame, year_columns=spec.YEAR_COLUMNS) -> DataFrame:
    """Series added, removed or changed by each export relative to the previous supported export of its economy."""
    files = supported_deliveries(deliveries).select("delivery_id", "country_code", "exported_at")
    order = Window.partitionBy("country_code").orderBy("exported_at", "delivery_id")
    link = files.select("delivery_id", F.lag("delivery_id").over(order).alias("previous_delivery_id")).filter(
        F.col("previous_delivery_id").isNotNull()
    )
    rows = series_rows_per_delivery(staged, year_columns).select(
        "delivery_id", "series_code", F.struct(*year_columns).alias("_vals")
    )
    now = rows.join(link, "delivery_id").select(
        "delivery_id", "previous_delivery_id", "series_code", F.col("_vals").alias("_now")
    )
    before = rows.join(link.withColumnRenamed("delivery_id", "_next"), F.col("delivery_id") == F.col("previous_delivery_id")).select(
        F.col("_next").alias("delivery_id"), "previous_delivery_id", "series_code", F.col("_vals").alias("_before")
    )
    both = now.join(before, ["delivery_id", "previous_delivery_id", "series_code"], "full_outer")
    change = (
        F.when(F.col("_before").isNull(), F.lit("added"))
        .when(F.col("_now").isNull(), F.lit("removed"))
        .when(~F.col("_now").eqNullSafe(F.col("_before")), F.lit("changed"))
    )
    return both.select("delivery_id", "previous_delivery_id", "series_code", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


def stale_economies(current: DataFrame, moment: datetime, limit_days: float) -> DataFrame:
    """Economies whose current export (country_code, delivery_id, exported_at) is older than the limit at ``moment``."""
    age = (F.unix_micros(F.lit(moment).cast("timestamp")) - F.unix_micros("exported_at")) / F.lit(86_400_000_000.0)
    return current.select("country_code", "delivery_id", "exported_at", age.alias("age_days")).filter(F.col("age_days") > limit_days)


def series_sketches(staged: DataFrame, deliveries: DataFrame, precision: int = 14) -> DataFrame:
    """For each delivery with coded lines, a mergeable sketch of its distinct series (standard error about 0.8 % at 14)."""
    sketch = F.hll_sketch_agg("series_code", precision).alias("series")
    each = staged.filter(F.col("series_code").isNotNull()).groupBy("country_code", "delivery_id").agg(sketch)
    return each.join(deliveries.select("delivery_id", "exported_at"), "delivery_id")


def rolling_distinct_series(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Per economy and month with a delivery: deliveries and about how many distinct series in the ``months`` up to it.

    Each delivery's sketch is merged once into its month, and each month's into the months whose span holds it.
    """
    month = F.trunc("exported_at", "month").alias("month")
    by_month = sketches.groupBy("country_code", month).agg(F.count(F.lit(1)).alias("deliveries"), F.hll_union_agg("series").alias("series"))
    spans = by_month.select(
        "country_code", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k))).alias("month"), "deliveries", "series"
    )
    found = spans.groupBy("country_code", "month").agg(
        F.sum("deliveries").alias("deliveries"), F.hll_sketch_estimate(F.hll_union_agg("series")).cast("double").alias("approx_series")
    )
    return found.join(by_month.select("country_code", "month"), ["country_code", "month"], "left_semi")
