"""The correction feed: deduplication, latest value per cell, point-in-time views, merge into current values.

All per-cell results use ``max(struct(revised_at, revision_id, ...))``, an
aggregate with map-side partial combine: a cell, economy or source holding a
large share of the feed never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.cells import normalize_code

CELL = ("country_code", "series_code", "year")


def dedupe_feed(revisions: DataFrame) -> DataFrame:
    """One row per revision_id; copies of a message are exact, so any one serves."""
    return revisions.dropDuplicates(["revision_id"])


def with_cell_key(feed: DataFrame) -> DataFrame:
    """Economy code of the cell: surrounding white space removed, upper-cased."""
    return feed.withColumn("country_code", normalize_code("country_code"))


def _winner() -> Column:
    return F.max(F.struct("revised_at", "revision_id", "value")).alias("_w")


def latest_per_cell(feed: DataFrame) -> DataFrame:
    """Per corrected cell: the most recent correction (ties: larger revision_id) and how often it was corrected.

    ``feed`` must be deduplicated.
    """
    cells = with_cell_key(feed).groupBy(*CELL).agg(_winner(), F.count(F.lit(1)).alias("revisions"))
    return cells.select(
        *CELL,
        F.col("_w.value").alias("value"),
        F.col("_w.value").isNull().alias("withdrawn"),
        F.col("_w.revised_at").alias("revised_at"),
        F.col("_w.revision_id").alias("revision_id"),
        F.col("revisions").cast("bigint").alias("revisions"),
    )


def values_as_of(feed: DataFrame, moment) -> DataFrame:
    """Value of each cell as known at ``moment``: only corrections received by then count."""
    known = feed.filter(F.col("received_at") <= F.lit(moment).cast("timestamp"))
    cells = with_cell_key(known).groupBy(*CELL).agg(_winner())
    return cells.select(*CELL, F.col("_w.value").alias("value"), F.col("_w.revision_id").alias("revision_id"))


def most_revised(latest: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cells corrected most often (ties by cell, binary order), numbered from 1.

    ``orderBy().limit()`` plans as a top-k with a partial limit per task; only
    ``k`` rows per task reach the final sort.
    """
    order = [F.col("revisions").desc(), *[F.col(c).asc() for c in CELL]]
    top = latest.select(*CELL, "revisions").orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *CELL, "revisions")


def orphan_revisions(feed: DataFrame, catalog: DataFrame, economies: DataFrame) -> DataFrame:
    """Corrections naming a series missing from the catalog or an unknown economy, with the reason."""
    series = catalog.select(F.col("series_code").alias("_known_series")).distinct()
    codes = economies.select(F.col("country_code").alias("_known_code")).distinct()
    checked = (
        feed.select("revision_id", "series_code", normalize_code("country_code").alias("_code"))
        .join(series, F.col("series_code") == F.col("_known_series"), "left")
        .join(codes, F.col("_code") == F.col("_known_code"), "left")
    )
    reason = F.when(F.col("_known_series").isNull(), F.lit("unknown_series")).when(
        F.col("_known_code").isNull(), F.lit("unknown_economy")
    )
    return checked.select("revision_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def lateness_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source: count and approximate p50/p90/p99 of the arrival delay in seconds.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), merged across tasks.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("revised_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        feed.groupBy("source")
        .agg(F.count(F.lit(1)).cast("bigint").alias("revisions"), q.alias("_q"))
        .select(
            "source",
            "revisions",
            F.col("_q")[0].alias("p50_seconds"),
            F.col("_q")[1].alias("p90_seconds"),
            F.col("_q")[2].alias("p99_seconds"),
        )
    )


def delivered_cells(long: DataFrame) -> DataFrame:
    """Delivered value per (country_code, series_code, year): the line with the largest line_no wins."""
    best = F.max(F.struct("line_no", "value")).alias("_b")
    return (
        long.filter(F.col("series_code").isNotNull())
        .groupBy(*CELL)
        .agg(best)
        .select(*CELL, F.col("_b.value").alias("value"))
    )


def delivered_cells_from_lines(staged: DataFrame, years, year_columns) -> DataFrame:
    """Same cells as ``delivered_cells`` over the long rows of ``staged``, aggregated before the unpivot.

    Every line carries all years, so the winning line of a cell is the
    largest line_no of its (economy, series) for every year; aggregating wide
    lines shuffles one row per line instead of one per line and year.
    """
    best = F.max(F.struct("line_no", *year_columns)).alias("_b")
    wide = (
        staged.filter(F.col("series_code").isNotNull())
        .groupBy("country_code", "series_code")
        .agg(best)
    )
    cells = F.array(
        *[F.struct(F.lit(y).cast("int").alias("year"), F.col(f"_b.{c}").alias("value")) for y, c in zip(years, year_columns)]
    )
    return wide.select("country_code", "series_code", F.inline(cells))


def merge_current_values(delivered: DataFrame, latest: DataFrame, current: DataFrame) -> DataFrame:
    """Upsert corrections into delivered cells: one current value per cell, with its origin.

    A correction applies when it was made after the export time of its
    economy's current delivery, or when the economy has no current delivery.
    ``current`` is one row per economy (country_code, exported_at).
    """
    cutoff = current.select(F.col("country_code").alias("_cc"), F.col("exported_at").alias("_cutoff"))
    applying = (
        latest.join(cutoff, F.col("country_code") == F.col("_cc"), "left")
        .filter(F.col("_cutoff").isNull() | (F.col("revised_at") > F.col("_cutoff")))
        .select(*CELL, F.col("value").alias("_rev_value"), F.lit(True).alias("_applies"))
    )
    merged = delivered.join(applying, list(CELL), "full_outer")
    return merged.select(
        *CELL,
        F.when(F.col("_applies"), F.col("_rev_value")).otherwise(F.col("value")).alias("value"),
        F.when(F.col("_applies"), F.lit("revision")).otherwise(F.lit("delivery")).alias("origin"),
    )


def value_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells whose value differs between two sets of current values; a NULL value counts as absent."""
    before, after = (
        df.filter(F.col("value").isNotNull()).select(*CELL, F.col("value").alias(name))
        for df, name in ((old, "old_value"), (new, "new_value"))
    )
    change = (
        F.when(F.col("old_value").isNull(), F.lit("added"))
        .when(F.col("new_value").isNull(), F.lit("withdrawn"))
        .otherwise(F.lit("changed"))
    )
    differing = before.join(after, list(CELL), "full_outer").filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return differing.select(*CELL, change.alias("change"), "old_value", "new_value")


def overrides_by_source(feed: DataFrame) -> DataFrame:
    """Per source: its corrections, those followed by another of the same cell, and the median days until then.

    ``feed`` must be deduplicated.
    """
    later = F.lead("revised_at").over(Window.partitionBy(*CELL).orderBy("revised_at", "revision_id"))
    days = (F.unix_micros("_later") - F.unix_micros("revised_at")) / F.lit(86_400_000_000.0)
    followed = with_cell_key(feed).withColumn("_later", later).select("source", days.alias("_days"))
    overridden = F.count("_days").cast("bigint")
    return followed.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("revisions"),
        overridden.alias("overridden"),
        (overridden / F.count(F.lit(1))).alias("overridden_share"),
        F.median("_days").alias("median_days"),
    )


def undone_corrections(latest: DataFrame, current: DataFrame, values: DataFrame) -> DataFrame:
    """Latest corrections that an export made since overrides with another value.

    ``current`` is one row per economy (country_code, delivery_id, exported_at), ``values`` the current value of each cell.
    """
    over = latest.join(current, "country_code").filter(F.col("exported_at") >= F.col("revised_at"))
    now = values.select(*CELL, F.col("value").alias("current_value"), F.lit(True).alias("in_export"))
    return over.join(now, list(CELL), "left").filter(~F.col("value").eqNullSafe(F.col("current_value"))).select(
        *CELL,
        "revision_id",
        "revised_at",
        F.col("value").alias("corrected_value"),
        "delivery_id",
        F.coalesce("in_export", F.lit(False)).alias("in_export"),
        "current_value",
    )


def bursts(feed: DataFrame, gap_hours: int) -> DataFrame:
    """Per source and economy, runs of corrections with at most ``gap_hours`` between neighbours. ``feed`` must be deduplicated.

    Corrections are first merged into sessions by day, in which a busy source is spread over
    many tasks; only days are then put in order. A burst's cells are counted as rows, so a burst of years is no single large row.
    """
    group, gap = ["source", "country_code"], gap_hours * 3_600_000_000
    daily = [*group, "_day"]
    coded = with_cell_key(feed).withColumn("_day", F.to_date("revised_at"))
    sessions = _numbered(coded, daily, "revised_at", "revised_at", gap).groupBy(*daily, "_run").agg(
        F.min("revised_at").alias("started_at"),
        F.max("revised_at").alias("ended_at"),
        F.count(F.lit(1)).alias("revisions"),
        F.collect_set(F.struct("series_code", "year")).alias("_cells"),
    )
    runs = _numbered(sessions.drop("_run"), group, "started_at", "ended_at", gap)
    times = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("revisions").alias("revisions")]
    cells = runs.select(*group, "_run", "started_at", "ended_at", "revisions", F.posexplode("_cells").alias("_first", "_cell"))
    once = cells.withColumn("revisions", F.when(F.col("_first") == 0, F.col("revisions")).otherwise(0))
    each = once.groupBy(*group, "_run", "_cell").agg(*times)
    return each.groupBy(*group, "_run").agg(*times, F.count(F.lit(1)).alias("cells")).drop("_run")


def _numbered(rows: DataFrame, group: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Rows with ``_run``, which grows by one wherever a row of ``group`` starts more than ``gap`` after the end of the one before."""
    order = Window.partitionBy(*group).orderBy(start, end)
    breaks = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order)) > gap
    return rows.withColumn("_new", F.coalesce(breaks, F.lit(True)).cast("int")).withColumn("_run", F.sum("_new").over(order))
