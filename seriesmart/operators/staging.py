"""From raw delivered lines to typed staging rows, and the choice of each economy's current export.

Scale notes
- Copies of a delivered line are removed with one hash aggregate, the only
  full shuffle of staging.
- The per-file footer is found with ``row_number() <= n`` over each file, which
  Spark plans as a partial ``WindowGroupLimit`` before the exchange: every map
  task forwards at most ``n`` rows per file, so a huge file never lands in one
  task. The chosen lines are gathered to one row per file, which is broadcast, so
  removing them moves no lines.
- Deliveries (one row per file) are broadcast to the lines. The current-delivery
  table (one row per economy) is joined without a fixed broadcast hint; Spark's size
  threshold decides at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.cells import parse_number
from seriesmart.sources.files import extension_of, reader_format


def supported_deliveries(deliveries: DataFrame, readers=spec.READER_BY_EXTENSION) -> DataFrame:
    """Deliveries whose file format has a reader, with the reader's format."""
    with_format = deliveries.withColumn("file_format", reader_format(extension_of("file_name"), readers))
    return with_format.filter(F.col("file_format").isNotNull())


def current_deliveries(deliveries: DataFrame, readers=spec.READER_BY_EXTENSION) -> DataFrame:
    """Per economy, its supported delivery with the latest export (ties: larger delivery_id).

    Arrival time plays no part, so a late file never displaces a newer export.
    Returns (country_code, delivery_id, exported_at).
    """
    best = F.max(F.struct("exported_at", "delivery_id")).alias("best")
    return (
        supported_deliveries(deliveries, readers)
        .groupBy("country_code")
        .agg(best)
        .select("country_code", "best.delivery_id", "best.exported_at")
    )


def first_lines_per_file(
    lines: DataFrame, n: int, order: list[Column], group: str = "delivery_id"
) -> DataFrame:
    """(group, line_no) of the first ``n`` distinct lines of each file in ``order``,
    for files with more than ``n`` distinct lines.

    ``lines`` may hold copies of a line: copies tie in ``order`` and share one
    dense rank, so no deduplication is needed first. One window ranks the
    first ``n + 1`` distinct lines; it reads only the key and order columns and
    runs as a partial limit before its shuffle. A file is large exactly when
    rank ``n + 1`` exists, so no separate count over the whole table is needed.
    """
    needed = [group, "line_no"] + [c for c in ("series_name",) if c in lines.columns]
    w = Window.partitionBy(group).orderBy(*order)
    head = (
        lines.select(*needed)
        .withColumn("_rank", F.dense_rank().over(w))
        .filter(F.col("_rank") <= n + 1)
        .select(group, "line_no", "_rank")
    )
    last = head.withColumn("_last", F.max("_rank").over(Window.partitionBy(group)))
    return last.filter((F.col("_rank") <= n) & (F.col("_last") == n + 1)).select(group, "line_no").distinct()


def without_lines(lines: DataFrame, dropped: DataFrame) -> DataFrame:
    """``lines`` without all copies of those in ``dropped`` (delivery_id, line_no; a few for each file)."""
    per_file = dropped.groupBy("delivery_id").agg(F.collect_set("line_no").alias("_dropped"))
    is_dropped = F.coalesce(F.array_contains("_dropped", F.col("line_no")), F.lit(False))
    return lines.join(F.broadcast(per_file), "delivery_id", "left").filter(~is_dropped).select(*lines.columns)


def label_order() -> list[Column]:
    """Ascending label (NULL first, binary order), then line number."""
    return [F.col("series_name").asc_nulls_first(), F.col("line_no").asc()]


def drop_footer_by_label(lines: DataFrame, n: int = spec.FOOTER_LINES) -> DataFrame:
    """Per file, drop the ``n`` distinct lines with the smallest labels (NULL first), wherever they stand.

    All copies of a dropped line go. Files with ``n`` distinct lines or fewer are kept whole.
    """
    if n <= 0:
        return lines
    footer = first_lines_per_file(lines, n, label_order())
    return without_lines(lines, footer)


def sort_by_label(lines: DataFrame) -> DataFrame:
    """Global sort by label, NULL first (a total order for export; jobs do not need it)."""
    return lines.orderBy(F.col("series_name").asc_nulls_first(), F.col("line_no").asc())


def drop_footer_by_position(lines: DataFrame, n: int = spec.FOOTER_LINES) -> DataFrame:
    """Per file, drop the ``n`` largest distinct line numbers (the appended footer)."""
    if n <= 0:
        return lines
    footer = first_lines_per_file(lines, n, [F.col("line_no").desc()])
    return without_lines(lines, footer)


def trim_footer_by_label_bag(lines: DataFrame, n: int = spec.FOOTER_LINES) -> DataFrame:
    """Label-order footer trim on a bag of lines where copies are separate rows.

    Copies of a line are counted with a partial aggregate, the first ``n`` rows
    of each file (copies included) are taken from its ``n`` smallest distinct
    lines, and every line is re-emitted as many times as it has copies left.
    """
    cols = lines.columns
    counted = lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy("delivery_id").orderBy(*label_order())
    head = counted.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    before = F.coalesce(
        F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    dropped = head.select(
        "delivery_id",
        "line_no",
        F.least(F.col("_copies"), F.greatest(F.lit(0), F.lit(n) - before)).alias("_drop"),
    )
    sizes = counted.groupBy("delivery_id").agg(F.sum("_copies").alias("_rows"))
    dropped = dropped.join(sizes.filter(F.col("_rows") > n).select("delivery_id"), "delivery_id", "left_semi")
    kept = (
        counted.join(dropped, ["delivery_id", "line_no"], "left")
        .withColumn("_keep", F.col("_copies") - F.coalesce(F.col("_drop"), F.lit(0)))
        .filter(F.col("_keep") > 0)
    )
    return kept.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_keep"))).alias("_copy")).drop("_copy")


def distinct_lines(series_wide: DataFrame) -> DataFrame:
    """One row per (delivery_id, line_no): copies of a line are exact, so a distinct suffices."""
    return series_wide.distinct()


def type_cells(lines: DataFrame, year_columns=spec.YEAR_COLUMNS) -> list[Column]:
    return [parse_number(c).alias(c) for c in year_columns]


def any_value(year_columns=spec.YEAR_COLUMNS) -> Column:
    return F.coalesce(*[F.col(c) for c in year_columns]).isNotNull()


def stage_lines(
    series_wide: DataFrame,
    deliveries: DataFrame,
    footer_lines: int = spec.FOOTER_LINES,
    year_columns=spec.YEAR_COLUMNS,
    readers=spec.READER_BY_EXTENSION,
    copies: bool = False,
) -> DataFrame:
    """Staging rows of every supported delivery.

    Copies of a line count once, the footer is trimmed by label order, cells are
    typed (non-numbers become NULL), lines without any value are dropped and the
    economy comes from the delivery, not from the line. Copies are removed last,
    on the typed and filtered rows, in the one full shuffle of the job. With ``copies``
    they stay, for callers that group the lines anyway.
    """
    files = supported_deliveries(deliveries, readers).select("delivery_id", "country_code")
    raw = series_wide.select("delivery_id", "line_no", "series_name", "series_code", *year_columns)
    lines = raw.join(F.broadcast(files), "delivery_id")
    kept = drop_footer_by_label(lines, footer_lines)
    typed = kept.select(
        "delivery_id", "line_no", "country_code", "series_name", "series_code", *type_cells(kept, year_columns)
    ).filter(any_value(year_columns))
    return typed if copies else typed.distinct()


def current_lines(staged: DataFrame, current: DataFrame) -> DataFrame:
    """Staging rows that belong to each economy's current delivery."""
    pointer = current.select("country_code", "delivery_id")
    return staged.join(pointer, ["country_code", "delivery_id"], "left_semi").select(*staged.columns)


def stage_current_lines(series_wide: DataFrame, deliveries: DataFrame, current: DataFrame) -> DataFrame:
    """Staging rows of the ``current`` deliveries only; lines of other files are dropped before any other step."""
    pointer = current.select("country_code", "delivery_id")
    return stage_lines(series_wide, deliveries.join(pointer, ["country_code", "delivery_id"], "left_semi"))
