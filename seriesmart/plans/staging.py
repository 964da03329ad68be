"""Ingest jobs: delivered lines -> staging -> current staging per economy."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.cells import is_missing_text, normalize_code, parse_number
from seriesmart.operators import staging as ops
from seriesmart.session import mart_root
from seriesmart.sources.economy_tables import EconomyTables
from seriesmart.sources.files import load_deliveries, select_reader
from seriesmart.sources.store import MartStore
from seriesmart.sources.tables import Tables

log = logging.getLogger(__name__)

# Current lines, and the delivery of each economy that they belong to.
CURRENT_LINES = ("stg", "current_lines")
CURRENT_DELIVERY = ("stg", "current_delivery")


def store_for(spark: SparkSession, source_dir: str) -> MartStore:
    return MartStore(spark, mart_root(spark, source_dir))


def select_delivery_reader(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reader chosen for every delivered file from its extension; unsupported formats flagged."""
    return select_reader(Tables(spark, source_dir).deliveries)


def trim_footer_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, drop the five lines with the smallest labels (NULL first), copies kept as rows."""
    return ops.trim_footer_by_label_bag(Tables(spark, source_dir).series_wide)


def trim_footer_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, drop the five last lines by line number; copies of a line count once."""
    lines = Tables(spark, source_dir).series_wide
    return ops.distinct_lines(ops.drop_footer_by_position(lines))


def staged_lines(spark: SparkSession, source_dir: str, copies: bool = False) -> DataFrame:
    """Staging rows of every supported delivery, computed lazily (nothing written)."""
    t = Tables(spark, source_dir)
    return ops.stage_lines(t.series_wide, t.deliveries, copies=copies)


def load_report(series_wide: DataFrame, deliveries: DataFrame, staged: DataFrame) -> DataFrame:
    """Per delivered file: lines read, repeated copies, footer lines trimmed, lines staged, count check."""
    reader = select_reader(deliveries)
    per_line = series_wide.groupBy("delivery_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    read = per_line.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines_read"), F.sum(F.col("copies") - 1).alias("repeated_lines")
    )
    staged_n = staged.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("lines_staged"))
    d = deliveries.select("delivery_id", "declared_rows").join(reader, "delivery_id")
    r = d.join(read, "delivery_id", "left").join(staged_n, "delivery_id", "left")
    lines_read = F.coalesce(F.col("lines_read"), F.lit(0)).cast("bigint")
    return r.select(
        "delivery_id",
        "supported",
        lines_read.alias("lines_read"),
        F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("bigint").alias("repeated_lines"),
        F.when(F.col("supported") & (lines_read > spec.FOOTER_LINES), F.lit(spec.FOOTER_LINES))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("lines_trimmed"),
        F.when(F.col("supported"), F.coalesce(F.col("lines_staged"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("lines_staged"),
        "declared_rows",
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") != lines_read).alias("count_mismatch"),
    )


def stage_deliveries(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Stage every supported delivered file: replace the staging table and the per-file load report.

    Returns the staging table as written.
    """
    store = store or store_for(spark, source_dir)
    t = Tables(spark, source_dir)
    written = store.write(ops.stage_lines(t.series_wide, t.deliveries), "stg", "staged_lines")
    store.write(load_report(t.series_wide, t.deliveries, written), "stg", "delivery_load_report")
    return written.select(*spec.STAGING_COLUMNS)


def delivery_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: how many lines were read, repeated, trimmed and staged."""
    t = Tables(spark, source_dir)
    return load_report(t.series_wide, t.deliveries, ops.stage_lines(t.series_wide, t.deliveries))


# Reasons a delivered line is quarantined, in the order they are tested.
QUARANTINE_REASONS = ("null_label", "header_line", "no_values", "unparsable_cell", "economy_mismatch")


def bad_lines(series_wide: DataFrame, deliveries: DataFrame, year_columns=spec.YEAR_COLUMNS) -> DataFrame:
    """Lines of supported files (after copies and the footer trim) that cannot be used, with a reason."""
    files = ops.supported_deliveries(deliveries).select("delivery_id", F.col("country_code").alias("_file_code"))
    lines = series_wide.join(files, "delivery_id")
    kept = ops.drop_footer_by_label(lines)
    numbers = [parse_number(c) for c in year_columns]
    some_number = F.coalesce(*numbers).isNotNull()
    unparsable = F.lit(False)
    for c, n in zip(year_columns, numbers):
        unparsable = unparsable | (n.isNull() & ~is_missing_text(c))
    mismatch = F.col("country_code").isNotNull() & (normalize_code("country_code") != normalize_code("_file_code"))
    reason = (
        F.when(F.col("series_name").isNull() & some_number, F.lit("null_label"))
        .when(F.col("series_name") == spec.HEADER_LABEL, F.lit("header_line"))
        .when(~some_number, F.lit("no_values"))
        .when(unparsable, F.lit("unparsable_cell"))
        .when(mismatch, F.lit("economy_mismatch"))
    )
    flagged = kept.select("delivery_id", "line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return flagged.distinct()


def quarantine_bad_lines(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Write unusable delivered lines with their reason to a quarantine table and return it."""
    store = store or store_for(spark, source_dir)
    t = Tables(spark, source_dir)
    return store.write(bad_lines(t.series_wide, t.deliveries), "stg", "quarantined_lines")


def current_tables(store: MartStore) -> EconomyTables:
    """Current staging: the lines of each economy's current delivery."""
    return EconomyTables(store, CURRENT_DELIVERY, "delivery_id bigint, exported_at timestamp", {CURRENT_LINES: spec.STAGING_SCHEMA})


def read_current_staging(store: MartStore) -> DataFrame:
    """Current staging as merged last. Later merges do not change the result."""
    return current_tables(store).rows(CURRENT_LINES)


def merge_current_staging(
    store: MartStore, staged_batch: DataFrame, batch_current: DataFrame, all_economies: bool = False
) -> DataFrame:
    """Merge staged lines of a batch of deliveries into the current staging table.

    ``batch_current`` holds the batch's best supported delivery per economy
    (country_code, delivery_id, exported_at). The rows of every economy in the batch are
    replaced, also if its delivery is known already and only its lines were corrected; a
    late, older export changes nothing. With ``all_economies`` the batch is the whole input:
    what was merged before counts no more, so deliveries that were deleted or corrected since
    leave no trace. A merge that fails midway changes nothing and can be run again.
    """
    tables, version = current_tables(store), store.new_version()
    named = batch_current.select("country_code", "delivery_id", "exported_at", F.lit(version).alias("version"))
    if not all_economies:
        tables.compact()
        best = F.max(F.struct("exported_at", "delivery_id", "version")).alias("best")
        named = tables.state().unionByName(named).groupBy("country_code").agg(best).select("country_code", "best.*")
    tables.add(ops.current_lines(staged_batch, named.filter(F.col("version") == version)), CURRENT_LINES, version)
    tables.publish(named, version)
    return read_current_staging(store)


def upsert_current_staging(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Bring the current staging table in line with the input; newest supported export per economy wins."""
    store = store or store_for(spark, source_dir)
    t = Tables(spark, source_dir)
    current = ops.current_deliveries(t.deliveries)
    return merge_current_staging(store, ops.stage_current_lines(t.series_wide, t.deliveries, current), current, all_economies=True)


def current_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current staging computed lazily from the input tables (nothing written)."""
    t = Tables(spark, source_dir)
    return ops.stage_current_lines(t.series_wide, t.deliveries, ops.current_deliveries(t.deliveries))


def ingest_files(
    spark: SparkSession, folder: str, deliveries: DataFrame, store: MartStore, years: tuple[int, ...] = spec.SURVEY_YEARS
) -> DataFrame:
    """Load the delivered files under ``folder`` into a staging table that holds the chosen survey years.

    A file of an unsupported format stops the job before anything is written.
    """
    columns = tuple(spec.year_column(y) for y in years)
    staged = ops.stage_lines(load_deliveries(spark, folder), deliveries, year_columns=columns)
    written = store.write(staged, "stg", "file_lines_" + "_".join(map(str, years)))
    log.info("staged %d rows of %d columns from %s", written.count(), len(written.columns), folder)
    return written
