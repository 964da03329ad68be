"""Jobs over the correction feed and the current values it produces."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.labels import label_attribute_columns
from seriesmart.operators import revisions as ops
from seriesmart.operators import staging as staging_ops
from seriesmart.operators.history import value_history
from seriesmart.operators.upkeep import values_in_force
from seriesmart.plans.staging import staged_lines, store_for
from seriesmart.session import checkpoint_dir
from seriesmart.sources.store import MartStore
from seriesmart.sources.tables import Tables

# Moment of the default point-in-time view.
AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def deduped_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.dedupe_feed(Tables(spark, source_dir).series_revisions)


def dedupe_revision_feed(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Write the correction feed with repeated messages removed, one row per revision_id."""
    store = store or store_for(spark, source_dir)
    return store.write(deduped_feed(spark, source_dir), "stg", "revisions_deduped")


def latest_revision_per_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent correction of every corrected cell and how often the cell was corrected."""
    return ops.latest_per_cell(deduped_feed(spark, source_dir))


def values_as_of(spark: SparkSession, source_dir: str, moment: datetime = AS_OF) -> DataFrame:
    """Value of every corrected cell as the databank knew it at ``moment``."""
    return ops.values_as_of(deduped_feed(spark, source_dir), moment)


def most_revised_cells(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The cells corrected most often, for review."""
    return ops.most_revised(latest_revision_per_cell(spark, source_dir), k)


def orphan_revision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrections pointing to an unknown series or an unknown economy."""
    t = Tables(spark, source_dir)
    return ops.orphan_revisions(deduped_feed(spark, source_dir), t.series_catalog, t.economies)


def revision_lateness_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay of corrections per source."""
    return ops.lateness_quantiles(deduped_feed(spark, source_dir))


def current_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current value per (economy, series, year): delivered values with applying corrections merged in.

    Computed lazily from the input tables; Catalyst prunes the label parsing the
    merge does not need.
    """
    t = Tables(spark, source_dir)
    current = staging_ops.current_deliveries(t.deliveries)
    lines = staging_ops.stage_current_lines(t.series_wide, t.deliveries, current)
    delivered = ops.delivered_cells_from_lines(lines, spec.SURVEY_YEARS, spec.YEAR_COLUMNS)
    latest = ops.latest_per_cell(ops.dedupe_feed(t.series_revisions))
    return ops.merge_current_values(delivered, latest, current)


def merge_revisions_into_current_values(
    spark: SparkSession, source_dir: str, store: MartStore | None = None
) -> DataFrame:
    """Write the current values table (delivered cells upserted with corrections) and return it."""
    store = store or store_for(spark, source_dir)
    return store.write(current_values(spark, source_dir), "mart", "current_values")


def release_change_report(
    spark: SparkSession,
    source_dir: str,
    before: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
    after: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc),
    store: MartStore | None = None,
) -> DataFrame:
    """Release notes: every current value added, changed or withdrawn between two moments.

    Only what had arrived by a moment counts for its values. Lines that either release
    needs are staged and written once.
    """
    store = store or store_for(spark, source_dir)
    t = Tables(spark, source_dir)
    feed = deduped_feed(spark, source_dir)
    arrived = lambda df, moment: df.filter(F.col("received_at") <= F.lit(moment).cast("timestamp"))
    current = [staging_ops.current_deliveries(arrived(t.deliveries, moment)) for moment in (before, after)]
    staged = staging_ops.stage_current_lines(t.series_wide, t.deliveries, current[0].union(current[1]))
    lines = store.write(staged, "stg", "release_lines")
    releases = [
        ops.merge_current_values(
            ops.delivered_cells_from_lines(staging_ops.current_lines(lines, files), spec.SURVEY_YEARS, spec.YEAR_COLUMNS),
            ops.latest_per_cell(arrived(feed, moment)),
            files,
        )
        for moment, files in zip((before, after), current)
    ]
    return ops.value_changes(*releases)


def revision_overrides_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source, how often its corrections are overridden by a later one of the same cell, and how soon."""
    return ops.overrides_by_source(deduped_feed(spark, source_dir))


def publish_corrected_indicators(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Write and return the reporting table with corrections applied and the attributes of economy and series."""
    store = store or store_for(spark, source_dir)
    t = Tables(spark, source_dir)
    attributes = label_attribute_columns("series_name")
    series = t.series_catalog.select("series_code", "series_name", "topic", "unit", *attributes)
    economies = t.economies.select("country_code", "country_name", "region", "income_group")
    cells = current_values(spark, source_dir).select("country_code", "series_code", "year", "value", "origin")
    flat = cells.join(economies, "country_code", "left").join(series, "series_code", "left").select(
        "country_code", "country_name", "region", "income_group", "series_code", "series_name", "topic", "unit",
        "indicator", "response_type", *spec.FACETS, "measurement_description", "year", "value", "origin",
    )
    return store.write(flat, "mart", "corrected_indicators")


def correction_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every correction, the delivered value in force when it was made, and the size of the change.

    Only the history of corrected cells is needed. It is computed once and kept in the checkpoint folder.
    """
    t = Tables(spark, source_dir)
    checkpoint_dir(spark)
    feed = ops.with_cell_key(deduped_feed(spark, source_dir)).select("revision_id", *ops.CELL, "revised_at", "value")
    series = ["country_code", "series_code"]  # the history is dealt by these, so it stays where it is in this join
    corrected = ops.with_cell_key(t.series_revisions).groupBy(*series).agg(F.collect_set("year").alias("years"))
    history = value_history(staged_lines(spark, source_dir, copies=True), t.deliveries).join(corrected, series)
    history = history.filter(F.array_contains("years", F.col("year"))).drop("years").checkpoint()
    found = values_in_force(feed, "revised_at", history, ops.CELL)
    old, new = F.col("in_force.value"), F.col("value")
    return found.select(
        "revision_id", *ops.CELL, "revised_at", "in_force.delivery_id", old.alias("delivered_value"), new.alias("new_value"), (new - old).alias("change")
    )


def corrections_undone_by_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrections that a newer export has silently undone, for asking the sender to adopt them."""
    latest = ops.latest_per_cell(deduped_feed(spark, source_dir))
    current = staging_ops.current_deliveries(Tables(spark, source_dir).deliveries)
    return ops.undone_corrections(latest, current, current_values(spark, source_dir))


def correction_bursts(spark: SparkSession, source_dir: str, gap_hours: int = 24) -> DataFrame:
    """Unbroken runs in which one source corrects one economy, with at most ``gap_hours`` between two corrections."""
    return ops.bursts(deduped_feed(spark, source_dir), gap_hours)
