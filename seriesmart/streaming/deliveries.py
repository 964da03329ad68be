"""Continuous ingest of delivered files into the current staging table.

Arriving deliveries (rows of the deliveries table, as files in an arrivals
folder) are read as a stream. Each micro-batch stages the lines of its
deliveries and merges them into current staging with the same rule as the
batch upsert: per economy the newest export by exported_at wins, whenever it
arrives. The merge is idempotent, and the stream's checkpoint records which
arrival files were committed, so a stop at any point and a restart neither
skip nor double-apply a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriesmart import spec
from seriesmart.operators import staging as ops
from seriesmart.plans.staging import merge_current_staging
from seriesmart.sources.store import MartStore


def merge_delivery_batch(store: MartStore, series_wide: DataFrame, batch: DataFrame) -> None:
    """Stage the lines of one batch of arrived deliveries and merge them into current staging."""
    staged = ops.stage_lines(series_wide, batch)
    merge_current_staging(store, staged, ops.current_deliveries(batch))


def start_delivery_stream(
    spark: SparkSession,
    arrivals_dir: str,
    series_wide: DataFrame,
    store: MartStore,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over ``arrivals_dir`` (Parquet files of deliveries rows).

    Files are taken oldest first, ``files_per_batch`` per micro-batch.
    """
    arrivals = (
        spark.readStream.schema(spec.DELIVERIES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_delivery_batch(store, series_wide, batch)

    writer = arrivals.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
