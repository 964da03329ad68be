"""Daily correction counts per source with two days of allowed lateness.

A message is late when its revised_at lies more than the allowed lateness
before the largest revised_at of all messages that arrived before it (in
arrival order: received_at, then revision_id). Late messages are counted apart
and written to their own output.

The lateness of a message depends on a running maximum in arrival order. It
is computed as a distributed prefix scan: rows are bucketed by arrival hour,
each bucket's maximum is taken, the maxima of earlier buckets are combined
(one row per bucket), and only the running maximum inside a bucket uses a
window. The streaming job carries the maximum of earlier micro-batches in a
small state table written per batch, so replays after a restart are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesmart import spec

ALLOWED_LATENESS = dt.timedelta(days=2)
BUCKET_SECONDS = 3600


def mark_late(feed: DataFrame, prior_max=None, lateness: dt.timedelta = ALLOWED_LATENESS) -> DataFrame:
    """Add ``late`` to each message of a deduplicated feed; ``prior_max`` is the largest revised_at seen before."""
    bucket = F.floor(F.unix_seconds("received_at") / BUCKET_SECONDS)
    rows = feed.withColumn("_bucket", bucket)
    maxima = rows.groupBy("_bucket").agg(F.max("revised_at").alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select("_bucket", F.max("_bmax").over(earlier).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy("received_at", "revision_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("_before"), F.max("revised_at").over(inside))
    if prior_max is not None:
        seen = F.greatest(seen, F.lit(prior_max).cast("timestamp"))
    marked = rows.join(carried, "_bucket").withColumn("_seen", seen)
    late = F.col("revised_at") < F.col("_seen") - F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    return marked.withColumn("late", F.coalesce(late, F.lit(False))).drop("_bucket", "_before", "_seen")


def daily_counts(marked: DataFrame) -> DataFrame:
    """On-time and late counts per UTC day of revised_at and source."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("revised_at") / 86400).cast("int"))  # UTC in any session
    return marked.groupBy(day.alias("day"), "source").agg(
        F.count_if(~F.col("late")).cast("bigint").alias("on_time"),
        F.count_if(F.col("late")).cast("bigint").alias("late"),
    )


def daily_revision_counts(feed: DataFrame) -> DataFrame:
    """Batch form over a whole deduplicated feed."""
    return daily_counts(mark_late(feed))


def start_revision_count_stream(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    dedupe_horizon: str = "1 day",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream arrival files of the feed into per-batch counts, late rows and a running-maximum state.

    Copies of a message carry the same received_at, so deduplication within a
    watermark on received_at keeps its state bounded. Each batch writes its
    outputs into folders keyed by batch id (replacing them on replay).
    """
    feed = (
        spark.readStream.schema(spec.SERIES_REVISIONS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
        .withWatermark("received_at", dedupe_horizon)
        .dropDuplicatesWithinWatermark(["revision_id"])
    )

    def state_before(batch_id: int):
        # Every committed batch stores the running maximum up to itself, so only
        # the previous batch's partition is read.
        if batch_id == 0:
            return None
        rows = spark.read.parquet(f"{output_dir}/state").filter(F.col("batch_id") == batch_id - 1)
        return rows.agg(F.max("max_revised_at")).first()[0]

    def process(batch: DataFrame, batch_id: int) -> None:
        prior = state_before(batch_id)
        marked = mark_late(batch, prior).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            write = lambda df, name: (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{output_dir}/{name}")
            )
            write(marked.filter("late").drop("late"), "late_rows")
            write(daily_counts(marked).withColumn("batch_id", F.lit(batch_id)), "counts")
            top = marked.agg(F.max("revised_at").alias("m")).first()["m"]
            newest = max(x for x in (prior, top) if x is not None) if (prior or top) else None
            state = spark.createDataFrame(
                [(batch_id, newest)], "batch_id BIGINT, max_revised_at TIMESTAMP"
            )
            write(state, "state")
        finally:
            marked.unpersist()

    writer = feed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return start_with_state_partitions(spark, writer, state_partitions)


def start_with_state_partitions(spark: SparkSession, writer, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream whose state store has ``state_partitions`` partitions (default: the session's cores).

    The count is fixed in the checkpoint on the first start and reused on every
    restart; the session setting is restored once the query has started.
    """
    wanted = str(state_partitions or spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", wanted)
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def final_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Counts of all committed batches, summed per day and source."""
    counts = spark.read.parquet(f"{output_dir}/counts")
    return counts.groupBy("day", "source").agg(
        F.sum("on_time").cast("bigint").alias("on_time"), F.sum("late").cast("bigint").alias("late")
    )
