"""Join two live feeds, notices of delivered files and the files' lines, whichever comes first.

Both sides wait for each other in the stream's state, for at most ``wait_days``. A line whose
notice has come is written with the file's economy and export time; a line whose notice
stays away goes to a separate output once the wait is over. Copies of a line that arrive within the
wait count once. Files are written exactly once, also when the stream is stopped and resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seriesmart import spec
from seriesmart.streaming.revision_counts import start_with_state_partitions

ARRIVED_LINES = T.StructType([*spec.SERIES_WIDE_SCHEMA.fields, T.StructField("arrived_at", T.TimestampType())])
MATCHED_COLUMNS = ("delivery_id", "line_no", "country_code", "exported_at", "series_name", "series_code", *spec.YEAR_COLUMNS)


def start_matching(
    spark: SparkSession, notices_dir: str, lines_dir: str, output_dir: str, checkpoint: str, wait_days: int = 7, files_per_batch: int = 1
) -> StreamingQuery:
    """Start the join of the two folders of arrival files; notices are deliveries rows, lines carry their arrived_at."""

    def feed(schema: T.StructType, folder: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)

    lines = feed(ARRIVED_LINES, lines_dir).drop("country_code", "country_name").withWatermark("arrived_at", f"{wait_days} days")
    notices = feed(spec.DELIVERIES_SCHEMA, notices_dir).withWatermark("received_at", "1 hour")
    notices = notices.select(F.col("delivery_id").alias("notice_id"), "country_code", "exported_at", "received_at")
    near = F.expr(f"received_at BETWEEN arrived_at - INTERVAL {wait_days} DAYS AND arrived_at + INTERVAL {wait_days} DAYS")
    met = lines.dropDuplicatesWithinWatermark(["delivery_id", "line_no"]).join(notices, (F.col("delivery_id") == F.col("notice_id")) & near, "left_outer")
    out = met.select(*MATCHED_COLUMNS, F.col("notice_id").isNotNull().alias("matched"))
    writer = out.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint).partitionBy("matched")
    return start_with_state_partitions(spark, writer.trigger(availableNow=True))


def matched_lines(spark: SparkSession, output_dir: str, matched: bool = True) -> DataFrame:
    """The landing table of lines with their file's data, or the lines without a notice."""
    return spark.read.parquet(output_dir).filter(F.col("matched") == matched).select(*MATCHED_COLUMNS)
