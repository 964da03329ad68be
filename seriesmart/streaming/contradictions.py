"""Alerts while corrections arrive: one source contradicts what another has just set for the same cell.

The stream keeps the last correction of each cell in its state, until it is too old for an
alert. Each new correction is compared with it in order of arrival. Copies of a message come in the
place of the original or later, so what is not after the last one seen is a copy. Cells are dealt over
a fixed number of groups, and each group's corrections are compared together, as columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seriesmart import spec
from seriesmart.operators.revisions import CELL, with_cell_key
from seriesmart.streaming.revision_counts import start_with_state_partitions

MICROS_PER_DAY = 86_400_000_000
# Groups of cells with a common state. A checkpoint holds this many; it can't be changed for a running stream.
CELL_GROUPS = 1024
# Years and values travel as text, because pandas cannot tell a missing number from NaN.
SEEN_COLUMNS = [*CELL, "arrived", "revision_id", "source", "value"]
LAST_SEEN = ", ".join(f"{c} array<{'bigint' if c in ('arrived', 'revision_id') else 'string'}>" for c in SEEN_COLUMNS)
ALERT = (
    "revision_id bigint, country_code string, series_code string, year string, arrived bigint, source string, value string, "
    "previous_revision_id bigint, previous_source string, previous_value string"
)


def _compare(horizon_days: int):
    horizon = horizon_days * MICROS_PER_DAY

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [frame[SEEN_COLUMNS].assign(new=True) for frame in frames]
        if state.exists:
            parts.append(pd.DataFrame(dict(zip(SEEN_COLUMNS, state.get, strict=True))).assign(new=False))
        rows = pd.concat(parts, ignore_index=True)
        rows["cell"] = rows.groupby(list(CELL), dropna=False, sort=False).ngroup()
        message = ["cell", "arrived", "revision_id"]
        rows = rows.sort_values([*message, "new"]).drop_duplicates(message)
        known = (~rows["new"]).astype(int).groupby(rows["cell"])
        rows = rows[known.cumsum() == known.transform("sum")]

        cell, arrived = rows["cell"].to_numpy(), rows["arrived"].to_numpy()
        differs = lambda name: np.diff(pd.factorize(rows[name])[0]) != 0
        alert = (np.diff(cell) == 0) & (np.diff(arrived) <= horizon) & differs("source") & differs("value")
        last = rows[np.append(np.diff(cell) != 0, True) & (arrived >= arrived.max() - horizon)]
        state.update(tuple(last[c].tolist() for c in SEEN_COLUMNS))
        if alert.any():
            before, now = rows[np.append(alert, False)], rows[np.insert(alert, 0, False)]
            before = before[["revision_id", "source", "value"]].add_prefix("previous_").reset_index(drop=True)
            yield pd.concat([now[["revision_id", *CELL, "arrived", "source", "value"]].reset_index(drop=True), before], axis=1)

    return run


def start_contradiction_alerts(
    spark: SparkSession, arrivals_dir: str, output_dir: str, checkpoint: str, horizon_days: int = 30, files_per_batch: int = 1
) -> StreamingQuery:
    """Start the stream over a folder of arrival files of the correction feed, in order of received_at."""
    feed = spark.readStream.schema(spec.SERIES_REVISIONS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals_dir)
    text = lambda name, column: column.cast("string").alias(name)
    rows = with_cell_key(feed).withWatermark("received_at", "1 day").select(
        F.pmod(F.hash(*CELL), F.lit(CELL_GROUPS)).alias("cells"), "country_code", "series_code", text("year", F.col("year")),
        "received_at", F.unix_micros("received_at").alias("arrived"), "revision_id", "source", text("value", F.col("value") + 0.0),
    )
    alerts = rows.groupBy("cells").applyInPandasWithState(_compare(horizon_days), ALERT, LAST_SEEN, "append", GroupStateTimeout.EventTimeTimeout)
    number = lambda name, kind="double": F.col(name).cast(kind).alias(name)
    out = alerts.select(
        "revision_id", "country_code", "series_code", number("year", "int"), F.timestamp_micros("arrived").alias("received_at"), "source", number("value"),
        "previous_revision_id", "previous_source", number("previous_value"),
    )
    writer = out.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return start_with_state_partitions(spark, writer)


def contradictions(feed: DataFrame, horizon_days: int = 30) -> DataFrame:
    """The same alerts over a whole deduplicated feed, for backfills."""
    order = Window.partitionBy(*CELL).orderBy("received_at", "revision_id")
    before = F.lag(F.struct("revision_id", "source", "value", "received_at")).over(order)
    rows = with_cell_key(feed).withColumn("before", before)
    near = F.unix_micros("received_at") - F.unix_micros("before.received_at") <= horizon_days * MICROS_PER_DAY
    other = (F.col("source") != F.col("before.source")) & ~F.col("value").eqNullSafe(F.col("before.value"))
    previous = [F.col(f"before.{c}").alias(f"previous_{c}") for c in ("revision_id", "source", "value")]
    return rows.filter(near & other).select("revision_id", *CELL, "received_at", "source", "value", *previous)
