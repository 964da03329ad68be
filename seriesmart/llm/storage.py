"""Intermediate tables kept in the session's shared checkpoint folder.

A result that several later steps read is written once as Parquet, so that a
lost executor costs one reread instead of a recomputation, and so that later
steps read only the columns they need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new shared folder and return a DataFrame that reads it."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(*columns: str) -> Column:
    """Equal for rows that are equal in ``columns``; never null."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])
