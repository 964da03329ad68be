"""Locations the jobs write to, taken from the caller's Spark session.

Nothing here creates or stops a session. Output folders live under a shared
root: ``spark.seriesmart.martDir`` when set, else the session's
``spark.sql.warehouse.dir``. Lineage is cut in the folder named by
``spark.checkpoint.dir``; a default under the warehouse is set only when the
session has none.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

MART_DIR_CONF = "spark.seriesmart.martDir"


def _strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(MART_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/seriesmart"
    return root.rstrip("/")


def mart_root(spark: SparkSession, source_dir: str) -> str:
    """Folder of the mart built from one source folder (one mart per source)."""
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source_dir.rstrip("/"))) or "source"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{name}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set under the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
