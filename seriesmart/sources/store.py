"""Layered table store: Parquet folders under one root, registered in the Spark catalog.

Nothing is ever overwritten. Each write of ``<layer>.<name>`` goes to a new version folder
``<root>/<layer>/<name>/<version>``; the newest version that was written completely is the
current one. Results that still read an older version stay valid, parallel jobs do not disturb
each other, and a job that fails midway leaves the version before it in place. The catalog
table ``<layer>.<name>`` is pointed at the new version in one step.

Old versions are kept; removing those that no reader needs any more is left to the operator
of the store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class MartStore:
    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register_in_catalog = register

    @staticmethod
    def new_version() -> str:
        """A version name that sorts after all earlier ones."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def path(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{layer}/{name}/{version}"

    def versions(self, layer: str, name: str) -> list[str]:
        """Completely written versions, oldest first."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{name}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, f"{n}/_SUCCESS")))

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """The current version."""
        return self.spark.read.parquet(self.path(layer, name, self.versions(layer, name)[-1]))

    def read_versions(self, layer: str, name: str, versions: list[str], schema: T.StructType) -> DataFrame:
        """The rows of several versions together."""
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path(layer, name, v) for v in versions])

    def add_version(self, df: DataFrame, layer: str, name: str, version: str) -> None:
        df.write.parquet(self.path(layer, name, version))

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table with ``df`` and return a DataFrame that reads what was written."""
        path = self.path(layer, name, self.new_version())
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(path)
        if self.register_in_catalog and not partition_by:
            self.register(layer, name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def register(self, layer: str, name: str, path: str) -> None:
        """Point the catalog table at ``path``. Partitioned tables are read by path only."""
        spark, table, location = self.spark, f"`{layer}`.`{name}`", path.replace("'", "\\'")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
        kind = spark.catalog.getTable(f"{layer}.{name}").tableType
        if kind.upper() != "EXTERNAL":
            raise ValueError(f"{layer}.{name} exists as a {kind} table; not replacing it")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{layer}.{name}")
