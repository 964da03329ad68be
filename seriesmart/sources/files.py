"""Delivered export files: choose a reader from the file extension and load with a fixed schema."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart import spec


def extension_of(file_name: Column | str) -> Column:
    """Text after the last '.', lower-cased and prefixed with '.'; '' without a '.'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    last = F.substring_index(c, ".", -1)
    return F.when(c.contains("."), F.concat(F.lit("."), F.lower(last))).otherwise(F.lit(""))


def reader_format(extension: Column | str, readers: dict[str, str] = spec.READER_BY_EXTENSION) -> Column:
    """Spark reader format for an extension, NULL when unsupported."""
    c = F.col(extension) if isinstance(extension, str) else extension
    expr = None
    for ext, fmt in readers.items():
        expr = F.when(c == ext, F.lit(fmt)) if expr is None else expr.when(c == ext, F.lit(fmt))
    return expr.otherwise(F.lit(None).cast("string"))


def select_reader(deliveries: DataFrame, readers: dict[str, str] = spec.READER_BY_EXTENSION) -> DataFrame:
    """Per delivered file: its extension, the reader it selects and whether it is supported."""
    ext = extension_of("file_name")
    fmt = reader_format(ext, readers)
    return deliveries.select(
        "delivery_id",
        ext.alias("extension"),
        fmt.alias("file_format"),
        fmt.isNotNull().alias("supported"),
    )


def format_for_path(path: str, readers: dict[str, str] = spec.READER_BY_EXTENSION) -> str | None:
    """Reader format for one path name (same rule as ``extension_of``)."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    if "." not in base:
        return None
    return readers.get("." + base.rsplit(".", 1)[-1].lower())


class UnsupportedFormat(ValueError):
    pass


# Quotes are doubled and quoted text may hold line breaks, as spreadsheets write them. A cell
# without any text is NULL and "" is empty text, which Spark tells apart only if the text that
# stands for NULL is not itself empty.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\0"}


def load_file(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    file_format: str | None = None,
    enforce_header: bool = False,
) -> DataFrame:
    """Load a delivered file (or folder/glob with ``file_format`` given) with a fixed schema.

    CSV skips the header and binds columns by position (``enforce_header=True``
    rejects a header that does not match); JSON Lines and Parquet bind by name.
    Unparsable numbers become NULL. Unknown formats raise ``UnsupportedFormat``.
    """
    fmt = file_format or format_for_path(path)
    if fmt == "csv":
        return spark.read.csv(
            path, schema=schema, mode="PERMISSIVE", enforceSchema=not enforce_header, **CSV_OPTIONS
        )
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise UnsupportedFormat(f"no reader for {path!r}")


LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Let each task that lists folders take many of them. By default nearly every folder is a task of its own,
    and starting it takes far longer than the listing."""
    previous = spark.conf.get(LISTING_TASKS_CONF)
    spark.conf.set(LISTING_TASKS_CONF, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_CONF, previous)


def load_deliveries(
    spark: SparkSession, folder: str, schema: T.StructType = spec.SERIES_WIDE_SCHEMA, readers: dict[str, str] = spec.READER_BY_EXTENSION
) -> DataFrame:
    """Lines of all delivered files under ``folder``, where ``delivery_id=<id>`` subfolders hold each delivery's files.

    Every file is read by the reader of its extension, all files of one format together.
    ``UnsupportedFormat`` is raised if any file has no reader.
    """
    with folders_listed_together(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        extension = extension_of(F.substring_index("path", "/", -1))
        found = {ending: path for ending, path in files.groupBy(extension).agg(F.min("path")).collect()}
        unknown = [path for ending, path in found.items() if ending not in readers]
        if unknown:
            raise UnsupportedFormat(f"no reader for {min(unknown)!r}")
        lines = spark.createDataFrame([], schema)
        for ending in sorted(found):
            any_case = "*." + "".join(f"[{c.lower()}{c.upper()}]" for c in ending[1:])
            reader = spark.read.schema(schema).option("pathGlobFilter", any_case)
            if readers[ending] == "csv":
                reader = reader.options(**CSV_OPTIONS)
            lines = lines.unionByName(reader.format(readers[ending]).load(folder))
        return lines
