"""Delivered-file readers: CSV, JSON Lines and Parquet round trips with a fixed schema."""

import os

import pytest
from pyspark.sql import types as T

from seriesmart import spec
from seriesmart.operators.staging import sort_by_label
from seriesmart.plans.staging import ingest_files
from seriesmart.sources.files import UnsupportedFormat, format_for_path, load_deliveries, load_file
from seriesmart.sources.store import MartStore

SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("y2017", T.DoubleType()),
        T.StructField("y2022", T.DoubleType()),
    ]
)

ROWS = [
    ("Freedonia", "Account (% age 15+)", 30.5, 56.25),
    ("Freedonia", "Account, female (% age 15+)", 30.0, None),
    ("Freedonia", None, None, None),
    (None, "Emergency funds: savings, rural (% age 15+)", 12.0, 18.0),
]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_round_trip(spark, scratch_dir, fmt):
    path = os.path.join(scratch_dir, f"export.{fmt.upper() if fmt == 'csv' else fmt}")
    df = spark.createDataFrame(ROWS, SCHEMA)
    writer = df.coalesce(1).write
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    back = load_file(spark, path, SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_binds_by_position_and_nulls_bad_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.csv")
    with open(path, "w") as f:
        f.write("Country Name,Series Name,2017,2022\n")
        f.write("Freedonia,Account (% age 15+),30.5,..\n")
    rows = load_file(spark, path, SCHEMA).collect()
    assert [tuple(r) for r in rows] == [("Freedonia", "Account (% age 15+)", 30.5, None)]


def test_unsupported_formats(spark):
    assert format_for_path("x.CSV") == "csv"
    assert format_for_path("x.csv.gz") is None
    with pytest.raises(UnsupportedFormat):
        load_file(spark, "/nowhere/x.xlsx", SCHEMA)


def test_sort_by_label_nulls_first(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 3, None), (1, 4, "a")], "delivery_id BIGINT, line_no INT, series_name STRING")
    assert [r["line_no"] for r in sort_by_label(df).collect()] == [3, 4, 2]


def test_delivered_files_of_any_format_give_the_same_rows(spark, scratch_dir):
    # made-up labels with everything that a text format could lose
    labels = ['a, "quoted" (%)', "two\nlines (%)", "trailing  ", "", "back\\slash", " leading"]
    rows = [(n, None, "XX", None, None, *[None] * 5) for n in range(1, 6)]
    rows += [(n, "", None, label, None if n % 2 else "", "1", "..", f" {n}", None, "") for n, label in enumerate(labels, 6)]
    schema = T.StructType([f for f in spec.SERIES_WIDE_SCHEMA if f.name != "delivery_id"])
    lines = spark.createDataFrame(rows, schema).coalesce(1)
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    lines.write.options(header=True, escape='"', extension="CSV", **keep).csv(f"{scratch_dir}/in/delivery_id=1")
    lines.write.json(f"{scratch_dir}/in/delivery_id=2")
    lines.write.parquet(f"{scratch_dir}/in/delivery_id=3")
    names = [(1, "x.CSV"), (2, "x.json"), (3, "x.parquet")]
    deliveries = spark.createDataFrame([(i, name, f"C{i}", None, None, None) for i, name in names], spec.DELIVERIES_SCHEMA)
    store = MartStore(spark, f"{scratch_dir}/mart", register=False)
    got = ingest_files(spark, f"{scratch_dir}/in", deliveries, store, (2017, 2022)).collect()
    for i, _ in names:
        mine = sorted(tuple(r)[1:] for r in got if r.delivery_id == i)
        assert mine == [(n, f"C{i}", label, None if n % 2 else "", float(n), None) for n, label in enumerate(labels, 6)]

    os.makedirs(f"{scratch_dir}/in/delivery_id=4")
    with open(f"{scratch_dir}/in/delivery_id=4/x.xlsx", "w") as f:
        f.write("not read")
    with pytest.raises(UnsupportedFormat):
        ingest_files(spark, f"{scratch_dir}/in", deliveries, store)


def test_many_delivery_folders_are_listed_by_few_tasks(spark, scratch_dir):
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(most + 40):
        os.makedirs(f"{scratch_dir}/in/delivery_id={i}")
        with open(f"{scratch_dir}/in/delivery_id={i}/a.JSON", "w") as f:
            f.write('{"line_no": 2, "series_name": "Account"}')
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        lines = load_deliveries(spark, f"{scratch_dir}/in")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 1 < max(s.numTasks for s in stages if s) <= most
    assert sorted(r.delivery_id for r in lines.collect()) == list(range(most + 40))
