"""Footer trims, cell typing and the current-delivery choice on small hand-built files."""

import datetime as dt

from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.functions.cells import parse_number
from seriesmart.operators import staging as ops
from seriesmart.sources.files import select_reader

WIDE = ", ".join(f.simpleString().replace(":", " ") for f in spec.SERIES_WIDE_SCHEMA.fields)


def lines(spark, delivery_id, labels, copies=None):
    rows = []
    for i, label in enumerate(labels, start=2):
        for _ in range((copies or {}).get(i, 1)):
            rows.append((delivery_id, i, "X", "AAA", label, None, "1", None, None, None, None))
    return spark.createDataFrame(rows, spec.SERIES_WIDE_SCHEMA)


def kept_labels(df):
    return sorted((r["series_name"] or "<null>") for r in df.collect())


def test_label_trim_drops_smallest_labels_wherever_they_stand(spark):
    df = lines(spark, 1, ["g", "f", "e", "d", "c", "b", "a"])
    assert kept_labels(ops.drop_footer_by_label(df)) == ["f", "g"]


def test_label_trim_nulls_first(spark):
    df = lines(spark, 1, [None, None, "a", "b", "c", "d"])
    assert kept_labels(ops.drop_footer_by_label(df)) == ["d"]


def test_label_trim_keeps_small_files(spark):
    df = lines(spark, 1, ["a", "b", "c", "d", "e"])
    assert kept_labels(ops.drop_footer_by_label(df)) == ["a", "b", "c", "d", "e"]


def test_copies_count_once_for_staging_trim(spark):
    # six distinct lines, the first repeated three times: only the sixth stays
    df = lines(spark, 1, ["a", "b", "c", "d", "e", "f"], copies={2: 3})
    assert kept_labels(ops.drop_footer_by_label(df).distinct()) == ["f"]


def test_bag_trim_counts_copies_as_rows(spark):
    # seven rows from three lines: a x3, b x2, c x2 -> the five smallest rows go
    df = lines(spark, 1, ["a", "b", "c"], copies={2: 3, 3: 2, 4: 2})
    assert kept_labels(ops.trim_footer_by_label_bag(df)) == ["c", "c"]


def test_bag_trim_seven_identical_rows(spark):
    df = lines(spark, 1, ["a"], copies={2: 7})
    assert kept_labels(ops.trim_footer_by_label_bag(df)) == ["a", "a"]


def test_position_trim(spark):
    df = lines(spark, 1, list("abcdefg"))
    got = sorted(r["line_no"] for r in ops.drop_footer_by_position(df).collect())
    assert got == [2, 3]


def test_cell_typing(spark):
    cells = ["12.5", " 7 ", "-3", "1e3", "..", "", None, "n/a", "NaN", "2017 [YR2017]", "+4.25", ".5"]
    df = spark.createDataFrame([(c,) for c in cells], "c STRING")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    assert got == [12.5, 7.0, -3.0, 1000.0, None, None, None, None, None, None, 4.25, None]


def test_reader_choice(spark):
    names = ["x.CSV", "x.xlsx", "x.csv.gz", "x.json", "x.parquet", "noext", "a.b.Parquet"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "delivery_id BIGINT, file_name STRING")
    got = {r["delivery_id"]: (r["extension"], r["file_format"], r["supported"]) for r in select_reader(df).collect()}
    assert got[0] == (".csv", "csv", True)
    assert got[1] == (".xlsx", None, False)
    assert got[2] == (".gz", None, False)
    assert got[5] == ("", None, False)
    assert got[6] == (".parquet", "parquet", True)


def test_current_delivery_ignores_arrival_order(spark):
    t = dt.datetime
    rows = [
        (1, "a.csv", "AAA", t(2024, 1, 1), t(2024, 3, 1), None),  # newest export, arrived last
        (2, "b.csv", "AAA", t(2023, 1, 1), t(2024, 1, 2), None),
        (3, "c.xlsx", "AAA", t(2025, 1, 1), t(2025, 1, 2), None),  # unsupported
        (4, "d.csv", "BBB", t(2024, 1, 1), t(2024, 1, 1), None),
        (5, "e.csv", "BBB", t(2024, 1, 1), t(2024, 1, 1), None),  # tie: larger id wins
    ]
    deliveries = spark.createDataFrame(rows, spec.DELIVERIES_SCHEMA)
    got = {r["country_code"]: r["delivery_id"] for r in ops.current_deliveries(deliveries).collect()}
    assert got == {"AAA": 1, "BBB": 5}


def test_merge_keeps_newest_export_across_batches(spark, scratch_dir):
    from seriesmart.plans.staging import merge_current_staging
    from seriesmart.sources.store import MartStore

    t = dt.datetime
    store = MartStore(spark, scratch_dir + "/mart", register=False)

    def batch(rows, wide_rows):
        deliveries = spark.createDataFrame(rows, spec.DELIVERIES_SCHEMA)
        wide = spark.createDataFrame(wide_rows, spec.SERIES_WIDE_SCHEMA)
        return ops.stage_lines(wide, deliveries, footer_lines=0), ops.current_deliveries(deliveries)

    def line(d, n, label, value):
        return (d, n, "X", "AAA", label, "S." + label, value, None, None, None, None)

    newer = batch([(2, "b.csv", "AAA", t(2024, 6, 1), t(2024, 6, 2), None)], [line(2, 2, "new", "2")])
    older = batch([(1, "a.csv", "AAA", t(2024, 1, 1), t(2024, 7, 1), None)], [line(1, 2, "old", "1")])
    empty = batch([(3, "c.csv", "AAA", t(2025, 1, 1), t(2025, 1, 2), None)], [line(3, 2, "none", "..")])

    def labels(df):
        return sorted(r["series_name"] for r in df.collect())

    assert labels(merge_current_staging(store, *newer)) == ["new"]
    assert labels(merge_current_staging(store, *older)) == ["new"]  # late, older export changes nothing
    assert labels(merge_current_staging(store, *older)) == ["new"]  # replay changes nothing
    assert labels(merge_current_staging(store, *empty)) == []  # newest export stages no line


def test_star_refuses_label_less_lines_before_writing_its_tables(spark, scratch_dir, data_root):
    import os

    import pytest

    from seriesmart.operators.star import StarValidationError
    from seriesmart.plans import star
    from seriesmart.sources.store import MartStore

    store = MartStore(spark, scratch_dir + "/mart", register=False)
    with pytest.raises(StarValidationError):
        star.build_star_schema(spark, os.path.join(data_root, "odd"), store)
    assert not store.exists("fact", "indicator_observations")


def test_catalog_tables_show_the_newest_version(spark, data_root):
    import os

    from seriesmart.plans import staging, star

    source = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in star.publish_layered_catalog(spark, source).collect()}
    current = staging.current_staging(spark, source)
    table = spark.table("stg.indicator_lines")
    assert counts["indicator_lines"] == table.count() and len(counts) == 7
    assert table.exceptAll(current).count() == 0 and current.exceptAll(table).count() == 0
