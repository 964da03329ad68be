"""Versions of written tables: held results, corrected lines, failed writes and parallel jobs."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from seriesmart import spec
from seriesmart.operators import staging as ops
from seriesmart.plans import staging, star
from seriesmart.sources.store import MartStore


def merge(spark, store, value, export=dt.datetime(2024, 1, 1), delivery=1, country="AAA"):
    deliveries = spark.createDataFrame([(delivery, "a.csv", country, export, export, None)], spec.DELIVERIES_SCHEMA)
    wide = spark.createDataFrame([(delivery, 2, "X", country, "label", "S.1", value, None, None, None, None)], spec.SERIES_WIDE_SCHEMA)
    staged = ops.stage_lines(wide, deliveries, footer_lines=0)
    return staging.merge_current_staging(store, staged, ops.current_deliveries(deliveries))


def values(df):
    return sorted((r.country_code, r.y2011) for r in df.collect())


def test_corrected_lines_replace_old_ones_and_held_results_stay(spark, scratch_dir):
    store = MartStore(spark, scratch_dir, register=False)
    first = merge(spark, store, "1")
    assert values(merge(spark, store, "2")) == [("AAA", 2.0)]
    assert values(first) == [("AAA", 1.0)]
    assert values(merge(spark, store, "3", country="BBB", delivery=2)) == [("AAA", 2.0), ("BBB", 3.0)]


def test_a_merge_that_fails_midway_changes_nothing(spark, scratch_dir, monkeypatch):
    store = MartStore(spark, scratch_dir, register=False)
    merge(spark, store, "1")
    add = MartStore.add_version

    def broken(self, df, layer, name, version):
        if name == staging.CURRENT_DELIVERY[1]:
            raise OSError("disk full")
        add(self, df, layer, name, version)

    monkeypatch.setattr(MartStore, "add_version", broken)
    with pytest.raises(OSError):
        merge(spark, store, "2")
    monkeypatch.undo()
    assert values(staging.read_current_staging(store)) == [("AAA", 1.0)]
    assert values(merge(spark, store, "2")) == [("AAA", 2.0)]


def test_parallel_jobs_do_not_disturb_each_other(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    jobs = [star.build_star_schema, star.refresh_indicator_mart, star.check_star_integrity, star.publish_layered_catalog]
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda job: job(spark, source), jobs))
    counts = [r.count() for r in results]
    assert counts[0] == counts[1] > 0 and counts[3] == 7
    assert {r.violations for r in results[2].collect()} == {0}
