"""Learned models: held-out accuracy and sanity on small made-up inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.models import anomalies, forecast, profiles


def test_forecast_extends_trend_and_carries_single_values(spark):
    cv = spark.createDataFrame(
        [("A", "S", 2011, 10.0), ("A", "S", 2014, 16.0), ("A", "S", 2017, 22.0), ("B", "S", 2017, 5.0), ("B", "S", 2021, None)],
        "country_code STRING, series_code STRING, year INT, value DOUBLE",
    )
    got = {r["country_code"]: r for r in forecast.forecast_next_wave(cv, target_year=2020).collect()}
    assert got["A"]["method"] == "trend" and abs(got["A"]["forecast"] - 28.0) < 1e-9
    assert got["B"]["method"] == "last_value" and got["B"]["forecast"] == 5.0


def test_anomaly_flags_an_outlying_correction(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(30):
        at = t0 + dt.timedelta(days=i)
        value = 50.0 + (i % 3) * 0.5 + (40.0 if i == 20 else 0.0)
        rows.append((i, "AAA", "S.1", 2017, value, at, at + dt.timedelta(minutes=5 + i % 4), "desk", None))
    feed = spark.createDataFrame(rows, spec.SERIES_REVISIONS_SCHEMA)
    flagged = {r["revision_id"]: r["reason"] for r in anomalies.revision_anomalies(feed).collect()}
    assert 20 in flagged and flagged[20].startswith("size")


def test_imputation_beats_the_column_mean(spark):
    # made-up economies: every value is the economy's level times the series' weight
    level = {f"E{i:02d}": 10.0 + 3 * i for i in range(20)}
    hidden = {(f"E{i:02d}", f"S{i % 12}") for i in range(20)}
    rows = [(e, f"S{s}", 2017, None if (e, f"S{s}") in hidden else x * (1 + s / 10)) for e, x in level.items() for s in range(12)]
    rows += [("E00", "S0", 2021, None), ("E00", "none", 2021, None), ("new", "S1", 2017, None)]
    cv = spark.createDataFrame(rows, "country_code STRING, series_code STRING, year INT, value DOUBLE")
    economies = spark.createDataFrame([(e, e, None, None, False, 1) for e in [*level, "new"]], spec.ECONOMIES_SCHEMA)
    got = {(r.country_code, r.series_code, r.year): r for r in profiles.impute_missing(cv, economies).collect()}
    mean = sum(level.values()) / len(level)
    wrong = sum(abs(got[e, s, 2017].value - level[e] * (1 + int(s[1:]) / 10)) for e, s in hidden)
    assert wrong < 0.5 * sum(abs(mean - level[e]) * (1 + int(s[1:]) / 10) for e, s in hidden)
    assert {k: got[k].method for k in got if k[:2] not in hidden or k[2] != 2017} == {
        ("E00", "S0", 2021): "series_mean", ("new", "S1", 2017): "column_mean"
    }


def test_numbers_do_not_depend_on_row_order(spark):
    rows = spark.range(5000).select(F.concat(F.lit("c"), "id").alias("c"))
    one = profiles.numbered(rows, ["c"], "i")
    other = profiles.numbered(rows.repartition(7).orderBy(F.desc("c")), ["c"], "i")
    assert one.exceptAll(other).isEmpty()
    assert one.agg(F.min("i"), F.max("i"), F.count_distinct("i")).first()[:] == (0, 4999, 5000)
