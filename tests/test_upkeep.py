"""A mart and a history that are kept up to date equal ones built afresh, whatever changed in the input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.operators import history, upkeep
from seriesmart.operators import staging as ops
from seriesmart.operators.star import StarValidationError
from seriesmart.plans import catalog, staging, star
from seriesmart.sources.store import MartStore
from seriesmart.sources.tables import Tables


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(a.columns)).isEmpty()


@pytest.fixture()
def changing(spark, data_root):
    """Lines, and the deliveries before and after: files came, one was deleted, and one economy's newest export was dated back."""
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    current = [r.delivery_id for r in ops.current_deliveries(t.deliveries).orderBy("country_code").limit(2).collect()]
    early = t.deliveries.filter(F.col("received_at") < F.lit(dt.datetime(2024, 9, 1)).cast("timestamp"))
    back = F.when(F.col("delivery_id") == current[1], F.lit(dt.datetime(2001, 1, 1)).cast("timestamp")).otherwise(F.col("exported_at"))
    corrected = t.deliveries.filter(F.col("delivery_id") != current[0]).withColumn("exported_at", back)
    return t.series_wide, [early, t.deliveries, corrected, corrected]


def test_mart_follows_every_change(spark, scratch_dir, changing):
    wide, states = changing
    store = MartStore(spark, scratch_dir, register=False)
    reports = []
    for deliveries in states:
        reports.append(upkeep.refresh_changed_economies(store, wide, deliveries).collect())
        mart = upkeep.read_mart(store)
        staged = ops.stage_current_lines(wide, deliveries, ops.current_deliveries(deliveries))
        labels = star.ops.label_dictionary(staged)
        assert same(mart["staging"], staged) and same(mart["fact"], star.ops.fact_observations(staged))
        assert same(mart["indicator"], star.ops.dim_indicator(labels)) and same(mart["demographics"], star.ops.dim_demographics(labels))
        assert mart["flat"].count() == mart["fact"].count() and mart["flat"].filter("indicator_name is null").isEmpty()
    assert all(reports[:3]) and not reports[3] and len(reports[2]) <= 2


def test_history_follows_every_change(spark, scratch_dir, changing):
    wide, states = changing
    store, before = MartStore(spark, scratch_dir, register=False), None
    for deliveries in states:
        feed = upkeep.merge_history(store, wide, deliveries)
        stored = upkeep.history_tables(store).rows(upkeep.VERSIONS)
        fresh = history.value_history(ops.stage_lines(wide, deliveries), deliveries)
        assert same(stored, fresh)
        if before is not None:
            assert same(feed, upkeep.version_changes(before, fresh))
        before = stored
    assert feed.isEmpty()


def test_a_null_label_leaves_the_mart_as_it_was(spark, scratch_dir):
    day = dt.datetime(2024, 1, 1)
    files = lambda *ids: spark.createDataFrame([(i, "a.csv", f"E{i}", day, day, None) for i in ids], spec.DELIVERIES_SCHEMA)
    rows = [(i, n, "X", "X", label, "S.1", "1", None, None, None, None) for i, label in ((1, "a b (%)"), (2, None)) for n in range(2, 5)]
    wide, store = spark.createDataFrame(rows, spec.SERIES_WIDE_SCHEMA), MartStore(spark, scratch_dir, register=False)
    upkeep.refresh_changed_economies(store, wide, files(1))
    with pytest.raises(StarValidationError):
        upkeep.refresh_changed_economies(store, wide, files(1, 2))
    assert {r.country_code for r in upkeep.read_mart(store)["flat"].collect()} == {"E1"}


def test_current_staging_forgets_deleted_economies(spark, scratch_dir, data_root):
    store, source = MartStore(spark, scratch_dir + "/mart", register=False), os.path.join(data_root, "sf0.001")
    staging.upsert_current_staging(spark, source, store)
    smaller, t = scratch_dir + "/less", Tables(spark, source)
    code = ops.current_deliveries(t.deliveries).first().country_code
    t.deliveries.filter(F.col("country_code") != code).write.parquet(f"{smaller}/deliveries.parquet")
    t.series_wide.write.parquet(f"{smaller}/series_wide.parquet")
    assert same(staging.upsert_current_staging(spark, smaller, store), staging.current_staging(spark, smaller))


def test_values_in_force_equal_a_nested_loop(spark):
    moments = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i) for i in range(400)]
    versions = [("a", t, i, float(i)) for i, t in enumerate(moments) if i % 3] + [("b", moments[3], 7, None), ("b", moments[3], 8, 2.0)]
    asked = [(n, key, moments[i]) for n, (key, i) in enumerate((k, i) for k in "abc" for i in range(0, 400, 5))]
    table = spark.createDataFrame(versions, "cell string, valid_from timestamp, delivery_id bigint, value double")
    found = upkeep.values_in_force(spark.createDataFrame(asked, "n int, cell string, at timestamp"), "at", table, ("cell",), width_days=10).collect()
    expected = {n: max(((t, i) for c, t, i, _ in versions if c == key and t <= at), default=(None, None))[1] for n, key, at in asked}
    assert {r.n: r.in_force and r.in_force.delivery_id for r in found} == expected


def test_summaries_answer_any_year(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    found = {(r.country_code, r.month): r for r in catalog.series_delivered_per_rolling_year(spark, source).collect()}
    lines = staging.staged_lines(spark, source).filter("series_code is not null").select("delivery_id", "country_code", "series_code").distinct()
    rows = lines.join(Tables(spark, source).deliveries.select("delivery_id", F.trunc("exported_at", "month").alias("month")), "delivery_id").toPandas()
    assert set(found) == set(zip(rows.country_code, rows.month, strict=True))
    for (code, month), r in found.items():
        since = month.replace(year=month.year - 1)
        own = rows[(rows.country_code == code) & (rows.month <= month) & (rows.month > since)]
        assert r.deliveries == own.delivery_id.nunique() and abs(r.approx_series / own.series_code.nunique() - 1) < 0.05


def test_keyword_sets_equal_plain_counts(spark):
    from itertools import combinations

    from seriesmart.operators.catalog import frequent_keywords

    lists = [["a", "b", "c"], ["b", "a", "a", None], ["c", "b", "a"], ["B", "a"], None, [], ["c", "d"], ["é", "d", "c"]]
    found = frequent_keywords(spark.createDataFrame([(x,) for x in lists], "keywords array<string>"), 0.25).collect()
    words = sorted({w for x in lists for w in x or [] if w})
    held = {s: sum(set(s) <= set(x or []) for x in lists) for n in (2, 3) for s in combinations(words, n)}
    assert {tuple(r.keywords): (r.support, r.share) for r in found} == {s: (n, n / 8) for s, n in held.items() if n >= 2}
