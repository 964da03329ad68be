"""Reports with expected rows written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.operators import analysis, catalog, history, revisions
from seriesmart.plans.revisions import release_change_report
from seriesmart.sources.store import MartStore
from seriesmart.streaming.revision_counts import daily_counts

DAY = dt.timedelta(days=1)
NOON = dt.datetime(2025, 1, 1, 12)


def test_stale_economies(spark):
    moment = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    edge = moment - 365 * DAY
    rows = [("AAA", 1, edge), ("BBB", 2, edge - DAY / 2), ("CCC", 3, moment)]
    current = spark.createDataFrame(rows, "country_code string, delivery_id bigint, exported_at timestamp")
    assert [(r.country_code, r.age_days) for r in history.stale_economies(current, moment, 365).collect()] == [("BBB", 365.5)]


def test_overrides_by_source(spark):
    rows = [
        (1, "AAA", "S", 2017, 1.0, NOON, NOON, "a", None),
        (2, "aaa", "S", 2017, 1.0, NOON + 2 * DAY, NOON, "b", None),
        (3, "AAA", "S", 2017, None, NOON + 3 * DAY, NOON, "a", None),
        (4, "AAA", "S", 2021, 5.0, NOON, NOON, "c", None),
    ]
    got = revisions.overrides_by_source(spark.createDataFrame(rows, spec.SERIES_REVISIONS_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("a", 2, 1, 0.5, 2.0), ("b", 1, 1, 1.0, 1.0), ("c", 1, 0, 0.0, None)]


def test_grammar_violations(spark):
    labels = {
        "fine": "Account, female, young (% age 15+)",
        "unit": "Account, female",
        "two": "Account (new) (% age 15+)",
        "tight": "Account(% age 15+)",
        "after": "Account (% age 15+) x",
        "case": "Account, Female (% age 15+)",
        "blank": "Account,\u00a0income,poorest 40% (%)",
    }
    rows = [(code, name, None, None, None, None, None, NOON) for code, name in labels.items()]
    got = {(r.series_code, r.rule) for r in catalog.grammar_violations(spark.createDataFrame(rows, spec.SERIES_CATALOG_SCHEMA)).collect()}
    assert got == {
        ("unit", "no_unit"),
        ("two", "two_brackets"),
        ("tight", "no_space_before_bracket"),
        ("after", "text_after_bracket"),
        ("case", "marker_case"),
        ("blank", "marker_space"),
    }


def test_counts_use_utc_days_in_any_session(spark):
    marked = spark.sql("SELECT timestamp'2025-01-02T01:00:00Z' AS revised_at, 'a' AS source, false AS late")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert daily_counts(marked).first().day == dt.date(2025, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_value_changes(spark):
    schema = "country_code string, series_code string, year int, value double, origin string"
    nan = float("nan")
    old = [("A", "same", 2017, 1.0, "delivery"), ("A", "nan", 2017, nan, "delivery"), ("A", "gone", 2017, 2.0, "delivery"),
           ("A", "moved", 2017, 3.0, "delivery"), ("A", "new", 2017, None, "delivery")]
    new = [("A", "same", 2017, 1.0, "revision"), ("A", "nan", 2017, nan, "delivery"), ("A", "gone", 2017, None, "revision"),
           ("A", "moved", 2017, 3.5, "delivery"), ("A", "new", 2017, 4.0, "delivery"), ("A", "empty", 2017, None, "delivery")]
    got = revisions.value_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert sorted((r.series_code, r.change, r.old_value, r.new_value) for r in got) == [
        ("gone", "withdrawn", 2.0, None), ("moved", "changed", 3.0, 3.5), ("new", "added", None, 4.0)
    ]


def test_totals_outside_slices(spark):
    unit = " (% age 15+)"
    lines = [
        (1, 1, "A", "Account" + unit, None, 50.0, 20.0),
        (1, 2, "A", "Account, female" + unit, None, 40.0, 20.0),
        (1, 3, "A", "Account, male" + unit, None, 45.0, 30.0),
        (1, 4, "A", "Adults (number)", None, 9.0, 9.0),
        (1, 5, "A", "Adults, female (number)", None, 1.0, 1.0),
        (1, 6, "A", "Adults, male (number)", None, 2.0, 2.0),
        (1, 7, "A", "Account" + unit, None, None, None),  # a later line without a value does not win
    ]
    staged = spark.createDataFrame(lines, "delivery_id bigint, line_no int, country_code string, series_name string, series_code string, y2017 double, y2022 double")
    values = analysis.label_values(staged, (2017, 2022), ("y2017", "y2022"))
    got = analysis.totals_outside_slices(values).collect()
    assert [tuple(r) for r in got] == [
        ("A", 2017, "gender", "Account, female" + unit, "Account" + unit, 40.0, 45.0, 50.0, 5.0)
    ]


def test_release_report_counts_only_what_had_arrived(spark, scratch_dir):
    at = lambda month: dt.datetime(2025, month, 1)
    files = [(1, "a.csv", "AAA", at(1), at(1), None), (2, "b.json", "AAA", at(3), at(3), None), (3, "c.csv", "AAA", at(4), at(9), None)]
    lines = [(d, n, None, None, f"L{n} (%)" if n > 5 else None, f"S{n}" if n > 5 else None, None, None, v, None, None)
             for d, value in ((1, "1"), (2, "2"), (3, "3")) for n, v in [*((k, None) for k in range(1, 6)), (6, value), (7, "7")]]
    fixes = [(1, "aaa", "S7", 2017, None, at(5), at(5), "desk", None), (2, "AAA", "S9", 2021, 9.0, at(5), at(8), "desk", None)]
    for name, rows in (("deliveries", files), ("series_wide", lines), ("series_revisions", fixes)):
        spark.createDataFrame(rows, spec.TABLE_SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    utc = lambda month: dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc)
    got = release_change_report(spark, scratch_dir, utc(2), utc(7), MartStore(spark, f"{scratch_dir}/mart", register=False))
    assert sorted(map(tuple, got.collect())) == [("AAA", "S6", 2017, "changed", 1.0, 2.0), ("AAA", "S7", 2017, "withdrawn", 7.0, None)]


def test_a_wave_without_variance_has_no_correlation(spark):
    waves = {"flat": [(5.0, 1.0), (5.0, 2.0), (5.0, 4.0)], "rising": [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "two": [(1.0, 2.0), (2.0, 1.0)]}
    cells = [(f"E{n}", code, year, value) for code, pairs in waves.items() for n, pair in enumerate(pairs) for year, value in zip((2017, 2022), pair)]
    values = spark.createDataFrame(cells, "country_code string, series_code string, year int, value double")
    economies = spark.createDataFrame([(f"E{n}", False) for n in range(3)], "country_code string, is_aggregate boolean")
    found = {r.series_code: (r.pairs, r.r and round(r.r, 12)) for r in analysis.wave_correlation(values, economies).collect()}
    assert found == {"flat": (3, None), "rising": (3, 1.0)}


def test_a_burst_of_very_many_cells(spark):
    # made-up feed: one source corrects 80,000 cells twice each, without a pause
    n = F.col("id")
    at = F.timestamp_seconds(1_700_000_000 + n * 50)
    feed = spark.range(160_000).select(
        n.alias("revision_id"), F.lit("AAA").alias("country_code"), F.format_string("S.%d", n % 80_000).alias("series_code"),
        F.lit(2017).alias("year"), at.alias("revised_at"), F.lit("desk").alias("source"),
    )
    assert [(r.revisions, r.cells) for r in revisions.bursts(feed, 24).collect()] == [(160_000, 80_000)]
