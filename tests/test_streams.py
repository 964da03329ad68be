"""Streams give what a batch job gives over the whole input, stopped and resumed after every file. All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.streaming import contradictions as alerts
from seriesmart.streaming.contradictions import contradictions, start_contradiction_alerts
from seriesmart.streaming.matching import ARRIVED_LINES, matched_lines, start_matching

DAY = dt.datetime(2024, 1, 1)


def finish(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def test_alerts_equal_the_batch_form(spark, scratch_dir):
    rng, rows = random.Random(3), []
    for i in range(300):
        at = DAY + dt.timedelta(days=i // 3, hours=rng.choice([0, 5]))
        rows.append((i, rng.choice([" aaa", "AAA", "BBB"]), "S.1", 2017, rng.choice([None, float("nan"), 1.0, 2.0]), at, at, rng.choice("xy"), None))
    rows += [(900, "CCC", "S", 2017, 1.0, DAY, DAY, "x", None), (901, "CCC", "S", 2017, 2.0, DAY, DAY + dt.timedelta(days=30), "y", None)]
    rows += [(902, "CCC", "S", 2017, 1.0, DAY, DAY + dt.timedelta(days=60, microseconds=1), "x", None)]
    rows.sort(key=lambda r: (r[6], r[0]))
    frame = lambda part: spark.createDataFrame(part, spec.SERIES_REVISIONS_SCHEMA)
    for n in range(3):
        part = rows[n * 101 : (n + 1) * 101]
        frame(part + part[:20]).coalesce(1).write.parquet(f"{scratch_dir}/in/{n}")
        finish(lambda: start_contradiction_alerts(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
    found, expected = spark.read.parquet(f"{scratch_dir}/out"), contradictions(frame(rows))
    text = lambda df: sorted(map(str, df.select(expected.columns).collect()))
    assert text(found) == text(expected) and len(text(found)) > 50
    assert [r[0] for r in found.filter("country_code = 'CCC'").select("revision_id").collect()] == [901]


def test_cells_that_share_a_group_keep_their_own_alerts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(alerts, "CELL_GROUPS", 2)
    rng, rows = random.Random(5), []
    for i in range(600):
        at = DAY + dt.timedelta(days=i // 10)
        rows.append((2**60 + i, rng.choice(["AAA", "BBB", "CCC"]), f"S.{rng.randrange(9)}", rng.choice([2017, 2022]), rng.choice([None, 1.0, 2.0]), at, at, rng.choice("xyz"), None))
    for n in range(2):
        spark.createDataFrame(rows[n * 300 : (n + 1) * 300], spec.SERIES_REVISIONS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/in/{n}")
        finish(lambda: start_contradiction_alerts(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
    found, expected = spark.read.parquet(f"{scratch_dir}/out"), contradictions(spark.createDataFrame(rows, spec.SERIES_REVISIONS_SCHEMA))
    text = lambda df: sorted(map(str, df.select(expected.columns).collect()))
    assert text(found) == text(expected) and len(text(found)) > 50


def test_lines_meet_their_notice_whichever_comes_first(spark, scratch_dir):
    notice = lambda i, day: (i, "a.csv", f"E{i}", DAY, DAY + dt.timedelta(days=day), None)
    line = lambda i, n, day: (i, n, "X", "X", None, "S", "..", None, " 1", None, None, DAY + dt.timedelta(days=day))
    feeds = [  # files 1 and 2 come before and after their lines, file 3 never; the last rows only move time on
        ([notice(1, 0)], [line(2, 1, 0), line(2, 1, 0), line(3, 1, 0), line(3, 1, 0)]),
        ([notice(2, 2)], [line(1, 1, 2), line(1, 2, 2), line(1, 2, 2), line(2, 1, 2)]),
        ([notice(8, 60)], [line(8, 1, 60)]),
    ]
    for n, (notices, lines) in enumerate(feeds):
        spark.createDataFrame(notices, spec.DELIVERIES_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/notices/{n}")
        spark.createDataFrame(lines, ARRIVED_LINES).coalesce(1).write.parquet(f"{scratch_dir}/lines/{n}")
        finish(lambda: start_matching(spark, f"{scratch_dir}/notices/*", f"{scratch_dir}/lines/*", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
    keys = lambda matched: sorted((r.delivery_id, r.line_no, r.country_code, r.y2017) for r in matched_lines(spark, f"{scratch_dir}/out", matched).collect())
    assert keys(True) == [(1, 1, "E1", " 1"), (1, 2, "E1", " 1"), (2, 1, "E2", " 1"), (8, 1, "E8", " 1")]
    assert keys(False) == [(3, 1, None, " 1")]
    assert matched_lines(spark, f"{scratch_dir}/out").filter(F.col("exported_at") != F.lit(DAY)).isEmpty()
