"""Star jobs over deliveries with large ids: every observation gets its own id."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seriesmart import spec
from seriesmart.operators import upkeep
from seriesmart.plans import star
from seriesmart.sources.store import MartStore
from seriesmart.sources.tables import Tables

DAY = dt.datetime(2024, 1, 1)
IDS = (7, 2**31 + 7, 9_900_002_113)


def refresh_incrementally(spark, source, store):
    t = Tables(spark, source)
    upkeep.refresh_changed_economies(store, t.series_wide, t.deliveries)
    return upkeep.read_mart(store)["flat"]


def dim_indicator(spark, source, store):
    return star.dim_indicator(spark, source)


# What each job returns for three lines, one for each delivery.
ROWS = {
    star.check_star_integrity: 10,
    dim_indicator: 1,
    star.publish_flat_indicators: 15,
    star.build_star_schema: 15,
    star.publish_layered_catalog: 7,
    refresh_incrementally: 15,
    star.refresh_indicator_mart: 15,
    star.write_fact_partitioned_by_year: 3,
}
# Jobs that take any delivery id, also negative ones and those of long files.
ANY_IDS = (
    star.check_star_integrity,
    dim_indicator,
    star.build_star_schema,
    star.publish_flat_indicators,
    star.publish_layered_catalog,
    refresh_incrementally,
    star.refresh_indicator_mart,
    star.write_fact_partitioned_by_year,
)


def write_source(spark, folder, ids, line_no):
    files = [(i, "a.csv", f"E{n}", DAY, DAY, None) for n, i in enumerate(ids)]
    lines = [(i, line_no, "X", "X", "Account, male (%)", "S.1", "1", None, None, None, "2") for i in ids]
    spark.createDataFrame(files, spec.DELIVERIES_SCHEMA).write.parquet(f"{folder}/deliveries.parquet")
    spark.createDataFrame(lines, spec.SERIES_WIDE_SCHEMA).write.parquet(f"{folder}/series_wide.parquet")
    return folder


def check_rows(found, job):
    rows = found.collect()
    assert len(rows) == ROWS[job]
    if "violations" in found.columns:
        assert not any(r.violations for r in rows)
    if "fact_id" in found.columns:
        assert None not in {r.fact_id for r in rows} and len({r.fact_id for r in rows}) == len(rows)


@pytest.fixture()
def source(spark, scratch_dir):
    return write_source(spark, f"{scratch_dir}/in", IDS, 2)


@pytest.mark.parametrize("job", ROWS, ids=lambda job: job.__name__)
def test_job_takes_large_delivery_ids(spark, scratch_dir, source, job):
    check_rows(job(spark, source, store=MartStore(spark, f"{scratch_dir}/mart", register=False)), job)


@pytest.mark.parametrize("job", ANY_IDS, ids=lambda job: job.__name__)
def test_job_takes_any_delivery_id(spark, scratch_dir, job):
    source = write_source(spark, f"{scratch_dir}/in", (-5, 2**41, 2**63 - 1), 5000)
    check_rows(job(spark, source, store=MartStore(spark, f"{scratch_dir}/mart", register=False)), job)


def test_facts_of_other_economies_keep_their_ids(spark, scratch_dir):
    store, ids, known = MartStore(spark, f"{scratch_dir}/mart", register=False), [2**62 + i for i in range(400)], {}
    for n in (200, 400):
        source = write_source(spark, f"{scratch_dir}/in{n}", ids[-n:], 5000)
        t = Tables(spark, source)
        named = t.deliveries.withColumn("country_code", F.col("delivery_id").cast("string"))
        upkeep.refresh_changed_economies(store, t.series_wide, named)
        found = {(r.country_code, r.time_id): r.fact_id for r in upkeep.read_mart(store)["fact"].collect()}
        assert len(found) == len(set(found.values())) == 5 * n and found.items() >= known.items()
        known = found


def test_indicators_do_not_depend_on_the_delivery_ids(spark, scratch_dir):
    files = [(i, "a.csv", f"E{i}", DAY, DAY, None) for i in (-5, 2**62)]
    lines = [(i, 2, "X", "X", label, "S.1", "1", None, None, None, "2") for (i, *_), label in zip(files, ("Account, male (%)", "Saved (%)"))]
    spark.createDataFrame(files, spec.DELIVERIES_SCHEMA).write.parquet(f"{scratch_dir}/in/deliveries.parquet")
    spark.createDataFrame(lines, spec.SERIES_WIDE_SCHEMA).write.parquet(f"{scratch_dir}/in/series_wide.parquet")
    found = star.dim_indicator(spark, f"{scratch_dir}/in").collect()
    assert sorted(r.indicator_name for r in found) == ["Account, male ", "Saved "]
