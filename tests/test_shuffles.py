"""Lines and their history are shuffled no more than needed. All rows are made up."""

import contextlib
import io

import pytest

from seriesmart import spec
from seriesmart.operators import history
from seriesmart.operators import staging as ops


@pytest.fixture()
def no_small_tables(spark):
    """Spark's own choice of joins, as if no table were small."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_history_is_dealt_once_by_series(spark, no_small_tables):
    staged = spark.createDataFrame([(1, 1, "AAA", "a", "S", 1.0, None, None, None, 2.0)], spec.STAGING_SCHEMA)
    deliveries = spark.createDataFrame([], spec.DELIVERIES_SCHEMA)
    assert plan(history.value_history(staged, deliveries)).count("Exchange hashpartitioning") == 1


def test_dropping_footers_moves_no_lines(spark, no_small_tables):
    lines = spark.createDataFrame([(1, n, "a") for n in range(9)], "delivery_id bigint, line_no int, series_name string")
    for kept in (ops.drop_footer_by_label(lines), ops.drop_footer_by_position(lines)):
        assert "SortMergeJoin" not in plan(kept) and kept.count() == 4
