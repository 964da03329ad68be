"""Slices adjusted to published totals, against plain proportional fitting."""

import numpy as np
import pytest

from seriesmart.operators.reconcile import TOLERANCE, reconcile_slices

UNIT = " (% age 15+)"
VALUES = "country_code string, series_name string, year int, value double"


def fitted(a, b, total, share):
    """Scale the table of slice by answer until rows add up to the shares and columns to the total."""
    table = np.array([[share * a, share * (100 - a)], [(1 - share) * b, (1 - share) * (100 - b)]]) / 100
    for _ in range(20_000):
        table *= np.array([total, 100 - total]) / 100 / table.sum(axis=0)
        table *= (np.array([share, 1 - share]) / table.sum(axis=1))[:, None]
    return 100 * table[:, 0] / table.sum(axis=1)


def lines(name, total, a, b, markers=(", female", ", male"), unit=UNIT):
    return [("A", f"{name}{marker}{unit}", 2017, value) for marker, value in zip(("", *markers), (total, a, b))]


def test_adjusted_slices_equal_proportional_fitting(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(40):
        a, b = rng.uniform(2, 98, 2).tolist()
        total = a + (b - a) * rng.uniform(0.3, 0.7)
        rows += lines(f"S{i}", total, a, b)
    rows += lines("Rich", 50.0, 70.0, 30.0, (", income, richest 60%", ", income, poorest 40%"))
    found = reconcile_slices(spark.createDataFrame(rows, VALUES)).collect()
    assert len(found) == 41 and all(r.contradiction is None for r in found)
    shares = {r.facet: r.share_a for r in found}
    own = [(r.value_a, r.value_b, r.total_value) for r in found if r.facet == "gender"]
    a, b, total = np.array(own).T
    assert shares["income"] == 0.6 and shares["gender"] == pytest.approx(((total - b) @ (a - b)) / ((a - b) @ (a - b)))
    for r in found:
        assert abs(r.share_a * r.adjusted_a + (1 - r.share_a) * r.adjusted_b - r.total_value) <= TOLERANCE
        assert np.allclose([r.adjusted_a, r.adjusted_b], fitted(r.value_a, r.value_b, r.total_value, r.share_a), atol=1e-3)


def test_contradicting_totals_are_reported_and_leave_slices_alone(spark):
    rows = [
        *lines("even", 30.0, 20.0, 40.0),
        *lines("outside", 50.0, 40.0, 45.0),
        *lines("fixed", 20.0, 0.0, 100.0, (", urban", ", rural")),
        *lines("wrong", 50.0, 140.0, 45.0),
        *lines("none", 0.0, 0.0, 0.0),
        *lines("all", 100.0, 100.0, 100.0),
        *lines("people", 1.0, 2.0, 3.0, unit=" (number)"),
        *lines("alone", 1.0, 2.0, 3.0)[1:],
        *lines("cities", 50.0, 50.0, 0.0, (", urban", ", rural")),
    ]
    found = {r.total_label.removesuffix(UNIT): r for r in reconcile_slices(spark.createDataFrame(rows, VALUES)).collect()}
    reasons = {name: r.contradiction for name, r in found.items()}
    assert reasons == {
        "even": None, "outside": "outside_slices", "fixed": "fixed_slice", "wrong": "out_of_range", "none": None, "all": None, "cities": None,
    }
    assert found["cities"].adjusted_b == 0  # only the other slice can move
    assert all((r.adjusted_a, r.adjusted_b) == (r.value_a, r.value_b) for r in found.values() if r.contradiction)
    assert reconcile_slices(spark.createDataFrame([], VALUES)).count() == 0
