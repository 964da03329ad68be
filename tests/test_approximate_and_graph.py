"""Jobs without an exact SQL statement: checked against brute force or their error bounds."""

import math
import os

import pandas as pd
import pytest

from seriesmart.plans import analysis, catalog, revisions
from tests.compare import duck
from seriesmart.reference_sql import CURRENT_VALUES, STAGED


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, got, q, tol_rank):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= tol_rank


def test_quartiles_within_rank_error(spark, source):
    got = analysis.approx_quantiles_per_series(spark, source).toPandas()
    exact = duck(source).execute(
        f"WITH {CURRENT_VALUES} SELECT series_code, year, list(value) AS vals FROM cv "
        "WHERE value IS NOT NULL AND country_code IN (SELECT country_code FROM members) GROUP BY 1, 2"
    ).df()
    merged = got.merge(exact, on=["series_code", "year"])
    assert len(merged) == len(got) == len(exact)
    for r in merged.itertuples():
        n = len(r.vals)
        assert r.economies == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(r.vals, v, q, tol), (r.series_code, r.year, q)


def test_distinct_series_within_five_percent(spark, source):
    got = analysis.approx_distinct_series_per_economy(spark, source).toPandas()
    exact = duck(source).execute(
        f"WITH {STAGED} SELECT country_code, count(DISTINCT series_code) AS n, count(DISTINCT delivery_id) AS d "
        "FROM staged WHERE series_code IS NOT NULL GROUP BY 1"
    ).df()
    merged = got.merge(exact, on="country_code")
    assert len(merged) == len(got) == len(exact)
    assert ((merged.approx_series - merged.n).abs() <= 0.05 * merged.n).all()
    assert (merged.deliveries == merged.d).all()


def test_lateness_quantiles_within_rank_error(spark, source):
    got = revisions.revision_lateness_quantiles(spark, source).toPandas()
    feed = pd.read_parquet(f"{source}/series_revisions.parquet").drop_duplicates("revision_id")
    feed["delay"] = (feed.received_at - feed.revised_at).dt.total_seconds()
    for r in got.itertuples():
        vals = feed.loc[feed.source == r.source, "delay"].tolist()
        assert r.revisions == len(vals)
        tol = 0.01 * len(vals)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert _rank_ok(vals, v, q, max(tol, 1)), (r.source, q)


def test_identity_components_match_union_find(spark, source):
    got = catalog.series_identity_components(spark, source).toPandas()
    cat = pd.read_parquet(f"{source}/series_catalog.parquet", columns=["series_code", "series_name"])
    wide = pd.read_parquet(f"{source}/series_wide.parquet", columns=["series_code", "series_name"])
    both = pd.concat([cat, wide])
    both = both[both.series_code.notna()]
    parent = {c: c for c in both.series_code.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in both[both.series_name.notna()].groupby("series_name"):
        codes = grp.series_code.unique()
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert expected[r.series_code] == (r.component_id, r.component_size)


def test_stratified_sample_counts(spark, source):
    got = catalog.stratified_review_sample(spark, source).toPandas()
    cat = pd.read_parquet(f"{source}/series_catalog.parquet", columns=["series_code", "topic"])
    sizes = cat.groupby(cat.topic.fillna("<null>")).size()
    per = got.groupby(got.topic.fillna("<null>")).size()
    assert got.series_code.is_unique
    for topic, n in sizes.items():
        assert per.get(topic, 0) == min(20, n)
    lookup = dict(zip(cat.series_code, cat.topic.fillna("<null>")))
    assert all(lookup[c] == (t if t is not None else "<null>") for c, t in zip(got.series_code, got.topic))
    other_seed = catalog.stratified_review_sample(spark, source, seed=99).toPandas()
    assert set(other_seed.series_code) != set(got.series_code)
