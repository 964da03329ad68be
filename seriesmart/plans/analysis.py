"""Reports over current values and long observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmart.operators import analysis as ops
from seriesmart.operators.peers import closest_peers
from seriesmart.operators.reconcile import reconcile_slices
from seriesmart.plans.revisions import current_values
from seriesmart.plans.staging import current_staging, staged_lines, store_for
from seriesmart.plans.star import parse_long_observations
from seriesmart.sources.store import MartStore
from seriesmart.sources.tables import Tables


def change_between_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each economy's series value from the 2017 to the 2022 wave."""
    return ops.change_between(current_values(spark, source_dir), 2017, 2022)


def rank_economies_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of every non-aggregate economy per series and year, highest value first."""
    return ops.rank_economies(current_values(spark, source_dir), Tables(spark, source_dir).economies)


def top5_economies_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five leading economies per series and year, ties at the boundary included."""
    return ops.rank_economies(current_values(spark, source_dir), Tables(spark, source_dir).economies, top=5)


def regional_weighted_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adult-population-weighted mean per region, series and year."""
    return ops.regional_weighted(current_values(spark, source_dir), Tables(spark, source_dir).economies)


def region_income_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean value per series and year by region and income group, by region, and overall."""
    return ops.region_income_rollup(current_values(spark, source_dir), Tables(spark, source_dir).economies)


def coverage_by_economy_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each economy's current lines with a value, per survey year."""
    return ops.coverage(current_staging(spark, source_dir))


def missing_share_by_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of missing observations per series in the current data."""
    return ops.missing_share(parse_long_observations(spark, source_dir))


def latest_available_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest year with a value, and the value, per economy and series."""
    return ops.latest_value(current_values(spark, source_dir))


def interpolate_missing_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line fill of missing values between two known survey years."""
    return ops.interpolate(current_values(spark, source_dir))


def year_over_year_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change from the previous year with a value, total and per year elapsed."""
    return ops.year_over_year(current_values(spark, source_dir))


def median_value_per_series_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median across non-aggregate economies per series and year."""
    return ops.median_per_series(current_values(spark, source_dir), Tables(spark, source_dir).economies)


def approx_quantiles_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles across non-aggregate economies per series and year."""
    return ops.quartiles_per_series(current_values(spark, source_dir), Tables(spark, source_dir).economies)


def approx_distinct_series_per_economy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct series each economy ever delivered with a value, and its delivery count."""
    return ops.distinct_series_per_economy(staged_lines(spark, source_dir))


def repivot_current_values_wide(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Write current values back in the wide layout (one column per survey year) and return it."""
    store = store or store_for(spark, source_dir)
    return store.write(ops.repivot_wide(current_values(spark, source_dir)), "mart", "current_values_wide")


def out_of_range_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current values of percentage series outside 0..100 (or NaN)."""
    return ops.out_of_range(current_values(spark, source_dir), Tables(spark, source_dir).series_catalog)


def facet_cube_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and means over all combinations of gender, income level and geography.

    The flat reporting table holds exactly the long observations with their
    attributes, so the cube runs on the long rows and needs no star build.
    """
    return ops.facet_cube(parse_long_observations(spark, source_dir))


def _label_values(spark: SparkSession, source_dir: str, store: MartStore | None) -> DataFrame:
    """Current values by label, written once because the slice reports join them to themselves."""
    store = store or store_for(spark, source_dir)
    return store.write(ops.label_values(current_staging(spark, source_dir)), "stg", "label_values")


def demographic_gaps(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Gaps between paired demographic slices of the same label."""
    return ops.demographic_gaps(_label_values(spark, source_dir, store))


def totals_outside_slices(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Percentages of a whole population that lie outside the values of its two complementary slices."""
    return ops.totals_outside_slices(_label_values(spark, source_dir, store))


def reconcile_slices_with_totals(spark: SparkSession, source_dir: str, store: MartStore | None = None) -> DataFrame:
    """Slices adjusted so that they agree with the published percentage of the whole, and totals that contradict them."""
    return reconcile_slices(_label_values(spark, source_dir, store))


def closest_peer_economies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each economy, the five others whose values are most like its own."""
    t = Tables(spark, source_dir)
    return closest_peers(current_values(spark, source_dir), t.economies, t.series_catalog)


def wave_to_wave_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of 2017 and 2022 values across non-aggregate economies per series."""
    return ops.wave_correlation(current_values(spark, source_dir), Tables(spark, source_dir).economies)


def linear_trend_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend per economy and series, with the fitted 2017 level."""
    return ops.linear_trend(current_values(spark, source_dir))


def standout_improvements_by_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic, the economies' series that no other beats in level, gain since 2017 and people covered together."""
    t = Tables(spark, source_dir)
    candidates = ops.improvement_candidates(current_values(spark, source_dir), t.series_catalog, t.economies, 2017, 2022)
    return ops.undominated(candidates, "topic", ["level", "gain", "population"])
