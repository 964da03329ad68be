"""Every job with a reference SQL statement returns the same bag of rows as DuckDB on the same tables."""

import os

import pytest

from seriesmart.plans import analysis, catalog, export, revisions, staging, star
from seriesmart.operators.star import StarValidationError
from seriesmart.reference_sql import reference_queries
from seriesmart.sources.store import MartStore
from tests.compare import assert_same_bag, duck

JOBS = {
    "select_delivery_reader": staging.select_delivery_reader,
    "trim_footer_by_position": staging.trim_footer_by_position,
    "trim_footer_by_label": staging.trim_footer_by_label,
    "stage_deliveries": staging.stage_deliveries,
    "upsert_current_staging": staging.upsert_current_staging,
    "delivery_load_report": staging.delivery_load_report,
    "quarantine_bad_lines": staging.quarantine_bad_lines,
    "split_series_labels": star.split_series_labels,
    "classify_label_facets": star.classify_label_facets,
    "normalized_indicator_names": star.normalized_indicator_names,
    "parse_long_observations": star.parse_long_observations,
    "dim_time": star.dim_time,
    "dim_indicator": star.dim_indicator,
    "dim_response_type": star.dim_response_type,
    "dim_demographics": star.dim_demographics,
    "build_star_schema": star.build_star_schema,
    "publish_flat_indicators": star.publish_flat_indicators,
    "refresh_indicator_mart": star.refresh_indicator_mart,
    "write_fact_partitioned_by_year": star.write_fact_partitioned_by_year,
    "check_star_integrity": star.check_star_integrity,
    "publish_layered_catalog": star.publish_layered_catalog,
    "export_mart_to_database": export.export_mart_to_database,
    "dedupe_revision_feed": revisions.dedupe_revision_feed,
    "latest_revision_per_cell": revisions.latest_revision_per_cell,
    "values_as_of": revisions.values_as_of,
    "most_revised_cells": revisions.most_revised_cells,
    "orphan_revision_report": revisions.orphan_revision_report,
    "merge_revisions_into_current_values": revisions.merge_revisions_into_current_values,
    "closest_peer_economies": analysis.closest_peer_economies,
    "change_between_waves": analysis.change_between_waves,
    "rank_economies_per_series": analysis.rank_economies_per_series,
    "top5_economies_per_series": analysis.top5_economies_per_series,
    "regional_weighted_averages": analysis.regional_weighted_averages,
    "region_income_rollup": analysis.region_income_rollup,
    "coverage_by_economy_year": analysis.coverage_by_economy_year,
    "missing_share_by_series": analysis.missing_share_by_series,
    "latest_available_value": analysis.latest_available_value,
    "interpolate_missing_years": analysis.interpolate_missing_years,
    "year_over_year_change": analysis.year_over_year_change,
    "median_value_per_series_year": analysis.median_value_per_series_year,
    "repivot_current_values_wide": analysis.repivot_current_values_wide,
    "out_of_range_values": analysis.out_of_range_values,
    "facet_cube_counts": analysis.facet_cube_counts,
    "demographic_gaps": analysis.demographic_gaps,
    "wave_to_wave_correlation": analysis.wave_to_wave_correlation,
    "linear_trend_per_series": analysis.linear_trend_per_series,
    "resolve_economy_names": catalog.resolve_economy_names,
    "label_variants_report": catalog.label_variants_report,
    "orphan_series_report": catalog.orphan_series_report,
    "series_per_keyword": catalog.series_per_keyword,
    "delivery_freshness_by_economy": catalog.delivery_freshness_by_economy,
    "scd2_series_history": catalog.scd2_series_history,
    "delivery_diff_report": catalog.delivery_diff_report,
    "standout_improvements_by_topic": analysis.standout_improvements_by_topic,
    "correction_audit_trail": revisions.correction_audit_trail,
    "corrections_undone_by_exports": revisions.corrections_undone_by_exports,
    "correction_bursts": revisions.correction_bursts,
    "recover_missing_series_codes": catalog.recover_missing_series_codes,
    "sender_feedback_report": catalog.sender_feedback_report,
    "search_series_catalog": catalog.search_series_catalog,
}

SOURCES = ("sf0.01", "odd")

# Jobs that refuse current lines without a label (their indicator would be NULL).
NEEDS_LABELS = {
    "dim_indicator",
    "build_star_schema",
    "publish_flat_indicators",
    "refresh_indicator_mart",
    "write_fact_partitioned_by_year",
    "check_star_integrity",
    "publish_layered_catalog",
    "export_mart_to_database",
}


def test_every_reference_statement_has_a_job():
    assert set(reference_queries()) == set(JOBS)


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_root, source, name):
    source_dir = os.path.join(data_root, source)
    if not os.path.isdir(source_dir):
        source_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), source)
    sql = reference_queries()[name]
    con = duck(source_dir)
    null_labels = con.execute(
        f"SELECT count(*) FROM ({reference_queries()['upsert_current_staging']}) WHERE series_name IS NULL"
    ).fetchall()[0][0]
    if name in NEEDS_LABELS and null_labels:
        with pytest.raises(StarValidationError):
            JOBS[name](spark, source_dir).collect()
        return
    result = JOBS[name](spark, source_dir)
    expected = con.execute(f"SELECT {', '.join(result.columns)} FROM ({sql})").fetchall()
    assert_same_bag(result.collect(), expected, name)
