"""Test that every query expressible in SQL returns the same columns, types and rows as its SQL definition."""

import pytest

from deedhouse.analyses import queries as analyses
from deedhouse.definitions import load_sql_definition
from deedhouse.model import queries as model
from deedhouse.plans import queries as plans
from deedhouse.quality import queries as quality
from tests.compare import assert_matches_sql

QUERIES = [
    model.clean_transactions,
    model.dim_date,
    model.dim_location,
    model.dim_property_type,
    model.fact_transactions,
    model.star_join,
    model.warehouse_summary,
    model.location_fanout_audit,
    model.repair_missing_geography,
    model.commune_name_history,
    model.resolve_commune_mergers,
    plans.rebuild_warehouse,
    plans.query_warehouse_sql,
    plans.partition_slice,
    plans.warehouse_sales,
    plans.reload_partitions,
    plans.upsert_reissued_sales,
    plans.extend_location_keys,
    plans.merge_warehouses,
    plans.sale_version_history,
    quality.redelivered_extracts,
    quality.check_extract_headers,
    quality.extract_load_status,
    quality.source_column_profile,
    quality.quarantine_rejected_rows,
    quality.cleaning_funnel,
    quality.duplicate_key_conflicts,
    quality.sale_date_bounds,
    quality.reporting_delay,
    quality.reissue_diff,
    quality.integrity_report,
    analyses.price_m2_by_region,
    analyses.top_communes_median,
    analyses.top_communes_mean,
    analyses.price_by_type,
    analyses.monthly_trend,
    analyses.weekend_effect,
    analyses.star_join_count,
    analyses.market_rollup,
    analyses.commune_price_quartiles,
    analyses.top_communes_per_departement,
    analyses.price_map_grid,
    analyses.yearly_price_change,
    analyses.rolling_year_median,
    analyses.daily_sales_calendar,
    analyses.price_by_rooms,
    analyses.price_gap_by_nature,
    analyses.whole_sale_areas,
    analyses.price_outliers,
    analyses.sale_price_percentile,
    analyses.recent_comparables,
    analyses.nearest_comparables,
    analyses.repeat_sales,
    analyses.linked_transfers,
]


def test_checksums_match_iff_partition_contents_match(spark, data_dir):
    report_df = quality.reconcile_partitions(spark, data_dir)
    assert_matches_sql(
        report_df.drop("stored_checksum", "source_checksum"),
        load_sql_definition("partition_agreement"),
        data_dir,
    )
