"""Test that analyses and SQL queries on a stored warehouse match the results computed from raw data."""

from functools import partial

import pytest

from deedhouse.analyses.overview import monthly_trend
from deedhouse.catalogue import ANALYSES, REPORTS
from deedhouse.definitions import load_sql_definition
from deedhouse.plans.queries import build_history_warehouse
from tests.compare import assert_matches_sql, assert_same_rows

ANALYSIS_QUERIES = {
    "price_m2_by_region": """
        SELECT region, round(avg(prix_m2)) AS avg_eur_m2
        FROM dim_location JOIN fact_transactions USING (location_sk) GROUP BY ALL
    """,
    "top_communes_mean": """
        SELECT nom_commune, round(avg(prix_m2)) AS avg_eur_m2
        FROM dim_location JOIN fact_transactions USING (location_sk)
        GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
    """,
    "top_communes_median": """
        SELECT nom_commune, median(prix_m2) AS median_eur_m2, count(*) AS sales
        FROM dim_location JOIN fact_transactions USING (location_sk) WHERE prix_m2 BETWEEN 100 AND 50000
        GROUP BY ALL HAVING sales >= 3 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
    """,
    "price_by_type": """
        SELECT type_local, count(*) AS sales, round(avg(valeur_fonciere)) AS avg_price_eur
        FROM dim_property_type JOIN fact_transactions USING (property_type_sk) WHERE is_residential GROUP BY ALL
    """,
    "monthly_trend": """
        SELECT dim_date.year, month, count(*) AS sales, sum(valeur_fonciere) AS total_eur
        FROM dim_date JOIN fact_transactions USING (date_sk) WHERE dim_date.year = 2023 GROUP BY ALL
    """,
    "weekend_effect": """
        SELECT type_local, is_weekend, round(avg(prix_m2)) AS avg_eur_m2, count(*) AS sales
        FROM dim_date JOIN fact_transactions USING (date_sk) JOIN dim_property_type USING (property_type_sk)
        WHERE is_residential GROUP BY ALL
    """,
    "star_join_count": """
        SELECT (SELECT count(*) FROM fact_transactions) AS facts, count(*) AS resolved
        FROM dim_date JOIN fact_transactions USING (date_sk)
        JOIN dim_location USING (location_sk) JOIN dim_property_type USING (property_type_sk)
    """,
}


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir):
    return build_history_warehouse(spark, odd_dir)


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_warehouse_query_and_analysis_match_sql_definition(warehouse, odd_dir, name):
    analysis = (ANALYSES | {"monthly_trend": partial(monthly_trend, year=2023)})[name]
    for result_df in (
        warehouse.sql(ANALYSIS_QUERIES[name]),
        analysis(warehouse.sales()),
    ):
        assert_matches_sql(result_df, load_sql_definition(name), odd_dir)


@pytest.mark.parametrize("name", sorted(ANALYSES.keys() - ANALYSIS_QUERIES.keys()))
def test_warehouse_analysis_matches_report_on_raw_data(spark, warehouse, odd_dir, name):
    assert_same_rows(
        ANALYSES[name](warehouse.sales()).collect(),
        REPORTS[name](spark, odd_dir).collect(),
    )
