"""Test the query plans and skew handling that keep jobs fast on large, skewed data."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from deedhouse.analyses import overview
from deedhouse.catalogue import REPORTS
from deedhouse.definitions import load_sql_definition
from deedhouse.model.cleaning import clean_sales
from deedhouse.model.queries import read_sales
from deedhouse.operators.joins import join_summary
from deedhouse.plans.queries import build_history_warehouse
from deedhouse.sources.tables import read_history
from tests.compare import assert_matches_sql, assert_same_rows, executed_plan

SINGLE_PASS_QUERIES = [
    "clean_transactions",
    "dim_date",
    "price_m2_by_region",
    "top_communes_median",
    "top_communes_mean",
    "price_by_type",
    "monthly_trend",
    "weekend_effect",
    "star_join_count",
    "top_communes_per_departement",
    "yearly_price_change",
    "rolling_year_median",
    "repeat_sales",
    "hedonic_price_model",
]
SELF_JOIN_QUERIES = [
    "dim_location",
    "sale_price_percentile",
    "recent_comparables",
    "repair_missing_geography",
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES + SELF_JOIN_QUERIES)
def test_raw_rows_are_scanned_once_and_stay_in_the_jvm(spark, sample_dir, name):
    plan = executed_plan(REPORTS[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert name in SELF_JOIN_QUERIES or "Join" not in plan


def test_scan_prunes_columns_and_pushes_down_price_filter(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(REPORTS["dim_date"](spark, sample_dir))
    assert (
        "GreaterThan(valeur_fonciere,0.0)"
        in re.search(r"PushedFilters: \[.*?\]", plan)[0]
    )
    assert set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    ) == {
        *("id_mutation", "numero_disposition", "date_mutation"),
        *("valeur_fonciere", "type_local", "surface_reelle_bati"),
    }


@pytest.mark.parametrize(
    "columns", [["id_mutation"], ["month"], ["code_commune", "year"], ["prix_m2"]]
)
def test_column_pruning_returns_the_same_sales(spark, odd_dir, columns):
    pruned_df = clean_sales(read_history(spark, odd_dir), columns)
    assert_same_rows(
        pruned_df.collect(),
        read_sales(spark, odd_dir, "received_at").select(*columns).collect(),
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, odd_dir):
    _, pre_shuffle_plan = executed_plan(read_sales(spark, odd_dir)).split(
        "Exchange hashpartitioning"
    )
    assert "partial_min" in pre_shuffle_plan


def test_small_dimensions_are_broadcast_without_shuffling_facts(spark, sample_dir):
    plan = executed_plan(REPORTS["fact_transactions"](spark, sample_dir))
    facts_plan = plan.split("BroadcastQueryStage")[0]
    assert facts_plan.count("BroadcastHashJoin") == 2 and "Exchange" not in facts_plan


def test_warehouse_analysis_reads_only_required_dimensions(spark, odd_dir):
    plan = executed_plan(
        overview.price_by_type(build_history_warehouse(spark, odd_dir).sales())
    )
    assert (plan.count("FileScan"), plan.count("BroadcastHashJoin")) == (2, 1)


@pytest.mark.parametrize(
    "name", ["star_join", "price_outliers", "sale_price_percentile", "linked_transfers"]
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_dir, configure, name):
    configure(NO_BROADCAST_CONF)
    result_df = REPORTS[name](spark, odd_dir)
    assert_matches_sql(result_df, load_sql_definition(name), odd_dir)
    assert "Broadcast" not in executed_plan(result_df)


def test_conflicts_are_counted_without_expanding_rows(spark, odd_dir):
    plan = executed_plan(REPORTS["duplicate_key_conflicts"](spark, odd_dir))
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_skew_join_is_optimized_in_caller_provided_session(spark):
    session = spark.newSession()
    for name, value in (NO_BROADCAST_CONF | SCALED_DOWN_CONF).items():
        session.conf.set(name, value)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    df = session.range(0, 300_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    totals_df = (
        join_summary(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(expr("sum(id + count)"))
    )
    assert "skew=true" in executed_plan(totals_df)


def test_join_summary_splits_hot_key_across_tasks(spark, configure):
    configure(NO_BROADCAST_CONF | SCALED_DOWN_CONF)
    df = spark.range(0, 300_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"]).filter(
        "id + count > 0"
    )
    rows_per_task = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 300_000 and max(rows_per_task) < 30_000
