"""Test partitioned tables, warehouse storage and scratch space."""

import hashlib
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deedhouse.analyses import overview
from deedhouse.cli import main
from deedhouse.errors import EmptyWarehouseError, UnfinishedRewriteError
from deedhouse.model.cleaning import clean_sales
from deedhouse.plans.build import rebuild
from deedhouse.plans.compact import compact
from deedhouse.quality.integrity import count_warehouse_violations
from deedhouse.schema import FACTS_SCHEMA, SALES_SCHEMA
from deedhouse.storage import files
from deedhouse.storage.partitioned import PartitionedTable
from deedhouse.storage.scratch import scratch_root, staged
from deedhouse.storage.warehouse import DIMENSION_SCHEMAS, Warehouse
from tests.compare import assert_same_rows, list_data_files
from tests.faults import stopped_with_folders_dropped
from tests.tables import make_raw_df, raw_row

CODES = ["06", "6", "2A", "75", "", "a/b", None]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    rows = [
        raw_row(
            id_mutation=f"{code} {day}",
            code_departement=code,
            code_commune=f"{code}001",
            date_mutation=day,
        )
        for code in CODES
        for day in ("2023-03-07", "2024-03-07", None)
    ]
    return rebuild(make_raw_df(spark, *rows), str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture
def warehouse(spark, built, tmp_path):
    """Return a per-test copy of the warehouse that is safe to modify or corrupt."""
    return Warehouse(spark, shutil.copytree(built.path, tmp_path / "copy"))


def corrupt_other_partitions(warehouse, keep_prefix):
    for name in list_data_files(warehouse.facts.path):
        if not name.startswith(keep_prefix):
            Path(warehouse.facts.path, name).write_text(
                "made up for the test: not Parquet"
            )


def make_sales_df(spark, code, ids):
    return clean_sales(
        make_raw_df(
            spark,
            *[raw_row(id_mutation=f"{code}-{i}", code_departement=code) for i in ids],
        )
    )


def test_layout_is_one_zstd_file_per_dimension_and_partition(built):
    data_files = [Path(name) for name in list_data_files(built.path)]
    partitions = [
        f"fact_transactions/year={year}/departement={code}"
        for year in (2023, 2024, NULL_PARTITION)
        for code in (
            "06",
            "6",
            "2A",
            "75",
            f"sha256-{hashlib.sha256().hexdigest()}",
            "a%2Fb",
            NULL_PARTITION,
        )
    ]
    dimensions = [
        "dim_date.parquet",
        "dim_location.parquet",
        "dim_property_type.parquet",
    ]
    assert sorted(str(path.parent) for path in data_files) == sorted(
        dimensions + partitions
    )
    for path in data_files:
        file = pq.ParquetFile(built.path / path)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
        assert (
            path.parts[0] != "fact_transactions"
            or "code_departement" in file.schema.names
        )


def test_departement_codes_round_trip_unchanged(built):
    view_df = built.sql("SELECT * FROM fact_transactions")
    assert view_df.columns == [*FACTS_SCHEMA.names, "departement"]
    for facts_df in (view_df, built.star().fact_transactions):
        assert Counter(
            fact.code_departement for fact in facts_df.collect()
        ) == dict.fromkeys(CODES, 3)
    assert all(fact.departement == fact.code_departement for fact in view_df.collect())
    for code in CODES:
        facts_df = built.partition(2024, code).select("id_mutation", "departement")
        assert facts_df.collect() == [(f"{code} 2024-03-07", code)]
    assert built.partition(2019, "75").isEmpty()


def test_single_partition_read_prunes_other_partitions(warehouse):
    corrupt_other_partitions(warehouse, "year=2023/departement=06/")
    assert [fact.departement for fact in warehouse.partition(2023, "06").collect()] == [
        "06"
    ]
    for column in ("code_departement", "departement"):
        facts_df = warehouse.sql(
            f"SELECT * FROM fact_transactions WHERE year = 2023 AND {column} = '06'"
        )
        assert len(facts_df.collect()) == 1


def test_monthly_trend_reads_only_the_requested_year(warehouse):
    corrupt_other_partitions(warehouse, "year=2024/")
    assert overview.monthly_trend(warehouse.sales(), 2024).collect() == [
        (2024, 3, 7, 1_400_000.0)
    ]


def test_views_are_registered_only_for_existing_tables(spark, built, tmp_path):
    assert built.register_views() == 4
    new_warehouse = Warehouse(spark, str(tmp_path))
    assert new_warehouse.register_views() == 0
    with pytest.raises(EmptyWarehouseError, match="build the warehouse first"):
        new_warehouse.sql("SELECT 1")
    shutil.copytree(built.table_path("dim_date"), new_warehouse.table_path("dim_date"))
    assert new_warehouse.register_views() == 1
    assert not spark.catalog.tableExists("fact_transactions")


def test_integrity_checks_detect_invalid_facts(warehouse):
    fact_df = warehouse.star().fact_transactions.filter("id_mutation = '75 2023-03-07'")
    invalid_overrides = [
        {
            "location_sk": fact_df.location_sk + 99,
            "valeur_fonciere": -fact_df.valeur_fonciere,
        },
        {
            "date_sk": fact_df.date_sk - 1,
            "surface_reelle_bati": fact_df.surface_reelle_bati * 0,
        },
    ]
    for overrides in invalid_overrides:
        warehouse.facts.append(fact_df.withColumns(overrides))
    report = count_warehouse_violations(warehouse.star()).collect()
    assert {row.check_name: row.violations for row in report if row.violations} == {
        "bad_price": 1,
        "residential_without_area": 1,
        "repeated_key": 2,
        "orphan_key": 2,
        "null_date_sk": 7,
    }
    assert overview.resolved_fact_count(warehouse.sales()).collect() == [(23, 14)]


def test_append_does_not_commit_task_output_from_killed_write(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SALES_SCHEMA)
    table.append(make_sales_df(spark, "75", [1]))
    shutil.copytree(
        tmp_path / "year=2023",
        tmp_path / "_temporary/0/task_202301010000_0001_m_000000/year=2023",
    )
    for stale_file in (tmp_path / "_temporary").rglob("*.parquet"):
        shutil.copy(stale_file, stale_file.with_name("part-of-the-killed-job.parquet"))
    table.append(make_sales_df(spark, "75", [2]))
    assert sorted(sale.id_mutation for sale in table.read().collect()) == [
        "75-1",
        "75-2",
    ]


def test_compaction_minimizes_file_count_and_skips_compact_partitions(spark, tmp_path):
    uncompacted_table = PartitionedTable(spark, str(tmp_path), SALES_SCHEMA)
    uncompacted_table.append(
        make_sales_df(spark, "75", range(7)).union(make_sales_df(spark, "06", range(4)))
    )
    uncompacted_table.append(
        make_sales_df(spark, "75", range(7, 9)).union(
            make_sales_df(spark, "13", range(11))
        )
    )
    for ids in (range(9, 12), range(12, 13)):
        uncompacted_table.append(make_sales_df(spark, "75", ids))
    rows = uncompacted_table.read().collect()
    skipped_files = list_data_files(tmp_path / "year=2023/departement=06")

    table = PartitionedTable(spark, str(tmp_path), SALES_SCHEMA, max_rows_per_file=5)
    report_df = compact(table).select(
        "code_departement", "row_count", "files_before", "files_after"
    )
    assert sorted(report_df.collect()) == [
        ("06", 4, 1, 1),
        ("13", 11, 1, 3),
        ("75", 13, 4, 3),
    ]
    assert_same_rows(table.read().collect(), rows)
    assert list_data_files(tmp_path / "year=2023/departement=06") == skipped_files
    compacted_files = list_data_files(tmp_path)
    assert (
        max(pq.read_metadata(tmp_path / name).num_rows for name in compacted_files) == 5
    )

    compact(table)
    assert list_data_files(tmp_path) == compacted_files


def test_compaction_keeps_each_code_in_a_separate_partition(spark, tmp_path):
    codes = [
        "75",
        "75 ",
        " ",
        "",
        None,
        NULL_PARTITION,
        "a/b=%",
        "{x}, [y]*",
        "..",
        "é" * 300,
        "\n",
    ]
    table = PartitionedTable(spark, str(tmp_path), SALES_SCHEMA, max_rows_per_file=5)
    for ids in (range(2), range(2, 4), range(4, 7)):
        rows = [
            raw_row(id_mutation=f"{code}-{i}", code_departement=code)
            for code in codes
            for i in ids
        ]
        table.append(clean_sales(make_raw_df(spark, *rows)))
    report_df = compact(table).select(
        "code_departement", "row_count", "files_before", "files_after"
    )
    assert_same_rows(report_df.collect(), [(code, 7, 3, 2) for code in codes])
    assert Counter(
        Counter(Path(name).parent for name in list_data_files(tmp_path)).values()
    ) == {2: len(codes)}
    assert {row.departement for row in table.read_partition(2023, "75 ").collect()} == {
        "75 "
    }


def test_each_dimension_is_one_file_regardless_of_max_records_per_file(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    rows = [
        raw_row(
            id_mutation=str(day), date_mutation=f"2023-03-{day}", nom_commune=str(day)
        )
        for day in range(1, 20)
    ]
    warehouse = rebuild(make_raw_df(spark, *rows), str(tmp_path))
    assert [
        len(list_data_files(warehouse.table_path(name))) for name in DIMENSION_SCHEMAS
    ] == [1, 1, 1]


def test_reads_fail_after_interrupted_rewrite_until_recovery(warehouse):
    warehouse.facts.append(warehouse.partition(2023, "75"))
    with stopped_with_folders_dropped():
        compact(warehouse.facts)
    for read in (
        warehouse.sales,
        warehouse.register_views,
        lambda: warehouse.partition(2023, "75"),
    ):
        with pytest.raises(UnfinishedRewriteError):
            read()
    assert main(["recover", warehouse.path]) == 0
    assert warehouse.sales().count() == 22


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"})
    sales_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "string(id) AS id_mutation",
        "2023 AS year",
        "if(id < 50, '06', '75') AS code_departement",
    )
    table = PartitionedTable(spark, str(tmp_path), SALES_SCHEMA)
    table.overwrite(sales_df)
    assert len(list_data_files(tmp_path / "year=2023/departement=75")) > 2
    assert table.read().count() == 60_000


def test_partition_is_one_file_with_aqe_disabled(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    PartitionedTable(spark, str(tmp_path), SALES_SCHEMA).overwrite(
        make_sales_df(spark, "75", range(50))
    )
    assert len(list_data_files(tmp_path)) == 1


def test_staged_data_is_written_to_scratch_root_and_deleted_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        paths = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert all(scratch_root(spark).removeprefix("file:") in path for path in paths)
    assert not any(files.exists(spark, path) for path in paths)


def test_publish_does_not_overwrite_non_empty_file(spark, tmp_path):
    for name in ("new", "landed"):
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        files.publish(spark, str(tmp_path / "new"), str(tmp_path / "landed"))
    assert (tmp_path / "landed").read_text() == "landed"
