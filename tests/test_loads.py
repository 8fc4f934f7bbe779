"""Test the batch load jobs: which data they modify or preserve, and how they recover from interruptions."""

import csv
import gzip
import logging
from contextlib import nullcontext
from datetime import date, datetime, timezone

import pytest

from deedhouse.errors import (
    InvalidArgumentError,
    MissingColumnsError,
    SourceNotFoundError,
)
from deedhouse.model.cleaning import clean_sales
from deedhouse.model.star import resolve_facts
from deedhouse.plans.backfill import backfill
from deedhouse.plans.build import build_from_files, clean_extract, rebuild
from deedhouse.plans.compact import compact
from deedhouse.plans.ingest import ingest_pending
from deedhouse.plans.land import land_extracts
from deedhouse.plans.location_keys import extend_keys
from deedhouse.plans.merge import merge_warehouses
from deedhouse.plans.reload import reload_partitions
from deedhouse.plans.sales_table import refresh_since, store_sales, upsert_sales
from deedhouse.plans.versions import sales_as_of, store_versions
from deedhouse.quality.reconcile import reconcile
from deedhouse.schema import PUBLISHED_SCHEMA, REQUIRED_SCHEMA
from deedhouse.sources.landing import scan_landing
from deedhouse.storage import files
from deedhouse.storage.ledger import Ledger
from deedhouse.storage.partitioned import PartitionedTable
from deedhouse.storage.warehouse import Warehouse
from tests.compare import assert_same_rows, list_data_files
from tests.faults import stopped_at, stopped_with_folders_dropped
from tests.tables import make_edge_case_tables, make_raw_df, raw_row, write_extract

FAILURE_POINTS = {
    "mid_rewrite": stopped_with_folders_dropped,
    "after_new_versions": lambda: stopped_at(files, "update", after=True),
    "before_append": lambda: stopped_at(PartitionedTable, "append"),
    "after_append": lambda: stopped_at(PartitionedTable, "append", after=True),
}


def make_sale(mutation_id, sale_date="2023-03-07", code="06", **overrides):
    location = {"code_departement": code, "code_commune": f"{code}001"}
    return raw_row(
        id_mutation=mutation_id, date_mutation=sale_date, **location | overrides
    )


def collect_stored_sales(table):
    return table.read().drop("departement").collect()


def test_build_from_files_deduplicates_sales_and_overwrites_warehouse(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    path = str(tmp_path / "warehouse")
    write_extract(
        landing_dir / "extract_2023_dep06.csv.gz",
        [make_sale("A"), make_sale("B", None)],
    )
    write_extract(
        landing_dir / "extract_2023_dep75.csv",
        [make_sale("A", "2023-03-09", "75"), make_sale("C", "2023-03-08", None)],
    )
    summary = build_from_files(spark, str(landing_dir), path).collect()
    expected_counts = {
        "dim_date": 2,
        "dim_location": 2,
        "dim_property_type": 1,
        "fact_transactions": 3,
    }
    assert {row.table_name: row.row_count for row in summary} == expected_counts
    assert all(list_data_files(row.path) for row in summary)

    single_file = write_extract(
        tmp_path / "any name.csv", [make_sale("D", "2020-01-01", "13")]
    )
    assert [
        row.row_count
        for row in build_from_files(spark, str(single_file), path).collect()
    ] == [1, 1, 1, 1]
    assert [
        folder.name
        for folder in (tmp_path / "warehouse/fact_transactions").glob("year=*")
    ] == ["year=2020"]


def test_interrupted_rebuild_leaves_no_facts_with_stale_surrogate_keys(spark, tmp_path):
    warehouse = rebuild(make_raw_df(spark, make_sale("old", code="75")), str(tmp_path))
    history_df = make_raw_df(spark, make_sale("new"), make_sale("old", code="75"))
    with stopped_at(Warehouse, "_store_dimensions", after=True):
        rebuild(history_df, warehouse.path)
    assert warehouse.sales().isEmpty()
    restored_df = (
        rebuild(history_df, warehouse.path)
        .sales()
        .select("id_mutation", "code_commune")
    )
    assert sorted(restored_df.collect()) == [("new", "06001"), ("old", "75001")]


def test_missing_source_fails_before_any_write(spark, tmp_path):
    with pytest.raises(SourceNotFoundError):
        build_from_files(spark, str(tmp_path / "absent"), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_clean_extract_cleans_rows_and_validates_source(spark, tmp_path, caplog):
    write_extract(
        tmp_path / "extract_2023_dep75.csv.gz",
        [make_sale("A"), make_sale("A"), make_sale("B", valeur_fonciere="n/a")],
    )
    write_extract(tmp_path / "extract_2023_dep06.csv.gz.part", [make_sale("C")])
    write_extract(
        tmp_path / "extract_2023_dep13.csv",
        [make_sale("D")],
        REQUIRED_SCHEMA.names[:-1],
    )
    with caplog.at_level(logging.INFO, "deedhouse"):
        assert [
            row.id_mutation
            for row in clean_extract(spark, str(tmp_path), 2023, "75").collect()
        ] == ["A"]
    assert "kept 1 sales" in caplog.text
    with pytest.raises(SourceNotFoundError):
        clean_extract(spark, str(tmp_path), 2023, "06")
    with pytest.raises(MissingColumnsError, match="nombre_pieces_principales"):
        clean_extract(spark, str(tmp_path), 2023, "13")
    assert clean_extract(spark, str(tmp_path), 2023, "06", strict=False).isEmpty()


@pytest.fixture(params=["disk", "mount table", "disk that joins files"])
def landing(request, tmp_path, configure):
    """Return a path to `tmp_path` on each of three file systems: local, ViewFs, and local with concat support."""
    if request.param == "mount table":
        mount_conf = {"fs.viewfs.mounttable.test.link./landing": tmp_path.as_uri()}
        configure(mount_conf | {"fs.viewfs.impl.disable.cache": "true"})
        return "viewfs://test/landing"
    if request.param == "disk that joins files":
        configure(
            {name: str(value) for name, value in files.NO_CHECKSUM_OPTIONS.items()}
        )
    return str(tmp_path)


@pytest.mark.parametrize("rows_per_part", [1_000_000, 100])
def test_landed_extracts_round_trip(spark, tmp_path, landing, configure, rows_per_part):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    names = [" padded ", 'Bourg, dit "le Haut"', "Étang", "a\\", None]
    bulk_rows = [
        make_sale(
            f"M{i}", code="75", nom_commune=names[i % 5], valeur_fonciere=1e7 + i / 3
        )
        for i in range(2_000)
    ]
    other_rows = [make_sale("small", code="2A"), make_sale("landed", code="06")]
    other_rows += [make_sale("no year", "2012-01-01"), make_sale("no code", code="6")]
    original_bytes = write_extract(
        tmp_path / "extract_2023_dep06.csv.gz", []
    ).read_bytes()
    files.write_text(spark, f"{landing}/extract_2023_dep75.csv.gz", "")

    raw_df = make_raw_df(spark, *bulk_rows, *other_rows)
    assert land_extracts(raw_df, landing, rows_per_part).collect() == [
        ("extract_2023_dep06.csv.gz", "skipped", 1),
        ("extract_2023_dep2A.csv.gz", "written", 1),
        ("extract_2023_dep75.csv.gz", "written", 2_000),
        ("unplaced", "unplaced", 2),
    ]
    expected = [
        [row[name] for name in REQUIRED_SCHEMA.names]
        for row in [*bulk_rows, other_rows[0]]
    ]
    assert_same_rows(
        scan_landing(spark, landing).select(*REQUIRED_SCHEMA.names).collect(), expected
    )
    with gzip.open(
        tmp_path / "extract_2023_dep75.csv.gz", "rt", encoding="utf-8", newline=""
    ) as csv_file:
        header, *lines = csv.reader(csv_file)
    assert (header, len(lines)) == (PUBLISHED_SCHEMA.names, 2_000)
    assert (tmp_path / "extract_2023_dep06.csv.gz").read_bytes() == original_bytes
    assert all(path.is_file() for path in tmp_path.iterdir())


def test_landing_preserves_and_reports_multiline_rows(spark, tmp_path, caplog):
    land_extracts(
        make_raw_df(spark, make_sale("A", adresse="1 rue\ndu Bourg"), make_sale("B")),
        str(tmp_path),
    )
    assert "1 landed rows hold a line break" in caplog.text
    with gzip.open(
        tmp_path / "extract_2023_dep06.csv.gz", "rt", encoding="utf-8", newline=""
    ) as csv_file:
        assert sorted(row["adresse"] for row in csv.DictReader(csv_file)) == [
            "",
            "1 rue\ndu Bourg",
        ]


def test_landing_retry_writes_only_missing_extracts(spark, tmp_path):
    raw_df = make_raw_df(
        spark, *[make_sale(code, code=code) for code in ("06", "13", "75")]
    )
    with stopped_at(files, "publish", call=2):
        land_extracts(raw_df, str(tmp_path))
    report = land_extracts(raw_df, str(tmp_path)).collect()
    assert sorted(row.status for row in report) == ["skipped", "written", "written"]
    assert scan_landing(spark, str(tmp_path)).count() == 3


def test_ingest_loads_each_extract_exactly_once_despite_interruption(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("landing", "warehouse", "ledger")]
    warehouse = Warehouse(spark, paths[1])
    ledger = Ledger(spark, paths[2])
    write_extract(
        tmp_path / "landing/extract_2023_dep06.csv",
        [make_sale("A"), make_sale("shared", None), make_sale("shared", None)],
    )
    assert ingest_pending(spark, *paths).collect() == [(2023, "06", 3, 2, 400_000.0)]

    write_extract(
        tmp_path / "landing/extract_2024_dep06.csv.gz",
        [make_sale("B", "2024-01-01"), make_sale("shared", None)],
    )
    write_extract(tmp_path / "landing/extract_2023_dep75.csv.gz", [])
    with stopped_at(PartitionedTable, "append", after=True):
        ingest_pending(spark, *paths)
    assert ledger.loaded() == {(2023, "06")}
    compact(warehouse.facts)

    assert sorted(ingest_pending(spark, *paths).collect()) == [
        (2023, "75", 0, 0, 0.0),
        (2024, "06", 2, 2, 400_000.0),
    ]
    facts = resolve_facts(warehouse.star()).collect()
    assert sorted((fact.id_mutation, fact.code_commune) for fact in facts) == [
        (mutation_id, "06001") for mutation_id in ("A", "B", "shared", "shared")
    ]
    history = (
        ledger.entries().filter("extract_year = 2024").orderBy("entry_id").collect()
    )
    assert [entry.load_status for entry in history] == [
        "started",
        "failed",
        "started",
        "loaded",
    ]

    files_before = list_data_files(tmp_path)
    # Deliberately corrupt an already loaded extract so that any attempt to read it would fail.
    (tmp_path / "landing/extract_2024_dep06.csv.gz").write_text("not gzip")
    assert ingest_pending(spark, *paths).isEmpty()
    assert list_data_files(tmp_path) == files_before


def test_pending_extract_is_read_only_once(spark, tmp_path, monkeypatch):
    extract = write_extract(
        tmp_path / "landing/extract_2023_dep06.csv", [make_sale("A")] * 3
    )
    original_admit = Warehouse.admit
    monkeypatch.setattr(
        Warehouse,
        "admit",
        lambda *args: write_extract(extract, []) and original_admit(*args),
    )
    report_df = ingest_pending(
        spark, *[str(tmp_path / name) for name in ("landing", "warehouse", "ledger")]
    )
    assert report_df.collect() == [(2023, "06", 3, 1, 200_000.0)]


def test_ingesting_new_extract_does_not_read_existing_facts(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("landing", "warehouse", "ledger")]
    corrupt_file = (
        tmp_path / "warehouse/fact_transactions/year=2023/departement=06/part-0.parquet"
    )
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("made up for the test: not Parquet")
    write_extract(tmp_path / "landing/extract_2023_dep06.csv", [make_sale("A")])
    assert ingest_pending(spark, *paths).collect() == [(2023, "06", 1, 1, 200_000.0)]


@pytest.mark.parametrize("stop", [nullcontext, stopped_with_folders_dropped])
def test_reload_overwrites_affected_partitions_and_preserves_surrogate_keys(
    spark, tmp_path, stop
):
    initial_rows = [
        make_sale("other", code="75"),
        make_sale("withdrawn"),
        make_sale("corrected"),
    ]
    initial_rows += [make_sale("undated", None), make_sale("undated too", None)]
    warehouse = rebuild(make_raw_df(spark, *initial_rows), str(tmp_path))
    dimensions_before = [set(table.collect()) for table in warehouse.star()[:3]]
    unaffected_files = list_data_files(
        tmp_path / "fact_transactions/year=2023/departement=75"
    )
    updates_df = make_raw_df(
        spark,
        make_sale("corrected", valeur_fonciere=1.0),
        make_sale("undated", None, valeur_fonciere=2.0),
        make_sale("new", "2023-03-03", code_commune="00001", type_local="Abri"),
    )
    with stop():
        reload_partitions(updates_df, str(tmp_path))
    star = reload_partitions(updates_df, str(tmp_path)).star()

    facts_df = resolve_facts(star).select(
        "id_mutation", "full_date", "code_commune", "type_local", "valeur_fonciere"
    )
    assert sorted(facts_df.collect()) == [
        ("corrected", date(2023, 3, 7), "06001", "Maison", 1.0),
        ("new", date(2023, 3, 3), "00001", "Abri", 200_000.0),
        ("other", date(2023, 3, 7), "75001", "Maison", 200_000.0),
        ("undated", None, "06001", "Maison", 2.0),
        ("undated too", None, "06001", "Maison", 200_000.0),
    ]
    assert (
        list_data_files(tmp_path / "fact_transactions/year=2023/departement=75")
        == unaffected_files
    )
    days, locations, types = (sorted(table.collect()) for table in star[:3])
    assert all(
        before <= set(after)
        for before, after in zip(dimensions_before, (days, locations, types))
    )
    assert [day.date_sk for day in days] == list(range(20230303, 20230308))
    assert [row[:2] for row in locations] == [(1, "06001"), (2, "75001"), (3, "00001")]
    assert [row[:2] for row in types] == [(1, "Maison"), (2, "Abri")]


def test_backfill_resumes_from_incomplete_year(spark, tmp_path):
    rows = [make_sale("A", "2020-12-31", "75"), make_sale("B", "2022-01-01", "75")]
    rows += [make_sale("C", "2022-05-05"), make_sale("D", "2023-01-01", None)]
    raw_df = make_raw_df(
        spark,
        *rows,
        make_sale("B", "2023-01-01"),
        make_sale("late", "2024-01-01"),
        make_sale("undated", None),
    )
    written_years = []

    def fail_once_in_2022(_warehouse, year):
        written_years.append(year)
        if written_years.count(2022) == 1 and year == 2022:
            raise ValueError("not verified")

    with pytest.raises(ValueError, match="not verified"):
        backfill(raw_df, str(tmp_path), 2020, 2023, verify=fail_once_in_2022)
    report_df = backfill(raw_df, str(tmp_path), 2020, 2023, verify=fail_once_in_2022)
    assert written_years == [2020, 2021, 2022, 2022, 2023]
    assert sorted(report_df.collect()) == [
        (2020, 1, 1, 2e5, 1),
        (2022, 2, 2, 4e5, 1),
        (2023, 1, 0, 2e5, 1),
    ]
    star = Warehouse(spark, str(tmp_path)).star()
    assert [row.code_departement for row in sorted(star.dim_location.collect())] == [
        "75",
        "06",
        None,
    ]
    assert star.dim_date.count() == star.dim_date.distinct().count() == 732


@pytest.mark.parametrize("years", [(2013, 2020), (2020, 2100), (2022, 2021)])
def test_backfill_rejects_invalid_year_ranges(spark, tmp_path, years):
    with pytest.raises(InvalidArgumentError):
        backfill(make_raw_df(spark), str(tmp_path), *years)


def test_upsert_moves_sale_and_skips_unchanged_partitions(spark, tmp_path):
    initial_df = make_raw_df(
        spark,
        make_sale("moves"),
        make_sale("same", code="75"),
        make_sale("absent", code="75"),
    )
    table = store_sales(initial_df, str(tmp_path))
    unaffected_files = list_data_files(tmp_path / "year=2023/departement=75")
    invalid_row = make_sale("absent", valeur_fonciere=0.0)
    updates_df = make_raw_df(
        spark,
        make_sale("moves", "2024-01-01"),
        make_sale("same", code="75"),
        make_sale(None, code="13"),
        invalid_row,
    )
    merged = (
        upsert_sales(updates_df, table.path)
        .select("id_mutation", "year", "action")
        .collect()
    )
    unchanged = [("same", 2023, "unchanged"), ("absent", 2023, "unchanged")]
    assert_same_rows(
        merged, [("moves", 2024, "updated"), (None, 2023, "inserted"), *unchanged]
    )
    assert table.read_partition(2023, "06").isEmpty()
    assert list_data_files(tmp_path / "year=2023/departement=75") == unaffected_files
    assert not list((tmp_path / "_pending").iterdir())

    files_after_upsert = list_data_files(tmp_path)
    assert {row.action for row in upsert_sales(updates_df, table.path).collect()} == {
        "unchanged"
    }
    assert list_data_files(tmp_path) == files_after_upsert


def test_upsert_rewrites_only_files_containing_updated_sales(spark, tmp_path):
    table = store_sales(
        make_raw_df(spark, make_sale("A", code="7% 5"), make_sale("B", code="7% 5")),
        str(tmp_path),
    )
    [affected_file] = list_data_files(tmp_path)
    table.append(clean_sales(make_raw_df(spark, make_sale("C", code="7% 5"))))
    files_before = list_data_files(tmp_path)
    merged_df = upsert_sales(
        make_raw_df(spark, make_sale("A", code="7% 5", valeur_fonciere=5.0)), table.path
    )
    assert dict(merged_df.select("id_mutation", "valeur_fonciere").collect()) == {
        "A": 5,
        "B": 2e5,
        "C": 2e5,
    }
    assert {
        name for name, _ in files_before.items() ^ list_data_files(tmp_path).items()
    } == {affected_file}


@pytest.mark.parametrize("stop", FAILURE_POINTS.values(), ids=FAILURE_POINTS)
def test_upsert_retry_does_not_lose_or_duplicate_rows(spark, tmp_path, stop):
    unaffected_row = make_sale("bystander")
    updates = [
        make_sale("moves", "2024-01-01"),
        make_sale("new", code="13"),
        make_sale("new here"),
    ]
    table = store_sales(
        make_raw_df(spark, make_sale("moves"), unaffected_row), str(tmp_path)
    )
    with stop():
        upsert_sales(make_raw_df(spark, *updates), table.path)
    upsert_sales(make_raw_df(spark, *updates), table.path)
    assert_same_rows(
        collect_stored_sales(table),
        clean_sales(make_raw_df(spark, unaffected_row, *updates)).collect(),
    )


def test_recovered_rewrite_is_not_replayed_over_later_changes(spark, tmp_path):
    table = store_sales(make_raw_df(spark, make_sale("A")), str(tmp_path))
    table.append(clean_sales(make_raw_df(spark, make_sale("B"))))
    with stopped_with_folders_dropped():
        compact(table)
    for mutation_id in "CD":
        table.append(clean_sales(make_raw_df(spark, make_sale(mutation_id))))
    assert sorted(row.id_mutation for row in collect_stored_sales(table)) == list(
        "ABCD"
    )


def test_incremental_refresh_matches_full_refresh(spark, tmp_path):
    watermark = datetime(2025, 1, 1, tzinfo=timezone.utc)
    initial_rows = [
        make_sale("displaced"),
        make_sale("holds", code="75"),
        make_sale("copied", code="2A"),
    ]
    late_rows = [
        make_sale("displaced", "2022-01-01"),
        make_sale("holds", "2024-01-01", "75"),
    ]
    late_rows += [make_sale("copied", code="2A"), make_sale("new", None)]
    raw_df = make_raw_df(
        spark, *initial_rows, *[row | {"received_at": watermark} for row in late_rows]
    )
    table = store_sales(make_raw_df(spark, *initial_rows), str(tmp_path))
    files_before = list_data_files(tmp_path)

    report_df = refresh_since(raw_df, table.path, datetime(2025, 1, 1))
    assert_same_rows(
        report_df.collect(),
        [(2023, "06", 1, 0, 0.0), (2022, "06", 0, 1, 2e5), (None, "06", 0, 1, 2e5)],
    )
    assert_same_rows(collect_stored_sales(table), clean_sales(raw_df).collect())
    assert {
        name.split("/")[1]
        for name, _ in files_before.items() & list_data_files(tmp_path).items()
    } == {
        "departement=75",
        "departement=2A",
    }
    assert refresh_since(raw_df, table.path, watermark).isEmpty()


def test_extending_location_keys_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "keys")
    extend_keys(clean_sales(make_raw_df(spark, make_sale("A", code="75"))), path)
    files_before = list_data_files(path)
    sales_df = clean_sales(
        make_raw_df(spark, make_sale("A", code="75"), make_sale("B"), make_sale("C"))
    )
    for is_new in (True, False):
        keys_df = extend_keys(sales_df, path).select(
            "location_sk", "code_departement", "is_new", "sales"
        )
        assert sorted(keys_df.collect()) == [(1, "75", False, 1), (2, "06", is_new, 2)]
    assert files_before.items() <= list_data_files(path).items()


def test_merge_deduplicates_and_combines_warehouses_without_modifying_sources(
    spark, tmp_path
):
    first = rebuild(
        make_raw_df(
            spark, make_sale("A", code="75"), make_sale("B", type_local="Abri")
        ),
        str(tmp_path / "first"),
    )
    second = rebuild(
        make_raw_df(spark, make_sale("B", "2023-03-10", "13", code_postal=None)),
        str(tmp_path / "second"),
    )
    source_files = list_data_files(tmp_path)
    target_path = str(tmp_path / "merged")
    for merged, original in zip(
        merge_warehouses(spark, [first.path] * 2, target_path).star(), first.star()
    ):
        assert_same_rows(merged.collect(), original.collect())

    with stopped_at(Warehouse, "_store_members", after=True):
        merge_warehouses(spark, [first.path, second.path], target_path)
    merged = merge_warehouses(spark, [first.path, second.path], target_path)
    assert [row.row_count for row in merged.summary().collect()] == [4, 3, 2, 2]
    assert sorted(merged.sales().select("id_mutation", "code_commune").collect()) == [
        ("A", "75001"),
        ("B", "13001"),
    ]
    assert source_files.items() <= list_data_files(tmp_path).items()
    with pytest.raises(InvalidArgumentError):
        merge_warehouses(spark, [first.path, second.path], f"{first.path}/")


def test_reconcile_marks_partition_with_swapped_prices_as_stale(spark, tmp_path):
    def make_rows(price_a, price_b):
        return (
            make_sale("A", valeur_fonciere=price_a),
            make_sale("B", valeur_fonciere=price_b),
            make_sale("C", code=None),
        )

    rebuild(
        make_raw_df(spark, *make_rows(1.0, 2.0), make_sale("gone", code="13")),
        str(tmp_path),
    )
    files_before = list_data_files(tmp_path)
    source_df = clean_sales(
        make_raw_df(spark, *make_rows(2.0, 1.0), make_sale("new", code="75"))
    )
    report = {
        row.code_departement: row
        for row in reconcile(str(tmp_path), source_df).collect()
    }
    statuses = {code: row.status for code, row in report.items()}
    assert statuses == {
        "06": "stale",
        None: "current",
        "13": "orphaned",
        "75": "missing",
    }
    assert report["13"].source_checksum is report["75"].stored_checksum is None
    assert list_data_files(tmp_path) == files_before


def test_sales_as_of_matches_cleaned_rows_received_by_timestamp(spark, tmp_path):
    rows = make_edge_case_tables()["mutation_rows"]
    corrections = (
        store_versions(make_raw_df(spark, *rows), str(tmp_path))
        .filter("version > 1")
        .collect()
    )
    for as_of in (
        datetime(2100, 1, 1),
        corrections[0].valid_from,
        corrections[-1].valid_from,
    ):
        as_of = as_of.astimezone(timezone.utc)
        expected_df = clean_sales(
            make_raw_df(spark, *[row for row in rows if row["received_at"] <= as_of])
        )
        assert_same_rows(
            sales_as_of(spark, str(tmp_path), as_of).collect(), expected_df.collect()
        )
