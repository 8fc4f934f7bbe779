"""Test data quality checks on the landing directory. The header drift and malformed values are synthetic."""

from deedhouse.quality.extracts import (
    count_parse_failures,
    check_headers,
    load_status,
    count_misfiled_rows,
)
from deedhouse.schema import REQUIRED_SCHEMA
from deedhouse.sources.landing import Extract, scan_landing
from deedhouse.storage.ledger import FAILED, LOADED, STARTED, Ledger
from tests.tables import raw_row, write_extract


def test_parse_failures_are_counted_with_example_value(spark, tmp_path):
    rows = [
        raw_row(valeur_fonciere=text)
        for text in ("1", "2e3", None, "98000,00", " ", "NaN")
    ]
    write_extract(tmp_path / "extract_2023_dep06.csv", rows)
    report = {
        row.column_name: row[2:]
        for row in count_parse_failures(spark, str(tmp_path)).collect()
    }
    assert report.pop("valeur_fonciere") == (2, 1, 3, " ")
    assert list(report.values()) == [(6, 0, 0, None)] * 4


def test_headers_are_checked_against_required_columns(spark, tmp_path):
    assert check_headers(spark, str(tmp_path)).collect() == []
    write_extract(
        tmp_path / "extract_2023_dep06.csv.gz",
        [raw_row()] * 3,
        ["note", *REQUIRED_SCHEMA.names[::-1]],
    )
    write_extract(
        tmp_path / "extract_2023_dep13.csv",
        [raw_row()],
        ["id", *REQUIRED_SCHEMA.names[2:]],
    )
    write_extract(tmp_path / "extract_2023_dep31.csv.gz.part", [raw_row()])
    (tmp_path / "extract_2023_dep35.csv.gz").write_text("plain text")
    (tmp_path / "extract_2023_dep75.csv.gz").touch()
    assert sorted(check_headers(spark, str(tmp_path)).collect()) == [
        ("extract_2023_dep06.csv.gz", "usable", "", "note", 3),
        ("extract_2023_dep13.csv", "refused", "date_mutation,id_mutation", "id", 1),
        (
            "extract_2023_dep35.csv.gz",
            "refused",
            ",".join(sorted(REQUIRED_SCHEMA.names)),
            "<not gzip>",
            0,
        ),
        ("extract_2023_dep75.csv.gz", "empty", None, None, 0),
    ]


def test_load_status_covers_every_extract_in_landing_or_ledger(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for suffix in ("dep06.csv", "dep13.csv", "dep13.csv.gz"):
        write_extract(landing_dir / f"extract_2023_{suffix}", [raw_row()])
    write_extract(
        landing_dir / "extract_2023_dep31.csv", [raw_row()], REQUIRED_SCHEMA.names[1:]
    )
    ledger.record([Extract(2023, "06")], LOADED)
    ledger.record([Extract(2023, "06"), Extract(2023, "13")], FAILED)
    ledger.record([Extract(2023, "75")], STARTED)
    assert sorted(
        load_status(check_headers(spark, str(landing_dir)), ledger.entries()).collect()
    ) == [
        (2023, "06", "loaded", 1, 1, 1, "failed"),
        (2023, "13", "pending", 2, 0, 1, "failed"),
        (2023, "31", "blocked", 0, 0, 0, None),
        (2023, "75", "missing", 0, 0, 0, "started"),
    ]


def test_rows_from_other_years_and_departements_are_counted_as_misfiled(
    spark, tmp_path
):
    misfiled_rows = [
        raw_row(date_mutation="2012-03-07"),
        raw_row(code_departement="6"),
        raw_row(code_departement="6"),
    ]
    missing_key_rows = [
        raw_row(date_mutation="soon", code_departement="75"),
        raw_row(code_departement=None),
    ]
    write_extract(
        tmp_path / "extract_2023_dep06.csv",
        [raw_row(), *misfiled_rows, *missing_key_rows],
    )
    assert count_misfiled_rows(scan_landing(spark, str(tmp_path))).collect() == [
        (2023, "06", 6, 2, 3, 2)
    ]
