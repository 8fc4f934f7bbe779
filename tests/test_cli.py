"""Test the command-line interface."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from deedhouse.cli import main
from tests.tables import arrow_table, raw_row, write_extract

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path_factory):
    """Return a helper that runs a CLI command, asserts that it succeeds and returns its output rows."""

    def run_command(*args):
        output = tmp_path_factory.mktemp("command") / "result"
        assert main(["--output", str(output), *args]) == 0
        return [tuple(row.values()) for row in pq.read_table(output).to_pylist()]

    return run_command


def test_build_reload_and_query(tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    assert (
        main(
            [
                "build",
                str(write_extract(tmp_path / "first.csv", [raw_row()])),
                warehouse,
            ]
        )
        == 0
    )
    assert f"{warehouse}/dim_location.parquet" in capsys.readouterr().out

    paris_row = raw_row(id_mutation="M2", code_departement="75", code_commune="75001")
    assert (
        main(
            [
                "reload",
                str(write_extract(tmp_path / "second.csv.gz", [paris_row])),
                warehouse,
            ]
        )
        == 0
    )
    statement = (
        "SELECT region FROM fact_transactions JOIN dim_location USING (location_sk)"
    )
    assert (
        main(["--output", str(tmp_path / "answer"), "sql", warehouse, statement]) == 0
    )
    regions = pq.read_table(tmp_path / "answer")["region"].to_pylist()
    assert set(regions) == {"Provence-Alpes-Côte d'Azur", "Île-de-France"}
    assert main(["sql", warehouse, "SELECT absent FROM dim_location"]) == 1


def test_land_check_ingest_and_analyse(run, tmp_path):
    raw, landing, warehouse, ledger = (
        str(tmp_path / name) for name in ("raw", "landing", "warehouse", "ledger")
    )
    pq.write_table(
        arrow_table([raw_row(), raw_row(id_mutation="M2", valeur_fonciere=0.0)]), raw
    )
    file_name = "extract_2023_dep06.csv.gz"

    assert run("quarantine", raw, str(tmp_path / "rejected")) == [
        ("non_positive_price", 1)
    ]
    assert run("land", raw, landing) == [(file_name, "written", 2)]
    assert run("check-headers", landing) == [(file_name, "usable", "", "", 2)]
    assert run("check-filing", landing) == [(2023, "06", 2, 0, 0, 0)]
    assert {row[2:] for row in run("check-cells", landing)} == {(2, 0, 0, None)}
    assert run("status", landing, ledger) == [(2023, "06", "pending", 2, 0, 0, None)]
    assert run("ingest", landing, warehouse, ledger) == [(2023, "06", 2, 1, 200_000.0)]
    assert run("status", landing, ledger) == [(2023, "06", "loaded", 2, 1, 0, "loaded")]
    assert {row[2] for row in run("check-warehouse", warehouse)} == {0}
    assert run("analyse", "price_by_type", warehouse) == [("Maison", 1, 200_000.0)]
    assert run("trend", warehouse, "2023") == [(2023, 3, 1, 200_000.0)]


def test_backfill_compact_upsert_and_refresh(run, tmp_path):
    initial_raw, full_raw, warehouse, sales = (
        str(tmp_path / name) for name in ("early", "all", "warehouse", "sales")
    )
    late_row = raw_row(
        id_mutation="M2", received_at=datetime(2025, 2, 1, tzinfo=timezone.utc)
    )
    pq.write_table(arrow_table([raw_row()]), initial_raw)
    pq.write_table(arrow_table([raw_row(), late_row]), full_raw)

    assert run("backfill", initial_raw, warehouse, "2023", "2023") == [
        (2023, 1, 1, 200_000.0, 1)
    ]
    assert run("compact", warehouse) == [(2023, "06", 1, 200_000.0, 1, 1)]
    assert run("upsert", initial_raw, sales) == [("inserted", 1)]
    assert run("refresh", full_raw, sales, "2025-01-01") == [
        (2023, "06", 1, 2, 400_000.0)
    ]


def test_runs_report_by_name(odd_dir, capsys):
    assert main(["report", "price_by_type", odd_dir]) == 0
    assert "Appartement" in capsys.readouterr().out


def test_watch_processes_available_files_and_exits(tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(arrow_table([raw_row()]), tmp_path / "inbox/rows.parquet")
    assert (
        main(
            [
                "watch",
                "daily-quality",
                str(tmp_path / "inbox"),
                str(tmp_path / "counts"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "counts")["source_rows"].to_pylist() == [1]


def test_user_errors_log_message_and_return_nonzero_exit_code(tmp_path, caplog):
    assert main(["sql", str(tmp_path), "SELECT 1"]) == 1
    assert main(["rebuild", str(tmp_path / "absent"), str(tmp_path)]) == 1
    assert (
        "build the warehouse first" in caplog.text
        and "no such file or folder" in caplog.text
    )
