"""Test that streaming results match batch results after each micro-batch, including after restarts and failures."""

import random
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import LongType, StringType

from deedhouse.model.cleaning import clean_sales, home_sales
from deedhouse.model.star import build_star, resolve_facts
from deedhouse.plans.build import rebuild
from deedhouse.schema import REQUIRED_SCHEMA, schema_of
from deedhouse.sources.landing import scan_landing
from deedhouse.sources.literals import literal_table
from deedhouse.storage.partitioned import PartitionedTable
from deedhouse.storage.warehouse import Warehouse
from deedhouse.streaming import landing
from deedhouse.streaming.monitoring import (
    read_daily_quality,
    read_price_alerts,
    stream_daily_quality,
    stream_price_alerts,
)
from deedhouse.streaming.monthly import read_monthly_totals, stream_monthly_totals
from deedhouse.streaming.runner import read_raw_stream
from deedhouse.streaming.sales import (
    read_streamed_sales,
    stream_sales,
    stream_warehouse,
)
from deedhouse.streaming.updates import UpdateLog
from tests.compare import assert_same_rows, list_data_files
from tests.faults import stopped_at, stopped_with_folders_dropped
from tests.tables import (
    arrow_table,
    make_edge_case_tables,
    make_raw_df,
    raw_row,
    write_extract,
)


class StreamHarness:
    """Write test rows to an input directory and run streaming jobs from it to a target directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.target = str(base_dir / "target")
        self.rows = []
        self.inbox.mkdir()

    def deliver(self, *rows):
        self.rows += rows
        pq.write_table(
            arrow_table(list(rows)), self.inbox / f"{len(self.rows)}.parquet"
        )

    def run(self, job, *args, files_per_batch=None):
        stream_df = read_raw_stream(self.spark, str(self.inbox), files_per_batch)
        job(stream_df, *args, self.target).awaitTermination()

    def so_far(self):
        return make_raw_df(self.spark, *self.rows)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def deliveries():
    rows = make_edge_case_tables(seed=2)["mutation_rows"]
    return [rows[start::3] for start in range(3)]


def monthly_totals(raw_df):
    dated_df = clean_sales(raw_df).filter("year IS NOT NULL")
    return (
        dated_df.groupBy("year", "month", "code_departement")
        .agg(count("*"), F.sum("valeur_fonciere"))
        .collect()
    )


def test_update_log_size_stays_proportional_to_table_size(spark, tmp_path):
    schema = schema_of(name=LongType(), value=StringType())
    rng = random.Random(1)
    log = UpdateLog(spark, str(tmp_path), schema, ["name"])
    expected = {}
    keys = [None, *range(999)]
    stored_bytes, base_markers = [], set()
    for batch_id in range(14):
        previous_state = dict(expected)
        updates = {
            key: rng.randbytes(100).hex()
            for key in rng.sample(keys, 350 if batch_id else len(keys))
        }
        log.write(literal_table(spark, updates.items(), schema), batch_id)
        expected |= updates
        assert dict(log.current().collect()) == expected
        stored_bytes.append(
            sum((tmp_path / name).stat().st_size for name in list_data_files(tmp_path))
        )
        base_markers.update(tmp_path.glob("*/_batches-0-*"))
    assert max(stored_bytes) < 4 * stored_bytes[0] and 3 <= len(base_markers) <= 5

    [latest_marker] = tmp_path.glob(f"*/_batches-*-{batch_id}")
    latest_marker.unlink()
    assert dict(log.current().collect()) == previous_state


def test_sales_are_current_after_every_batch(spark, feed, deliveries):
    for batch_index, rows in enumerate(deliveries):
        feed.deliver(*rows)
        if batch_index == 1:
            with stopped_at(UpdateLog, "write", after=True):
                feed.run(stream_sales)
        feed.run(stream_sales)
        expected_df = clean_sales(
            feed.so_far(), valid_rows=count("*"), first_received_at=F.min("received_at")
        )
        assert_same_rows(
            read_streamed_sales(spark, feed.target).collect(), expected_df.collect()
        )
    assert (
        "RocksDBStateStoreProvider"
        in Path(feed.target, "_checkpoint/offsets/0").read_text()
    )


def test_monthly_totals_are_current_after_every_batch(spark, feed, deliveries):
    for batch_index, rows in enumerate(deliveries):
        feed.deliver(*rows)
        if batch_index:
            with stopped_at(UpdateLog, "write", after=True, call=batch_index):
                feed.run(stream_monthly_totals)
        feed.run(stream_monthly_totals)
        assert_same_rows(
            read_monthly_totals(spark, feed.target).collect(),
            monthly_totals(feed.so_far()),
        )


def test_corrected_sale_is_fully_retracted_from_original_month(spark, feed):
    outlier_row = raw_row(id_mutation="typo", valeur_fonciere=1e30)
    feed.deliver(outlier_row, raw_row(id_mutation="alone", date_mutation="2023-06-01"))
    feed.deliver(raw_row(id_mutation="small", valeur_fonciere=1234.5))
    feed.deliver(
        *[
            raw_row(id_mutation=sale_id, date_mutation="2020-01-01")
            for sale_id in ("typo", "alone")
        ]
    )
    feed.run(stream_monthly_totals, files_per_batch=1)
    totals = read_monthly_totals(spark, feed.target).collect()
    assert sorted(totals) == [(2020, 1, "06", 2, 400_000.0), (2023, 3, "06", 1, 1234.5)]


def test_corrections_log_stores_only_corrected_sales_and_is_not_read_by_other_batches(
    spark, feed
):
    feed.deliver(*[raw_row(id_mutation=sale_id) for sale_id in "ABC"])
    feed.deliver(raw_row(id_mutation="A", date_mutation="2022-01-01"))
    feed.deliver(
        raw_row(id_mutation="A", date_mutation="2021-01-01"), raw_row(id_mutation="B")
    )
    feed.run(stream_monthly_totals, files_per_batch=1)
    log_files = [
        Path(feed.target, "corrections", name)
        for name in list_data_files(Path(feed.target, "corrections"))
    ]
    assert {
        sale_id
        for path in log_files
        for sale_id in pq.read_table(path)["id_mutation"].to_pylist()
    } == {"A"}

    for path in log_files:
        path.write_text("made up for the test: not Parquet")
    feed.deliver(raw_row(id_mutation="C"), raw_row(id_mutation="D"))
    feed.run(stream_monthly_totals)
    assert_same_rows(
        read_monthly_totals(spark, feed.target).collect(), monthly_totals(feed.so_far())
    )


def test_batch_reads_only_partitions_of_previously_seen_sales(spark, feed):
    warehouse = Warehouse(spark, feed.target)
    feed.deliver(
        raw_row(id_mutation="A"), raw_row(id_mutation="B", code_departement="75")
    )
    feed.run(stream_warehouse)
    [fact_file] = [
        Path(warehouse.facts.path, name)
        for name in list_data_files(warehouse.facts.path)
        if "=06/" in name
    ]
    original_bytes = fact_file.read_bytes()

    fact_file.write_text("made up for the test: not Parquet")
    feed.deliver(raw_row(id_mutation="C"))
    feed.deliver(
        raw_row(id_mutation="D"),
        raw_row(id_mutation="B", code_departement="75", valeur_fonciere=5.0),
    )
    feed.run(stream_warehouse, files_per_batch=1)
    fact_file.write_bytes(original_bytes)

    feed.deliver(raw_row(id_mutation="E"))
    with stopped_at(PartitionedTable, "append", after=True):
        feed.run(stream_warehouse)
    feed.run(stream_warehouse)
    assert_same_rows(
        warehouse.sales().drop("region").collect(), clean_sales(feed.so_far()).collect()
    )


def test_only_previously_seen_sales_are_compared_with_stored_facts(
    spark, feed, monkeypatch
):
    compared_ids = []
    original_changes = PartitionedTable.changes

    def spy_changes(table, df, *args, **kwargs):
        compared_ids.extend(row.id_mutation for row in df.collect())
        return original_changes(table, df, *args, **kwargs)

    monkeypatch.setattr(PartitionedTable, "changes", spy_changes)
    feed.deliver(raw_row(id_mutation="A"))
    feed.run(stream_warehouse)
    feed.deliver(
        raw_row(id_mutation="A", date_mutation="2021-01-01"),
        *[raw_row(id_mutation=key) for key in "BC"],
    )
    feed.run(stream_warehouse)
    assert compared_ids == ["A"]
    assert not list(Path(feed.target).rglob("*.changelog"))
    stored_df = Warehouse(spark, feed.target).sales().drop("region")
    assert_same_rows(stored_df.collect(), clean_sales(feed.so_far()).collect())


def test_streaming_into_populated_warehouse_does_not_duplicate_facts(spark, feed):
    warehouse = rebuild(make_raw_df(spark, raw_row(code_departement="75")), feed.target)
    feed.deliver(raw_row())
    feed.run(stream_warehouse)
    assert [row.code_departement for row in warehouse.sales().collect()] == ["06"]


def test_streamed_warehouse_matches_batch_build_with_stable_surrogate_keys(
    spark, feed, deliveries
):
    warehouse = Warehouse(spark, feed.target)
    previous_members = set()
    for batch_index, rows in enumerate(deliveries):
        feed.deliver(*rows)
        if batch_index == 1:
            with stopped_with_folders_dropped():
                feed.run(stream_warehouse)
        feed.run(stream_warehouse)
        star = warehouse.star()
        members = star.dim_location.collect() + star.dim_property_type.collect()
        assert previous_members <= set(members)
        assert (
            len(members)
            == len({row[1:] for row in members})
            == len({(len(row), row[0]) for row in members})
        )
        previous_members = set(members)
        files_per_partition = Counter(
            Path(name).parent for name in list_data_files(warehouse.facts.path)
        )
        assert max(files_per_partition.values()) <= batch_index + 1

    assert_same_rows(
        resolve_facts(star).collect(),
        resolve_facts(build_star(clean_sales(feed.so_far()))).collect(),
    )
    min_date, max_date, day_count = star.dim_date.agg(
        F.min("full_date"), F.max("full_date"), count("*")
    ).first()
    assert (
        day_count == star.dim_date.distinct().count() == (max_date - min_date).days + 1
    )


def test_quality_metrics_are_grouped_by_utc_arrival_date(spark, feed, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    before_midnight, next_day = (
        datetime(2023, 9, day, hour, tzinfo=timezone.utc)
        for day, hour in ((3, 23), (4, 0))
    )
    feed.deliver(
        raw_row(received_at=next_day),
        raw_row(received_at=before_midnight, valeur_fonciere=None),
    )
    with stopped_at(UpdateLog, "write", after=True):
        feed.run(stream_daily_quality)
    feed.deliver(
        raw_row(
            received_at=before_midnight, surface_reelle_bati=0.0, date_mutation="soon"
        )
    )
    feed.run(stream_daily_quality)
    counts = sorted(read_daily_quality(spark, feed.target).collect())
    assert counts == [
        (date(2023, 9, 3), 2, 1, 1, 1, 0),
        (date(2023, 9, 4), 1, 0, 0, 0, 1),
    ]


def test_price_alerts_are_deduplicated_and_use_fixed_medians(spark, feed):
    history_df = home_sales(
        clean_sales(
            make_raw_df(spark, *[raw_row(id_mutation=sale_id) for sale_id in "ABC"])
        )
    )
    high = raw_row(id_mutation=None, valeur_fonciere=600_100.0)
    low = raw_row(valeur_fonciere=66_600.0, date_mutation=None)
    feed.deliver(
        high,
        high,
        raw_row(valeur_fonciere=600_000.0),
        raw_row(valeur_fonciere=1.0, code_commune="unseen"),
    )
    feed.run(stream_price_alerts, history_df)
    feed.deliver(high, low)
    feed.run(stream_price_alerts, history_df.limit(0))
    assert_same_rows(
        read_price_alerts(spark, feed.target).collect(),
        [
            (None, 1, "06001", "Maison", 6001, 2000.0, "high"),
            ("M1", 1, "06001", "Maison", 666, 2000.0, "low"),
        ],
    )


def test_each_landed_file_is_ingested_once(spark, tmp_path, caplog):
    landing_dir = tmp_path / "landing"
    target = tmp_path / "rows"

    def run_stream():
        landing.stream_landing(
            spark, str(landing_dir), str(target), files_per_batch=2
        ).awaitTermination()

    write_extract(landing_dir / "extract_2023_dep06.csv.gz", [raw_row(), raw_row()])
    run_stream()
    write_extract(
        landing_dir / "extract_2023_dep13.csv", [raw_row()], REQUIRED_SCHEMA.names[2:]
    )
    write_extract(landing_dir / "extract_2023_dep75.csv.gz.part", [raw_row()])
    write_extract(
        landing_dir / "extract_2024_dep2A.csv",
        [raw_row(valeur_fonciere="?")],
        REQUIRED_SCHEMA.names[::-1],
    )
    (landing_dir / "extract_2024_dep06.csv.gz").touch()
    run_stream()
    # Delete the commit marker so Spark treats the last batch as interrupted and replays it.
    commit_marker = max((target / "_checkpoint/commits").glob("[0-9]*"))
    for path in (commit_marker, commit_marker.with_name(f".{commit_marker.name}.crc")):
        path.unlink(missing_ok=True)
    write_extract(
        landing_dir / "extract_2023_dep75.csv.gz", [raw_row(date_mutation=None)]
    )
    run_stream()

    stored_df = landing.read_landed_rows(spark, str(target))
    expected_df = scan_landing(spark, str(landing_dir))
    assert_same_rows(
        stored_df.select(*expected_df.columns).collect(), expected_df.collect()
    )
    sale_date = date(2023, 3, 7)
    assert sorted(landing.summarise_landed_files(stored_df).collect()) == [
        ("extract_2023_dep06.csv.gz", 2, 2, sale_date, sale_date),
        ("extract_2023_dep75.csv.gz", 1, 1, None, None),
        ("extract_2024_dep2A.csv", 1, 0, sale_date, sale_date),
    ]
    assert "refused: extract_2023_dep13.csv" in caplog.text


def test_empty_file_populated_later_is_ingested_once(spark, tmp_path):
    extract_path = tmp_path / "landing/extract_2023_dep06.csv.gz"
    target = str(tmp_path / "rows")

    def run_stream():
        landing.stream_landing(
            spark, str(extract_path.parent), target
        ).awaitTermination()
        return landing.read_landed_rows(spark, target).count(), list_data_files(target)

    extract_path.parent.mkdir()
    extract_path.touch()
    assert run_stream() == run_stream() == (0, {})
    write_extract(extract_path, [raw_row(), raw_row()])
    row_count, data_files = run_stream()
    assert row_count == 2 and run_stream() == (2, data_files)
