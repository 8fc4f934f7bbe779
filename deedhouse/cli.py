"""Command-line interface with one subcommand per job. Paths may be on any file system Spark supports."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from deedhouse.analyses.overview import monthly_trend
from deedhouse.catalogue import ANALYSES, REPORTS
from deedhouse.errors import DeedhouseError
from deedhouse.model.cleaning import clean_sales, home_sales
from deedhouse.plans import (
    backfill,
    build,
    compact,
    ingest,
    land,
    merge,
    reload,
    sales_table,
    versions,
)
from deedhouse.quality import extracts
from deedhouse.quality.integrity import count_warehouse_violations
from deedhouse.quality.reconcile import reconcile
from deedhouse.quality.source import quarantine
from deedhouse.session import build_session
from deedhouse.sources.landing import scan_landing
from deedhouse.sources.tables import read_raw
from deedhouse.storage.ledger import Ledger
from deedhouse.storage.warehouse import Warehouse
from deedhouse.streaming.landing import stream_landing
from deedhouse.streaming.monitoring import stream_daily_quality, stream_price_alerts
from deedhouse.streaming.monthly import stream_monthly_totals
from deedhouse.streaming.runner import read_raw_stream
from deedhouse.streaming.sales import stream_sales, stream_warehouse

log = logging.getLogger("deedhouse")

STREAMS = {
    "sales": stream_sales,
    "warehouse": stream_warehouse,
    "monthly-totals": stream_monthly_totals,
    "daily-quality": stream_daily_quality,
}

_ARGUMENTS = {
    "source": {"help": "a CSV file, plain or gzipped, or a landing folder"},
    "raw": {"help": "raw rows, as a Parquet table or one CSV file"},
    "history": {"help": "earlier raw rows, as a Parquet table or one CSV file"},
    "landing": {"help": "the folder of CSV extracts"},
    "warehouse": {"help": "the folder of the star schema"},
    "sources": {
        "nargs": "+",
        "help": "the warehouses to merge; for a sale in several, the last one wins",
    },
    "table": {"help": "the folder of the table"},
    "ledger": {"help": "the folder of the load ledger"},
    "inbox": {"help": "the folder in which Parquet files of raw rows appear"},
    "data": {
        "help": "the folder that holds mutation_rows.parquet and the other tables"
    },
    "year": {"type": int},
    "first_year": {"type": int},
    "last_year": {"type": int},
    "departement": {"help": "a code such as 06, 2A or 971"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "an ISO date or time, UTC unless it has an offset",
    },
    "instant": {
        "type": datetime.fromisoformat,
        "help": "an ISO date or time, UTC unless it has an offset",
    },
    "statement": {
        "help": "Spark SQL over dim_date, dim_location, dim_property_type and fact_transactions"
    },
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "analysis": {
        "choices": sorted(ANALYSES),
        "metavar": "analysis",
        "help": "one of %(choices)s",
    },
    "job": {"choices": list(STREAMS)},
    "--interval": {
        "help": 'keep running, with a batch every so often ("5 minutes"); by default catch up and end'
    },
}

Command = Callable[..., DataFrame | None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command("build", "source", "warehouse")
def _build(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Build the warehouse from CSV files, overwriting existing data."""
    return build.build_from_files(spark, source, warehouse)


@_register_command("rebuild", "raw", "warehouse")
def _rebuild(spark: SparkSession, raw: str, warehouse: str) -> DataFrame:
    """Rebuild the warehouse from the raw row history, overwriting existing data."""
    return build.rebuild(read_raw(spark, raw), warehouse).summary()


@_register_command("land", "raw", "landing")
def _land(spark: SparkSession, raw: str, landing: str) -> DataFrame:
    """Write missing extracts to the landing folder."""
    return land.land_extracts(read_raw(spark, raw), landing)


@_register_command("clean", "landing", "year", "departement")
def _clean(spark: SparkSession, landing: str, year: int, departement: str) -> DataFrame:
    """Clean the extract for one year and departement."""
    return build.clean_extract(spark, landing, year, departement)


@_register_command("ingest", "landing", "warehouse", "ledger")
def _ingest(
    spark: SparkSession, landing: str, warehouse: str, ledger: str
) -> DataFrame:
    """Ingest extracts not yet marked as loaded in the ledger."""
    return ingest.ingest_pending(spark, landing, warehouse, ledger)


@_register_command("reload", "raw", "warehouse")
def _reload(spark: SparkSession, raw: str, warehouse: str) -> DataFrame:
    """Overwrite the partitions covered by a newer publication."""
    return reload.reload_partitions(read_raw(spark, raw), warehouse).summary()


@_register_command("backfill", "raw", "warehouse", "first_year", "last_year")
def _backfill(
    spark: SparkSession, raw: str, warehouse: str, first_year: int, last_year: int
) -> DataFrame:
    """Backfill a range of years, resuming after the last completed year."""
    return backfill.backfill(read_raw(spark, raw), warehouse, first_year, last_year)


@_register_command("compact", "warehouse")
def _compact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compact small files in the fact table partitions."""
    return compact.compact(Warehouse(spark, warehouse).facts)


@_register_command("merge", "sources", "warehouse")
def _merge(spark: SparkSession, sources: list[str], warehouse: str) -> DataFrame:
    """Merge separately built warehouses into a target warehouse."""
    return merge.merge_warehouses(spark, sources, warehouse).summary()


@_register_command("recover", "warehouse")
def _recover(spark: SparkSession, warehouse: str) -> None:
    """Complete an interrupted rewrite of the fact table."""
    Warehouse(spark, warehouse).facts.recover()


@_register_command("versions", "raw", "table")
def _versions(spark: SparkSession, raw: str, table: str) -> DataFrame:
    """Write each sale's version history and count sales per version number."""
    return (
        versions.store_versions(read_raw(spark, raw), table)
        .groupBy("version")
        .count()
        .orderBy("version")
    )


@_register_command("as-of", "table", "instant")
def _as_of(spark: SparkSession, table: str, instant: datetime) -> DataFrame:
    """Show sales as of a given timestamp from a version history table."""
    return versions.sales_as_of(spark, table, instant)


@_register_command("upsert", "raw", "table")
def _upsert(spark: SparkSession, raw: str, table: str) -> DataFrame:
    """Upsert a publication into a sales table, creating the table if needed."""
    return (
        sales_table.upsert_sales(read_raw(spark, raw), table).groupBy("action").count()
    )


@_register_command("refresh", "raw", "table", "since")
def _refresh(spark: SparkSession, raw: str, table: str, since: datetime) -> DataFrame:
    """Incrementally refresh a sales table with rows received since a given time."""
    return sales_table.refresh_since(read_raw(spark, raw), table, since)


@_register_command("sql", "warehouse", "statement")
def _sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a SQL query against the warehouse."""
    return Warehouse(spark, warehouse).sql(statement)


@_register_command("analyse", "analysis", "warehouse")
def _analyse(spark: SparkSession, analysis: str, warehouse: str) -> DataFrame:
    """Run a market analysis on the warehouse."""
    return ANALYSES[analysis](Warehouse(spark, warehouse).sales())


@_register_command("trend", "warehouse", "year")
def _trend(spark: SparkSession, warehouse: str, year: int) -> DataFrame:
    """Show monthly sales counts and values for one year of the warehouse."""
    return monthly_trend(Warehouse(spark, warehouse).sales(), year)


@_register_command("check-warehouse", "warehouse")
def _check_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count invalid values, duplicate keys and orphaned foreign keys in the warehouse."""
    return count_warehouse_violations(Warehouse(spark, warehouse).star())


@_register_command("reconcile", "raw", "warehouse")
def _reconcile(spark: SparkSession, raw: str, warehouse: str) -> DataFrame:
    """Reconcile each warehouse partition against the cleaned source sales by row count and checksum."""
    return reconcile(warehouse, clean_sales(read_raw(spark, raw)))


@_register_command("check-cells", "landing")
def _check_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Count the values that fail to parse in each extract."""
    return extracts.count_parse_failures(spark, landing)


@_register_command("check-headers", "landing")
def _check_headers(spark: SparkSession, landing: str) -> DataFrame:
    """Find extracts that are unusable or have schema drift."""
    return extracts.check_headers(spark, landing)


@_register_command("check-filing", "landing")
def _check_filing(spark: SparkSession, landing: str) -> DataFrame:
    """Count the rows of each extract that belong to another year or departement."""
    return extracts.count_misfiled_rows(scan_landing(spark, landing))


@_register_command("status", "landing", "ledger")
def _status(spark: SparkSession, landing: str, ledger: str) -> DataFrame:
    """Show which extracts are loaded, pending, blocked or missing."""
    return extracts.load_status(
        extracts.check_headers(spark, landing), Ledger(spark, ledger).entries()
    )


@_register_command("quarantine", "raw", "table")
def _quarantine(spark: SparkSession, raw: str, table: str) -> DataFrame:
    """Quarantine rows rejected during cleaning and count them by reason."""
    return quarantine(read_raw(spark, raw), table).groupBy("reason").count()


@_register_command("report", "report", "data")
def _report(spark: SparkSession, report: str, data: str) -> DataFrame:
    """Run a quality check, market analysis or estimate on a folder of tables."""
    return REPORTS[report](spark, data)


@_register_command("watch", "job", "inbox", "table", "--interval")
def _watch(
    spark: SparkSession, job: str, inbox: str, table: str, interval: str | None
) -> None:
    """Incrementally update a table from a stream of raw rows."""
    STREAMS[job](read_raw_stream(spark, inbox), table, interval).awaitTermination()


@_register_command("watch-prices", "inbox", "history", "table", "--interval")
def _watch_prices(
    spark: SparkSession, inbox: str, history: str, table: str, interval: str | None
) -> None:
    """Alert on incoming prices that are outliers relative to their commune's history."""
    homes = home_sales(clean_sales(read_raw(spark, history)))
    stream_price_alerts(
        read_raw_stream(spark, inbox), homes, table, interval
    ).awaitTermination()


@_register_command("watch-landing", "landing", "table", "--interval")
def _watch_landing(
    spark: SparkSession, landing: str, table: str, interval: str | None
) -> None:
    """Append typed rows from each new extract in the landing folder to a table."""
    stream_landing(spark, landing, table, interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deedhouse", description="Load and analyse French property sales."
    )
    parser.add_argument(
        "--output", help="store the whole result as Parquet in this new folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print otherwise (default 50)",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subcommand.set_defaults(run=handler)
        for argument in arguments:
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    handler, output_path, num_rows = (
        arguments.pop(name) for name in ("run", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = handler(build_session(), **arguments)
        if result is not None and output_path:
            result.write.parquet(output_path, compression="zstd")
        elif result is not None:
            result.show(num_rows, truncate=False)
    except (DeedhouseError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
