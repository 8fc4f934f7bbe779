"""The append-only log of extract loads."""

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedhouse.schema import LEDGER_SCHEMA
from deedhouse.sources.landing import Extract
from deedhouse.sources.literals import literal_table
from deedhouse.storage.parquet import read_or_empty, parquet_writer

STARTED = "started"
FAILED = "failed"
LOADED = "loaded"


class Ledger:
    """A Parquet table with an entry for each start, failure and completion of a load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def entries(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if the ledger has not been written yet."""
        return read_or_empty(self.spark, self.path, LEDGER_SCHEMA)

    def loaded(self) -> set[Extract]:
        """Return the extracts with at least one successful load, regardless of earlier or later entries."""
        loaded_df = self.entries().filter(col("load_status") == LOADED)
        return {
            Extract(*row)
            for row in loaded_df.select("extract_year", "code_departement")
            .distinct()
            .collect()
        }

    def record(self, extracts: Collection[Extract], status: str) -> None:
        """Append one entry per extract. The entries are written to a single file, so the append is atomic."""
        max_entry_id = self.entries().agg(F.max("entry_id")).first()[0] or 0
        now = datetime.now(timezone.utc)
        rows = [
            (entry_id, *extract, status, now)
            for entry_id, extract in enumerate(sorted(extracts), max_entry_id + 1)
        ]
        parquet_writer(literal_table(self.spark, rows, LEDGER_SCHEMA).coalesce(1)).save(
            self.path, mode="append"
        )
