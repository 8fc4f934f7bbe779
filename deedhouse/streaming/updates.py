"""A keyed merge-on-read table for streaming upserts, where each batch supplies only its changed rows."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from deedhouse.errors import DeedhouseError
from deedhouse.operators.dedupe import first_per_key
from deedhouse.operators.joins import null_safe_join
from deedhouse.sources.literals import literal_table
from deedhouse.storage import files
from deedhouse.storage.parquet import parquet_writer

_MARKER_PREFIX = "_batches-"


class _Segment(NamedTuple):
    """A folder with the latest rows from batches `first` to `last`. Both are None until the segment is committed."""

    folder: str
    size: int
    first: int | None
    last: int | None


class UpdateLog:
    """A log of Parquet segments, each with the changes from a range of batches. Reads return the latest row per key.

    Late rows span nearly every year and departement, so overwriting partitions would rewrite most of the table
    on every batch. Instead, each batch writes its own segment and compacts an earlier one only once the newer
    segments together reach its size. This keeps both the active segment count and write amplification
    logarithmic. Later batches reuse superseded segment folders, which bounds storage use.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.key = list(key)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key. Idempotent and usable with `foreachBatch`."""
        segments = self._slots()
        active = _get_active_segments(segments, before=batch_id)
        compaction_starts = (
            i
            for i, segment in enumerate(active)
            if segment.size <= sum(newer.size for newer in active[i + 1 :])
        )
        to_compact = active[next(compaction_starts, len(active)) :]
        reusable = sorted(
            set(segments) - set(active),
            key=lambda segment: (segment.last == batch_id, segment.size),
        )
        folder = (
            reusable[-1].folder if reusable else f"{self.path}/slot-{len(segments)}"
        )
        segment_dfs = [
            *map(self._read, to_compact),
            batch_df.select(*self.schema.names),
        ]
        parquet_writer(self._latest(segment_dfs)).save(folder, mode="overwrite")
        files.write_bytes(
            self.spark,
            f"{folder}/{_MARKER_PREFIX}{to_compact[0].first if to_compact else batch_id}-{batch_id}",
            b"",
        )

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest committed row per key. Pass the in-progress batch ID as `before` to exclude that batch."""
        segment_dfs = [
            self._read(segment)
            for segment in _get_active_segments(self._slots(), before)
        ]
        if not segment_dfs:
            return literal_table(self.spark, [], self.schema)
        base_df, *delta_dfs = segment_dfs
        if not delta_dfs:
            return base_df
        # The oldest segment holds most of the table. It is only anti-joined, avoiding a shuffle while the deltas are small.
        changed_keys = reduce(DataFrame.union, delta_dfs).select(*self.key)
        return null_safe_join(base_df, changed_keys, self.key, "left_anti").union(
            self._latest(delta_dfs)
        )

    def _slots(self) -> list[_Segment]:
        names = files.list_names(self.spark, self.path)
        segments = []
        if any(name.startswith("batch=") for name in names):
            raise DeedhouseError(
                f"{self.path} has the layout of version 0.1: stream into a new folder"
            )
        for folder in (
            f"{self.path}/{name}" for name in names if name.startswith("slot-")
        ):
            segment_files = files.list_files(self.spark, folder)
            batch_ranges = [
                file.name.removeprefix(_MARKER_PREFIX)
                for file in segment_files
                if file.name.startswith(_MARKER_PREFIX)
            ]
            first, last = (
                map(int, batch_ranges[0].split("-")) if batch_ranges else (None, None)
            )
            segments.append(
                _Segment(folder, sum(file.size for file in segment_files), first, last)
            )
        return segments

    def _read(self, segment: _Segment) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(segment.folder)

    def _latest(self, segment_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(segment_dfs) == 1:
            return segment_dfs[0]
        value_columns = [name for name in self.schema.names if name not in self.key]
        combined_df = reduce(
            DataFrame.union,
            [
                df.withColumn("_age", lit(age))
                for age, df in enumerate(segment_dfs[::-1])
            ],
        )
        return first_per_key(
            combined_df, self.key, ["_age", *value_columns]
        ).selectExpr(*self.schema.names)


def _get_active_segments(
    segments: Sequence[_Segment], before: int | None
) -> list[_Segment]:
    """Return the committed segments covering batch IDs below `before` (all batches if None), oldest first."""
    active = []
    for segment in sorted(
        (segment for segment in segments if segment.last is not None),
        key=lambda segment: -segment.last,
    ):
        if before is None or segment.last < before:
            active.insert(0, segment)
            before = segment.first
    return active
