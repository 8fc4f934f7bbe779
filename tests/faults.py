"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from deedhouse.storage.partitioned import PartitionedTable

FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, method: str, after: bool = False, call: int = 1
) -> Iterator[None]:
    """Inject a failure before (or `after`) the given call of a method or function and expect the block to raise."""
    original, calls = getattr(owner, method), []

    def inject_fault(*args, **kwargs):
        calls.append(args)
        result = original(*args, **kwargs) if after or len(calls) != call else None
        if len(calls) == call:
            raise RuntimeError(FAULT_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAULT_MESSAGE
    ):
        patch.setattr(owner, method, inject_fault)
        yield


@contextmanager
def stopped_with_folders_dropped() -> Iterator[None]:
    """Fail a rewrite between deleting the old partitions and moving in the new ones, and expect the block to raise."""

    def drop_partitions_and_fail(table: PartitionedTable, change_dir: str, *_):
        for partition_dir in Path(change_dir, "folders").read_text().splitlines():
            shutil.rmtree(Path(table.path, partition_dir), ignore_errors=True)
        raise RuntimeError(FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAULT_MESSAGE
    ):
        patch.setattr(PartitionedTable, "_finish", drop_partitions_and_fail)
        yield
