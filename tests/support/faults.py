"""Fault injection for simulating a crash at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from soundmart.schema import Table
from soundmart.sources.publication import ParquetPublisher
from soundmart.sources.store import TableStore


@contextmanager
def crash_while_writing(victim: Table) -> Iterator[None]:
    """Inject a crash between writing and committing the given table's files, and assert that the block raises it."""

    def inject_crash(write: Callable[..., object]) -> Callable[..., object]:
        def write_then_crash(writer: object, table: Table, df: DataFrame) -> object:
            result = write(writer, table, df)
            if table.name == victim.name:
                raise OSError("simulated crash")
            return result

        return write_then_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(TableStore, "write_folder", inject_crash(TableStore.write_folder))
        patch.setattr(ParquetPublisher, "write", inject_crash(ParquetPublisher.write))
        yield
