"""Collect Spark task metrics for a block of code from the session's event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """File input and output row counts, shuffle bytes written, and per-task shuffle read row counts by stage."""

    rows_read: int = 0
    rows_written: int = 0
    bytes_shuffled: int = 0
    shuffled: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))

    @property
    def rows_shuffled(self) -> int:
        """Total shuffle rows read across all stages."""
        return sum(map(sum, self.shuffled.values()))

    def largest_share(self, min_rows: int) -> float:
        """Return the largest fraction of a stage's shuffle rows read by one task, ignoring stages below `min_rows`."""
        return max(
            max(counts) / sum(counts)
            for counts in self.shuffled.values()
            if sum(counts) >= min_rows
        )


@contextmanager
def recorded(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Record metrics for all jobs run in the block. The metrics are populated only when the block exits."""

    def drain_listener_bus() -> None:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)

    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    drain_listener_bus()
    workload = WorkloadMetrics()
    start_offset = event_log.stat().st_size
    yield workload
    drain_listener_bus()
    with event_log.open("rb") as log_file:
        log_file.seek(start_offset)
        for event in (
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ):
            if event["Task End Reason"]["Reason"] == "Success":
                metrics = event["Task Metrics"]
                workload.rows_read += metrics["Input Metrics"]["Records Read"]
                workload.rows_written += metrics["Output Metrics"]["Records Written"]
                workload.bytes_shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                workload.shuffled[event["Stage ID"]].append(
                    metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
