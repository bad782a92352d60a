"""Queries that run each streaming job to completion on the snapshot files in `data_dir` and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from soundmart.defaults import AS_OF
from soundmart.sources.snapshot import Snapshot
from soundmart.sources.store import TableStore, create_temp_store
from soundmart.streaming import payments, plays
from soundmart.tables import CSV_RECORDS, PAYMENTS, PLAYS, ROUTINE_CALLS
