"""Ledgers that track a job's processed plays, so duplicates are skipped no matter how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from soundmart.operators.pruning import prune_by_spans
from soundmart.operators.sizing import estimate_num_tasks
from soundmart.schema import DATE, Table
from soundmart.sources.store import Transaction
from soundmart.star.listening import deduplicate_plays
from soundmart.tables import PLAYS


def play_ledger(name: str, *columns: str) -> Table:
    """Define a ledger table keyed by `playid`, with the arrival date and the given additional columns."""
    domains = {column: PLAYS.domains[column] for column in ("playid", *columns)}
    return Table(
        name,
        {**domains, "received_on": DATE},
        key=("playid",),
        cluster_by=("received_on",),
    )


def record_new_plays(txn: Transaction, ledger: Table, batch: DataFrame) -> DataFrame:
    """Deduplicate the batch, append the plays not yet in the ledger and return the written rows.

    Duplicates keep the original arrival timestamp, so the ledger scan is pruned to the batch's arrival dates.
    """
    dated_df = batch.withColumn("received_on", to_date("received_at"))
    processed_plays = prune_by_spans(
        txn.read(ledger), "received_on", dated_df, "received_on"
    )
    repartitioned_df = ledger.conform(dated_df).repartition(
        estimate_num_tasks(txn.spark, batch.count()), "playid"
    )
    return txn.append(
        ledger,
        deduplicate_plays(repartitioned_df).join(processed_plays, "playid", "anti"),
    )
