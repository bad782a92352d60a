"""Replay a log of routine calls against the operational tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from soundmart.operators.pruning import prune_by_min_max
from soundmart.routines import accounts, billing, catalog, likes, playlists
from soundmart.routines.batch import CALL_OUTCOMES, CallBatch, is_call
from soundmart.routines.names import UNKNOWN_ROUTINE
from soundmart.scratch import materialize
from soundmart.session import run_concurrently
from soundmart.sources.store import TableStore, Transaction

ROUTINE_MODULES = (catalog, likes, billing, playlists, accounts)
ROUTINES = tuple(routine for module in ROUTINE_MODULES for routine in module.ROUTINES)


def replay_calls(store: TableStore, calls: DataFrame) -> DataFrame:
    """Apply pending calls in `seq` order and return their rows from the outcome log.

    A constraint violation fails only the offending call. Table changes and outcomes are committed atomically, so an
    interrupted replay changes nothing and reruns are idempotent. Replaying a log in consecutive batches produces the
    same tables as replaying it in a single batch.
    """
    with store.transaction() as txn:
        pending_calls = _get_pending_calls(txn, calls)
        is_known = is_call(*ROUTINES)
        routine_names = pending_calls.select(
            when(is_known, col("routine")).otherwise(UNKNOWN_ROUTINE)
        ).distinct()
        called_routines = frozenset(name for (name,) in routine_names.collect())

        jobs = {}
        for module in ROUTINE_MODULES:
            if routines := called_routines.intersection(module.ROUTINES):
                batch = CallBatch(
                    txn, pending_calls.filter(is_call(*sorted(routines))), routines
                )
                jobs[module] = partial(module.apply_calls, batch)
        run_concurrently(store.spark, jobs)

        if UNKNOWN_ROUTINE in called_routines:
            unknown_calls = pending_calls.filter(~is_known).withColumn(
                "outcome", lit(UNKNOWN_ROUTINE)
            )
            txn.append(CALL_OUTCOMES, CALL_OUTCOMES.padded(unknown_calls))
    return store.added_since(CALL_OUTCOMES, txn.base)


def _get_pending_calls(txn: Transaction, calls: DataFrame) -> DataFrame:
    """Return the calls with no recorded outcome. The anti join is materialized because it is read many times."""
    if not txn.folders(CALL_OUTCOMES):
        return calls
    return materialize(
        calls.join(
            prune_by_min_max(txn.read(CALL_OUTCOMES), "seq", calls, "seq"),
            "seq",
            "anti",
        )
    )
