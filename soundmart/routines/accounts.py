"""Apply updates to user email addresses."""

from __future__ import annotations

from pyspark.sql.functions import col, when

from soundmart.functions.text import exceeds_max_length
from soundmart.operators.joins import flag_matches
from soundmart.routines.batch import CallBatch, apply_updates
from soundmart.routines.names import NOT_FOUND, REJECTED, UPDATE_EMAIL, UPDATED
from soundmart.tables import USERS

ROUTINES = (UPDATE_EMAIL,)


def apply_calls(batch: CallBatch) -> None:
    """Update existing users' emails without normalization, rejecting overlong values. The last valid call wins."""
    users = batch.tables.read(USERS)
    calls = flag_matches(batch.calls, users, ["userid"], "found", spread_by="seq")
    outcome = (
        when(~col("found"), NOT_FOUND)
        .when(exceeds_max_length(USERS, "email"), REJECTED)
        .otherwise(UPDATED)
    )
    outcomes = batch.record(calls.withColumn("outcome", outcome))
    batch.tables.replace(
        USERS, apply_updates(users, outcomes, UPDATE_EMAIL, "userid", "email")
    )
