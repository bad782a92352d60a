"""Correct the star schema for late-arriving, out-of-order payments.

An insert-only load adds the user version for a late payment, but does not update subsequent versions or reassign the
plays that now belong to it.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, isnull

from soundmart.functions.dates import month_start
from soundmart.operators.as_of import with_latest_event
from soundmart.operators.joins import lookup, union_all, drop_nulls
from soundmart.operators.merging import merge
from soundmart.operators.skew import is_broadcastable
from soundmart.plans.increments import extend_calendar
from soundmart.scratch import materialize
from soundmart.session import run_concurrently
from soundmart.sources.base import Source
from soundmart.sources.store import TableStore, Transaction
from soundmart.star import calendar, dimensions, facts
from soundmart.star.fees import booked_fees
from soundmart.tables import (
    DIM_TIME,
    DIM_USER_HISTORY,
    FACT_PLAYS,
    FACT_SUBSCRIPTION,
    PAYMENTS,
    PLANS,
    USERS,
)

_DATE_COLUMNS = ("old_startdate", "old_enddate", "startdate", "enddate")


def merge_late_payments(
    store: TableStore, source: Source, late_payments: DataFrame, as_of: date
) -> DataFrame:
    """Rebuild the history of users with late payments, add the fees and reassign their plays to the correct versions.

    `source` must contain all other payments and may include the late ones. The tables are updated atomically, and the
    play fact table is rewritten only if a play moves to another version. Return each play whose version dates changed,
    with its `userid` and the old and new dates.
    """
    users = source.read(USERS)
    plans = source.read(PLANS)
    late_payments = materialize(
        drop_nulls(PAYMENTS.conform(late_payments), "user_id", "date")
    )
    affected_users = materialize(late_payments.select("user_id").distinct())
    existing_payments = lookup(
        source.read(PAYMENTS),
        affected_users,
        ["user_id"],
        "semi",
        spread_by="payment_id",
    )
    payments = existing_payments.join(late_payments, "payment_id", "anti").unionByName(
        late_payments
    )
    versions = materialize(dimensions.dim_user_history(users, payments, plans, as_of))

    with store.transaction() as tables:
        extend_calendar(tables, late_payments.select("date"))
        corrections = materialize(
            _find_version_corrections(tables, affected_users, versions)
        )
        origin = calendar.get_calendar_origin(tables.read(DIM_TIME))
        fees = facts.fact_subscription(
            booked_fees(late_payments, users, plans), origin, as_of
        )
        write_jobs = {
            FACT_PLAYS: partial(_apply_version_corrections, tables, corrections),
            DIM_USER_HISTORY: partial(merge, tables, DIM_USER_HISTORY, versions),
            FACT_SUBSCRIPTION: partial(merge, tables, FACT_SUBSCRIPTION, fees),
        }
        run_concurrently(store.spark, write_jobs)
    return corrections.drop("playdate")


def _find_version_corrections(
    tables: Transaction, affected_users: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return stored plays whose version dates differ in the rebuilt `versions`, which cover only `affected_users`."""
    playdate = date_add(
        calendar.get_calendar_origin(tables.read(DIM_TIME)), col("dateid") - 1
    ).alias("playdate")
    plays = tables.read(FACT_PLAYS).select(
        "playid", "userid", col("startdate").alias("old_startdate"), playdate
    )
    if is_broadcastable(affected_users):
        plays = lookup(plays, affected_users, {"userid": "user_id"}, "semi")
    periods = versions.select("userid", "startdate", "enddate")
    versioned_plays = with_latest_event(
        drop_nulls(plays, "userid"),
        periods,
        "userid",
        "playdate",
        "startdate",
        "playid",
    )

    old_periods = tables.read(DIM_USER_HISTORY).selectExpr(
        "userid", "startdate AS old_startdate", "enddate AS old_enddate"
    )
    affected_plays = materialize(drop_nulls(versioned_plays, "startdate"))
    joined_df = lookup(
        affected_plays, old_periods, ["userid", "old_startdate"], spread_by="playid"
    )
    changed_df = joined_df.filter(
        "startdate IS DISTINCT FROM old_startdate OR enddate IS DISTINCT FROM old_enddate"
    )
    return changed_df.select("playid", "userid", *_DATE_COLUMNS, "playdate")


def _apply_version_corrections(tables: Transaction, corrections: DataFrame) -> None:
    """Rewrite the fact table in one shuffle that co-locates updates with their plays and range-partitions by month."""
    reassigned_plays = corrections.filter("startdate IS DISTINCT FROM old_startdate")
    if reassigned_plays.isEmpty():
        return
    updates = reassigned_plays.select(
        "playid",
        month_start("playdate").alias("playmonth"),
        col("startdate").alias("moved_to"),
    )
    partition_cols = ["playmonth", "playid"]
    combined_df = union_all([tables.read(FACT_PLAYS), updates]).repartitionByRange(
        *partition_cols
    )
    startdate = coalesce(
        F.max("moved_to").over(Window.partitionBy(*partition_cols)), "startdate"
    )
    plays = combined_df.withColumn("startdate", startdate).filter(isnull("moved_to"))
    tables.replace(FACT_PLAYS, plays, keep_layout=True)
