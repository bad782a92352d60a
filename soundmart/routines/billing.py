"""Process payments and subscription status requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    some,
    to_date,
    when,
)

from soundmart.functions.text import exceeds_max_length
from soundmart.operators.joins import flag_matches, lookup, drop_nulls
from soundmart.routines.batch import CallBatch, is_call
from soundmart.routines.names import (
    ACTIVE,
    CHECK_STATUS,
    EXPIRED,
    NO_SUBSCRIPTION,
    PLAN_NOT_FOUND,
    PROCESS_PAYMENT,
    REJECTED,
    SUBSCRIBED,
)
from soundmart.schema import MONEY
from soundmart.tables import PAYMENTS, PLANS, SUBSCRIPTIONS, USERS

ROUTINES = (PROCESS_PAYMENT, CHECK_STATUS)

TERM_MONTHS = 12


def apply_calls(batch: CallBatch) -> None:
    """Record each valid payment, create a one-year subscription if its plan exists, and resolve status requests.

    A payment never extends an earlier subscription, and its amount need not match the plan's price.
    """
    calls = _resolve_payment_outcomes(batch)
    outcomes = batch.record(
        _resolve_status_requests(batch, calls) if batch.has(CHECK_STATUS) else calls
    )
    if batch.has(PROCESS_PAYMENT):
        payments = drop_nulls(build_receipts(outcomes), "payment_id")
        batch.tables.append(
            PAYMENTS, payments.withColumnRenamed("plan_id", "subscription_plan_id")
        )
        batch.tables.append(
            SUBSCRIPTIONS,
            drop_nulls(payments, "plan_id").withColumnRenamed("date", "start_date"),
        )


def build_receipts(outcomes: DataFrame) -> DataFrame:
    """Build one receipt per payment call in the outcome log. Payment fields are null for rejected calls."""
    is_accepted = col("outcome") != REJECTED
    return outcomes.filter(is_call(PROCESS_PAYMENT)).select(
        "seq",
        col("userid").alias("user_id"),
        "outcome",
        when(is_accepted, col("drawn_id")).alias("payment_id"),
        when(is_accepted, _amount_as_money()).alias("amount"),
        when(is_accepted, col("method")).alias("method"),
        when(is_accepted, to_date("called_at")).alias("date"),
        when(col("outcome") == SUBSCRIBED, col("plan_id")).alias("plan_id"),
        _term_end().alias("end_date"),
    )


def with_subscription_status(
    requests: DataFrame, subscriptions: DataFrame, bought_until: str | None = None
) -> DataFrame:
    """Add a `status` to each request by comparing the user's latest subscription end date with the call date.

    A null end date ranks as the latest and yields `NO_SUBSCRIPTION`, regardless of the user's other subscriptions.
    `bought_until` names a column with the end date of any subscription that has not been persisted yet.
    """
    end_dates = subscriptions.groupBy("user_id").agg(
        F.max("end_date").alias("stored_until"),
        some(isnull("end_date")).alias("has_endless"),
    )
    latest_end_date = (
        greatest("stored_until", bought_until) if bought_until else col("stored_until")
    )
    status = (
        when(col("has_endless") | isnull(latest_end_date), NO_SUBSCRIPTION)
        .when(latest_end_date < to_date("called_at"), EXPIRED)
        .otherwise(ACTIVE)
    )
    joined = lookup(requests, end_dates, {"userid": "user_id"}, spread_by="seq")
    return joined.select(*requests.columns, status.alias("status"))


def _resolve_payment_outcomes(batch: CallBatch) -> DataFrame:
    calls = flag_matches(
        batch.calls_with_ids(),
        batch.tables.read(USERS),
        ["userid"],
        "user_known",
        "seq",
    )
    calls = flag_matches(
        calls,
        batch.tables.read(PLANS),
        {"plan_id": "subscription_plan_id"},
        "plan_known",
        "seq",
    )
    unknown_user = isnotnull("userid") & ~col("user_known")
    amount_overflows = isnotnull("amount") & isnull(_amount_as_money())
    outcome = (
        when(
            unknown_user | amount_overflows | exceeds_max_length(PAYMENTS, "method"),
            REJECTED,
        )
        .when(col("plan_known"), SUBSCRIBED)
        .otherwise(PLAN_NOT_FOUND)
    )
    return calls.withColumn("outcome", when(is_call(PROCESS_PAYMENT), outcome))


def _resolve_status_requests(batch: CallBatch, calls: DataFrame) -> DataFrame:
    """Resolve status requests against stored subscriptions and those created earlier in the batch."""
    calls = batch.scan.max_before(
        calls, ["userid"], bought_until=when(isnotnull("userid"), _term_end())
    )
    with_status = with_subscription_status(
        calls, batch.tables.read(SUBSCRIPTIONS), "bought_until"
    )
    return with_status.withColumn("outcome", coalesce("outcome", "status"))


def _amount_as_money() -> Column:
    return col("amount").try_cast(MONEY.sql_type)


def _term_end() -> Column:
    return when(
        col("outcome") == SUBSCRIBED, add_months(to_date("called_at"), TERM_MONTHS)
    )
