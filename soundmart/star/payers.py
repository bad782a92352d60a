"""Per-user payment summaries and paid subscription periods.

`payment_id` defines the booking order. Payments are sometimes booked late, so a user's latest date, last amount and
last plan may each come from a different payment.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from soundmart.functions.aggregates import last_non_null, last_non_null_order
from soundmart.functions.dates import try_add_days
from soundmart.functions.nulls import is_true
from soundmart.operators.joins import lookup, drop_nulls

DAYS_PER_MONTHLY_PRICE = 30


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Return each payer's first and latest date and last booked amount and plan. Supports streaming input."""
    by_payer = drop_nulls(payments, "user_id").groupBy("user_id")
    return by_payer.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("latest_date"),
        last_non_null("amount", "payment_id").alias("last_amount"),
        last_non_null("subscription_plan_id", "payment_id").alias("last_plan_id"),
    )


def build_payment_summary_history(payments: DataFrame) -> DataFrame:
    """Return each payer's last amount and plan as of each of their payment dates (`latest_date`).

    Payments are pre-aggregated by day, so even the busiest account has at most one row per day in its window partition.
    """
    by_day = drop_nulls(payments, "user_id", "date").groupBy("user_id", "date")
    daily = by_day.agg(
        last_non_null("amount", "payment_id").alias("amount"),
        last_non_null_order("amount", "payment_id").alias("amount_booking"),
        last_non_null("subscription_plan_id", "payment_id").alias("plan_id"),
        last_non_null_order("subscription_plan_id", "payment_id").alias("plan_booking"),
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("date")
    return daily.select(
        "user_id",
        col("date").alias("latest_date"),
        last_non_null("amount", "amount_booking")
        .over(cumulative_window)
        .alias("last_amount"),
        last_non_null("plan_id", "plan_booking")
        .over(cumulative_window)
        .alias("last_plan_id"),
    )


def compute_paid_periods(
    summary: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Compute the paid period for each payment summary row and flag whether it ends on or after `as_of`.

    A period lasts `last_amount / price * 30` days, computed in double precision and truncated toward zero, so 20.50 at
    a price of 5.00 gives 122 days. If the amount is null, or the price is null or zero, `enddate` is null and
    `iscurrent` is false.
    """
    prices = plans.select("subscription_plan_id", "price")
    months = try_divide(col("last_amount").cast("double"), col("price").cast("double"))
    days = (months * DAYS_PER_MONTHLY_PRICE).cast("bigint")
    periods = lookup(
        summary, prices, {"last_plan_id": "subscription_plan_id"}, spread_by="user_id"
    ).select(
        col("user_id").alias("userid"),
        col("latest_date").alias("startdate"),
        try_add_days("latest_date", days).alias("enddate"),
    )
    return periods.withColumn("iscurrent", is_true(col("enddate") >= as_of))
