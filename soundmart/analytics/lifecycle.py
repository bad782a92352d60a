"""Customer lifecycle metrics: listener-to-payer conversion, payer survival and subscription renewals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lead,
    lit,
    min_by,
    product,
    row_number,
    when,
)

from soundmart.analytics.subscribers import subscription_coverage, filter_valid_terms
from soundmart.functions.dates import month_number, year_and_month
from soundmart.operators.joins import union_all, drop_nulls


def listener_conversion(
    plays: DataFrame, payments: DataFrame, conversion_window_days: int = 30
) -> DataFrame:
    """Count listeners by first-play month, split by the time to their first positive payment.

    Each listener is classified as `paid_before` that play, `converted_quickly` (within `conversion_window_days` of it),
    `converted_later` or `never_paid`.
    """
    positive_payments = payments.filter("amount > 0").selectExpr(
        "user_id AS userid", "date"
    )
    by_user = drop_nulls(union_all([plays, positive_payments]), "userid").groupBy(
        "userid"
    )
    first_dates = by_user.agg(
        F.min("playdate").alias("first_play"), F.min("date").alias("first_payment")
    )
    days_to_convert = datediff("first_payment", "first_play")
    by_month = drop_nulls(first_dates, "first_play").groupBy(
        *year_and_month("first_play")
    )
    return by_month.agg(
        count("*").alias("listeners"),
        count_if(days_to_convert < 0).alias("paid_before"),
        count_if(days_to_convert.between(0, conversion_window_days)).alias(
            "converted_quickly"
        ),
        count_if(days_to_convert > conversion_window_days).alias("converted_later"),
        count_if(isnull(days_to_convert)).alias("never_paid"),
    )


def payer_survival(fees: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of payers who pay for more than `months` consecutive months, by initial plan.

    Uses the Kaplan-Meier estimator. A streak that reaches the month before `as_of` may still continue, so it is
    right-censored: an m-month streak is only known to survive past m - 1 months, and is `at_risk` up to that point.
    """
    streaks = _get_first_payment_streaks(fees.filter(col("startdate") <= as_of))
    has_churned = col("last_month") < month_number(lit(as_of)) - 1
    observations = streaks.withColumn(
        "months", col("months") - (~has_churned).cast("int")
    ).filter("months > 0")
    duration_counts = observations.groupBy("first_plan_id", "months").agg(
        count("*").alias("payers"), count_if(has_churned).alias("stopped")
    )
    plan_window = Window.partitionBy("first_plan_id")
    risk_table = duration_counts.withColumn(
        "at_risk", F.sum("payers").over(plan_window.orderBy(desc("months")))
    )
    survival = product(1 - col("stopped") / col("at_risk")).over(
        plan_window.orderBy("months")
    )
    return risk_table.select(
        "first_plan_id", "months", "at_risk", "stopped", survival.alias("survival")
    )


def subscription_renewals(
    subscriptions: DataFrame, as_of: date, grace_days: int = 30
) -> DataFrame:
    """Count `expiries` (distinct term end dates per user) before `as_of`, by month and outcome.

    An expiry is `renewed` if the user is still subscribed the next day, and `won_back` if they resubscribe after a gap
    of at most `grace_days`. Otherwise it is `pending` during the grace period and `lapsed` after it. Terms that start
    after `as_of` are excluded because they are not yet known on that date.
    """
    started = subscriptions.filter(col("start_date") <= as_of)
    expiries = (
        filter_valid_terms(started)
        .filter(col("end_date") < as_of)
        .select("user_id", "end_date")
        .distinct()
    )
    next_gap = lead("gap_days").over(
        Window.partitionBy("user_id").orderBy("start_date")
    )
    in_grace_period = datediff(lit(as_of), "end_date") <= grace_days
    outcome = (
        when(next_gap <= grace_days, "won_back")
        .when(in_grace_period, "pending")
        .otherwise("lapsed")
    )
    coverage_ends = subscription_coverage(started).select(
        "user_id", "end_date", outcome.alias("outcome")
    )
    by_month = expiries.join(coverage_ends, ["user_id", "end_date"], "left").groupBy(
        *year_and_month("end_date")
    )
    return by_month.agg(
        count("*").alias("expiries"),
        count_if(isnull("outcome")).alias("renewed"),
        *(
            count_if(col("outcome") == name).alias(name)
            for name in ("won_back", "lapsed", "pending")
        ),
    )


def _get_first_payment_streaks(fees: DataFrame) -> DataFrame:
    """Return each payer's first streak of consecutive paid months, with the first plan booked in its first month."""
    by_month = fees.groupBy("userid", month_number("startdate").alias("month"))
    monthly = by_month.agg(min_by("subscriptionplanid", "payment_id").alias("plan_id"))
    user_window = Window.partitionBy("userid").orderBy("month")
    in_first_streak = col("month") - F.min("month").over(
        user_window
    ) < row_number().over(user_window)
    by_user = (
        monthly.withColumn("unbroken", in_first_streak)
        .filter("unbroken")
        .groupBy("userid")
    )
    return by_user.agg(
        min_by("plan_id", "month").alias("first_plan_id"),
        count("*").alias("months"),
        F.max("month").alias("last_month"),
    )
