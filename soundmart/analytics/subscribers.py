"""Subscription coverage, active subscriber counts and listening activity by subscription status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lag, lit, when

from soundmart.functions.aggregates import max_columns, sum_or_zero, sum_columns
from soundmart.functions.dates import year_and_month
from soundmart.operators.joins import union_all
from soundmart.operators.periods import compute_daily_running_totals, merge_periods
from soundmart.operators.sizing import aggregate_in_tasks


def filter_valid_terms(subscriptions: DataFrame) -> DataFrame:
    """Return the subscription terms that have a user ID and cover at least one day."""
    return subscriptions.filter("user_id IS NOT NULL AND start_date <= end_date")


def subscription_coverage(subscriptions: DataFrame) -> DataFrame:
    """Merge each user's terms into continuous periods, with the term count and the gap in days before each period."""
    terms = filter_valid_terms(subscriptions).withColumn("terms", lit(1))
    periods = merge_periods(terms, "user_id", "start_date", "end_date", "terms")
    previous_end = lag("end_date").over(
        Window.partitionBy("user_id").orderBy("start_date")
    )
    return periods.withColumn("gap_days", datediff("start_date", previous_end) - 1)


def daily_active_subscribers(subscriptions: DataFrame) -> DataFrame:
    """Count distinct subscribers per day. Each coverage period emits one +1 and one -1 delta, regardless of length."""
    deltas = subscription_coverage(subscriptions).selectExpr(
        "end_date",
        "stack(2, start_date, 1, date_add(end_date, 1), -1) AS (date, subscribers)",
    )
    return compute_daily_running_totals(deltas, "end_date", "subscribers")


def listening_by_subscription_status(
    listening: DataFrame, subscriptions: DataFrame, num_tasks: int
) -> DataFrame:
    """Aggregate monthly plays by the listener's subscription status on the play date: active, expired or none.

    Plays and term starts are unioned and aggregated to one row per user and day. The running maximum of the end date
    then determines the status, avoiding a join between plays and terms. Users are distributed across `num_tasks` tasks.
    """
    plays = listening.selectExpr(
        "playid", "userid", "playdate AS date", "1 AS records", "playcount"
    )
    term_starts = filter_valid_terms(subscriptions).selectExpr(
        "user_id AS userid", "start_date AS date", "end_date"
    )
    measures = [*sum_columns("records", "playcount"), *max_columns("end_date")]
    user_days = aggregate_in_tasks(
        union_all([plays, term_starts]),
        ["userid", "date"],
        measures,
        num_tasks,
        "playid",
    )
    is_covered = F.max("end_date").over(
        Window.partitionBy("userid").orderBy("date")
    ) >= col("date")
    status = (
        when(col("is_covered"), "active")
        .when(~col("is_covered"), "expired")
        .otherwise("none")
    )
    return (
        user_days.withColumn("is_covered", is_covered)
        .filter("records > 0")
        .groupBy(*year_and_month("date"), status.alias("status"))
        .agg(
            F.sum("records").alias("records"),
            count_distinct("userid").alias("listeners"),
            sum_or_zero("playcount").alias("totalplays"),
        )
    )
