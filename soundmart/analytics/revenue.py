"""Revenue metrics: sources, month-over-month movements and allocation to artists.

`fees` contains booked payments from `star.fees.booked_fees`. `listening` has one row per valid play (deduplicated, with
a date and a positive play count) of a known artist, with its `artistid`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    lit,
    some,
    struct,
    when,
)

from soundmart.functions.aggregates import money_sum_or_zero, sum_or_zero
from soundmart.functions.dates import month_number, month_start, year_and_month
from soundmart.functions.text import normalize_label
from soundmart.operators.joins import flag_matches, lookup, drop_nulls
from soundmart.operators.ordering import OrderedScan
from soundmart.operators.periods import fill_missing_months
from soundmart.schema import MONEY_TOTAL
from soundmart.scratch import materialize
from soundmart.star.fees import with_price


def payer_cohorts(payments: DataFrame) -> DataFrame:
    """Compute monthly payer counts, amounts paid and cumulative amounts for each first-payment cohort."""
    by_month = drop_nulls(payments, "user_id", "date").groupBy(
        "user_id", month_start("date").alias("month")
    )
    cohort_totals = (
        by_month.agg(F.sum("amount").alias("amount"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "month_offset"
            ),
        )
        .agg(count("*").alias("payers"), money_sum_or_zero("amount").alias("amount"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return cohort_totals.select(
        "cohort_month",
        "month_offset",
        first("payers").over(cohort_window).alias("cohort_size"),
        "payers",
        "amount",
        F.sum("amount")
        .over(cohort_window)
        .cast(MONEY_TOTAL.sql_type)
        .alias("cumulative_amount"),
    )


def revenue_movements(fees: DataFrame) -> DataFrame:
    """Compute monthly fee revenue and break down its change into started, increased, decreased and stopped amounts.

    Each fee is emitted twice: for its own month, and for the next month as the previous fee. A single aggregation by
    user and month then aligns the current and previous fees.
    """
    entries = fees.withColumn("month", month_start("startdate")).selectExpr(
        "userid",
        "monthlyfee",
        "stack(2, month, true, add_months(month, 1), false) AS (month_start, own)",
    )
    is_current_month, fee, previous_fee = map(col, ("own", "fee", "earlier"))
    per_user = entries.groupBy("userid", "month_start").agg(
        sum_or_zero(when(is_current_month, col("monthlyfee"))).alias("fee"),
        sum_or_zero(when(~is_current_month, col("monthlyfee"))).alias("earlier"),
        some(is_current_month).alias("paid"),
    )
    is_retained = (previous_fee != 0) & (fee != 0)
    movements = {
        "revenue": fee,
        "started": when(previous_fee == 0, fee),
        "increased": when(is_retained & (fee > previous_fee), fee - previous_fee),
        "decreased": when(is_retained & (fee < previous_fee), previous_fee - fee),
        "stopped": when(fee == 0, previous_fee),
    }
    monthly = per_user.groupBy("month_start").agg(
        some("paid").alias("paid"),
        *(money_sum_or_zero(amount).alias(name) for name, amount in movements.items()),
    )
    return fill_missing_months(monthly, col("paid"), *movements)


def plan_transitions(fees: DataFrame) -> DataFrame:
    """Count plan changes and distinct payers by month, previous plan and new plan.

    Each payer's payments are ordered by date, then id. A change counts regardless of the gap between payments.
    """
    payment = struct("startdate", "payment_id", "subscriptionplanid", "monthlyfee")
    fees_with_previous = OrderedScan(fees, "startdate", "payment_id").max_before(
        fees, ["userid"], previous=payment
    )
    changes = fees_with_previous.filter(
        "previous.subscriptionplanid != subscriptionplanid"
    ).groupBy(
        *year_and_month("startdate"),
        col("previous.subscriptionplanid").alias("from_plan_id"),
        col("subscriptionplanid").alias("to_plan_id"),
    )
    return changes.agg(
        count("*").alias("changes"),
        count_distinct("userid").alias("payers"),
        F.max(col("monthlyfee") - col("previous.monthlyfee")).alias("price_change"),
    )


def payment_reconciliation(
    payments: DataFrame, users: DataFrame, plans: DataFrame
) -> DataFrame:
    """Reconcile monthly cash against the warehouse's booked fees, reporting unbooked payments and duplicate charges."""
    flagged = flag_matches(
        drop_nulls(payments, "date"),
        users,
        {"user_id": "userid"},
        "user_known",
        "payment_id",
    )
    is_booked = col("user_known") & isnotnull("plan_known")
    by_charge = with_price(flagged, plans).groupBy("user_id", "date", "amount")
    charge_totals = by_charge.agg(
        count("*").alias("charges"),
        count_if(~is_booked).alias("unbooked"),
        F.sum(when(is_booked, col("price"))).alias("fees"),
    )
    amount = col("amount")
    charges = col("charges")
    return charge_totals.groupBy(*year_and_month("date")).agg(
        F.sum(charges).alias("payment_count"),
        money_sum_or_zero(amount * charges).alias("cash"),
        money_sum_or_zero("fees").alias("booked_fees"),
        F.sum("unbooked").alias("unbooked_count"),
        money_sum_or_zero(amount * col("unbooked")).alias("unbooked_cash"),
        sum_or_zero(when(isnotnull("user_id") & (amount > 0), charges - 1)).alias(
            "repeat_charges"
        ),
    )


def payment_methods(payments: DataFrame) -> DataFrame:
    """Aggregate monthly payments, distinct payers, net cash and refunds by method (trimmed, case-insensitive)."""
    method = coalesce(normalize_label("method"), lit("unknown")).alias("method")
    amount = col("amount")
    by_method = drop_nulls(payments, "date").groupBy(*year_and_month("date"), method)
    return by_method.agg(
        count("*").alias("payments"),
        count_distinct("user_id").alias("payers"),
        money_sum_or_zero(amount).alias("cash"),
        count_if(amount < 0).alias("refunds"),
        money_sum_or_zero(when(amount < 0, -amount)).alias("refunded"),
    )


def artist_revenue_pro_rata(fees: DataFrame, listening: DataFrame) -> DataFrame:
    """Allocate monthly fees to artists by their share of total plays. The allocations sum to the month's fees."""
    month_keys = ["year", "month"]
    pools = fees.groupBy(*year_and_month("startdate")).agg(
        F.sum("monthlyfee").alias("pool")
    )
    per_artist = listening.groupBy(*year_and_month("playdate"), "artistid").agg(
        F.sum("playcount").alias("totalplays")
    )
    per_artist = materialize(per_artist)
    monthly = (
        per_artist.groupBy(month_keys)
        .agg(F.sum("totalplays").alias("month_plays"))
        .join(pools, month_keys, "left")
    )
    return lookup(per_artist, monthly, month_keys).selectExpr(
        *month_keys,
        "artistid",
        "totalplays",
        "double(coalesce(pool, 0)) * totalplays / month_plays AS revenue",
    )


def artist_revenue_user_centric(fees: DataFrame, listening: DataFrame) -> DataFrame:
    """Allocate each payer's monthly fees only to the artists they played that month, in proportion to plays."""
    join_keys = ["userid", "start"]
    user_fees = fees.groupBy("userid", month_start("startdate").alias("start")).agg(
        F.sum("monthlyfee").alias("fee")
    )
    by_artist = listening.groupBy(
        "userid", month_start("playdate").alias("start"), "artistid"
    )
    per_artist = materialize(by_artist.agg(F.sum("playcount").alias("plays")))
    user_plays = per_artist.groupBy(join_keys).agg(F.sum("plays").alias("all_plays"))
    rates = user_plays.join(user_fees.filter("fee > 0"), join_keys).selectExpr(
        *join_keys, "double(fee) / all_plays AS rate"
    )
    shares = lookup(per_artist, rates, join_keys, "inner")
    by_month = shares.groupBy(*year_and_month("start"), "artistid")
    return by_month.agg(
        count("*").alias("payers"), F.sum(col("plays") * col("rate")).alias("revenue")
    )
