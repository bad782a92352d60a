"""Subscription fees, based on the plan price rather than the amount paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, some

from soundmart.operators.joins import lookup, drop_nulls


def booked_fees(payments: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """Return dated payments for known users and plans. The fee is the plan price, regardless of the amount paid."""
    dated_payments = drop_nulls(payments, "date").selectExpr(
        "payment_id",
        "user_id AS userid",
        "date AS startdate",
        "subscription_plan_id AS subscriptionplanid",
    )
    prices = plans.selectExpr(
        "subscription_plan_id AS subscriptionplanid", "price AS monthlyfee"
    )
    known_user_payments = lookup(
        dated_payments, users, ["userid"], "semi", spread_by="payment_id"
    )
    return lookup(
        known_user_payments,
        prices,
        ["subscriptionplanid"],
        "inner",
        spread_by="payment_id",
    )


def with_price(payments: DataFrame, plans: DataFrame) -> DataFrame:
    """Add each payment's plan `price` and a `plan_known` flag (true if the plan exists, otherwise null)."""
    prices = plans.select(
        "subscription_plan_id", "price", lit(True).alias("plan_known")
    )
    return lookup(payments, prices, ["subscription_plan_id"], spread_by="payment_id")


def build_user_version_fees(
    payments: DataFrame, users: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return each user version's total `fee` and a `booked` flag, which is true if any payment has a known plan."""
    priced_payments = with_price(drop_nulls(payments, "date"), plans)
    by_version = priced_payments.groupBy(
        col("user_id").alias("userid"), col("date").alias("startdate")
    )
    version_fees = by_version.agg(
        F.sum("price").alias("fee"), some("plan_known").alias("booked")
    )
    return version_fees.join(users, "userid", "semi")
