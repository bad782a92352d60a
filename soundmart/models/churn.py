"""Predict churn: which of a month's paying users will make no payment in the following two months.

Every earlier month with a known outcome contributes one training row per payer. Features are computed as of the end of
that month, so a play counts only if it had been received by then, both in training and in scoring.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    exp,
    expr,
    isnotnull,
    last_day,
    least,
    lit,
    ln,
    log1p,
    shiftright,
    some,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from soundmart.functions.dates import month_number
from soundmart.functions.nulls import is_true
from soundmart.operators.joins import union_all, drop_nulls
from soundmart.scratch import materialize
from soundmart.star.fees import with_price

CHURN_WINDOW_MONTHS = 2


def predict_churn_risk(
    payments: DataFrame, plays: DataFrame, plans: DataFrame, month: date
) -> DataFrame:
    """Predict the churn `risk` of each user who paid in `month` by logistic regression, using no later data."""
    month_end = last_day(lit(month))
    payments = payments.filter(col("date") <= month_end)
    plays = plays.filter(col("playdate") <= month_end)
    history = _build_features_and_labels(_aggregate_user_months(payments, plays, plans))
    age_months = month_number(lit(month)) - col("month")
    training_df = history.filter(age_months >= CHURN_WINDOW_MONTHS)
    scoring_df = history.filter(age_months == 0)

    (churn_rate,) = training_df.agg(avg("label")).first()
    if churn_rate in (None, 0, 1):
        return scoring_df.select(
            "user_id", lit(0.5 if churn_rate is None else churn_rate).alias("risk")
        )
    examples = training_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    # Round off floating-point noise, which depends on the order in which the executors' partial sums arrive.
    return scoring_df.select(
        "user_id", F.round(_churn_probability(model), 6).alias("risk")
    )


def churned(payments: DataFrame, month: date) -> DataFrame:
    """Return the observed `churned` label for each user who paid in `month`."""
    month_offset = month_number("date") - month_number(lit(month))
    in_window = col("date").between(
        month.replace(day=1), last_day(add_months(lit(month), CHURN_WINDOW_MONTHS))
    )
    by_user = drop_nulls(payments, "user_id").filter(in_window).groupBy("user_id")
    offsets = by_user.agg(
        F.min(month_offset).alias("first"), F.max(month_offset).alias("last")
    )
    return offsets.filter("first = 0").selectExpr("user_id", "last = 0 AS churned")


def _churn_probability(model: LogisticRegressionModel) -> Column:
    """Build an expression for the model's probability of label 1 from the `features` array.

    `model.transform` would serialize the model for the tasks along with its training summary. The summary references
    the session, which is not serializable once any of its jobs has observed metrics, as the load jobs do.
    """
    terms = (
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-(sum(terms) + model.intercept)))


def _aggregate_user_months(
    payments: DataFrame, plays: DataFrame, plans: DataFrame
) -> DataFrame:
    """Aggregate payments and plays per user and month. `days_played` is a bitmask of the days of the month."""
    priced_payments = with_price(payments, plans)
    on_time_plays = plays.filter(
        to_date("received_at") <= last_day("playdate")
    ).withColumnRenamed("userid", "user_id")
    events = drop_nulls(union_all([priced_payments, on_time_plays]), "user_id")
    return events.groupBy(
        "user_id", month_number(coalesce("date", "playdate")).alias("month")
    ).agg(
        F.max("date").alias("paid_on"),
        F.max("price").alias("price"),
        F.max(try_divide(col("amount").cast("double"), "price")).alias("months_bought"),
        some(col("amount") < 0).alias("refunded"),
        expr("bit_or(shiftleft(1L, day(playdate)))").alias("days_played"),
        F.max("playdate").alias("played_on"),
    )


def _build_features_and_labels(user_months: DataFrame) -> DataFrame:
    """Build `features` and `label` for each user-month with a payment. Windows run over one row per user-month."""
    features = array(*(feature.cast("double") for feature in _features().values()))
    label = (
        count("paid_on").over(_user_month_window(1, CHURN_WINDOW_MONTHS)) == 0
    ).cast("double")
    examples = drop_nulls(
        user_months.withColumns({"features": features, "label": label}), "paid_on"
    )
    return materialize(examples.select("user_id", "month", "features", "label"))


def _features() -> dict[str, Column]:
    cumulative_window = _user_month_window(Window.unboundedPreceding, 0)
    first_paid_month = F.min(when(isnotnull("paid_on"), col("month"))).over(
        cumulative_window
    )
    days_played = zeroifnull(bit_count("days_played"))
    prior_days_played = zeroifnull(F.sum(days_played).over(_user_month_window(-3, -1)))
    days_since_last_play = datediff(
        last_day("paid_on"), F.max("played_on").over(_user_month_window(-3, 0))
    )
    return {
        "months paid": ln(count("paid_on").over(cumulative_window)),
        "months since the first payment": log1p(col("month") - first_paid_month),
        "months paid of the last six": count("paid_on").over(_user_month_window(-5, 0)),
        "day of the payment": dayofmonth("paid_on"),
        "price of the plan": zeroifnull("price"),
        "paid several months ahead": is_true(col("months_bought").between(2.5, 12.5)),
        "paid less than the price": is_true(col("months_bought") < 0.95),
        "was refunded": is_true("refunded"),
        "listening days": log1p(days_played),
        "listening days from the 16th": log1p(
            zeroifnull(bit_count(shiftright("days_played", 16)))
        ),
        "listening days of the three months before": log1p(prior_days_played),
        "days since the last play": log1p(least(days_since_last_play, lit(120))),
    }


def _user_month_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("month").rangeBetween(start, end)
