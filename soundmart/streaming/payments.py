"""Tables maintained incrementally from the payments stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    date_sub,
    explode,
    expr,
    min_by,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from soundmart.functions.aggregates import sum_columns
from soundmart.functions.dates import month_start
from soundmart.operators.joins import lookup, union_all, drop_nulls
from soundmart.operators.loading import (
    INSERTED,
    classify_rows,
    get_rejection_counts,
    screened,
)
from soundmart.operators.pruning import prune_by_spans
from soundmart.plans.ingest import parse_incoming_records, record_quarantine
from soundmart.plans.ledger import record_new_plays, play_ledger
from soundmart.quality.records import filter_table_records
from soundmart.schema import BIGINT, BOOLEAN, DATE, Table
from soundmart.sources.base import Source, read_parents
from soundmart.sources.store import TableStore, Transaction
from soundmart.star.payers import compute_paid_periods, summarize_payments
from soundmart.streaming.changelog import Changelog
from soundmart.streaming.sink import changes_into_store, into_store
from soundmart.tables import PAYMENTS, PLANS, USERS

PAID_PERIODS = Changelog(
    "paid_periods",
    {"userid": BIGINT, "startdate": DATE, "enddate": DATE, "iscurrent": BOOLEAN},
    key=("userid",),
)

STREAMED_PAYMENTS = Table(
    "streamed_payments", {**PAYMENTS.domains, "record_id": BIGINT}, key=("record_id",)
)
REJECTED_PAYMENTS = record_quarantine(STREAMED_PAYMENTS)

SEEN_PAYMENTS = Table(
    "seen_payments",
    {"payment_id": BIGINT, "user_id": BIGINT, "date": DATE},
    cluster_by=("date",),
)
PERIOD_PLAYS = Table(
    "period_plays",
    {"user_id": BIGINT, "date": DATE, "records": BIGINT, "totalplays": BIGINT},
)
SEEN_PLAYS = play_ledger("seen_plays", "userid", "playdate", "playcount")

_PERIOD_KEY = ["user_id", "date"]
_USAGE_COLUMNS = ["records", "totalplays"]
_MAX_PERIOD_DAYS = 31


def build_paid_periods_writer(
    payments: DataFrame, operational: Source, store: TableStore, as_of: date
) -> DataStreamWriter:
    """Build a writer that upserts each known payer's paid period. Streaming state holds one summary per payer."""

    def process_batch(tables: Transaction, updated_summaries: DataFrame) -> None:
        periods = compute_paid_periods(
            updated_summaries, operational.read(PLANS), as_of
        )
        PAID_PERIODS.upsert(
            tables, periods.join(operational.read(USERS), "userid", "semi")
        )

    return changes_into_store(
        summarize_payments(payments), store, PAID_PERIODS.table.name, process_batch
    )


def ingest_payments(
    records: DataFrame, operational: Source, store: TableStore
) -> DataStreamWriter:
    """Build a writer that appends valid payments whose ID is not already in `operational` or an earlier record.

    Duplicate IDs resolve to the valid record with the lowest `record_id`. Records that are malformed, have no ID, or
    reference an unknown user or plan are quarantined.
    """

    def process_batch(tables: Transaction, raw_records: DataFrame) -> None:
        parsed = parse_incoming_records(raw_records, PAYMENTS)
        parents = read_parents(operational, PAYMENTS)
        with screened(
            classify_rows(
                parsed, PAYMENTS, operational.read(PAYMENTS), parents, "record_id"
            )
        ) as batch:
            if get_rejection_counts(batch.outcomes):
                tables.append(REJECTED_PAYMENTS, batch.refused)
            if batch.outcomes[INSERTED]:
                existing = tables.read(STREAMED_PAYMENTS).select(
                    "payment_id", col("record_id").alias("stored_from")
                )
                is_duplicate = col("stored_from") <= col("record_id")
                to_append = lookup(
                    _deduplicate_payments(batch.accepted),
                    existing,
                    ["payment_id"],
                    "anti",
                    is_duplicate,
                )
                tables.append(STREAMED_PAYMENTS, to_append)

    return into_store(
        filter_table_records(records, PAYMENTS),
        store,
        STREAMED_PAYMENTS.name,
        process_batch,
    )


def read_streamed_payments(source: Source) -> DataFrame:
    """Read streamed payments, deduplicated by `payment_id`. Out-of-order files can leave duplicates in the table."""
    return _deduplicate_payments(source.read(STREAMED_PAYMENTS))


def build_payment_usage_writer(
    payments: DataFrame, plays: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a writer that counts the plays in each payment's one-month period, regardless of arrival order.

    A native stream-stream join would have to buffer every play or drop late ones. Instead, each micro-batch joins new
    periods to all plays in their date range, and existing periods to new plays, so each pair is counted exactly once.
    """
    periods = drop_nulls(payments, *_PERIOD_KEY).select(SEEN_PAYMENTS.columns)
    events = union_all([periods, drop_nulls(plays, "userid", "playdate")])
    return into_store(events, store, PERIOD_PLAYS.name, _update_payment_usage)


def read_payment_usage(source: Source) -> DataFrame:
    """Return every payment seen so far, with the `records` and `totalplays` for its period."""
    usage = (
        source.read(PERIOD_PLAYS)
        .groupBy(_PERIOD_KEY)
        .agg(*sum_columns(*_USAGE_COLUMNS))
    )
    return lookup(
        source.read(SEEN_PAYMENTS), usage, _PERIOD_KEY, spread_by="payment_id"
    ).fillna(0, _USAGE_COLUMNS)


def _deduplicate_payments(payments: DataFrame) -> DataFrame:
    first_record = min_by(struct(*STREAMED_PAYMENTS.columns), "record_id").alias(
        "first"
    )
    return payments.groupBy("payment_id").agg(first_record).select("first.*")


def _update_payment_usage(tables: Transaction, events: DataFrame) -> None:
    payments = drop_nulls(events, "payment_id")
    plays = drop_nulls(events, "playid")
    period_start_range = (date_sub("playdate", _MAX_PERIOD_DAYS), "playdate")
    existing_payments = prune_by_spans(
        tables.read(SEEN_PAYMENTS), "date", events, "date", period_start_range
    )
    existing_periods = existing_payments.select(_PERIOD_KEY).distinct()
    existing_plays = prune_by_spans(
        tables.read(SEEN_PLAYS), "playdate", payments, ("date", add_months("date", 1))
    )

    new_periods = (
        tables.append(SEEN_PAYMENTS, payments)
        .select(_PERIOD_KEY)
        .distinct()
        .join(existing_periods, _PERIOD_KEY, "anti")
    )
    new_plays = record_new_plays(tables, SEEN_PLAYS, plays)
    all_plays = union_all([existing_plays, new_plays])
    tables.append(
        PERIOD_PLAYS,
        _count_plays_by_period(new_periods, all_plays).union(
            _count_plays_by_period(existing_periods, new_plays)
        ),
    )


def _count_plays_by_period(periods: DataFrame, plays: DataFrame) -> DataFrame:
    """Count the records and total plays in each period.

    A period overlaps up to two calendar months, so joining on month leaves at most 62 candidate periods per user-day.
    """
    daily_plays = plays.groupBy(col("userid").alias("user_id"), "playdate").agg(
        count("*").alias("records"), F.sum("playcount").alias("totalplays")
    )
    period_months = periods.withColumn(
        "month", explode(array(month_start("date"), add_months(month_start("date"), 1)))
    )
    in_period = expr("date <= playdate AND playdate < add_months(date, 1)")
    matched = lookup(
        daily_plays.withColumn("month", month_start("playdate")),
        period_months,
        ["user_id", "month"],
        "inner",
        in_period,
    )
    return matched.groupBy(_PERIOD_KEY).agg(*sum_columns(*_USAGE_COLUMNS))
