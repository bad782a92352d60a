"""Erase user accounts from a warehouse, keeping their payments and plays with a null user id to preserve totals.

A store retains the files of earlier versions, and this library never deletes them. The result is therefore written to
a new root that has never contained the accounts. Erasure is complete only once the old root is removed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    md5,
    regexp_extract_all,
    when,
)

from soundmart import tables
from soundmart.operators.joins import flag_matches, lookup, union_all
from soundmart.operators.skew import is_broadcastable
from soundmart.plans.etl import LOAD_LOG
from soundmart.plans.increments import MERGED_PLAYS
from soundmart.plans.ingest import record_quarantine
from soundmart.plans.play_fact import PLAY_QUARANTINE
from soundmart.plans.refresh import Warehouse
from soundmart.plans.transfer import EXTRACT_LOG
from soundmart.routines.batch import CALL_OUTCOMES
from soundmart.schema import BIGINT, TEXT, Table
from soundmart.scratch import staged
from soundmart.session import run_concurrently
from soundmart.sources.store import TableStore, Transaction
from soundmart.star.email_versions import EMAIL_VERSIONS

_COUNT_COLUMNS = (
    "rows_before",
    "rows_deleted",
    "rows_unlinked",
    "rows_after",
    "rows_without_user",
)
ERASURE_REPORT = Table(
    "erasure_report", {"table_name": TEXT, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)}
)


@dataclass(frozen=True)
class KeepRule:
    """Keep a table unchanged because it contains no account data."""

    table: Table

    def apply(self, df: DataFrame, erased_ids: DataFrame) -> DataFrame:
        """Return the input unchanged."""
        return df


@dataclass(frozen=True)
class DeleteRule:
    """Delete rows whose `user` is erased. The `spread_by` column distributes a skewed user's rows across tasks."""

    table: Table
    user: str = "userid"
    spread_by: str | None = None

    def apply(self, df: DataFrame, erased_ids: DataFrame) -> DataFrame:
        """Drop the erased users' rows. Rows with a null user id are kept."""
        return lookup(
            df, erased_ids, {self.user: "userid"}, "anti", spread_by=self.spread_by
        )


@dataclass(frozen=True)
class UnlinkRule:
    """Keep erased users' rows but null out their `user` and `personal` columns. See `DeleteRule` for `spread_by`."""

    table: Table
    user: str
    spread_by: str
    personal: tuple[str, ...] = ()

    def apply(self, df: DataFrame, erased_ids: DataFrame) -> DataFrame:
        """Return all rows, with the user id and personal columns set to null for erased users."""
        flagged_df = flag_matches(
            df, erased_ids, {self.user: "userid"}, "_erased", self.spread_by
        )
        not_erased = ~col("_erased")
        return flagged_df.withColumns(
            {name: when(not_erased, col(name)) for name in (self.user, *self.personal)}
        )


@dataclass(frozen=True)
class DeleteMentionsRule:
    """Delete rejected CSV records that mention an erased user. Any number in a malformed record may be a user id."""

    table: Table

    def apply(self, df: DataFrame, erased_ids: DataFrame) -> DataFrame:
        """Drop records whose raw text contains a number matching an erased user id."""
        records = df.withColumn("_digest", md5("record_text"))
        numbers = explode(
            regexp_extract_all("record_text", lit("(?<![0-9])-?[0-9]+"), 0)
        )
        mentions = records.select("_digest", "record_id", numbers.alias("number"))
        mentions = mentions.withColumn("userid", col("number").try_cast("bigint"))
        matched_digests = (
            lookup(mentions, erased_ids, ["userid"], "semi", spread_by="record_id")
            .select("_digest")
            .distinct()
        )
        return lookup(
            records, matched_digests, ["_digest"], "anti", spread_by="record_id"
        )


_CATALOGUE_TABLES = (
    tables.ARTISTS,
    tables.ALBUMS,
    tables.TRACKS,
    tables.PREMIUM_FEATURES,
    tables.PLANS,
)
_USER_VERSION_TABLES = (tables.DIM_USER, tables.DIM_USER_HISTORY)
_NON_PERSONAL_STAR_TABLES = [
    table for table in tables.STAR_TABLES if "userid" not in table.domains
]

RULES = (
    DeleteRule(tables.USERS),
    DeleteRule(tables.PLAYLISTS, spread_by="playlistid"),
    DeleteRule(tables.LIKES, spread_by="likeid"),
    DeleteRule(tables.SUBSCRIPTIONS, "user_id", spread_by="start_date"),
    DeleteRule(EMAIL_VERSIONS, spread_by="version"),
    *(DeleteRule(table) for table in _USER_VERSION_TABLES),
    *(DeleteRule(table.quarantine()) for table in _USER_VERSION_TABLES),
    UnlinkRule(tables.PAYMENTS, "user_id", "payment_id"),
    UnlinkRule(tables.FACT_SUBSCRIPTION, "userid", "payment_id"),
    UnlinkRule(tables.FACT_SUBSCRIPTION.quarantine(), "userid", "payment_id"),
    UnlinkRule(tables.PLAYS, "userid", "playid"),
    UnlinkRule(tables.FACT_PLAYS, "userid", "playid"),
    UnlinkRule(PLAY_QUARANTINE, "userid", "playid"),
    # Calls must stay in the log, or the next replay would apply them again.
    UnlinkRule(CALL_OUTCOMES, "userid", "seq", personal=("email", "title")),
    *(
        DeleteMentionsRule(record_quarantine(table))
        for table in tables.DELIVERED_TABLES
        if table not in _CATALOGUE_TABLES
    ),
    *(
        KeepRule(table)
        for table in (
            *_CATALOGUE_TABLES,
            *_NON_PERSONAL_STAR_TABLES,
            LOAD_LOG,
            EXTRACT_LOG,
            MERGED_PLAYS,
        )
    ),
    *(KeepRule(record_quarantine(table)) for table in _CATALOGUE_TABLES),
    *(KeepRule(table.quarantine()) for table in _NON_PERSONAL_STAR_TABLES),
)


def erase_users(warehouse: Warehouse, users: DataFrame, output: Warehouse) -> DataFrame:
    """Copy both stores to `output`, erasing the `userid`s in `users`, and report on each table with a user column.

    Null and duplicate ids are ignored. `output` must be new or contain a previous attempt with the same ids: each
    store is committed atomically, so reruns are idempotent. A stored table with no entry in `RULES`, such as a
    streaming table, fails the job before anything is written. Reports identify no users and are not copied.
    """
    if output.star.root == warehouse.star.root:
        raise ValueError(
            "The erased warehouse needs a root of its own, since the old one keeps its earlier files"
        )
    if not (warehouse.operational.exists() or warehouse.star.exists()):
        raise FileNotFoundError(
            f"Neither {warehouse.operational.root} nor {warehouse.star.root} is a table store"
        )
    store_pairs = (
        (warehouse.operational.begin(), output.operational),
        (warehouse.star.begin(), output.star),
    )
    table_names = {name for source, _ in store_pairs for name in source.base.folders}
    if unknown_tables := table_names.difference(rule.table.name for rule in RULES):
        raise ValueError(
            f"There is no rule for erasing users from {sorted(unknown_tables)}"
        )

    with staged(users.select(col("userid").cast("bigint")).distinct()) as erased_ids:
        for source, target in store_pairs:
            _apply_erasure_rules(source, target, erased_ids)
    user_rules = [rule for rule in RULES if isinstance(rule, DeleteRule | UnlinkRule)]
    reports = [
        _build_report_row(rule, source, target)
        for source, target in store_pairs
        for rule in user_rules
        if source.has(rule.table)
    ]
    return union_all([ERASURE_REPORT.empty(users.sparkSession), *reports])


def _apply_erasure_rules(
    source: Transaction, target: TableStore, erased_ids: DataFrame
) -> None:
    # Broadcasting the ids avoids a shuffle, so the rows keep their table's existing layout.
    keep_layout = is_broadcastable(erased_ids)
    with target.transaction() as txn:

        def write_table(
            rule: KeepRule | DeleteRule | UnlinkRule | DeleteMentionsRule,
        ) -> None:
            txn.replace(
                rule.table,
                rule.apply(source.read(rule.table), erased_ids),
                keep_layout=keep_layout,
            )

        run_concurrently(
            target.spark,
            {
                rule: partial(write_table, rule)
                for rule in RULES
                if source.has(rule.table)
            },
        )


def _build_report_row(
    rule: DeleteRule | UnlinkRule, source: Transaction, target: TableStore
) -> DataFrame:
    """Build a table's report row from counts of its stored user column before and after erasure."""
    before = source.read(rule.table).select(isnull(rule.user).alias("before"))
    after = target.read(rule.table).select(isnull(rule.user).alias("after"))
    return union_all([before, after]).agg(
        lit(rule.table.name).alias("table_name"),
        count("before").alias("rows_before"),
        (count("before") - count("after")).alias("rows_deleted"),
        (count_if("after") - count_if("before")).alias("rows_unlinked"),
        count("after").alias("rows_after"),
        count_if("after").alias("rows_without_user"),
    )
