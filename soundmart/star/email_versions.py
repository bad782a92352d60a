"""An SCD Type 2 user dimension that tracks email changes, with exactly one current version per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, struct, when

from soundmart.functions.text import exceeds_max_length
from soundmart.operators.joins import lookup, union_all
from soundmart.operators.ordering import OrderedScan
from soundmart.routines.names import UPDATE_EMAIL
from soundmart.schema import BIGINT, BOOLEAN, DATE, INT, TEXT_255, Table
from soundmart.scratch import materialize
from soundmart.tables import USERS

EMAIL_VERSIONS = Table(
    "dim_user_email",
    {
        "userid": BIGINT,
        "version": INT,
        "email": TEXT_255,
        "startdate": DATE,
        "enddate": DATE,
        "iscurrent": BOOLEAN,
        "opened_by": BIGINT,
    },
    key=("userid", "version"),
)


def build_initial_versions(users: DataFrame) -> DataFrame:
    """Build version 1 for every user, with null start and end dates."""
    return EMAIL_VERSIONS.padded(
        users.withColumns({"version": lit(1), "iscurrent": lit(True)})
    )


def merge_email_changes(versions: DataFrame, calls: DataFrame) -> DataFrame:
    """Merge `update_user_email` calls into the dimension. Each closes the current version and inserts a new one.

    Calls with an unknown user, or an email that is too long or unchanged, are skipped. Each version stores the `seq`
    of the call that created it in `opened_by`, and only later calls are applied, so the merge is idempotent.
    """
    calls = calls.filter(
        (col("routine") == UPDATE_EMAIL) & ~exceeds_max_length(USERS, "email")
    )
    scan = OrderedScan(calls, "seq")
    changes = materialize(
        _get_effective_changes(versions.filter("iscurrent"), calls, scan)
    )
    new_versions = scan.number(changes, ["userid"], "step").selectExpr(
        "userid",
        "int(version + step) AS version",
        "email",
        "date(called_at) AS startdate",
        "seq AS opened_by",
    )
    close_dates = new_versions.selectExpr(
        "userid", "version - 1 AS version", "startdate AS closed_on"
    )
    merged = union_all([versions, new_versions]).join(
        close_dates, ["userid", "version"], "left"
    )
    end_date = coalesce("enddate", "closed_on")
    return merged.withColumns(
        {"enddate": end_date, "iscurrent": isnull(end_date)}
    ).select(EMAIL_VERSIONS.columns)


def _get_effective_changes(
    current_versions: DataFrame, calls: DataFrame, scan: OrderedScan
) -> DataFrame:
    """Return the unmerged calls that change the user's email, each with that user's stored `version`."""
    stored = current_versions.selectExpr(
        "userid", "version", "email AS stored_email", "opened_by"
    )
    new_calls = lookup(calls, stored, ["userid"], "inner", spread_by="seq").filter(
        "opened_by IS NULL OR seq > opened_by"
    )
    with_previous = scan.max_before(
        new_calls, ["userid"], previous=struct("seq", "email")
    )
    previous_email = when(isnull("previous"), col("stored_email")).otherwise(
        col("previous.email")
    )
    changes = with_previous.filter(~equal_null("email", previous_email))
    return changes.select("userid", "version", "email", "called_at", "seq")
