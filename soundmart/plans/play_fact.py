"""Incremental load of the play fact table. Plays that are already stored are filtered out by ID before enrichment."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    shiftright,
    when,
)

from soundmart.functions.aggregates import max_columns, sum_or_zero
from soundmart.functions.dates import month_start
from soundmart.functions.durations import listening_time
from soundmart.operators.joins import lookup, drop_nulls
from soundmart.operators.loading import (
    ALREADY_STORED,
    INSERTED,
    NULL_KEY,
    ORPHAN,
    ValidatedBatch,
    get_rejection_counts,
    set_aside,
)
from soundmart.operators.sizing import estimate_num_tasks
from soundmart.operators.skew import ROWS_PER_SALT, HotKeys, is_broadcastable
from soundmart.scratch import COMPACT_CODEC, staged
from soundmart.session import run_concurrently
from soundmart.sources.base import Target
from soundmart.star.listening import (
    deduplicate_plays,
    find_hot_users_and_tracks,
    join_tracks,
    get_track_durations,
    with_user_version,
)
from soundmart.tables import DIM_TIME, DIM_TRACK, DIM_USER_HISTORY, FACT_PLAYS, PLAYS

UNDATED = "undated"
UNKNOWN_TRACK = "unknown_track"

PLAY_QUARANTINE = PLAYS.quarantine()

# Play columns needed by the fact table. `received_at`, the largest column, is read only for rejected plays.
_VALUE_COLUMNS = ("userid", "trackid", "playdate", "playcount")

_OUTCOMES = (UNDATED, NULL_KEY, ORPHAN, UNKNOWN_TRACK, INSERTED)

# Above this many months per write task, the cost of small files outweighs the benefit of skipping the shuffle.
MAX_MONTHS_PER_TASK = 64

# Each write task splits its rows across monthly partitions, so it gets this multiple of the usual row count.
_BUCKETS_PER_WRITER = 4


@dataclass(frozen=True)
class NewPlays:
    """Plays that are not yet stored. `rows` may contain duplicates, and `distinct` is the deduplicated count.

    `offered` is the full input, `delivered` is its row count, and `dates` holds its min and max play dates.
    `already_stored` is the number of distinct plays that were skipped.
    """

    rows: DataFrame
    distinct: int
    dates: DataFrame
    offered: DataFrame
    delivered: int
    already_stored: int


@contextmanager
def unstored_plays(plays: DataFrame, stored: DataFrame) -> Iterator[NewPlays]:
    """Yield the plays whose ID is not in `stored`.

    IDs are compared as bitmaps, in a pass that also collects counts and the date range. The full rows are joined and
    staged only if the input contains both new and stored plays.
    """
    # Collect dates as strings because Spark supports a wider date range than Python.
    date_range = (
        array(F.min("first"), F.max("last")).cast("array<string>").alias("span")
    )
    id_counts = (sum_or_zero(bit_count(name)).alias(name) for name in ("new", "stored"))
    observation = Observation()
    row_counts = (
        sum_or_zero("deliveries").alias("all"),
        F.max("deliveries").alias("most"),
    )
    bitmaps = _compare_id_bitmaps(plays, stored).observe(
        observation, date_range, *id_counts, *row_counts
    )
    with ExitStack() as stack:
        blocks = stack.enter_context(
            staged(
                bitmaps.filter("new != 0").select("block", "new"),
                compression=COMPACT_CODEC,
            )
        )
        metrics, df = observation.get, plays.select("playid", *_VALUE_COLUMNS)
        if not metrics["new"]:
            df = df.limit(0)
        elif metrics["most"] > ROWS_PER_SALT:
            # Salting cannot spread duplicates of one play, so deduplicate them map-side when there are many.
            df = deduplicate_plays(df)
        if metrics["new"] and metrics["stored"]:
            is_new = (_id_block() == col("block")) & (
                _id_bit().bitwiseAND(col("new")) != 0
            )
            df = stack.enter_context(
                staged(df.join(blocks, is_new, "semi"), compression=COMPACT_CODEC)
            )
        date_bounds = lit(metrics["span"]).cast("array<date>")
        dates = plays.sparkSession.range(1, numPartitions=1).select(
            explode(date_bounds).alias("date")
        )
        yield NewPlays(
            df, metrics["new"], dates, plays, metrics["all"], metrics["stored"]
        )


def append_to_play_fact(
    target: Target, plays: NewPlays, ignoring: Collection[str] = ()
) -> Counter[str]:
    """Append new plays that match the time and track dimensions, quarantine the rest, and return outcome counts.

    Plays with an outcome in `ignoring` are neither quarantined nor counted. All outcomes are counted before
    anything is written, and only accepted plays are joined to their user version.
    """
    outcomes = +Counter({ALREADY_STORED: plays.already_stored})
    if not plays.distinct:
        return outcomes
    # The time dimension has at most one row per date, so it is safe to broadcast.
    days = broadcast(target.read(DIM_TIME).select("date", "dateid"))
    num_writers = estimate_num_tasks(target.spark, plays.distinct / _BUCKETS_PER_WRITER)
    hot = find_hot_users_and_tracks(plays.rows, num_writers)
    writes = {}
    with _stage_new_plays(plays, target.read(DIM_TRACK), days, hot) as (
        batch,
        num_months,
    ):
        outcomes += Counter(
            {
                name: count
                for name, count in batch.outcomes.items()
                if name not in ignoring
            }
        )
        if outcomes[INSERTED]:
            versions = target.read(DIM_USER_HISTORY).select("userid", "startdate")
            fact = _build_fact_rows(batch.accepted.drop("outcome"), versions, days, hot)
            # A shuffle join with the user versions already leaves well-sized partitions, so skip repartitioning.
            keep_layout = num_months <= MAX_MONTHS_PER_TASK and not is_broadcastable(
                versions
            )
            writes[FACT_PLAYS] = partial(target.append, FACT_PLAYS, fact, keep_layout)
        if get_rejection_counts(outcomes):
            rejected = batch.refused.filter(~col("reason").isin(*ignoring)).drop(
                "seconds"
            )
            writes[PLAY_QUARANTINE] = partial(
                _quarantine, target, rejected, plays.offered
            )
        run_concurrently(target.spark, writes)
    return outcomes


def with_rejection_reason(
    plays: DataFrame, tracks: DataFrame, reason_column: str, *track_columns: str
) -> DataFrame:
    """Add `listeningtime`, the given track columns, and any rejection reason as `reason_column` to each play."""
    reason = when(isnull("playdate"), UNDATED).when(
        isnull("track_known"), UNKNOWN_TRACK
    )
    joined = join_tracks(plays, _known(tracks, *track_columns), "left")
    return joined.withColumns(
        {reason_column: reason, "listeningtime": listening_time()}
    ).drop("track_known")


def _id_block() -> Column:
    """Return the index of a play's 64-ID bitmap block. Null IDs count as one play in an out-of-range sentinel block."""
    return coalesce(shiftright("playid", 6), lit(2**62))


def _id_bit() -> Column:
    return expr("shiftleft(1L, int(zeroifnull(playid) & 63))")


def _compare_id_bitmaps(plays: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `new` and `stored` bitmaps, row count (`deliveries`) and date range per `block` of incoming IDs."""
    block = _id_block().alias("block")
    bitmap = bit_or(_id_bit())
    date_bounds = (F.min("playdate").alias("first"), F.max("playdate").alias("last"))
    incoming = plays.groupBy(block).agg(
        bitmap.alias("offered"), F.count("*").alias("deliveries"), *date_bounds
    )
    # The fact files are not sorted by ID, so shuffling raw IDs is cheaper than shuffling partial bitmaps.
    stored_ids = drop_nulls(stored.select("playid"), "playid").repartition(_id_block())
    joined = incoming.join(
        stored_ids.groupBy(block).agg(bitmap.alias("held")), "block", "left"
    )
    return joined.selectExpr(
        "*",
        "offered & ~zeroifnull(held) AS new",
        "offered & zeroifnull(held) AS stored",
    )


@contextmanager
def _stage_new_plays(
    plays: NewPlays, tracks: DataFrame, days: DataFrame, hot: HotKeys
) -> Iterator[tuple[ValidatedBatch, int]]:
    """Stage one row per new play with its `seconds` and `outcome`, and estimate the number of distinct months.

    Duplicates share a track ID, so deduplication reuses the shuffle for the track join. If that leaves more rows than
    distinct IDs, some records with the same ID conflict, and the plays are deduplicated by ID instead.
    """
    known_tracks = _known(tracks)
    if not is_broadcastable(known_tracks):
        salted_plays, salted_tracks, join_keys = hot.salted(
            plays.rows, known_tracks, {"trackid": "trackid"}
        )
        by_track = salted_plays.repartition(
            estimate_num_tasks(salted_plays.sparkSession, plays.distinct), *join_keys
        )
        deduplicated = by_track.groupBy(*join_keys, "playid").agg(
            *max_columns("userid", "playdate", "playcount")
        )
        with _stage_with_outcomes(
            deduplicated.join(salted_tracks, list(join_keys), "left"), days
        ) as (batch, num_months):
            if batch.outcomes.total() == plays.distinct:
                yield batch, num_months
                return
    with _stage_with_outcomes(
        join_tracks(deduplicate_plays(plays.rows), known_tracks, "left", hot), days
    ) as (batch, num_months):
        yield batch, num_months


@contextmanager
def _stage_with_outcomes(
    plays: DataFrame, days: DataFrame
) -> Iterator[tuple[ValidatedBatch, int]]:
    """Validate and stage plays already joined to their tracks, counting outcomes and months in the same pass."""
    outcome = (
        when(isnull("playdate"), UNDATED)
        .when(isnull("playid"), NULL_KEY)
        .when(isnull("dateid"), ORPHAN)
        .when(isnull("track_known"), UNKNOWN_TRACK)
        .otherwise(INSERTED)
    )
    validated = lookup(plays, days, {"playdate": "date"}).select(
        "playid", *_VALUE_COLUMNS, "seconds", outcome.alias("outcome")
    )
    counts = (count_if(col("outcome") == name).alias(name) for name in _OUTCOMES)
    observation = Observation()
    num_months = approx_count_distinct(month_start("playdate")).alias("months")
    with staged(
        validated.observe(observation, num_months, *counts), compression=COMPACT_CODEC
    ) as df:
        yield ValidatedBatch(
            df, +Counter({name: observation.get[name] for name in _OUTCOMES})
        ), observation.get["months"]


def _build_fact_rows(
    plays: DataFrame, versions: DataFrame, days: DataFrame, hot: HotKeys
) -> DataFrame:
    """Convert accepted plays to fact rows. Derived columns are added after the shuffle."""
    enriched = lookup(
        with_user_version(plays, versions, hot=hot), days, {"playdate": "date"}
    )
    return enriched.withColumns(
        {"listeningtime": listening_time(), "playmonth": month_start("playdate")}
    )


def _quarantine(target: Target, refused: DataFrame, offered: DataFrame) -> None:
    """Write rejected plays to the quarantine table with their `received_at` timestamps."""
    with staged(refused) as rejected:
        source_records = lookup(
            offered.select("playid", "received_at"),
            rejected,
            ["playid"],
            "semi",
            nulls_match=True,
        )
        arrival_times = source_records.groupBy("playid").agg(
            *max_columns("received_at")
        )
        set_aside(
            target,
            PLAY_QUARANTINE,
            lookup(rejected, arrival_times, ["playid"], nulls_match=True),
        )


def _known(tracks: DataFrame, *columns: str) -> DataFrame:
    return get_track_durations(tracks, *columns).withColumn("track_known", lit(True))
