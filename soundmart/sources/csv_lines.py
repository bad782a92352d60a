"""Assemble CSV lines into records, processing large files in parallel across tasks.

Lines end with LF or CRLF. A quote opens a quoted field only at the start of the field, and the next unescaped quote
closes it if followed by a comma or end of line. Otherwise the field is unclosed: its record ends on the line where it
opened, and the next line starts a new record. A line therefore continues a record if it starts inside a quoted field
and the next unescaped quote is a valid closing quote.

Each line sets, preserves or toggles the quote state (whether a quoted field is open). A block of lines can therefore
be summarized by a few aggregates, which are all that the other blocks in the file need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from soundmart.functions.aggregates import sum_or_zero
from soundmart.functions.nulls import is_true
from soundmart.operators.sizing import ROW_BYTES, estimate_num_tasks
from soundmart.scratch import materialize, staged

LINES_PER_BLOCK = 8192

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS_WITH_UNCLOSED_QUOTE = (
    rf'(?:(?:"{_QUOTED_TEXT}"|(?!")[^,]*+),)*+"{_QUOTED_TEXT}\z'
)

_OPENS_QUOTE = rf"\A{_FIELDS_WITH_UNCLOSED_QUOTE}"
_NO_UNESCAPED_QUOTE = rf"\A{_QUOTED_TEXT}\z"
_CLOSES_QUOTE = rf'\A{_QUOTED_TEXT}"(?:,|\z)'
_CLOSES_AND_REOPENS_QUOTE = rf'\A{_QUOTED_TEXT}",{_FIELDS_WITH_UNCLOSED_QUOTE}'

_COMPRESSED_SUFFIX = r"(?i)\.(gz|bz2)\z"
_BYTE_ORDER_MARK_BYTES = 3
_BLOCK_KEYS = ["file_name", "block"]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all files under `paths` as lines for `assemble_records`. A split is the part of a file read by one task."""
    return spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
    )


def assemble_records(lines: DataFrame, *file_columns: str) -> DataFrame:
    """Return each record's `file_name`, zero-based `record_id` within the file, and exact `record_text`.

    Blank lines count as records. `file_columns` are pass-through columns that are constant within a file.
    Lines are sorted only within small blocks, and the number of tasks is based on their estimated in-memory size.
    """
    block = struct("split", expr(f"line div {LINES_PER_BLOCK}").alias("part"))
    # Line IDs depend on how splits are assigned to tasks, so stage the input to give both passes the same IDs.
    with staged(
        _with_quote_transitions(lines.withColumn("block", block))
    ) as staged_lines, staged(_compute_block_context(staged_lines)) as block_context:
        (total_bytes,) = block_context.agg(sum_or_zero("bytes_in_memory")).first()
        repartitioned = staged_lines.repartition(
            estimate_num_tasks(lines.sparkSession, total_bytes / ROW_BYTES),
            *_BLOCK_KEYS,
        )
        marked = _mark_record_boundaries(repartitioned.join(block_context, _BLOCK_KEYS))
        marked = materialize(
            marked.select(*file_columns, *_BLOCK_KEYS, "line", "text", "begun", "whole")
        )
    block_counts = marked.groupBy(_BLOCK_KEYS).agg(F.max("begun").alias("records"))
    record_offset = F.sum("records").over(_file_window()) - col("records")
    numbered = marked.join(
        materialize(block_counts.select(*_BLOCK_KEYS, record_offset.alias("earlier"))),
        _BLOCK_KEYS,
    )
    numbered = numbered.withColumn("record_id", expr("earlier + begun - 1"))

    record_keys = [*file_columns, "file_name", "record_id"]
    sorted_lines = sort_array(collect_list(struct("block", "line", "text")))["text"]
    multiline = (
        numbered.filter("NOT whole")
        .groupBy(record_keys)
        .agg(array_join(sorted_lines, "\n").alias("record_text"))
    )
    return (
        numbered.filter("whole")
        .select(*record_keys, col("text").alias("record_text"))
        .union(multiline)
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add `lone_quote` (has an unescaped quote), `flips` (toggles the state) and `decides` (the state set, if any)."""
    text = _strip_carriage_return(col("value"))
    flagged = lines.withColumn(
        "lone_quote",
        contains("value", lit('"')) & ~col("value").rlike(_NO_UNESCAPED_QUOTE),
    )
    open_if_outside = col("lone_quote") & text.rlike(_OPENS_QUOTE)
    open_if_inside = ~col("lone_quote") | when(
        text.rlike(_CLOSES_QUOTE), text.rlike(_CLOSES_AND_REOPENS_QUOTE)
    ).otherwise(open_if_outside)
    end_states = flagged.withColumns(
        {"if_outside": open_if_outside, "if_inside": open_if_inside}
    )
    transition_exprs = (
        "if_outside AND NOT if_inside AS flips",
        "if(if_outside = if_inside, if_inside, NULL) AS decides",
    )
    return end_states.selectExpr(*flagged.columns, *transition_exprs)


def _mark_record_boundaries(lines: DataFrame) -> DataFrame:
    """Add `text`, `begun` (running count of record starts in the block) and `whole` (is a single-line record)."""
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("line")
    reverse_window = Window.partitionBy(_BLOCK_KEYS).orderBy(desc("line"))

    is_unterminated = col("ends_file_midline") & isnull(lead("line").over(block_window))
    with_state = _with_quote_state(
        lines.withColumn("flips", col("flips").cast("int")),
        block_window,
        col("open_on_entry"),
    )
    with_state = with_state.withColumn(
        "text", _line_text(col("value"), is_unterminated)
    )
    closes_quote = when(col("lone_quote"), col("text").rlike(_CLOSES_QUOTE))
    closes_later = coalesce(
        _last_non_null_before(closes_quote, reverse_window), "closes_after_block"
    )

    is_continuation = col("open_before") & coalesce(closes_quote, closes_later)
    has_continuation = col("open_after") & closes_later
    flagged = with_state.withColumns(
        {"continues": is_continuation, "goes_on": has_continuation}
    )
    return flagged.withColumns(
        {
            "text": expr("if(goes_on, value, text)"),
            "begun": count_if(~col("continues")).over(block_window),
            "whole": expr("NOT (continues OR goes_on)"),
        }
    )


def _compute_block_context(lines: DataFrame) -> DataFrame:
    """Compute the context each block needs from the rest of its file. Lines are aggregated map-side."""

    def closes_quote(text: Column) -> Column:
        return when(col("lone_quote"), text.rlike(_CLOSES_QUOTE))

    line = col("line")
    state_setting_line = when(isnotnull("decides"), line)
    quote_line = when(col("lone_quote"), line)
    blocks = lines.groupBy(*_BLOCK_KEYS, "file_size").agg(
        F.sum(octet_length("value") + 1).alias("bytes"),
        count("*").alias("lines"),
        F.max(state_setting_line).alias("decided_at"),
        max_by("decides", state_setting_line).alias("decision"),
        count_if("flips").alias("flips"),
        min_by(closes_quote(col("value")), quote_line).alias("closes_if_cut_off"),
        min_by(closes_quote(_strip_carriage_return(col("value"))), quote_line).alias(
            "closes_if_ended"
        ),
        (F.min(quote_line) == F.max(line)).alias("quotes_only_last"),
    )
    # collect_list makes Spark sort its input, so run it separately on only the lines that toggle the state.
    toggles = (
        lines.filter("flips")
        .groupBy(_BLOCK_KEYS)
        .agg(collect_list(line).alias("flipped_at"))
    )
    num_later_toggles = zeroifnull(
        array_size(F.filter("flipped_at", lambda line_id: line_id > col("decided_at")))
    )
    blocks = blocks.join(toggles, _BLOCK_KEYS, "left").withColumn(
        "decides", col("decision") != (num_later_toggles % 2 == 1)
    )
    blocks = _with_quote_state(blocks, _file_window(), lit(False))

    # The reader strips line feeds and any BOM, so only the file size shows whether the last line is terminated.
    unaccounted_bytes = col("file_size") - F.sum("bytes").over(_file_window())
    is_last_block = isnull(lead("block").over(_file_window())) & ~col(
        "file_name"
    ).rlike(_COMPRESSED_SUFFIX)
    blocks = blocks.withColumn(
        "ends_file_midline",
        is_last_block & unaccounted_bytes.isin(-1, _BYTE_ORDER_MARK_BYTES - 1),
    )
    first_quote_closes = expr(
        "if(ends_file_midline AND quotes_only_last, closes_if_cut_off, closes_if_ended)"
    )
    closes_later = is_true(
        _last_non_null_before(
            first_quote_closes, Window.partitionBy("file_name").orderBy(desc("block"))
        )
    )
    return blocks.select(
        *_BLOCK_KEYS,
        "ends_file_midline",
        col("open_before").alias("open_on_entry"),
        closes_later.alias("closes_after_block"),
        (col("bytes") + col("lines") * (octet_length("file_name") + ROW_BYTES)).alias(
            "bytes_in_memory"
        ),
    )


def _with_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `open_before` and `open_after` to each line or block by applying later toggles to the last state set."""
    with_toggle_count = transitions.withColumn("all_flips", F.sum("flips").over(window))
    state_offset = last(
        col("decides").cast("int") - col("all_flips"), ignorenulls=True
    ).over(window)
    with_state = with_toggle_count.withColumn(
        "open_after",
        (coalesce(state_offset, initial_state.cast("int")) + col("all_flips")) % 2 == 1,
    )
    return with_state.withColumn(
        "open_before", coalesce(lag("open_after").over(window), initial_state)
    )


def _last_non_null_before(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy("block")


def _line_text(line: Column, is_unterminated: Column) -> Column:
    """Strip a trailing carriage return only if it is part of a CRLF line ending."""
    return when(is_unterminated, line).otherwise(_strip_carriage_return(line))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
