"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Whether a line ends inside quotes depends on whether it started inside them, which a task reading from the middle of a
file cannot know. Each split is therefore divided into chunks that are evaluated for both start states. The actual state
is then propagated across a file's chunks, and each line selects the matching result. No task has to hold a whole file,
or even a whole split.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightmart.operators.joins import broadcast_if_small
from flightmart.operators.partitions import repartition_by_row_count
from flightmart.sources.deliveries import BadRecordError
from flightmart.sources.tables import store
from flightmart.workspace import checkpoint, scratch_folder

# An unclosed quote would turn the rest of its file into one record, so records over this size raise an error.
MAX_RECORD_BYTES = 2**28

_CHUNK_KEY = ["path", "split_start", "piece"]
_CHUNK_BITS = 12
_BLOCK_BITS = 16

# An opening quote is only recognised at the start of a field. Inside a quoted field, "" is an escaped quote.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_FIELD_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}'
)
_OPEN_QUOTE_PATTERNS = {
    "open_from_outside": rf"\A{_UNCLOSED_FIELD_PATTERN}\z",
    "open_from_inside": rf'\A{_QUOTED_CONTENT_PATTERN}(?:"[^,]*+,{_UNCLOSED_FIELD_PATTERN})?\z',
}


def assemble_records(lines: DataFrame) -> DataFrame:
    """Convert the output of ``read_lines`` to one row per record, in file order, for ``parse_deliveries``.

    A line break inside quotes becomes a line feed in the field. ``line_breaks`` holds their count per record.
    """
    n_lines = lines.count()
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("scan_id")
    indexed_lines = lines.withColumn("scan_id", F.monotonically_increasing_id())
    chunked_lines = repartition_by_row_count(
        indexed_lines.withColumn("piece", F.shiftright("scan_id", _CHUNK_BITS)),
        n_lines,
        *_CHUNK_KEY,
    )
    transitions = chunked_lines.withColumns(
        {
            name: F.col("record_text").rlike(pattern)
            for name, pattern in _OPEN_QUOTE_PATTERNS.items()
        }
    )
    record_counts = {
        f"ended_{name}": F.count_if(~F.col(name)).over(chunk_window)
        for name in _OPEN_QUOTE_PATTERNS
    }
    with scratch_folder(lines.sparkSession) as staging_dir:
        line_states = store(
            _accumulate_quote_state(transitions, chunk_window).withColumns(
                record_counts
            ),
            "lines",
            staging_dir,
        )
        record_number = (
            F.col("records_before")
            + _resolve_quote_state("ended_")
            - (~_resolve_quote_state()).cast("int")
        )
        numbered_lines = line_states.join(
            broadcast_if_small(_compute_chunk_start_states(line_states)), _CHUNK_KEY
        ).withColumn("record", record_number)
        _validate_record_sizes(numbered_lines)

        block = F.shiftright("record", _BLOCK_BITS)
        sorted_lines_expr = "sort_array(collect_list(struct(split_start, scan_id, record_text))).record_text"
        return checkpoint(
            repartition_by_row_count(
                numbered_lines.withColumn("block", block), n_lines, "path", "block"
            )
            .groupBy("path", "block", "record")
            .agg(
                F.array_join(F.expr(sorted_lines_expr), "\n").alias("record_text"),
                F.expr("int(count(*) - 1) AS line_breaks"),
            )
            .sortWithinPartitions("path", "block", "record")
            .selectExpr("path", "block AS split_start", "record_text", "line_breaks")
        )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition up to and including that row.

    A transition preserves the state, toggles it or resets it to a fixed value. Only toggles since the last reset matter.
    """
    from_outside, from_inside = map(F.col, _OPEN_QUOTE_PATTERNS)
    parity_df = transitions.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    reset_state = F.when(from_outside == from_inside, from_outside != F.col("flipped"))
    last_reset_state = F.last(reset_state, ignorenulls=True).over(window)
    states = [
        F.coalesce(last_reset_state, F.lit(start_state)) != F.col("flipped")
        for start_state in (False, True)
    ]
    return parity_df.withColumns(dict(zip(_OPEN_QUOTE_PATTERNS, states))).drop(
        "flipped"
    )


def _compute_chunk_start_states(line_states: DataFrame) -> DataFrame:
    """Compute whether each chunk starts inside quotes, and how many records in its file end before it."""
    end_state_aggs = [
        F.max_by(name, "scan_id").alias(name)
        for state in _OPEN_QUOTE_PATTERNS
        for name in (state, f"ended_{state}")
    ]
    file_window = Window.partitionBy("path").orderBy("split_start", "piece")
    return checkpoint(
        _accumulate_quote_state(
            line_states.groupBy(*_CHUNK_KEY).agg(*end_state_aggs), file_window
        )
        .withColumn(
            "began_inside", F.lag("open_from_outside", default=False).over(file_window)
        )
        .withColumn(
            "records_before",
            F.sum(_resolve_quote_state("ended_")).over(file_window)
            - _resolve_quote_state("ended_"),
        )
        .select(*_CHUNK_KEY, "began_inside", "records_before")
    )


def _resolve_quote_state(prefix: str = "") -> Column:
    return F.expr(
        f"if(began_inside, {prefix}open_from_inside, {prefix}open_from_outside)"
    )


def _validate_record_sizes(numbered_lines: DataFrame) -> None:
    open_quote_lines = numbered_lines.filter(_resolve_quote_state())
    record_sizes = open_quote_lines.groupBy("path", "record").agg(
        F.expr("sum(octet_length(record_text) + 1) AS size")
    )
    if oversized_record := record_sizes.filter(
        F.col("size") > MAX_RECORD_BYTES
    ).first():
        raise BadRecordError(
            f"{oversized_record.path}, record {oversized_record.record}: a quote is not closed"
        )
