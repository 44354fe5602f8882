"""Format conversations with tool calls as canonical JSON, placing each tool result after its call.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, an array of ``id``, ``name`` and
JSON ``arguments``. A message with the role ``tool`` is a tool result and references its call by ``tool_call_id``.
"""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flightmart.llm.staging import lookup
from flightmart.llm.tasks import prepare_workers, sanitise_utf8
from flightmart.llm.tool_arguments import (
    VALIDATED_CALL_SCHEMA,
    validate_calls,
    require_supported_schema,
)
from flightmart.operators.joins import null_safe_join
from flightmart.operators.numbering import add_row_numbers_by_order
from flightmart.workspace import checkpoint

ROLES = ("system", "user", "assistant", "tool")
CALL_FIELDS = ("id", "name", "arguments")

_CALL_KEYS = ["conv_id", "call_id"]


def format_chats(
    messages: DataFrame, schemas: Mapping[str, Mapping], part_messages: int = 1000
) -> DataFrame:
    """Validate conversations and serialise them as canonical JSON.

    Returns one row per conversation: ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and ``json``.
    A conversation with more than ``part_messages`` messages is split across rows, so none has to fit in one task.

    ``schemas`` maps each tool to the JSON Schema of its arguments. Messages are ordered by turn. The calls in a
    message are sorted in dependency order, and their results follow in the same order, regardless of when they
    arrived. The JSON is compact, with sorted keys.

    Invalid records are not dropped. Instead, ``problems`` lists the validation errors for the whole conversation:
    ``unknown_role``, ``missing_turn``, ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments``,
    ``circular_reference``, ``unknown_reference``, ``forward_reference``, ``missing_call_id``, ``repeated_call_id``,
    ``missing_result``, ``repeated_result`` or ``orphan_result``. A reused call id resolves to its first call, and an
    unmatched result stays at its own turn. Identical rows are deduplicated. Ties within a turn are broken by content
    hash, and null turns sort last. Null text is treated as empty, and a null ``conv_id`` is a valid key.
    Text is never truncated, extra columns are ignored, and empty input produces empty output.
    """
    for schema in schemas.values():
        require_supported_schema(schema)
    # Compute links, parts and errors from metadata alone, so that text is only shuffled to assemble the output.
    validated_df = _validate_messages(messages, schemas)
    calls_without_args = F.transform("calls", lambda call: call.dropFields("arguments"))
    metadata_df = checkpoint(
        validated_df.drop("text").withColumn("calls", calls_without_args).distinct()
    )
    calls_df = metadata_df.selectExpr(
        "conv_id", "place", "posexplode(calls) AS (step, call)"
    )
    links_df = checkpoint(
        _match_calls_to_results(calls_df, metadata_df.where("role = 'tool'"))
    )
    overflow_parts_df = lookup(
        _assign_overflow_parts(metadata_df, links_df, part_messages)
    )

    n_calls = F.coalesce(F.array_size("calls"), F.lit(0)).alias("n_calls")
    message = F.struct(
        "anchor", "step", "place", n_calls, _message_json().alias("json")
    )
    chats_df = (
        null_safe_join(
            _add_sort_keys(validated_df, links_df),
            overflow_parts_df,
            ["conv_id", "place"],
            "left",
        )
        .groupBy("conv_id", F.expr("coalesce(part, 0) AS part"))
        .agg(F.sort_array(F.collect_set(message)).alias("messages"))
    )
    return null_safe_join(
        chats_df,
        lookup(_aggregate_validation_errors(metadata_df, calls_df, links_df)),
        ["conv_id"],
        "left",
    ).select(
        "conv_id",
        "part",
        F.expr("bigint(size(messages)) AS n_messages"),
        F.expr(
            "aggregate(messages.n_calls, 0L, (total, own) -> total + own) AS n_calls"
        ),
        F.expr("coalesce(problems, array()) AS problems"),
        F.concat(
            F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
        ).alias("json"),
    )


def _validate_messages(
    messages: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return the messages with validated ``calls`` and a ``place`` sort key that only duplicates share."""
    prepare_workers(messages.sparkSession)
    return_type = to_arrow_type(DataType.fromDDL(f"array<{VALIDATED_CALL_SCHEMA}>"))

    @F.arrow_udf(f"array<{VALIDATED_CALL_SCHEMA}>")
    def validate_calls_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                validate_calls(calls, schemas) if calls else None
                for calls in batch.to_pylist()
            ],
            return_type,
        )

    defaults = {
        "tool_calls": F.lit(None).cast(
            f"array<struct<{', '.join(f'{name}: string' for name in CALL_FIELDS)}>>"
        ),
        "tool_call_id": F.lit(None).cast("string"),
    }
    fields_sql = ", ".join(
        f"make_valid_utf8(call.{name}) AS {name}" for name in CALL_FIELDS
    )
    normalised_df = (
        messages.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in messages.columns
            }
        )
        .withColumn(
            "calls",
            F.expr(
                f"transform(array_compact(tool_calls), call -> struct({fields_sql}))"
            ),
        )
        .select(
            "conv_id",
            "turn",
            "role",
            sanitise_utf8(),
            "calls",
            F.col("tool_call_id").alias("call_id"),
        )
    )
    sort_key_sql = "struct(turn IS NULL AS is_last, turn, xxhash64(role, text, calls, call_id) AS content)"
    return normalised_df.withColumns(
        {"place": F.expr(sort_key_sql), "calls": validate_calls_udf("calls")}
    )


def _match_calls_to_results(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Count calls and results per conversation and call id, and add the first call's ``anchor`` and ``step``.

    Both sides are aggregated to one row per join key first, so a heavily reused id cannot cause join fan-out.
    """
    call_counts_df = (
        calls_df.where("call.id IS NOT NULL")
        .groupBy("conv_id", F.col("call.id").alias("call_id"))
        .agg(
            F.count("*").alias("n_asked"),
            F.min(F.struct("place", "step")).alias("owner"),
        )
        .selectExpr(*_CALL_KEYS, "n_asked", "owner.place AS anchor", "owner.step")
    )
    result_counts_df = results_df.groupBy(*_CALL_KEYS).agg(
        F.count("*").alias("n_answered")
    )
    return null_safe_join(
        call_counts_df, result_counts_df.hint("shuffle_hash"), _CALL_KEYS, "left"
    )


def _join_call_links(df: DataFrame, links_df: DataFrame) -> DataFrame:
    return null_safe_join(df, links_df.hint("shuffle_hash"), _CALL_KEYS, "left")


def _add_sort_keys(messages: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add the leading sort keys ``anchor`` and ``step``. Results inherit their call's; other messages use their own."""
    results_df = _join_call_links(messages.where("role = 'tool'"), links_df)
    combined_df = results_df.unionByName(
        messages.where("NOT role <=> 'tool'"), allowMissingColumns=True
    )
    return combined_df.withColumns(
        {"anchor": F.coalesce("anchor", "place"), "step": F.coalesce("step", F.lit(-1))}
    )


def _assign_overflow_parts(
    metadata_df: DataFrame, links_df: DataFrame, part_messages: int
) -> DataFrame:
    """Return the ``part`` number of each message that overflows the first part of its conversation."""
    oversized_df = (
        metadata_df.groupBy("conv_id").count().where(F.col("count") > part_messages)
    )
    keyed_df = _add_sort_keys(
        null_safe_join(
            metadata_df.drop("calls"), lookup(oversized_df), ["conv_id"], "left_semi"
        ),
        links_df,
    )
    numbered_df = add_row_numbers_by_order(
        keyed_df, ["conv_id", "anchor", "step", "place"], "number"
    )
    offsets_df = numbered_df.groupBy("conv_id").agg(F.min("number").alias("first"))
    parts_df = null_safe_join(numbered_df, lookup(offsets_df), ["conv_id"])
    return parts_df.selectExpr(
        "conv_id", "place", f"(number - first) DIV {part_messages} AS part"
    ).where("part > 0")


def _message_json() -> Column:
    calls_sql = "transform(calls, call -> struct(call.arguments AS arguments, call.id AS id, call.name AS name))"
    return F.expr(
        f"to_json(struct(text AS content, role, call_id AS tool_call_id, {calls_sql} AS tool_calls),"
        " map('ignoreNullFields', 'true'))"
    )


def _aggregate_validation_errors(
    validated_df: DataFrame, calls_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Collect the sorted, distinct error codes into ``problems`` for each conversation that has errors."""
    references_df = _join_call_links(
        calls_df.selectExpr("conv_id", "place", "explode(call.needs) AS call_id"),
        links_df,
    )
    results_df = _join_call_links(
        validated_df.where("role = 'tool'").select(*_CALL_KEYS), links_df
    )
    checks = (
        (
            validated_df,
            f"if(role IN {ROLES}, NULL, 'unknown_role'), if(turn IS NULL, 'missing_turn', NULL)",
        ),
        (calls_df, "call.problem, if(call.id IS NULL, 'missing_call_id', NULL)"),
        (
            links_df,
            "if(n_asked > 1, 'repeated_call_id', NULL), if(n_answered IS NULL, 'missing_result', NULL)",
        ),
        (
            results_df,
            "if(anchor IS NULL, 'orphan_result', NULL), if(n_answered > 1, 'repeated_result', NULL)",
        ),
        (
            references_df,
            "if(anchor IS NULL, 'unknown_reference', NULL), if(anchor > place, 'forward_reference', NULL)",
        ),
    )
    error_dfs = [
        df.selectExpr("conv_id", f"explode(array_compact(array({exprs}))) AS kind")
        for df, exprs in checks
    ]
    return (
        reduce(DataFrame.union, error_dfs)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_set("kind")).alias("problems"))
    )
