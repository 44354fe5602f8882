"""Column functions for splitting and strictly parsing CSV lines.

Spark's CSV reader silently applies one schema to all files by position, repairs broken quoting and reads ``1.0`` in
an integer column as null. Ingestion needs stricter behaviour: every line is either parsed exactly or reported as
invalid. These vectorised UDFs run Arrow kernels on whole batches, with no per-row Python,
and are over twice as fast as the same rules written with Spark's regular expressions and array functions.
"""

import sys
from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.schema import MISSING_VALUE_TOKENS, to_ddl

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reasons a record can fail to parse, in order of precedence.
PARSE_ERROR_REASONS = ("malformed", "bad_number", "missing_integer")

# Field categories for type inference, ordered so that the maximum in a column determines its type.
WHOLE_NUMBER, MISSING, OTHER_NUMBER, TEXT = range(4)

NUMBER_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

_FIELD_PATTERN = r'(?:(?:"[^"]*")+|[^",][^,]*|)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\z"
_INTEGER_TYPES = {"tinyint": pa.int8(), "smallint": pa.int16(), "int": pa.int32()}

# A fraction only parses to an integral double if it underflows or has more significant digits than these types hold.
_NONZERO_PATTERN = r"\A[^eE]*[1-9]"
_EXCESS_PRECISION_PATTERN = rf"{_NONZERO_PATTERN}[0-9.]{{12,}}[1-9]"


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    return F.arrow_udf(_split_fields_batch, "array<string>")(line)


def classify_fields(line: Column | str) -> Column:
    """Classify each field of a CSV line as ``WHOLE_NUMBER``, ``MISSING``, ``OTHER_NUMBER`` or ``TEXT``."""
    return F.arrow_udf(_classify_fields_batch, "array<tinyint>")(line)


def parse_record(
    line: str,
    width: str,
    positions: str,
    types: Mapping[str, str],
    always_filled: Collection[str],
    include_values: bool = True,
) -> Column:
    """Parse a CSV line into a struct of the columns in ``types``, followed by ``reason`` and ``bad_column``.

    The line must have ``width`` fields. The ``positions`` array holds each column's zero-based field index, or -1 if
    it is absent. ``reason`` is null for a valid record and otherwise the first of ``PARSE_ERROR_REASONS`` that applies;
    ``bad_column`` is the leftmost column with that error. If ``include_values`` is false, only those two are returned.
    """
    output_types = {
        **(types if include_values else {}),
        "reason": "string",
        "bad_column": "string",
    }

    @F.arrow_udf(to_ddl(output_types))
    def parse_records_udf(
        lines: pa.Array, widths: pa.Array, field_positions: pa.Array
    ) -> pa.Array:
        positions_by_column = (
            _to_numpy(field_positions.flatten())
            .reshape(len(lines), len(types))
            .T.copy()
        )
        columns = _parse_records_batch(
            lines, _to_numpy(widths), positions_by_column, types, always_filled
        )
        return pa.StructArray.from_arrays(
            [columns[name] for name in output_types], list(output_types)
        )

    # Mark the UDF as nondeterministic so that Spark does not re-parse every line for each filter on the result.
    return parse_records_udf.asNondeterministic()(line, width, positions)


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _split_and_encode(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split lines into dictionary-encoded fields and return ``(offsets, codes, dictionary)``.

    Field ``j`` of line ``i`` is ``dictionary[codes[offsets[i] + j]]``. Flight data has such low cardinality that
    working on the distinct values makes all later steps nearly free.
    """
    tokens = pc.split_pattern(lines, ",")
    line_offsets = _to_numpy(tokens.offsets)

    # A comma inside quotes is not a delimiter. Only tokens with an odd number of quotes affect the quoting state: one
    # that starts with a quote opens or closes a quoted field, and any other closes one or is plain text.
    has_odd_quotes = _to_numpy(pc.count_substring(tokens.values, '"')) & 1 == 1
    toggles_quote = has_odd_quotes & _to_numpy(pc.starts_with(tokens.values, '"'))
    closes_quote = has_odd_quotes & ~toggles_quote
    closes_quote[line_offsets[1:] - 1] = True
    toggle_counts = np.cumsum(toggles_quote, dtype=np.int32)
    ends_field = (
        toggle_counts - np.maximum.accumulate(toggle_counts * closes_quote)
    ) & 1 == 0

    field_offsets = np.append(0, np.flatnonzero(ends_field) + 1)
    comma = pa.scalar(",", lines.type)
    fields = pc.binary_join(
        pa.ListArray.from_arrays(field_offsets, tokens.values), comma
    ).dictionary_encode()
    unquoted = pc.replace_substring(
        pc.utf8_slice_codeunits(fields.dictionary, 1, -1), '""', '"'
    )
    dictionary = pc.if_else(
        pc.starts_with(fields.dictionary, '"'), unquoted, fields.dictionary
    )
    return (
        np.searchsorted(field_offsets, line_offsets),
        _to_numpy(fields.indices),
        dictionary,
    )


def _is_missing(strings: pa.Array) -> pa.Array:
    return pc.is_in(strings, pa.array(MISSING_VALUE_TOKENS))


def _null_unless_matches(strings: pa.Array, pattern: str) -> pa.Array:
    return pc.if_else(pc.match_substring_regex(strings, pattern), strings, None)


def _cast_to_types(strings: pa.Array) -> dict[str, pa.Array]:
    """Cast strings to each supported type, returning null for values that are missing or invalid for the type."""
    numbers = _null_unless_matches(strings, NUMBER_PATTERN).cast(pa.float64())
    values_by_type = {
        "string": pc.if_else(_is_missing(strings), None, strings),
        "double": pc.if_else(pc.is_finite(numbers), numbers, None),
    }
    is_underflow = pc.and_(
        pc.equal(numbers, 0), pc.match_substring_regex(strings, _NONZERO_PATTERN)
    )
    exact = pc.if_else(
        pc.or_(
            is_underflow, pc.match_substring_regex(strings, _EXCESS_PRECISION_PATTERN)
        ),
        None,
        numbers,
    )
    for dtype, arrow_type in _INTEGER_TYPES.items():
        truncated = exact.cast(arrow_type, safe=False)
        values_by_type[dtype] = pc.if_else(pc.equal(truncated, exact), truncated, None)
    return values_by_type


def _split_fields_batch(lines: pa.Array) -> pa.Array:
    offsets, codes, dictionary = _split_and_encode(lines)
    return pa.ListArray.from_arrays(offsets, dictionary.take(codes))


def _classify_fields_batch(lines: pa.Array) -> pa.Array:
    offsets, codes, dictionary = _split_and_encode(lines)
    integers = _null_unless_matches(dictionary, r"\A[+-]?0*\d{1,19}\z").cast(
        pa.decimal128(19, 0)
    )
    fits_int64 = pc.and_(
        pc.greater_equal(integers, -(2**63)), pc.less_equal(integers, 2**63 - 1)
    ).fill_null(False)
    masks = (
        fits_int64,
        _is_missing(dictionary),
        pc.match_substring_regex(dictionary, NUMBER_PATTERN),
    )
    categories = np.select(
        [_to_numpy(mask) for mask in masks], [WHOLE_NUMBER, MISSING, OTHER_NUMBER], TEXT
    )
    return pa.ListArray.from_arrays(offsets, categories.astype(np.int8)[codes])


def _parse_records_batch(
    lines: pa.Array,
    widths: np.ndarray,
    positions: np.ndarray,
    types: Mapping[str, str],
    always_filled: Collection[str],
) -> dict[str, pa.Array]:
    """Parse and validate a batch of lines. ``positions`` and the per-field matrices have shape (columns, lines)."""
    offsets, codes, dictionary = _split_and_encode(lines)
    is_well_formed = _to_numpy(pc.match_substring_regex(lines, _VALID_LINE_PATTERN)) & (
        np.diff(offsets) == widths
    )
    is_present = is_well_formed & (positions >= 0)
    field_codes = codes.take(offsets[:-1] + positions, mode="clip")

    values_by_type = _cast_to_types(dictionary)
    columns = {
        name: _masked_take(values_by_type[dtype], field_codes[i], is_present[i])
        for i, (name, dtype) in enumerate(types.items())
    }

    is_null = is_present & [_to_numpy(column.is_null()) for column in columns.values()]
    is_missing = _to_numpy(_is_missing(dictionary))[field_codes]
    cast_failed = is_null & ~is_missing
    missing_required = (
        is_null & is_missing & [[name in always_filled] for name in types]
    )
    line_errors = np.array(
        [~is_well_formed, cast_failed.any(axis=0), missing_required.any(axis=0)]
    )
    field_errors = np.where(cast_failed.any(axis=0), cast_failed, missing_required)
    first_bad_column = np.where(field_errors, positions, widths).argmin(axis=0)

    columns["reason"] = _masked_take(
        pa.array(PARSE_ERROR_REASONS),
        line_errors.argmax(axis=0),
        line_errors.any(axis=0),
    )
    columns["bad_column"] = _masked_take(
        pa.array(list(types)), first_bad_column, field_errors.any(axis=0)
    )
    return columns


def _masked_take(
    values: pa.Array, indices: np.ndarray, is_valid: np.ndarray
) -> pa.Array:
    return values.take(pa.array(indices, mask=~is_valid))
