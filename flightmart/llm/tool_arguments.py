"""Argument canonicalisation, JSON Schema validation and dependency ordering for a message's tool calls."""

import heapq
import json
import re
from collections.abc import Iterator, Mapping

VALIDATED_CALL_SCHEMA = "struct<id: string, name: string, arguments: string, needs: array<string>, problem: string>"

# An argument of the form `{"$ref": "call_1"}` references the result of that call.
REFERENCE_KEY = "$ref"

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each supported JSON Schema keyword to the type it applies to (None for any) and its validator.
_KEYWORDS = {
    "type": (
        None,
        lambda value, names, _: any(
            type(value) in _TYPES[name] for name in _as_list(names)
        ),
    ),
    "enum": (
        None,
        lambda value, options, _: canonical_json(value) in map(canonical_json, options),
    ),
    "const": (
        None,
        lambda value, expected, _: canonical_json(value) == canonical_json(expected),
    ),
    "anyOf": (
        None,
        lambda value, subschemas, _: any(
            conforms_to_schema(value, subschema) for subschema in subschemas
        ),
    ),
    "minimum": ("number", lambda value, limit, _: value >= limit),
    "maximum": ("number", lambda value, limit, _: value <= limit),
    "minLength": ("string", lambda value, limit, _: len(value) >= limit),
    "maxLength": ("string", lambda value, limit, _: len(value) <= limit),
    "pattern": ("string", lambda value, pattern, _: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit, _: len(value) >= limit),
    "maxItems": ("array", lambda value, limit, _: len(value) <= limit),
    "items": (
        "array",
        lambda value, subschema, _: all(
            conforms_to_schema(item, subschema) for item in value
        ),
    ),
    "required": ("object", lambda value, names, _: value.keys() >= set(names)),
    "properties": (
        "object",
        lambda value, properties, _: all(
            conforms_to_schema(value[key], properties.get(key, True)) for key in value
        ),
    ),
    "additionalProperties": (
        "object",
        lambda value, subschema, schema: all(
            conforms_to_schema(value[key], subschema)
            for key in value.keys() - schema.get("properties", ())
        ),
    ),
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def canonical_json(value: object) -> str:
    """Serialise a value to JSON with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def require_supported_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if the schema uses an unsupported keyword that ``conforms_to_schema`` would ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS.keys() - _ANNOTATIONS:
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unsupported)}")
    subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in (
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        require_supported_schema(subschema)


def conforms_to_schema(value: object, schema: Mapping | bool) -> bool:
    """Return whether a JSON value satisfies a schema. A result reference satisfies any schema except ``False``."""
    if isinstance(schema, bool):
        return schema
    return _is_reference(value) or all(
        validator(value, schema[keyword], schema)
        for keyword, (json_type, validator) in _KEYWORDS.items()
        if keyword in schema and (json_type is None or type(value) in _TYPES[json_type])
    )


def validate_calls(calls: list[dict], schemas: Mapping[str, Mapping]) -> list[dict]:
    """Validate tool calls and return them as ``VALIDATED_CALL_SCHEMA`` records in dependency order.

    Ties keep their input order, and calls that are in a cycle or depend on one come last. ``needs`` lists the ids
    that a call references outside this message.
    """
    validated = [_validate_call(call, schemas) for call in calls]
    index_by_id = {
        call["id"]: idx for idx, call in reversed(list(enumerate(validated)))
    }
    dependencies = [
        {index_by_id[ref] for ref in call["needs"] if ref in index_by_id}
        for call in validated
    ]
    order = _topological_order(dependencies)
    for idx in sorted(set(range(len(validated))) - set(order)):
        validated[idx]["problem"] = "circular_reference"
        order.append(idx)
    for call in validated:
        call["needs"] = [ref for ref in call["needs"] if ref not in index_by_id]
    return [validated[idx] for idx in order]


def _validate_call(call: dict, schemas: Mapping[str, Mapping]) -> dict:
    try:
        arguments = json.loads(
            call["arguments"] or "{}",
            parse_float=_parse_json_number,
            object_pairs_hook=_parse_json_object,
        )
        # Encoding rejects lone surrogates, which JSON escapes can represent but UTF-8 cannot.
        canonical = canonical_json(arguments).encode()
        references = sorted(set(_iter_references(arguments)))
    except (ValueError, RecursionError):
        return call | {"needs": [], "problem": "malformed_arguments"}
    error = None
    if call["name"] not in schemas:
        error = "unknown_tool"
    elif not conforms_to_schema(arguments, schemas[call["name"]]):
        error = "invalid_arguments"
    return call | {
        "arguments": canonical.decode(),
        "needs": references,
        "problem": error,
    }


def _topological_order(dependencies: list[set[int]]) -> list[int]:
    """Sort call indices with Kahn's algorithm, always taking the earliest call with no unresolved dependencies."""
    dependents = [[] for _ in dependencies]
    for idx, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(idx)
    in_degree = [len(deps) for deps in dependencies]
    ready = [idx for idx, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for idx in dependents[order[-1]]:
            in_degree[idx] -= 1
            if not in_degree[idx]:
                heapq.heappush(ready, idx)
    return order


def _parse_json_number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def _parse_json_object(members: list[tuple[str, object]]) -> dict:
    if len(value := dict(members)) < len(members):
        raise ValueError("a key occurs twice")
    return value


def _is_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _iter_references(value: object) -> Iterator[str]:
    if _is_reference(value):
        yield value[REFERENCE_KEY]
    elif isinstance(value, (dict, list)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(child)


def _as_list(names: str | list[str]) -> list[str]:
    return [names] if isinstance(names, str) else names
