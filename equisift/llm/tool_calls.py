"""Parse, validate and topologically sort a turn's tool calls, and serialize canonical JSON."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from itertools import count
from typing import Any

from equisift.errors import SettingsError

Schema = Mapping[str, Any]

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each JSON Schema constraint to the type it applies to and a predicate that checks it.
_CONSTRAINT_CHECKS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_OTHER_KEYWORDS = {"type", "enum", "items", "properties", "additionalProperties"}
_ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "$schema",
}


def canonical_json(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_schema(schema: Schema | bool) -> Schema | bool:
    """Normalize a schema's numbers the same way as call arguments, so that 1.0 matches 1.

    Schemas that `iter_schema_violations` cannot enforce are rejected here, before any task runs.
    """
    try:
        schema = _parse_json(json.dumps(schema, default=dict))
        _validate_schema_supported(schema)
    except (AttributeError, TypeError, ValueError, re.error) as error:
        raise SettingsError(f"a tool's schema cannot be used: {error}") from error
    return schema


def _get_type_names(schema: Schema) -> list[str]:
    types = schema.get("type", list(_JSON_TYPES))
    return [types] if isinstance(types, str) else types


def _validate_schema_supported(schema: Schema | bool) -> None:
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _CONSTRAINT_CHECKS.keys()
        - _OTHER_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported keywords {', '.join(sorted(unknown))}")
    if unknown := set(_get_type_names(schema)) - _JSON_TYPES.keys():
        raise ValueError(f"unknown types {', '.join(sorted(unknown))}")
    re.compile(schema.get("pattern", ""))
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        _validate_schema_supported(subschema)


def iter_schema_violations(
    value: Any, schema: Schema | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and failing keyword of each JSON Schema violation in `value`."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path} not allowed"]
        return
    if not any(
        type(value) in _JSON_TYPES[type_name] for type_name in _get_type_names(schema)
    ):
        yield f"{path} type"
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path} enum"
    for keyword, (type_name, check) in _CONSTRAINT_CHECKS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[type_name]
            and not check(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        for key, item in sorted(value.items()):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(item, subschema, f"{path}.{key}")


def parse_tool_calls(calls_json: str, tool_schemas: Mapping[str, Schema]) -> list[dict]:
    """Parse a JSON array of tool calls, returning each one's level, message and validation errors.

    A call's topological level is higher than those of its dependencies in the array. `needs` lists
    all its dependencies, including any that are not in the array.
    """
    try:
        raw_calls = _parse_json(calls_json.strip() or "[]")
    except ValueError:
        raw_calls = [calls_json]
    raw_calls = (
        []
        if raw_calls is None
        else raw_calls if isinstance(raw_calls, list) else [raw_calls]
    )
    calls = [_validate_call(call, tool_schemas) for call in raw_calls]
    index_by_id = {
        call["id"]: index for index, (call, _) in reversed(list(enumerate(calls)))
    }
    dependencies = [call["depends_on"] for call, _ in calls]
    levels = _levels(
        [
            [index_by_id[dep] for dep in deps if dep in index_by_id]
            for deps in dependencies
        ]
    )
    return [
        {
            "call_id": call["id"],
            "name": call["name"],
            "level": levels.get(index, len(calls)),
            "index": index,
            "needs": call["depends_on"],
            "message": canonical_json({**call, "role": "tool_call"}),
            "problems": errors + ["dependency_cycle"] * (index not in levels),
        }
        for index, (call, errors) in enumerate(calls)
    ]


def _parse_json(text: str) -> Any:
    """Parse JSON, rejecting values with no canonical form. Whole-number floats become integers."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number)
        canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def _validate_call(
    call: Any, tool_schemas: Mapping[str, Schema]
) -> tuple[dict, list[str]]:
    call = call if isinstance(call, dict) else {"arguments": call}
    function = call["function"] if isinstance(call.get("function"), dict) else call
    call_id = _coerce_identifier(call.get("id"))
    name = _coerce_identifier(function.get("name"))
    deps = call.get("depends_on") or []
    deps = {
        _coerce_identifier(dep) for dep in (deps if isinstance(deps, list) else [deps])
    }
    arguments = function.get("arguments", {})
    if isinstance(arguments, str):
        with suppress(ValueError):
            arguments = _parse_json(arguments)

    if call_id is None or name is None:
        errors = ["malformed_call"]
    elif name not in tool_schemas:
        errors = ["unknown_tool"]
    else:
        errors = [
            f"invalid_arguments: {violation}"
            for violation in iter_schema_violations(arguments, tool_schemas[name])
        ]
    deps = sorted(deps - {None})
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": deps,
    }, errors


def _coerce_identifier(value: Any) -> str | None:
    return str(value) if type(value) in (str, int) else None


def _levels(dependencies: Sequence[Sequence[int]]) -> dict[int, int]:
    """Compute topological levels with Kahn's algorithm, omitting calls in or downstream of a cycle."""
    sorter = TopologicalSorter(dict(enumerate(dependencies)))
    levels = {}
    with suppress(CycleError):
        sorter.prepare()
    for level in count():
        if not (ready := sorter.get_ready()):
            return levels
        levels.update(dict.fromkeys(ready, level))
        sorter.done(*ready)
