"""JSON utilities for tool calls: strict parsing, canonical serialization and validation with a JSON Schema subset."""

import json
import math
import re
from collections.abc import Callable, Iterator

MAX_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each keyword to the type it applies to (None for any type) and its validation predicate.
_ASSERTIONS = {
    "type": (
        None,
        lambda value, type_names: any(
            type(value) in _TYPES[name] for name in _ensure_list(type_names)
        ),
    ),
    "enum": (None, lambda value, options: canonical(value) in map(canonical, options)),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "exclusiveMinimum": ("number", lambda value, limit: value > limit),
    "exclusiveMaximum": ("number", lambda value, limit: value < limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "uniqueItems": (
        "array",
        lambda value, enabled: not enabled
        or len(set(map(canonical, value))) == len(value),
    ),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_SUBSCHEMA_KEYWORDS = {"items", "additionalProperties"}
_COMBINATOR_KEYWORDS = {"allOf", "anyOf", "oneOf"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "deprecated",
    "format",
}
_SUPPORTED_KEYWORDS = {
    "properties",
    "$ref",
    "$defs",
    *_ASSERTIONS,
    *_SUBSCHEMA_KEYWORDS,
    *_COMBINATOR_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
}


def _ensure_list(names: str | list[str]) -> list[str]:
    return [names] if isinstance(names, str) else names


def _normalize_value(value, depth: int = 0):
    """Recursively convert whole-number floats to integers, so that 1, 1.0 and 1e0 serialize identically."""
    if depth > MAX_DEPTH:
        raise ValueError("nested too deeply")
    if isinstance(value, dict):
        return {
            name: _normalize_value(member, depth + 1) for name, member in value.items()
        }
    if isinstance(value, list):
        return [_normalize_value(item, depth + 1) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        raise ValueError("not a finite number")
    return (
        int(value)
        if isinstance(value, float) and value.is_integer() and abs(value) < 2**53
        else value
    )


def _reject_duplicate_keys(members: list[tuple[str, object]]) -> dict:
    if len(value := dict(members)) < len(members):
        raise ValueError("a name is repeated")
    return value


def parse_strict_json(text: str):
    """Parse JSON. Raise ValueError on invalid syntax or Unicode, duplicate keys, non-finite numbers or deep nesting."""
    try:
        value = _normalize_value(
            json.loads(text, object_pairs_hook=_reject_duplicate_keys), depth=2
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical(value).encode()
    return value


def canonical(value) -> str:
    """Serialize to canonical JSON: keys sorted by code point, no whitespace, minimal escaping and shortest numbers."""
    return json.dumps(
        _normalize_value(value),
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def resolve_schema(root_schema: dict | bool) -> dict | bool:
    """Return the schema with each ``$ref`` to its ``$defs`` inlined, as ``iter_violations`` requires.

    Rejects schemas that can't be fully enforced: those with unknown keywords, or dangling or circular references.
    """

    def resolve(schema: dict | bool, ref_stack: tuple[str, ...]) -> dict | bool:
        if isinstance(schema, bool):
            return schema
        if unsupported := schema.keys() - _SUPPORTED_KEYWORDS | set(
            _ensure_list(schema.get("type", []))
        ) - set(_TYPES):
            raise ValueError(
                f"unsupported in a tool schema: {', '.join(sorted(unsupported))}"
            )
        resolved = {
            **{name: schema[name] for name in schema.keys() & _ASSERTIONS.keys()},
            **{
                name: resolve(schema[name], ref_stack)
                for name in schema.keys() & _SUBSCHEMA_KEYWORDS
            },
            **{
                name: [resolve(subschema, ref_stack) for subschema in schema[name]]
                for name in schema.keys() & _COMBINATOR_KEYWORDS
            },
            "properties": {
                name: resolve(subschema, ref_stack)
                for name, subschema in schema.get("properties", {}).items()
            },
        }
        if "$ref" in schema:
            name = schema["$ref"].removeprefix("#/$defs/")
            if name in ref_stack or name not in root_schema.get("$defs", {}):
                raise ValueError(
                    f"unsupported in a tool schema: the reference to {schema['$ref']}"
                )
            resolved.setdefault("allOf", []).append(
                resolve(root_schema["$defs"][name], (*ref_stack, name))
            )
        return resolved

    return resolve(root_schema, ())


def iter_violations(
    value, schema: dict | bool, is_exempt: Callable[[object], bool], path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation in ``value``. Values passing ``is_exempt`` match any type."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or is_exempt(value):
        return
    for keyword, (json_type, is_valid) in _ASSERTIONS.items():
        applies = keyword in schema and (
            json_type is None or type(value) in _TYPES[json_type]
        )
        if applies and not is_valid(value, schema[keyword]):
            yield f"{path}: {keyword}"
    if all(
        any(iter_violations(value, option, is_exempt))
        for option in schema.get("anyOf", [True])
    ):
        yield f"{path}: anyOf"
    if (
        "oneOf" in schema
        and sum(
            not any(iter_violations(value, option, is_exempt))
            for option in schema["oneOf"]
        )
        != 1
    ):
        yield f"{path}: oneOf"
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, is_exempt, path)
    if isinstance(value, dict):
        for name, member in value.items():
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                member, property_schema, is_exempt, f"{path}.{name}"
            )
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), is_exempt, f"{path}[{index}]"
            )
