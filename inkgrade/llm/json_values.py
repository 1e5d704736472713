"""Strict JSON parsing, JSON Schema validation and canonical serialisation."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator
from decimal import Context, Decimal
from fractions import Fraction
from urllib.parse import unquote

import pyarrow.compute as pc

Schema = dict | bool

# Numbers are parsed exactly, with at most this many digits on each side of the decimal point.
_MAX_DECIMAL_PLACES = 500
_EXACT_CONTEXT = Context(prec=2 * _MAX_DECIMAL_PLACES + 1)
# With $ref, a small schema can expand to exponentially many rules, so validation has a step budget.
_FREE_STEPS, _STEPS_PER_CHARACTER = 10_000, 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float, Decimal),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Keywords that bound a value or its length, mapped to (applicable type, comparison operator).
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_ANNOTATION_KEYWORDS = {
    "$comment",
    "$defs",
    "$id",
    "$schema",
    "default",
    "definitions",
    "deprecated",
    "description",
    "discriminator",
    "examples",
    "format",
    "readOnly",
    "title",
    "writeOnly",
}
_STRUCTURAL_KEYWORDS = {
    "$ref",
    "additionalProperties",
    "items",
    "prefixItems",
    "properties",
    "required",
}

_encode_json = json.JSONEncoder(ensure_ascii=False).encode


def _parse_number(text: str) -> int | Decimal:
    """Parse a JSON number to its exact value, regardless of notation."""
    try:
        value = Decimal(text)
        rounded = value.quantize(
            Decimal(1).scaleb(-_MAX_DECIMAL_PLACES), context=_EXACT_CONTEXT
        ).normalize(_EXACT_CONTEXT)
    except ArithmeticError as error:
        raise ValueError("a number is too large") from error
    if rounded != value:
        raise ValueError("a number is too fine, or none at all")
    return int(rounded) if rounded == rounded.to_integral_value() else rounded


def _parse_object(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key occurs twice")
    return members


def canonical(value: object) -> str:
    """Serialise to JSON with sorted keys, minimal escaping and no whitespace or redundant zeros."""
    if isinstance(value, dict):
        members = (
            f"{_encode_json(key)}:{canonical(value[key])}" for key in sorted(value)
        )
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        return f"[{','.join(map(canonical, value))}]"
    return str(value).lower() if isinstance(value, Decimal) else _encode_json(value)


def parse(text: str | None) -> object:
    """Parse JSON text, returning whole numbers as integers.

    Raises ValueError for missing or invalid JSON, duplicate keys, numbers with more than 500 digits
    on either side of the decimal point, lone surrogates and excessive nesting.
    """
    number_hooks = dict.fromkeys(
        ("parse_float", "parse_int", "parse_constant"), _parse_number
    )
    try:
        value = json.loads(text or "", object_pairs_hook=_parse_object, **number_hooks)
        canonical([[value]]).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def _resolve_ref(root: Schema, reference: str) -> Schema:
    """Resolve a JSON pointer such as ``#/$defs/Point`` against ``root``."""
    document, *segments = unquote(reference).split("/")
    if document != "#":
        raise ValueError(f"{reference} is not a pointer into the schema itself")
    for segment in segments:
        name = segment.replace("~1", "/").replace("~0", "~")
        root = root[int(name) if isinstance(root, list) else name]
    return root


def _has_match(pattern: str, text: str) -> bool:
    """Search ``text`` in linear time with Arrow's RE2; unsupported patterns raise ValueError."""
    pattern = re.sub(
        r"\\u(\w{4})|\\.", lambda m: rf"\x{{{m[1]}}}" if m[1] else m[0], pattern
    )
    return pc.match_substring_regex(text, pattern).as_py()


def _satisfies_keyword(
    value: object, keyword: str, constraint, root: Schema, step_budget: Iterator[int]
) -> bool:
    if keyword in _BOUND_KEYWORDS:
        json_type, compare = _BOUND_KEYWORDS[keyword]
        applies = type(value) in _TYPES[json_type]
        return not applies or compare(
            value if json_type == "number" else len(value), constraint
        )
    match keyword:
        case "type":
            type_names = [constraint] if isinstance(constraint, str) else constraint
            return any(type(value) in _TYPES[name] for name in type_names)
        case "enum":
            return canonical(value) in map(canonical, constraint)
        case "const":
            return canonical(value) == canonical(constraint)
        case "pattern":
            return not isinstance(value, str) or _has_match(constraint, value)
        case "multipleOf" if constraint > 0:
            applies = type(value) in _TYPES["number"]
            return not applies or Fraction(str(value)) % Fraction(str(constraint)) == 0
        case "uniqueItems":
            applies = constraint and isinstance(value, list)
            return not applies or len(set(map(canonical, value))) == len(value)
        case "not":
            return any(_validate_node(value, constraint, "$", root, step_budget))
        case "anyOf" | "oneOf" | "allOf":
            n_valid = sum(
                not any(_validate_node(value, subschema, "$", root, step_budget))
                for subschema in constraint
            )
            return {
                "anyOf": n_valid > 0,
                "oneOf": n_valid == 1,
                "allOf": n_valid == len(constraint),
            }[keyword]
    raise ValueError(f"the schema keyword {keyword} is not supported")


def iter_violations(value: object, schema: Schema) -> Iterator[str]:
    """Yield each JSON Schema violation in ``value`` as ``path: keyword``.

    Raises instead of accepting the value on an external ``$ref``, an unsupported keyword, a pattern
    with look-around or backreferences, or when validation exceeds a step budget that scales with
    the size of the value.
    """
    step_budget = range(_FREE_STEPS + _STEPS_PER_CHARACTER * len(canonical(value)))
    return _validate_node(value, schema, "$", schema, iter(step_budget))


def _validate_node(
    value: object, schema: Schema, path: str, root: Schema, step_budget: Iterator[int]
) -> Iterator[str]:
    if next(step_budget, None) is None:
        raise ValueError("the schema takes too many steps")
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    for keyword in sorted(schema.keys() - _ANNOTATION_KEYWORDS - _STRUCTURAL_KEYWORDS):
        if not _satisfies_keyword(value, keyword, schema[keyword], root, step_budget):
            yield f"{path}: {keyword}"
    if "$ref" in schema:
        yield from _validate_node(
            value, _resolve_ref(root, schema["$ref"]), path, root, step_budget
        )
    if isinstance(value, list):
        prefix_items = schema.get("prefixItems", [])
        for i, item in enumerate(value):
            subschema = (
                prefix_items[i] if i < len(prefix_items) else schema.get("items", True)
            )
            yield from _validate_node(
                item, subschema, f"{path}[{i}]", root, step_budget
            )
    if isinstance(value, dict):
        missing = (name for name in schema.get("required", []) if name not in value)
        yield from (f"{path}.{name}: required" for name in missing)
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from _validate_node(
                value[name], subschema, f"{path}.{name}", root, step_budget
            )
