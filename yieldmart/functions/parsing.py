"""Parse JSON, numbers and timestamps from untrusted text without failing the job.

These functions take and return Spark SQL expression strings, so they compose in ``selectExpr``.
"""

from __future__ import annotations

import re
import uuid
from functools import cache

from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

# Randomised so that input cannot forge the sentinel and close its JSON envelope early.
_SENTINEL = f"seal{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
# Match a possibly truncated JSON string, and a JSON number that is not in key position.
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_NUMBER_PATTERN = r"(?<!\d)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
_TAGGED_VALUE_PATTERN = r'(")s((?:[^"\\]++|\\.)*+")|"([^"]*+)"'
# Match decimals with at least 16 digits. Integers of any length are parsed without precision loss.
_HIGH_PRECISION_PATTERN = r"\.\d++(?<=[\d.]{17})"
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?$"


def parse_json(text: str, schema: str, exact: bool = False) -> str:
    """Parse ``text`` as ``schema``; null unless it is exactly one valid JSON value of that type.

    ``from_json`` alone accepts trailing content and returns partial results for truncated input.
    To detect both, the input is wrapped in a two-element array whose second element must parse as
    a sentinel. The sentinel occupies the schema's first value, which must be a string.

    Two cases fall back to slower parsing, one nesting level at a time. On a type mismatch,
    ``from_json`` drops the entire array, whereas the fallback nulls only the mismatched value.
    ``from_json`` also reads numbers into string fields via a double, which guarantees only 15
    digits; with ``exact``, longer numbers use the fallback to preserve precision. Both paths keep
    the last value of a duplicate key.

    The result is a generator expression that emits exactly one row. The optimizer cannot inline a
    generator into downstream filters, so each input is parsed only once.
    """
    is_array, field = re.match(
        r"(array<)?(?:struct<\s*(\w+): )?string", schema
    ).groups()
    sentinel_json = f'"{_SENTINEL}"'
    sentinel_expr = f"get(typed.{_SENTINEL}, 1)"
    if field:
        sentinel_json = f'{{"{field}":{sentinel_json}}}'
        sentinel_expr = f"{sentinel_expr}.{field}"
    if is_array:
        sentinel_json = f"[{sentinel_json}]"
        sentinel_expr = f"get({sentinel_expr}, 0)"
    fast_input = (
        f"if({text} rlike r'{_HIGH_PRECISION_PATTERN}', null, {text})"
        if exact
        else text
    )
    envelope = f"""concat('{{"{_SENTINEL}":[', {fast_input}, ',{sentinel_json}]}}')"""
    ddl = f"'struct<{_SENTINEL}: array<{schema}>, misfit: string>'"
    options = f"map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'misfit')"
    return f"""explode(transform(array(from_json({envelope}, {ddl}, {options})), typed -> case
        when typed is null or typed.misfit is not null then {_parse_by_layers(text, schema)}
        when {sentinel_expr} = '{_SENTINEL}' then typed.{_SENTINEL}[0]
    end))"""


@cache
def _parse_by_layers(text: str, schema: str) -> str:
    """Parse JSON one nesting level at a time, reading members as strings to avoid type mismatches.

    Read as strings, "[]" and an empty array are indistinguishable, and long numbers lose precision.
    So every string (key or value) is first tagged with an ``s`` prefix, and every number is quoted.
    """
    # Most corrupt records are just truncated, which a lenient parse detects much faster.
    complete_json = f"if(json_array_length(concat('[', {text}, ']')) = 1, {text}, null)"
    tagged = f"""regexp_replace({complete_json}, r'{_STRING_PATTERN}', '"s$1"')"""
    tagged = f"""regexp_replace({tagged}, r'{_STRING_PATTERN}|{_NUMBER_PATTERN}', '"$1$2"')"""
    items = f"""from_json(concat('[', {tagged}, ',"end"]'), 'array<string>', map({_STRICT_JSON_OPTIONS}))"""
    value = _parse_layer("items[0]", DataType.fromDDL(schema), 0)
    return f"transform(array({items}), items -> if(get(items, 1) = 'end', {value}, null))[0]"


def _parse_layer(tagged: str, data_type: DataType, depth: int) -> str:
    """Recursively parse tagged JSON as ``data_type``, yielding null on a type mismatch."""
    lambda_var = f"layer{depth}"
    if isinstance(data_type, ArrayType):
        elements = (
            f"from_json(if(startswith({tagged}, '['), {tagged}, null), 'array<string>')"
        )
        element = _parse_layer(lambda_var, data_type.elementType, depth + 1)
        return f"transform({elements}, {lambda_var} -> {element})"
    if isinstance(data_type, StructType):
        members = []
        for field in data_type:
            member = _parse_layer(
                f"{lambda_var}.s{field.name}", field.dataType, depth + 1
            )
            if isinstance(field.dataType, VariantType):
                has_key = f"array_contains(json_object_keys({tagged}), 's{field.name}')"
                member = (
                    f"if({has_key}, cast(coalesce({member}, 'null') as variant), null)"
                )
            members.append(f"'{field.name}', {member}")
        string_fields = ", ".join(f"s{name}: string" for name in data_type.names)
        parsed = f"array(from_json({tagged}, 'struct<{string_fields}>'))"
        struct_expr = f"transform({parsed}, {lambda_var} -> named_struct({', '.join(members)}))[0]"
        return f"if(startswith({tagged}, '{{'), {struct_expr}, null)"
    if isinstance(data_type, (StringType, VariantType)):
        untagged = f"regexp_replace({tagged}, r'{_TAGGED_VALUE_PATTERN}', '$1$2$3')"
        return f"if(startswith({tagged}, 's'), substr({tagged}, 2), {untagged})"
    number = numeric_text(f"substr({tagged}, if(startswith({tagged}, 's'), 2, 1))")
    return f"try_cast({number} as {data_type.simpleString()})"


def numeric_text(text: str) -> str:
    """Return ``text`` if it is a decimal number, else null. A cast would accept 'NaN' or '1d'."""
    return f"if({text} rlike r'{_DECIMAL_PATTERN}', {text}, null)"


def try_cast_number(text: str, data_type: str) -> str:
    """Cast a numeric string to ``data_type``, rounding half away from zero; null on overflow."""
    if data_type == "float":
        return f"nullif(nullif(try_cast({text} as float), float('inf')), float('-inf'))"
    # An extreme exponent makes the exact cast throw, so check the magnitude as a double first.
    magnitude = f"abs(try_cast({text} as double))"
    text = f"case when {magnitude} < 1e-20 then '0' when {magnitude} < 1e20 then {text} end"
    if data_type in ("smallint", "int", "bigint"):
        text = f"try_cast({text} as decimal(38,0))"
    return f"try_cast({text} as {data_type})"


def parse_local_timestamp(text: str) -> str:
    """Parse ISO 8601 text as ``timestamp_ntz``, ignoring any time zone suffix; null if invalid."""
    return f"try_cast(regexp_extract({text}, r'{_ISO_TIMESTAMP_PATTERN}', 1) as timestamp_ntz)"
