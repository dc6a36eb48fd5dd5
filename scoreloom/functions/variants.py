"""Column expressions for schemaless JSON values stored as variants.

Accessors return null on a type mismatch instead of raising an error.

Variant numbers are limited to 38 digits. Wider numbers are stored as strings prefixed with a sentinel. The accessors
in this module treat these strings as numbers, and `restore_numbers` converts them back to JSON numbers on output.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType, VariantVal

from scoreloom.functions import exact_json
from scoreloom.functions.exact_json import NUMBER_PATTERN, STRING, WIDE_NUMBER_PATTERN

LONG_KEYS_SETTING = "spark.scoreloom.longJsonKeys"

_ENTRIES_PER_MAP = 8

# Spark's key length limit is not configurable. Depth is capped because Spark builds and writes variants recursively.
_MAX_KEY_LENGTH = 50_000
_MAX_DEPTH = 2000

_JSON_LIMIT_ERROR = (
    f"A well-formed JSON value cannot be held. The limits are 128 MB, {_MAX_DEPTH:,} levels and, "
    f"unless {LONG_KEYS_SETTING} is true, keys of {_MAX_KEY_LENGTH:,} characters"
)

_UNLIMITED = str(2**31 - 1)
STRICT_READER_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": str(_MAX_DEPTH + 1),
}

# Control characters have only one representation in JSON, and string-to-number casts ignore them.
NUMBER_SENTINEL = "\x01\x16\x02\x17\x03\x18"
_ESCAPED_SENTINEL = json.dumps(NUMBER_SENTINEL).strip('"')

# These patterns run on every input. They start with a digit so that most positions fail on the first check.
_WIDE_NUMBER_PREFILTER = r"[0-9](?:[0-9.]{18}|[eE][-+]?[0-9]{3})"
_EXPONENT_PREFILTER = r"[0-9][eE][-+0-9]"

_NEXT_WIDE_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{STRING}|(?!{WIDE_NUMBER_PATTERN})[-0-9][-+.eE0-9]*+)*+)({NUMBER_PATTERN})(?=\s*+[],}}])'


class JsonWithFallback(NamedTuple):
    """Compact JSON serialized by Spark, plus the fallback text (usually null) that Python must serialize instead."""

    value: Column
    unusual: Column

    def finished(self) -> Column:
        """Return the final JSON text. Callers that already send rows to Python apply `compact_all` there instead."""
        return F.coalesce(F.arrow_udf(compact_all, "string")(self.unusual), self.value)


def literal(value: Any, schema: str) -> Column:
    """Build an array or map literal as a single expression, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def build_constant_lookup(
    table: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Return a function that looks up a key in a constant table, returning null for missing keys.

    Spark map lookups are linear scans, so large tables are split into small maps by hashing the key.
    """
    buckets: list[dict[str, Any]] = [
        {} for _ in range(len(table) // _ENTRIES_PER_MAP + 1)
    ]
    for key, value in table.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    maps = literal(buckets, f"array<map<string,{value_type}>>")
    return lambda key: maps[0 if len(buckets) == 1 else F.crc32(key) % len(buckets)][
        key
    ]


def compact_json(value: Any) -> str:
    """Serialize a Python value to the compact JSON format used to store records. NaN and infinity raise an error."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which may reference it multiple times."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def parse(text: Column) -> Column:
    """Parse JSON text, returning null unless it is exactly one well-formed value. Duplicate keys keep the last value.

    Well-formed input never yields null: values beyond the variant limits (128 MB or 2,000 levels) raise an error.
    Keys over 50,000 characters also raise an error, unless `LONG_KEYS_SETTING` enables parsing in Python workers.
    """
    python_fallback = []
    if _long_keys_enabled():
        rejected_text = F.when(
            _is_rejected(text) & _is_well_formed(text), _wrap_with_sentinel(text)
        )
        python_fallback.append(
            elements(
                F.udf(_parse_in_python, VariantType(), useArrow=True)(rejected_text)
            )[0]
        )
    limit_error = F.when(
        _may_be_rejected(text) & _is_well_formed(text), F.raise_error(_JSON_LIMIT_ERROR)
    )
    return F.coalesce(_held(text), *python_fallback, limit_error)


def reparse(text: Column) -> Column:
    """Like `parse`, for well-formed text that is expensive to compute."""
    if _long_keys_enabled():
        return parse(text)
    return bind(
        text,
        lambda bound: F.when(
            bound.isNotNull(),
            F.coalesce(_held(bound), F.raise_error(_JSON_LIMIT_ERROR)),
        ),
    )


def compact(text: Column) -> Column:
    """Compact JSON text of any size, returning null unless it is exactly one well-formed value."""
    return compact_with_fallback(text).finished()


def compact_with_fallback(text: Column) -> JsonWithFallback:
    """Compact JSON, falling back to Python only if Spark rejects it or may differ in key order or exponent format."""
    has_exponent = text.rlike(_EXPONENT_PREFILTER) & text.rlike(
        r"(?:^|[\[:,])\s*+-?[0-9.]++[eE]"
    )
    return JsonWithFallback(
        write(_held(text)),
        F.when(
            _is_rejected(text) | has_exponent | _may_differ_in_key_order(text), text
        ),
    )


def sort_json_keys(text: Column) -> JsonWithFallback:
    """Sort the keys in `write` output by code point instead of UTF-16 code unit, in the rare case the orders differ."""
    return JsonWithFallback(text, F.when(_may_differ_in_key_order(text), text))


def compact_all(texts: pa.Array) -> pa.Array:
    """Like `compact`, for an Arrow array in a Python worker."""
    if texts.null_count == len(texts):
        return pa.nulls(len(texts), pa.string())
    return pa.array(
        [raw_json and exact_json.compact(raw_json) for raw_json in texts.to_pylist()],
        pa.string(),
    )


def write(value: Column) -> Column:
    """Serialize a variant to compact JSON."""
    return restore_numbers(F.to_json(value))


def restore_numbers(text: Column) -> Column:
    """Convert sentinel-prefixed strings in Spark's JSON output back to numbers."""
    return F.regexp_replace(
        text, f'"{re.escape(_ESCAPED_SENTINEL)}({NUMBER_PATTERN})"', "$1"
    )


def members(value: Column) -> Column:
    """Return the members of a JSON object as a map."""
    return value.try_cast("map<string,variant>")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array as an array of variants."""
    return value.try_cast("array<variant>")


def member(value: Column, name: str) -> Column:
    """Return the object member whose key exactly matches `name`, or SQL null if it is missing."""
    return value.try_cast(StructType([StructField(name, VariantType())])).getField(name)


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object without inspecting its members."""
    return value.try_cast("struct<``:boolean>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    scalar_types = literal(
        {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}, "map<string,string>"
    )
    # Detect objects and arrays with casts, because inferring their schema requires a full traversal.
    return (
        F.when(is_object(value), "object")
        .when(value.try_cast("array<boolean>").isNotNull(), "array")
        .when(_is_wide_number(value), "number")
        .when(
            value.isNotNull(),
            F.coalesce(scalar_types[F.schema_of_variant(value)], F.lit("number")),
        )
    )


def text(value: Column) -> Column:
    """Return the value of a JSON string. Numbers are not coerced."""
    return F.when(
        (F.schema_of_variant(value) == "STRING") & ~_is_wide_number(value),
        value.cast("string"),
    )


def number(value: Column) -> Column:
    """Return a JSON number as a double. Strings and booleans are not coerced."""
    is_number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN") | _is_wide_number(
        value
    )
    return F.when(is_number, value.try_cast("double"))


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array. Wrap any other value, including JSON null, in a single-element array."""
    return F.when(value.isNotNull(), F.coalesce(elements(value), F.array(value)))


def overlay(left: Column, right: Column) -> Column:
    """Shallow-merge two objects, with `right` taking precedence. Other values are concatenated as arrays."""
    merged = F.map_zip_with(
        members(left), members(right), lambda _, old, new: F.coalesce(new, old)
    )
    return (
        F.when(left.isNull() | right.isNull(), left)
        .when(is_object(left) & is_object(right), F.to_variant_object(merged))
        .otherwise(F.to_variant_object(F.concat(as_list(left), as_list(right))))
    )


def _long_keys_enabled() -> bool:
    return SparkSession.active().conf.get(LONG_KEYS_SETTING, "false") == "true"


def _is_wide_number(value: Column) -> Column:
    return value.cast("string").startswith(NUMBER_SENTINEL)


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap the text in a JSON array with an end-of-input sentinel, encoding wide numbers as prefixed strings."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_ESCAPED_SENTINEL}"]'))
    encoded = F.regexp_replace(
        wrapped, _NEXT_WIDE_NUMBER_PATTERN, f'$1"{re.escape(_ESCAPED_SENTINEL)}$2"'
    )
    return (
        F.when(text.contains(_ESCAPED_SENTINEL), None)
        .when(text.rlike(_WIDE_NUMBER_PREFILTER), encoded)
        .otherwise(wrapped)
    )


def _held(text: Column) -> Column:
    """Parse text into a variant, returning null if it is malformed or exceeds Spark's limits."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def unwrap_single_value(wrapped: Column) -> Column:
        return F.when(
            F.get(wrapped, 1).try_cast("string") == NUMBER_SENTINEL, wrapped[0]
        )

    return bind(
        F.from_json(_wrap_with_sentinel(text), "array<variant>", STRICT_READER_OPTIONS),
        unwrap_single_value,
    )


def _may_be_rejected(text: Column) -> Column:
    return (F.octet_length(text) > 2 * _MAX_DEPTH) | text.contains(_ESCAPED_SENTINEL)


def _is_rejected(text: Column) -> Column:
    return _may_be_rejected(text) & _held(text).isNull()


def _is_well_formed(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value.

    Strings are emptied and the parser skips the value without building it, so text of any size can be checked.
    Only a single value is valid both as the contents of an array and as the value of an object member.
    """
    stripped = F.regexp_replace(text, STRING, '""')
    wrapped = F.concat(
        F.lit('{"list":['),
        stripped,
        F.lit('],"member":'),
        stripped,
        F.lit(',"end":true}'),
    )
    return F.from_json(
        wrapped, "end boolean", STRICT_READER_OPTIONS | {"maxNestingDepth": _UNLIMITED}
    )["end"]


def _may_differ_in_key_order(text: Column) -> Column:
    non_bmp_pattern = r"[\x{10000}-\x{10FFFF}]|\\u[dD][89abAB]"
    high_bmp_pattern = r"[\x{E000}-\x{FFFF}]|\\u[efEF]"
    has_non_ascii = (F.octet_length(text) > F.length(text)) | text.contains("\\u")
    return has_non_ascii & text.rlike(non_bmp_pattern) & text.rlike(high_bmp_pattern)


def _parse_in_python(text: str | None) -> VariantVal | None:
    return None if text is None else VariantVal.parseJson(text)
