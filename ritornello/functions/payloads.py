"""Strict parsing of JSON payloads.

`from_json` with the table schema is too lenient for ingestion: it ignores trailing text, accepts `2026` as a date, and
can't distinguish a missing key, which gets the column default, from an explicit null, which doesn't. Values are
therefore parsed as variants first and cast individually.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_END_SENTINEL = "_end_of_payload"

# Payloads below this size can't exceed the JSON parser's nesting depth or key length limits.
_MAX_SAFE_BYTES = 1000

# JSON string syntax: any quoted string, and a single valid character within a string.
_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'

# Required format for each column type, whether or not the value is quoted.
_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN + r"(\.\d+)?([eE][+-]?\d{1,3})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"T\d\d:\d\d:\d\d",
}


def parse_json_object(payload: Column, keys: Sequence[str]) -> Column:
    """Parse the payload into a struct with one variant per key, or null unless it is exactly one JSON object.

    A missing key yields SQL null; an explicit JSON null yields a variant null.
    """
    # The sentinel parses as the second of two elements only if the payload is a single value. It contains the
    # payload's hash, so the payload can't spoof it.
    payload_hash = sha2(payload, 256)
    wrapped = concat(
        lit("["),
        _sanitize_payload(payload),
        lit(f',{{"{_END_SENTINEL}":"'),
        payload_hash,
        lit('"}]'),
    )
    fields = ", ".join(f"{key} variant" for key in keys)
    parsed = from_json(
        wrapped,
        f"array<struct<{fields}, {_END_SENTINEL} variant>>",
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )

    def extract_single_object(values: Column) -> Column:
        return when(
            (size(values) == 2)
            & (get(values, 1)[_END_SENTINEL].try_cast("string") == payload_hash),
            get(values, 0),
        )

    # Bind the result to a lambda variable via a one-element array so the payload is parsed only once.
    return transform(array(parsed), extract_single_object)[0]


def has_value(variant: Column) -> Column:
    """Check whether the key is present and not null."""
    return variant.isNotNull() & ~is_variant_null(variant)


def try_cast_variant(variant: Column, column_type: str) -> Column:
    """Cast a variant to `column_type`, returning null if it is invalid. Numbers may be quoted; booleans may not."""
    text = variant.try_cast("string")
    if column_type in ("string", "boolean"):
        is_valid = schema_of_variant(variant) == column_type.upper()
    else:
        is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[column_type.partition('(')[0]]}\z")
    return when(is_valid, text.try_cast(column_type))


def _sanitize_payload(payload: Column) -> Column:
    """Rewrite a payload of any size to fit the parser's limits without changing its validity or usable values.

    The key length limit isn't configurable, so long keys are truncated to a length that no column name has. Nested
    arrays and objects match no column type, so they are replaced with `[]` and moved to a dummy key that the parser
    skips without recursion.
    """
    truncated = regexp_replace(
        payload,
        rf'("{_JSON_CHAR_PATTERN}{{128}}+){_JSON_CHAR_PATTERN}*+("\s*+:)|({_QUOTED_STRING_PATTERN}?)',
        "$1$2$3",
    )
    sanitized = regexp_replace(
        truncated,
        rf'\G((?:[^":]++|{_QUOTED_STRING_PATTERN}|:(?!\s*+[\[{{]))*+):',
        '$1:[],"":',
    )
    return when(octet_length(payload) < _MAX_SAFE_BYTES, payload).otherwise(sanitized)
