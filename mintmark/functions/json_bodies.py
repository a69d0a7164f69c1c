"""Parse JSON response bodies strictly and without losing numeric precision."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER_PATTERN = r"-?\d++(?![.eE])"
# Skips strings, punctuation and integers to match the next number that has a fraction or an exponent.
_NEXT_DECIMAL_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|{_INTEGER_PATTERN})*+)([\d.eE+-]++)'
)


def _is_well_formed(body: str) -> Column:
    """Check whether a body is valid as a field value in a JSON object.

    ``from_json`` ignores trailing content after the first value, and continues after a syntax error in a declared
    field. The body is therefore wrapped in an undeclared field, which the parser must skip to reach a sentinel field.
    The sentinel is a hash of the body, so the body cannot spoof it.
    """
    sentinel = xxhash64(body)
    wrapped_json = concat(
        lit('{"skipped":'), body, lit(',"seal":'), sentinel.cast("string"), lit("}")
    )
    return from_json(wrapped_json, "seal bigint", _STRICT_JSON_OPTIONS)[
        "seal"
    ].eqNullSafe(sentinel)


def parse_body(body: str, schema: str, arrays_as_text: bool = False) -> Column:
    """Parse a body with the given schema; null unless it is exactly one well-formed JSON value matching the schema.

    ``from_json`` converts fractional numbers to double even when reading them into a string field, so they are quoted
    first to preserve precision. It also accepts a single object in place of a top-level array, so the body is parsed
    as a nested array element. Set ``arrays_as_text`` if the schema reads arrays as strings: string values that start
    with ``[`` are then prefixed with a space so they cannot be mistaken for arrays.
    """
    quoted_json = regexp_replace(body, _NEXT_DECIMAL_PATTERN, '$1"$2"')
    if arrays_as_text:
        quoted_json = regexp_replace(quoted_json, r'"(?=\[|\\u005[bB])', '" ')
    parsed = from_json(
        concat(lit('{"list":['), quoted_json, lit("]}")),
        f"list array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    return when(_is_well_formed(body), get(parsed["list"], 0))


def extract_nested_integers(body: str, field: str) -> Column:
    """Return the sorted, distinct 64-bit integer values of ``field`` at any depth; empty if the body is malformed."""
    compact_json = when(
        expr(rf"{body} RLIKE r'^\s*[\[{{]'"), parse_body(body, "string")
    )
    matches = regexp_extract_all(
        coalesce(compact_json, lit("")), lit(rf'[{{,]"\Q{field}\E":(-?\d+)(?=[,}}])')
    )
    return array_sort(
        array_distinct(
            array_compact(transform(matches, lambda text: text.try_cast("bigint")))
        )
    )
