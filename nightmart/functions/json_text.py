"""Parsing of JSON strings that may be truncated, hand-edited or not JSON at all.

`from_json` alone ignores trailing content after the first value, and skips syntax errors inside a
field of the wrong type. To validate the whole input, it is parsed as the middle element of an
array, between two sentinel objects. The sentinel key is random, so an input cannot pass validation
by closing the array and injecting another one.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"seal{uuid.uuid4().hex[:12]}"


def parse_json_fields(json_col: str | Column, schema: str) -> Column:
    """Parse a JSON object into a struct with the DDL `schema`. Fields of the wrong type are null.

    String fields accept any value: strings are unescaped, other values become compact JSON.
    """
    return from_json(json_col, schema, _STRICT_JSON_OPTIONS)


def parse_strict_object(json_col: str, schema: str) -> Column:
    """Parse a single well-formed JSON object whose fields all match `schema`, or return null.

    This needs only one pass, so try it before falling back to `parse_well_formed_object`.
    """
    return _parse_with_sentinels(
        json_col, schema, lambda parsed: parsed.dropFields(_SENTINEL)
    )


def parse_well_formed_object(
    json_col: str,
    schema: str,
    transform: Callable[[Column], Column] = lambda parsed: parsed,
) -> Column:
    """Apply `parse_json_fields`, then `transform`, to a single well-formed JSON object.

    Returns null for any other input. Declare arrays as arrays of strings and parse them with
    `parse_array_objects`, since one mismatched element would invalidate an array of structs.
    """
    is_object = _parse_with_sentinels(json_col, "", lambda item: item.isNotNull())
    return when(is_object, _let(parse_json_fields(json_col, schema), transform))


def parse_array_objects(items: Column, schema: str) -> Column:
    """Parse the objects of a JSON array that was read as an array of strings; drop other items."""
    objects = F.filter(items, lambda item: item.startswith("{"))
    return F.transform(objects, lambda item: parse_json_fields(item, schema))


def plain_notation_sql(field: str, json_col: str) -> str:
    """Build SQL that undoes Spark's scientific notation in a string field from `json_col`."""
    decimal_string = f"string(try_cast({field} AS DECIMAL(38, 20)))"
    return rf"""if(contains({field}, 'E') AND {field} RLIKE r'^-?\d\.\d+E-?1?\d\z'
                       AND NOT contains({json_col}, {field}),
                   coalesce(regexp_replace({decimal_string}, r'(\.\d+?)0+$', '$1'), {field}), {field})"""


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, for use in `select`.

    The optimizer inlines an expression into every filter that uses it, but not across a generator.
    """
    return explode_outer(array(value))


def to_json_object(**fields: Column) -> Column:
    """Serialize the fields as compact JSON, preserving key order and including nulls."""
    aliased_cols = [value.alias(name) for name, value in fields.items()]
    return to_json(
        struct(*aliased_cols), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def _parse_with_sentinels(
    json_col: str, schema: str, transform: Callable[[Column], Column]
) -> Column:
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    item_schema = ", ".join(filter(None, [schema, f"{_SENTINEL} BOOLEAN"]))
    envelope = from_json(
        concat(
            lit(f'{{"items":[{sentinel_json},'), json_col, lit(f",{sentinel_json}]}}")
        ),
        f"items ARRAY<STRUCT<{item_schema}>>, mismatch STRING",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "mismatch"},
    )

    def extract_payload(parsed: Column) -> Column:
        first, payload, last = (get(parsed["items"], index) for index in range(3))
        has_sentinels = (
            (size(parsed["items"]) == 3) & first[_SENTINEL] & last[_SENTINEL]
        )
        return when(parsed["mismatch"].isNull() & has_sentinels, transform(payload))

    return _let(envelope, extract_payload)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `func` references it."""
    return F.transform(array(value), lambda x: func(x))[0]
