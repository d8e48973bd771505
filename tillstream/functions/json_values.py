"""Lenient field extraction from parsed JSON. Malformed values return null instead of raising an error.

Documents are Spark variants, which preserve distinctions that ``from_json`` loses: string versus number, and
missing field versus empty object. ``path`` is a field name or a dot-separated path to a nested field.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillstream.functions.times import parse_day, parse_time

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_OBJECT = rf'\{{(?:[^{{}}"]++|{_JSON_STRING})*+\}}'

_STRICT_STRING = (
    r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*+"'
)
_JSON_INTEGER = "-?+(?:0|[1-9][0-9]{0,17}+)"


def get_field(document: Column, path: str, as_type: str = "variant") -> Column:
    """Return a field cast to ``as_type``, or null if it is missing or cannot be cast."""
    return F.try_variant_get(document, f"$.{path}", as_type)


def text(document: Column, path: str) -> Column:
    """Return a field of any type as an unquoted string, or null if it is missing or JSON null."""
    return get_field(document, path, "string")


def string(document: Column, path: str) -> Column:
    """Return a field's value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(get_field(document, path)) == "STRING", text(document, path)
    )


def parse_bigint(value: Column) -> Column:
    """Parse a string of digits with an optional minus sign as a bigint; return null if invalid or out of range."""
    return F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("bigint"))


def get_integer(document: Column, path: str) -> Column:
    """Return a quoted or unquoted integer field as a bigint, or null for any other value.

    Parsing normalizes an unquoted ``5.0`` to the decimal 5, so the variant type is checked as well as the text.
    """
    number = parse_bigint(text(document, path))
    return F.when(
        F.schema_of_variant(get_field(document, path)).isin("BIGINT", "STRING"), number
    )


def object_to_map(value: Column) -> Column:
    """Convert a JSON object to a map, returning null for non-object values."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_non_empty_object(value: Column) -> Column:
    """Check whether a value is a JSON object with at least one field."""
    return F.size(object_to_map(value)) > 0


def get_typed_value(document: Column, path: str, data_type: DataType) -> Column:
    """Extract a field as ``data_type``. Numbers may be quoted or unquoted, but must fit without rounding."""
    value = text(document, path)
    match data_type:
        case StringType():
            return value
        case LongType():
            return get_integer(document, path)
        case DateType():
            return parse_day(value)
        case TimestampType():
            return parse_time(value)
        case DecimalType(scale=scale):
            fits_scale = value.rlike(rf"^-?[0-9]+(\.[0-9]{{1,{scale}}}0*)?\z")
            has_no_exponent = F.schema_of_variant(get_field(document, path)) != "DOUBLE"
            return F.when(fits_scale & has_no_exponent, value.try_cast(data_type))
        case StructType():
            nested = get_field(document, path)
            return F.when(
                object_to_map(nested).isNotNull(),
                F.struct(*get_typed_columns(nested, data_type)),
            )
    raise TypeError(f"no JSON reader for {data_type.simpleString()}")


def get_typed_columns(document: Column, schema: StructType) -> list[Column]:
    """Return one typed column per schema field, ignoring JSON fields that are not in the schema."""
    return [
        get_typed_value(document, field.name, field.dataType).alias(field.name)
        for field in schema
    ]


def parse_simple_object(body: Column, schema: StructType) -> Column:
    """Parse the schema's fields with ``from_json`` if it can read the body losslessly, otherwise return null.

    The body must be a flat object in which decimals need no rounding and no other schema field is an unquoted
    fractional number. This is several times faster than variant parsing. Pass the result to :func:`get_simple_value`.
    """
    decimal_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, DecimalType)
    }

    def build_key_pattern(excluded_names: Iterable[str]) -> str:
        return rf'"(?!(?:{"|".join(map(re.escape, excluded_names))})")\w+": ?+'

    def build_decimal_pattern(name: str, decimal_type: DecimalType) -> str:
        overflow_pattern = (
            f"-?+[0-9]{{{decimal_type.precision - decimal_type.scale + 1}}}"
        )
        number_pattern = rf"(?!{overflow_pattern}){_JSON_INTEGER}(?:\.[0-9]{{1,{decimal_type.scale}}}+)?+"
        return f'"{re.escape(name)}": ?+(?:{number_pattern}|"{number_pattern}"|null)'

    field_patterns = [
        f"{build_key_pattern(decimal_types)}(?:{_STRICT_STRING}|{_JSON_INTEGER}|null)",
        *[
            build_decimal_pattern(name, decimal_type)
            for name, decimal_type in decimal_types.items()
        ],
        rf"{build_key_pattern(schema.names)}(?:{_JSON_INTEGER}\.[0-9]{{1,18}}+|true|false)",
    ]
    is_simple = body.rlike(
        rf'^\{{(?:(?:{"|".join(field_patterns)})(?:, ?+(?=")|(?=\}})))++\}}\z'
    )
    read_schema = StructType(
        [
            StructField(name, decimal_types.get(name, StringType()))
            for name in schema.names
        ]
    )
    return F.from_json(F.when(is_simple, body), read_schema)


def get_simple_value(parsed: Column, name: str, data_type: DataType) -> Column:
    """Extract a field from a :func:`parse_simple_object` result, with the same semantics as :func:`get_typed_value`."""
    match data_type:
        case LongType():
            return parse_bigint(parsed[name])
        case DateType():
            return parse_day(parsed[name])
        case TimestampType():
            return parse_time(parsed[name])
        case StructType():
            return F.lit(None).cast(data_type)
    return parsed[name]


def extract_raw_object(body: Column, name: str, parsed_value: Column) -> Column:
    """Return the JSON text of the top-level object ``name`` in ``body``.

    Flat objects, such as database rows, are extracted verbatim, so ``70.90`` keeps its scale.
    Anything else is re-serialized from ``parsed_value``, the parsed form of the same object.
    """
    key_pattern = rf'"{name}"\s*:'
    preceding_fields = (
        rf'(?:(?!{key_pattern}){_JSON_STRING}|{_FLAT_OBJECT}|[^{{}}"]++)*+'
    )
    pattern = rf"(?s)^\s*\{{{preceding_fields}{key_pattern}\s*({_FLAT_OBJECT})(?!.*{key_pattern})"
    return F.coalesce(
        F.get(F.regexp_extract_all(body, F.lit(pattern), 1), 0), F.to_json(parsed_value)
    )
