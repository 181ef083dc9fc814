"""Strict parsing of strings into typed values. Invalid input yields null instead of raising an error.

Spark's casts trim whitespace and accept exponents, plus signs and partial dates, so every conversion
first validates the format with a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    make_dt_interval,
    regexp_replace,
    sha2,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_BOOLEAN = r"(?i)\A(true|false|1|0)\z"

# Supported timestamp formats: 20170424, 2017-04-24, 2017-04-24 13:05:00.250, 2017-04-24 1:05 PM.
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COMPACT_DATE = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_24_HOUR = rf"\A{_ISO_DATE}( +([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{{3}})?\z"
_12_HOUR = rf"\A({_ISO_DATE}) +(?:12|(0?[1-9]|1[01])):([0-5][0-9]) +[AP]M\z"

# Group 2 captures an unquoted JSON number; group 1 captures everything since the last match, including whole strings.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_BARE_NUMBER = rf'\G((?:{_JSON_STRING}|[^"0-9-]++)*+)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null if it is malformed or out of range.

    Decimals are rounded to the target scale, half away from zero.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType | DateType):
        return parse_timestamp(text).cast(data_type)
    for type_class, pattern in (
        (IntegralType, _INTEGER),
        (DecimalType, _DECIMAL),
        (BooleanType, _BOOLEAN),
    ):
        if isinstance(data_type, type_class):
            return when(text.rlike(pattern), text.try_cast(data_type))
    raise TypeError(f"Text cannot be parsed as {data_type.simpleString()}.")


def parse_timestamp(text: Column) -> Column:
    """Parse a date or timestamp string in any supported format as a `timestamp_ntz`."""
    am_text = regexp_replace(
        regexp_replace(text, _12_HOUR, "$1 0$2:$3"), " 0(?=[0-9]{2})", " "
    )
    pm_offset = make_dt_interval(hours=when(text.endswith("PM"), 12).otherwise(0))
    return (
        when(text.rlike(_24_HOUR), _try_cast_timestamp(regexp_replace(text, " +", " ")))
        .when(text.rlike(_12_HOUR), _try_cast_timestamp(am_text) + pm_offset)
        .when(
            text.rlike(_COMPACT_DATE),
            _try_cast_timestamp(regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")),
        )
    )


def json_fields(payload: Column) -> Column:
    """Parse a JSON object into a map of strings, returning null for any other payload.

    Numbers are quoted first because Spark would parse them as floats and lose precision. The payload is
    wrapped in an array because Spark ignores trailing content after a top-level object. The array ends with
    a sentinel holding the payload's hash, which a payload cannot forge to close the array early.
    """
    payload_hash = sha2(payload, 256)
    quoted = regexp_replace(payload, _BARE_NUMBER, '$1"$2"')
    json_array = concat(lit("["), quoted, lit(',{"seal":"'), payload_hash, lit('"}]'))
    objects = from_json(json_array, "array<map<string, string>>", _STRICT_JSON)
    has_sentinel = try_element_at(get(objects, 1), lit("seal")) == payload_hash
    return get(objects, when(has_sentinel, 0))


def _try_cast_timestamp(iso_text: Column) -> Column:
    return iso_text.try_cast("timestamp_ntz")
