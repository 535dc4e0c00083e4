"""Strict JSON parsing."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.basics import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# A random field name, so that input documents cannot collide with it or spoof it.
_SENTINEL = f"mark_{uuid4().hex}"


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one complete JSON object that matches ``fields_ddl``; return null for any other input.

    On its own, ``from_json`` keeps partial results and ignores anything after the first value. The text is
    therefore parsed as the first element of a two-element array that must end with a sentinel object.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        f"{_SENTINEL} ARRAY<STRUCT<{fields_ddl}, {_SENTINEL}: BOOLEAN>>, error STRING",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        is_valid = (
            parsed["error"].isNull()
            & (F.size(values) == 2)
            & F.get(values, 1)[_SENTINEL]
        )
        return F.when(is_valid, F.get(values, 0).dropFields(_SENTINEL))

    return bind_once(envelope, extract_payload)


def raw_json_elements(text: Column, field: str) -> Column:
    """Return the raw JSON of each element in a valid object's array ``field``, or null if it is not an array.

    Spark unquotes string elements. Escaped quotes and backslashes are therefore masked first, so that a string
    cannot be mistaken for an object with fields.
    """
    masked_text = F.regexp_replace(text, r'\\(?:\\|"|u0022)', "_")
    return parse_json_object(masked_text, f"{field}: ARRAY<STRING>")[field]
