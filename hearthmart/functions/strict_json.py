"""Strict JSON parsing on top of `from_json`, which is too permissive by itself."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    when,
)

# An object's members, with strings unquoted and all other values as JSON text.
JSON_MAP_TYPE = "map<string,string>"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_SENTINELS = [secrets.token_hex(8), secrets.token_hex(8)]

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UP_TO_NEXT_VALUE = rf'(?:[^"0-9-]++|"{_STRING_CONTENT}"\s*+:)*+'
_NEXT_STRING_OR_NUMBER = (
    rf'\G({_UP_TO_NEXT_VALUE})(?:("){_STRING_CONTENT}"|[0-9-][0-9.eE+-]*+)'
)
# A double's text round-trips through Java if it is short, in [0.001, 10,000,000) and has no redundant zeros.
_STABLE_DECIMAL = r"(?:[1-9]\d{0,6}+\.|0\.(?!000))(?:0|\d{0,7}[1-9])(?![\deE])"
_REFORMATTED_NUMBER = rf"[:,\[]\s*+(?:-0|-?+(?!{_STABLE_DECIMAL})\d++[.eE])"
_DUMMY = " 0"


def _parse_with_sentinels(text: Column, data_type: str) -> Column:
    """Return a map whose first value is the parsed `text`, or null unless it is exactly one JSON value of `data_type`.

    `from_json` stops after the first value and ignores trailing content. To detect that, the text is embedded in an
    object between two random sentinel keys, and is accepted only if the result has exactly those two keys.
    """
    start_key, end_key = _SENTINELS
    document = concat(
        lit(f'{{"content":{{"{start_key}":'), text, lit(f',"{end_key}":null}}}}')
    )
    parsed = from_json(
        document, f"content map<string, {data_type}>, damage string", _STRICT_OPTIONS
    )
    is_valid = parsed["damage"].isNull() & (
        map_keys(parsed["content"]) == lit(_SENTINELS)
    )
    return when(is_valid, parsed["content"])


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`; null unless it is exactly one strict JSON value that fully matches the schema.

    Input beyond the parser's limits, such as 1,000 levels of nesting, also yields null; `exact_json` has no limits.
    To parse only some rows, set `text` to null in the others: inside a conditional, Spark would parse three times.
    """
    return map_values(_parse_with_sentinels(text, data_type))[0]


def may_reformat_numbers(text: Column) -> Column:
    """Check whether `text` may contain a number that the parser would reformat, such as 6.50 or 1e400."""
    return text.rlike(_REFORMATTED_NUMBER)


def deduplicate_map_keys(map_col: Column) -> Column:
    """Keep only the last entry for each key, since `from_json` leaves duplicate keys in a map."""
    keys, size = map_keys(map_col), F.size(map_col)

    def is_last(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size - index

    has_duplicates = F.size(array_distinct(keys)) < size
    return when(
        has_duplicates, map_from_entries(F.filter(map_entries(map_col), is_last))
    ).otherwise(map_col)


def outline(text: Column) -> Column:
    """Replace each string and number value in a valid document with a placeholder, preserving keys and structure."""
    return regexp_replace(text, _NEXT_STRING_OR_NUMBER, f"$1$2{_DUMMY}$2")
