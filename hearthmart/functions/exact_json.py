"""Lossless JSON parsing, as a fallback for the few documents that Spark's parser can't handle reliably.

Numbers keep their original formatting, and there is no limit on nesting depth or token length.
"""

import json
import re
import sys

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# RFC 8259 tokens. An invalid character yields an empty token.
_TOKEN = re.compile(
    r"""("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
        |-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+
        |true|false|null|[][{}:,])
        |[^ \t\n\r].*""",
    re.DOTALL | re.VERBOSE,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "nested",
    "[": "nested",
}

# A JSON value, represented as a list of tokens.
Value = list[str]


def parse(text: str) -> Value | None:
    """Return the tokens of `text`, or None if it is not exactly one strictly valid JSON value."""
    tokens = _TOKEN.findall(text)
    bracket_stack = []
    expected = "value"
    previous = ""
    for token in tokens:
        if (
            bracket_stack
            and token == bracket_stack[-1]
            and (expected == "," or previous in _CLOSING_BRACKETS)
        ):
            bracket_stack.pop()
            expected = ","
        elif expected == "value" and token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
            expected = "key" if token == "{" else "value"
        elif expected == "value" and token not in ("", "}", "]", ":", ","):
            expected = ","
        elif expected == "key" and token.startswith('"'):
            expected = ":"
        elif bracket_stack and token == expected:
            expected = "key" if (token, bracket_stack[-1]) == (",", "}") else "value"
        else:
            return None
        previous = token
    return tokens if expected == "," and not bracket_stack else None


def elements(container: Value) -> list[Value]:
    """Split the contents of an array or object on its top-level commas."""
    parts, depth = [[]], 0
    for token in container[1:-1]:
        depth += (token in _CLOSING_BRACKETS) - (token in ("}", "]"))
        if token == "," and not depth:
            parts.append([])
        else:
            parts[-1].append(token)
    return [element for element in parts if element]


def members(value: Value) -> dict[str, Value] | None:
    """Return an object's members, keeping the last value of a duplicate key, or None for a non-object."""
    return (
        {as_text(member[:1]): member[2:] for member in elements(value)}
        if value[0] == "{"
        else None
    )


def get_json_type(value: Value) -> str:
    """Return the value's type: string, number, boolean, null or nested (an array or object)."""
    return _TYPE_BY_FIRST_CHAR.get(value[0][0], "number")


def as_text(value: Value | None) -> str | None:
    """Return a string unquoted, null as None, and other values as written, minus whitespace and redundant escapes."""
    if value is None or value == ["null"]:
        return None
    if value[0].startswith('"'):
        text = json.loads(value[0])
    else:
        text = "".join(
            (
                json.dumps(json.loads(token), ensure_ascii=False)
                if "\\" in token
                else token
            )
            for token in value
        )
    # An escape may decode to an unpaired surrogate, which can't be encoded as UTF-8.
    return text.encode(errors="replace").decode()


def fields(value: Value) -> list[tuple[str, str | None]] | None:
    """Return an object's `members` as (name, text) pairs using `as_text`, or None for a non-object."""
    object_members = members(value)
    return (
        None
        if object_members is None
        else [(name, as_text(member)) for name, member in object_members.items()]
    )
