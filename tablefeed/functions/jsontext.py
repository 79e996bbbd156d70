"""Split delivered JSON array text into its top-level elements.

These helpers run inside executor tasks, one member at a time. They never
re-serialize JSON: every element and every non-string value keeps the text it
was delivered with (``1.50`` stays ``1.50``). The C scanner of the standard
``json`` module validates and finds the end of each value.
"""

from __future__ import annotations

import json
import re

WHITESPACE = re.compile(r"[ \t\n\r]*")
BOM = "\ufeff"

# Reasons a loadable member is quarantined, in the order they are tested.
NOT_JSON = "not_json"
NOT_ARRAY = "not_array"
EMPTY_ARRAY = "empty_array"
FIRST_NOT_OBJECT = "first_not_object"
DUPLICATE_KEY_CASE = "duplicate_key_case"
KEYLESS_FIRST = "keyless_first"
REASONS = (NOT_JSON, NOT_ARRAY, EMPTY_ARRAY, FIRST_NOT_OBJECT, DUPLICATE_KEY_CASE, KEYLESS_FIRST)
# Reasons that skip a member (the previous table stays) rather than mark it bad.
SKIP_REASONS = (EMPTY_ARRAY, KEYLESS_FIRST)

# JSON kind of an element, by its first character; anything else is a number.
KIND_BY_FIRST_CHAR = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers are kept as delivered, so none is converted; very long ones would be refused.
_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=len, parse_float=len)
_decode = _DECODER.raw_decode

# Half of a surrogate pair, which no encoding can hold, and escapes as they are delivered.
_HALF = re.compile("[\ud800-\udfff]")
_ESCAPE = re.compile(r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|(\\u[dD][89a-fA-F][0-9a-fA-F]{2})|\\.")


def _value(text: str, i: int) -> tuple[object, int]:
    """The JSON value at ``text[i]`` and its end. Escaped halves of surrogate pairs
    keep their delivered text; values nested too deeply to decode are only checked."""
    try:
        value, end = _decode(text, i)
    except RecursionError:
        return 0, _nested_end(text, i)
    if isinstance(value, str) and _HALF.search(value):
        halves = iter([m[1] for m in _ESCAPE.finditer(text, i, end) if m[1]])
        value = _HALF.sub(lambda _: next(halves), value)
    return value, end


def _nested_end(text: str, i: int) -> int:
    """The end of the JSON value at ``text[i]``, found without recursion."""
    closing: list[str] = []
    while True:
        if text[i : i + 1] in ("[", "{"):
            close = "]" if text[i] == "[" else "}"
            i = _skip(text, i + 1)
            if text[i : i + 1] != close:
                closing.append(close)
                i = i if close == "]" else _after_key(text, i)
                continue
            i += 1
        else:
            i = _decode(text, i)[1]
        while closing:
            i = _skip(text, i)
            if text[i : i + 1] == ",":
                i = _skip(text, i + 1)
                i = i if closing[-1] == "]" else _after_key(text, i)
                break
            if text[i : i + 1] != closing.pop():
                raise ValueError("not JSON")
            i += 1
        else:
            return i


def _after_key(text: str, i: int) -> int:
    if text[i : i + 1] != '"':
        raise ValueError("a key must be a string")
    i = _skip(text, _decode(text, i)[1])
    if text[i : i + 1] != ":":
        raise ValueError("a key needs a value")
    return _skip(text, i + 1)


def status_of(reason: str | None) -> str:
    """'loaded' for a member that can load, else 'skipped' or 'bad'."""
    if reason is None:
        return "loaded"
    return "skipped" if reason in SKIP_REASONS else "bad"


def kind_of(text: str, start: int = 0) -> str:
    return KIND_BY_FIRST_CHAR.get(text[start], "number")


def _skip(text: str, i: int) -> int:
    return WHITESPACE.match(text, i).end()


def is_blank(text: str, i: int = 0) -> bool:
    return _skip(text, i) == len(text)


def value_span(text: str, i: int = 0) -> tuple[int, int]:
    """Start and end of the one JSON value that ``text`` holds from ``i`` on; ValueError if it holds anything else."""
    start = _skip(text, i)
    _, end = _value(text, start)
    if not is_blank(text, end):
        raise ValueError("more than one value")
    return start, end


def is_pair(text: str) -> bool:
    """Whether ``text`` is one key and its value, as between the braces of an object."""
    try:
        value_span(text, _after_key(text, _skip(text, 0)))
    except ValueError:
        return False
    return True


def element_spans(text: str) -> tuple[str | None, list[tuple[int, int]]]:
    """Locate the top-level elements of a JSON array.

    Returns ``(reason, spans)``: ``reason`` is None when ``text`` (after an
    optional byte-order mark) is exactly one JSON array, ``'not_array'`` when
    it is one JSON value of another type and ``'not_json'`` otherwise.
    ``spans`` holds ``(start, end)`` offsets of each element's text.
    """
    n = len(text)
    i = 1 if text.startswith(BOM) else 0
    i = _skip(text, i)
    if i >= n:
        return NOT_JSON, []
    try:
        if text[i] != "[":
            _, end = _value(text, i)
            return (NOT_ARRAY if _skip(text, end) == n else NOT_JSON), []
        spans: list[tuple[int, int]] = []
        i = _skip(text, i + 1)
        if i < n and text[i] == "]":
            close = i
        else:
            while True:
                _, end = _value(text, i)
                spans.append((i, end))
                i = _skip(text, end)
                if i >= n:
                    return NOT_JSON, []
                if text[i] == ",":
                    i = _skip(text, i + 1)
                    continue
                if text[i] != "]":
                    return NOT_JSON, []
                close = i
                break
    except ValueError:
        return NOT_JSON, []
    if _skip(text, close + 1) != n:
        return NOT_JSON, []
    return None, spans


def object_items(text: str, start: int) -> tuple[list[str], list[str | None]]:
    """Keys of the JSON object at ``text[start]`` in document order, with values
    as text: strings unescaped, ``null`` as None, anything else as delivered.

    The object must already be known to be valid JSON.
    """
    keys: list[str] = []
    values: list[str | None] = []
    i = _skip(text, start + 1)
    if text[i] == "}":
        return keys, values
    while True:
        key, i = _value(text, i)
        i = _skip(text, _skip(text, i) + 1)
        value, end = _value(text, i)
        keys.append(key)
        if isinstance(value, str):
            values.append(value)
        elif value is None:
            values.append(None)
        else:
            values.append(text[i:end])
        i = _skip(text, end)
        if text[i] == "}":
            return keys, values
        i = _skip(text, i + 1)


def classify(text: str | None) -> tuple[str | None, list[tuple[int, int]], list[str]]:
    """Check a loadable member.

    Returns ``(reason, spans, first_keys)`` where ``reason`` is the first
    failing test of :data:`REASONS` (None if the member loads), ``spans`` the
    element offsets (empty unless the member is one JSON array) and
    ``first_keys`` the keys of the first element when it is an object.
    """
    if text is None:
        return NOT_JSON, [], []
    reason, spans = element_spans(text)
    if reason is not None:
        return reason, [], []
    if not spans:
        return EMPTY_ARRAY, spans, []
    reason, keys = first_element_check(text, spans[0][0])
    return reason, spans, keys


def first_element_check(text: str, start: int) -> tuple[str | None, list[str]]:
    """Why an array with its first element at ``text[start]`` cannot load (None if it can), and that element's keys."""
    if text[start] != "{":
        return FIRST_NOT_OBJECT, []
    keys, _ = object_items(text, start)
    folded = [k.upper() for k in keys]
    if len(set(folded)) != len(folded):
        return DUPLICATE_KEY_CASE, keys
    return (None if keys else KEYLESS_FIRST), keys


def decode_utf8(data: bytes | None) -> str | None:
    """Member bytes as text; None when they are not valid UTF-8."""
    if data is None:
        return None
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None
