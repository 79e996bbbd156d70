"""Find the element borders of a JSON array whose text comes in byte pieces.

What a bracket or comma means depends on all text before it, but only through two
things: whether a string is open, and how many brackets are. A piece can therefore be
summed up for each string state it may start in; chaining these sums tells every piece
how it starts, and then each piece finds its own borders.
"""

from __future__ import annotations

import numpy as np

from tablefeed.functions import jsontext

# String states: outside strings, inside one, inside one right after a backslash.
OUTSIDE, INSIDE, ESCAPED = range(3)

_DEPTH_STEP = np.zeros(256, np.int64)
_DEPTH_STEP[list(b"[{")] = 1
_DEPTH_STEP[list(b"]}")] = -1
_STRUCTURAL = _DEPTH_STEP != 0
_STRUCTURAL[ord(",")] = True


def _structure(data: bytes, state: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Places and bytes of all brackets and commas outside strings, and the state after ``data``."""
    codes = np.frombuffer(data, np.uint8)
    slashes = np.flatnonzero(codes == ord("\\"))
    nth = np.arange(len(slashes))
    first = np.diff(slashes, prepend=-2) != 1
    in_run = nth - np.maximum.accumulate(np.where(first, nth, 0))
    if state == ESCAPED:  # a run of backslashes at the very start has one more before it
        in_run += slashes == nth
    escaping = slashes[in_run % 2 == 0]
    escaped = np.append(escaping + 1, 0) if state == ESCAPED else escaping + 1
    quotes = np.flatnonzero(codes == ord('"'))
    quotes = quotes[~np.isin(quotes, escaped)]
    places = np.flatnonzero(_STRUCTURAL[codes])
    opened = int(state != OUTSIDE)
    places = places[(np.searchsorted(quotes, places) + opened) % 2 == 0]
    if not data:
        return places, codes[places], state
    if (len(quotes) + opened) % 2 == 0:
        return places, codes[places], OUTSIDE
    pending = len(escaping) > 0 and escaping[-1] == len(data) - 1
    return places, codes[places], ESCAPED if pending else INSIDE


def summary(data: bytes) -> list[tuple[int, int]]:
    """For each string state that ``data`` may start in: the state after it, and how many more brackets are open then."""
    sums = []
    for state in (OUTSIDE, INSIDE, ESCAPED):
        _, codes, after = _structure(data, state)
        sums.append((after, int(_DEPTH_STEP[codes].sum())))
    return sums


def starts(summaries: list[list[tuple[int, int]]]) -> list[tuple[int, int]]:
    """The string state and number of open brackets that each piece starts with, from the summaries of all pieces in order."""
    found, state, depth = [], OUTSIDE, 0
    for sums in summaries:
        found.append((state, depth))
        state, step = sums[state]
        depth += step
    return found


def segments(data: bytes, state: int, depth: int) -> list[tuple[str | None, bytes, str | None]]:
    """Cut a piece at the outermost brackets and the commas between them.

    Each segment comes with the borders at its left and right; None means that it goes on in the piece before or after.
    """
    places, codes, _ = _structure(data, state)
    step = _DEPTH_STEP[codes]
    after = depth + np.cumsum(step)
    border = np.where(step == 0, after == 1, np.where(step > 0, after <= 1, after <= 0))
    cuts, left, at = [], None, 0
    for place in places[border].tolist():
        right = chr(data[place])
        cuts.append((left, data[at:place], right))
        left, at = right, place + 1
    cuts.append((left, data[at:], None))
    return cuts


# What a whole segment is; a text is JSON if all its segments fit together.
VALUE, PAIR, BLANK, OPENING, CLOSING, BROKEN = "value", "pair", "blank", "opening", "closing", "broken"


def segment_kind(left: str | None, text: str | None, right: str | None) -> tuple[str, int, int]:
    """The kind of a whole segment, and where a JSON value in it starts and ends.

    Here None stands for the text's start or end as a border, and for text that is not UTF-8.
    """
    if text is None:
        return BROKEN, 0, 0
    begin = 1 if left is None and text.startswith(jsontext.BOM) else 0
    blank = jsontext.is_blank(text, begin)
    if left is None and right is not None:
        return (OPENING if blank and right in "[{" else BROKEN), 0, 0
    if left is not None and left in "]}":
        return (CLOSING if blank and right is None else BROKEN), 0, 0
    if left is not None and (right is None or right in "[{"):
        return BROKEN, 0, 0
    if blank:
        return (BLANK if left in ("[", "{") and right in ("]", "}") else BROKEN), 0, 0
    try:
        return VALUE, *jsontext.value_span(text, begin)
    except ValueError:
        return (PAIR if jsontext.is_pair(text) else BROKEN), 0, 0
