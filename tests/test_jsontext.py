"""The JSON array splitter on hand-made and generated member texts."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tablefeed.functions import jsontext

# Made-up member text for the test, with the odd elements a delivery can hold.
MAKE = """[
  {"MakeID":1,"MakeName":"Alpha","Rate":1.50},
  {"makeid":"1","MAKENAME":"Alpha","Rate":"1.50"},
  {"MakeID":1,"MakeName":"Alpha","Rate":1.50,"Extra":9},
  {"MakeID":2,"MakeName":null},
  {"MakeID":2},
  {"MakeID":"002","MakeName":"","Rate":true},
  {"MakeID":3,"MakeName":{"k":[1,2]},"Rate":12345678901234567890.123456789},
  7,
  null,
  {"Other":1}
]"""


def elements(text):
    reason, spans, _ = jsontext.classify(text)
    return reason, [text[a:b] for a, b in spans]


def test_make_member():
    reason, els = elements(MAKE)
    assert reason is None
    assert len(els) == 10
    assert [jsontext.kind_of(e) for e in els].count("object") == 8
    start = MAKE.index('{"MakeID":3')
    keys, vals = jsontext.object_items(MAKE, start)
    assert keys == ["MakeID", "MakeName", "Rate"]
    assert vals == ["3", '{"k":[1,2]}', "12345678901234567890.123456789"]
    keys, vals = jsontext.object_items(MAKE, MAKE.index('{"MakeID":"002"'))
    assert vals == ["002", "", "true"]


def test_reasons_in_order():
    cases = {
        '[{"a":1},{"a":': "not_json",
        '{"a":1}': "not_array",
        "[]": "empty_array",
        " [ ] ": "empty_array",
        '[7,{"a":1}]': "first_not_object",
        '[{"a":1,"A":2}]': "duplicate_key_case",
        '[{"a":1,"a":2}]': "duplicate_key_case",
        "[{}]": "keyless_first",
        "[{},{}]": "keyless_first",
        '[{"a":1}] x': "not_json",
        "[1,]": "not_json",
        "[NaN]": "not_json",
        "": "not_json",
        None: "not_json",
        '"text"': "not_array",
        '[{"a":"tab\there"}]': "not_json",
    }
    for text, reason in cases.items():
        assert jsontext.classify(text)[0] == reason, text


def test_bom_crlf_and_tricky_strings():
    text = '\ufeff[\r\n  {"a": "x],{y", "b": "q\\"uote"},\r\n  {"a": "ü€😀", "b": [1, {"c": "]"}]}\r\n]\r\n'
    reason, els = elements(text)
    assert reason is None
    assert els == ['{"a": "x],{y", "b": "q\\"uote"}', '{"a": "ü€😀", "b": [1, {"c": "]"}]}']
    keys, vals = jsontext.object_items(text, text.index("{"))
    assert vals == ["x],{y", 'q"uote']
    second = text.index('{"a": "ü')
    assert jsontext.object_items(text, second)[1] == ["ü€😀", '[1, {"c": "]"}]']


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=8)
    | st.floats(allow_nan=False, allow_infinity=False),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.text(max_size=4), children, max_size=3),
    max_leaves=10,
)


@settings(max_examples=200, deadline=None)
@given(st.lists(json_values, max_size=8), st.sampled_from(["", " ", "\n", "\r\n  "]))
def test_split_round_trip(values, gap):
    pieces = [json.dumps(v, ensure_ascii=False) for v in values]
    text = "[" + gap + ("," + gap).join(pieces) + gap + "]"
    reason, els = elements(text)
    assert els == pieces
    assert [json.loads(e) for e in els] == values
    if values and isinstance(values[0], dict) and values[0]:
        keys, vals = jsontext.object_items(text, jsontext.element_spans(text)[1][0][0])
        assert keys == list(values[0])
        for k, v in zip(keys, vals):
            original = values[0][k]
            if original is None:
                assert v is None
            elif isinstance(original, str):
                assert v == original
            else:
                assert json.loads(v) == original


@settings(max_examples=100, deadline=None)
@given(st.lists(json_values, min_size=1, max_size=5), st.integers(min_value=1, max_value=40))
def test_truncated_text_is_not_json(values, cut):
    text = json.dumps(values)
    if cut < len(text):
        assert jsontext.classify(text[: len(text) - cut])[0] == "not_json"


def test_long_numbers_deep_nesting_and_half_pairs_load():
    # Made-up extremes of valid JSON.
    digits, deep = "7" * 5000, "[" * 20_000 + '{"k":[1,{}]}' + "]" * 20_000
    half = '"x' + chr(92) + 'uD83D' + chr(92) + chr(92) + 'ud83d"'
    text = f'[{{"a":{digits},"b":{deep},{half}:{half}}},{digits},{deep}]'
    reason, spans, keys = jsontext.classify(text)
    assert reason is None and [text[a:b] for a, b in spans[1:]] == [digits, deep]
    kept = "x" + chr(92) + "uD83D" + chr(92) + "ud83d"
    assert keys == ["a", "b", kept]
    assert jsontext.object_items(text, spans[0][0])[1] == [digits, deep, kept]
    assert jsontext.classify("[" + "[" * 20_000 + "]" * 19_999 + "]")[0] == "not_json"
    assert jsontext.classify("[" * 20_000 + "1 2" + "]" * 20_000)[0] == "not_json"
