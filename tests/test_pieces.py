"""Members split from byte pieces load like whole ones, wherever the pieces are cut (all texts are made up for the test)."""

import json
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablefeed.functions import jsonpieces as jp
from tablefeed.operators.elements import parse_members
from tablefeed.operators.pieces import parse_pieces
from tablefeed.plans.load import load_archives
from tablefeed.session import new_work_dir
from tablefeed.sources import archives as ar

TEXTS = [
    '[{"ID":1,"T":"a,]\\"}[\\\\"},{"id":2.50,"T":"é漢😀"}, {"ID":[1,[2,{"x":","}]]} ]', "﻿ [ {\"A\":null} , 3 ,\"x\\\\\",[],true]\n",
    "[]", " [ ] ", "[{}]", '[{"a":1,"A":2}]', "[1]", "", "  ", "7", '"[1,2]"', '{"a":[1,2],"b":{}}', "{}", '"a":1', "[1,]", "[,1]", "[1 2]", "[1][2]",
    "][1]", "[1", "1]", "[1}", '{"a":1]', '{"a":1,2}', '[{"a":1]}', "1,2", '["a":1]', "[1]x", '[\\",1]', '["\\\\\\"",1]', '["open', "{1}", "[NaN]", "[[1,2],[3]]]",
]


def pieces_of(data: bytes, size: int) -> list[bytes]:
    return [data[i : i + size] for i in range(0, len(data), size)] or [b""]


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_equals_whole_members(spark, size):
    whole = spark.createDataFrame([("a.zip", i, f"{i}.json", t) for i, t in enumerate(TEXTS)], "archive_path string, member_idx long, name string, content string")
    rows = [("a.zip", i, f"{i}.json", n, p) for i, t in enumerate(TEXTS) for n, p in enumerate(pieces_of(t.encode(), size))]
    pieces = spark.createDataFrame(rows, "archive_path string, member_idx long, name string, piece long, data binary")
    for kept in ("all", "rejects"):
        found, expected = parse_pieces(pieces, kept), parse_members(whole, kept)
        assert found.columns == expected.columns
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


JSON = st.recursive(st.none() | st.booleans() | st.integers() | st.text('a"\\,[]{}é'), lambda v: st.lists(v) | st.dictionaries(st.text('k"\\:,'), v), max_leaves=12)


@settings(max_examples=200, deadline=None)
@given(st.lists(JSON), st.integers(1, 9), st.booleans())
def test_borders_do_not_depend_on_pieces(values, size, ascii_only):
    data = json.dumps(values, ensure_ascii=ascii_only).encode()
    pieces = pieces_of(data, size)
    texts = [b""]
    for piece, (state, depth) in zip(pieces, jp.starts([jp.summary(p) for p in pieces])):
        first, *rest = [text for _, text, _ in jp.segments(piece, state, depth)]
        texts[-1] += first
        texts += rest
    assert texts[0] == texts[-1] == b""
    assert [json.loads(t) for t in texts[1:-1] if t] == values


def test_large_entries_of_archives(spark):
    """Entries over the limit are unpacked in pieces and load beside small ones; damaged ones are quarantined."""
    root = new_work_dir(spark, "test-large")
    folder = "landing/terms/20240101"
    filesys, base = ar.filesystem(root)
    filesys.create_dir(f"{base}/{folder}", recursive=True)
    big = [{"ID": i, "NAME": f"name, [{i}]"} for i in range(5000)]
    with zipfile.ZipFile(f"{base}/{folder}/current.zip", "w", zipfile.ZIP_STORED) as archive:
        archive.writestr("BIG.json", json.dumps(big))
        archive.writestr("SMALL.json", '[{"ID":1}]')
        archive.writestr("TORN.json", json.dumps(["made to be torn"] * 1000))
    with open(f"{base}/{folder}/current.zip", "r+b") as f:
        f.seek(f.read().index(b"made to be torn"))
        f.write(b"MADE")
    load, _ = load_archives(spark, root, [folder], large_bytes=1000)
    rows = {(r.table_name, *r.row) for r in load.rows.collect()}
    assert rows == {("SMALL", "1")} | {("BIG", str(r["ID"]), r["NAME"]) for r in big}
    assert [(r.table_name, r.reason) for r in load.quarantine.collect()] == [("TORN", "not_json")]
    entries = ar.list_entries(spark, root, spark.createDataFrame([(folder, f"{folder}/current.zip")], "landing_dir string, archive_path string"))
    pieces = ar.read_pieces(spark, root, entries.where("member_idx = 0"), piece_bytes=777).orderBy("piece").collect()
    assert b"".join(p.data for p in pieces) == json.dumps(big).encode() and max(len(p.data) for p in pieces) == 777
