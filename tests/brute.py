"""A slow, independent reading of delivered members, for checking the jobs.

It tokenizes JSON with its own recursive-descent scanner (tracking where each
value starts and ends) instead of the standard library's decoder, and applies
the load rules one member at a time in plain Python.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

WS = " \t\n\r"
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
STRING = re.compile(r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"')


class Bad(Exception):
    pass


def skip(s, i):
    while i < len(s) and s[i] in WS:
        i += 1
    return i


def value(s, i):
    """Parse one value at s[i]; return (kind, payload, end). Objects give a
    list of (key, (kind, payload, start, end)); arrays a list of the same."""
    if i >= len(s):
        raise Bad("end")
    c = s[i]
    if c == "{":
        items = []
        j = skip(s, i + 1)
        if j < len(s) and s[j] == "}":
            return "object", items, j + 1
        while True:
            m = STRING.match(s, j)
            if not m:
                raise Bad("key")
            key = json.loads(m.group(0))
            j = skip(s, m.end())
            if j >= len(s) or s[j] != ":":
                raise Bad("colon")
            j = skip(s, j + 1)
            start = j
            kind, payload, end = value(s, j)
            items.append((key, (kind, payload, start, end)))
            j = skip(s, end)
            if j < len(s) and s[j] == ",":
                j = skip(s, j + 1)
                continue
            if j < len(s) and s[j] == "}":
                return "object", items, j + 1
            raise Bad("object end")
    if c == "[":
        items = []
        j = skip(s, i + 1)
        if j < len(s) and s[j] == "]":
            return "array", items, j + 1
        while True:
            start = j
            kind, payload, end = value(s, j)
            items.append((kind, payload, start, end))
            j = skip(s, end)
            if j < len(s) and s[j] == ",":
                j = skip(s, j + 1)
                continue
            if j < len(s) and s[j] == "]":
                return "array", items, j + 1
            raise Bad("array end")
    if c == '"':
        m = STRING.match(s, i)
        if not m:
            raise Bad("string")
        return "string", json.loads(m.group(0)), m.end()
    for lit, kind in (("true", "boolean"), ("false", "boolean"), ("null", "null")):
        if s.startswith(lit, i):
            return kind, lit, i + len(lit)
    m = NUMBER.match(s, i)
    if not m or m.end() == i:
        raise Bad("value")
    return "number", m.group(0), m.end()


def classify(text):
    """(reason, elements) with elements as (kind, payload, start, end)."""
    if text is None:
        return "not_json", []
    s = text[1:] if text.startswith("\ufeff") else text
    try:
        i = skip(s, 0)
        kind, payload, end = value(s, i)
        if skip(s, end) != len(s):
            raise Bad("trailing")
    except (Bad, RecursionError, ValueError):
        return "not_json", []
    if kind != "array":
        return "not_array", []
    if not payload:
        return "empty_array", payload
    first = payload[0]
    if first[0] != "object":
        return "first_not_object", payload
    keys = [k for k, _ in first[1]]
    if len({k.upper() for k in keys}) != len(keys):
        return "duplicate_key_case", payload
    if not keys:
        return "keyless_first", payload
    return None, payload


def text_of(s, v):
    kind, payload, start, end = v
    if kind == "string":
        return payload
    if kind == "null":
        return None
    return s[start:end]


class Feed:
    """The whole load, computed member by member."""

    def __init__(self, data_dir: str, selected_only: bool = True):
        archives = pq.read_table(f"{data_dir}/feed_archives.parquet").to_pylist()
        members = pq.read_table(f"{data_dir}/feed_members.parquet").to_pylist()
        self.archives = archives
        self.landing = {a["archive_path"]: a["landing_dir"] for a in archives}
        chosen = {
            a["archive_path"] for a in archives
            if "/" not in a["file_name"] and "current" in a["file_name"].lower() and a["file_name"].endswith(".zip")
        }
        self.checked = []
        for m in sorted(members, key=lambda m: (m["archive_path"], m["member_idx"])):
            if selected_only and m["archive_path"] not in chosen:
                continue
            if m["archive_path"] not in self.landing:
                continue
            name = m["member_name"]
            if not name.lower().endswith(".json") or (name.endswith("/") and m["content"] is None):
                continue
            reason, elements = classify(m["content"])
            text = m["content"][1:] if m["content"] and m["content"].startswith("\ufeff") else m["content"]
            table = name.rsplit("/", 1)[-1].split(".", 1)[0].upper()
            self.checked.append(dict(m, landing_dir=self.landing[m["archive_path"]], table_name=table,
                                     reason=reason, elements=elements, text=text))

    def quarantine(self):
        out = set()
        for m in self.checked:
            if m["reason"] is not None:
                status = "skipped" if m["reason"] in ("empty_array", "keyless_first") else "bad"
                out.add((m["landing_dir"], m["archive_path"], m["member_idx"], m["member_name"], m["reason"], status))
        return out

    def winners(self):
        groups = defaultdict(list)
        for m in self.checked:
            if m["reason"] is None:
                groups[(m["landing_dir"], m["table_name"])].append(m)
        return {k: (max(v, key=lambda m: (m["archive_path"], m["member_idx"])), len(v)) for k, v in groups.items()}

    @staticmethod
    def columns(member):
        return [k for k, _ in member["elements"][0][1]]

    @staticmethod
    def project(member, columns, element):
        items = element[1]
        row = []
        for c in columns:
            found = None
            for k, v in items:
                if k.upper() == c.upper():
                    found = text_of(member["text"], v)
                    break
            row.append(found)
        return tuple(row)

    def matched(self):
        out = []
        for (ld, t), (m, _) in self.winners().items():
            cols = [c.upper() for c in self.columns(m)]
            for pos, e in enumerate(m["elements"]):
                if e[0] == "object":
                    out.append((ld, t, pos, self.project(m, cols, e)))
        return out

    def rows(self):
        return {(ld, t, row) for ld, t, _, row in self.matched()}

    def rejects(self):
        out = set()
        for (ld, t), (m, _) in self.winners().items():
            for pos, e in enumerate(m["elements"]):
                if e[0] != "object":
                    out.add((ld, t, pos, m["text"][e[2]:e[3]], e[0]))
        return out

    def key_counts(self):
        spell = Counter()
        dropped = Counter()
        for (ld, t), (m, _) in self.winners().items():
            cols = {c.upper() for c in self.columns(m)}
            for e in m["elements"]:
                if e[0] != "object":
                    continue
                keys = [k for k, _ in e[1]]
                for k in set(keys):
                    if k.upper() in cols:
                        spell[(ld, t, k.upper(), k)] += 1
                for k in {k.lower() for k in keys}:
                    if k not in {c.lower() for c in cols}:
                        dropped[(ld, t, k)] += 1
        return spell, dropped

    def report(self):
        rows = Counter((ld, t) for ld, t, _ in self.rows())
        out = set()
        for (ld, t), (m, n) in self.winners().items():
            els = m["elements"]
            objects = sum(1 for e in els if e[0] == "object")
            out.add((ld, t, n, m["member_name"], len(els), len(els) - objects, objects, rows[(ld, t)], len(self.columns(m))))
        return out
