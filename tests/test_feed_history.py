"""Release-history and profile jobs agree with plain-Python readings."""

import datetime as dt
import re
from collections import defaultdict

from tablefeed import jobs

from .brute import Feed
from .test_feed_load import rows_of


def release(landing_dir):
    return landing_dir.split("/")[-1]


def dataset(landing_dir):
    return landing_dir.split("/")[-2]


def test_load_chunked_tables(spark, data_dir):
    feed = Feed(data_dir)
    groups = defaultdict(list)
    for m in feed.checked:
        if m["reason"] is None:
            groups[(m["landing_dir"], m["table_name"])].append(m)
    expected = set()
    for (ld, t), ms in groups.items():
        ms.sort(key=lambda m: (m["archive_path"], m["member_idx"]))
        cols = [c.upper() for c in feed.columns(ms[0])]
        for m in ms:
            for e in m["elements"]:
                if e[0] == "object":
                    expected.add((ld, t, feed.project(m, cols, e)))
    got = rows_of(jobs.load_chunked_tables(spark, data_dir))
    assert len(got) == len(set(got)) and set(got) == expected


def infer(values):
    values = [v for v in values if v is not None]
    if not values:
        return "string"
    checks = [
        ("bigint", lambda v: re.fullmatch(r"-?(0|[1-9][0-9]*)", v) and -(2**63) <= int(v) < 2**63),
        ("decimal", lambda v: re.fullmatch(r"-?[0-9]+\.[0-9]+", v)),
        ("boolean", lambda v: v in ("true", "false")),
        ("timestamp", lambda v: re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", v) and _valid_ts(v)),
    ]
    for name, ok in checks:
        if all(ok(v) for v in values):
            return name
    return "string"


def _valid_ts(v):
    try:
        dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S")
        return True
    except ValueError:
        return False


def test_infer_column_types(spark, data_dir):
    feed = Feed(data_dir)
    cells = defaultdict(list)
    names = {}
    for (ld, t), (m, _) in feed.winners().items():
        names[(ld, t)] = [c.upper() for c in feed.columns(m)]
    for ld, t, row in feed.rows():
        for c, v in zip(names[(ld, t)], row):
            cells[(ld, t, c)].append(v)
    expected = {k: (infer(v), sum(x is not None for x in v)) for k, v in cells.items()}
    got = {r[:3]: (r[3], r[4]) for r in rows_of(jobs.infer_column_types(spark, data_dir))}
    assert got == expected


def test_schema_drift(spark, data_dir):
    feed = Feed(data_dir)
    produced = defaultdict(list)
    for (ld, t), (m, _) in feed.winners().items():
        produced[(dataset(ld), t)].append((release(ld), ld, [c.upper() for c in feed.columns(m)]))
    expected = set()
    for (ds, t), loads in produced.items():
        loads.sort()
        for (_, prev, pcols), (_, cur, cols) in zip(loads, loads[1:]):
            expected |= {(ds, t, cur, prev, c, "added") for c in set(cols) - set(pcols)}
            expected |= {(ds, t, cur, prev, c, "removed") for c in set(pcols) - set(cols)}
    assert set(rows_of(jobs.schema_drift(spark, data_dir))) == expected


def test_release_row_diff(spark, data_dir):
    feed = Feed(data_dir)
    rows = defaultdict(set)
    for ld, t, row in feed.rows():
        rows[(ld, t)].add(row)
    produced = defaultdict(list)
    for (ld, t), (m, _) in feed.winners().items():
        produced[(dataset(ld), t)].append((release(ld), ld, [c.upper() for c in feed.columns(m)]))
    expected = set()
    for (ds, t), loads in produced.items():
        loads.sort()
        for (_, prev, pcols), (_, cur, cols) in zip(loads, loads[1:]):
            a, b = rows[(cur, t)], rows[(prev, t)]
            added, removed = (a - b, b - a) if cols == pcols else (a, b)
            expected |= {(ds, t, cur, prev, "added", r) for r in added}
            expected |= {(ds, t, cur, prev, "removed", r) for r in removed}
    assert set(rows_of(jobs.release_row_diff(spark, data_dir))) == expected


def test_table_delivery_history(spark, data_dir):
    feed = Feed(data_dir)
    dirs = defaultdict(set)
    for a in feed.archives:
        dirs[a["dataset"]].add(a["landing_dir"])
    names = defaultdict(set)
    per = defaultdict(list)
    for m in feed.checked:
        ds = next(d for d, ls in dirs.items() if m["landing_dir"] in ls)
        names[ds].add(m["table_name"])
        per[(m["landing_dir"], m["table_name"])].append(m)
    winners = feed.winners()
    expected = set()
    for ds, ts in names.items():
        for ld in dirs[ds]:
            for t in ts:
                ms = per.get((ld, t), [])
                reasons = [m["reason"] for m in ms]
                if (ld, t) in winners:
                    status = "loaded"
                elif any(r not in (None, "empty_array", "keyless_first") for r in reasons):
                    status = "bad"
                elif any(r in ("empty_array", "keyless_first") for r in reasons):
                    status = "skipped"
                else:
                    status = "absent"
                expected.add((ds, ld, t, status, len(ms)))
    assert set(rows_of(jobs.table_delivery_history(spark, data_dir))) == expected


def test_merge_release_by_key(spark, data_dir):
    feed = Feed(data_dir)
    kept = {}
    for m in feed.checked:
        if m["reason"] is not None:
            continue
        cols = [c.upper() for c in feed.columns(m)]
        for pos, e in enumerate(m["elements"]):
            if e[0] != "object":
                continue
            row = feed.project(m, cols, e)
            if row[0] is None:
                continue
            key = (dataset(m["landing_dir"]), m["table_name"], row[0])
            order = (release(m["landing_dir"]), m["archive_path"], m["member_idx"], pos)
            if key not in kept or order > kept[key][0]:
                kept[key] = (order, cols, row, m["landing_dir"])
    expected = {
        (*key, c, v, ld) for key, (_, cols, row, ld) in kept.items() for c, v in zip(cols, row)
    }
    assert set(rows_of(jobs.merge_release_by_key(spark, data_dir))) == expected


def test_live_state_as_of(spark, data_dir):
    feed = Feed(data_dir)
    latest = {}
    vehicle_dirs = {a["landing_dir"] for a in feed.archives if a["dataset"] == "vehicle"}
    day = max(release(d) for d in vehicle_dirs)
    for (ld, t) in feed.winners():
        if ld in vehicle_dirs and release(ld) <= day:
            if t not in latest or release(ld) > release(latest[t]):
                latest[t] = ld
    expected = {(t, row, ld) for ld, t, row in feed.rows() if latest.get(t) == ld}
    assert set(rows_of(jobs.live_state_as_of(spark, data_dir))) == expected


def test_delivery_summary(spark, data_dir):
    feed = Feed(data_dir)
    import pyarrow.parquet as pq

    members = pq.read_table(f"{data_dir}/feed_members.parquet").to_pylist()
    selected = {a["archive_path"] for a in feed.archives
                if "/" not in a["file_name"] and "current" in a["file_name"].lower() and a["file_name"].endswith(".zip")}
    quarantine = feed.quarantine()
    winners = feed.winners()
    expected = set()
    for ld in {a["landing_dir"] for a in feed.archives}:
        files = [a for a in feed.archives if a["landing_dir"] == ld]
        midnight = dt.datetime.strptime(release(ld), "%Y%m%d")
        entries = [m for m in members if m["archive_path"] in selected and m["archive_path"].startswith(ld + "/")
                   and any(a["archive_path"] == m["archive_path"] for a in files)]
        expected.add((
            ld, len(files), sum(a["archive_path"] in selected for a in files), len(entries),
            sum(m["member_name"].lower().endswith(".json") for m in entries),
            sum(q[0] == ld and q[5] == "bad" for q in quarantine),
            sum(q[0] == ld and q[5] == "skipped" for q in quarantine),
            sum(k[0] == ld for k in winners),
            sum(a["modified_at"] > midnight + dt.timedelta(days=7) for a in files),
        ))
    assert set(rows_of(jobs.delivery_summary(spark, data_dir))) == expected


def test_stale_live_tables(spark, data_dir):
    feed = Feed(data_dir)
    releases = defaultdict(set)
    for a in feed.archives:
        releases[a["dataset"]].add(release(a["landing_dir"]))
    last = {}
    for (ld, t) in feed.winners():
        key = (dataset(ld), t)
        if key not in last or release(ld) > release(last[key]):
            last[key] = ld
    expected = {(ds, t, ld, sum(r > release(ld) for r in releases[ds])) for (ds, t), ld in last.items()}
    assert set(rows_of(jobs.stale_live_tables(spark, data_dir))) == expected


def test_member_size_profile(spark, data_dir):
    feed = Feed(data_dir)
    expected = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for m in feed.checked:
        e = expected[(dataset(m["landing_dir"]), release(m["landing_dir"]), m["table_name"])]
        chars = len(m["content"]) if m["content"] is not None else 0
        e[0] += 1
        e[1] += chars
        e[2] = max(e[2], chars)
        e[3] += len(m["elements"]) if m["reason"] not in ("not_json", "not_array") else 0
        e[4] = max(e[4], len(m["elements"]) if m["reason"] not in ("not_json", "not_array") else 0)
        e[5] += m["reason"] is not None
    got = {r[:3]: list(r[3:]) for r in rows_of(jobs.member_size_profile(spark, data_dir))}
    assert got == dict(expected)
