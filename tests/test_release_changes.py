"""Record intervals, late members, fan-out by release and the part catalog against plain readings of every release."""

import os
from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablefeed import jobs, presets
from tablefeed.plans import backfill, refresh, updates, zones
from tablefeed.plans.history import release_dirs_frame
from tablefeed.plans.intervals import RecordHistory
from tablefeed.plans.load import FeedLoad
from tablefeed.session import new_work_dir

from .brute import Feed


def dataset(landing_dir):
    return landing_dir.split("/")[-2]


def release(landing_dir):
    return landing_dir.split("/")[-1]


def values_by_release(feed):
    """For each table and release that loads it: every non-NULL value of each key's last element."""
    found = defaultdict(dict)
    for m in feed.checked:  # in archive and member order
        if m["reason"] is None:
            columns = [c.upper() for c in feed.columns(m)]
            keyed = found[dataset(m["landing_dir"]), m["table_name"]].setdefault(m["landing_dir"], {})
            for e in m["elements"]:
                if e[0] == "object" and (row := feed.project(m, columns, e))[0] is not None:
                    keyed[row[0]] = {c: v for c, v in zip(columns, row) if v is not None}
    return found


def plain_intervals(feed):
    out = set()
    for table, loads in values_by_release(feed).items():
        dirs, running = sorted(loads, key=release), {}
        for landing_dir in dirs:
            now = {(k, c): v for k, row in loads[landing_dir].items() for c, v in row.items()}
            for cell, (value, start) in list(running.items()):
                if now.get(cell) != value:
                    out.add((*table, *cell, value, start, landing_dir))
                    del running[cell]
            for cell, value in now.items():
                running.setdefault(cell, (value, landing_dir))
        out |= {(*table, *cell, value, start, None) for cell, (value, start) in running.items()}
    return out


def test_record_history(spark, data_dir):
    feed = Feed(data_dir)
    want = plain_intervals(feed)
    state = new_work_dir(spark, "test-history")
    past = RecordHistory(spark, state)
    members = jobs.feed_members(spark, data_dir)
    early = F.substring_index("landing_dir", "/", -1) < "20250101"
    past.add(FeedLoad(spark, members.where(early)))

    def closed():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(f"{state}/intervals") if "still_open=false" in d for f in files}

    before = closed()
    found = jobs.build_record_history(spark, data_dir, state_dir=state)
    assert Counter(map(tuple, found.collect())) == Counter(want)
    after = closed()
    assert before and before.items() <= after.items() and len(after) > len(before)
    assert past.add(FeedLoad(spark, members.where(~early))) == [] and closed() == after
    landing_dir = sorted((d for d in past.releases() if dataset(d) == "terms"), key=release)[1]
    got = {(r.table_name, r.key_value, r.column_name, r.value) for r in past.values_at(landing_dir).collect()}
    latest = {}
    for (name, table), loads in values_by_release(feed).items():
        if name == "terms" and (known := [d for d in loads if release(d) <= release(landing_dir)]):
            latest[table] = loads[max(known, key=release)]
    assert got == {(t, k, c, v) for t, keyed in latest.items() for k, row in keyed.items() for c, v in row.items()}


def test_history_refuses_older_releases(spark, data_root):
    members = jobs.feed_members(spark, f"{data_root}/sf0.001").where("landing_dir like '%/terms/%'")
    dirs = sorted(r[0] for r in members.select("landing_dir").distinct().collect())
    past = RecordHistory(spark, new_work_dir(spark, "test-history"))
    past.add(FeedLoad(spark, members.where(F.col("landing_dir") == dirs[1])))
    with pytest.raises(ValueError, match="older than the history"):
        past.add(FeedLoad(spark, members.where(F.col("landing_dir") == dirs[0])))


def replayed(feed, dirs, kept):
    """Source, columns and rows of each live table after every release, from the members that ``kept`` accepts."""
    part = object.__new__(Feed)
    part.checked = [m for m in feed.checked if kept(m)]
    rows = defaultdict(set)
    for landing_dir, table, row in part.rows():
        rows[landing_dir, table].add(row)
    loads = {k: (k[0], tuple(c.upper() for c in feed.columns(m)), frozenset(rows[k])) for k, (m, _) in part.winners().items()}
    states = {}
    for name in {dataset(d) for d in dirs}:
        live = {}
        for landing_dir in sorted((d for d in dirs if dataset(d) == name), key=release):
            live.update({t: state for (d, t), state in loads.items() if d == landing_dir})
            states.update({(name, landing_dir, t): state for t, state in live.items()})
    return states


def test_late_members(spark, data_dir):
    feed = Feed(data_dir)
    dirs = {a["landing_dir"] for a in feed.archives}
    first = replayed(feed, dirs, lambda m: m["modified_at"].strftime("%Y%m%d") <= release(m["landing_dir"]))
    complete = replayed(feed, dirs, lambda m: True)
    none = (None, None, None)
    want = {
        (*k, first.get(k, none)[0], len(first[k][2]) if k in first else None, now[0], len(now[2]))
        for k, now in complete.items() if first.get(k) != now
    }
    assert {tuple(r) for r in jobs.backfill_late_members(spark, data_dir).collect()} == want and want


def test_only_changed_live_tables_are_replaced(spark, data_root):
    folder = f"{data_root}/sf0.001"
    load = FeedLoad(spark, jobs.feed_members(spark, folder).where("landing_dir like '%/vehicle/%'"), carry=("modified_at",))
    names = sorted(r[0] for r in load.winners.select("table_name").distinct().collect())
    latest = load.winners.where(F.col("table_name") == names[0]).agg(F.max("landing_dir")).first()[0]
    # As if all members of one table in its last release had come late.
    first = load.where((F.col("table_name") != names[0]) | (F.col("landing_dir") != latest))
    first.write_staging(f"{load.work_dir}/first")
    wh = zones.Warehouse(new_work_dir(spark, "test-backfill"), prefix=f"t{os.urandom(4).hex()}")
    refresh.seed_live(spark, wh, first, "vehicle", f"{load.work_dir}/first", "99999999")
    before = {i.part: i for i in zones.feed_tables(spark, wh.live("vehicle"))}
    dirs = release_dirs_frame(jobs.read_table(spark, folder, "feed_archives")).where("dataset = 'vehicle'")
    changes = backfill.live_changes(first, load, dirs)
    assert backfill.correct_live(spark, wh, load, changes) == [("vehicle", names[0])]
    after = {i.part: i for i in zones.feed_tables(spark, wh.live("vehicle"))}
    assert [n for n in names if after[n] != before[n]] == [names[0]] and after[names[0]].from_dir == latest
    assert backfill.correct_live(spark, wh, load, changes) == []


def test_wide_rows_by_release(spark, data_dir):
    feed = Feed(data_dir)
    read = lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    copies = {a.bridge: Counter(str(r["id"]) for r in read(a.relation) if a.code_arm in (None, r.get("arm"))) for a in presets.ARMS}
    vehicles = [str(r["vehicle_id"]) for r in read("vehicles")]
    chosen = {m["landing_dir"] for m in feed.checked if dataset(m["landing_dir"]) == "vehicle"}
    states = replayed(feed, chosen, lambda m: True)
    want = {}
    for landing_dir in chosen:
        factors = []
        for a in presets.ARMS:
            _, columns, rows = states.get(("vehicle", landing_dir, a.bridge.upper()), (None, (), ()))
            if {"VEHICLEID", a.config_column} <= set(columns):
                entries, v, c = Counter(), columns.index("VEHICLEID"), columns.index(a.config_column)
                for row in rows:
                    entries[row[v]] += max(1, copies[a.bridge][row[c]])
                factors.append(entries)
        if len(factors) == len(presets.ARMS):
            total = 0
            for vehicle in vehicles:
                size = 1
                for entries in factors:
                    size *= max(1, entries[vehicle])
                total += size
            want[landing_dir] = total
        else:
            want[landing_dir] = None
    assert dict(map(tuple, jobs.wide_rows_by_release(spark, data_dir).collect())) == want
    assert any(want.values())


def wide_bags(data_dir, states, landing_dir):
    """Each vehicle's wide rows after a release as counts of configuration ids with their relation rows; None if they can't be built."""
    read = lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    factors = []
    for a in presets.ARMS:
        _, columns, rows = states.get(("vehicle", landing_dir, a.bridge.upper()), (None, (), ()))
        if not {"VEHICLEID", a.config_column} <= set(columns):
            return None
        relation, entries = defaultdict(list), defaultdict(list)
        for r in read(a.relation):
            if a.code_arm in (None, r.get("arm")):
                relation[str(r["id"])].append(tuple(r[source] for _, source in a.attributes))
        for row in rows:
            config = row[columns.index(a.config_column)]
            entries[row[columns.index("VEHICLEID")]] += [(config, *more) for more in relation[config] or [(None,) * len(a.attributes)]]
        factors.append((entries, [(None,) * (1 + len(a.attributes))]))
    return {r["vehicle_id"]: Counter(product(*(e.get(str(r["vehicle_id"]), none) for e, none in factors))) for r in read("vehicles")}


def test_wide_table_is_updated_in_place(spark, data_root):
    folder = f"{data_root}/sf0.001"
    feed = Feed(folder)
    chosen = sorted({m["landing_dir"] for m in feed.checked if dataset(m["landing_dir"]) == "vehicle"}, key=release)[:7]
    states = replayed(feed, chosen, lambda m: True)
    published, want = {}, set()
    for landing_dir in chosen:
        if bags := wide_bags(folder, states, landing_dir):
            for vehicle, now in bags.items():
                before = published.get(vehicle, Counter())
                if now != before:
                    want.add((landing_dir, vehicle, before.total(), now.total(), (before - now).total(), (now - before).total()))
            published = bags

    load = FeedLoad(spark, jobs.feed_members(spark, folder).where(F.col("landing_dir").isin(chosen)))
    dirs = spark.createDataFrame([(d,) for d in chosen], "landing_dir string")
    data = jobs.vehicle_data(spark, folder)
    wh = zones.Warehouse(new_work_dir(spark, "test-updates"), prefix=f"t{os.urandom(4).hex()}")
    assert {tuple(r) for r in updates.update_by_release(spark, wh, load, data, dirs).collect()} == want
    assert len({w[0] for w in want}) > 2
    wide = spark.table(f"{wh.live('vehicle')}.{presets.WIDE_TABLE}")
    assert wide.columns == presets.wide_columns(presets.ARMS)
    names = [[a.config_column, *(c for c, _ in a.attributes)] for a in presets.ARMS]
    found = defaultdict(Counter)
    for r in wide.collect():
        found[r.VEHICLEID][tuple(tuple(r[c] for c in own) for own in names)] += 1
    assert found == published
    stored = updates.BucketedWideTable(spark, wh)
    generations = set(stored.state["generations"].values())
    assert len(generations) > 2  # buckets without changed vehicles kept their first files
    assert len({g for bucket, g in stored.state["generations"].items() if int(bucket) < stored.buckets}) == 1  # so did all vehicles that never change
    assert updates.update_by_release(spark, wh, load, data, dirs).collect() == []


def test_part_catalog(spark, data_dir):
    merged = defaultdict(dict)
    for r in jobs.merge_release_by_key(spark, data_dir).collect():
        merged[r.dataset, r.table_name].setdefault(r.key_value, {})[r.column_name] = r.value
    terms, codes, used = merged["terms", "TERMINOLOGY"], merged["terms", "CODEMASTER"], merged["attributes", "TERMATTRIBUTE"]

    def listed(rows, term, column):
        return sorted({r.get(column) for r in rows if r.get("TERMINOLOGYID") == term} - {None})

    names = merged["attributes", "METADATA"]
    named = [{**r, "NAME": names.get(r.get("METAID"), {}).get("METANAME")} for r in used.values()]
    want = {
        k: (r.get("TERMINOLOGYNAME"), merged["terms", "TERMDESCRIPTION"].get(r.get("DESCRIPTIONID"), {}).get("DESCRIPTION"),
            listed(codes.values(), k, "CATEGORYID"), listed(codes.values(), k, "POSITIONID"), listed(named, k, "NAME"))
        for k, r in terms.items()
    }
    found = jobs.build_part_catalog(spark, data_dir).collect()
    assert {r.term_id: tuple(r)[1:] for r in found} == want and len(found) == len(want) > 0
