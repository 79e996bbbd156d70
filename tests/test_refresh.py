"""Refresh, snapshot, promotion, restart and restore on small landing areas
built by the tests (all archive contents are made up for the test)."""

import os
import subprocess
import sys
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from tablefeed.plans import refresh, tables as tb, zones
from tablefeed.plans.load import load_archives, written_rows
from tablefeed.plans.vehicle import VehicleData
from tablefeed.session import new_work_dir
from tablefeed.sources import archives as ar


def write_zip(root, path, members):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with zipfile.ZipFile(full, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)


def live_state(spark, wh, dataset):
    rows = zones.live_rows(spark, wh.live(dataset)).collect()
    out = {}
    for r in rows:
        out.setdefault(r["table_name"], []).append(tuple(r["row"]))
    return {k: sorted(v) for k, v in out.items()}


@pytest.fixture
def area(spark):
    root = new_work_dir(spark, "test-landing")
    # Made-up deliveries: generation one, then generation two.
    write_zip(root, "landing/terms/20240101/a_current.zip", [
        ("json/A.json", '[{"ID":1},{"ID":2}]'),
        ("json/B.json", '[{"ID":5},{"ID":5}]'),
        ("json/D.json", '[{"ID":8}]'),
    ])
    write_zip(root, "landing/terms/20240131/b_Current.zip", [
        ("json/", ""),
        ("json/A.json", '[{"ID":2,"NAME":"x"},{"id":3,"name":"y"}]'),
        ("json/C.json", '[{"ID":7},{"ID":7}]'),
        ("json/D.json", "[]"),
        ("json/notes.txt", "not json"),
    ])
    write_zip(root, "landing/terms/20240131/old.zip", [("json/A.json", '[{"ID":99}]')])
    wh = zones.Warehouse(new_work_dir(spark, "test-warehouse"), prefix=f"t{uuid.uuid4().hex[:8]}")
    return root, wh


def run(spark, area, landing_dir, **kw):
    root, wh = area
    return refresh.refresh_dataset(spark, wh, root, "terms", landing_dir, **kw)


def test_two_generations(spark, area):
    root, wh = area
    run(spark, area, "landing/terms/20240101")
    db = wh.live("terms")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.v AS SELECT 1 AS one")
    report = {r["table_name"]: r for r in run(spark, area, "landing/terms/20240131").collect()}
    assert live_state(spark, wh, "terms") == {
        "A": [("2", "x"), ("3", "y")], "B": [("5",)], "C": [("7",)], "D": [("8",)],
    }
    assert {k: v["action"] for k, v in report.items()} == {"A": "replaced", "B": "kept", "C": "created", "D": "kept"}
    assert report["A"]["from_dir"] == "landing/terms/20240131" and report["B"]["from_dir"] == "landing/terms/20240101"
    snap = wh.snapshot("terms", "20240131")
    snapped = {}
    for r in zones.zone_rows(spark, snap).collect():
        snapped.setdefault(r["table_name"], []).append(tuple(r["row"]))
    assert {k: sorted(v) for k, v in snapped.items()} == {"A": [("1",), ("2",)], "B": [("5",)], "D": [("8",)]}
    assert spark.table(f"{db}.v").count() == 1
    assert not spark.catalog.tableExists(f"{snap}.v")
    assert sorted(spark.table(f"{db}.a").columns) == ["ID", "NAME"]


def test_repeat_run_changes_nothing(spark, area):
    run(spark, area, "landing/terms/20240101")
    run(spark, area, "landing/terms/20240131")
    before = live_state(spark, area[1], "terms")
    run(spark, area, "landing/terms/20240131")
    assert live_state(spark, area[1], "terms") == before


@pytest.mark.parametrize("step", ["load", "snapshot", "promote"])
def test_restart_after_any_step(spark, area, step):
    run(spark, area, "landing/terms/20240101")
    run(spark, area, "landing/terms/20240131", stop_after=step)
    run(spark, area, "landing/terms/20240131")
    assert live_state(spark, area[1], "terms") == {
        "A": [("2", "x"), ("3", "y")], "B": [("5",)], "C": [("7",)], "D": [("8",)],
    }
    snap = area[1].snapshot("terms", "20240131")
    assert sorted(r["table_name"] for r in zones.zone_rows(spark, snap).select("table_name").distinct().collect()) == ["A", "B", "D"]


def test_first_run_gives_empty_snapshot(spark, area):
    run(spark, area, "landing/terms/20240101")
    assert tb.is_complete(spark, area[1].snapshot("terms", "20240101"))
    assert zones.zone_rows(spark, area[1].snapshot("terms", "20240101")).count() == 0


def test_unknown_dataset_fails(spark, area):
    root, wh = area
    with pytest.raises(ValueError):
        refresh.refresh_dataset(spark, wh, root, "nope", "landing/terms/20240101")


def test_failed_promotion_leaves_live(spark, area, monkeypatch):
    run(spark, area, "landing/terms/20240101")
    before = live_state(spark, area[1], "terms")

    def broken(*args, **kwargs):
        raise RuntimeError("disk full")

    monkeypatch.setattr(zones, "write_zone", broken)
    with pytest.raises(RuntimeError):
        run(spark, area, "landing/terms/20240131")
    monkeypatch.undo()
    assert live_state(spark, area[1], "terms") == before


def test_restore_snapshot(spark, area):
    run(spark, area, "landing/terms/20240101")
    run(spark, area, "landing/terms/20240131")
    zones.restore_snapshot(spark, area[1], "terms", "20240131", save_as="20240201")
    assert live_state(spark, area[1], "terms") == {"A": [("1",), ("2",)], "B": [("5",)], "D": [("8",)]}
    saved = {r["table_name"] for r in zones.zone_rows(spark, area[1].snapshot("terms", "20240201")).collect()}
    assert saved == {"A", "B", "C", "D"}


def test_selection_and_unpacking(spark, area):
    root, _ = area
    write_zip(root, "landing/terms/20240131/_x_current.zip", [("Q.json", "[]")])
    write_zip(root, "landing/terms/20240131/c_current.ZIP", [("Q.json", "[]")])
    write_zip(root, "landing/terms/20240131/sub/current.zip", [("Q.json", "[]")])
    files = ar.list_landing(spark, root, ["landing/terms/20240131"])
    names = sorted(r["file_name"] for r in ar.select_archives(files).collect())
    assert names == ["_x_current.zip", "b_Current.zip"]
    members = ar.expand_archives(spark, root, ar.select_archives(files)).orderBy("archive_path", "member_idx").collect()
    b = [(m["member_idx"], m["member_name"], m["is_dir"]) for m in members if m["archive_path"].endswith("b_Current.zip")]
    assert b[0] == (0, "json/", True) and b[-1][1] == "json/notes.txt"
    notes = [m for m in members if m["member_name"] == "json/notes.txt"][0]
    assert notes["content"] is None


def test_load_reports_bad_members(spark, area):
    root, _ = area
    # Made-up broken deliveries, one per failure kind.
    write_zip(root, "landing/terms/20240301/x_current.zip", [
        ("T1.json", '[{"a":1},{"a":'), ("T2.json", '{"a":1}'), ("T3.json", '[7,{"a":1}]'),
        ("T4.json", '[{"a":1,"A":2}]'), ("T5.json", "[{}]"), ("T6.json", '[{"a":1},5,{"A":"x","b":2}]'),
    ])
    load, _ = load_archives(spark, root, ["landing/terms/20240301"])
    reasons = {r["table_name"]: r["reason"] for r in load.quarantine.collect()}
    assert reasons == {"T1": "not_json", "T2": "not_array", "T3": "first_not_object",
                       "T4": "duplicate_key_case", "T5": "keyless_first"}
    assert sorted(tuple(r["row"]) for r in load.rows.collect()) == [("1",), ("x",)]
    assert [(r["pos"], r["element"], r["kind"]) for r in load.rejects.collect()] == [(1, "5", "number")]
    assert [(r["dropped_key"], r["elements"]) for r in load.dropped_keys.collect()] == [("b", 1)]


def test_replace_append_copy(spark):
    wh = zones.Warehouse(new_work_dir(spark, "test-tables"), prefix=f"t{uuid.uuid4().hex[:8]}")
    db = wh.ensure(spark, f"{wh.prefix}_tables")
    tb.replace_table(spark, spark.range(3).withColumn("s", F.lit("a")), db, "T")
    tb.append_rows(spark, spark.range(2).select(F.col("id") + 10, F.lit("b")), db, "T")
    assert sorted(tuple(r) for r in spark.table(f"{db}.T").collect()) == [(0, "a"), (1, "a"), (2, "a"), (10, "b"), (11, "b")]
    tb.copy_table(spark, f"{db}.T", db, "C")
    with pytest.raises(ValueError):
        tb.copy_table(spark, f"{db}.T", db, "C")
    tb.replace_table(spark, spark.range(1).select(F.col("id").alias("other")), db, "T")
    assert spark.table(f"{db}.T").columns == ["other"]
    assert spark.table(f"{db}.C").count() == 5

    def failing():
        from pyspark.sql.functions import udf

        boom = udf(lambda x: 1 // 0, "int")
        return spark.range(5).select(boom("id").alias("x"))

    with pytest.raises(Exception):
        tb.replace_table(spark, failing(), db, "C")
    assert spark.table(f"{db}.C").count() == 5


def test_replay_matches_history(spark, area):
    root, wh = area
    load, path = load_archives(spark, root, ["landing/terms/20240101", "landing/terms/20240131"])
    releases = [("terms", "landing/terms/20240101"), ("terms", "landing/terms/20240131")]
    got = {(r["landing_dir"], r["table_name"]): (r["action"], r["rows"], r["from_dir"])
           for r in refresh.replay_releases(spark, wh, load, path, releases).collect()}
    assert got == {
        ("landing/terms/20240101", "A"): ("created", 2, "landing/terms/20240101"),
        ("landing/terms/20240101", "B"): ("created", 1, "landing/terms/20240101"),
        ("landing/terms/20240101", "D"): ("created", 1, "landing/terms/20240101"),
        ("landing/terms/20240131", "A"): ("replaced", 2, "landing/terms/20240131"),
        ("landing/terms/20240131", "B"): ("kept", 1, "landing/terms/20240101"),
        ("landing/terms/20240131", "C"): ("created", 1, "landing/terms/20240131"),
        ("landing/terms/20240131", "D"): ("kept", 1, "landing/terms/20240101"),
    }
    again = refresh.replay_releases(spark, wh, load, path, releases).collect()
    assert len(again) == len(got)
    assert tb.is_complete(spark, wh.snapshot("terms", "20240131"))


def test_publish_keeps_staged_and_survives_rebuilds(spark):
    wh = zones.Warehouse(new_work_dir(spark, "test-publish"), prefix=f"t{uuid.uuid4().hex[:8]}")
    staging = wh.ensure(spark, wh.staging("vehicle"))
    live = wh.ensure(spark, wh.live("vehicle"))
    tb.replace_table(spark, spark.range(3), staging, "W")
    tb.publish_table(spark, f"{staging}.W", live, "W")
    tb.replace_table(spark, spark.range(10), staging, "W")
    assert spark.table(f"{live}.W").count() == 3
    assert spark.table(f"{staging}.W").count() == 10
    with pytest.raises(ValueError):
        tb.publish_table(spark, f"{staging}.missing", live, "W")
    assert spark.table(f"{live}.W").count() == 3


def test_release_without_a_current_archive_changes_nothing(spark, area):
    root, wh = area
    write_zip(root, "landing/terms/20240201/late.txt", [("A.json", "[]")])
    run(spark, area, "landing/terms/20240101")
    with pytest.raises(ValueError, match="no current archive"):
        run(spark, area, "landing/terms/20240201")
    write_zip(root, "landing/terms/20240201/current.zip", [("A.json", '[{"ID":4}]')])
    run(spark, area, "landing/terms/20240201")
    assert live_state(spark, wh, "terms")["A"] == [("4",)]


@pytest.mark.parametrize("step", ["snapshot", "promote"])
def test_restart_with_an_empty_catalog(spark, area, step):
    run(spark, area, "landing/terms/20240101")
    run(spark, area, "landing/terms/20240131", stop_after=step)
    for db in (area[1].live("terms"), area[1].staging("terms")):  # as when a session with its own catalog ends
        for table in tb.managed_tables(spark, db):
            spark.sql(f"DROP VIEW {db}.{table.name}")
    zones._KNOWN.clear()
    run(spark, area, "landing/terms/20240131")
    assert live_state(spark, area[1], "terms") == {"A": [("2", "x"), ("3", "y")], "B": [("5",)], "C": [("7",)], "D": [("8",)]}


def test_damaged_and_encrypted_entries_are_quarantined(spark, area):
    root, _ = area
    path = "landing/terms/20240301/x_current.zip"
    write_zip(root, path, [("GOOD.json", '[{"a":1}]'), ("TORN.json", '[{"a":"torn"}]'), ("LOCKED.json", '[{"a":2}]')])
    # Corrupted on purpose: one entry's bytes, and the flag that marks another one as encrypted.
    with open(os.path.join(root, path), "r+b") as file:
        data = bytearray(file.read())
        data[data.index(b'"torn"') + 1] ^= 1
        data[data.rindex(b"LOCKED.json") - 46 + 8] |= 1
        file.seek(0)
        file.write(data)
    load, _ = load_archives(spark, root, ["landing/terms/20240301"])
    assert {r["table_name"]: r["reason"] for r in load.quarantine.collect()} == {"TORN": "not_json", "LOCKED": "not_json"}
    assert [tuple(r["row"]) for r in load.rows.collect()] == [("1",)]


def test_appending_to_staging_leaves_the_published_table(spark):
    wh = zones.Warehouse(new_work_dir(spark, "test-append"), prefix=f"t{uuid.uuid4().hex[:8]}")
    staging, live = wh.ensure(spark, wh.staging("vehicle")), wh.ensure(spark, wh.live("vehicle"))
    tb.replace_table(spark, spark.range(3), staging, "W")
    tb.publish_table(spark, f"{staging}.W", live, "W")
    tb.append_rows(spark, spark.range(5), staging, "W")
    assert (spark.table(f"{live}.W").count(), spark.table(f"{staging}.W").count()) == (3, 8)


def test_restore_brings_back_the_wide_table(spark):
    wh = zones.Warehouse(new_work_dir(spark, "test-wide"), prefix=f"t{uuid.uuid4().hex[:8]}")
    live = wh.ensure(spark, wh.live("vehicle"))
    wide = f"{live}.{zones.presets.WIDE_TABLE}"
    zones.snapshot_schema(spark, wh, "vehicle", "20240101")
    tb.replace_table(spark, spark.range(3), live, zones.presets.WIDE_TABLE)
    zones.snapshot_schema(spark, wh, "vehicle", "20240201")
    tb.replace_table(spark, spark.range(7), live, zones.presets.WIDE_TABLE)
    zones.restore_snapshot(spark, wh, "vehicle", "20240201", save_as="before")
    assert spark.table(wide).count() == 3
    assert spark.table(f"{wh.snapshot('vehicle', 'before')}.{zones.presets.WIDE_TABLE}").count() == 7
    with pytest.raises(ValueError):
        zones.restore_snapshot(spark, wh, "vehicle", "20240101", save_as="before")
    zones.restore_snapshot(spark, wh, "vehicle", "20240101", save_as="again")
    assert not spark.catalog.tableExists(wide)


def test_live_tables_outlast_the_process(spark, area):
    root, wh = area
    script = os.path.join(os.path.dirname(__file__), "first_release.py")
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, script, root, wh.root, wh.prefix, "landing/terms/20240101"], check=True, env=env)
    report = {r["table_name"]: r["action"] for r in run(spark, area, "landing/terms/20240131").collect()}
    assert report == {"A": "replaced", "B": "kept", "C": "created", "D": "kept"}
    assert live_state(spark, wh, "terms") == {"A": [("2", "x"), ("3", "y")], "B": [("5",)], "C": [("7",)], "D": [("8",)]}
    zones.restore_snapshot(spark, wh, "terms", "20240131", save_as="later")
    assert live_state(spark, wh, "terms") == {"A": [("1",), ("2",)], "B": [("5",)], "D": [("8",)]}


def test_refresh_fails_if_recorded_rows_are_gone(spark, area):
    wh = area[1]
    wh.records(wh.live("terms")).append(feed=[["A", f"{wh.root}/nowhere", "landing/terms/20240101", ["ID"]]], wide=None, complete=False)
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run(spark, area, "landing/terms/20240131")


def test_names_of_tables_stay_exact(spark, area):
    root, wh = area
    names = {"0012.json": "0012", "2024.json": "2024", ".json": "", "a-b c.json": "A-B C", "1e3.2.json": "1E3"}
    for day, value in (("20240501", "1"), ("20240601", "2")):
        # Nothing but names that could be read as numbers or as missing.
        write_zip(root, f"landing/terms/{day}/x_current.zip", [(f"json/{n}", f'[{{"ID":{value}}}]') for n in names])
        run(spark, area, f"landing/terms/{day}")
        assert live_state(spark, wh, "terms") == {name: [(value,)] for name in names.values()}
    snap = zones.zone_rows(spark, wh.snapshot("terms", "20240601")).collect()
    assert sorted((r["table_name"], *r["row"]) for r in snap) == sorted((n, "1") for n in names.values())
    load, path = load_archives(spark, root, ["landing/terms/20240501"])
    assert {r["table_name"] for r in written_rows(spark, path).collect()} == set(names.values())


def test_wide_table_needs_the_config_ids_by_name(spark):
    wh = zones.Warehouse(new_work_dir(spark, "test-bridges"), prefix=f"t{uuid.uuid4().hex[:8]}")
    live = wh.ensure(spark, wh.live("vehicle"))
    data = VehicleData(spark.createDataFrame([], "vehicle_id long"), None, {})
    for spec in zones.presets.ARMS:
        columns = ["SOURCE", spec.config_column, "VEHICLEID"]
        tb.replace_table(spark, spark.createDataFrame([("s", "7", "1")], columns), live, spec.bridge.upper())
    links = refresh.live_vehicle_data(spark, wh, "vehicle", data).links.collect()
    assert len(links) == 10 and {(r["vehicle_id"], r["config_id"]) for r in links} == {("1", "7")}
    tb.replace_table(spark, spark.createDataFrame([("4", "1", "s")], ["VEHICLETOBEDCONFIGID", "VEHICLEID", "SOURCE"]), live, "VEHICLETOBEDCONFIG")
    with pytest.raises(refresh.MissingBridge):
        refresh.live_vehicle_data(spark, wh, "vehicle", data)
