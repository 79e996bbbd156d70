"""Rechunking, reference checks, snapshots and promotion against plain readings."""

from collections import Counter

from tablefeed import jobs, presets
from tablefeed.plans import profile

from .brute import Feed
from .test_feed_load import rows_of


def test_rechunk_round_trip_for_any_chunk_size(spark, data_dir):
    expected = Counter((m, i, p, e.replace("\r", "").replace("\n", "")) for m, i, p, e in rows_of(jobs.read_json_array(spark, data_dir)))
    for n in (1000, 7):
        got = Counter((r[1], r[2], r[3], r[4]) for r in rows_of(jobs.rechunk_json(spark, data_dir, max_records=n)))
        assert got == expected


def test_rechunk_files_hold_at_most_n_lines(spark, data_dir):
    import glob
    import gzip

    load = jobs.feed_load(spark, data_dir, selected_only=False, element_text="all")
    path = f"{load.work_dir}/chunks"
    profile.rechunk(load, path, 5).count()
    files = glob.glob(f"{path}/table_name=*/**/*.gz", recursive=True)
    assert files
    for f in files:
        with gzip.open(f, "rt", encoding="utf-8") as fh:
            assert len(fh.read().splitlines()) <= 5


def test_feed_reference_check(spark, data_dir):
    import pyarrow.parquet as pq

    feed = Feed(data_dir)
    winners = feed.winners()
    columns = {k: [c.upper() for c in feed.columns(m)] for k, (m, _) in winners.items()}
    rows = feed.rows()
    known_ids = {}
    relation = {}
    for spec in presets.ARMS:
        rel = pq.read_table(f"{data_dir}/{spec.relation}.parquet").to_pylist()
        relation[spec.bridge.upper()] = {str(r["id"]) for r in rel if r["id"] is not None and (spec.code_arm is None or r["arm"] == spec.code_arm)}
    for ld, t, row in rows:
        if t == "VEHICLE" and "VEHICLEID" in columns[(ld, t)]:
            v = row[columns[(ld, t)].index("VEHICLEID")]
            if v is not None:
                known_ids.setdefault(ld, set()).add(v)
    expected = Counter()
    for ld, t, row in rows:
        if ld.split("/")[-2] != "vehicle" or t not in relation:
            continue
        cols = columns[(ld, t)]
        vid = row[cols.index("VEHICLEID")] if "VEHICLEID" in cols else None
        cfg = row[2] if len(row) > 2 else None
        expected[(ld, t, "rows")] += 1
        expected[(ld, t, "v")] += vid is None or vid not in known_ids.get(ld, set())
        expected[(ld, t, "c")] += cfg is None or cfg not in relation[t]
    got = Counter()
    for ld, t, n, v, c in rows_of(jobs.feed_reference_check(spark, data_dir)):
        got[(ld, t, "rows")] += n
        got[(ld, t, "v")] += v
        got[(ld, t, "c")] += c
    assert +got == +expected


def test_snapshot_and_promotion_follow_history(spark, data_dir):
    feed = Feed(data_dir)
    dirs = sorted({a["landing_dir"] for a in feed.archives if a["dataset"] == "vehicle"}, key=lambda d: d.split("/")[-1])
    latest, day = dirs[-1], dirs[-1].split("/")[-1]
    before = {}
    for (ld, t) in feed.winners():
        if ld in dirs and ld.split("/")[-1] < day and (t not in before or ld.split("/")[-1] > before[t].split("/")[-1]):
            before[t] = ld
    live_before = Counter((t, row) for ld, t, row in feed.rows() if before.get(t) == ld)
    snap = Counter((r[1], r[2]) for r in rows_of(jobs.snapshot_schema(spark, data_dir)))
    assert snap == live_before
    assert {r[0] for r in rows_of(jobs.snapshot_schema(spark, data_dir))} == {f"vehicle_{day}"}
    loaded = {t for (ld, t) in feed.winners() if ld == latest}
    after = Counter((t, row, "staging") for ld, t, row in feed.rows() if ld == latest)
    after += Counter((t, row, "live") for (t, row), n in live_before.items() for _ in range(n) if t not in loaded)
    assert Counter(rows_of(jobs.promote_schema(spark, data_dir))) == after


def test_duplicate_share(spark, data_dir):
    report = {(r[0], r[1]): r for r in rows_of(jobs.load_report(spark, data_dir))}
    for ld, t, share in rows_of(jobs.approx_duplicate_share(spark, data_dir)):
        r = report[(ld, t)]
        assert abs(share - (1 - r[7] / r[6])) < 1e-9


def test_cardinality_estimates_within_bounds(spark, data_dir):
    feed = Feed(data_dir)
    names = {k: [c.upper() for c in feed.columns(m)] for k, (m, _) in feed.winners().items()}
    values = {}
    for ld, t, row in feed.rows():
        for c, v in zip(names[(ld, t)], row):
            if v is not None:
                values.setdefault((ld, t, c), set()).add(v)
    got = {r[:3]: r[3] for r in rows_of(jobs.approx_column_cardinality(spark, data_dir))}
    for key, est in got.items():
        exact = len(values.get(key, ()))
        assert abs(est - exact) <= (2 if exact <= 40 else 0.05 * exact), (key, est, exact)


def test_vehicles_per_config_estimates_within_bounds(spark, data_dir):
    import pyarrow.parquet as pq

    links = pq.read_table(f"{data_dir}/vehicle_links.parquet").to_pylist()
    exact = {}
    for r in links:
        if r["config_id"] is not None:
            s = exact.setdefault((r["bridge"], r["config_id"]), set())
            if r["vehicle_id"] is not None:
                s.add(r["vehicle_id"])
    got = {(r[0], r[1]): r[2] for r in rows_of(jobs.approx_vehicles_per_config(spark, data_dir))}
    assert set(got) == set(exact)
    for key, est in got.items():
        n = len(exact[key])
        assert abs(est - n) <= (2 if n <= 60 else 0.03 * n), (key, est, n)
