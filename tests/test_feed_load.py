"""The load jobs agree with a member-by-member reading in plain Python."""

from collections import Counter

from tablefeed import jobs

from .brute import Feed


def rows_of(df):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]


def test_quarantine(spark, data_dir):
    assert set(rows_of(jobs.quarantine_bad_members(spark, data_dir))) == Feed(data_dir).quarantine()


def test_route_tables(spark, data_dir):
    feed = Feed(data_dir)
    expected = {(ld, t, m["archive_path"], m["member_idx"], m["member_name"], n) for (ld, t), (m, n) in feed.winners().items()}
    assert set(rows_of(jobs.route_tables(spark, data_dir))) == expected


def test_first_record_schema(spark, data_dir):
    feed = Feed(data_dir)
    expected = set()
    for (ld, t), (m, _) in feed.winners().items():
        for i, k in enumerate(feed.columns(m)):
            expected.add((ld, t, i, k.upper(), k))
    assert set(rows_of(jobs.first_record_schema(spark, data_dir))) == expected


def test_match_columns(spark, data_dir):
    got = Counter(rows_of(jobs.match_columns(spark, data_dir)))
    assert got == Counter(Feed(data_dir).matched())


def test_staging_rows(spark, data_dir):
    got = rows_of(jobs.load_archives_from_table(spark, data_dir))
    assert len(got) == len(set(got))
    assert set(got) == Feed(data_dir).rows()


def test_rejects(spark, data_dir):
    assert set(rows_of(jobs.skip_bad_records(spark, data_dir))) == Feed(data_dir).rejects()


def test_key_reports(spark, data_dir):
    spell, dropped = Feed(data_dir).key_counts()
    got_spell = {r[:4]: r[4] for r in rows_of(jobs.key_spelling_inventory(spark, data_dir))}
    got_dropped = {r[:3]: r[3] for r in rows_of(jobs.dropped_keys_report(spark, data_dir))}
    assert got_spell == dict(spell)
    assert got_dropped == dict(dropped)


def test_load_report(spark, data_dir):
    got = set(rows_of(jobs.load_report(spark, data_dir)))
    assert got == Feed(data_dir).report()
    for r in got:
        assert r[4] == r[5] + r[6] and r[7] <= r[6] and r[7] >= 1


def test_read_json_array(spark, data_dir):
    feed = Feed(data_dir, selected_only=False)
    expected = set()
    for m in feed.checked:
        if m["reason"] in ("not_json", "not_array"):
            continue
        for pos, e in enumerate(m["elements"]):
            expected.add((m["archive_path"], m["member_idx"], pos, m["text"][e[2]:e[3]]))
    assert set(rows_of(jobs.read_json_array(spark, data_dir))) == expected


def test_read_json_array_needs_no_archive_listing(spark, data_root, tmp_path):
    members = spark.read.parquet(f"{data_root}/sf0.001/feed_members.parquet").limit(0)
    row = [("in/d/20240101/a.zip", 0, "x.json", None, bytearray(b"[1, {}]"))]
    given = spark.createDataFrame(row, "archive_path string, member_idx long, member_name string, modified_at timestamp, content binary")
    given.select(*(given[c].cast(members.schema[c].dataType) for c in members.columns)).write.parquet(f"{tmp_path}/feed_members.parquet")
    assert rows_of(jobs.read_json_array(spark, str(tmp_path)).orderBy("pos")) == [(row[0][0], 0, 0, "1"), (row[0][0], 0, 1, "{}")]
