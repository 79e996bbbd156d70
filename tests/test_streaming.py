"""Streaming jobs end where the batch jobs over the same rows end."""

from collections import Counter

from tablefeed import jobs, presets
from tablefeed.streaming import jobs as streams

from tablefeed.streaming.sinks import run_to_end

from .test_feed_load import rows_of


def test_member_ingest_equals_batch_load(spark, data_dir):
    streamed = Counter(rows_of(streams.stream_member_ingest(spark, data_dir)))
    batch = Counter(rows_of(jobs.load_archives_from_table(spark, data_dir)))
    assert streamed == batch


def test_vehicle_fanout_equals_batch(spark, data_dir):
    assert set(rows_of(streams.stream_vehicle_fanout(spark, data_dir))) == set(rows_of(jobs.vehicle_fanout(spark, data_dir)))


def test_link_dedup_keeps_each_link_once(spark, data_dir):
    out = rows_of(streams.stream_link_dedup(spark, data_dir))
    assert len(out) == len({r[0] for r in out})
    assert set(out) == set(rows_of(jobs.distinct_rows(spark, data_dir)))


def test_reject_counts_cover_all_members(spark, data_dir):
    counts = rows_of(streams.stream_reject_counts(spark, data_dir))
    members = jobs.feed_load(spark, data_dir).members
    assert sum(r[2] for r in counts) == members.count()
    assert sum(r[3] for r in counts) == members.where("status = 'bad'").count()


def test_member_ingest_in_many_batches(spark, data_dir):
    """Members arrive in several files, later members first, so winners often
    arrive before the candidates they beat."""
    import os
    import shutil

    from tablefeed.session import new_work_dir

    folder = new_work_dir(spark, "test-arrivals")
    os.makedirs(folder)
    shutil.copy(os.path.join(data_dir, "feed_archives.parquet"), os.path.join(folder, "feed_archives.parquet"))
    members = spark.read.parquet(os.path.join(data_dir, "feed_members.parquet"))
    ordered = members.orderBy(members.archive_path.desc(), members.member_idx.desc()).coalesce(1)
    ordered.repartitionByRange(4, members.archive_path.desc()).write.parquet(os.path.join(folder, "feed_members.parquet"))
    streamed = Counter(rows_of(streams.stream_member_ingest(spark, folder, batch_bytes=1)))  # a file at a time
    assert streamed == Counter(rows_of(jobs.load_archives_from_table(spark, data_dir)))


def test_small_files_share_a_batch(spark, tmp_path):
    spark.range(40).repartition(8).write.parquet(f"{tmp_path}/numbers.parquet")

    def batches(name, **size):
        numbers = streams.read_stream(spark, str(tmp_path), "numbers", **size).dropDuplicates(["id"])
        run_to_end(spark, numbers.writeStream.format("parquet").option("path", f"{tmp_path}/{name}"), f"{tmp_path}/{name}-state")
        assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/{name}").collect()) == list(range(40))
        return len([f for f in (tmp_path / f"{name}-state" / "commits").iterdir() if f.name.isdigit()])

    assert batches("together") == 1
    assert batches("single", batch_bytes=1) == 8


def test_fanout_state_is_written_once_for_small_files(spark, data_root, tmp_path, monkeypatch):
    for table in ("vehicles", *presets.RELATIONS):
        (tmp_path / f"{table}.parquet").symlink_to(f"{data_root}/sf0.001/{table}.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/vehicle_links.parquet").repartition(6).write.parquet(f"{tmp_path}/vehicle_links.parquet")
    monkeypatch.setattr(streams, "new_work_dir", lambda spark, name: f"{tmp_path}/{name}")
    streamed = set(rows_of(streams.stream_vehicle_fanout(spark, str(tmp_path))))
    assert streamed == set(rows_of(jobs.vehicle_fanout(spark, f"{data_root}/sf0.001")))
    assert len(list(tmp_path.glob("vehicle-fanout/state/batch=*"))) == 1
