"""Typed tables read back with their types and the values that were delivered."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablefeed import jobs
from tablefeed.plans.load import FeedLoad
from tablefeed.plans.typed import TypedTables


def loaded(spark, members):
    rows = [("landing/terms/20240101", "a.zip", i, f"{name}.json", None, False, text) for i, (name, text) in enumerate(members.items())]
    schema = "landing_dir string, archive_path string, member_idx long, member_name string, modified_at timestamp_ntz, is_dir boolean, content string"
    return FeedLoad(spark, spark.createDataFrame(rows, schema))


def test_values_keep_their_types_in_any_time_zone(spark):
    # Made-up records; the first timestamp does not exist on clocks in New York.
    load = loaded(spark, {
        "A": '[{"id":1,"price":12.50,"at":"2024-03-10T02:30:00","ok":true,"note":"x"},{"id":-2,"price":0.1234567890123456789012,"at":null,"ok":false,"note":"1 "}]',
        "B": '[{"n":5,"big":1.1}, {"n":6,"big":12345678901234567890123456789.1234567890123}]',
        "0012": '[{"n":7}]',
    })
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        typed = TypedTables(spark, f"{load.work_dir}/typed")
        report = {(r.table_name, r.column_name): (r.type, r["values"], r.converted) for r in typed.write(load).collect()}
        a = typed.read("landing/terms/20240101", "A")
        assert a.dtypes == [("ID", "bigint"), ("PRICE", "decimal(24,22)"), ("AT", "timestamp_ntz"), ("OK", "boolean"), ("NOTE", "string")]
        assert sorted(map(tuple, a.collect())) == [
            (-2, Decimal("0.1234567890123456789012"), None, False, "1 "),
            (1, Decimal("12.50"), dt.datetime(2024, 3, 10, 2, 30), True, "x"),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert typed.read("landing/terms/20240101", "B").dtypes == [("N", "bigint"), ("BIG", "string")]
    assert typed.read("landing/terms/20240101", "0012").collect() == [(7,)]
    assert report["A", "AT"] == ("timestamp_ntz", 1, 1) and report["0012", "N"] == ("bigint", 1, 1)
    with pytest.raises(ValueError, match="loaded no table"):
        typed.read("landing/terms/20240101", "C")


def test_values_of_another_type_are_quarantined(spark):
    load = loaded(spark, {"A": '[{"id":1,"n":"x"},{"id":2,"n":"3"}]'})
    typed = TypedTables(spark, f"{load.work_dir}/typed")
    types = spark.createDataFrame([("landing/terms/20240101", "A", "N", "bigint")], "landing_dir string, table_name string, column_name string, type string")
    report = {r.column_name: (r.type, r.converted, r.quarantined) for r in typed.write(load, types).collect()}
    assert report == {"ID": ("string", 2, 0), "N": ("bigint", 1, 1)}
    assert [tuple(r) for r in spark.read.parquet(f"{typed.path}/quarantine").collect()] == [("landing/terms/20240101", "A", "N", "bigint", "x")]
    assert sorted(map(tuple, typed.read("landing/terms/20240101", "A").collect())) == [("1", None), ("2", 3)]


def test_all_loaded_values_convert(spark, data_root):
    report = jobs.type_loaded_tables(spark, f"{data_root}/sf0.001")
    kinds = {r.type.split("(")[0]: (r.n, r.lost) for r in report.groupBy("type").agg(F.sum("values").alias("n"), F.sum("quarantined").alias("lost")).collect()}
    assert {"bigint", "decimal", "timestamp_ntz", "string"} <= set(kinds) and not any(lost for _, lost in kinds.values())
