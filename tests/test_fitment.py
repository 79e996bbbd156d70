"""Fitment guide, application files, lists of vehicles and joins of tables, against plain versions (small rows are made up for the test)."""

from collections import Counter

import duckdb

from tablefeed import jobs
from tablefeed.plans.fitment import FITMENT_GUIDE_SQL, check_applications
from tablefeed.plans.matching import match_vehicles, nearest_texts
from tablefeed.plans.records import table_joins


def test_fitment_guide_equals_sql(spark, data_dir):
    db = duckdb.connect()
    for table in ("vehicles", "vehicle_links", "engine_configs"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    guide = jobs.build_fitment_guide(spark, data_dir)
    assert Counter(map(tuple, guide.drop("make", "model").collect())) == Counter(db.execute(FITMENT_GUIDE_SQL).fetchall())
    names = {tuple(r) for r in spark.read.parquet(f"{data_dir}/vehicles.parquet").select("make_id", "make").collect()}
    assert {tuple(r) for r in guide.select("make_id", "make").collect()} <= names


def test_applications_need_one_vehicle_with_both(spark):
    vehicles = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (3, 8)], "vehicle_id long, base_vehicle_id long")
    engine, gears = "VehicleToEngineConfig", "VehicleToTransmission"
    links = spark.createDataFrame(
        [(engine, 1, 10), (engine, 1, 10), (engine, 2, 11), (gears, 1, 20), (gears, 2, 21), (gears, 2, None), (engine, 3, 99), ("VehicleToBedConfig", 2, 10)],
        "bridge string, vehicle_id long, config_id long",
    )
    engines, transmissions = (spark.createDataFrame([(i,) for i in ids], "id long") for ids in ([10, 11, 11], [20, 21]))
    asked = {1: (7, 10, 20), 2: (7, 10, 21), 3: (7, None, 21), 4: (7, None, None), 5: (8, 99, None), 6: (9, None, None), 7: (None, 10, None), 8: (7, 10, 20)}
    applications = spark.createDataFrame([(i, *a) for i, a in asked.items()], "application_id long, base_vehicle_id long, engine_id long, transmission_id long")
    found = {r.application_id: (r.vehicle_ids, r.outcome) for r in check_applications(applications, vehicles, links, engines, transmissions).collect()}
    assert found == {
        1: ([1], "fits"), 2: ([], "no_such_vehicle"), 3: ([2], "fits"), 4: ([1, 2], "fits"), 5: ([3], "unknown_config"),
        6: ([], "no_such_vehicle"), 7: ([], "no_such_vehicle"), 8: ([1], "fits"),
    }


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_nearest_texts_equal_comparing_all(spark):
    catalog = ["2004astra", "2005astra", "2004astro", "é漢😀x", "a", "", "zzzzzzzzzzzzzzzzzzzzzzzz", "2004astra"]
    items = ["2004astra", "2004atra", "2006astra", "astra", "é漢😀", "", "b", "qqqqqqqqqqqqqqqqqqqq", "04ast2004ra", "zzzzzzzzzzzz", None, "b"]
    found = nearest_texts(*(spark.createDataFrame([(t,) for t in texts], "text string") for texts in (items, [*catalog, None])))
    expected = set()
    for item in {*items} - {None}:
        least = min(edits(item, text) for text in catalog)
        expected |= {(item, least, text) for text in catalog if edits(item, text) == least}
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_lists_of_vehicles(spark):
    catalog = spark.createDataFrame([(1, "2004 Opal Astra"), (2, "2004 OPAL as tra"), (3, "2005 Opal Astra"), (3, "2005 Opal Astra")], "base_vehicle_id long, text string")
    items = spark.createDataFrame([(1, "2004 opal astr"), (2, "200 Opal Astra"), (3, None), (4, "2004 opal astr")], "item_id long, item_text string")
    found = {r.item_id: (r.distance, r.base_vehicle_ids) for r in match_vehicles(items, catalog).collect()}
    assert found == {1: (1, [1, 2]), 2: (1, [1, 2, 3]), 3: (None, []), 4: (1, [1, 2])}
    assert [r.base_vehicle_ids for r in match_vehicles(items, catalog.limit(0)).collect()] == [[]] * 4


def test_joins_of_tables(spark):
    records = {("a", "T", "1"): {"X": "1", "Y": "01"}, ("a", "T", "2"): {"X": "1", "Y": None}, ("b", "U", "1"): {"X": ""}, ("b", "U", ""): {"X": "9"}}
    rows = [(*key, column, value) for key, record in records.items() for column, value in record.items()]
    merged = spark.createDataFrame(rows, "dataset string, table_name string, key_value string, column_name string, value string")
    assert {tuple(r) for r in table_joins(merged).collect()} == {
        ("a", "T", "X", "a", "T", 1, 1, 2), ("a", "T", "X", "b", "U", 1, 1, 2), ("b", "U", "X", "b", "U", 2, 1, 2),
    }
