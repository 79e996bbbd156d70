"""Link checks spread rows over tasks by their number, so that a task holds no more in a larger table."""

import pytest

from tablefeed import presets, session
from tablefeed.operators import links as lk
from tablefeed.plans import vehicle
from tablefeed.plans.vehicle import VehicleData
from tablefeed.streaming import jobs as streams

BRIDGES = [a.bridge for a in presets.ARMS]


@pytest.fixture
def data(spark, data_root):
    """Four hundred vehicles with three links each, in a single file partition."""
    vehicles = spark.range(400, numPartitions=1).selectExpr("id AS vehicle_id", "CAST(2000 + id % 9 AS INT) AS year")
    links = spark.range(1200, numPartitions=1).selectExpr(
        "id AS link_id", f"element_at(array({', '.join(map(repr, BRIDGES))}), CAST(id % 10 AS INT) + 1) AS bridge",
        "id % 400 AS vehicle_id", "id % 7 AS config_id", "'feed' AS source",
    )
    relations = {r: spark.read.parquet(f"{data_root}/sf0.001/{r}.parquet") for r in presets.RELATIONS}
    return VehicleData(vehicles, links, relations)


def spread(monkeypatch, df_of, data, key="vehicle_id"):
    """Whether rows are spread by ``key`` over one task for every hundred links."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    plan = df_of(data)._jdf.queryExecution().executedPlan().toString()
    return any(f"hashpartitioning({key}" in line and ", 12)" in line for line in plan.splitlines())


def test_vehicles_per_config(monkeypatch, data):
    assert spread(monkeypatch, lk.vehicles_per_config, data)


def test_top_configs(monkeypatch, data):
    assert spread(monkeypatch, lk.top_configs_per_arm, data)


def test_arm_coverage(monkeypatch, data):
    assert spread(monkeypatch, lk.arm_coverage, data)


def test_dangling_vehicle_links(monkeypatch, data):
    assert spread(monkeypatch, lk.dangling_vehicle_links, data)


def test_duplicate_links(monkeypatch, data):
    assert spread(monkeypatch, lk.duplicate_links, data, "link_id")


def test_vehicle_fanout(monkeypatch, data):
    assert spread(monkeypatch, vehicle.vehicle_fanout, data)


def test_vehicle_config_lists(monkeypatch, data):
    assert spread(monkeypatch, lk.vehicle_config_lists, data)


def test_streamed_counts_are_not_broadcast(spark, data_root):
    counts = streams.stream_vehicle_fanout(spark, f"{data_root}/sf0.001")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [vehicle_id" in plan and "BroadcastHashJoin" not in plan
