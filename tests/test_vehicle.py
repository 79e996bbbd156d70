"""The wide table and its arms on a hand-checked case and on the given tables."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablefeed import jobs, presets
from tablefeed.operators.joins import denormalize
from tablefeed.plans.vehicle import VehicleData, build_full_vehicle, full_vehicle_diff, vehicle_fanout


def small_case(spark):
    """Made-up vehicles, bridges and relations: bed ids 10 and 11, engine ids
    20, 21 and 22; the other bridges are empty."""
    vehicles = spark.createDataFrame(
        [(v, None, None, None, 1, 1, 1, "m", "x", 2000, None, None) for v in (1, 2, 3, 4)]
        + [(None, None, None, None, 1, 1, 1, "m", "x", 2000, None, None)],
        "vehicle_id bigint, base_vehicle_id bigint, sub_model_id bigint, region_id bigint, make_id bigint, "
        "model_id bigint, year_id bigint, make string, model string, year int, sub_model string, region string",
    )
    links = spark.createDataFrame(
        [(1, "VehicleToBedConfig", 1, 10, "s"), (2, "VehicleToBedConfig", 1, 11, "s"),
         (3, "VehicleToEngineConfig", 1, 20, "s"), (4, "VehicleToEngineConfig", 1, 21, "s"),
         (5, "VehicleToEngineConfig", 1, 22, "s"), (6, "VehicleToBedConfig", 3, 99, "s"),
         (7, "VehicleToEngineConfig", 4, 20, "s"), (8, "VehicleToEngineConfig", 4, 20, "s"),
         (9, "VehicleToBedConfig", None, 10, "s"), (10, "VehicleToBedConfig", 9, 10, "s")],
        "link_id bigint, bridge string, vehicle_id bigint, config_id bigint, source string",
    )
    relations = {}
    for name in presets.RELATIONS:
        cols = {c for a in presets.ARMS if a.relation == name for _, c in a.attributes}
        ids = {"bed_configs": [10, 11], "engine_configs": [20, 21, 22]}.get(name, [])
        schema = "id bigint, " + ", ".join(f"{c} string" for c in sorted(cols))
        if name == "code_configs":
            schema += ", arm string"
        rows = [tuple([i] + [f"{c}:{i}" for c in sorted(cols)] + (["drive"] if name == "code_configs" else [])) for i in ids]
        relations[name] = spark.createDataFrame(rows, schema)
    return VehicleData(vehicles, links, relations)


def test_hand_checked_case(spark):
    data = small_case(spark)
    wide = build_full_vehicle(data)
    assert wide.columns == presets.FULL_VEHICLE_COLUMNS and len(wide.columns) == 97
    counts = {r["VEHICLEID"]: r["count"] for r in wide.groupBy("VEHICLEID").count().collect()}
    assert counts == {1: 6, 2: 1, 3: 1, 4: 2, None: 1}
    orphan = wide.where(F.col("VEHICLEID") == 3).collect()[0]
    assert orphan["BEDCONFIGID"] == 99 and orphan["BED_LENGTH"] is None
    fan = {r["vehicle_id"]: r["wide_rows"] for r in vehicle_fanout(data).collect()}
    assert fan == {1: 6, 2: 1, 3: 1, 4: 2, None: 1}


def test_fanout_law(spark, data_dir):
    data = jobs.vehicle_data(spark, data_dir)
    total = vehicle_fanout(data).agg(F.sum("wide_rows")).collect()[0][0]
    assert total == build_full_vehicle(data).count()


def test_denormalize_law(spark, data_dir):
    per = jobs.denormalize(spark, data_dir).groupBy("VEHICLEID").count()
    data = jobs.vehicle_data(spark, data_dir)
    arms = [presets.arm(b) for b in jobs.DENORMALIZE_ARMS]
    only = VehicleData(data.vehicles, data.links.where(F.col("bridge").isin([a.bridge for a in arms])), data.relations)
    expected = vehicle_fanout(only)
    joined = per.join(expected, per.VEHICLEID == expected.vehicle_id, "full")
    assert joined.where(F.col("count").isNull() | F.col("wide_rows").isNull() | (F.col("count") != F.col("wide_rows"))).count() == 0


def test_wide_plan_has_no_cartesian_product_or_python(spark):
    data = small_case(spark)
    plan = build_full_vehicle(data)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_diff_law(spark):
    data = small_case(spark)
    thinned = VehicleData(data.vehicles, data.links.where(F.col("link_id") != 3), data.relations)
    rows = {r["vehicle_id"]: r for r in full_vehicle_diff(build_full_vehicle(thinned), build_full_vehicle(data)).collect()}
    assert set(rows) == {1}
    r = rows[1]
    assert (r["old_rows"], r["new_rows"]) == (4, 6)
    assert r["new_rows"] - r["old_rows"] == r["added"] - r["removed"]


def test_diff_tells_where_a_null_stands(spark):
    columns = "VEHICLEID bigint, a string, b string"
    old, new = (spark.createDataFrame(rows, columns) for rows in ([(1, None, "x"), (2, "x", None)], [(1, "x", None), (2, "x", None)]))
    assert [tuple(r) for r in full_vehicle_diff(old, new).collect()] == [(1, 1, 1, 1, 1)]


def test_diff_does_not_group_whole_rows(spark):
    wide = build_full_vehicle(small_case(spark))
    plan = full_vehicle_diff(wide, wide)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "SUB_MODEL" in line]


@pytest.mark.parametrize("name", ["top_configs_per_arm", "vehicle_config_lists", "arm_coverage"])
def test_link_reports_run(spark, data_dir, name):
    assert getattr(jobs, name)(spark, data_dir).count() > 0


def test_sample_is_reproducible_across_partitionings(spark, data_dir):
    from tablefeed.plans.profile import sample_rows

    wide = build_full_vehicle(jobs.vehicle_data(spark, data_dir))
    first = sorted(map(tuple, sample_rows(wide, 0.01, seed=7).collect()), key=repr)
    second = sorted(map(tuple, sample_rows(wide.repartition(3), 0.01, seed=7).collect()), key=repr)
    assert first == second
    n = wide.count()
    assert 0 < len(first) < max(10, 0.05 * n)


def test_wide_plan_shuffles_each_input_at_most_once(spark, data_dir):
    plan = jobs.build_full_vehicle(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1 + len(presets.ARMS)


@pytest.mark.parametrize("as_text", [False, True])
def test_wide_plan_joins_the_vehicles_to_their_bridges_once(spark, as_text):
    plan = build_full_vehicle(small_case(spark), as_text=as_text)._jdf.queryExecution().optimizedPlan().toString()
    key = "__root_key" if as_text else "VEHICLEID"
    assert len([line for line in plan.splitlines() if "Join LeftOuter" in line and key in line]) == 1


def test_large_relations_and_missing_ids_give_the_same_combinations(spark):
    data = small_case(spark)
    unnamed = spark.createDataFrame([(11, "VehicleToBedConfig", 3, None, "s")], data.links.schema)
    data = VehicleData(data.vehicles, data.links.unionByName(unnamed), data.relations)
    root = data.vehicles.selectExpr("vehicle_id AS VEHICLEID", "make")
    arms = [data.arm(presets.arm(b)) for b in ("VehicleToBedConfig", "VehicleToEngineConfig")]
    rows = denormalize(root, "VEHICLEID", arms)
    mixed = denormalize(root, "VEHICLEID", [arms[0], replace(arms[1], broadcast=False)])
    assert rows.columns == mixed.columns
    found = sorted(map(tuple, rows.collect()), key=repr)
    assert found == sorted(map(tuple, mixed.collect()), key=repr)
    assert sorted((r[2] for r in found if r[0] == 3), key=repr) == [99, None]
