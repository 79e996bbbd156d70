"""Checks and profiles of the bridge rows that feed the wide vehicle table.

All of these are aggregations over the link table. Grouping keys always
include the vehicle or the link id where the result is per vehicle, so a hot
configuration (one may carry a tenth of all links) never lands in one task;
per-configuration counts use partial aggregation before the shuffle. Links are
spread over tasks by their number, so a task holds no more in a larger table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablefeed import presets
from tablefeed.plans.vehicle import VehicleData
from tablefeed.session import broadcast_if_small, tasks_for

LINK_COLUMNS = ["link_id", "bridge", "vehicle_id", "config_id", "source"]


def known_vehicles(data: VehicleData) -> DataFrame:
    """Each vehicle id once. It is joined by hash table, one for each task of :meth:`VehicleData.by_vehicle`."""
    return data.by_vehicle(data.vehicles.select("vehicle_id")).distinct().hint("shuffle_hash")


def orphan_config_links(data: VehicleData) -> DataFrame:
    """Per bridge and config id matching no row of the bridge's relation:
    link rows (repeats counted) and distinct non-NULL vehicles among them."""
    ids = broadcast_if_small(data.relation_ids().select("bridge", F.col("id").alias("config_id")))
    links = data.links.where(F.col("config_id").isNotNull())
    orphans = links.join(ids, ["bridge", "config_id"], "left_anti")
    return orphans.groupBy("bridge", "config_id").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("vehicle_id").alias("vehicles")
    )


def dangling_vehicle_links(data: VehicleData) -> DataFrame:
    """Per bridge: all rows, rows with NULL vehicle id, rows whose vehicle id
    names no vehicle, and distinct such vehicle ids."""
    none = F.lit(0).cast("long")
    rows = data.links.groupBy("bridge").agg(
        F.count(F.lit(1)).alias("links"), F.count_if(F.col("vehicle_id").isNull()).alias("null_vehicle_links")
    )
    unknown = data.by_vehicle(data.links.select("bridge", "vehicle_id")).join(known_vehicles(data), "vehicle_id", "left_anti")
    per_vehicle = unknown.groupBy("bridge", "vehicle_id").agg(F.count(F.lit(1)).alias("links"))
    dangling = per_vehicle.groupBy("bridge").agg(F.sum("links").alias("dangling_links"), F.count(F.lit(1)).alias("dangling_vehicles"))
    both = rows.select("*", none.alias("dangling_links"), none.alias("dangling_vehicles")).unionByName(
        dangling.select("bridge", none.alias("links"), none.alias("null_vehicle_links"), "dangling_links", "dangling_vehicles")
    )
    counts = ("links", "null_vehicle_links", "dangling_links", "dangling_vehicles")
    return both.groupBy("bridge").agg(*[F.sum(c).alias(c) for c in counts])


def duplicate_links(data: VehicleData) -> DataFrame:
    """Distinct link rows (all columns equal, NULLs equal) delivered at least twice."""
    return (
        data.links.repartition(tasks_for(data.links), *LINK_COLUMNS)
        .groupBy(*LINK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _resolved_links(data: VehicleData) -> DataFrame:
    """Links of known vehicles, flagged when their config id is in the relation."""
    ids = broadcast_if_small(data.relation_ids().select("bridge", F.col("id").alias("config_id"), F.lit(True).alias("in_relation")))
    links = data.by_vehicle(data.links.select("bridge", "vehicle_id", "config_id")).join(known_vehicles(data), "vehicle_id", "left_semi")
    return links.join(ids, ["bridge", "config_id"], "left")


def arm_coverage(data: VehicleData) -> DataFrame:
    """Per bridge: vehicles, those with at least one link and those with a link
    that resolves to a known configuration, with shares of all vehicles."""
    total = data.vehicles.count()
    per_vehicle = _resolved_links(data).groupBy("bridge", "vehicle_id").agg(
        F.max(F.coalesce("in_relation", F.lit(False)).cast("int")).alias("resolved")
    )
    counts = per_vehicle.groupBy("bridge").agg(
        F.count(F.lit(1)).alias("linked"), F.sum("resolved").alias("resolved")
    )
    bridges = data.links.select("bridge").distinct()
    return bridges.join(counts, "bridge", "left").select(
        "bridge",
        F.lit(total).cast("long").alias("vehicles"),
        F.coalesce("linked", F.lit(0)).cast("long").alias("linked"),
        F.coalesce("resolved", F.lit(0)).cast("long").alias("resolved"),
        (F.coalesce("linked", F.lit(0)) / F.lit(total)).cast("double").alias("linked_share"),
        (F.coalesce("resolved", F.lit(0)) / F.lit(total)).cast("double").alias("resolved_share"),
    )


def config_vehicle_counts(data: VehicleData) -> DataFrame:
    """``(bridge, config_id, vehicles)``: distinct known vehicles per non-NULL config id."""
    links = data.by_vehicle(data.links.where(F.col("config_id").isNotNull()).select("bridge", "config_id", "vehicle_id"))
    pairs = links.join(known_vehicles(data), "vehicle_id", "left_semi").distinct()
    return pairs.groupBy("bridge", "config_id").agg(F.count(F.lit(1)).alias("vehicles"))


def top_configs_per_arm(data: VehicleData, k: int = 5) -> DataFrame:
    """Per bridge, the ``k`` configurations used by the most distinct vehicles;
    ties go to the smaller config id."""
    counts = config_vehicle_counts(data)
    rank = F.row_number().over(Window.partitionBy("bridge").orderBy(F.desc("vehicles"), F.asc("config_id")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "bridge", F.col("rank").cast("int").alias("rank"), "config_id", F.col("vehicles").cast("long").alias("vehicles")
    )


def vehicle_config_lists(data: VehicleData) -> DataFrame:
    """One row per vehicle with, per bridge, its ascending distinct config ids
    (an empty list when it has none)."""
    links = data.by_vehicle(data.links.where(F.col("config_id").isNotNull()).select("bridge", "vehicle_id", "config_id")).distinct()
    held = links.groupBy("vehicle_id").agg(F.array_sort(F.collect_list(F.struct("config_id", "bridge"))).alias("held"))

    def of_bridge(name: str):
        return F.filter("held", lambda x: x["bridge"] == name)["config_id"]

    lists = held.select("vehicle_id", *[of_bridge(a.bridge).alias(a.list_column) for a in presets.ARMS])
    empty = F.array().cast("array<bigint>")
    return data.vehicles.select("vehicle_id").join(lists, "vehicle_id", "left").select(
        "vehicle_id", *[F.coalesce(a.list_column, empty).alias(a.list_column) for a in presets.ARMS]
    )


def vehicles_per_config(data: VehicleData) -> DataFrame:
    """For every configuration id of each bridge's relation: distinct vehicles
    linked through that bridge and the first and last model year among them."""
    years = data.by_vehicle(data.vehicles.select("vehicle_id", "year")).groupBy("vehicle_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    links = data.by_vehicle(data.links.where(F.col("config_id").isNotNull()).select("bridge", "config_id", "vehicle_id"))
    pairs = links.distinct().join(years.hint("shuffle_hash"), "vehicle_id")
    stats = pairs.groupBy("bridge", "config_id").agg(
        F.count(F.lit(1)).alias("vehicles"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    )
    ids = data.relation_ids().select("bridge", F.col("id").alias("config_id"))
    return ids.join(stats, ["bridge", "config_id"], "left").select(
        "bridge",
        "config_id",
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
    )


def approx_vehicles_per_config(data: VehicleData) -> DataFrame:
    """Distinct vehicles per (bridge, config id) from sketches: each group holds at
    most 2**16 registers, however hot the configuration, and far fewer when small."""
    links = data.links.where(F.col("config_id").isNotNull())
    sketch = F.hll_sketch_agg("vehicle_id", F.lit(16))
    return links.groupBy("bridge", "config_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("vehicles_estimate"))


def config_heavy_hitters(data: VehicleData, share: float = 0.05) -> DataFrame:
    """Per bridge, configurations carrying about ``share`` or more of its links with a
    config id, in one pass with a bounded number of counters per bridge."""
    most = int(1 / share) + 5
    counted = data.links.where(F.col("config_id").isNotNull()).groupBy("bridge").agg(
        F.expr(f"approx_top_k(config_id, {most}, 10000)").alias("top"), F.count("config_id").alias("total")
    )
    shares = counted.select("bridge", "total", F.explode("top").alias("top")).select(
        "bridge", F.col("top.item").alias("config_id"), (F.col("top.count") / F.col("total")).cast("double").alias("share_estimate")
    )
    return shares.where(F.col("share_estimate") >= share)


# SQL (DuckDB) over the input tables stating what the checks above return.
RELATION_IDS_SQL = """
    SELECT 'VehicleToBedConfig' AS bridge, id FROM bed_configs
    UNION ALL SELECT 'VehicleToBodyStyleConfig', id FROM body_style_configs
    UNION ALL SELECT 'VehicleToBrakeConfig', id FROM brake_configs
    UNION ALL SELECT 'VehicleToEngineConfig', id FROM engine_configs
    UNION ALL SELECT 'VehicleToSpringTypeConfig', id FROM spring_configs
    UNION ALL SELECT 'VehicleToTransmission', id FROM transmissions
    UNION ALL SELECT 'VehicleToDriveType', id FROM code_configs WHERE arm = 'drive'
    UNION ALL SELECT 'VehicleToMfrBodyCode', id FROM code_configs WHERE arm = 'mfr_body_code'
    UNION ALL SELECT 'VehicleToWheelBase', id FROM code_configs WHERE arm = 'wheel_base'
    UNION ALL SELECT 'VehicleToSteeringConfig', id FROM code_configs WHERE arm = 'steering'
"""

ORPHAN_CONFIG_LINKS_SQL = f"""
WITH rel AS ({RELATION_IDS_SQL})
SELECT l.bridge, l.config_id, count(*) AS links, count(DISTINCT l.vehicle_id) AS vehicles
FROM vehicle_links l
WHERE l.config_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rel r WHERE r.bridge = l.bridge AND r.id = l.config_id)
GROUP BY l.bridge, l.config_id
"""

DANGLING_VEHICLE_LINKS_SQL = """
SELECT l.bridge,
       count(*) AS links,
       count(*) FILTER (WHERE l.vehicle_id IS NULL) AS null_vehicle_links,
       count(*) FILTER (WHERE l.vehicle_id IS NOT NULL AND v.vehicle_id IS NULL) AS dangling_links,
       count(DISTINCT CASE WHEN l.vehicle_id IS NOT NULL AND v.vehicle_id IS NULL THEN l.vehicle_id END) AS dangling_vehicles
FROM vehicle_links l
LEFT JOIN (SELECT DISTINCT vehicle_id FROM vehicles) v ON v.vehicle_id = l.vehicle_id
GROUP BY l.bridge
"""

DUPLICATE_LINKS_SQL = """
SELECT link_id, bridge, vehicle_id, config_id, source, count(*) AS copies
FROM vehicle_links
GROUP BY link_id, bridge, vehicle_id, config_id, source
HAVING count(*) > 1
"""

ARM_COVERAGE_SQL = f"""
WITH rel AS ({RELATION_IDS_SQL}),
known AS (SELECT DISTINCT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL),
ids AS (SELECT DISTINCT bridge, id FROM rel WHERE id IS NOT NULL),
per_vehicle AS (
    SELECT l.bridge, l.vehicle_id, max(CASE WHEN i.id IS NOT NULL THEN 1 ELSE 0 END) AS resolved
    FROM vehicle_links l JOIN known k ON k.vehicle_id = l.vehicle_id
    LEFT JOIN ids i ON i.bridge = l.bridge AND i.id = l.config_id
    GROUP BY l.bridge, l.vehicle_id),
per_bridge AS (SELECT bridge, count(*) AS linked, sum(resolved) AS resolved FROM per_vehicle GROUP BY bridge),
total AS (SELECT count(*) AS vehicles FROM vehicles)
SELECT b.bridge, t.vehicles,
       coalesce(p.linked, 0) AS linked, coalesce(p.resolved, 0) AS resolved,
       coalesce(p.linked, 0) / t.vehicles AS linked_share, coalesce(p.resolved, 0) / t.vehicles AS resolved_share
FROM (SELECT DISTINCT bridge FROM vehicle_links) b CROSS JOIN total t
LEFT JOIN per_bridge p ON p.bridge = b.bridge
"""

TOP_CONFIGS_PER_ARM_SQL = """
WITH counts AS (
    SELECT l.bridge, l.config_id, count(DISTINCT l.vehicle_id) AS vehicles
    FROM vehicle_links l JOIN (SELECT DISTINCT vehicle_id FROM vehicles) v ON v.vehicle_id = l.vehicle_id
    WHERE l.config_id IS NOT NULL
    GROUP BY l.bridge, l.config_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bridge ORDER BY vehicles DESC, config_id) AS rk FROM counts)
SELECT bridge, CAST(rk AS INTEGER) AS rank, config_id, vehicles FROM ranked WHERE rk <= 5
"""

VEHICLE_CONFIG_LISTS_SQL = "SELECT v.vehicle_id, " + ", ".join(
    f"coalesce(list_sort(list_distinct(list(l.config_id) FILTER (WHERE l.bridge = '{a.bridge}' AND l.config_id IS NOT NULL))),"
    f" CAST([] AS BIGINT[])) AS {a.list_column}"
    for a in presets.ARMS
) + " FROM vehicles v LEFT JOIN vehicle_links l ON l.vehicle_id = v.vehicle_id GROUP BY v.vehicle_id"

VEHICLES_PER_CONFIG_SQL = f"""
WITH rel AS (SELECT DISTINCT bridge, id FROM ({RELATION_IDS_SQL}) WHERE id IS NOT NULL),
used AS (
    SELECT l.bridge, l.config_id, count(DISTINCT v.vehicle_id) AS vehicles, min(v.year) AS first_year, max(v.year) AS last_year
    FROM vehicle_links l JOIN vehicles v ON v.vehicle_id = l.vehicle_id
    GROUP BY l.bridge, l.config_id)
SELECT r.bridge, r.id AS config_id, coalesce(u.vehicles, 0) AS vehicles,
       CAST(u.first_year AS INTEGER) AS first_year, CAST(u.last_year AS INTEGER) AS last_year
FROM rel r LEFT JOIN used u ON u.bridge = r.bridge AND u.config_id = r.id
"""

CONFIG_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT bridge, config_id, count(*) AS n FROM vehicle_links WHERE config_id IS NOT NULL GROUP BY bridge, config_id),
t AS (SELECT bridge, sum(n) AS total FROM c GROUP BY bridge)
SELECT c.bridge, c.config_id, CAST(c.n AS DOUBLE) / t.total AS share_estimate
FROM c JOIN t ON t.bridge = c.bridge
WHERE CAST(c.n AS DOUBLE) / t.total >= 0.05
"""
