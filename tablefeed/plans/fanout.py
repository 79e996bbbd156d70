"""The size of the wide vehicle table after every release, from what each release changes.

A vehicle's rows are the product of its entries per bridge. Releases mostly repeat each other, so only changed
entries are followed from release to release and the table is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablefeed import presets
from tablefeed.plans.history import with_release
from tablefeed.plans.load import FeedLoad
from tablefeed.plans.vehicle import VehicleData
from tablefeed.session import broadcast_if_small


SPECS = {a.bridge.upper(): a for a in presets.ARMS}


def bridge_loads(load: FeedLoad) -> DataFrame:
    """Each load of a bridge table: its place ``n`` among them, the release that loads it next, and where its ids are in a row.

    ``complete`` is false for a load that lacks its vehicle or configuration ids.
    """
    config = F.create_map(*[F.lit(x) for name, a in SPECS.items() for x in (name, a.config_column)])[F.col("table_name")]
    in_order = Window.partitionBy("table_name").orderBy("release")
    loads = with_release(load.winners.where(F.col("table_name").isin(list(SPECS)))).where(F.col("dataset") == presets.WIDE_DATASET).select(
        "landing_dir",
        "table_name",
        "release",
        F.array_position("columns", "VEHICLEID").cast("int").alias("vehicle_at"),
        F.array_position("columns", config).cast("int").alias("config_at"),
        F.row_number().over(in_order).alias("n"),
        F.lead("landing_dir").over(in_order).alias("next_dir"),
    )
    return loads.withColumn("complete", (F.col("vehicle_at") > 0) & (F.col("config_at") > 0))


def bridge_rows(load: FeedLoad, loads: DataFrame) -> DataFrame:
    """The vehicle and configuration ids, as text, of all complete loads of bridge tables."""
    rows = load.rows.join(broadcast_if_small(loads.where("complete")), ["landing_dir", "table_name"])
    ids = [F.get("row", F.col(at) - 1).alias(name) for at, name in (("vehicle_at", "vehicle"), ("config_at", "id"))]
    return rows.select("landing_dir", "table_name", "n", "next_dir", *ids).where(F.col("vehicle").isNotNull())


def wide_rows_by_release(load: FeedLoad, data: VehicleData, dirs: DataFrame) -> DataFrame:
    """``(landing_dir, wide_rows)`` for each of ``dirs``: rows of the wide table built from the bridges live after that release.

    ``wide_rows`` is NULL while a bridge was never delivered or its live table lacks its vehicle or configuration ids.
    """
    loads = bridge_loads(load)
    rows = bridge_rows(load, loads)
    copies = data.relation_ids().select(F.upper("bridge").alias("table_name"), F.col("id").cast("string").alias("id"), "copies")
    entry = F.greatest(F.coalesce("copies", F.lit(1)), F.lit(1))
    held = rows.join(broadcast_if_small(copies), ["table_name", "id"], "left")
    held = held.groupBy("table_name", "vehicle", "n", "landing_dir", "next_dir").agg(F.sum(entry).alias("entries"))

    # A change is a load that gives a vehicle another number of entries than the load before, or none any more.
    by_load = Window.partitionBy("table_name", "vehicle").orderBy("n")
    repeated = (F.lag("n").over(by_load) == F.col("n") - 1) & (F.lag("entries").over(by_load) == F.col("entries"))
    gone = F.coalesce(F.lead("n").over(by_load) != F.col("n") + 1, F.lit(True)) & F.col("next_dir").isNotNull()
    found = F.when(~F.coalesce(repeated, F.lit(False)), F.struct("landing_dir", "entries"))
    ended = F.when(gone, F.struct(F.col("next_dir").alias("landing_dir"), F.lit(1).cast("long").alias("entries")))
    changes = held.select("table_name", "vehicle", F.array_compact(F.array(found, ended)).alias("c"))
    changes = changes.select("table_name", "vehicle", F.inline("c"))

    each = [F.max(F.when(F.col("table_name") == name, F.col("entries"))).alias(name) for name in SPECS]
    by_vehicle = Window.partitionBy("vehicle").orderBy("release")
    states = with_release(changes.groupBy("vehicle", "landing_dir").agg(*each))
    size = F.lit(1).cast("long")
    for name in SPECS:
        size = size * F.coalesce(F.last(name, ignorenulls=True).over(by_vehicle), F.lit(1))
    sized = states.select("vehicle", "landing_dir", "release", size.alias("size"))
    grown = sized.select("vehicle", "landing_dir", (F.col("size") - F.lag("size", 1, 1).over(by_vehicle)).alias("more"))
    vehicles = data.vehicles.select(F.col("vehicle_id").cast("string").alias("vehicle"))
    growth = grown.join(vehicles, "vehicle").groupBy("landing_dir").agg(F.sum("more").alias("more"))

    # From here on there is one row per release and bridge.
    releases = with_release(dirs.select("landing_dir").distinct())
    wanted = releases.select("landing_dir", "release", F.explode(F.array(*map(F.lit, SPECS))).alias("table_name"))
    live = F.last("complete", ignorenulls=True).over(Window.partitionBy("table_name").orderBy("release"))
    known = wanted.join(loads.select("landing_dir", "table_name", "complete"), ["landing_dir", "table_name"], "left")
    buildable = known.select("landing_dir", F.coalesce(live, F.lit(False)).alias("live")).groupBy("landing_dir").agg(F.min("live").alias("buildable"))
    total = F.lit(data.vehicles.count()) + F.coalesce(F.sum("more").over(Window.orderBy("release")), F.lit(0))
    counted = releases.join(growth, "landing_dir", "left").join(buildable, "landing_dir").select("landing_dir", "buildable", total.alias("total"))
    return counted.select("landing_dir", F.when(F.col("buildable"), F.col("total")).cast("long").alias("wide_rows"))
