"""Which parts fit which vehicles: the printed fitment guide and the check of suppliers' application files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ENGINE = ["engine_liter", "engine_block_type", "engine_cylinders"]


def _linked(links: DataFrame, bridge: str, name: str) -> DataFrame:
    """The configurations that each vehicle is linked to in ``bridge``, each once."""
    own = links.where((F.col("bridge") == bridge) & F.col("config_id").isNotNull())
    return own.select("vehicle_id", F.col("config_id").alias(name)).distinct()


def fitment_guide(vehicles: DataFrame, links: DataFrame, engines: DataFrame) -> DataFrame:
    """Per model and engine, the unbroken ranges of model years in which it was offered, with the number of vehicles.

    A vehicle without a known engine counts under an engine of NULLs. Vehicles are counted per year before anything is
    ordered, so what one task orders is the years of one model and engine.
    """
    known = engines.select(F.col("id").alias("engine_id"), *ENGINE).distinct()
    fitted = _linked(links, "VehicleToEngineConfig", "engine_id").join(known, "engine_id").select("vehicle_id", *ENGINE).distinct()
    offers = vehicles.select("vehicle_id", "make_id", "model_id", "make", "model", "year").dropDuplicates(["vehicle_id"]).join(fitted, "vehicle_id", "left")
    model = ["make_id", "model_id", *ENGINE]
    spelling = [F.min(c).alias(c) for c in ("make", "model")]
    years = offers.groupBy(*model, "year").agg(F.count("*").alias("vehicles"), *spelling)
    # Years in a row are all equally far from their row numbers.
    run = F.col("year") - F.row_number().over(Window.partitionBy(*model).orderBy("year"))
    ranges = years.withColumn("run", run).groupBy(*model, "run").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.sum("vehicles").alias("vehicles"), *spelling
    )
    return ranges.select("make_id", "model_id", "make", "model", *ENGINE, "first_year", "last_year", "vehicles")


def check_applications(applications: DataFrame, vehicles: DataFrame, links: DataFrame, engines: DataFrame, transmissions: DataFrame) -> DataFrame:
    """The vehicles that each application of a part fits, or why it fits none.

    An application names a ``base_vehicle_id`` and may ask for an ``engine_id`` and a ``transmission_id``; one vehicle
    must have both. ``outcome`` is 'unknown_config' if a configuration it asks for does not exist, else 'fits' or
    'no_such_vehicle'. Applications that ask for the same are answered once.
    """
    asked = ["base_vehicle_id", "engine_id", "transmission_id"]
    wanted = applications.select(*asked).distinct()
    offered = vehicles.select("vehicle_id", "base_vehicle_id").distinct()
    for bridge, name in (("VehicleToEngineConfig", "engine_id"), ("VehicleToTransmission", "transmission_id")):
        # Every vehicle also meets an application that does not ask for this configuration.
        unasked = vehicles.select("vehicle_id", F.lit(None).cast("long").alias(name)).distinct()
        offered = offered.join(_linked(links, bridge, name).unionByName(unasked), "vehicle_id")
    fits = offered.join(wanted.toDF(*[f"wanted_{c}" for c in asked]), _same(asked, "wanted_"), "left_semi")
    fits = fits.groupBy(*asked).agg(F.array_sort(F.collect_set("vehicle_id")).alias("vehicle_ids")).toDF(*[f"fit_{c}" for c in asked], "vehicle_ids")
    found = applications.join(fits, _same(asked, "fit_"), "left")
    for name, configs in (("engine_id", engines), ("transmission_id", transmissions)):
        found = found.join(configs.select(F.col("id").alias(f"known_{name}")).distinct(), F.col(name) == F.col(f"known_{name}"), "left")
    unknown = [F.col(c).isNotNull() & F.col(f"known_{c}").isNull() for c in ("engine_id", "transmission_id")]
    vehicle_ids = F.coalesce("vehicle_ids", F.array().cast("array<bigint>"))
    outcome = F.when(unknown[0] | unknown[1], "unknown_config").when(F.size(vehicle_ids) > 0, "fits").otherwise("no_such_vehicle")
    return found.select("application_id", *asked, vehicle_ids.alias("vehicle_ids"), outcome.alias("outcome"))


def _same(columns: list[str], prefix: str) -> Column:
    """Equal in all ``columns`` and their prefixed twins, NULLs included."""
    return F.expr(" AND ".join(f"{c} <=> {prefix}{c}" for c in columns))


FITMENT_GUIDE_SQL = """
WITH engines AS (
    SELECT DISTINCT l.vehicle_id, e.engine_liter, e.engine_block_type, e.engine_cylinders
    FROM vehicle_links l JOIN engine_configs e ON e.id = l.config_id WHERE l.bridge = 'VehicleToEngineConfig'
), offers AS (
    SELECT DISTINCT v.vehicle_id, make_id, model_id, year, engine_liter, engine_block_type, engine_cylinders
    FROM vehicles v LEFT JOIN engines e ON e.vehicle_id = v.vehicle_id
), ranked AS (
    SELECT *, year - dense_rank() OVER (PARTITION BY make_id, model_id, engine_liter, engine_block_type, engine_cylinders ORDER BY year) AS run FROM offers
)
SELECT make_id, model_id, engine_liter, engine_block_type, engine_cylinders,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT vehicle_id) AS vehicles
FROM ranked GROUP BY make_id, model_id, engine_liter, engine_block_type, engine_cylinders, run
"""
