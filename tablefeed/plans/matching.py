"""Match texts with typos to the nearest texts of a catalog, exactly and without comparing all with all.

Within distance r of a text, at least one of r + 1 parts it is cut into stays whole and moves by at most r characters.
So an equality join on parts finds every pair within r, and few others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablefeed.session import new_work_dir


def folded(text: Column) -> Column:
    """How texts are compared: in lower case and without spaces."""
    return F.replace(F.lower(text), F.lit(" "), F.lit(""))


def match_vehicles(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """The base vehicles whose catalog texts are nearest to each item's ``item_text``, ties included.

    ``catalog`` has ``base_vehicle_id`` and ``text``. An item without text has no distance and no base vehicles.
    """
    items = items.withColumn("text", folded(F.col("item_text")))
    catalog = catalog.select("base_vehicle_id", folded(F.col("text")).alias("near"))
    pairs = nearest_texts(items, catalog.select(F.col("near").alias("text")))
    ids = pairs.join(catalog.distinct(), "near").groupBy("text").agg(
        F.min("distance").alias("distance"), F.array_sort(F.collect_set("base_vehicle_id")).alias("base_vehicle_ids")
    )
    found = F.coalesce("base_vehicle_ids", F.array().cast("array<bigint>")).alias("base_vehicle_ids")
    return items.join(ids, "text", "left").select("item_id", "item_text", "distance", found)


def nearest_texts(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each distinct ``text`` of ``items``, the distinct texts of ``catalog`` at the smallest edit distance of all.

    Returns ``text``, ``distance`` and ``near``, one row per pair. The radius starts at one edit and doubles for texts
    that have found nothing yet. Texts unlike the whole catalog thus meet most of it, block by block, but still find their nearest ones.
    NULL texts match nothing, nor does anything in an empty catalog.
    """
    spark = items.sparkSession
    folder = new_work_dir(spark, "matching")
    for name, df in (("items", items), ("catalog", catalog)):
        df.select("text").where("text IS NOT NULL").distinct().write.parquet(f"{folder}/{name}")
    catalog = spark.read.parquet(f"{folder}/catalog")
    left = items = spark.read.parquet(f"{folder}/items")
    longest = max(df.agg(F.max(F.length("text"))).first()[0] or 0 for df in (items, catalog))
    radius, found = 1, "text string, distance int, near string"
    while not (catalog.isEmpty() or left.isEmpty()):
        path = f"{folder}/pairs/radius={radius}"
        _nearest_within(left, catalog, radius).write.parquet(path)
        if radius >= longest:
            break
        left = left.join(spark.read.schema(found).parquet(path).select("text").distinct(), "text", "left_anti")
        left.write.parquet(f"{folder}/left/{radius}")
        left = spark.read.parquet(f"{folder}/left/{radius}")
        radius *= 2
    if catalog.isEmpty() or items.isEmpty():
        return spark.createDataFrame([], found)
    return spark.read.schema(found).parquet(f"{folder}/pairs/radius=*")


def _nearest_within(items: DataFrame, catalog: DataFrame, radius: int) -> DataFrame:
    """The nearest catalog texts of each item, if they are at most ``radius`` edits away."""
    parts = radius + 1
    part = F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("part")

    def start(part, length):
        return F.floor(part * length / parts).cast("int")

    size = start(F.col("part") + 1, F.col("length")) - start(F.col("part"), F.col("length"))
    known = catalog.select(F.col("text").alias("near"), F.length("text").alias("length"), part)
    known = known.select("near", "length", "part", F.substring("near", start(F.col("part"), F.col("length")) + 1, size).alias("piece"))

    own = F.length("text")
    lengths = F.explode(F.sequence(F.greatest(own - radius, F.lit(0)), own + radius)).alias("length")
    cut = items.select("text", lengths).select("text", "length", part).select("text", "length", "part", start(F.col("part"), F.col("length")).alias("at"), size.alias("size"))
    first, last = F.greatest(F.col("at") - radius, F.lit(0)), F.least(F.col("at") + radius, own - F.col("size"))
    cut = cut.where(first <= last).select("text", "length", "part", "size", F.explode(F.sequence(first, last)).alias("at"))
    cut = cut.select("text", "length", "part", F.substring("text", F.col("at") + 1, F.col("size")).alias("piece")).distinct()

    pairs = cut.join(known, ["length", "part", "piece"]).select("text", "near", F.levenshtein("text", "near", radius).alias("distance"))
    closest = F.rank().over(Window.partitionBy("text").orderBy("distance"))
    return pairs.where("distance >= 0").distinct().withColumn("closest", closest).where("closest = 1").select("text", "distance", "near")
