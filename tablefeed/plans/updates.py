"""The published wide vehicle table, kept up to date by changing only some of it.

Rows are stored in buckets of vehicles. A release that changes the configurations of some vehicles builds the rows
of those alone, writes their buckets again and points the published table at the new ones; all other buckets keep
their files. Vehicles that change from release to release have buckets of their own, so that a few changes do not rewrite
everything else. What was published before stays readable, since nothing is written over.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed import presets
from tablefeed.plans import tables as tb
from tablefeed.plans import zones
from tablefeed.plans.fanout import SPECS, bridge_loads, bridge_rows
from tablefeed.plans.journal import Journal
from tablefeed.plans.load import FeedLoad
from tablefeed.plans.vehicle import VehicleData, build_full_vehicle, full_vehicle_diff
from tablefeed.session import broadcast_if_small, new_work_dir
from tablefeed.sources import archives as ar

CHANGES = "landing_dir string, vehicle_id bigint, rows_before bigint, rows bigint, removed bigint, added bigint"


class BucketedWideTable:
    """The wide table of one warehouse, in ``buckets`` parts by vehicle and as many for vehicles that change often.

    A bucket is what one change rewrites at least, so a larger table wants more of them.
    """

    def __init__(self, spark: SparkSession, wh: zones.Warehouse, buckets: int = 32):
        self.spark, self.wh, self.buckets = spark, wh, buckets
        self.live = wh.ensure(spark, wh.live(presets.WIDE_DATASET))
        self.folder = f"{wh.location(self.live)}/wide"
        self.journal = Journal(f"{self.folder}/_published")

    @property
    def state(self) -> dict:
        """The generation that holds each bucket, the table's schema, the last release applied and where its bridges came from."""
        return self.journal.latest() or {"generations": {}, "schema": None, "release": "", "bridges": {}}

    def placed(self, rows: DataFrame, restless: DataFrame | None, vehicle_id: str = "VEHICLEID") -> DataFrame:
        """``rows`` with the ``bucket`` that new rows of their vehicles go to."""
        bucket = F.pmod(F.xxhash64(F.col(vehicle_id).cast("string")), F.lit(self.buckets)).cast("int")
        if restless is None:
            return rows.withColumn("bucket", bucket)
        apart = broadcast_if_small(restless.select(F.col("vehicle").alias("__apart")))
        found = rows.join(apart, F.col(vehicle_id).cast("string") == F.col("__apart"), "left")
        return found.withColumn("bucket", F.when(F.col("__apart").isNull(), bucket).otherwise(bucket + self.buckets)).drop("__apart")

    def _written(self, path: str) -> list[str]:
        """The buckets that a generation holds."""
        filesys, base = ar.filesystem(path)
        return [f.base_name.removeprefix("bucket=") for f in filesys.get_file_info(fs.FileSelector(base)) if f.base_name.startswith("bucket=")]

    def _folders(self, generations: dict[str, str]) -> list[str]:
        """One pattern per generation for the folders of its buckets."""
        found: dict[str, list[str]] = {}
        for bucket, generation in sorted(generations.items()):
            found.setdefault(generation, []).append(bucket)
        return [f"{self.folder}/generation={g}/bucket={{{','.join(own)}}}" for g, own in found.items()]

    def rows(self, buckets: set[str] | None = None) -> DataFrame | None:
        """The published rows with their ``bucket``, of some buckets only if asked; None if there are none."""
        state = self.state
        own = {b: g for b, g in state["generations"].items() if buckets is None or b in buckets}
        if not own:
            return None
        rows = self.spark.read.schema(T.StructType.fromJson(state["schema"])).parquet(*self._folders(own))
        return rows.withColumn("bucket", F.regexp_extract("_metadata.file_path", "/bucket=([0-9]+)/", 1).cast("int"))

    def update(self, data: VehicleData, changed: DataFrame, release: str, bridges: dict[str, str], restless: DataFrame | None = None) -> DataFrame:
        """Give the vehicles in ``changed`` (their ids as text in ``vehicle``) the rows that ``data`` makes of them.

        ``release`` and the release that each of its ``bridges`` comes from are recorded with the new state. Vehicles in
        ``restless`` are stored apart from others. Returns, per vehicle whose bag of rows differs, its rows before and now
        and how many were removed and added.
        """
        state, generation = self.state, uuid.uuid4().hex[:16]
        changed = broadcast_if_small(changed)
        vehicles = data.vehicles.join(changed, F.col("vehicle_id").cast("string") == F.col("vehicle"), "left_semi")
        links = data.links.join(changed, F.col("vehicle_id") == F.col("vehicle"), "left_semi")
        new = build_full_vehicle(VehicleData(vehicles, links, data.relations, data._sized), as_text=True)
        is_changed = F.col("VEHICLEID").cast("string") == F.col("vehicle")
        places = self.placed(vehicles.select("vehicle_id"), restless, "vehicle_id").select("bucket")
        stored = self.rows()
        if stored is not None:  # a vehicle may have been stored elsewhere before
            places = places.unionByName(stored.select("VEHICLEID", "bucket").join(changed, is_changed, "left_semi").select("bucket"))
        touched = {str(r[0]) for r in places.distinct().collect()}
        old = self.rows(touched)
        whole = self.placed(new, restless)
        if old is not None:
            whole = whole.unionByName(old.join(changed, is_changed, "left_anti"))
        generations = {b: g for b, g in state["generations"].items() if b not in touched}
        if touched:
            path = f"{self.folder}/generation={generation}"
            whole.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
            generations |= dict.fromkeys(self._written(path), generation)
        before = self.spark.createDataFrame([], new.schema) if old is None else old.join(changed, is_changed, "left_semi").drop("bucket")
        self.journal.append(generations=generations, schema=new.schema.jsonValue(), release=release, bridges=bridges)
        self.publish(release)
        now = self.rows(touched)
        return full_vehicle_diff(before, before if now is None else now.join(changed, is_changed, "left_semi").drop("bucket"))

    def publish(self, from_dir: str) -> None:
        """Point the live table at the current buckets."""
        folders = self._folders(self.state["generations"])
        if folders:
            tb.register_plain(self.spark, self.live, presets.WIDE_TABLE, "\n".join(folders), from_dir)
            zones.record(self.spark, self.wh, self.live)


def update_by_release(spark: SparkSession, wh: zones.Warehouse, load: FeedLoad, data: VehicleData, dirs: DataFrame) -> DataFrame:
    """Apply the vehicle releases ``dirs`` in date order and return the vehicles whose wide rows each one changed.

    The bridge tables live after a release are the latest ones loaded. While one was never loaded or lacks its ids the
    build fails and the published table stays. A release applied again finds nothing changed.
    """
    work = new_work_dir(spark, "wide-updates")
    loads = bridge_loads(load)
    bridge = F.create_map(*[F.lit(x) for name, a in SPECS.items() for x in (name, a.bridge)])[F.col("table_name")]
    rows = bridge_rows(load, loads).select("landing_dir", "table_name", bridge.alias("bridge"), F.col("vehicle").alias("vehicle_id"), F.col("id").alias("config_id"))
    rows.write.partitionBy("table_name", "landing_dir").parquet(f"{work}/links")
    links = spark.read.schema(T.StructType([*rows.schema.fields[2:], *rows.schema.fields[1::-1]])).parquet(f"{work}/links")
    # Equal numbers and sums of hashes stand for the same configurations, in whatever order and under whatever row ids.
    hashed = F.xxhash64("config_id")
    halves = [F.sum(h).alias(name) for h, name in ((F.shiftright(hashed, 32), "high"), (hashed.bitwiseAND((1 << 32) - 1), "low"))]
    links.groupBy("table_name", "landing_dir", F.col("vehicle_id").alias("vehicle")).agg(F.count("*").alias("n"), *halves).write.parquet(f"{work}/marks")
    marks = spark.read.parquet(f"{work}/marks")

    known = {(r.table_name, r.landing_dir): r.complete for r in loads.select("table_name", "landing_dir", "complete").collect()}
    wide = BucketedWideTable(spark, wh)
    due: dict[str, str] = {}
    steps: list[tuple[str, str, dict[str, str], DataFrame]] = []
    restless: list[str] = []
    last, built = wide.state["release"], wide.state["bridges"]

    def of(state: dict[str, str], names=lambda name: True):
        return F.array(F.col("table_name"), F.col("landing_dir")).isin([F.array(F.lit(n), F.lit(d)) for n, d in state.items() if names(n)])

    for landing_dir in sorted((r[0] for r in dirs.select("landing_dir").distinct().collect()), key=lambda d: d.split("/")[-1]):
        due.update({name: landing_dir for name in SPECS if (name, landing_dir) in known})
        if landing_dir.split("/")[-1] <= last.split("/")[-1] or len(due) < len(SPECS) or not all(known[source] for source in due.items()) or due == built:
            continue

        path = f"{work}/changed/{landing_dir.split('/')[-1]}"
        if built:
            moved = [name for name in SPECS if due[name] != built[name]]
            sides = marks.where(of(due, moved.__contains__) | of(built, moved.__contains__))
            once = sides.groupBy("table_name", "vehicle", "n", "high", "low").agg(F.count("*").alias("sides")).where("sides = 1")
            changed = once.select("vehicle").distinct()
            restless.append(path)
        else:
            changed = data.vehicles.select(F.col("vehicle_id").cast("string").alias("vehicle")).distinct()
        last, built = landing_dir, dict(due)
        steps.append((landing_dir, path, built, changed))
    # What was published before stays as it is, so comparing two states need not hold up the next release.
    pool, comparisons = ThreadPoolExecutor(max_workers=4), []
    list(pool.map(lambda step: step[3].write.parquet(step[1]), steps))
    apart = spark.read.parquet(*restless).distinct() if restless else None
    for landing_dir, path, bridges, _ in steps:
        current = VehicleData(data.vehicles, links.where(of(bridges)), data.relations, data._sized)
        found = wide.update(current, spark.read.parquet(path), landing_dir, bridges, apart)
        rows = F.col("old_rows").alias("rows_before"), F.col("new_rows").alias("rows")
        found = found.select(F.lit(landing_dir).alias("landing_dir"), "vehicle_id", *rows, "removed", "added")
        comparisons.append(pool.submit(found.write.parquet, f"{work}/changes/release={landing_dir.split('/')[-1]}"))
    with pool:
        for comparison in comparisons:
            comparison.result()
    if not comparisons:
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(f"{CHANGES}, release string").parquet(f"{work}/changes").drop("release")
