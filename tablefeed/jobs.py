"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables as
Parquet (``<folder>/<table>.parquet``): the landing listing
``feed_archives``, the unpacked archive entries ``feed_members``, the vehicle
view ``vehicles``, the stacked bridge rows ``vehicle_links`` and the
configuration relations. Each returns a DataFrame; jobs that write tables put
them in a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed import presets
from tablefeed.functions import jsontext
from tablefeed.operators import links as lk
from tablefeed.operators import routing as rt
from tablefeed.operators.joins import bridge_lookup as lookup_arm
from tablefeed.operators.joins import denormalize as fold_arms
from tablefeed.operators.joins import left_join as plain_left_join
from tablefeed.plans import backfill, history, profile, records, refresh, updates, zones
from tablefeed.plans import tables as tb
from tablefeed.plans.fanout import wide_rows_by_release as fanout_by_release
from tablefeed.plans.fitment import fitment_guide
from tablefeed.plans.intervals import RecordHistory
from tablefeed.plans.load import FeedLoad, load_chunked
from tablefeed.plans.typed import TypedTables
from tablefeed.plans.vehicle import VEHICLE_FANOUT_SQL, VehicleData, build_full_vehicle as wide_build, root_frame, vehicle_fanout as fanout
from tablefeed.session import new_work_dir
from tablefeed.sources import archives as ar

TABLE_KEY = rt.TABLE_KEY


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_members(spark: SparkSession, data_dir: str, selected_only: bool = True, datasets: list[str] | None = None) -> DataFrame:
    """Members of the landing listing's archives (only selected ones by default), of some ``datasets`` only if asked."""
    archives = read_table(spark, data_dir, "feed_archives")
    if datasets is not None:
        archives = archives.where(F.col("dataset").isin(datasets))
    if selected_only:
        archives = ar.select_archives(archives)
    return ar.members_from_table(read_table(spark, data_dir, "feed_members"), archives)


def feed_load(spark: SparkSession, data_dir: str, selected_only: bool = True, element_text: str = "rejects",
              datasets: list[str] | None = None) -> FeedLoad:
    """The load of the listing's members (selected archives only by default), split once and written."""
    return FeedLoad(spark, feed_members(spark, data_dir, selected_only, datasets), element_text=element_text)


def vehicle_data(spark: SparkSession, data_dir: str) -> VehicleData:
    """The vehicle view, bridge rows and configuration relations of the folder."""
    return VehicleData.from_dir(spark, data_dir)


# ---- splitting, routing and matching -------------------------------------------------


def read_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level elements of every loadable member that is one JSON array, with
    their delivered text. Members that are not one JSON array are written to a
    report beside the load."""
    load = FeedLoad(spark, ar.members_from_table(read_table(spark, data_dir, "feed_members")), element_text="all")
    load.members.where(F.col("reason").isin(jsontext.NOT_JSON, jsontext.NOT_ARRAY)).select(
        "landing_dir", "archive_path", "member_idx", "member_name", "reason"
    ).write.parquet(f"{load.work_dir}/not_arrays")
    return load.elements.select("archive_path", "member_idx", "pos", "element")


def route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing directory and table: the winning member and how many competed."""
    w = feed_load(spark, data_dir).winners
    return w.select(*TABLE_KEY, "archive_path", "member_idx", "member_name", F.col("candidates").cast("long").alias("candidates"))


def first_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging table: its columns from the winner's first element."""
    return feed_load(spark, data_dir).schema


def match_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object element of each winning member projected onto its columns."""
    return feed_load(spark, data_dir).matched.select(*TABLE_KEY, "pos", "row")


def skip_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-object elements of winning members, written beside the staging tables."""
    load = feed_load(spark, data_dir)
    rejects = load.rejects
    rejects.write.parquet(f"{load.work_dir}/rejects")
    return spark.read.parquet(f"{load.work_dir}/rejects")


def quarantine_bad_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable members of selected archives that are bad or skipped, with the
    reason, written to a quarantine table."""
    load = feed_load(spark, data_dir)
    q = load.quarantine.select("landing_dir", "archive_path", "member_idx", "member_name", "reason", "status")
    q.write.parquet(f"{load.work_dir}/quarantine")
    return spark.read.parquet(f"{load.work_dir}/quarantine")


def load_archives_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of every landing directory, loaded from the members table."""
    load = feed_load(spark, data_dir)
    path = f"{load.work_dir}/staging"
    load.write_staging(path)
    from tablefeed.plans.load import written_rows

    return written_rows(spark, path)


def load_chunked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All loadable chunks of each table loaded together into one table, written
    as staging tables with the quarantined members beside them."""
    load = feed_load(spark, data_dir)
    rows = load_chunked(load)
    path = f"{load.work_dir}/chunked"
    rows.withColumn("table_name", tb.folder_value(F.col("table_name"))).write.partitionBy("table_name").parquet(f"{path}/tables")
    load.quarantine.write.parquet(f"{path}/quarantine")
    return tb.named(spark.read.schema(rows.schema).parquet(f"{path}/tables")).select(*TABLE_KEY, "row")


def dropped_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging table: keys found in loaded elements that get no column, with element counts."""
    r = feed_load(spark, data_dir).dropped_keys
    return r.select(*TABLE_KEY, "dropped_key", F.col("elements").cast("long").alias("elements"))


def key_spelling_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging column: every key spelling it arrives under, with element counts."""
    r = feed_load(spark, data_dir).key_spellings
    return r.select(*TABLE_KEY, "column_name", "spelling", F.col("elements").cast("long").alias("elements"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging table: competing members, winner, elements read, rejected, loaded, rows and columns."""
    return feed_load(spark, data_dir).report


def rechunk_json(spark: SparkSession, data_dir: str, max_records: int = 1000) -> DataFrame:
    """Rewrite every JSON array member as gzip JSON-lines chunks of at most
    ``max_records`` elements, one folder per table, and read them back."""
    load = feed_load(spark, data_dir, selected_only=False, element_text="all")
    path = f"{load.work_dir}/chunks"
    return profile.rechunk(load, path, max_records)


# ---- vehicle wide table ----------------------------------------------------------------


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table's root columns in order, the vehicle id renamed."""
    return root_frame(read_table(spark, data_dir, "vehicles"))


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with their bridge rows; vehicles without links are padded."""
    v = read_table(spark, data_dir, "vehicles").select("vehicle_id", "make")
    links = read_table(spark, data_dir, "vehicle_links").select(
        F.col("vehicle_id").alias("link_vehicle_id"), "link_id", "bridge", "config_id"
    )
    return plain_left_join(v, links, "vehicle_id", "link_vehicle_id").select("vehicle_id", "make", "link_id", "bridge", "config_id")


def bridge_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles to their engine configurations through the engine bridge."""
    data = vehicle_data(spark, data_dir)
    spec = presets.arm("VehicleToEngineConfig")
    root = data.vehicles.select(F.col("vehicle_id").alias("VEHICLEID"))
    out = lookup_arm(root, "VEHICLEID", data.arm(spec))
    return out.select("VEHICLEID", spec.config_column, *[c for c, _ in spec.attributes])


DENORMALIZE_ARMS = ("VehicleToDriveType", "VehicleToBrakeConfig", "VehicleToTransmission")
DENORMALIZE_COLUMNS = ["VEHICLEID", "DRIVETYPEID", "DRIVE_TYPE", "BRAKECONFIGID", "BRAKE_SYSTEM", "BRAKE_ABS",
                       "TRANSMISSIONID", "TRANSMISSION_TYPE", "TRANSMISSION_NUM_SPEEDS"]


def denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of each vehicle's drive, brake and transmission entries."""
    data = vehicle_data(spark, data_dir)
    root = data.vehicles.select(F.col("vehicle_id").alias("VEHICLEID"))
    arms = [data.arm(presets.arm(b)) for b in DENORMALIZE_ARMS]
    return fold_arms(root, "VEHICLEID", arms, DENORMALIZE_COLUMNS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link rows with exact duplicates removed (all columns compared, NULLs equal)."""
    return rt.distinct_rows(read_table(spark, data_dir, "vehicle_links").select(*lk.LINK_COLUMNS))


def build_full_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 97-column wide vehicle table."""
    return wide_build(vehicle_data(spark, data_dir))


def vehicle_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: how many wide-table rows it produces, without building the table."""
    return fanout(vehicle_data(spark, data_dir))


def full_vehicle_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wide-table column: its position, all rows and NULL rows."""
    return profile.null_profile(wide_build(vehicle_data(spark, data_dir)))


def sample_full_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-in-a-thousand sample of the wide table, for inspection."""
    return profile.sample_rows(wide_build(vehicle_data(spark, data_dir)), 0.001, seed=20240101)


def approx_full_vehicle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-table rows per make, summed from per-vehicle fan-out (never built)."""
    data = vehicle_data(spark, data_dir)
    per = fanout(data).join(data.vehicles.select("vehicle_id", "make_id"), "vehicle_id")
    return per.groupBy("make_id").agg(F.sum("wide_rows").cast("double").alias("rows_estimate"))


def approx_fanout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles (and the exact maximum) of per-vehicle wide rows."""
    return profile.fanout_quantiles(fanout(vehicle_data(spark, data_dir)))


def orphan_config_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows whose config id matches no row of the bridge's relation, per (bridge, id)."""
    return lk.orphan_config_links(vehicle_data(spark, data_dir))


def dangling_vehicle_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bridge: rows whose vehicle id is NULL or names no vehicle."""
    return lk.dangling_vehicle_links(vehicle_data(spark, data_dir))


def duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows delivered more than once, with their copy counts."""
    return lk.duplicate_links(vehicle_data(spark, data_dir))


def arm_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bridge: vehicles with a link and with a link to a known configuration."""
    return lk.arm_coverage(vehicle_data(spark, data_dir))


def top_configs_per_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bridge: the five configurations used by the most distinct vehicles."""
    return lk.top_configs_per_arm(vehicle_data(spark, data_dir))


def vehicle_config_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle with its sorted config ids per bridge."""
    return lk.vehicle_config_lists(vehicle_data(spark, data_dir))


def vehicles_per_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configuration of each bridge's relation: vehicles using it and their year span."""
    return lk.vehicles_per_config(vehicle_data(spark, data_dir))


def approx_vehicles_per_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per (bridge, config id), from fixed-size sketches."""
    return lk.approx_vehicles_per_config(vehicle_data(spark, data_dir))


def approx_config_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bridge: configurations carrying at least 5% of its links, with their shares."""
    return lk.config_heavy_hitters(vehicle_data(spark, data_dir))


# ---- load profiles ---------------------------------------------------------------------


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging column: the narrowest type all its values match without changing text."""
    return profile.infer_column_types(feed_load(spark, data_dir))


def type_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every staging table with the types its values have, and report each column; values that do not convert are quarantined."""
    load = feed_load(spark, data_dir)
    return TypedTables(spark, f"{load.work_dir}/typed").write(load)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per staging column."""
    return profile.column_cardinality(feed_load(spark, data_dir))


def approx_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging table: the share of loaded elements that repeat an earlier one."""
    r = feed_load(spark, data_dir).report
    share = F.when(F.col("loaded") > 0, 1 - F.col("rows") / F.col("loaded")).otherwise(F.lit(0.0))
    return r.select(*TABLE_KEY, share.cast("double").alias("duplicate_share"))


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose content repeats an earlier member's, with that first member."""
    return profile.duplicate_members(read_table(spark, data_dir, "feed_members"))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing directory: files, selected archives, entries, bad and skipped members, tables, late files."""
    archives = read_table(spark, data_dir, "feed_archives")
    members = ar.members_from_table(read_table(spark, data_dir, "feed_members"), ar.select_archives(archives))
    load = FeedLoad(spark, members)
    return profile.delivery_summary(archives, members, load)


def feed_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle release and loaded bridge table: rows pointing at unknown vehicles or configurations."""
    load = feed_load(spark, data_dir)
    return profile.feed_reference_check(load, vehicle_data(spark, data_dir))


def build_full_vehicle_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table with bridges from the latest vehicle release's loaded
    bridge tables, joined as text to the vehicle view and relations."""
    load = feed_load(spark, data_dir, datasets=[presets.WIDE_DATASET])
    return profile.full_vehicle_from_feed(load, vehicle_data(spark, data_dir))


# ---- release history -------------------------------------------------------------------


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns added or removed between consecutive loads of each table."""
    return history.schema_drift(feed_load(spark, data_dir))


def release_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each load adds or removes against the previous load of the same table."""
    return history.release_row_diff(feed_load(spark, data_dir))


def table_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, table and release: loaded, bad, skipped or absent."""
    dirs = history.release_dirs_frame(read_table(spark, data_dir, "feed_archives"))
    return history.table_delivery_history(feed_load(spark, data_dir), dirs)


def merge_release_by_key(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keyed upsert of every release (newest element per first-column key wins).

    A later run with the same ``state_dir`` goes on after the last release merged there.
    """
    load = feed_load(spark, data_dir)
    return profile.merge_with_journal(load, state_dir or f"{load.work_dir}/merged")


def build_vehicle_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle view that the wide table starts from, joined from delivered vehicles, base vehicles, makes and models."""
    return records.vehicle_view(merge_release_by_key(spark, data_dir))


def build_part_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each part term with its description, categories, positions and attribute names, joined from two datasets."""
    return records.part_catalog(merge_release_by_key(spark, data_dir))


def discover_table_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the delivered tables join: for each column and table, how many of the column's values are ids of the table."""
    return records.table_joins(merge_release_by_key(spark, data_dir))


def build_fitment_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every model and engine, the unbroken ranges of model years in which it was offered."""
    return fitment_guide(*(read_table(spark, data_dir, t) for t in ("vehicles", "vehicle_links", "engine_configs")))


def build_record_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every value each delivered record ever had, with the releases between which it held.

    A later run with the same ``state_dir`` reads only the releases that its history lacks.
    """
    past = RecordHistory(spark, state_dir or new_work_dir(spark, "record-history"))
    members = feed_members(spark, data_dir)
    past.add(FeedLoad(spark, members.where(~F.col("landing_dir").isin(past.releases()))))
    return past.intervals()


def resolve_replaced_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The qualifier that now stands for each delivered one, and chains of replacements that break or loop."""
    return records.resolved_qualifiers(merge_release_by_key(spark, data_dir))


def latest_release(spark: SparkSession, data_dir: str, dataset: str) -> str:
    """The landing directory of ``dataset``'s latest release."""
    rows = (
        read_table(spark, data_dir, "feed_archives").where(F.col("dataset") == dataset)
        .select("landing_dir").distinct().collect()
    )
    return max((r[0] for r in rows), key=lambda d: d.split("/")[-1])


def live_state_as_of(spark: SparkSession, data_dir: str, dataset: str = "vehicle", date=None) -> DataFrame:
    """Live rows of ``dataset`` at ``date`` (default: its latest release date)."""
    load = feed_load(spark, data_dir, datasets=[dataset])
    date = date or latest_release(spark, data_dir, dataset).split("/")[-1]
    return history.live_state_as_of(load, dataset, date)


def _replay_setup(spark: SparkSession, data_dir: str, datasets: list[str] | None = None):
    load = feed_load(spark, data_dir, datasets=datasets)
    staging_path = f"{load.work_dir}/staging"
    load.write_staging(staging_path)
    wh = zones.Warehouse(new_work_dir(spark, "warehouse"), prefix=f"tf{_short()}")
    dirs = history.release_dirs_frame(read_table(spark, data_dir, "feed_archives")).collect()
    releases = sorted(((r["dataset"], r["landing_dir"]) for r in dirs if datasets is None or r["dataset"] in datasets),
                      key=lambda r: (r[0], r[1].split("/")[-1]))
    return load, staging_path, wh, releases


def wide_rows_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows the wide vehicle table has after each vehicle release, to see its fan-out grow without building it."""
    archives = ar.select_archives(read_table(spark, data_dir, "feed_archives")).where(F.col("dataset") == presets.WIDE_DATASET)
    load = feed_load(spark, data_dir, datasets=[presets.WIDE_DATASET])
    return fanout_by_release(load, vehicle_data(spark, data_dir), archives)


def update_full_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the published wide table up to date through all vehicle releases, and tell whose rows each one changed.

    Only the stored buckets that hold vehicles with changed configurations are written again.
    """
    archives = ar.select_archives(read_table(spark, data_dir, "feed_archives")).where(F.col("dataset") == presets.WIDE_DATASET)
    load = feed_load(spark, data_dir, datasets=[presets.WIDE_DATASET])
    wh = zones.Warehouse(new_work_dir(spark, "warehouse"), prefix=f"tf{_short()}")
    return updates.update_by_release(spark, wh, load, vehicle_data(spark, data_dir), archives)


def backfill_late_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load what had arrived by the end of each release's day, then the rest, and correct the live tables that this changes.

    Returns every state of a live table that the late members change, also those that later releases replaced.
    """
    load = FeedLoad(spark, feed_members(spark, data_dir), carry=("modified_at",))
    on_time = backfill.in_time(F.col("modified_at"), F.col("landing_dir"))
    first = load.where(on_time)
    first.write_staging(f"{load.work_dir}/first")
    wh = zones.Warehouse(new_work_dir(spark, "warehouse"), prefix=f"tf{_short()}")
    for dataset in presets.DATASETS:
        refresh.seed_live(spark, wh, first, dataset, f"{load.work_dir}/first", "99999999")
    load.where(~on_time).quarantine.write.parquet(f"{load.work_dir}/late_quarantine")
    dirs = history.release_dirs_frame(read_table(spark, data_dir, "feed_archives"))
    backfill.live_changes(first, load, dirs).write.parquet(f"{load.work_dir}/changes")
    changes = spark.read.parquet(f"{load.work_dir}/changes")
    backfill.correct_live(spark, wh, load, changes)
    return changes


def _short() -> str:
    import uuid

    return uuid.uuid4().hex[:8]


def replay_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every dataset's releases in date order, snapshotting before each
    promotion and building the wide table for vehicle releases."""
    load, staging_path, wh, releases = _replay_setup(spark, data_dir)
    return refresh.replay_releases(spark, wh, load, staging_path, releases, vehicle_data(spark, data_dir))


def snapshot_schema(spark: SparkSession, data_dir: str, dataset: str = "vehicle", as_of=None) -> DataFrame:
    """Snapshot of the live tables that replaying ``dataset``'s releases dated
    before ``as_of`` (default: its latest release) leaves."""
    load, staging_path, wh, releases = _replay_setup(spark, data_dir, [dataset])
    day = history.yyyymmdd(as_of) if as_of else releases[-1][1].split("/")[-1]
    refresh.seed_live(spark, wh, load, dataset, staging_path, day)
    snap, _ = zones.snapshot_schema(spark, wh, dataset, day)
    name = f"{dataset}_{day}"
    return zones.zone_rows(spark, snap).select(F.lit(name).alias("snapshot"), "table_name", "row")


def promote_schema(spark: SparkSession, data_dir: str, dataset: str = "vehicle") -> DataFrame:
    """Live after promoting the staging tables of ``dataset``'s latest release
    over the live state its earlier releases leave."""
    load, staging_path, wh, releases = _replay_setup(spark, data_dir, [dataset])
    landing_dir = releases[-1][1]
    day = landing_dir.split("/")[-1]
    refresh.seed_live(spark, wh, load, dataset, staging_path, day)
    release = refresh.Release(dataset, landing_dir)
    from tablefeed.plans.load import staging_zone_path

    loaded = [t.table_name for t in refresh.stage_release(spark, wh, release, staging_zone_path(staging_path, landing_dir))]
    staged = [i for i in zones.feed_tables(spark, wh.staging(dataset)) if i.part in loaded]
    zones.promote_schema(spark, wh, dataset, staged)
    origin = F.when(F.col("table_name").isin(loaded), "staging").otherwise("live")
    return zones.live_rows(spark, wh.live(dataset)).select("table_name", "row", origin.alias("origin"))


def refresh_from_history(spark: SparkSession, data_dir: str, dataset: str = "vehicle") -> DataFrame:
    """Live after refreshing ``dataset`` from its latest release, starting from
    the live state its earlier releases leave (loaded from the members table)."""
    load, staging_path, wh, releases = _replay_setup(spark, data_dir, [dataset])
    landing_dir = releases[-1][1]
    refresh.seed_live(spark, wh, load, dataset, staging_path, landing_dir.split("/")[-1])
    from tablefeed.plans.load import staging_zone_path

    refresh.run_release(spark, wh, refresh.Release(dataset, landing_dir),
                        zone_folder=staging_zone_path(staging_path, landing_dir), vehicle=vehicle_data(spark, data_dir))
    return zones.live_rows(spark, wh.live(dataset))


def restore_snapshot(spark: SparkSession, data_dir: str, dataset: str = "terms", date=None) -> DataFrame:
    """Replay ``dataset`` through its last release, then roll live back to the
    snapshot of ``date`` (default: its second release). The live state before
    the restore is saved as a snapshot first."""
    load, staging_path, wh, releases = _replay_setup(spark, data_dir, [dataset])
    refresh.replay_releases(spark, wh, load, staging_path, releases, vehicle_data(spark, data_dir))
    day = history.yyyymmdd(date) if date else releases[min(1, len(releases) - 1)][1].split("/")[-1]
    zones.restore_snapshot(spark, wh, dataset, day, save_as=f"{day}_before_restore")
    return zones.zone_rows(spark, wh.live(dataset)).select("table_name", "row")


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table into staging, then publish it over the live one."""
    wh = zones.Warehouse(new_work_dir(spark, "warehouse"), prefix=f"tf{_short()}")
    staging = wh.ensure(spark, wh.staging(presets.WIDE_DATASET))
    live = wh.ensure(spark, wh.live(presets.WIDE_DATASET))
    tb.replace_table(spark, wide_build(vehicle_data(spark, data_dir)), staging, presets.WIDE_TABLE)
    tb.publish_table(spark, tb.qualified(staging, presets.WIDE_TABLE), live, presets.WIDE_TABLE)
    return spark.table(tb.qualified(live, presets.WIDE_TABLE))


# SQL (DuckDB) over the input tables stating what the jobs above return.
PROJECT_COLUMNS_SQL = """
SELECT vehicle_id AS VEHICLEID, base_vehicle_id AS BASE_VEHICLE_ID, sub_model_id AS SUB_MODEL_ID,
       region_id AS REGION_ID, make_id AS MAKE_ID, model_id AS MODEL_ID, year_id AS YEAR_ID,
       make AS MAKE, model AS MODEL, year AS YEAR, sub_model AS SUB_MODEL, region AS REGION
FROM vehicles
"""

LEFT_JOIN_SQL = """
SELECT v.vehicle_id, v.make, l.link_id, l.bridge, l.config_id
FROM vehicles v LEFT JOIN vehicle_links l ON l.vehicle_id = v.vehicle_id
"""

BRIDGE_LOOKUP_SQL = (
    "SELECT v.vehicle_id AS VEHICLEID, b.config_id AS ENGINECONFIGID, "
    + ", ".join(f"e.{src} AS {dst}" for dst, src in presets.arm("VehicleToEngineConfig").attributes)
    + " FROM vehicles v"
    " LEFT JOIN (SELECT * FROM vehicle_links WHERE bridge = 'VehicleToEngineConfig') b ON b.vehicle_id = v.vehicle_id"
    " LEFT JOIN engine_configs e ON e.id = b.config_id"
)

DENORMALIZE_SQL = """
SELECT v.vehicle_id AS VEHICLEID,
       d.config_id AS DRIVETYPEID, dc.code AS DRIVE_TYPE,
       b.config_id AS BRAKECONFIGID, bc.brake_system AS BRAKE_SYSTEM, bc.brake_abs AS BRAKE_ABS,
       t.config_id AS TRANSMISSIONID, tc.transmission_type AS TRANSMISSION_TYPE,
       tc.transmission_num_speeds AS TRANSMISSION_NUM_SPEEDS
FROM vehicles v
LEFT JOIN (SELECT * FROM vehicle_links WHERE bridge = 'VehicleToDriveType') d ON d.vehicle_id = v.vehicle_id
LEFT JOIN (SELECT * FROM code_configs WHERE arm = 'drive') dc ON dc.id = d.config_id
LEFT JOIN (SELECT * FROM vehicle_links WHERE bridge = 'VehicleToBrakeConfig') b ON b.vehicle_id = v.vehicle_id
LEFT JOIN brake_configs bc ON bc.id = b.config_id
LEFT JOIN (SELECT * FROM vehicle_links WHERE bridge = 'VehicleToTransmission') t ON t.vehicle_id = v.vehicle_id
LEFT JOIN transmissions tc ON tc.id = t.config_id
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT link_id, bridge, vehicle_id, config_id, source FROM vehicle_links"

APPROX_FULL_VEHICLE_ROWS_SQL = (
    "WITH f AS (" + VEHICLE_FANOUT_SQL + ") SELECT v.make_id, CAST(sum(f.wide_rows) AS DOUBLE) AS rows_estimate "
    "FROM f JOIN vehicles v ON v.vehicle_id = f.vehicle_id GROUP BY v.make_id"
)


def stale_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live tables per dataset with the releases passed since one last delivered them."""
    dirs = history.release_dirs_frame(read_table(spark, data_dir, "feed_archives"))
    return history.stale_live_tables(feed_load(spark, data_dir), dirs)


def member_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, release and table: member counts, text sizes and element counts."""
    members = feed_members(spark, data_dir)
    return profile.member_size_profile(FeedLoad(spark, members), members)
