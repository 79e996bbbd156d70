"""Refresh a dataset from one release: load, snapshot, promote, build, publish.

Each step of a refresh is recorded in a journal under the warehouse root once
it completes. Started again with the same parameters, a refresh skips the
steps already recorded, so a run stopped after any step ends in the same
state as one uninterrupted run: nothing is loaded twice, the first complete
snapshot of the day is kept, and tables are only switched after their rows
are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed import presets
from tablefeed.plans import tables as tb
from tablefeed.plans import zones
from tablefeed.plans.journal import Journal
from tablefeed.plans.load import FeedLoad, read_staging, staging_zone_path
from tablefeed.plans.reuse import ParsedMembers
from tablefeed.plans.vehicle import VehicleData, build_full_vehicle
from tablefeed.sources import archives as ar

STEPS = ("load", "snapshot", "promote", "build", "publish")
REPORT_SCHEMA = "dataset string, landing_dir string, table_name string, action string, rows bigint, from_dir string"


class MissingBridge(ValueError):
    """The wide table cannot be built, since a live bridge table has no usable rows; the published one stays."""


@dataclass
class Release:
    """One release to apply: its dataset and landing directory."""

    dataset: str
    landing_dir: str

    @property
    def yyyymmdd(self) -> str:
        return self.landing_dir.rstrip("/").split("/")[-1]


def _journal(wh: zones.Warehouse, release: Release) -> Journal:
    """The completed steps of a release."""
    return Journal(f"{wh.root.rstrip('/')}/_runs/{release.dataset}/{release.yyyymmdd}")


def check_dataset(dataset: str) -> str:
    if dataset not in presets.DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {', '.join(presets.DATASETS)}")
    return dataset


def stage_release(spark: SparkSession, wh: zones.Warehouse, release: Release, zone_folder: str,
                  feed: list[zones.FeedTable] | None = None) -> list[zones.FeedTable]:
    """Name the staging tables of one release, from its written zone folder
    (``feed`` lists them when known; otherwise their header rows are read)."""
    db = wh.ensure(spark, wh.staging(release.dataset))
    if feed is None:
        feed = zones.headers_of(spark, zone_folder)
    zones.register_zone(spark, db, zone_folder, feed)
    return feed


def live_vehicle_data(spark: SparkSession, wh: zones.Warehouse, dataset: str, base: VehicleData) -> VehicleData:
    """Vehicle inputs whose bridge rows come from the live loaded bridge tables.

    Both ids are found by the names of their columns and stay text, so the wide build compares them as text.
    Raises :class:`MissingBridge` when one of them is not there.
    """
    live = wh.live(dataset)
    parts = []
    for spec in presets.ARMS:
        name = tb.qualified(live, spec.bridge.upper())
        df = spark.table(name) if spark.catalog.tableExists(name) else None
        if df is None or not {"VEHICLEID", spec.config_column} <= set(df.columns):
            raise MissingBridge(f"{name} is missing or lacks its vehicle or configuration ids")
        parts.append(df.select(F.lit(spec.bridge).alias("bridge"), F.col("VEHICLEID").alias("vehicle_id"),
                               F.col(spec.config_column).alias("config_id")))
    links = parts[0]
    for p in parts[1:]:
        links = links.unionByName(p)
    return VehicleData(base.vehicles, links, base.relations, base._sized)


def run_release(
    spark: SparkSession,
    wh: zones.Warehouse,
    release: Release,
    zone_folder: str | None = None,
    load=None,
    vehicle: VehicleData | None = None,
    stop_after: str | None = None,
    feed: list[zones.FeedTable] | None = None,
) -> list[dict]:
    """Apply one release; returns the report rows (one per live table).

    ``zone_folder`` names the release's already written staging tables; or
    ``load`` is called to write them and returns the folder. For the vehicle
    dataset ``vehicle`` supplies the vehicle view and configuration relations
    of the wide build. ``stop_after`` ends the run after that step (as an
    interrupted run would).
    """
    dataset = check_dataset(release.dataset)
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {', '.join(STEPS)}")
    journal = _journal(wh, release)
    live_db = wh.ensure(spark, wh.live(dataset))

    step = journal.get("load")
    if step is None:
        folder = zone_folder if zone_folder is not None else load()
        feed = stage_release(spark, wh, release, folder, feed)
        step = journal.done("load", folder=folder, tables=[t.table_name for t in feed], live_before=[i.part for i in zones.feed_tables(spark, live_db)])
    if stop_after == "load":
        return []

    if journal.get("snapshot") is None:
        snap, _ = zones.snapshot_schema(spark, wh, dataset, release.yyyymmdd)
        journal.done("snapshot", snapshot=snap)
    if stop_after == "snapshot":
        return []

    loaded = step["tables"]
    if journal.get("promote") is None:
        written = zones.headers_of(spark, step["folder"])
        if missing := set(loaded) - {t.table_name for t in written}:
            raise RuntimeError(f"{step['folder']} no longer holds {', '.join(sorted(missing))}")
        staged = [tb.TableInfo(t.table_name, step["folder"], t.table_name, t.from_dir, t.columns) for t in written]
        zones.promote_schema(spark, wh, dataset, staged)
        journal.done("promote")
    if stop_after == "promote":
        return []

    if dataset == presets.WIDE_DATASET and vehicle is not None:
        staging_db = wh.ensure(spark, wh.staging(dataset))
        if journal.get("build") is None:
            wide = build_full_vehicle(live_vehicle_data(spark, wh, dataset, vehicle), as_text=True)
            data = tb.replace_table(spark, wide, staging_db, presets.WIDE_TABLE, from_dir=release.landing_dir)
            journal.done("build", data=data)
        if stop_after == "build":
            return []
        if not tb.table_exists(spark, tb.qualified(staging_db, presets.WIDE_TABLE)):
            tb.register_plain(spark, staging_db, presets.WIDE_TABLE, journal.get("build")["data"], release.landing_dir)
        if journal.get("publish") is None or not tb.table_exists(spark, tb.qualified(live_db, presets.WIDE_TABLE)):
            tb.publish_table(spark, tb.qualified(staging_db, presets.WIDE_TABLE), live_db, presets.WIDE_TABLE)
            zones.record(spark, wh, live_db)
            journal.done("publish")
    before = set(step["live_before"])
    report = []
    for info in zones.feed_tables(spark, live_db):
        name = info.part
        action = ("replaced" if name in before else "created") if name in loaded else "kept"
        report.append({"dataset": dataset, "landing_dir": release.landing_dir, "table_name": name,
                       "action": action, "from_dir": info.from_dir})
    return report


def refresh_dataset(
    spark: SparkSession,
    wh: zones.Warehouse,
    root: str,
    dataset: str,
    landing_dir: str,
    vehicle: VehicleData | None = None,
    stop_after: str | None = None,
    known: ParsedMembers | None = None,
) -> DataFrame:
    """Refresh ``dataset`` from the archives of ``landing_dir`` (relative to the
    landing ``root``): load, snapshot under the release date, promote the loaded
    tables and, for vehicle data, build and publish the wide table. Members that
    repeat a text which ``known`` has seen are not split again.

    Returns the report: per live table its action ('created', 'replaced' or
    'kept'), row count and the landing directory its rows come from.
    """
    check_dataset(dataset)
    release = Release(dataset, landing_dir)

    def load() -> str:
        from tablefeed.plans.load import load_archives

        if ar.select_archives(ar.list_landing(spark, root, [landing_dir])).isEmpty():
            raise ValueError(f"{landing_dir} holds no current archive; nothing was changed")
        result, path = load_archives(spark, root, [landing_dir], f"{wh.root.rstrip('/')}/_loads/{dataset}-{release.yyyymmdd}-{_token()}", known=known)
        return staging_zone_path(path, landing_dir)

    rows = run_release(spark, wh, release, load=load, vehicle=vehicle, stop_after=stop_after)
    return report_frame(spark, wh, dataset, rows)


def report_frame(spark: SparkSession, wh: zones.Warehouse, dataset: str, rows: list[dict]) -> DataFrame:
    """The report rows with each live table's row count, counted in one job."""
    if not rows:
        return spark.createDataFrame([], REPORT_SCHEMA)
    counts = zones.live_rows(spark, wh.live(dataset)).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    report = spark.createDataFrame(
        [(r["dataset"], r["landing_dir"], r["table_name"], r["action"], r["from_dir"]) for r in rows],
        "dataset string, landing_dir string, table_name string, action string, from_dir string",
    )
    return report.join(counts, "table_name", "left").select(
        "dataset", "landing_dir", "table_name", "action", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "from_dir"
    )


def _token() -> str:
    import uuid

    return uuid.uuid4().hex[:8]


def seed_live(spark: SparkSession, wh: zones.Warehouse, load: FeedLoad, dataset: str, staging_path: str, before: str) -> None:
    """Set live to the state the releases of ``dataset`` dated before ``before``
    (a ``yyyymmdd``) leave: per table, the load of the latest such release that
    produced it. Used to start refreshes from history in one job."""
    from tablefeed.plans.history import live_as_of

    live_db = wh.ensure(spark, wh.live(dataset))
    tables = read_staging(spark, staging_path)
    latest = live_as_of(load.winners, dataset, before, inclusive=False).collect()
    if not latest:
        return
    picks = F.lit(False)
    for r in latest:
        picks = picks | ((F.col("table_name") == r["table_name"]) & (F.col("from_dir") == r["landing_dir"]))
    frame = tables.where((F.col("dataset") == dataset) & picks).select("from_dir", "header", "row", "table_name")
    data = zones.write_zone(spark, frame, live_db)
    zones.register_zone(spark, live_db, data, zones.headers_of(spark, data))
    zones.record(spark, wh, live_db)


def replay_releases(
    spark: SparkSession,
    wh: zones.Warehouse,
    load: FeedLoad,
    staging_path: str,
    releases: list[tuple[str, str]],
    vehicle: VehicleData | None = None,
) -> DataFrame:
    """Apply ``releases`` (``(dataset, landing_dir)``, each dataset's in date order)
    one after another, from staging tables already written by ``load`` under
    ``staging_path``. Releases already recorded as complete are skipped, so a
    stopped replay resumes after its last completed release.

    Returns one row per (dataset, landing_dir, live table after that run).
    """
    counts = {
        (r["landing_dir"], r["table_name"]): r["rows"]
        for r in load.rows.groupBy("landing_dir", "table_name").agg(F.count(F.lit(1)).alias("rows")).collect()
    }
    tables: dict[str, list[zones.FeedTable]] = {}
    for r in load.winners.select("landing_dir", "table_name", "columns").collect():
        tables.setdefault(r["landing_dir"], []).append(zones.FeedTable(r["table_name"], list(r["columns"]), r["landing_dir"]))

    def replay(dataset_releases: list[str], dataset: str) -> list[dict]:
        rows_out = []
        for landing_dir in dataset_releases:
            release = Release(dataset, landing_dir)
            journal = _journal(wh, release)
            finished = journal.get("replayed")
            if finished is None:
                feed = sorted(tables.get(landing_dir, []), key=lambda t: t.table_name)
                folder = staging_zone_path(staging_path, landing_dir)
                try:
                    rows = run_release(spark, wh, release, zone_folder=folder, vehicle=vehicle, feed=feed)
                except MissingBridge:  # not all bridges were delivered yet: no wide table for this release
                    rows = run_release(spark, wh, release, zone_folder=folder, feed=feed)
                finished = journal.done("replayed", rows=rows)
            rows_out.extend(finished["rows"])
        return rows_out

    # Datasets share nothing, so their release sequences run side by side;
    # the releases of one dataset always run one after another.
    by_dataset: dict[str, list[str]] = {}
    for dataset, landing_dir in releases:
        by_dataset.setdefault(dataset, []).append(landing_dir)
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(len(by_dataset), 8))) as pool:
        futures = {ds: pool.submit(replay, dirs, ds) for ds, dirs in by_dataset.items()}
        report = [row for ds in by_dataset for row in futures[ds].result()]
    out = [
        (r["dataset"], r["landing_dir"], r["table_name"], r["action"], counts.get((r["from_dir"], r["table_name"]), 0), r["from_dir"])
        for r in report
    ]
    return spark.createDataFrame(out, REPORT_SCHEMA)
