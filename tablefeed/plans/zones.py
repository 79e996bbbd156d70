"""Zones of feed tables: staging, live and dated snapshots of one dataset.

A zone is a catalog database whose feed tables point into zone folders (see
:mod:`tablefeed.plans.tables`). Writing a set of tables, taking a snapshot
and promoting staging to live are each one Spark job over all tables at
once, followed by quick catalog updates.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed import presets
from tablefeed.plans import tables as tb
from tablefeed.plans.journal import Journal

# Column layout of a zone folder (partitioned by table_name).
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("from_dir", T.StringType()),
        T.StructField("header", T.BooleanType()),
        T.StructField("row", T.ArrayType(T.StringType())),
        T.StructField("table_name", T.StringType()),
    ]
)


@dataclass(frozen=True)
class FeedTable:
    """A feed table written to a zone folder, before or after it is named."""

    table_name: str
    columns: list[str]
    from_dir: str


@dataclass(frozen=True)
class Warehouse:
    """Where a dataset's zones live: database names share ``prefix`` and data
    sits under ``root``."""

    root: str
    prefix: str = "tf"

    def staging(self, dataset: str) -> str:
        return f"{self.prefix}_staging_{dataset}".lower()

    def live(self, dataset: str) -> str:
        return f"{self.prefix}_live_{dataset}".lower()

    def snapshot(self, dataset: str, yyyymmdd: str) -> str:
        return f"{self.prefix}_history_{dataset}_{yyyymmdd}".lower()

    def location(self, db: str) -> str:
        return f"{self.root.rstrip('/')}/{db}"

    def ensure(self, spark: SparkSession, db: str) -> str:
        """Create ``db`` if the catalog lacks it, and name again the tables it had when last recorded."""
        tb.ensure_database(spark, db, self.location(db))
        if (spark.sparkContext.applicationId, db.lower()) not in _KNOWN:
            _recover(spark, self, db)
        return db

    def records(self, db: str) -> Journal:
        """What ``db`` held after each change, for sessions whose catalog starts empty."""
        return Journal(f"{self.root.rstrip('/')}/_catalog/{db}")


def zone_frame(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Stack data rows ``(table_name, from_dir, row)`` with one header row per
    table ``(table_name, from_dir, columns)`` in the zone layout."""
    data = rows.select("from_dir", F.lit(False).alias("header"), "row", "table_name")
    head = headers.select("from_dir", F.lit(True).alias("header"), F.col("columns").alias("row"), "table_name")
    return data.unionByName(head)


def write_zone(spark: SparkSession, frame: DataFrame, db: str) -> str:
    """Write a zone frame into a fresh folder of ``db``; returns the folder."""
    data = f"{tb.database_location(spark, db).rstrip('/')}/zone-{uuid.uuid4().hex[:16]}"
    frame = frame.withColumn("table_name", tb.folder_value(F.col("table_name")))
    frame.hint("rebalance", "table_name").write.mode("errorifexists").partitionBy("table_name").parquet(data)
    return data


def read_zone(spark: SparkSession, data: str) -> DataFrame:
    """All rows of a zone folder. Names of tables stay as they are, numbers such as ``0012`` too."""
    return tb.named(spark.read.schema(ZONE_SCHEMA).parquet(data))


def headers_of(spark: SparkSession, data: str) -> list[FeedTable]:
    """The tables written to a zone folder, from their header rows (none when
    the folder was never written, as for a release that loaded nothing)."""
    from pyarrow import fs

    from tablefeed.sources.archives import filesystem

    filesys, base = filesystem(data)
    if filesys.get_file_info(base).type == fs.FileType.NotFound:
        return []
    heads = (
        read_zone(spark, data)
        .where(F.col("header"))
        .select("table_name", "row", "from_dir")
        .collect()
    )
    return sorted((FeedTable(h["table_name"], list(h["row"]), h["from_dir"]) for h in heads), key=lambda t: t.table_name)


# Feed tables of the databases this process has listed or changed. The catalog
# stays the source of truth; every change made here updates both, so a refresh
# does not list the catalog again after each step.
_KNOWN: dict[tuple[str, str], dict[str, tb.TableInfo]] = {}


def _known(spark: SparkSession, db: str) -> dict[str, tb.TableInfo]:
    key = (spark.sparkContext.applicationId, db.lower())
    if key not in _KNOWN:
        _KNOWN[key] = {i.part.lower(): i for i in tb.managed_tables(spark, db) if i.is_feed}
    return _KNOWN[key]


def record(spark: SparkSession, wh: Warehouse, db: str) -> None:
    """Write down which tables ``db`` names now."""
    wide = tb.table_info(spark, tb.qualified(db, presets.WIDE_TABLE))
    wh.records(db).append(
        feed=[[i.part, i.data, i.from_dir, i.columns] for i in feed_tables(spark, db)],
        wide=wide and [wide.data, wide.from_dir],
        complete=tb.is_complete(spark, db),
    )


def _recover(spark: SparkSession, wh: Warehouse, db: str) -> None:
    """Name the recorded tables of ``db`` that the catalog lacks, as one that ends with its session does.

    Raises FileNotFoundError if the rows of one are gone.
    """
    from pyarrow import fs

    from tablefeed.sources.archives import filesystem

    known, last = _known(spark, db), wh.records(db).latest()
    if last is None:
        return
    by_folder: dict[str, list[FeedTable]] = defaultdict(list)
    for part, data, from_dir, columns in last["feed"]:
        if part.lower() not in known:
            by_folder[data].append(FeedTable(part, columns, from_dir))
    wide = None if tb.table_exists(spark, tb.qualified(db, presets.WIDE_TABLE)) else last["wide"]
    for data in [*by_folder, *(wide[0].split("\n") if wide else [])]:
        filesys, base = filesystem(data.split("/bucket={")[0])
        if filesys.get_file_info(base).type == fs.FileType.NotFound:
            _KNOWN.pop((spark.sparkContext.applicationId, db.lower()))
            raise FileNotFoundError(f"{db} has tables in {data}, which no longer exists")
    for data, feed in by_folder.items():
        register_zone(spark, db, data, feed)
    if wide:
        tb.register_plain(spark, db, presets.WIDE_TABLE, *wide)
    if last["complete"] and not tb.is_complete(spark, db):
        tb.mark_complete(spark, db)


def _is_complete(spark: SparkSession, wh: Warehouse, db: str) -> bool:
    """Whether ``db`` is a finished snapshot, of this session or an earlier one."""
    if not tb.database_exists(spark, db) and wh.records(db).latest():
        wh.ensure(spark, db)
    return tb.is_complete(spark, db)


def register_zone(spark: SparkSession, db: str, data: str, feed: list[FeedTable]) -> None:
    known = _known(spark, db)
    zone = tb.register_zone_folder(spark, db, data) if feed else None
    for t in feed:
        tb.register_feed(spark, db, t.table_name, data, t.columns, t.from_dir, zone)
        known[t.table_name.lower()] = tb.TableInfo(t.table_name, data, t.table_name, t.from_dir, list(t.columns))


def drop_feed_table(spark: SparkSession, db: str, table_name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {tb.qualified(db, tb.view_name(table_name))}")
    _known(spark, db).pop(table_name.lower(), None)


def feed_tables(spark: SparkSession, db: str) -> list[tb.TableInfo]:
    return sorted(_known(spark, db).values(), key=lambda i: i.name)


def zone_rows(spark: SparkSession, db: str, with_headers: bool = False) -> DataFrame:
    """Every row of every feed table of ``db``: ``(table_name, from_dir, header, row)``.

    Tables that share a zone folder are read with one scan, pruned to their
    partitions; the scans of different folders are unioned.
    """
    by_data: dict[str, list[tb.TableInfo]] = defaultdict(list)
    for info in feed_tables(spark, db):
        by_data[info.data].append(info)
    parts = []
    for data, infos in sorted(by_data.items()):
        names = [i.part for i in infos]
        df = read_zone(spark, data).where(F.col("table_name").isin(names))
        if not with_headers:
            df = df.where(~F.col("header"))
        parts.append(df.select("table_name", "from_dir", "header", "row"))
    if not parts:
        return spark.createDataFrame([], "table_name string, from_dir string, header boolean, row array<string>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def copy_zone(spark: SparkSession, src_db: str, dst_db: str) -> list[FeedTable]:
    """Copy every feed table of ``src_db`` into ``dst_db``, rows and duplicates
    unchanged, in one job; then name the copies. Views are not copied."""
    infos = feed_tables(spark, src_db)
    if not infos:
        return []
    frame = zone_rows(spark, src_db, with_headers=True).select("from_dir", "header", "row", "table_name")
    data = write_zone(spark, frame, dst_db)
    feed = [FeedTable(i.part, i.columns, i.from_dir) for i in infos]
    register_zone(spark, dst_db, data, feed)
    return feed


def snapshot_schema(spark: SparkSession, wh: Warehouse, dataset: str, yyyymmdd: str) -> tuple[str, bool]:
    """Copy the live tables of ``dataset``, the wide table too, into its snapshot for ``yyyymmdd``.

    A complete snapshot of that date is kept as it is; no live tables give an
    empty (but complete) snapshot. Live is not changed. Returns the snapshot
    database and whether it was written by this call.
    """
    snap = wh.snapshot(dataset, yyyymmdd)
    if _is_complete(spark, wh, snap):
        return snap, False
    wh.ensure(spark, snap)
    copy_zone(spark, wh.live(dataset), snap)
    _share_wide_table(spark, wh.live(dataset), snap)
    tb.mark_complete(spark, snap)
    record(spark, wh, snap)
    return snap, True


def promote_schema(spark: SparkSession, wh: Warehouse, dataset: str, staged: list[tb.TableInfo]) -> list[FeedTable]:
    """Replace or create one live table per staged table of this run.

    All promoted tables are copied into one new live folder first; only then
    are the live names moved, one catalog update each. A failed copy leaves
    live as it was. Live tables without a staged table stay; staging is kept.
    """
    live = wh.ensure(spark, wh.live(dataset))
    if not staged:
        return []
    parts = []
    for data in sorted({i.data for i in staged}):
        names = [i.part for i in staged if i.data == data]
        parts.append(read_zone(spark, data).where(F.col("table_name").isin(names)))
    frame = parts[0]
    for p in parts[1:]:
        frame = frame.unionByName(p)
    data = write_zone(spark, frame.select("from_dir", "header", "row", "table_name"), live)
    feed = [FeedTable(i.part, i.columns, i.from_dir) for i in staged]
    register_zone(spark, live, data, feed)
    record(spark, wh, live)
    return feed


def restore_snapshot(spark: SparkSession, wh: Warehouse, dataset: str, yyyymmdd: str, save_as: str) -> None:
    """Make live hold exactly the tables of a dated snapshot.

    The current live state is first saved as snapshot ``save_as``. The
    snapshot's tables are copied into one new live folder, then named; live
    tables the snapshot lacks are dropped last. The snapshot is unchanged.
    """
    snap = wh.snapshot(dataset, yyyymmdd)
    if not _is_complete(spark, wh, snap):
        raise ValueError(f"no complete snapshot {snap}")
    if _is_complete(spark, wh, wh.snapshot(dataset, save_as)):
        raise ValueError(f"a snapshot {wh.snapshot(dataset, save_as)} exists already; the live state needs a new name")
    snapshot_schema(spark, wh, dataset, save_as)
    live = wh.ensure(spark, wh.live(dataset))
    restored = feed_tables(spark, snap)
    if restored:
        frame = zone_rows(spark, snap, with_headers=True).select("from_dir", "header", "row", "table_name")
        data = write_zone(spark, frame, live)
        register_zone(spark, live, data, [FeedTable(i.part, i.columns, i.from_dir) for i in restored])
    keep = {i.part.lower() for i in restored}
    for info in feed_tables(spark, live):
        if info.part.lower() not in keep:
            drop_feed_table(spark, live, info.part)
    _share_wide_table(spark, snap, live)
    record(spark, wh, live)


def _share_wide_table(spark: SparkSession, src_db: str, dst_db: str) -> None:
    """Give ``dst_db`` the wide table that ``src_db`` has, or none. Written rows never change, so both names can share them."""
    source = tb.qualified(src_db, presets.WIDE_TABLE)
    if tb.table_exists(spark, source):
        tb.publish_table(spark, source, dst_db, presets.WIDE_TABLE)
    else:
        spark.sql(f"DROP VIEW IF EXISTS {tb.qualified(dst_db, presets.WIDE_TABLE)}")


def live_rows(spark: SparkSession, db: str) -> DataFrame:
    """``(table_name, row, from_dir)`` for every data row of a zone."""
    return zone_rows(spark, db).select("table_name", "row", "from_dir")
