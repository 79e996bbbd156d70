"""Load members into de-duplicated all-string staging tables.

:class:`FeedLoad` runs the Python splitter once over all loadable members of
any number of landing directories and writes its output (member checks and
elements) to the shared folder. Routing, column matching, de-duplication and
all load reports are then DataFrame jobs over that written table.

Staging tables are written in one job to a folder partitioned by
``dataset/release/table_name``; the folder of one release is a zone folder
(see :mod:`tablefeed.plans.zones`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.operators import elements as el
from tablefeed.operators import routing as rt
from tablefeed.operators.pieces import parse_pieces
from tablefeed.plans import tables as tb
from tablefeed.plans.reuse import ParsedMembers
from tablefeed.sources import archives as ar
from tablefeed.session import broadcast_if_small, new_work_dir, settings

TABLE_KEY = rt.TABLE_KEY
MEMBER_KEY = rt.MEMBER_KEY

# Members go to the Python splitter in batches of about this size, so that its memory does not grow with the input.
SPLITTER_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def dataset_of(landing_dir):
    """Dataset folder of a landing directory ``.../<dataset>/<release>``."""
    return F.substring_index(F.substring_index(landing_dir, "/", -2), "/", 1)


def release_of(landing_dir):
    """Release folder (``yyyymmdd``) of a landing directory."""
    return F.substring_index(landing_dir, "/", -1)


class FeedLoad:
    """The load of a set of members: checks, routing, rows and reports.

    ``members`` has the columns of :data:`tablefeed.sources.archives.MEMBER_SCHEMA`
    (from archives or from a members table). ``element_text`` says which
    element texts to keep ('rejects' is enough for loading); ``carry`` names more
    columns of ``members`` that :meth:`where` can ask for. ``pieces`` holds further
    members, too large for one cell, as :func:`tablefeed.sources.archives.read_pieces` gives them.
    Texts that ``known`` has seen are not split again.
    """

    def __init__(self, spark: SparkSession, members: DataFrame, work_dir: str | None = None, element_text: str = "rejects",
                 carry: tuple[str, ...] = (), pieces: DataFrame | None = None, known: ParsedMembers | None = None):
        self.spark = spark
        self.work_dir = work_dir or new_work_dir(spark, "load")
        about = ["landing_dir", *MEMBER_KEY, "member_name", rt.table_name_of(F.col("member_name")).alias("table_name")]
        loadable = members.where(ar.is_loadable(F.col("member_name"), F.col("is_dir"))).select(*about, "content", *carry)
        # Spread members over tasks before the Python splitter runs when the
        # input has fewer partitions than task slots, so a few large input
        # files do not leave the parsing to a few tasks.
        slots = spark.sparkContext.defaultParallelism
        if loadable.rdd.getNumPartitions() < slots:
            loadable = loadable.repartition(slots * 2, "archive_path", "member_idx")
        parse = known.parse if known else el.parse_members
        parsed = parse(loadable, element_text=element_text)
        path = f"{self.work_dir}/parsed"
        with settings(spark, SPLITTER_BATCHES):
            parsed.write.mode("errorifexists").parquet(path)
        if pieces is not None:
            large = parse_pieces(pieces.select(*about, *carry, "piece", "data"), element_text=element_text)
            large.select(*parsed.columns).write.mode("append").parquet(path)
        self.parsed = spark.read.parquet(path)

    def where(self, condition) -> "FeedLoad":
        """The load of only those members that meet ``condition``, without splitting them again."""
        part = object.__new__(FeedLoad)
        part.spark, part.work_dir, part.parsed = self.spark, self.work_dir, self.parsed.where(condition)
        return part

    @cached_property
    def members(self) -> DataFrame:
        """One row per loadable member with its check: reason, status and counts."""
        return el.member_rows(self.parsed)

    @cached_property
    def elements(self) -> DataFrame:
        return el.element_rows(self.parsed)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Members that are bad or skipped, with the reason."""
        return self.members.where(F.col("status") != "loaded").select(
            "landing_dir", "archive_path", "member_idx", "member_name", "table_name", "reason", "status"
        )

    @cached_property
    def winners(self) -> DataFrame:
        """Per landing directory and table: the winning member and its columns."""
        return rt.route_tables(self.members)

    @cached_property
    def schema(self) -> DataFrame:
        return rt.first_record_schema(self.winners)

    @cached_property
    def small_winners(self) -> DataFrame:
        """The winners, marked for broadcast when their row count allows
        (one row per table: members, not elements)."""
        return broadcast_if_small(self.winners)

    @cached_property
    def winning_elements(self) -> DataFrame:
        """Elements of winning members, with their table key and columns."""
        feeds = self.small_winners.select(*TABLE_KEY, *MEMBER_KEY, "columns")
        return self.elements.drop("landing_dir", "table_name").join(feeds, MEMBER_KEY)

    @cached_property
    def matched(self) -> DataFrame:
        """Every object element of a winning member projected onto its columns."""
        return rt.match_columns(self.elements, self.small_winners, sized=True)

    @cached_property
    def rows(self) -> DataFrame:
        """Staging rows: ``(landing_dir, table_name, row)``, duplicates removed."""
        return rt.distinct_rows(self.matched.select(*TABLE_KEY, "row"))

    @cached_property
    def rejects(self) -> DataFrame:
        """Elements of winning members that are not objects, with their position."""
        return self.winning_elements.where(F.col("kind") != "object").select(
            *TABLE_KEY, "pos", "element", "kind"
        )

    def key_usage(self) -> DataFrame:
        """Per winning member: each distinct key spelling of its object elements
        with the number of elements holding it, and whether it names a column."""
        objects = self.winning_elements.where(F.col("kind") == "object")
        spelled = objects.select(*TABLE_KEY, "columns", F.explode(F.array_distinct("keys")).alias("spelling"))
        return (
            spelled.groupBy(*TABLE_KEY, "spelling")
            .agg(F.count(F.lit(1)).alias("elements"), F.first("columns").alias("columns"))
            .withColumn("column_name", F.upper("spelling"))
            .withColumn("is_column", F.array_contains("columns", F.col("column_name")))
        )

    @cached_property
    def dropped_keys(self) -> DataFrame:
        """Keys (lower-cased) found in loaded elements that name no column."""
        objects = self.winning_elements.where(F.col("kind") == "object")
        lowered = objects.select(
            *TABLE_KEY,
            F.transform("columns", lambda c: F.lower(c)).alias("lower_columns"),
            F.explode(F.array_distinct(F.transform("keys", lambda k: F.lower(k)))).alias("dropped_key"),
        )
        return (
            lowered.where(~F.array_contains("lower_columns", F.col("dropped_key")))
            .groupBy(*TABLE_KEY, "dropped_key")
            .agg(F.count(F.lit(1)).alias("elements"))
        )

    @cached_property
    def key_spellings(self) -> DataFrame:
        """Every spelling under which a column's key arrives, with its element count."""
        return self.key_usage().where("is_column").select(*TABLE_KEY, "column_name", "spelling", "elements")

    @cached_property
    def report(self) -> DataFrame:
        """Per table: candidates, winner, elements read, rejected, loaded, rows, columns."""
        counts = self.members.select(*MEMBER_KEY, "elements", "objects")
        distinct_counts = self.rows.groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("rows"))
        return (
            self.winners.join(counts, MEMBER_KEY)
            .join(distinct_counts, TABLE_KEY, "left")
            .select(
                *TABLE_KEY,
                F.col("candidates").cast("long").alias("candidates"),
                "member_name",
                F.col("elements").cast("long").alias("elements"),
                (F.col("elements") - F.col("objects")).cast("long").alias("rejected"),
                F.col("objects").cast("long").alias("loaded"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.size("columns").cast("int").alias("columns"),
            )
        )

    def staging_frame(self) -> DataFrame:
        """Staging rows and one header row per table, in the zone layout, with
        ``dataset`` and ``release`` for partitioning."""
        data = self.rows.select(*TABLE_KEY, F.lit(False).alias("header"), "row")
        head = self.winners.select(*TABLE_KEY, F.lit(True).alias("header"), F.col("columns").alias("row"))
        both = data.unionByName(head)
        return both.select(
            F.col("landing_dir").alias("from_dir"),
            "header",
            "row",
            dataset_of(F.col("landing_dir")).alias("dataset"),
            release_of(F.col("landing_dir")).alias("release"),
            "table_name",
        )

    def write_staging(self, path: str) -> str:
        """Write every staging table, quarantined members, rejected elements and
        dropped keys under ``path``. Staging tables go to
        ``path/tables/dataset=<d>/release=<r>/table_name=<T>``."""
        parts = ["dataset", "release", "table_name"]
        frame = self.staging_frame().withColumn("table_name", tb.folder_value(F.col("table_name"))).hint("rebalance", *parts)
        frame.write.mode("errorifexists").partitionBy(*parts).parquet(f"{path}/tables")
        self.quarantine.write.mode("errorifexists").parquet(f"{path}/quarantine")
        self.rejects.write.mode("errorifexists").parquet(f"{path}/rejects")
        self.dropped_keys.write.mode("errorifexists").parquet(f"{path}/dropped_keys")
        return path


def staging_zone_path(path: str, landing_dir: str) -> str:
    """The zone folder of one release inside a written staging folder."""
    parts = landing_dir.rstrip("/").split("/")
    return f"{path}/tables/dataset={parts[-2]}/release={parts[-1]}"


STAGING_SCHEMA = "from_dir string, header boolean, row array<string>, dataset string, release string, table_name string"


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a written staging folder, header rows too."""
    return tb.named(spark.read.schema(STAGING_SCHEMA).parquet(f"{path}/tables"))


def written_rows(spark: SparkSession, path: str) -> DataFrame:
    """Staging rows read back from a written staging folder."""
    df = read_staging(spark, path)
    return df.where(~F.col("header")).select(F.col("from_dir").alias("landing_dir"), "table_name", "row")


def entries_of_landing(spark: SparkSession, root: str, landing_dirs: list[str]) -> DataFrame:
    """List landing directories, select their archives and list the entries of these."""
    path = new_work_dir(spark, "listing")
    ar.list_landing(spark, root, landing_dirs).write.mode("errorifexists").parquet(f"{path}/files")
    selected = ar.select_archives(spark.read.parquet(f"{path}/files"))
    ar.list_entries(spark, root, selected).write.mode("errorifexists").parquet(f"{path}/entries")
    return spark.read.parquet(f"{path}/entries")


def load_archives(spark: SparkSession, root: str, landing_dirs: list[str], staging_path: str | None = None,
                  warehouse=None, large_bytes: int = ar.LARGE_MEMBER_BYTES, known: ParsedMembers | None = None) -> tuple[FeedLoad, str]:
    """Load the current archives of ``landing_dirs`` (relative to ``root``) into
    staging tables written under ``staging_path``. Returns the load and the path.

    With a ``warehouse`` (:class:`tablefeed.plans.zones.Warehouse`) each
    release's staging tables are also named in its dataset's staging database.
    Members of more than ``large_bytes`` bytes are split by many tasks, others
    only if ``known`` has not seen their text.
    """
    entries = entries_of_landing(spark, root, landing_dirs)
    large = entries.where(ar.is_large(large_bytes))
    members = ar.read_entries(spark, root, entries.where(~ar.is_large(large_bytes)))
    load = FeedLoad(spark, members, pieces=None if large.isEmpty() else ar.read_pieces(spark, root, large), known=known)
    staging_path = staging_path or f"{load.work_dir}/staging"
    load.write_staging(staging_path)
    if warehouse is not None:
        from tablefeed.plans import zones

        tables: dict[str, list] = {}
        for r in load.winners.select("landing_dir", "table_name", "columns").collect():
            tables.setdefault(r["landing_dir"], []).append(zones.FeedTable(r["table_name"], list(r["columns"]), r["landing_dir"]))
        for landing_dir, feed in sorted(tables.items()):
            db = warehouse.ensure(spark, warehouse.staging(landing_dir.rstrip("/").split("/")[-2]))
            zones.register_zone(spark, db, staging_zone_path(staging_path, landing_dir), sorted(feed, key=lambda t: t.table_name))
    return load, staging_path


def load_chunked(load: FeedLoad) -> DataFrame:
    """All loadable chunks of a table form it together.

    Columns come from the first object of the first loadable member in
    ``(archive_path, member_idx)`` order; every object element of every such
    member is matched to them; rows of all chunks are unioned and
    de-duplicated. Returns ``(landing_dir, table_name, row)``.
    """
    order = F.struct("archive_path", "member_idx")
    firsts = (
        load.members.where(F.col("status") == "loaded")
        .groupBy(*TABLE_KEY)
        .agg(F.min_by("first_keys", order).alias("first_keys"))
        .select(*TABLE_KEY, F.transform("first_keys", lambda k: F.upper(k)).alias("columns"))
    )
    feeds = load.members.where(F.col("status") == "loaded").select(*TABLE_KEY, *MEMBER_KEY).join(
        broadcast_if_small(firsts), TABLE_KEY
    )
    matched = rt.match_columns(load.elements, feeds)
    return rt.distinct_rows(matched.select(*TABLE_KEY, "row"))
