"""Members that arrive after their release has run, and the live tables they correct.

A late member joins the release it was delivered for. It changes something only if it becomes the winner of its
table there; from that release on, the live table is another one until a later release delivers it again. Both
states are told from which loads exist, so no release is replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablefeed.operators import routing as rt
from tablefeed.plans import tables as tb
from tablefeed.plans import zones
from tablefeed.plans.history import with_release
from tablefeed.plans.journal import Journal
from tablefeed.plans.load import FeedLoad, release_of
from tablefeed.session import broadcast_if_small

TABLE_KEY = rt.TABLE_KEY


def in_time(modified_at: Column, landing_dir: Column) -> Column:
    """Whether a member was there when the day of its release ended."""
    return modified_at < F.to_timestamp_ntz(release_of(landing_dir), F.lit("yyyyMMdd")) + F.make_dt_interval(F.lit(1))


def loaded_rows(load: FeedLoad, wanted: DataFrame) -> DataFrame:
    """The rows of only those staging tables that ``wanted`` names."""
    matched = load.matched.join(broadcast_if_small(wanted.select(*TABLE_KEY).distinct()), TABLE_KEY)
    return rt.distinct_rows(matched.select(*TABLE_KEY, "row"))


def live_changes(first: FeedLoad, complete: FeedLoad, dirs: DataFrame) -> DataFrame:
    """Per release and table: the live table after that release as ``first`` left it and as ``complete`` gives it, where they differ.

    ``first`` loaded some of the members of ``complete``; ``dirs`` has ``dataset`` and ``landing_dir`` of every release.
    Tables differ in the release they come from, their columns or their set of rows.
    """
    member = F.struct(*rt.MEMBER_KEY)
    before = first.winners.select(*TABLE_KEY, member.alias("member_before"), F.col("columns").alias("columns_before"))
    loads = complete.winners.select(*TABLE_KEY, member.alias("member"), "columns").join(before, TABLE_KEY, "left")
    replaced = loads.where(F.col("member_before") != F.col("member"))
    sides = loaded_rows(first, replaced).withColumn("side", F.lit(1)).unionByName(loaded_rows(complete, replaced).withColumn("side", F.lit(2)))
    unlike = sides.groupBy(*TABLE_KEY, "row").agg(F.sum("side").alias("sides")).where("sides < 3").select(*TABLE_KEY, F.lit(True).alias("unlike")).distinct()
    differs = F.coalesce("unlike", F.lit(False)) | F.coalesce(F.col("columns") != F.col("columns_before"), F.lit(False))
    loads = loads.join(unlike, TABLE_KEY, "left").select(
        *TABLE_KEY,
        F.when(F.col("member_before").isNotNull(), F.col("landing_dir")).alias("loaded_before"),
        F.struct(F.col("landing_dir").alias("from_dir"), differs.alias("differs")).alias("loaded"),
    )

    releases = with_release(dirs.select("landing_dir").distinct())
    tables = with_release(complete.winners.select(*TABLE_KEY)).select("dataset", "table_name").distinct()
    so_far = Window.partitionBy("dataset", "table_name").orderBy("release")
    states = tables.join(broadcast_if_small(releases), "dataset").join(loads, TABLE_KEY, "left").select(
        "dataset",
        *TABLE_KEY,
        F.last("loaded_before", ignorenulls=True).over(so_far).alias("from_dir_before"),
        F.last("loaded", ignorenulls=True).over(so_far).alias("now"),
    )
    changed = states.where(~F.col("from_dir_before").eqNullSafe(F.col("now.from_dir")) | F.col("now.differs"))
    changed = changed.select("dataset", *TABLE_KEY, "from_dir_before", F.col("now.from_dir").alias("from_dir"))
    for load, source, rows in ((first, "from_dir_before", "rows_before"), (complete, "from_dir", "rows")):
        wanted = changed.select(F.col(source).alias("landing_dir"), "table_name").where(F.col("landing_dir").isNotNull())
        counts = loaded_rows(load, wanted).groupBy(F.col("landing_dir").alias(source), "table_name").agg(F.count(F.lit(1)).alias(f"{rows}_found"))
        counted = F.when(F.col(source).isNotNull(), F.coalesce(f"{rows}_found", F.lit(0))).cast("long")
        changed = changed.join(counts, [source, "table_name"], "left").withColumn(rows, counted).drop(f"{rows}_found")
    return changed.select("dataset", *TABLE_KEY, "from_dir_before", "rows_before", "from_dir", "rows")


def correct_live(spark: SparkSession, wh: zones.Warehouse, complete: FeedLoad, changes: DataFrame) -> list[tuple[str, str]]:
    """Replace the live tables that ``changes`` finds wrong after the last release, and return their dataset and name.

    Other live tables stay untouched, and so does one that was already corrected from the same member.
    """
    members = complete.winners.select(F.col("landing_dir").alias("from_dir"), "table_name", "archive_path", "member_idx", "columns")
    last = with_release(complete.members.select("landing_dir").distinct()).groupBy("dataset").agg(F.max_by("landing_dir", "release").alias("landing_dir"))
    current = changes.join(broadcast_if_small(last), ["dataset", "landing_dir"]).join(members, ["from_dir", "table_name"]).collect()
    corrected = []
    for dataset in sorted({r.dataset for r in current}):
        journal = Journal(f"{wh.root.rstrip('/')}/_backfills/{dataset}")
        done = (journal.latest() or {"tables": {}})["tables"]
        due = [r for r in current if r.dataset == dataset and done.get(r.table_name) != [r.archive_path, r.member_idx]]
        if not due:
            continue
        heads = spark.createDataFrame([(r.table_name, r.from_dir, r.columns) for r in due], "table_name string, from_dir string, columns array<string>")
        rows = loaded_rows(complete, heads.select(F.col("from_dir").alias("landing_dir"), "table_name")).withColumnRenamed("landing_dir", "from_dir")
        staging = wh.ensure(spark, wh.staging(dataset))
        data = zones.write_zone(spark, zones.zone_frame(rows, heads), staging)
        staged = [tb.TableInfo(r.table_name, data, r.table_name, r.from_dir, list(r.columns)) for r in due]
        zones.promote_schema(spark, wh, dataset, staged)
        journal.append(tables={**done, **{r.table_name: [r.archive_path, r.member_idx] for r in due}})
        corrected += [(dataset, r.table_name) for r in due]
    return corrected
