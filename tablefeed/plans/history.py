"""Release history of each dataset: what each release loaded and changed.

Releases of a dataset are its landing directories, ordered by their
``yyyymmdd`` folder name. All functions here compare loads across releases
with windows and joins over the load's tables; none replays releases one by
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablefeed.operators import routing as rt
from tablefeed.plans.load import FeedLoad, dataset_of, release_of
from tablefeed.session import broadcast_if_small

TABLE_KEY = rt.TABLE_KEY


def with_release(df: DataFrame, landing_dir: str = "landing_dir") -> DataFrame:
    """Add ``dataset`` and ``release`` (``yyyymmdd``) from a landing directory column."""
    return df.withColumn("dataset", dataset_of(F.col(landing_dir))).withColumn("release", release_of(F.col(landing_dir)))


def yyyymmdd(value) -> str:
    """``yyyymmdd`` text of a date, a datetime or text already in that form."""
    if hasattr(value, "strftime"):
        return value.strftime("%Y%m%d")
    return str(value).replace("-", "")[:8]


def live_as_of(winners: DataFrame, dataset: str, date, inclusive: bool = True) -> DataFrame:
    """Per table of ``dataset``: the latest landing directory dated on (or, with
    ``inclusive=False``, before) ``date`` whose load produced it."""
    day = yyyymmdd(date)
    produced = with_release(winners.select(*TABLE_KEY)).where(F.col("dataset") == dataset)
    produced = produced.where(F.col("release") <= day if inclusive else F.col("release") < day)
    return produced.groupBy("table_name").agg(F.max_by("landing_dir", "release").alias("landing_dir"))


def live_state_as_of(load: FeedLoad, dataset: str, date) -> DataFrame:
    """``(table_name, row, from_dir)``: the live rows of ``dataset`` at ``date``."""
    latest = live_as_of(load.winners, dataset, date)
    return load.rows.join(broadcast_if_small(latest), TABLE_KEY).select(
        "table_name", "row", F.col("landing_dir").alias("from_dir")
    )


def _previous(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add the previous producing release's landing directory and ``cols``, per
    dataset and table in release order."""
    w = Window.partitionBy("dataset", "table_name").orderBy("release", "landing_dir")
    out = df.withColumn("previous_dir", F.lag("landing_dir").over(w))
    for c in cols:
        out = out.withColumn(f"previous_{c}", F.lag(c).over(w))
    return out.where(F.col("previous_dir").isNotNull())


def schema_drift(load: FeedLoad) -> DataFrame:
    """Columns added or removed between consecutive loads of each table."""
    produced = with_release(load.winners.select(*TABLE_KEY, "columns"))
    pairs = _previous(produced, ["columns"])
    added = pairs.select("dataset", "table_name", "landing_dir", "previous_dir",
                         F.explode(F.array_except("columns", "previous_columns")).alias("column_name"),
                         F.lit("added").alias("change"))
    removed = pairs.select("dataset", "table_name", "landing_dir", "previous_dir",
                           F.explode(F.array_except("previous_columns", "columns")).alias("column_name"),
                           F.lit("removed").alias("change"))
    return added.unionByName(removed)


def release_row_diff(load: FeedLoad) -> DataFrame:
    """Rows each load adds to or removes from a table against the previous load
    of that table. When the column lists differ, every row of both counts.

    Each staging row is read once and sent to the comparisons it takes part
    in: as the current side of its own load and as the previous side of the
    next load of that table. One aggregation over (comparison, row) then tells
    which side holds it; no row is joined against another.
    """
    produced = with_release(load.winners.select(*TABLE_KEY, "columns"))
    w = Window.partitionBy("dataset", "table_name").orderBy("release", "landing_dir")
    pairs = produced.select(
        "dataset", "table_name", "landing_dir",
        F.lag("landing_dir").over(w).alias("previous_dir"),
        F.lead("landing_dir").over(w).alias("next_dir"),
        (F.col("columns") == F.lag("columns").over(w)).alias("same_as_previous"),
        (F.col("columns") == F.lead("columns").over(w)).alias("same_as_next"),
    )
    sides = load.rows.join(broadcast_if_small(pairs), TABLE_KEY).select(
        "dataset", "table_name", "row",
        F.explode(F.array(
            F.struct(F.col("landing_dir").alias("cur"), F.col("previous_dir").alias("prev"),
                     F.lit("cur").alias("side"), F.col("same_as_previous").alias("same")),
            F.struct(F.col("next_dir").alias("cur"), F.col("landing_dir").alias("prev"),
                     F.lit("prev").alias("side"), F.col("same_as_next").alias("same")),
        )).alias("s"),
    ).where(F.col("s.cur").isNotNull() & F.col("s.prev").isNotNull())
    held = sides.groupBy("dataset", "table_name", F.col("s.cur").alias("landing_dir"), F.col("s.prev").alias("previous_dir"), "row").agg(
        F.max(F.col("s.side") == "cur").alias("in_cur"),
        F.max(F.col("s.side") == "prev").alias("in_prev"),
        F.first("s.same").alias("same"),
    )
    change = F.when(F.col("in_cur") & (~F.col("same") | ~F.col("in_prev")), F.array(F.lit("added"))).otherwise(F.array())
    change = F.concat(change, F.when(F.col("in_prev") & (~F.col("same") | ~F.col("in_cur")), F.array(F.lit("removed"))).otherwise(F.array()))
    return held.select("dataset", "table_name", "landing_dir", "previous_dir", F.explode(change).alias("change"), "row")


def table_delivery_history(load: FeedLoad, dirs: DataFrame) -> DataFrame:
    """Per dataset, every table name any of its releases delivered, for every
    release: loaded, bad, skipped or absent, with the member count.

    ``dirs`` lists ``(dataset, landing_dir)`` of every release.
    """
    members = load.members.join(broadcast_if_small(dirs), "landing_dir")
    names = members.select("dataset", "table_name").distinct()
    grid = names.join(broadcast_if_small(dirs), "dataset")
    per = members.groupBy("dataset", *TABLE_KEY).agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("status") == "bad").alias("bad"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )
    winners = load.winners.select(*TABLE_KEY, F.lit(True).alias("won"))
    out = grid.join(per, ["dataset", *TABLE_KEY], "left").join(winners, TABLE_KEY, "left")
    status = (
        F.when(F.col("won"), "loaded")
        .when(F.coalesce("bad", F.lit(0)) > 0, "bad")
        .when(F.coalesce("skipped", F.lit(0)) > 0, "skipped")
        .otherwise("absent")
    )
    return out.select("dataset", "landing_dir", "table_name", status.alias("status"),
                      F.coalesce("members", F.lit(0)).cast("long").alias("members"))


KEYED_KEY = ["dataset", "table_name", "key_value"]


def keyed_elements(load: FeedLoad, landing_dirs: list[str] | None = None) -> DataFrame:
    """Every object element of every loadable member (all chunks), projected
    onto the upper-cased keys of its own member's first object, keyed by its
    first column (NULL keys dropped), with its position in release order."""
    members = load.members.where(F.col("status") == "loaded")
    if landing_dirs is not None:
        members = members.where(F.col("landing_dir").isin(landing_dirs))
    feeds = members.select(*TABLE_KEY, *rt.MEMBER_KEY, F.transform("first_keys", lambda k: F.upper(k)).alias("columns"))
    matched = rt.match_columns(load.elements, feeds)
    keyed = with_release(matched.join(broadcast_if_small(feeds.select(*rt.MEMBER_KEY, "columns")), rt.MEMBER_KEY))
    return keyed.where(F.col("row")[0].isNotNull()).select(
        "dataset", "table_name", F.col("row")[0].alias("key_value"),
        F.struct("release", "archive_path", "member_idx", "pos").alias("ord"),
        "row", "columns", "landing_dir",
    )


def merge_keyed(keyed: DataFrame, key: list[str] = KEYED_KEY) -> DataFrame:
    """Per dataset, table and key (or another ``key``), the element that comes last in release order.

    ``max_by`` is partial-aggregated, so a key delivered very often is merged
    inside each task before the shuffle. Merging is associative: merging a
    merged table with later releases equals merging everything at once.
    """
    best = F.max_by(F.struct("ord", "row", "columns", "landing_dir"), F.col("ord")).alias("k")
    kept = [f"k.{c}" for c in ("ord", "row", "columns", "landing_dir") if c not in key]
    return keyed.groupBy(*key).agg(best).select(*key, *kept)


def keyed_columns(kept: DataFrame) -> DataFrame:
    """One row per kept key and column: value and the landing directory it came from."""
    pairs = F.arrays_zip(F.col("columns"), F.col("row"))
    return kept.select(*KEYED_KEY, F.explode(pairs).alias("cv"), F.col("landing_dir").alias("from_dir")).select(
        *KEYED_KEY, F.col("cv.columns").alias("column_name"), F.col("cv.row").alias("value"), "from_dir"
    )


def merge_release_by_key(load: FeedLoad) -> DataFrame:
    """Upsert every release into keyed tables: per dataset, table and key (the
    first column), the element that comes last in (release, archive, member,
    position) order wins; keys not re-delivered keep their last element."""
    return keyed_columns(merge_keyed(keyed_elements(load)))


def release_dirs_frame(archives: DataFrame) -> DataFrame:
    """``(dataset, landing_dir)`` of every release in an archive listing."""
    return archives.select("dataset", "landing_dir").distinct()


def late(modified_at: Column, landing_dir: Column, days: int = 7) -> Column:
    """True when ``modified_at`` is more than ``days`` days after 00:00 of the
    landing directory's release date."""
    release = F.to_timestamp_ntz(release_of(landing_dir), F.lit("yyyyMMdd"))
    return modified_at > release + F.make_dt_interval(F.lit(days))


def stale_live_tables(load: FeedLoad, dirs: DataFrame) -> DataFrame:
    """Per dataset, every table live after its latest release: the landing
    directory whose load it holds and how many of the dataset's releases came
    after that one without re-delivering it.

    ``dirs`` lists ``(dataset, landing_dir)`` of every release (also those that
    loaded nothing).
    """
    releases = with_release(dirs.select("landing_dir")).select("dataset", "landing_dir", "release").distinct()
    produced = with_release(load.winners.select(*TABLE_KEY))
    last = produced.groupBy("dataset", "table_name").agg(F.max_by("landing_dir", "release").alias("from_dir"),
                                                          F.max("release").alias("last_release"))
    later = last.join(broadcast_if_small(releases), "dataset").where(F.col("release") > F.col("last_release"))
    counts = later.groupBy("dataset", "table_name").agg(F.count(F.lit(1)).alias("releases_since"))
    return last.join(counts, ["dataset", "table_name"], "left").select(
        "dataset", "table_name", "from_dir", F.coalesce("releases_since", F.lit(0)).cast("long").alias("releases_since")
    )
