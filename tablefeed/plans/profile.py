"""Profiles and checks of loaded tables and of the wide vehicle table.

Every profile is one or two aggregations over the load's written tables;
per-cell profiles explode rows into ``(table, column, value)`` cells and
aggregate them with partial aggregation, so a hot column or value never
concentrates in one task.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed import presets
from tablefeed.operators import routing as rt
from tablefeed.plans import tables as tb
from tablefeed.plans.history import late, with_release
from tablefeed.plans.load import FeedLoad, dataset_of
from tablefeed.plans.vehicle import VehicleData, build_full_vehicle
from tablefeed.session import broadcast_if_small
from tablefeed.sources import archives as ar

TABLE_KEY = rt.TABLE_KEY

# Text patterns a staging value must match for each inferred type, narrowest first.
# ``\z`` anchors at the very end: ``$`` would also accept a trailing line break.
TYPE_PATTERNS = (
    ("bigint", r"^-?(0|[1-9][0-9]*)\z"),
    ("decimal", r"^-?[0-9]+\.[0-9]+\z"),
    ("boolean", r"^(true|false)\z"),
    ("timestamp", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
)


def rechunk(load: FeedLoad, path: str, max_records: int = 1000) -> DataFrame:
    """Write every element as one line of JSON (line breaks outside strings
    removed) in gzip-compressed text files of at most ``max_records`` lines, and
    return the elements read back from them.

    Each table has a folder that reads as records with the table's own columns.
    Folders below it name the archive, member and chunk, so lines hold nothing
    but their element; one task writes or reads one chunk at a time.
    """
    chunk = ["table_name", "archive_path", "member_idx", "chunk"]
    lines = load.elements.select(
        "pos", F.regexp_replace("element", "[\\r\\n]", "").alias("line"), *chunk[:3], F.floor(F.col("pos") / max_records).cast("int").alias("chunk")
    )
    # A chunk is one value, since writing by folder sorts rows again and would lose the order of lines.
    chunks = lines.groupBy(*chunk).agg(F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("lines"))
    chunks = chunks.select(F.array_join("lines.line", "\n").alias("value"), tb.folder_value(F.col("table_name")).alias("table_name"), *chunk[1:])
    chunks.write.mode("errorifexists").partitionBy(*chunk).option("compression", "gzip").text(path)
    schema = "value string, table_name string, archive_path string, member_idx bigint, chunk int"
    back = tb.named(load.spark.read.schema(schema).text(path, wholetext=True))
    elements = F.split(F.regexp_replace("value", "\n$", ""), "\n")
    back = back.select(*chunk, F.posexplode(elements).alias("line", "element"))
    return back.select("table_name", "archive_path", "member_idx", (F.col("chunk") * max_records + F.col("line")).cast("int").alias("pos"), "element")


def null_profile(wide: DataFrame) -> DataFrame:
    """Per column of ``wide``: its 1-based position, all rows and NULL rows,
    from one aggregation over the table."""
    cols = wide.columns
    counts = wide.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.col("__rows").alias("rows"), F.explode(pairs).alias("p")).select(
        "p.column_name", F.col("p.position").cast("int").alias("position"),
        F.col("rows").cast("long").alias("rows"), F.col("p.nulls").cast("long").alias("nulls"),
    )


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A reproducible Bernoulli sample: a row is kept when the hash of its values
    and ``seed`` falls below ``fraction``, whatever the partitioning."""
    bits = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    unit = bits / F.lit(float(1 << 53))
    return df.where(unit < F.lit(fraction))


def fanout_quantiles(fanout: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-vehicle wide rows (rank error about
    1/``accuracy``) and the exact maximum, from one aggregation."""
    agg = fanout.agg(
        F.percentile_approx("wide_rows", list(qs), accuracy).alias("qv"), F.max("wide_rows").alias("mx")
    )
    pairs = F.array(
        *[F.struct(F.lit(q).alias("q"), F.col("qv")[i].alias("wide_rows")) for i, q in enumerate(qs)],
        F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("wide_rows")),
    )
    return agg.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.wide_rows").cast("long").alias("wide_rows")
    )


def cells(load: FeedLoad) -> DataFrame:
    """Staging values as ``(landing_dir, table_name, column_name, value)``."""
    names = load.schema.select(*TABLE_KEY, "position", "column_name")
    exploded = load.rows.select(*TABLE_KEY, F.posexplode("row").alias("position", "value"))
    return exploded.join(broadcast_if_small(names), [*TABLE_KEY, "position"])


def _matches(type_name: str, pattern: str, value):
    ok = value.rlike(pattern)
    if type_name == "bigint":
        ok = ok & F.expr("try_cast(value AS BIGINT)").isNotNull()
    if type_name == "timestamp":
        ok = ok & F.expr("try_cast(value AS TIMESTAMP_NTZ)").isNotNull()
    return ok


def infer_column_types(load: FeedLoad) -> DataFrame:
    """Per staging column: the narrowest type every non-NULL value matches
    without its text changing, and the non-NULL value count."""
    return column_digits(load).drop("whole_digits", "fraction_digits")


def column_digits(load: FeedLoad) -> DataFrame:
    """As :func:`infer_column_types`, with the most digits that the column's numbers have before and after the point."""
    value = F.col("value")
    aggs = [F.count(value).alias("non_null")]
    aggs += [F.count_if(value.isNotNull() & _matches(t, p, value)).alias(t) for t, p in TYPE_PATTERNS]
    whole, fraction = (F.max(F.length(F.regexp_extract(value, r"^-?([0-9]+)(?:\.([0-9]+))?\z", i))) for i in (1, 2))
    aggs += [whole.alias("whole_digits"), fraction.alias("fraction_digits")]
    stats = cells(load).groupBy(*TABLE_KEY, "column_name").agg(*aggs)
    inferred = F.lit("string")
    for t, _ in reversed(TYPE_PATTERNS):
        inferred = F.when((F.col("non_null") > 0) & (F.col(t) == F.col("non_null")), F.lit(t)).otherwise(inferred)
    return stats.select(*TABLE_KEY, "column_name", inferred.alias("inferred_type"), F.col("non_null").cast("long"), "whole_digits", "fraction_digits")


def column_cardinality(load: FeedLoad, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per staging column (HyperLogLog++)."""
    return cells(load).groupBy(*TABLE_KEY, "column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate")
    )


def duplicate_members(members: DataFrame) -> DataFrame:
    """Members whose content equals that of an earlier member in
    ``(archive_path, member_idx)`` order, with the earliest such member.

    Contents are grouped by SHA-256 digest and length rather than by the text
    itself, so only digests are shuffled; the earliest member per digest is
    found with a partial aggregate, however many copies a content has.
    """
    jsons = members.where(F.col("content").isNotNull() & F.lower("member_name").endswith(".json")).select(
        "archive_path", "member_idx", "member_name",
        F.sha2("content", 256).alias("digest"), F.length("content").alias("size"),
    )
    firsts = jsons.groupBy("digest", "size").agg(F.min(F.struct("archive_path", "member_idx")).alias("first"))
    # One row per distinct content: broadcast when small, so a content with very
    # many copies never concentrates in one join task.
    joined = jsons.join(broadcast_if_small(firsts), ["digest", "size"])
    later = F.struct("archive_path", "member_idx") != F.col("first")
    return joined.where(later).select(
        "archive_path", "member_idx", "member_name",
        F.col("first.archive_path").alias("first_archive_path"), F.col("first.member_idx").alias("first_member_idx"),
    )


def delivery_summary(archives: DataFrame, members: DataFrame, load: FeedLoad) -> DataFrame:
    """Per landing directory: files, selected archives, entries of selected
    archives, loadable entries, bad and skipped members, tables loaded and files
    that arrived more than a week after the release date."""
    files = archives.groupBy("landing_dir").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(ar.is_selected_archive(F.col("file_name"))).alias("selected"),
        F.count_if(late(F.col("modified_at"), F.col("landing_dir"))).alias("late_files"),
    )
    entries = members.groupBy("landing_dir").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.lower("member_name").endswith(".json")).alias("loadable"),
    )
    checks = load.members.groupBy("landing_dir").agg(
        F.count_if(F.col("status") == "bad").alias("bad"), F.count_if(F.col("status") == "skipped").alias("skipped")
    )
    tables = load.winners.groupBy("landing_dir").agg(F.count(F.lit(1)).alias("tables"))
    out = files.join(entries, "landing_dir", "left").join(checks, "landing_dir", "left").join(tables, "landing_dir", "left")
    counts = ["files", "selected", "entries", "loadable", "bad", "skipped", "tables", "late_files"]
    return out.select("landing_dir", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def loaded_bridges(load: FeedLoad) -> DataFrame:
    """Rows of the loaded bridge tables of vehicle releases as text:
    ``(landing_dir, table_name, bridge, vehicle_id, config_id)``; the vehicle id
    is the ``VEHICLEID`` column and the config id the third column."""
    names = {a.bridge.upper(): a.bridge for a in presets.ARMS}
    bridge = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    cols = load.winners.select(*TABLE_KEY, "columns")
    rows = load.rows.where(F.col("table_name").isin(list(names)) & (dataset_of(F.col("landing_dir")) == presets.WIDE_DATASET))
    rows = rows.join(broadcast_if_small(cols), TABLE_KEY)
    vid = F.get("row", (F.array_position("columns", "VEHICLEID") - 1).cast("int"))
    return rows.select(*TABLE_KEY, bridge[F.col("table_name")].alias("bridge"),
                       vid.alias("vehicle_id"), F.get("row", F.lit(2)).alias("config_id"))


def feed_reference_check(load: FeedLoad, data: VehicleData) -> DataFrame:
    """Per vehicle release and loaded bridge table: rows, rows whose vehicle id is
    NULL or not a loaded vehicle of the same release, and rows whose config id is
    NULL or names no configuration of the bridge's relation (compared as text)."""
    bridges = loaded_bridges(load)
    vehicle_cols = load.winners.where(F.col("table_name") == "VEHICLE").select("landing_dir", "columns")
    vehicles = load.rows.where(F.col("table_name") == "VEHICLE").join(vehicle_cols, "landing_dir").select(
        "landing_dir", F.get("row", (F.array_position("columns", "VEHICLEID") - 1).cast("int")).alias("vehicle_id")
    ).where(F.col("vehicle_id").isNotNull()).distinct().withColumn("known_vehicle", F.lit(True))
    ids = data.relation_ids().select("bridge", F.col("id").cast("string").alias("config_id"), F.lit(True).alias("known_config")).distinct()
    checked = bridges.join(vehicles, ["landing_dir", "vehicle_id"], "left").join(broadcast_if_small(ids), ["bridge", "config_id"], "left")
    return checked.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("known_vehicle").isNull()).alias("orphan_vehicle_rows"),
        F.count_if(F.col("known_config").isNull()).alias("orphan_config_rows"),
    )


def full_vehicle_from_feed(load: FeedLoad, data: VehicleData, landing_dir: str | None = None) -> DataFrame:
    """The wide table with bridge rows from the bridge tables loaded from one
    vehicle release (default: the latest), keys compared as text."""
    bridges = loaded_bridges(load)
    if landing_dir is None:
        dirs = with_release(bridges.select("landing_dir").distinct()).collect()
        if not dirs:
            landing_dir = ""
        else:
            landing_dir = max(dirs, key=lambda r: r["release"])["landing_dir"]
    links = bridges.where(F.col("landing_dir") == landing_dir).select("bridge", "vehicle_id", "config_id")
    return build_full_vehicle(VehicleData(data.vehicles, links, data.relations), as_text=True)


def merge_with_journal(load: FeedLoad, state_dir: str) -> DataFrame:
    """Keyed merge of every release, resumable.

    The journal under ``state_dir`` lists the releases merged so far and the
    folder of the keyed table they produced. A run merges only the pending
    releases, in one job, with the previous keyed table into a new folder,
    then records it; a stopped run resumes from the last recorded merge.
    """
    from pyarrow import fs

    from tablefeed.plans.history import keyed_columns, keyed_elements, merge_keyed

    spark = load.spark
    filesys, base = ar.filesystem(state_dir)
    journal = f"{base}/_merged.json"
    state = {"releases": [], "table": None}
    if filesys.get_file_info(journal).type != fs.FileType.NotFound:
        with filesys.open_input_stream(journal) as f:
            state = json.loads(f.read().decode("utf-8"))
    releases = sorted(r[0] for r in load.members.select("landing_dir").distinct().collect())
    pending = [r for r in releases if r not in state["releases"]]
    if pending:
        keyed = keyed_elements(load, pending)
        if state["table"]:
            keyed = spark.read.parquet(state["table"]).select(*keyed.columns).unionByName(keyed)
        generation = f"{state_dir}/g{len(state['releases'])}-{uuid.uuid4().hex[:12]}"  # a stopped run may have left its own
        merge_keyed(keyed).write.mode("errorifexists").parquet(generation)
        state = {"releases": sorted(state["releases"] + pending), "table": generation}
        filesys.create_dir(base, recursive=True)
        tmp = f"{base}/_merged.json.tmp"
        with filesys.open_output_stream(tmp) as f:
            f.write(json.dumps(state).encode("utf-8"))
        filesys.move(tmp, journal)
    if not state["table"]:
        return spark.createDataFrame([], "dataset string, table_name string, key_value string, column_name string, value string, from_dir string")
    return keyed_columns(spark.read.parquet(state["table"]))


# SQL (DuckDB) over the input tables stating what duplicate_members returns.
DUPLICATE_MEMBERS_SQL = """
WITH j AS (SELECT * FROM feed_members WHERE content IS NOT NULL AND lower(member_name) LIKE '%.json'),
f AS (
    SELECT *, first_value(archive_path) OVER w AS first_archive_path, first_value(member_idx) OVER w AS first_member_idx
    FROM j WINDOW w AS (PARTITION BY content ORDER BY archive_path, member_idx))
SELECT archive_path, member_idx, member_name, first_archive_path, first_member_idx
FROM f WHERE NOT (archive_path = first_archive_path AND member_idx = first_member_idx)
"""


def member_size_profile(load: FeedLoad, members: DataFrame) -> DataFrame:
    """Per dataset, release and table: loadable members, their text size and
    element counts (all members, winners or not), to size chunking and spot
    truncated or empty deliveries."""
    sizes = members.select("archive_path", "member_idx", F.length("content").alias("chars"))
    checked = load.members.join(sizes, ["archive_path", "member_idx"], "left")
    return with_release(checked).groupBy("dataset", "release", "table_name").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(F.coalesce("chars", F.lit(0))).cast("long").alias("chars"),
        F.max(F.coalesce("chars", F.lit(0))).cast("long").alias("max_chars"),
        F.sum("elements").cast("long").alias("elements"),
        F.max("elements").cast("long").alias("max_elements"),
        F.count_if(F.col("status") != "loaded").alias("not_loaded"),
    )
