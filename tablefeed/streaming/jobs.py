"""Structured Streaming jobs over arriving members and bridge rows.

Each job reads its input table as a file stream, keeps its state in the
checkpoint folder (so a restart resumes where it stopped) and writes through
an exactly-once sink. The job functions run the stream over everything
available and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed import presets
from tablefeed.operators import elements as el
from tablefeed.operators import routing as rt
from tablefeed.plans.load import FeedLoad
from tablefeed.plans.vehicle import VehicleData
from tablefeed.session import broadcast_if_small, new_work_dir
from tablefeed.sources import archives as ar
from tablefeed.streaming.sinks import KeyedSink, run_to_end

LATE_DAYS = 7

# Bytes of files that a micro-batch takes at most, though always one file. Each batch has fixed costs, such as a
# commit of every state partition, so their number must follow the data and not the number of files.
BATCH_BYTES = 256 << 20


def read_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table's Parquet files as a stream, about ``batch_bytes`` bytes of them per
    micro-batch. The table is ``<data_dir>/<name>.parquet``: one file, or a
    folder of files that arrive over time."""
    from pyarrow import fs

    folder = data_dir.rstrip("/")
    table = f"{folder}/{name}.parquet"
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    filesys, base = ar.filesystem(table)
    if filesys.get_file_info(base).type == fs.FileType.Directory:
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def release_midnight(archive_path):
    """00:00 of the release date named by an archive path's third part."""
    release = F.element_at(F.split(archive_path, "/"), 3)
    return F.to_timestamp_ntz(release, F.lit("yyyyMMdd"))


def late_members(members: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Members whose ``modified_at`` is more than ``days`` days after 00:00 of
    their release date, with the whole days of delay. Stateless, so it runs on
    a stream as on a table."""
    midnight = release_midnight(F.col("archive_path"))
    delay = F.extract(F.lit("DAY"), F.col("modified_at") - midnight)  # without time zones, every day has 24 hours
    return members.where(F.col("modified_at") > midnight + F.make_dt_interval(F.lit(days))).select(
        "archive_path", "member_idx", "member_name", delay.cast("int").alias("delay_days")
    )


def stream_late_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members that arrive more than a week after their release date, flagged as they stream in."""
    work = new_work_dir(spark, "late-members")
    stream = late_members(read_stream(spark, data_dir, "feed_members"))
    run_to_end(spark, stream.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_link_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link id once: the stream keeps the seen link ids in its state store
    (checkpointed), and the file sink commits each batch exactly once."""
    work = new_work_dir(spark, "link-dedup")
    links = read_stream(spark, data_dir, "vehicle_links").dropDuplicates(["link_id"])
    run_to_end(spark, links.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_vehicle_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vehicle wide-table row counts kept current as bridge rows arrive.

    State per vehicle is its entry sum per bridge (ten numbers), updated by one
    streaming aggregation; the product is taken when the result is read.
    """
    work = new_work_dir(spark, "vehicle-fanout")
    data = VehicleData.from_dir(spark, data_dir)
    copies = broadcast_if_small(data.relation_ids().select("bridge", F.col("id").alias("config_id"), "copies"))
    links = read_stream(spark, data_dir, "vehicle_links").where(F.col("vehicle_id").isNotNull())
    weighted = links.join(copies, ["bridge", "config_id"], "left").withColumn(
        "w", F.greatest(F.coalesce("copies", F.lit(0)), F.lit(1))
    )
    sums = [F.sum(F.when(F.col("bridge") == a.bridge, F.col("w"))).alias(f"e{i}") for i, a in enumerate(presets.ARMS)]
    state = weighted.groupBy("vehicle_id").agg(*sums)
    sink = KeyedSink(f"{work}/state", ["vehicle_id"])
    run_to_end(spark, state.writeStream.outputMode("update").foreachBatch(sink), f"{work}/checkpoint")
    entry_cols = ", ".join(f"e{i} bigint" for i in range(len(presets.ARMS)))
    current = sink.read(spark, f"vehicle_id bigint, {entry_cols}")
    product = F.lit(1).cast("long")
    for i in range(len(presets.ARMS)):
        product = product * F.greatest(F.coalesce(F.col(f"e{i}"), F.lit(1)), F.lit(1))
    # Written counts take so few bytes that they would pass for small and be broadcast, millions of vehicles at once.
    per_vehicle = current.select("vehicle_id", product.alias("wide_rows")).hint("merge")
    return data.vehicles.select("vehicle_id").join(per_vehicle, "vehicle_id", "left").select(
        "vehicle_id", F.coalesce("wide_rows", F.lit(1)).cast("long").alias("wide_rows")
    )


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day and table: members read, members quarantined as bad and
    rejected (non-object) elements, over all members of selected archives."""
    work = new_work_dir(spark, "reject-counts")
    archives = ar.select_archives(spark.read.parquet(f"{data_dir.rstrip('/')}/feed_archives.parquet"))
    members = read_stream(spark, data_dir, "feed_members")
    members = members.join(broadcast_if_small(archives.select("archive_path")), "archive_path", "left_semi")
    members = members.where(F.lower("member_name").endswith(".json")).select(
        "archive_path", "member_idx",
        rt.table_name_of(F.col("member_name")).alias("table_name"),
        F.col("modified_at").cast("date").cast("timestamp_ntz").alias("day"),
        "content",
    )
    checked = el.check_members(members)
    bad = F.col("reason").isNotNull() & ~F.col("reason").isin("empty_array", "keyless_first")
    counts = checked.groupBy("day", "table_name").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(bad).alias("bad"),
        F.sum(F.col("elements") - F.col("objects")).alias("rejected_elements"),
    )
    sink = KeyedSink(f"{work}/state", ["day", "table_name"])
    run_to_end(spark, counts.writeStream.outputMode("update").foreachBatch(sink), f"{work}/checkpoint")
    out = sink.read(spark, "day timestamp_ntz, table_name string, members bigint, bad bigint, rejected_elements bigint")
    return out.select("day", "table_name", *[F.col(c).cast("long").alias(c) for c in ("members", "bad", "rejected_elements")])


class MemberIngest:
    """``foreachBatch`` target that loads arriving members.

    Each batch's members are checked and split; their quarantine rows, member
    checks and de-duplicated rows (per member) are written to the batch's
    folder. Each table's winner is then updated from its previous winner and
    the batch's loadable members and written as a new generation: a later
    member replacing the winner replaces that staging table, whichever order
    members arrive in. A replayed batch rewrites only its own folders.
    """

    WINNERS = "landing_dir string, table_name string, archive_path string, member_idx bigint, generation bigint"

    def __init__(self, work: str, archives: DataFrame):
        self.work = work.rstrip("/")
        self.archives = archives

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        members = ar.members_from_table(batch, self.archives)
        load = FeedLoad(spark, members, work_dir=f"{self.work}/parse/batch={batch_id}-{new_work_dir(spark, 'b')[-12:]}")
        out = f"{self.work}/batches/batch={batch_id}"
        load.members.drop("first_keys").write.mode("overwrite").parquet(f"{out}/members")
        load.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
        # New winners: the previous winner of each table against this batch's
        # loadable members; only member-level rows take part.
        sink = KeyedSink(f"{self.work}/winners", rt.TABLE_KEY)
        arrived = spark.read.parquet(f"{out}/members").where(F.col("status") == "loaded")
        candidates = sink.read(spark, self.WINNERS, before=batch_id).unionByName(
            arrived.select(*rt.TABLE_KEY, *rt.MEMBER_KEY, F.lit(batch_id).cast("long").alias("generation"))
        )
        order = F.struct("archive_path", "member_idx")
        winners = candidates.groupBy(*rt.TABLE_KEY).agg(F.max_by(F.struct(*rt.MEMBER_KEY, "generation"), order).alias("w")).select(*rt.TABLE_KEY, "w.*")
        # A table that this batch wins is written whole, as its new generation; a batch run again writes the same one.
        won = broadcast_if_small(winners.where(F.col("generation") == batch_id).select(*rt.TABLE_KEY, *rt.MEMBER_KEY))
        columns = load.members.join(won, [*rt.TABLE_KEY, *rt.MEMBER_KEY]).select(
            *rt.TABLE_KEY, *rt.MEMBER_KEY, F.transform("first_keys", lambda k: F.upper(k)).alias("columns")
        )
        rows = rt.distinct_rows(rt.match_columns(load.elements, columns).select(*rt.TABLE_KEY, "row"))
        rows.write.mode("overwrite").parquet(f"{self.work}/tables/generation={batch_id}")
        sink(winners, batch_id)

    def staging_rows(self, spark: SparkSession) -> DataFrame:
        """Rows of every staging table, read from its current generation."""
        winners = KeyedSink(f"{self.work}/winners", rt.TABLE_KEY).read(spark, self.WINNERS)
        rows = spark.read.parquet(f"{self.work}/tables")
        return rows.join(winners.select(*rt.TABLE_KEY, "generation"), [*rt.TABLE_KEY, "generation"]).select(*rt.TABLE_KEY, "row")


def stream_member_ingest(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Load members as they arrive into staging tables; the end state equals a
    batch load of all members."""
    work = new_work_dir(spark, "member-ingest")
    archives = ar.select_archives(spark.read.parquet(f"{data_dir.rstrip('/')}/feed_archives.parquet"))
    members = read_stream(spark, data_dir, "feed_members", batch_bytes)
    selected = members.join(broadcast_if_small(archives.select("archive_path")), "archive_path", "left_semi")
    ingest = MemberIngest(work, archives)
    run_to_end(spark, selected.writeStream.foreachBatch(ingest), f"{work}/checkpoint")
    return ingest.staging_rows(spark)


# SQL (DuckDB) over the input tables stating the final result of the streams above.
STREAM_LATE_MEMBERS_SQL = """
WITH m AS (SELECT *, strptime(split_part(archive_path, '/', 3), '%Y%m%d') AS midnight FROM feed_members)
SELECT archive_path, member_idx, member_name,
       CAST(floor(date_diff('microsecond', midnight, modified_at) / 86400000000.0) AS INTEGER) AS delay_days
FROM m WHERE modified_at > midnight + INTERVAL 7 DAY
"""

STREAM_LINK_DEDUP_SQL = "SELECT DISTINCT link_id, bridge, vehicle_id, config_id, source FROM vehicle_links"
