"""Staging tables written with real column types.

Hundreds of small tables share a few sequences of column types. Tables with the same sequence are written in one job,
each into a folder of its own, so the number of jobs follows the number of sequences and not that of tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.operators import routing as rt
from tablefeed.plans import tables as tb
from tablefeed.plans.load import FeedLoad
from tablefeed.plans.profile import column_digits
from tablefeed.session import broadcast_if_small

TABLE_KEY = rt.TABLE_KEY


def spark_type(inferred: Column, whole_digits: Column, fraction_digits: Column) -> Column:
    """The Spark type that holds a column's values exactly; text for numbers with more digits than a decimal has."""
    digits = whole_digits + fraction_digits
    decimal = F.when(digits <= 38, F.format_string("decimal(%d,%d)", digits, fraction_digits)).otherwise("string")
    return F.when(inferred == "decimal", decimal).when(inferred == "timestamp", "timestamp_ntz").otherwise(inferred)


class TypedTables:
    """Typed tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, load: FeedLoad, types: DataFrame | None = None) -> DataFrame:
        """Write all staging tables of ``load`` and return, per column, its type and how many values were converted and quarantined.

        ``types`` gives ``type`` for each table and column, such as those of an earlier release; without it types are inferred
        from all values, so that all convert. A value that does not convert is NULL in the typed table and kept in
        the quarantine table. Timestamps have no time zone, so results do not depend on the session's.
        """
        if types is None:
            known = column_digits(load)
            types = known.select(*TABLE_KEY, "column_name", spark_type(*(F.col(c) for c in ("inferred_type", "whole_digits", "fraction_digits"))).alias("type"))
        typed = load.schema.join(types, [*TABLE_KEY, "column_name"], "left").withColumn("type", F.coalesce("type", F.lit("string")))
        columns = F.array_sort(F.collect_list(F.struct("position", "column_name", "type")))
        listed = typed.groupBy(*TABLE_KEY).agg(columns.alias("columns")).withColumn("kind", F.md5(F.array_join("columns.type", ";")))
        listed.write.parquet(f"{self.path}/columns")
        listed = self.spark.read.parquet(f"{self.path}/columns")
        rows = load.rows.join(broadcast_if_small(listed.select(*TABLE_KEY, "kind")), TABLE_KEY)
        rows.hint("rebalance", "kind").write.partitionBy("kind").parquet(f"{self.path}/rows")
        kinds = {r.kind: r.types for r in listed.select("kind", F.col("columns.type").alias("types")).distinct().collect()}
        staged = self.spark.read.schema("landing_dir string, table_name string, row array<string>, kind string").parquet(f"{self.path}/rows")

        def convert(kind: str) -> DataFrame:
            own = staged.where(F.col("kind") == kind)
            place = [tb.folder_value(F.col("table_name")).alias("table_name"), "landing_dir"]
            values = [F.col("row")[i].try_cast(t).alias(f"c{i}") for i, t in enumerate(kinds[kind])]
            own.select(*values, *place).hint("rebalance", "table_name", "landing_dir").write.partitionBy("table_name", "landing_dir").parquet(f"{self.path}/tables/{kind}")
            lost = [F.when(F.col("row")[i].isNotNull() & F.col("row")[i].try_cast(t).isNull(), F.lit(i)) for i, t in enumerate(kinds[kind])]
            return own.select(*TABLE_KEY, F.posexplode("row").alias("position", "value"), F.array_compact(F.array(*lost)).alias("lost"))

        with ThreadPoolExecutor(max_workers=4) as pool:
            cells = list(pool.map(convert, sorted(kinds)))
        if not cells:
            return self.spark.createDataFrame([], "landing_dir string, table_name string, column_name string, type string, values long, converted long, quarantined long")
        every = cells[0]
        for more in cells[1:]:
            every = every.unionByName(more)
        every = every.where(F.col("value").isNotNull()).withColumn("lost", F.array_contains("lost", F.col("position")))
        names = listed.select(*TABLE_KEY, F.inline("columns"))
        every.where("lost").join(names, [*TABLE_KEY, "position"]).select(*TABLE_KEY, "column_name", "type", "value").write.parquet(f"{self.path}/quarantine")
        counts = every.groupBy(*TABLE_KEY, "position").agg(F.count("*").alias("values"), F.count_if("lost").alias("quarantined"))
        numbers = [F.coalesce(c, F.lit(0)).cast("long") for c in ("values", "quarantined")]
        return names.join(counts, [*TABLE_KEY, "position"], "left").select(
            *TABLE_KEY, "column_name", "type", numbers[0].alias("values"), (numbers[0] - numbers[1]).alias("converted"), numbers[1].alias("quarantined")
        )

    def read(self, landing_dir: str, table_name: str) -> DataFrame:
        """One table with its own column names and types."""
        own = (F.col("landing_dir") == landing_dir) & (F.col("table_name") == table_name)
        found = self.spark.read.parquet(f"{self.path}/columns").where(own).first()
        if found is None:
            raise ValueError(f"{landing_dir} loaded no table {table_name!r}")
        schema = ", ".join(f"c{i} {c.type}" for i, c in enumerate(found["columns"]))
        written = self.spark.read.schema(f"{schema}, table_name string, landing_dir string").parquet(f"{self.path}/tables/{found.kind}")
        return tb.named(written).where(own).select(*(F.col(f"c{i}").alias(c.column_name) for i, c in enumerate(found["columns"])))
