"""Named tables in the Spark catalog, replaced without readers seeing a gap.

A table is a catalog view over an immutable folder of Parquet files (a
*generation*). Replacing a table writes a new generation first and then
swaps the view with one ``CREATE OR REPLACE VIEW``, so a failed write leaves
the old table readable and a reader sees either the old rows or the new ones.
Old generations are never deleted: snapshots and other readers may use them.

Two layouts share this scheme:

* *plain* tables: one Parquet folder with the table's own columns;
* *feed* tables: one partition ``table_name=<T>`` of a zone folder holding
  many tables as ``row array<string>`` plus one header row with the column
  names. A whole zone is written, copied or promoted in one Spark job, however
  many tables it holds; each table's view names its columns.
"""

from __future__ import annotations

import re
import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KIND = "tablefeed.kind"
DATA = "tablefeed.data"
PART = "tablefeed.part"
FROM_DIR = "tablefeed.from_dir"
NAME = "tablefeed.name"
COMPLETE = "tablefeed.complete"

# Folder value of the table without a name, which a file called ".json" feeds: an empty value would be read as
# NULL, and no other table's name holds a dot.
NAMELESS = "."


@dataclass(frozen=True)
class TableInfo:
    name: str
    data: str
    part: str | None
    from_dir: str
    columns: list[str]

    @property
    def is_feed(self) -> bool:
        return self.part is not None


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(db: str, table: str) -> str:
    return f"{quote(db)}.{quote(table)}"


def view_name(table: str) -> str:
    """The catalog's name for a feed table: its own, unless it has characters that the catalog refuses."""
    if re.fullmatch(r"\w+", table, re.ASCII):
        return table
    return f"{re.sub(r'[^A-Za-z0-9]', '_', table)}_{zlib.crc32(table.encode()):08x}"


def folder_value(table_name: Column) -> Column:
    """A table's name as it is written into folder names."""
    return F.when(table_name == "", NAMELESS).otherwise(table_name)


def named(written: DataFrame) -> DataFrame:
    """``written`` with the names of its tables as :func:`folder_value` found them."""
    return written.withColumn("table_name", F.when(F.col("table_name") == NAMELESS, "").otherwise(F.col("table_name")))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, db: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)} LOCATION {_literal(location)}")


def database_exists(spark: SparkSession, db: str) -> bool:
    return spark.catalog.databaseExists(db)


def database_location(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(db).locationUri


MARKER = "tablefeed_complete"


def mark_complete(spark: SparkSession, db: str) -> None:
    """Record that every table of ``db`` is written (a marker view)."""
    props = _properties(**{KIND: "marker", COMPLETE: "true"})
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(db, MARKER)} TBLPROPERTIES ({props}) AS SELECT 1 AS done")


def is_complete(spark: SparkSession, db: str) -> bool:
    return spark.catalog.databaseExists(db) and spark.catalog.tableExists(qualified(db, MARKER))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_info(spark: SparkSession, name: str) -> TableInfo | None:
    """Where a managed table's rows live, or None for a missing or foreign table."""
    if not spark.catalog.tableExists(name):
        return None
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if props.get(KIND) != "table":
        return None
    columns = [f.name for f in spark.table(name).schema.fields]
    return TableInfo(props.get(NAME, name), props[DATA], props.get(PART), props.get(FROM_DIR, ""), columns)


def managed_tables(spark: SparkSession, db: str) -> list[TableInfo]:
    """The tables of ``db`` this module manages; views a user defined are left out."""
    if not spark.catalog.databaseExists(db):
        return []
    found = []
    for t in spark.catalog.listTables(db):
        if t.isTemporary:
            continue
        info = table_info(spark, qualified(db, t.name))
        if info is not None:
            found.append(info)
    return sorted(found, key=lambda i: i.name)


def _properties(**props: str) -> str:
    return ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in props.items())


def register_plain(spark: SparkSession, db: str, table: str, data: str, from_dir: str = "") -> None:
    """Name the rows of ``data``, one folder or several separated by line breaks, each of which may be a pattern."""
    props = _properties(**{KIND: "table", DATA: data, NAME: table, FROM_DIR: from_dir})
    rows = " UNION ALL ".join(f"SELECT * FROM parquet.{quote(folder)}" for folder in data.split("\n"))
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(db, table)} TBLPROPERTIES ({props}) AS {rows}")


def register_zone_folder(spark: SparkSession, db: str, data: str) -> str:
    """Register a zone folder once as an external table partitioned by
    ``table_name`` (schema given, so no file is read); returns its name.
    Feed tables are views over it."""
    import hashlib

    name = "zone_" + hashlib.sha1(data.encode("utf-8")).hexdigest()[:16]
    full = qualified(db, name)
    if not spark.catalog.tableExists(full):
        props = _properties(**{KIND: "zone", DATA: data})
        spark.sql(
            f"CREATE TABLE {full} (from_dir STRING, header BOOLEAN, row ARRAY<STRING>, table_name STRING) "
            f"USING parquet PARTITIONED BY (table_name) LOCATION {_literal(data)} TBLPROPERTIES ({props})"
        )
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    return name


def register_feed(
    spark: SparkSession, db: str, table: str, data: str, columns: list[str], from_dir: str, zone: str | None = None
) -> None:
    """Name one table of a zone folder as a view with string columns."""
    zone = zone or register_zone_folder(spark, db, data)
    props = _properties(**{KIND: "table", DATA: data, PART: table, NAME: table, FROM_DIR: from_dir})
    select = ", ".join(f"row[{i}] AS {quote(c)}" for i, c in enumerate(columns)) or "NULL AS `_`"
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(db, view_name(table))} TBLPROPERTIES ({props}) "
        f"AS SELECT {select} FROM {qualified(db, zone)} WHERE table_name = {_literal(table or NAMELESS)} AND NOT header"
    )


def new_generation(spark: SparkSession, db: str, table: str) -> str:
    return f"{database_location(spark, db).rstrip('/')}/{table.lower()}/g-{uuid.uuid4().hex[:16]}"


def replace_table(spark: SparkSession, df: DataFrame, db: str, table: str, from_dir: str = "") -> str:
    """Replace (or create) ``db.table`` with the rows and schema of ``df``.

    The rows are written to a new folder before the name moves, so a failed
    write leaves the old table as it was. Returns the new folder.
    """
    data = new_generation(spark, db, table)
    df.write.mode("errorifexists").parquet(data)
    register_plain(spark, db, table, data, from_dir)
    return data


def append_rows(spark: SparkSession, df: DataFrame, db: str, table: str) -> None:
    """Insert the rows of ``df`` into an existing plain table by column position.

    They go to a folder of their own that only this table's name is pointed at, so
    other tables that share the earlier rows, such as a published copy, stay as they are.
    """
    name = qualified(db, table)
    info = table_info(spark, name)
    if info is None or info.is_feed:
        raise ValueError(f"{name} is not a plain table of this catalog")
    target = spark.table(name).schema.fields
    if len(df.columns) != len(target):
        raise ValueError(f"{name} has {len(target)} columns, the rows have {len(df.columns)}")
    aligned = df.select([F.col(quote(c)).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target)])
    added = new_generation(spark, db, table)
    aligned.write.mode("errorifexists").parquet(added)
    register_plain(spark, db, table, f"{info.data}\n{added}", info.from_dir)


def copy_table(spark: SparkSession, src: str, db: str, table: str) -> str:
    """Deep-copy table ``src`` to the new table ``db.table``: same columns, every
    row with its multiplicity. Fails, changing nothing, if the target exists."""
    if spark.catalog.tableExists(qualified(db, table)):
        raise ValueError(f"{db}.{table} already exists")
    return replace_table(spark, spark.table(src), db, table)


def publish_table(spark: SparkSession, staged: str, db: str, table: str) -> str:
    """Replace live ``db.table`` with the staged table ``staged``; the staged
    table stays as it is.

    A staged plain table's generation folder is immutable (a later build writes
    a new one), so the live name is pointed at the same folder: publishing the
    largest table costs one catalog update instead of a copy. Other staged
    tables are copied.
    """
    if not spark.catalog.tableExists(staged):
        raise ValueError(f"staged table {staged} does not exist")
    info = table_info(spark, staged)
    if info is not None and not info.is_feed:
        register_plain(spark, db, table, info.data, info.from_dir)
        return info.data
    return replace_table(spark, spark.table(staged), db, table)
