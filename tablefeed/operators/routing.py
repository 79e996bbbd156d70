"""Route members to tables and project their elements onto the table's columns.

A member's table is its file's base name up to the first dot, upper-cased, so
``json/VehicleToEngineConfig.17.json`` feeds ``VEHICLETOENGINECONFIG``. Per
landing directory and table the last loadable member in
``(archive_path, member_idx)`` order wins; the keys of its first object,
upper-cased and in document order, are the table's columns. Every object
element is matched to those columns by key, ignoring case and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.session import broadcast_if_small

MEMBER_KEY = ["archive_path", "member_idx"]
TABLE_KEY = ["landing_dir", "table_name"]


def table_name_of(member_name: Column) -> Column:
    """Table name of a member: base name up to its first dot, upper-cased."""
    base = F.substring_index(member_name, "/", -1)
    return F.upper(F.substring_index(base, ".", 1))


def route_tables(members: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per table with at least one loadable member: the winning member
    (last in ``(archive_path, member_idx)`` order) and how many competed.

    ``members`` are member rows of :func:`tablefeed.operators.elements.member_rows`
    with a ``table_name``; only those with status ``loaded`` compete. The result
    has the table key, the winner's ``archive_path``, ``member_idx``,
    ``member_name``, ``candidates`` and ``columns`` (its first keys upper-cased).
    """
    key = key or TABLE_KEY
    order = F.struct("archive_path", "member_idx")
    winner = F.max_by(F.struct("archive_path", "member_idx", "member_name", "first_keys"), order)
    routed = (
        members.where(F.col("status") == "loaded")
        .groupBy(*key)
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("candidates"))
    )
    return routed.select(
        *key,
        F.col("w.archive_path").alias("archive_path"),
        F.col("w.member_idx").alias("member_idx"),
        F.col("w.member_name").alias("member_name"),
        F.col("candidates"),
        F.col("w.first_keys").alias("source_keys"),
        F.transform("w.first_keys", lambda k: F.upper(k)).alias("columns"),
    )


def first_record_schema(winners: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per column of each routed table: 0-based position, upper-cased
    column name and the key as delivered in the winner's first element."""
    key = key or TABLE_KEY
    return winners.select(*key, F.posexplode("source_keys").alias("position", "source_key")).select(
        *key, F.col("position").cast("int").alias("position"), F.upper("source_key").alias("column_name"), "source_key"
    )


def project_row(columns: Column, keys: Column, vals: Column) -> Column:
    """Values of ``columns`` in order, looked up among ``keys`` ignoring case;
    NULL where no key matches. Keys matching no column are dropped."""
    folded = F.transform(keys, lambda k: F.upper(k))
    return F.transform(columns, lambda c: F.get(vals, (F.array_position(folded, c) - 1).cast("int")))


def match_columns(elements: DataFrame, tables: DataFrame, key: list[str] | None = None, sized: bool = False) -> DataFrame:
    """Project the object elements of each table's members onto its columns.

    ``tables`` maps member ``(archive_path, member_idx)`` to its table key and
    ``columns``; it holds one row per member that feeds a table, so it is small
    (members, not elements) and is broadcast when its size allows (``sized``
    says the caller has already checked it). Output: table key, member key,
    ``pos`` and ``row``, with no de-duplication.
    """
    key = key or TABLE_KEY
    feeds = tables.select(*key, *MEMBER_KEY, "columns")
    objects = elements.where(F.col("kind") == "object").select(*MEMBER_KEY, "pos", "keys", "vals")
    joined = objects.join(feeds if sized else broadcast_if_small(feeds), MEMBER_KEY)
    return joined.select(*key, *MEMBER_KEY, "pos", project_row(F.col("columns"), F.col("keys"), F.col("vals")).alias("row"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed, every column compared and NULLs equal.

    Spark plans this as a partial aggregate before the shuffle, so repeated
    rows collapse inside each task before they are sent over the network.
    """
    return df.distinct()
