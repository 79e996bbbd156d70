"""Split JSON array members too large for one task, from pieces of their bytes.

Three passes, each spread over all pieces: sum up what every piece does to the parser's
state, cut each piece at its element borders once its start is known, and read the
elements. Only the short summaries of one member ever meet in one task. The result does
not depend on where the pieces were cut, and is what
:func:`tablefeed.operators.elements.parse_members` returns for the whole text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions import jsonpieces as jp
from tablefeed.functions import jsontext
from tablefeed.operators.elements import ELEMENT_TEXT, PARSED_FIELDS
from tablefeed.session import new_work_dir, ship_package

MEMBER_KEY = ["archive_path", "member_idx"]
SUMMARY = "archive_path string, member_idx long, piece long, sums array<long>"
START = "archive_path string, member_idx long, piece long, state int, depth long"
SEGMENT = "archive_path string, member_idx long, piece long, nth long, left string, data binary, right string"
# Segments, or bytes of segments, per output batch.
SEGMENTS_PER_BATCH = 8192
BYTES_PER_BATCH = 32 << 20


def parse_pieces(pieces: DataFrame, element_text: str = "rejects") -> DataFrame:
    """Member rows and element rows for members given as numbered byte pieces.

    ``pieces`` has ``archive_path``, ``member_idx``, ``piece`` (from 0) and ``data``; its other columns are equal in
    all pieces of a member and are copied to each output row. An element may span any number of pieces, but must fit
    in one cell itself. A member that is not one JSON array has no element rows.
    """
    if element_text not in ELEMENT_TEXT:
        raise ValueError(f"element_text must be one of {ELEMENT_TEXT}")
    spark = pieces.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "pieces")
    about = [c for c in pieces.columns if c not in ("piece", "data")]
    pieces = _written(spark, pieces, f"{folder}/pieces")
    members = pieces.where("piece = 0").select(*about)
    pieces = pieces.select(*MEMBER_KEY, "piece", "data")

    # Small tables are written, so that Spark knows their size and need not shuffle the pieces to join them.
    states = _written(spark, pieces.mapInArrow(_sum_up, SUMMARY).groupBy(*MEMBER_KEY).applyInPandas(_chain, START), f"{folder}/states")
    cut = _written(spark, pieces.join(states, [*MEMBER_KEY, "piece"]).mapInArrow(_cut, SEGMENT), f"{folder}/segments")
    offsets = _written(spark, _offsets(cut), f"{folder}/offsets")
    parsed = _written(spark, _whole(cut, offsets).mapInArrow(_reader(element_text), _READ), f"{folder}/elements")

    checks = _written(spark, _member_checks(parsed), f"{folder}/checks")
    arrays = checks.where(~F.coalesce(F.col("reason").isin(jsontext.NOT_JSON, jsontext.NOT_ARRAY), F.lit(False)))
    names = [f.name for f in PARSED_FIELDS]
    blank = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in PARSED_FIELDS}
    member_fields = ("reason", "elements", "objects", "first_keys")
    element_rows = parsed.where(F.col("segment") == jp.VALUE).drop("reason").join(arrays.select(*MEMBER_KEY), MEMBER_KEY)
    element_rows = element_rows.select(*MEMBER_KEY, *[blank[n] if n in member_fields else n for n in names])
    member_rows = checks.select(*MEMBER_KEY, *[n if n in member_fields else blank[n] for n in names])
    return members.join(element_rows.unionByName(member_rows), MEMBER_KEY).select(*about, *names)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _sum_up(batches):
    for batch in batches:
        sums = [[n for pair in jp.summary(data.as_py()) for n in pair] for data in batch.column("data")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.list_(pa.int64()))], names=["archive_path", "member_idx", "piece", "sums"])


def _chain(sums):
    sums = sums.sort_values("piece")
    found = jp.starts([list(zip(s[::2], s[1::2])) for s in sums["sums"]])
    return sums[[*MEMBER_KEY, "piece"]].assign(state=[int(s) for s, _ in found], depth=[int(d) for _, d in found])


def _cut(batches):
    names = ["archive_path", "member_idx", "piece", "nth", "left", "data", "right"]
    for batch in batches:
        for p in batch.to_pylist():
            cuts = jp.segments(p["data"], p["state"], p["depth"])
            for at in range(0, len(cuts), SEGMENTS_PER_BATCH):
                rows = [(p["archive_path"], p["member_idx"], p["piece"], at + n, *cut) for n, cut in enumerate(cuts[at : at + SEGMENTS_PER_BATCH])]
                types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _offsets(cut: DataFrame) -> DataFrame:
    """How many borders come before each piece."""
    before = Window.partitionBy(*MEMBER_KEY).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    borders = cut.groupBy(*MEMBER_KEY, "piece").agg(F.max("nth").alias("borders"))
    return borders.select(*MEMBER_KEY, "piece", F.coalesce(F.sum("borders").over(before), F.lit(0)).alias("offset"))


def _whole(cut: DataFrame, offsets: DataFrame) -> DataFrame:
    """Number the segments of each member and join those that were cut between pieces."""
    numbered = cut.join(offsets, [*MEMBER_KEY, "piece"]).withColumn("number", F.col("offset") + F.col("nth"))
    inner = F.col("left").isNotNull() & F.col("right").isNotNull()
    parts = F.array_sort(F.collect_list(F.struct("piece", "data")))
    joined = numbered.where(~inner).groupBy(*MEMBER_KEY, "number").agg(
        F.max("left").alias("left"), F.transform(parts, lambda p: p["data"]).alias("parts"), F.max("right").alias("right")
    )
    whole = numbered.where(inner).select(*MEMBER_KEY, "number", "left", F.array("data").alias("parts"), "right")
    return whole.unionByName(joined)


_READ = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("member_idx", T.LongType()),
    T.StructField("segment", T.StringType()),
    T.StructField("border", T.StringType()),
    *[f for f in PARSED_FIELDS if f.name not in ("elements", "objects")],
])


def _reader(element_text: str):
    """Reads whole segments: kind, keys and values of elements, and the first element's check."""

    def read(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(_READ)
        rows, size = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                text = jsontext.decode_utf8(b"".join(r["parts"]))
                segment, start, end = jp.segment_kind(r["left"], text, r["right"])
                row = {n: r[n] for n in MEMBER_KEY} | {"segment": segment}
                if segment in (jp.OPENING, jp.CLOSING):
                    row["border"] = r["right"] or r["left"]
                if segment == jp.VALUE:
                    row |= {"pos": r["number"] - 1, "kind": jsontext.kind_of(text, start)}
                    if row["kind"] == "object":
                        row["keys"], row["vals"] = jsontext.object_items(text, start)
                    if element_text == "all" or (element_text == "rejects" and row["kind"] != "object"):
                        row["element"] = text[start:end]
                    if row["pos"] == 0:
                        row["reason"], keys = jsontext.first_element_check(text, start)
                        row["first_keys"] = keys or None
                rows.append(row)
                size += len(text or "")
                if len(rows) >= SEGMENTS_PER_BATCH or size >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return read


def _member_checks(parsed: DataFrame) -> DataFrame:
    """Each member's reason and counts, from the kinds of its segments."""

    def count(kind: str):
        return F.count_if(F.col("segment") == kind)

    found = parsed.groupBy(*MEMBER_KEY).agg(
        count(jp.BROKEN).alias("broken"), count(jp.VALUE).alias("values"), count(jp.PAIR).alias("pairs"),
        F.max(F.when(F.col("segment") == jp.OPENING, F.col("border"))).alias("opening"),
        F.max(F.when(F.col("segment") == jp.CLOSING, F.col("border"))).alias("closing"),
        F.count_if(F.col("kind") == "object").alias("objects"),
        F.max("reason").alias("first_reason"), F.max("first_keys").alias("first_keys"),
    )
    array = (F.col("opening") == "[") & (F.col("closing") == "]") & (F.col("pairs") == 0)
    other = ((F.col("opening") == "{") & (F.col("closing") == "}") & (F.col("values") == 0)) | (F.col("opening").isNull() & (F.col("pairs") == 0))
    is_array = (F.col("broken") == 0) & F.coalesce(array, F.lit(False))
    reason = (
        F.when(is_array & (F.col("values") == 0), jsontext.EMPTY_ARRAY).when(is_array, F.col("first_reason"))
        .when((F.col("broken") == 0) & F.coalesce(other, F.lit(False)), jsontext.NOT_ARRAY).otherwise(jsontext.NOT_JSON)
    )
    return found.select(
        *MEMBER_KEY, reason.alias("reason"),
        F.when(is_array, F.col("values")).otherwise(0).cast("int").alias("elements"),
        F.when(is_array, F.col("objects")).otherwise(0).cast("int").alias("objects"),
        F.when(is_array, F.col("first_keys")).alias("first_keys"),
    )
