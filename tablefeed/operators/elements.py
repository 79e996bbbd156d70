"""Split JSON array members into elements, on executors.

``parse_members`` is the one Python step of a load. Each loadable member
becomes one *member row* (``pos`` NULL) holding its check result, and one
*element row* per top-level element of a JSON array. Object elements carry
their keys as delivered and each value's text, so later steps match columns
by name in the JVM without parsing JSON again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions import jsontext
from tablefeed.session import ship_package

STR_ARRAY = T.ArrayType(T.StringType())

PARSED_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("keys", STR_ARRAY),
    T.StructField("vals", STR_ARRAY),
    T.StructField("reason", T.StringType()),
    T.StructField("elements", T.IntegerType()),
    T.StructField("objects", T.IntegerType()),
    T.StructField("first_keys", STR_ARRAY),
]

# Element rows per output batch, and element text per batch before an early flush.
ELEMENTS_PER_BATCH = 8192
TEXT_PER_BATCH = 32 << 20

# Which element texts to keep: every element, only non-objects, or none.
ELEMENT_TEXT = ("all", "rejects", "none")


def parse_members(members: DataFrame, element_text: str = "rejects") -> DataFrame:
    """Member rows and element rows for every member in ``members``.

    ``members`` must have a ``content`` string column; all other columns are
    copied to each output row. Member rows have ``pos`` NULL and carry
    ``reason`` (NULL when the member loads), ``elements``, ``objects`` and the
    first object's keys. Element rows carry ``pos``, ``kind`` and, for objects,
    ``keys`` and ``vals``; ``element`` holds the delivered text as
    ``element_text`` asks.
    """
    if element_text not in ELEMENT_TEXT:
        raise ValueError(f"element_text must be one of {ELEMENT_TEXT}")
    ship_package(members.sparkSession)
    passed = [f for f in members.schema.fields if f.name != "content"]
    out_schema = T.StructType(passed + PARSED_FIELDS)
    pass_names = [f.name for f in passed]
    keep_all = element_text == "all"
    keep_rejects = element_text in ("all", "rejects")

    def split(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        new_names = [f.name for f in PARSED_FIELDS]
        for batch in batches:
            index = batch.schema.get_field_index
            passed_cols = [batch.column(index(n)) for n in pass_names]
            contents = (text.as_py() for text in batch.column(index("content")))  # one at a time, since a batch may be large
            take: list[int] = []
            cols = {n: [] for n in new_names}
            text_size = 0

            def flush():
                picked = pa.array(take, type=pa.int64())
                arrays = [c.take(picked) for c in passed_cols]
                arrays += [pa.array(cols[n], type=arrow_schema.field(n).type) for n in new_names]
                return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

            def add(row, **values):
                take.append(row)
                for n in new_names:
                    cols[n].append(values.get(n))

            for row, text in enumerate(contents):
                reason, spans, first_keys = jsontext.classify(text)
                objects = 0
                for pos, (start, end) in enumerate(spans):
                    kind = jsontext.kind_of(text, start)
                    keys = vals = None
                    if kind == "object":
                        objects += 1
                        keys, vals = jsontext.object_items(text, start)
                    keep = keep_all or (keep_rejects and kind != "object")
                    element = text[start:end] if keep else None
                    if element is not None:
                        text_size += len(element)
                    add(row, pos=pos, kind=kind, element=element, keys=keys, vals=vals)
                    if len(take) >= ELEMENTS_PER_BATCH or text_size >= TEXT_PER_BATCH:
                        yield flush()
                        take.clear()
                        for n in new_names:
                            cols[n].clear()
                        text_size = 0
                add(row, reason=reason, elements=len(spans), objects=objects, first_keys=first_keys or None)
            if take:
                yield flush()

    return members.mapInArrow(split, out_schema)


def member_rows(parsed: DataFrame) -> DataFrame:
    """The check result of every member: reason, status, element counts, first keys."""
    status = (
        F.when(F.col("reason").isNull(), F.lit("loaded"))
        .when(F.col("reason").isin(*jsontext.SKIP_REASONS), F.lit("skipped"))
        .otherwise(F.lit("bad"))
    )
    return parsed.where(F.col("pos").isNull()).drop("pos", "kind", "element", "keys", "vals").withColumn("status", status)


def element_rows(parsed: DataFrame) -> DataFrame:
    """The top-level elements of every member that is one JSON array."""
    return parsed.where(F.col("pos").isNotNull()).drop("reason", "elements", "objects", "first_keys")


def read_json_array(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split loadable members into elements with their delivered text.

    Returns ``(elements, not_arrays)``: ``elements`` has one row per
    top-level element ``(archive_path, member_idx, pos, element, kind)`` and
    ``not_arrays`` lists the members that are not one JSON array, with reason.
    """
    parsed = parse_members(members, element_text="all")
    elements = element_rows(parsed).select("archive_path", "member_idx", "pos", "element", "kind")
    not_arrays = member_rows(parsed).where(F.col("reason").isin(jsontext.NOT_JSON, jsontext.NOT_ARRAY))
    return elements, not_arrays


CHECK_FIELDS = [
    T.StructField("reason", T.StringType()),
    T.StructField("elements", T.IntegerType()),
    T.StructField("objects", T.IntegerType()),
]


def check_members(members: DataFrame) -> DataFrame:
    """Each member's check only: reason, top-level elements and object elements.

    Lighter than :func:`parse_members` when element rows are not needed; works
    on streaming DataFrames too.
    """
    ship_package(members.sparkSession)
    passed = [f for f in members.schema.fields if f.name != "content"]
    out_schema = T.StructType(passed + CHECK_FIELDS)
    pass_names = [f.name for f in passed]

    def check(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            index = batch.schema.get_field_index
            reasons, counts, objects = [], [], []
            for text in (t.as_py() for t in batch.column(index("content"))):
                reason, spans, _ = jsontext.classify(text)
                reasons.append(reason)
                counts.append(len(spans))
                objects.append(sum(1 for start, _ in spans if text[start] == "{"))
            arrays = [batch.column(index(n)) for n in pass_names]
            arrays += [pa.array(reasons, pa.string()), pa.array(counts, pa.int32()), pa.array(objects, pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return members.mapInArrow(check, out_schema)
