"""Landing directories of zipped JSON deliveries.

A landing area holds one folder per dataset and one release folder per
delivery date below it (``<root>/<area>/<dataset>/<yyyymmdd>/``). Release
folders are listed by executor tasks, archives are picked by name, and each
selected archive is opened and unpacked by an executor task. The driver only
sees folder names.

Archives are read through ``pyarrow.fs`` rather than Spark's ``binaryFile``
source: that source skips names starting with ``_`` even when they are given
explicitly, and holds a whole archive in one cell (at most 2 GiB). Opening the
archive on the executor streams one member at a time instead.
"""

from __future__ import annotations

import datetime as dt
import lzma
import os
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions.jsontext import decode_utf8
from tablefeed.session import broadcast_if_small, ship_package

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("landing_dir", T.StringType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

# Members as unpacked from archives, and as held in a members table.
MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("landing_dir", T.StringType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("member_idx", T.LongType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("content", T.StringType()),
    ]
)

# Members per Arrow batch, and text per batch before it is flushed early.
MEMBERS_PER_BATCH = 64
TEXT_PER_BATCH = 64 << 20


def filesystem(root: str):
    """``(pyarrow filesystem, base path)`` for a local path or a URI."""
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root[len("file:"):]
    return fs.LocalFileSystem(), os.path.abspath(root)


def release_dirs(root: str, area: str = "landing") -> list[tuple[str, str]]:
    """``(dataset, landing_dir)`` of every release folder ``<area>/<dataset>/<release>``
    under ``root``, with ``landing_dir`` relative to ``root``. Lists folder names only."""
    from pyarrow import fs

    filesys, base = filesystem(root)
    found = []
    for ds in filesys.get_file_info(fs.FileSelector(f"{base}/{area}", allow_not_found=True)):
        if ds.type != fs.FileType.Directory:
            continue
        for rel in filesys.get_file_info(fs.FileSelector(ds.path)):
            if rel.type == fs.FileType.Directory:
                found.append((ds.base_name, f"{area}/{ds.base_name}/{rel.base_name}"))
    return sorted(found)


def _naive_utc(mtime) -> dt.datetime | None:
    if mtime is None:
        return None
    if mtime.tzinfo is not None:
        mtime = mtime.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return mtime


def list_landing(spark: SparkSession, root: str, landing_dirs: list[str]) -> DataFrame:
    """One row per file directly inside each landing directory (no recursion).

    Listing runs in executor tasks, one directory per task slot, so thousands
    of release folders list in parallel.
    """

    def list_batches(batches):
        from pyarrow import fs

        filesys, base = filesystem(root)
        for batch in batches:
            rows = {f.name: [] for f in LISTING_SCHEMA.fields}
            for landing_dir in batch.column(0).to_pylist():
                infos = filesys.get_file_info(fs.FileSelector(f"{base}/{landing_dir}", allow_not_found=True))
                for info in infos:
                    if info.type != fs.FileType.File:
                        continue
                    rows["landing_dir"].append(landing_dir)
                    rows["archive_path"].append(f"{landing_dir}/{info.base_name}")
                    rows["file_name"].append(info.base_name)
                    rows["size_bytes"].append(info.size)
                    rows["modified_at"].append(_naive_utc(info.mtime))
            yield pa.RecordBatch.from_pydict(rows, schema=_arrow_schema(LISTING_SCHEMA))

    ship_package(spark)
    dirs = spark.createDataFrame([(d,) for d in landing_dirs], "landing_dir string")
    parts = max(1, min(len(landing_dirs), spark.sparkContext.defaultParallelism))
    return dirs.repartition(parts).mapInArrow(list_batches, LISTING_SCHEMA)


def is_selected_archive(file_name: Column, contains: str = "current", suffix: str = ".zip") -> Column:
    """Archives a refresh takes: a top-level file whose name holds ``contains`` in
    any case and ends in ``suffix`` exactly (so ``.ZIP`` and ``.zip.md5`` do not)."""
    return (
        ~file_name.contains("/")
        & F.lower(file_name).contains(contains.lower())
        & file_name.endswith(suffix)
    )


def select_archives(files: DataFrame, contains: str = "current", suffix: str = ".zip") -> DataFrame:
    """The files of a listing (or of an archive table) that a refresh unpacks."""
    return files.where(is_selected_archive(F.col("file_name"), contains, suffix))


def is_loadable(member_name: Column, is_dir: Column) -> Column:
    """Members that are loaded: names ending in ``.json`` in any case, not folders."""
    return F.lower(member_name).endswith(".json") & ~F.coalesce(is_dir, F.lit(False))


ENTRY_FIELDS = [f for f in MEMBER_SCHEMA.fields if f.name != "content"]
ENTRY_SCHEMA = T.StructType([*ENTRY_FIELDS, T.StructField("unpacked_bytes", T.LongType())])
# One piece of a large member: its place among the member's pieces and its bytes.
PIECE_SCHEMA = T.StructType([*ENTRY_FIELDS, T.StructField("piece", T.LongType()), T.StructField("data", T.BinaryType())])

# Members over this size are read in pieces; a piece is small enough for many to be in memory.
LARGE_MEMBER_BYTES = 256 << 20
PIECE_BYTES = 4 << 20


def list_entries(spark: SparkSession, root: str, archives: DataFrame) -> DataFrame:
    """One row per entry of each archive, in archive order, without reading any
    entry: only each archive's central directory is read. ``member_idx`` is the
    entry's position in that directory."""

    def entries(batches):
        filesys, base = filesystem(root)
        out = _Rows(ENTRY_SCHEMA)
        for batch in batches:
            for landing_dir, archive_path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with filesys.open_input_file(f"{base}/{archive_path}") as raw, zipfile.ZipFile(raw) as archive:
                    for idx, info in enumerate(archive.infolist()):
                        out.add(landing_dir=landing_dir, archive_path=archive_path, member_idx=idx,
                                member_name=info.filename, modified_at=dt.datetime(*info.date_time),
                                is_dir=info.is_dir(), unpacked_bytes=info.file_size)
                        if out.size >= 4096:
                            yield out.flush()
        if out.size:
            yield out.flush()

    ship_package(spark)
    picked = archives.select("landing_dir", "archive_path")
    parts = max(1, spark.sparkContext.defaultParallelism)
    return picked.repartition(parts, "archive_path").mapInArrow(entries, ENTRY_SCHEMA)


def read_entries(spark: SparkSession, root: str, entries: DataFrame) -> DataFrame:
    """Add ``content`` to archive entries: loadable entries are read and decoded
    as UTF-8 (NULL when undecodable); others keep NULL and are never opened.

    Entries are spread over tasks by (archive, position), so the members of one
    large archive are read by many tasks in parallel; each task opens an
    archive once for all of its entries in a batch.
    """

    def read(batches):
        filesys, base = filesystem(root)
        out = _Rows(MEMBER_SCHEMA)
        for batch in batches:
            rows = batch.to_pylist()
            by_archive: dict[str, list[dict]] = {}
            for r in rows:
                by_archive.setdefault(r["archive_path"], []).append(r)
            for archive_path, wanted in by_archive.items():
                loadable = [r for r in wanted if not r["is_dir"] and r["member_name"].lower().endswith(".json")]
                infos = []
                if loadable:
                    with filesys.open_input_file(f"{base}/{archive_path}") as raw, zipfile.ZipFile(raw) as archive:
                        infos = archive.infolist()
                        for r in loadable:
                            out.add(**r, content=decode_utf8(_entry_bytes(archive, infos[r["member_idx"]])))
                            if out.size >= MEMBERS_PER_BATCH or out.text >= TEXT_PER_BATCH:
                                yield out.flush()
                read_already = {r["member_idx"] for r in loadable}
                for r in wanted:
                    if r["member_idx"] not in read_already:
                        out.add(**r)
            if out.size:
                yield out.flush()

    ship_package(spark)
    parts = max(1, spark.sparkContext.defaultParallelism * 2)
    spread = entries.select(*[f.name for f in ENTRY_FIELDS]).repartition(parts, "archive_path", "member_idx")
    return spread.mapInArrow(read, MEMBER_SCHEMA)


def is_large(limit: int = LARGE_MEMBER_BYTES) -> Column:
    """Loadable archive entries that :func:`read_pieces` should read, as their text is too large for one cell."""
    return is_loadable(F.col("member_name"), F.col("is_dir")) & (F.col("unpacked_bytes") > limit)


def read_pieces(spark: SparkSession, root: str, entries: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Unpack archive entries into numbered pieces of ``piece_bytes`` bytes.

    A task holds one piece at a time, however large the entry is. An entry that turns out to be damaged or
    encrypted ends with a byte that no UTF-8 text holds, so that it is found bad like any undecodable text.
    """

    def read(batches):
        filesys, base = filesystem(root)
        for batch in batches:
            for entry in batch.to_pylist():
                with filesys.open_input_file(f"{base}/{entry['archive_path']}") as raw, zipfile.ZipFile(raw) as archive:
                    for piece, data in enumerate(_entry_pieces(archive, archive.infolist()[entry["member_idx"]], piece_bytes)):
                        yield pa.RecordBatch.from_pylist([{**entry, "piece": piece, "data": data}], schema=_arrow_schema(PIECE_SCHEMA))

    ship_package(spark)
    parts = max(1, spark.sparkContext.defaultParallelism * 2)
    spread = entries.select(*[f.name for f in ENTRY_FIELDS]).repartition(parts, "archive_path", "member_idx")
    return spread.mapInArrow(read, PIECE_SCHEMA)


# What an entry raises that cannot be unpacked, whoever reads it and however often.
DAMAGED = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, NotImplementedError, EOFError)


def _entry_pieces(archive: zipfile.ZipFile, info: zipfile.ZipInfo, piece_bytes: int):
    if info.flag_bits & 1:
        yield b"\xff"
        return
    try:
        with archive.open(info) as entry:
            yield entry.read(piece_bytes)
            while data := entry.read(piece_bytes):
                yield data
    except DAMAGED:
        yield b"\xff"


def _entry_bytes(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bytes | None:
    """The bytes of an entry; None when it is damaged, encrypted or compressed in an
    unknown way. Errors of the storage are raised, so that the task is tried again."""
    if info.flag_bits & 1:
        return None
    try:
        return archive.read(info)
    except DAMAGED:
        return None


def expand_archives(spark: SparkSession, root: str, archives: DataFrame) -> DataFrame:
    """Unpack archives on executors: one row per entry, in archive order.

    ``archives`` needs ``landing_dir`` and ``archive_path`` (relative to
    ``root``). The entry list is read first (central directories only); then
    the loadable entries are read by tasks spread over (archive, position).
    ``content`` is NULL for folders, other files and undecodable text.
    """
    return read_entries(spark, root, list_entries(spark, root, archives))


def members_from_table(members: DataFrame, archives: DataFrame | None = None) -> DataFrame:
    """Members held in a table ``(archive_path, member_idx, member_name,
    modified_at, content)``, given their landing directory from an archive
    listing ``(archive_path, landing_dir)``. Without a listing all members are
    taken, and the release folder ``<area>/<dataset>/<release>`` of their archive
    is the landing directory. Folder entries have NULL content and a name ending in ``/``."""
    if archives is None:
        placed = members.withColumn("landing_dir", F.regexp_extract("archive_path", "^([^/]*(?:/[^/]*){0,2})/", 1))
    else:
        placed = members.join(broadcast_if_small(archives.select("archive_path", "landing_dir")), "archive_path")
    return placed.select(
        "landing_dir",
        "archive_path",
        "member_idx",
        "member_name",
        "modified_at",
        (F.col("member_name").endswith("/") & F.col("content").isNull()).alias("is_dir"),
        "content",
    )


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


class _Rows:
    """Column buffers for building Arrow record batches row by row."""

    def __init__(self, schema: T.StructType):
        self.schema = _arrow_schema(schema)
        self.names = [f.name for f in schema.fields]
        self._reset()

    def _reset(self):
        self.cols = {n: [] for n in self.names}
        self.size = 0
        self.text = 0

    def add(self, **values):
        for n in self.names:
            self.cols[n].append(values.get(n))
        content = values.get("content")
        self.text += len(content) if content else 0
        self.size += 1

    def flush(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(self.cols, schema=self.schema)
        self._reset()
        return batch
