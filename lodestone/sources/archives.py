"""Landed region archives as Spark jobs: inspecting them and decoding their tables.

Input is a DataFrame of archive files with ``path`` and ``content`` (binary). An archive
``<NAME>.zip`` holds a dBASE III table ``<NAME>.dbf`` beside members that carry no records.
Python only inflates that member, a block of records at a time; every record becomes one
binary value, and Spark's expressions cut it into typed columns.

dBASE III, little-endian: a 32-byte header (4-7 record count, 8-9 header length, 10-11
record length), 32-byte field descriptors (0-10 name, 11 type, 16 width, 17 decimals) ended
by 0x0D, then records of fixed width: a flag byte ('*' is deleted), then the fields.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BooleanType, DataType, DateType, DoubleType, LongType, StringType

from lodestone import preset
from lodestone.operators.state import archive_name

UNREADABLE = "unreadable_archive"
MISSING_MEMBER = "missing_member"
BAD_TABLE = "bad_table"

DELETED = ord("*")
BLOCK_BYTES = 4 << 20  # of inflated records held at a time

# What opening or reading a damaged, encrypted or oddly compressed archive raises.
READ_ERRORS = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, NotImplementedError, RuntimeError)

FIELD = pa.struct([("name", pa.string()), ("type", pa.string()), ("width", pa.int64()), ("decimals", pa.int64())])
INSPECTED = pa.schema(
    [
        ("path", pa.string()),
        ("name", pa.string()),
        ("member", pa.string()),
        ("member_size", pa.int64()),
        ("error", pa.string()),
        ("table_error", pa.string()),
        ("record_count", pa.int64()),
        ("fields", pa.list_(FIELD)),
        ("live_records", pa.int64()),
        ("deleted_records", pa.int64()),
    ]
)
RECORDS = pa.schema([("path", pa.string()), ("layout", pa.int32()), ("src_row", pa.int64()), ("record", pa.binary())])

# (name, type, width, decimals) of each field of a table, in record order.
Layout = tuple[tuple[str, str, int, int], ...]


def normalize_files(files: DataFrame) -> DataFrame:
    """Accept the binaryFile source's ``modificationTime`` as ``modification_time``."""
    if "modificationTime" in files.columns and "modification_time" not in files.columns:
        files = files.withColumnRenamed("modificationTime", "modification_time")
    return files


def landed_files(spark: SparkSession, *paths: str) -> DataFrame:
    """path and modification_time of files below ``paths`` (globs allowed); contents stay unread."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return normalize_files(found).select("path", "modification_time")


def contents(files: DataFrame, paths: Sequence[str]) -> DataFrame:
    """path and content of ``paths`` alone, from a table of contents or from the files themselves."""
    if not paths:
        return files.sparkSession.createDataFrame([], "path string, content binary")
    if "content" in files.columns:
        return files.where(F.col("path").isin(list(paths))).select("path", "content")
    return files.sparkSession.read.format("binaryFile").load(list(paths)).select("path", "content")


def _member(path: str) -> tuple[str, str]:
    name = path.rsplit("/", 1)[-1]
    name = name[:-4] if name.lower().endswith(".zip") else name
    return name, f"{name}.dbf"


def _header(stream) -> tuple[int, int, int, Layout] | None:
    """(record count, record length, header length, layout) of a table; None if it isn't one."""
    head = stream.read(32)
    if len(head) < 32:
        return None
    count, header_length, record_length = struct.unpack_from("<IHH", head, 4)
    rest = stream.read(max(header_length - 32, 0))
    end = next((at for at in range(0, len(rest), 32) if rest[at] == 0x0D), None)
    if end is None:
        return None
    layout = tuple(
        (rest[at : at + 11].split(b"\0", 1)[0].decode("ascii", "replace").strip(), chr(rest[at + 11]), rest[at + 16], rest[at + 17])
        for at in range(0, end, 32)
    )
    return (count, record_length, header_length, layout) if 1 + sum(f[2] for f in layout) == record_length else None


def _blocks(stream, count: int, length: int) -> Iterator[np.ndarray]:
    """The table's records as byte matrices, some megabytes at a time."""
    while count > 0:
        data = stream.read(min(count, max(1, BLOCK_BYTES // length)) * length)
        block = np.frombuffer(data, np.uint8, len(data) // length * length).reshape(-1, length)
        if not len(block):
            return
        yield block
        count -= len(block)


def _inspect(path: str, content: bytes) -> dict:
    """What an archive holds, from reading its table once to the end."""
    name, member = _member(path)
    found = {"path": path, "name": name, "member": member}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if member not in archive.namelist():
                return found | {"error": MISSING_MEMBER}
            size = archive.getinfo(member).file_size
            with archive.open(member) as stream:
                header, seen, deleted = _header(stream), 0, 0
                if header:
                    for block in _blocks(stream, *header[:2]):
                        seen += len(block)
                        deleted += int((block[:, 0] == DELETED).sum())
                while stream.read(BLOCK_BYTES):  # the checksum is compared at the very end
                    pass
    except READ_ERRORS:
        return found | {"error": UNREADABLE}
    found["member_size"] = size
    if header is None:
        return found | {"table_error": BAD_TABLE}
    count, length, header_length, layout = header
    fields = [dict(zip(("name", "type", "width", "decimals"), f)) for f in layout]
    found |= {"record_count": count, "fields": fields, "live_records": seen - deleted, "deleted_records": deleted}
    rest = size - header_length - count * length  # one byte may mark the end
    return found | {"table_error": None if rest in (0, 1) else BAD_TABLE}


def inspect_archives(files: DataFrame) -> DataFrame:
    """One row per archive: its member and size, errors, the table's fields and record counts.

    ``error`` says why the member can't be had: no readable ZIP, no such member, or a member
    that doesn't unpack intact to its end. ``table_error`` says that it isn't a dBASE III
    table or that its size isn't what its header states.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_pylist([_inspect(path.as_py(), content.as_py())], INSPECTED)

    return files.select("path", "content").mapInArrow(run, from_arrow_schema(INSPECTED))


def extract_zip_member(inspected: DataFrame) -> DataFrame:
    """path, member (name + '.dbf'), member_size and error for every archive."""
    return inspected.select("path", "member", "member_size", "error")


def read_dbf_headers(inspected: DataFrame) -> DataFrame:
    """One row per field descriptor of every archive whose member could be extracted."""
    return inspected.where("error is null").select(
        "path", F.posexplode("fields").alias("position", "f"), "record_count"
    ).select(
        "path",
        "position",
        F.col("f.name").alias("field_name"),
        F.col("f.type").alias("field_type"),
        F.col("f.width").cast("int").alias("width"),
        F.col("f.decimals").cast("int").alias("decimals"),
        "record_count",
    )


def table_layouts(inspected: DataFrame) -> list[Layout]:
    """The different field lists of readable tables, a set that grows with the format's versions."""
    good = inspected.where("error is null and table_error is null")
    return sorted(tuple(tuple(f) for f in r.fields) for r in good.select("fields").distinct().collect())


def _records(files: DataFrame, layouts: Sequence[Layout], intact: bool) -> DataFrame:
    """Live records of readable tables as binary values, with the position of their layout."""
    number = {layout: i for i, layout in enumerate(layouts)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = content.as_py()
                if not intact:  # rows handed on can't be taken back at a damaged block
                    found = _inspect(path, content)
                    if found.get("error") or found.get("table_error"):
                        continue
                with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(_member(path)[1]) as stream:
                    count, length, _, layout = _header(stream)
                    first = 0
                    for block in _blocks(stream, count, length):
                        at = np.flatnonzero(block[:, 0] != DELETED)
                        ends = pa.py_buffer(np.arange(len(at) + 1, dtype=np.int32) * length)
                        records = pa.Array.from_buffers(pa.binary(), len(at), [None, ends, pa.py_buffer(block[at].tobytes())])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([path] * len(at), pa.string()), pa.array([number[layout]] * len(at), pa.int32()),
                             pa.array(at + first, pa.int64()), records],
                            schema=RECORDS,
                        )
                        first += len(block)

    return files.select("path", "content").mapInArrow(run, from_arrow_schema(RECORDS))


def _type(fields: Sequence[tuple[str, str, int, int]]) -> DataType:
    """Type of a field from its descriptors in all layouts; text where they differ."""
    kinds = {"N" if f[1] == "F" else f[1] for f in fields}
    if kinds == {"N"}:
        return DoubleType() if any(f[3] for f in fields) else LongType()
    return {"D": DateType(), "L": BooleanType()}.get(kinds.pop() if len(kinds) == 1 else "", StringType())


def _value(at: int, field: tuple[str, str, int, int], wanted: DataType, charset: str) -> Column:
    """One field, ``at`` bytes into the record, as a value of its type; null where it is blank."""
    text = F.rtrim(F.rtrim(F.decode(F.substring("record", at + 1, field[2]), charset), F.lit("\0")), F.lit(" "))
    if field[1] in "CM" and wanted == StringType():
        return text
    told = F.nullif(F.trim(text), F.lit(""))
    if wanted == LongType():
        return F.coalesce(told.try_cast("bigint"), told.try_cast("decimal(38,8)").try_cast("bigint"))
    if wanted == DateType():
        return F.when(told.rlike("^[0-9]{8}$"), F.try_to_timestamp(told, F.lit("yyyyMMdd")).cast("date"))
    if wanted == BooleanType():
        return F.when(told.rlike("^[TtYy]"), True).when(told.rlike("^[FfNn]"), False)
    return told.try_cast(wanted)


def scan_dbf(
    files: DataFrame, layouts: Sequence[Layout], charset: str = preset.DBF_CHARSET, intact: bool = False
) -> DataFrame:
    """One typed row per live record of every readable archive: path, src_row, then all fields.

    ``layouts`` are those of ``table_layouts``. src_row is a record's position in its table,
    deleted ones counted. Text loses trailing spaces; blank numbers and dates are null;
    logicals map T t Y y and F f N n. A field that a table lacks is null. Known fields come
    in their usual order, others after them. ``intact`` says that the files were inspected and
    are free of errors; otherwise each is read through before its first row.

    One task inflates an archive, as a deflate stream can't be split; the records are then
    dealt out evenly, so a region with a third of all records is decoded by many tasks.
    """
    fields: dict[str, list[tuple[int, int, tuple[str, str, int, int]]]] = {}
    for i, layout in enumerate(layouts):
        at = 1
        for field in layout:
            fields.setdefault(field[0], []).append((i, at, field))
            at += field[2]
    names = [n for n in preset.DBF_FIELDS if n in fields] + [n for n in fields if n not in preset.DBF_FIELDS]
    columns = []
    for name in names:
        wanted = _type([field for _, _, field in fields[name]])
        by_place: dict[tuple, list[int]] = {}
        for i, at, field in fields[name]:
            by_place.setdefault((at, field), []).append(i)
        value = F.lit(None).cast(wanted)
        for (at, field), own in by_place.items():
            value = F.when(F.col("layout").isin(own), _value(at, field, wanted, charset)).otherwise(value)
        columns.append(value.alias(name))
    return _records(files, layouts, intact).hint("rebalance").select("path", "src_row", *columns)


def tag_region(decoded: DataFrame, column: str = "UF") -> DataFrame:
    """Set the region column to the archive's name (file name without '.zip')."""
    return decoded.withColumn(column, archive_name())


def archive_health(
    inspected: DataFrame,
    expected: Sequence[str] = preset.DBF_FIELDS,
    codes: Sequence[str] = preset.REGION_CODES,
) -> DataFrame:
    """Per archive: usable or not, and what its table holds, before any row is loaded."""
    names = F.transform("fields", lambda f: f["name"])
    known = F.array(*[F.lit(c) for c in expected])
    return inspected.select(
        "path",
        "name",
        F.col("name").isin(list(codes)).alias("known_region"),
        "error",
        "live_records",
        "deleted_records",
        F.array_join(F.filter(names, lambda n: ~F.array_contains(known, n)), ",").alias("extra_fields"),
        F.array_join(F.filter(known, lambda n: ~F.array_contains(names, n)), ",").alias("missing_fields"),
    )


def pick_region_archives(members: DataFrame, times: DataFrame) -> DataFrame:
    """Per archive name, the newest error-free archive and how many newer ones failed.

    ``members`` is ``extract_zip_member`` output; ``times`` gives path and modification_time.
    """
    landed = members.join(times.select("path", "modification_time"), "path")
    order = F.struct("modification_time", "path")
    good = F.col("error").isNull()
    by_name = landed.groupBy(archive_name().alias("name")).agg(
        F.max(F.when(good, order)).alias("best"),
        F.collect_list(F.when(~good, F.col("modification_time"))).alias("failed"),
    )
    return by_name.where("best is not null").select(
        "name",
        "best.path",
        "best.modification_time",
        F.size(F.filter("failed", lambda t: t > F.col("best.modification_time"))).cast("long").alias("skipped"),
    )
