"""Clean claims as CSV: one file set per region, header line, no index column.

Spark's CSV defaults would trim spaces and split quoted line breaks, so the writer keeps
white space and quotes with '"', and the reader parses quoted fields across lines. A null
is written as an unquoted empty field and '' as a quoted one (""); on read a quoted empty
field comes back as a marker that is turned into '' again, so both survive the round trip.

Files may order their columns differently; the reader reads each file's header line and
reads every group of files sharing a header with a schema in that order, then unions the
groups by name.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator
from io import TextIOWrapper

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodestone.sources.datasets import balanced, observed_regions, partition_path, union_partitions

_EMPTY_MARK = "\u0001"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": _EMPTY_MARK,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv_partitions(
    df: DataFrame, path: str, column: str = "uf", regions: Iterable[str] | None = None
) -> list[str]:
    """Replace the CSV file sets of the regions in ``df`` (or ``regions``) under ``path``.

    Only those regions' directories are replaced; a listed region without rows is left
    with an empty file set. Returns the regions written.
    """
    if regions is not None:
        regions = sorted(set(regions))
        df = df.where(F.col(column).isin(regions))
    seen = Observation()
    (
        balanced(df.observe(seen, F.collect_set(column).alias("regions")), column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy(column)
        .csv(path)
    )
    present = observed_regions(seen, df, column)
    targets = regions if regions is not None else present
    empty_schema = StructType([f for f in df.schema.fields if f.name != column])
    for region in sorted(set(targets) - set(present)):
        (
            df.sparkSession.createDataFrame([], empty_schema)
            .write.mode("overwrite")
            .options(**WRITE_OPTIONS)
            .csv(partition_path(df.sparkSession, path, column, region))
        )
    return list(targets)


def file_headers(spark: SparkSession, root: str) -> DataFrame:
    """(path, header) of every CSV file under ``root``: its column names, from its first line alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as filesystems

        for batch in batches:
            headers = []
            for path in batch.column(0).to_pylist():
                fs, name = filesystems.FileSystem.from_uri(_with_authority(path))
                with TextIOWrapper(fs.open_input_stream(name), "utf-8", newline="") as lines:
                    headers.append(next(csv.reader(lines), None))  # None: an empty file
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(headers, pa.list_(pa.string()))], names=["path", "header"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root)
    return files.select("path").mapInArrow(run, "path string, header array<string>").where("header is not null")


def _with_authority(path: str) -> str:
    """Spark writes local paths as file:/x, which other readers want as file:///x."""
    return re.sub(r"^file:/(?!/)", "file:///", path)


def scan_typed_csv(
    spark: SparkSession, root: str, schema: StructType, partition_column: str = "uf"
) -> DataFrame:
    """Read every CSV file under ``root`` with declared types, matching columns by header.

    ``schema`` declares the file columns (the partition column comes from directory
    names). Empty unquoted fields are null; quoted empty fields are ''.
    """
    types = {f.name: f for f in schema.fields}
    groups = file_headers(spark, root).groupBy("header").agg(F.collect_list("path").alias("paths"))
    parts = []
    for header, paths in groups.collect():  # one for each order of columns in use
        unknown = [c for c in header if c not in types]
        if unknown:
            raise ValueError(f"CSV header has undeclared columns: {', '.join(unknown)}")
        ordered = StructType([types[c] for c in header])
        df = (
            spark.read.schema(ordered)
            .options(**READ_OPTIONS)
            .option("basePath", root)
            .csv(paths)
        )
        df = df.withColumns(
            {
                f.name: F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name))
                for f in ordered.fields
                if isinstance(f.dataType, StringType)
            }
        )
        parts.append(df)
    if not parts:
        return spark.createDataFrame(
            [], StructType(list(schema.fields) + [StructField(partition_column, StringType())])
        )
    out = union_partitions(parts)
    cols = [f.name for f in schema.fields if f.name in out.columns]
    if partition_column in out.columns:
        out = out.withColumn(partition_column, F.col(partition_column).cast("string"))
        cols.append(partition_column)
    return out.select(*cols)

