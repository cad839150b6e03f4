"""Reading the input tables of a data folder (one Parquet data set per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``, in the splits Spark makes."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None):
    """Read table ``name`` as a stream of its files, with the schema of the stored data.

    A table stored as a folder streams the folder's files; a table stored as one file
    streams that file from its parent folder (picked by a file-name filter).
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
