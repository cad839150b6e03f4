"""Publishing the entity and detail tables together as one version.

Layout under a destination folder::

    <dest>/versions/<version>/<table>/   Parquet files of one table in one version
    <dest>/commits/                      append-only log: table_name, version, row_count,
                                         committed_at; one small file per publication

Tables are written in the order given (processos before fases), each into a folder no
reader looks at yet. Only then is one commit file appended naming every table of the
version; a reader takes, per table, the newest committed version. A run that stops before
its commit leaves the previous version readable, and tables not named in a publication
keep their own last version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.plans.store import exists

COMMIT_SCHEMA = "table_name string, version string, row_count bigint, committed_at timestamp"


def stage_tables(spark: SparkSession, dest: str, tables: Mapping[str, DataFrame]) -> list[tuple]:
    """Write ``tables`` in order into a new, not yet visible version; return its commit rows.

    Row counts are observed while the rows are written, not by a second pass.
    """
    dest = dest.rstrip("/")
    now = dt.datetime.now(dt.timezone.utc)
    version = now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    rows = []
    for name, df in tables.items():
        path = f"{dest}/versions/{version}/{name}"
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
        try:
            n = int(written.get["n"])
        except Exception:
            n = spark.read.parquet(path).count()
        rows.append((name, version, n, now))
    return rows


def staged_table(spark: SparkSession, dest: str, rows: list[tuple], table: str) -> DataFrame:
    """Read one table of a staged (or committed) version."""
    version = next(r[1] for r in rows if r[0] == table)
    return spark.read.parquet(f"{dest.rstrip('/')}/versions/{version}/{table}")


def commit(spark: SparkSession, dest: str, rows: list[tuple]) -> DataFrame:
    """Make a staged version visible with one appended commit file; return table row counts."""
    log = spark.createDataFrame(rows, COMMIT_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{dest.rstrip('/')}/commits")
    return log.select("table_name", "row_count")


def publish_tables(spark: SparkSession, dest: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write ``tables`` (in order) as one new version and commit it; return row counts."""
    return commit(spark, dest, stage_tables(spark, dest, tables))


def committed_versions(spark: SparkSession, dest: str) -> DataFrame:
    """The newest committed version of every table published to ``dest``; no row before the first."""
    path = f"{dest.rstrip('/')}/commits"
    log = spark.read.schema(COMMIT_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], COMMIT_SCHEMA)
    w = Window.partitionBy("table_name").orderBy(F.desc("committed_at"), F.desc("version"))
    return log.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def read_published(spark: SparkSession, dest: str, table: str) -> DataFrame:
    """Read the newest committed version of ``table``."""
    row = (
        committed_versions(spark, dest)
        .where(F.col("table_name") == F.lit(table))
        .select("version")
        .first()
    )
    if row is None:
        raise FileNotFoundError(f"no committed version of {table!r} under {dest}")
    return spark.read.parquet(f"{dest.rstrip('/')}/versions/{row['version']}/{table}")
