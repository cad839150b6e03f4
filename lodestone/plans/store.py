"""The folders a register's runs keep their data in, and their load log."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodestone.operators.state import LOAD_LOG_SCHEMA


@dataclass(frozen=True)
class Store:
    """Data folders of one register.

    raw         decoded records, partitioned by UF
    clean       clean rows, partitioned by uf
    quarantine  records dropped for a missing required field, partitioned by uf
    published   versions of processos and fases (see ``plans.publish``)
    loads       append-only load log, one file per run
    """

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root.rstrip('/')}/raw"

    @property
    def clean(self) -> str:
        return f"{self.root.rstrip('/')}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def published(self) -> str:
        return f"{self.root.rstrip('/')}/published"

    @property
    def loads(self) -> str:
        return f"{self.root.rstrip('/')}/loads"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column=value`` folders directly under ``path`` (a metadata listing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    utils = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    prefix = utils.escapePathName(column) + "="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(utils.unescapePathName(name[len(prefix):]))
    return sorted(out)


def read_loads(spark: SparkSession, store: Store) -> DataFrame:
    """The store's own load log (empty when no run has recorded a load yet)."""
    schema = StructType.fromDDL(LOAD_LOG_SCHEMA)
    if not exists(spark, store.loads):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store.loads)


def record_loads(spark: SparkSession, store: Store, rows: list[dict]) -> None:
    """Append load attempts to the store's log in one small file.

    Each row: url, uf, listed_at (UTC wall-clock datetime or None), status,
    rows_written, error. loaded_at is now; load_id is unique per attempt.
    """
    if not rows:
        return
    now = dt.datetime.now(dt.timezone.utc)
    base = int(now.timestamp() * 1_000_000) * 100
    records = []
    for i, r in enumerate(rows):
        listed = r.get("listed_at")
        if listed is not None and listed.tzinfo is None:
            listed = listed.replace(tzinfo=dt.timezone.utc)
        loaded = r.get("loaded_at") or now
        if loaded.tzinfo is None:
            loaded = loaded.replace(tzinfo=dt.timezone.utc)
        records.append(
            (
                base + i,
                r["url"],
                r["uf"],
                listed,
                loaded,
                r["status"],
                r.get("rows_written"),
                r.get("error"),
            )
        )
    schema = StructType.fromDDL(LOAD_LOG_SCHEMA)
    spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(store.loads)
