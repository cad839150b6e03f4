"""Partitioned data sets, CSV export and import, union by name, versioned publishing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodestone import preset
from lodestone.plans import publish as pb
from lodestone.sources import csv as csvio
from lodestone.sources import datasets as ds
from tests.compare import rows_of

DDL = "src_row bigint, NOME string, AREA_HA double, UF string"

# Made-up values that round trips must keep: commas, quotes, carriage return, U+0085,
# leading and trailing spaces, empty text, null, leading zeros.
ODD = [
    (0, "a,b", 1.5, "AC"),
    (1, 'q"uote', None, "AC"),
    (2, "cr\rlf\r\nx", 2.0, "MG"),
    (3, "x\u0085y", 3.0, "MG"),
    (4, "  lead", 4.0, "SP"),
    (5, "trail  ", 5.0, "SP"),
    (6, "", 6.0, "SP"),
    (7, None, 7.0, "SP"),
    (8, "05", 8.0, "RJ"),
]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="lodestone-storage-")


def test_write_replaces_only_listed_regions(spark):
    root = os.path.join(_folder(), "raw")
    df = spark.createDataFrame(ODD, DDL)
    ds.write_partitioned(df, root, "UF")
    assert rows_of(spark.read.parquet(root).select(*df.columns).toPandas()) == rows_of(df.toPandas())
    again = spark.createDataFrame([(100, "new", 1.0, "AC")], DDL)
    ds.write_partitioned(again, root, "UF", regions=["AC", "SP"])
    back = spark.read.parquet(root)
    by_region = {r.UF: r.n for r in back.groupBy("UF").agg(F.count(F.lit(1)).alias("n")).collect()}
    # AC replaced, SP listed without rows so emptied, MG and RJ untouched.
    assert by_region == {"AC": 1, "MG": 2, "RJ": 1}
    ds.write_partitioned(again, root, "UF", regions=["AC", "SP"])
    assert spark.read.parquet(root).count() == 4


def test_read_partitions_prunes(spark):
    root = os.path.join(_folder(), "raw")
    ds.write_partitioned(spark.createDataFrame(ODD, DDL), root, "UF")
    df = ds.read_partitions(spark, root, "UF", ["MG"])
    assert sorted(r.src_row for r in df.collect()) == [2, 3]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "MG" in plan


def test_union_by_name_with_missing_columns(spark):
    a = spark.createDataFrame([(1, "x", "AC")], "src_row bigint, NOME string, UF string")
    b = spark.createDataFrame([("MG", "y", 2)], "UF string, NOME string, src_row bigint")
    c = a.withColumn("OBS", F.lit(None).cast("string"))
    out = ds.union_partitions([c, b])
    assert out.columns == ["src_row", "NOME", "UF", "OBS"]
    assert sorted((r.src_row, r.NOME, r.UF, r.OBS) for r in out.collect()) == [
        (1, "x", "AC", None), (2, "y", "MG", None)
    ]


def test_csv_round_trip_keeps_every_value(spark):
    root = os.path.join(_folder(), "csv")
    df = spark.createDataFrame(ODD, DDL)
    csvio.write_csv_partitions(df, root, "UF")
    schema = StructType([f for f in df.schema.fields if f.name != "UF"])
    back = csvio.scan_typed_csv(spark, root, schema, "UF")
    assert rows_of(back.select(*df.columns).toPandas()) == rows_of(df.toPandas())


def test_csv_reads_files_with_other_column_orders(spark):
    root = os.path.join(_folder(), "csv")
    df = spark.createDataFrame(ODD, DDL)
    csvio.write_csv_partitions(df.where("UF <> 'MG'"), root, "UF")
    csvio.write_csv_partitions(df.where("UF = 'MG'").select("UF", "AREA_HA", "NOME", "src_row"), root, "UF")
    schema = StructType([f for f in df.schema.fields if f.name != "UF"])
    back = csvio.scan_typed_csv(spark, root, schema, "UF")
    assert rows_of(back.select(*df.columns).toPandas()) == rows_of(df.toPandas())


def test_csv_replaces_a_region_and_empties_a_listed_one(spark):
    root = os.path.join(_folder(), "csv")
    df = spark.createDataFrame(ODD, DDL)
    csvio.write_csv_partitions(df, root, "UF")
    csvio.write_csv_partitions(df.where("UF = 'AC'").limit(1), root, "UF", regions=["AC", "RJ"])
    schema = StructType([f for f in df.schema.fields if f.name != "UF"])
    back = csvio.scan_typed_csv(spark, root, schema, "UF")
    counts = {r.UF: r.n for r in back.groupBy("UF").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"AC": 1, "MG": 2, "SP": 4}


def test_publish_versions_are_atomic_per_pair(spark):
    dest = os.path.join(_folder(), "published")
    p1 = spark.createDataFrame([("1", "2020")], "numero string, ano string")
    f1 = spark.createDataFrame([("1", "2020", "F")], "numero string, ano string, fase string")
    out = {r.table_name: r.row_count for r in pb.publish_tables(spark, dest, {"processos": p1, "fases": f1}).collect()}
    assert out == {"processos": 1, "fases": 1}
    other = spark.createDataFrame([(1,)], "x int")
    pb.publish_tables(spark, dest, {"other": other})
    # A staged version stays invisible until committed.
    staged = pb.stage_tables(spark, dest, {"processos": p1.union(p1), "fases": f1})
    assert pb.read_published(spark, dest, "processos").count() == 1
    pb.commit(spark, dest, staged)
    assert pb.read_published(spark, dest, "processos").count() == 2
    assert pb.read_published(spark, dest, "other").count() == 1
    with pytest.raises(FileNotFoundError):
        pb.read_published(spark, dest, "missing")


def test_clean_schema_is_declared_once():
    names = [f.name for f in StructType.fromDDL(preset.CLEAN_SCHEMA_DDL).fields]
    assert tuple(names) == preset.CLEAN_COLUMNS


def test_stale_region_jobs_keep_only_stale_regions(spark):
    from lodestone.jobs import listing, storage
    from lodestone.operators import clean as cl
    from tests.conftest import data_dir

    root = data_dir("sf0.01")
    url = listing.DEFAULT_LISTING_URL
    stale = sorted(r.uf for r in listing.find_stale_partitions(spark, root).where(F.col("url") == url).collect())
    assert stale
    raw = spark.read.parquet(f"{root}/claim_rows.parquet")
    want_raw = raw.where(F.col("UF").isin(stale))
    assert rows_of(storage.scan_changed_partitions(spark, root).toPandas()) == rows_of(want_raw.toPandas())
    want_clean = cl.clean_claims(raw).where(F.col("uf").isin(stale))
    got_clean = storage.clean_stale_regions(spark, root)
    assert rows_of(got_clean.select(*want_clean.columns).toPandas()) == rows_of(want_clean.toPandas())


def test_region_values_needing_escapes(spark):
    from lodestone.plans.store import partition_values

    root = os.path.join(_folder(), "raw")
    df = spark.createDataFrame([(1, "x", 1.0, "A B/C"), (2, "y", 2.0, "MG")], DDL)
    ds.write_partitioned(df, root, "UF")
    ds.write_partitioned(df.where("UF = 'MG'"), root, "UF", regions=["MG", "A B/C"])
    assert partition_values(spark, root, "UF") == ["A B/C", "MG"]
    assert sorted(r.UF for r in spark.read.parquet(root).collect()) == ["MG"]
