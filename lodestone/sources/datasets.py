"""Region-partitioned Parquet data sets: replacing some regions, reading some regions,
and unioning per-region parts.

Writes use dynamic partition overwrite, so only the partitions present in the written
rows are replaced and every other region keeps its files. A region that is replaced but
has no rows is written as an empty partition, because dynamic overwrite alone would leave
its old rows in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_partitioned(
    df: DataFrame,
    path: str,
    column: str,
    regions: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> dict[str, int | None]:
    """Replace the partitions of ``regions`` (default: every region in ``df``) under ``path``.

    Rows of other regions are not written. A listed region without rows becomes empty.
    What was written is observed during the write itself (metrics over the written rows),
    so ``df`` is computed once. Returns the rows written per region: counted for listed
    regions, None for regions found in ``df`` when none were listed.
    """
    seen = Observation()
    if regions is not None:
        regions = sorted(set(regions))
        df = df.where(F.col(column).isin(regions))
        metrics = [F.count_if(F.col(column) == F.lit(r)).alias(f"n{i}") for i, r in enumerate(regions)]
    else:
        metrics = [F.collect_set(column).alias("regions")]
    (
        # Observed after the shuffle: map tasks repeated for a lost executor don't count twice.
        balanced(df, column).observe(seen, *metrics)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .format(fmt)
        .save(path)
    )
    if regions is not None:
        try:
            got = seen.get
            counts = {r: int(got[f"n{i}"]) for i, r in enumerate(regions)}
        except Exception:
            found = {r[0]: r[1] for r in df.groupBy(column).count().collect()}
            counts = {r: int(found.get(r, 0)) for r in regions}
    else:
        counts = {r: None for r in observed_regions(seen, df, column)}
    empty_schema = StructType([f for f in df.schema.fields if f.name != column])
    spark = df.sparkSession
    for region in sorted(r for r, n in counts.items() if n == 0):
        (
            spark.createDataFrame([], empty_schema)
            .write.mode("overwrite")
            .format(fmt)
            .save(partition_path(spark, path, column, region))
        )
    return counts


def partition_path(spark: SparkSession, path: str, column: str, value: str) -> str:
    """Folder of one partition value, escaped the way Spark names partition folders."""
    utils = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{path.rstrip('/')}/{utils.escapePathName(column)}={utils.escapePathName(value)}"


def observed_regions(seen: Observation, df: DataFrame, column: str) -> list[str]:
    """Regions observed during a write. When the optimizer removed an empty plan, no
    metric was produced; then the (empty or tiny) input is asked directly."""
    try:
        return sorted(set(seen.get["regions"] or []))
    except Exception:
        return sorted({r[0] for r in df.select(column).distinct().collect()})


def balanced(df: DataFrame, column: str) -> DataFrame:
    """Group rows by partition value before a partitioned write, leaving adaptive execution
    to split a large region over several tasks and merge small ones (the REBALANCE hint),
    so each region gets a few well-sized files and no task holds a whole hot region."""
    return df.hint("rebalance", column)


def read_partitions(
    spark: SparkSession,
    path: str,
    column: str,
    regions: Sequence[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a Parquet data set, keeping only ``regions`` when given.

    On a region-partitioned data set the filter prunes whole partitions at planning time;
    on a flat file it is pushed into the scan and skips row groups by their statistics.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if regions is not None:
        df = df.where(F.col(column).isin(sorted(set(regions))))
    return df


def union_partitions(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of per-region parts, columns aligned by name, missing columns null."""
    if not parts:
        raise ValueError("no parts to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
