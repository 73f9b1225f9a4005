"""Partitioned reads from a relational database into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextoffer.sources.schemas import SOURCES
from nextoffer.sources.tables import _typed


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on ``partition_column``.

    The column's bounds are read first with one aggregate query, so every
    row lands in exactly one partition.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .options(**props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is not None and bounds["lo"] is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", int(bounds["lo"]))
            .option("upperBound", int(bounds["hi"]) + 1)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def land_offers_from_jdbc(
    spark: SparkSession, url: str, table: str, raw_dir: str, num_partitions: int = 16, properties: dict | None = None
) -> DataFrame:
    """Extract the offer table in parallel, cast it by column name and snapshot it as parquet."""
    typed, _ = _typed(read_jdbc(spark, url, table, "offer_id", num_partitions, properties), SOURCES["offers"])
    typed.write.mode("overwrite").parquet(f"{raw_dir.rstrip('/')}/offers")
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/offers")
