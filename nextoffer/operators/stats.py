"""Item-level fitted statistics: popularity and business value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.operators.quantiles import exact_quantiles
from nextoffer.operators.sequence import vocabulary


def popularity(p: DataFrame, region: str = "province") -> DataFrame:
    """Global and per-region purchase share of every item.

    Rows with scope 'global' have a null region; 'province' rows exist for
    every observed (region, item) with a non-null region.
    """
    total = p.select(F.count(F.lit(1))).scalar()
    glob = p.groupBy("item").agg(F.count(F.lit(1)).alias("purchases")).select(
        F.lit("global").alias("scope"),
        F.lit(None).cast("int").alias("province"),
        "item",
        "purchases",
        (F.col("purchases") / total).alias("share"),
    )
    # Aggregated (region, item) counts are bounded by regions x catalogue.
    reg = (
        p.filter(F.col(region).isNotNull())
        .groupBy(F.col(region).alias("province"), "item")
        .agg(F.count(F.lit(1)).alias("purchases"))
        .withColumn("share", F.col("purchases") / F.sum("purchases").over(Window.partitionBy("province")))
        .select(F.lit("province").alias("scope"), "province", "item", "purchases", "share")
    )
    return glob.unionByName(reg)


def global_popularity(p: DataFrame) -> DataFrame:
    """(item, pop): share of all purchases."""
    total = p.select(F.count(F.lit(1))).scalar()
    return p.groupBy("item").agg((F.count(F.lit(1)) / total).alias("pop"))


def business_value(p: DataFrame) -> DataFrame:
    """Median premium per item, min-max scaled over items; all equal gives 0."""
    medians = exact_quantiles(p, "amount", [0.5], by="item")
    items = [(item, medians.get(item, [None])[0]) for item in vocabulary(p)]
    med = p.sparkSession.createDataFrame(items, "item int, median_amount double")
    lo = med.select(F.min("median_amount")).scalar()
    hi = med.select(F.max("median_amount")).scalar()
    score = F.when(F.col("median_amount").isNull(), F.lit(None).cast("double")).when(
        hi == lo, F.lit(0.0)
    ).otherwise((F.col("median_amount") - lo) / (hi - lo))
    return med.select("item", "median_amount", score.alias("value_score"))
