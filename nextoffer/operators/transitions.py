"""Product-to-product transition statistics from consecutive purchases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.operators.sequence import neighbours, with_position

HALF_LIFE_DAYS = 365.0


def consecutive_pairs(purchases: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every consecutive (from_item, to_item) pair of a client's purchases.

    Carries ``to_ts`` (date of the later purchase) and any ``extra`` columns
    of the earlier purchase.
    """
    pos = with_position(purchases)
    nb = neighbours(pos, ["item", "ts"], [-1])
    return nb.filter(F.col("item_next1").isNotNull()).select(
        "client_id",
        F.col("item").alias("from_item"),
        F.col("item_next1").alias("to_item"),
        F.col("ts_next1").alias("to_ts"),
        *extra,
    )


def _normalise(counts: DataFrame, value: str, group: Sequence[str], name: str = "prob") -> DataFrame:
    # The count table is bounded by (groups x catalogue^2); the window never
    # sees raw purchases.
    w = Window.partitionBy(*group)
    return counts.withColumn(name, F.col(value) / F.sum(value).over(w))


def transitions(purchases: DataFrame) -> DataFrame:
    """P(next item | current item) from consecutive pairs, self-transitions skipped."""
    pairs = consecutive_pairs(purchases).filter(F.col("from_item") != F.col("to_item"))
    counts = pairs.groupBy("from_item", "to_item").agg(F.count(F.lit(1)).alias("pairs"))
    return _normalise(counts, "pairs", ["from_item"])


def decayed_transitions(purchases: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Time-decayed transition probabilities, self-transitions included.

    A pair weighs 2^(-d/half_life), d = days from the later purchase to the
    latest purchase date of the input (a scalar subquery).
    """
    latest = purchases.select(F.max("ts")).scalar()
    pairs = consecutive_pairs(purchases).withColumn(
        "w", F.pow(F.lit(2.0), -F.datediff(latest, F.col("to_ts")) / F.lit(half_life))
    )
    weights = pairs.groupBy("from_item", "to_item").agg(F.sum("w").alias("weight"))
    return _normalise(weights, "weight", ["from_item"]).withColumn(
        "is_renewal", (F.col("from_item") == F.col("to_item")).cast("int")
    )


def segment_transitions(purchases: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Unweighted transition probabilities per segment of the earlier purchase.

    A null segment part is a value of its own (null-safe grouping).
    """
    pairs = consecutive_pairs(purchases, extra=segment_cols)
    counts = pairs.groupBy(*segment_cols, "from_item", "to_item").agg(
        F.count(F.lit(1)).alias("pairs")
    )
    return _normalise(counts, "pairs", [*segment_cols, "from_item"])


def transition_grid(trans: DataFrame, vocab: Sequence[int], prob: str = "prob") -> DataFrame:
    """Every (from_item, to_item) over the vocabulary with p = prob, 0 when unseen.

    The grid is catalogue x catalogue, so it is built from literals and can be
    broadcast to any join.
    """
    v = F.array(*[F.lit(int(x)) for x in vocab])
    spark = trans.sparkSession
    grid = spark.range(1).select(F.explode(v).alias("from_item")).select(
        "from_item", F.explode(v).alias("to_item")
    )
    return grid.join(
        trans.select("from_item", "to_item", F.col(prob).alias("p")),
        ["from_item", "to_item"],
        "left",
    ).select("from_item", "to_item", F.coalesce("p", F.lit(0.0)).alias("p"))
