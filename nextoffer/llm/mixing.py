"""Mixing of document sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.llm.tables import WORD_PATTERN, shard_count
from nextoffer.sources.scratch import stored

ROWS_PER_BUCKET = 8_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from every source.

    ``sizes`` has ``source, source_size``. Sources in code-point order, null
    last, get the weights in turn. ``share`` times all words are divided by
    weight; no source gets more than ``most`` times its size, and what it
    can't take is divided again among the others by weight.

    The division has a closed form. Sources fill up in order of size per
    weight, so a running sum over that order finds the level (words per unit
    of weight) at which the whole share is placed.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn - 1) % len(weights) + 1)
    sources = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    every = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    free = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("level", rest / free)
    # The first source that stays below its cap sets the level for all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)
    return levels.withColumn(
        "target", F.coalesce(F.least(F.col("cap"), open_level["level"] * F.col("weight")), F.col("cap"))
    ).select("source", "source_size", "target")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes every document.

    Returns ``doc_id, size, source_size, target, copies, taken`` and the
    columns named in ``keep``. Size counts words. All documents of a source
    have the same expected number of copies, its target over its size. A
    running sum of expected copies starts at one random offset per source,
    and a document is taken once for each whole number that the sum crosses.
    Documents stand in order of size within their source, so every stretch of
    the sum holds documents of like size and the words taken come close to
    the target.

    Null texts have size 0; sources that are null form a source of their own;
    repeated rows are documents of their own; an empty table gives an empty
    result. Order and offset come from hashes of ids and ``seed``, so a rerun
    takes the same documents.
    """
    kept = [c for c in keep if c not in ("doc_id", "source")]
    sized = stored(
        docs.select(
            "doc_id", "source", *kept,
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    return choose_copies(sized, weights, share, most, seed).select(
        "doc_id", *(["source"] if "source" in keep else []), *kept, "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def choose_copies(sized: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """``sized`` (doc_id, source, size, ...) with source_size, target and copies."""
    # A source can hold most rows, so its running sum is cut into buckets of
    # like size and bounded length: a sum over buckets, then one inside each.
    salts = shard_count(sized.count(), ROWS_PER_BUCKET)
    placed = sized.withColumn(
        "band", F.round(F.log2(F.col("size") + 1) * 8).cast("int")
    ).withColumn("salt", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(salts)))
    buckets = placed.groupBy("source", "band", "salt").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    order = Window.partitionBy("source").orderBy("band", "salt")
    starts = buckets.select(
        F.col("source").alias("s"), F.col("band").alias("b"), F.col("salt").alias("t"),
        (F.sum("n").over(order) - F.col("n")).alias("before"),
    )
    rank = F.row_number().over(Window.partitionBy("source", "band", "salt").orderBy("size", F.xxhash64("doc_id", F.lit(seed)), "doc_id"))
    # In units of 2^-20 the sum stays exact: a document never crosses more whole numbers than its share allows.
    unit = 1 << 20
    ranked = placed.withColumn("rank", rank)
    joined = ranked.join(
        starts,
        F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")) & (F.col("salt") == F.col("t")),
    ).drop("s", "b", "t")
    targets = targets.withColumnRenamed("source", "s")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), F.lit(seed)), F.lit(unit))

    def crossed(position):
        return F.floor((F.floor(position * F.col("rate") * unit) + F.col("offset")) / unit)

    return (
        joined.join(targets, F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("rate", rate)
        .withColumn("offset", offset)
        .withColumn("last", F.col("before") + F.col("rank"))
        .withColumn("copies", (crossed(F.col("last")) - crossed(F.col("last") - 1)).cast("long"))
    )
