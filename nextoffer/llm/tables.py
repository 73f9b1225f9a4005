"""Shared helpers: batches of texts and shard counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The characters that separate words: ASCII white space. bytes.split() cuts at the same six.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(rows: DataFrame, function: Callable, schema, batch_bytes: int = 8 << 20) -> DataFrame:
    """``mapInArrow`` for rows with texts, whose batches are bounded in bytes and not only in rows.

    The bound is a setting of the session; one that the session already has is kept.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(batch_bytes))
    return rows.mapInArrow(function, schema)


def shard_count(total: float | None, per_shard: float) -> int:
    """Number of shards that keeps each near ``per_shard`` units; it grows with the data."""
    return max(1, -(-int(total or 0) // int(per_shard)))


def shard_of(key, shards: int):
    """Shard number of a key column, spread by hash."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")
