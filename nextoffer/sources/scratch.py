"""The cluster's shared folder: intermediate tables that cut lineage, and tables kept as layers of changes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders of intermediate tables that this process has written.
_written: set[str] = set()

# A table with this many layers of changes is merged into one before the next is added.
MAX_LAYERS = 16


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Only a session without that setting (a local run) gets a fresh scratch
    folder of its own, recorded in the session so later jobs reuse it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        d = tempfile.mkdtemp(prefix="nextoffer-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared folder, used by one call only."""
    return f"{shared_dir(spark)}/nextoffer/scratch/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written copy cuts the lineage: later stages and retries after a lost
    executor start from it instead of repeating the work before it.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    _written.add(path.rsplit("/", 1)[1])
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_stored(df: DataFrame) -> None:
    """Delete the files behind a table that ``stored`` wrote in this process."""
    spark = df.sparkSession
    for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        name = folder.rsplit("/", 1)[1]
        if name in _written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            _written.discard(name)


def complete_layers(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """Number of every complete layer that counts, and whether it holds the whole table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for done in fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*=*/_SUCCESS")) or []:
        kind, number = done.getPath().getParent().getName().split("=")
        found.append((int(number), kind == "whole"))
    start = max((n for n, whole in found if whole), default=-1)
    return sorted((n, whole) for n, whole in found if n > start or (whole and n == start))


def read_layered(spark: SparkSession, root: str, key: Sequence[str]) -> DataFrame | None:
    """The current rows of the table at ``root``: for every ``key``, those of the newest layer that has it.

    None if nothing was written yet.
    """
    layers = complete_layers(spark, root)
    if not layers:
        return None
    parts = [spark.read.parquet(f"{root}/{'whole' if whole else 'changes'}={n}").withColumn("layer", F.lit(n)) for n, whole in layers]
    if len(parts) == 1:
        return parts[0].drop("layer")
    rows = reduce(DataFrame.unionByName, parts)
    newest = rows.groupBy(*key).agg(F.max("layer").alias("layer"))
    return rows.join(newest, [*key, "layer"]).drop("layer")


def add_layer(df: DataFrame, root: str, key: Sequence[str], number: int | None = None) -> None:
    """Add changed rows to the table at ``root``; they replace all rows with the same ``key``.

    Only the changes are written. An incomplete layer of a failed job never
    counts, and layers that readers may still use are left in place. From time
    to time all layers are merged into one. Layers have rising numbers; writing
    one again with the same ``number`` replaces it.
    """
    spark = df.sparkSession
    layers = complete_layers(spark, root)
    last = layers[-1][0] if layers else 0
    if len(layers) >= MAX_LAYERS:
        read_layered(spark, root, key).write.mode("overwrite").parquet(f"{root}/whole={last}")
    df.write.mode("overwrite").parquet(f"{root}/changes={last + 1 if number is None else number}")
