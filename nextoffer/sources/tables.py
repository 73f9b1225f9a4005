"""Typed reads of the source extracts and landing in a raw zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextoffer.sources.schemas import SOURCES


def _typed(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, Column]:
    """Cast ``df`` to ``schema`` by column name.

    Returns the typed frame and a per-row expression counting values that
    were present in the file but did not fit their declared type.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    bad: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        if present[field.name] == field.dataType:
            cols.append(src.alias(field.name))
            continue
        cast = src.try_cast(field.dataType)
        cols.append(cast.alias(field.name))
        bad.append(F.when(src.isNotNull() & cast.isNull(), 1).otherwise(0))
    declared = {f.name for f in schema.fields}
    cols += [F.col(c) for c in df.columns if c not in declared]
    bad_expr = F.lit(0)
    for b in bad:
        bad_expr = bad_expr + b
    return df.select(*cols), bad_expr


def schema_misfits(df: DataFrame, schema: T.StructType) -> dict[str, int | None]:
    """Declared columns that ``df`` lacks (None) or that hold values unfit for their type (how many)."""
    present = {f.name: f.dataType for f in df.schema.fields}
    other = [f for f in schema.fields if f.name in present and present[f.name] != f.dataType]
    counts = df.agg(
        *[F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias(f.name) for f in other]
    ).first().asDict() if other else {}
    return {f.name: None for f in schema.fields if f.name not in present} | {c: n for c, n in counts.items() if n}


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one extract and cast it to its declared schema by column name.

    CSV extracts are read as text with a header row, so no column is ever
    matched by position.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    typed, _ = _typed(reader.load(path), schema)
    return typed


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Typed source table ``name`` from ``source_dir/<name>.parquet``."""
    return read_table(spark, f"{source_dir.rstrip('/')}/{name}.parquet", SOURCES[name])


def land(
    spark: SparkSession,
    source_dir: str,
    raw_dir: str,
    tables: tuple[str, ...] = tuple(SOURCES),
) -> DataFrame:
    """Snapshot the source extracts into ``raw_dir`` as typed parquet.

    Each table is written with ``overwrite`` so a rerun replaces the earlier
    snapshot. Row and bad-value counts are observed while the table is
    written, so every extract is scanned once.
    """
    rows = []
    for name in tables:
        schema = SOURCES[name]
        raw = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
        typed, bad = _typed(raw, schema)
        present = sum(1 for f in schema.fields if f.name in raw.columns)
        obs = Observation(f"land_{name}")
        observed = typed.withColumn("__bad", bad).observe(
            obs, F.count(F.lit(1)).alias("rows"), F.sum("__bad").alias("bad")
        )
        observed.drop("__bad").write.mode("overwrite").parquet(f"{raw_dir.rstrip('/')}/{name}")
        m = obs.get
        rows.append((name, int(m["rows"]), present, int(m["bad"] or 0)))
    schema = "table_name string, rows bigint, columns int, bad_values bigint"
    return spark.createDataFrame(rows, schema)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Saved API responses as a typed table; each file is one JSON document, an array of records or one record.

    Records are matched to ``schema`` by field name; a field of the wrong
    type reads as null instead of failing the job.
    """
    raw = spark.read.option("multiLine", True).option("mode", "PERMISSIVE").json(path)
    typed, _ = _typed(raw, schema)
    return typed


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` as parquet or as CSV with a header row, replacing earlier output."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
