"""Shared plumbing for jobs: source loading and output locations.

Jobs write their results under the shared folder named by the session's
``spark.checkpoint.dir`` setting, so outputs and lineage cuts live where
every executor can reach them. The library never invents that folder.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.operators.purchases import build_purchases, purchase_geography
from nextoffer.sources.scratch import shared_dir
from nextoffer.sources.tables import load


def output_path(spark: SparkSession, name: str) -> str:
    """Location of table ``name`` under the shared folder.

    The optional session setting ``spark.nextoffer.namespace`` separates table
    sets (for example one per environment or per benchmark run).
    """
    ns = spark.conf.get("spark.nextoffer.namespace", "default")
    return f"{shared_dir(spark)}/nextoffer/{ns}/tables/{name}"


def write_table(
    df: DataFrame, name: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as the newest version of the parquet table ``name`` and read it back.

    Earlier versions stay, so results that were returned before can still be
    read. Reading the written table back cuts the lineage, so a lost executor never
    forces the upstream plan to run again. A partitioned table is first
    range-partitioned on its partition columns (then ``cluster_by``), so each
    task writes a few large files instead of one small file per partition
    value, and rows are clustered for later reads.
    """
    spark = df.sparkSession
    root = output_path(spark, name)
    path = f"{root}/v={max(_versions(spark, root), default=0) + 1}"
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(cluster_by or []))
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def write_parts(df: DataFrame, name: str, parts: list[dict], parallel: int = 4) -> DataFrame:
    """Like ``write_table``, but writes each of ``parts`` (values of the partition columns) by itself.

    Rows are neither shuffled nor sorted for it. This suits a table whose parts
    are cheap to work out one at a time and large together.
    """
    spark = df.sparkSession
    root = output_path(spark, name)
    path = f"{root}/v={max(_versions(spark, root), default=0) + 1}"

    def write(part: dict) -> None:
        rows = df
        for column, value in part.items():
            rows = rows.where(F.col(column) == value)
        rows.drop(*part).write.mode("overwrite").parquet("/".join([path, *[f"{c}={v}" for c, v in part.items()]]))

    with ThreadPoolExecutor(parallel) as pool:
        list(pool.map(write, parts))
    if not parts:
        df.write.mode("overwrite").parquet(path)
    fs, done = _hadoop_path(spark, f"{path}/_SUCCESS")
    fs.create(done, True).close()
    return spark.read.schema(df.schema).parquet(path)


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest version of a table that ``write_table`` wrote."""
    root = output_path(spark, name)
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no table {name} under {root}")
    return spark.read.parquet(f"{root}/v={versions[-1]}")


# Bump when the purchase-history rules change, so stored copies are rebuilt.
PURCHASES_VERSION = 1
PURCHASE_SOURCES = ("offers", "offer_parties", "party_roles")


def _source_stamp(spark: SparkSession, source_dir: str) -> str:
    """Key of the purchase sources: every file's full address, size and modification time."""
    folder = source_dir.rstrip("/")
    files = spark.read.format("binaryFile").load([f"{folder}/{name}.parquet" for name in PURCHASE_SOURCES])
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
    return hashlib.md5(f"{PURCHASES_VERSION}|{count}|{total}".encode()).hexdigest()[:16]


def materialized(spark: SparkSession, name: str, stamp: str, build, buckets: tuple[str, int] | None = None) -> DataFrame:
    """Read the table ``name`` for version ``stamp``, building and writing it first if absent.

    The table is written to a fresh folder and renamed into place, so a
    concurrent or failed build never leaves a half-written table behind.
    ``buckets`` (a column and a number) deals the rows into buckets of that
    column, so later grouping and windows by it need no shuffle.
    """
    path = output_path(spark, f"{name}/{stamp}")
    fs, p = _hadoop_path(spark, f"{path}/_SUCCESS")
    if not fs.exists(p):
        unique = uuid.uuid4().hex
        tmp = f"{path}.__{unique}"
        if buckets:
            column, number = buckets
            build().write.bucketBy(number, column).option("path", tmp).format("parquet").saveAsTable(f"{name}_{unique}")
            spark.sql(f"DROP TABLE {name}_{unique}")  # an external table: its files stay
        else:
            build().write.mode("overwrite").parquet(tmp)
        jvm = spark.sparkContext._jvm
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), jvm.org.apache.hadoop.fs.Path(path)):
            fs.delete(jvm.org.apache.hadoop.fs.Path(tmp), True)
    df = spark.read.parquet(path)
    if not buckets:
        return df
    column, number = buckets
    table = f"{name}_{hashlib.md5(path.encode()).hexdigest()}"
    columns = ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"CLUSTERED BY ({column}) INTO {number} BUCKETS LOCATION '{path}'"
    )
    return spark.table(table)


# Candidate rows that one bucket should hold, and the fewest buckets.
BUCKET_ROWS = 2_000_000
MIN_BUCKETS = 8


def candidate_buckets(p: DataFrame, items: int) -> int:
    """Buckets for a table of every purchase x ``items`` candidates."""
    return max(MIN_BUCKETS, p.count() * items // BUCKET_ROWS + 1)


def purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned purchase history of the source folder, materialised once per source version.

    The history is written to the shared folder the first time it is needed
    and read back afterwards: jobs that act on it several times (vocabulary,
    counts, model fits) reuse one copy, and its lineage is cut, so a lost
    executor never replays the three-table join. A change of the source
    files (names, sizes or modification times) or of the cleaning rules gives a new copy.
    """
    return materialized(
        spark,
        "purchase_history",
        _source_stamp(spark, source_dir),
        lambda: build_purchases(
            load(spark, source_dir, "offers"),
            load(spark, source_dir, "offer_parties"),
            load(spark, source_dir, "party_roles"),
        ),
    )


def source_stamp(spark: SparkSession, source_dir: str) -> str:
    """Version key of the purchase sources, for tables derived from them."""
    return _source_stamp(spark, source_dir)


def purchases_with_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases with the municipality and province of their policyholder links."""
    parties = load(spark, source_dir, "offer_parties")
    roles = load(spark, source_dir, "party_roles")
    return purchase_geography(parties, roles, purchases(spark, source_dir))


def with_month(df: DataFrame, ts: str = "ts", name: str = "month") -> DataFrame:
    return df.withColumn(name, F.trunc(ts, "month"))


# Reference SQL (DuckDB dialect) for the purchase history, used by tests as
# an independent statement of what the Spark plans compute. Query SQL in the
# plan modules starts with this common table expression.
PURCHASES_CTE = """
WITH issued AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY issued_at, offer_id) AS rn
        FROM offers
        WHERE contract_id IS NOT NULL AND contract_id <> 0
          AND product_type IS NOT NULL AND product_type <> 0
    ) WHERE rn = 1
),
holder_links AS (
    SELECT l.* FROM offer_parties l JOIN party_roles r ON r.role_id = l.role_id
    WHERE l.client_id IS NOT NULL AND contains(r.description, 'Policyholder')
),
purchases AS (
    SELECT DISTINCT
        l.client_id,
        o.offer_id AS event_id,
        o.contract_id,
        CAST(o.issued_at AS DATE) AS ts,
        o.product_type AS item,
        CASE WHEN isnan(o.premium_total) THEN NULL ELSE o.premium_total END AS amount,
        CASE WHEN isnan(o.sum_insured) THEN NULL ELSE o.sum_insured END AS coverage,
        CASE WHEN o.has_claim = 'D' THEN 1 ELSE 0 END AS has_claim,
        CASE WHEN o.has_debt = 'D' THEN 1 ELSE 0 END AS has_debt
    FROM issued o JOIN holder_links l ON l.offer_id = o.offer_id
)"""

PURCHASES_SQL = PURCHASES_CTE + "\nSELECT * FROM purchases"

# Purchases in client order with neighbour values, for the reference SQL.
ORDERED_CTE = """,
ordered AS (
    SELECT *,
        lead(item) OVER w AS next_item,
        lead(ts) OVER w AS next_ts,
        row_number() OVER w AS seq,
        count(*) OVER (PARTITION BY client_id) AS n
    FROM purchases
    WINDOW w AS (PARTITION BY client_id ORDER BY ts, event_id)
),
vocab AS (SELECT DISTINCT item FROM purchases)"""


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, the same from every working directory."""
    fs, p = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        ):
            out.append(int(name[2:]))
    return sorted(out)


def upsert_table(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Merge ``df`` into the versioned table ``name`` by ``keys`` and return the new version.

    Rows of ``df`` replace stored rows with the same keys; other stored rows
    are kept. Each merge writes a complete new version (``v=<n>``) next to the
    previous one, so a failed write never damages the current table and a
    repeated merge of the same input yields the same content.
    """
    spark = df.sparkSession
    root = output_path(spark, name)
    versions = _versions(spark, root)
    merged = df
    if versions:
        current = spark.read.parquet(f"{root}/v={versions[-1]}")
        merged = current.join(df.select(*keys), keys, "left_anti").unionByName(df)
    nxt = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{root}/v={nxt}")
    return spark.read.parquet(f"{root}/v={nxt}")
