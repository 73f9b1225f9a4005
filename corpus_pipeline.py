"""From raw documents to training sequences: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.llm.decontaminate import contaminated
from nextoffer.llm.language import UNKNOWN, fit_language_model, identify
from nextoffer.llm.mixing import mix
from nextoffer.llm.queries import tokenizer_file
from nextoffer.llm.simhash import simhash_groups
from nextoffer.llm.token_files import token_checksums
from nextoffer.sources.scratch import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised: more likely than not one of the learnt ones."""
    model = fit_language_model(docs.select("text", "lang"))
    found = identify(docs, model, keep=docs.columns)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies; of repeated rows, one stays."""
    copies = simhash_groups(docs, shingle_words=3, max_bits=2).where("component_id != doc_id")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    # The rows travel as one value, so none of their columns can clash with the mix's own.
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("document"))
    taken = mix(rows, keep=["document"]).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return every document's place, length and checksum in them."""
    return token_checksums(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark leaks", without_benchmarks),
    ("source mix", mixed_sources),
    ("token files", token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; what a stage keeps is written before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
