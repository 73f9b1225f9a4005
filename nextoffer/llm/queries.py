"""Jobs over a folder of corpus tables; each returns one row per record with a short digest of the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.llm.automata import without_earlier_passages
from nextoffer.llm.decontaminate import contaminated
from nextoffer.llm.language import fit_language_model, identify
from nextoffer.llm.mixing import mix
from nextoffer.llm.phrases import collocations
from nextoffer.llm.search import ranked_documents
from nextoffer.llm.simhash import simhash_groups
from nextoffer.llm.suffix_sort import without_repeated_strings
from nextoffer.llm.token_files import token_checksums
from nextoffer.llm.toxicity import fit_toxicity_model, toxicity
from nextoffer.llm.vectors import vector_links


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_remainder(divisor: int):
    """Remainder of the checksum of a document's id, for stable held-out folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = documents(spark, folder)
    model = fit_language_model(docs.where(id_remainder(4) != 2).select("text", "lang"))
    return identify(docs, model).select(
        F.col("document.doc_id").alias("doc_id"), F.lit(True).alias("held_out"), "lang_pred", "score"
    ).withColumn("held_out", id_remainder(4) == 2)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the written token files."""
    return token_checksums(documents(spark, folder), tokenizer_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    return mix(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the matching window."""
    return contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-equal vectors of every embedding, and their group."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur elsewhere."""
    cleaned = without_repeated_strings(documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 13-word passages of earlier documents."""
    cleaned = without_earlier_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    scores = toxicity(docs, fit_toxicity_model(docs, labels.where(id_remainder(5) != 0))).select("document.doc_id", "score", "predicted")
    return scores.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents most like each benchmark item, by the terms they share."""
    return ranked_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of every language."""
    return collocations(documents(spark, folder))
