"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept. A stage's result is written before the next
one reads it, so a failed stage is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.decontamination import without_benchmark
from barsmith.llm.language import UNKNOWN, identify_language
from barsmith.llm.packing import pack
from barsmith.llm.quality import quality_rules
from barsmith.llm.queries import tokenizer_file
from barsmith.llm.simhash import near_duplicates
from barsmith.llm.staging import stage


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language no model is sure of; the others get the language found.

    Texts without a letter go too. If no document has a language to learn from, all others stay as they are.
    """
    kept = identify_language(docs, F.lit(True)).where("lang_kept")
    found = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred")).otherwise(F.col("lang"))
    return kept.withColumn("lang", found).select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the base rules or their language's perplexity band reject."""
    return quality_rules(docs).where("kept").select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id.

    Rows that repeat that id are one document; of rows without ids, one of each fingerprint stays.
    """
    found = near_duplicates(docs, words=4, distance=4)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    named = first.where("doc_id is not null").dropDuplicates(["doc_id"])
    return named.unionByName(first.where("doc_id is null").dropDuplicates(["fingerprint"])).select(docs.columns)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences in which every source has its share."""
    return pack(docs, tokenizer_file(), end=1)


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near-duplicates", near_copies),
    ("benchmark", benchmark),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
