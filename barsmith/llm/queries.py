"""Corpus queries over a folder of stored tables: functions ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.class_model import class_scores
from barsmith.llm.collocations import collocations
from barsmith.llm.decontamination import contamination
from barsmith.llm.language import identify_language
from barsmith.llm.licences import known_licences, scan_licences
from barsmith.llm.packing import pack
from barsmith.llm.personal_data import find_personal_data
from barsmith.llm.quality import quality_rules
from barsmith.llm.records import read_records, write_records
from barsmith.llm.simhash import near_duplicates
from barsmith.llm.staging import staging_path
from barsmith.llm.toxicity import score_toxicity
from barsmith.llm.wrappers import extract_pages

TOXIC_SCORE = 0.7
TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(of: int):
    """A document's fold: the checksum of its id's digits, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    rated = quality_rules(documents(spark, folder).select("doc_id", "text", "lang"), keep_text=False)
    return rated.drop("lang")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the record files, as read back from them."""
    path = staging_path(spark, "records")
    index = write_records(documents(spark, folder), path, tokenizer_file(), end=2)
    return read_records(index, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in the packed sequences, with the checksum of its ids."""
    pieces = pack(documents(spark, folder), tokenizer_file(), end=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fold in five is held out from learning."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    found = identify_language(docs, ~held_out, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_kept").alias("kept"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability by words' classes and by their counts alone; one fold in
    five is held out from learning."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    return class_scores(docs, ~held_out).withColumn("held_out", held_out)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash of four-word shingles, and its group of near duplicates."""
    found = near_duplicates(documents(spark, folder).select("doc_id", "text"), words=4, distance=4, keep_text=False)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to passages of benchmark items, and whose."""
    found = contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; one fold in three is held out from learning."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_toxicity(docs, labels, ~held_out, keep_text=False)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document as a whole, or one of its lines, states."""
    return scan_licences(documents(spark, folder), known_licences(spark))


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together more than apart."""
    return collocations(documents(spark, folder).select("text", "lang"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """What personal data every document has, and where."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"), keep_text=False)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(base))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
