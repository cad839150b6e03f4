"""From a table of documents to training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it as Parquet
below ``spark.checkpoint.dir`` and reads it back as the next stage's ``docs``. All stages but
the last return the columns of the documents. ``root`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.decontaminate import benchmark_passages
from lodestone.llm.encoder import tokenizer_path
from lodestone.llm.language import UNKNOWN, detect_language, learn_profiles
from lodestone.llm.line_dedup import drop_repeated_lines
from lodestone.llm.packing import pack_documents
from lodestone.llm.simhash import near_duplicates
from lodestone.session import new_work_dir

# Texts this far from every language's profile are lists of codes or markup, not prose.
LEAST_LANGUAGE_SCORE = 0.2


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that the table's own labels name.

    Texts without letters go. If no row has a language, none can be told and all stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    found = detect_language(docs, profiles)
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier line; n_chars follows the text."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    found = near_duplicates(docs, shingle_words=4, max_bits=4)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, max_tokens=2048)


STAGES = [
    ("known_language", known_language),
    ("distinct_lines", distinct_lines),
    ("distinct_documents", distinct_documents),
    ("without_benchmark", without_benchmark),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; the last stage's result."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
