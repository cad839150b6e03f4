"""Ready-made jobs over a folder of tables: each applies one operator to whole tables.

Every job takes (spark, root), where ``root`` holds ``documents.parquet`` and, where named,
``labels.parquet`` and ``benchmark.parquet``. Jobs that write use a fresh folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.decontaminate import benchmark_passages
from lodestone.llm.encoder import tokenizer_path
from lodestone.llm.exact_dedup import exact_duplicates, folded
from lodestone.llm.language import detect_language, learn_profiles
from lodestone.llm.licenses import license_notices
from lodestone.llm.line_dedup import drop_repeated_lines
from lodestone.llm.packing import pack_documents
from lodestone.llm.passages import remove_repeated_passages
from lodestone.llm.quality import grade_documents, learn_grades
from lodestone.llm.simhash import near_duplicates
from lodestone.llm.substrings import remove_repeated
from lodestone.llm.token_files import read_token_files, write_token_files
from lodestone.session import new_work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    held_out marks the quarter (by a checksum of the id) that the profiles never saw.
    """
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    return detect_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicates(table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts, with a digest of every text."""
    docs = table(spark, root, "documents")
    digest = F.sha2(folded(F.col("text")).cast("binary"), 256)
    return exact_duplicates(docs.withColumn("text_sha256", digest), digest_col="text_sha256", carry=("text_sha256",))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    packed = pack_documents(
        table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0, max_tokens=2048
    )
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; good ones are selected."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = learn_grades(docs, labels.select("doc_id", grade.alias("grade")), n_grades=3)
    return grade_documents(docs, model, least_grade=2)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in the documents."""
    return license_notices(table(spark, root, "documents"))


def repeated_text_removed(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to strings of 50 bytes that an earlier document holds."""
    found = remove_repeated(table(spark, root, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages of 35 words that occur more than once."""
    found = remove_repeated_passages(table(spark, root, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier line."""
    return drop_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the items they hold."""
    return benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
