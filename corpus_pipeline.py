"""From raw documents to token ids: the corpus jobs one after the other.

Each stage takes the documents that the one before it kept, and all but the
last return them with the columns of ``documents``. Results are written to the
session's shared folder between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meterlens.llm.bpe import encode
from meterlens.llm.decontamination import benchmark_passages
from meterlens.llm.language_id import identify_languages, train
from meterlens.llm.line_dedup import dedup_lines
from meterlens.llm.near_duplicates import near_duplicates
from meterlens.llm.stored import stored
from meterlens.llm.vocabulary import tokenizer_file
from meterlens.workspace import run_folder

TOKENIZER = "byte_bpe_50k.json"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labelled ones teach."""
    found = identify_languages(docs, train(docs))
    return found.where("NOT rejected").select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated lines; one that has nothing else left goes."""
    left = dedup_lines(docs).where("n_removed = 0 OR text RLIKE '\\\\S'")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    key = F.xxhash64("doc_id", "text")  # also tells rows without an id apart
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = benchmark_passages(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("found"))
    return docs.join(found.distinct(), key == F.col("found"), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return encode(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("known language", known_language),
    ("fresh lines", fresh_lines),
    ("distinct documents", distinct_documents),
    ("uncontaminated", uncontaminated),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/{k}")
    return docs
