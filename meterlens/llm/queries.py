"""The corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meterlens.llm import bpe
from meterlens.llm.decontamination import benchmark_passages
from meterlens.llm.exact_search import quantised, top_products
from meterlens.llm.language_id import identify_languages, train
from meterlens.llm.licenses import license_notices
from meterlens.llm.line_dedup import dedup_lines
from meterlens.llm.near_duplicates import near_duplicates
from meterlens.llm.piece_counts import piece_counts
from meterlens.llm.token_blocks import read_token_blocks, write_token_blocks
from meterlens.llm.vector_duplicates import vector_duplicates
from meterlens.llm.vocabulary import tokenizer_file
from meterlens.workspace import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles, with the one to keep of each."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def token_block_documents(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Where each document's tokens stand in the compressed token files, with the checksum of its ids read back."""
    path = run_folder(spark, "token_blocks")
    write_token_blocks(_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer), path)
    return read_token_blocks(spark, path, checksums=True)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    content = tokenizer_file(tokenizer)
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(documents, content).select("doc_id", "ids"), content)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_piece_counts(spark: SparkSession, tables_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Word pieces of every document under greedy longest-match splitting."""
    return piece_counts(_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer))


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by models of those that are not held out, one of four by the checksum of its id."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = train(documents.where(~held_out))
    found = identify_languages(documents.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that documents state, with the place of the notice."""
    return license_notices(_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, exactly or nearly."""
    return dedup_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point the same way, with the one to keep of each."""
    return vector_duplicates(_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the greatest products with each fiftieth one, components taken as 256ths."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", quantised("embedding").alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)
