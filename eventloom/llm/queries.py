"""The corpus operators applied to the tables of a folder: ``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.bm25 import benchmark_hits
from eventloom.llm.language_model import score_documents
from eventloom.llm.languages import identify_languages
from eventloom.llm.near_vectors import link_vectors
from eventloom.llm.packing import pack_documents
from eventloom.llm.quality import score_quality
from eventloom.llm.quality_rules import apply_rules
from eventloom.llm.simhash import simhash_components
from eventloom.llm.storage import new_path
from eventloom.llm.suffix_ranks import drop_repeated_spans
from eventloom.llm.suffix_trees import drop_repeated_words
from eventloom.llm.warc import archived_pages, read_archives, write_pages


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The JSON text of the lower-casing word tokenizer in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    docs = table(spark, tables_dir, "documents")
    found = identify_languages(docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")))
    return found.withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, from its text, the language its markup declares, and its address."""
    pages = table(spark, tables_dir, "pages")
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " "), "<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)
    host = F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1)
    found = identify_languages(pages.select(F.col("page_id").alias("id"), text.alias("text"), declared.alias("declared"), host.alias("host")))
    return found.withColumnRenamed("id", "page_id")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links, components and the one kept of each."""
    return link_vectors(table(spark, tables_dir, "embeddings"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that started earlier in the corpus."""
    return drop_repeated_words(table(spark, tables_dir, "documents")).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4,096 ids."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_definition())


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings that an earlier document holds."""
    return drop_repeated_spans(table(spark, tables_dir, "documents")).drop("text")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as web archives in the shared checkpoint folder and reads the records back."""
    path = new_path(spark, "archives")
    write_pages(table(spark, tables_dir, "pages"), path)
    return archived_pages(read_archives(spark, path))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash_components(table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a language model of the corpus."""
    return score_documents(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item."""
    return benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document passes the rules on length and repetition and the quality classifier."""
    return apply_rules(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
