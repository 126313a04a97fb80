"""Turns the documents table into packed training sequences in five stages.

Each stage takes the session, the documents that its predecessor kept and the tables' folder,
and all but the last return documents with the same columns. Ids may be null or repeated, and
further columns may have any names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.bm25 import benchmark_hits
from eventloom.llm.languages import identify_languages
from eventloom.llm.packing import pack_documents
from eventloom.llm.queries import table, tokenizer_definition
from eventloom.llm.simhash import simhash_components
from eventloom.llm.storage import stored
from eventloom.llm.suffix_ranks import drop_repeated_spans


def numbered(docs: DataFrame) -> DataFrame:
    """Each whole ``row`` with a ``number`` that no two share and that grows with the id; null ids come last.

    The ids themselves serve where all rows have one of their own. Otherwise the rows are sorted and stored.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs.select(F.col("doc_id").cast("long").alias("number"), F.struct("*").alias("row"))
    ordered = docs.select(F.struct("*").alias("row")).orderBy(F.asc_nulls_last("row.doc_id"), F.xxhash64("row.text"))
    return stored(ordered.select(F.monotonically_increasing_id().alias("number"), "row"), "numbered")


def texts(rows: DataFrame) -> DataFrame:
    """Number and text of each row, the number in the place of the id."""
    return rows.select(F.col("number").alias("doc_id"), "row.text")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose language can be told and names it in ``lang``."""
    rows = numbered(docs)
    found = identify_languages(rows.select(F.col("number").alias("id"), "row.text", F.col("row.lang").alias("declared"), F.col("row.source").alias("host")))
    known = found.filter("accepted").select(F.col("id").alias("number"), "language")
    return rows.join(known, "number").select(F.col("row").withField("lang", F.col("language")).alias("row")).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first row, by id, of each group of near copies."""
    rows = numbered(docs)
    kept = simhash_components(texts(rows)).filter("doc_id = component_id").select(F.col("doc_id").alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts spans of 50 bytes that an earlier row also holds; documents left blank go."""
    rows = numbered(docs)
    left = drop_repeated_spans(texts(rows)).filter("trim(text) != ''").select(F.col("doc_id").alias("number"), F.col("text").alias("left"))
    rest = rows.select("number", F.col("row").dropFields("text").alias("row"))
    whole = F.col("row").withField("text", F.col("left")).withField("n_chars", F.length("left").cast("long"))
    return rest.join(left, "number").select(whole.alias("row")).select(*(F.col("row")[c].alias(c) for c in docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold the text of a benchmark item."""
    rows = numbered(docs)
    leaks = benchmark_hits(texts(rows), table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("number")).distinct()
    return rows.join(leaks, "number", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lays the tokenised documents out in training sequences: the ids of every piece, its sequence and its place there."""
    return pack_documents(docs, tokenizer_definition(), with_ids=True)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_near_copies),
    ("repeated-span removal", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the documents table; each stage's result is written to the shared checkpoint folder."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
