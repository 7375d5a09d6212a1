"""A text corpus from raw documents to training sequences, stage by stage.

Each stage takes the documents its predecessor kept, written as Parquet and read
back, so a failed run loses one stage at most:

1. ``quality``: documents that the quality model rejects go.
2. ``lines``: lines that repeat an earlier one go.
3. ``near_duplicates``: of documents with nearly equal fingerprints one stays.
4. ``packing``: what is left is cut into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm import line_dedup, packing, quality, simhash
from equiscan.llm.queries import default_tokenizer
from equiscan.llm.work import staged


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model rates more likely good than not; it is fitted to them and the folder's ``labels``."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; ``n_chars``, if there is one, counts what is left."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned.drop("dropped_lines")
    left = F.when(F.col("dropped_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", left).drop("dropped_lines")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
