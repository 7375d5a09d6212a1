"""The corpus operators applied to a folder of Parquet tables: ``documents``, ``labels``, ``pages``, ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm import archives, embeddings, exact_dedup, licences, line_dedup, neighbours, packing, quality, simhash, token_files, whitening, word_table
from equiscan.llm.work import shared_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup.exact_duplicates(_documents(spark, folder))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by similarity fingerprint."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle_words=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's place and checksum."""
    path = shared_folder(spark)
    token_files.write_token_files(_documents(spark, folder), path, default_tokenizer())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens: where each piece of each document went."""
    return packing.pack(_documents(spark, folder), default_tokenizer()).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def corpus_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document through the distinct-word table and decode it again; digests of both."""
    decoded = word_table.encode_corpus(_documents(spark, folder), default_tokenizer(), decoded=True)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def held_out(doc_id):
    """Every third document by checksum of its id: kept from fitting, to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, from a model fitted without the held-out documents' labels."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and statements in every document."""
    return licences.scan_licences(_documents(spark, folder))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return embeddings.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.9)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back and return the merged capture index.

    The pages carry no capture time; their ids number them in crawl order, one a second.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = shared_folder(spark)
    archives.write_archives(pages.withColumn("captured_at", F.timestamp_seconds(F.col("page_id") + 1_704_067_200)), path)
    return archives.read_captures(spark, path)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one, and how many each lost."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight largest components, at variance 1."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), components=8)
