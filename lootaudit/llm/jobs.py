"""Corpus jobs: each reads its table from a folder and runs one operator over all of it."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootaudit.llm.bpe import encode_texts, token_digests
from lootaudit.llm.exact_dedup import exact_duplicates
from lootaudit.llm.language_id import held_out, identify_languages, learn_profiles
from lootaudit.llm.line_dedup import deduplicate_lines
from lootaudit.llm.mixing import mix_sources
from lootaudit.llm.near_duplicates import near_duplicates
from lootaudit.llm.neighbours import nearest_neighbours
from lootaudit.llm.passage_dedup import remove_repeated_passages
from lootaudit.llm.sharding import shuffle_into_shards
from lootaudit.llm.token_counts import count_tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated and nearly repeated lines removed."""
    return deduplicate_lines(_table(spark, folder, "documents"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 in turn takes."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that differ in white space at most."""
    return exact_duplicates(_table(spark, folder, "documents"))


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle over 40 shards of equal row counts."""
    dealt = shuffle_into_shards(_table(spark, folder, "documents"), shards=40)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four in five of the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    known = documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    found = identify_languages(documents.drop("lang"), learn_profiles(known))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and hashes of the ids and the decoded text of every document."""
    tokenizer = tokenizer_json("word_bpe_49k.json")
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(encode_texts(documents, tokenizer), tokenizer)


def run_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 or more words that repeat in the corpus."""
    cut = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one by id, found among all vectors."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), asks=F.col("vec_id") % 100 == 0)


def run_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(documents, tokenizer_json("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
