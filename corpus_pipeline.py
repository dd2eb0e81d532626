"""Prepare a corpus for training: filter, deduplicate, mix and tokenise it.

Each stage takes the documents that the one before it kept, and its result is stored
before the next one starts, so a lost executor never repeats more than one stage.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")   # reads documents.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootaudit.llm.bpe import encode_texts
from lootaudit.llm.jobs import tokenizer_json
from lootaudit.llm.language_id import UNKNOWN, identify_languages, learn_profiles
from lootaudit.llm.line_dedup import deduplicate_lines
from lootaudit.llm.mixing import mix_sources, take_copies
from lootaudit.llm.near_duplicates import near_duplicates
from lootaudit.llm.row_keys import ROW, with_row_keys
from lootaudit.llm.scratch import Scratch

#: A label is wrong if the text is nearer to another language by so much of a cosine.
CLEAR_LEAD = 0.3
#: The columns that stages work on; all others travel inside one, whatever their names.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _packed(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS, F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c not in COLUMNS]).alias("_others"))


def _unpacked(packed: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs`` in their order, then those ``added``."""
    names = [c for c in docs.columns if c not in added]
    return packed.select(*[F.col(c) if c in COLUMNS else F.col(f"_others.`{c}`") for c in names], *added)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters; fills in missing labels and replaces clearly wrong ones.

    Without any label no language can be learnt, and all labels stay missing.
    """
    found = identify_languages(_packed(docs), learn_profiles(docs), label="lang")
    found = found.where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    predicted = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    label = F.when(F.col("lang_lead") >= CLEAR_LEAD, predicted).otherwise(F.coalesce("lang", predicted))
    return _unpacked(found.withColumn("lang", label), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each group of like lines; a document that loses all its text goes."""
    cut = deduplicate_lines(_packed(docs)).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _unpacked(cut.withColumn("n_chars", F.char_length("text").cast("bigint")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: the first by doc_id, nulls last."""
    rows = with_row_keys(_packed(docs))
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return _unpacked(rows.join(first.select(f"first.{ROW}"), ROW, "left_semi"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins documents until sources have their target shares of all words."""
    return _unpacked(take_copies(mix_sources(_packed(docs))), docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of each document's whole text, in place of a column ``token_ids``."""
    return _unpacked(encode_texts(_packed(docs), tokenizer_json("word_bpe_49k.json")), docs, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``.

    Each stage's result is stored in the checkpoint folder until the next one is; the last
    one stays there.
    """
    docs, scratch = spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark)
    for _, stage in STAGES:
        before, docs = docs, scratch.store(stage(spark, docs, folder))
        scratch.drop(before)
    return docs
