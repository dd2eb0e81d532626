"""Near-duplicate documents by HyperMinHash registers.

A document is the set of its distinct word shingles.  Each hash function keeps the
least hash of the set in a 16-bit register: its leading zeros and the bits behind
them.  Bands of registers propose pairs, the share of equal registers (corrected
for chance collisions) drops most of the wrong ones, and the rest are confirmed on
the full sets.  Documents with the same set are one class from the start, so copies
are never paired.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit.llm import hashing
from lootaudit.llm.bitfilter import BitFilter, slot_of
from lootaudit.llm.linking import linked_components, register_rows, registers
from lootaudit.llm.scratch import Scratch


def shingle_sets(texts: pa.Array, words: int):
    """Blocks of (index of the first text, distinct shingles, their bounds) of lower-cased texts."""
    for at, data, bounds in hashing.text_blocks(texts):
        starts, ends, first = hashing.word_spans(data, bounds)
        values, to = hashing.shingles(hashing.word_hashes(data, starts, ends, fold_case=True), first, words)
        yield at, *hashing.distinct(values, to)


def _digests(documents: DataFrame, words: int, functions: int) -> DataFrame:
    schema = "doc_id bigint, set_id binary, n_shingles bigint, text_bytes bigint, registers binary"

    def digest(batches):
        for batch in batches:
            for at, values, bounds in shingle_sets(batch.column("text"), words):
                n = np.diff(bounds)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(at, len(n)),
                        "set_id": pa.array(hashing.fingerprints(values, bounds), pa.binary()),
                        "n_shingles": pa.array(n, pa.int64()),
                        "text_bytes": pc.binary_length(batch.column("text").slice(at, len(n))).cast(pa.int64()),
                        "registers": register_rows(registers(hashing.minima(values, bounds, functions))),
                    }
                )

    return documents.mapInArrow(digest, schema)


def _texts_of(documents: DataFrame, classes: DataFrame, words: int):
    """Reads the texts of given classes from their first document."""

    def texts_of(ids: DataFrame) -> DataFrame:
        wanted = classes.join(ids, "id", "left_semi").select("id", "set_id", F.col("doc_id").alias("_doc")).checkpoint()
        may = BitFilter(wanted, F.col("_doc"))

        def read(batches):
            for batch in batches:
                batch = batch.filter(pa.array(may.holds(batch.column("slot"))))
                for at, values, bounds in shingle_sets(batch.column("text"), words):
                    rows = batch.slice(at, len(bounds) - 1).select(["doc_id", "text"])
                    yield rows.append_column("set_id", pa.array(hashing.fingerprints(values, bounds), pa.binary()))

        rows = documents.select("doc_id", "text", slot_of(F.col("doc_id")).alias("slot"))
        texts = rows.mapInArrow(read, "doc_id bigint, text string, set_id binary")
        found = wanted.join(texts, (wanted["set_id"] == texts["set_id"]) & F.col("_doc").eqNullSafe(F.col("doc_id")))
        return found.select("id", "text").dropDuplicates(["id"])

    return texts_of


def near_duplicates(
    documents: DataFrame, words: int = 5, similarity_pct: int = 75, bands: int = 48, rows_per_band: int = 5
) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``similarity_pct`` % or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links, itself included) and
    ``kept`` (whether the document is the one that stands for its component).

    * A text of fewer than ``words`` words has its whole word sequence as its only shingle.
    * A null, empty or blank text has an empty set and is linked with nothing.
    * Documents without a doc_id are compared like any other.  They name a component,
      and are kept, only if none of its documents has an id.
    * Repeated rows all get the same answer.  Other columns are not used.

    With the default bands, a pair at exactly 75 % is proposed with a chance of
    more than 0.99999, and more similar pairs with a higher one.
    """
    scratch = Scratch(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    functions = bands * rows_per_band
    digests = scratch.store(_digests(documents, words, functions))
    signed = scratch.store(
        digests.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers"), F.max("text_bytes").alias("text_bytes"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    classes = scratch.store(signed.drop("registers"))
    slim = scratch.store(digests.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")))
    scratch.drop(digests)
    parts = linked_components(
        scratch, signed, rows_per_band, functions, similarity_pct, _texts_of(documents, classes, words), partial(shingle_sets, words=words)
    )
    named = classes.join(parts, classes["id"] == parts["node"], "left").select(
        "set_id", "doc_id", F.coalesce("component", "id").alias("part")
    )
    names = named.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(names, "part").select("set_id", "component_id")
    out = slim.join(labels, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
