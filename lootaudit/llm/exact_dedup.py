"""Exact duplicates by polynomial fingerprints that combine from chunk to chunk.

A text without its white space is hashed in chunks; the hash of two joined pieces is
the first one shifted by the second's length plus the second, so a huge document
needs no pass of its own.  Texts with equal fingerprints are then compared chunk by
chunk: a group is sound if the least and the greatest text of every chunk are the
same, which Spark aggregates without bringing a group's texts together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit.llm import hashing
from lootaudit.llm.bitfilter import BitFilter
from lootaudit.session import checkpoint_dir

CHUNK_BYTES = 1 << 16
_PRIME = (1 << 31) - 1
_BASES = (1_103_515_245, 1_566_083_941)
_POWERS = [np.array([pow(base, i, _PRIME) for i in range(CHUNK_BYTES)], np.uint64) for base in _BASES]


def combine(left: int, right: int, right_bytes: int, base: int) -> int:
    """The hash of two joined pieces from the hashes of both."""
    return (left * pow(base, right_bytes, _PRIME) + right) % _PRIME


def chunk_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For each base, the hash of every chunk; chunks are adjacent, non-empty and cover ``data``."""
    power = np.repeat(ends, ends - starts) - 1 - np.arange(len(data))
    codes = data.astype(np.uint64) + np.uint64(1)
    return [np.add.reduceat(codes * table[power], starts) % np.uint64(_PRIME) for table in _POWERS]


def normalised(texts: pa.Array):
    """Blocks of (index of the first text, bytes without white space, text bounds)."""
    for at, data, bounds in hashing.text_blocks(texts):
        keep = ~hashing.is_space(data)
        yield at, data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def fingerprints(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 62-bit fingerprint of each text."""
    sizes = np.diff(bounds)
    chunks = -(-sizes // CHUNK_BYTES)
    first = np.cumsum(chunks) - chunks
    starts = np.repeat(bounds[:-1], chunks) + (np.arange(chunks.sum()) - np.repeat(first, chunks)) * CHUNK_BYTES
    ends = np.minimum(starts + CHUNK_BYTES, np.repeat(bounds[1:], chunks))
    out = np.zeros(len(sizes), np.int64)
    if not len(starts):
        return out
    for base, hashes in zip(_BASES, chunk_hashes(data, starts, ends), strict=True):
        own = np.zeros(len(sizes), np.int64)
        own[chunks > 0] = hashes[first[chunks > 0]]
        for t in np.flatnonzero(chunks > 1).tolist():
            total = int(own[t])
            for c in range(first[t] + 1, first[t] + chunks[t]):
                total = combine(total, int(hashes[c]), int(ends[c] - starts[c]), base)
            own[t] = total
        out = (out << 31) | own
    return out


def _digests(documents: DataFrame) -> DataFrame:
    def digest(batches):
        for batch in batches:
            for at, data, bounds in normalised(batch.column("text")):
                n = len(bounds) - 1
                raw = data.tobytes()
                digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(at, n),
                        "points": batch.column("points").slice(at, n),
                        "print": pa.array(fingerprints(data, bounds)),
                        "bytes": pa.array(np.diff(bounds), pa.int64()),
                        "text_sha256": pa.array(digests, pa.string()),
                    }
                )

    points = F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("points")
    return documents.select("doc_id", "text", points).mapInArrow(
        digest, "doc_id bigint, points bigint, print bigint, bytes bigint, text_sha256 string"
    )


def _unequal_groups(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """The (print, bytes) groups whose texts are not all the same."""
    may = BitFilter(repeated, F.xxhash64("print", "bytes"))

    def chunks(batches):
        for batch in batches:
            for _, data, bounds in normalised(batch.column("text")):
                prints, raw = fingerprints(data, bounds).tolist(), data.tobytes()
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    starts = range(a, b, CHUNK_BYTES)
                    yield pa.record_batch(
                        {
                            "print": pa.array([prints[i]] * len(starts), pa.int64()),
                            "bytes": pa.array([b - a] * len(starts), pa.int64()),
                            "chunk": pa.array(range(len(starts)), pa.int64()),
                            "piece": pa.array([raw[s : min(s + CHUNK_BYTES, b)] for s in starts], pa.binary()),
                        }
                    )

    pieces = documents.select("text").mapInArrow(chunks, "print bigint, bytes bigint, chunk bigint, piece binary")
    pieces = may.keep(pieces, F.xxhash64("print", "bytes"))
    spread = pieces.groupBy("print", "bytes", "chunk").agg(F.min("piece").alias("least"), F.max("piece").alias("most"))
    return spread.where("least <> most").select("print", "bytes").distinct()


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal once ASCII white space is deleted.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document of its group
    with the most code points in the original text, then the smallest doc_id),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.

    Null, empty and blank texts are equal.  A document without a doc_id stays only if
    its group has no other of that length; repeated rows of the document that stays are
    all marked ``kept``.  Other columns are not used.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    digests = _digests(documents).checkpoint()
    repeated = digests.groupBy("print", "bytes").count().where("count > 1").select("print", "bytes")
    unequal = _unequal_groups(documents, repeated).checkpoint()
    # Counted before the join, so that a huge group is one row per task from here on.
    best = F.min(F.struct((-F.col("points")).alias("p"), F.col("doc_id").isNull().alias("n"), "doc_id"))
    texts = digests.groupBy("print", "bytes", "text_sha256").agg(best.alias("_best"), F.count(F.lit(1)).alias("_rows")).checkpoint()
    # Groups that a chance collision has merged are told apart by their SHA-256.
    apart = unequal.select("print", "bytes", F.lit(True).alias("_apart"))
    keyed = texts.join(apart, ["print", "bytes"], "left").withColumn("tie", F.when(F.col("_apart"), F.col("text_sha256")).otherwise(""))
    key = ["print", "bytes", "tie"]
    merged = keyed.groupBy(*key).agg(F.min("_best").alias("_best"), F.sum("_rows").alias("group_size"))
    groups = keyed.drop("_best").join(merged, key).select("print", "bytes", "text_sha256", "_best", "group_size").checkpoint()
    key = ["print", "bytes", "text_sha256"]
    return digests.join(groups, key).select(
        "doc_id",
        F.col("_best.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("_best.doc_id")).alias("kept"),
        "text_sha256",
    )
