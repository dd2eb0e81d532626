"""Removal of repeated and nearly repeated lines across a corpus.

Lines are compared as sets of character shingles.  Equal lines form one class;
classes are signed with MinHash registers, banded, confirmed on their full sets
and joined to components.  Of each component, the first line (smallest doc_id, then
position) stays in its document and every other one is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lootaudit.llm import hashing
from lootaudit.llm.bitfilter import BitFilter, slot_of
from lootaudit.llm.linking import linked_components, register_rows, registers
from lootaudit.llm.row_keys import ROW, with_row_keys
from lootaudit.llm.scratch import Scratch

#: Texts are worked on in blocks that stay in a core's cache.
BLOCK_BYTES = 1 << 18
_CODE_STEP = np.uint64(0xD1342543DE82EF95)


#: Random parts of a line's shingles that each hash function is asked for.
BINS = 12
#: Registers that decide whether two lines are worth their full sets.
COMPARED = 48
#: Lines whose registers a task has just given and does not repeat.
REMEMBERED_LINES = 200_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small pieces of Arrow batches, so that their split lines take little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, hashing.SLICE_ROWS):
            yield batch.slice(start, hashing.SLICE_ROWS)


def split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every line of every text: index of its text, position in it, and the trimmed line."""
    lists = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    counts = np.asarray(pc.list_value_length(lists)).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return owner, place, pc.utf8_trim_whitespace(lists.flatten())


def line_ids(lines: pa.Array) -> list[bytes]:
    """128 bits for each line."""
    return [xxhash.xxh3_128_digest(line) for line in lines.cast(pa.large_binary()).to_pylist()]


def line_shingles(lines: pa.Array, size: int):
    """Blocks of (index of the first line, shingles, their bounds)."""
    for at, data, bounds in hashing.text_blocks(lines, BLOCK_BYTES):
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        yield at, *hashing.shingles((codes.astype(np.uint64) + np.uint64(1)) * _CODE_STEP, lead, size)


def _keys(ids: list[bytes]) -> np.ndarray:
    """The first half of each line id, as a number to filter by."""
    return np.frombuffer(b"".join(ids), np.int64)[::2]


def _signatures(lines: pa.Array, size: int, functions: int) -> Iterator[bytes]:
    """The registers of each line."""
    for _, values, to in line_shingles(lines, size):
        yield from register_rows(registers(hashing.binned_minima(values, to, functions // BINS, BINS))).to_pylist()


def _lines(documents: DataFrame, size: int = 0, functions: int = 0, only: BitFilter | None = None) -> DataFrame:
    """Every non-blank line, or those that may be in ``only``: doc_id, row, place, line (its id) and, once in a while and if asked for, its registers."""

    def sign(batches):
        seen: set[bytes] = set()
        for batch in _slices(batches):
            owner, place, lines = split_lines(batch.column("text"))
            full = np.flatnonzero(np.asarray(pc.binary_length(lines)))
            lines = lines.take(pa.array(full))
            ids = line_ids(lines)
            if only is not None:
                at = np.flatnonzero(only.holds(_keys(ids)))
                full, lines, ids = full[at], lines.take(pa.array(at)), [ids[i] for i in at.tolist()]
            signed: dict[int, bytes] = {}
            if functions:
                fresh = []
                for i, line in enumerate(ids):
                    if line not in seen:
                        seen.add(line)
                        fresh.append(i)
                signed = dict(zip(fresh, _signatures(lines.take(pa.array(fresh, pa.int64())), size, functions), strict=True))
            rows = pa.array(owner[full])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(rows),
                    ROW: batch.column(ROW).take(rows),
                    "place": pa.array(place[full], pa.int64()),
                    "line": pa.array(ids, pa.binary()),
                    "key": pa.array(_keys(ids)),
                    "text_bytes": pc.binary_length(lines).cast(pa.int64()),
                    "registers": pa.array([signed.get(i) for i in range(len(ids))], pa.binary()),
                }
            )
            if len(seen) > REMEMBERED_LINES:
                seen.clear()

    return documents.mapInArrow(sign, f"doc_id bigint, {ROW} bigint, place bigint, line binary, key bigint, text_bytes bigint, registers binary")


def line_sets(lines: pa.Array, size: int):
    """Blocks of (index of the first line, its distinct shingles, their bounds)."""
    for at, values, to in line_shingles(lines, size):
        yield at, *hashing.distinct(values, to)


def _texts_of(scratch: Scratch, documents: DataFrame, classes: DataFrame):
    """Reads given lines from the first row that has them."""

    def texts_of(ids: DataFrame) -> DataFrame:
        wanted = scratch.store(classes.join(ids, "id", "left_semi").select("id", "line", "key", F.col(f"first.{ROW}").alias("_first")))
        in_documents, in_lines = BitFilter(wanted, F.col("_first")), BitFilter(wanted, F.col("key"), hashed=True)

        def read(batches):
            for batch in _slices(batches):
                batch = batch.filter(pa.array(in_documents.holds(batch.column("slot"))))
                owner, _, lines = split_lines(batch.column("text"))
                ids = line_ids(lines)
                at = np.flatnonzero(in_lines.holds(_keys(ids)))
                yield pa.record_batch(
                    {
                        ROW: batch.column(ROW).take(pa.array(owner[at])),
                        "line": pa.array([ids[i] for i in at.tolist()], pa.binary()),
                        "text": lines.take(pa.array(at)).cast(pa.string()),
                    }
                )

        rows = documents.select(ROW, "text", slot_of(F.col(ROW)).alias("slot"))
        lines = rows.mapInArrow(read, f"{ROW} bigint, line binary, text string")
        found = wanted.join(lines, (wanted["line"] == lines["line"]) & (F.col("_first") == F.col(ROW)))
        return found.select("id", "text").dropDuplicates(["id"])

    return texts_of


def repeated_lines(
    documents: DataFrame, characters: int = 5, similarity_pct: int = 65, functions: int = 120, rows_per_band: int = 6, orders: int = 6
) -> DataFrame:
    """The lines to remove: one row (``_row``, ``places``) per document that loses lines.

    ``documents`` come from :func:`with_row_keys`, so that each row is a document of its
    own, also without a doc_id or with a repeated one.  ``places`` are 0-based line
    numbers, in order.  A line is compared without the white space at its ends; two lines
    are alike if their sets of ``characters``-long shingles have a Jaccard similarity of
    ``similarity_pct`` % or more.  Lines linked over any number of steps form a component,
    which keeps its first line by doc_id (nulls last) and position.  Blank lines are never
    removed.

    With the default values, lines of 60 characters are alike if one word of up to seven
    letters differs, longer lines if more does.  Each line has ``functions`` registers, cut
    in ``orders`` ways into bands of ``rows_per_band``.  A pair at exactly 65 % is proposed
    with a chance of more than 0.995, and more similar pairs with a higher one.  Unrelated
    lines of one language share 5 to 15 % of their shingles and rarely agree on a band.
    """
    scratch = Scratch(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), ROW, F.col("text").cast("string").alias("text"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW, "place")
    signed = scratch.store(
        _lines(documents, characters, functions)
        .groupBy("line")
        .agg(F.min(order).alias("first"), F.first("registers", ignorenulls=True).alias("registers"), F.max("text_bytes").alias("text_bytes"), F.first("key").alias("key"), F.count(F.lit(1)).alias("n"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    classes = scratch.store(signed.drop("registers"))
    parts = linked_components(
        scratch, signed, rows_per_band, functions, similarity_pct, _texts_of(scratch, documents, classes), partial(line_sets, size=characters), COMPARED, orders
    )
    named = classes.select("id", "line", "key", "first", "n").join(parts, classes["id"] == parts["node"], "left")
    # Stored, so that the join below is dealt on its own and a huge component can be split.
    named = scratch.store(named.where("n > 1 OR node IS NOT NULL").select("line", "key", "first", "component"))
    firsts = scratch.store(named.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("stays")))
    repeated = scratch.store(named.join(firsts, "component", "left").select("line", "key", F.coalesce("stays", "first").alias("stays")))
    scratch.drop(classes, named, firsts)
    found = _lines(documents, only=BitFilter(repeated, F.col("key"), hashed=True)).select("doc_id", ROW, "place", "line")
    removed = found.join(repeated, "line").where(order != F.col("stays"))
    return removed.groupBy(ROW).agg(F.array_sort(F.collect_list("place")).alias("places"))


def deduplicate_lines(documents: DataFrame, **parameters) -> DataFrame:
    """``documents`` with repeated lines removed from ``text``, and two new columns.

    ``lines_total`` and ``lines_removed`` count each text's lines; a null text stays
    null with no lines.  Parameters and rules are those of :func:`repeated_lines`.
    Columns of those names are replaced; all others are passed through.
    """
    documents = with_row_keys(documents)
    removed = Scratch(documents.sparkSession).store(repeated_lines(documents, **parameters).toDF("_line_row", "_line_places"))
    names = [c for c in documents.columns if c not in ("lines_total", "lines_removed")]
    breaks = F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).cast("bigint")
    # The few places are looked up by hash, so that the texts need not be sorted.
    cut = documents.join(removed.hint("shuffle_hash"), F.col(ROW) == F.col("_line_row"), "left")
    lost = F.coalesce(F.size("_line_places"), F.lit(0)).cast("bigint")
    left = F.when(F.col("_line_places").isNull(), F.col("text")).otherwise(_without_lines("_cut_text", "_line_places"))
    cut = cut.withColumn("_cut_text", F.when(F.col("_line_places").isNotNull(), F.col("text")))
    return cut.select(*[left.alias(c) if c == "text" else c for c in names], breaks.alias("lines_total"), lost.alias("lines_removed")).drop(ROW)


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Texts without the lines at the given places."""
    out = []
    for text, at in zip(texts.to_pylist(), places.to_pylist(), strict=True):
        gone = set(at or ())
        out.append(None if text is None else "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone]))
    return pa.array(out, pa.string())
