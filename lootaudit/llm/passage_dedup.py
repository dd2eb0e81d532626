"""Removal of passages that repeat anywhere in a corpus, by fixed-block anchors.

Every document is cut into blocks that do not overlap, about half a window long, so
each window holds one whole block.  A window can only repeat if its block's words occur
a second time at any position:

1. every rolling run of block length is sent, as 4 bytes, to the part of the hash range
   it belongs to; the parts report the blocks that occur again;
2. around those blocks only, the hashes of whole windows are compared in the same way,
   which extends each hit to the maximal exact repeats around it.

A task reports each hash once per batch with a mark if it was repeated there, so a
passage shared by a third of all documents does not pile up in one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit.llm import hashing
from lootaudit.llm.bitfilter import BitFilter
from lootaudit.llm.row_keys import ROW, with_row_keys
from lootaudit.session import checkpoint_dir

#: Text bytes whose hashes meet in one part, and hashes that a task gathers before it sends them.
PART_BYTES = 12_000_000
BATCH_HASHES = 1_000_000
_LOW = np.uint64((1 << 30) - 1)


def _word_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of (index of the first text, word hashes, bounds of each text's words)."""
    for at, data, bounds in hashing.text_blocks(texts):
        starts, ends, first = hashing.word_spans(data, bounds)
        yield at, hashing.word_hashes(data, starts, ends, fold_case=False), first


def _text_runs(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, with each one's text and place."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return hashing.runs(words, size)[first[:-1][text] + place] if len(text) else np.zeros(0, np.uint64), text, place


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def _block_key(hashes: np.ndarray, parts: int) -> np.ndarray:
    """What identifies a block: its part and 30 more bits; wrong hits fall away in the second step."""
    return _part(hashes, parts) << 30 | (hashes & _LOW).astype(np.int64)


def _repeated_blocks(documents: DataFrame, size: int, parts: int) -> DataFrame:
    """Keys of the blocks whose words occur at another position too."""

    def send(hashes: np.ndarray, aligned: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(hashes)
        hashes, aligned = hashes[order], aligned[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        marks = np.bitwise_or.reduceat(aligned.astype(np.uint64), first)
        marks |= (np.diff(np.append(first, len(hashes))) > 1).astype(np.uint64) << np.uint64(1)
        hashes = hashes[first]
        values = ((hashes & _LOW) << np.uint64(2) | marks).astype(np.uint32)
        own, cuts = np.unique(_part(hashes, parts), return_index=True)
        ends = np.append(cuts[1:], len(values))
        blobs = [values[a:b].tobytes() for a, b in zip(cuts.tolist(), ends.tolist(), strict=True)]
        return pa.record_batch({"part": pa.array(own, pa.int64()), "hashes": pa.array(blobs, pa.binary())})

    def probe(batches):
        held, count = [], 0
        for batch in batches:
            for _, words, first in _word_blocks(batch.column("text")):
                hashes, _, place = _text_runs(words, first, size)
                held.append((hashes, place % size == 0))
                count += len(hashes)
                if count > BATCH_HASHES:
                    yield send(*map(np.concatenate, zip(*held, strict=True)))
                    held, count = [], 0
        if count:
            yield send(*map(np.concatenate, zip(*held, strict=True)))

    def meet(table: pa.Table) -> pa.Table:
        values = np.sort(np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint32))
        key = values >> np.uint32(2)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        marks = np.bitwise_or.reduceat(values & np.uint32(3), first)
        again = (np.diff(np.append(first, len(key))) > 1) | (marks >= 2)
        found = key[first][again & (marks & 1 == 1)].astype(np.int64)
        return pa.table({"block": pa.array(table.column("part")[0].as_py() << 30 | found, pa.int64())})

    sent = documents.select("text").mapInArrow(probe, "part bigint, hashes binary")
    return sent.groupBy("part").applyInArrow(meet, "block bigint")


def _blocks_to_check(documents: DataFrame, repeated: DataFrame, size: int, parts: int) -> DataFrame:
    """Per document, the places of its own blocks that occur again."""

    def blocks(batches):
        for batch in batches:
            for at, words, first in _word_blocks(batch.column("text")):
                hashes, text, place = _text_runs(words, first, size)
                own = place % size == 0
                yield pa.record_batch(
                    {
                        "doc": batch.column("doc").take(pa.array(text[own] + at)),
                        "place": pa.array(place[own], pa.int32()),
                        "block": pa.array(_block_key(hashes[own], parts)),
                    }
                )

    every = documents.select("doc", "text").mapInArrow(blocks, "doc bigint, place int, block bigint")
    near = BitFilter(repeated, F.col("block")).keep(every, F.col("block"))
    return near.join(repeated, "block", "left_semi").groupBy("doc").agg(F.collect_set("place").alias("places"))


def _spans(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places as runs: a document and a (start, end) for each run."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + 1)
    last = np.append(new[1:], True)[: len(new)]
    return docs[new], np.stack([places[new], places[last] + 1], axis=1).astype(np.int32)


def _grouped(keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per key (``part``) with the bytes of its values in every column."""
    order = np.argsort(keys, kind="stable")
    own, cuts = np.unique(keys[order], return_index=True)
    groups = np.split(order, cuts[1:]) if len(own) else []
    packed = {name: pa.array([values[g].tobytes() for g in groups], pa.binary()) for name, values in columns.items()}
    return pa.record_batch({"part": pa.array(own, pa.int64())} | packed)


def _values(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(b for b in table.column(column).to_pylist() if b), kind)


def _repeated_windows(rows: DataFrame, window: int, size: int, parts: int) -> DataFrame:
    """Per document, the packed spans of places where a repeated window starts.

    ``rows`` has ``doc``, ``text`` and the ``places`` of the blocks to check.  Hashes meet
    by hash range; what they find travels on in bundles for ranges of documents.
    """

    def bundle(docs: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
        return _grouped(docs % parts, docs=docs, spans=spans)

    def send(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        settled = counts[which] > 1
        own, spans = _spans(docs[settled], places[settled])
        done = _grouped(parts + own % parts, docs=own, spans=spans)
        yield done.add_column(1, "hashes", pa.nulls(len(done), pa.binary()))
        # One place stands for each hash; a negative one is settled and only tells the others.
        first.sort()
        places = np.where(settled, -1 - places, places)[first].astype(np.int32)
        yield _grouped(_part(hashes[first], parts), hashes=hashes[first], docs=docs[first], spans=places)

    def windows(batches):
        held, count = [], 0
        for batch in batches:
            docs = np.asarray(batch.column("doc"))
            blocks = batch.column("places")
            for at, words, first in _word_blocks(batch.column("text")):
                hashes, text, place = _text_runs(words, first, window)
                ends = np.searchsorted(text, np.arange(len(first)))
                near = np.zeros(len(hashes) + 1, np.int32)
                for t, own in enumerate(blocks.slice(at, len(first) - 1).to_pylist()):
                    a, b = ends[t], ends[t + 1]
                    if a < b:
                        own = np.array(own, np.int64)
                        np.add.at(near, a + np.clip(own - (window - size), 0, b - a), 1)
                        np.add.at(near, a + np.clip(own + 1, 0, b - a), -1)
                near = np.cumsum(near[:-1]) > 0
                held.append((hashes[near], docs[text[near] + at], place[near]))
                count += int(near.sum())
                if count > BATCH_HASHES:
                    yield from send(*map(np.concatenate, zip(*held, strict=True)))
                    held, count = [], 0
        if count:
            yield from send(*map(np.concatenate, zip(*held, strict=True)))

    def meet(table: pa.Table) -> pa.Table:
        docs, spans = _values(table, "docs", np.int64), _values(table, "spans", np.int32)
        if table.column("part")[0].as_py() < parts:
            hashes = _values(table, "hashes", np.uint64)
            order = np.argsort(hashes)
            same = hashes[order][1:] == hashes[order][:-1]
            again = np.zeros(len(hashes), bool)
            again[order[1:][same]] = True
            again[order[:-1][same]] = True
            again &= spans >= 0
            docs, spans = _spans(docs[again], spans[again])
        return pa.Table.from_batches([bundle(docs, spans.reshape(-1, 2))])

    def gather(table: pa.Table) -> pa.Table:
        docs, spans = _values(table, "docs", np.int64), _values(table, "spans", np.int32).reshape(-1, 2)
        return pa.Table.from_batches([_grouped(docs, spans=spans)])

    sent = rows.mapInArrow(windows, "part bigint, hashes binary, docs binary, spans binary")
    found = sent.groupBy("part").applyInArrow(meet, "part bigint, docs binary, spans binary")
    return found.groupBy("part").applyInArrow(gather, "part bigint, spans binary").withColumnRenamed("part", "doc")


def _keep_words(rows: DataFrame, window: int) -> DataFrame:
    """Rows with ``text`` reduced to the words outside all ``spans``, and both word counts."""
    names = [c for c in rows.columns if c not in ("_passage_text", "_passage_spans", "n_words", "n_removed", "text")]

    def cut(batches):
        for batch in batches:
            texts, spans = batch.column("_passage_text"), batch.column("_passage_spans").to_pylist()
            for at, data, bounds in hashing.text_blocks(texts):
                starts, ends, first = hashing.word_spans(data, bounds)
                raw, kept, removed = data.tobytes(), [], []
                for t, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    stay = np.ones(b - a, bool)
                    for x, y in np.frombuffer(spans[at + t] or b"", np.int32).reshape(-1, 2).tolist():
                        stay[x : y + window - 1] = False
                    own = zip(starts[a:b][stay].tolist(), ends[a:b][stay].tolist(), strict=True)
                    kept.append(b" ".join([raw[x:y] for x, y in own]))
                    removed.append(b - a - int(stay.sum()))
                out = batch.slice(at, len(kept)).select(names)
                out = out.append_column("text", pa.array(kept, pa.binary()).cast(pa.string()))
                out = out.append_column("n_words", pa.array(np.diff(first), pa.int64()))
                yield out.append_column("n_removed", pa.array(removed, pa.int64()))

    zero = F.lit(0).cast("bigint")
    schema = rows.select(*names, F.lit("").alias("text"), zero.alias("n_words"), zero.alias("n_removed")).schema
    return rows.select(*names, "_passage_text", "_passage_spans").mapInArrow(cut, schema)


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """``documents`` without the words of any ``window`` consecutive words that also start elsewhere.

    Elsewhere is any other position of any document, the same one included; all copies
    go.  ``text`` becomes the words that stay, joined by one space; ``n_words`` and
    ``n_removed`` count words before and removed.  A null text becomes an empty one.  Texts shorter than
    the window stay whole.  Each row is a document of its own, also without a doc_id or
    with a repeated one.
    Other columns are passed through, except those two names.
    """
    checkpoint_dir(documents.sparkSession)
    size = (window + 1) // 2
    names = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    documents = with_row_keys(documents)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = documents.select(F.col(ROW).alias("doc"), text.alias("text"))
    parts = int((slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1)
    repeated = _repeated_blocks(slim, size, parts).checkpoint()
    blocks = _blocks_to_check(slim, repeated, size, parts).checkpoint()
    near = BitFilter(blocks, F.col("doc")).keep(slim, F.col("doc")).join(blocks, "doc")
    windows = (blocks.agg(F.sum(F.size("places"))).first()[0] or 0) * size
    found = _repeated_windows(near, window, size, windows // (PART_BYTES // 8) + 1)
    spans = found.withColumnRenamed("spans", "_passage_spans").checkpoint()

    rows = documents.select(*names, text.alias("_passage_text"), F.col(ROW).alias("_passage_doc"))
    with_spans = BitFilter(spans, F.col("doc"))
    changed = with_spans.keep(rows, F.col("_passage_doc")).join(spans, F.col("_passage_doc") == spans["doc"], "left").drop("doc")
    others = with_spans.keep(rows, F.col("_passage_doc"), held=False).withColumn("_passage_spans", F.lit(None).cast("binary"))
    return _keep_words(changed.unionByName(others).drop("_passage_doc"), window)
