"""Link similar texts through banded MinHash registers, without forming all pairs.

An item has an ``id`` and ``registers``: one 16-bit number per hash function.
Items that agree on all registers of a band share a bucket.  Bands may take the registers
in several orders: longer bands keep unlike items apart, and more of them still catch the
like ones.  Who shares a bucket is found from 4 bytes for each band and item, sent in bundles by
band and hash range, some bands at a time; only what is in a shared bucket becomes rows.  Within a bucket

1. every item is paired with the bucket's smallest and largest id only, the
   pairs are confirmed on their full sets, and linked items become components;
2. in the buckets of four items and more that still hold several components, items of different
   components are compared, block against block: by registers first, then the
   items with a likely partner on their full sets.  A block reports only the
   links that join components.

A group of n similar items thus costs about n pairs rather than n squared, while
any two items that share a bucket are either connected or have been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit.functions.components import connected_components
from lootaudit.llm.bitfilter import BitFilter
from lootaudit.llm.hashing import mix
from lootaudit.llm.scratch import Scratch

MANTISSA_BITS = 10
#: A crowded bucket is split into blocks of so many items and so much text at most.
BLOCK_ITEMS = 1_500
BLOCK_TEXT = 4 << 20
#: Blocks are packed into groups of about so many rows or bytes, compared by one task at a time.
PACK_ROWS = 20_000
PACK_TEXT = 8 << 20
#: Hashes of one band that meet in one part.
PART_KEYS = 1_000_000
#: Items that a task gathers before it sends their band hashes.
SENT_ITEMS = 30_000
#: Marks for shared buckets, as a power of two.
SLOT_BITS = 22
#: Bands whose hashes are on disk at once.
BANDS_AT_ONCE = 48
#: Pairs whose sets are held at once while they are confirmed.
CONFIRMED_ROWS = 100

#: From texts to blocks of (index of the first text, sorted distinct values, their bounds).
SetsOf = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def registers(minima: np.ndarray) -> np.ndarray:
    """HyperMinHash registers: the leading zeros of each minimum and its next bits."""
    fraction, exponent = np.frexp(minima.astype(np.float64))
    mantissa = ((np.maximum(fraction, 0.5) * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    zeros = np.minimum(32 - exponent, 32).astype(np.uint16)
    return (zeros << np.uint16(MANTISSA_BITS)) | mantissa


def register_rows(values: np.ndarray) -> pa.Array:
    """One binary value per row of registers."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def register_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The inverse of :func:`register_rows`."""
    raw = b"".join(column.to_pylist())
    return np.frombuffer(raw, np.uint16).reshape(len(column), -1)


def band_layout(functions: int, rows_per_band: int, orders: int = 1) -> np.ndarray:
    """One row per band with the places of its registers.

    Each of ``orders`` fixed orders of all registers, the first as they are, is cut into bands.
    """
    rng = np.random.default_rng(functions)
    places = [np.arange(functions), *(rng.permutation(functions) for _ in range(orders - 1))]
    return np.concatenate(places).reshape(-1, rows_per_band)


def _band_hashes(column: pa.Array | pa.ChunkedArray, layout: np.ndarray, only: range | None = None) -> np.ndarray:
    """One row per item with a 64-bit hash for each of its bands, or of some of them."""
    registered = np.ascontiguousarray(register_matrix(column).T)
    only = range(len(layout)) if only is None else only
    factors = np.random.default_rng(layout.size).integers(0, 2**63, layout.shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(only), len(column)), np.uint64)
    for row, band in zip(keys, only, strict=True):
        row[:] = band
        for place, factor in zip(layout[band], factors[band], strict=True):
            row += registered[place] * factor
        row[:] = mix(row)
    return keys.T


def _bucket_ends(low: np.ndarray, high: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each item paired with the smallest and the largest id of its bucket."""
    a, b = np.concatenate([low, ids]), np.concatenate([ids, high])
    # The pair of both ends comes twice, once from either of them.
    keep = a != b
    keep[: len(ids)] &= ids != high
    return a[keep], b[keep]


def _meetings(items: DataFrame, layout: np.ndarray, only: range, splits: int) -> DataFrame:
    """Who meets in the buckets of some bands.

    A row with ``b`` is a pair to compare.  A row without it says that item ``a`` is in the
    bucket ``key`` of ``band``, which holds four items or more.
    """

    def send(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        ids = np.asarray(table.column("id"))
        rows = []
        for band, hashes in zip(only, _band_hashes(table.column("registers"), layout, only).T, strict=True):
            part = ((hashes >> np.uint64(32)) * np.uint64(splits)) >> np.uint64(32)
            for own in range(splits):
                at = np.flatnonzero(part == own) if splits > 1 else slice(None)
                # Steps between ids are small numbers that compress well.
                steps = np.diff(ids[at], prepend=0)
                rows.append((band * splits + own, steps.tobytes(), hashes[at].astype(np.uint32).tobytes()))
        yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["part", "ids", "keys"])

    def spread(batches):
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= SENT_ITEMS:
                yield from send(held)
                held, count = [], 0
        if count:
            yield from send(held)

    def meet(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32)
        ids = np.concatenate([np.cumsum(np.frombuffer(steps, np.int64)) for steps in table.column("ids").to_pylist()])
        ordered = np.sort(keys)
        # Most items are alone in their bucket and are left out before the rest is sorted by item.
        shared = np.zeros(1 << SLOT_BITS, bool)
        slot = np.uint32((1 << SLOT_BITS) - 1)
        shared[ordered[1:][ordered[1:] == ordered[:-1]] & slot] = True
        at = np.flatnonzero(shared[keys & slot])
        at = at[np.lexsort((ids[at], keys[at]))]
        keys, ids = keys[at], ids[at]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1)))
        size = np.diff(np.append(first, len(keys)))
        low, high, size = np.repeat(ids[first], size), np.repeat(ids[first + size - 1], size), np.repeat(size, size)
        a, b = _bucket_ends(low, high, ids)
        many = size > 3
        members = int(many.sum())
        return pa.table(
            {
                "a": pa.array(np.concatenate([a, ids[many]])),
                "b": pa.concat_arrays([pa.array(b), pa.nulls(members, pa.int64())]),
                "key": pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array((part << 32) + keys[many].astype(np.int64))]),
                "band": pa.array(np.full(len(a) + members, part // splits, np.int32)),
            }
        )

    sent = items.select("id", "registers").mapInArrow(spread, "part bigint, ids binary, keys binary")
    return sent.groupBy("part").applyInArrow(meet, "a bigint, b bigint, key bigint, band int")


def similarity(matches: np.ndarray, functions: int) -> np.ndarray:
    """Jaccard similarity from the number of equal registers.

    Two different minima fall into one register with a chance of at most
    0.18 / 2**MANTISSA_BITS for sets of equal size, less for others; the share
    of equal registers is corrected for it.
    """
    chance = 0.18 / (1 << MANTISSA_BITS)
    return np.maximum(matches / functions - chance, 0) / (1 - chance)


def least_estimate(threshold: float, functions: int) -> float:
    """An estimate that pairs at ``threshold`` miss with a chance below one in a million."""
    return threshold - 5 * (threshold * (1 - threshold) / functions) ** 0.5


def _all_sets(sets: SetsOf, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [values[a:b] for _, values, to in sets(texts) for a, b in zip(to[:-1], to[1:], strict=True)]


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate([a, b])
    # Merges two sorted runs in one pass.
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _confirmed(pairs: DataFrame, texts: DataFrame, sets: SetsOf, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of ``percent`` % or more."""

    def compare(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CONFIRMED_ROWS):
                part = batch.slice(start, CONFIRMED_ROWS)
                left, right = _all_sets(sets, part.column("_ta")), _all_sets(sets, part.column("_tb"))
                keep = [_alike(x, y, percent) for x, y in zip(left, right, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.toDF("a", "_ta"), "a").join(texts.toDF("b", "_tb"), "b")
    return both.mapInArrow(compare, "a bigint, b bigint")


def _likely(pairs: DataFrame, items: DataFrame, compared: int, least: float) -> DataFrame:
    """The pairs whose first ``compared`` registers agree well enough."""
    side = items.select("id", F.substring("registers", 1, 2 * compared))
    both = pairs.join(side.toDF("a", "_ra"), "a").join(side.toDF("b", "_rb"), "b")

    def kept(batches):
        for batch in batches:
            if batch.num_rows:
                same = (register_matrix(batch.column("_ra")) == register_matrix(batch.column("_rb"))).mean(1)
                yield batch.select(["a", "b"]).filter(pa.array(similarity(same, 1) >= least))

    return both.mapInArrow(kept, "a bigint, b bigint")


def _partners(table: pa.Table, layout: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """In a table sorted by block: each row with the later rows that may be linked with it.

    Two items meet only in the bucket of the first band on which they agree.
    """
    key, x, y, own, band, part = (np.asarray(table.column(c)) for c in ("key", "x", "y", "own", "band", "part"))
    rows = register_matrix(table.column("registers"))
    new = np.flatnonzero((np.diff(key) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0)) + 1
    for a, b in zip([0, *new.tolist()], [*new.tolist(), len(key)], strict=True):
        for i in range(a, b - 1):
            may = part[i + 1 : b] != part[i]
            if x[i] != y[i]:
                may &= own[i + 1 : b] != own[i]
            at = np.flatnonzero(may) + i + 1
            if len(at):
                same = rows[at] == rows[i]
                near = similarity(same.mean(1), 1) >= least
                first = same[near][:, layout].all(2).argmax(1)
                yield i, at[near][first == band[i]]


def _of_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """``rows`` with the columns of their item, which is looked up once and not for each of its bands."""
    held = F.collect_list(F.struct(*[c for c in rows.columns if c != "id"])).alias("_held")
    found = rows.groupBy("id").agg(held).join(items, "id")
    return found.select(*items.columns, F.inline("_held"))


_BLOCK_ORDER = [("key", "ascending"), ("x", "ascending"), ("y", "ascending"), ("id", "ascending")]


def _candidates(layout: np.ndarray, least: float):
    """The rows of a pack that have a likely partner, without their registers."""

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by(_BLOCK_ORDER)
        found = np.zeros(len(table), bool)
        for i, others in _partners(table, layout, least):
            found[others] = True
            found[i] |= len(others) > 0
        return table.select(["key", "band", "x", "y", "own", "id", "part"]).filter(pa.array(found))

    return find


def _links(layout: np.ndarray, least: float, sets: SetsOf, percent: int):
    """The confirmed links of a pack that join two components, at most one per pair joined."""

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by(_BLOCK_ORDER)
        values = _all_sets(sets, table.column("text"))
        ids, part = table.column("id").to_pylist(), table.column("part").to_pylist()
        parent: dict[int, int] = {}

        def root(p: int) -> int:
            while (up := parent.get(p, p)) != p:
                parent[p] = p = parent.get(up, up)
            return p

        left, right = [], []
        for i, others in _partners(table, layout, least):
            for j in others.tolist():
                p, q = root(part[i]), root(part[j])
                if p != q and _alike(values[i], values[j], percent):
                    parent[max(p, q)] = min(p, q)
                    left.append(ids[i])
                    right.append(ids[j])
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return find


def linked_components(
    scratch: Scratch,
    items: DataFrame,
    rows_per_band: int,
    functions: int,
    percent: int,
    texts_of: Callable[[DataFrame], DataFrame],
    sets: SetsOf,
    compared: int | None = None,
    orders: int = 1,
) -> DataFrame:
    """One row (``node``, ``component``) for every item that is linked with another.

    ``items`` has ``id`` (bigint, unique), ``registers`` and ``text_bytes``; it is stored in
    ``scratch`` and removed when it has served.  ``texts_of`` takes a table of ids and returns ``id`` and
    ``text``; ``sets`` turns texts into sets.  Items are linked if their sets have a
    Jaccard similarity of ``percent`` % or more.  ``compared`` is how many registers
    decide whether a pair is worth its full sets; fewer are less to move.  ``orders`` is
    how many times all registers are cut into bands, see :func:`band_layout`.
    """
    least = least_estimate(percent / 100, functions)
    compared = compared or functions
    layout = band_layout(functions, rows_per_band, orders)
    splits = items.count() // PART_KEYS + 1
    some = [range(at, min(at + BANDS_AT_ONCE, len(layout))) for at in range(0, len(layout), BANDS_AT_ONCE)]
    rounds = [scratch.store(_meetings(items, layout, bands, splits)) for bands in some]
    met = reduce(DataFrame.union, rounds)
    members = scratch.store(met.where("b IS NULL").select("key", "band", F.col("a").alias("id")))
    # Like items meet in many buckets.
    stars = scratch.store(met.where("b IS NOT NULL").select("a", "b").distinct())
    scratch.drop(*rounds)
    # Only items with company in a bucket are looked at from here on.
    paired = BitFilter(stars.select(F.explode(F.array("a", "b")).alias("id")), F.col("id"))
    every, items = items, scratch.store(paired.keep(items.select("id", "registers", "text_bytes"), F.col("id")))
    scratch.drop(every)

    likely = scratch.store(_likely(stars, items, compared, least_estimate(percent / 100, compared)))
    texts = texts_of(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    links = scratch.store(_confirmed(likely, texts, sets, percent))
    parts = scratch.store(connected_components(links, "a", "b"))

    sizes = items.select("id", "text_bytes")
    # With up to three items in a bucket, all its pairs have been compared by now.
    placed = members.join(parts, members["id"] == parts["node"], "left").select(
        "key", "band", "id", F.coalesce("component", "id").alias("part")
    )
    split = placed.groupBy("key").agg(F.min("part").alias("_low"), F.max("part").alias("_high")).where("_low < _high")
    crowded = scratch.store(_of_items(placed.join(split.select("key"), "key"), sizes))
    scratch.drop(members, stars, likely, links)
    blocks = F.greatest(F.count(F.lit(1)) / BLOCK_ITEMS, F.sum("text_bytes") / BLOCK_TEXT, F.lit(1))
    rest = crowded.drop("text_bytes").join(crowded.groupBy("key").agg(F.ceil(blocks).cast("int").alias("blocks")), "key")
    meetings = rest.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]

    def packed(rows: DataFrame, packs: int) -> DataFrame:
        return rows.withColumn("pack", F.pmod(F.xxhash64("key", "x", "y"), F.lit(packs))).groupBy("pack")

    # Each item meets every block of its buckets.
    signed = _of_items(rest, items.select("id", "registers")).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    signed = signed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    columns = ["key", "band", "id", "part", "own", "registers"]
    signed = signed.select(*columns, F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    slim = "key bigint, band int, x int, y int, own int, id bigint, part bigint"
    near = packed(signed, meetings // PACK_ROWS + 1).applyInArrow(_candidates(layout, least), slim)
    near = scratch.store(near)
    if near.isEmpty():
        scratch.drop(items, crowded, near)
        return parts
    texts = texts_of(near.select("id").distinct())
    full = _of_items(near, items.join(texts, "id"))
    met = near.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).join(sizes, "id")
    packs = met.agg(F.sum(F.col("rows") * F.col("text_bytes"))).first()[0] // PACK_TEXT + 1
    late = scratch.store(packed(full, packs).applyInArrow(_links(layout, least, sets, percent), "a bigint, b bigint"))
    renamed = late.join(parts.toDF("a", "_a"), "a", "left").join(parts.toDF("b", "_b"), "b", "left")
    joined = renamed.select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b"))
    known = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    whole = scratch.store(connected_components(joined.union(known), "a", "b"))
    scratch.drop(items, crowded, near, late, parts)
    return whole
