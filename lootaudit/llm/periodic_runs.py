"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a longest stretch in which words that lie a period apart are the same.  Every
run holds a Lyndon word as long as its period, under the usual order of words or under
the reverse one.  So the longest Lyndon word at each place, for both orders, is the list
of all candidates; each is extended to both sides as far as the words agree.

The Lyndon words come from the grouping that begins Baier's suffix sorter: suffixes are
grouped by their first word, and going down from the greatest group, each suffix joins
its group's word to the one of the nearest smaller suffix before it.  In the end a
suffix's group is that of its longest Lyndon prefix.

Only stretches whose word groups occur twice in the same text can hold a run, so most
text is passed over at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lyndon_lengths(ranks: list[int]) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place of ``ranks``.

    ``ranks`` are the numbers 0 to m - 1 with none left out.
    """
    n, groups = len(ranks), max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, r in enumerate(ranks):
        members[r].append(i)
    group, length = list(ranks), [1] * groups
    below = list(range(-1, groups - 1))
    above = list(range(1, groups + 1))
    settled, before = bytearray(n), [-1] * n
    out = np.zeros(n, np.int64)
    g = groups - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        out[own] = length[g]
        for i in own:
            settled[i] = 1
        # How many suffixes of this group have each unsettled suffix as the nearest before them.
        pointed: dict[int, int] = {}
        for i in own:
            p = i - 1
            while p >= 0 and settled[p]:
                p = before[p]
            before[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        split: dict[tuple[int, int], list[int]] = {}
        for p, times in pointed.items():
            split.setdefault((-times, group[p]), []).append(p)
        # The more often a group's word follows, the greater the suffix, so those go highest.
        for times, old in sorted(split):
            new = len(members)
            moved = split[times, old]
            members.append(moved)
            length.append(length[old] - times * length[g])
            for p in moved:
                group[p] = new
            top = above[old]
            below.append(old)
            above.append(top)
            above[old] = new
            if top < len(below) - 1:
                below[top] = new
        g = below[g]
    return out


class CommonExtensions:
    """How far the words from two places on, or back from them, are the same.

    Stretches of 1, 2, 4, ... words get a number each, equal for equal ones.
    """

    def __init__(self, ranks: np.ndarray):
        self._names = [ranks]
        size = 1
        while 2 * size <= len(ranks):
            last = self._names[-1]
            pairs = last[: len(last) - size].astype(np.int64) * (int(last.max()) + 1) + last[size:]
            self._names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
            size *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and from the later ``b`` on."""
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self._names))):
            names = self._names[k]
            at = np.flatnonzero(b + done < len(names))
            same = names[(a + done)[at]] == names[(b + done)[at]]
            done[at[same]] += 1 << k
        return done

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words before ``a`` and before the later ``b``."""
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self._names))):
            names = self._names[k]
            at = np.flatnonzero(a - done >= 1 << k)
            same = names[(a - done)[at] - (1 << k)] == names[(b - done)[at] - (1 << k)]
            done[at[same]] += 1 << k
        return done


def _runs_within(ranks: np.ndarray, least: int) -> np.ndarray:
    """All runs of a stretch as rows of start, length and period."""
    same = CommonExtensions(ranks)
    found = []
    for order in (ranks, ranks.max() - ranks):
        period = lyndon_lengths(order.tolist())
        at = np.arange(len(ranks))
        start = at - same.back(at, at + period)
        length = at + period + same.ahead(at, at + period) - start
        keep = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start[keep], length[keep], period[keep]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _stretches(numbers: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Ranges of words outside of which no run can lie, none of which cuts a run.

    In a run of r words and period q, r - q - g + 1 places in a row start a group of g =
    ``least`` / 2 words that comes again within q words.  As r is 2 q or more, a row of k
    such places can only belong to runs with periods below k + g.
    """
    size = max(least // 2, 1)
    count = len(numbers) - size + 1
    bits = max(int(numbers.max()).bit_length(), 1)
    groups, used = numbers[:count], bits
    for i in range(1, size):
        if used + bits > 62:
            groups, used = np.unique(groups, return_inverse=True)[1], count.bit_length()
        groups, used = groups << bits | numbers[i : i + count], used + bits
    order = np.argsort(groups, kind="stable")
    again = groups[order[1:]] == groups[order[:-1]]
    ahead = np.zeros(count + 2, np.int64)
    ahead[order[:-1][again] + 1] = (order[1:] - order[:-1])[again]
    steps = np.diff((ahead > 0).astype(np.int8))
    first, last = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    if not len(first):
        return []
    reach = last - first + size - 1
    nearest = np.minimum.reduceat(np.where(ahead > 0, ahead, len(numbers))[1:], first)
    near = nearest <= reach
    cover = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(cover, first[near], 1)
    np.add.at(cover, np.minimum((last + reach + size)[near], len(numbers)), -1)
    edges = np.diff(np.concatenate([[0], (np.cumsum(cover) > 0).astype(np.int8)]))
    return list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True))


def find_runs(words: list[bytes], least: int = 12) -> np.ndarray:
    """All runs of ``least`` words or more in a text: rows of start, length and period.

    Sorted by start, then period, which is each run's smallest; a run holds its period at
    least twice.
    """
    found = [np.zeros((0, 3), np.int64)]
    if len(words) >= max(least, 2):
        names: dict[bytes, int] = {}
        numbers = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
        for a, b in _stretches(numbers, least):
            ranks = np.unique(numbers[a:b], return_inverse=True)[1].astype(np.int32)
            found.append(_runs_within(ranks, least) + [a, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def first_periods(count: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``count`` words stay if every run is cut down to its first period."""
    gone = np.zeros(count + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(gone[:-1]) == 0


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``.

    Words are maximal stretches without ASCII white space.  ``runs`` lists every run of
    ``least`` words or more with its ``start`` (word number from 0), ``length`` and
    ``period`` in words, sorted by start, then period.  ``collapsed`` joins by one space
    the words that no run holds after its first period.  A null, empty or blank text has
    no runs and collapses to an empty one.  Columns of those two names are replaced; all
    others are passed through, repeated rows too.
    """
    names = [c for c in documents.columns if c not in ("runs", "collapsed")]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, texts = [], []
            for text in batch.column(batch.num_columns - 1):
                words = (text.as_py() or "").encode().split()
                runs = find_runs(words, least)
                if len(runs):
                    stay = first_periods(len(words), runs).tolist()
                    words = [w for w, s in zip(words, stay, strict=True) if s]
                listed.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()])
                texts.append(b" ".join(words))
            columns = [*map(batch.column, range(len(names))), pa.array(listed, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "runs", "collapsed"])

    none = F.lit(None).cast("array<struct<start: bigint, length: bigint, period: bigint>>")
    schema = documents.select(*names, none.alias("runs"), F.lit("").alias("collapsed")).schema
    return documents.select(*names, F.col("text").cast("string").alias("_run_text")).mapInArrow(collapse, schema)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and hashes of all runs and of the collapsed text.

    Of equally long runs, the first by start, then period, is given; without runs its four
    columns are null.  ``exponent_milli`` is how often it holds its period, in thousandths.
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapsed.select("doc_id", "collapsed", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_top"), F.array_join(lines, "").alias("_lines"))
    return rows.select(
        "doc_id",
        "n_runs",
        F.col("_top.start").alias("start"),
        (-F.col("_top.n")).alias("length"),
        F.col("_top.period").alias("period"),
        F.expr("-_top.n * 1000 div _top.period").alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
