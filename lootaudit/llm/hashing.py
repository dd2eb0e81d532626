"""Array kernels that turn a column of texts into word, shingle and MinHash values.

All functions work on the bytes of an Arrow string column, so no Python string
is created for a word or a shingle.  A text is handled whole; memory per task is
a small multiple of one block of texts (about ``BLOCK_BYTES``) or of the longest
single text.  A null text counts as an empty one.

Words are maximal runs of bytes other than the six ASCII white-space characters
(tab to carriage return, and space).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 20
LONG_WORD = 64
#: Rows of an Arrow batch that are converted at once.
SLICE_ROWS = 1_000

_rng = np.random.default_rng(20_240_607)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    v = values * np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    return v


def _powers(which: str, n: int) -> np.ndarray:
    if len(_POWERS[which]) < n:
        base = np.full(max(n, BLOCK_BYTES + 1), _STEP if which == "up" else _STEP_INVERSE)
        base[0] = 1
        _POWERS[which] = np.cumprod(base)
    return _POWERS[which][:n]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: (index of the first text, bytes, text bounds within them)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    for start in range(0, len(column), SLICE_ROWS):
        part = column.slice(start, SLICE_ROWS).cast(pa.large_string()).fill_null("")
        n = len(part)
        _, ends, data = part.buffers()
        bounds = np.frombuffer(ends, np.int64)[part.offset : part.offset + n + 1]
        every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < n:
            to = min(max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1), n)
            yield start + at, every[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
            at = to


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _IS_SPACE[data]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the range of its words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each word; ``fold_case`` treats A-Z as a-z.

    Words of up to ``LONG_WORD`` bytes are hashed together as polynomials.  Those collide
    for long words of certain regular patterns, so longer words are hashed one by one.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    if fold_case:
        data = _LOWER[data]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers("up", len(data)), out=total[1:])
    out = mix((total[ends] - total[starts]) * _powers("down", len(data) + 1)[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return out


def runs(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values, at each position where one fits."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers("up", len(values)), out=total[1:])
    return mix((total[size:] - total[:n]) * _powers("down", n))


def shingles(values: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` values; a shorter text is one run, an empty one none."""
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    to = np.concatenate([[0], np.cumsum(made)])
    every = np.zeros(len(values), np.uint64)
    fit = runs(values, size)
    every[: len(fit)] = fit
    # A text's last values begin no run of their own.
    begins = np.ones(len(values), bool)
    for k in range(1, size):
        begins[bounds[1:][counts > k] - k] = False
    out = every[begins]
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        own = values[bounds[t] : bounds[t + 1]]
        out[to[t]] = runs(own, len(own))[0] + np.uint64(len(own))
    return out, to


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted, without repeats."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a > 1:
            values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[bounds[:-1][bounds[:-1] < len(values)]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def fingerprints(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """128 bits for each text's set of distinct values, whatever their order."""
    total = np.zeros((2, len(values) + 1), np.uint64)
    np.cumsum(mix(values + _STEP), out=total[0, 1:])
    np.cumsum(mix(values ^ _STEP_INVERSE), out=total[1, 1:])
    pairs = (total[:, bounds[1:]] - total[:, bounds[:-1]]).T
    raw = np.ascontiguousarray(pairs).tobytes()
    return [raw[i : i + 16] for i in range(0, len(raw), 16)]


def minima(values: np.ndarray, bounds: np.ndarray, functions: int, only: slice = slice(None)) -> np.ndarray:
    """The least value of each of ``functions`` 32-bit hash functions over each non-empty text.

    Row i belongs to text i; empty texts have rows of the largest value.  ``only`` picks
    some of the functions.
    """
    rng = np.random.default_rng(functions)
    factor = rng.integers(0, 2**31, functions, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flip = rng.integers(0, 2**32, functions, dtype=np.uint32)
    factor, flip = factor[only], flip[only]
    functions = len(flip)
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((functions, len(bounds) - 1), 2**32 - 1, np.uint32)
    if not len(full):
        return out.T
    short = (values >> np.uint64(32)).astype(np.uint32)
    work = np.empty_like(short)
    starts = bounds[:-1][full]
    for k in range(functions):
        np.bitwise_xor(short, flip[k], out=work)
        np.multiply(work, factor[k], out=work)
        out[k, full] = np.minimum.reduceat(work, starts)
    return out.T


def binned_minima(values: np.ndarray, bounds: np.ndarray, functions: int, bins: int = 4) -> np.ndarray:
    """Like :func:`minima`, with ``functions * bins`` columns for little more than ``functions`` passes.

    Each function is asked for its least value in each of ``bins`` random parts of a text's
    values.  Columns of one function are next to each other.  Every other function parts the
    values differently, so that an uneven part does not weigh on all of them.  For a part
    without values, as short texts have, the least value of the whole text stands in.
    """
    rng = np.random.default_rng(functions)
    factor = rng.integers(0, 2**31, functions, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flip = rng.integers(0, 2**32, functions, dtype=np.uint32)
    out = np.full((functions, (len(bounds) - 1) * bins), 2**32 - 1, np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    first = np.repeat(np.arange(len(bounds) - 1) * bins, np.diff(bounds))
    parts = [first + (values >> np.uint64(8 * g)).astype(np.uint8) % np.uint8(bins) for g in range(2)]
    for k in range(functions):
        np.minimum.at(out[k], parts[k % 2], (short ^ flip[k]) * factor[k])
    out = out.reshape(functions, -1, bins)
    out = np.where(out == 2**32 - 1, out.min(2, keepdims=True), out)
    return out.transpose(1, 0, 2).reshape(-1, functions * bins)
