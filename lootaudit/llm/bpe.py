"""BPE encoding of a corpus that encodes repeated pieces of text once.

Texts are cut into chunks at borders that depend only on the text around them: a
border may follow white space, where a rolling hash of the bytes before it says so.
The same passage is therefore cut alike in every document, and a worker encodes each
distinct chunk once.  A new chunk is put together from its words, which are remembered
too, so only new words go through the tokenizer.  What can tie tokens together across a border is the characters
next to it: for each such combination, the two chunks are encoded once more as one
text.  If that disagrees with the two encodings put together, the border is given up
wherever it occurs and its chunks are encoded as one, so the ids are exact.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit.llm import hashing

#: Distinct chunks, and words, that a worker remembers before it starts afresh; bounds its memory.
MEMORY_CHUNKS = 400_000
#: A worker without tasks for so long gives its memory back.
IDLE_SECONDS = 5
#: New words that go through the tokenizer as one text.
JOINED = 50
#: Bytes that the rolling hash looks at, and how many of 8 possible borders it takes.
WINDOW = 4
TAKEN_OF_EIGHT = 4


#: Texts that are decoded at once.
DECODED_ROWS = 200


def load_tokenizer(tokenizer_json: str):
    """A tokenizer as stored, without truncation or padding.

    Spark already runs a task per core, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def joint_encoder(tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Gives each text of a list its ids, many texts at once.

    A tokenizer takes about as long for a word as for ten, so short texts are encoded as
    one with a special token in between, which parts them like the end of a text does.
    """

    def each(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    parting = None
    for number, token in tokenizer.get_added_tokens_decoder().items():
        mark = token.content
        if token.special and not token.normalized and each([f"a {mark} b"])[0] == [*each(["a "])[0], number, *each([" b"])[0]]:
            parting = number, mark

    def encode(texts: list[str]) -> list[list[int]]:
        if parting is None:
            return each(texts)
        number, mark = parting
        groups = [texts[i : i + JOINED] for i in range(0, len(texts), JOINED)]
        joined = [mark.join(g) for g in groups]
        out = []
        for group, text, ids in zip(groups, joined, each(joined), strict=True):
            if text.count(mark) != len(group) - 1:
                out += each(group)
                continue
            at = -1
            for _ in range(len(group) - 1):
                to = ids.index(number, at + 1)
                out.append(ids[at + 1 : to])
                at = to
            out.append(ids[at + 1 :])
        return out

    return encode


def possible_borders(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places within texts where a word follows white space, and whether a chunk may start there."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    space = hashing.is_space(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    after = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:-1]) + 1
    after = after[after >= WINDOW]
    rolling = sum(data[after - i].astype(np.uint64) << np.uint64(8 * i - 8) for i in range(1, WINDOW + 1))
    return after, (hashing.mix(rolling + np.uint64(1)) & np.uint64(7)) < TAKEN_OF_EIGHT


def _border_contexts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The character after each border, the white space before it and the bytes before that, as one number."""
    padded = np.concatenate([np.zeros(4, np.uint8), data, np.zeros(4, np.uint8)]).astype(np.uint64)
    lead = padded[at + 4]
    after = lead
    for i, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
        after = after << np.uint64(8) | np.where(lead >= least, padded[at + 4 + i], 0).astype(np.uint64)
    last = padded[at + 2]
    wide = np.where(last >= 0x80, padded[at + 1] << np.uint64(8) | padded[at], 0).astype(np.uint64)
    return after << np.uint64(32) | wide << np.uint64(16) | last << np.uint64(8) | padded[at + 3]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class PieceMemory:
    """Token ids of distinct pieces of text, found by their bytes."""

    def __init__(self):
        self._known: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 16, np.int32)
        self._ends = np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self._known)

    def _add(self, pieces: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        self._known.update(zip(pieces, range(len(self._known), len(self._known) + len(pieces)), strict=True))
        used = int(self._ends[-1])
        if used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[:used], np.zeros(used + len(ids), np.int32)])
        self._ids[used : used + len(ids)] = ids
        self._ends = np.concatenate([self._ends, used + np.cumsum(lengths)])

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, make: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces of ``data`` in a row, and how many each has.

        ``make`` gives the same for new pieces, from their starts, ends and bytes.
        """
        sizes = ends - starts
        _, first, which = np.unique(hashing.word_hashes(data, starts, ends, False), return_index=True, return_inverse=True)
        # Pieces with one hash are taken as one only if their bytes agree.
        other = sizes != sizes[first][which]
        if not other.any():
            differ = data[_ranges(starts, sizes)] != data[_ranges(starts[first][which], sizes)]
            if differ.any():
                other = np.logical_or.reduceat(differ, np.cumsum(sizes) - sizes)
        if other.any():
            first, which = np.arange(len(starts)), np.arange(len(starts))
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        new = {p: i for p, i in zip(pieces, first.tolist(), strict=True) if p not in self._known}
        if new:
            at = np.fromiter(new.values(), np.int64, len(new))
            self._add(list(new), *make(starts[at], ends[at], list(new)))
        place = np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))[which]
        lengths = self._ends[place + 1] - self._ends[place]
        return self._ids[_ranges(self._ends[place], lengths)], lengths


class ChunkEncoder:
    """Encodes texts through a memory of distinct chunks and words.

    ``encode`` must give each text of a list its ids.  A tokenizer that keeps white
    space may tie any two words together, so for it each whole text is one chunk.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.idle = threading.Timer(0, self.forget)
        self._encode = encode
        parts = encode(["a b\nc", "a", "b", "c"])
        self._cuts = parts[0] == parts[1] + parts[2] + parts[3]
        self._sound: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self._chunks, self._words = PieceMemory(), PieceMemory()

    def _sound_borders(self, raw: bytes, data: np.ndarray, at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether the two sides of each border encode alone as they do together."""
        if not len(at):
            return np.zeros(0, bool)
        distinct, first, which = np.unique(_border_contexts(data, at), return_index=True, return_inverse=True)
        new = [(c, p) for c, p in zip(distinct.tolist(), at[first].tolist(), strict=True) if c not in self._sound]
        texts = []
        for _, place in new:
            i = int(np.searchsorted(at, place))
            t = int(np.searchsorted(bounds, place))
            left = raw[max(at[i - 1] if i else 0, bounds[t - 1]) : place].decode()
            right = raw[place : min(at[i + 1] if i + 1 < len(at) else len(raw), bounds[t])].decode()
            texts += [left + right, left, right]
        ids = self._encode(texts)
        for i, (context, _) in enumerate(new):
            self._sound[context] = ids[3 * i] == ids[3 * i + 1] + ids[3 * i + 2]
        return np.array([self._sound[c] for c in distinct.tolist()], bool)[which]

    def _new_words(self, starts: np.ndarray, ends: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode([w.decode() for w in words])
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.array([len(ids) for ids in encoded], np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and their bounds."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        if len(self._chunks) > MEMORY_CHUNKS:
            self._chunks = PieceMemory()
        if len(self._words) > MEMORY_CHUNKS:
            self._words = PieceMemory()
        at, taken = possible_borders(data, bounds) if self._cuts else (np.zeros(0, np.int64), np.zeros(0, bool))
        sound = self._sound_borders(data.tobytes(), data, at, bounds)
        border = np.zeros(len(data) + 1, bool)
        border[bounds] = border[at[sound & taken]] = True
        stops = np.flatnonzero(border)
        border[at[sound]] = True
        word_stops = np.flatnonzero(border)

        def new_chunks(starts: np.ndarray, ends: np.ndarray, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            first, last = np.searchsorted(word_stops, starts), np.searchsorted(word_stops, ends)
            words = _ranges(first, last - first)
            ids, lengths = self._words.encode(data, word_stops[words], word_stops[words + 1], self._new_words)
            return ids, np.add.reduceat(lengths, np.cumsum(last - first) - (last - first))

        ids, lengths = self._chunks.encode(data, stops[:-1], stops[1:], new_chunks)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(stops, bounds)]


#: The encoder of this worker's last tokenizer, so that its words serve the next task too.
_ENCODERS: dict[str, ChunkEncoder] = {}


@contextmanager
def worker_encoder(tokenizer_json: str) -> Iterator[ChunkEncoder]:
    """The worker's encoder for a tokenizer; it forgets all words once idle for ``IDLE_SECONDS``."""
    encoder = _ENCODERS.get(tokenizer_json)
    if encoder is None:
        _ENCODERS.clear()
        encoder = _ENCODERS[tokenizer_json] = ChunkEncoder(joint_encoder(load_tokenizer(tokenizer_json)))
    encoder.idle.cancel()
    try:
        yield encoder
    finally:
        encoder.idle = threading.Timer(IDLE_SECONDS, encoder.forget)
        encoder.idle.daemon = True
        encoder.idle.start()


def encode_texts(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``documents`` with ``token_ids``: the ids that the tokenizer gives each whole text.

    A null or empty text has no ids.  A ``token_ids`` column is replaced; all others are
    passed through, repeated rows too.
    """
    names = [c for c in documents.columns if c != "token_ids"]
    rows = documents.select(*names, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_bpe_text"))
    model = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_all(batches):
        with worker_encoder(model.value) as encoder:
            for batch in batches:
                for at, data, bounds in hashing.text_blocks(batch.column("_bpe_text")):
                    ids, ends = encoder.encode(data, bounds)
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                    yield batch.slice(at, len(lists)).select(names).append_column("token_ids", lists)

    schema = documents.select(*names, F.lit(None).cast("array<int>").alias("token_ids")).schema
    return rows.mapInArrow(encode_all, schema)


def _joined(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The words of each row as one text, with a space in between."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), " ")


def text_decoder(tokenizer) -> Callable[[pa.Array, np.ndarray], pa.Array]:
    """Gives the text of each row of token ids; rows follow each other between their bounds.

    A tokenizer that has no decoder puts a space between its tokens.  These are then looked
    up for all rows at once; any other tokenizer decodes row by row.
    """
    most = max(tokenizer.get_vocab(with_added_tokens=True).values(), default=-1)
    tokens = pa.array([tokenizer.id_to_token(i) for i in range(most + 1)] if tokenizer.decoder is None else [], pa.string())

    def decode(ids: pa.Array, bounds: np.ndarray) -> pa.Array:
        if tokenizer.decoder is None and not ids.null_count and (not len(ids) or 0 <= pc.min(ids).as_py() and pc.max(ids).as_py() <= most):
            words = tokens.take(ids)
            if not words.null_count:
                return _joined(words, bounds)
        rows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids).to_pylist()
        return pa.array(tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string())

    return decode


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, pa.Array]]:
    """Small pieces of batches with all their token ids, the bounds of each row's ids, and decoded texts."""
    decode = text_decoder(load_tokenizer(tokenizer_json))
    for batch in batches:
        for start in range(0, batch.num_rows, DECODED_ROWS):
            rows = batch.slice(start, DECODED_ROWS)
            lists = rows.column("token_ids")
            bounds = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lists).fill_null(0)))])
            ids = lists.flatten()
            yield rows, ids, bounds, decode(ids, bounds)


def decode_texts(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text that the tokenizer gives for ``token_ids``."""
    names = [c for c in encoded.columns if c != "decoded"]
    model = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode_all(batches):
        for rows, _, _, texts in _decoded(batches, model.value):
            yield rows.select(names).append_column("decoded", texts)

    schema = encoded.select(*names, F.lit("").cast("string").alias("decoded")).schema
    return encoded.select(*names).mapInArrow(decode_all, schema)


def token_digests(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and hashes of the ids (decimal, joined by a space) and of the decoded text."""
    model = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def digest(batches):
        for rows, ids, bounds, texts in _decoded(batches, model.value):
            listed = _joined(ids.cast(pa.string()), bounds)
            sums = [pa.array([hashlib.sha256(t).hexdigest() for t in c.cast(pa.binary()).to_pylist()], pa.string()) for c in (listed, texts)]
            sizes = pa.array(np.diff(bounds), pa.int64())
            yield pa.record_batch([rows.column("doc_id"), sizes, *sums], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    slim = encoded.select(F.col("doc_id").cast("bigint").alias("doc_id"), "token_ids")
    return slim.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
