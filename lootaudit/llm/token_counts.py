"""Token counts of whole texts without encoding most of them.

A byte-level tokenizer cuts a text into pre-tokens (a word with the space before it, a
number, a run of punctuation or of white space) and merges bytes only within each.  So
a text has as many tokens as its pre-tokens have.  Most pre-tokens of ordinary text are
strings of the vocabulary that come out as one token.  Which strings do is proved once,
by encoding each vocabulary string alone; they are then counted by a lookup.  Only the
other pre-tokens go through the merges, each distinct one once while it is remembered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit.llm.bpe import load_tokenizer

#: How byte-level tokenizers cut a text into pre-tokens.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that have been letters, digits, spaces or none of them for many Unicode versions.
#: Libraries disagree on some newer ones, so texts with any other character are encoded whole.
SETTLED = regex.compile(r"[\u0000-\u052F\u0590-\u085F\u0900-\u0BFF\u0D00-\u206F\u20A0-\uA6FF\uAB70-\uFFFF\U0001F000-\U0001FAFF]*+")
#: Merged pre-tokens that a task remembers, and pre-tokens of one text held at once.
REMEMBERED = 500_000
HELD = 200_000


def whole_tokens(tokenizer_json: str) -> list[str]:
    """The vocabulary strings that the tokenizer encodes alone as one token."""
    tokenizer = load_tokenizer(tokenizer_json)
    size = tokenizer.get_vocab_size()
    # Tokens that hold part of a character decode to a replacement mark, never to a pre-token.
    texts = [t for t in tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=True) if t and "\uFFFD" not in t]
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded, strict=True) if len(e.ids) == 1 and PRE_TOKENS.fullmatch(t)]


def _special_strings(tokenizer_json: str) -> list[str]:
    """The strings that are one token wherever they occur; only plain byte-level tokenizers are supported."""
    model = json.loads(tokenizer_json)
    cut = model["pre_tokenizer"] or {}
    plain = not model["normalizer"] and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
    added = model["added_tokens"]
    if not plain or any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("token counts need a byte-level tokenizer without normalisation, prefix space or stripping")
    return [t["content"] for t in added]


class TokenCounter:
    """Counts the tokens of texts; ``whole`` comes from :func:`whole_tokens`."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        self._tokenizer = load_tokenizer(tokenizer_json)
        special = _special_strings(tokenizer_json)
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._whole = dict.fromkeys(whole, 1)
        self._known = dict(self._whole)

    def _merged(self, pieces: list[str]) -> int:
        """The tokens of pre-tokens; those not seen before are merged now."""
        known = self._known
        new = list(set(pieces).difference(known))
        if new:
            encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
            known.update(zip(new, [len(e.ids) for e in encoded], strict=True))
        total = sum(map(known.__getitem__, pieces))
        if len(known) > len(self._whole) + REMEMBERED:
            self._known = dict(self._whole)
        return total

    def count(self, text: str) -> int:
        if not SETTLED.fullmatch(text):
            return len(self._tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self._special.split(text) if self._special else [text]
        total = len(parts) - 1
        for part in parts:
            if len(part) <= HELD:
                total += self._merged(PRE_TOKENS.findall(part))
            else:
                found = (m.group() for m in PRE_TOKENS.finditer(part))
                while pieces := list(islice(found, HELD)):
                    total += self._merged(pieces)
        return total


def count_tokens(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``documents`` with ``n_tokens``: how many tokens the tokenizer gives each whole text.

    ``tokenizer_json`` is the content of a byte-level tokenizer file of the tokenizers
    library.  No tokens are added at the ends; a special string inside a text counts as
    the one token that the library makes of it.  A null or empty text has none.  A column
    ``n_tokens`` is replaced; all others are passed through, repeated rows too.
    """
    names = [c for c in documents.columns if c != "n_tokens"]
    # As large as the vocabulary, whatever the corpus.
    model = documents.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*model.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(batch.num_columns - 1)]
            yield batch.select(range(len(names))).append_column("n_tokens", pa.array(counts, pa.int64()))

    schema = documents.select(*names, F.lit(0).cast("bigint").alias("n_tokens")).schema
    return documents.select(*names, F.col("text").cast("string").alias("_counted_text")).mapInArrow(count_all, schema)
