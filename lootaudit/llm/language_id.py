"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product of its
letters' vectors, each rotated by its place, and a text is the sum of its trigrams.  A
language's prototype is the sum of its labelled texts; a text gets the language whose
prototype is nearest by cosine.  Runs of other characters count as one word border.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootaudit.llm import hashing

UNKNOWN = "und"
DIMENSIONS = 1_024
BORDER = 32
#: Bytes of texts that are worked on at once, and distinct trigrams whose vectors are held at once.
#: A worker keeps the memory that its largest block took, also while later jobs run.
WORKED_BYTES = 1 << 18
TRIGRAMS = 2_048
#: Labelled texts are scaled to whole numbers of this length, so their sums do not depend on order.
_SCALE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in (*range(0xD800), *range(0xE000, 0x32000)):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A fixed random row of +1 and -1 for each letter."""
    words = hashing.mix(codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    bits = np.unpackbits(words.view(np.uint8), axis=1)
    return bits.astype(np.int8) * np.int8(2) - np.int8(1)


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """One row for each trigram of letters, given as 63 bits."""
    out = np.ones((len(trigrams), DIMENSIONS), np.int8)
    for place in range(3):
        codes, which = np.unique((trigrams >> (21 * place)) & 0x1FFFFF, return_inverse=True)
        out *= np.roll(_letter_vectors(codes), place, axis=1)[which]
    return out.astype(np.float32)


def _vectors(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One vector of length 1 for each text of a block; zeros without letters."""
    codes = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    new = np.ones(len(codes), bool)
    new[1:] = text[1:] != text[:-1]
    keep = codes > 0
    keep[1:] |= (codes[:-1] > 0) & ~new[1:]
    codes, text = np.where(codes > 0, codes, BORDER)[keep], text[keep]
    # Each text is framed by word borders, so even a single letter makes a trigram.
    length = np.bincount(text, minlength=len(bounds) - 1)
    framed = np.full(len(codes) + 2 * len(length), BORDER, np.int64)
    framed[np.arange(len(codes)) + 2 * text + 1] = codes
    owner = np.repeat(np.arange(len(length)), length + 2)
    inside = (owner[2:] == owner[:-2]) & (length[owner[2:]] > 0)
    grams = (framed[:-2] | framed[1:-1] << 21 | framed[2:] << 42)[inside]
    distinct, which = np.unique(grams, return_inverse=True)
    owner = owner[2:][inside]
    order = np.argsort(which, kind="stable")
    which, owner = which[order], owner[order]
    vectors = np.zeros((len(length), DIMENSIONS), np.float32)
    # In portions, because a long text may hold hundreds of thousands of different trigrams.
    for first in range(0, len(distinct), TRIGRAMS):
        some = distinct[first : first + TRIGRAMS]
        own = slice(*np.searchsorted(which, [first, first + len(some)]))
        counts = np.bincount(owner[own] * len(some) + which[own] - first, minlength=len(length) * len(some))
        vectors += counts.reshape(len(length), -1).astype(np.float32) @ trigram_vectors(some)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(norms, 1e-9)


def text_vectors(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of (index of the first text, one vector of length 1 per text; zeros without letters)."""
    for at, _, bounds in hashing.text_blocks(texts):
        own = texts.slice(at, len(bounds) - 1)
        yield at, np.concatenate([_vectors(data, to) for _, data, to in hashing.text_blocks(own, WORKED_BYTES)])


@dataclass(frozen=True)
class Profiles:
    """Language names and their prototypes, one row of length 1 each."""

    languages: list[str]
    prototypes: np.ndarray


def learn_profiles(labelled: DataFrame, texts_per_language: int = 5_000) -> Profiles:
    """Prototypes from ``text`` and ``lang`` of labelled rows.

    Of a language with more rows than ``texts_per_language``, about that many are used,
    chosen by a hash of their text.  Rows without text or language are ignored.
    """
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Profiles([], np.zeros((0, DIMENSIONS), np.float32))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for at, vectors in text_vectors(batch.column("text")):
                own = langs[at : at + len(vectors)]
                for lang in set(own.tolist()):
                    rows = np.rint(vectors[own == lang] * _SCALE).astype(np.int64).sum(0)
                    sums[lang] = sums.get(lang, 0) + rows
        for lang, total in sums.items():
            yield pa.record_batch({"lang": pa.array([lang] * DIMENSIONS), "i": pa.array(range(DIMENSIONS), pa.int32()), "v": pa.array(total)})

    parts = labelled.where(draw < shares[F.col("lang")]).mapInArrow(bundle, "lang string, i int, v bigint")
    # One row for each language: names and prototypes are all that reaches the driver.
    total = parts.groupBy("lang", "i").agg(F.sum("v").alias("v")).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("v"))
    rows = sorted((r["lang"], [x["v"] for x in r["v"]]) for r in total.collect())
    prototypes = np.array([v for _, v in rows], np.float64).reshape(len(rows), -1)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return Profiles([lang for lang, _ in rows], prototypes.astype(np.float32))


def identify_languages(documents: DataFrame, profiles: Profiles, label: str | None = None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``, from the whole ``text`` alone.

    ``lang_score`` is the cosine with the chosen prototype, 0 to 1.  A null text or one
    without letters is ``und`` with score 0, as is every text if nothing was learnt.
    Equal cosines go to the first language by name.  ``label`` names a column of given
    languages and adds ``lang_lead``: how far ``lang_score`` is above the cosine with the
    given one, or null if that was not learnt or the text is ``und``.  Columns of those
    names are replaced; all others are passed through, repeated rows too.
    """
    added = ["lang_pred", "lang_score", *(["lang_lead"] if label else [])]
    names = [c for c in documents.columns if c not in added]
    known = documents.sparkSession.sparkContext.broadcast(profiles)

    def identify(batches):
        languages = np.array([*known.value.languages, UNKNOWN], object)
        place = {lang: i for i, lang in enumerate(known.value.languages)}
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for at, vectors in text_vectors(texts):
                near = np.hstack([vectors @ known.value.prototypes.T, np.full((len(vectors), 1), -2.0, np.float32)])
                best = near.argmax(1)
                best[~vectors.any(1)] = len(languages) - 1
                score = np.where(best == len(languages) - 1, 0, np.clip(near[np.arange(len(near)), best], 0, 1))
                rows = batch.slice(at, len(vectors)).select(names)
                rows = rows.append_column("lang_pred", pa.array(languages[best], pa.string()))
                rows = rows.append_column("lang_score", pa.array(score, pa.float64()))
                if label:
                    given = np.array([place.get(x, -1) for x in batch.column("_lang_label").slice(at, len(vectors)).to_pylist()], np.int64)
                    lead = near[np.arange(len(near)), best] - near[np.arange(len(near)), given]
                    unknown = (given < 0) | (best == len(languages) - 1)
                    rows = rows.append_column("lang_lead", pa.array(lead.astype(np.float64), mask=unknown))
                yield rows

    lead = [F.lit(None).cast("double").alias("lang_lead")] if label else []
    schema = documents.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"), *lead).schema
    given = [F.col(label).cast("string").alias("_lang_label")] if label else []
    return documents.select(*names, *given, F.col("text").cast("string").alias("_lang_text")).mapInArrow(identify, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: about one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
