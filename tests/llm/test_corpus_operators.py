"""Corpus operators against brute-force versions, on small rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import inspect
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lootaudit.llm import hashing
from lootaudit.llm.bpe import encode_texts, load_tokenizer
from lootaudit.llm.exact_dedup import _BASES, _PRIME, combine, exact_duplicates
from lootaudit.llm.jobs import tokenizer_json
from lootaudit.llm.language_id import UNKNOWN, identify_languages, learn_profiles, text_vectors
from lootaudit.llm.line_dedup import deduplicate_lines, repeated_lines
from lootaudit.llm.linking import _band_hashes, band_layout, register_rows, registers, similarity
from lootaudit.llm.mixing import mix_sources, take_copies
from lootaudit.llm.near_duplicates import near_duplicates
from lootaudit.llm.neighbours import nearest_neighbours
from lootaudit.llm.passage_dedup import remove_repeated_passages
from lootaudit.llm.sharding import communication_matrix, draw_good, shuffle_into_shards

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, place string, part int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_from(texts):
    """Documents with columns whose names the operators use inside."""
    return [(i, t, "en", f"s{i % 3}", len(t or ""), 7, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad: copies, edited copies, shared passages and awkward texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]

    def say(n):
        return " ".join(rng.choices(vocabulary, k=n))

    base, passage = say(120).split(), say(50)
    out = [None, "", " \t\n", "one", "one two three", "One two THREE", "é ü x", say(6_000), passage]
    out += [say(rng.randint(5, 90)) for _ in range(30)]
    for _ in range(60):
        edited = list(base)
        for _ in range(rng.randint(0, 8)):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        out.append(" ".join(edited))
    out += [f"{say(20)} {passage}  {say(15)}" for _ in range(8)] + out[12:18]
    return out


def components(items, alike):
    parent = list(range(len(items)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(items)):
        for j in range(i):
            if items[i] and items[j] and alike(items[i], items[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(items))]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    expected = components(sets, lambda a, b: 100 * len(a & b) >= 75 * len(a | b))
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows_from(texts), SCHEMA)).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == expected
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_register_estimate_is_close():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1_500, dtype=np.uint64)
    a, b = pool[:1_200], pool[300:]
    rows = registers(hashing.minima(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 2_000))
    assert abs(similarity((rows[0] == rows[1]).sum(), 2_000) - 900 / 1_500) < 0.06


def test_only_like_lines_share_buckets():
    given = {n: p.default for n, p in inspect.signature(repeated_lines).parameters.items()}
    layout = band_layout(given["functions"], given["rows_per_band"], given["orders"])
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**63, 700, dtype=np.uint64)

    def buckets(sets):
        bounds = np.cumsum([0, *map(len, sets)])
        rows = registers(hashing.binned_minima(np.concatenate(sets), bounds, given["functions"] // 4))
        return _band_hashes(register_rows(rows), layout)

    unlike = buckets([rng.choice(pool, 120, False) for _ in range(400)])
    assert sum(len(band) - len(np.unique(band)) for band in unlike.T) < 40
    # 165 of 235 values in common: 70 %.
    like = buckets([pool[:200], pool[35:235]])
    assert (like[0] == like[1]).any()


def test_lines_match_all_pairs(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdef ghijk", k=60)) for _ in range(12)] + ["", "short", "é" * 9]
    docs = [None, "", *["\n".join(rng.choices(lines, k=4) + [rng.choice(lines)[:-1] + "!"]) for _ in range(25)]]
    flat = [(d, i, line.strip()) for d, text in enumerate(docs) if text is not None for i, line in enumerate(text.split("\n"))]
    sets = [{x[i : i + 5] for i in range(len(x) - 4)} if len(x) >= 5 else {x} if x else set() for _, _, x in flat]
    first = components(sets, lambda a, b: 100 * len(a & b) >= 65 * len(a | b))
    expected = {
        d: None if text is None else "\n".join(text.split("\n")[i] for n, (own, i, _) in enumerate(flat) if own == d and first[n] == n)
        for d, text in enumerate(docs)
    }
    got = deduplicate_lines(spark.createDataFrame(rows_from(docs), SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected
    assert all(r["place"] == "x" for r in got)


def test_lines_with_an_inner_change_are_repeated(spark):
    """Made-up lines of 60 to 100 characters; each comes again with one character or one word changed."""
    rng = random.Random(8)
    docs, other = [], []
    for i in range(60):
        words = ["".join(rng.choices("abcdefghijklmnopqrst", k=5)) for _ in range(11 + i % 6)]
        docs.append(" ".join(words))
        at = rng.randrange(1, len(words) - 1)
        words[at] = "vwxyz" if i % 2 else words[at][:2] + "z" + words[at][3:]
        other.append(" ".join(words))
    assert {len(x) for x in docs} <= set(range(60, 101))
    got = {r["doc_id"]: r["text"] for r in deduplicate_lines(spark.createDataFrame(rows_from(docs + other), SCHEMA)).collect()}
    assert [got[i] for i in range(120)] == docs + [""] * 60


def test_lines_of_rows_that_share_an_id_or_have_none(spark):
    line = "this line stands in two of the documents"
    texts = [(None, f"{line}\nabcdefgh"), (None, f"{line}\nijklmnop"), (None, "qrstuvwx\nyzabdegj"), (4, "13579246"), (4, "86429753"), (4, "13579246")]
    rows = [(i, t, "en", "s", 0, n, "x", None) for n, (i, t) in enumerate(texts)]
    got = deduplicate_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["text"] for r in got if r["doc_id"] == 4) == ["", "13579246", "86429753"]
    left = "\n".join(r["text"] for r in got if r["doc_id"] is None).split("\n")
    assert sorted(left) == sorted([line, "abcdefgh", "ijklmnop", "qrstuvwx", "yzabdegj"])


def test_passages_match_all_windows(spark, texts):
    split = [words_of(t) for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows_from(texts), SCHEMA)).collect()}
    for d, w in enumerate(split):
        stay = [True] * len(w)
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                stay[i : i + 35] = [False] * 35
        assert got[d]["text"] == " ".join(x for x, s in zip(w, stay, strict=True) if s)
        assert (got[d]["n_words"], got[d]["n_removed"]) == (len(w), stay.count(False))


def test_passages_of_rows_that_share_an_id_or_have_none(spark):
    """Only the texts with the passage lose words, at its places."""
    say = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [(None, say("p", 40) + " a"), (None, say("b", 60)), (7, "c " + say("p", 40)), (7, say("d", 60))]
    rows = [(i, t, "en", "s", 0, n, "x", None) for n, (i, t) in enumerate(texts)]
    got = {r["id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: "a", 1: texts[1][1], 2: "c", 3: texts[3][1]}


def test_exact_duplicates(spark, texts):
    texts = [*texts, "on e", "o n e", "\tone", "x" * 70_000 + "a", "x" * 70_000 + "b"]
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for r in exact_duplicates(spark.createDataFrame(rows_from(texts), SCHEMA)).collect():
        group = [i for i, p in enumerate(plain) if p == plain[r["doc_id"]]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(plain[r["doc_id"]].encode()).hexdigest()
        assert tuple(r) == (r["doc_id"], keep, len(group), r["doc_id"] == keep, digest)


def test_fingerprints_combine():
    base = _BASES[0]
    whole = [3, 1, 4, 1, 5, 9]
    value = lambda piece: sum(x * pow(base, len(piece) - 1 - i, _PRIME) for i, x in enumerate(piece)) % _PRIME
    assert combine(value(whole[:2]), value(whole[2:]), 4, base) == value(whole)


def test_mix_reaches_targets_and_limits(spark):
    rows = [(i, "w " * 20, None, ("a", "b", None)[i % 3] if i < 2_940 else "tiny", 1, 1, "", 1) for i in range(3_000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).cache()
    by = {r["source"]: r for r in mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.expr("copies * size")).alias("n")).collect()}
    # Weights a 1, b 2, tiny 3 and null 1; tiny stops at three times its 1,200 words.
    assert by["tiny"]["t"] == by["tiny"]["n"] == 3_600
    assert by["b"]["t"] == pytest.approx(2 * by["a"]["t"]) and by["a"]["t"] == pytest.approx(by[None]["t"])
    assert sum(r["t"] for r in by.values()) == pytest.approx(60_000)
    assert all(abs(r["n"] - r["t"]) < 0.12 * r["t"] for r in by.values())
    assert take_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_shards_are_even_and_random(spark):
    rows = [(i // 2, None if i % 7 == 0 else "é" * (i % 5), "", "", 0, 0, "", 0) for i in range(1_003)]
    got = shuffle_into_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), shards=8).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted({len(v) for v in slots.values()}) == [125, 126]
    matrix = communication_matrix([10, 0, 33, 4], 5, seed=1)
    assert matrix.sum(1).tolist() == [10, 0, 33, 4] and sorted(matrix.sum(0).tolist()) == [9, 9, 9, 10, 10]
    draws = [draw_good(np.random.default_rng(i), 30, 100, 20) for i in range(3_000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.35


def test_languages_on_held_out_texts(spark):
    rng = random.Random(9)
    letters = {"aa": "abcde", "bb": "cdefgh", "cc": "жзийк"}  # three made-up languages
    say = lambda lang: " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(30))
    known = [(say(lang), lang) for lang in letters for _ in range(40)] + [(None, "aa"), ("abc", None)]
    profiles = learn_profiles(spark.createDataFrame(known, "text string, lang string"))
    asked = [(i, say(lang), lang, "", 0, 0, "", 0) for i, lang in enumerate(list(letters) * 20)] + [(99, "12 !", "aa", "", 0, 0, "", 0), (98, None, "", "", 0, 0, "", 0)]
    got = identify_languages(spark.createDataFrame(asked, SCHEMA), profiles).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 90 else UNKNOWN) for r in got)
    assert all(0 <= r["lang_score"] <= 1 for r in got)


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3_000, 16)).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5_000, None), (5_001, [0.0] * 16), (5_002, [float("nan")] * 16), (5_003, [None] * 16), (None, [1.0] * 16), (5_004, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    assert [r["vec_id"] for r in sorted(found) if r["query_id"] == 0] == list(range(50, 60))
    hits = 0
    for q in range(0, 3_000, 100):
        distance = ((vectors.astype(float) - vectors[q]) ** 2).sum(1)
        distance[q] = np.inf
        hits += len(set(np.argsort(distance, kind="stable")[:10]) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert hits >= 0.9 * 300


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for run in (near_duplicates, deduplicate_lines, remove_repeated_passages, exact_duplicates, mix_sources, shuffle_into_shards):
        assert run(empty).count() == 0
    assert identify_languages(empty, learn_profiles(empty)).count() == 0
    assert nearest_neighbours(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)).count() == 0


def alternating(length: int, letters: str) -> str:
    """A word of two letters by the Thue-Morse pattern, which polynomial hashes modulo 2**64 confuse with its inverse."""
    return "".join(letters[i.bit_count() % 2] for i in range(length))


def test_long_regular_words_stay_apart(spark):
    one, two = alternating(4_096, "ab"), alternating(4_096, "ba")
    data = np.frombuffer(f"{one} {two}".encode(), np.uint8)
    hashes = hashing.word_hashes(data, *hashing.word_spans(data, np.array([0, len(data)]))[:2], fold_case=True)
    assert hashes[0] != hashes[1]
    rest = " ".join(f"w{i}" for i in range(34))
    table = spark.createDataFrame([(1, one), (2, two), (3, f"{rest} {one}"), (4, f"{rest} {two}")], "doc_id bigint, text string")
    assert {r["component_id"] for r in near_duplicates(table.where("doc_id < 3")).collect()} == {1, 2}
    assert {r["n_removed"] for r in remove_repeated_passages(table).collect()} == {0}
    content = tokenizer_json("word_bpe_49k.json")
    plain = load_tokenizer(content)
    for r in encode_texts(table, content).collect():
        assert r["token_ids"] == plain.encode(r["text"], add_special_tokens=False).ids


def test_binned_minima_meet_as_often_as_sets_do():
    rng = np.random.default_rng(11)
    pool = rng.integers(0, 2**63, 4_000, dtype=np.uint64)
    shared, own = 65, 35
    matches = []
    for i in range(30):
        some = rng.permutation(pool)[:100]
        a, b = some[: shared + own // 2], np.concatenate([some[:shared], some[shared + own // 2 :]])
        signatures = hashing.binned_minima(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 30)
        matches.append((signatures[0] == signatures[1]).mean())
    assert abs(np.mean(matches) - 0.65) < 0.03


def test_unlike_short_texts_do_not_meet_in_empty_parts():
    texts = np.random.default_rng(5).integers(0, 2**63, 400, dtype=np.uint64)
    rows = hashing.binned_minima(texts, np.arange(0, 401, 4), 10, 12)
    assert (rows[1:] == rows[:-1]).mean() < 0.01


def test_a_text_of_many_letters_takes_little_memory():
    rng = random.Random(3)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(350_000))
    assert len(text.encode()) > 1_000_000
    tracemalloc.start()
    vectors = [v for _, v in text_vectors(pa.array([text, "abc"]))]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(len, vectors)) == 2 and most < 500_000_000


def test_language_vectors_take_little_memory():
    # Made-up words for the test: many different trigrams in 1 MB of text.
    rng = np.random.default_rng(5)
    words = ["".join(w) for w in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (20_000, 6))]
    texts = pa.array([" ".join(rng.choice(words, 280)) for _ in range(500)])
    for _ in text_vectors(texts[:1]):
        pass
    tracemalloc.start()
    found = np.concatenate([v for _, v in text_vectors(texts)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape[0] == 500 and np.allclose(np.linalg.norm(found, axis=1), 1, atol=1e-5)
    assert peak < 80 << 20, peak
