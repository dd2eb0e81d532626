"""Periodic runs, whitening and token counts against brute force, linear algebra and the tokenizer.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lootaudit.llm import token_counts
from lootaudit.llm.bpe import load_tokenizer
from lootaudit.llm.jobs import tokenizer_json
from lootaudit.llm.periodic_runs import collapse_runs, find_runs, lyndon_lengths, run_digests
from lootaudit.llm.token_counts import PRE_TOKENS, SETTLED, TokenCounter, count_tokens, whole_tokens
from lootaudit.llm.whitening import component_rows, fixed_point, leading_components, learn_whitening, whiten


def runs_by_hand(words, least):
    """Every run by trying all periods at all places."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(least, 2 * q):
                own = words[start : start + length]
                if not any(own[p:] == own[:-p] for p in range(1, q)):
                    found.append((start, length, q))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_words_of_all_suffixes():
    rng = random.Random(1)
    for _ in range(500):
        ranks = np.unique([rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 40))], return_inverse=True)[1].tolist()
        longest = [next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks)) - i for i in range(len(ranks))]
        assert lyndon_lengths(ranks).tolist() == longest


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(1_500):
        least = rng.choice([2, 3, 5, 12])
        words = [b"%d" % rng.randrange(rng.choice([2, 5, 60])) for _ in range(rng.randint(0, 70))]
        start, period = rng.randrange(50), rng.randint(1, 12)
        for i in range(start + period, min(len(words), start + rng.randint(0, 45))):
            words[i] = words[i - period]
        assert [tuple(r) for r in find_runs(words, least).tolist()] == runs_by_hand(words, least)


def test_runs_collapse_to_their_first_period(spark):
    long = " ".join(map(str, range(30_000)))
    texts = [None, "", " \n", "a b", "x " * 11, "x " * 12, "start " + "a b c\n" * 5 + "end", long + " z" * 50, "x " * 12]
    rows = spark.createDataFrame([(5 if i == 8 else i, t, "own", 3) for i, t in enumerate(texts)], "doc_id int, text string, runs string, n_runs int")
    kept = {r["doc_id"]: r for r in collapse_runs(rows).collect()}
    assert [kept[i]["collapsed"] for i in range(8)] == ["", "", "", "a b", "x " * 10 + "x", "x", "start a b c end", long + " z"]
    digests = run_digests(collapse_runs(rows)).collect()
    assert len(digests) == len(texts)
    top = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in digests}
    assert top[4] == (0, None, None, None, None)
    assert top[6] == (1, 1, 15, 3, 5_000) and top[7] == (1, 30_000, 50, 1, 50_000)
    assert run_digests(collapse_runs(rows.limit(0))).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_leading_components_are_eigenvectors(size):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.standard_normal((size, size)))[0]
    for values in (np.sort(rng.random(size))[::-1], np.repeat([4.0, 1.0], size)[size // 2 :][:size], np.eye(size)[0]):
        matrix = (basis * values) @ basis.T
        found, vectors = leading_components(matrix, 5)
        assert np.allclose(found, values[:5], atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
        assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    real = rng.standard_normal((400, 6)) * [9, 5, 3, 2, 1, 0.5] + 70_000
    rows = [(i, v.tolist(), "own") for i, v in enumerate(real)] + [(0, real[0].tolist(), "own")]
    odd = [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 6, ""), (903, [], ""), (904, [2.0, 3.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id int, vector array<double>, component string").withColumn("vector", fixed_point(F.col("vector"), 1_000))
    got = component_rows(table, components=4).toPandas()
    whole = np.floor(np.vstack([real, real[:1]]) * 1_000)
    values = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    shares = got.groupby("component")["explained"].first()
    assert set(got["vec_id"]) == set(range(400))
    assert np.allclose(shares, values[:4] / values.sum()) and got["identity_error"].max() < 1e-9
    wide = np.array([r["whitened"] for r in whiten(table, learn_whitening(table, components=4)).where("vec_id < 900").collect()])
    assert np.allclose(wide.mean(0), 0, atol=1e-9) and np.allclose(np.cov(wide.T, bias=True), np.eye(4))
    sums = [int(s) for s in whole.sum(0)]
    exact = {i: sum((401 * int(x) - s) ** 2 for x, s in zip(v, sums, strict=True)) for i, v in enumerate(whole[:400])}
    assert dict(zip(got["vec_id"], got["deviation"], strict=True)) == exact


def test_vectors_without_spread_have_no_components(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, [7])], "vec_id int, vector array<bigint>")
    assert [r["whitened"] for r in whiten(same, learn_whitening(same)).collect()] == [[], [], []]
    for rows in (same, same.limit(0)):
        assert component_rows(rows).count() == 0


TEXTS = [None, "", "It's the  end\n\n of 12 345 lines!! 's", "<|endoftext|> a <|endoftext|>b ", "zxqj" * 700, "日本語 🙂 é", "՘ new letter", " \t \n", "a" + " b" * 900]


def test_counts_equal_the_tokenizer(spark, monkeypatch):
    content = tokenizer_json("byte_bpe_50k.json")
    plain = load_tokenizer(content)
    lengths = [len(plain.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS + TEXTS)], "doc_id int, text string, n_tokens string")
    assert [r["n_tokens"] for r in count_tokens(rows, content).orderBy("doc_id").collect()] == lengths * 2
    assert count_tokens(rows.limit(0), content).count() == 0
    # Long texts are counted in pieces, and what was merged is forgotten in between.
    monkeypatch.setattr(token_counts, "HELD", 3)
    monkeypatch.setattr(token_counts, "REMEMBERED", 2)
    counter = TokenCounter(content, whole_tokens(content))
    assert [counter.count(t or "") for t in TEXTS] == lengths
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_json("word_bpe_49k.json"), [])


def test_pre_tokens_are_those_of_the_tokenizer():
    cut = load_tokenizer(tokenizer_json("byte_bpe_50k.json")).pre_tokenizer
    for code in (*range(0x3100), *range(0x1F000, 0x1FB00)):
        char = chr(code)
        text = f"a{char}1{char}!{char}a"
        if SETTLED.fullmatch(char):
            assert PRE_TOKENS.findall(text) == [text[a:b] for _, (a, b) in cut.pre_tokenize_str(text)]
