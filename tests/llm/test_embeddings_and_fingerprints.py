"""Whitening, SimHash groups and fill-in-the-middle texts, against plain Python (all rows are made up for the tests)."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from emporia.llm import fill_in_middle, simhash, whitening
from emporia.llm.queries import read_documents
from tests.conftest import table_dir

DOCS = "doc_id bigint, text string, fingerprint string, n int, output string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 0, "clash") for i, t in texts], DOCS).repartition(3)


# ------------------------------------------------------------------ whitening

def made_up_vectors(rng, rows=300, width=12):
    mixed = rng.normal(size=(rows, width)) @ rng.normal(size=(width, width)) * 0.1
    return [(i, v.tolist()) for i, v in enumerate(mixed)]


def test_whitened_vectors_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 32)
    good = made_up_vectors(np.random.default_rng(1))
    good += [(1000, good[0][1]), (1000, good[1][1])]
    odd = [(2000, None), (2001, []), (2002, [None] + [0.0] * 11), (2003, [float("nan")] * 12), (2004, [float("-inf")] * 12)]
    table = spark.createDataFrame([(i, v, 0) for i, v in good + odd], "vec_id bigint, embedding array<float>, n int")
    rows = whitening.whiten(table.repartition(4)).collect()

    x = np.floor(1024 * np.array([v for _, v in good], np.float32).astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:8]
    expected = (x - total / n) @ vectors[:, order] / np.sqrt(values[order])
    deviation = ((n * x - total) ** 2).sum(axis=1)
    assert len(rows) == n * 8 and {r.n for r in rows} == {n}
    assert sorted((r.vec_id, r.component, r.deviation) for r in rows) == sorted(
        (i, c, int(d)) for (i, _), d in zip(good, deviation) for c in range(1, 9))
    for c in range(8):
        mine = {r.vec_id: r.whitened for r in rows if r.component == c + 1 and r.vec_id < 1000}
        got = np.array([mine[i] for i in range(300)])
        sign = np.sign(got[0] * expected[0, c])
        assert np.allclose(got * sign, expected[:300, c], atol=1e-8)
        shares = {r.explained for r in rows if r.component == c + 1}
        assert len(shares) == 1 and shares.pop() == pytest.approx(values[order[c]] / values.sum())
    assert {r.identity_error for r in rows}.pop() < 1e-8


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    assert whitening.whiten(table).collect() == []


def test_vectors_of_different_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    with pytest.raises(ValueError):
        whitening.whiten(table)


# -------------------------------------------------------------------- SimHash

def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, radius=4):
    """doc_id -> smallest doc_id that links reach, by comparing all pairs."""
    found, left = {}, set(prints)
    while left:
        ring, queue = set(), [min(left)]
        while queue:
            one = queue.pop()
            near = {d for d in left if (prints[d] ^ prints[one]).bit_count() <= radius}
            left -= near
            ring |= near
            queue.extend(near)
        found |= dict.fromkeys(ring, min(ring))
    return found


def edited_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("ABabdeilnorst", k=5)) for _ in range(300)]
    texts = []
    for _ in range(25):
        text = rng.choices(words, k=rng.choice((3, 6, 200, 600)))
        for _ in range(6):
            texts.append(" ".join(text))
            text = [*text[:-1], rng.choice(words)]
    return list(enumerate([*texts, "", None, " \t ", "É é   x", "junk " * 500, "junk " * 400, texts[0].upper()], -3))


@pytest.mark.parametrize("group", [20_000, 3])
def test_simhash_groups_equal_a_comparison_of_all_pairs(spark, group):
    texts = edited_texts()
    prints = {i: plain_fingerprint(t) for i, t in texts}
    rows = simhash.near_duplicates(documents(spark, texts), group=group).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(prints)
    assert len(rows) == len(texts)


def test_every_few_bits_are_hidden_in_some_table():
    masks, rng = simhash.covering_masks(), random.Random(7)
    for _ in range(20_000):
        flipped = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not flipped & mask for mask in masks)


def test_simhash_broadcasts_no_table_of_fingerprints(spark):
    plan = simhash.near_duplicates(documents(spark, [(1, "a b c"), (2, "a b c"), (3, "d")]))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_simhash_of_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


# --------------------------------------------------------- fill in the middle

def plain_fill(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_the_plain_cuts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abZ é🙂\n.<>PSM\r1", k=rng.choice((1, 2, 40, 3000)))) for _ in range(200)]
    texts += ["", None, "a", " ", "word" * 5000, "x y " * 20_000, "has <P> inside", "<M>", " \x00\x0b"]
    made = fill_in_middle.fill_in_middle(documents(spark, list(enumerate(texts))))
    rows = made.withColumn("restored", fill_in_middle.original_text(made.output, made.form)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert tuple(r)[1:6] == plain_fill(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_stored_documents_are_cut_alike(spark):
    docs = read_documents(spark, table_dir("odd"))
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    made = sorted(fill_in_middle.fill_in_middle(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, *tuple(r)[1:6]) for r in made] == [(i, *plain_fill(i, t)) for i, t in texts]


def test_fill_in_middle_of_no_documents(spark):
    assert fill_in_middle.fill_in_middle(documents(spark, [])).collect() == []
