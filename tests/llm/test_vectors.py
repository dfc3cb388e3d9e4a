"""Embedding operators, connected components and ranked search against brute force, on rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from leadscope.llm import components, pivots, search, whitening

ROWS = "vec_id long, embedding array<float>, label int, node string, copies int"


def vector_rows(spark, vectors, labels):
    """Rows with two extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(k, v, x, "n", 0) for k, (v, x) in enumerate(zip(vectors, labels))], ROWS)


def made_vectors() -> tuple[list, list]:
    """Made-up vectors: lone ones, a tight and a loose group, exact copies, chains, and unusable ones."""
    draw = np.random.default_rng(7)
    lone = draw.normal(size=(150, 16))
    tight = draw.normal(size=16) + 0.05 * draw.normal(size=(60, 16))
    loose = draw.normal(size=16) + 0.22 * draw.normal(size=(60, 16))
    known = [v.astype(np.float32).tolist() for v in (*lone, *tight, *loose, *loose[:5], *[lone[0]] * 20)]
    labels = [k % 2 for k in range(150)] + [1] * 60 + [0] * 60 + [0] * 5 + [0] * 20
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [math.nan] * 16, [math.inf] * 16, known[0], [1.0, 2.0], [1.0, 2.0]]
    return known + odd, labels + [0] * 6 + [None, 1, 1]


def linked(vectors, labels, cosine=0.93):
    good = [k for k, v in enumerate(vectors) if v and labels[k] is not None and any(v) and all(c is not None and math.isfinite(c) for c in v)]
    links, pairs = [0] * len(vectors), []
    for a in good:
        for b in good:
            if a != b and labels[a] == labels[b] and len(vectors[a]) == len(vectors[b]):
                x, y = np.array(vectors[a]), np.array(vectors[b])
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= cosine:
                    links[a] += 1
                    pairs.append((a, b))
    root = list(range(len(vectors)))
    for _ in range(len(vectors)):
        before = root[:]
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return links, root


@pytest.mark.parametrize("block", [1024, 8])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(pivots, "BLOCK", block)
    vectors, labels = made_vectors()
    found = {r["vec_id"]: r for r in pivots.near_vectors(vector_rows(spark, vectors, labels)).collect()}
    links, root = linked(vectors, labels)
    assert len(found) == len(vectors)
    assert all(found[k]["n_links"] <= links[k] for k in found)  # none below the threshold
    assert sum(r["n_links"] for r in found.values()) >= 0.98 * sum(links)
    assert [found[k]["component_id"] for k in range(len(vectors))] == root
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_borderline_vectors_are_found():
    draw = np.random.default_rng(3)
    base = draw.normal(size=(3000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = draw.normal(size=base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    angle = np.arccos(draw.uniform(0.93, 0.96, len(base)))[:, None]
    other = np.cos(angle) * base + np.sin(angle) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    chosen = pivots.choose_pivots(base[:1024], 256, 8, 0.93)
    a, b = (chosen.describe(v)[0] for v in (base, other))
    assert np.mean((a[:, :, None] == b[:, None, :]).sum((1, 2)) >= 3) > 0.9


def test_components_of_chains(spark, monkeypatch):
    chains = [(k, k + 2) for k in range(998)]
    draw = random.Random(1)
    links = chains + [(draw.randrange(2000, 4000), draw.randrange(2000, 4000)) for _ in range(1200)] + [(9000, 9000)]
    draw.shuffle(links)
    nodes, roots = components.spanning_roots(*np.array(links).T)
    expected = dict(zip(nodes.tolist(), roots.tolist()))
    assert [expected[k] for k in range(1000)] == [k % 2 for k in range(1000)]
    frame = spark.createDataFrame(links, "a long, b long")
    assert {r["node"]: r["root"] for r in components.components(frame).collect()} == expected

    rounds, star = [], components._star
    monkeypatch.setattr(components, "_star", lambda edges, upward: rounds.append(upward) or star(edges, upward))
    monkeypatch.setattr(components, "_contract", lambda batches: batches)  # as if no task held neighbouring links
    assert {r["node"]: r["root"] for r in components.components(frame, few=0).collect()} == expected
    assert len(rounds) <= 40  # two steps a round


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitened_vectors_have_unit_covariance(spark, count_copies):
    vectors, labels = made_vectors()
    rows = vector_rows(spark, vectors, labels)
    found = {r["vec_id"]: r for r in whitening.whiten(rows, count_copies=count_copies).collect()}
    good = [k for k, v in enumerate(vectors) if v and len(v) == 16 and all(c is not None and math.isfinite(c) for c in v)]
    assert sorted(found) == good
    x = np.array([[math.floor(256 * c) for c in vectors[k]] for k in good])
    fit = x if count_copies else np.unique(x, axis=0)
    total, n = fit.sum(0), len(fit)
    spread, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    for place, k in enumerate(good):
        row = found[k]
        assert (row["n"], int(row["deviation"])) == (n, int(((n * x[place] - total) ** 2).sum()))
        assert row["identity_error"] < 1e-9
        assert row["explained"] == pytest.approx(spread[::-1][:4] / spread.sum())
        expected = (x[place] - total / n) @ directions[:, ::-1][:, :4] / np.sqrt(spread[::-1][:4])
        assert np.abs(row["whitened"]) == pytest.approx(np.abs(expected), abs=1e-6)


def test_large_deviations_stay_exact():
    x, total = np.array([[2**30, -3]]), np.array([5, 2**40])
    assert whitening._exact_squares(10**9, x, total).to_pylist() == [(10**9 * 2**30 - 5) ** 2 + (-3 * 10**9 - 2**40) ** 2]


def test_vector_operators_on_few_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        rows = vector_rows(spark, vectors, [0] * len(vectors))
        used = [v for v in vectors if v]
        assert [r["n_links"] for r in pivots.near_vectors(rows).collect()] == [max(len(used) - 1, 0)] * len(vectors)
        assert [r["whitened"] for r in whitening.whiten(rows).collect()] == [[]] * len(used)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(texts, items, k):
    """Made anew with plain Python numbers: item, rank, document and score."""
    held = [Counter(TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))) for t in texts]
    n = [sum(c.values()) for c in held]
    count, length, spread = sum(v > 0 for v in n), sum(n), Counter(t for c in held for t in c)
    out = []
    for item, text in items:
        words, scores = TERM.findall((text or "").lower()), []
        for d, own in enumerate(held):
            m = 75 + 25 * n[d] * count // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * spread[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in words if t in own)
            scores += [(-score, d)] if score else []
        out += [(item, place, d, -score) for place, (score, d) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_matches_full_ranking(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(80)] + ["été", "中文", "x1"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(400)]
    texts += [*texts[:40], None, "", "... !", "W1 w1-W2_w3", "w5 " * 5000]
    docs = spark.createDataFrame([(k, t, 1, "s") for k, t in enumerate(texts)], "doc_id long, text string, n long, terms string").repartition(3)
    items = [(k, " ".join(draw.choices(words, k=12))) for k in range(9)] + [(9, None), (10, "nothing here"), (11, "w1 w1 w2")]
    rows = spark.createDataFrame([(*i, 0) for i in [*items, items[0]]], "item_id long, text string, rank int")
    monkeypatch.setattr(search, "TREE", 64)
    monkeypatch.setattr(search, "LEAF", 4)
    found = sorted(tuple(r) for r in search.best_documents(docs, rows, k=7).collect())
    assert found == ranked(texts, items, 7)
    monkeypatch.setattr(search, "QUERY_TEXT", 100)  # several blocks of queries
    assert sorted(tuple(r) for r in search.best_documents(docs, rows, k=7).collect()) == found
    assert search.best_documents(docs.limit(0), rows).count() == search.best_documents(docs, rows.limit(0)).count() == 0
