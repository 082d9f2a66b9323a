"""Ranked search against a scan of all documents, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopfloor.llm import lexical_search
from shopfloor.llm.impact_grid import ImpactGrid


@pytest.mark.parametrize(("terms", "documents"), [(1, 1), (1, 70), (90, 1), (40, 300), (300, 40)])
def test_grid_finds_the_best(terms, documents):
    rng = np.random.default_rng(terms)
    dense = rng.integers(1, 50, (terms, documents)) * (rng.random((terms, documents)) < 0.2)
    dense[0, 0] = 7
    term, document = np.nonzero(dense)
    grid = ImpactGrid.build(term, document, dense[term, document]).opened()
    for count in (1, 5, 1000):
        asked = rng.permutation(terms)[:6]
        weights = rng.integers(1, 9, len(asked))
        scores = weights @ dense[asked]
        found, got = grid.top(asked, weights, count)
        best = sorted(((-s, d) for d, s in enumerate(scores) if s), key=lambda x: x)[:count]
        assert sorted(zip(-got, found))[:count] == best


def _terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _scan(docs: list, text: str | None, count: int) -> list[tuple[int, int]]:
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    sizes = [sum(bag.values()) for _, bag in bags]
    some, total = sum(map(bool, sizes)), sum(sizes)
    asked, scored = Counter(_terms(text)), []
    for (i, bag), size in zip(bags, sizes):
        score = 0
        for term in asked.keys() & bag.keys():
            rare = math.floor(1000 * math.log((2 * some + 2) / (2 * sum(term in b for _, b in bags) + 1)))
            score += asked[term] * rare * (10**9 * bag[term] // (1000 * bag[term] + 12 * (75 + 25 * size * some // total)))
        if score:
            scored.append((-score, i))
    return [(i, -score) for score, i in sorted(scored)[:count]]


def test_search_matches_a_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "GRID_BYTES", 2000)  # several grids in a task
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 40)  # several passes
    rng = random.Random(8)
    words = ["Mill", "ran", "cold", "steel,", "été", "größe", "x12", "the", "the", "the", "lathe-bed", "İ"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(150)]
    docs += [(200 + i, docs[i % 3][1]) for i in range(40)]  # ties
    docs += [(300, None), (301, ""), (302, "... !"), (303, text(5000))]
    items = [(i, text(rng.randint(1, 25)), 0) for i in range(12)] + [(20, None, 0), (21, "unseen", 0), (22, docs[0][1], 0), (None, "cold", 0)]
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    found = lexical_search.search(index, spark.createDataFrame(items + items[:1], "item_id long, text string, rank int"), count=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = sorted(found.collect(), key=lambda r: r["rank"])
    for item, asked, _ in items:
        best = _scan(docs, asked, 7)
        copies = 2 if item == 0 else 1
        assert [(r["doc_id"], r["score"]) for r in rows if r["item_id"] == item] == [hit for hit in best for _ in range(copies)]


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "cold steel")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "steel")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(none), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(one), items.where("false")).count() == 0


def test_report(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").first()
    rows = lexical_search.search_report(spark, sf0001).where(f"item_id = {item['item_id']}").orderBy("rank").collect()
    assert [(r["doc_id"], r["score"]) for r in rows] == _scan(docs, item["text"], 20)
