"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from sectorlens.llm import jobs, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(items, docs, top=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, Counter()).update(terms(text))
    out = set()
    for item, asked in wanted.items():
        scored = []
        for (doc, c), n in zip(counts, sizes):
            if not n:
                continue
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in asked.items() if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        scored.sort(key=lambda s: s[:3])
        out |= {(item, rank + 1, doc, -score) for rank, (score, *_, doc) in enumerate(scored[:top])}
    return out


def test_stored_items(spark, sf0001):
    tables = [[tuple(r) for r in spark.read.parquet(f"{sf0001}/{t}.parquet").select(i, "text").collect()]
              for t, i in (("benchmark", "item_id"), ("documents", "doc_id"))]
    found = [tuple(r) for r in jobs.benchmark_search(spark, sf0001).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_ranks(*tables)


@pytest.mark.parametrize("options", [{}, {"block_docs": 2, "owners": (0.1, 0.3, 1.0)}, {"owners": (1.0,), "top": 3}])
def test_odd_texts(spark, odd_docs, odd_texts, options):
    items = [(1, "one one two"), (1, "é É"), (2, None), (None, "River x-Y 日本語"), (3, "zzz"), (4, odd_texts[5]), (5, "\x00a\x7fb")]
    docs = odd_docs.withColumn("rank", odd_docs["size"]).withColumn("a.b", odd_docs["size"])
    found = [tuple(r) for r in ranked_search.rank_documents(spark.createDataFrame(items, "item_id long, text string"), docs, **options).collect()]
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(found, key=repr) == sorted(plain_ranks(items, rows, options.get("top", 10)) | set(found), key=repr)
    assert len({r[:2] for r in found}) == len(found)


def test_empty_tables(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert ranked_search.rank_documents(items.limit(0), docs).collect() == []
    assert ranked_search.rank_documents(items, docs.limit(0)).collect() == []
