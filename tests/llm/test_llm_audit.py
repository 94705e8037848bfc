"""The filter audit against running the filters in every order."""

import re
from itertools import permutations

import numpy as np

from sectorlens.llm import filter_audit, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(docs, labels):
    """Rows of (part, order, step, ...) by applying the filters one after another; docs are (id, text, part)."""
    rows = []
    for doc_id, text, part in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in docs)}
        rows.append((part or "", {f for f, failed in fails.items() if failed}, labels.get(doc_id, (0, 0))))
    out = []
    for part in {r[0] for r in rows}:
        own, by_filter, steps = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                by_filter[f] += len(gone)
                steps.append((f, [part, "".join(order), step, len(left), len(gone), sum(f in r[1] for r in own) - len(gone),
                                  sum(r[1] == {f} for r in own), sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone)]))
        out += [(*row, by_filter[f]) for f, row in steps]
    return sorted(out)


def test_stored_documents(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    assert sorted(map(tuple, jobs.filter_interactions(spark, sf0001).collect())) == plain_audit(docs, labels)


def test_odd_documents(spark, odd_docs):
    docs = odd_docs.drop("mark").withColumnRenamed("source", "lang").withColumnRenamed("size", "mask").withColumnRenamed("kept", "a.b")
    labels = [(0, 1, None), (1, None, 1), (5, 1, 1), (6, 0, 1), (6, 1, 0), (None, 1, 1), (99, 1, 1)]
    merged = {0: (1, 0), 1: (0, 1), 5: (1, 1), 6: (1, 1)}
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == plain_audit([(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()], merged)
    assert filter_audit.audit_filters(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect() == []


def test_removal_steps():
    orders, steps = filter_audit.removal_steps()
    assert steps.shape == (32, 120) and np.isinf(steps[0]).all()
    assert all(steps[mask, k] == min(i for i, f in enumerate(order) if mask >> f & 1)
               for k, order in enumerate(orders) for mask in range(1, 32))
