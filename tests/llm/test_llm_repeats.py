"""Removal of repeated strings against marking every string that occurs twice."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from sectorlens.llm import repeats


def expected(texts, least=200):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[s:s + least] for t in texts for s in range(len(t) - least + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - least + 1):
            if seen[t[s:s + least]] > 1:
                gone[s:s + least] = b"\x01" * least
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = len([1 for a, b in zip(b"\x00" + bytes(gone), gone) if b and not a])
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def passages(seed=5):
    """Made up: texts put together from passages around the least length, runs of two letters and noise."""
    draw = random.Random(seed)
    noise = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    shared = [noise(n) for n in (150, 199, 200, 201, 260, 700)]
    pick = lambda: draw.choice([noise(draw.randint(0, 300)), draw.choice(shared), draw.choice(shared)[draw.randint(0, 40):],
                                "ab" * draw.randint(0, 160)])
    texts = ["".join(pick() for _ in range(draw.randint(0, 5))) for _ in range(40)]
    return [*texts, texts[0], texts[1] * 2, None, "", shared[3], shared[2]]


def result(docs):
    return {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(docs).collect()}


def test_removes_what_brute_force_removes(spark):
    texts = passages()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert result(docs) == dict(enumerate(expected(texts)))


def test_crowded_anchors_are_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 2)
    texts = passages(6)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert result(docs) == dict(enumerate(expected(texts)))


def test_odd_rows(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    got = sorted(tuple(r[1:]) for r in repeats.remove_repeats(odd_docs).collect())
    assert got == sorted(expected([r["text"] for r in rows]))
    assert repeats.remove_repeats(odd_docs.where(F.lit(False))).collect() == []


def test_interval_tree_lists_all_occurrences():
    found = {(n, tuple(sorted(m))) for n, m in repeats.prefix_intervals([b"abcd", b"abce", b"ab", b"x", b"abcd"])}
    assert found == {(4, (0, 4)), (3, (0, 1, 4)), (2, (0, 1, 2, 4))}


def test_maximal_repeats_differ_on_both_sides():
    contexts = [(b"xxLEFTrightyy", 6), (b"zzLEFTrightyq", 6), (b"__LEFTrigh", 6), (b"ab__right", 4)]
    found = {(b, a, tuple(sorted(m))) for b, a, m in repeats.maximal_repeats(contexts, 5)}
    assert (4, 6, (0, 1)) in found and (4, 4, (0, 1, 2)) in found and (0, 5, (0, 1, 3)) in found
